import base64
import hashlib
import random
import re

import pytest

from rollbook.llm import jobs
from rollbook.llm.corpus import read_table
from tests.llm.brute_force import find_rule_spans
from tests.llm.samples import columns, documents
from tests.support import physical_plan

# All keys and passwords in this file are fake test values.
FAKE_SECRETS = [
    "😀 é PassWord = 'abcdefghijkl' and apikey:abcdefghijk",
    'token="0123456789abcdef0123" API_KEY=AKIA0000MADEUP0000',
    "token=secret: not-seen-behind-a-short-match",
    "AKIA0000MADEUP000 0123456789abcde x0123456789abcdefx",
    "toKen=abcdefghijklmn passwd\t=abcdefghijklmn",
]

NON_SECRET_IDENTIFIERS = [
    "getUserAccountSettings",
    "MAXIMUM_RETRY_ATTEMPTS",
    "internationalization",
    "quarterly-revenue-2024-final",
    "usr/local/share/applications",
    "AbstractSingletonProxyFactoryBean",
    "convert_utf8_to_lowercase",
]


def test_job_reports_all_rule_spans_without_flagging_clean_documents(
    spark, supplied, table
):
    text_by_id = dict(columns(table("documents"), "doc_id", "text"))
    result_df = jobs.secret_findings(spark, supplied.path)
    assert not re.search("Python|Pandas|Arrow|Exchange", physical_plan(result_df))
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(text_by_id)
    assert any("random" in row.spans for row in rows)
    for row in rows:
        expected_spans = ",".join(
            ":".join(map(str, span)) for span in find_rule_spans(text_by_id[row.doc_id])
        )
        assert row[1:4] == tuple(
            expected_spans.count(kind) for kind in ("assign", "access", "hex")
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("random")
            )
            == expected_spans
        )
        assert bool(row.spans) == bool(expected_spans)


def test_assignment_span_starts_at_key_and_detection_depends_on_value(spark, tmp_path):
    cases = [
        ("😀 PassWord = 'abcdefghijkl'", (1, 0, 0), "assign:2:26"),
        ("😀 PassWord = 'abcdefghijk'", (0, 0, 0), ""),
        (
            'token="0123456789abcdef" API_KEY=AKIA0000MADEUP0000',
            (2, 1, 1),
            "assign:0:23,hex:7:23,assign:25:51,access:33:51",
        ),
    ]
    documents(spark, enumerate(text for text, _, _ in cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(jobs.secret_findings(spark, str(tmp_path)).collect())
    for row, (_, expected_counts, expected_spans) in zip(rows, cases, strict=True):
        assert row[1:4] == expected_counts
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("random")
            )
            == expected_spans
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
