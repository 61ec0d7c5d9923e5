import pyarrow.parquet as pq

from rollbook.llm.__main__ import main
from tests.llm.samples import columns
from tests.support import arrow_table


def test_cli_writes_job_output(spark, tmp_path):
    pq.write_table(
        arrow_table([(1, "a b"), (2, "ab")], "doc_id bigint, text string"),
        tmp_path / "documents.parquet",
    )
    main(
        [
            "exact_duplicate_groups",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "groups"),
        ]
    )
    assert sorted(columns(pq.read_table(tmp_path / "groups"), "doc_id", "keep_id")) == [
        (1, 1),
        (2, 1),
    ]
