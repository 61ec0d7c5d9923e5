import gzip
import hashlib

import pytest
from pyspark.sql import datasource
from pyspark.sql.types import BinaryType, StringType, StructType

from rollbook.llm import jobs, jobs_sql, warc_format
from rollbook.llm.page_archive import archive_pages, read_archived_pages
from rollbook.llm.warc import WarcReader, read_warc, write_warc
from tests.llm.samples import documents, generate_text
from tests.support import assert_rows_equal, make_df, physical_plan, collect_tuples, utc

TYPE_AND_PAYLOAD_SCHEMA = (
    StructType().add("record_type", StringType()).add("payload", BinaryType())
)

# Synthetic records that mimic the output of a third-party WARC writer.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Date: never\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type:response\r\nWARC-Date: 2024-03-10T07:30:00Z\r\nNote: one\r\n two\r\nNote: three\r\n"
    b"Content-Type: application/http\r\nContent-Length: 33\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nWARC/1.0\r\n\r\n\xff\x00\r\n\r\n",
]


def read_directly(path, *filters):
    reader = WarcReader(str(path), TYPE_AND_PAYLOAD_SCHEMA, 1 << 20)
    assert not reader.pushFilters(list(filters))
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


def test_job_matches_sql(spark, supplied, corpus_sql):
    result_df = jobs.page_archive_round_trip(spark, supplied.path)
    expected = corpus_sql(jobs_sql.PAGE_RECORDS)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, collect_tuples(expected))


def test_round_trip_preserves_edge_case_duplicate_and_long_pages(spark, tmp_path):
    frequent_html = "é" * 50
    long_html = "WARC/1.1\r\n\r\n" + generate_text(1, 300_000)
    responses = [
        (1, None, None),
        (2, "u", ""),
        (3, "a\r\nWARC-Type: b", "x" * 99),
        (4, "u", "x" * 99),
        (-5, "ü", frequent_html),
    ]
    responses += [(6, "u", long_html), (6, "u", long_html), (None, "u", frequent_html)]
    revisits = {
        (7, "u", long_html): 6,
        **{(n, "u", frequent_html): -5 for n in range(10, 110)},
    }
    pages_df = documents(
        spark, [*revisits, *responses], "page_id bigint, url string, html string"
    )
    archive_pages(pages_df, str(tmp_path))

    def build_expected_record(page):
        payload = (page[2] or "").encode()
        url = (page[1] or "about:blank").replace("\r\n", "%0D%0A")
        stored_fields = (
            ("revisit", revisits[page], None)
            if page in revisits
            else ("response", None, payload)
        )
        return (
            page[0],
            url,
            *stored_fields,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )

    assert_rows_equal(
        read_archived_pages(spark, str(tmp_path)),
        map(build_expected_record, [*responses, *revisits]),
    )


@pytest.mark.parametrize("compress", [True, False])
def test_files_are_split_and_filter_pushdown_matches_spark(spark, tmp_path, compress):
    record_types = ("request", "response", "metadata")
    rows = [
        (
            record_types[n % 3],
            f"site/{n}" if n % 5 else None,
            utc(2024, 1, 1, n % 24),
            generate_text(n, n),
        )
        for n in range(90)
    ]
    records_df = make_df(
        spark,
        rows,
        "record_type string, target_uri string, date timestamp, payload string",
    )
    write_warc(records_df.coalesce(2), str(tmp_path), compress)
    records_df = records_df.selectExpr(
        "*", "bigint(octet_length(payload)) AS content_length"
    )
    for condition in (
        "record_type IN ('request', 'response') AND NOT target_uri LIKE '%7' AND content_length >= 100",
        "target_uri IS NULL AND record_type <> 'metadata' AND date < TIMESTAMP '2024-01-01 12:00:00Z'",
    ):
        filtered_df = (
            spark.read.format("warc")
            .option("partitionBytes", 7_000)
            .load(str(tmp_path))
            .filter(condition)
        )
        assert "Filter " not in physical_plan(filtered_df)
        assert_rows_equal(
            filtered_df.selectExpr("string(payload)", "date"),
            collect_tuples(records_df.filter(condition)["payload", "date"]),
        )
    assert (
        len(WarcReader(str(tmp_path), TYPE_AND_PAYLOAD_SCHEMA, 7_000).partitions()) > 2
    )
    assert (
        len(WarcReader(str(tmp_path), TYPE_AND_PAYLOAD_SCHEMA, 1 << 20).partitions())
        == 1
    )


def test_filter_does_not_leak_into_parent_dataframe(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    records_df = read_warc(spark, str(tmp_path), ["record_type"])
    responses_df = records_df.filter("record_type = 'response'")
    assert (
        responses_df.count(),
        records_df.count(),
        responses_df.union(records_df).count(),
    ) == (1, 2, 3)
    pushdown_df = read_warc(
        spark, str(tmp_path), ["record_type"], where="record_type = 'response'"
    )
    assert "response" not in physical_plan(
        pushdown_df
    ), "the source alone applies the predicate"
    assert pushdown_df.count() == 1


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    result_df = read_warc(spark, str(tmp_path)).selectExpr(
        "record_type", "date", "headers.note", "http_head", "payload"
    )
    response = (
        "response",
        utc(2024, 3, 10, 7, 30),
        "one two, three",
        "HTTP/1.1 200 OK",
        b"WARC/1.0\r\n\r\n\xff\x00",
    )
    assert_rows_equal(
        result_df, [("warcinfo", None, None, None, b"info"), response] * 2
    )


def test_reads_blocks_only_for_matching_records(tmp_path, monkeypatch):
    records_read = []
    original_read_block = warc_format.Record.read_block
    monkeypatch.setattr(
        warc_format.Record,
        "read_block",
        lambda record: records_read.append(record) or original_read_block(record),
    )
    (tmp_path / "crawl.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS * 5))
    matching_rows = read_directly(
        tmp_path / "crawl.warc", datasource.EqualTo(("record_type",), "warcinfo")
    )
    assert len(matching_rows) == len(records_read) == 5


@pytest.mark.parametrize("length", [20, -8])
def test_truncated_file_raises_error_with_file_name(tmp_path, length):
    (tmp_path / "cut.warc").write_bytes(THIRD_PARTY_RECORDS[1][:length])
    with pytest.raises(warc_format.MalformedArchive, match="cut.warc"):
        read_directly(tmp_path)


def test_detects_truncation_in_filtered_out_record(tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS)[:-8])
    with pytest.raises(warc_format.MalformedArchive, match="cut.warc"):
        read_directly(tmp_path, datasource.EqualTo(("record_type",), "warcinfo"))


def test_empty_input(spark, tmp_path):
    archive_pages(
        make_df(spark, [], "page_id bigint, url string, html string"),
        str(tmp_path / "новый архив"),
    )
    assert read_archived_pages(spark, str(tmp_path / "новый архив")).collect() == []
