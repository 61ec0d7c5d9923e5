import gzip
import random
from pathlib import Path

import pytest
from pyspark.sql.types import BinaryType, StructType

from rollbook.llm.warc import WarcReader, read_warc
from rollbook.llm.warc_index import index_archives
from tests.support import assert_rows_equal

PAYLOAD_SCHEMA = StructType().add("payload", BinaryType())


def record(payload):
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(payload), payload)
    )


def payloads_by_partition(path, partition_bytes, min_partitions=1):
    reader = WarcReader(str(path), PAYLOAD_SCHEMA, partition_bytes, min_partitions)
    return [
        [row.as_py() for batch in reader.read(partition) for row in batch["payload"]]
        for partition in reader.partitions()
    ]


@pytest.mark.parametrize(
    ("name", "encode"), [("crawl.warc", bytes), ("новый crawl.warc.gz", gzip.compress)]
)
def test_indexed_archive_is_split_and_preserves_records(spark, tmp_path, name, encode):
    rng = random.Random(0)
    nested_archives = [record(b"inner") * 3, gzip.compress(record(b"inner"))]
    payloads = [
        b"",
        b"x",
        *nested_archives,
        bytes(3 << 20),
        *(rng.randbytes(rng.randrange(30_000)) for _ in range(700)),
        b"",
    ]
    (tmp_path / name).write_bytes(
        b"".join(encode(record(payload)) for payload in payloads)
    )
    assert payloads_by_partition(tmp_path, 100_000) == [payloads]

    assert_rows_equal(
        index_archives(spark, str(tmp_path)),
        [(str(tmp_path / name), len(payloads), None)],
    )
    partitions = payloads_by_partition(tmp_path, 100_000)
    assert len(partitions) > 100 and sum(partitions, []) == payloads
    assert [
        len(payloads_by_partition(tmp_path, 128 << 20, cores)) for cores in (1, 2)
    ] == [1, 2]
    assert len(payloads_by_partition(tmp_path, 128 << 20, 1_000)) <= 4
    assert_rows_equal(
        read_warc(spark, str(tmp_path), ["content_length"]),
        [(len(payload),) for payload in payloads],
    )
    assert index_archives(spark, str(tmp_path)).collect() == []


def test_unsplittable_archives_are_reported_and_not_indexed(spark, tmp_path):
    archive = record(b"one") + record(b"two")
    valid_files = {
        "whole.warc.gz": gzip.compress(archive),
        "blocks.warc.gz": gzip.compress(archive[:9]) + gzip.compress(archive[9:]),
    }
    # Synthetic files, deliberately corrupted for this test.
    corrupt_files = {
        "cut.warc": archive[:-6],
        "cut.warc.gz": gzip.compress(record(b"one"))[:-3],
        "plain.warc.gz": archive,
    }
    for name, content in (valid_files | corrupt_files).items():
        (tmp_path / name).write_bytes(content)

    results = index_archives(spark, str(tmp_path)).collect()
    assert sorted(Path(row.path) for row in results) == sorted(tmp_path.iterdir())
    assert all(row.records is None and row.problem for row in results)
    assert all(
        payloads_by_partition(tmp_path / name, 10) == [[b"one", b"two"]]
        for name in valid_files
    )
