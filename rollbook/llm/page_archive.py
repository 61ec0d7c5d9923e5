"""Read and write web pages as WARC archives with payload deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.corpus import lookup, text_or_empty
from rollbook.llm.warc import read_warc, write_warc

MIN_REVISIT_BYTES = 100

# WARC 1.1 revisit profile for a record whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages_df: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> None:
    """Write one WARC record per row of ``pages_df`` (``page_id``, ``url``, ``html``), with UTF-8 HTML as the payload.

    Identical payloads of at least ``min_revisit_bytes`` bytes are deduplicated: the page with the lowest ID
    is written as a ``response``, and the others as ``revisit`` records that refer to it and omit the payload.
    Null HTML is treated as empty, a null URL becomes ``about:blank``, and long pages are not truncated.
    Duplicate rows produce duplicate records, and a row with a null ID is always a response. Other columns
    are ignored. Empty input writes no records.
    """
    payload = text_or_empty("html").cast("binary")
    pages_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    originals_df = (
        pages_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_revisit = F.coalesce(F.col("page_id") > F.col("original"), F.lit(False))
    headers = {
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "Page-ID": F.col("page_id").cast("string"),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("original").cast("string")),
    }
    records_df = lookup(pages_df, originals_df, "digest").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        F.when(is_revisit, _record_id("original")).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.concat(F.lit(_HTTP_HEADER_PREFIX), F.length("payload")).alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records_df, path)


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read an :func:`archive_pages` archive as ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original
    page's ID), ``payload`` (responses only), and the record's declared ``payload_bytes`` and ``payload_digest``.
    """
    columns = (
        "record_type",
        "target_uri",
        "payload_digest",
        "headers",
        "http_head",
        "payload",
    )
    return read_warc(
        spark, path, columns, where="record_type IN ('response', 'revisit')"
    ).select(
        F.col("headers")["page-id"].cast("bigint").alias("page_id"),
        F.col("target_uri").alias("url"),
        "record_type",
        F.col("headers")["refers-to-page-id"].cast("bigint").alias("refers_to"),
        F.when(F.col("record_type") == "response", F.col("payload")).alias("payload"),
        F.regexp_extract("http_head", r"Content-Length: (\d+)", 1)
        .try_cast("bigint")
        .alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
    )


def _record_id(page_id_col: str) -> Column:
    """Derive a UUID from the page ID and payload digest, so a revisit can reference its original without a lookup."""
    hex_digest = F.sha2(F.concat(page_id_col, F.lit("/"), "digest"), 256)
    return F.regexp_replace(
        hex_digest,
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )
