"""Exact deduplication by deterministic block ranking, in pure Spark SQL.

Texts are split into fixed-length blocks, which are sorted so that two blocks get the same integer
rank if and only if they are equal. Adjacent pairs of ranks are then ranked, level by level, until
each text is reduced to a single rank (Karp, Miller and Rosenberg, 1972). Ranking uses no hashes, so
a collision can never merge two different texts.

Texts are partitioned into buckets of a few megabytes, and ranks are local to a bucket, so the corpus
is shuffled once and every level is a local sort. A heavily duplicated text is salted across several
buckets; one representative from each is then ranked again to merge the salted groups.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.corpus import (
    WHITE_SPACE,
    CorpusSize,
    measure_corpus,
    checkpoint_and_cleanup,
    select_texts,
)
from rollbook.operators.spread import MAX_TASKS, SALT, DataDistribution

BLOCK_CHARS = 1_024
BUCKET_BYTES = 2 << 20
BUCKETS_PER_TASK = 16

_OUTPUT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256", "identity")


def find_exact_duplicates(
    docs: DataFrame,
    ignore_pattern: str = f"[{WHITE_SPACE}]",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Group texts that are identical after removing all matches of ``ignore_pattern``.

    Each group's canonical row is the one with the most code points, with ties broken by lowest ``doc_id``.
    Returns one row per input row with ``doc_id``, the canonical row's id as ``keep_id``, ``group_size``,
    a ``kept`` flag, ``text_sha256`` of the normalized text, and an ``identity`` unique to the group.
    Identities depend on the whole input; use the digest to compare across runs.

    Null texts are treated as empty, and long texts are never truncated. Exactly one of any fully
    duplicated rows can be kept. Null ids sort last in ties. Extra columns are ignored, and empty input
    produces empty output.
    """
    docs = select_texts(docs)
    corpus_size = measure_corpus(docs)
    normalized_df = docs.withColumns(
        {
            "chars": F.length("text"),
            "text": F.regexp_replace("text", ignore_pattern, ""),
        }
    )
    distribution = DataDistribution.of(
        normalized_df, keys=["text"], row_count=corpus_size.rows
    )
    salted_df = distribution.salt(normalized_df, "text").withColumns(
        {
            "text_sha256": F.sha2("text", 256),
            "hot_text": F.when(F.col(SALT) > 0, F.col("text")),
            "copies": F.lit(1),
        }
    )
    groups_df = _select_canonical_rows(
        _assign_text_identity(salted_df, corpus_size, block_chars)
    )
    if not distribution.hot["text"]:
        return groups_df.select(*_OUTPUT_COLUMNS)
    return _merge_salted_groups(
        checkpoint_and_cleanup(
            groups_df.withColumn("hot_text", F.when(F.col("kept"), F.col("hot_text")))
        ),
        block_chars,
    )


def _assign_text_identity(
    df: DataFrame, corpus_size: CorpusSize, block_chars: int
) -> DataFrame:
    """Replace ``text`` and its salt with an ``identity``.

    Rows with the same text and salt share an identity; rows with different texts never do.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        math.ceil(corpus_size.bytes / BUCKET_BYTES),
        shuffle_partitions * BUCKETS_PER_TASK,
    )
    num_partitions = min(
        num_buckets // BUCKETS_PER_TASK, MAX_TASKS, max(corpus_size.rows, 1)
    )
    passthrough = F.struct(*(name for name in df.columns if name not in ("text", SALT)))
    bucket = F.pmod(F.xxhash64("text", SALT), F.lit(num_buckets))
    bucketed_df = df.select(
        bucket.alias("bucket"), passthrough.alias("carried"), "text"
    ).repartition(num_partitions, "bucket")

    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}|\\A\\z"), 0)
    blocks_df = bucketed_df.withColumn("row", F.monotonically_increasing_id()).select(
        "bucket", "row", "carried", F.posexplode(blocks).alias("place", "block")
    )
    ranked_df = _name(
        blocks_df.withColumn("carried", F.when(F.col("place") == 0, F.col("carried"))),
        "block",
    )
    text_window = Window.partitionBy("bucket", "row").orderBy("place")
    for _ in range(
        max(math.ceil(corpus_size.longest / block_chars) - 1, 0).bit_length()
    ):
        pairs_df = ranked_df.withColumn(
            "next_name", F.lead("name").over(text_window)
        ).filter("place % 2 = 0")
        ranked_df = _name(
            pairs_df.withColumn("place", F.shiftright("place", 1)), "name", "next_name"
        )
    return ranked_df.select(
        "bucket",
        (F.shiftleft("bucket", 32) + F.col("name")).alias("identity"),
        "carried.*",
    )


def _name(blocks_df: DataFrame, *content_columns: str) -> DataFrame:
    """Replace ``content_columns`` with their dense rank within the bucket, as ``name``."""
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy(*content_columns))
    return blocks_df.select("bucket", "row", "place", "carried", rank.alias("name"))


def _select_canonical_rows(df: DataFrame) -> DataFrame:
    """Flag the canonical row for each identity and sum ``copies`` into ``group_size``."""
    priority_window = Window.partitionBy("bucket", "identity").orderBy(
        F.desc("chars"), F.asc_nulls_last("doc_id")
    )
    group_window = priority_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "keep_id": F.first("doc_id").over(group_window),
            "group_size": F.sum("copies").over(group_window),
            "kept": F.row_number().over(priority_window) == 1,
        }
    )


def _merge_salted_groups(groups_df: DataFrame, block_chars: int) -> DataFrame:
    """Merge groups of the same text that were split by salting."""
    representatives_df = groups_df.filter("hot_text IS NOT NULL").selectExpr(
        "identity AS part",
        "doc_id",
        "chars",
        "group_size AS copies",
        "hot_text AS text",
        f"0 AS {SALT}",
    )
    merged_df = _select_canonical_rows(
        _assign_text_identity(
            representatives_df, measure_corpus(representatives_df), block_chars
        )
    )
    merged_identity = (
        F.min("part").over(Window.partitionBy("bucket", "identity")).alias("identity")
    )
    merged_df = merged_df.select(
        "part",
        F.struct("keep_id", "group_size", "kept", merged_identity).alias("whole"),
    )
    # Safe to broadcast: there is one row per salt, and the number of salts is bounded.
    joined_df = groups_df.join(
        F.broadcast(merged_df), F.col("identity") == F.col("part"), "left"
    )
    updates = {
        name: F.coalesce(f"whole.{name}", name)
        for name in ("keep_id", "group_size", "identity")
    }
    return joined_df.withColumns(
        {**updates, "kept": F.expr("kept AND whole.kept IS NOT FALSE")}
    ).select(*_OUTPUT_COLUMNS)
