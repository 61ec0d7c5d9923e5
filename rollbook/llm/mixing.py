"""Mix sources to target weights using Webster (Sainte-Lague) apportionment, in pure Spark SQL.

The mix is a sequence of blocks with a fixed word count. A source's candidate blocks (*claims*) are
scored by dividing its target by 1, 3, 5 and so on, and the highest quotients are selected. Every
prefix of that sequence is itself a valid apportionment, so splitting it into shards gives each
shard integer quotas that follow the weights.

Block contents are sampled after allocation. Each source's documents form a circular word sequence in
seeded order, and its quotas are filled with consecutive blocks from a seeded offset. No word repeats
until all have been sampled, and a source's sample splits a document in at most two places.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.literals import array_literal
from rollbook.llm.corpus import (
    WHITE_SPACE,
    checkpoint_and_cleanup,
    checkpoint_with_metric,
    text_or_empty,
)
from rollbook.operators.ordering import POSITION, number_rows

BLOCK_WORDS = 128
SHARD_BLOCKS = 8_192

_MIN_BLOCKS_PER_SOURCE = 256
_MIN_SLICES = 256
_ROWS_PER_SLICE = 100_000
_CLAIMS_PER_ROW = 4_096


@dataclass(frozen=True)
class MixPlan:
    quotas: DataFrame
    """Number of ``blocks`` per ``shard`` and ``source``."""
    blocks: DataFrame
    """One row per block: its ``position`` in the mix, ``shard``, ``source``, and its offset (``first_word``) and
    length (``words``) in the source's circular word sequence."""
    documents: DataFrame
    """One row per document: ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``, words ``taken``
    including repeats, that amount rounded to whole ``copies``, and its offset in the source (``first_word``)."""


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_words: int | None = None,
    shard_blocks: int = SHARD_BLOCKS,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count of ``docs`` (``doc_id``, ``text``, ``source``).

    ``weights`` is either a mapping from source to weight (0 if absent) or a sequence cycled over the
    sources in code point order. Targets are capped at ``max_repeats`` times the source size, and the excess
    is redistributed by weight. Each source meets its target to within about one block. The block size
    defaults to ``BLOCK_WORDS``, or less if the sources are too small for that granularity.

    A null source is treated as its own source and sorts last. Null and empty texts have size 0 and
    contribute nothing; long texts span multiple blocks. Ties go to the earlier source. Duplicate rows and
    rows with a null id are treated as regular documents. Extra columns are ignored, and empty input
    produces empty output. The result depends on ``seed``, not on input order or partitioning.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, share) < 0
        or min(max_repeats, block_words or 1, shard_blocks) < 1
    ):
        raise ValueError(
            "Weights and share must not be negative, and repeats and block counts must be at least 1."
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(f"[^{WHITE_SPACE}]+")).cast(
        "bigint"
    )
    # Derive a non-null join key that sorts the null source last.
    source_key = F.coalesce(F.concat(F.lit("+"), F.col("source")), F.lit("-"))
    doc_sizes_df, doc_count = checkpoint_with_metric(
        docs.select(
            "doc_id", "source", source_key.alias("key"), word_count.alias("size")
        ),
        F.count("*"),
    )

    sources_df = checkpoint_and_cleanup(
        doc_sizes_df.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    )
    sources_df = number_rows(sources_df, "key").rows.withColumnRenamed(POSITION, "rank")
    sources_df = sources_df.withColumns(
        {
            "weight": _get_source_weight(weights),
            "cap": F.col("source_size") * max_repeats,
        }
    )
    sources_df, mean_size = checkpoint_with_metric(
        sources_df, F.expr("sum(source_size) div greatest(count(*), 1)")
    )
    block_words = block_words or min(
        BLOCK_WORDS, int(share * (mean_size or 0)) // _MIN_BLOCKS_PER_SOURCE + 1
    )
    first_block = F.pmod(
        F.xxhash64(F.lit(seed), "key"), F.expr(f"source_size div {block_words} + 1")
    )
    sources_df = _compute_source_targets(sources_df, share).withColumn(
        "origin", first_block * block_words
    )

    allocations_df = _allocate_blocks(sources_df, block_words).withColumn(
        "shard", F.expr(f"({POSITION} - 1) div {shard_blocks}")
    )
    quotas_df = checkpoint_and_cleanup(
        allocations_df.groupBy("shard", "key", "source").agg(
            F.count("*").alias("blocks")
        )
    )
    blocks_df = allocations_df.selectExpr(
        POSITION,
        "shard",
        "source",
        f"(origin + claim * {block_words}) % source_size AS first_word",
        f"least({block_words}, cap - claim * {block_words}) AS words",
    )
    allocated_words_df = quotas_df.groupBy("key").agg(
        (F.sum("blocks") * block_words).alias("won")
    )
    budgets_df = sources_df.join(allocated_words_df, "key", "left").withColumn(
        "intake", F.least(F.coalesce("won", F.lit(0)), "cap")
    )
    return MixPlan(
        quotas_df.drop("key"),
        blocks_df,
        _sample_documents(doc_sizes_df, doc_count, budgets_df, seed),
    )


def materialize_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each document's full row once per planned copy. Copy counts are summed across rows that share an id."""
    copies_df = (
        plan.documents.groupBy("doc_id")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    selected_df = (
        docs.select("doc_id", F.struct("*").alias("row"))
        .join(copies_df, "doc_id")
        .dropDuplicates(["doc_id"])
    )
    return selected_df.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _get_source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return F.get(
            array_literal(weights, "double"),
            ((F.col("rank") - 1) % len(weights)).cast("int"),
        )
    keys = array_literal(
        ["-" if source is None else f"+{source}" for source in weights], "string"
    )
    return F.get(
        array_literal([0, *weights.values()], "double"),
        F.array_position(keys, F.col("key")).cast("int"),
    )


def _compute_source_targets(sources_df: DataFrame, share: float) -> DataFrame:
    """Compute targets by water-filling: raise words per unit weight until uncapped sources absorb the excess."""
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= F.col("cap")
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("cap"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_scale := (share * total_words - (capped_words or 0))
                / uncapped_weight
            )
            <= scale
        ):
            return sources_df.withColumn(
                "target", F.least(F.col("weight") * scale, F.col("cap").cast("double"))
            )
        scale = next_scale


def _allocate_blocks(sources_df: DataFrame, block_words: int) -> DataFrame:
    """Return one row per block with its ``position`` in the mix, source, and index within the source (``claim``)."""
    sources_df = sources_df.filter("target > 0")
    total_words, num_sources = sources_df.agg(F.sum("target"), F.count("*")).first()
    total_blocks = math.ceil(round(total_words or 0) / block_words)
    # Each source gets its rounded share of an adjusted total, which is within num_sources / 2 of total_blocks.
    max_blocks = (
        F.floor(
            F.col("target") * ((total_blocks + num_sources / 2) / (total_words or 1))
        )
        + 1
    )
    last_index = F.least(max_blocks, F.ceil(F.col("cap") / block_words)) - 1
    # Explode in two stages so that no single task generates all the candidates for a large source.
    batches_df = sources_df.withColumn("last", last_index).selectExpr(
        "*", f"explode(sequence(0, last, {_CLAIMS_PER_ROW})) first"
    )
    num_partitions = max(
        sources_df.sparkSession.sparkContext.defaultParallelism,
        total_blocks // _CLAIMS_PER_ROW**2,
    )
    candidates_df = checkpoint_and_cleanup(
        batches_df.repartition(num_partitions)
    ).withColumn(
        "claim",
        F.expr(f"explode(sequence(first, least(last, first + {_CLAIMS_PER_ROW - 1})))"),
    )
    prioritized_df = candidates_df.withColumn(
        "priority", -F.col("target") / (2 * F.col("claim") + 1)
    )
    return number_rows(prioritized_df, ["priority", "rank"]).rows.filter(
        F.col(POSITION) <= total_blocks
    )


def _sample_documents(
    doc_sizes_df: DataFrame, doc_count: int, budgets_df: DataFrame, seed: int
) -> DataFrame:
    """Compute each document's offset in its source's circular word sequence and how many of its words are sampled.

    Each source is partitioned into slices by a seeded hash. Cumulative word counts are computed within each
    slice and then across slice totals, so a large source is distributed over many tasks.
    """
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    hashed_df = doc_sizes_df.withColumns(
        {
            "draw": doc_hash,
            "slice": F.pmod(
                doc_hash, F.lit(max(_MIN_SLICES, doc_count // _ROWS_PER_SLICE))
            ),
        }
    )

    def sum_preceding_words(
        partition_columns: Sequence[str], order_columns: Sequence[str]
    ) -> Column:
        running_window = (
            Window.partitionBy(*partition_columns)
            .orderBy(*order_columns)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(running_window) - F.col("size")

    slices_df = hashed_df.groupBy("key", "slice").agg(F.sum("size").alias("size"))
    slices_df = slices_df.select(
        "key", "slice", sum_preceding_words(["key"], ["slice"]).alias("slice_start")
    )
    slices_df = slices_df.join(
        budgets_df.select("key", "source_size", "target", "origin", "intake"), "key"
    )
    offsets_df = hashed_df.join(slices_df, ["key", "slice"]).withColumn(
        "first_word",
        F.col("slice_start")
        + sum_preceding_words(["key", "slice"], ["draw", "doc_id", "size"]),
    )

    epoch_size = F.greatest("source_size", F.lit(1))

    def count_covered_words(end_offset: Column) -> Column:
        """Count the document's words before ``end_offset`` in the circular sequence, including repeats."""
        partial_epoch_words = F.least(
            "size", F.greatest(end_offset % epoch_size - F.col("first_word"), F.lit(0))
        )
        return (
            F.call_function("div", end_offset, epoch_size) * F.col("size")
            + partial_epoch_words
        )

    sampled_df = offsets_df.withColumn(
        "taken",
        count_covered_words(F.col("origin") + F.col("intake"))
        - count_covered_words(F.col("origin")),
    )
    copies = F.expr("(2 * taken + size) div greatest(2 * size, 1)").alias("copies")
    return sampled_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        copies,
        "source",
        "first_word",
    )
