"""Jaccard similarity self-join on sets of word shingles, with no false negatives.

The join uses prefix filtering. Shingles are counted across the corpus and each set is sorted by
ascending frequency, so two similar sets must share a shingle within a short prefix of both. Most
prefixes contain only unique shingles, which prunes those documents early, and few contain boilerplate.

Identical sets are deduplicated before the join. Each prefix shingle is assigned to the group of the
lowest node that has it, its *leader*, so near duplicates are compared in a few groups rather than
once per shingle. Large groups are split into parts, and each pair of parts forms a tile of bounded
size, which :mod:`set_skipping` joins. A pair is counted only in the group of its first common shingle.
Tiles emit link counts and component roots instead of pairs.

Counting links requires every tile, which is quadratic in the size of a near-duplicate group.
Computing only components needs far fewer: small parts are first joined with their two neighbours,
which connects most of the group, and only sets outside that dominant component are joined with all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    from_binary,
    from_lists,
    hash_strings,
    offsets_to_parent_indices,
    iter_text_slices,
    mix64,
    split_words,
)
from rollbook.llm.corpus import (
    lookup,
    measure_corpus,
    checkpoint_and_cleanup,
    select_texts,
)
from rollbook.llm.link_classes import LINK_SUMMARY_SCHEMA, assign_components
from rollbook.llm.set_skipping import Tile, find_similar_sets
from rollbook.llm.shared_keys import BATCH_BYTES, KEY_BITS, find_shared_keys
from rollbook.operators.components import connected_components

SETS_PER_PART = 1_024
TOKENS_PER_SET = 256
"""Sets with more tokens than this count as multiple sets when sizing a part."""

_BYTES_PER_WORD = 5
_SETS_PER_NEIGHBOURHOOD = 64

# Select the parts of its group that a set is joined with. Passive parts come last and are not joined with each other.
_ALL_PARTS_EXPR = "sequence(0, active_parts + if(passive, 0, passive_parts) - 1)"
_ADJACENT_PARTS_EXPR = "array_distinct(transform(array(-1, 0, 1), step -> pmod(part + step, active_parts)))"
_IN_LARGE_GROUP_EXPR = "active_parts > 1"


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    words_per_shingle: int = 5,
    count_links: bool = True,
    sets_per_part: int = SETS_PER_PART,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A text shorter than ``words_per_shingle``
    words has one shingle; a null text or one with no words has no shingles and no links. Shingles are
    compared by 56-bit hash. Similarities are compared as exact fractions, and the threshold is inclusive.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its
    connected component) and, if ``count_links`` is set, ``n_links`` (the number of other rows linked directly).
    Long texts are never truncated. Duplicate rows link to each other. Rows with a null id are linked normally
    but never supply a component id. Extra columns are ignored, and empty input produces empty output.
    """
    ratio = Fraction(threshold).limit_denominator(10_000)
    if not 0 < ratio <= 1 or words_per_shingle < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs at least one word."
        )
    sets = checkpoint_and_cleanup(
        _find_shared_shingles(select_texts(docs), words_per_shingle, ratio)
    )
    candidates_df = sets.filter("digest IS NOT NULL")
    digest_groups_df = checkpoint_and_cleanup(
        candidates_df.groupBy("digest").agg(
            F.min("row").alias("node"), F.count("*").alias("copies")
        )
    )
    members_df = checkpoint_and_cleanup(
        lookup(
            candidates_df.select("doc_id", "n_shingles", "digest"),
            digest_groups_df,
            "digest",
        ).drop("digest")
    )

    distinct_df = candidates_df.withColumnRenamed("row", "node").join(
        digest_groups_df.drop("digest"), "node"
    )
    distinct_df = distinct_df.select(
        "node", "copies", "n_shingles", "keys", "figures"
    ).mapInArrow(
        _sort_tokens_by_frequency,
        "node bigint, copies bigint, n_shingles bigint, tokens array<bigint>",
    )
    summaries_df = _find_links(
        checkpoint_and_cleanup(distinct_df), ratio, count_links, sets_per_part
    )

    linked_df = assign_components(members_df, summaries_df, "doc_id").withColumn(
        "n_links", F.expr("n_links + copies - 1")
    )
    singletons_df = sets.filter("digest IS NULL").withColumns(
        {"component_id": F.col("doc_id"), "n_links": F.lit(0)}
    )
    columns = [
        "doc_id",
        "n_shingles",
        "component_id",
        *(["n_links"] if count_links else []),
    ]
    return linked_df.select(columns).union(singletons_df.select(columns))


def shingle_sets(words_per_shingle: int, batch: pa.Array) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words, offsets = split_words(pc.ascii_lower(batch))
    words = words.dictionary_encode()
    # Zero-pad each text so that shingles never span two texts and short texts still fill one shingle.
    padding = words_per_shingle - 1
    padded_hashes = np.zeros(len(words) + padding * len(offsets), np.uint64)
    padded_hashes[
        np.arange(len(words)) + padding * offsets_to_parent_indices(offsets)
    ] = hash_strings(words.dictionary)[words.indices.to_numpy()]
    shingles = np.zeros(len(padded_hashes) - padding, np.uint64)
    for shift in range(words_per_shingle):
        shingles = mix64(shingles + padded_hashes[shift : shift + len(shingles)])
    shingles >>= 64 - KEY_BITS

    lengths = np.diff(offsets)
    starts = offsets[:-1] + padding * np.arange(len(lengths))
    counts = np.maximum(lengths - padding, lengths > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    )
    return [
        np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])
        for keys in sorted_shingles
    ]


def _meets_size_fraction(count: Column, fraction: Fraction) -> Column:
    """Return whether ``count`` is at least ``fraction`` of the set's size."""
    return (
        count.cast("bigint") * fraction.denominator
        >= F.col("n_shingles") * fraction.numerator
    )


def _find_shared_shingles(
    docs: DataFrame, words_per_shingle: int, ratio: Fraction
) -> DataFrame:
    """Assign row ids, and add shared keys and a set ``digest`` to rows with enough shared shingles to match."""
    estimated_keys = measure_corpus(docs).bytes // _BYTES_PER_WORD
    sets = find_shared_keys(
        docs, partial(shingle_sets, words_per_shingle), estimated_keys, "count"
    )
    sets = sets.withColumnRenamed("n_keys", "n_shingles").withColumn(
        "row", F.monotonically_increasing_id()
    )
    shared_count = F.expr("length(keys) div 8")
    is_candidate = (shared_count > 0) & _meets_size_fraction(shared_count, ratio)
    # A set with a unique shingle has no exact duplicate, so its row id serves as the digest.
    digest = F.when(shared_count == F.col("n_shingles"), F.sha2("keys", 256)).otherwise(
        F.col("row").cast("string")
    )
    candidate_columns = {
        "digest": digest,
        "keys": F.col("keys"),
        "figures": F.col("figures"),
    }
    return sets.select(
        "row",
        "doc_id",
        "n_shingles",
        *(
            F.when(is_candidate, candidate_columns[name]).alias(name)
            for name in candidate_columns
        ),
    )


def _sort_tokens_by_frequency(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode keys as tokens prefixed with the binary exponent of their frequency, and sort each set."""
    for sets in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["keys"], BATCH_BYTES)
    ):
        keys, offsets = from_binary(sets["keys"], np.int64)
        _, exponents = np.frexp(from_binary(sets["figures"], np.uint32)[0])
        tokens = exponents.astype(np.int64) << KEY_BITS | keys
        for set_tokens in np.split(tokens, offsets[1:-1]):
            set_tokens.sort()
        yield sets.drop_columns(["keys", "figures"]).append_column(
            "tokens", pa.ListArray.from_arrays(offsets, tokens)
        )


def _find_links(
    sets: DataFrame, ratio: Fraction, count_links: bool, sets_per_part: int
) -> DataFrame:
    """Summarize all links between ``sets`` if ``count_links`` is set, otherwise enough to give the same components."""

    def join_parts(partitioned_df: DataFrame, target_parts: Column) -> DataFrame:
        replicated_df = partitioned_df.join(sets, "node").withColumn(
            "other", F.explode(target_parts)
        )
        tile_exprs = [
            "least(part, other) AS low",
            "greatest(part, other) AS high",
            "int(sign(part - other)) AS side",
        ]
        tiles_df = replicated_df.selectExpr(
            "leader", *tile_exprs, "node", "copies", "n_shingles", "tokens", "owned"
        )
        return tiles_df.groupBy("leader", "low", "high").applyInArrow(
            lambda tile: _join_tile(ratio, tile), LINK_SUMMARY_SCHEMA
        )

    # Every match includes an indexed set, so skip pairs of non-indexed sets, such as most that share boilerplate.
    memberships_df = _split_groups(
        _assign_groups(sets, ratio), ~F.col("indexed"), sets_per_part
    )
    small_groups_df = memberships_df.filter(~F.expr(_IN_LARGE_GROUP_EXPR))
    large_groups_df = memberships_df.filter(_IN_LARGE_GROUP_EXPR)
    if count_links or large_groups_df.isEmpty():
        return join_parts(memberships_df, F.expr(_ALL_PARTS_EXPR))

    large_groups_df = checkpoint_and_cleanup(large_groups_df)
    first_pass_df = small_groups_df.unionByName(
        _split_groups(
            large_groups_df, F.lit(False), min(sets_per_part, _SETS_PER_NEIGHBOURHOOD)
        )
    )
    initial_links_df = checkpoint_and_cleanup(
        join_parts(
            first_pass_df,
            F.expr(
                f"if({_IN_LARGE_GROUP_EXPR}, {_ADJACENT_PARTS_EXPR}, {_ALL_PARTS_EXPR})"
            ),
        )
    )
    second_pass_df = _split_groups(
        _add_dominant_component(large_groups_df, initial_links_df),
        F.expr("(component = bulk) IS TRUE"),
        sets_per_part,
    )
    return initial_links_df.union(join_parts(second_pass_df, F.expr(_ALL_PARTS_EXPR)))


def _assign_groups(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return one row per set and group, with the token positions ``owned`` by the group's ``leader``."""
    tokens_df = sets.select(
        "node", "n_shingles", F.size("tokens").alias("listed"), F.posexplode("tokens")
    )
    suffix_length = F.col("listed") - F.col("pos")
    prefixes_df = tokens_df.filter(
        _meets_size_fraction(suffix_length, ratio)
    ).withColumnRenamed("col", "token")
    is_indexed = _meets_size_fraction(suffix_length, 2 * ratio / (1 + ratio))
    leaders_df = (
        prefixes_df.groupBy("token")
        .agg(
            F.min("node").alias("leader"),
            ((F.count("*") > 1) & F.bool_or(is_indexed)).alias("can_link"),
        )
        .filter("can_link")
    )
    grouped = lookup(prefixes_df, leaders_df, "token", "inner").groupBy(
        "node", "listed", "leader"
    )
    return checkpoint_and_cleanup(
        grouped.agg(
            F.collect_list("pos").alias("owned"), F.bool_or(is_indexed).alias("indexed")
        )
    )


def _split_groups(
    memberships_df: DataFrame, is_passive: Column, sets_per_part: int
) -> DataFrame:
    """Hash each set to a ``part`` of its group, dropping groups that contain only passive sets."""

    def count_parts(condition: Column) -> Column:
        weighted_size = F.sum(
            F.ceil(F.col("listed") / TOKENS_PER_SET) * condition.cast("int")
        )
        return F.least(F.ceil(weighted_size / sets_per_part), F.count_if(condition))

    memberships_df = memberships_df.select(
        "node", "listed", "leader", "owned", is_passive.alias("passive")
    )
    passive = F.col("passive")
    groups_df = memberships_df.groupBy("leader").agg(
        count_parts(~passive).alias("active_parts"),
        count_parts(passive).alias("passive_parts"),
    )
    part_expr = "if(passive, active_parts + pmod(xxhash64(node), passive_parts), pmod(xxhash64(node), active_parts))"
    return lookup(
        memberships_df, groups_df.filter("active_parts > 0"), "leader", "inner"
    ).withColumn("part", F.expr(part_expr))


def _add_dominant_component(
    memberships_df: DataFrame, summaries_df: DataFrame
) -> DataFrame:
    """Add each set's current ``component``, and the most common component in its group as ``bulk``."""
    components_df = connected_components(
        summaries_df.selectExpr("node AS a", "root AS b")
    )
    labelled_df = checkpoint_and_cleanup(
        memberships_df.join(components_df, "node", "left")
    )
    sizes_df = (
        labelled_df.filter("component IS NOT NULL")
        .groupBy("leader", "component")
        .count()
    )
    dominant_df = sizes_df.groupBy("leader").agg(
        F.max(F.struct("count", "component"))["component"].alias("bulk")
    )
    return checkpoint_and_cleanup(lookup(labelled_df, dominant_df, "leader"))


def _join_tile(ratio: Fraction, sets: pa.Table) -> pa.Table:
    sets = sets.sort_by([("n_shingles", "ascending"), ("node", "ascending")])
    nodes, copies, sizes, sides = (
        sets[name].to_numpy() for name in ("node", "copies", "n_shingles", "side")
    )
    tokens, offsets = from_lists(sets["tokens"])
    positions, position_offsets = from_lists(sets["owned"])
    owned_mask = np.zeros(len(tokens), bool)
    owned_mask[offsets[offsets_to_parent_indices(position_offsets)] + positions] = True

    link_counts = np.zeros(len(sets), np.int64)
    roots = np.arange(len(sets))
    for probe, matches in find_similar_sets(
        Tile(sizes, tokens.view(np.uint64), offsets, owned_mask, sides), ratio
    ):
        link_counts[probe] += copies[matches].sum()
        link_counts[matches] += copies[probe]
        merge_mask = np.zeros(len(sets), bool)
        merge_mask[roots[matches]] = True
        roots[merge_mask[roots]] = roots[probe]
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[roots[has_links]],
            "n_links": link_counts[has_links],
        }
    )
