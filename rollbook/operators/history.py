"""Build a per-key version history (SCD Type 2) from a feed of repeated values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.spread import RANGE, DataDistribution
from rollbook.session import materialize
from rollbook.specs import ORD


def build_version_history(
    entries_df: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    distribution: DataDistribution,
) -> DataFrame:
    """Collapse each key's consecutive entries, ordered by ``ord``, with equal ``tracked_columns`` into one version.

    A key may have one entry with a null ``ord``: its initial state, which sorts first and is not
    counted. Entries with the same ``ord`` count once. Returns ``key``, ``version_no``, the tracked
    columns, ``from_ord``, ``to_ord`` (the start of the next version) and ``entries``.

    To limit skew, hot keys are range-partitioned by ``ord`` and their partial histories merged afterwards.
    """
    entries_df = entries_df.select(key, ORD, F.struct(*tracked_columns).alias("state"))
    if distribution.has_hot_copies:
        entries_df = entries_df.distinct()
    tagged_df = distribution.tag(entries_df).withColumn(
        RANGE, F.expr(f"if({distribution.is_hot(key)}, {RANGE}, 0)")
    )
    versions_df = _build_slice_versions(tagged_df, key)
    if distribution.hot[key]:
        versions_df = materialize(versions_df)
        is_hot = F.expr(distribution.is_hot(key))
        versions_df = versions_df.filter(~is_hot).unionByName(
            _merge_slice_versions(versions_df.filter(is_hot), key)
        )
    return versions_df.select(
        key, "version_no", "state.*", "from_ord", "to_ord", "entries"
    )


def _build_slice_versions(entries_df: DataFrame, key: str) -> DataFrame:
    window = Window.partitionBy(key, RANGE).orderBy(ORD)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes_df = (
        entries_df.withColumns(
            {
                "place": F.dense_rank().over(window),
                "previous": F.lag("state").over(window),
            }
        )
        .withColumn("places", F.max("place").over(unbounded_window))
        .filter("NOT state <=> previous")
    )
    run_length = F.coalesce(F.lead("place").over(window), F.col("places") + 1) - F.col(
        "place"
    )
    return changes_df.select(
        key,
        RANGE,
        "state",
        F.row_number().over(window).cast("bigint").alias("version_no"),
        F.col(ORD).alias("from_ord"),
        F.lead(ORD).over(window).alias("to_ord"),
        (run_length - F.isnull(ORD).cast("bigint")).alias("entries"),
    )


def _merge_slice_versions(versions_df: DataFrame, key: str) -> DataFrame:
    """Merge each key's per-range histories, combining versions that continue across a range boundary."""
    window = Window.partitionBy(key).orderBy(RANGE)
    last_version_window = Window.partitionBy(key, "tail_no")
    boundaries_df = (
        versions_df.groupBy(key, RANGE)
        .agg(
            F.expr("count(*) AS versions"),
            F.expr(
                "min_by(struct(state, from_ord, to_ord, entries), version_no) AS head"
            ),
            F.expr("max_by(state, version_no) AS tail"),
        )
        .withColumn(
            "continues", F.col("head.state").eqNullSafe(F.lag("tail").over(window))
        )
        .withColumns(
            {
                "tail_no": F.sum(F.expr("versions - int(continues)")).over(window),
                "more_entries": F.lead(
                    F.expr("if(continues, head.entries, 0)"), default=0
                ).over(window),
                "next_start": F.lead(
                    F.expr("if(continues, head.to_ord, head.from_ord)")
                ).over(window),
            }
        )
        .select(
            key,
            RANGE,
            "continues",
            F.expr("tail_no - versions AS versions_before"),
            F.sum("more_entries").over(last_version_window).alias("tail_entries"),
            F.min("next_start").over(last_version_window).alias("tail_end"),
        )
    )
    return (
        versions_df.join(boundaries_df, [key, RANGE])
        .filter("version_no > 1 OR NOT continues")
        .withColumns(
            {
                "version_no": F.expr("version_no + versions_before"),
                "entries": F.expr("entries + if(to_ord IS NULL, tail_entries, 0)"),
                "to_ord": F.expr("coalesce(to_ord, tail_end)"),
            }
        )
        .select(*versions_df.columns)
    )
