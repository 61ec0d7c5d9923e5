"""Pre-load data quality checks for the user offers feed: constraint violations and dry-run results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import trim_excess_spaces
from rollbook.functions.times import to_utc_date
from rollbook.operators import constraints
from rollbook.operators.admission import BATCH, summarize_batches
from rollbook.operators.dry_run import DryRun
from rollbook.operators.profile import profile_columns
from rollbook.operators.spread import DataDistribution
from rollbook.sources.feeds import read_feed, deduplicate_feed
from rollbook.sources.tables import Location
from rollbook.specs import ID, ORD, MAX_TEXT_LENGTH, USERS, VISITS

MAX_INT32_ID = 2**31 - 1


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one violation for each null in an offer's required columns."""
    offers = read_feed(spark, data_dir, "user_offers")
    violations = constraints.find_violations(
        offers, USERS, [constraints.REQUIRED], keep=[ORD, BATCH]
    )
    return deduplicate_feed(violations.select(ORD, "column_name", BATCH, "rule"))


def check_lengths_and_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return length and range violations, with the offending length or value as ``measured``."""
    offers = read_feed(spark, data_dir, "user_offers")
    violations = constraints.find_violations(
        offers,
        USERS,
        [constraints.TOO_LONG, constraints.OUT_OF_RANGE],
        keep=[ORD, BATCH],
    )
    return deduplicate_feed(
        violations.select(ORD, "column_name", BATCH, "rule", "measured")
    )


def check_unique_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's email conflicts with earlier offers or stored users. Invalid offers are included."""
    # Emails that exceed the limit even after trimming would never be stored, so compare them untruncated.
    email = trim_excess_spaces(F.col("email"), MAX_TEXT_LENGTH)
    offers = read_feed(spark, data_dir, "user_offers").select(ORD, email.alias("email"))
    stored_users = read_feed(spark, data_dir, "stored_users")
    return constraints.find_key_collisions(
        offers, stored_users, "email", DataDistribution.of(offers, keys=["email"])
    )


def _dry_run(spark: SparkSession, data_dir: str) -> DryRun:
    return DryRun.of(
        read_feed(spark, data_dir, "user_offers"),
        read_feed(spark, data_dir, "stored_users"),
        USERS,
    )


def offer_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the user load and return each offer's outcome, allocated ID and resolved user ID."""
    return (
        _dry_run(spark, data_dir)
        .row_outcomes()
        .withColumnRenamed("holder_id", "user_id")
    )


def batch_verdicts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return ``load_log``, with each batch's dry-run commit status, ID range and insert count."""
    return Location(spark, location).record(
        "load_log", _dry_run(spark, data_dir).batch_outcomes()
    )


def batch_manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile batch row counts against the manifest and return mismatches, e.g. from a client crash."""
    offers = deduplicate_feed(
        read_feed(spark, data_dir, "user_offers").select(ORD, BATCH)
    )
    received_counts = offers.groupBy(BATCH).agg(F.count("*").alias("received_rows"))
    manifest = read_feed(spark, data_dir, "load_batches").withColumn(
        "announced", F.lit(True)
    )
    problem_expr = """
        CASE WHEN announced IS NULL THEN 'unannounced'
             WHEN declared_rows IS NULL THEN 'no_count'
             WHEN received_rows < declared_rows THEN 'short'
             WHEN received_rows > declared_rows THEN 'overfull' END AS problem"""
    return (
        manifest.join(received_counts, BATCH, "full")
        .fillna(0, ["received_rows"])
        .selectExpr(BATCH, "host", "declared_rows", "received_rows", problem_expr)
        .filter("problem IS NOT NULL")
    )


def load_health_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected batches and the valid offers they contain, by UTC day and client version."""
    batches = summarize_batches(read_feed(spark, data_dir, "user_offers"), USERS)
    return (
        batches.join(read_feed(spark, data_dir, "load_batches"), BATCH, "left")
        .groupBy(to_utc_date("load_time").alias("load_day"), "app_version")
        .agg(
            F.expr("count(*) AS batches"),
            F.expr("count_if(invalid_offers > 0) AS rejected_batches"),
            F.expr("sum(offers) AS offers"),
            F.expr("sum(invalid_offers) AS invalid_offers"),
            F.expr(
                "sum(if(invalid_offers > 0, offers - invalid_offers, 0)) AS valid_offers_lost"
            ),
        )
        .withColumn("reject_rate", F.expr("rejected_batches / batches"))
    )


def sequence_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many 32-bit serial IDs each table would have left after loading its pending input.

    IDs are 64-bit here, but a downstream database may use 32-bit columns.
    """
    batches = summarize_batches(read_feed(spark, data_dir, "user_offers"), USERS)
    runs = read_feed(spark, data_dir, "visit_runs").filter("host IS NOT NULL")

    def summarize_id_usage(
        table_name: str, feed_name: str, pending_counts: DataFrame
    ) -> DataFrame:
        stored_ids = read_feed(spark, data_dir, feed_name).select(ID)
        return stored_ids.unionByName(
            pending_counts.toDF("draws"), allowMissingColumns=True
        ).selectExpr(
            f"'{table_name}' AS table_name",
            "count(id) AS stored_rows",
            "coalesce(max(id), 0) AS highest_id",
            "coalesce(sum(draws), 0) AS pending_draws",
        )

    user_usage = summarize_id_usage(
        USERS.name,
        "stored_users",
        batches.filter("invalid_offers = 0").select("offers"),
    )
    visit_usage = summarize_id_usage(
        VISITS.name,
        "stored_visits",
        deduplicate_feed(runs.select(ORD)).select(F.lit(1)),
    )
    return user_usage.union(visit_usage).withColumn(
        "ids_left", F.expr(f"{MAX_INT32_ID} - highest_id - pending_draws")
    )


def offer_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, duplicates and lengths per offer column to assess which constraints the feed can satisfy."""
    columns = ["full_name", "email", "age"]
    offers = deduplicate_feed(
        read_feed(spark, data_dir, "user_offers").select(ORD, *columns)
    )
    return profile_columns(offers, columns).withColumnRenamed("rows", "offers")
