"""Daily and hourly reports on table growth and client activity."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.captions import LATEST_VISITS_LIMIT
from rollbook.functions.times import to_epoch_hour, from_epoch_hour, to_utc_date
from rollbook.operators.forecast import (
    HOURS_PER_WEEK,
    WeeklySeasonalModel,
    fill_missing_hours,
)
from rollbook.operators.spread import SORT_KEY, DataDistribution
from rollbook.session import materialize_with_metric
from rollbook.sources.feeds import read_feed, deduplicate_feed
from rollbook.specs import ORD

log = logging.getLogger(__name__)


def daily_table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new and cumulative user and visit counts for every UTC day from the first stored row to the last."""

    def read_creation_dates(feed: str, is_user: bool) -> DataFrame:
        return (
            read_feed(spark, data_dir, feed)
            .select(to_utc_date("created_at"), F.lit(is_user))
            .toDF("day", "is_user")
        )

    # This unpartitioned window processes only one row per day, regardless of table size.
    day_window = Window.orderBy("day")
    return (
        read_creation_dates("stored_users", True)
        .union(read_creation_dates("stored_visits", False))
        .groupBy("day")
        .agg(
            F.expr("count_if(is_user) AS users"),
            F.expr("count_if(NOT is_user) AS visits"),
        )
        .withColumns(
            {
                "total_users": F.sum("users").over(day_window),
                "total_visits": F.sum("visits").over(day_window),
                "next_day": F.lead("day").over(day_window),
            }
        )
        .withColumn(
            "report_day", F.expr("explode(sequence(day, coalesce(next_day - 1, day)))")
        )
        .selectExpr(
            "report_day",
            "if(report_day = day, users, 0) AS new_users",
            "total_users",
            "if(report_day = day, visits, 0) AS new_visits",
            "total_visits",
        )
    )


def host_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client host's run count, first and last seen times, and latest version and runs by ``ord``."""
    runs = read_feed(spark, data_dir, "visit_runs").filter("host IS NOT NULL")
    distribution = DataDistribution.of(runs, [ORD], ["host"])
    runs = deduplicate_feed(
        distribution.gather(
            runs.select(ORD, "host", "app_version", "received_at"), "host"
        )
    )
    # Pre-aggregate within each bucket. Only hot hosts span multiple buckets and have partial aggregates to merge.
    partial_aggs = runs.groupBy("host", SORT_KEY).agg(
        F.count("*").alias("runs"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        F.collect_set(to_utc_date("received_at")).alias("days"),
        F.max_by("app_version", ORD).alias("version"),
        _latest_ords(F.collect_list(ORD)).alias("ords"),
    )
    return partial_aggs.groupBy("host").agg(
        F.sum("runs").alias("runs"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.size(F.array_distinct(F.flatten(F.collect_list("days"))))
        .cast("bigint")
        .alias("active_days"),
        F.max_by("version", F.array_max("ords")).alias("latest_version"),
        _latest_ords(F.flatten(F.collect_list("ords"))).alias("latest_ords"),
    )


def _latest_ords(ords: Column) -> Column:
    return F.slice(F.sort_array(ords, asc=False), 1, LATEST_VISITS_LIMIT)


def version_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs, hosts and hosts new to the version, per UTC day and client version.

    Shows how quickly a release is adopted and whether an old version is still in use.
    """
    runs = read_feed(spark, data_dir, "visit_runs").filter("host IS NOT NULL")
    dated_runs = deduplicate_feed(
        runs.select(
            ORD, "host", "app_version", to_utc_date("received_at").alias("visit_day")
        )
    )
    # Each window partition has only one row per day, regardless of the host's run count.
    first_day = F.min("visit_day").over(Window.partitionBy("host", "app_version"))
    return (
        dated_runs.groupBy("host", "app_version", "visit_day")
        .agg(F.count("*").alias("runs"))
        .withColumn("is_first_day", F.col("visit_day") == first_day)
        .groupBy("visit_day", "app_version")
        .agg(
            F.sum("runs").alias("runs"),
            F.count("*").alias("hosts"),
            F.count_if("is_first_day").alias("new_hosts"),
        )
    )


def visit_volume_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 2 * HOURS_PER_WEEK
) -> DataFrame:
    """Forecast hourly visits for the log's last ``horizon`` hours, training on the preceding hours.

    Returns each holdout hour with its actual and predicted count, or no rows if the training period is
    shorter than the horizon. Logs the mean squared error of the model and of a training-mean baseline.
    """
    runs = read_feed(spark, data_dir, "visit_runs").filter("host IS NOT NULL")
    hourly = (
        deduplicate_feed(runs.select(ORD, to_epoch_hour("received_at").alias("hour")))
        .groupBy("hour")
        .count()
    )
    hourly, (start, end) = materialize_with_metric(
        hourly, F.expr("array(min(hour), max(hour) + 1)")
    )
    if start is None or end - start < 2 * horizon:
        return spark.range(0).selectExpr(
            "timestamp_seconds(id) AS hour_start", "id AS actual", "0D AS predicted"
        )

    split_hour = end - horizon
    model = WeeklySeasonalModel.fit(hourly, start, split_hour)
    holdout = fill_missing_hours(hourly, split_hour, end).select(
        from_epoch_hour(F.col("hour")).alias("hour_start"),
        F.col("count").alias("actual"),
        model.predict(F.col("hour")).alias("predicted"),
    )
    errors = holdout.selectExpr(
        "avg(pow(actual - predicted, 2))", f"avg(pow(actual - {model.average}D, 2))"
    ).first()
    log.info(
        "Held-out mean squared error: %.3f; of the training average: %.3f", *errors
    )
    return holdout
