"""Forecast hourly counts using a linear trend with daily and weekly seasonality."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.literals import array_literal

HOURS_PER_WEEK = 168

_FIT_ITERATIONS = 30


@dataclass(frozen=True)
class WeeklySeasonalModel:
    """A linear trend with multiplicative hour-of-day and day-of-week seasonal factors.

    Hours are counted from the Unix epoch. The trend equals ``level`` at ``first_hour``, and ``slope`` is per hour.
    """

    first_hour: int
    level: float
    slope: float
    factors: list[float]
    average: float
    """The mean hourly count over the training period, used as the baseline forecast."""

    @classmethod
    def fit(
        cls, hourly_df: DataFrame, first_hour: int, end_hour: int
    ) -> WeeklySeasonalModel:
        """Fit the model to (``hour``, ``count``) rows from ``first_hour`` (inclusive) to ``end_hour`` (exclusive).

        Missing hours count as zero. Spark aggregates the history into five sums per hour of the week.
        The seasonal factors and the trend are then updated alternately to match the hour-of-day
        totals, the day-of-week totals and the drift over time.
        """
        num_hours = end_hour - first_hour
        sample_sizes, time_sums, squared_time_sums, count_sums, count_time_sums = (
            _compute_weekly_sums(hourly_df, first_hour, end_hour)
        )

        factors = np.ones((7, 24))
        level = 1.0
        scaled_slope = 0.0
        for _ in range(_FIT_ITERATIONS):
            for axis in (0, 1):
                expected = (
                    factors * (level * sample_sizes + scaled_slope * time_sums)
                ).sum(axis, keepdims=True)
                observed = count_sums.sum(axis, keepdims=True)
                factors = factors * np.divide(
                    observed, expected, out=np.ones_like(observed), where=expected > 0
                )
            normal_matrix = (
                factors
                * np.array([[sample_sizes, time_sums], [time_sums, squared_time_sums]])
            ).sum(axis=(2, 3))
            level, scaled_slope = np.linalg.lstsq(
                normal_matrix, [count_sums.sum(), count_time_sums.sum()], rcond=None
            )[0].tolist()
        return cls(
            first_hour,
            level,
            scaled_slope / num_hours,
            factors.ravel().tolist(),
            float(count_sums.sum()) / num_hours,
        )

    def predict(self, hour: Column) -> Column:
        """Return the predicted count for ``hour``, clamped to a minimum of zero."""
        factor = F.get(
            array_literal(self.factors, "double"),
            F.pmod(hour, HOURS_PER_WEEK).cast("int"),
        )
        return F.greatest(
            F.lit(0.0), factor * (self.level + self.slope * (hour - self.first_hour))
        )


def fill_missing_hours(
    hourly_df: DataFrame, first_hour: int, end_hour: int
) -> DataFrame:
    """Return one (``hour``, ``count``) row per hour in ``[first_hour, end_hour)``, filling gaps with zero."""
    calendar_df = hourly_df.sparkSession.range(first_hour, end_hour).toDF("hour")
    return calendar_df.join(
        hourly_df.filter(F.col("hour").between(first_hour, end_hour)), "hour", "left"
    ).fillna(0)


def _compute_weekly_sums(
    hourly_df: DataFrame, first_hour: int, end_hour: int
) -> np.ndarray:
    """Return five sums as 7x24 (day, hour) arrays. Time is scaled from 0 at ``first_hour`` to 1 at ``end_hour``."""
    aggregates = [
        "count(*)",
        "sum(time)",
        "sum(time * time)",
        "sum(count)",
        "sum(count * time)",
    ]
    # Integer sums do not depend on aggregation order, which keeps predictions deterministic.
    weekly_sums_df = (
        fill_missing_hours(hourly_df, first_hour, end_hour)
        .withColumn("time", (F.col("hour") - first_hour).cast("decimal(10)"))
        .groupBy(F.pmod("hour", HOURS_PER_WEEK))
        .agg(*map(F.expr, aggregates))
    )
    num_hours = end_hour - first_hour
    sums = np.zeros((len(aggregates), HOURS_PER_WEEK))
    for (
        hour_of_week,
        sample_size,
        time_sum,
        squared_time_sum,
        count_sum,
        count_time_sum,
    ) in weekly_sums_df.collect():
        sums[:, hour_of_week] = (
            sample_size,
            time_sum / num_hours,
            squared_time_sum / num_hours**2,
            count_sum,
            count_time_sum / num_hours,
        )
    return sums.reshape(-1, 7, 24)
