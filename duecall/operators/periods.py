"""Sessionize closely spaced events into continuous periods."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecall.functions.dates import interval, slot_number


def merge_periods(
    periods_df: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's periods that overlap or are at most ``max_gap`` apart, summing ``sum_cols``.

    A period runs from ``start_ts`` to ``last_ts``; for a single event the two are equal.

    Periods that start in the same time slot of width ``max_gap`` always merge, so they are
    pre-aggregated to one row per slot. Each window partition is then bounded by the number of
    slots in the time range, regardless of how many events the key has.
    """
    aggregations = [
        F.min("start_ts").alias("start_ts"),
        F.max("last_ts").alias("last_ts"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    window = Window.partitionBy(*keys).orderBy("slot")
    prev_max_ts = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods_df.groupBy(*keys, slot_number(F.col("start_ts"), max_gap).alias("slot"))
        .agg(*aggregations)
        .withColumn(
            "follows_break", F.col("start_ts") > prev_max_ts + interval(max_gap)
        )
        .withColumn("period_no", F.count_if("follows_break").over(window))
        .groupBy(*keys, "period_no")
        .agg(*aggregations)
        .drop("period_no")
    )
