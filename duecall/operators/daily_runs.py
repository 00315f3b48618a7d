"""Build campaign lists for multiple days from a single read of the sources.

Each run uses the as-of time of day and includes only interactions logged by then. Most rows are
identical across days, so each row is built once with an array of its dates in ``listed_on``.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecall.functions.arrays import empty_if_null
from duecall.functions.dates import date_of, interval, wall_clock
from duecall.operators.call_lists import (
    CAMPAIGN_ROW_KEY,
    campaign_positions,
    build_list_rows,
)
from duecall.operators.calls import recent_successful_calls, with_suppression_key
from duecall.operators.debts import eligible_debtors
from duecall.operators.joins import lookup_join
from duecall.rules import Rules
from duecall.sources.tables import Tables


def daily_rows(tables: Tables, rules: Rules, run_dates: Sequence[date]) -> DataFrame:
    """Return the distinct list rows for ``run_dates``, without phones."""
    positions, debtors = _positions_and_debtors(tables, rules, run_dates)
    # An overdue debt stays overdue, so the date array that starts earliest contains all the others.
    grouped = lookup_join(positions, debtors, "debtor_id").groupBy(
        *CAMPAIGN_ROW_KEY, "paused_on"
    )
    return _with_listed_on(grouped.agg(F.min("overdue_on").alias("overdue_on")))


def daily_lists(tables: Tables, rules: Rules, run_dates: Sequence[date]) -> DataFrame:
    """Return the list rows for ``run_dates`` with their ``phone_list``.

    The set of duplicate debtors sharing a row can vary by day, so they get one row per day.
    """
    positions, debtors = _positions_and_debtors(tables, rules, run_dates)
    single_days = F.explode(F.transform("overdue_on", lambda day: F.array(day)))
    daily_positions = positions.withColumn("overdue_on", single_days)
    return _with_listed_on(
        build_list_rows(positions, debtors, tables.phones, daily_positions)
    )


def _positions_and_debtors(
    tables: Tables, rules: Rules, run_dates: Sequence[date]
) -> tuple[DataFrame, DataFrame]:
    """Return positions with their ``overdue_on`` dates and debtors with ``paused_on`` dates."""
    run_times = [
        datetime.combine(day, rules.as_of.time()) for day in sorted(set(run_dates))
    ]
    run_ts_array = F.array(*map(wall_clock, run_times))
    overdue_runs = F.filter(run_ts_array, lambda ts: F.col("oldest_due_ts") < ts)
    positions = campaign_positions(tables, replace(rules, as_of=run_times[-1]))
    positions = positions.withColumn("overdue_on", F.transform(overdue_runs, date_of))

    run_ts = F.col("run_ts")
    suppressed_dates = (
        recent_successful_calls(tables.interactions, replace(rules, as_of=run_times[0]))
        .withColumn("run_ts", F.explode(run_ts_array))
        .where(F.col("logged_ts") <= run_ts)
        .where(F.col("event_ts") >= run_ts - interval(rules.pause))
        .groupBy("document_key")
        .agg(F.sort_array(F.collect_set(date_of(run_ts))).alias("paused_on"))
    )
    eligible = with_suppression_key(
        eligible_debtors(tables.persons, tables.ledger, rules)
    )
    debtors = lookup_join(
        eligible, suppressed_dates, "document_key", "left", match_nulls=True
    )
    return positions.drop("oldest_due_ts"), debtors.drop("document_key")


def _with_listed_on(df: DataFrame) -> DataFrame:
    listed_on = F.array_except("overdue_on", empty_if_null("paused_on"))
    return df.withColumn("listed_on", listed_on).drop("overdue_on", "paused_on")
