"""Reports on calls, successful contacts and the resulting suppression periods."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duecall.functions.dates import (
    aging_bucket_number,
    date_of,
    days_overdue,
    interval,
    wall_clock,
)
from duecall.functions.text import tax_id
from duecall.operators.calls import (
    identified_calls,
    successful_calls,
    recent_successful_calls,
    suppressed_keys,
)
from duecall.operators.debts import collectable_debts
from duecall.operators.joins import lookup_join
from duecall.operators.periods import merge_periods
from duecall.rules import DEFAULT_RULES, Rules
from duecall.session import materialize
from duecall.sources.tables import Source, Tables


def suppression_list(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the documents suppressed by a recent successful call, with their expiry times."""
    return (
        recent_successful_calls(Tables(spark, source).interactions, rules)
        .groupBy("document_key")
        .agg(F.max("event_ts").alias("last_event_ts"))
        .withColumn("suppressed_until", F.col("last_event_ts") + interval(rules.pause))
    )


def suppression_misses(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find debtors not suppressed because a successful call's document has spaces or letters."""
    tables = Tables(spark, source)
    recent_calls = recent_successful_calls(tables.interactions, rules).withColumn(
        "tax_id", tax_id("document")
    )
    suppressed_ids = suppressed_keys(tables.interactions, rules).toDF("tax_id")
    malformed = recent_calls.where(F.col("tax_id") != F.col("document_key"))
    misses = (
        lookup_join(malformed, suppressed_ids, "tax_id", "left_anti")
        .groupBy("tax_id")
        .agg(
            F.max("event_ts").alias("last_event_ts"),
            F.sort_array(F.collect_set("document")).alias("spellings"),
        )
    )
    return lookup_join(
        _debts_with_tax_id(tables, rules).select("debtor_id", "tax_id"),
        misses,
        "tax_id",
    )


def suppression_periods(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each document's suppression history, with overlapping periods merged."""
    events = (
        successful_calls(Tables(spark, source).interactions, rules)
        .select("document_key", F.col("event_ts").alias("start_ts"))
        .distinct()
        .withColumns({"last_ts": F.col("start_ts"), "event_count": F.lit(1)})
    )
    return merge_periods(events, ["document_key"], rules.pause, ["event_count"]).select(
        "document_key",
        "start_ts",
        (F.col("last_ts") + interval(rules.pause)).alias("end_ts"),
        "event_count",
    )


def calls_during_suppression(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the calls made during a suppression period, per person and day.

    Successful calls on the same day are ignored because call lists are built once a day. Each
    call is compared only with the latest successful call before its date.
    """
    calls = identified_calls(Tables(spark, source).interactions, rules)
    calls = materialize(calls.withColumn("call_date", date_of("event_ts")))
    daily_keys = ["tax_id", "call_date"]
    prior_days_window = (
        Window.partitionBy("tax_id")
        .orderBy("call_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_success = (
        calls.groupBy(*daily_keys)
        .agg(F.max(F.when(F.col("reached"), F.col("event_ts"))).alias("reached_ts"))
        .withColumn("reached_ts", F.max("reached_ts").over(prior_days_window))
        .where(F.datediff("call_date", date_of("reached_ts")) <= rules.pause_days)
    )
    return (
        lookup_join(calls, last_success, daily_keys)
        .where(F.col("event_ts") <= F.col("reached_ts") + interval(rules.pause))
        .groupBy(*daily_keys)
        .agg(
            F.count("*").alias("breach_count"), F.max("reached_ts").alias("reached_ts")
        )
    )


def debtor_contact_history(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each overdue debtor's last call, last successful call and attempts since then."""
    tables = Tables(spark, source)
    past_interactions = tables.interactions.where(
        F.col("event_ts") < wall_clock(rules.as_of)
    )
    calls = materialize(identified_calls(past_interactions, rules))
    last_success = (
        calls.where("reached")
        .groupBy("tax_id")
        .agg(F.max("event_ts").alias("last_reached_ts"))
    )
    is_after_last_success = F.col("last_reached_ts").isNull() | (
        F.col("event_ts") > F.col("last_reached_ts")
    )
    history = (
        lookup_join(calls, last_success, "tax_id", "left")
        .groupBy("tax_id", "last_reached_ts")
        .agg(
            F.count("*").alias("call_count"),
            F.max(F.struct("event_ts", "result_id")).alias("last_call"),
            F.count_if(is_after_last_success).alias("calls_since"),
        )
    )
    return lookup_join(
        _debts_with_tax_id(tables, rules), history, "tax_id", "left"
    ).select(
        "debtor_id",
        F.coalesce("call_count", F.lit(0)).alias("call_count"),
        F.col("last_call.event_ts").alias("last_call_ts"),
        F.col("last_call.result_id").alias("last_result_id"),
        "last_reached_ts",
        F.coalesce("calls_since", F.lit(0)).alias("calls_since"),
    )


def campaign_reach_by_aging(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES, days: int = 30
) -> DataFrame:
    """Count cases called and reached in the last ``days`` days, per campaign and aging bucket."""
    tables = Tables(spark, source)
    recent_interactions = tables.interactions.where(
        (F.col("event_ts") >= wall_clock(rules.as_of - timedelta(days=days)))
        & (F.col("event_ts") < wall_clock(rules.as_of))
    )
    call_stats = (
        identified_calls(recent_interactions, rules)
        .groupBy("tax_id")
        .agg(F.count("*").alias("calls"), F.bool_or("reached").alias("reached"))
    )
    bucket = aging_bucket_number(
        days_overdue("oldest_due_ts", rules.as_of), rules.aging_bounds
    )
    return (
        lookup_join(
            _debts_with_tax_id(tables, rules, "campaign_id"),
            call_stats,
            "tax_id",
            "left",
        )
        .groupBy("campaign_id", bucket.alias("bucket_no"))
        .agg(
            F.count("*").alias("case_count"),
            F.count("calls").alias("called_count"),
            F.count_if("reached").alias("reached_count"),
            F.coalesce(F.sum("calls"), F.lit(0)).alias("call_count"),
        )
        .withColumn("reach_rate", F.try_divide("reached_count", "called_count"))
    )


def _debts_with_tax_id(tables: Tables, rules: Rules, *keys: str) -> DataFrame:
    debts = collectable_debts(tables.ledger, tables.persons, rules, *keys)
    return debts.withColumn("tax_id", tax_id("document"))
