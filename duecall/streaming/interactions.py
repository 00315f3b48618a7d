"""Streaming jobs over the interaction log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecall.functions.dates import (
    date_of,
    interval,
    slot_number,
    slot_start,
    wall_clock,
)
from duecall.functions.text import document_key, tax_id
from duecall.operators.call_lists import (
    CAMPAIGN_ROW_KEY,
    callable_debtors,
    campaign_positions,
)
from duecall.operators.calls import (
    CALL_KEY,
    is_reached,
    successful_calls,
    recent_successful_calls,
    with_suppression_key,
)
from duecall.operators.joins import broadcast_if_small, lookup_join
from duecall.operators.periods import merge_periods
from duecall.rules import DEFAULT_RULES, Rules
from duecall.session import materialize, resolve_output_dir
from duecall.sources.stored import KeyedTable, StoredTable
from duecall.sources.tables import Source, Tables
from duecall.streaming.runner import AVAILABLE_NOW, Pace, for_each_batch


def stream_interaction_ingest(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest the interaction log into a deduplicated, date-partitioned table of calls.

    Late rows are never dropped. Rows with a null ``event_ts`` go to the job's ``quarantine`` table.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/interaction_ingest"
    calls = StoredTable(spark, f"{job_dir}/calls", "event_date")
    quarantine = StoredTable(spark, f"{job_dir}/quarantine")

    def process_batch(batch: DataFrame, label: str) -> None:
        quarantine.append_once(label, lambda: batch.where(F.col("event_ts").isNull()))
        _append_new_calls(calls, batch, label)

    interactions = Tables(spark, source).stream("interactions", pace.files_per_batch)
    for_each_batch(interactions, process_batch, job_dir, pace)
    return calls.read()


def stream_suppression_list(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the do-not-call table: latest successful call and expiry time per document."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/suppression_list"
    suppressions = KeyedTable(spark, f"{job_dir}/pauses", ["document_key"])
    latest_calls = (
        successful_calls(
            Tables(spark, source).stream("interactions", pace.files_per_batch), rules
        )
        .groupBy("document_key")
        .agg(F.max(F.struct("event_ts", "result_id")).alias("reach"))
        .select(
            "document_key",
            F.col("reach.event_ts").alias("last_event_ts"),
            F.col("reach.result_id").alias("last_result_id"),
            (F.col("reach.event_ts") + interval(rules.pause)).alias("suppressed_until"),
        )
    )
    for_each_batch(
        latest_calls,
        lambda batch, label: suppressions.upsert(batch, label=label),
        job_dir,
        pace,
    )
    is_suppressed = F.col("suppressed_until") >= wall_clock(rules.as_of)
    return suppressions.read().withColumn("is_suppressed", is_suppressed)


def stream_list_removals(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Emit call list removals for debtors with a successful call logged after the as-of time.

    The day's lists are snapshotted when the job first starts. ``row_count`` is the number of rows
    to remove from a list, and ``first_logged_ts`` is when the first such call was logged.
    """
    tables = Tables(spark, source)
    job_dir = (
        f"{resolve_output_dir(spark, output_dir)}/list_removals/{rules.as_of.date()}"
    )
    removals = KeyedTable(spark, f"{job_dir}/removals", ["campanha", "document"])

    def build_list_snapshot() -> DataFrame:
        known_at_start = F.col("logged_ts") <= wall_clock(rules.as_of)
        as_of_tables = tables.replacing(
            interactions=tables.interactions.where(known_at_start)
        )
        positions = campaign_positions(tables, rules)
        debtors = callable_debtors(as_of_tables, rules)
        list_rows = (
            lookup_join(positions, debtors, "debtor_id")
            .select(*CAMPAIGN_ROW_KEY)
            .distinct()
        )
        row_counts = list_rows.groupBy(*removals.key).agg(
            F.count("*").alias("row_count")
        )
        return with_suppression_key(row_counts)

    snapshot = StoredTable(spark, f"{job_dir}/lists").append_once(
        "built", build_list_snapshot
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        matched = lookup_join(
            snapshot, broadcast_if_small(batch), "document_key", match_nulls=True
        )
        removals.upsert(matched.drop("document_key"), label=label)

    interactions = tables.stream("interactions", pace.files_per_batch)
    first_successful_calls = (
        recent_successful_calls(
            interactions.where(F.col("logged_ts") > wall_clock(rules.as_of)), rules
        )
        .groupBy("document_key")
        .agg(F.min("logged_ts").alias("first_logged_ts"))
    )
    for_each_batch(first_successful_calls, process_batch, job_dir, pace)
    return removals.read()


def stream_hourly_results(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    late_hours: int = 24,
) -> DataFrame:
    """Count call results per hour, counting rows logged over ``late_hours`` late separately."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/hourly_results"
    counts = KeyedTable(spark, f"{job_dir}/counts", ["hour_start", "result_id"])
    hour = timedelta(hours=1)
    hour_start = slot_start(slot_number(F.col("event_ts"), hour), hour)
    is_late = F.col("logged_ts") > F.col("event_ts") + interval(late_hours * hour)
    hourly = (
        Tables(spark, source)
        .stream("interactions", pace.files_per_batch)
        .dropna(subset="event_ts")
        .groupBy(
            hour_start.alias("hour_start"),
            "result_id",
            is_reached(rules).alias("is_reached"),
        )
        .agg(
            F.count_if(~is_late).alias("on_time_count"),
            F.count_if(is_late).alias("late_count"),
        )
    )
    for_each_batch(
        hourly, lambda batch, label: counts.upsert(batch, label=label), job_dir, pace
    )
    return counts.read()


def stream_call_sessions(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize call attempts per person to detect over-dialing.

    A gap of more than ``gap_minutes`` ends a session. New calls are merged with the same person's
    existing sessions, so a late-arriving call can extend a session or merge two.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/call_sessions"
    calls = StoredTable(spark, f"{job_dir}/calls", "event_date")
    sessions = KeyedTable(
        spark, f"{job_dir}/sessions", ["tax_id", "start_ts", "last_ts"]
    )
    gap = timedelta(minutes=gap_minutes)

    def process_batch(batch: DataFrame, label: str) -> None:
        new_calls = _append_new_calls(calls, batch, label)
        periods = new_calls.select(
            tax_id("document").alias("tax_id"),
            F.col("event_ts").alias("start_ts"),
            F.col("event_ts").alias("last_ts"),
            F.lit(1).alias("call_count"),
            is_reached(rules).cast("int").alias("reached_count"),
        )
        affected_sessions = None
        if sessions.exists() and (
            min_event_ts := new_calls.agg(F.min("event_ts")).first()[0]
        ):
            is_merge_candidate = F.col("last_ts") >= wall_clock(
                min_event_ts
            ) - interval(gap)
            affected_sessions = materialize(
                sessions.read(periods.select("tax_id"), is_merge_candidate)
            )
            periods = periods.unionByName(affected_sessions)
        merged = merge_periods(
            periods, ["tax_id"], gap, ["call_count", "reached_count"]
        )
        sessions.upsert(merged, cleared=affected_sessions, label=label)

    interactions = Tables(spark, source).stream("interactions", pace.files_per_batch)
    calls_with_tax_id = interactions.where(tax_id("document").isNotNull()).select(
        *CALL_KEY
    )
    for_each_batch(calls_with_tax_id, process_batch, job_dir, pace)
    return sessions.read()


def _append_new_calls(calls: StoredTable, batch: DataFrame, label: str) -> DataFrame:
    """Deduplicate ``batch`` against ``calls``, then append and return the new calls."""
    valid_calls = batch.dropna(subset="event_ts").select(
        *CALL_KEY,
        document_key("document").alias("document_key"),
        date_of("event_ts").alias("event_date"),
    )
    return calls.append_once(label, lambda: calls.unseen(valid_calls, CALL_KEY))
