"""Streaming jobs that publish contacts to the dialer and process its responses."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duecall.delivery.outbox import Outbox
from duecall.delivery.payloads import json_batches
from duecall.delivery.transport import Dialer
from duecall.functions.dates import date_of, interval
from duecall.operators.calls import suppressed_keys, with_suppression_key
from duecall.operators.contacts import with_validation
from duecall.operators.joins import lookup_join, semi_join, with_membership_flag
from duecall.operators.ranking import with_running_sums
from duecall.operators.responses import (
    CONTACT_KEY,
    REJECTION_STATUSES,
    explode_contact_results,
    is_unavailable,
)
from duecall.rules import DEFAULT_RULES, Rules
from duecall.session import materialize, resolve_output_dir
from duecall.sources.stored import KeyedTable, StoredTable
from duecall.sources.tables import Source, Tables
from duecall.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    accumulate_counts,
    for_each_batch,
)


def stream_contact_publish(
    spark: SparkSession,
    source: Source,
    dialer: Dialer,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upload contacts as they are queued, quarantining invalid and suppressed ones.

    Returns the sent, rejected and suppressed counts per list; rejected and suppressed contacts
    are written to the job's ``quarantine`` table. On each start, the job reloads the suppression
    list and retries batches that failed during an outage, using the same idempotency keys.
    """
    tables = Tables(spark, source)
    job_dir = f"{resolve_output_dir(spark, output_dir)}/contact_stream"
    outbox = Outbox(spark, job_dir, "stream")
    quarantine = StoredTable(spark, f"{job_dir}/quarantine")
    suppressions = suppressed_keys(tables.interactions, rules).where(
        F.col("document_key") != ""
    )
    suppressions = materialize(suppressions)

    def build_quarantine_rows(contacts: DataFrame) -> DataFrame:
        keyed = with_suppression_key(contacts)
        matched_keys = semi_join(suppressions, keyed, ["document_key"])
        flagged = with_membership_flag(keyed, matched_keys, "document_key", "paused")
        reason = F.coalesce("reason", F.when(F.col("paused"), "suppressed"))
        classified = flagged.withColumn("reason", reason).drop("document_key", "paused")
        return classified.dropna(subset="reason")

    def process_batch(contacts: DataFrame, label: str) -> None:
        quarantined = quarantine.append_once(
            label, lambda: build_quarantine_rows(contacts)
        )
        if not outbox.requests.exists(label):
            # Use the stored quarantine rows so a replay with newer suppressions loses no contacts.
            eligible = contacts.join(quarantined, "contact_id", "left_anti")
            outbox.queue(json_batches(eligible, dialer.batch_size), label)
        outbox.send(dialer, label)

    if outbox.requests.exists():
        outbox.send(dialer)
    queued = with_validation(tables.stream("contacts", pace.files_per_batch))
    for_each_batch(queued, process_batch, job_dir, pace)

    sent = outbox.results().select("mailing_id", F.array_size("item_ids").alias("sent"))
    return (
        sent.unionByName(
            quarantine.read().select("mailing_id", "reason"), allowMissingColumns=True
        )
        .groupBy("mailing_id")
        .agg(
            F.coalesce(F.sum("sent"), F.lit(0)).alias("sent_count"),
            F.count_if(F.col("reason") != "suppressed").alias("rejected_count"),
            F.count_if(F.col("reason") == "suppressed").alias("suppressed_count"),
        )
    )


def stream_dialer_health(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    window: str = "15 minutes",
    slide: str = "5 minutes",
    min_attempts: int = 5,
) -> DataFrame:
    """Monitor dialer responses over sliding windows and flag high failure or throttling rates.

    ``alert`` is set for a window and operation with at least ``min_attempts`` attempts, more than
    half of which failed or were throttled. Responses are deduplicated by ``response_id``.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/dialer_health"
    attempt_log = StoredTable(spark, f"{job_dir}/attempts", "sent_date")
    window_counts = KeyedTable(
        spark, f"{job_dir}/windows", ["window_start", "operation"]
    )
    is_throttled = F.col("status_code").isin(*REJECTION_STATUSES["rate_limited"])
    error_count = F.col("failed_count") + F.col("throttled_count")
    alert = (F.col("attempt_count") >= min_attempts) & (
        2 * error_count > F.col("attempt_count")
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        counts = (
            attempt_log.append_once(
                label, lambda: attempt_log.unseen(batch, ["response_id"])
            )
            .groupBy(
                F.window("sent_ts", window, slide)["start"].alias("window_start"),
                "operation",
            )
            .agg(
                F.count("*").alias("attempt_count"),
                F.count_if(is_unavailable()).alias("failed_count"),
                F.count_if(is_throttled).alias("throttled_count"),
            )
        )
        accumulate_counts(window_counts, counts, label, {"alert": alert})

    responses = Tables(spark, source).stream("responses", pace.files_per_batch)
    attempts = responses.select(
        "response_id",
        "operation",
        "status_code",
        "sent_ts",
        date_of("sent_ts").alias("sent_date"),
    )
    for_each_batch(attempts, process_batch, job_dir, pace)
    return window_counts.read()


def stream_upload_acknowledgements(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    patience_minutes: int = 60,
) -> DataFrame:
    """Match queued contacts to dialer responses and flag those that timed out.

    Either side may arrive first. A contact stays ``timed_out`` until a response is ingested that
    was sent within ``patience_minutes`` of its queue time, however late that response arrives.
    """
    tables = Tables(spark, source)
    job_dir = f"{resolve_output_dir(spark, output_dir)}/upload_acknowledgements"
    events = StoredTable(spark, f"{job_dir}/events", "event_date")
    outcomes = KeyedTable(spark, f"{job_dir}/verdicts", ["contact_id"])
    timeout = timedelta(minutes=patience_minutes)
    is_contact = F.col("contact_id").isNotNull()

    def process_batch(batch: DataFrame, label: str) -> None:
        new_events = events.append_once(label, lambda: batch)
        # New events can change the outcomes of contacts queued up to one timeout earlier, and
        # recomputing those outcomes requires the responses sent up to one timeout later.
        contact_dates = _dates_between(
            new_events, F.col("event_ts") - interval(timeout), "event_ts"
        )
        day_end = F.date_add("event_date", 1).cast("timestamp_ntz")
        response_dates = _dates_between(
            contact_dates, "event_date", day_end + interval(timeout)
        )
        candidates = events.read_dates(contact_dates).where(is_contact)
        candidates = candidates.union(
            events.read_dates(response_dates).where(~is_contact)
        )
        affected_events = semi_join(candidates, new_events, CONTACT_KEY)
        outcomes.upsert(
            _match_first_responses(materialize(affected_events), timeout), label=label
        )

    contacts = tables.stream("contacts", pace.files_per_batch).select(
        *CONTACT_KEY, F.col("queued_ts").alias("event_ts"), "contact_id"
    )
    responses = explode_contact_results(
        tables.stream("responses", pace.files_per_batch)
    ).select(*CONTACT_KEY, F.col("sent_ts").alias("event_ts"), "response_id", "outcome")
    combined = contacts.unionByName(responses, allowMissingColumns=True).dropna(
        subset=CONTACT_KEY
    )
    for_each_batch(
        combined.withColumn("event_date", date_of("event_ts")),
        process_batch,
        job_dir,
        pace,
    )
    return outcomes.read()


def _dates_between(df: DataFrame, start: Column | str, end: Column | str) -> DataFrame:
    dates = F.explode(F.sequence(date_of(start), date_of(end)))
    return df.select(dates.alias("event_date")).distinct()


def _match_first_responses(events: DataFrame, timeout: timedelta) -> DataFrame:
    """Match each contact in ``events`` to the first response at or after its timestamp.

    Responses are numbered in event-time order. A contact preceded by n responses joins to response
    n + 1, which avoids a many-to-many join on keys with many contacts and many responses.
    """
    is_response = F.col("contact_id").isNull()
    order_by = ["event_ts", F.asc_nulls_first("response_id"), "outcome"]
    numbered = with_running_sums(
        events, CONTACT_KEY, order_by, {"seen": is_response.cast("int")}
    )
    responses = numbered.where(is_response).select(
        *CONTACT_KEY,
        (F.col("seen") - 1).alias("seen"),
        F.struct("outcome", "event_ts").alias("next"),
    )
    within_timeout = F.col("next.event_ts") <= F.col("event_ts") + interval(timeout)
    return lookup_join(
        numbered.where(~is_response), responses, [*CONTACT_KEY, "seen"], "left"
    ).select(
        "contact_id",
        "mailing_id",
        F.when(within_timeout, F.col("next.outcome"))
        .otherwise("timed_out")
        .alias("outcome"),
        F.when(within_timeout, F.col("next.event_ts")).alias("answered_ts"),
    )
