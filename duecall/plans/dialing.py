"""Jobs on the dialer's call log: dead number cleanup, yield by list weight and capacity usage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecall.functions.dates import date_of, wall_clock
from duecall.functions.phones import full_phone, is_dialable
from duecall.functions.text import digits_only
from duecall.operators.dialer_calls import dead_numbers, is_answered
from duecall.operators.joins import broadcast_if_small, lookup_join
from duecall.operators.phones import distinct_person_phones, is_usable
from duecall.operators.ranking import with_row_number, with_running_sums
from duecall.operators.responses import (
    created_lists,
    classify_outcome,
    latest_registrations,
    weight_requests,
)
from duecall.rules import DEFAULT_RULES, Rules
from duecall.session import materialize, resolve_output_dir
from duecall.sources.stored import StoredTable
from duecall.sources.tables import Source, Tables


def retire_dead_numbers(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Deactivate stored phone numbers that the dialer repeatedly reports as invalid.

    A number is dead once it has been invalid on two dates since it was last answered. The full
    updated table overwrites ``phones`` under ``output_dir`` and can be used as a source for the
    call lists. Returns one row per person and dead number, with the updated row count, the
    invalid call count and the person's remaining dialable number count (``numbers_left``).
    """
    tables = Tables(spark, source)
    raw_phone = full_phone("area_code", "number")
    is_in_use = F.col("person_id").isNotNull() & is_usable() & is_dialable(raw_phone)
    normalized_phones = tables.phones.withColumn(
        "phone", F.when(is_in_use, digits_only(raw_phone))
    )
    dead_phones = broadcast_if_small(dead_numbers(tables.dialer_calls))
    flagged_phones = lookup_join(normalized_phones, dead_phones, "phone", "left")
    is_dead = F.col("strike_count").isNotNull()
    updated_phones = flagged_phones.withColumn(
        "is_inactive", F.when(is_dead, 1).otherwise(F.col("is_inactive"))
    )
    table = StoredTable(spark, f"{resolve_output_dir(spark, output_dir)}/phones")
    remaining_by_person = distinct_person_phones(
        table.replace(updated_phones.select(*tables.phones.columns))
    ).groupBy("person_id")
    strike_columns = ["strike_count", "last_strike_ts"]
    numbers_left = F.coalesce("count", F.lit(0)).alias("numbers_left")
    return (
        flagged_phones.where(is_dead)
        .groupBy("person_id", "phone", *strike_columns)
        .agg(F.count("*").alias("row_count"))
        .join(remaining_by_person.count(), "person_id", "left")
        .select("person_id", "phone", "row_count", *strike_columns, numbers_left)
    )


def weight_yield(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count dialed and answered calls per dialer list and weight period.

    Returns one row per period of constant weight, ``[valid_from, valid_to)``, up to the as-of
    time. Calls before a list's first weight form a period with a null start and weight.
    """
    tables = Tables(spark, source)
    as_of_ts = wall_clock(rules.as_of)
    periods = materialize(_weight_periods(tables.responses, rules.as_of))
    calls = (
        tables.dialer_calls.where(
            F.col("mailing_id").isNotNull() & (F.col("dialed_ts") < as_of_ts)
        )
        .select("call_id", "mailing_id", "dialed_ts", is_answered().alias("answered"))
        .distinct()
        .drop("call_id")
    )
    # A call's period number is the running count of period starts up to its timestamp.
    period_starts = periods.select("mailing_id", "valid_from", F.lit(None))
    start_flags = {"period_no": F.col("answered").isNull().cast("long")}
    events = materialize(calls.union(period_starts))
    period_keys = ["mailing_id", "period_no"]
    call_counts = (
        with_running_sums(
            events, ["mailing_id"], ["dialed_ts", "answered"], start_flags
        )
        .groupBy(*period_keys)
        .agg(F.count("answered"), F.count_if("answered"))
        .toDF(*period_keys, "call_count", "answered_count")
    )
    period_ends = periods.select(
        "mailing_id", F.col("period_no") - 1, "valid_from"
    ).toDF(*period_keys, "valid_to")
    duration_hours = (F.col("valid_to") - F.col("valid_from")).cast(
        "decimal(20,6)"
    ).cast("double") / 3600
    return (
        call_counts.join(periods, period_keys, "left")
        .join(period_ends, period_keys, "left")
        .withColumn("valid_to", F.coalesce("valid_to", as_of_ts))
        .select(
            "mailing_id",
            "valid_from",
            "valid_to",
            "weight",
            "call_count",
            "answered_count",
        )
        .withColumn("calls_per_hour", F.col("call_count") / duration_hours)
    )


def capacity_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Compare booked capacity with dialed calls per dialer campaign and day.

    ``usage`` is dialed / booked: below 1 means idle capacity, above 1 too little, null none booked.
    Zero-call bookings and calls on lists with no known campaign are excluded.
    """
    tables = Tables(spark, source)
    join_keys = ["dialer_campaign_id", "day"]
    booked = (
        tables.dialer_capacity.where(F.col("calls") > 0)
        .groupBy("dialer_campaign_id", date_of("shift_ts").alias("day"))
        .agg(F.sum("calls").alias("booked_calls"))
    )
    dialed = (
        tables.dialer_calls.select("call_id", "mailing_id", "dialed_ts", "outcome")
        .distinct()
        .groupBy("mailing_id", date_of("dialed_ts").alias("day"))
        .agg(F.count("*").alias("calls"), F.count_if(is_answered()).alias("answers"))
    )
    return (
        lookup_join(
            dialed, latest_registrations(created_lists(tables.responses)), "mailing_id"
        )
        .groupBy(*join_keys)
        .agg(
            F.sum("calls").alias("dialed_calls"),
            F.sum("answers").alias("answered_calls"),
        )
        .join(booked, join_keys, "full")
        .dropna(subset=join_keys)
        .fillna(0)
        .select(*join_keys, "booked_calls", "dialed_calls", "answered_calls")
        .withColumn("usage", F.try_divide("dialed_calls", "booked_calls"))
    )


def _weight_periods(responses: DataFrame, as_of: datetime) -> DataFrame:
    """Return each list's constant accepted-weight periods with ``valid_from`` and ``period_no``."""
    settings = materialize(
        weight_requests(responses.where(F.col("sent_ts") < wall_clock(as_of)))
        .where(classify_outcome() == "ok")
        .groupBy("mailing_id", F.col("sent_ts").alias("valid_from"))
        .agg(F.max_by("weight", "response_id").alias("weight"))
    )
    numbered = with_row_number(settings, ["mailing_id"], ["valid_from"], "setting_no")
    previous_settings = numbered.withColumn("setting_no", F.col("setting_no") + 1)
    changes = numbered.join(
        previous_settings, ["mailing_id", "setting_no", "weight"], "left_anti"
    )
    changes = materialize(changes.drop("setting_no"))
    return with_row_number(changes, ["mailing_id"], ["valid_from"], "period_no")
