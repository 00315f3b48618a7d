"""Operators on the dialer's call log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecall.functions.dates import date_of
from duecall.functions.phones import is_dialable
from duecall.functions.text import digits_only
from duecall.operators.joins import lookup_join


def is_answered() -> Column:
    """Return whether the call was answered. Never null."""
    return F.col("outcome").eqNullSafe("answered")


def is_invalid_number() -> Column:
    """Return whether the network reported the number as invalid. Never null."""
    return F.col("outcome").eqNullSafe("invalid_number")


def distinct_dialable_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate calls to dialable numbers; return ``phone`` digits, ``dialed_ts``, ``outcome``."""
    normalized_phone = digits_only("phone").alias("phone")
    dialable_calls = calls.where(is_dialable(F.col("phone")))
    return (
        dialable_calls.select("call_id", normalized_phone, "dialed_ts", "outcome")
        .distinct()
        .drop("call_id")
    )


def dead_numbers(calls: DataFrame) -> DataFrame:
    """Return numbers reported invalid on at least two dates since they were last answered.

    ``strike_count`` counts those invalid-number calls, and ``last_strike_ts`` is the latest's time.
    """
    conclusive_calls = distinct_dialable_calls(
        calls.where(is_answered() | is_invalid_number())
    )
    last_answered = (
        conclusive_calls.where(is_answered())
        .groupBy("phone")
        .agg(F.max("dialed_ts").alias("alive_ts"))
    )
    return (
        lookup_join(
            conclusive_calls.where(is_invalid_number()), last_answered, "phone", "left"
        )
        .where(F.col("alive_ts").isNull() | (F.col("dialed_ts") > F.col("alive_ts")))
        .groupBy("phone")
        .agg(
            F.count("*").alias("strike_count"),
            F.min("dialed_ts").alias("first_strike_ts"),
            F.max("dialed_ts").alias("last_strike_ts"),
        )
        .where(date_of("first_strike_ts") < date_of("last_strike_ts"))
        .drop("first_strike_ts")
    )
