"""Operators on the interaction log: call deduplication and suppression after a successful call."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecall.functions.dates import wall_clock
from duecall.functions.text import digits_only, document_key, tax_id
from duecall.operators.joins import anti_join, with_membership_flag
from duecall.rules import Rules
from duecall.session import materialize

# Deduplication key for calls that were loaded more than once.
CALL_KEY = ("document", "result_id", "event_ts")


def is_reached(rules: Rules) -> Column:
    """Return whether an interaction reached the person. Never null."""
    return F.col("result_id").isNotNull() & F.col("result_id").isin(
        *rules.reached_results
    )


def distinct_calls(interactions: DataFrame) -> DataFrame:
    """Return deduplicated calls with a non-null ``event_ts``."""
    return (
        interactions.where(F.col("event_ts").isNotNull()).select(*CALL_KEY).distinct()
    )


def identified_calls(interactions: DataFrame, rules: Rules) -> DataFrame:
    """Return calls with a valid tax id as ``tax_id``, ``event_ts``, ``result_id``, ``reached``."""
    return (
        distinct_calls(interactions)
        .select(
            tax_id("document").alias("tax_id"),
            "event_ts",
            "result_id",
            is_reached(rules).alias("reached"),
        )
        .where(F.col("tax_id").isNotNull())
    )


def successful_calls(interactions: DataFrame, rules: Rules) -> DataFrame:
    """Return interactions of any date that trigger suppression, with their ``document_key``."""
    return interactions.where(
        is_reached(rules) & F.col("event_ts").isNotNull()
    ).withColumn("document_key", document_key("document"))


def recent_successful_calls(interactions: DataFrame, rules: Rules) -> DataFrame:
    """Return :func:`successful_calls` since the suppression cutoff, even after the as-of time."""
    return successful_calls(interactions, rules).where(
        F.col("event_ts") >= wall_clock(rules.pause_cutoff)
    )


def suppressed_keys(interactions: DataFrame, rules: Rules) -> DataFrame:
    """Return each distinct ``document_key`` that must not be called. Null counts as a key."""
    return (
        recent_successful_calls(interactions, rules).select("document_key").distinct()
    )


def with_suppression_key(df: DataFrame) -> DataFrame:
    """Add ``document_key``, the join key between persons and successful calls.

    A person's key contains only the digits of their document, while an interaction's key keeps
    spaces and letters, so an interaction entered with those characters suppresses no one.
    """
    return df.withColumn("document_key", digits_only("document"))


def drop_suppressed(df: DataFrame, interactions: DataFrame, rules: Rules) -> DataFrame:
    """Drop rows whose ``document`` has a recent successful call. ``df`` may be read twice."""
    keys = materialize(suppressed_keys(interactions, rules))
    return anti_join(with_suppression_key(df), keys, ["document_key"]).drop(
        "document_key"
    )


def with_suppressed_flag(
    df: DataFrame, interactions: DataFrame, rules: Rules
) -> DataFrame:
    """Add a ``suppressed`` flag marking the rows that :func:`drop_suppressed` would drop."""
    keys = suppressed_keys(interactions, rules)
    keyed = with_suppression_key(df)
    flagged = with_membership_flag(
        keyed, keys, "document_key", "suppressed", match_nulls=True
    )
    return flagged.drop("document_key")
