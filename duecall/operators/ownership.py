"""Look up the negotiator who owns a case, where a case is one debtor in one campaign."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecall.operators.joins import lookup_join

CASE_KEY = ("debtor_id", "campaign_id")


def with_owner(df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Add the ``owner_id`` and ``owner_count`` of each row's case, preserving the row count.

    If a case has several owners, the smallest id is used. ``owner_count`` is the number of
    distinct owners, or null if the case has no assignment.
    """
    owners_df = assignments_df.groupBy(
        F.col("person_id").alias("debtor_id"), "campaign_id"
    ).agg(
        F.min("owner_id").alias("owner_id"),
        F.count_distinct("owner_id").alias("owner_count"),
    )
    return lookup_join(df, owners_df, CASE_KEY, "left")


def with_negotiator(df: DataFrame, negotiators_df: DataFrame) -> DataFrame:
    """Add ``negotiator_id`` and ``negotiator_name``, both null for a null or unknown owner."""
    lookup_df = negotiators_df.select(
        F.col("user_id").alias("owner_id"),
        F.col("user_id").alias("negotiator_id"),
        F.col("name").alias("negotiator_name"),
    )
    return lookup_join(df, lookup_df, "owner_id", "left")
