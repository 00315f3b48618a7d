"""Identify queued contacts that must be blocked or resent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecall.functions.text import tax_id
from duecall.operators.calls import suppressed_keys
from duecall.operators.debts import agreement_debtors, as_debtors
from duecall.operators.joins import lookup_join
from duecall.operators.responses import CONTACT_KEY, explode_contact_results
from duecall.rules import Rules
from duecall.sources.tables import Tables


def blocked_contacts(tables: Tables, rules: Rules) -> DataFrame:
    """Return the contacts whose tax id has an ``open_agreement`` or was ``recently_reached``."""
    agreements_df = (
        as_debtors(tables.persons)
        .join(agreement_debtors(tables.ledger, rules), "debtor_id", "left_semi")
        .select(tax_id("document").alias("tax_id"), F.lit(True).alias("agreed"))
    )
    suppressed_df = suppressed_keys(tables.interactions, rules).select(
        "document_key", F.lit(False)
    )
    blocklist_df = (
        agreements_df.union(suppressed_df)
        .groupBy("tax_id")
        .agg(
            F.bool_or("agreed").alias("open_agreement"),
            F.bool_or(~F.col("agreed")).alias("recently_reached"),
        )
    )
    queued_df = tables.contacts.select(
        "contact_id", "mailing_id", tax_id("document").alias("tax_id")
    )
    return lookup_join(queued_df, blocklist_df, "tax_id")


def contacts_to_resend(
    valid_contacts_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Return the latest queued contact for each list and external id that was never accepted."""
    is_failed = F.col("outcome") == "failed"
    history_df = (
        explode_contact_results(responses_df)
        .groupBy(*CONTACT_KEY)
        .agg(
            F.bool_or(~is_failed).alias("accepted"),
            F.count_distinct(F.when(is_failed, F.col("response_id"))).alias("failures"),
            F.max(F.when(is_failed, F.col("sent_ts"))).alias("last_failed_ts"),
        )
    )
    return (
        valid_contacts_df.where(F.col("external_id").isNotNull())
        .groupBy(*CONTACT_KEY)
        .agg(
            F.max(F.struct("queued_ts", "contact_id"))["contact_id"].alias("contact_id")
        )
        .join(history_df, list(CONTACT_KEY), "left")
        .where(~F.col("accepted").eqNullSafe(True))
        .select(
            "contact_id",
            *CONTACT_KEY,
            F.when(F.col("failures") > 0, "failed")
            .otherwise("unanswered")
            .alias("reason"),
            F.coalesce("failures", F.lit(0)).alias("failure_count"),
            "last_failed_ts",
        )
    )
