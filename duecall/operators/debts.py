"""Derive collectable debts from ledger entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecall.functions.dates import aging_bucket, days_overdue, wall_clock
from duecall.operators.joins import lookup_join
from duecall.rules import Rules


def is_open(rules: Rules) -> Column:
    """Return whether a ledger entry is still unpaid."""
    return F.col("status") == rules.open_status


def is_due(rules: Rules) -> Column:
    """Return whether a ledger entry was due strictly before the as-of time."""
    return F.col("due_ts") < wall_clock(rules.as_of)


def is_debt(rules: Rules) -> Column:
    """Return whether a ledger entry has a collectable origin."""
    return F.col("origin").isin(*rules.collectable_origins)


def is_agreement(rules: Rules) -> Column:
    """Return whether a ledger entry is an instalment of a payment agreement."""
    return F.col("origin") == rules.agreement_origin


def is_in_dialed_campaign(rules: Rules) -> Column:
    """Return whether a ledger entry has a non-null campaign that is not excluded."""
    campaign_id = F.col("campaign_id")
    return campaign_id.isNotNull() & ~campaign_id.isin(*rules.excluded_campaigns)


def is_overdue_debt(rules: Rules) -> Column:
    """Return whether a ledger entry passes all row-level checks for an overdue debt."""
    return (
        is_open(rules) & is_due(rules) & is_debt(rules) & is_in_dialed_campaign(rules)
    )


def overdue_entries(ledger: DataFrame, rules: Rules) -> DataFrame:
    """Return open, overdue debts in dialed campaigns, regardless of debtor eligibility."""
    return ledger.where(is_overdue_debt(rules) & F.col("debtor_id").isNotNull())


def agreement_debtors(ledger: DataFrame, rules: Rules) -> DataFrame:
    """Return each ``debtor_id`` with an open instalment, regardless of campaign or due date."""
    return (
        ledger.where(is_open(rules) & is_agreement(rules))
        .select("debtor_id")
        .distinct()
    )


def listing_entries(ledger: DataFrame, rules: Rules) -> DataFrame:
    """Return the entries that affect list membership: overdue debts and open instalments."""
    return ledger.where(is_overdue_debt(rules) | (is_open(rules) & is_agreement(rules)))


def ledger_sort_key(rules: Rules) -> Column:
    """Return a sort key ordering open debts, open instalments, other open entries, then the rest.

    Storing the ledger in this order lets scans for debts or agreements skip most data pages.
    """
    entry_type = F.when(is_debt(rules), 0).when(is_agreement(rules), 1).otherwise(2)
    return F.when(is_open(rules), entry_type).otherwise(3)


def as_debtors(persons: DataFrame) -> DataFrame:
    """Project persons to ``debtor_id``, ``document`` and ``debtor_name``."""
    return persons.select(
        F.col("person_id").alias("debtor_id"),
        "document",
        F.col("name").alias("debtor_name"),
    )


def eligible_debtors(persons: DataFrame, ledger: DataFrame, rules: Rules) -> DataFrame:
    """Return persons with no open agreement, in the :func:`as_debtors` schema."""
    return as_debtors(persons).join(
        agreement_debtors(ledger, rules), "debtor_id", "left_anti"
    )


def with_eligible_debtor(
    df: DataFrame, ledger: DataFrame, persons: DataFrame, rules: Rules
) -> DataFrame:
    """Keep rows whose debtor is known and has no open agreement; add their document and name."""
    return lookup_join(df, eligible_debtors(persons, ledger, rules), "debtor_id")


def overdue_debts(ledger: DataFrame, rules: Rules, *keys: str) -> DataFrame:
    """Aggregate overdue entries to ``oldest_due_ts`` and ``entry_count`` per debtor and ``keys``.

    Jobs pre-aggregate before any join, so a debtor with millions of entries shuffles as a few rows.
    """
    return (
        overdue_entries(ledger, rules)
        .groupBy("debtor_id", *keys)
        .agg(F.min("due_ts").alias("oldest_due_ts"), F.count("*").alias("entry_count"))
    )


def collectable_debts(
    ledger: DataFrame, persons: DataFrame, rules: Rules, *keys: str
) -> DataFrame:
    """Return the :func:`overdue_debts` of eligible debtors, with their document and name."""
    return with_eligible_debtor(
        overdue_debts(ledger, rules, *keys), ledger, persons, rules
    )


def with_campaign_name(df: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add ``campaign_name``, which is null for a null or unknown ``campaign_id``."""
    campaign_names = campaigns.select(
        "campaign_id", F.col("name").alias("campaign_name")
    )
    return lookup_join(df, campaign_names, "campaign_id", "left")


def with_creditor_name(df: DataFrame, persons: DataFrame) -> DataFrame:
    """Add ``creditor_name``, which is null for a null or unknown ``creditor_id``."""
    creditor_names = persons.select(
        F.col("person_id").alias("creditor_id"), F.col("name").alias("creditor_name")
    )
    return lookup_join(df, creditor_names, "creditor_id", "left")


def group_positions_by_name(
    debts: DataFrame, persons: DataFrame, campaigns: DataFrame, *keys: str
) -> DataFrame:
    """Re-aggregate :func:`overdue_debts` by campaign name, creditor name, ``keys`` and debtor.

    Campaigns or creditors with the same name form one group, as do those with a null name.
    """
    return (
        with_campaign_name(with_creditor_name(debts, persons), campaigns)
        .groupBy("campaign_name", "creditor_name", *keys, "debtor_id")
        .agg(F.min("oldest_due_ts").alias("oldest_due_ts"))
    )


def with_aging(positions: DataFrame, rules: Rules) -> DataFrame:
    """Add ``days_overdue`` and ``aging_bucket``, derived from ``oldest_due_ts``."""
    aged = positions.withColumn(
        "days_overdue", days_overdue("oldest_due_ts", rules.as_of)
    )
    return aged.withColumn(
        "aging_bucket", aging_bucket(F.col("days_overdue"), rules.aging_bounds)
    )
