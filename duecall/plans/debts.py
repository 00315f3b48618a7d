"""Reports on the overdue portfolio: collectable entries, aging and exclusion reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecall.functions.dates import days_overdue
from duecall.operators import debts
from duecall.operators.call_lists import debt_positions
from duecall.operators.calls import with_suppressed_flag
from duecall.operators.joins import lookup_join, with_membership_flag
from duecall.rules import DEFAULT_RULES, Rules
from duecall.sources.tables import Source, Tables

_AGING_KEYS = ("campaign_name", "creditor_name", "aging_bucket")
_AGING_GRAINS = {
    "detail": _AGING_KEYS,
    "campaign": ("campaign_name", "aging_bucket"),
    "creditor": ("creditor_name", "aging_bucket"),
    "bucket": ("aging_bucket",),
    "total": (),
}


def collectable_entries(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the collectable ledger entries that every call list and report is based on.

    These are open, overdue debts in a dialed campaign, owed by a known person who has no open
    agreement anywhere in the ledger.
    """
    tables = Tables(spark, source)
    overdue = debts.overdue_entries(tables.ledger, rules)
    return debts.with_eligible_debtor(
        overdue, tables.ledger, tables.persons, rules
    ).select(
        "entry_id",
        "debtor_id",
        "creditor_id",
        "campaign_id",
        "due_ts",
        days_overdue("due_ts", rules.as_of).alias("days_overdue"),
    )


def debtor_aging(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each debtor's oldest due date and aging bucket per campaign and creditor name."""
    tables = Tables(spark, source)
    eligible = debts.eligible_debtors(tables.persons, tables.ledger, rules)
    positions = lookup_join(debt_positions(tables, rules), eligible, "debtor_id")
    columns = ["campaign_name", "creditor_name", *eligible.columns, "oldest_due_ts"]
    return debts.with_aging(positions.select(*columns), rules)


def aging_report(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the portfolio by aging bucket per campaign and creditor, with subtotals.

    ``grain`` identifies each row's grouping set, distinguishing subtotals from null names.
    """
    positions = debtor_aging(spark, source, rules)
    # An all-null row, ignored by the aggregates, ensures a total row even for an empty portfolio.
    placeholder_row = spark.range(1, numPartitions=1).select(
        F.lit(None).cast("long").alias("debtor_id")
    )
    grain = F.coalesce(
        *(
            F.when(F.grouping_id() == _grouping_id(keys), name)
            for name, keys in _AGING_GRAINS.items()
        )
    )
    return (
        positions.unionByName(placeholder_row, allowMissingColumns=True)
        .groupingSets([list(keys) for keys in _AGING_GRAINS.values()], *_AGING_KEYS)
        .agg(
            grain.alias("grain"),
            F.count("debtor_id").alias("position_count"),
            F.count_distinct("debtor_id").alias("debtor_count"),
            F.avg("days_overdue").alias("mean_days"),
            F.max("days_overdue").alias("max_days"),
        )
        .where((F.col("position_count") > 0) | (F.col("grain") == "total"))
        .select(
            "grain",
            *_AGING_KEYS,
            "position_count",
            "debtor_count",
            "mean_days",
            "max_days"
        )
    )


def exclusion_funnel(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the entries and debtors that each rule excludes from the call lists, per campaign.

    Each ledger entry is counted once, under the first rule that excludes it or as ``listed``.
    """
    tables = Tables(spark, source)
    entry_checks = {
        "not_open": debts.is_open(rules),
        "not_due": debts.is_due(rules),
        "other_origin": debts.is_debt(rules),
        "excluded_campaign": debts.is_in_dialed_campaign(rules),
    }
    entry_reason = F.coalesce(
        *(
            F.when(~check.eqNullSafe(True), reason)
            for reason, check in entry_checks.items()
        )
    )
    entries = tables.ledger.withColumn("reason", entry_reason)
    entries = entries.groupBy("campaign_id", "debtor_id", "reason").count()

    agreement_debtors = debts.agreement_debtors(tables.ledger, rules)
    debtors = with_membership_flag(
        debts.as_debtors(tables.persons), agreement_debtors, "debtor_id", "agreed"
    )
    debtors = with_suppressed_flag(debtors, tables.interactions, rules)
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("agreed").isNull(), "unknown_debtor")
        .when(F.col("agreed"), "open_agreement")
        .when(F.col("suppressed"), "suppressed")
        .when(F.col("campaign_name").isNull(), "unnamed_campaign")
        .otherwise("listed")
    )
    return (
        debts.with_campaign_name(
            lookup_join(entries, debtors, "debtor_id", "left"), tables.campaigns
        )
        .groupBy("campaign_id", reason.alias("reason"))
        .agg(
            F.sum("count").alias("entry_count"),
            F.count("debtor_id").alias("debtor_count"),
        )
    )


def overdue_agreements(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find debtors excluded from all call lists by an open agreement with overdue instalments.

    ``shielded_count`` is the number of their entries that would otherwise be collectable.
    """
    tables = Tables(spark, source)
    is_open_instalment = debts.is_open(rules) & debts.is_agreement(rules)
    is_overdue_instalment = is_open_instalment & debts.is_due(rules)
    is_overdue_debt = debts.is_overdue_debt(rules)
    return (
        tables.ledger.where(is_open_instalment | is_overdue_debt)
        .groupBy("debtor_id")
        .agg(
            F.count_if(is_open_instalment).alias("open_count"),
            F.count_if(is_overdue_instalment).alias("overdue_count"),
            days_overdue(
                F.min(F.when(is_overdue_instalment, F.col("due_ts"))), rules.as_of
            ).alias("days_overdue"),
            F.count_if(is_overdue_debt).alias("shielded_count"),
        )
        .where(F.col("overdue_count") > 0)
        .join(debts.as_debtors(tables.persons), "debtor_id", "left_semi")
    )


def _grouping_id(keys: tuple[str, ...]) -> int:
    """Compute Spark's grouping id for ``keys``: one bit per column, set if it is not grouped by."""
    return int("".join("0" if key in keys else "1" for key in _AGING_KEYS), 2)
