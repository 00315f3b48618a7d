"""Reports on cases and their assigned negotiators. A case is one debtor in one campaign."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duecall.functions.dates import days_overdue
from duecall.operators.balancing import assign_unowned_cases
from duecall.operators.calls import drop_suppressed, with_suppressed_flag
from duecall.operators.debts import collectable_debts, with_campaign_name
from duecall.operators.joins import lookup_join, with_membership_flag
from duecall.operators.ownership import CASE_KEY, with_negotiator, with_owner
from duecall.operators.phones import dialable_phones
from duecall.operators.ranking import top_n_per_group
from duecall.rules import DEFAULT_RULES, Rules
from duecall.session import materialize
from duecall.sources.tables import Source, Tables


def case_owners(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Resolve each overdue case to a single owner and count its candidate owners."""
    tables = Tables(spark, source)
    return with_negotiator(_cases_with_owner(tables, rules), tables.negotiators).select(
        *CASE_KEY,
        "owner_id",
        "negotiator_name",
        F.coalesce("owner_count", F.lit(0)).alias("owner_count"),
    )


def unrouted_cases(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the overdue cases silently omitted from all negotiator files, with the reason."""
    tables = Tables(spark, source)
    cases = with_negotiator(_cases_with_owner(tables, rules), tables.negotiators)
    reason = (
        F.when(F.col("campaign_name").isNull(), "unnamed_campaign")
        .when(F.col("owner_count").isNull(), "no_assignment")
        .when(F.col("owner_id").isNull(), "no_owner")
        .when(F.col("negotiator_id").isNull(), "unknown_owner")
        .when(F.col("negotiator_name").isNull(), "unnamed_owner")
    )
    return (
        with_campaign_name(cases, tables.campaigns)
        .select(
            *CASE_KEY,
            reason.alias("reason"),
            "owner_id",
            "entry_count",
            "oldest_due_ts",
        )
        .where(F.col("reason").isNotNull())
    )


def negotiator_workload(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the case count, callable case count and median case age per campaign and owner.

    The median is exact. It is computed from a histogram of case ages in days, which avoids
    collecting all the cases of a high-volume owner in a single partition.
    """
    tables = Tables(spark, source)
    group_keys = ("campaign_id", "owner_id")
    dialable = dialable_phones(tables.phones).withColumnRenamed(
        "person_id", "debtor_id"
    )
    cases = with_suppressed_flag(
        _cases_with_owner(tables, rules), tables.interactions, rules
    )
    age_histogram = (
        with_membership_flag(cases, dialable, "debtor_id", "dialable")
        .groupBy(*group_keys, days_overdue("oldest_due_ts", rules.as_of).alias("age"))
        .agg(
            F.count("*").alias("cases"),
            F.count_if("suppressed").alias("suppressed"),
            F.count_if(F.col("dialable") & ~F.col("suppressed")).alias("callable"),
        )
    )
    window = Window.partitionBy(*group_keys)
    midpoint_offset = 2 * F.sum("cases").over(window.orderBy("age")) - F.sum(
        "cases"
    ).over(window)
    lower_median = F.min(F.when(F.col("beyond_half") >= 0, F.col("age")))
    upper_median = F.min(F.when(F.col("beyond_half") > 0, F.col("age")))
    workload = materialize(
        age_histogram.withColumn("beyond_half", midpoint_offset)
        .groupBy(*group_keys)
        .agg(
            F.sum("cases").alias("case_count"),
            F.sum("suppressed").alias("suppressed_count"),
            F.sum("callable").alias("callable_count"),
            ((lower_median + upper_median) / 2).alias("median_days"),
        )
    )
    totals = workload.groupBy("campaign_id").agg(
        F.sum("case_count").alias("campaign_cases")
    )
    return lookup_join(workload, totals, "campaign_id").select(
        *group_keys,
        "case_count",
        "suppressed_count",
        "callable_count",
        (F.col("case_count") / F.col("campaign_cases")).alias("campaign_share"),
        "median_days",
    )


def oldest_cases_per_negotiator(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    queue_length: int = 50,
) -> DataFrame:
    """Return each owner's oldest unsuppressed cases, ranked as a priority queue."""
    tables = Tables(spark, source)
    owned_cases = _cases_with_owner(tables, rules).where(F.col("owner_id").isNotNull())
    cases = drop_suppressed(owned_cases, tables.interactions, rules)
    queues = top_n_per_group(
        cases, ["owner_id"], ["oldest_due_ts", *CASE_KEY], queue_length, "queue_no"
    )
    return queues.select("owner_id", "queue_no", *CASE_KEY, "oldest_due_ts")


def balance_unowned_cases(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign cases without a named owner to each campaign's negotiators, balancing workloads.

    Owned cases are never reassigned. ``new_owner_id`` is null in campaigns with no owned cases.
    """
    is_owned = F.col("negotiator_name").isNotNull().alias("owned")
    cases = materialize(
        case_owners(spark, source, rules).select(*CASE_KEY, "owner_id", is_owned)
    )
    return assign_unowned_cases(
        cases.where(~F.col("owned")).select(*CASE_KEY), cases.where("owned")
    )


def _cases_with_owner(tables: Tables, rules: Rules) -> DataFrame:
    cases = collectable_debts(tables.ledger, tables.persons, rules, "campaign_id")
    return with_owner(cases, tables.assignments)
