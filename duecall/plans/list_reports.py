"""Reports on the campaign call lists: quality, overlap and changes over time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecall.functions.arrays import empty_if_null
from duecall.functions.dates import wall_clock
from duecall.functions.text import tax_id
from duecall.operators.call_lists import (
    IDENTITY_KEY,
    callable_debtors,
    campaign_lists,
    listed_cases,
)
from duecall.operators.daily_runs import daily_rows
from duecall.operators.debts import overdue_entries
from duecall.operators.joins import lookup_join
from duecall.operators.phones import dialable_phones
from duecall.operators.ranking import collect_top_n, top_n_per_group
from duecall.rules import DEFAULT_RULES, MAX_PHONES, Rules
from duecall.session import materialize
from duecall.sources.tables import Source, Tables

MEMBER_KEY = ("campanha", *IDENTITY_KEY)


def phone_coverage(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute phone coverage metrics for each campaign's list before delivery."""
    lists = campaign_lists(Tables(spark, source), rules)
    rows = materialize(
        lists.groupBy(*MEMBER_KEY, "phone_list").agg(F.count("*").alias("copies"))
    )
    phone_count = F.array_size("phone_list")
    conditions = {
        "rows_without_phone": phone_count == 0,
        "rows_full": phone_count == MAX_PHONES,
        "rows_with_repeat": F.array_size(F.array_distinct("phone_list")) < phone_count,
    }
    counts = rows.groupBy("campanha").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        *(
            F.sum(F.col("copies") * cond.cast("int")).alias(name)
            for name, cond in conditions.items()
        ),
        F.sum(F.col("copies") * phone_count).alias("phone_count"),
    )
    distinct_phone_counts = (
        rows.select("campanha", F.explode_outer("phone_list").alias("phone"))
        .groupBy("campanha")
        .agg(F.count_distinct("phone").alias("distinct_phones"))
    )
    return counts.join(distinct_phone_counts, "campanha")


def mailing_day_delta(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    since: date | None = None,
) -> DataFrame:
    """Compute each list's membership changes between two runs, for incremental upload.

    Compares the as-of date's run with the run on ``since``, which defaults to two days earlier.
    """
    as_of_date = rules.as_of.date()
    since = since or as_of_date - timedelta(days=2)
    change_kind = (
        F.when(F.col("rows_before") == 0, "added")
        .when(F.col("rows_after") == 0, "removed")
        .otherwise("resized")
    )
    before, after = (
        F.count_if(F.array_contains("listed_on", day)) for day in (since, as_of_date)
    )
    return (
        daily_rows(Tables(spark, source), rules, [since, as_of_date])
        .groupBy(*MEMBER_KEY)
        .agg(before.alias("rows_before"), after.alias("rows_after"))
        .where(F.col("rows_before") != F.col("rows_after"))
        .select(
            *MEMBER_KEY, change_kind.alias("change_kind"), "rows_before", "rows_after"
        )
    )


def upcoming_list_sizes(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES, days: int = 7
) -> DataFrame:
    """Forecast list sizes over the next ``days`` as debts fall due and suppressions expire.

    Assumes no payments, agreements or successful contacts after the as-of time, so the result is
    an upper bound for shift planning. The as-of date is included as a baseline.
    """
    tables = Tables(spark, source)
    interactions_as_of = tables.interactions.where(
        F.col("logged_ts") <= wall_clock(rules.as_of)
    )
    run_dates = [
        rules.as_of.date() + timedelta(days=offset) for offset in range(days + 1)
    ]
    return (
        daily_rows(tables.replacing(interactions=interactions_as_of), rules, run_dates)
        .withColumn("run_date", F.explode("listed_on"))
        .groupBy("run_date", "campanha")
        .agg(F.count("*").alias("row_count"))
    )


def campaign_overlap(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the shared tax id count and Jaccard index for each pair of overlapping campaigns.

    People are pre-aggregated by their set of campaigns, which is bounded by the campaigns table.
    Only those distinct sets are then exploded into campaign pairs.
    """
    campaign_sets = materialize(
        listed_cases(Tables(spark, source), rules)
        .select("campanha", tax_id("document").alias("tax_id"))
        .dropna()
        .groupBy("tax_id")
        .agg(F.sort_array(F.collect_set("campanha")).alias("names"))
        .groupBy("names")
        .agg(F.count("*").alias("people"))
    )
    exploded = campaign_sets.select(
        "*", F.posexplode("names").alias("index", "campanha_a")
    )
    sizes = exploded.groupBy("campanha_a").agg(F.sum("people").alias("count_a"))
    remaining_names = F.slice("names", F.col("index") + 2, F.array_size("names"))
    pairs = (
        exploded.select(
            "campanha_a", F.explode(remaining_names).alias("campanha_b"), "people"
        )
        .groupBy("campanha_a", "campanha_b")
        .agg(F.sum("people").alias("shared_count"))
    )
    pairs = lookup_join(pairs, sizes, "campanha_a")
    pairs = lookup_join(pairs, sizes.toDF("campanha_b", "count_b"), "campanha_b")
    union_count = F.col("count_a") + F.col("count_b") - F.col("shared_count")
    return pairs.withColumn("jaccard", F.col("shared_count") / union_count)


def single_call_list(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one list across all campaigns, with one row per tax id and its deduplicated phones.

    A person is called about their oldest entry. Numbers marked primary on any record come first.
    """
    tables = Tables(spark, source)
    entry = F.struct("due_ts", "entry_id", "debtor_id", "campaign_id")
    cases = (
        overdue_entries(tables.ledger, rules)
        .groupBy("debtor_id", "campaign_id")
        .agg(F.min(entry).alias("lead"))
    )
    debtors = callable_debtors(tables, rules).withColumn("tax_id", tax_id("document"))
    cases = materialize(
        lookup_join(cases, debtors, "debtor_id").select("tax_id", "lead")
    ).dropna()
    people = cases.groupBy("tax_id").agg(
        F.min("lead").alias("lead"),
        F.count_distinct("lead.campaign_id").alias("campaign_count"),
    )
    person_tax_ids = cases.select(
        "tax_id", F.col("lead.debtor_id").alias("person_id")
    ).distinct()
    phones = (
        lookup_join(dialable_phones(tables.phones), person_tax_ids, "person_id")
        .groupBy("tax_id", "clean_phone")
        .agg(F.min("class_no").alias("class_no"))
    )
    order_by = ["class_no", "clean_phone"]
    phone_lists = collect_top_n(
        phones, ["tax_id"], order_by, "clean_phone", MAX_PHONES, "phone_list"
    )
    return people.join(phone_lists, "tax_id", "left").select(
        "tax_id",
        "lead.debtor_id",
        "lead.campaign_id",
        F.col("lead.due_ts").alias("oldest_due_ts"),
        "campaign_count",
        empty_if_null("phone_list").alias("phone_list"),
    )


def audit_sample(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    size: int = 25,
    seed: int = 42,
) -> DataFrame:
    """Return a reproducible random sample of each campaign's debtors for manual review.

    Selects the members with the smallest seeded hashes, so the sample is uniform and depends only
    on the members and the seed.
    """
    members = materialize(
        listed_cases(Tables(spark, source), rules).select(*MEMBER_KEY).distinct()
    )
    sizes = members.groupBy("campanha").agg(F.count("*").alias("member_count"))
    sample_hash = F.xxhash64(F.lit(seed).cast("long"), F.to_json(F.struct(*MEMBER_KEY)))
    hashed = members.withColumn("ticket", sample_hash)
    sample = top_n_per_group(
        hashed, ["campanha"], ["ticket", *IDENTITY_KEY], size, "sample_no"
    )
    return lookup_join(
        sample.select("campanha", "sample_no", *IDENTITY_KEY), sizes, "campanha"
    )
