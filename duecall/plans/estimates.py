"""Approximate aggregations using sketches, whose size does not grow with the data."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecall.functions.dates import date_of, days_overdue
from duecall.functions.phones import is_dialable
from duecall.functions.text import digits_only, tax_id
from duecall.operators import debts
from duecall.operators.calls import is_reached, suppressed_keys
from duecall.operators.phones import usable_phones
from duecall.operators.screen import build_bloom_filter, with_bloom_filter_match
from duecall.rules import DEFAULT_RULES, Rules
from duecall.session import materialize, resolve_output_dir
from duecall.sources.stored import StoredTable
from duecall.sources.tables import Source, Tables

# 2^14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Pre-aggregate table-wide sketches into this many groups to avoid merging them all in one task.
_MERGE_GROUPS = 256


def approx_portfolio_debtors(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the distinct count of overdue debtors per campaign, per creditor and overall.

    Counts all open, overdue debts in a single scan, including those excluded by the list rules.
    """
    is_overdue = debts.is_open(rules) & debts.is_due(rules) & debts.is_debt(rules)
    grouping_keys = F.stack(
        F.lit(2),
        F.lit("campaign"),
        F.col("campaign_id"),
        F.lit("creditor"),
        F.col("creditor_id"),
    )
    sketches = materialize(
        Tables(spark, source)
        .ledger.where(is_overdue & F.col("debtor_id").isNotNull())
        .select("debtor_id", grouping_keys.alias("grain", "group_id"))
        .groupBy("grain", "group_id")
        .agg(
            F.count("*").alias("entry_count"),
            F.hll_sketch_agg("debtor_id", _HLL_LG_CONFIG_K).alias("debtors"),
        )
    )
    total = sketches.where(F.col("grain") == "campaign").agg(
        F.lit("total"),
        F.lit(None),
        F.coalesce(F.sum("entry_count"), F.lit(0)),
        F.hll_union_agg("debtors"),
    )
    estimate = F.hll_sketch_estimate("debtors").alias("debtor_estimate")
    return sketches.union(total).select("grain", "group_id", "entry_count", estimate)


def approx_overdue_percentiles(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate the p50, p90 and p99 of days overdue across each creditor's entries."""
    tables = Tables(spark, source)
    overdue = debts.overdue_entries(tables.ledger, rules)
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        days_overdue("due_ts", rules.as_of),
        [percentile / 100 for percentile in percentiles],
        math.ceil(1 / rank_error),
    )
    return (
        debts.with_eligible_debtor(overdue, tables.ledger, tables.persons, rules)
        .groupBy("creditor_id")
        .agg(
            F.count("*").alias("entry_count"),
            *(
                quantiles[index].alias(f"p{value}_days")
                for index, value in enumerate(percentiles)
            ),
        )
    )


def approx_frequent_numbers(
    spark: SparkSession, source: Source, min_share: float = 0.001
) -> DataFrame:
    """Find frequent phone numbers, such as placeholders and switchboards, for a blocklist.

    Reports every number that accounts for at least ``min_share`` of the dialable rows. The
    frequent-items sketch overcounts by less than a quarter of that share and avoids shuffling
    the phone rows.
    """
    max_tracked, top_k = (F.lit(math.ceil(factor / min_share)) for factor in (12, 2))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("clean_phone"), max_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    frequent_items = F.call_function("approx_top_k_estimate", merged_sketch, top_k)
    return (
        usable_phones(Tables(spark, source).phones)
        .where(is_dialable(F.col("raw_phone")))
        .groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Without a grouping key, an empty partition emits an untyped sketch and Spark fails.
        .groupBy(F.lit("all"))
        .agg(frequent_items.alias("frequent"), F.sum("rows").alias("total_rows"))
        .select(F.inline("frequent").alias("phone", "row_estimate"), "total_rows")
        .where(F.col("row_estimate") / F.col("total_rows") >= min_share)
    )


def approx_suppression_screen(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a do-not-call Bloom filter and check every person against the stored filter.

    The filter in ``suppression_screen`` uses three bytes per key and contains no raw tax ids,
    although anyone with access can test any id for membership. It has no false negatives and a
    false positive rate of about 0.1%.
    """
    tables = Tables(spark, source)
    keys = materialize(suppressed_keys(tables.interactions, rules).dropna())
    table = StoredTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/suppression_screen"
    )
    bloom = table.replace(build_bloom_filter(keys))
    persons = tables.persons.select("person_id", "document")
    flagged = with_bloom_filter_match(
        persons, bloom, digits_only("document"), "maybe_suppressed"
    )
    return flagged.drop("document")


def approx_rolling_reach(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    days: int = 7,
) -> DataFrame:
    """Estimate, per day, the distinct people called and reached in a rolling window of ``days``.

    Stores two HyperLogLog sketches per day in ``daily_reach`` and merges them for each window.
    """
    sketches = StoredTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/daily_reach"
    ).replace(
        Tables(spark, source)
        .interactions.withColumn("tax_id", tax_id("document"))
        .dropna(subset=["tax_id", "event_ts"])
        .groupBy(date_of("event_ts").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("tax_id", _HLL_LG_CONFIG_K).alias("called"),
            F.hll_sketch_agg(
                F.when(is_reached(rules), F.col("tax_id")), _HLL_LG_CONFIG_K
            ).alias("reached"),
        )
    )
    return (
        sketches.withColumn(
            "call_date", F.explode(F.sequence("day", F.date_add("day", days - 1)))
        )
        .groupBy("call_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("called")).alias("called_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("reached")).alias("reached_estimate"),
            F.max("day").alias("last_day"),
        )
        .where(F.col("last_day") == F.col("call_date"))
        .drop("last_day")
    )
