"""Tests that approximate results match exact values within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from duecall.operators.screen import build_bloom_filter, with_bloom_filter_match
from duecall.plans import estimates
from duecall.plans.calls_sql import SUPPRESSION_LIST_SQL
from duecall.plans.debts_sql import COLLECTABLE_ENTRIES_SQL
from duecall.sources.stored import StoredTable
from tests.support import at, extract_digits, read_table, run_sql, extract_tax_id


@pytest.fixture(params=["odd_source", "medium_source"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_portfolio_debtor_counts_are_within_tolerance(spark, tables):
    groups = defaultdict(list)
    for row in read_table(tables, "ledger"):
        is_overdue = (
            row["status"] == 0
            and row["due_ts"]
            and row["due_ts"] < at("2024-01-28 12:00")
        )
        if is_overdue and row["origin"] in ("C", "I") and row["debtor_id"] is not None:
            for grain in ("campaign", "creditor", "total"):
                groups[grain, row.get(f"{grain}_id")].append(row["debtor_id"])
    result = estimates.approx_portfolio_debtors(spark, tables).collect()
    assert {row[:2]: row[2:] for row in result} == {
        group: (len(debtors), approx_estimate(len(set(debtors))))
        for group, debtors in groups.items()
    }


def test_empty_portfolio_returns_total_row(spark, source):
    assert estimates.approx_portfolio_debtors(spark, source()).collect() == [
        ("total", None, 0, 0)
    ]


def test_overdue_percentiles_are_within_rank_error(spark, tables):
    ages = defaultdict(list)
    for _, _, creditor, _, _, age in run_sql(tables, COLLECTABLE_ENTRIES_SQL)[1]:
        ages[creditor].append(age)
    result = estimates.approx_overdue_percentiles(spark, tables).collect()
    assert dict(row[:2] for row in result) == {
        key: len(values) for key, values in ages.items()
    }
    for creditor, count, *percentiles in result:
        sorted_ages = sorted(ages[creditor])
        for quantile, age in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert age in sorted_ages
            assert bisect_right(sorted_ages, age) >= (quantile - 0.01) * count
            assert bisect_left(sorted_ages, age) <= (quantile + 0.01) * count


def test_finds_frequent_numbers_when_cardinality_exceeds_sketch_capacity(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    configure({"spark.sql.shuffle.partitions": 16})
    frequencies = {
        "900000001": 60_000,
        "900000002": 200,
        "900000003": 99,
        "short": 1000,
    }
    number_col = (F.col("id") + 910_000_000).cast("string")
    start = 0
    for value, count in frequencies.items():
        permuted_id = F.col("id") * 7919 % 201_000
        number_col = F.when(
            permuted_id.between(start, start + count - 1), value
        ).otherwise(number_col)
        start += count
    constants = {
        "person_id": None,
        "area_code": "11",
        "is_primary": None,
        "is_inactive": 0,
    }
    phones_df = spark.range(201_000, numPartitions=7).withColumns(
        {"number": number_col}
        | {name: F.lit(value) for name, value in constants.items()}
    )
    result = estimates.approx_frequent_numbers(spark, {"phones": phones_df}).collect()
    assert sorted(result) == [
        ("11900000001", pytest.approx(60_000, abs=100), 200_000),
        ("11900000002", pytest.approx(200, abs=100), 200_000),
    ]


def test_suppression_bloom_filter_has_no_false_negatives(spark, tables):
    suppressed_keys = {row[0] for row in run_sql(tables, SUPPRESSION_LIST_SQL)[1]}
    matches = dict(estimates.approx_suppression_screen(spark, tables).collect())
    confusion_matrix = Counter(
        (
            (
                None
                if row["document"] is None
                else extract_digits(row["document"]) in suppressed_keys
            ),
            is_match,
        )
        for row in read_table(tables, "persons")
        if (is_match := matches.pop(row["person_id"])) is not None
    )
    assert confusion_matrix.pop((False, True), 0) <= 5
    assert (
        confusion_matrix.keys() == {(True, True), (False, False), (None, False)}
        and not matches
    )


def test_large_bloom_filter_is_compact_with_few_false_positives(spark, out):
    ids_df = spark.range(400_000).select(F.col("id").cast("string"))
    is_member = F.col("id").cast("long") % 2 == 0
    bloom_filter = StoredTable(spark, str(out)).replace(
        build_bloom_filter(ids_df.where(is_member))
    )
    assert sum(path.stat().st_size for path in out.rglob("*.parquet")) < 3.2 * 200_000
    result_df = with_bloom_filter_match(ids_df, bloom_filter, F.col("id"), "hit")
    hits = dict(result_df.groupBy(is_member).agg(F.count_if("hit")).collect())
    assert hits[True] == 200_000 and hits[False] < 400


def test_rolling_reach_is_within_tolerance(spark, tables):
    calls = [
        (row["event_ts"].date(), tax_id, row["result_id"] in (56, 57, 58, 59))
        for row in read_table(tables, "interactions")
        if row["event_ts"] and (tax_id := extract_tax_id(row["document"]))
    ]
    expected = {}
    for window_end in {call[0] for call in calls}:
        window_calls = [
            (person, reached)
            for day, person, reached in calls
            if 0 <= (window_end - day).days < 7
        ]
        reached = {person for person, was_reached in window_calls if was_reached}
        expected[window_end] = (
            len(window_calls),
            approx_estimate(len(dict(window_calls))),
            approx_estimate(len(reached)),
        )
    result = estimates.approx_rolling_reach(spark, tables).collect()
    assert {row[0]: row[1:] for row in result} == expected
