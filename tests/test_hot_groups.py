"""Test skew-handling operators against brute-force results and check their query plans."""

import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from duecall import Rules, Tables
from duecall.operators.call_lists import campaign_lists
from duecall.operators.components import connected_components
from duecall.operators.joins import anti_join, lookup_join, semi_join
from duecall.operators.periods import merge_periods
from duecall.operators.ranking import collect_top_n, with_running_sums
from duecall.plans.identity import near_duplicate_persons
from duecall.plans.negotiators import balance_unowned_cases
from duecall.plans.negotiators_sql import CASE_OWNERS_SQL
from duecall.plans.phones import debtors_without_phone, ranked_phones
from duecall.plans.phones_sql import RANKED_PHONES_SQL
from duecall.session import (
    BROADCAST_BYTES_SETTING,
    ROWS_PER_TASK_SETTING,
    create_small_dataframe,
)
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    get_final_plan,
    measure_shuffled_rows,
    run_sql,
    side_plans,
    extract_tax_id,
)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sums_across_slices(spark, configure, keys):
    configure(
        {
            ROWS_PER_TASK_SETTING: 40,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rng = Random(3)
    rows = [
        (rng.choice([None, None, *range(6)]), rng.randrange(50)) for _ in range(300)
    ]
    rows += [(7, 1)] * 300
    groups = defaultdict(list)
    for key, value in rows:
        groups[key if keys else None].append(value)
    expected = [
        (*[key][: len(keys)], total, row_number)
        for key, values in groups.items()
        for row_number, total in enumerate(
            accumulate(sorted(values, reverse=True)), start=1
        )
    ]
    sum_exprs = {"total": F.col("value"), "number": F.lit(1)}
    df = create_small_dataframe(spark, rows, "key int, value int")
    result = with_running_sums(df, keys, [F.desc("value")], sum_exprs).select(
        *keys, *sum_exprs
    )
    assert to_multiset(result) == to_multiset(expected)
    assert "_slice" in get_final_plan(result)


def test_ranked_phones_matches_sql_with_skewed_person(spark, odd_source, configure):
    configure(
        {
            ROWS_PER_TASK_SETTING: 20,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    assert_matches_sql(ranked_phones(spark, odd_source), odd_source, RANKED_PHONES_SQL)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_allows_aqe_skew_join(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        }
    )
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(30_000, numPartitions=8).withColumn("key", skewed_key)
    joined_df = lookup_join(
        df, df.groupBy("key").count().where("count < 5"), "key", how
    )
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg(F.max(F.hash(*joined_df.columns)))
    )


def test_collect_top_n_limits_rows_before_shuffle(spark, small_source):
    phones_df = Tables(spark, small_source).phones
    plan = get_final_plan(
        collect_top_n(phones_df, ["person_id"], ["number"], "number", 20, "numbers")
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.search(
        r"(?s)Exchange hashpartitioning.*WindowGroupLimit.*20, Partial", plan
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_semi_join_broadcasts_only_within_size_limit(spark, configure, limit, join):
    configure(
        {BROADCAST_BYTES_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    result = semi_join(spark.range(1000), spark.range(950, 1050), ["id"])
    assert result.count() == 50 and join in get_final_plan(result)


@pytest.mark.parametrize("limit", [0, 32, 2000, 100_000])
def test_semi_and_anti_joins_are_exact_at_any_broadcast_limit(spark, configure, limit):
    configure(
        {BROADCAST_BYTES_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    keys = [
        (number, text)
        for number in [None, *range(-200, 200)]
        for text in (None, "", "a")
    ]
    matching_keys = keys[::7]
    left_df = create_small_dataframe(spark, keys * 2, "number int, text string")
    right_df = create_small_dataframe(
        spark,
        [*matching_keys, *matching_keys, (2**40, "a")],
        "number bigint, text string",
    )
    assert to_multiset(semi_join(left_df, right_df, left_df.columns)) == to_multiset(
        matching_keys * 2
    )
    assert to_multiset(anti_join(left_df, right_df, left_df.columns)) == to_multiset(
        keys * 2
    ) - to_multiset(matching_keys * 2)


def test_campaign_lists_push_down_filters_and_scan_phones_twice(
    spark, small_source, configure
):
    configure({"spark.sql.maxMetadataStringLength": 2000})
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    with side_plans() as intermediate_plans:
        plans = get_final_plan(
            campaign_lists(Tables(spark, small_source), Rules())
        ) + "".join(intermediate_plans)
    for pushed_filter in ("EqualTo(status,0)", "In(origin", "Not(In(campaign_id"):
        assert pushed_filter in plans
    # Two scans each: phones for group sizes and numbers, the ledger for debts and agreements.
    assert plans.count("phones.parquet") == plans.count("ledger.parquet") == 2
    assert not re.search("entry_id|Python|Cartesian|NestedLoop", plans)


@pytest.mark.parametrize("job", [near_duplicate_persons, debtors_without_phone])
def test_hot_key_output_is_spread_across_partitions(spark, source, configure, job):
    configure({ROWS_PER_TASK_SETTING: 500, "spark.sql.shuffle.partitions": 8})
    # The tax IDs and phone numbers are synthetic.
    source_dir = source(
        persons=[(n, "Ana Lima", f"1234567890{n % 2}") for n in range(400)],
        ledger=[(n, n, 1, 1, 0, "C", at("2024-01-01")) for n in range(2, 400, 2)],
        phones=[(0, "11", f"9{n:08d}", 0, 0) for n in range(200)],
    )
    partition_sizes = to_multiset(
        job(spark, source_dir).select(F.spark_partition_id())
    ).values()
    assert sum(partition_sizes) == (200 * 200 if job is near_duplicate_persons else 199)
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_merge_periods_matches_sweep_line_reference(spark):
    rng = Random(9)
    gap = timedelta(minutes=30)
    periods = []
    for _ in range(600):
        start = at("1969-12-25") + timedelta(minutes=10 * rng.randrange(2000))
        duration = timedelta(minutes=rng.choice([0, 0, 0, 10, 400]))
        periods.append((rng.choice([None, None, "a", "b"]), start, start + duration, 1))
    expected = defaultdict(list)
    for key, start, end, count in sorted(periods, key=lambda period: period[1]):
        if expected[key] and start <= expected[key][-1][2] + gap:
            _, start, previous_end, previous_count = expected[key].pop()
            end = max(end, previous_end)
            count = count + previous_count
        expected[key].append((key, start, end, count))

    schema = "key string, start_ts timestamp_ntz, last_ts timestamp_ntz, events int"
    merged_df = merge_periods(
        create_small_dataframe(spark, periods, schema), ["key"], gap, ["events"]
    )
    assert to_multiset(merged_df) == to_multiset(
        period for group in expected.values() for period in group
    )


def test_connected_components_on_chains_stars_and_random_graphs(spark):
    rng = Random(8)
    ids = rng.sample(range(-500, 5000), 900)
    edges = list(zip(ids[:299], ids[1:300])) + [
        (ids[300], leaf) for leaf in ids[301:600]
    ]
    edges += [(rng.choice(ids[600:]), rng.choice(ids[600:])) for _ in range(170)]
    edges += [*edges[:50], (9999, 9999)]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if len(nodes) > 1
    ]
    assert to_multiset(
        connected_components(create_small_dataframe(spark, edges, "a long, b long"))
    ) == to_multiset(expected)


def test_connected_components_converges_on_long_chain(spark):
    edges_df = spark.range(20_000).select("id", (F.col("id") + 1).alias("next"))
    assert to_multiset(
        connected_components(edges_df).groupBy("component_id").count()
    ) == to_multiset([(0, 20_001)])


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_near_duplicates_match_pairwise_comparison(spark, source):
    rng = Random(2)
    # The tax IDs are synthetic and deliberately similar.
    documents = ["012.345.678-90"] * 4 + [
        "01234567891",
        "91234567890",
        "01234067891",
        None,
    ]
    documents += [
        "00000000000",
        "00000000001",
        "00000000009",
        "00001234567890",
        "00001234567891",
    ]
    persons = [
        (n, "".join(rng.choices("aAbé😀ß ", k=rng.randrange(8))), rng.choice(documents))
        for n in range(400)
    ]
    normalized = [
        (person_id, " ".join(name.upper().split()), extract_tax_id(document))
        for person_id, name, document in persons
    ]
    expected = []
    for (id_a, name_a, tax_a), (id_b, name_b, tax_b) in combinations(normalized, 2):
        if name_a and name_b and tax_a and tax_b and len(tax_a) == len(tax_b):
            diff_positions = [
                n for n, (x, y) in enumerate(zip(tax_a, tax_b), start=1) if x != y
            ]
            if (
                len(diff_positions) == 1
                and (distance := edit_distance(name_a, name_b)) <= 2
            ):
                expected.append((id_a, id_b, diff_positions[0], distance))
    source_dir = source(persons=[*persons, (400, None, "01234567891")])
    assert len(expected) > 500
    assert to_multiset(near_duplicate_persons(spark, source_dir)) == to_multiset(
        expected
    )


@pytest.mark.usefixtures("tight_broadcasts")
def test_person_without_similar_tax_id_is_shuffled_only_three_times(spark, source):
    # The tax IDs are synthetic.
    tax_ids = [10 * prefix for prefix in Random(6).sample(range(10**10), 5000)]
    tax_ids += [tax_id + 1 for tax_id in tax_ids[:50]]
    source_dir = source(
        persons=[(n, "Ana Lima", f"{tax_id:011d}") for n, tax_id in enumerate(tax_ids)]
    )
    result, shuffled_rows = measure_shuffled_rows(
        lambda: near_duplicate_persons(spark, source_dir)
    )
    assert to_multiset(result) == to_multiset((n, 5000 + n, 11, 0) for n in range(50))
    assert shuffled_rows < 4 * len(tax_ids)


def test_detects_tax_id_typo_at_every_position_with_nulls_and_duplicates(spark, source):
    # The tax IDs are synthetic.
    persons = [
        (1, None, "00123456781"),
        (2, " ", "00123456782"),
        (3, "Ana", None),
        (4, "Ana", ""),
    ]
    persons += [(None, "Ana", "00123456783")]
    expected = []
    for base_id, document in ((100, "00123456789"), (200, "00000123456789")):
        persons += [(base_id, "Ana", document)] * 2
        for position, digit in enumerate(document, start=1):
            mistyped = f"{document[: position - 1]}{(int(digit) + 1) % 10}{document[position:]}"
            persons.append((base_id + position, "Anna", mistyped))
            expected += [(base_id, base_id + position, position, 1)] * 2
    assert to_multiset(
        near_duplicate_persons(spark, source(persons=persons))
    ) == to_multiset(expected)


def test_balancing_matches_greedy_least_loaded_assignment(spark, source, configure):
    rng = Random(4)
    cases = [
        (debtor, rng.choice([1] * 30 + [*range(100, 130)])) for debtor in range(3000)
    ]
    owned_fraction = {
        campaign: rng.choice([0, 0.1, 0.5, 0.95]) for _, campaign in cases
    } | {1: 0.2}
    source_dir = source(
        persons=[(debtor, "P", None) for debtor, _ in cases],
        ledger=[(n, n, 1, campaign, 0, "C", at("2024-01-01")) for n, campaign in cases],
        negotiators=[(owner, None if owner == 3 else "N") for owner in range(1, 7)],
        assignments=[
            (*case, rng.choice([1, 1, 1, 1, 2, 3, 4, 4, 5, 6, 77]))
            for case in cases
            if rng.random() < owned_fraction[case[1]]
        ],
    )
    _, owners = run_sql(source_dir, CASE_OWNERS_SQL)
    workloads = defaultdict(Counter)
    for _, campaign, owner, name, _ in owners:
        if name:
            workloads[campaign][owner] += 1
    unowned = [row[:2] for row in owners if row[3] is None]
    expected = []
    for _, campaign in unowned:
        case_counts = workloads[campaign]
        assignee = min(sorted(case_counts), key=case_counts.get, default=None)
        case_counts.update([assignee] if case_counts else [])
        expected.append((campaign, assignee, len(case_counts)))

    result = balance_unowned_cases(spark, source_dir).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(unowned)
    assert to_multiset(row[1:] for row in result) == to_multiset(expected)
    configure({ROWS_PER_TASK_SETTING: 100, "spark.sql.shuffle.partitions": 3})
    assert to_multiset(balance_unowned_cases(spark, source_dir)) == to_multiset(result)
