"""Tests for Hilbert curve indexing and sharding."""

import random
import zlib
from collections import defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from duecall.llm import jobs
from duecall.llm.sharding import hilbert_index, assign_hilbert_shards, write_shards
from duecall.session import ROWS_PER_TASK_SETTING, create_small_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents
from tests.support import to_multiset, get_final_plan, read_table


def assert_balanced_contiguous_shards(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots_by_shard.values()
    )
    curve_indices = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert curve_indices == sorted(curve_indices)


@pytest.mark.parametrize(("count", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, count, bits):
    num_cells = 2 ** (bits * count)
    coordinate_exprs = (
        f"(id >> {axis * bits}) % {2**bits} AS d{axis}" for axis in range(count)
    )
    grid_df = spark.range(num_cells).selectExpr(*coordinate_exprs)
    index = hilbert_index([F.col(name) for name in grid_df.columns], bits)
    path = sorted(grid_df.select(index, "*").collect())
    assert [row[0] for row in path] == list(range(num_cells))
    assert all(
        sum(abs(a - b) for a, b in zip(p[1:], q[1:])) == 1 for p, q in pairwise(path)
    )


def test_hot_key_is_spread_across_partitions_in_one_shuffle_without_python_udfs(
    spark, configure
):
    configure({ROWS_PER_TASK_SETTING: 200})
    rng = random.Random(0)
    rows = [
        (n, *((0, 0) if n % 2 else (rng.random(), rng.random()))) for n in range(4001)
    ]
    df = create_small_dataframe(spark, rows, "doc_id long, x double, y double")
    sharded_df = assign_hilbert_shards(df, ["x", "y"], 7)
    assert_balanced_contiguous_shards(sharded_df.collect(), 7)
    assert (
        sharded_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 300
    )
    plan = get_final_plan(sharded_df)
    assert (
        plan.count("- Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    )


def test_large_rows_are_balanced_across_partitions(spark):
    df = spark.range(4000).selectExpr(
        "id AS doc_id", "if(id < 400, 1000 + id, 1) AS size"
    )
    sharded_df = assign_hilbert_shards(df, ["size"], 5, load=F.col("size"))
    assert_balanced_contiguous_shards(sharded_df.collect(), 5)
    partition_sizes = [
        size
        for _, size in sharded_df.groupBy(F.spark_partition_id()).sum("size").collect()
    ]
    assert max(partition_sizes) < 0.33 * sum(partition_sizes)


def test_filter_on_any_dimension_skips_most_files(spark, out):
    rng = random.Random(1)
    rows = [(n, rng.random(), rng.random(), rng.random()) for n in range(20_000)]
    df = create_small_dataframe(
        spark, rows, "doc_id long, x double, y double, z double"
    )
    assert write_shards(
        assign_hilbert_shards(df, ["x", "y", "z"], 64), str(out)
    ).count() == len(rows)
    row_groups = [
        pq.read_metadata(path).row_group(0) for path in out.rglob("*.parquet")
    ]
    for column_index in (1, 2, 3):
        column_stats = [
            row_group.column(column_index).statistics for row_group in row_groups
        ]
        assert sum(stats.min <= 0.1 <= stats.max for stats in column_stats) < 0.4 * len(
            row_groups
        )


def test_handles_edge_case_rows(spark, out):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, None)]
    documents_df = make_documents(spark, rows).withColumn("a.b`", F.current_date())
    sharded_df = assign_hilbert_shards(documents_df, ["text", "a.b`", "slot"], 24)
    assert_balanced_contiguous_shards(sharded_df.collect(), 24)
    assert to_multiset(sharded_df.select("doc_id", "text", "row")) == to_multiset(
        (*row, "clash") for row in rows
    )
    assert write_shards(
        assign_hilbert_shards(documents_df.limit(0), ["text"], 3), str(out)
    ).isEmpty()


def test_job_preserves_all_document_text(spark, medium_source):
    rows = jobs.sharded_documents(spark, medium_source).collect()
    assert_balanced_contiguous_shards(rows, 24)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table(medium_source, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
