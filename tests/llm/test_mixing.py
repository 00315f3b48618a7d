"""Tests for source mixing against a sequential earliest-deadline-first scheduler."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from duecall.llm.mixing import mix_sources
from duecall.session import create_small_dataframe
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_multiset


def make_documents(spark, source_counts, text_factory=lambda: "x"):
    rows = [
        (doc_id, source, text_factory())
        for doc_id, source in enumerate(Counter(source_counts).elements())
    ]
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, source string, text string")
    )


def earliest_deadline_first(shares, num_slots):
    block_counts = dict.fromkeys(sorted(shares), 0)
    for slot in range(num_slots):
        released = [
            name
            for name, count in block_counts.items()
            if count // shares[name] <= slot
        ]
        next_source = min(
            released,
            key=lambda name: math.ceil((block_counts[name] + 1) / shares[name]),
        )
        block_counts[next_source] += 1
        yield next_source


def test_every_prefix_is_within_one_block_of_target_share(spark):
    # With these weights, ordering by deadline alone would put the heavy source far above its share.
    weights = {"heavy": 61, "middle": 19, **{f"light{n}": 2 for n in range(10)}}
    shares = {name: Fraction(weight, 100) for name, weight in weights.items()}
    documents_df = make_documents(
        spark, {name: 300 if name == "heavy" else 150 for name in weights}
    )
    mixed_df = mix_sources(
        documents_df, weights, size=F.lit(1), block_size=1, resolution=100
    )
    schedule = mixed_df.where("in_mix").orderBy("slot").collect()
    block_counts = Counter()
    expected = list(earliest_deadline_first(shares, len(schedule) + 1))
    assert [row.source for row in schedule] == expected[:-1]
    assert expected.count("heavy") == 301 and expected[-1] == "heavy"
    for slot, row in enumerate(schedule):
        assert (
            row.release <= row.slot == slot < row.deadline
            and row.block == block_counts[row.source]
        )
        block_counts[row.source] += 1
        assert all(
            abs(block_counts[name] - share * (slot + 1)) < 1
            for name, share in shares.items()
        )


def test_downsamples_dominant_source_by_bytes_regardless_of_partitioning(
    spark, configure
):
    rng = random.Random(0)
    source_counts = {"hot": 3000, "a": 500, "b": 400, None: 100}
    documents_df = make_documents(
        spark, source_counts, lambda: "é" * rng.randrange(200)
    )
    rows = mix_sources(documents_df, block_size=500).collect()
    total_bytes = Counter()
    retained_bytes = Counter()
    for row in sorted(rows, key=lambda row: (row.slot, row.block_offset)):
        assert row.block * 500 + row.block_offset == total_bytes[row.source]
        total_bytes[row.source] += row.size
        retained_bytes[row.source] += row.size * row.in_mix
    shares = {
        name: size / retained_bytes.total() for name, size in retained_bytes.items()
    }
    assert shares == pytest.approx({row.source: row.weight for row in rows}, abs=0.003)
    assert (
        shares["hot"] == pytest.approx(0.5, abs=0.02)
        and retained_bytes["a"] > 0.98 * total_bytes["a"]
    )
    configure({"spark.sql.shuffle.partitions": 7})
    assert to_multiset(
        mix_sources(documents_df.repartition(5), block_size=500)
    ) == to_multiset(rows)


def test_sources_weighted_below_resolution_share_periodic_slots(spark):
    documents_df = make_documents(
        spark, {"main": 100, **{f"host{n}": 1 for n in range(100)}}
    )
    weights = {"main": 100, **{f"host{n}": 1 for n in range(100)}}
    rows = mix_sources(
        documents_df, weights, F.lit(1), block_size=1, resolution=10
    ).collect()
    assert sorted(row.slot for row in rows if row.in_mix) == list(range(200))
    assert len({row.slot % 2 for row in rows if row.source == "main"}) == 1


@pytest.mark.parametrize("resolution", [1, 37, 10_000])
def test_preserves_exact_weights_across_periods(spark, resolution):
    weights = dict(
        zip("abcdefghij", [50021, 30011, 9973, 7001, 1499, 811, 307, 97, 41, 3])
    )
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    documents_df = make_documents(
        spark, {name: int(3000 * shares[name]) + 9 for name in shares}
    )
    rows = (
        mix_sources(documents_df, weights, F.lit(1), 1, resolution)
        .orderBy("slot")
        .collect()
    )
    schedule = [row.source for row in rows if row.in_mix]
    assert len(schedule) > 3000 and schedule == list(
        earliest_deadline_first(shares, len(schedule))
    )
    assert len({row.slot for row in rows}) == len(rows) == documents_df.count()
    for row in rows:
        share = shares[row.source]
        assert row.block // share == row.release <= row.slot < row.deadline
        assert row.deadline == math.ceil(
            (row.block + 1) / share
        ) and row.weight == float(share)


def test_pipeline_retains_all_documents_from_small_sources(spark):
    # Alongside 20 sources of 25 MB, these make up 0.008%, 0.018% and 0.0002% of the total bytes.
    small_source_counts = {"light": 40, "slight": 90, "tiny": 1}
    documents_df = make_documents(
        spark, {f"big{n}": 240 + n for n in range(20)} | small_source_counts
    )
    text_length = F.when(F.col("source").startswith("big"), 100_000).otherwise(1000)
    documents_df = documents_df.repartition(4).withColumn(
        "text", F.repeat(F.lit("x"), text_length)
    )
    retained_counts = (
        corpus_pipeline.level_sources(spark, documents_df, "").groupBy("source").count()
    )
    retained_counts = dict(retained_counts.collect())
    assert {
        name: retained_counts.get(name) for name in small_source_counts
    } == small_source_counts
    assert retained_counts["big19"] < 245


def test_extreme_weight_ratios_are_scheduled_or_rejected(spark):
    documents_df = make_documents(spark, {"main": 5, "rare": 3})
    rows = mix_sources(
        documents_df, {"main": 1, "rare": 1e-15}, F.lit(1), block_size=1
    ).collect()
    assert len(rows) == 8 and all(
        row.release <= row.slot < row.deadline for row in rows
    )
    with pytest.raises(ValueError, match="too far apart"):
        mix_sources(documents_df, {"main": 1, "rare": 1e-30})


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (1, None, None),
        (None, None, ""),
        (2, "off", "x"),
        (3, "other", "x"),
    ]
    documents_df = create_small_dataframe(
        spark, rows, "doc_id long, source string, text string"
    )
    mixed_df = mix_sources(
        documents_df, {None: 1, "off": 0, "absent": 5}, block_size=1, resolution=10
    )
    expected = [(None, 1, slot, True) for slot in range(3)]
    expected += [("off", 2, None, False), ("other", 2, None, False)]
    assert to_multiset(
        mixed_df.select("source", "size", "slot", "in_mix")
    ) == to_multiset(expected)
    assert mix_sources(documents_df.limit(0)).isEmpty()
