"""Tests for benchmark decontamination against a dynamic-programming edit distance reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duecall.llm import jobs
from duecall.llm.cgk import ItemIndex, find_closest_match
from duecall.llm.decontamination import find_benchmark_matches
from duecall.llm.words import Words
from duecall.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_table


def make_benchmark(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, list(rows), "item_id long, text string")
    )


def min_substring_edit_distance(item, words):
    row = [0] * (len(words) + 1)
    for i, item_word in enumerate(item, start=1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(prev_row[j] + (word != item_word), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return min(row), row.index(min(row))


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_vector_edit_distance_matches_reference(item, words):
    assert find_closest_match(
        np.array(item), np.array(words)
    ) == min_substring_edit_distance(item, words)


@pytest.mark.parametrize("bytes_per_pass", [2**21, 2**14])
def test_finds_edited_copies_without_false_positives(spark, bytes_per_pass):
    rng = random.Random(5)
    items = [generate_words(rng, length, 300) for length in [*range(5, 70, 2), 300]]
    rows, expected = [], set()
    for doc_id in range(1000):
        item = items[item_id := doc_id % len(items)]
        max_edits = len(item) // 5
        edited_item = apply_random_edits(
            rng,
            item,
            rng.choice([0, max_edits // 2, max_edits, max_edits, 2 * max_edits + 1]),
        )
        words = (
            generate_words(rng, rng.choice([0, 25]), 300)
            + edited_item
            + generate_words(rng, rng.choice([0, 25]), 300)
        )
        rows.append((doc_id, " ".join(words)))
        if (distance := min_substring_edit_distance(item, words)[0]) <= max_edits:
            expected.add((doc_id, item_id, distance))
    benchmark_df = make_benchmark(spark, enumerate(map(" ".join, items)))
    matches_df = find_benchmark_matches(
        make_documents(spark, rows), benchmark_df, bytes_per_pass=bytes_per_pass
    )
    actual = {row[:3] for row in matches_df.collect()}
    assert actual <= expected and len(actual) >= 0.99 * len(expected)
    assert {match for match in expected if match[2] == 0} <= actual


def test_items_are_tokenized_and_indexed_on_executors(spark, monkeypatch):
    def fail_on_driver(*args):
        raise AssertionError("Items were prepared outside the tasks")

    # These patches only affect the driver, since tasks run in separate worker processes.
    monkeypatch.setattr(Words, "__init__", fail_on_driver)
    monkeypatch.setattr(ItemIndex, "__init__", fail_on_driver)
    rng = random.Random(0)
    rows = [(row_id, " ".join(generate_words(rng, 12))) for row_id in range(6)]
    documents_df = make_documents(spark, rows)
    benchmark_df = make_benchmark(spark, rows)
    matches_df = find_benchmark_matches(documents_df, benchmark_df, bytes_per_pass=400)
    assert to_multiset(matches_df) == to_multiset(
        [(row_id, row_id, 0, 12, 12) for row_id, _ in rows]
    )


def test_handles_edge_case_rows(spark):
    item = "Which größe of café has the most seats?"
    uppercase_text = "filler " * 400_000 + "“WHICH GRÖSSE,\nof CAFÉ—has the most seats”"
    documents_df = make_documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (8, item), (8, item), (None, item)]
    )
    documents_df = documents_df.union(make_documents(spark, [(9, uppercase_text)]))
    benchmark_df = make_benchmark(
        spark, [(1, item), (None, item), (2, None), (3, ""), (4, "one")]
    )
    matches = [(8, 8), (8, 8), (9, 400_008)]
    expected = [
        (doc_id, item_id, 0, 8, end) for doc_id, end in matches for item_id in (1, None)
    ]
    assert to_multiset(
        find_benchmark_matches(documents_df, benchmark_df)
    ) == to_multiset(expected)
    assert find_benchmark_matches(documents_df.limit(0), benchmark_df).isEmpty()
    assert find_benchmark_matches(documents_df, benchmark_df.limit(0)).isEmpty()


def test_long_item_is_matched_in_full(spark):
    rng = random.Random(1)
    item = generate_words(rng, 20_000)
    # The first 15,000 words exceed the allowed edit rate; only the tail of this copy is within it.
    edited_item = [
        f"new{n}" if n % 4 == 0 and n < 15_000 else word for n, word in enumerate(item)
    ]
    texts = [
        ["before", *item],
        edited_item,
        item[:15_000],
        item[10_000:] + item[:10_000],
    ]
    documents_df = make_documents(spark, enumerate(map(" ".join, texts)))
    matches_df = find_benchmark_matches(
        documents_df, make_benchmark(spark, [(7, " ".join(item))])
    )
    assert to_multiset(matches_df) == to_multiset(
        [(0, 7, 0, 20_000, 20_001), (1, 7, 3750, 20_000, 20_000)]
    )


def test_matches_do_not_cross_document_boundaries(spark):
    words = generate_words(random.Random(0), 20)
    documents_df = make_documents(
        spark, [(1, " ".join(words[:10])), (2, " ".join(words[10:]))]
    )
    benchmark_df = make_benchmark(spark, [(1, " ".join(words))])
    assert find_benchmark_matches(documents_df.coalesce(1), benchmark_df).isEmpty()


def test_job_flags_documents_containing_benchmark_items(spark, medium_source):
    items = [row["text"].casefold() for row in read_table(medium_source, "benchmark")]
    documents = read_table(medium_source, "documents")
    contaminated_ids = {
        row["doc_id"]
        for row in documents
        if any(map(row["text"].casefold().count, items))
    }
    result = jobs.contaminated_documents(spark, medium_source).collect()
    assert len(result) == len(documents) and contaminated_ids
    assert contaminated_ids <= {row.doc_id for row in result if row.contaminated}
    assert sum(row.contaminated for row in result) <= 1.2 * len(contaminated_ids)
