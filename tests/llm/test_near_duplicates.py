"""Tests for SuperMinHash and near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from duecall.llm import jobs, near_duplicates
from duecall.llm.jobs_sql import NEAR_DUPLICATE_DOCUMENTS_SQL
from duecall.llm.near_duplicates import group_near_duplicates
from duecall.llm.superminhash import SIGNATURE_SIZE, PackedSets, compute_signatures
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    split_ascii_words,
    assert_matches_sql,
    make_documents,
    apply_random_edits,
    generate_words,
    find_connected_components,
)
from tests.support import to_multiset


def brute_force_near_duplicates(rows, threshold_percent):
    shingles = {}
    for doc_id, text in rows:
        words = split_ascii_words(text, lower=True)
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    components = find_connected_components(shingles, edges)
    return [(n, len(shingles[n]), root, root == n) for n, root in components.items()]


def make_corpus():
    """Build (id, text) rows for near-duplicate detection.

    Includes a cluster with similarities on both sides of the threshold, a transitive chain, a
    pair exactly at the threshold, exact duplicates and edge-case texts.
    """
    rng = random.Random(7)
    base_words, chain_words, boundary_words = (
        generate_words(rng, 150),
        generate_words(rng, 120),
        generate_words(rng, 104),
    )
    texts = [
        apply_random_edits(rng, base_words, rng.randrange(1, 4)) for _ in range(250)
    ]
    texts += [chain_words := apply_random_edits(rng, chain_words, 1) for _ in range(25)]
    texts += [
        boundary_words,
        boundary_words[:89],
        boundary_words[20:],
        *(generate_words(rng, 30) for _ in range(40)),
    ]
    texts = (
        [" ".join(words) for words in texts]
        + 2 * EDGE_CASE_TEXTS
        + ["A b", "a\nB", "b a", "É", "é"]
    )
    texts += [texts[0].upper().replace("Ë", "ë")] * 100
    return list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


def test_early_termination_does_not_change_signatures():
    sizes = np.array([1, 0, 3, 40, 3000])
    elements = np.random.default_rng(0).integers(0, 2**64, sizes.sum(), np.uint64)
    singleton_signatures = compute_signatures(
        PackedSets(elements, np.ones(len(elements), int))
    )
    assert (np.sort(singleton_signatures >> 56) == np.arange(SIGNATURE_SIZE)).all()
    for signature, member_signatures in zip(
        compute_signatures(PackedSets(elements, sizes)),
        np.split(singleton_signatures, sizes.cumsum()),
    ):
        assert (signature == member_signatures.min(axis=0, initial=2**64 - 1)).all()


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(1).integers(0, 2**64, (2000, 100), np.uint64)
    left_signatures, right_signatures = (
        compute_signatures(PackedSets(subset.ravel(), np.full(2000, 90)))
        for subset in (elements[:, :90], elements[:, 10:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.002)
    assert estimates.var() < 0.65 * 0.8 * 0.2 / SIGNATURE_SIZE


@pytest.mark.parametrize(
    ("percent", "block_bytes"), [(85, 2**21), (85, 2**15), (80, 2**16)]
)
def test_matches_brute_force_jaccard_similarity(spark, percent, block_bytes):
    rows = make_corpus()
    result_df = group_near_duplicates(
        make_documents(spark, rows), percent / 100, block_bytes=block_bytes
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_near_duplicates(rows, percent)
    )


def test_verification_cost_is_linear_in_cluster_size(spark, monkeypatch):
    rng = random.Random(3)
    tile_sizes = []
    original_spanning_links = near_duplicates._spanning_links

    def record_tile_sizes(tiles_df, *args):
        tile_sizes.extend(
            row["count"] for row in tiles_df.groupBy("tile").count().collect()
        )
        return original_spanning_links(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_spanning_links", record_tile_sizes)
    base_words = generate_words(rng, 200)
    documents_df = make_documents(
        spark,
        ((n, " ".join(apply_random_edits(rng, base_words, 1))) for n in range(1500)),
    )
    assert (
        group_near_duplicates(documents_df, block_bytes=2**17).where("kept").count()
        == 1
    )
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 4 * 1500


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    documents_df = make_documents(
        spark, [(None, "a b"), (2, "a b"), (2, "a b"), (5, "a b"), (6, None)]
    )
    expected = [(2, 1, 2, True), (2, 1, 2, True), (5, 1, 2, False), (6, 0, 6, True)]
    assert to_multiset(group_near_duplicates(documents_df)) == to_multiset(expected)
    assert group_near_duplicates(documents_df.limit(0)).isEmpty()


def test_job_matches_reference_sql(spark, medium_source):
    result_df = jobs.near_duplicate_documents(spark, medium_source)
    assert_matches_sql(result_df, medium_source, NEAR_DUPLICATE_DOCUMENTS_SQL)
