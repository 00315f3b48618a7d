"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pyarrow as pa
import pytest

from duecall.llm import jobs, substrings
from duecall.llm.jobs_sql import REPEATED_PASSAGES_SQL
from duecall.llm.substrings import DIFFERENCE_COVERS, deduplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    split_ascii_words,
    assert_matches_sql,
    make_documents,
    generate_words,
)
from tests.support import to_multiset, get_final_plan


def brute_force_substring_dedup(rows, window):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed = split_ascii_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduped = b" ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        yield doc_id, deduped.decode(), len(words), len(removed), sorted(removed)


def make_corpus(window):
    """Build a corpus with near-window-size repeats at all offsets, a hot key and periodic texts."""
    rng = random.Random(window)
    pool = generate_words(rng, 6000)
    hot_passage = generate_words(rng, window + 30)
    texts = [
        " ".join(["la"] * (3 * window)),
        " ".join(["a", "b", "c"] * window),
        *EDGE_CASE_TEXTS,
    ]
    for i in range(300):
        start = rng.randrange(5900)
        words = (
            generate_words(rng, i % 60)
            + pool[start : start + window + rng.randrange(-2, 4)]
        )
        words += (
            generate_words(rng, rng.randrange(3))
            + hot_passage * (i % 3 == 0)
            + generate_words(rng, 40, 2)
        )
        texts.append(rng.choice([" ", "\n", "\t \r"]).join(words))
    texts += [" ".join(pool), texts[20], texts[20].upper()]
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 14, 20, 64])
def test_matches_brute_force_reference(spark, configure, window):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3 * window})
    rows = make_corpus(window)
    result = deduplicate_substrings(
        make_documents(spark, rows), window, keep_spacing=False
    ).collect()
    expanded_rows = [
        (*row[:4], [n for span in row[4] for n in range(*span)]) for row in result
    ]
    assert to_multiset(expanded_rows) == to_multiset(
        brute_force_substring_dedup(rows, window)
    )


def test_handles_edge_case_rows_and_preserves_whitespace(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\n\ny a b c\tz "),
        (2, ""),
    ]
    documents = make_documents(spark, [*rows, (3, None)])
    assert to_multiset(deduplicate_substrings(documents, 3)) == to_multiset(
        [(1, "a b c", 3, 0, [])] * 2
        + [(2, "x\n\ny\tz", 6, 3, [(2, 5)]), (2, "", 0, 0, []), (3, "", 0, 0, [])]
    )
    assert deduplicate_substrings(documents.limit(0)).isEmpty()


def test_finds_duplicates_when_bucket_is_sorted_in_chunks(monkeypatch):
    monkeypatch.setattr(substrings, "_OCCURRENCES_PER_SORT", 2)
    batches = (
        pa.record_batch(
            {"bucket": [0], "keys": [[7]], "doc_ids": [[doc_id]], "starts": [[0]]}
        )
        for doc_id in (5, 9, 3, 8, 1, 4, 6)
    )
    matches = substrings._SubstringSearch(20, 13, 2).repeats(batches, with_first=False)
    duplicate_ids = sorted(
        doc_id for _, ids, _ in matches for doc_id in ids.flatten().to_pylist()
    )
    assert duplicate_ids == [3, 4, 5, 6, 8, 9]


def test_job_matches_sql_and_scans_input_once(spark, small_source):
    result = jobs.repeated_passages(spark, small_source)
    assert_matches_sql(result, small_source, REPEATED_PASSAGES_SQL)
    assert get_final_plan(result).count("FileScan") == 1
