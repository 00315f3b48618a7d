"""Tests for language model scoring against sequential, bit-by-bit context tree weighting."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from duecall.llm import jobs
from duecall.llm.language_model import score_texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    split_ascii_words,
    make_documents,
    generate_words,
)
from tests.support import read_table


class ReferenceContextTree:
    """Sequential reference implementation of context tree weighting (CTW).

    Each node stores its two bit counts, its log Krichevsky-Trofimov (KT) estimate and the sum of
    its children's weighted log probabilities.
    """

    def __init__(self, depth):
        self.depth = depth
        self.nodes = defaultdict(lambda: [0, 0, 0.0, 0.0])

    def weighted(self, level, log_kt, log_children):
        return (
            log_kt
            if level == self.depth
            else np.logaddexp(log_kt, log_children) - math.log(2)
        )

    def log_chance(self, text, learn):
        stream = (
            b"\n" * self.depth + b" ".join(split_ascii_words(text, lower=True)) + b"\n"
        )
        log_prob = 0.0
        for offset in range(self.depth, len(stream)):
            for bit_index, bit in enumerate(
                bits := tuple(map(int, f"{stream[offset]:08b}"))
            ):
                delta = 0.0
                for level in range(self.depth, -1, -1):
                    node = self.nodes[bits[:bit_index], stream[offset - level : offset]]
                    log_kt = node[2] + math.log(
                        (node[bit] + 0.5) / (node[0] + node[1] + 1)
                    )
                    log_children = node[3] + delta
                    delta = self.weighted(level, log_kt, log_children) - self.weighted(
                        level, *node[2:]
                    )
                    if learn:
                        node[bit], node[2], node[3] = (
                            node[bit] + 1,
                            log_kt,
                            log_children,
                        )
                log_prob += delta
        return log_prob


def expected_unigram_columns(texts, is_training):
    tokens = {
        doc_id: [*split_ascii_words(text, lower=True), None] for doc_id, text in texts
    }
    counts = Counter(
        token for doc_id in tokens if is_training(doc_id) for token in tokens[doc_id]
    )
    total = counts.total()
    smoothed_total = total + len(counts) + 1
    return {
        doc_id: (
            not is_training(doc_id),
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            pytest.approx(
                sum(math.log10((counts[t] + 1) / smoothed_total) for t in doc_tokens)
            ),
        )
        for doc_id, doc_tokens in tokens.items()
    }


@pytest.mark.parametrize("depth", [2, 4, 6])
def test_matches_sequential_reference(spark, configure, depth):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2 * depth})
    rng = random.Random(depth)
    tree = ReferenceContextTree(depth)
    texts = [
        " ".join(generate_words(rng, 40, 30)).title() for _ in range(20)
    ] + EDGE_CASE_TEXTS[:-1] * 2
    for text in texts[::2]:
        tree.log_chance(text, learn=True)
    documents_df = make_documents(spark, enumerate(texts))
    rows = sorted(score_texts(documents_df, F.col("doc_id") % 2 == 0, depth).collect())
    expected = [tree.log_chance(text, learn=False) / math.log(10) for text in texts]
    assert [row.score for row in rows] == pytest.approx(expected, rel=1e-8)
    expected_unigrams = expected_unigram_columns(
        enumerate(texts), lambda doc_id: doc_id % 2 == 0
    )
    assert {row.doc_id: row[1:6] for row in rows} == expected_unigrams


def test_handles_edge_case_rows(spark):
    documents_df = make_documents(
        spark, [(None, "a"), (1, "a b"), (1, "a b"), (2, "ab " * 1_000_000)]
    )
    untrained_rows = sorted(
        score_texts(documents_df, F.lit(None).cast("boolean")).collect()
    )
    assert [row[:6] for row in untrained_rows] == [
        (1, True, 3, 0, 0, 0),
        (2, True, 1_000_001, 0, 0, 0),
    ]
    assert [row.bits_per_byte for row in untrained_rows] == pytest.approx([8, 8])
    short_doc, long_doc = sorted(score_texts(documents_df).collect())
    assert (
        short_doc.train_tokens == 1_000_007
        and long_doc.bits_per_byte < 0.001 < short_doc.bits_per_byte
    )
    assert score_texts(documents_df.limit(0)).isEmpty()


def test_job_compresses_held_out_documents(spark, medium_source):
    texts = [
        (row["doc_id"], row["text"]) for row in read_table(medium_source, "documents")
    ]
    rows = jobs.language_model_scores(spark, medium_source).collect()
    expected = expected_unigram_columns(
        texts, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 != 2
    )
    assert {row.doc_id: row[1:6] for row in rows} == expected
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 2.6
