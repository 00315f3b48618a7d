"""Score the likelihood of each text under language models trained on the corpus."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecall.llm.arrays import counts_to_offsets, concat_ranges
from duecall.llm.context_tree import compute_code_lengths
from duecall.llm.corpus import split_into_chunks, select_texts
from duecall.llm.tallies import count_keys, sum_values
from duecall.llm.words import Words
from duecall.session import materialize
from duecall.sources.scratch import scratch_tables

_END_TOKEN = 0


def score_texts(
    documents: DataFrame, training: Column | None = None, depth: int = 4
) -> DataFrame:
    """Score each full text with context-tree weighting and a unigram baseline.

    Both models use the same tokens: words split on ASCII whitespace, with A to Z lowercased,
    followed by an end token. The tree reads them as bytes, with a space between words and a line
    feed as the end token. Nothing is pruned, and neither model is broadcast or collected.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under unigrams with add-one smoothing),
    ``score`` (log10 probability under the tree), ``n_bytes`` and ``bits_per_byte``.

    A null or empty text consists of only the end token. Rows with a null id are dropped. Rows with
    a duplicate id all count in training and produce one result with the lowest of their scores.
    With no training rows, every byte costs eight bits.

    Args:
        training: Predicate selecting the training rows; null means false. Defaults to all rows.
        depth: Maximum context length in bytes, from 2 to 6.
    """
    if not 2 <= depth <= 6:
        raise ValueError("The depth must be between 2 and 6 bytes")
    is_training = (
        F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    )
    texts = select_texts(documents, is_training.alias("training"))
    chunks = split_into_chunks(texts)
    extract_ngrams = partial(_extract_byte_ngrams, depth=depth)
    with scratch_tables(documents.sparkSession) as store:
        vocabulary = store(count_keys(texts, _extract_tokens))
        n_train_tokens, vocab_size = vocabulary.agg(
            F.sum("count"), F.count_if(F.col("count") > 0)
        ).first()
        log_counts = vocabulary.select(
            "key", F.log10(F.col("count") + 1).alias("value")
        )
        code_lengths = compute_code_lengths(
            store(count_keys(texts, extract_ngrams)), depth, chunks.count
        )
        base_score = F.col("total") - F.col("n_keys") * math.log10(
            (n_train_tokens or 0) + vocab_size + 1
        )
        word_scores = sum_values(chunks, _extract_tokens, log_counts).withColumn(
            "words", F.struct(base_score.alias("score"), "n_keys", "n_nonzero")
        )
        byte_scores = sum_values(chunks, extract_ngrams, code_lengths).withColumn(
            "bytes", F.struct("total", "n_keys")
        )
        return materialize(
            word_scores.unionByName(byte_scores, allowMissingColumns=True)
            .groupBy("doc_id")
            .agg(
                (~F.bool_or("training")).alias("held_out"),
                F.min("words").alias("words"),
                F.max("bytes").alias("bytes"),
            )
            .select(
                "doc_id",
                "held_out",
                F.col("words.n_keys").alias("n_tokens"),
                F.col("words.n_nonzero").alias("n_known"),
                F.lit(n_train_tokens or 0).cast("long").alias("train_tokens"),
                F.col("words.score").alias("base_score"),
                (F.col("bytes.total") * -math.log10(2)).alias("score"),
                F.col("bytes.n_keys").alias("n_bytes"),
                (F.col("bytes.total") / F.col("bytes.n_keys")).alias("bits_per_byte"),
            )
        )


def _extract_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    return (
        np.insert(words.hashes.view(np.int64), words.offsets[1:], _END_TOKEN),
        words.counts + 1,
    )


def _extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Extract each byte with its ``depth`` preceding bytes, left-padding texts with line feeds."""
    normalized = [
        b" ".join(text.lower().split()) for text in texts.cast(pa.binary()).to_pylist()
    ]
    stream = b"\n" * depth + (b"\n" * (depth + 1)).join(normalized) + b"\n" * 8
    counts = np.array([len(text) + 1 for text in normalized])
    windows = np.ndarray(len(stream) - 7, "<i8", stream, strides=(1,))
    in_text = np.ones(len(windows), bool)
    in_text[
        concat_ranges(
            counts_to_offsets(counts + depth)[1:] - depth, np.full(len(counts), depth)
        )
    ] = False
    return (windows & 256 ** (depth + 1) - 1)[in_text], counts
