"""Fit the effect of attack density on a document's toxicity score.

Any long enough text will contain an ambiguous word by chance, while the same word twice in a few
lines is rarely harmless. Labelled documents are used to estimate this effect for a given corpus.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecall.llm.corpus import select_texts
from duecall.llm.toxicity import DensityEffect, log_odds, score_toxicity
from duecall.llm.toxicity_lexicon import MAX_EXAMPLES, Lexicon, sample_labels
from duecall.sources.scratch import scratch_tables

# Standard deviation of the zero-mean Gaussian prior on both coefficients.
_PRIOR_STDDEV = 2.0
_MAX_ITERATIONS = 50
_STEP_SIZES = 0.5 ** np.arange(12)


def fit_density_effect(
    documents_df: DataFrame,
    labels_df: DataFrame,
    lexicon: Lexicon,
    max_examples: int = MAX_EXAMPLES,
) -> DensityEffect:
    """Fit the density effect to ``labels_df`` (``doc_id``, ``toxic``) by logistic regression.

    Trains only on documents with a positive attack density. Duplicates count once and null labels
    are ignored. Returns a zero effect unless the examples include both classes.

    Args:
        max_examples: Maximum number of labelled documents to train on, sampled by ``doc_id`` hash.
            Three values per document are collected to the driver.
    """
    with scratch_tables(documents_df.sparkSession) as materialize:
        sample_df = F.broadcast(materialize(sample_labels(labels_df, max_examples)))
        examples = (
            score_toxicity(
                select_texts(documents_df).join(sample_df, "doc_id", "left_semi"),
                lexicon,
            )
            .where("density > 0")
            .join(sample_df, "doc_id")
            .select(
                "toxic",
                log_odds(F.col("score")).alias("odds"),
                F.log("density").alias("log"),
            )
            .distinct()
            .toArrow()
            .sort_by([(name, "ascending") for name in ("toxic", "odds", "log")])
        )
    is_toxic, offsets, log_densities = (
        column.to_numpy() for column in examples.columns
    )
    if is_toxic.all() or not is_toxic.any():
        return DensityEffect()
    features = np.column_stack([np.ones(len(is_toxic)), log_densities])
    return DensityEffect(*_fit_coefficients(features, offsets, is_toxic).tolist())


def _fit_coefficients(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute the MAP estimate of the coefficients using Newton's method with a line search."""

    def loss(weights: np.ndarray) -> float:
        logits = offsets + features @ weights
        penalty = weights @ weights / (2 * _PRIOR_STDDEV**2)
        return np.logaddexp(0, np.where(labels, -logits, logits)).sum() + penalty

    weights, prior_precision = (
        np.zeros(features.shape[1]),
        np.eye(features.shape[1]) / _PRIOR_STDDEV**2,
    )
    for _ in range(_MAX_ITERATIONS):
        probs = (1 + np.tanh((offsets + features @ weights) / 2)) / 2
        hessian = (features.T * probs * (1 - probs)) @ features + prior_precision
        step = np.linalg.solve(
            hessian, features.T @ (labels - probs) - prior_precision @ weights
        )
        if np.abs(step).max() < 1e-6:
            break
        weights = min(
            (weights + step_size * step for step_size in _STEP_SIZES), key=loss
        )
    return weights
