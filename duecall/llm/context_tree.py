"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each bit prefix has its own tree, in which a
node at depth ``d`` represents the preceding ``d`` bytes. A node's weighted probability is half its
Krichevsky-Trofimov (KT) estimate plus half the product of its children's weighted probabilities,
so the root is a mixture over all prunings of the tree. The estimates depend only on counts, not
on order, so the corpus can be counted in parallel.

An n-gram is packed into an integer holding, from the least significant byte, the context in text
order and then the next byte. Subtrees rooted at depth two are weighted in separate tasks. Only
the top two levels, at most 65,536 nodes, are collected to the driver.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecall.llm.arrays import is_run_start
from duecall.llm.tasks import Columns, map_groups

_TOP_NODES = 2**16
# Lookup table of log Gamma(n / 2), up to where Stirling's series is exact in double precision.
_LOG_GAMMA_OF_HALVES = np.array(
    [math.inf, *(math.lgamma(n / 2) for n in range(1, 4096))]
)


def compute_code_lengths(ngrams: DataFrame, depth: int, num_groups: int) -> DataFrame:
    """Return the code length in bits of each n-gram's last byte as ``value``.

    Input rows hold an n-gram ``key`` and its training ``count``. The weighted tree scores the byte
    as if it followed all the training text. ``ngrams`` is read twice, each time hash-partitioned
    by subtree into ``num_groups`` groups.
    """
    subtree = F.shiftright("key", 8 * (depth - 2)).bitwiseAND(0xFFFF)
    bucketed = ngrams.withColumn(
        "group", F.pmod(F.xxhash64(subtree), F.lit(num_groups))
    )

    def emit_subtree_stats(group: pa.Table) -> Iterator[Columns]:
        for subtrees in _compute_subtree_weights(group, depth):
            yield [subtrees.parents, *subtrees.tallies.T, subtrees.log_weighted]

    sum_columns = ("zeros", "ones", "log_split")
    stats_schema = "node long, zeros long, ones long, log_split double"
    stats_by_node = map_groups(
        bucketed, ["group"], emit_subtree_stats, stats_schema
    ).groupBy("node")
    top_weights = _compute_top_weights(
        stats_by_node.agg(*(F.sum(name).alias(name) for name in sum_columns)).toArrow()
    )
    broadcast_weights = ngrams.sparkSession.sparkContext.broadcast(top_weights)

    def score_group(group: pa.Table) -> Iterator[Columns]:
        top_probs, child_weights = broadcast_weights.value
        code_lengths = np.zeros(group.num_rows)
        for subtrees in _compute_subtree_weights(group, depth):
            node = subtrees.parents[subtrees.places]
            probs = (
                top_probs[node, subtrees.decisions]
                + child_weights[node] * subtrees.chances
            )
            code_lengths -= np.log2(probs)
        yield [group["key"].to_numpy(), code_lengths]

    return map_groups(bucketed, ["group"], score_group, "key long, value double")


class _DepthTwoNodes(NamedTuple):
    """Depth-two node statistics and per-n-gram predictions for one bit position."""

    parents: np.ndarray
    tallies: np.ndarray
    log_weighted: np.ndarray
    places: np.ndarray
    decisions: np.ndarray
    chances: np.ndarray


def _compute_subtree_weights(ngrams: pa.Table, depth: int) -> Iterator[_DepthTwoNodes]:
    """Compute weights bottom-up from the leaves to depth two for each of the eight bits."""
    keys = ngrams["key"].to_numpy()
    counts = ngrams["count"].to_numpy()
    symbols, contexts = np.divmod(keys, 256**depth)
    for bit in range(8):
        decisions = symbols >> 7 - bit & 1
        leaves = (symbols | 256) >> 8 - bit << 8 * depth | contexts
        nodes, node_indices = np.unique(leaves, return_inverse=True)
        bit_counts = np.zeros((len(nodes), 2), np.int64)
        np.add.at(bit_counts.ravel(), 2 * node_indices + decisions, counts)
        log_weighted = _kt_log_probability(bit_counts)
        probs = _kt_next_bit_probabilities(bit_counts)[node_indices, decisions]
        for _ in range(depth - 2):
            is_first = is_run_start(nodes >> 8)
            run_starts = np.flatnonzero(is_first)
            nodes = nodes[run_starts] >> 8
            node_indices = (np.cumsum(is_first) - 1)[node_indices]
            bit_counts = np.add.reduceat(bit_counts, run_starts)
            log_weighted, kt_weight = _compute_node_weights(
                bit_counts, np.add.reduceat(log_weighted, run_starts)
            )
            probs += kt_weight[node_indices] * (
                _kt_next_bit_probabilities(bit_counts)[node_indices, decisions] - probs
            )
        yield _DepthTwoNodes(
            nodes >> 8, bit_counts, log_weighted, node_indices, decisions, probs
        )


def _compute_top_weights(node_stats: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each depth-one node's bit probability term (including its root's) and child weight."""
    bit_counts = np.zeros((_TOP_NODES, 2), np.int64)
    log_split = np.zeros(_TOP_NODES)
    nodes, zeros, ones, log_probs = (column.to_numpy() for column in node_stats.columns)
    bit_counts[nodes], log_split[nodes] = np.column_stack([zeros, ones]), log_probs
    log_weighted, kt_weight = _compute_node_weights(bit_counts, log_split)
    root_counts = bit_counts.reshape(256, 256, 2).sum(axis=1).repeat(256, axis=0)
    _, root_weight = _compute_node_weights(
        root_counts, log_weighted.reshape(256, 256).sum(axis=1).repeat(256)
    )
    top_probs = root_weight[:, None] * _kt_next_bit_probabilities(root_counts)
    top_probs += ((1 - root_weight) * kt_weight)[:, None] * _kt_next_bit_probabilities(
        bit_counts
    )
    return top_probs, (1 - root_weight) * (1 - kt_weight)


def _compute_node_weights(
    bit_counts: np.ndarray, log_split: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each internal node's log weighted probability and its KT estimate's mixture weight."""
    log_kt = _kt_log_probability(bit_counts)
    log_sum = np.logaddexp(log_kt, log_split)
    return log_sum - math.log(2), np.exp(log_kt - log_sum)


def _kt_next_bit_probabilities(bit_counts: np.ndarray) -> np.ndarray:
    """Return the KT probabilities of the next bit being 0 and 1."""
    return (bit_counts + 0.5) / (bit_counts[:, :1] + bit_counts[:, 1:] + 1)


def _kt_log_probability(bit_counts: np.ndarray) -> np.ndarray:
    """Return the KT log probability of a sequence with the given counts of zeros and ones."""
    doubled_zeros, doubled_ones = 2 * bit_counts.T
    log_numerator = _log_gamma_of_half(doubled_zeros + 1) + _log_gamma_of_half(
        doubled_ones + 1
    )
    return (
        log_numerator
        - _log_gamma_of_half(doubled_zeros + doubled_ones + 2)
        - math.log(math.pi)
    )


def _log_gamma_of_half(doubled: np.ndarray) -> np.ndarray:
    log_gamma = _LOG_GAMMA_OF_HALVES.take(doubled, mode="clip")
    is_large = doubled >= len(_LOG_GAMMA_OF_HALVES)
    x = doubled[is_large] / 2
    log_gamma[is_large] = (
        (x - 0.5) * np.log(x) - x + math.log(2 * math.pi) / 2 + 1 / (12 * x)
    )
    return log_gamma
