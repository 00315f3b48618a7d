"""Approximate k-NN graph via NN-descent (Dong, Charikar and Li, 2011), refined to a target recall.

A neighbour's neighbour is likely to be a neighbour. Each iteration compares a point's forward and
reverse neighbours with one another, and every point keeps its best candidates so far. Neighbour
lists are initialised by sorting the points by their random hyperplane hash codes.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecall.llm import vectors
from duecall.llm.corpus import with_block_count
from duecall.llm.tasks import Columns, map_partitions
from duecall.operators.joins import lookup_join
from duecall.sources.scratch import Materializer

_LOG = logging.getLogger(__name__)

# The graph has converged when an iteration updates less than this fraction of its edges.
_CONVERGENCE_THRESHOLD = 0.02


@dataclass(frozen=True)
class NNDescentConfig:
    """Settings for building the neighbour graph.

    A link is an edge whose cosine similarity is at or above the threshold.

    Attributes:
        neighbours: Initial neighbour list capacity. It doubles when the list is full of links.
        max_neighbours: Maximum list capacity. If the list is still saturated at this size, its
            point is flagged ``is_crowded`` and its links must be counted by another method.
        orderings: Number of random sort orders used to initialise the lists.
        reach: Number of preceding and following rows compared with a point in each sort order.
        audit_size: Number of points, sampled by ID hash, compared with all points to measure recall.
        target_recall: Fraction of the sampled points' links that the graph must contain.
        max_passes: Iteration limit. A warning is logged if the target recall is not met by then.
    """

    neighbours: int = 8
    max_neighbours: int = 32
    orderings: int = 8
    reach: int = 128
    audit_size: int = 2000
    target_recall: float = 0.99
    max_passes: int = 30


class NeighbourGraph(NamedTuple):
    """Graph ``edges`` (``id``, ``other``, ``cosine``, ``is_crowded``) and their estimated recall."""

    edges: DataFrame
    recall: float


def neighbour_graph(
    points: DataFrame, threshold: float, config: NNDescentConfig, store: Materializer
) -> NeighbourGraph:
    """Find links (cosine >= ``threshold``) among ``points`` (``id``, ``space``, ``embedding``).

    Iteration continues while new links are found or recall is below the target. If the graph
    converges below the target recall, new random sort orders supply more candidates.
    """
    ground_truth = store(_count_exact_links(points, threshold, config))
    edges = store(
        _select_top_neighbours(
            _generate_sort_candidates(points, threshold, config, 0), threshold, config
        )
    )
    candidates = _generate_descent_candidates(edges, points, config)
    recall = 0.0
    for iteration in range(1, config.max_passes + 1):
        existing_edges = edges.select(
            "id", "other", "cosine", F.lit(False).alias("fresh")
        )
        edges = store(
            _select_top_neighbours(
                candidates.unionByName(existing_edges), threshold, config
            )
        )
        new_links, update_rate, recall = _measure_progress(
            edges, ground_truth, threshold
        )
        if recall >= config.target_recall and not new_links:
            break
        if (
            recall < config.target_recall
            and update_rate < _CONVERGENCE_THRESHOLD
            and not new_links
        ):
            candidates = _generate_sort_candidates(points, threshold, config, iteration)
        else:
            candidates = _generate_descent_candidates(edges, points, config)
    if recall < config.target_recall:
        _LOG.warning(
            "The neighbour search ended at an audited recall of only %.3f", recall
        )
    return NeighbourGraph(edges, recall)


def _generate_sort_candidates(
    points: DataFrame, threshold: float, config: NNDescentConfig, iteration: int
) -> DataFrame:
    """Generate candidates from nearby rows in the random sort orders seeded by ``iteration``."""
    seeds = range(iteration * config.orderings, (iteration + 1) * config.orderings)
    embedding_type = points.schema["embedding"].dataType.simpleString()
    schema = f"ordering long, code long, id long, embedding {embedding_type}"
    hashed_points = map_partitions(points, partial(vectors.sign_codes, seeds), schema)
    sort_keys = ["ordering", "code", F.xxhash64("ordering", "id")]
    sorted_points = hashed_points.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    compare = partial(
        vectors.offers_from_runs, config.reach, -(-config.neighbours // 2), threshold
    )
    return map_partitions(sorted_points, compare, vectors.CANDIDATE_SCHEMA).withColumn(
        "fresh", F.lit(True)
    )


def _generate_descent_candidates(
    edges: DataFrame, points: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Generate candidates by a local join over each point and its forward and reverse neighbours.

    A high-degree point's reverse neighbours are split into blocks, and its forward neighbours are
    replicated to each block.
    """
    top_edges = edges.where("rank <= capacity")
    nearest_edges = edges.where("rank = 1")
    forward_edges = top_edges.select(
        F.col("id").alias("hub"), F.col("other").alias("id"), "fresh"
    )
    forward_members = forward_edges.union(
        nearest_edges.select("id", "id", F.lit(False))
    ).withColumn("is_own", F.lit(True))
    members = forward_members.union(
        top_edges.select("other", "id", "fresh", F.lit(False))
    )
    hashed_block = F.array(F.pmod(F.xxhash64("hub", "id"), "blocks"))
    block_ids = F.when(
        F.col("is_own"), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(hashed_block)
    sized_members = with_block_count(members, ["hub"], 4 * config.max_neighbours)
    points_with_cutoff = points.join(
        nearest_edges.select("id", "floor"), "id", "left"
    ).fillna({"floor": -2.0})
    member = F.struct("id", "fresh", "floor", "embedding")
    neighbourhoods = (
        lookup_join(
            sized_members.withColumn("block", F.explode(block_ids)),
            points_with_cutoff,
            "id",
        )
        .repartition("hub", "block")
        .groupBy("hub", "block")
        .agg(
            F.sort_array(F.collect_list(member)).alias("members"),
            F.bool_or("fresh").alias("new"),
        )
        .where("new")
        .select("members")
    )
    compare = partial(vectors.offers_from_neighbourhoods, config.max_neighbours)
    return map_partitions(neighbourhoods, compare, vectors.CANDIDATE_SCHEMA).withColumn(
        "fresh", F.lit(True)
    )


def _select_top_neighbours(
    candidates: DataFrame, threshold: float, config: NNDescentConfig
) -> DataFrame:
    """Keep each point's top ``capacity`` candidates, plus all those at or above ``threshold``.

    ``floor`` is the cosine similarity that a new candidate must exceed. Saturated points
    (``is_crowded``) receive no new candidates.
    """
    point_window = Window.partitionBy("id")
    is_link = F.col("cosine") >= threshold
    doublings = F.greatest(
        F.ceil(F.log2((F.col("links") + 1) / config.neighbours)), F.lit(0)
    )
    capacity = F.least(
        config.neighbours * F.pow(2, doublings), F.lit(config.max_neighbours)
    )
    cutoff = F.max(F.when(F.col("rank") == F.col("capacity"), F.col("cosine"))).over(
        point_window
    )
    return (
        candidates.groupBy("id", "other")
        .agg(F.max("cosine").alias("cosine"), F.bool_and("fresh").alias("fresh"))
        .withColumn(
            "rank", F.row_number().over(point_window.orderBy(F.desc("cosine"), "other"))
        )
        .withColumn("links", F.count_if(is_link).over(point_window))
        .withColumn("capacity", capacity.cast("int"))
        .where(is_link | (F.col("rank") <= F.col("capacity")))
        .withColumn("is_crowded", F.col("links") >= config.max_neighbours)
        .withColumn("floor", F.when(F.col("is_crowded"), 2.0).otherwise(cutoff))
    )


def _count_exact_links(
    points: DataFrame, threshold: float, config: NNDescentConfig
) -> DataFrame:
    """Compute the expected link count (``due``) of each sampled point by brute force."""
    sample = points.orderBy(F.xxhash64("id")).limit(config.audit_size).toArrow()
    queries_by_space = {
        group["space"][0].as_py(): (
            group["id"].to_numpy(),
            vectors.to_unit_vectors(group["embedding"]),
        )
        for group in vectors.iter_groups(sample, "space")
    }
    broadcast_queries = points.sparkSession.sparkContext.broadcast(queries_by_space)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for group in (
            group for batch in batches for group in vectors.iter_groups(batch, "space")
        ):
            if queries := broadcast_queries.value.get(group["space"][0].as_py()):
                unit_vectors = vectors.to_unit_vectors(group["embedding"])
                weights = np.ones(len(group), np.int64)
                yield [
                    queries[0],
                    vectors.sum_link_weights(
                        queries[1], unit_vectors, weights, threshold
                    ),
                ]

    expected_links = F.least(F.sum("near") - 1, F.lit(config.max_neighbours)).alias(
        "due"
    )
    counts = map_partitions(points, count_links, "id long, near long")
    return counts.groupBy("id").agg(expected_links).where("due > 0")


def _measure_progress(
    edges: DataFrame, ground_truth: DataFrame, threshold: float
) -> tuple[int, float, float]:
    """Return the new link count of unsaturated points, the fraction of new edges, and the recall."""
    is_new_link = F.col("fresh") & (F.col("cosine") >= threshold) & ~F.col("is_crowded")
    found_per_point = F.when(
        (F.col("rank") == 1) & F.col("due").isNotNull(), F.least("links", "due")
    )
    # Safe to broadcast: the ground truth has at most ``audit_size`` rows.
    new_links, update_rate, found_links = (
        edges.join(F.broadcast(ground_truth), "id", "left")
        .agg(
            F.count_if(is_new_link),
            F.avg(F.col("fresh").cast("int")),
            F.sum(found_per_point),
        )
        .first()
    )
    expected_links = ground_truth.agg(F.sum("due")).first()[0]
    return (
        new_links,
        update_rate or 0.0,
        (found_links or 0) / expected_links if expected_links else 1.0,
    )
