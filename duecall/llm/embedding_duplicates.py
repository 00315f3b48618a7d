"""Cluster near-duplicate embeddings using NN-descent edges that meet a similarity threshold."""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecall.llm import vectors
from duecall.llm.corpus import with_block_count
from duecall.llm.crowds import merge_dense_components
from duecall.llm.nn_descent import NNDescentConfig, neighbour_graph
from duecall.llm.tasks import Columns, map_groups, map_partitions
from duecall.operators.joins import lookup_join, with_membership_flag
from duecall.session import materialize, configure_session
from duecall.sources.scratch import Materializer, scratch_tables

_LOG = logging.getLogger(__name__)

_BLOCK_POINTS = 1024
# Point kinds: core (close enough to the component root that all pairs are neighbours), crowded
# (saturated neighbour list) or sparse (neither).
_CORE, _CROWDED, _SPARSE = range(3)


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    config: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Link and cluster vectors with the same ``label`` and cosine similarity >= ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other directly linked
    rows), ``component_id`` (the smallest id in the connected component), ``kept`` (whether that is
    the row's own id) and the ``audited_recall`` of the search. Similarities are computed in double
    precision, and no edge falls below the threshold.

    Identical vectors are deduplicated before the search. Points with more edges than the maximum
    neighbour list size are compared with their whole component in tiles, which emit counts rather
    than pairs. Points near the component root need no comparison with each other, so a large
    cluster of near-duplicates takes linear time. All edges leaving such a component are found
    beforehand (see :mod:`duecall.llm.crowds`).

    ``audited_recall`` is the lower of two measurements on the audit sample: the recall of the edges
    expected in the neighbour lists, and the fraction of all true edges that the result both counts
    and places within a single component.

    A row has no edges if its label is null, or its vector is null, empty, all zeros or contains a
    null or non-finite value. Vectors of different dimensions are not compared. Rows with a null id
    are dropped, and a duplicate row counts as another copy of its vector.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    prepared = _prepare_embeddings(embeddings)
    with scratch_tables(configure_session(embeddings.sparkSession)) as store:
        points = store(
            prepared.dropna(subset="space")
            .groupBy("space", "embedding")
            .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
            .dropDuplicates(["id"])
        )
        graph, recall = neighbour_graph(points.drop("copies"), threshold, config, store)
        edges = graph.where(F.col("cosine") >= threshold)
        components, edges = merge_dense_components(
            points, edges, threshold, _BLOCK_POINTS, store
        )
        members = with_membership_flag(
            components.join(points, "id"), edges.where("is_crowded"), "id", "crowded"
        )
        members = store(_classify_points(members, threshold))
        neighbour_counts = (
            _count_sparse_neighbours(edges, members)
            .union(_count_core_neighbours(members))
            .union(_count_neighbours_by_tile(members, threshold, store))
            .groupBy("id")
            .agg(F.sum("partners").alias("partners"))
        )
        clustered_points = store(
            points.join(components, "id", "left")
            .join(neighbour_counts, "id", "left")
            .withColumn("component_id", F.coalesce("component_id", "id"))
            .fillna({"partners": 0})
        )
        recall = min(
            recall, _audit_final_recall(clustered_points, threshold, config.audit_size)
        )
        n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce(
            "partners", F.lit(0)
        )
        component_id = F.coalesce("component_id", "vec_id")
        return materialize(
            lookup_join(
                prepared, clustered_points, ["space", "embedding"], "left"
            ).select(
                "vec_id",
                n_links.alias("n_links"),
                component_id.alias("component_id"),
                (F.col("vec_id") == component_id).alias("kept"),
                F.lit(recall).alias("audited_recall"),
            )
        )


def _prepare_embeddings(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id``, ``embedding`` and the blocking key ``space`` (null for invalid rows)."""
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = (
        F.col("embedding") if is_float32 else F.col("embedding").cast("array<double>")
    )
    is_valid = (
        F.col("label").isNotNull()
        & F.forall(vector, lambda value: F.abs(value) < math.inf)
        & F.exists(vector, lambda value: value != 0)
    )
    return embeddings.where(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        vector.alias("embedding"),
        F.when(is_valid, F.xxhash64("label", F.size(vector))).alias("space"),
    )


def _classify_points(members: DataFrame, threshold: float) -> DataFrame:
    """Add each point's ``kind`` and ``in_crowd``, whether its component has a saturated point.

    By the triangle inequality, any two points within half the threshold angle of the root are
    neighbours.
    """
    dense_ids = (
        members.where("crowded").select(F.col("component_id").alias("id")).distinct()
    )
    roots = members.join(dense_ids, "id").select(
        "component_id", F.col("embedding").alias("root")
    )
    vector, root = F.col("embedding"), F.col("root")
    cosine = F.try_divide(
        _dot(vector, root), F.sqrt(_dot(vector, vector) * _dot(root, root))
    )
    is_core = cosine.between(math.cos(math.acos(threshold) / 2) + 1e-9, 1 + 1e-9)
    kind = F.when(is_core, _CORE).when(F.col("crowded"), _CROWDED).otherwise(_SPARSE)
    return (
        lookup_join(members, roots, "component_id", "left")
        .withColumns({"kind": kind, "in_crowd": root.isNotNull()})
        .select("id", "component_id", "embedding", "copies", "kind", "in_crowd")
    )


def _count_sparse_neighbours(edges: DataFrame, members: DataFrame) -> DataFrame:
    """For each sparse point, return the row count of each of its sparse neighbours."""
    sparse = members.where(F.col("kind") == _SPARSE)
    pairs = edges.where("not is_crowded").select("id", "other")
    return (
        pairs.union(pairs.select("other", "id"))
        .distinct()
        .join(sparse, "id", "left_semi")
        .join(sparse.select(F.col("id").alias("other"), "copies"), "other")
        .select("id", F.col("copies").alias("partners"))
    )


def _count_core_neighbours(members: DataFrame) -> DataFrame:
    core = members.where(F.col("kind") == _CORE)
    sizes = core.groupBy("component_id").agg(F.sum("copies").alias("size"))
    return lookup_join(core, sizes, "component_id").select(
        "id", F.col("size") - F.col("copies")
    )


def _count_neighbours_by_tile(
    members: DataFrame, threshold: float, store: Materializer
) -> DataFrame:
    """Count the edges of ``_CROWDED`` points and the edges between sparse and core points."""
    blocks = store(
        with_block_count(
            members.where("in_crowd"), ["component_id", "kind"], _BLOCK_POINTS
        )
        .withColumn("part", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("block", F.xxhash64("component_id", "kind", "part"))
    )
    block_keys = blocks.select("component_id", "kind", "block").distinct()
    dense_keys = block_keys.where(F.col("kind") != _SPARSE).toDF(
        "component_id", "other_kind", "other"
    )
    tile_blocks = (
        block_keys.where(F.col("kind") != _CORE)
        .join(dense_keys, "component_id")
        .where("kind != other_kind or block <= other")
        .select(
            F.xxhash64("block", "other").alias("tile"),
            F.array("block", "other").alias("pair"),
        )
        .select("tile", F.explode(F.array_distinct("pair")).alias("block"))
    )

    def count_neighbours(tile: pa.Table) -> Iterator[Columns]:
        sides = list(vectors.iter_groups(tile, "block"))
        for left, right in zip(sides, reversed(sides)):
            unit_vectors = (
                vectors.to_unit_vectors(side["embedding"]) for side in (left, right)
            )
            counts = vectors.sum_link_weights(
                *unit_vectors, right["copies"].to_numpy(), threshold
            )
            yield [
                left["id"].to_numpy(),
                counts - (left is right) * left["copies"].to_numpy(),
            ]

    tiles = tile_blocks.join(blocks, "block").select(
        "tile", "block", "id", "embedding", "copies"
    )
    return map_groups(tiles, ["tile"], count_neighbours, "id long, partners long")


def _audit_final_recall(
    clustered_points: DataFrame, threshold: float, audit_size: int
) -> float:
    """Estimate recall by checking a sample's ``partners`` and ``component_id`` by brute force."""
    sample = clustered_points.orderBy(F.xxhash64("id")).limit(audit_size).toArrow()
    queries_by_space = {
        group["space"][0].as_py(): group
        for group in vectors.iter_groups(sample, "space")
    }
    broadcast_queries = clustered_points.sparkSession.sparkContext.broadcast(
        queries_by_space
    )

    def count_true_edges(queries: pa.Table, candidates: pa.RecordBatch) -> Columns:
        query_vectors = vectors.to_unit_vectors(queries["embedding"])
        ids = queries["id"].to_numpy()
        component_ids, (expected, in_component) = queries[
            "component_id"
        ].to_numpy(), np.zeros((2, len(ids)), np.int64)
        for start in range(0, len(candidates), _BLOCK_POINTS):
            block = candidates.slice(start, _BLOCK_POINTS)
            is_edge = (
                query_vectors @ vectors.to_unit_vectors(block["embedding"]).T
                >= threshold
            )
            is_edge &= ids[:, None] != block["id"].to_numpy()
            copies = block["copies"].to_numpy()
            expected += is_edge @ copies
            in_component += (
                is_edge & (component_ids[:, None] == block["component_id"].to_numpy())
            ) @ copies
        return [
            column[expected > 0]
            for column in (ids, queries["partners"].to_numpy(), expected, in_component)
        ]

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for group in (
            group for batch in batches for group in vectors.iter_groups(batch, "space")
        ):
            if queries := broadcast_queries.value.get(group["space"][0].as_py()):
                yield count_true_edges(queries, group)

    expected, in_component, found = (
        map_partitions(
            clustered_points,
            audit_partition,
            "id long, partners long, due long, inside long",
        )
        .groupBy("id", "partners")
        .agg(F.sum("due").alias("due"), F.sum("inside").alias("inside"))
        .agg(F.sum("due"), F.sum("inside"), F.sum(F.least("partners", "inside")))
        .first()
    )
    broadcast_queries.unpersist()
    if found != expected:
        message = (
            "Of %d audited links %d are missing, and %d of those join two components"
        )
        _LOG.warning(message, expected, expected - found, expected - in_component)
    return found / expected if expected else 1.0


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)
