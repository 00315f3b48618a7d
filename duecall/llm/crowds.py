"""Find the edges that connect dense components to the rest of the neighbour graph.

A component is dense if it contains a saturated (``crowded``) point, one whose neighbour list is
full. A full list accepts no more edges, so the graph may miss the few that leave the component.
By the triangle inequality, their endpoints lie within the component's radius plus the threshold
angle of its root. Each such candidate is compared with the whole component in bounded-size tiles.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecall.llm import vectors
from duecall.llm.links import find_components
from duecall.llm.tasks import Columns, map_groups, map_partitions
from duecall.operators.joins import lookup_join, with_membership_flag
from duecall.sources.scratch import Materializer

# In radians; well above the rounding error of arccos for a cosine near 1.
_ANGLE_MARGIN = 1e-5


def merge_dense_components(
    points: DataFrame,
    edges: DataFrame,
    threshold: float,
    block_size: int,
    store: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Merge the connected components of ``edges`` until no edge leaves a dense component.

    Returns the components and the extended edges. Of the edges leaving a dense component, all
    those between two unsaturated points are added. The others are used only as needed to preserve
    connectivity.
    """
    edges = edges.select("id", "other", "is_crowded")
    components = store(find_components(edges.select("id", "other"), "id"))
    if edges.where("is_crowded").isEmpty():
        return components, edges
    points = with_membership_flag(
        points.drop("copies"), edges.where("is_crowded"), "id", "crowded"
    )
    visited_ids = points.select("id").limit(0)
    while True:
        unvisited = points.join(components, "id", "left").join(
            visited_ids, "id", "left_anti"
        )
        unvisited = store(
            unvisited.withColumn("component_id", F.coalesce("component_id", "id"))
        )
        dense_ids = components.join(
            edges.where("is_crowded"), "id", "left_semi"
        ).select("component_id")
        members = store(lookup_join(unvisited, dense_ids.distinct(), "component_id"))
        if members.isEmpty():
            return components, edges
        candidates = store(
            _find_bridge_candidates(members, unvisited, threshold, block_size, store)
        )
        if candidates.isEmpty():
            return components, edges
        bridges = store(_find_bridge_edges(members, candidates, threshold, block_size))
        if bridges.isEmpty():
            return components, edges
        components = store(
            find_components(components.union(bridges.select("id", "other")), "id")
        )
        edges = edges.union(
            bridges.where("is_sparse").select("id", "other", F.lit(False))
        )
        visited_ids = visited_ids.union(members.select("id"))


def _find_bridge_candidates(
    members: DataFrame,
    points: DataFrame,
    threshold: float,
    block_size: int,
    store: Materializer,
) -> DataFrame:
    """Pair each point with every other dense component (``crowd``) within the angle bound."""
    embedding_type = points.schema["embedding"].dataType.simpleString()

    def filter_by_angle(balls: pa.Table, block: pa.Table) -> Iterator[Columns]:
        ball_components = balls["component_id"].to_numpy()
        point_components = block["component_id"].to_numpy()
        max_angles = balls["radius"].to_numpy() + math.acos(threshold) + _ANGLE_MARGIN
        is_near = (
            _cosines_to_angles(_pairwise_cosines(balls, block)) <= max_angles[:, None]
        ) & (ball_components[:, None] != point_components)
        for i in np.flatnonzero(is_near.any(axis=1)):
            candidates = block.select(["id", "crowded", "embedding"]).filter(is_near[i])
            yield [
                np.full(len(candidates), ball_components[i]),
                *(c.combine_chunks() for c in candidates.columns),
            ]

    schema = f"crowd long, id long, crowded boolean, embedding {embedding_type}"
    return _map_block_pairs(
        store(_compute_bounding_balls(members)),
        points,
        "space",
        block_size,
        filter_by_angle,
        schema,
    )


def _compute_bounding_balls(members: DataFrame) -> DataFrame:
    """Return each component's root ``embedding`` and ``radius``, the maximum angle to the root."""
    roots = members.groupBy("space", "component_id").agg(
        F.min_by("embedding", "id").alias("root")
    )

    def compute_angles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for group in (
            group for batch in batches for group in vectors.iter_groups(batch, "space")
        ):
            products = vectors.to_unit_vectors(
                group["embedding"]
            ) * vectors.to_unit_vectors(group["root"])
            yield [group["component_id"], _cosines_to_angles(products.sum(axis=1))]

    members_with_root = lookup_join(members, roots.drop("space"), "component_id")
    angles = map_partitions(
        members_with_root, compute_angles, "component_id long, angle double"
    )
    radii = angles.groupBy("component_id").agg(F.max("angle").alias("radius"))
    return roots.withColumnRenamed("root", "embedding").join(radii, "component_id")


def _find_bridge_edges(
    members: DataFrame, candidates: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return one edge per matching candidate and tile, plus all between unsaturated points."""

    def find_edges(left: pa.Table, right: pa.Table) -> Iterator[Columns]:
        is_edge = _pairwise_cosines(left, right) >= threshold
        is_sparse = ~left["crowded"].to_numpy()[:, None] & ~right["crowded"].to_numpy()
        is_first = np.arange(len(left))[:, None] == is_edge.argmax(axis=0)
        rows, cols = np.nonzero(is_edge & (is_sparse | is_first))
        yield [
            left["id"].to_numpy()[rows],
            right["id"].to_numpy()[cols],
            is_sparse[rows, cols],
        ]

    aligned_members = members.withColumnRenamed("component_id", "crowd").select(
        *candidates.columns
    )
    schema = "id long, other long, is_sparse boolean"
    return _map_block_pairs(
        aligned_members, candidates, "crowd", block_size, find_edges, schema
    )


def _map_block_pairs(
    left: DataFrame,
    right: DataFrame,
    key: str,
    block_size: int,
    func: Callable[[pa.Table, pa.Table], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to every pair of ``left`` and ``right`` blocks with the same ``key``."""
    num_blocks = F.ceil(F.count("*") / block_size)
    block_cols = ["left_block", "right_block"]
    counts = [
        df.groupBy(key).agg(num_blocks.alias(name))
        for df, name in zip((left, right), block_cols)
    ]

    def assign_tiles(df: DataFrame, side: int) -> DataFrame:
        block_col = block_cols[side]
        other_col = block_cols[1 - side]
        return (
            lookup_join(df, counts[0].join(counts[1], key), key)
            .withColumns(
                {
                    block_col: F.pmod(F.xxhash64("embedding"), block_col),
                    "side": F.lit(side),
                }
            )
            .withColumn(
                other_col, F.explode(F.sequence(F.lit(0), F.col(other_col) - 1))
            )
        )

    def process_tile(tile: pa.Table) -> Iterator[Columns]:
        if len(sides := list(vectors.iter_groups(tile, "side"))) == 2:
            yield from func(*sides)

    tiles = assign_tiles(left, 0).unionByName(
        assign_tiles(right, 1), allowMissingColumns=True
    )
    return map_groups(tiles, [key, *block_cols], process_tile, schema)


def _pairwise_cosines(left: pa.Table, right: pa.Table) -> np.ndarray:
    return (
        vectors.to_unit_vectors(left["embedding"])
        @ vectors.to_unit_vectors(right["embedding"]).T
    )


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))
