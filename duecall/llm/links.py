"""Find connected components using union-find within tasks and a distributed merge across them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duecall.llm.tasks import Columns, map_partitions, coalesce_batches
from duecall.operators.components import connected_components

_EDGE_BATCH_BYTES = 2**24


def find_components(edges: DataFrame, id_column: str) -> DataFrame:
    """Map each id connected to another id to the smallest id in its component.

    Returns the id as ``id_column``, and ``component_id``. ``edges`` has two id columns. Each task
    first reduces its edges to star graphs, which connect the same ids with fewer and shorter paths.
    """
    star_edges = map_partitions(edges, _reduce_to_stars, "node long, root long")
    return connected_components(star_edges).toDF(id_column, "component_id")


def union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return, for each of ``n_nodes`` nodes, the smallest node in its connected component."""
    parents = np.arange(n_nodes)
    while (roots_differ := parents[left] != parents[right]).any():
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
    return parents


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for edges in coalesce_batches(batches, _EDGE_BATCH_BYTES):
        ids, endpoints = np.unique_inverse(np.stack(edges.columns))
        roots = ids[union_find(len(ids), *endpoints)]
        yield [ids[roots != ids], roots[roots != ids]]
