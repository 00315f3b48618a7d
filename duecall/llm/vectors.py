"""Cosine similarity kernels that nearest-neighbour search tasks run on bounded sets of vectors.

Only vectors in the same ``space`` are compared; they have the same label and dimension.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from duecall.llm.arrays import flatten_lists, concat_ranges
from duecall.llm.tasks import Columns

CANDIDATE_SCHEMA = "id long, other long, cosine double"

_CODE_BITS = 63
_COSINES_PER_BATCH = 2**21


def to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    """Convert non-zero vectors of equal dimension to a float64 matrix of L2-normalised rows."""
    vectors = flatten_lists(embeddings).astype(np.float64).reshape(len(embeddings), -1)
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def iter_groups(
    batch: pa.RecordBatch | pa.Table, key: str
) -> Iterator[pa.RecordBatch | pa.Table]:
    """Yield the rows grouped by ``key``, preserving row order within each group."""
    values = batch[key].to_numpy()
    order = np.argsort(values, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(values[order])) + 1):
        if len(indices):
            yield batch.take(indices)


def sign_codes(seeds: range, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each point once per seed, with its ``ordering`` key and random-hyperplane LSH code."""
    for points in (
        points for batch in batches for points in iter_groups(batch, "space")
    ):
        vectors = to_unit_vectors(points["embedding"])
        for seed in seeds:
            planes = np.random.default_rng(seed).standard_normal(
                (vectors.shape[1], _CODE_BITS)
            )
            codes = (vectors @ planes > 0) @ (1 << np.arange(_CODE_BITS))
            yield [
                points["space"].to_numpy() ^ seed,
                codes,
                points["id"],
                points["embedding"],
            ]


def offers_from_runs(
    reach: int, count: int, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the top ``count`` candidates within ``reach`` rows, for points sorted by LSH code.

    Each point's least similar match that meets ``threshold`` is also emitted, as it may be the
    only edge out of a dense cluster.
    """
    for points in (
        points for batch in batches for points in iter_groups(batch, "ordering")
    ):
        vectors = to_unit_vectors(points["embedding"])
        ids = points["id"].to_numpy()
        for start in range(0, len(ids), reach):
            block = slice(start, start + reach)
            window = slice(max(start - reach, 0), start + 2 * reach)
            cosines = vectors[block] @ vectors[window].T
            cosines[ids[block, None] == ids[window]] = -np.inf
            least_similar = np.where(cosines >= threshold, cosines, 3 - cosines).argmin(
                axis=1
            )
            candidates = np.column_stack(
                [_top_k_indices(cosines, count), least_similar]
            )
            scores = np.take_along_axis(cosines, candidates, axis=1)
            query_idx, _ = valid_idx = np.nonzero(np.isfinite(scores))
            yield [
                ids[block][query_idx],
                ids[window][candidates[valid_idx]],
                scores[valid_idx],
            ]


def offers_from_neighbourhoods(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield candidate pairs among each neighbourhood's ``members``, which must be sorted by id.

    Each member gets its top ``count`` candidates with a similarity above its ``floor``. Pairs in
    which neither member is ``fresh`` have already been compared and are skipped.
    """
    for batch in batches:
        members = batch["members"].flatten()
        sizes = batch["members"].value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        dims = members.field("embedding").value_lengths().to_numpy()[starts]
        for size, dim in np.unique(np.column_stack([sizes, dims]), axis=0).tolist():
            group_starts = starts[(sizes == size) & (dims == dim)]
            chunk_size = max(_COSINES_PER_BATCH // (size * max(size, dim)), 1)
            for chunk in np.split(
                group_starts, range(chunk_size, len(group_starts), chunk_size)
            ):
                yield _local_join(
                    members.take(concat_ranges(chunk, np.full(len(chunk), size))),
                    size,
                    count,
                )


def sum_link_weights(
    queries: np.ndarray, candidates: np.ndarray, weights: np.ndarray, threshold: float
) -> np.ndarray:
    """For each query, sum the weights of candidates whose similarity meets ``threshold``."""
    chunk_size = max(_COSINES_PER_BATCH // len(candidates), 1)
    chunks = np.split(queries, range(chunk_size, len(queries), chunk_size))
    return np.concatenate(
        [(chunk @ candidates.T >= threshold) @ weights for chunk in chunks]
    )


def _local_join(members: pa.StructArray, size: int, count: int) -> Columns:
    vectors = to_unit_vectors(members.field("embedding"))
    vectors = vectors.reshape(-1, size, vectors.shape[1])
    ids, floors, is_new = (
        np.array(members.field(name)).reshape(-1, size)
        for name in ("id", "floor", "fresh")
    )
    # Mutual neighbours appear twice. Keep the last entry, which is fresh if either one is.
    dedup_mask = np.column_stack([ids[:, 1:] != ids[:, :-1], np.ones(len(ids), bool)])
    cosines = vectors @ vectors.transpose(0, 2, 1)
    is_candidate = (cosines > floors[:, :, None]) & (
        is_new[:, :, None] | is_new[:, None, :]
    )
    is_candidate &= (
        dedup_mask[:, :, None] & dedup_mask[:, None, :] & ~np.eye(size, dtype=bool)
    )
    cosines[~is_candidate] = -np.inf
    candidates = _top_k_indices(cosines, count)
    scores = np.take_along_axis(cosines, candidates, axis=2)
    group_idx, query_idx, _ = valid_idx = np.nonzero(np.isfinite(scores))
    return [
        ids[group_idx, query_idx],
        ids[group_idx, candidates[valid_idx]],
        scores[valid_idx],
    ]


def _top_k_indices(values: np.ndarray, count: int) -> np.ndarray:
    count = min(count, values.shape[-1])
    return np.argpartition(values, -count, axis=-1)[..., -count:]
