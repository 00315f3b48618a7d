"""Approximate matching of word sequences by edit distance, using the CGK embedding.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current word, and a random bit derived from the step and that word decides whether
to advance. Two walks misaligned by an edit resynchronize and then stay aligned, so a small edit
distance becomes a small Hamming distance, which can be detected by sampling a few positions.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np

from duecall.llm.arrays import find_matching_indices, splitmix64, concat_ranges

_SAMPLES_PER_WALK = 4
_POSITIONS_PER_SAMPLE = 3
# Maximum steps spanned by a sample's positions, since aligned walks tend to stay aligned locally.
_SAMPLE_SPAN = 24
_WALK_COUNTS = (2, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256, 384, 512)
_NUM_PROBES = 400
_MAX_EMBEDDED_WORDS = 2**21
_MAX_WINDOW_LENGTH = 255


class CgkEmbedding:
    """Locality-sensitive hashing (LSH) of fixed-length windows by sampling multiple CGK walks."""

    def __init__(self, length: int, num_walks: int) -> None:
        rng = np.random.default_rng([length, num_walks])
        # A walk advances every other step on average, so this many steps roughly cover the window.
        num_steps = max(2 * length, _POSITIONS_PER_SAMPLE)
        stride = min(num_steps, _SAMPLE_SPAN) // _POSITIONS_PER_SAMPLE
        shape = (num_walks, _SAMPLES_PER_WALK, _POSITIONS_PER_SAMPLE)
        starts = rng.integers(
            0, num_steps - stride * _POSITIONS_PER_SAMPLE + 1, (*shape[:2], 1)
        )
        self.length = length
        self._sampled = (
            starts + stride * np.arange(shape[2]) + rng.integers(0, stride, shape)
        )
        self._salts = rng.integers(0, 2**64, (*shape, 1), np.uint64) | 1
        self._coins = rng.integers(0, 2**64, (num_steps, num_walks, 1), np.uint64) | 1

    def keys(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of ``starts`` with one row of bucket keys per window."""
        num_steps, num_walks, _ = self._coins.shape
        batch_size = max(_MAX_EMBEDDED_WORDS // (num_steps * num_walks), 1)
        for batch in np.split(starts, range(batch_size, len(starts), batch_size)):
            windows = words.take(
                batch[:, None] + np.arange(self.length + 1), mode="clip"
            )
            # Pad with zero: its random bit is always 0, so a walk never advances past it.
            windows[:, -1] = 0
            pointers = np.tile(
                np.arange(len(batch)) * (self.length + 1), (num_walks, 1)
            )
            embedded = np.empty((num_steps, num_walks, len(batch)), np.uint64)
            for step, multipliers in enumerate(self._coins):
                embedded[step] = windows.take(pointers)
                pointers += (embedded[step] * multipliers).view(np.int64) < 0
            sampled = embedded[self._sampled, np.arange(num_walks)[:, None, None]]
            yield batch, ((sampled + 1) * self._salts).sum(axis=2).reshape(
                -1, len(batch)
            ).T


@lru_cache
def walks_for(length: int, max_edit_share: float, recall: float) -> int:
    """Return the fewest walks that reach ``recall`` on random copies with the maximum edit count.

    Only the window at the start of each copy is evaluated. A search also tries adjacent windows.
    """
    rng = np.random.default_rng(length)
    max_edits = allowed_edits(length, max_edit_share)
    originals = rng.integers(1, 2**64, (_NUM_PROBES, length + max_edits), np.uint64)
    copies = originals[:, :length].copy()
    for copy, words in zip(copies, originals.tolist()):
        for position, edit_type, word in rng.integers(
            0, (length, 3, 2**62), (max_edits, 3)
        ).tolist():
            # Edit types: 0 = insertion, 1 = substitution, 2 = deletion.
            words[position : position + (edit_type > 0)] = [word] * (edit_type < 2)
        copy[:] = words[:length]
    starts = np.arange(_NUM_PROBES) * length
    for num_walks in _WALK_COUNTS:
        embedding = CgkEmbedding(length, num_walks)
        key_batches = (
            embedding.keys(rows.ravel(), starts)
            for rows in (originals[:, :length], copies)
        )
        num_matches = sum(
            (original_keys == copy_keys).any(axis=1).sum()
            for (_, original_keys), (_, copy_keys) in zip(*key_batches)
        )
        if num_matches >= recall * _NUM_PROBES:
            return num_walks
    raise ValueError(
        f"A recall of {recall} is out of reach at {max_edits} edits in {length} words"
    )


def allowed_edits(length: int, max_edit_share: float) -> int:
    """Return the maximum number of word insertions, substitutions and deletions for an item."""
    return math.floor(length * max_edit_share + 1e-9)


class ItemIndex:
    """An LSH index over a bounded set of items, each an array of at least two word hashes.

    Very long items are indexed as consecutive chunks, which bounds the length and number of
    embeddings. If a copy is within an edit ratio, at least one of its chunks is too.
    Candidates are always verified against the full item.
    """

    def __init__(
        self, items: Sequence[np.ndarray], max_edit_share: float, recall: float
    ) -> None:
        self._items = items
        self._max_edit_share = max_edit_share
        # One bitmask per hashed bigram, with bit ``length % 64`` set for each chunk containing it.
        self._pair_lengths = np.zeros(
            2 ** (8 * sum(map(len, items))).bit_length(), np.uint64
        )
        # For each chunk: its item index and its word offset within that item.
        self._origins = []
        chunks = []
        chunk_ids_by_length = defaultdict(list)
        for item_index, item in enumerate(items):
            num_chunks = math.ceil(len(item) / _MAX_WINDOW_LENGTH)
            for start, end in pairwise(
                len(item) * i // num_chunks for i in range(num_chunks + 1)
            ):
                chunk_ids_by_length[end - start].append(len(chunks))
                self._origins.append((item_index, start))
                chunks.append(item[start:end])
                self._pair_lengths[self._pair_slots(chunks[-1])] |= (
                    1 << (end - start) % 64
                )
        self._tables = []
        for length, chunk_ids in chunk_ids_by_length.items():
            num_walks = walks_for(
                max(20, 2 ** length.bit_length()), max_edit_share, recall
            )
            embedding = CgkEmbedding(length, num_walks)
            words = np.concatenate([chunks[chunk_id] for chunk_id in chunk_ids])
            key_batches = embedding.keys(words, np.arange(len(chunk_ids)) * length)
            keys = np.concatenate([rows for _, rows in key_batches])
            order = np.argsort(keys, axis=None)
            key_chunk_ids = np.array(chunk_ids, np.int32)[order // keys.shape[1]]
            self._tables.append((embedding, keys.ravel()[order], key_chunk_ids))

    def search(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the text index, item index, minimum edit distance and end offset of each match.

        ``words`` holds the concatenated word hashes of all texts, which start at ``offsets``.
        """
        for (text_index, item_index), starts in self._candidates(
            words, offsets
        ).items():
            item = self._items[item_index]
            text_words = words[offsets[text_index] : offsets[text_index + 1]]
            max_edits = allowed_edits(len(item), self._max_edit_share)
            if len(text_words) < len(item) - max_edits:
                continue
            starts = np.sort(starts) - offsets[text_index]
            matches = []
            for cluster in np.split(
                starts, np.flatnonzero(np.diff(starts) > len(item)) + 1
            ):
                start = max(cluster[0] - len(item), 0)
                distance, end = find_closest_match(
                    item, text_words[start : cluster[-1] + 2 * len(item)]
                )
                matches.append((distance, start + end))
            if min(matches)[0] <= max_edits:
                yield text_index, item_index, *min(matches)

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], list]:
        """Return candidate start offsets for each (text, item) pair, based on bucket collisions."""
        length_masks = self._pair_lengths[self._pair_slots(words)]
        bigram_positions = np.flatnonzero(length_masks)
        length_masks = length_masks[bigram_positions]
        candidates = defaultdict(list)
        for embedding, item_keys, key_chunk_ids in self._tables:
            hits = bigram_positions[length_masks & 1 << embedding.length % 64 != 0]
            if not len(
                candidate_starts := self._possible_starts(hits, embedding.length)
            ):
                continue
            for starts, keys in embedding.keys(words, candidate_starts):
                query_indices, match_indices = find_matching_indices(
                    item_keys, keys.ravel()
                )
                packed_pairs = (
                    starts[query_indices // keys.shape[1]] * len(self._origins)
                    + key_chunk_ids[match_indices]
                )
                match_starts, chunk_ids = np.divmod(
                    np.unique(packed_pairs), len(self._origins)
                )
                text_indices = np.searchsorted(offsets, match_starts, "right") - 1
                for text_index, chunk_id, start in zip(
                    text_indices.tolist(), chunk_ids.tolist(), match_starts.tolist()
                ):
                    item_index, chunk_offset = self._origins[chunk_id]
                    candidates[text_index, item_index].append(start - chunk_offset)
        return candidates

    def _possible_starts(self, hits: np.ndarray, length: int) -> np.ndarray:
        """Return the start offsets of windows with enough bigram ``hits`` to be candidates.

        An edit changes at most two of an item's bigrams, so this filter has no false negatives.
        """
        min_hits = length - 1 - 2 * allowed_edits(length, self._max_edit_share)
        earliest = hits[min_hits - 1 :] - length + 2
        latest = hits[: len(earliest)]
        earliest, latest = earliest[earliest <= latest], latest[earliest <= latest]
        earliest = np.maximum(earliest, np.append(0, latest[:-1] + 1))
        return concat_ranges(earliest, latest - earliest + 1)

    def _pair_slots(self, words: np.ndarray) -> np.ndarray:
        return (
            splitmix64(3 * words[:-1] + words[1:]) & len(self._pair_lengths) - 1
        ).view(np.int64)


def find_closest_match(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``item`` in ``words``.

    Uses the bit-vector algorithm of Myers (1999), which encodes each column of the distance
    matrix as bitmasks of its positive and negative vertical deltas.
    """
    match_masks = defaultdict(int)
    for position, word in enumerate(item.tolist()):
        match_masks[word] |= 1 << position
    all_rows_mask = 2 ** len(item) - 1
    last_row_mask = 2 ** (len(item) - 1)
    vert_pos = all_rows_mask
    vert_neg = 0
    distance = len(item)
    best = (len(item), 0)
    for end, word in enumerate(words.tolist(), start=1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & all_rows_mask
        vert_neg = horiz_pos << 1 & diag_zero
        vert_neg &= all_rows_mask
        if distance < best[0]:
            best = distance, end
    return best
