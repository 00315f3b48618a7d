"""Substring deduplication across a corpus using difference-cover anchors.

A difference cover is a set of residues whose differences give every residue modulo its period. For
any two positions, some shift smaller than the period therefore maps both onto the cover. If anchors
of ``window - period + 1`` words are hashed at cover positions only, two equal windows always
contain an equal anchor at the same offset. Only duplicate anchors are extended to the windows
around them, and those windows are compared in full.

Occurrences are never compared pairwise. Each is compared with the first occurrence of its hash,
once map-side and again after the shuffle, so a passage that makes up a third of the corpus costs
no more than any other.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duecall.llm.arrays import (
    to_list_array,
    flatten_lists,
    find_matching_indices,
    counts_to_offsets,
    pack_by_destination,
    is_run_start,
)
from duecall.llm.corpus import split_into_chunks, select_texts
from duecall.llm.tasks import (
    Columns,
    map_cogroups,
    map_groups,
    slice_by_bytes,
    stream_groups,
)
from duecall.llm.words import Words

# Perfect difference sets by period: each non-zero residue occurs as a difference exactly once.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# Shorter anchors would often repeat by chance.
_MIN_ANCHOR_LENGTH = 8
_OCCURRENCES_PER_SORT = 2**20

_HASHES_SCHEMA = "bucket long, keys array<{}>, doc_ids array<long>, starts array<int>"
_POSITIONS_SCHEMA = "chunk long, doc_ids array<long>, starts array<int>"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed_spans array<struct<start: int, end: int>>"
)


def deduplicate_substrings(
    documents: DataFrame, window: int = 20, keep_spacing: bool = True
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Words are split on ASCII whitespace and compared exactly. Returns ``doc_id``, the remaining
    ``text``, ``n_words``, ``n_removed`` and ``removed_spans`` (half-open ranges of word indices).

    Null text is treated as empty, and no words are removed from a text shorter than the window.
    Rows with a null ID are dropped. Rows that share an ID are treated as one document, so neither
    is earlier than the other.

    Args:
        keep_spacing: Preserve each remaining word's leading whitespace instead of using one space.
    """
    if window < 1:
        raise ValueError("A window must have at least one word")
    period = max(
        p for p in DIFFERENCE_COVERS if p == 1 or window - p + 1 >= _MIN_ANCHOR_LENGTH
    )
    texts, num_chunks = split_into_chunks(select_texts(documents))
    search = _SubstringSearch(window, period, num_chunks)
    # A collision between truncated anchor hashes only causes an unnecessary extension.
    anchors = map_groups(texts, ["chunk"], search.anchors, _HASHES_SCHEMA.format("int"))
    duplicate_anchors = stream_groups(
        anchors, "bucket", partial(search.repeats, with_first=True), _POSITIONS_SCHEMA
    )
    windows = map_cogroups(
        texts,
        duplicate_anchors,
        "chunk",
        search.extensions,
        _HASHES_SCHEMA.format("long"),
    )
    duplicate_windows = stream_groups(
        windows, "bucket", partial(search.repeats, with_first=False), _POSITIONS_SCHEMA
    )
    return map_cogroups(
        texts,
        duplicate_windows,
        "chunk",
        partial(search.cut, keep_spacing),
        _RESULT_SCHEMA,
    )


class _Occurrences(NamedTuple):
    """Word n-gram hashes, with the document ID and starting word index of each n-gram."""

    keys: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray

    def take(self, indices: np.ndarray) -> "_Occurrences":
        return _Occurrences(*(column[indices] for column in self))

    def firsts_and_repeats(self, with_first: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each key's first occurrence and the indices of its duplicates.

        With ``with_first``, the duplicates also include the first occurrence of each repeated key.
        """
        order = np.argsort(self.keys)
        is_first = is_run_start(self.keys[order])
        is_shared = ~(is_first & np.roll(is_first, -1))
        shared_indices = order[is_shared]
        order[is_shared] = shared_indices = shared_indices[
            np.lexsort(self.take(shared_indices)[::-1])
        ]
        first_indices = shared_indices[is_first[is_shared]][
            np.cumsum(is_first[is_shared]) - 1
        ]
        is_duplicate = self.doc_ids[shared_indices] != self.doc_ids[first_indices]
        is_duplicate |= self.starts[shared_indices] != self.starts[first_indices]
        repeated_firsts = first_indices[is_duplicate][
            is_run_start(first_indices[is_duplicate]) & with_first
        ]
        return np.sort(order[is_first]), np.sort(
            np.concatenate([shared_indices[is_duplicate], repeated_firsts])
        )


class _ReportedPositions:
    """Duplicate positions reported by the hash buckets for the documents in one chunk."""

    def __init__(self, positions: pa.Table) -> None:
        doc_ids = flatten_lists(positions["doc_ids"])
        order = np.argsort(doc_ids)
        self._doc_ids = doc_ids[order]
        self._starts = flatten_lists(positions["starts"])[order]

    def tally(self, doc_ids: np.ndarray, words: Words, width: int) -> np.ndarray:
        """Count the reported ``width``-word spans starting before each word, and append the total."""
        text_indices, match_indices = find_matching_indices(self._doc_ids, doc_ids)
        in_bounds = self._starts[match_indices] + width <= words.counts[text_indices]
        is_span_start = np.zeros(len(words), bool)
        is_span_start[
            (words.offsets[text_indices] + self._starts[match_indices])[in_bounds]
        ] = True
        return counts_to_offsets(is_span_start)


class _SubstringSearch(NamedTuple):
    """Executor-side steps of the search. The number of hash buckets equals the number of chunks."""

    window: int
    period: int
    chunks: int

    @property
    def anchor_width(self) -> int:
        return self.window - self.period + 1

    def anchors(self, texts: pa.Table) -> Iterator[Columns]:
        """Hash the word n-grams that start at difference-cover positions."""
        on_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])

        def select_anchors(
            _: np.ndarray, words: Words
        ) -> tuple[np.ndarray, np.ndarray]:
            text_indices, starts = words.windows(self.anchor_width)
            is_anchor = on_cover[(starts - words.offsets[text_indices]) % self.period]
            return text_indices[is_anchor], starts[is_anchor]

        return self._hashed(
            texts, select_anchors, self.anchor_width, np.int32, with_first=True
        )

    def extensions(
        self, texts: pa.Table, duplicate_anchors: pa.Table
    ) -> Iterator[Columns]:
        """Hash every full window that contains a duplicate anchor."""
        anchors = _ReportedPositions(duplicate_anchors)

        def select_windows(
            doc_ids: np.ndarray, words: Words
        ) -> tuple[np.ndarray, np.ndarray]:
            prefix_counts = anchors.tally(doc_ids, words, self.anchor_width)
            text_indices, starts = words.windows(self.window)
            has_anchor = prefix_counts[starts + self.period] > prefix_counts[starts]
            return text_indices[has_anchor], starts[has_anchor]

        return self._hashed(
            texts, select_windows, self.window, np.int64, with_first=False
        )

    def repeats(
        self, bucket: Iterator[pa.RecordBatch], with_first: bool
    ) -> Iterator[Columns]:
        """Emit a bucket's duplicates by chunk, keeping only each key's first occurrence as state."""
        buffer = []
        remaining_capacity = _OCCURRENCES_PER_SORT
        for batch in bucket:
            if (bucket_id := batch["bucket"][0].as_py()) < 0:
                yield [
                    np.full(len(batch), ~bucket_id),
                    batch["doc_ids"],
                    batch["starts"],
                ]
                continue
            buffer.append(
                _Occurrences(
                    *(flatten_lists(batch[name]) for name in _Occurrences._fields)
                )
            )
            if (remaining_capacity := remaining_capacity - len(buffer[-1].keys)) <= 0:
                yield self._settle(buffer, with_first)
                remaining_capacity = _OCCURRENCES_PER_SORT
        if buffer:
            yield self._settle(buffer, with_first)

    def cut(
        self, keep_spacing: bool, texts: pa.Table, duplicate_windows: pa.Table
    ) -> Iterator[Columns]:
        """Remove the words covered by ``duplicate_windows``."""
        windows = _ReportedPositions(duplicate_windows)
        for batch in slice_by_bytes(texts):
            words = Words(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            prefix_counts = windows.tally(doc_ids, words, self.window)[1:]
            is_removed = (
                prefix_counts > np.pad(prefix_counts, (self.window, 0))[: len(words)]
            )
            n_removed = np.diff(counts_to_offsets(is_removed)[words.offsets])
            text = words.joined(~is_removed, keep_spacing)
            yield [
                doc_ids,
                text,
                words.counts,
                n_removed,
                _find_removed_spans(is_removed, words.offsets),
            ]

    def _hashed(
        self,
        texts: pa.Table,
        select_ngrams: Callable,
        width: int,
        key_type: type,
        with_first: bool,
    ) -> Iterator[Columns]:
        """Route each selected n-gram's first occurrence in this chunk to its hash bucket.

        Duplicates within the chunk are resolved map-side and emitted to a dedicated per-chunk
        bucket with a negative ID.
        """
        occurrences, buckets = [], []
        for batch in slice_by_bytes(texts):
            words = Words(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            text_indices, starts = select_ngrams(doc_ids, words)
            relative_starts = (starts - words.offsets[text_indices]).astype(np.int32)
            occurrences.append(
                _Occurrences(
                    words.window_hashes(starts, width),
                    doc_ids[text_indices],
                    relative_starts,
                )
            )
            # Bucket by a second hash to add collision resistance beyond the key's 64 bits.
            buckets.append(
                (words.window_hashes(starts, width, 1) % self.chunks).astype(np.int32)
            )
        occurrences = _joined(occurrences)
        first_indices, duplicate_indices = occurrences.firsts_and_repeats(with_first)
        _, doc_ids, starts = occurrences.take(duplicate_indices)
        yield [[~texts["chunk"][0].as_py()], [[]], [doc_ids], [starts]]
        keys, doc_ids, starts = occurrences.take(first_indices)
        yield pack_by_destination(
            np.concatenate(buckets)[first_indices],
            keys.astype(key_type),
            doc_ids,
            starts,
        )

    def _settle(self, buffer: list[_Occurrences], with_first: bool) -> Columns:
        """Compact ``buffer`` in place to first occurrences and return duplicate positions by chunk."""
        occurrences = _joined(buffer)
        first_indices, duplicate_indices = occurrences.firsts_and_repeats(with_first)
        buffer[:] = [occurrences.take(first_indices)]
        _, doc_ids, starts = occurrences.take(duplicate_indices)
        return pack_by_destination(doc_ids % self.chunks, doc_ids, starts)


def _joined(parts: list[_Occurrences]) -> _Occurrences:
    return _Occurrences(*map(np.concatenate, zip(*parts)))


def _find_removed_spans(is_removed: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the contiguous spans of removed words in each text."""
    boundaries = np.union1d(np.flatnonzero(is_run_start(is_removed)), offsets)
    starts = boundaries[:-1][is_removed[boundaries[:-1]]]
    ends = boundaries[1:][is_removed[boundaries[:-1]]]
    counts = np.diff(np.searchsorted(starts, offsets))
    base_offsets = np.repeat(offsets[:-1], counts)
    spans = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    return to_list_array(spans, counts)
