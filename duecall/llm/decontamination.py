"""Detect benchmark contamination: exact or lightly edited benchmark items in documents."""

import math
import pickle
import string
import zlib
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecall.llm.cgk import ItemIndex
from duecall.llm.corpus import select_texts
from duecall.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_groups,
    map_partitions,
    slice_by_bytes,
)
from duecall.llm.words import WHITESPACE, Words
from duecall.session import materialize, create_small_dataframe
from duecall.sources.scratch import scratch_tables

_SEPARATORS = WHITESPACE + string.punctuation.encode()
# Unicode spaces, dashes and quotes, treated as word separators like their ASCII equivalents.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}¡«»¿\x{2000}-\x{206F}\x{3000}-\x{3002}]"
_MATCH_SCHEMA = (
    "doc_id long, item_id long, edit_distance int, item_words int, end_word int"
)
_INDEX_SCHEMA = "part long, start long, piece binary"


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.2,
    recall: float = 0.99,
    min_words: int = 5,
    bytes_per_pass: int = 2 * 2**20,
) -> DataFrame:
    """Find documents that contain a fuzzy match of a ``benchmark`` item (``item_id``, ``text``).

    Returns one row per matching pair of rows: ``doc_id``, ``item_id``, the exact minimum word-level
    ``edit_distance``, ``item_words``, and ``end_word``, the number of document words up to the end
    of the match. Case, punctuation and whitespace are ignored.

    Item-sized windows over the full text are embedded and looked up (see :mod:`duecall.llm.cgk`),
    and every candidate is verified. Documents are scanned without a shuffle. Exact copies are
    always found.

    Null and empty texts never match, and documents with a null id are dropped. Duplicate rows on
    either side produce duplicate matches. Very long items are looked up by segment but must match
    in full.

    Args:
        max_edit_share: Maximum fraction of an item's words that may be inserted, replaced or deleted.
        recall: Minimum probability of finding a copy with the maximum allowed number of edits.
        min_words: Minimum item length. Shorter items are skipped, as they could match by chance.
        bytes_per_pass: Benchmark bytes to index and broadcast at a time. A larger benchmark is
            split into partitions that are indexed in parallel, and the documents are scanned once
            per partition.
    """
    if not (0 <= max_edit_share <= 0.3 and 0 < recall <= 1 and min_words >= 2):
        raise ValueError(
            "Use an edit share up to 0.3, a recall up to 1 and at least two words"
        )
    text = F.make_valid_utf8("text").alias("text")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), text)
    total_bytes = (
        items.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8)).first()[0]
        or 1
    )
    num_passes = math.ceil(total_bytes / bytes_per_pass)
    partition_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_passes))
    partitioned_items = items.withColumn("part", partition_id)
    texts = select_texts(documents)
    build_index = partial(_build_compressed_index, max_edit_share, recall, min_words)
    with scratch_tables(documents.sparkSession) as store:
        indexes = store(
            map_groups(partitioned_items, ["part"], build_index, _INDEX_SCHEMA)
        )
        matches = [
            _scan_for_matches(texts, indexes.where(F.col("part") == part))
            for part in range(num_passes)
        ]
    return reduce(DataFrame.union, matches)


def _build_compressed_index(
    max_edit_share: float, recall: float, min_words: int, items: pa.Table
) -> Iterator[Columns]:
    """Yield one benchmark partition's word hashes and bucket keys as a chunked, compressed index."""
    words = _tokenize_normalized(items["text"])
    spans = zip(items["item_id"].to_pylist(), words.offsets, words.offsets[1:])
    indexed_items = [
        (item_id, words.hashes[a:b]) for item_id, a, b in spans if b - a >= min_words
    ]
    index = ItemIndex([hashes for _, hashes in indexed_items], max_edit_share, recall)
    compressed = zlib.compress(
        pickle.dumps((index, indexed_items), pickle.HIGHEST_PROTOCOL), level=1
    )
    for start in range(0, len(compressed), SLICE_BYTES):
        yield [
            [items["part"][0].as_py()],
            [start],
            [compressed[start : start + SLICE_BYTES]],
        ]


def _scan_for_matches(texts: DataFrame, index_chunks: DataFrame) -> DataFrame:
    """Broadcast one benchmark partition's compressed index and scan ``texts`` for matches."""
    compressed = b"".join(index_chunks.toArrow().sort_by("start")["piece"].to_pylist())
    if not compressed:
        return create_small_dataframe(texts.sparkSession, [], _MATCH_SCHEMA)
    broadcast_index = texts.sparkSession.sparkContext.broadcast(compressed)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index, indexed_items = pickle.loads(zlib.decompress(broadcast_index.value))
        for chunk in (chunk for batch in batches for chunk in slice_by_bytes(batch)):
            doc_ids, words = chunk["doc_id"], _tokenize_normalized(chunk["text"])
            rows = [
                (
                    doc_ids[doc_idx].as_py(),
                    indexed_items[item_idx][0],
                    distance,
                    len(indexed_items[item_idx][1]),
                    end,
                )
                for doc_idx, item_idx, distance, end in index.search(
                    words.hashes, words.offsets
                )
            ]
            yield list(zip(*rows)) or [[]] * 5

    matches = materialize(map_partitions(texts, scan_partition, _MATCH_SCHEMA))
    broadcast_index.unpersist()
    return matches


def _tokenize_normalized(texts: pa.Array) -> Words:
    # "ß" uppercases to "SS", which lowercasing does not reverse.
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return Words(
        pc.replace_substring_regex(casefolded, _UNICODE_PUNCTUATION_PATTERN, " "),
        _SEPARATORS,
    )
