"""Key frequency counts and per-document sums of lookup table values.

A key is a 64-bit integer that represents a word or an n-gram. The lookup table can be any size
because it is never broadcast. Instead, each chunk of texts requests each of its distinct keys once,
so even the most frequent key is shuffled only once per chunk.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecall.llm.arrays import (
    to_list_array,
    flatten_lists,
    counts_to_offsets,
    pack_by_destination,
)
from duecall.llm.corpus import CHUNK_BYTES, Chunks
from duecall.llm.tasks import (
    Columns,
    map_cogroups,
    map_groups,
    map_partitions,
    coalesce_batches,
    slice_by_bytes,
)

# Maps texts to a flat array of keys and the key count per text, which must be at least one.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def count_keys(texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return every ``key`` in ``texts`` with its ``count`` over rows where ``training`` is true."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for coalesced in coalesce_batches(batches, 2 * CHUNK_BYTES):
            keys, counts = [], []
            for is_training in (True, False):
                for batch in slice_by_bytes(
                    coalesced.filter(pc.equal(coalesced["training"], is_training))
                ):
                    key_counts = pc.value_counts(extract_keys(batch["text"])[0])
                    keys.append(key_counts.field("values"))
                    counts.append(key_counts.field("counts").to_numpy() * is_training)
            encoded_keys = pa.concat_arrays(keys).dictionary_encode()
            totals = np.bincount(encoded_keys.indices, np.concatenate(counts))
            yield [encoded_keys.dictionary, totals.astype(np.int64)]

    partial_counts = map_partitions(
        texts.select("text", "training"), count_partition, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def sum_values(
    chunks: Chunks, extract_keys: KeyExtractor, lookup_table: DataFrame
) -> DataFrame:
    """Look up the keys of each text and sum their values.

    Returns ``doc_id``, ``training``, ``n_keys``, ``n_nonzero`` and ``total`` for each text.
    ``lookup_table`` must have a ``value`` for every ``key`` in the texts.
    """
    texts, num_buckets = chunks

    def bucket_distinct_keys(chunk: pa.Table) -> list:
        batch_keys = [
            pc.unique(extract_keys(batch["text"])[0]) for batch in slice_by_bytes(chunk)
        ]
        keys = np.sort(pa.chunked_array(batch_keys).unique())
        return pack_by_destination(keys % num_buckets, keys)

    def build_requests(chunk: pa.Table) -> Iterator[Columns]:
        bucket_ids, keys = bucket_distinct_keys(chunk)
        yield [bucket_ids, np.full(len(bucket_ids), chunk["chunk"][0].as_py()), keys]

    def look_up_values(requests: pa.Table, entries: pa.Table) -> Iterator[Columns]:
        for batch in requests.to_batches():
            indices = pc.index_in(batch["keys"].flatten(), entries["key"])
            values = entries["value"].take(indices).combine_chunks()
            yield [
                batch["bucket"],
                batch["chunk"],
                to_list_array(values, batch["keys"].value_lengths()),
            ]

    def sum_per_document(chunk: pa.Table, responses: pa.Table) -> Iterator[Columns]:
        # Responses preserve the request order, so the keys need not be shuffled back.
        requested_keys = bucket_distinct_keys(chunk)[1].flatten()
        values = flatten_lists(responses.sort_by("bucket")["values"])
        for batch in slice_by_bytes(chunk):
            keys, counts = extract_keys(batch["text"])
            matched_values = values[pc.index_in(keys, requested_keys).to_numpy()]
            starts = counts_to_offsets(counts)[:-1]
            nonzero_counts = np.add.reduceat(
                matched_values != 0, starts, dtype=np.int64
            )
            totals = np.add.reduceat(matched_values, starts)
            yield [batch["doc_id"], batch["training"], counts, nonzero_counts, totals]

    requests = map_groups(
        texts, ["chunk"], build_requests, "bucket long, chunk long, keys array<long>"
    )
    entries = lookup_table.select(
        F.pmod("key", F.lit(num_buckets)).alias("bucket"), "key", "value"
    )
    responses = map_cogroups(
        requests,
        entries,
        "bucket",
        look_up_values,
        "bucket long, chunk long, values array<double>",
    )
    output_schema = (
        "doc_id long, training boolean, n_keys long, n_nonzero long, total double"
    )
    return map_cogroups(texts, responses, "chunk", sum_per_document, output_schema)
