"""Read and write a corpus as binary token files with Elias-Fano encoded document boundaries.

A folder contains a Parquet ``manifest`` and two files per shard:

``<shard>.ids``
    The concatenated token ids of the shard's documents, as little-endian uint16, or uint32 if the
    vocabulary requires it. There is no header, so the file can be memory-mapped.
``<shard>.index``
    A header, the document boundaries, and each ``doc_id`` relative to the first. The last two are
    :class:`~duecall.llm.elias_fano.EliasFano` sequences, totalling about two bytes per document.

Each task attempt writes to unique file names, and only shards listed in the manifest are valid.
At worst, a lost executor leaves an orphaned file.
"""

import io
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecall.llm.arrays import to_list_array, flatten_lists, counts_to_offsets
from duecall.llm.corpus import select_texts
from duecall.llm.elias_fano import EliasFano
from duecall.llm.tasks import SLICE_BYTES, Columns, map_partitions, slice_by_bytes
from duecall.llm.token_ids import encoder_for
from duecall.operators.ranking import with_running_sums
from duecall.session import shuffle_partitions
from duecall.sources.filesystem import literal_path
from duecall.sources.task_files import qualify_path, locate

_MAGIC = b"EFTOKEN1"
# Header fields: magic number, bytes per token id, first doc_id.
_HEADER = struct.Struct("<8sBq")
_MANIFEST_SCHEMA = (
    "shard string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)
_IDS_PER_READ = 2**21


def write_token_files(
    documents_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    ids_per_shard: int = 2**28,
) -> DataFrame:
    """Write tokenized documents to a new ``folder`` in ``doc_id`` order and return the manifest.

    Texts are range-partitioned by ``doc_id`` in a single shuffle, and each task streams its
    partition to storage. Texts are never truncated, and a null or empty one produces only
    ``end_id``. Rows with a duplicate ``doc_id`` are all written, ordered by text. Rows with a null
    ``doc_id`` are dropped. Empty input produces an empty manifest.

    Args:
        folder: A path on a shared mount, or any URI that PyArrow can write to.
        tokenizer_path: Path to a ``tokenizers`` JSON file. Only the driver reads it.
        end_id: The token id appended to every document.
        by_word: Encode each distinct word once, which is several times faster. Only valid for
            tokenizers that split on whitespace and discard it.
        ids_per_shard: The token count after which a task starts a new shard.
    """
    spark = documents_df.sparkSession
    definition = Path(tokenizer_path).read_text("utf-8")
    max_token_id = max(
        end_id, *encoder_for(definition, by_word).tokenizer.get_vocab().values()
    )
    writer = _ShardWriter(
        qualify_path(folder),
        spark.sparkContext.broadcast(definition),
        by_word,
        end_id,
        2 if max_token_id < 2**16 else 4,
        ids_per_shard,
    )
    texts_df = select_texts(documents_df)
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    map_partitions(sorted_df, writer.write, _MANIFEST_SCHEMA).write.parquet(
        f"{writer.folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest in ``folder`` and add ``start``, each shard's global token offset."""
    shards_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        literal_path(f"{qualify_path(folder)}/manifest")
    )
    cumulative_df = with_running_sums(
        shards_df, [], ["shard"], {"start": F.col("n_tokens")}
    )
    return cumulative_df.withColumn("start", F.col("start") - F.col("n_tokens"))


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per stored document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset across all shards. ``ids`` is an array of token ids
    or, with ``as_bytes``, the same ids packed as little-endian uint32.
    """
    shards_df = read_manifest(spark, folder).repartition(shuffle_partitions(spark))
    ids_type = "binary" if as_bytes else "array<int>"
    read_partition = partial(_read_shards, qualify_path(folder), as_bytes)
    return map_partitions(
        shards_df,
        read_partition,
        f"doc_id long, start long, n_tokens long, ids {ids_type}",
    )


class TokenShard:
    """Random-access reader for the documents in one shard, for use in training data loaders."""

    def __init__(self, folder: str, shard: str) -> None:
        self._files, self._path = locate(f"{qualify_path(folder)}/{shard}")
        with self._files.open_input_stream(f"{self._path}.index") as stream:
            index = io.BytesIO(stream.read())
        magic, self._id_bytes, self._first_doc_id = _HEADER.unpack(
            index.read(_HEADER.size)
        )
        if magic != _MAGIC:
            raise ValueError(f"{self._path}.index is not the index of a token shard")
        self._boundaries = EliasFano.read(index)
        self._doc_ids = EliasFano.read(index)

    def __len__(self) -> int:
        return self._doc_ids.count

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token ids of the document at index ``number``."""
        return self.ids_between(*self.offsets([number, number + 1]))

    def doc_ids(self, indices: np.ndarray) -> np.ndarray:
        """Return the ``doc_id`` of each document at ``indices``."""
        return self._doc_ids.select(indices).view(np.int64) + self._first_doc_id

    def offsets(self, indices: np.ndarray) -> np.ndarray:
        """Return the document start offsets at ``indices``; ``len(shard)`` gives the end offset."""
        return self._boundaries.select(indices).view(np.int64)

    def ids_between(self, start: int, end: int) -> np.ndarray:
        """Read the token ids from offset ``start`` to ``end`` (exclusive)."""
        n_bytes = int(end - start) * self._id_bytes
        with self._files.open_input_file(f"{self._path}.ids") as file:
            content = file.read_at(n_bytes, int(start) * self._id_bytes)
        if len(content) != n_bytes:
            raise EOFError(f"{self._path}.ids is shorter than its index says")
        return np.frombuffer(content, f"<u{self._id_bytes}")


@dataclass(frozen=True)
class _ShardWriter:
    folder: str
    definition: Broadcast
    by_word: bool
    end_id: int
    id_bytes: int
    ids_per_shard: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Write one sorted partition and yield a manifest row for each shard."""
        chunks = (
            chunk
            for batch in batches
            for chunk in slice_by_bytes(batch, limit=2 * SLICE_BYTES)
        )
        for shard_index, first_chunk in enumerate(chunks):
            name = f"{TaskContext.get().partitionId():08d}-{shard_index:06d}-{uuid.uuid4().hex[:12]}"
            yield [
                [value]
                for value in (
                    name,
                    *self._write_shard(name, chain([first_chunk], chunks)),
                )
            ]

    def _write_shard(
        self, name: str, chunks: Iterator[pa.RecordBatch]
    ) -> tuple[int, ...]:
        """Encode and write ``chunks`` until the shard is full or the input is exhausted."""
        encoder = encoder_for(self.definition.value, self.by_word)
        fs, path = locate(f"{self.folder}/{name}")
        doc_ids, lengths, n_tokens = [], [], 0
        with fs.open_output_stream(f"{path}.ids") as stream:
            for chunk in chunks:
                encoded = encoder.encode(chunk["text"])
                counts = encoded.value_lengths().to_numpy()
                ids = np.insert(flatten_lists(encoded), np.cumsum(counts), self.end_id)
                stream.write(ids.astype(f"<u{self.id_bytes}").tobytes())
                doc_ids.append(chunk["doc_id"].to_numpy().copy())
                lengths.append(counts + 1)
                if (n_tokens := n_tokens + len(ids)) >= self.ids_per_shard:
                    break
        doc_ids = np.concatenate(doc_ids)
        with fs.open_output_stream(f"{path}.index") as stream:
            stream.write(_HEADER.pack(_MAGIC, self.id_bytes, doc_ids[0]))
            stream.write(
                EliasFano.encode(counts_to_offsets(np.concatenate(lengths))).to_bytes()
            )
            stream.write(
                EliasFano.encode((doc_ids - doc_ids[0]).view(np.uint64)).to_bytes()
            )
        return doc_ids[0], doc_ids[-1], len(doc_ids), n_tokens


def _read_shards(
    folder: str, as_bytes: bool, manifest: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        shard = TokenShard(folder, entry["shard"])
        offsets = shard.offsets(np.arange(len(shard) + 1))
        _, chunk_starts = np.unique(offsets[:-1] // _IDS_PER_READ, return_index=True)
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(shard)]):
            bounds = offsets[start : end + 1]
            ids, counts = shard.ids_between(bounds[0], bounds[-1]).astype(
                "<u4"
            ), np.diff(bounds)
            if as_bytes:
                ids_column = [
                    part.tobytes() for part in np.split(ids, bounds[1:-1] - bounds[0])
                ]
            else:
                ids_column = to_list_array(ids, counts)
            doc_ids = shard.doc_ids(np.arange(start, end))
            yield [doc_ids, entry["start"] + bounds[:-1], counts, ids_column]
