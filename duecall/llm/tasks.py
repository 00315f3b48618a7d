"""Helpers for running vectorized Arrow code in Spark tasks on size-bounded batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duecall.session import get_checkpoint_dir
from duecall.sources.filesystem import FileSystem

# Return type of a task function: one array or list per output column.
Columns = Sequence[pa.Array | np.ndarray | list]

SLICE_BYTES = 2 * 2**20
# The executor and its Python worker each hold a batch off-heap and retain the buffers.
_BATCH_BYTES = 4 * SLICE_BYTES

_contexts_with_package = WeakSet()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""
    arrow_schema = _prepare_task_schema(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: _results_to_batches(func(batches), arrow_schema), schema
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Apply ``func`` to batch slices holding about :data:`SLICE_BYTES` in column ``by``."""

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (func(chunk) for batch in batches for chunk in slice_by_bytes(batch, by))

    return map_partitions(df, apply_to_slices, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that every group fits in memory."""
    arrow_schema = _prepare_task_schema(df.sparkSession, schema)

    def apply_to_group(group: pa.Table) -> pa.Table:
        return _results_to_table(
            func(group), arrow_schema, release=group.nbytes > SLICE_BYTES // 4
        )

    return df.groupBy(*keys).applyInArrow(apply_to_group, schema)


def stream_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as an iterator of batches, so groups can be any size."""
    arrow_schema = _prepare_task_schema(df.sparkSession, schema)

    def apply_to_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _results_to_batches(func(batches), arrow_schema)

    return df.groupBy(key).applyInArrow(apply_to_group, schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Cogroup both DataFrames by ``key`` and apply ``func`` for each key in ``left_df``."""
    arrow_schema = _prepare_task_schema(left_df.sparkSession, schema)

    def apply_to_cogroup(left: pa.Table, right: pa.Table) -> pa.Table:
        return _results_to_table(
            func(left, right) if left.num_rows else (), arrow_schema
        )

    return (
        left_df.groupBy(key)
        .cogroup(right_df.groupBy(key))
        .applyInArrow(apply_to_cogroup, schema)
    )


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.Table]:
    """Combine consecutive ``batches`` into tables of about ``limit`` bytes."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= limit:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def slice_by_bytes(
    data: pa.RecordBatch | pa.Table, by: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``data`` whose column ``by`` exceeds ``limit`` bytes by at most one value."""
    for batch in pa.table(data).to_batches():
        sizes = pc.binary_length(batch[by]).fill_null(0).to_numpy() + 64
        _, starts = np.unique(
            np.cumsum(sizes, dtype=np.int64) // limit, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def _results_to_table(
    results: Iterable[Columns], schema: pa.Schema, release: bool = True
) -> pa.Table:
    return pa.Table.from_batches(
        list(_results_to_batches(results, schema, release)), schema
    )


def _results_to_batches(
    results: Iterable[Columns], schema: pa.Schema, release: bool = True
) -> Iterator[pa.RecordBatch]:
    """Yield ``results`` as record batches, then optionally release unused memory to the OS.

    Workers are reused and would otherwise retain the peak memory of every type of task they run.
    """
    yield from (_to_record_batch(columns, schema) for columns in results)
    if release:
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare_task_schema(spark: SparkSession, schema: str) -> pa.Schema:
    """Configure the session for Python tasks and convert the DDL ``schema`` to an Arrow schema."""
    _ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)
    return to_arrow_schema(StructType.fromDDL(schema))


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once, unless it was imported from an archive."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{get_checkpoint_dir(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    FileSystem.at(spark, path).write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)
