"""Temporary tables in the checkpoint directory for multi-pass computations."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from duecall.session import get_checkpoint_dir
from duecall.sources.filesystem import FileSystem, literal_path

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as temporary tables, deleted on exit.

    Unlike checkpoints, these tables are compressed and have accurate size statistics. A checkpoint
    inherits its plan's size estimate, which repeated joins multiply until query planning hangs.
    Call ``materialize`` on any result that must outlive the ``with`` block.
    """
    checkpoint_dir = get_checkpoint_dir(spark)
    table_ids = count()
    with FileSystem.at(spark, checkpoint_dir).staging_folder(
        checkpoint_dir
    ) as scratch_dir:
        yield lambda df: materialize_to_parquet(df, f"{scratch_dir}/{next(table_ids)}")


def materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table at ``path`` and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))
