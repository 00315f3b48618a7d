"""Helpers for writing streams to stored tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from duecall.session import materialize, create_small_dataframe
from duecall.sources.scratch import scratch_tables
from duecall.sources.stored import KeyedTable


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of source files per micro-batch.
        every: Processing-time trigger interval, such as ``"1 minute"``. If unset, the job
            processes all available data and then returns.
    """

    files_per_batch: int = 1000
    every: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(writer: DataStreamWriter, output_dir: str, pace: Pace) -> None:
    """Start ``writer`` with its checkpoint under ``output_dir`` and block until it terminates."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    output_dir: str,
    pace: Pace,
) -> None:
    """Call ``write_batch`` with each micro-batch's new or updated rows and a batch label.

    A micro-batch replayed after a restart keeps its label, so ``write_batch`` must be idempotent:
    it must write under that label and skip anything already written. If no data has arrived, it
    is called with an empty DataFrame so that its output tables always exist.
    """
    idle = True

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal idle
        idle = False
        # Spark only commits a micro-batch's state if the batch is fully computed, even on replay.
        with scratch_tables(batch_df.sparkSession) as write_scratch:
            write_batch(write_scratch(batch_df), f"batch-{batch_id}")

    run_stream(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        output_dir,
        pace,
    )
    if idle:
        write_batch(
            create_small_dataframe(stream_df.sparkSession, [], stream_df.schema),
            "empty",
        )


def accumulate_counts(
    table: KeyedTable,
    counts_df: DataFrame,
    label: str,
    derived_columns: dict[str, Column],
) -> None:
    """Add ``counts_df`` to the stored totals by key, recompute ``derived_columns`` and upsert."""
    measures = [name for name in counts_df.columns if name not in table.key]
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    totals_df = counts_df.groupBy(*table.key).agg(*sum_exprs)
    if table.exists():
        totals_df = materialize(totals_df)
        existing_df = table.read(among=totals_df.select(*table.key)).select(
            *totals_df.columns
        )
        totals_df = totals_df.union(existing_df).groupBy(*table.key).agg(*sum_exprs)
    table.upsert(totals_df.withColumns(derived_columns), label=label)
