"""Streaming ingestion of CSV call lists from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecall.functions.phones import is_dialable
from duecall.operators.csv_contacts import (
    DIALER_COLUMNS,
    ColumnMap,
    parse_file_contacts,
)
from duecall.session import resolve_output_dir
from duecall.sources.filesystem import source_file_name
from duecall.sources.tables import create_file_stream_reader
from duecall.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def stream_csv_intake(
    spark: SparkSession,
    drop_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    colmap: ColumnMap = DIALER_COLUMNS,
) -> DataFrame:
    """Ingest each ``<file_id>.csv`` that arrives in ``drop_dir`` as contacts, exactly once.

    Returns the record, dialable record and distinct document counts per file. Files must be fully
    written when they appear in the directory and small enough to fit in a single string value;
    use :func:`~duecall.sources.csv_files.read_contacts` for larger files.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/csv_intake"
    file_id = F.regexp_extract("file_name", r"^(-?\d+)\.csv$", 1).try_cast("long")
    files = (
        create_file_stream_reader(spark, pace.files_per_batch)
        .text(str(drop_dir), wholetext=True, pathGlobFilter="*.csv")
        .select(source_file_name().alias("file_name"), F.col("value").alias("content"))
        .withColumns({"file_id": file_id, "colmap": colmap.column()})
    )
    contacts = parse_file_contacts(files, "file_id", "file_name")
    run_stream(
        contacts.writeStream.format("parquet").option("path", f"{job_dir}/contacts"),
        job_dir,
        pace,
    )

    has_dialable_phone = F.exists("phones", is_dialable)
    return (
        spark.read.schema(contacts.schema)
        .parquet(f"{job_dir}/contacts")
        .groupBy("file_id")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(has_dialable_phone).alias("dialable_count"),
            F.count_distinct("document").alias("document_count"),
        )
    )
