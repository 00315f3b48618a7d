"""Uniform access to the source tables, regardless of where they are stored."""

from collections.abc import Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from duecall.session import configure_session
from duecall.sources.database import Database
from duecall.sources.filesystem import read_parquet_columns
from duecall.sources.schemas import SCHEMAS, conform_to_schema, get_schema_ddl
from duecall.sources.stored import StoredTable

TableSource = str | PathLike | Database | DataFrame
Source = str | PathLike | Database | Mapping[str, TableSource]


class Tables:
    """Exposes the source tables as attributes, each with its declared schema.

    ``source`` is a directory of ``<table>.parquet`` files or directories, a database, or a
    mapping from table name to its own source: a Parquet path, the path of a ``StoredTable``
    written by another job, a database, or a DataFrame. Tables are loaded lazily on first access.
    """

    ledger: DataFrame
    ledger_changes: DataFrame
    persons: DataFrame
    phones: DataFrame
    assignments: DataFrame
    campaigns: DataFrame
    negotiators: DataFrame
    interactions: DataFrame
    contacts: DataFrame
    mailing_files: DataFrame
    campaign_pages: DataFrame
    responses: DataFrame
    dialer_calls: DataFrame
    dialer_capacity: DataFrame
    weights: DataFrame

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = configure_session(spark)
        self._origins = resolve_table_sources(source)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        table_source = self._origin(name)
        if isinstance(table_source, DataFrame):
            df = conform_to_schema(table_source, name)
        elif isinstance(table_source, Database):
            df = table_source.table(self.spark, name)
        else:
            df = self._read_path(name, str(table_source))
        setattr(self, name, df)
        return df

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the named tables overridden by the given DataFrames."""
        return Tables(self.spark, {**self._origins, **overrides})

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as a file stream, or return the streaming DataFrame supplied for it."""
        table_source = self._origin(name)
        if isinstance(table_source, DataFrame):
            return conform_to_schema(table_source, name)
        if isinstance(table_source, Database):
            raise TypeError(
                f"'{name}' lies in a database, which cannot be read as a stream"
            )
        self._read_parquet(name, str(table_source))
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        parent, sep, basename = str(table_source).rstrip("/").rpartition("/")
        reader = create_file_stream_reader(self.spark, files_per_batch).schema(
            get_schema_ddl(name)
        )
        return reader.parquet(f"{parent}{sep}{{{basename}}}")

    def _read_path(self, name: str, path: str) -> DataFrame:
        if (
            not path.endswith(".parquet")
            and (table := StoredTable(self.spark, path)).exists()
        ):
            return conform_to_schema(table.read(), name)
        return self._read_parquet(name, path)

    def _read_parquet(self, name: str, path: str) -> DataFrame:
        """Read Parquet and reject missing columns, whose nulls would silently disable a rule."""
        df = self.spark.read.schema(get_schema_ddl(name)).parquet(path)
        for file_columns in read_parquet_columns(df):
            if missing := sorted(
                SCHEMAS[name].keys() - set(map(str.lower, file_columns))
            ):
                raise LookupError(
                    f"The table '{name}' at {path} lacks the columns {missing}"
                )
        return df

    def _origin(self, name: str) -> TableSource:
        if name not in self._origins:
            raise LookupError(f"The source names no table '{name}'")
        return self._origins[name]


def resolve_table_sources(source: Source) -> dict[str, TableSource]:
    """Resolve ``source`` to a mapping from table name to table source."""
    if isinstance(source, Mapping):
        return dict(source)
    if isinstance(source, Database):
        return dict.fromkeys(SCHEMAS, source)
    return {name: f"{str(source).rstrip('/')}/{name}.parquet" for name in SCHEMAS}


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader that does not skip old files.

    A moved file keeps its modification time, and by default Spark ignores files that are more
    than a week older than the newest one.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
