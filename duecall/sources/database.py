"""Read source tables and query results from a relational database over JDBC."""

import os
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from duecall.sources.schemas import SCHEMAS, conform_to_schema

# Resolution of the histogram used to compute partition boundaries.
_BUCKETS_PER_CONNECTION = 256
_ID_STATS_SQL = "MIN(id) AS low_id, MAX(id) AS high_id, COUNT(id) AS row_count"


class _IdRange(NamedTuple):
    """An inclusive ID range and its row count."""

    low: int
    high: int
    rows: int


@dataclass(frozen=True)
class Database:
    """JDBC connection settings for a database. The URL and options are excluded from ``repr``.

    Attributes:
        url: The JDBC URL.
        options: Additional Spark JDBC options, such as ``user`` and ``password``.
        relations: Maps a source table to the table, view or aliased subquery that provides its
            declared columns, if its name or schema differs in the database.
        split_columns: Maps a source table to the integer column used to partition reads. Defaults
            to the first declared column; use a unique column if that one is heavily skewed.
        connections: The maximum number of concurrent connections per table read.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    relations: Mapping[str, str] = field(default_factory=dict)
    split_columns: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8

    @classmethod
    def from_environment(cls, prefix: str, **kwargs) -> "Database":
        """Build from ``<prefix>_URL`` and, if set, ``<prefix>_USER`` and ``<prefix>_PASSWORD``."""
        if f"{prefix}_URL" not in os.environ:
            raise LookupError(f"Set {prefix}_URL to the database's JDBC address")
        credentials = {
            name: os.environ.get(f"{prefix}_{name.upper()}")
            for name in ("user", "password")
        }
        options = {
            name: value for name, value in credentials.items() if value is not None
        }
        return cls(os.environ[f"{prefix}_URL"], options, **kwargs)

    def query(
        self, spark: SparkSession, sql: str, predicates: Sequence[str] = ()
    ) -> DataFrame:
        """Push ``sql`` down to the database and return the result.

        Each of the optional ``predicates`` (see :func:`build_range_predicates`) reads one partition.
        """
        relation = f"({sql}) fetched"
        predicate_list = list(predicates) or None
        return spark.read.jdbc(
            self.url, relation, predicates=predicate_list, properties=self._options()
        )

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a source table with its declared schema, in range partitions of similar size."""
        relation = self.relations.get(name, name)
        options = self._options()
        actual_columns = spark.read.jdbc(self.url, relation, properties=options).columns
        missing = sorted(
            SCHEMAS[name].keys() - {column.lower() for column in actual_columns}
        )
        if missing:
            raise LookupError(
                f"The database's table for '{name}' lacks the columns {missing}"
            )

        # Read timestamps as strings to preserve wall-clock values regardless of the JVM time zone.
        ts_columns = [
            column
            for column, dtype in SCHEMAS[name].items()
            if dtype == "timestamp_ntz"
        ]
        if ts_columns:
            options["customSchema"] = ", ".join(
                f"{column} string" for column in ts_columns
            )
        column = self.split_columns.get(name, next(iter(SCHEMAS[name])))
        predicates = build_range_predicates(column, self._cuts(spark, relation, column))
        df = spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=options
        )
        return conform_to_schema(df, name)

    def _options(self) -> dict[str, str]:
        return {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.options}

    def _cuts(self, spark: SparkSession, relation: str, column: str) -> list[int]:
        """Compute balanced partition boundaries for ``column`` from bounded-size histograms.

        A fixed stride between the minimum and maximum ID would leave most connections idle
        when IDs are unevenly distributed.
        """
        id_subquery = f"(SELECT {column} AS id FROM {relation}) ids"
        full_range = _IdRange(
            *self.query(spark, f"SELECT {_ID_STATS_SQL} FROM {id_subquery}").first()
        )
        target_rows = full_range.rows / self.connections
        bounds, rows_before = [], 0
        for id_range in self._divide(spark, id_subquery, full_range, target_rows / 2):
            if rows_before and rows_before + id_range.rows / 2 > target_rows * (
                len(bounds) + 1
            ):
                bounds.append(id_range.low)
            rows_before += id_range.rows
        return bounds

    def _divide(
        self, spark: SparkSession, id_subquery: str, id_range: _IdRange, max_rows: float
    ) -> Iterator[_IdRange]:
        """Split ``id_range`` until each subrange has at most ``max_rows`` or cannot be split."""
        if id_range.low == id_range.high or id_range.rows <= max_rows:
            yield id_range
            return
        width = (
            int(id_range.high - id_range.low)
            // (_BUCKETS_PER_CONNECTION * self.connections)
            + 1
        )
        buckets_sql = (
            f"SELECT id, FLOOR(id / {width}) AS bucket_no FROM {id_subquery} "
            f"WHERE id BETWEEN {id_range.low} AND {id_range.high}"
        )
        histogram_sql = (
            f"SELECT {_ID_STATS_SQL} FROM ({buckets_sql}) buckets GROUP BY bucket_no"
        )
        for bucket in sorted(
            map(_IdRange._make, self.query(spark, histogram_sql).collect())
        ):
            yield from (
                [bucket]
                if bucket == id_range
                else self._divide(spark, id_subquery, bucket, max_rows)
            )


def build_range_predicates(column: str, bounds: Sequence[int | str]) -> list[str]:
    """Build non-overlapping predicates that cover all rows, including nulls and unseen values.

    ``bounds`` are partition boundaries in ascending order, given as numbers or SQL literals.
    """
    if not bounds:
        return ["1 = 1"]
    inner = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner,
        f"{column} >= {bounds[-1]}",
    ]
