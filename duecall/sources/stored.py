"""Parquet tables with atomic commits that tolerate interrupted writes.

Every write goes to a new ``commit=<number>`` directory and becomes visible only once its empty
marker file exists in ``_commits``. Readers therefore never see a partial write, even on object
stores, and no file is ever overwritten or deleted. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duecall.operators.joins import anti_join, lookup_join, semi_join
from duecall.session import materialize
from duecall.sources.filesystem import FileSystem, literal_path

COMMIT = "commit"
_REPLACE = "replace"
_APPEND = "append"
_MERGE = "merge"
_CLEARED = "_cleared"
_BUCKET_COLUMN = "_bucket"
_NUM_BUCKETS = 2**20
# Above this many buckets, a lookup would read most pages of a file anyway.
_MAX_LOOKUP_BUCKETS = 10_000
_ROWS_PER_PAGE = 2000


class Commit(NamedTuple):
    """A committed write, with its writer-supplied label and latest partition date, if any."""

    number: int
    kind: str
    last_date: str
    label: str


class StoredTable:
    """A Parquet table that supports atomic replace and append."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_column: str | None = None,
        clustered_by: str | None = None,
        section: Column | None = None,
    ) -> None:
        """Open the table at ``path``.

        Args:
            date_column: The column by which the table is partitioned.
            clustered_by: Alternatively, a clustering column. Each file is sorted by this column's
                hash bucket, so readers can use Parquet statistics to skip unneeded buckets.
            section: A small integer expression used as the leading sort key of clustered files.
                Filters can then skip whole sections, but a bucket is read once per section.
        """
        self.spark = spark
        self.path = path
        self.date_column = date_column
        self.clustered_by = clustered_by
        self.section = section
        self._files = FileSystem.at(spark, path)
        self._known: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first, using the cached list if this instance wrote last."""
        if self._is_last_writer():
            return list(self._known)
        file_names = self._files.names(f"{self.path}/_commits")
        markers = (
            name.split("_", 3) for name in file_names if not name.startswith(".")
        )
        return sorted(Commit(int(number), *fields) for number, *fields in markers)

    def live_commits(self) -> list[Commit]:
        """Return the commits in the current snapshot: the last replace and all later commits.

        A merge commit supersedes all commits between the base commit and itself.
        """
        commits = self.commits()
        last_replace = max((c.number for c in commits if c.kind == _REPLACE), default=0)
        last_merge = max((c.number for c in commits if c.kind == _MERGE), default=0)
        live = [commit for commit in commits if commit.number >= last_replace]
        return live[:1] + [commit for commit in live[1:] if commit.number >= last_merge]

    def exists(self, label: str = "") -> bool:
        """Return whether any commit exists or, if ``label`` is given, one with that label."""
        return any(label in ("", commit.label) for commit in self.commits())

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        return self.scan([self._write(df, _REPLACE, label)]).drop(COMMIT)

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        return self.scan([self._write(df, _APPEND, label)]).drop(COMMIT)

    def merge_appends(self, df: DataFrame, label: str = "") -> None:
        """Write ``df`` as a merge commit that supersedes all live commits except the base."""
        self._write(df, _MERGE, label)

    def append_once(self, label: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Append the result of ``build_df`` unless ``label`` is committed, and return its rows.

        This makes a step idempotent: after a restart it returns the originally written rows.
        """
        if self.exists(label):
            return self.last_append(label)
        return self.append(build_df(), label)

    def unseen(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the distinct rows of ``df`` whose ``key`` is not in the table (null-safe).

        Only the date partitions or buckets that occur in ``df`` are scanned.
        """
        df = df.distinct()
        if not self.exists():
            return df
        df = materialize(df)
        existing = (
            self.read_dates(df) if self.date_column else self.read(self.buckets_of(df))
        )
        return lookup_join(
            df, semi_join(existing, df, key), key, "left_anti", match_nulls=True
        )

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``buckets``."""
        return self.scan(self.live_commits(), buckets).drop(COMMIT)

    def buckets_of(self, df: DataFrame) -> list[int] | None:
        """Return the buckets that ``df`` hashes to, or ``None`` if a full scan is required."""
        if self.clustered_by not in df.columns:
            return None
        rows = (
            df.select(self._bucket())
            .distinct()
            .limit(_MAX_LOOKUP_BUCKETS + 1)
            .collect()
        )
        return (
            [bucket for (bucket,) in rows] if len(rows) <= _MAX_LOOKUP_BUCKETS else None
        )

    def read_dates(self, df: DataFrame) -> DataFrame:
        """Read the current partitions for the dates that occur in the date column of ``df``."""
        dates = df.agg(F.collect_set(self.date_column)).first()[0]
        live = self.live_commits()
        min_date = str(min(dates, default=""))
        recent = [commit for commit in live if commit.last_date >= min_date] or live[
            -1:
        ]
        return self.scan(recent).drop(COMMIT).where(F.col(self.date_column).isin(dates))

    def appended(self, after: int = 0, label: str = "") -> DataFrame:
        """Return the rows appended after commit ``after``, optionally filtered by ``label``."""
        return self.scan([c for c in self._appends(label) if c.number > after]).drop(
            COMMIT
        )

    def last_append(self, label: str = "") -> DataFrame:
        """Return the rows of the latest append, or of the latest with ``label`` if given."""
        return self.scan(self._appends(label)[-1:]).drop(COMMIT)

    def scan(
        self, commits: Sequence[Commit], buckets: list[int] | None = None
    ) -> DataFrame:
        """Read the rows of the given commits, including the commit number column."""
        if not commits:
            raise FileNotFoundError(f"No finished write to read at {self.path}")
        commit_dirs = [self._folder(commit.number) for commit in commits]
        schema_json = self._files.read_note(f"{commit_dirs[-1]}/_schema.json")
        schema = StructType.fromJson(json.loads(schema_json))
        columns = list(schema.add(COMMIT, "long").names)
        reader = self.spark.read.schema(schema.add(_BUCKET_COLUMN, "integer"))
        df = reader.option("basePath", self.path).parquet(
            *map(literal_path, commit_dirs)
        )
        if buckets is not None:
            # Files written without a bucket column are read in full.
            in_list = ", ".join(map(str, buckets or [-1]))
            df = df.where(
                f"{_BUCKET_COLUMN} IN ({in_list}) OR {_BUCKET_COLUMN} IS NULL"
            )
        return df.select(*columns)

    def obsolete_folders(self) -> list[str]:
        """List the directories of superseded or aborted writes, for a retention job to delete."""
        live = {commit.number for commit in self.live_commits()}
        earlier = (
            number for number in self._started() if number < max(live, default=0)
        )
        return [
            self._folder(number) for number in sorted(earlier) if number not in live
        ]

    def _write(self, df: DataFrame, kind: str, label: str) -> Commit:
        commits = self.commits()
        used_numbers = (
            [commits[-1].number] if self._is_last_writer() else self._started()
        )
        number = max(used_numbers, default=0) + 1
        commit_dir = self._folder(number)
        last_date = ""
        if self.date_column:
            rebalanced = df.hint("rebalance", self.date_column)
            rebalanced.write.parquet(commit_dir, partitionBy=self.date_column)
            dates = (name.partition("=")[2] for name in self._files.names(commit_dir))
            last_date = max(dates, default="")
        elif self.clustered_by:
            bucketed = df.withColumn(
                _BUCKET_COLUMN, self._bucket()
            ).sortWithinPartitions(self._place())
            bucketed.write.option(
                "parquet.page.row.count.limit", _ROWS_PER_PAGE
            ).parquet(commit_dir)
        else:
            df.write.parquet(commit_dir)
        self._files.write_note(f"{commit_dir}/_schema.json", df.schema.json())
        commit = Commit(number, kind, last_date, label)
        self._files.write_note(f"{self.path}/_commits/{'_'.join(map(str, commit))}")
        self._known = [*commits, commit]
        return commit

    def _is_last_writer(self) -> bool:
        if not self._known:
            return False
        return not self._files.exists(self._folder(self._known[-1].number + 1))

    def _bucket(self) -> Column:
        return F.pmod(
            F.hash(F.col(self.clustered_by).cast("string")), F.lit(_NUM_BUCKETS)
        )

    def _place(self) -> Column:
        """Combine section and bucket into one sort key, which Spark sorts faster than a pair."""
        bucket = F.col(_BUCKET_COLUMN)
        return bucket if self.section is None else self.section * _NUM_BUCKETS + bucket

    def _appends(self, label: str) -> list[Commit]:
        return [
            c for c in self.commits() if c.kind == _APPEND and label in ("", c.label)
        ]

    def _started(self) -> list[int]:
        name_parts = (name.partition("=") for name in self._files.names(self.path))
        return [int(number) for column, _, number in name_parts if column == COMMIT]

    def _folder(self, number: int) -> str:
        return f"{self.path}/{COMMIT}={number}"


class KeyedTable:
    """A merge-on-read table with upserts whose cost is proportional to the size of the change.

    An upsert writes only the changed keys, and a read takes each key's rows from the latest
    commit that contains it. A key may have several rows, which are replaced together. Rows are
    clustered by the first key column, so looking up a few keys reads only their buckets.

    After ``compact_after`` upserts, the deltas are compacted into one commit to keep reads cheap.
    The table is fully rewritten only once the deltas reach half the size of the base commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        compact_after: int = 100,
        section: Column | None = None,
    ) -> None:
        self.key = list(key)
        self.versions = StoredTable(
            spark, path, clustered_by=self.key[0], section=section
        )
        self._compact_after = compact_after

    def exists(self, label: str = "") -> bool:
        """Return whether any upsert is committed or, if ``label`` is given, one with that label."""
        return self.versions.exists(label)

    def upsert(
        self, df: DataFrame, cleared: DataFrame | None = None, label: str = ""
    ) -> None:
        """Upsert ``df`` in a single commit, replacing existing rows with the same keys.

        Args:
            cleared: Keys whose existing rows are deleted even if ``df`` has no rows for them.
            label: Idempotency key; the upsert is skipped if this label is already committed.
        """
        if label and self.exists(label):
            return
        delta = df.withColumn(_CLEARED, F.lit(False))
        if cleared is not None:
            tombstones = cleared.select(*self.key, F.lit(True).alias(_CLEARED))
            delta = delta.unionByName(tombstones, allowMissingColumns=True)
        self.versions.append(delta, label)
        if len(self.versions.live_commits()) > self._compact_after:
            self._compact(label)

    def read(
        self, among: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the current snapshot.

        Args:
            among: Lookup values for a subset of the key columns; only matching rows are read.
            where: A predicate on key columns, applied during the scan.
        """
        latest = self._newest(self.versions.live_commits(), among, where)
        return latest.where(~F.col(_CLEARED)).drop(_CLEARED)

    def catch_up(
        self,
        log: StoredTable,
        build_upsert: Callable[[DataFrame], tuple[DataFrame, DataFrame | None]],
    ) -> None:
        """Incrementally refresh a table that is derived from ``log``.

        ``build_upsert`` receives the rows appended since the last call (all rows on the first) and
        returns the ``df`` and ``cleared`` arguments of an upsert. The log offset is committed
        atomically with them, so if a run stops between the two tables, the next run recovers.
        """
        committed_offset = max(
            (int(c.label) for c in self.versions.commits() if c.label.isdigit()),
            default=0,
        )
        latest_offset = log.commits()[-1].number
        if latest_offset > committed_offset:
            new_rows = (
                log.appended(after=committed_offset) if committed_offset else log.read()
            )
            self.upsert(*build_upsert(new_rows), label=str(latest_offset))

    def summarize(
        self, log: StoredTable, aggregate: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Refresh the table from ``log`` by recomputing ``aggregate`` for keys with new rows."""
        is_initial_load = not self.exists()

        def build_upsert(df: DataFrame) -> tuple[DataFrame, None]:
            if not is_initial_load:
                df = semi_join(log.read(log.buckets_of(df)), df, self.key)
            return aggregate(df), None

        self.catch_up(log, build_upsert)

    def _newest(
        self,
        commits: list[Commit],
        among: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Return each key's rows and tombstones from the latest of ``commits`` that contains it.

        The base commit holds most of the rows, so it is excluded from the version comparison
        and only anti-joined against the keys of later commits.
        """
        predicate = F.lit(True) if where is None else where
        buckets = None if among is None else self.versions.buckets_of(among)
        df = self.versions.scan(commits, buckets).where(predicate)
        if len(commits) > 1:
            deltas = self.versions.scan(commits[1:], buckets).where(predicate)
            unchanged = anti_join(
                df.where(F.col(COMMIT) == commits[0].number), deltas, self.key
            )
            if len(commits) > 2:
                latest_commits = deltas.groupBy(*self.key).agg(
                    F.max(COMMIT).alias("_newest")
                )
                deltas = lookup_join(deltas, latest_commits, self.key, match_nulls=True)
                deltas = deltas.where(F.col(COMMIT) == F.col("_newest")).drop("_newest")
            df = unchanged.union(deltas)
        if among is not None:
            df = semi_join(df, among, among.columns)
        return df.drop(COMMIT)

    def _compact(self, label: str) -> None:
        base, *deltas = self.versions.live_commits()
        if 2 * self.versions.scan(deltas).count() < self.versions.scan([base]).count():
            self.versions.merge_appends(self._newest(deltas), label)
        else:
            self.versions.replace(self.read().withColumn(_CLEARED, F.lit(False)), label)
