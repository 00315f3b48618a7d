"""Helpers for building test inputs and comparing results."""

import json
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from duecall.sources.filesystem import FileSystem
from duecall.sources.schemas import SCHEMAS

_STRING_LIST_TYPE = pa.list_(pa.string())
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": _STRING_LIST_TYPE,
    SCHEMAS["mailing_files"]["colmap"]: pa.struct(
        dict.fromkeys(("name", "document", "email", "external_id"), pa.string())
        | {"phones": _STRING_LIST_TYPE}
    ),
}

at = datetime.fromisoformat


def write_table(path: Path, name: str, records: Iterable[dict | tuple]) -> None:
    """Write one Parquet file for a source table, filling missing columns with nulls."""
    columns = SCHEMAS[name]
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in records
    ]
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(row_dicts, schema), path)


def write_source(source_dir: Path, **tables: list) -> str:
    """Write all source tables to a directory, leaving unspecified tables empty."""
    for name in SCHEMAS:
        write_table(source_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(source_dir)


def read_table(source_dir: str, name: str) -> list[dict]:
    """Read a table from a source directory as a list of dictionaries."""
    return pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset so comparisons ignore row order and floating-point noise."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(_normalize_value(row) for row in rows)


def run_sql(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against a source directory and return the column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(source_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        conn.execute(sql)
        return [column[0] for column in conn.description], conn.fetchall()


def assert_matches_sql(df: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns and rows as the result of ``sql``."""
    columns, rows = run_sql(source_dir, sql)
    assert df.columns == columns
    assert to_multiset(df) == to_multiset(rows)


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return _get_executed_plan(df)


@contextmanager
def side_plans() -> Iterator[list[str]]:
    """Capture the physical plans of intermediate ``checkpoint`` and ``isEmpty`` calls."""
    plans = []

    def capture_plan(action: Callable) -> Callable:
        def wrapper(df: DataFrame) -> object:
            result = action(df)
            plans.append(_get_executed_plan(df))
            return result

        return wrapper

    actions = {
        name: capture_plan(getattr(ClassicFrame, name))
        for name in ("checkpoint", "isEmpty")
    }
    with patch.multiple(ClassicFrame, **actions):
        yield plans


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by the Parquet scans of ``df``. Adaptive execution must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        s.longMetric("numOutputRows").value()
        for s in scans
        if "parquet" in s.nodeName()
    )


def measure_shuffled_rows(job: Callable[[], DataFrame]) -> tuple[DataFrame, int]:
    """Run ``job`` and return its result and total shuffled row count, including checkpoints.

    Adaptive execution must be disabled.
    """

    def count_shuffled_rows(node: object) -> int:
        metric = (
            node.longMetric("shuffleRecordsWritten")
            if node.nodeName() == "Exchange"
            else None
        )
        children = map(node.children().apply, range(node.children().size()))
        return (metric.value() if metric else 0) + sum(
            map(count_shuffled_rows, children)
        )

    checkpoint = ClassicFrame.checkpoint
    with patch.object(
        ClassicFrame, "checkpoint", autospec=True, side_effect=checkpoint
    ) as spy:
        result = job()
    result.collect()
    dfs = [*(call.args[0] for call in spy.call_args_list), result]
    return result, sum(
        count_shuffled_rows(df._jdf.queryExecution().executedPlan()) for df in dfs
    )


class Stopped(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopped_before_commit(pattern: str) -> Iterator[None]:
    """Simulate a crash between writing data and a commit marker whose path matches ``pattern``."""
    original_write = FileSystem.write_note

    def write_or_raise(fs: FileSystem, path: str, text: str = "") -> None:
        if "/_commits/" in path and re.search(pattern, path):
            raise Stopped(path)
        original_write(fs, path, text)

    with patch.object(FileSystem, "write_note", write_or_raise):
        yield


def extract_digits(text: str | None) -> str:
    """Return only the ASCII digits in ``text``."""
    return re.sub("[^0-9]", "", text or "")


def extract_tax_id(document: str | None) -> str | None:
    """Return the normalized tax id in ``document``, or None if it is missing or invalid."""
    digits = extract_digits(document)
    return digits if len(digits) in (11, 14) and len(set(digits)) > 1 else None


def expected_payload(contact: dict) -> dict | None:
    """Build a contact's expected dialer payload in pure Python, or return None if invalid."""
    try:
        extra = {} if contact["extra"] is None else json.loads(contact["extra"])
    except ValueError:
        return None
    if not isinstance(extra, dict) or contact["mailing_id"] is None:
        return None
    columns = {
        name: contact[name] for name in ("name", "document", "email", "external_id")
    }
    merged = columns | {"phones": contact["phones"] or []} | extra
    payload = {name: value for name, value in merged.items() if value is not None}
    phones = payload.get("phones", [])
    if not isinstance(phones, list) or len(phones) > 20:
        return None
    if phones:
        payload["phones"] = [
            p if isinstance(p, str | None) else json.dumps(p) for p in phones
        ]
    return payload


def _get_executed_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value
