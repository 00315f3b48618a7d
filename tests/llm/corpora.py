"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecall.session import create_small_dataframe
from tests.support import to_multiset

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "bucket chunk count key size shard slot score tile weight kept block row tie id".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ÀÉ Σ 😀 é \0 \x1c",
    "x" * 70_000,
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text) rows, plus conflicting columns."""
    return with_conflicting_columns(
        create_small_dataframe(spark, list(rows), "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add :data:`CONFLICTING_COLUMNS` to ``df`` and coalesce it to at most three partitions."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash"))).coalesce(
        3
    )


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> list[str]:
    """Generate random words of varying lengths."""
    return [
        f"w{n}" + "ë" * (n % 7) for n in rng.choices(range(vocab_size), k=num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random insertions, substitutions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 1), (1, 0)]
        )
        words[position : position + num_deleted] = [
            f"new{rng.randrange(10**9)}"
        ] * num_inserted
    return words


def split_ascii_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Split ``text`` on ASCII whitespace into UTF-8 encoded words."""
    encoded = (text or "").encode()
    return (encoded.lower() if lower else encoded).split()


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_matches_sql(result_df: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that ``result_df`` has the columns and rows of ``sql`` run on the documents in DuckDB."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{source_dir}/documents.parquet'"
        )
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert to_multiset(result_df) == to_multiset(expected.fetchall())
