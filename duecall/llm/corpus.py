"""Helpers for reading corpus text and partitioning rows into task-sized groups."""

import math
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duecall.operators.joins import lookup_join
from duecall.session import configure_session, shuffle_partitions

CHUNK_BYTES = 16 * 2**20


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``source_dir``."""
    return spark.read.parquet(f"{str(source_dir).rstrip('/')}/{table_name}.parquet")


def select_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns``, dropping rows with a null id.

    Null text becomes an empty string, and invalid UTF-8 bytes become replacement characters.
    """
    configure_session(documents.sparkSession)
    text = F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )
    return documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), text, *extra_columns
    )


class Chunks(NamedTuple):
    """Texts partitioned into ``count`` groups by the ``chunk`` column (``doc_id % count``).

    Within a query, all steps that group ``rows`` by chunk reuse a single shuffle of the texts.
    """

    rows: DataFrame
    count: int


def split_into_chunks(texts: DataFrame) -> Chunks:
    """Compute the size of ``texts`` and split them into chunks of up to about :data:`CHUNK_BYTES`."""
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    min_chunks = max(
        2, shuffle_partitions(texts.sparkSession), math.ceil(total_bytes / CHUNK_BYTES)
    )
    # A prime modulus avoids skew when ids were assigned with a fixed stride.
    num_chunks = next(
        n for n in count(min_chunks) if all(n % d for d in range(2, math.isqrt(n) + 1))
    )
    return Chunks(
        texts.withColumn("chunk", F.pmod("doc_id", F.lit(num_chunks))), num_chunks
    )


def with_block_count(
    df: DataFrame, keys: Sequence[str], block_size: int, weight: Column | None = None
) -> DataFrame:
    """Add ``blocks``, the number of blocks of about ``block_size`` needed for the row's group."""
    group_size = F.count("*") if weight is None else F.sum(weight)
    counts = df.groupBy(*keys).agg(F.ceil(group_size / block_size).alias("blocks"))
    return lookup_join(df, counts.where(F.col("blocks") > 1), keys, "left").fillna(
        {"blocks": 1}
    )
