"""The many-to-one join that all jobs use."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecall.session import (
    broadcast_bytes,
    materialize,
    rows_per_task,
    shuffle_partitions,
)

_BYTES_PER_CELL = 16
# These give a false positive rate of about 1% for a Bloom filter of 64-bit words.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df`` on same-named columns.

    No join hint is set: Spark broadcasts ``lookup_df`` if it is small, and otherwise splits the
    skewed partitions of ``df`` at run time. Skew handling only applies when both sides are read
    directly from a shuffle, which is not the case when ``lookup_df`` has just been grouped by the
    join key. Null-safe equality is partitioned differently from a plain key, so joining on it gives
    the join its own shuffles. Consecutive lookups on the same key would share a shuffle again, so
    combine their lookup tables first.

    Args:
        match_nulls: Whether null keys match each other. By default they match nothing.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not match_nulls:
        lookup_df = lookup_df.dropna(subset=keys)
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def fan_out_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    weight: Column | None = None,
) -> DataFrame:
    """Join with salting, so that the output of a high-fan-out key is spread across tasks.

    Spark detects skew by input size, so it misses keys whose output is far larger than their input.
    Each key's output is estimated first, as its row count in ``left_df`` times its total ``weight``
    in ``right_df``. A skewed key's left rows are then salted and its right rows replicated per salt.
    Both sides are read more than once, so they should be materialized.
    """
    spark, keys = left_df.sparkSession, list(on)
    num_partitions = shuffle_partitions(spark)
    fan_out = F.count("*") if weight is None else F.sum(weight)
    num_tasks = F.ceil(F.col("count") / rows_per_task(spark) * F.col("load"))
    skewed_keys_df = broadcast_if_small(
        left_df.groupBy(*keys)
        .count()
        .join(right_df.groupBy(*keys).agg(fan_out.alias("load")), keys)
        .select(
            *keys,
            F.least(num_tasks, "count", F.lit(8 * num_partitions)).alias("_salts"),
        )
        .where(F.col("_salts") > 1)
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted_df = (
            lookup_join(df, skewed_keys_df, keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )
        return salted_df.repartition(num_partitions, *keys, "_salt")

    # Rows with a null key match nothing, so any salt can be used to distribute them.
    row_hash = F.xxhash64(*left_df.columns)
    has_key = F.least(*map(F.isnotnull, keys), F.lit(True))
    salted_left_df = repartition_with_salt(
        left_df, F.when(has_key, F.pmod(row_hash, num_salts)).otherwise(row_hash)
    )
    replicated_right_df = repartition_with_salt(
        right_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_left_df.join(replicated_right_df, [*keys, "_salt"], how).drop("_salt")


def with_membership_flag(
    df: DataFrame,
    members_df: DataFrame,
    on: str,
    output_col: str,
    match_nulls: bool = False,
) -> DataFrame:
    """Add a non-null boolean ``output_col``: whether the row's ``on`` key is in ``members_df``."""
    flags_df = members_df.select(on).distinct().withColumn(output_col, F.lit(True))
    return lookup_join(df, flags_df, on, "left", match_nulls).withColumn(
        output_col, F.col(output_col).isNotNull()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize and measure ``df``, and add a broadcast hint only if it is small enough.

    Spark learns the size of a derived table only after it has begun to shuffle the other side of
    the join. Measuring first avoids shuffling the large side; a table that turns out to be too
    large falls back to a regular shuffle join.
    """
    df = materialize(df)
    _, can_broadcast = _measure_for_broadcast(df)
    return F.broadcast(df) if can_broadcast else df


def semi_join(df: DataFrame, include_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of a large ``df`` whose key is in ``include_df``, using null-safe equality.

    If the keys are small enough to broadcast, as in an incremental run, ``df`` is not shuffled.
    Otherwise, only the rows that pass a Bloom filter of the keys are shuffled and compared.
    """
    keys_df = materialize(include_df.select(*on).distinct())
    key_count, can_broadcast = _measure_for_broadcast(keys_df)
    if can_broadcast:
        return lookup_join(df, F.broadcast(keys_df), on, "left_semi", match_nulls=True)
    candidates_df, _ = _split_by_bloom_filter(df, keys_df, key_count)
    return lookup_join(candidates_df, keys_df, on, "left_semi", match_nulls=True)


def anti_join(df: DataFrame, exclude_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows that :func:`semi_join` would drop, shuffling no more data than it does.

    Both sides are read more than once, so they must be deterministic.
    """
    keys_df = exclude_df.select(*on)
    key_count, can_broadcast = _measure_for_broadcast(keys_df)
    if can_broadcast:
        return lookup_join(df, F.broadcast(keys_df), on, "left_anti", match_nulls=True)
    candidates_df, unmatched_df = _split_by_bloom_filter(df, keys_df, key_count)
    return unmatched_df.union(
        lookup_join(
            candidates_df, keys_df.distinct(), on, "left_anti", match_nulls=True
        )
    )


def _measure_for_broadcast(df: DataFrame) -> tuple[int, bool]:
    """Return the row count of ``df`` and whether its estimated size fits the broadcast limit."""
    row_text = F.concat_ws("", *(F.col(name).cast("string") for name in df.columns))
    row_bytes = F.octet_length(row_text) + _BYTES_PER_CELL * len(df.columns)
    row_count, total_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
    return row_count, (total_bytes or 0) <= broadcast_bytes(df.sparkSession)


def _split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys_df`` and rows that definitely do not.

    A broadcast Bloom filter is applied while ``df`` is scanned. Its size is capped at the
    broadcast limit; keys beyond that capacity only raise the false positive rate.
    """
    max_words = broadcast_bytes(df.sparkSession) // (2 * _BYTES_PER_CELL)
    word_count = min(key_count // _KEYS_PER_WORD + 1, max_words)
    if word_count < 1:
        return df, df.limit(0)
    # Equal values have the same hash only if they have the same type.
    common_schema = df.select(*keys_df.columns).union(keys_df).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in common_schema)
    )
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(word_count))
    bloom_df = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )
