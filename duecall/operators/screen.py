"""A distributed Bloom filter, stored as a table so that it never has to fit on one machine.

All bits of a key fall in one 64-bit word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007). Building the filter is then an aggregation by word, and probing it is a join.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecall.operators.joins import lookup_join

# Allocating 24 bits and setting 8 per key gives a false positive rate of about 0.1%.
_BITS_PER_KEY = 24
_BITS_SET_PER_KEY = 8
_WORDS_PER_BLOCK = 256


def build_bloom_filter(keys_df: DataFrame) -> DataFrame:
    """Build a Bloom filter, stored as blocks of words, from a materialized column of distinct keys.

    Each row has its ``block_no``, its ``words`` and the filter's total ``word_count``.
    """
    (key_col,) = keys_df.columns
    block_count = max(
        1, math.ceil(keys_df.count() * _BITS_PER_KEY / 64 / _WORDS_PER_BLOCK)
    )
    word_count = block_count * _WORDS_PER_BLOCK
    masks_df = keys_df.select(
        _word_index(F.col(key_col), word_count).alias("word_no"),
        _bit_mask(F.col(key_col)),
    )
    zero_words_df = keys_df.sparkSession.range(word_count).select("id", F.lit(0))
    sorted_words = F.sort_array(F.collect_list(F.struct("word_no", "word")))["word"]
    return (
        masks_df.union(zero_words_df)
        .groupBy("word_no")
        .agg(F.bit_or("mask").alias("word"))
        .groupBy(F.floor(F.col("word_no") / _WORDS_PER_BLOCK).alias("block_no"))
        .agg(sorted_words.alias("words"))
        .withColumn("word_count", F.lit(word_count).cast("long"))
    )


def with_bloom_filter_match(
    df: DataFrame, bloom_df: DataFrame, key: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``: true for keys in the filter and rare false positives, false for null."""
    word_count = bloom_df.select("word_count").first()[0]
    words_df = bloom_df.select(
        "block_no", F.posexplode("words").alias("index", "word")
    ).select(
        (F.col("block_no") * _WORDS_PER_BLOCK + F.col("index")).alias("word_no"), "word"
    )
    probe_df = df.withColumn("_key", key).select(
        *df.columns,
        F.when(F.col("_key").isNotNull(), _word_index(F.col("_key"), word_count)).alias(
            "word_no"
        ),
        _bit_mask(F.col("_key")),
    )
    might_contain = F.col("word").bitwiseAND(F.col("mask")).eqNullSafe(F.col("mask"))
    return lookup_join(probe_df, words_df, "word_no", "left").select(
        *df.columns, might_contain.alias(output_col)
    )


def _word_index(key: Column, word_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(word_count))


def _bit_mask(key: Column) -> Column:
    """Return the key's bit mask. Each bit position takes six hash bits, so one hash is enough."""
    second_hash = F.xxhash64(F.lit(1), key)
    mask = F.lit(0).cast("long")
    for index in range(_BITS_SET_PER_KEY):
        bit_position = (
            F.shiftrightunsigned(second_hash, 6 * index).bitwiseAND(63).cast("int")
        )
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
        )
    return mask.alias("mask")
