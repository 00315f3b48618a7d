"""Interleave sources at target weights using proportionate-fair (Pfair) scheduling.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. At weight
``w``, block ``j`` is released at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``.
Each slot is assigned to the released block with the earliest deadline, so after any ``t`` slots a
source's block count differs from ``w * t`` by less than one (Baruah et al., 1996).

Weights are exact integer ratios, and :mod:`duecall.llm.deadlines` schedules the whole
stream in parallel. Only built-in Spark functions are used.
"""

import math
from collections.abc import Mapping
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecall.llm.deadlines import schedule_earliest_deadline_first
from duecall.operators.joins import lookup_join
from duecall.operators.ranking import with_sliced_running_sums
from duecall.session import (
    materialize,
    configure_session,
    shuffle_partitions,
    create_small_dataframe,
)
from duecall.sources.scratch import scratch_tables

_SHARED_LANE = ""
_ORDER_BITS = 40
_DECIMAL_PRECISION = 38
_INTEGER_DECIMAL_TYPE = f"decimal({_DECIMAL_PRECISION}, 0)"
_BLOCKS_PER_BATCH = 256
_WEIGHT_RANGE_ERROR = (
    "The weights are too far apart for their slots to be numbered exactly"
)


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    size: Column | None = None,
    block_size: int = 4096,
    resolution: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in a stream that mixes every ``source`` at its target weight.

    Returns one row per input row: ``doc_id``, ``source``, ``size``, the source's target ``weight``,
    the ``block`` in which the document starts and its ``block_offset`` there, that block's
    ``release``, ``deadline`` and ``slot``, and ``in_mix``. The stream is ordered by slot and offset.
    ``in_mix`` is true before the slot at which the first source is exhausted; no document is
    repeated. A source that is due in full by then also keeps its final partial block.

    A null source is treated as a regular source. Sources without a positive weight get null
    positions, and weights for absent sources are ignored. Sources with at most one block of data
    and a weight below ``1 / resolution`` share blocks, at the sum of their weights. A null or empty
    text has size 1. Duplicate rows and rows with null ids each get their own position.

    Args:
        weights: Relative target weights by source. By default each source is weighted by its size,
            capped at the mean source size to downweight dominant sources.
        size: Document size that the weights apply to. Defaults to the text's byte length, plus one
            for the end marker.
        block_size: Size of one block, in units of ``size``.
        resolution: Maximum number of slots per period; periods are scheduled in parallel.
        seed: Random seed for the document order within each source.
    """
    if block_size < 1 or resolution < 1:
        raise ValueError("block_size and resolution must be positive")
    spark = configure_session(documents.sparkSession)
    size = F.octet_length("text") + 1 if size is None else size
    doc_sizes = documents.select(
        "doc_id", "source", F.greatest(size.cast("long"), F.lit(1)).alias("size")
    )
    block = F.col("block")
    parts = F.col("parts")
    total = F.col("total")
    with scratch_tables(spark) as store:
        doc_sizes = store(doc_sizes)
        sources = store(doc_sizes.groupBy("source").agg(F.sum("size").alias("held")))
        sources = store(
            _assign_lanes(
                _with_integer_weights(sources, weights), block_size, resolution
            )
        )
        lanes = store(_aggregate_lanes(sources, block_size))
        schedule = store(
            schedule_earliest_deadline_first(
                _compute_block_windows(lanes), resolution, store
            )
        )
        end_slot = _find_first_exhausted_slot(sources, lanes, schedule)
        is_all_due = (
            _integer_divide(F.col("held") * total, parts * block_size) <= end_slot
        )
        sources = sources.select(
            "source", "lane", "weight", is_all_due.alias("is_all_due")
        )
        blocks = _pack_into_blocks(
            lookup_join(doc_sizes, sources, "source", "left", True), block_size, seed
        )
        is_scheduled = F.col("lane").isNotNull()
        in_mix = (F.col("slot") < end_slot) | F.col("is_all_due")
        return materialize(
            lookup_join(blocks, schedule, ["lane", "block"], "left").select(
                "doc_id",
                "source",
                "size",
                "weight",
                F.when(is_scheduled, block).alias("block"),
                F.when(is_scheduled, F.col("block_offset")).alias("block_offset"),
                "release",
                "deadline",
                "slot",
                F.coalesce(in_mix, F.lit(False)).alias("in_mix"),
            )
        )


def _with_integer_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | None
) -> DataFrame:
    """Keep sources with a positive weight and add ``parts``, an exactly proportional integer."""
    if weights is None:
        n_sources, total_size = sources.agg(F.count("*"), F.sum("held")).first()
        parts = F.least(
            F.col("held").cast(_INTEGER_DECIMAL_TYPE) * n_sources,
            F.lit(total_size).cast(_INTEGER_DECIMAL_TYPE),
        )
        return sources.withColumn("parts", parts)
    exact_weights = {
        source: Fraction(str(weight))
        for source, weight in weights.items()
        if weight > 0
    }
    weight_gcd = Fraction(
        math.gcd(*(weight.numerator for weight in exact_weights.values())),
        math.lcm(*(weight.denominator for weight in exact_weights.values())),
    )
    if (
        sum(weight // weight_gcd for weight in exact_weights.values())
        >= 10**_DECIMAL_PRECISION
    ):
        raise ValueError(_WEIGHT_RANGE_ERROR)
    rows = [
        (source, Decimal(weight // weight_gcd))
        for source, weight in exact_weights.items()
    ]
    weight_lookup = create_small_dataframe(
        sources.sparkSession, rows, f"source string, parts {_INTEGER_DECIMAL_TYPE}"
    )
    return lookup_join(sources, weight_lookup, "source", match_nulls=True)


def _assign_lanes(sources: DataFrame, block_size: int, resolution: int) -> DataFrame:
    """Add the ``total`` of all parts, each source's ``weight``, and its dedicated or shared ``lane``.

    A lane is a scheduling queue. The shared lane sorts first, then the others in source order.
    """
    parts = F.col("parts").cast("double")
    padded_size = F.col("held") + 3 * block_size
    total, max_size, max_size_per_part = sources.agg(
        F.sum("parts"), F.max(padded_size), F.max(padded_size / parts)
    ).first()
    total = int(total or 1)
    if max_size and (
        max_size * total >= 10**_DECIMAL_PRECISION
        or max_size_per_part * total / block_size >= 2**62
    ):
        raise ValueError(_WEIGHT_RANGE_ERROR)
    is_small_source = (F.col("held") <= block_size) & (
        parts * resolution < float(total)
    )
    dedicated_lane = F.coalesce(
        F.concat(F.lit("1"), F.col("source").cast("string")), F.lit("0")
    )
    return sources.withColumns(
        {
            "total": F.lit(str(total)).cast(_INTEGER_DECIMAL_TYPE),
            "weight": parts / float(total),
            "lane": F.when(is_small_source, _SHARED_LANE).otherwise(dedicated_lane),
        }
    )


def _aggregate_lanes(sources: DataFrame, block_size: int) -> DataFrame:
    """Compute each lane's integer weight (``parts`` out of ``total``) and number of ``blocks``."""
    return sources.groupBy("lane", "total").agg(
        F.sum("parts").alias("parts"),
        _integer_divide(F.sum("held") + block_size - 1, F.lit(block_size)).alias(
            "blocks"
        ),
    )


def _compute_block_windows(lanes: DataFrame) -> DataFrame:
    """Compute ``release`` and ``deadline`` for each ``block`` of a lane, plus one past its end."""
    block, parts, total, first_block = map(F.col, ("block", "parts", "total", "first"))
    last_block = F.least(first_block + _BLOCKS_PER_BATCH - 1, "blocks")
    return (
        lanes.withColumn(
            "first", F.explode(F.sequence(F.lit(0), "blocks", F.lit(_BLOCKS_PER_BATCH)))
        )
        .repartition(shuffle_partitions(lanes.sparkSession), "lane", "first")
        .withColumn("block", F.explode(F.sequence(first_block, last_block)))
        .withColumn("release", _release_slot(block, parts, total))
        .select(
            "lane",
            "block",
            "release",
            _deadline_slot(block, parts, total).alias("deadline"),
        )
    )


def _find_first_exhausted_slot(
    sources: DataFrame, lanes: DataFrame, schedule: DataFrame
) -> int:
    """Return the first slot where a lane is exhausted or a shared-lane source is due a full block."""
    sentinel_blocks = lanes.select("lane", F.col("blocks").alias("block"))
    unfilled_slots = schedule.join(sentinel_blocks, ["lane", "block"]).select("slot")
    small_sources = sources.where(F.col("lane") == _SHARED_LANE)
    first_deadlines = small_sources.select(
        _deadline_slot(F.lit(0), F.col("parts"), F.col("total"))
    )
    return unfilled_slots.union(first_deadlines).agg(F.min("slot")).first()[0] or 0


def _pack_into_blocks(documents: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Pack each lane's documents into blocks in random order, summing each hash range separately."""
    sort_key = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 64 - _ORDER_BITS)
    range_bucket = F.shiftright(
        sort_key * shuffle_partitions(documents.sparkSession), _ORDER_BITS
    )
    bucketed = documents.withColumns({"order": sort_key, "stretch": range_bucket})
    order_columns = ["order", "doc_id", "source", "size"]
    running_sums = with_sliced_running_sums(
        bucketed, ["lane"], "stretch", order_columns, {"end": F.col("size")}
    )
    start = F.col("end") - F.col("size")
    return running_sums.withColumns(
        {
            "block": _integer_divide(start, F.lit(block_size)),
            "block_offset": start % block_size,
        }
    )


def _release_slot(block: Column, parts: Column, total: Column) -> Column:
    return _integer_divide(block * total, parts)


def _deadline_slot(block: Column, parts: Column, total: Column) -> Column:
    return _integer_divide((block + 1) * total + parts - 1, parts)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
