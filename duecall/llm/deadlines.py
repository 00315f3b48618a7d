"""Earliest-deadline-first (EDF) scheduling of a long stream, parallelized by period.

The backlog size at any time is computed from running sums over the releases alone. The queue at
the start of a period is then derived from the blocks whose windows overlap it: of those released
by a given time, at most the minimum backlog since then remain, and they have the latest deadlines.
Each period can therefore rebuild its own queue, and the result matches a single sequential pass.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecall.operators.joins import lookup_join
from duecall.session import shuffle_partitions
from duecall.sources.scratch import Materializer

_BLOCK_TYPE = "struct<deadline: long, lane: string, block: long, release: long>"
# Windows that span more periods are range-joined to the non-empty periods instead of exploded.
_LISTED_PERIODS = 64
# Each step copies the period's accumulated schedule, so longer periods cost more per slot.
_MAX_PERIOD_SLOTS = 256


def schedule_earliest_deadline_first(
    blocks: DataFrame, period_slots: int, store: Materializer
) -> DataFrame:
    """Assign a ``slot`` to each row of ``blocks`` (``lane``, ``block``, ``release``, ``deadline``).

    All deadlines must be feasible. Ties are broken by ascending lane, and a slot stays empty if no
    block is queued. The result does not depend on ``period_slots``.
    """
    period_slots = min(period_slots, _MAX_PERIOD_SLOTS)
    arrivals = store(
        blocks.groupBy("release")
        .agg(
            F.collect_list(F.struct("deadline", "lane", "block", "release")).alias(
                "arrived"
            )
        )
        .withColumn("period", _period_index(F.col("release"), period_slots))
    )
    arrivals = store(_with_backlog(arrivals))
    steps = arrivals.select(
        "period", "release", "arrived", "gap", F.lit(0).alias("left")
    )
    schedule = (
        steps.unionByName(_carry_over_blocks(arrivals, period_slots))
        .repartition(shuffle_partitions(blocks.sparkSession), "period")
        .groupBy("period")
        .agg(
            F.collect_list(F.struct("release", "gap", "left", "arrived")).alias("steps")
        )
        .select("period", F.inline(_simulate_schedule(F.sort_array("steps"))))
    )
    is_in_period = F.col("slot") >= F.col("period") * period_slots
    return schedule.where(is_in_period).select("winner.*", "slot")


def _with_backlog(arrivals: DataFrame) -> DataFrame:
    """Add ``backlog``, the queue length just before each release, and the ``gap`` to the next."""
    period_window = Window.partitionBy("period").orderBy("release")
    global_window = Window.orderBy("period")
    prior_periods = global_window.rowsBetween(Window.unboundedPreceding, -1)
    num_arrivals = F.size("arrived")
    with_surplus = arrivals.withColumn(
        "surplus",
        F.sum(num_arrivals).over(period_window) - num_arrivals - F.col("release"),
    )
    # The unpartitioned window runs in a single task, but only processes one row per period.
    period_stats = (
        with_surplus.groupBy("period")
        .agg(F.sum(num_arrivals), F.min("surplus"), F.min("release"))
        .toDF("period", "n", "low", "start")
        .withColumn("before", F.sum("n").over(global_window) - F.col("n"))
        .select(
            "period",
            (
                F.min(F.col("before") + F.col("low")).over(prior_periods)
                - F.col("before")
            ).alias("low"),
            F.lead("start").over(global_window).alias("next_start"),
        )
    )
    backlog = F.col("surplus") - F.least("low", F.min("surplus").over(period_window))
    gap = F.coalesce(F.lead("release").over(period_window), "next_start") - F.col(
        "release"
    )
    return lookup_join(with_surplus, period_stats, "period").select(
        *arrivals.columns, backlog.alias("backlog"), gap.alias("gap")
    )


def _carry_over_blocks(arrivals: DataFrame, period_slots: int) -> DataFrame:
    """Replicate each block as a simulation step in every later period that its window overlaps.

    ``left`` is the minimum backlog between the block's release and that period's first release.
    """
    period_stats = arrivals.groupBy("period").agg(
        F.min("backlog").alias("shortest"),
        F.min_by("backlog", "release").alias("opening"),
    )
    later_releases = Window.partitionBy("period").orderBy(F.desc("release"))
    prior_periods = Window.partitionBy("waiting").orderBy("period")
    later_releases, prior_periods = (
        w.rowsBetween(Window.unboundedPreceding, -1)
        for w in (later_releases, prior_periods)
    )
    first, last = F.col("first"), F.col("last")
    carried_over = (
        arrivals.withColumn("since", F.min("backlog").over(later_releases))
        .withColumns({"first": F.col("period") + 1, "waiting": F.explode("arrived")})
        .withColumn("last", _period_index(F.col("waiting.deadline") - 1, period_slots))
        .where(first <= last)
        .select("release", "waiting", "since", "first", "last")
    )
    is_short = last - first < _LISTED_PERIODS
    short_spans = carried_over.where(is_short).withColumn(
        "period", F.explode(F.sequence(first, last))
    )
    long_spans = carried_over.where(~is_short).join(
        period_stats, F.col("period").between(first, last)
    )
    return long_spans.unionByName(
        lookup_join(short_spans, period_stats, "period")
    ).select(
        "period",
        "release",
        F.array("waiting").alias("arrived"),
        F.lit(1).alias("gap"),
        F.least("since", F.min("shortest").over(prior_periods), "opening").alias(
            "left"
        ),
    )


def _simulate_schedule(steps: Column) -> Column:
    """Return each scheduled block (``winner``) with its ``slot``.

    Each step dequeues up to ``gap`` blocks without shrinking the queue below ``left``.
    """

    def apply_step(state: Column, step: Column) -> Column:
        def assign_slot(block: Column, index: Column) -> Column:
            return F.struct(
                block.alias("winner"), (step["release"] + index).alias("slot")
            )

        def dequeue(queue: Column) -> Column:
            available = F.greatest(F.size(queue) - step["left"], F.lit(0))
            count = F.least(step["gap"], available).cast("int")
            served = F.concat(
                state["served"], F.transform(F.slice(queue, 1, count), assign_slot)
            )
            remaining = F.slice(queue, count + 1, F.size(queue))
            return F.struct(remaining.alias("queue"), served.alias("served"))

        # Wrap the queue in a single-element array so it is sorted once, not once per reference.
        queue = F.sort_array(F.concat(state["queue"], step["arrived"]))
        return F.transform(F.array(queue), dequeue)[0]

    initial_state = F.struct(
        F.array().cast(f"array<{_BLOCK_TYPE}>").alias("queue"),
        F.array()
        .cast(f"array<struct<winner: {_BLOCK_TYPE}, slot: long>>")
        .alias("served"),
    )
    return F.aggregate(steps, initial_state, apply_step)["served"]


def _period_index(slot: Column, period_slots: int) -> Column:
    return F.call_function("div", slot, F.lit(period_slots))
