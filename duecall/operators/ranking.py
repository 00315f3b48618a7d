"""Per-group ranking and running sums that stay parallel under heavy data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecall.operators.joins import broadcast_if_small, lookup_join
from duecall.session import materialize, rows_per_task

Order = Sequence[Column | str]

# Expected number of sampled rows for a group exactly at the skew threshold.
_PROBE_ROWS = 50
_SLICE = "_slice"


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, output_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``output_col``.

    For limits up to 1000, Spark truncates each input partition to ``limit`` rows per group
    before the shuffle, so no single task receives all the rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).where(F.col(output_col) <= limit)


def collect_top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_col: str,
    limit: int,
    output_col: str,
) -> DataFrame:
    """Collect the first ``limit`` values of each group into the ordered array ``output_col``."""
    sorted_entries = F.sort_array(F.collect_list(F.struct("_position", value_col)))
    return (
        top_n_per_group(df, keys, order_by, limit, "_position")
        .groupBy(*keys)
        .agg(sorted_entries[value_col].alias(output_col))
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based ``bigint`` row number within each group. See :func:`with_running_sums`."""
    return with_running_sums(df, keys, order_by, {output_col: F.lit(1)})


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    sum_exprs: dict[str, Column],
    probe: bool = True,
) -> DataFrame:
    """Add a running sum, including the current row, of each non-null expression in ``sum_exprs``.

    A small Spark job first probes for groups that are too large for one task, so ``df`` should
    be cheap to compute or materialized. Regular groups use a plain window. Skewed groups are
    range-partitioned for :func:`with_sliced_running_sums`. Both paths are exact and keep every
    row; the probe only chooses between them. Set ``probe`` to false if skew has been ruled out.
    """
    if not probe:
        return _window_running_sums(df, keys, order_by, sum_exprs)
    skewed_keys_df = find_skewed_keys(df, keys, rows_per_task(df.sparkSession))
    if skewed_keys_df.isEmpty():
        return _window_running_sums(df, keys, order_by, sum_exprs)
    if not keys:
        return _skewed_running_sums(df, keys, order_by, sum_exprs)
    skewed_keys_df = broadcast_if_small(skewed_keys_df)
    regular_df = lookup_join(df, skewed_keys_df, keys, "left_anti", match_nulls=True)
    skewed_df = lookup_join(df, skewed_keys_df, keys, "left_semi", match_nulls=True)
    return _window_running_sums(regular_df, keys, order_by, sum_exprs).unionByName(
        _skewed_running_sums(skewed_df, keys, order_by, sum_exprs)
    )


def with_sliced_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    slice_col: str,
    order_by: Order,
    sum_exprs: dict[str, Column],
) -> DataFrame:
    """Compute :func:`with_running_sums` for a materialized ``df`` already split into slices.

    Within a group, rows are ordered by ``slice_col`` and then ``order_by``. Each slice is summed
    independently, then offset by the totals of the preceding slices.
    """
    slice_keys = [*keys, slice_col]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(slice_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_exprs = [
        F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
        for name in sum_exprs
    ]
    offsets_df = broadcast_if_small(
        df.groupBy(*slice_keys)
        .agg(*(F.sum(expr).alias(name) for name, expr in sum_exprs.items()))
        .select(*slice_keys, F.struct(*offset_exprs).alias("_offset"))
    )
    return (
        lookup_join(
            _window_running_sums(df, slice_keys, order_by, sum_exprs),
            offsets_df,
            slice_keys,
            match_nulls=True,
        )
        .withColumns({name: F.col(name) + F.col("_offset")[name] for name in sum_exprs})
        .drop("_offset")
    )


def find_skewed_keys(df: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Estimate which ``keys`` exceed ``threshold`` rows by sampling, to choose between exact plans."""
    fraction = min(1.0, _PROBE_ROWS / threshold)
    sample_counts_df = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return sample_counts_df.where(F.col("count") > threshold * fraction).select(*keys)


def _window_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Order, sum_exprs: dict[str, Column]
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: F.sum(expr).over(window) for name, expr in sum_exprs.items()}
    )


def _skewed_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Order, sum_exprs: dict[str, Column]
) -> DataFrame:
    # The row id is a tiebreaker that lets equal rows span partitions. Both it and the range bounds
    # are nondeterministic, so each is materialized before anything depends on it.
    indexed_df = materialize(df.withColumn("_row_id", F.monotonically_increasing_id()))
    sliced_df = materialize(
        indexed_df.repartitionByRange(*keys, *order_by, "_row_id")
        .withColumn(_SLICE, F.spark_partition_id())
        .drop("_row_id")
    )
    return with_sliced_running_sums(sliced_df, keys, _SLICE, order_by, sum_exprs).drop(
        _SLICE
    )
