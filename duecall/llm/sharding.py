"""Hilbert curve sharding over multiple metadata columns.

Rows that are close on the curve are close in every dimension, so each file covers a small bounding
box and a filter on any of the columns can skip most files using their Parquet statistics. Only
built-in Spark functions are used.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from duecall.operators.joins import broadcast_if_small, lookup_join
from duecall.operators.ranking import with_running_sums
from duecall.session import configure_session, rows_per_task, shuffle_partitions
from duecall.sources.filesystem import literal_path
from duecall.sources.scratch import scratch_tables

_MAX_DIMENSIONS = 6


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    key: str = "doc_id",
    bits: int = 6,
    load: Column | None = None,
) -> DataFrame:
    """Sort ``df`` by Hilbert index and split it into shards whose row counts differ by at most one.

    Adds ``curve_index``, ``shard`` (zero-based) and ``slot`` (zero-based row number in the shard),
    replacing input columns of those names. Each dimension is quantised by its exact rank over all
    rows into ``2 ** bits`` cells, so it may have any sortable type and any skew.

    Partition boundaries are planned on the dimensions alone. Full rows are then shuffled once, into
    partitions of equal ``load``, however many of them share a Hilbert index. By default every row
    has the same load; pass row sizes if the curve clusters large rows together.

    Nulls sort first. Ties on the curve are broken by a hash of ``key``, and duplicate rows get
    consecutive slots. With fewer rows than shards, some shards stay empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    spark = configure_session(df.sparkSession)
    dimension_aliases = [f"dimension_{i}" for i in range(len(dimensions))]
    payload_columns = df.drop("curve_index", "shard", "slot").columns
    packed_rows = df.select(
        F.struct(*map(_quoted_column, payload_columns)).alias("row"),
        F.xxhash64(_quoted_column(key)).alias("tie"),
        (F.lit(1) if load is None else F.greatest(load, F.lit(1)))
        .cast("long")
        .alias("load"),
        *(
            _quoted_column(dimension).alias(name)
            for dimension, name in zip(dimensions, dimension_aliases)
        ),
    )
    with scratch_tables(spark) as store:
        points = store(packed_rows.drop("row"))
        total_rows, total_load = (
            n or 1 for n in points.agg(F.count("*"), F.sum("load")).first()
        )
        curve_index = hilbert_index(
            [
                _quantile_cell(points, name, total_rows, bits)
                for name in dimension_aliases
            ],
            bits,
        )
        num_partitions = max(
            shuffle_partitions(spark), math.ceil(total_rows / rows_per_task(spark))
        )
        partition_load = -(-total_load // num_partitions)
        points = store(points.select(curve_index.alias("curve_index"), "tie", "load"))
        skewed_cells = broadcast_if_small(_find_skewed_cells(points, partition_load))
        by_salted_cell = _salt_skewed_cells(points, skewed_cells).groupBy(
            "curve_index", "piece"
        )
        cell_stats = store(
            by_salted_cell.agg(F.count("*").alias("count"), F.sum("load").alias("load"))
        )
        partition_lookup = broadcast_if_small(
            _assign_partitions(cell_stats, partition_load)
        )
    salted_rows = _salt_skewed_cells(
        packed_rows.select("row", "tie", curve_index.alias("curve_index")), skewed_cells
    )
    curve_window = Window.partitionBy("part").orderBy("curve_index", "piece", "tie")
    return (
        lookup_join(salted_rows, partition_lookup, ["curve_index", "piece"], "left")
        .repartitionById(num_partitions, "part")
        .withColumn("rank", F.col("part_start") + F.row_number().over(curve_window) - 1)
        .withColumn("shard", F.expr(f"rank * {num_shards} div {total_rows}"))
        .withColumn(
            "slot",
            F.expr(
                f"rank - (shard * {total_rows} + {num_shards - 1}) div {num_shards}"
            ),
        )
        .select("row.*", "curve_index", F.col("shard").cast("int"), "slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the result of :func:`assign_hilbert_shards` to a new directory and read it back.

    Each shard is a ``shard=<n>`` partition directory of Parquet files that hold consecutive slots.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    stored_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(
        literal_path(path)
    )
    return stored_df.select(*map(_quoted_column, sharded_df.columns))


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert curve index of a point whose coordinates are below ``2 ** bits``."""
    num_dims = len(cells)
    if not (1 <= num_dims <= _MAX_DIMENSIONS and 1 <= bits <= min(16, 62 // num_dims)):
        raise ValueError(
            "Use 1 to 6 dimensions of 1 to 16 bits, and at most 62 bits in all"
        )
    num_corners = 2**num_dims
    transitions = F.split(
        F.lit(",".join(map(str, _build_curve_transitions(num_dims)))), ","
    ).cast("array<int>")

    def apply_transition(acc: Column, level: Column) -> Column:
        corner_bits = (
            F.getbit(acc["cells"][axis], level) * 2**axis for axis in range(num_dims)
        )
        transition = transitions[acc["state"] + reduce(add, corner_bits)]
        index = acc["index"] * num_corners + transition % num_corners
        return _curve_state_struct(
            acc["cells"], index, transition - transition % num_corners
        )

    initial_state = _curve_state_struct(
        F.array(*cells), F.lit(0).cast("long"), F.lit(0)
    )
    return F.aggregate(
        F.sequence(F.lit(bits - 1), F.lit(0)), initial_state, apply_transition
    )["index"]


def _curve_state_struct(cells: Column, index: Column, state: Column) -> Column:
    return F.struct(cells.alias("cells"), index.alias("index"), state.alias("state"))


def _build_curve_transitions(num_dims: int) -> list[int]:
    """Build the state transition table, following Hamilton, "Compact Hilbert Indices" (2006).

    A state is the corner at which the curve enters a cube and the axis along which it crosses it.
    Element ``state * num_corners + corner`` holds ``next_state * num_corners + visit_index``, where
    ``visit_index`` is the position of that corner's subcube in the curve's traversal order.
    """
    num_corners = 2**num_dims

    def to_gray_code(value: int) -> int:
        return value ^ value >> 1

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> num_dims - shift) % num_corners

    transitions = [0] * (num_corners * num_dims * num_corners)
    for state in range(num_corners * num_dims):
        entry, axis = divmod(state, num_dims)
        for visit_index in range(num_corners):
            odd_index = max(visit_index - 1, 0) | 1
            next_entry = entry ^ rotate_left(to_gray_code(odd_index - 1), axis + 1)
            trailing_ones = (
                (odd_index ^ odd_index + 1).bit_length() - 1 if visit_index else 0
            )
            next_state = next_entry * num_dims + (axis + trailing_ones + 1) % num_dims
            corner = entry ^ rotate_left(to_gray_code(visit_index), axis + 1)
            transitions[state * num_corners + corner] = (
                next_state * num_corners + visit_index
            )
    return transitions


def _quantile_cell(points: DataFrame, name: str, total_rows: int, bits: int) -> Column:
    """Map each value of column ``name`` to the quantile cell that contains its midrank."""
    counts = points.groupBy(name).count()
    ranked = with_running_sums(counts, [], [name], {"through": F.col("count")})
    cell = F.floor(
        (F.col("through") - F.col("count") / 2) / total_rows * 2**bits
    ).alias("cell")
    # Safe to collect: at most 2 ** bits rows, plus one for nulls.
    lower_bounds = (
        ranked.groupBy(cell, F.isnull(name)).agg(F.min(name).alias("floor")).collect()
    )
    null_cell = next((row.cell for row in lower_bounds if row.floor is None), 0)
    non_null_bounds = sorted(
        (row for row in lower_bounds if row.floor is not None), key=lambda row: row.cell
    )
    search_expr = _binary_search(
        F.col(name), non_null_bounds, points.schema[name].dataType
    )
    return F.when(F.isnull(name), null_cell).otherwise(search_expr)


def _binary_search(
    value: Column, lower_bounds: list[Row], data_type: DataType
) -> Column:
    if len(lower_bounds) <= 1:
        return F.lit(lower_bounds[0].cell if lower_bounds else 0)
    mid = len(lower_bounds) // 2
    left, right = (
        _binary_search(value, half, data_type)
        for half in (lower_bounds[:mid], lower_bounds[mid:])
    )
    return F.when(
        value < F.lit(lower_bounds[mid].floor).cast(data_type), left
    ).otherwise(right)


def _find_skewed_cells(points: DataFrame, partition_load: int) -> DataFrame:
    """Return cells above a quarter of ``partition_load``, with their salt count as ``pieces``."""
    num_salts = F.ceil(F.sum("load") * 4 / partition_load).alias("pieces")
    return points.groupBy("curve_index").agg(num_salts).where("pieces > 1")


def _salt_skewed_cells(df: DataFrame, skewed_cells: DataFrame) -> DataFrame:
    salt = F.coalesce(F.pmod("tie", "pieces"), F.lit(0))
    return lookup_join(df, skewed_cells, "curve_index", "left").withColumn(
        "piece", salt
    )


def _assign_partitions(cell_stats: DataFrame, partition_load: int) -> DataFrame:
    """Pack consecutive salted cells into partitions (``part``) with row offsets (``part_start``)."""
    running_sums = {"through": F.col("count"), "load_through": F.col("load")}
    return (
        with_running_sums(cell_stats, [], ["curve_index", "piece"], running_sums)
        .withColumn("start", F.col("through") - F.col("count"))
        .withColumn(
            "part", F.expr(f"cast((load_through - load) div {partition_load} as int)")
        )
        .withColumn("part_start", F.min("start").over(Window.partitionBy("part")))
        .select("curve_index", "piece", "part", "part_start")
    )


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
