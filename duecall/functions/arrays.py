"""Helpers for array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_if_null(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def pad_array(values: Column | str, width: int, fill_value: object) -> Column:
    """Right-pad ``values`` to ``width`` with ``fill_value``, treating a null array as empty."""
    values = empty_if_null(values)
    return F.concat(
        values, F.array_repeat(F.lit(fill_value), width - F.array_size(values))
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once even if ``func`` reuses it."""
    return F.transform(F.array(value), lambda evaluated: func(evaluated))[0]
