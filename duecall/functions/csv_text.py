"""The dialer's CSV dialect: ``;`` delimiter, quotes escaped by doubling, no other special syntax.

Spark's CSV functions require a fixed schema, and its writer also quotes a leading ``#``,
so records with varying layouts are split and joined with plain string expressions.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching iterative, so a long cell cannot overflow the stack.
_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'
_RECORD_PATTERN = rf'(?:(?<![^;\n]){_QUOTED_CELL_PATTERN}|[^"\r\n]++|"|\r(?!\n))++'
_CELL_PATTERN = rf"({_QUOTED_CELL_PATTERN}|[^;]*+);"


def format_cell(value: Column) -> Column:
    """Format a value as a CSV cell, quoting only when needed. Null becomes an empty string."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike('[;"\r\n]'), quoted).otherwise(
        F.coalesce(value, F.lit(""))
    )


def join_cells(cells: Iterable[Column]) -> Column:
    """Join already formatted cells into one record."""
    return F.concat_ws(SEPARATOR, *cells)


def split_records(content: Column | str) -> Column:
    """Split a file into records, dropping the byte order mark, line endings and empty lines."""
    text = F.regexp_replace(content, rf"\A{BYTE_ORDER_MARK}", "")
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def split_cells(record: Column) -> Column:
    """Split a record into unquoted cell values."""
    cells = F.regexp_extract_all(
        F.concat(record, F.lit(SEPARATOR)), F.lit(_CELL_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(cells, _unquote)).otherwise(
        F.split(record, SEPARATOR)
    )


def count_quotes(text: Column) -> Column:
    """Count the double quotes in ``text``; a record can only end after an even number."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.rlike(rf"\A{_QUOTED_CELL_PATTERN}\z"), unquoted).otherwise(cell)
