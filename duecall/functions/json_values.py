"""Strictly typed accessors for schemaless JSON, built on Spark's variant type.

Spark's built-in casts are lenient: 1.5 and "1" both become the integer 1. These accessors
return null unless the value has exactly the requested JSON type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duecall.functions.arrays import evaluate_once

# JSON values that the dialer uses to mean false, as serialized by Spark.
FALSY_TEXTS = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")

# Matches the content between the quotes of a JSON string.
STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'

# Spark parser limits: maximum string, key and number length in characters, and nesting depth.
_LONGEST_STRING = 20_000_000
_LONGEST_KEY = 50_000
_LONGEST_NUMBER = 1000
_DEEPEST = 999

_END_SENTINEL = "duecall: end of document"


def parse_json(text: Column | str) -> Column:
    """Parse ``text`` as a variant, returning null unless the entire input is one valid JSON value.

    Spark's parser ignores trailing content after the first value, so the text is parsed as the
    first element of an array whose second element must be a sentinel. The sentinel includes a
    hash of the text, so the input cannot spoof it.
    """

    def parse(raw_json: Column) -> Column:
        sentinel = F.concat(F.lit(_END_SENTINEL), F.xxhash64(raw_json).cast("string"))
        wrapped = F.try_parse_json(
            F.concat(F.lit("["), raw_json, F.lit(',"'), sentinel, F.lit('"]'))
        )
        return evaluate_once(
            wrapped,
            lambda pair: F.when(
                F.try_variant_get(pair, "$[1]", "string") == sentinel,
                json_at(pair, "$[0]"),
            ),
        )

    return parse(F.col(text)) if isinstance(text, str) else evaluate_once(text, parse)


def exceeds_parser_limits(text_col: str) -> Column:
    """Check whether unparseable JSON in ``text_col`` exceeds Spark's size or depth limits.

    Such a document may still be valid, so it must be reported rather than treated as malformed.
    """

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.array(depth, F.greatest(depth, acc[1]))

    without_strings = F.regexp_replace(
        text_col, f'"{STRING_CONTENT_PATTERN}(?:"|$)', ""
    )
    brackets = F.regexp_extract_all(without_strings, F.lit(r"[\[\]{}]"), 0)
    nesting = F.aggregate(brackets, F.lit([0, 0]).cast("array<int>"), update_depth)
    strings = F.regexp_extract_all(
        text_col, F.lit(rf'"{STRING_CONTENT_PATTERN}"(?:\s*+:)?'), 0
    )
    too_long = F.exists(
        strings,
        lambda s: F.length(s)
        > F.when(s.endswith(":"), _LONGEST_KEY).otherwise(_LONGEST_STRING),
    ) | without_strings.rlike(f"[0-9.eE+-]{{{_LONGEST_NUMBER + 1}}}")
    is_balanced_and_oversized = evaluate_once(
        nesting, lambda n: (n[0] == 0) & ((n[1] > _DEEPEST) | too_long)
    )
    return F.when(
        F.octet_length(text_col) > _LONGEST_NUMBER, is_balanced_and_oversized
    ).otherwise(False)


def json_at(value: Column, path: str) -> Column:
    """Return the variant at ``path``: SQL null if missing, or a variant null for a JSON null."""
    return F.try_variant_get(value, path, "variant")


def json_array(value: Column, path: str = "$") -> Column:
    """Return the elements of the array at ``path``."""
    return F.try_variant_get(value, path, "array<variant>")


def json_object(value: Column, path: str = "$") -> Column:
    """Return the object at ``path`` as a map."""
    return F.try_variant_get(value, path, "map<string,variant>")


def json_string(value: Column, path: str) -> Column:
    """Return the string at ``path``."""
    return _json_scalar(value, path, "STRING")


def json_integer(value: Column, path: str) -> Column:
    """Return the integer at ``path`` if it fits in 64 bits."""
    return _json_scalar(value, path, "BIGINT")


def json_identifier(value: Column, path: str) -> Column:
    """Return the string or integer at ``path`` as a string; integers may exceed 64 bits."""
    type_name = F.schema_of_variant(json_at(value, path))
    is_id_type = type_name.isin(
        "STRING", "BIGINT", *(f"DECIMAL({precision},0)" for precision in range(19, 39))
    )
    return F.when(is_id_type, F.try_variant_get(value, path, "string"))


def is_object(value: Column) -> Column:
    """Check whether ``value`` is a JSON object. Never returns null."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def is_falsy(value: Column, path: str) -> Column:
    """Check whether ``path`` exists and is null, false, zero or empty. Never returns null."""
    return F.coalesce(F.to_json(json_at(value, path)).isin(*FALSY_TEXTS), F.lit(False))


def _json_scalar(value: Column, path: str, type_name: str) -> Column:
    has_type = F.schema_of_variant(json_at(value, path)) == type_name
    return F.when(has_type, F.try_variant_get(value, path, type_name))
