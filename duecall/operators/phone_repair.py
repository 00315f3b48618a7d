"""Parse and normalize Brazilian phone numbers from free-text input.

A national number is a two-digit area code followed by eight digits, or by nine that start with 9
for a mobile. A repair only strips what is clearly not part of that format, or infers an area
code from the available data; it never adds a digit to the local number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecall.functions.phones import AREA_PATTERN, LOCAL_PATTERN, PREFIX_PATTERN
from duecall.functions.text import digits_only
from duecall.operators.joins import lookup_join
from duecall.operators.phones import usable_phones
from duecall.session import materialize

_FULL_WIDTH_DIGITS = "０１２３４５６７８９"

_NUMBER_PATTERN = rf"^(?:({PREFIX_PATTERN})??({AREA_PATTERN}))?({LOCAL_PATTERN})$"
_AREA_FIELD_PATTERN = rf"^({PREFIX_PATTERN})??({AREA_PATTERN})$"
_EXTENSION_PATTERN = (
    r"(?i)(?<!\p{L})(?:ramal|ram|r|ext|x)[.:]?\s*\d{1,5}(?![-.\s]?\d{4})"
)
# A run of digits and phone number punctuation; anything else, such as "/" or a word, ends it.
_DIGIT_RUN_PATTERN = r"\d[\d\s().\-]*"


def repair_phones(phones_df: DataFrame) -> DataFrame:
    """Return one row per number in each usable phone record, or a single row if it has none.

    ``clean_phone`` is the number currently dialed and ``repaired_phone`` the national number, null
    if none can be recovered. ``repairs`` lists the steps applied. ``verdict`` is ``intact``,
    ``recovered`` (currently dropped), ``corrected`` (currently malformed) or ``unusable``.

    A missing area code is taken from the first number in the same field, or else from the
    person's other numbers if more than half of them share one. The latter is only a heuristic,
    so exclude rows with ``inferred_area_code`` where calling the wrong person is not acceptable.
    """
    parts_df = materialize(_parse_phone_parts(usable_phones(phones_df)))
    needs_area = F.col("area").isNull() & F.col("local").isNotNull()
    imputed_df = lookup_join(
        parts_df.where(needs_area), _majority_area_codes(parts_df), "person_id", "left"
    )
    parts_df = parts_df.where(~needs_area).unionByName(
        imputed_df, allowMissingColumns=True
    )

    repaired_phone = F.concat(F.coalesce("area", "usual_area"), "local")
    repair_conditions = {
        "full_width_digits": F.col("number").rlike(f"[{_FULL_WIDTH_DIGITS}]"),
        "extension": _to_ascii_digits(F.col("number")).rlike(_EXTENSION_PATTERN),
        "split": F.col("part_count") > 1,
        "country_prefix": F.col("prefix").rlike("^(00)?55"),
        "trunk_prefix": F.col("prefix").rlike("^0(?!0)|550$"),
        "repeated_area_code": F.col("area_twice"),
        "inferred_area_code": F.col("usual_area").isNotNull(),
    }
    repairs = (
        F.when(repaired_phone.isNotNull() & condition, name)
        for name, condition in repair_conditions.items()
    )
    verdict = (
        F.when(repaired_phone.isNull(), "unusable")
        .when(F.col("clean_phone") == repaired_phone, "intact")
        .when(F.col("clean_phone") == "", "recovered")
        .otherwise("corrected")
    )
    return parts_df.select(
        "person_id",
        "area_code",
        "number",
        "part_no",
        "clean_phone",
        repaired_phone.alias("repaired_phone"),
        verdict.alias("verdict"),
        F.array_compact(F.array(*repairs)).alias("repairs"),
    )


def _parse_phone_parts(phones_df: DataFrame) -> DataFrame:
    """Split each field into numbers and parse each into ``prefix``, ``area`` and ``local``."""
    text = F.regexp_replace(_to_ascii_digits(F.col("number")), _EXTENSION_PATTERN, "/")
    runs = F.regexp_extract_all(text, F.lit(_DIGIT_RUN_PATTERN), 0)
    numbers = F.filter(
        F.flatten(F.transform(runs, _extract_candidate_numbers)), _is_valid_number
    )
    area_digits = digits_only(_to_ascii_digits(F.col("area_code")))
    inline_prefix, inline_area, local = (
        _extract_group(F.col("digits"), _NUMBER_PATTERN, n) for n in (1, 2, 3)
    )
    field_prefix, field_area = (
        _extract_group(area_digits, _AREA_FIELD_PATTERN, n) for n in (1, 2)
    )
    first_area = _extract_group(F.get("numbers", 0), _NUMBER_PATTERN, 2)
    return (
        phones_df.withColumn("numbers", numbers)
        .select("*", F.posexplode_outer("numbers").alias("index", "digits"))
        .select(
            "person_id",
            "area_code",
            "number",
            "clean_phone",
            (F.coalesce("index", F.lit(0)) + 1).alias("part_no"),
            F.array_size("numbers").alias("part_count"),
            F.coalesce(inline_prefix, field_prefix).alias("prefix"),
            F.coalesce(inline_area, field_area, first_area).alias("area"),
            (inline_area.isNotNull() & field_area.isNotNull()).alias("area_twice"),
            local.alias("local"),
        )
    )


def _majority_area_codes(parts_df: DataFrame) -> DataFrame:
    """Return the ``usual_area`` shared by more than half of each person's complete numbers."""
    counts_df = (
        parts_df.dropna(subset=["area", "local"]).groupBy("person_id", "area").count()
    )
    return (
        counts_df.groupBy("person_id")
        .agg(
            F.max_by("area", "count").alias("usual_area"),
            (2 * F.max("count") > F.sum("count")).alias("clear"),
        )
        .where("clear")
        .drop("clear")
    )


def _extract_candidate_numbers(run: Column) -> Column:
    """Return the run's digits as one candidate if they form a number, else one per token."""
    all_digits = digits_only(run)
    tokens = F.transform(F.split(run, r"(?<=\d{4})\s+"), digits_only)
    return F.when(all_digits.rlike(_NUMBER_PATTERN), F.array(all_digits)).otherwise(
        tokens
    )


def _is_valid_number(digits: Column) -> Column:
    return digits.rlike(_NUMBER_PATTERN) & ~digits.rlike(r"(\d)\1{7}$")


def _extract_group(digits: Column, pattern: str, index: int) -> Column:
    return F.nullif(F.regexp_extract(digits, pattern, index), F.lit(""))


def _to_ascii_digits(text: Column) -> Column:
    return F.translate(text, _FULL_WIDTH_DIGITS, "0123456789")
