"""Classify, rank and merge each person's phone numbers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecall.functions.phones import clean_phone, full_phone, is_dialable
from duecall.functions.text import digits_only
from duecall.operators.ranking import with_running_sums
from duecall.rules import MAX_PHONES

# Classes in dialing order; ``class_no`` is the index into both tuples.
PHONE_CLASSES = ("primary", "secondary")
SLOT_COLUMN_PREFIXES = ("telefone_principal", "telefone_nao_principal")

SLOT_KEY = ("class_no", "slot")


def is_inactive() -> Column:
    """Return whether a phone record is inactive; a null flag is treated as active."""
    return F.col("is_inactive").eqNullSafe(1)


def is_blank() -> Column:
    """Return whether a phone record's number is null, empty or only spaces."""
    return F.col("number").isNull() | (F.rtrim("number") == "")


def class_number() -> Column:
    """Return 0 for a primary phone, 1 for a secondary one, and null for any other flag value."""
    flag = F.coalesce("is_primary", F.lit(0))
    return F.when(flag == 1, 0).when(flag == 0, 1)


def class_name() -> Column:
    """Return the class name for column ``class_no``."""
    return F.get(F.lit(list(PHONE_CLASSES)), F.col("class_no"))


def is_usable() -> Column:
    """Return whether a phone record is active, non-blank, and either primary or secondary."""
    return ~is_inactive() & ~is_blank() & class_number().isNotNull()


def usable_phones(phones_df: DataFrame) -> DataFrame:
    """Return active, non-blank phones of either class, with ``raw_phone`` and ``clean_phone``."""
    raw_phone = full_phone("area_code", "number")
    return phones_df.where(is_usable()).select(
        "person_id",
        class_number().alias("class_no"),
        "number",
        "area_code",
        raw_phone.alias("raw_phone"),
        clean_phone(raw_phone).alias("clean_phone"),
    )


def phones_with_person_id(phones_df: DataFrame) -> DataFrame:
    """Return the :func:`usable_phones` with a non-null ``person_id``."""
    return usable_phones(phones_df.where(F.col("person_id").isNotNull()))


def dialable_phones(phones_df: DataFrame) -> DataFrame:
    """Return the :func:`phones_with_person_id` that have enough digits to be dialed."""
    dialable_df = phones_with_person_id(phones_df).where(
        is_dialable(F.col("raw_phone"))
    )
    return dialable_df.withColumn("clean_phone", digits_only("raw_phone"))


def distinct_person_phones(phones_df: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``person_id`` and dialable ``phone``."""
    pairs_df = dialable_phones(phones_df).select(
        "person_id", F.col("clean_phone").alias("phone")
    )
    return pairs_df.distinct()


def rank_phones(phones_df: DataFrame, probe: bool = True) -> DataFrame:
    """Assign each usable phone a ``slot`` within its person and class, in a single shuffle.

    Slots are ordered by raw number, then area code. Undialable numbers also occupy a slot.
    ``dialable`` is 1 or 0, and ``dialing_no`` is the running count of a person's dialable numbers.
    Set ``probe`` to false to skip skew detection if every person's phones are known to fit one task.
    """
    flagged_df = phones_with_person_id(phones_df).select(
        "person_id",
        "class_no",
        "number",
        "area_code",
        is_dialable(F.col("raw_phone")).cast("int").alias("dialable"),
    )
    sum_exprs = {
        "place": F.lit(1),
        "secondaries": F.col("class_no"),
        "dialing_no": F.col("dialable"),
    }
    slot = F.when(F.col("class_no") == 0, F.col("place")).otherwise(
        F.col("secondaries")
    )
    order_by = ["class_no", "number", "area_code"]
    return with_running_sums(
        flagged_df, ["person_id"], order_by, sum_exprs, probe
    ).select(
        "person_id",
        "class_no",
        slot.alias("slot"),
        full_phone("area_code", "number").alias("raw_phone"),
        "dialable",
        "dialing_no",
    )


def phone_lists(ranked_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`rank_phones` into a ``phone_list`` per person, in slot order.

    The list is truncated to the dialer's limit, and ``dialable_count`` is the count before
    truncation. Persons with no dialable numbers are omitted.
    """
    entry = F.struct("dialing_no", digits_only("raw_phone").alias("phone"))
    top_entries = F.collect_list(F.when(F.col("dialing_no") <= MAX_PHONES, entry))
    return (
        ranked_df.where(F.col("dialable") == 1)
        .groupBy("person_id")
        .agg(
            F.sort_array(top_entries)["phone"].alias("phone_list"),
            F.count("*").alias("dialable_count"),
        )
    )


def max_phones_per_class(phones_df: DataFrame) -> DataFrame:
    """Return ``max_phones`` for each ``class_no``: the highest per-person count, or 0 if none."""
    counts_df = (
        phones_with_person_id(phones_df).groupBy("person_id", "class_no").count()
    )
    max_counts = [
        F.coalesce(
            F.max(F.when(F.col("class_no") == class_no, F.col("count"))), F.lit(0)
        )
        for class_no in range(len(PHONE_CLASSES))
    ]
    return counts_df.agg(F.array(*max_counts).alias("widths")).select(
        F.posexplode("widths").alias("class_no", "max_phones")
    )


def merge_slots(
    slots_df: DataFrame, keys: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Return the maximum ``raw_phone`` per ``keys`` and slot, with its ``passthrough_cols``."""
    max_phone = F.max(F.struct("raw_phone", *passthrough_cols)).alias("phone")
    return (
        slots_df.groupBy(*keys, *SLOT_KEY)
        .agg(max_phone)
        .select(*keys, *SLOT_KEY, "phone.*")
    )


def collect_slot_arrays(slots_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and collect raw phones, in slot order, into an array named for each class."""
    entry = F.struct("slot", "raw_phone")
    arrays = [
        F.sort_array(F.collect_list(F.when(F.col("class_no") == class_no, entry)))[
            "raw_phone"
        ]
        for class_no in range(len(PHONE_CLASSES))
    ]
    return slots_df.groupBy(*keys).agg(*arrays).toDF(*keys, *PHONE_CLASSES)


def explode_slots(df: DataFrame) -> DataFrame:
    """Invert :func:`collect_slot_arrays`: one row per slot, or a null slot if there are none."""
    keys = df.drop(*PHONE_CLASSES).columns
    position = F.col("index").cast("long") + 1
    primary_count = F.col("primaries")
    is_secondary = position > primary_count
    return df.select(
        *keys,
        F.array_size(PHONE_CLASSES[0]).alias("primaries"),
        F.posexplode_outer(F.concat(*PHONE_CLASSES)).alias("index", "raw_phone"),
    ).select(
        *keys,
        is_secondary.cast("int").alias("class_no"),
        F.when(is_secondary, position - primary_count)
        .otherwise(position)
        .alias("slot"),
        "raw_phone",
    )


def pivot_slots(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Pivot :func:`collect_slot_arrays` into ``widths`` columns per class; unused slots are null."""
    slot_exprs = [
        f"get(`{name}`, {index}) AS {prefix}{index + 1}"
        for name, prefix, width in zip(PHONE_CLASSES, SLOT_COLUMN_PREFIXES, widths)
        for index in range(width)
    ]
    return df.selectExpr(*df.drop(*PHONE_CLASSES).columns, *slot_exprs)
