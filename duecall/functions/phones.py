"""Normalize stored phone numbers and map them to the dialer's columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duecall.functions.arrays import empty_if_null
from duecall.functions.text import digits_only
from duecall.rules import MAX_PHONES, MIN_PHONE_DIGITS

# Brazilian phone number format. A prefix is the country code 55, or the trunk prefix 0 with an
# optional two-digit carrier code; a local number has eight digits, or nine for a mobile.
PREFIX_PATTERN = r"(?:00)?550?|0(?:[1-9]\d)?"
AREA_PATTERN = r"[1-9]\d"
LOCAL_PATTERN = r"9\d{8}|[2-9]\d{7}"


def full_phone(area_code: Column | str, number: Column | str) -> Column:
    """Concatenate the raw area code and number, treating nulls as empty strings."""
    return F.concat_ws("", area_code, number)


def is_dialable(phone: Column) -> Column:
    """Check whether ``phone`` has enough digits to dial. Cheaper than cleaning it."""
    return phone.rlike(f"^(?:[^0-9]*+[0-9]){{{MIN_PHONE_DIGITS}}}")


def clean_phone(phone: Column) -> Column:
    """Return the digits of ``phone`` if it is dialable, otherwise an empty string."""
    return F.when(is_dialable(phone), digits_only(phone)).otherwise("")


def clean_phones(phones: Column | str) -> Column:
    """Clean an array of raw numbers and drop undialable ones, preserving order and duplicates."""
    return F.array_remove(F.transform(empty_if_null(phones), clean_phone), "")


def national_number(digits: Column | str) -> Column:
    """Strip the country or trunk prefix from ``digits`` if a complete phone number remains."""
    prefix_pattern = rf"^(?:{PREFIX_PATTERN})(?={AREA_PATTERN}(?:{LOCAL_PATTERN})$)"
    return F.regexp_replace(digits, prefix_pattern, "")


def phones_to_columns(
    phones: Column | str, num_columns: int = MAX_PHONES
) -> list[Column]:
    """Expand the first ``num_columns`` phones of an array into columns, padding with ``''``."""
    return [F.coalesce(F.get(phones, index), F.lit("")) for index in range(num_columns)]
