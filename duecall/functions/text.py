"""Normalize document numbers and names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A person's tax id has 11 digits and a company's 14; a single repeated digit is a placeholder.
TAX_ID_PATTERN = r"^(?!(\d)\1*+$)(?:\d{11}|\d{14})$"

# Accented Portuguese uppercase letters and their ASCII equivalents.
ACCENTED_LETTERS = "ÁÀÂÃÄÇÉÈÊËÍÌÎÏÑÓÒÔÕÖÚÙÛÜ"
PLAIN_LETTERS = "AAAAACEEEEIIIINOOOOOUUUU"


def digits_only(text: Column | str) -> Column:
    """Keep only the ASCII digits of ``text``, preserving nulls."""
    return F.regexp_replace(text, "[^0-9]+", "")


def document_key(document: Column | str) -> Column:
    """Strip ``.``, ``-`` and ``/`` from an interaction's document, keeping spaces and letters."""
    return F.translate(document, ".-/", "")


def tax_id(document: Column | str) -> Column:
    """Return the digits of ``document`` if they match the tax id format, otherwise null."""
    return F.regexp_substr(digits_only(document), F.lit(TAX_ID_PATTERN))


def is_company(tax_id: Column | str) -> Column:
    """Check whether a tax id belongs to a company rather than a person."""
    return F.length(tax_id) == 14


def non_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def normalize_name(name: Column | str) -> Column:
    """Uppercase and trim a name and collapse repeated spaces. Accents are preserved."""
    return F.trim(F.regexp_replace(F.upper(name), " {2,}", " "))


def tokenize_name(name: Column | str) -> Column:
    """Split a name into uppercase tokens without accents or punctuation."""
    without_marks = F.regexp_replace(F.upper(name), r"\p{M}+", "")
    unaccented = F.translate(without_marks, ACCENTED_LETTERS, PLAIN_LETTERS)
    return F.regexp_extract_all(unaccented, F.lit(r"[\p{L}\p{N}]+"), 0)
