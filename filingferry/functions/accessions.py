"""Parse and format accession numbers (filing ids) and the object names derived from them.

An accession number has three formats: an integer, 18 digits, or 10-2-6 digits with dashes. The
canonical type is bigint, never double, because 18-digit values exceed 2^53.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingferry.functions.numbers import floor_div
from filingferry.functions.text import extract_full_match

ARCHIVE_URL = "https://archive.example/"
ACCESSION_DIGITS = 18
DOCUMENT_SUFFIX = ".sgml"

_DIGITS_PATTERN = r"\s*([0-9]+)\s*"


def parse_accession(text: Column, strict: bool = False) -> Column:
    """Parse any accession format to bigint. Invalid input returns null, or raises if ``strict``."""
    text = text.cast("string")
    number = extract_full_match(
        F.replace(text, F.lit("-")), _DIGITS_PATTERN, 1
    ).try_cast("bigint")
    if not strict:
        return number
    parse_error = F.raise_error(F.concat(F.lit("Invalid accession number: "), text))
    return F.when(text.isNotNull(), F.coalesce(number, parse_error))


def parse_accession_value(accession: str | int) -> int:
    """Parse a Python value like :func:`parse_accession`, raising ``ValueError`` if invalid."""
    match = re.fullmatch(_DIGITS_PATTERN, str(accession).replace("-", ""), re.ASCII)
    if not match or int(match[1]).bit_length() > 63:
        raise ValueError(f"Invalid accession number: {accession}")
    return int(match[1])


def format_padded_accession(number: Column) -> Column:
    """Zero-pad an accession number to 18 digits without truncating longer values."""
    digits = number.cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(ACCESSION_DIGITS)), "0")


def format_dashed_accession(number: Column) -> Column:
    """Zero-pad an accession number and insert dashes after the 10th and 12th digits."""
    return F.regexp_replace(
        format_padded_accession(number), r"\A(.{10})(.{2})", "$1-$2-"
    )


_ACCESSION_FORMATTERS = {
    "int": lambda number: number,
    "no-dash": format_padded_accession,
    "dash": format_dashed_accession,
}


def format_accession(text: Column, form: str, strict: bool = False) -> Column:
    """Format an accession number as ``'int'``, ``'no-dash'`` or ``'dash'``."""
    if form not in _ACCESSION_FORMATTERS:
        raise ValueError(
            f"Unknown accession format {form!r}; use one of {list(_ACCESSION_FORMATTERS)}"
        )
    return _ACCESSION_FORMATTERS[form](parse_accession(text, strict))


def accession_form(text: Column) -> Column:
    """Detect the format of an accession number without validating it."""
    text = text.cast("string")
    return (
        F.when(text.contains("-"), "dash")
        .when(F.length(text) == ACCESSION_DIGITS, "no-dash")
        .when(text.isNotNull(), "int")
    )


def accession_year(number: Column) -> Column:
    """Extract the two-digit issue year from the middle of an accession number.

    The year is immutable and shared by new filings, which makes it a good partition column for
    tables that are upserted by accession number.
    """
    return (floor_div(number, 1_000_000) % 100).cast("int")


def build_object_name(number: Column) -> Column:
    """Build the object name for a filing's document."""
    return F.concat(format_padded_accession(number), F.lit(DOCUMENT_SUFFIX))


def parse_object_name(name: Column) -> Column:
    """Extract the accession number from a :func:`build_object_name` name; null if invalid."""
    pattern = f"([1-9]?[0-9]{{{ACCESSION_DIGITS}}}){re.escape(DOCUMENT_SUFFIX)}"
    return extract_full_match(name, pattern, 1).try_cast("bigint")


def build_object_url(number: Column, base_url: str = ARCHIVE_URL) -> Column:
    """Build the URL of a filing's document under ``base_url``."""
    return F.concat(F.lit(base_url.rstrip("/") + "/"), build_object_name(number))
