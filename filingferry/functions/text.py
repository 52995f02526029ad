"""Helpers for string and binary columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_full_match(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract a regex group from a full-string match; return null, not empty, on no match."""
    return F.get(F.regexp_extract_all(text, F.lit(rf"\A(?:{pattern})\z"), group), 0)


def decode_latin1(data: Column) -> Column:
    """Decode as Latin-1 (one character per byte) so that string functions work on raw bytes."""
    return F.decode(data.cast("binary"), "ISO-8859-1")


def text_bytes(text: Column) -> Column:
    """Encode a string as Latin-1 bytes; the inverse of :func:`decode_latin1`."""
    return F.encode(text, "ISO-8859-1")


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so that predicate pushdown does not re-evaluate it."""
    return F.explode(F.array(value))
