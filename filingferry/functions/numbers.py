"""Column expressions for integers, monetary amounts and byte sizes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingferry.functions.text import extract_full_match

MIB = 1 << 20
GIB = 1 << 30

AMOUNT_TYPE = "decimal(18,8)"
TOTAL_AMOUNT_TYPE = "decimal(28,8)"


def parse_unsigned_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse a string of ASCII digits; return null for other input or on overflow."""
    return extract_full_match(text, "[0-9]+").try_cast(data_type)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def total_amount(amount: Column | str) -> Column:
    """Sum monetary amounts as an exact decimal, returning 0 if there are none."""
    return sum_or_zero(amount).cast(TOTAL_AMOUNT_TYPE)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division by a positive divisor, rounding down."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division by a positive divisor, rounding up."""
    return floor_div(dividend - 1, divisor) + 1


def gib_to_bytes(gib: Column) -> Column:
    """Convert GiB to bytes, truncating to an integer."""
    return (gib * GIB).cast("bigint")


def gib_to_mib(gib: Column) -> Column:
    """Convert GiB to MiB without rounding."""
    return gib * (GIB // MIB)


def bytes_to_gib(size_bytes: Column) -> Column:
    """Convert bytes to GiB for display, rounding half to even at two decimal places."""
    return F.bround(size_bytes / GIB, 2).cast("decimal(18,2)")
