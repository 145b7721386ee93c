"""Rounding and formatting of doubles based on their shortest decimal representation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    get,
    greatest,
    length,
    lit,
    overlay,
    printf,
    regexp_replace,
    repeat,
    rpad,
    signum,
    substring_index,
    transform,
    when,
)

from frostline.functions.columns import as_column, let

# Decimals of up to 15 digits round-trip through a double; one digit is reserved for the midpoint.
_EXACT_DIGITS = 14
# Maximum number of significant digits needed to uniquely identify a double.
_MAX_DIGITS = 17


def round_half_up(value: Column | str, digits: int) -> Column:
    """Round the decimal representation with ties away from zero, so 1.005 becomes 1.01.

    Spark's `round` does this by formatting and parsing every value, which costs more than
    reading it from Parquet. Comparing against the double nearest the midpoint gives the same
    result, so `round` is only a fallback for values too large for the midpoint to be exact.
    """
    value = as_column(value)
    scale = 10**digits
    abs_val = F.abs(value)
    units = floor(abs_val * scale)
    rounded = (units + (abs_val >= (units + 0.5) / scale).cast("long")) * signum(
        value
    ).cast("long")
    return when(abs_val < 10.0 ** (_EXACT_DIGITS - digits), rounded / scale).otherwise(
        F.round(value, digits)
    )


def format_plain_decimal(value: Column | str) -> Column:
    """Format a double with at least one decimal place and no exponent: 12.0, 0.0005, 20000000.0."""

    def expand_exponent(text: Column) -> Column:
        sign = when(text.startswith("-"), "-").otherwise("")
        digits = regexp_replace(text, r"^-|\.|0*E.*", "")
        exponent = substring_index(text, "E", -1).try_cast("int")
        small = concat(sign, lit("0."), repeat(lit("0"), -exponent - 1), digits)
        padded = rpad(digits, greatest(length(digits), exponent + 2), "0")
        large = concat(sign, overlay(padded, lit("."), exponent + 2, 0))
        return (
            when(~text.contains("E"), text).when(exponent < 0, small).otherwise(large)
        )

    def to_shortest_repr(text: Column) -> Column:
        """Find the shortest round-trip form, since Java before 19 can print extra digits."""
        formats = lit([f"%.{precision}E" for precision in range(1, _MAX_DIGITS)])
        candidates = transform(formats, lambda fmt: printf(fmt, value))
        lossless = F.filter(
            candidates, lambda candidate: candidate.cast("double") == value
        )
        return coalesce(when(text.contains("E"), get(lossless, 0)), text)

    value = as_column(value)
    return let(let(value.cast("string"), to_shortest_repr), expand_exponent)
