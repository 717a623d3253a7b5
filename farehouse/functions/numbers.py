"""Helpers for parsing numbers from untrusted strings and formatting them for output."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    format_string,
    lit,
    nullif,
    pmod,
    regexp_replace,
    replace,
    rint,
    substring_index,
    when,
)

_INTEGER_CODE_PATTERN = r"\A *[+-]?\d{1,9}(?:\.0)? *\z"
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++[.,]?\d*+|[.,]\d++)(?:[eE][+-]?\d++)?\s*+\z"

# Spark formats a double without scientific notation when its magnitude is in this range.
_PLAIN_FROM, _PLAIN_BELOW = 1e-3, 1e7

# Below this limit, floating-point error can only affect rounding for values that are close to a tie.
_EXACT_PRECISION_LIMIT = 1e14


def is_finite(number: Column) -> Column:
    """Return whether a number is neither NaN nor infinite, or null for null input."""
    return F.abs(number) < math.inf


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round an integer down, toward negative infinity, to a multiple of ``step``."""
    return number - pmod(number, lit(step))


def truncated(number: Column) -> Column:
    """Truncate a double to bigint, or return null if it is out of range."""
    return when((number >= -(2.0**63)) & (number < 2.0**63), number.try_cast("bigint"))


def parse_code(text: Column) -> Column:
    """Parse an integer code such as ``1``, `` 1`` or ``1.0``. Return null for any other format."""
    return when(
        text.rlike(_INTEGER_CODE_PATTERN), substring_index(text, ".", 1).try_cast("int")
    )


def parse_decimal(text: Column) -> Column:
    """Parse a number with a comma or point as decimal separator. Return null if it is invalid or not finite."""
    number = when(
        text.rlike(_DECIMAL_PATTERN),
        replace(text, lit(","), lit(".")).try_cast("double"),
    )
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def format_decimal(number: Column, places: int, keep_one: bool = False) -> Column:
    """Format a number to at most ``places`` decimals, without thousands separators or scientific notation.

    Rounding is half-even, based on the shortest decimal representation. Trailing zeros are stripped (``12``,
    ``0.5``), but ``keep_one`` retains at least one decimal (``12.0``). Zero is always unsigned.
    Decimal arithmetic is slow, so it is only used for values that are near a tie, very large or very small.
    """
    scale = 10.0**places
    scaled = number * scale
    rounded = rint(scaled) / scale + 0.0
    use_fast_path = (
        F.abs(number) < min(_PLAIN_BELOW - 1, _EXACT_PRECISION_LIMIT / scale)
    ) & (F.abs(scaled - rint(scaled)) < 0.45)
    if 1 / scale < _PLAIN_FROM:
        use_fast_path &= F.abs(number) >= _PLAIN_FROM
    fast_path_text = rounded.cast("string")
    if not keep_one:
        fast_path_text = when(
            rounded == rint(number), rounded.cast("int").cast("string")
        ).otherwise(fast_path_text)
    padded_text = format_string(f"%.{places}f", bround(number, places))
    return when(use_fast_path, fast_path_text).otherwise(
        when(
            number.isNotNull(),
            regexp_replace(padded_text, r"(?<=\d)0+\z" if keep_one else r"\.?0+\z", ""),
        )
    )
