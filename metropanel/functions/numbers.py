"""Numeric parsing and the two rounding rules the reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metropanel.functions.text import strip

# Prices as exported: '$' then digits with optional commas and decimals, optional K.
PRICE_PATTERN = r"^\$[0-9,]*[0-9][0-9,]*(\.[0-9]+)?K?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_price(col: Column | str) -> Column:
    """'$250.5K' -> 250500.0, '$1,200K' -> 1200000.0; empty or unreadable -> null.

    The text goes through an exact decimal so '226.4K' is 226400, not 226399.99999999997.
    """
    col = _c(col)
    digits = F.regexp_replace(col, r"[$,K]", "")
    exact = digits.try_cast("decimal(30,8)")
    scaled = F.when(col.endswith("K"), exact * F.lit(1000).cast("decimal(4,0)")).otherwise(exact)
    return F.when(col.rlike(PRICE_PATTERN), scaled.cast("double"))


def price_readable(col: Column | str) -> Column:
    """True when a non-empty price text can be parsed."""
    return _c(col).rlike(PRICE_PATTERN)


def whole_number(col: Column | str) -> Column:
    """Trimmed text as a bigint; empty or not a whole number -> null."""
    text = strip(_c(col))
    return F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("bigint"))


def number(col: Column | str) -> Column:
    """Trimmed text as a double; absent, '-' or not numeric -> null."""
    text = strip(_c(col))
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))


def round_half_even(col: Column | str, places: int = 2) -> Column:
    """Column rounding of the panel feeds: scale, round half to even, unscale.

    NaN becomes null first, so it never turns into a number.
    """
    col = _c(col)
    scale = float(10**places)
    return F.when(~F.isnan(col), F.rint(col * F.lit(scale)) / F.lit(scale))


def round_binary(col: Column | str, places: int = 2) -> Column:
    """Round by the exact binary value of the double, ties to even (2.675 -> 2.67)."""
    col = _c(col)
    text = F.regexp_replace(F.format_number(col, places), ",", "")
    return F.when(~F.isnan(col), text.try_cast("double"))


def floor_places(col: Column | str, places: int) -> Column:
    """floor(x * 10^places) / 10^places in double arithmetic."""
    scale = float(10**places)
    return F.floor(_c(col) * F.lit(scale)) / F.lit(scale)


def truncate_places(col: Column | str, places: int) -> Column:
    """Round toward zero to ``places`` decimals in double arithmetic."""
    col = _c(col)
    scale = float(10**places)
    scaled = col * F.lit(scale)
    return F.when(scaled >= 0, F.floor(scaled)).otherwise(F.ceil(scaled)) / F.lit(scale)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator, null when either is null or the denominator is zero."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))
