"""Report text: numbers become display strings only at the last step."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metropanel.functions.numbers import truncate_places

_SCI = r"^(-?)(\d)\.(\d+)E(-?\d+)$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it in ``body`` (a lambda over a Column).

    Spark copies a Column each time an expression mentions it, so text that is taken
    apart in several places would otherwise be computed, and compiled, many times.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _expand(text: Column) -> Column:
    parts = F.struct(
        F.regexp_extract(text, _SCI, 1).alias("sign"),
        F.concat(F.regexp_extract(text, _SCI, 2), F.regexp_extract(text, _SCI, 3)).alias("digits"),
        F.regexp_extract(text, _SCI, 4).try_cast("int").alias("exp"),
    )

    def spell(p: Column) -> Column:
        digits, exp = p["digits"], p["exp"]
        n_int = exp + 1
        padded = F.rpad(digits, F.greatest(n_int, F.length(digits)), "0")
        int_part = F.when(exp >= 0, F.substring(padded, F.lit(1), n_int)).otherwise(F.lit("0"))
        frac_raw = F.when(
            exp >= 0, F.substring(padded, n_int + 1, F.greatest(F.length(padded) - n_int, F.lit(0)))
        ).otherwise(F.concat(F.repeat(F.lit("0"), -exp - 1), digits))
        frac = F.regexp_replace(frac_raw, "0+$", "")
        return F.concat(p["sign"], int_part, F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac))

    return F.when(text.rlike(_SCI), bind(parts, spell)).otherwise(text)


def plain_number(col: Column | str) -> Column:
    """A double as its shortest round-trip decimal, never in exponent form.

    Spark prints 1.0E7 and 1.0E-4 where a report wants 10000000.0 and 0.0001, so
    exponent forms are re-spelled from their digits; at least one fractional digit stays.
    """
    return bind(_c(col).cast("string"), _expand)


def percent_text(col: Column | str) -> Column:
    """'55.0%', '33.33%': the number's plain text and a percent sign; null stays null."""
    col = _c(col)
    return F.when(col.isNotNull() & ~F.isnan(col), F.concat(plain_number(col), F.lit("%")))


def currency_text(col: Column | str) -> Column:
    """'$64,688': whole dollars, ties to even, comma separators, minus after the '$'."""
    col = _c(col)
    return F.when(col.isNotNull() & ~F.isnan(col), F.concat(F.lit("$"), F.format_number(col, 0)))


def change_percent(col: Column | str) -> Column:
    """A fractional change as a percent, truncated toward zero at 2 places: 0.29 -> '28.99%'."""
    col = _c(col)
    return percent_text(truncate_places(col * F.lit(100.0), 2))


def change_percent_legacy(col: Column | str) -> Column:
    """The report's original change strings, with their cut-off last character.

    Positive x: floor(x*100*100)/100. Otherwise floor(x*100*1000)/1000 printed and
    its last character removed: -0.05 -> '-5.%', 0 -> '0.%', -0.0125 -> '-1.2%'.
    """
    def legacy(x: Column) -> Column:
        pct = x * F.lit(100.0)
        positive = F.concat(plain_number(F.floor(pct * F.lit(100.0)) / F.lit(100.0)), F.lit("%"))
        cut = bind(
            plain_number(F.floor(pct * F.lit(1000.0)) / F.lit(1000.0)),
            lambda t: F.concat(F.substring(t, F.lit(1), F.length(t) - 1), F.lit("%")),
        )
        return F.when(x > 0, positive).otherwise(cut)

    col = _c(col)
    return F.when(col.isNotNull() & ~F.isnan(col), bind(col, legacy))
