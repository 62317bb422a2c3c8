"""Period keys: every feed's date text becomes a DateType first-of-month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(col: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(_c(col), "month")


def iso_date(col: Column | str) -> Column:
    """Strict YYYY-MM-DD text to a date; anything else is null."""
    col = _c(col)
    return F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(col, "yyyy-MM-dd"))


def feed_date(col: Column | str) -> Column:
    """Date text written YYYY-MM-DD, M/D/YYYY or M/D/YY (20YY); null when unreadable."""
    col = _c(col)
    us_long = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
    us_short = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"
    short_as_long = F.concat(
        F.regexp_extract(col, us_short, 1), F.lit("/"),
        F.regexp_extract(col, us_short, 2), F.lit("/20"),
        F.regexp_extract(col, us_short, 3),
    )
    return (
        F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(col, "yyyy-MM-dd"))
        .when(col.rlike(us_long), F.try_to_date(col, "M/d/yyyy"))
        .when(col.rlike(us_short), F.try_to_date(short_as_long, "M/d/yyyy"))
    )


def year_period_month(year: Column | str, period: Column | str) -> Column:
    """Labor year text plus period M01..M12 to a month; M13 and other periods are null."""
    year, period = _c(year), _c(period)
    ok = year.rlike(r"^\d{4}$") & period.rlike(r"^M(0[1-9]|1[0-2])$")
    return F.when(
        ok,
        F.make_date(year.cast("int"), F.substring(period, 2, 2).cast("int"), F.lit(1)),
    )


def survey_month(col: Column | str) -> Column:
    """Permit survey date YYYYMM to a month; null when unreadable."""
    col = _c(col)
    return F.when(
        col.rlike(r"^\d{4}(0[1-9]|1[0-2])$"),
        F.make_date(F.substring(col, 1, 4).cast("int"), F.substring(col, 5, 2).cast("int"), F.lit(1)),
    )


def month_index(col: Column | str) -> Column:
    """Months since year 0, so month arithmetic becomes integer arithmetic in windows."""
    col = _c(col)
    return F.year(col) * 12 + F.month(col) - 1


def month_range(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every first-of-month from ``first`` to ``last`` inclusive (parameter lists only)."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def make_month(year: Column, month: Column) -> Column:
    """First day of (year, month); null when the month number is not 1..12."""
    return F.when(month.between(1, 12) & year.between(1, 9999), F.make_date(year, month, F.lit(1)))


def month_calendar(spark, first: dt.date, last: dt.date):
    """One row per month from ``first`` to ``last``, generated by Spark."""
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
        ).alias("month")
    )


def month_part(col: Column | str = "month") -> Column:
    """The part of a stored table that a month belongs to: '2020-01', or 'none' without a month."""
    return F.coalesce(F.date_format(_c(col), "yyyy-MM"), F.lit("none"))
