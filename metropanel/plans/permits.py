"""Building permits: survey files to the monthly building_permits table, the annual
report section, and the checks and analyses built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metropanel.functions import codes
from metropanel.functions.numbers import safe_ratio, whole_number
from metropanel.functions.periods import month_calendar, month_index, survey_month
from metropanel.operators.geo import filter_markets
from metropanel.operators.picks import first_per_key
from metropanel.operators.survey import (
    field,
    file_period,
    named_field,
    survey_data_lines,
)
from metropanel.schemas import PERMIT_COUNTS
from metropanel.plans.population import population_history
from metropanel.functions.text import strip
from metropanel.sources.feeds import Feeds
from metropanel.sources.tables import Tables, publish_section, work_store

# Header names of the four reported unit counts, in the order of PERMIT_COUNTS.
REPORTED_UNITS = ["Units 1-unit rep", "Units 2-units rep", "Units 3-4 units rep", "Units 5+ units rep"]

MONTHLY_YEARS = (2014, 2020)
ANNUAL_YEARS = (2003, 2019)
OPEN_YEAR = 2020


def monthly_file_name(month: dt.date) -> str:
    return f"ma{month.year % 100:02d}{month.month:02d}c.txt"


def annual_file_name(year: int) -> str:
    return f"ma{year}a.txt"


def monthly_files(first_year: int, last_year: int) -> list[str]:
    return [monthly_file_name(dt.date(y, m, 1)) for y in range(first_year, last_year + 1) for m in range(1, 13)]


def annual_files(first_year: int, last_year: int) -> list[str]:
    return [annual_file_name(y) for y in range(first_year, last_year + 1)]


def expected_period_files(
    spark: SparkSession, monthly_years: tuple[int, int], annual_years: tuple[int, int]
) -> DataFrame:
    """Every survey file the loaders expect: file_name, period_type, period."""
    monthly = month_calendar(spark, dt.date(monthly_years[0], 1, 1), dt.date(monthly_years[1], 12, 1)).select(
        F.format_string("ma%02d%02dc.txt", F.year("month") % 100, F.month("month")).alias("file_name"),
        F.lit("monthly").alias("period_type"),
        F.col("month").alias("period"),
    )
    annual = spark.range(annual_years[0], annual_years[1] + 1).select(
        F.format_string("ma%da.txt", F.col("id").cast("int")).alias("file_name"),
        F.lit("annual").alias("period_type"),
        F.make_date(F.col("id").cast("int"), F.lit(1), F.lit(1)).alias("period"),
    )
    return monthly.unionByName(annual)


def permit_period_files(lines: DataFrame, expected: DataFrame) -> DataFrame:
    """Each expected file, whether it arrived and how many data lines it holds.

    A missing file affects only its own row.
    """
    data = survey_data_lines(lines.join(expected.select("file_name"), "file_name", "left_semi"))
    counts = data.groupBy("file_name").agg(F.count("*").alias("data_lines"))
    present = lines.select("file_name").join(expected.select("file_name"), "file_name", "left_semi").distinct()
    return (
        expected.select("file_name", "period_type", "period")
        .join(present.withColumn("present", F.lit(True)), "file_name", "left")
        .join(counts, "file_name", "left")
        .select(
            "file_name",
            "period_type",
            "period",
            F.coalesce("present", F.lit(False)).alias("present"),
            F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        )
    )


def permit_survey_parse(lines: DataFrame) -> DataFrame:
    """One row per data line and field position, with the header's name for it."""
    data = survey_data_lines(lines)
    exploded = data.select("file_name", "line_no", "names", F.posexplode("fields").alias("pos", "value"))
    return exploded.select(
        "file_name",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.get(F.col("names"), F.col("pos")).alias("field_name"),
        "value",
    )


def permit_rows(lines: DataFrame, recode_ids: bool = True) -> DataFrame:
    """Survey data lines as permit rows: id, cleaned name, month and reported units."""
    return permit_rows_from(survey_data_lines(lines), recode_ids)


def permit_rows_from(data: DataFrame, recode_ids: bool = True) -> DataFrame:
    """Split data lines (see ``survey_data_lines``) as permit rows."""
    code = strip(field(3))
    geo_id = codes.recode(code, codes.PERMIT_CODE_RECODES) if recode_ids else code
    return data.select(
        "file_name",
        "line_no",
        geo_id.alias("geo_id"),
        field(5).alias("geo_name"),
        survey_month(strip(field(1))).alias("month"),
        *[whole_number(named_field(name)).alias(col) for name, col in zip(REPORTED_UNITS, PERMIT_COUNTS)],
    )


def building_permits(lines: DataFrame, years: tuple[int, int] = MONTHLY_YEARS) -> DataFrame:
    """The building_permits table: one row per data line of the monthly files in ``years``.

    The file filter is an IN list on file_name, pushed into the scan.
    """
    wanted = lines.where(F.col("file_name").isin(monthly_files(*years)))
    return permit_rows(wanted).select("geo_id", "geo_name", "month", *PERMIT_COUNTS)


def annual_permits(
    lines: DataFrame,
    closed_years: tuple[int, int] = ANNUAL_YEARS,
    open_year: int = OPEN_YEAR,
    geo_ids: list[str] | None = None,
) -> DataFrame:
    """Yearly reported units per metro: annual files for closed years, and the open
    year summed from its monthly files. Ids are the survey's own codes."""
    closed = (
        permit_rows(lines.where(F.col("file_name").isin(annual_files(*closed_years))), recode_ids=False)
        .withColumn("year", F.year(file_period("file_name")).cast("int"))
        .select("geo_id", "geo_name", "year", *PERMIT_COUNTS)
    )
    monthly = permit_rows(lines.where(F.col("file_name").isin(monthly_files(open_year, open_year))), recode_ids=False)
    opened = monthly.groupBy("geo_id").agg(
        F.min_by("geo_name", F.when(F.col("month").isNotNull(), F.struct("month", "geo_name"))).alias("geo_name"),
        *[F.sum(c).alias(c) for c in PERMIT_COUNTS],
    ).select("geo_id", "geo_name", F.lit(open_year).alias("year"), *PERMIT_COUNTS)
    return filter_markets(closed.unionByName(opened), geo_ids)


def permit_annual_vs_monthly(lines: DataFrame, years: tuple[int, int] = (2014, 2019)) -> DataFrame:
    """Annual survey totals against the sum of the same year's monthly surveys."""
    units = sum(F.coalesce(F.col(c), F.lit(0)) for c in PERMIT_COUNTS)
    annual = (
        permit_rows(lines.where(F.col("file_name").isin(annual_files(*years))), recode_ids=False)
        .withColumn("year", F.year(file_period("file_name")).cast("int"))
        .groupBy("geo_id", "year")
        .agg(F.sum(units).alias("annual_units"))
    )
    monthly = (
        permit_rows(lines.where(F.col("file_name").isin(monthly_files(*years))), recode_ids=False)
        .withColumn("year", F.year(file_period("file_name")).cast("int"))
        .groupBy("geo_id", "year")
        .agg(F.sum(units).alias("monthly_units"), F.count_distinct("file_name").alias("months"))
    )
    joined = annual.join(monthly, ["geo_id", "year"], "full_outer")
    return joined.select(
        "geo_id",
        "year",
        "annual_units",
        "monthly_units",
        "months",
        (F.col("annual_units") - F.col("monthly_units")).alias("difference"),
    )


def permit_dedupe(lines: DataFrame, years: tuple[int, int] = MONTHLY_YEARS) -> DataFrame:
    """Monthly permits with repeated survey lines removed: first (file, line) per market-month."""
    wanted = lines.where(F.col("file_name").isin(monthly_files(*years)))
    rows = permit_rows(wanted)
    first = first_per_key(rows, ["geo_id", "month"], ["file_name", "line_no"])
    return first.select("geo_id", "geo_name", "month", *PERMIT_COUNTS)


def permit_line_quarantine(lines: DataFrame) -> DataFrame:
    """Data lines that do not fit their header, carry unreadable counts, or repeat."""
    data = survey_data_lines(lines)
    unit_fields = F.filter(
        F.zip_with(F.col("names"), F.col("fields"), lambda n, v: F.struct(n.alias("n"), v.alias("v"))),
        lambda p: p["n"].startswith("Units"),
    )
    bad_count = F.exists(unit_fields, lambda p: ~strip(p["v"]).rlike(r"^[+-]?\d+$") | p["v"].isNull())
    # First line number of every distinct text per file: an aggregate combines copies
    # on the map side, and the join back is one a skewed-join split can divide.
    first_copy = data.groupBy("file_name", "text").agg(F.min("line_no").alias("first_line_no"))
    flagged = data.join(first_copy, ["file_name", "text"], "inner")
    reason = (
        F.when(F.size("fields") != F.col("header_fields"), F.lit("field_count"))
        .when(bad_count, F.lit("bad_count"))
        .when(F.col("line_no") > F.col("first_line_no"), F.lit("repeated"))
    )
    return flagged.select("file_name", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())


def permits_by_year(permits: DataFrame) -> DataFrame:
    """Monthly permit counts summed per market and calendar year."""
    return permits.groupBy("geo_id", F.year("month").cast("int").alias("year")).agg(
        F.min_by("geo_name", F.struct("month", "geo_name")).alias("geo_name"),
        F.count_distinct("month").alias("months"),
        *[F.sum(c).alias(c) for c in PERMIT_COUNTS],
    )


def _units(row_counts: list[str]):
    total = sum(F.coalesce(F.col(c), F.lit(0)) for c in row_counts)
    any_value = F.coalesce(*[F.col(c) for c in row_counts]).isNotNull()
    return total, any_value


def permit_mix_share(by_year: DataFrame) -> DataFrame:
    """Share of permitted units in buildings of five or more units."""
    total, any_value = _units(PERMIT_COUNTS)
    return by_year.select(
        "geo_id",
        "year",
        total.cast("bigint").alias("total"),
        F.when(any_value, safe_ratio(F.coalesce("permit_5plus", F.lit(0)), total)).alias("share_5plus"),
    )


def permits_per_capita(by_year: DataFrame, population: DataFrame, years: tuple[int, int] = (2014, 2020)) -> DataFrame:
    """Units permitted per thousand residents, per market and year."""
    total, any_value = _units(PERMIT_COUNTS)
    units = by_year.where(F.col("year").between(*years)).select(
        "geo_id", "year", F.when(any_value, total).cast("bigint").alias("units")
    )
    pop = population.where(F.col("year").between(*years)).select("geo_id", "year", "population")
    joined = units.join(pop, ["geo_id", "year"], "inner")
    return joined.select(
        "geo_id",
        "year",
        "units",
        "population",
        safe_ratio(F.col("units") * F.lit(1000), F.col("population")).alias("per_thousand"),
    )


def permits_rolling_12m(deduped: DataFrame) -> DataFrame:
    """Trailing twelve-month units per market and month; absent months add nothing."""
    total, any_value = _units(PERMIT_COUNTS)
    rows = deduped.select("geo_id", "month", F.when(any_value, total).cast("bigint").alias("units"))
    trailing = Window.partitionBy("geo_id").orderBy(month_index("month")).rangeBetween(-11, 0)
    return rows.select(
        "geo_id",
        "month",
        "units",
        F.sum("units").over(trailing).cast("bigint").alias("units_12m"),
        F.count("units").over(trailing).cast("int").alias("months_12m"),
    )


def permit_outliers(deduped: DataFrame, min_months: int = 12, threshold: float = 3.5) -> DataFrame:
    """Months whose single-family permits sit far from the market's median (robust z-score).

    Each market has at most one row per month here, so the exact medians work on
    groups bounded by the calendar.
    """
    rows = deduped.where(F.col("permit_1unit").isNotNull()).select("geo_id", "month", "permit_1unit")
    centre = rows.groupBy("geo_id").agg(
        F.median("permit_1unit").alias("median_units"), F.count("*").alias("n")
    )
    with_centre = rows.join(centre.where(F.col("n") >= min_months), "geo_id")
    spread = with_centre.groupBy("geo_id").agg(
        F.median(F.abs(F.col("permit_1unit") - F.col("median_units"))).alias("mad")
    )
    scored = with_centre.join(spread.where(F.col("mad") > 0), "geo_id").withColumn(
        "score", F.lit(0.6745) * (F.col("permit_1unit") - F.col("median_units")) / F.col("mad")
    )
    return scored.where(F.abs("score") > threshold).select("geo_id", "month", "permit_1unit", "median_units", "score")


# Jobs over a feed folder.

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return Feeds(spark, folder).table("permit_lines")


def building_permits_job(spark: SparkSession, folder: str) -> DataFrame:
    """The building_permits rows as a plan (no table written)."""
    return building_permits(_lines(spark, folder))


def load_building_permits(spark: SparkSession, folder: str, store: Tables) -> None:
    """Replace the building_permits table and record which period files arrived."""
    lines = _lines(spark, folder)
    store.publish(building_permits(lines), "building_permits")
    expected = expected_period_files(spark, MONTHLY_YEARS, (ANNUAL_YEARS[0], ANNUAL_YEARS[0] - 1))
    store.publish(permit_period_files(lines, expected), "monthly_permit_files")


def building_permits_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load building_permits into the work store and return the published table."""
    store = work_store(spark, folder)
    load_building_permits(spark, folder, store)
    return store.read("building_permits")


def permit_period_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return permit_period_files(_lines(spark, folder), expected_period_files(spark, MONTHLY_YEARS, ANNUAL_YEARS))


def permit_survey_parse_job(spark: SparkSession, folder: str) -> DataFrame:
    return permit_survey_parse(_lines(spark, folder))


def annual_permits_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the annual-permits report section, partitioned by market, and return it.

    The period-file listing is published beside it so absent years are on record.
    """
    store = work_store(spark, folder)
    lines = _lines(spark, folder)
    expected = expected_period_files(spark, (OPEN_YEAR, OPEN_YEAR), ANNUAL_YEARS)
    store.publish(permit_period_files(lines, expected), "annual_permit_files")
    publish_section(store, "annual_permits", annual_permits(lines))
    return store.read("annual_permits")


def permit_annual_vs_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    return permit_annual_vs_monthly(_lines(spark, folder))


def permit_dedupe_job(spark: SparkSession, folder: str) -> DataFrame:
    return permit_dedupe(_lines(spark, folder))


def permit_line_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    return permit_line_quarantine(_lines(spark, folder))


def permits_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return permits_by_year(building_permits_job(spark, folder))


def permit_mix_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return permit_mix_share(permits_by_year_job(spark, folder))


def permits_rolling_12m_job(spark: SparkSession, folder: str) -> DataFrame:
    return permits_rolling_12m(permit_dedupe_job(spark, folder))


def permit_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    return permit_outliers(permit_dedupe_job(spark, folder))


def permits_per_capita_job(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    return permits_per_capita(
        permits_by_year(building_permits(feeds.table("permit_lines"))),
        population_history(feeds.table("geo_enrichment")),
    )
