"""The market report: every section for all markets (or chosen ones) in one run.

Sections share one id space: the sales feed's division codes are already mapped to
metro codes, so a market's demographics, market changes, price and supply comparison
and annual permits can be read side by side. One market is just a filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metropanel.functions.codes import NATIONAL_NAME, PERMIT_CODE_RECODES, recode
from metropanel.functions.display import plain_number
from metropanel.operators.geo import filter_markets
from metropanel.plans.demographics import demographic_display, demographic_profile
from metropanel.plans.permits import annual_permits
from metropanel.plans.sales import MARKET_TYPES, market_changes, market_rows, national_comparison, newest_revisions, typed_rows
from metropanel.sources.feeds import Feeds
from metropanel.sources.tables import Tables, publish_section, work_store

# What readers see for each line of the demographics section, in this order.
DEMOGRAPHIC_LABELS = {
    "population": "2020 Total Population",
    "housing_units": "2020 Total Housing Units",
    "population_growth": "2010-2020 Average Annual Population Growth",
    "unemployment_rate": "Unemployment Rate",
    "median_income": "Median Household Income",
    "owner_rate": "OwnerOccupancyRate",
    "renter_rate": "RenterOccupancyRate",
    "vacancy_rate": "VacancyRate",
}

# Report sections that set a market beside the nation, and the measure that each shows.
COMPARED_SECTIONS = {"mediansales": "median_sale_price", "monthsofsupply": "months_of_supply"}

SECTIONS = ["demographics", "market_changes", "median_sales", "months_of_supply", "annual_permits"]


def _lines(df: DataFrame, section: str, month: Column, lines: list[tuple[Column, Column]]) -> DataFrame:
    """One row for each (label, value) of a row, numbered from 1; null values keep their row."""
    numbered = F.array(*[F.struct(F.lit(k).alias("line"), label.alias("label"), value.alias("value")) for k, (label, value) in enumerate(lines, 1)])
    return df.select("geo_id", F.lit(section).alias("section"), month.alias("month"), F.inline(numbered))


def labelled_demographics(display: DataFrame) -> DataFrame:
    """The demographic figures of each market under the labels that readers see."""
    return _lines(display, "demographics", F.lit(None).cast("date"), [(F.lit(label), F.col(c)) for c, label in DEMOGRAPHIC_LABELS.items()])


def report_labels(display: DataFrame, comparison: DataFrame) -> DataFrame:
    """All labelled figures of the report: demographics, and each market's prices and supply beside the nation's."""
    found = labelled_demographics(display)
    for section, measure in COMPARED_SECTIONS.items():
        sides = [(F.col("geo_name"), plain_number(f"market_{measure}")), (F.lit(NATIONAL_NAME), plain_number(f"us_{measure}"))]
        found = found.unionByName(_lines(comparison, section, F.col("month"), sides))
    return found


def _demographics(feeds: Feeds) -> DataFrame:
    return demographic_display(demographic_profile(feeds.table("geo_enrichment"), feeds.table("unemployment_multiplier")))


def _sections(feeds: Feeds, current: DataFrame, comparison: DataFrame, geo_ids: list[str] | None, include_national: bool) -> dict[str, DataFrame]:
    keys = ["geo_id", "geo_name", "month", "position"]
    sections = {
        "demographics": labelled_demographics(_demographics(feeds)),
        "market_changes": market_changes(current, types=MARKET_TYPES if include_national else ("metro",)),
        "median_sales": comparison.select(*keys, "market_median_sale_price", "us_median_sale_price"),
        "months_of_supply": comparison.select(*keys, "market_months_of_supply", "us_months_of_supply"),
        "annual_permits": annual_permits(feeds.table("permit_lines")).withColumn("geo_id", recode("geo_id", PERMIT_CODE_RECODES)),
    }
    return {name: filter_markets(df, geo_ids, include_national) for name, df in sections.items()}


def _current_sales(feeds: Feeds, geo_ids: list[str] | None) -> DataFrame:
    """Newest sales rows of the chosen markets, and of the nation they are compared with."""
    return newest_revisions(filter_markets(typed_rows(market_rows(feeds.table("sales_tracker"))), geo_ids, include_national=True))


def report_sections(spark: SparkSession, folder: str, geo_ids: list[str] | None = None, include_national: bool = False) -> dict[str, DataFrame]:
    """The report sections as plans (nothing written)."""
    feeds = Feeds(spark, folder)
    current = _current_sales(feeds, geo_ids)
    return _sections(feeds, current, national_comparison(current), geo_ids, include_national)


def publish_market_report(
    spark: SparkSession, folder: str, store: Tables, geo_ids: list[str] | None = None, prefix: str = "report", include_national: bool = False
) -> None:
    """Publish every section, split by market; with ``include_national`` the market changes show the nation too.

    The newest-revision sales table and the national comparison feed three sections,
    so they are published first and the sections read them back instead of typing
    the sales feed three times.
    """
    feeds = Feeds(spark, folder)
    store.publish(_current_sales(feeds, geo_ids), f"{prefix}_sales_current")
    current = store.read(f"{prefix}_sales_current")
    publish_section(store, f"{prefix}_national_comparison", national_comparison(current))
    comparison = store.read(f"{prefix}_national_comparison")
    for name, df in _sections(feeds, current, comparison, geo_ids, include_national).items():
        publish_section(store, f"{prefix}_{name}", df)


def report_index(store: Tables, prefix: str = "report") -> DataFrame:
    """Rows per section and market of a published report."""
    parts = [
        store.read(f"{prefix}_{name}").groupBy("geo_id").agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("section"), "geo_id", "rows"
        )
        for name in SECTIONS
    ]
    index = parts[0]
    for part in parts[1:]:
        index = index.unionByName(part)
    return index


def market_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the report for every market and return its index of sections."""
    store = work_store(spark, folder)
    publish_market_report(spark, folder, store)
    return report_index(store)


def report_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the labelled sections, split by market, and return them."""
    feeds, store = Feeds(spark, folder), work_store(spark, folder)
    publish_section(store, "report_labels", report_labels(_demographics(feeds), national_comparison(_current_sales(feeds, None))))
    return store.read("report_labels")
