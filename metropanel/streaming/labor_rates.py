"""Incremental unemployment panel: metro labor rows are processed as they arrive.

Metro rows pass through the same stateless parsing and filtering as the batch panel
and are joined to the static market list; a file sink appends each micro-batch
exactly once (its commit log and the query checkpoint make a restart resume after
the last committed batch). The national series and market list are static, so the
national part is published once per run as its own table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metropanel import schemas
from metropanel.plans.labor import labor_series_parse, metro_rates, national_rate_series
from metropanel.plans.markets import market_list
from metropanel.sources.feeds import Feeds
from metropanel.sources.tables import Tables
from metropanel.streaming.common import stream_home, table_stream, wait

COLUMNS = ["geo_id", "geo_name", "month", "unemployment_rate"]


def start_labor_rates(
    spark: SparkSession, folder: str, home: str, markets: DataFrame, trigger: dict | None = None, max_files_per_trigger: int | None = None
):
    """Start the metro stream into ``home``/metro; returns the running query."""
    stream = table_stream(spark, folder, "labor_metro", schemas.LABOR_METRO, max_files_per_trigger)
    rates = metro_rates(labor_series_parse(stream)).join(markets.select("geo_id", "geo_name"), "geo_id", "inner")
    writer = (
        rates.select(*COLUMNS)
        .writeStream.format("parquet")
        .option("path", f"{home}/metro")
        .option("checkpointLocation", f"{home}/checkpoint")
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_labor_rates(spark: SparkSession, home: str) -> DataFrame:
    """The maintained panel: committed metro rows plus the national series."""
    metro = spark.read.schema(schemas.UNEMPLOYMENT_PANEL).parquet(f"{home}/metro").select(*COLUMNS)
    national = Tables(spark, home).read("national").select(*COLUMNS)
    return metro.unionByName(national)


def labor_rates_stream_job(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """Bring the incremental panel up to date with ``folder`` and return it."""
    home = home or stream_home(spark, "labor_rates", folder)
    feeds = Feeds(spark, folder)
    markets = market_list(feeds.table("market_list"))
    national = national_rate_series(feeds.table("labor_national")).join(markets, "geo_id", "inner")
    Tables(spark, home).publish(national.select(*COLUMNS), "national")
    wait(start_labor_rates(spark, folder, home, markets))
    return read_labor_rates(spark, home)
