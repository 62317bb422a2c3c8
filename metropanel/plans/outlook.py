"""Where markets are heading: history over all feeds, forecasts, leading indicators, seasonal adjustment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metropanel.functions.codes import NATIONAL_ID
from metropanel.functions.numbers import safe_ratio
from metropanel.functions.periods import month_index
from metropanel.plans.housing import home_value_growth, housing_panel_job, market_month_values
from metropanel.plans.labor import unemployment_panel
from metropanel.plans.markets import market_list
from metropanel.plans.permits import permit_dedupe
from metropanel.plans.population import population_history
from metropanel.plans.sales import MARKET_TYPES, market_rows, newest_revisions, typed_rows
from metropanel.schemas import PERMIT_COUNTS
from metropanel.sources.feeds import Feeds
from metropanel.sources.tables import work_store

KEYS = ["geo_id", "month"]

#: Sales measures of the market history, and the feed columns they come from.
HISTORY_SALES = {
    "median_sale_price": "median_sale_price",
    "median_dom": "median_dom",
    "new_listings": "new_listings",
    "months_of_supply": "months_of_supply",
    "share_of_price_cuts": "price_drops",
}

#: Sales measures that may foreshadow home values, and those with a seasonal pattern.
LEADING = ["new_listings", "price_drops", "months_of_supply"]
SEASONAL = ["median_sale_price", "median_dom", "new_listings", "months_of_supply"]


def permitted_units(deduped: DataFrame) -> DataFrame:
    """All permitted units per market and month; null if no count is known."""
    total = sum(F.coalesce(F.col(c), F.lit(0)) for c in PERMIT_COUNTS)
    return deduped.select(*KEYS, F.when(F.coalesce(*PERMIT_COUNTS).isNotNull(), total).cast("bigint").alias("permits"))


def market_history(
    markets: DataFrame, housing: DataFrame, unemployment: DataFrame, deduped: DataFrame, current: DataFrame, population: DataFrame, min_year: int = 2014
) -> DataFrame:
    """All feeds side by side for every listed market and month that any of them has.

    The feeds are stacked and then summed up by market and month in one shuffle, instead of
    being joined one after the other, so none can remove a month that another has.
    """
    sales = current.where(F.col("region_type").isin(*MARKET_TYPES)).select(*KEYS, *[F.col(src).alias(dst) for dst, src in HISTORY_SALES.items()])
    parts = [housing.select(*KEYS, "home_value", "average_rent"), unemployment.select(*KEYS, "unemployment_rate"), permitted_units(deduped), sales]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    means, copies = ["home_value", "average_rent", "unemployment_rate"], ["permits", *HISTORY_SALES]
    monthly = stacked.where(F.year("month") >= min_year).groupBy(*KEYS).agg(*[F.avg(c).alias(c) for c in means], *[F.max(c).alias(c) for c in copies])
    people = population.groupBy("geo_id", "year").agg(F.max("population").alias("population"))
    named = monthly.join(markets, "geo_id").withColumn("year", F.year("month")).join(people, ["geo_id", "year"], "left")
    return named.select("geo_id", "geo_name", "month", *means, *copies, "population")


def home_value_forecast(panel: DataFrame, min_months: int = 36, horizon: int = 12) -> DataFrame:
    """Each market's home value for its newest ``horizon`` months, as seen from before them, and for the next ones.

    The logarithm of the value drifts, and each calendar month adds its usual change. Both are
    taken from all values up to the start, and the last of these is carried on by them.
    """
    by_month = Window.partitionBy("geo_id").orderBy("at")
    values = market_month_values(panel, "home_value").where("value > 0").select("geo_id", month_index("month").alias("at"), "value")
    values = values.withColumns({
        "newest": F.max("at").over(Window.partitionBy("geo_id")),
        "months": F.count("*").over(Window.partitionBy("geo_id")),
        "change": F.ln("value") - F.ln(F.first("value").over(by_month.rangeBetween(-1, -1))),
    }).where(F.col("months") >= min_months)
    starts = {"backtest": F.col("newest") - horizon, "future": F.col("newest")}
    start = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), at.alias("start")) for kind, at in starts.items()]))
    known = values.select("geo_id", "at", F.ln("value").alias("y"), "change", start.alias("of")).select("geo_id", "of.*", "at", "y", "change").where("at <= start")

    one = ["geo_id", "kind", "start"]
    calendar = known.groupBy(*one, (F.col("at") % 12).alias("calendar")).agg(
        F.avg("change").alias("change"), F.min(F.struct("at", "y")).alias("first"), F.max(F.struct("at", "y")).alias("last")
    )
    models = calendar.groupBy(*one).agg(F.map_from_entries(F.collect_list(F.struct("calendar", "change"))).alias("usual"), F.min("first").alias("first"), F.max("last").alias("last"))
    passed = F.col("last.at") - F.col("first.at")
    total = lambda changes: F.aggregate(changes, F.lit(0.0), lambda sum_, x: sum_ + x)
    drift = (F.col("last.y") - F.col("first.y")) / passed
    models = models.withColumn("usual", F.transform(F.sequence(F.lit(0), F.lit(11)), lambda k: F.coalesce(F.try_element_at("usual", k) - drift, F.lit(0.0))))
    models = models.withColumn("season", F.transform("usual", lambda _, k: total(F.slice("usual", 1, k + 1)) - (k + 1) * total(F.col("usual")) / 12))
    season = lambda at: F.get("season", at % 12)
    models = models.withColumn("slope", drift - (season(F.col("last.at")) - season(F.col("first.at"))) / passed)
    ahead = models.withColumn("at", F.explode(F.sequence(F.col("start") + 1, F.col("start") + horizon)))
    forecast = F.exp(F.col("last.y") + F.col("slope") * (F.col("at") - F.col("last.at")) + season(F.col("at")) - season(F.col("last.at")))
    joined = ahead.withColumn("forecast", forecast).join(values.select("geo_id", "at", F.col("value").alias("actual")), ["geo_id", "at"], "left")
    month = F.make_date(F.floor(F.col("at") / 12).cast("int"), (F.col("at") % 12 + 1).cast("int"), F.lit(1))
    return joined.select("geo_id", month.alias("month"), "kind", "actual", "forecast")


def monthly_measures(unemployment: DataFrame, deduped: DataFrame, current: DataFrame, sales: list[str]) -> DataFrame:
    """Unemployment, permits and some sales measures as (geo_id, month, measure, value), without nulls."""
    rates = market_month_values(unemployment, "unemployment_rate").select(*KEYS, F.lit("unemployment_rate").alias("measure"), "value")
    units = permitted_units(deduped).select(*KEYS, F.lit("permits").alias("measure"), F.col("permits").cast("double").alias("value"))
    figures = current.where(F.col("region_type").isin(*MARKET_TYPES)).select(*KEYS, *sales).unpivot(KEYS, sales, "measure", "value")
    return rates.unionByName(units).unionByName(figures).where(F.col("value").isNotNull() & F.col("month").isNotNull())


def leading_indicators(growth: DataFrame, measures: DataFrame, lags: int = 12, min_months: int = 24) -> DataFrame:
    """Per market and measure, the number of months by which it best foreshadows home-value growth.

    Every value meets the growth of its own and of the next ``lags`` months by calendar month,
    so gaps shift nothing.
    """
    led = measures.select("geo_id", F.col("measure").alias("indicator"), F.explode(F.sequence(F.lit(0), F.lit(lags))).alias("lag"), month_index("month").alias("at"), "value")
    led = led.withColumn("at", F.col("at") + F.col("lag"))
    grown = growth.where(F.col("growth").isNotNull()).select("geo_id", month_index("month").alias("at"), "growth")
    found = led.join(grown, ["geo_id", "at"]).groupBy("geo_id", "indicator", "lag").agg(
        safe_ratio(F.covar_pop("value", "growth"), F.stddev_pop("value") * F.stddev_pop("growth")).alias("correlation"), F.count("*").alias("months"),
        ((F.min("value") < F.max("value")) & (F.min("growth") < F.max("growth"))).alias("varies"),
    )
    usable = found.where(F.col("varies") & (F.col("months") >= min_months))
    best = usable.groupBy("geo_id", "indicator").agg(F.max(F.struct(F.abs("correlation"), -F.col("lag"), "lag", "correlation", "months")).alias("best"))
    return best.select("geo_id", "indicator", "best.lag", "best.correlation", "best.months")


def seasonally_adjusted_measures(measures: DataFrame) -> DataFrame:
    """Each measure divided by its calendar month's usual ratio to the yearly trend around it.

    Series that lack a ratio for some calendar month are left out. The national unemployment
    rate arrives adjusted and keeps its values.
    """
    at = month_index("month")
    near = Window.partitionBy("geo_id", "measure").orderBy(at)
    edge = lambda k: F.first("value").over(near.rangeBetween(k, k))
    year = near.rangeBetween(-6, 6)
    trend = F.when(F.count("value").over(year) == 13, (F.sum("value").over(year) - (edge(-6) + edge(6)) / 2) / 12)
    rows = measures.withColumns({"trend": trend, "calendar": F.month("month")})
    usual = rows.where("trend > 0").groupBy("geo_id", "measure", "calendar").agg(F.avg(F.col("value") / F.col("trend")).alias("ratio"))
    series = Window.partitionBy("geo_id", "measure")
    factors = usual.withColumns({"all": F.avg("ratio").over(series), "known": F.count("*").over(series)}).where("known = 12 AND all != 0")
    factors = factors.select("geo_id", "measure", "calendar", (F.col("ratio") / F.col("all")).alias("factor"))
    adjusted = (F.col("geo_id") == NATIONAL_ID) & (F.col("measure") == "unemployment_rate")
    joined = rows.join(factors, ["geo_id", "measure", "calendar"], "left").withColumn("factor", F.when(adjusted, F.lit(1.0)).otherwise(F.col("factor")))
    return joined.where(F.col("factor").isNotNull()).select("geo_id", "measure", "month", "value", "trend", "factor", safe_ratio("value", "factor").alias("adjusted"))


def rent_estimate(panel: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Each market's rent by a straight line from home value to rent, in logarithms, through all others of the month.

    The sums behind the line are taken once a month, and each market's own part is then taken
    out of them, so its rent never counts for its own estimate. ``penalty`` flattens the line
    where few markets, or much alike ones, say little about its slope.
    """
    above = lambda c: F.avg(F.when(F.col(c) > 0, F.col(c)))
    values = panel.where(F.col("geo_id") != NATIONAL_ID).groupBy(*KEYS).agg(above("home_value").alias("home_value"), above("average_rent").alias("rent"))
    values = values.withColumns({"x": F.ln("home_value"), "y": F.ln("rent")})
    both = F.when(F.col("x").isNotNull(), F.col("y"))
    parts = {"n": both.isNotNull().cast("int"), "sx": F.when(both.isNotNull(), F.col("x")), "sy": both, "sxx": F.when(both.isNotNull(), F.col("x") * F.col("x")), "sxy": F.col("x") * both}
    parts |= {"rents": F.col("y"), "rented": F.col("y").isNotNull().cast("int")}
    monthly = values.groupBy("month").agg(*[F.sum(part).alias(name) for name, part in parts.items()])
    others = {name: F.coalesce(name, F.lit(0)) - F.coalesce(part, F.lit(0)) for name, part in parts.items()}
    left = values.where("home_value IS NOT NULL").join(monthly, "month").withColumns(others).where("rented > 0")
    slope = (F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")) / (F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n") + F.lit(penalty))
    line = F.when(F.col("n") > 0, (F.col("sy") + slope * (F.col("n") * F.col("x") - F.col("sx"))) / F.col("n"))
    # Where no other market has both figures, the others' mean rent has to do.
    return left.select("geo_id", "month", "home_value", "rent", F.exp(F.coalesce(line, F.col("rents") / F.col("rented"))).alias("estimate"))


# Jobs over a feed folder.

def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The market list, the unemployment panel, the monthly permits and the newest sales rows of markets."""
    feeds = Feeds(spark, folder)
    markets = market_list(feeds.table("market_list"))
    unemployment = unemployment_panel(feeds.table("labor_metro"), feeds.table("labor_national"), markets)
    return markets, unemployment, permit_dedupe(feeds.table("permit_lines")), newest_revisions(typed_rows(market_rows(feeds.table("sales_tracker"))))


def market_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the market_history table in the work store and return it."""
    markets, *feeds = _inputs(spark, folder)
    population = population_history(Feeds(spark, folder).table("geo_enrichment"))
    store = work_store(spark, folder)
    store.publish(market_history(markets, housing_panel_job(spark, folder), *feeds, population), "market_history")
    return store.read("market_history")


def home_value_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return home_value_forecast(housing_panel_job(spark, folder))


def leading_indicators_job(spark: SparkSession, folder: str) -> DataFrame:
    return leading_indicators(home_value_growth(housing_panel_job(spark, folder)), monthly_measures(*_inputs(spark, folder)[1:], LEADING))


def seasonally_adjusted_measures_job(spark: SparkSession, folder: str) -> DataFrame:
    return seasonally_adjusted_measures(monthly_measures(*_inputs(spark, folder)[1:], SEASONAL))


def rent_estimate_job(spark: SparkSession, folder: str) -> DataFrame:
    return rent_estimate(housing_panel_job(spark, folder))
