"""Declared schemas of the raw feeds and of the published tables.

Wide monthly files (home values, rents) declare only their id columns here; their
month columns are taken from the file header and validated by name.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()

MARKET_LIST = _struct(("Geo_ID", L), ("Geo_Name", S))

REGION_CROSSWALK = _struct(("Geo_ID", S), ("Zillow_Id", S))

# Id columns of the wide monthly files; every other column must be a month.
WIDE_ID_COLUMNS = _struct(
    ("RegionID", L),
    ("SizeRank", I),
    ("RegionName", S),
    ("RegionType", S),
    ("StateName", S),
)

LABOR_METRO = _struct(
    ("series_id", S), ("year", S), ("period", S), ("value", S), ("footnote_codes", S)
)

LABOR_NATIONAL = _struct(("observation_date", S), ("UNRATE", D))

LABOR_AREAS = _struct(("area_code", S), ("area_type_code", S), ("area_text", S))

PERMIT_LINES = _struct(("file_name", S), ("line_no", L), ("line", S))

GEO_ENRICHMENT = _struct(
    ("StdGeographyID", S),
    ("ID", S),
    ("OBJECTID", L),
    ("StdGeographyName", S),
    ("StdGeographyLevel", S),
    ("sourceCountry", S),
    ("aggregationMethod", S),
    ("apportionmentConfidence", D),
    ("populationToPolygonSizeRating", D),
    ("HasData", I),
    *[(f"TSPOP{yy}_CY", L) for yy in range(10, 20)],
    ("TOTPOP_CY", L),
    ("OWNER_CY", L),
    ("RENTER_CY", L),
    ("VACANT_CY", L),
    ("TOTHU_CY", L),
    ("POPGRW10CY", D),
    ("UNEMPRT_CY", D),
    ("MEDHINC_CY", D),
)

UNEMPLOYMENT_MULTIPLIER = _struct(
    ("Geo_ID", S), ("Geo_Type", S), ("Unemployment_multiplier", D)
)

SALES_MEASURES = [
    "median_sale_price_mom",
    "median_sale_price_yoy",
    "median_dom",
    "median_dom_mom",
    "median_dom_yoy",
    "new_listings",
    "new_listings_mom",
    "new_listings_yoy",
    "price_drops",
    "price_drops_mom",
    "price_drops_yoy",
    "months_of_supply",
    "months_of_supply_mom",
    "months_of_supply_yoy",
]

SALES_TRACKER = _struct(
    ("table_id", L),
    ("region_type", S),
    ("region", S),
    ("period_begin", S),
    ("parent_metro_region", S),
    ("parent_metro_region_metro_code", L),
    ("median_sale_price", S),
    *[(name, D) for name in SALES_MEASURES],
    ("last_updated", T.TimestampType()),
)

RAW_TABLES: dict[str, T.StructType] = {
    "market_list": MARKET_LIST,
    "region_crosswalk": REGION_CROSSWALK,
    "labor_metro": LABOR_METRO,
    "labor_national": LABOR_NATIONAL,
    "labor_areas": LABOR_AREAS,
    "permit_lines": PERMIT_LINES,
    "geo_enrichment": GEO_ENRICHMENT,
    "unemployment_multiplier": UNEMPLOYMENT_MULTIPLIER,
    "sales_tracker": SALES_TRACKER,
}

WIDE_TABLES = ("home_values", "rent_index")

# Published tables.
PERMIT_COUNTS = ["permit_1unit", "permit_2unit", "permit_3to4unit", "permit_5plus"]

BUILDING_PERMITS = _struct(
    ("geo_id", S),
    ("geo_name", S),
    ("month", T.DateType()),
    *[(name, L) for name in PERMIT_COUNTS],
)

MARKET_TRENDS = _struct(
    ("geo_id", S),
    ("geo_name", S),
    ("month", T.DateType()),
    ("home_value", D),
    ("average_rent", D),
    ("unemployment_rate", D),
    *[(name, L) for name in PERMIT_COUNTS],
)

UNEMPLOYMENT_PANEL = _struct(
    ("geo_id", S), ("geo_name", S), ("month", T.DateType()), ("unemployment_rate", D)
)

POPULATION = _struct(("geo_id", S), ("geo_name", S), ("year", I), ("population", L))

MARKET_LOOKUP = _struct(("geo_id", S), ("geo_name", S))

PUBLISHED_TABLES: dict[str, T.StructType] = {
    "building_permits": BUILDING_PERMITS,
    "market_trends": MARKET_TRENDS,
    "population": POPULATION,
    "market_lookup": MARKET_LOOKUP,
}
