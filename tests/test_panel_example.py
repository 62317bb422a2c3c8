"""The monthly panel on a hand-worked example (all values are made up for the test)."""

import datetime as dt

import pytest

from metropanel.plans.trends import publish_monthly_panel
from metropanel.sources.tables import Tables
from tests.feeds import empty_feeds, write_table, write_wide

HEADER_TOP = ("Survey,CSA,CBSA,MONCOV,CBSA,,1-unit,,,2-units,,,3-4 units,,,5+ units,,,"
              "1-unit rep,,,2-units rep,,,3-4 units rep,,,5+ units rep")
HEADER_BOTTOM = "Date,Code,Code,,Name" + ",Bldgs,Units,Value" * 8
ALDER_LINE = ("201401,288,26420,C,Alder TX     ,20,20,900,3,6,200,2,7,300,2,50,800,"
              "18,18,850,2,4,150,1,3,140,1,40,700\r")


def build_feeds(folder, with_nation: bool):
    home_months = ["m2013_12_31", "m2014_01_31", "m2014_02_28"]
    home = [
        {"RegionID": 501, "SizeRank": 1, "RegionName": "Alder, TX", "RegionType": "msa",
         "m2013_12_31": 199000.0, "m2014_01_31": 200000.0, "m2014_02_28": None},
        {"RegionID": 502, "SizeRank": 2, "RegionName": "Birch, MA", "RegionType": "msa",
         "m2013_12_31": 399000.0, "m2014_01_31": 400000.0, "m2014_02_28": 402000.0},
        {"RegionID": 503, "SizeRank": 3, "RegionName": "Unmapped, OR", "RegionType": "msa",
         "m2013_12_31": 1.0, "m2014_01_31": 2.0, "m2014_02_28": 3.0},
    ]
    crosswalk = [{"Geo_ID": "26420", "Zillow_Id": "501"}, {"Geo_ID": "14460", "Zillow_Id": "502"}]
    markets = [
        {"Geo_ID": 26420, "Geo_Name": "Alder, TX Metropolitan Statistical Area"},
        {"Geo_ID": 14460, "Geo_Name": "Birch, MA Metropolitan Statistical Area"},
    ]
    if with_nation:
        home.append({"RegionID": 102001, "SizeRank": 0, "RegionName": "United States", "RegionType": "country",
                     "m2013_12_31": 250000.0, "m2014_01_31": 251000.0, "m2014_02_28": 252000.0})
        crosswalk.append({"Geo_ID": "99999", "Zillow_Id": "102001"})
        markets.append({"Geo_ID": 99999, "Geo_Name": "United States"})
    write_wide(folder, "home_values", home, home_months)
    write_wide(folder, "rent_index", [{"RegionID": 501, "RegionName": "Alder, TX", "RegionType": "msa",
                                       "m2014_01": 1200.0, "m2014_03": 1210.0}], ["m2014_01", "m2014_03"])
    write_table(folder, "region_crosswalk", crosswalk)
    write_table(folder, "market_list", markets)
    labor = [
        ("LAUMT482642000000003", "2014", "M01", "5.6"),
        ("LAUMT482642000000003", "2014", "M02", "5.5"),
        ("LAUMT482642000000003", "2014", "M13", "5.0"),
        ("LAUMT482642000000004", "2014", "M01", "170000"),
        ("LASMT482642000000003", "2014", "M01", "5.4"),
        ("LAUMT257165000000003", "2014", "M01", "6.1"),
    ]
    write_table(folder, "labor_metro", [
        {"series_id": s + "          ", "year": y, "period": p, "value": f"{v:>12}", "footnote_codes": ""}
        for s, y, p, v in labor
    ])
    write_table(folder, "labor_national", [
        {"observation_date": "Series export", "UNRATE": None},
        {"observation_date": "", "UNRATE": None},
        {"observation_date": "2014-01-01", "UNRATE": 6.6},
        {"observation_date": "2014-02-01", "UNRATE": 6.7},
    ])
    write_table(folder, "permit_lines", [
        {"file_name": "ma1401c.txt", "line_no": 0, "line": HEADER_TOP},
        {"file_name": "ma1401c.txt", "line_no": 1, "line": HEADER_BOTTOM},
        {"file_name": "ma1401c.txt", "line_no": 2, "line": ""},
        {"file_name": "ma1401c.txt", "line_no": 5, "line": ALDER_LINE},
    ])
    write_table(folder, "geo_enrichment", [
        {"StdGeographyID": "26420", "ID": "0", "OBJECTID": 1, "StdGeographyName": "Alder, TX",
         "StdGeographyLevel": "US.CBSA", "sourceCountry": "US", "HasData": 1, "TOTPOP_CY": 1000},
    ])
    empty_feeds(folder, ["unemployment_multiplier", "sales_tracker"])


ALDER_JAN = ("26420", "Alder, TX", dt.date(2014, 1, 1), 200000.0, 1200.0, 5.6, 18, 4, 3, 40)
ALDER_FEB = ("26420", "Alder, TX", dt.date(2014, 2, 1), None, None, 5.5, None, None, None, None)
BIRCH_JAN = ("14460", "Birch, MA", dt.date(2014, 1, 1), 400000.0, None, 6.1, None, None, None, None)


@pytest.mark.parametrize("with_nation", [False, True])
def test_monthly_panel_example(spark, tmp_path, with_nation):
    folder = tmp_path / "feeds"
    build_feeds(folder, with_nation)
    store = Tables(spark, str(tmp_path / "tables"))
    publish_monthly_panel(spark, str(folder), store)

    rows = sorted(tuple(r) for r in store.read("market_trends").collect())
    expected = [BIRCH_JAN, ALDER_JAN, ALDER_FEB]
    if with_nation:
        expected += [
            ("99999", "United States", dt.date(2014, 1, 1), 251000.0, None, 6.6, None, None, None, None),
            ("99999", "United States", dt.date(2014, 2, 1), 252000.0, None, 6.7, None, None, None, None),
        ]
    assert rows == sorted(expected)

    audit = store.read("market_coverage_audit").collect()[0].asDict()
    panel_markets = 3 if with_nation else 2
    assert audit == {"panel_markets": panel_markets, "population_markets": 1, "common": 1, "mismatch": True}
    missing = {r.geo_id for r in store.read("panel_markets_without_population").collect()}
    assert missing == ({"14460", "99999"} if with_nation else {"14460"})
    assert store.read("population_markets_without_panel").count() == 0
    lookup = {tuple(r) for r in store.read("market_lookup").collect()}
    assert ("26420", "Alder, TX") in lookup and ("14460", "Birch, MA") in lookup

    files = {r.file_name: (r.present, r.data_lines) for r in store.read("monthly_permit_files").collect()}
    assert files["ma1401c.txt"] == (True, 1)
    assert files["ma1402c.txt"] == (False, 0)
    assert len(files) == 84


def test_rerun_replaces_whole_tables(spark, tmp_path):
    folder = tmp_path / "feeds"
    build_feeds(folder, False)
    store = Tables(spark, str(tmp_path / "tables"))
    publish_monthly_panel(spark, str(folder), store)
    publish_monthly_panel(spark, str(folder), store)
    assert store.version("market_trends") == 2
    assert store.read("market_trends").count() == 3


def test_months_without_rent_appear_once_per_home_region(spark):
    """A market reached by two rent regions (made-up values): shared months pair with
    each rent region, months the rent file lacks appear once."""
    from metropanel.plans.housing import housing_panel

    home = spark.createDataFrame([(7, "Cedar, OR", 100.0, 110.0)], "RegionID bigint, RegionName string, m2014_01_31 double, m2014_02_28 double")
    rent = spark.createDataFrame([(8, "Cedar, OR", 10.0), (9, "Cedar Old, OR", None)], "RegionID bigint, RegionName string, m2014_01 double")
    crosswalk = spark.createDataFrame([("40000", "7"), ("40000", "8"), ("40000", "9")], "Geo_ID string, Zillow_Id string")
    markets = spark.createDataFrame([("40000", "Cedar, OR")], "geo_id string, geo_name string")
    from collections import Counter

    rows = Counter(tuple(r) for r in housing_panel(home, rent, crosswalk, markets).collect())
    jan, feb = dt.date(2014, 1, 1), dt.date(2014, 2, 1)
    assert rows == Counter([
        ("40000", "Cedar, OR", jan, 100.0, 10.0),
        ("40000", "Cedar, OR", jan, 100.0, None),
        ("40000", "Cedar, OR", feb, 110.0, None),
    ])
