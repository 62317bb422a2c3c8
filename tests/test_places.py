"""Places by name and by likeness, and names for labor areas. All places are made up."""

import math
import random
import statistics

import pytest

from metropanel.plans.crosswalk import crosswalk_build
from metropanel.plans.demographics import COMPARED, comparable_markets
from metropanel.plans.labor import labor_area_names, labor_series_parse


def test_regions_find_markets_of_the_same_city_and_state(spark):
    names = {1: "Oakford, TX", 2: "oakford ,  LA", 3: "Oakford, ME", 4: "Élan, MT", 5: "Elan, MT", 6: "United States", 7: "Two  Rivers, WI", 8: "No Comma TX", 9: "Ash, Upper, OR"}
    markets = {"10": "Oakford-Pineview, TX-LA", "11": " Oakford, TX ", "12": "Élan-Ash, MT", "13": "United States", "14": "TWO RIVERS, WI-MI", "15": "Ash, Upper-Lower, OR", "16": "United States, US"}
    wide = lambda rows: spark.createDataFrame(rows, "RegionID bigint, RegionName string")
    home, rent = wide(list(names.items())), wide([(1, "Oakford, ZZ"), (20, "Only Rent, NY")])
    crosswalk = spark.createDataFrame([("11", "1"), ("11", "1"), ("10", "3")], "Geo_ID string, Zillow_Id string")
    listed = spark.createDataFrame(list(markets.items()), "geo_id string, geo_name string")
    found = {(r.region_id, r.geo_id): (r.candidates, r.in_crosswalk) for r in crosswalk_build(home, rent, listed, crosswalk).collect()}
    assert found == {
        (1, "10"): (2, False), (1, "11"): (2, True), (2, "10"): (1, False), (3, None): (0, False), (4, "12"): (1, False), (5, None): (0, False),
        (6, "13"): (1, False), (7, "14"): (1, False), (8, None): (0, False), (9, "15"): (1, False), (20, None): (0, False),
    }


@pytest.mark.parametrize("block_rows", [7, 500])
def test_comparable_markets_equal_a_comparison_of_all(spark, block_rows):
    pick = random.Random(1)
    rows = [(f"{k}", f"name {k}", pick.randrange(10_000, 10**7), pick.random(), pick.random(), pick.random() * 1e5, 30.0, pick.random()) for k in range(60)]
    rows += [("twin", "twin", *rows[0][2:]), ("none", "none", *rows[0][2:7], None), ("empty", "empty", 0, *rows[0][3:])]
    schema = "geo_id string, geo_name string, population bigint, " + ", ".join(f"{c} double" for c in COMPARED[1:])
    found = {}
    for r in comparable_markets(spark.createDataFrame(rows, schema), block_rows=block_rows).collect():
        found.setdefault(r.geo_id, {})[r.rank] = (r.peer_id, r.distance)
    kept = [(r[0], [math.log(r[2]), *r[3:]]) for r in rows[:61]]
    columns = list(zip(*(values for _, values in kept)))
    scale = [(statistics.fmean(c), statistics.pstdev(c) if len(set(c)) > 1 else math.inf) for c in columns]
    points = {geo: [(x - m) / s for x, (m, s) in zip(values, scale)] for geo, values in kept}
    assert set(found) == set(points)
    for geo, at in points.items():
        near = sorted((round(math.dist(at, other), 9), peer) for peer, other in points.items() if peer != geo)[:5]
        assert [(peer, pytest.approx(distance, abs=1e-8)) for distance, peer in near] == [found[geo][k] for k in range(1, 6)]
    assert found["twin"][1] == ("0", 0.0)


def test_area_names_come_from_the_list_or_the_catalogue(spark):
    series = ["LAUMT4826420000000003", "  LAUMT4870750000000003 ", "LAUMT4811111000000003", "LAUMT4822222000000003", "LAUMT4822222000000004"]
    raw = spark.createDataFrame([(s, "2020", "M01", "1", None) for s in series], "series_id string, year string, period string, value string, footnote_codes string")
    areas = [("MT4811111000000", "B", " Old Name, TX Metropolitan Statistical Area "), ("MT4811111000000", "B", "New Name, TX"), ("MT4870750000000", "B", "Bangor Area"), ("MC4833333000000", "D", "x")]
    catalogue = spark.createDataFrame(areas, "area_code string, area_type_code string, area_text string")
    markets = spark.createDataFrame([("26420", "Alder, TX"), ("12620", "Bangor, ME")], "geo_id string, geo_name string")
    assert {tuple(r) for r in labor_area_names(labor_series_parse(raw), catalogue, markets).collect()} == {
        ("26420", "26420", "Alder, TX", None, "market_list"), ("70750", "12620", "Bangor, ME", "Bangor Area", "market_list"),
        ("11111", "11111", "New Name, TX", "New Name, TX", "labor_areas"), ("22222", "22222", None, None, None),
    }
