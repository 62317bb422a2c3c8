"""Raw feed files, made up for the test, become the tables that the jobs read."""

import pytest

from metropanel.plans.landing import feed_figures, land_raw_feeds
from metropanel.schemas import SALES_TRACKER
from metropanel.sources.tables import Tables

IDS = "RegionID,SizeRank,RegionName,RegionType,StateName"


def raw_files(folder) -> tuple[dict[str, str], list[str]]:
    texts = {
        "market_list": 'Geo_Name,Geo_ID\n"Alder, ""TX""",1\nBirch,2\nBirch,2\n',
        "sales_tracker": ",".join(SALES_TRACKER.fieldNames()) + "\n5,metro" + "," * (len(SALES_TRACKER) - 3) + ",2021-01-05 10:11:12.123456\n",
        "labor_metro": "series_id   \tyear\tperiod\tvalue\tfootnote_codes\nLAU1  \t2020\tM01\t   5.6\tP\nLAU2\t2020\tM02\n",
        "labor_national": "A note, with a comma\n\nobservation_date,UNRATE\n2020-01-01,3.5\n2020-02-01,\n",
        "Metro_zhvi_2019": f"{IDS},2019-12-31\n7,1,Alder,msa,TX,10\n8,2,Birch,msa,MA,\n",
        "Metro_zhvi_2020": f"{IDS},2020-01-31\n8,2,Birch,msa,MA,30\n7,1,Alder,msa,TX,20.5\n",
        "Metro_ZORI_2020": f"{IDS},2020-01\n7,1,Alder,msa,TX,900\n",
    }
    for name, text in texts.items():
        (folder / f"{name}.csv").write_text(text)
    (folder / "permits").mkdir()
    (folder / "permits" / "ma2001c.txt").write_text("Survey,CBSA\nDate,Code\n \n202001,1\r\n")
    files = {name: str(folder / f"{name}.csv") for name in texts if not name.startswith("Metro")} | {"permit_lines": str(folder / "permits")}
    return files, [str(folder / f"{name}.csv") for name in texts if name.startswith("Metro")]


def test_raw_files_are_landed_and_accounted_for(spark, tmp_path):
    store = Tables(spark, str(tmp_path / "tables"))
    found = {(r.feed, r.column_name): (r.rows, r.filled, r.total) for r in land_raw_feeds(spark, *raw_files(tmp_path), store).collect()}
    assert found["market_list", "Geo_ID"] == (3, 3, 5.0) and found["market_list", "Geo_Name"] == (3, 3, None)
    assert found["home_values", "m2019_12_31"] == (2, 1, 10.0) and found["home_values", "m2020_01_31"] == (2, 2, 50.5)
    assert found["labor_metro", "value"] == (2, 1, None) and found["labor_national", "UNRATE"] == (2, 1, 3.5)
    assert found["permit_lines", "line"] == (3, 3, None) and ("permit_lines", "line_no") not in found
    assert found["sales_tracker", "last_updated"] == (1, 1, None) and found["sales_tracker", "new_listings"] == (1, 0, None)
    assert store.read("sales_tracker").selectExpr("unix_micros(last_updated) % 1000000 AS part").first().part == 123456
    assert {r.RegionID: (r.m2019_12_31, r.m2020_01_31) for r in store.read("home_values").collect()} == {7: (10.0, 20.5), 8: (None, 30.0)}
    assert store.read("market_list").where("Geo_Name = 'Alder, \"TX\"'").count() == 1
    assert feed_figures({"empty": store.read("market_list").limit(0)}).where("rows = 0 AND filled = 0").count() == 2


@pytest.mark.parametrize(("name", "column"), [("market_list", "Geo_ID"), ("labor_metro", "period"), ("labor_national", "UNRATE"), ("sales_tracker", "region"), ("Metro_zhvi_2020", "RegionType")])
def test_a_missing_column_stops_the_job(spark, tmp_path, name, column):
    files = raw_files(tmp_path)
    path = tmp_path / f"{name}.csv"
    path.write_text(path.read_text().replace(column, "Other", 1))
    with pytest.raises(ValueError):
        land_raw_feeds(spark, *files, Tables(spark, str(tmp_path / "tables")))
