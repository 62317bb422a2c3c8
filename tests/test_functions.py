"""Column functions on hand-made values (made up for the test), including the awkward ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from metropanel.functions import codes, display, numbers, periods


def one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def collect(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_feed_dates(spark):
    df = one_column(spark, ["2020-01-01", "1/1/2020", "1/1/20", "2020-13-01", "2/30/2020", "", None, "x"], "string")
    jan = dt.date(2020, 1, 1)
    assert collect(df, periods.feed_date("x")) == [jan, jan, jan, None, None, None, None, None]


def test_year_period_months(spark):
    df = spark.createDataFrame(
        [("2014", "M01"), ("2014", "M12"), ("2014", "M13"), ("20x4", "M01"), ("2014", None)], "y string, p string"
    )
    got = [r[0] for r in df.select(periods.year_period_month("y", "p")).collect()]
    assert got == [dt.date(2014, 1, 1), dt.date(2014, 12, 1), None, None, None]


def test_survey_month(spark):
    df = one_column(spark, ["201401", "2014", "201413", None], "string")
    assert collect(df, periods.survey_month("x")) == [dt.date(2014, 1, 1), None, None, None]


def test_prices(spark):
    df = one_column(spark, ["$250K", "$250.5K", "$1,200K", "$226.4K", "", None, "250K", "$K"], "string")
    assert collect(df, numbers.parse_price("x")) == [250000.0, 250500.0, 1200000.0, 226400.0, None, None, None, None]


def test_whole_numbers_and_numbers(spark):
    df = one_column(spark, [" 12 ", "", "1.5", "-", None, "\t7\r"], "string")
    assert collect(df, numbers.whole_number("x")) == [12, None, None, None, None, 7]
    assert collect(df, numbers.number("x")) == [12.0, None, 1.5, None, None, 7.0]


def test_two_rounding_rules(spark):
    df = one_column(spark, [2.675, 1.015, 0.545, 0.125], "double")
    assert collect(df, numbers.round_half_even("x", 2)) == [2.68, 1.01, 0.55, 0.12]
    assert collect(df, numbers.round_binary("x", 2)) == [2.67, 1.01, 0.55, 0.12]


def test_occupancy_style_ratio(spark):
    df = spark.createDataFrame([(550, 1000), (1, 3), (5, 0), (None, 3)], "p bigint, t bigint")
    rate = numbers.round_half_even(numbers.safe_ratio("p", "t") * F.lit(100.0), 2)
    assert [r[0] for r in df.select(rate).collect()] == [55.0, 33.33, None, None]


def test_adjusted_unemployment(spark):
    df = spark.createDataFrame([(4.5, 1.25), (7.9, 1.1), (5.0, None)], "r double, m double")
    got = [r[0] for r in df.select(numbers.floor_places(F.col("r") * F.col("m"), 1)).collect()]
    assert got == [5.6, 8.6, None]


CHANGES = [0.012345, 0.29, -0.012345, -0.0125, -0.05, 0.0, None]


def test_change_strings(spark):
    df = one_column(spark, CHANGES, "double")
    assert collect(df, display.change_percent("x")) == ["1.23%", "28.99%", "-1.23%", "-1.25%", "-5.0%", "0.0%", None]


def test_legacy_change_strings(spark):
    df = one_column(spark, CHANGES, "double")
    assert collect(df, display.change_percent_legacy("x")) == ["1.23%", "28.99%", "-1.23%", "-1.2%", "-5.%", "0.%", None]


def test_currency(spark):
    df = one_column(spark, [64688.5, 64689.5, -1234.0, None], "double")
    assert collect(df, display.currency_text("x")) == ["$64,688", "$64,690", "$-1,234", None]


@pytest.mark.parametrize(
    "value, text",
    [(55.0, "55.0"), (33.33, "33.33"), (1e7, "10000000.0"), (1e-4, "0.0001"), (-1.5e-5, "-0.000015"),
     (12345678.5, "12345678.5"), (0.0, "0.0"), (1.235e20, "123500000000000000000.0")],
)
def test_plain_number_has_no_exponent(spark, value, text):
    df = one_column(spark, [value], "double")
    assert collect(df, display.plain_number("x")) == [text]
    assert float(text) == value


def test_recode_is_one_pass_and_whole_value(spark):
    df = one_column(spark, ["70750", "12620", "707500", None], "string")
    assert collect(df, codes.recode("x", codes.LABOR_AREA_RECODES)) == ["12620", "12620", "707500", None]


def test_market_name_cleaning(spark):
    df = one_column(
        spark,
        ["Alder, TX Metropolitan Statistical Area", "Oak  Hill, OK Micropolitan Statistical Area", " X Metropolitan Statistical Area "],
        "string",
    )
    assert collect(df, codes.clean_market_name("x")) == [
        "Alder, TX", "Oak  Hill, OK Micropolitan Statistical Area", " X ",
    ]


def test_wide_file_rejects_a_column_that_is_not_a_month(spark, tmp_path):
    from metropanel.sources.feeds import FeedError, Feeds
    from tests.feeds import write_wide

    write_wide(tmp_path, "home_values", [{"RegionID": 1, "RegionName": "A", "RegionType": "msa"}], ["m2014_01_31", "m2014_13_31"])
    with pytest.raises(FeedError):
        Feeds(spark, str(tmp_path)).table("home_values")
    write_wide(tmp_path, "rent_index", [{"RegionID": 1, "RegionName": "A", "RegionType": "msa"}], ["m2014_01", "Notes"])
    with pytest.raises(FeedError):
        Feeds(spark, str(tmp_path)).table("rent_index")
