"""Permit survey files: comma text with a two-row header, stored one row per line.

Each file's first two non-blank lines are its header. They are found by rank, which Spark
limits before the shuffle, and the resulting one-row-per-file header table is joined back to
the lines; it is small and the planner broadcasts it by size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metropanel.functions.periods import make_month
from metropanel.functions.text import strip


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop a trailing carriage return and remove runs of five spaces, left to right."""
    text = F.replace(F.regexp_replace("line", r"\r$", ""), F.lit("     "), F.lit(""))
    return lines.select("file_name", "line_no", "line", text.alias("text")).withColumn(
        "blank", strip(F.col("text")) == ""
    )


def first_two_lines(text_lines: DataFrame) -> DataFrame:
    """Per file, its first and second line by line_no (second null when there is one)."""
    place = F.dense_rank().over(Window.partitionBy("file_name").orderBy("line_no"))
    firsts = text_lines.select("file_name", F.struct("line_no", "text").alias("of"), place.alias("place")).where("place <= 2")
    return firsts.groupBy("file_name").agg(
        F.max(F.when(F.col("place") == 1, F.col("of"))).alias("top"), F.max(F.when(F.col("place") == 2, F.col("of"))).alias("bottom")
    )


def headers_from(first_two: DataFrame) -> DataFrame:
    """One row per file with both header lines: field names and the header's field count.

    Field n is named bottom(n) + ' ' + top(n) with surrounding spaces removed; the top
    row gets one empty field appended, and positions missing on either row have no name.
    """
    complete = first_two.where(F.col("bottom").isNotNull())
    top_fields = F.concat(F.split(F.col("top.text"), ",", -1), F.array(F.lit("")))
    bottom_fields = F.split(F.col("bottom.text"), ",", -1)
    names = F.zip_with(bottom_fields, top_fields, lambda b, t: strip(F.concat(b, F.lit(" "), t)))
    return complete.select(
        "file_name",
        F.col("bottom.line_no").alias("header_end"),
        names.alias("names"),
        F.size(bottom_fields).alias("header_fields"),
    )


def survey_headers(cleaned: DataFrame) -> DataFrame:
    """Headers of every file: its first two non-blank lines."""
    return headers_from(first_two_lines(cleaned.where(~F.col("blank"))))


def split_data_lines(cleaned: DataFrame, headers: DataFrame) -> DataFrame:
    """Non-blank lines after their file's header, split into fields."""
    data = cleaned.where(~F.col("blank")).join(headers, "file_name", "inner").where(
        F.col("line_no") > F.col("header_end")
    )
    return data.select(
        "file_name", "line_no", "line", "text", F.split("text", ",", -1).alias("fields"), "names", "header_fields"
    )


def survey_data_lines(lines: DataFrame) -> DataFrame:
    """Data lines of every file with their fields and the file's field names."""
    cleaned = clean_lines(lines)
    return split_data_lines(cleaned, survey_headers(cleaned))


def field(n: int) -> Column:
    """Field n (1-based) of a data line, null when the line is shorter."""
    return F.get(F.col("fields"), n - 1)


def named_field(name: str) -> Column:
    """The field under header name ``name``, null when the header lacks it."""
    return F.get(F.col("fields"), F.array_position(F.col("names"), F.lit(name)).cast("int") - 1)


def file_period(file_name: Column | str) -> Column:
    """Period of a survey file name: maYYMMc.txt -> that month, maYYYYa.txt -> January 1."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    monthly = r"^ma(\d{2})(\d{2})c\.txt$"
    annual = r"^ma(\d{4})a\.txt$"
    return F.when(
        col.rlike(monthly),
        make_month(F.regexp_extract(col, monthly, 1).cast("int") + 2000, F.regexp_extract(col, monthly, 2).cast("int")),
    ).when(col.rlike(annual), make_month(F.regexp_extract(col, annual, 1).cast("int"), F.lit(1)))
