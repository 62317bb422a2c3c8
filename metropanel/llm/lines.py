"""Boilerplate lines: those that a large share of a site's pages carry are removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metropanel.llm.components import stored

#: A line goes if more than this share of the site's pages have it, and at least so many pages.
MAX_SHARE, MIN_PAGES = 0.02, 5


def _hashes(text: str) -> Column:
    """Hashes of a text's lines without the white space around them; lines of nothing else are left out."""
    lines = F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line)), lambda line: line != "")
    return F.transform(lines, lambda line: F.xxhash64(line))


def boilerplate(docs: DataFrame, site: Column, text_column: str = "text", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Return (site, lines): for each site the hashes of the lines that too many of its pages have.

    Pages of a site with the same lines count as one, so copies of a text don't make its lines
    common. A line counts once a page. A site has at most (mean lines a page) / max_share of them.
    """
    pages = docs.select(F.coalesce(site, F.lit("")).alias("site"), F.array_distinct(_hashes(text_column)).alias("lines")).distinct()
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    found = pages.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count("*").alias("having"))
    common = found.where(F.col("having") >= min_pages).join(totals, "site").where(F.col("having") > max_share * F.col("pages"))
    return common.groupBy("site").agg(F.collect_set("line").alias("common"))


def without_boilerplate(
    docs: DataFrame, site: Column, text_column: str = "text", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Return ``docs`` with cleaned texts and a last column lines_dropped.

    Lines are compared without the white space around them; empty ones always stay, and so do
    the order and spelling of all that stays. Rows without a site form one site. A null text
    stays null and counts as a page without lines. Repeated rows are copies of one page, an empty
    table gives an empty one, and an input column lines_dropped is replaced.

    The common lines are stored first. Spark then knows their size, and sends them to the texts
    instead of sorting the texts by site, as long as they are few.
    """
    common = stored(boilerplate(docs, site, text_column, max_share, min_pages)).select(F.col("site").alias("__site"), F.col("common").alias("__common"))
    joined = docs.join(common, F.coalesce(site, F.lit("")) == F.col("__site"), "left")
    lines = F.split(text_column, "\n")
    kept = F.filter(lines, lambda line: (F.btrim(line) == "") | ~F.array_contains(F.col("__common"), F.xxhash64(F.btrim(line))))
    cleaned = F.when(F.col("__common").isNull(), F.col(text_column)).otherwise(F.array_join(kept, "\n"))
    dropped = F.when(F.col("__common").isNull() | F.col(text_column).isNull(), 0).otherwise(F.size(lines) - F.size(kept))
    columns = [cleaned.alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns if c != "lines_dropped"]
    return joined.select(*columns, dropped.alias("lines_dropped"))


def without_boilerplate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean all documents; the source is their site."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return without_boilerplate(docs, F.col("source"))
