"""Exact duplicates: equal texts are found by digest, with very frequent ones taken aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metropanel.llm.components import checkpoint

#: A digest that at least this share of all rows has is counted apart. It bounds the table of
#: such digests to 1 / share rows.
FREQUENT_SHARE = 0.001


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """Return for every row its group of equal texts and whether it is the one that stays.

    Columns: the id, keep_id (the largest id of the group), group_size, kept, text_sha256. A
    null text equals an empty one. Exactly one row of a group is kept, also where rows repeat
    an id; a null id stays only if all ids of the group are null. Further columns aren't read.

    A Misra-Gries pass names every digest that may have ``frequent_share`` of the rows. Those
    that have are broadcast, so that their rows are decided where they are; only the others
    are shuffled by digest, in groups that are small against the whole.
    """
    rows = checkpoint(
        docs.select(
            F.col(id_column).alias("id"), F.sha2(F.coalesce(text_column, F.lit("")), 256).alias("digest"), F.monotonically_increasing_id().alias("row")
        )
    )
    newest = [F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size")]
    total = rows.count()
    named = rows.stat.freqItems(["digest"], frequent_share).select(F.explode("digest_freqItems").alias("digest"))
    frequent = checkpoint(
        rows.join(F.broadcast(named), "digest", "left_semi").groupBy("digest").agg(*newest).where(F.col("group_size") >= frequent_share * total)
    )
    marked = rows.join(F.broadcast(frequent), "digest", "left")
    rest = marked.where("keep IS NULL").select("id", "digest", "row")
    decided = marked.where("keep IS NOT NULL").unionByName(rest.join(rest.groupBy("digest").agg(*newest), "digest"))
    return decided.select(
        F.col("id").alias(id_column),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return the rows of ``docs``, with all their columns, of which no later copy exists.

    Rows are matched by id and digest, so a null id is fine. Rows that repeat both are one
    document and come back once.
    """
    groups = copy_groups(docs, id_column, text_column)
    kept = groups.where("kept").select(F.col(id_column).alias("__id"), F.col("text_sha256").alias("__digest"))
    digest = F.sha2(F.coalesce(docs[text_column], F.lit("")), 256)
    left = docs.join(kept, docs[id_column].eqNullSafe(kept["__id"]) & (digest == kept["__digest"]), "left_semi")
    if groups.groupBy(id_column).count().where("count > 1").isEmpty():
        return left
    return left.dropDuplicates([id_column, text_column])


def copy_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return copy_groups(spark.read.parquet(f"{folder}/documents.parquet"))
