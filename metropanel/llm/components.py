"""Connected components of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metropanel.session import work_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and read it from there from now on."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder in the shared work folder and read it from there, so that its size is known."""
    target = f"{work_dir(df.sparkSession)}/stored-{uuid4().hex}"
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def _are_stars(edges: DataFrame) -> bool:
    """Tell whether each node has only larger neighbours, or a single one."""
    both = F.array(F.struct("node", "near"), F.struct(F.col("near").alias("node"), F.col("node").alias("near")))
    ends = edges.select(F.inline(both)).groupBy("node").agg(F.min("near").alias("least"), F.max("near").alias("most"))
    return ends.where("least < node AND least < most").isEmpty()


def _nearest(edges: DataFrame) -> DataFrame:
    """Return (node, least): each node's smallest neighbour among the smaller ones."""
    return edges.groupBy("node").agg(F.min("near").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node with a link to another one.

    ``links`` has the bigint columns node and near; direction, repeats and links of a node
    with itself don't matter, links with a null end are left out. The root is the smallest
    node reachable. Roots themselves are not among the nodes returned. Each step moves only
    pairs of ids, and no node's links are gathered in one place. Steps end as soon as every
    link leads to a root: with many partitions, each one leaves many small shuffle files.
    """
    edges = checkpoint(
        links.where("node != near").select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near")).distinct()
    )
    while not _are_stars(edges):
        large = edges.join(_nearest(edges).withColumnRenamed("node", "near"), "near", "left").select("node", F.coalesce("least", "near").alias("near"))
        small = F.array(F.struct("node", F.col("least").alias("near")), F.struct(F.col("near").alias("node"), F.col("least").alias("near")))
        edges = checkpoint(large.join(_nearest(large), "node").select(F.inline(small)).where("node != near").distinct())
    return edges.select("node", F.col("near").alias("root"))


def paired_blocks(members: DataFrame) -> DataFrame:
    """Deal out the members of large groups so that every two of them meet in some task.

    ``members`` has an id and ``blocks``, the number of blocks of its group. Each comes back
    with its ``block`` and the blocks ``one`` and ``two`` that meet: once with every other
    block, or once with itself if there is only one.
    """
    placed = members.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("blocks = 1 OR other != block")
    return placed.withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")}).drop("other")
