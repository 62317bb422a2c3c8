"""Even shards: records go to fixed virtual slots, and a stored map sends slots to shards."""

from __future__ import annotations

from heapq import heapify, heapreplace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metropanel.llm.components import checkpoint
from metropanel.sources.tables import Tables, work_store

#: Virtual slots; they bound the map and every table of slots. Positions are counted in parts of a slot.
SLOTS, PARTS = 2048, 32

MAP_TABLE = "slot_map"
MAP = "version int, slot int, bytes bigint, shard int"


def place(docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (id, size, text_crc32, slot, part) of every row.

    The size is the text's UTF-8 bytes plus 1; a null text has none. Equal texts share a slot.
    Only a text whose copies have more than a shard's fair share of all bytes is dealt by id to
    as many slots as it has shares; there are fewer than ``shards`` of these.
    """
    text = F.coalesce(text_column, F.lit(""))
    texts = checkpoint(
        docs.select(
            F.col(id_column).alias("id"),
            (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("digest"),
            F.pmod(F.xxhash64(F.col(id_column), F.lit("part")), F.lit(PARTS)).cast("int").alias("part"),
        )
    )
    total = texts.agg(F.sum("size")).first()[0] or 0
    heavy = texts.groupBy("digest").agg(F.sum("size").alias("bytes")).where(F.col("bytes") * shards > total)
    shares = {row.digest: -(-row.bytes * shards // total) for row in heavy.collect()}
    key = F.col("digest")
    for digest, n in shares.items():
        key = F.when(F.col("digest") == digest, F.xxhash64("digest", F.pmod(F.xxhash64("id"), F.lit(n)))).otherwise(key)
    return texts.select("id", "size", "text_crc32", F.pmod(key, F.lit(SLOTS)).cast("int").alias("slot"), "part")


def assign(sizes: dict[int, int], shards: int, old: dict[int, int] | None = None) -> dict[int, int]:
    """Map every slot to one of ``shards`` shards so that their bytes are near equal.

    Slots go to the smallest shard, largest first. With an ``old`` map they stay where they
    are as long as their shard exists and isn't over its share, so that a changed number of
    shards moves little.
    """
    fair = sum(sizes.values()) / shards
    loads, free, found = [0] * shards, [], {}
    for slot, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        shard = old.get(slot, shards) if old else shards
        if shard < shards and loads[shard] + size <= fair:
            loads[shard] += size
            found[slot] = shard
        else:
            free.append((slot, size))
    heap = [(load, shard) for shard, load in enumerate(loads)]
    heapify(heap)
    for slot, size in free:
        load, shard = heap[0]
        heapreplace(heap, (load + size, shard))
        found[slot] = shard
    return found


def rebalance(placed: DataFrame, maps: DataFrame | None, shards: int) -> DataFrame:
    """Return the next version of the slot map for today's sizes and number of shards.

    ``maps`` holds the versions stored so far, or is None for the first. The result is a table
    to be appended to them.
    """
    newest = maps.agg(F.max("version")).first()[0] if maps is not None else None
    old = {} if newest is None else {row.slot: row.shard for row in maps.where(F.col("version") == newest).collect()}
    sizes = {row.slot: row.bytes for row in placed.groupBy("slot").agg(F.sum("size").alias("bytes")).collect()}
    found = assign(sizes, shards, old)
    return placed.sparkSession.createDataFrame([((newest or 0) + 1, slot, size, found[slot]) for slot, size in sizes.items()], MAP)


def shard(docs: DataFrame, shards: int = 8, store: Tables | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (id, size, text_crc32, shard, position) for every row; positions run from 0 in each shard.

    With a ``store``, the slot map starts from the version stored last and is stored as the next
    one, so that a later run on grown data moves little. An empty table gives an empty one, and
    no other columns are read.

    Null and repeated ids are fine: every row has a position of its own. Positions are counted
    within each part of a slot and then moved by what lies before the part, so no task sees a
    whole shard.
    """
    placed = place(docs, shards, id_column, text_column)
    slots = rebalance(placed, store.read(MAP_TABLE) if store and store.version(MAP_TABLE) else None, shards)
    if store:
        store.publish(slots, MAP_TABLE)
    slots = slots.select("slot", "shard")
    before = Window.partitionBy("shard").orderBy("slot", "part").rowsBetween(Window.unboundedPreceding, -1)
    counted = placed.groupBy("slot", "part").agg(F.count("*").alias("n")).join(slots, "slot")
    offsets = counted.select("slot", "part", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("slot", "part").orderBy("id", "text_crc32")) - 1
    return (
        placed.withColumn("within", within)
        .join(F.broadcast(offsets), ["slot", "part"])
        .select(F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("offset") + F.col("within")).alias("position"))
    )


def even_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into eight shards of near equal bytes."""
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    found = shard(spark.read.parquet(f"{folder}/documents.parquet"), store=work_store(spark, folder))
    return found.select("doc_id", "size", "text_crc32", law, "shard", F.col("position").alias("slot"), grown)
