"""Mixes of sources: blocks of equal length are drawn until each source has its share."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metropanel.llm.arrays import NOT_SPACE, mix, text_slices, words
from metropanel.llm.components import checkpoint
from metropanel.llm.workers import ship_library

#: Words of a block, and blocks of an output shard.
BLOCK_WORDS, SHARD_BLOCKS = 64, 65_536
#: Weights by the order of the sources' names, repeating.
WEIGHTS = [5, 2, 1]
#: Words of the mix over words of all documents, and times that a source may repeat at most.
GROWTH, MAX_REPEATS = 1.5, 2
#: Parts of a source whose documents are laid out side by side.
PARTS = 256
ROUNDS = 4


def word_counts(docs: DataFrame, id_column: str, source_column: str, text_column: str) -> DataFrame:
    """Return (id, source, digest, size): each row's hash and number of words between ASCII white space."""
    ship_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(3)):
                counts = np.bincount(words(data, offsets, NOT_SPACE)[2], minlength=last - first)
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(counts, pa.int64())], ["id", "source", "digest", "size"])

    named = [F.col(id_column).cast("bigint").alias("id"), F.col(source_column).cast("string").alias("source")]
    texts = docs.select(*named, F.xxhash64(text_column).alias("digest"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, "id bigint, source string, digest bigint, size bigint")


def targets(sized: DataFrame) -> DataFrame:
    """Return (source, source_size, target): how many words the mix is to take from each source.

    Shares follow WEIGHTS in the order of the names, null last. A source stops at MAX_REPEATS
    times its size, and the others share the excess by weight: those that stop are the first
    ones by size over weight, so running sums find where that ends. One row a source is used.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))
    limit = F.col("source_size") * float(MAX_REPEATS)
    limited = sources.withColumn("weight", weight).withColumn("limit", limit).withColumn("at", F.col("limit") / F.col("weight"))
    everything = Window.partitionBy()
    before = Window.orderBy("at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * GROWTH - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = limited.withColumn("level", left / weights)
    open_level = F.max(F.when(F.col("level") <= F.col("at"), F.col("level"))).over(everything)
    return level.withColumn("target", F.least("limit", F.coalesce(open_level, F.col("at")) * F.col("weight"))).select("source", "source_size", "target")


def pack(sized: DataFrame) -> DataFrame:
    """Return (id, source, digest, size, start): where each document begins in its source's row of words.

    Documents are laid out part by part, so a large source takes many tasks.
    """
    parts = sized.withColumn("part", F.pmod(F.xxhash64("id", "size"), F.lit(PARTS)).cast("int"))
    before = [Window.unboundedPreceding, -1]
    sums = parts.groupBy("source", "part").agg(F.sum("size").alias("n"))
    sums = sums.select(
        F.col("source").alias("of"), F.col("part").alias("in"), F.sum("n").over(Window.partitionBy("source").orderBy("part").rowsBetween(*before)).alias("offset")
    )
    own = F.sum("size").over(Window.partitionBy("source", "part").orderBy("id", "digest").rowsBetween(*before))
    placed = parts.withColumn("own", own).join(sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    return placed.select("id", "source", "digest", "size", (F.coalesce("offset", F.lit(0)) + F.coalesce("own", F.lit(0))).alias("start"))


def shuffled(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Send each index below ``size`` to another one, by a permutation that the seed names.

    A Feistel network permutes the next power of four; an index that lands beyond the size
    goes through it again until it doesn't.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    found = index.astype(np.uint64)
    live = np.arange(len(found))
    while live.size:
        left, right = found[live] >> half[live], found[live] & low[live]
        for k in range(ROUNDS):
            left, right = right, left ^ (mix(right + seed[live] + np.uint64(k)) & low[live])
        found[live] = left << half[live] | right
        live = live[found[live] >= size[live].astype(np.uint64)]
    return found.astype(np.int64)


def draw(aims: DataFrame, seed: int = 0) -> DataFrame:
    """Return (shard, position, source, block): the blocks of which each output shard is made.

    Each source has as many slots as its target asks for, at least one, at equal distances over
    all shards from a start that its name gives. So every source meets its target, whatever the
    number of shards. A permutation of a source's blocks turns the numbers of its slots into
    blocks: none comes again before all have come.
    """
    ship_library(aims.sparkSession)
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    total = F.greatest(F.lit(1), F.round(F.col("target") / F.col("source_size") * blocks)).cast("bigint")
    planned = aims.where("source_size > 0").select("source", blocks.alias("blocks"), total.alias("total"))
    shards = max(1, -(-(planned.agg(F.sum("total")).first()[0] or 0) // SHARD_BLOCKS))
    runs = planned.agg(F.sum(F.least("total", F.lit(shards)))).first()[0] or 0
    # Slot k of a source is in shard (k * shards + start) div total.
    start = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(shards))
    few = f"transform(sequence(0L, total - 1), k -> (k * {shards} + start) div total)"
    placed = planned.withColumn("start", start).withColumn("shard", F.explode(F.expr(f"if(total < {shards}, {few}, sequence(0L, {shards - 1}L))")))
    before = [F.expr(f"((shard + {k}) * total - start + {shards - 1}) div {shards}") for k in (0, 1)]
    counted = placed.select(F.col("shard").cast("int").alias("shard"), "source", "blocks", before[0].alias("used"), (before[1] - before[0]).alias("n"))
    position = F.sum("n").over(Window.partitionBy("shard").orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    slots = counted.withColumn("position", position).repartition(max(1, min(runs, 2000)), "shard", "source")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for first in range(0, row["n"], 1 << 16):
                    k = np.arange(first, min(row["n"], first + (1 << 16)))
                    number = row["used"] + k
                    size = np.full(len(k), row["blocks"])
                    key = mix(np.full(len(k), zlib.crc32((row["source"] or "").encode()) + (seed << 32), np.uint64))
                    block = shuffled(number % size, size, key)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(k), row["shard"]), pa.int32()), pa.array(row["position"] + k), pa.array([row["source"]] * len(k), pa.string()), pa.array(block)],
                        ["shard", "position", "source", "block"],
                    )

    return slots.mapInArrow(run, "shard int, position bigint, source string, block bigint")


def mix_sources(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Return the documents as they are used, and the drawn slots.

    The first table has (id, source, digest, size, source_size, target, taken, pieces): pieces lists
    the (first word, words, times) of which the mix takes a document's words. The second is
    that of ``draw``. Texts without words take part with size 0 and no pieces. Rows that repeat
    an id take part each by itself. Reruns give the same mix.
    """
    sized = checkpoint(word_counts(docs, id_column, source_column, text_column))
    aims = checkpoint(targets(sized))
    slots = draw(aims)
    # Spark estimates the drawn blocks by the few runs they come from, and would broadcast them all.
    times = slots.groupBy("source", "block").agg(F.count("*").alias("times")).hint("merge")
    packed = pack(sized).withColumn("row", F.monotonically_increasing_id())
    packed = checkpoint(packed)
    first, last = F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)
    spans = packed.where("size > 0").select("row", "source", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
    spans = spans.join(times.withColumnsRenamed({"source": "of", "block": "drawn"}), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("drawn")))
    begin = F.greatest(F.lit(0), F.col("block") * BLOCK_WORDS - F.col("start"))
    end = F.least(F.col("size"), (F.col("block") + 1) * BLOCK_WORDS - F.col("start"))
    spans = spans.select("row", begin.alias("first"), (end - begin).alias("n"), "times")
    taken = spans.groupBy("row").agg(F.sum(F.col("n") * F.col("times")).alias("taken"), F.sort_array(F.collect_list(F.struct("first", "n", "times"))).alias("pieces"))
    aims = aims.withColumnRenamed("source", "of")
    used = packed.join(taken, "row", "left").join(aims, F.col("source").eqNullSafe(F.col("of")))
    return used.select(F.col("id").alias(id_column), "source", "digest", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "pieces"), slots


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Return the mix as documents: ``docs`` with the words that it takes, in up to MAX_REPEATS rows each.

    The first row of a document has all words that are taken at least once, the second those
    that are taken twice, in their order and with the white space after them; a document that
    isn't taken has no row. A column n_chars follows the text. Rows that repeat an id and its text
    have the same words taken, those of one of them.
    """
    used, _ = mix_sources(docs, id_column, source_column, text_column)
    wanted = used.where("taken > 0").groupBy(F.col(id_column).alias("__id"), F.col("digest").alias("__digest")).agg(F.max("pieces").alias("__pieces"))
    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = schema.names.index(text_column)
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(at)):
                starts, _, row = words(data, offsets, NOT_SPACE)
                begin = np.searchsorted(row, np.arange(last - first + 1))
                origin, texts = [], []
                for k, pieces in enumerate(batch.column(batch.num_columns - 1).slice(first, last - first).to_pylist()):
                    # The first word takes along what stands before it, each word what follows it.
                    cuts = np.append(starts[begin[k] : begin[k + 1]], offsets[k + 1])
                    cuts[0] = offsets[k]
                    for time in range(1, MAX_REPEATS + 1):
                        spans = [data[cuts[p["first"]] : cuts[p["first"] + p["n"]]].tobytes() for p in pieces if p["times"] >= time]
                        if spans:
                            origin.append(first + k)
                            texts.append(b"".join(spans).decode("utf-8", "replace"))
                columns = dict(zip(schema.names, batch.take(pa.array(origin, pa.int64())).columns))
                columns[text_column] = pa.array(texts, pa.string())
                if "n_chars" in columns:
                    columns["n_chars"] = pa.array([len(text) for text in texts], columns["n_chars"].type)
                yield pa.RecordBatch.from_arrays(list(columns.values()), schema.names)

    same = docs[id_column].eqNullSafe(F.col("__id")) & (F.xxhash64(docs[text_column]) == F.col("__digest"))
    return docs.join(wanted, same).drop("__id", "__digest").mapInArrow(run, schema)


def mix_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    used, _ = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return used.select("doc_id", "size", "source_size", "target", "taken")
