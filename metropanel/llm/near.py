"""Near duplicates: HyperMinHash sketches find candidates, full shingle sets decide."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metropanel.llm.arrays import LOWER, NOT_SPACE, hash_spans, key_groups, mix, ranges, smallest_linked, text_slices, words
from metropanel.llm.components import checkpoint, components
from metropanel.llm.workers import ship_library

SHINGLE_WORDS = 5
#: Registers of a sketch, how many of them a band has at most, and the share of pairs at the
#: threshold that may have no band in common.
REGISTERS, BAND, MISSED = 64, 4, 1e-5
#: Bits of a register for the part after the leading zeros.
MANTISSA = 10
#: Standard deviations that an estimate may lie below the threshold before a pair is given up.
SLACK = 4.5
#: Rows and bytes of text of the blocks in which sets are compared.
BLOCK_ROWS, BLOCK_BYTES = 1000, 8 << 20
#: Members of a large neighbourhood that all its others are compared with first.
PIVOTS = 8

SKETCH = "id bigint, n_shingles bigint, signature binary, registers binary, bytes bigint"


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, hash) of the distinct word shingles of each text, sorted.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text
    of fewer than SHINGLE_WORDS words has one shingle of all its words, one of none has none.
    """
    data = LOWER[data]
    starts, ends, row = words(data, offsets, NOT_SPACE)
    hashes = hash_spans(data, starts, ends)
    counts = np.bincount(row, minlength=len(offsets) - 1)
    width = np.minimum(counts, SHINGLE_WORDS)
    first = np.cumsum(counts) - counts
    n = np.where(counts, counts - width + 1, 0)
    at, row = ranges(first, n), np.repeat(np.arange(len(counts)), n)
    width = width[row]
    found = mix(width.astype(np.uint64))
    for k in range(SHINGLE_WORDS):
        live = width > k
        found[live] = mix(found[live] * np.uint64(3) + hashes[at[live] + k])
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
    return row[new], found[new]


def _donors() -> np.ndarray:
    """For each register the others in a fixed random order."""
    return np.stack([np.random.default_rng(k).permutation(REGISTERS) for k in range(REGISTERS)])


def sketches(row: np.ndarray, found: np.ndarray, rows: int) -> np.ndarray:
    """Return a HyperMinHash sketch for each row: REGISTERS values of 16 bits.

    A hash names a register, and the smallest of its hashes is kept as the count of its
    leading zeros with the MANTISSA bits that follow. A register without a hash copies
    another one, the same for all texts, so small sets can be banded too.
    """
    spread = mix(found ^ np.uint64(0x5851F42D4C957F2D))
    least = np.full(rows * REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, row * REGISTERS + (spread % np.uint64(REGISTERS)).astype(np.int64), spread >> np.uint64(6))
    least = least.reshape(rows, REGISTERS)
    empty = least == np.iinfo(np.uint64).max
    # A double's exponent counts the leading zeros, and its fraction starts after the first one.
    bits = (least + np.uint64(1)).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA)
    registers = (bits & np.uint64(0xFFFF)).astype(np.uint16)
    donors = _donors()
    holes, at = np.nonzero(empty & ~empty.all(axis=1, keepdims=True))
    for k in range(REGISTERS):
        if not holes.size:
            break
        donor = donors[at, k]
        full = ~empty[holes, donor]
        registers[holes[full], at[full]] = registers[holes[full], donor[full]]
        holes, at = holes[~full], at[~full]
    return registers


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column(1)):
            rows = last - first
            row, found = shingles(data, offsets)
            n = np.bincount(row, minlength=rows)
            both = np.zeros((rows, 2), np.uint64)
            cuts = (np.cumsum(n) - n)[n > 0]
            if cuts.size:
                both[n > 0, 0] = np.add.reduceat(found, cuts)
                both[n > 0, 1] = np.add.reduceat(mix(found + np.uint64(1)), cuts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, rows),
                    pa.array(n, pa.int64()),
                    _binary(both),
                    _binary(sketches(row, found, rows)),
                    pa.array(np.diff(offsets), pa.int64()),
                ],
                ["id", "n_shingles", "signature", "registers", "bytes"],
            )


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of an array."""
    size = rows.shape[1] * rows.itemsize
    offsets = np.arange(0, (len(rows) + 1) * size, size, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def band_size(threshold: float) -> int:
    """Return how many registers a band has, so that nearly all pairs at the threshold share one."""
    return next((size for size in range(BAND, 1, -1) if (1 - threshold**size) ** (REGISTERS // size) <= MISSED), 1)


def estimate(same: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Return the Jaccard similarity of sets of n and m members that share ``same`` registers.

    Registers that are equal by chance are taken off: about 0.17 * 2^(1 - MANTISSA) of them
    for sets of one size, fewer for others.
    """
    ratio = n / m
    chance = 0.169919 * 2.0 ** (1 - MANTISSA) * 4 * ratio / (1 + ratio) ** 2
    return np.maximum(0, (same / REGISTERS - chance) / (1 - chance))


def _candidates(threshold: float):
    """Join the members of each bucket whose estimate lets them be similar, by n - 1 pairs at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot = None
        for table, starts, more in key_groups(batches, ["band", "key"], BLOCK_ROWS):
            ids = table["id"].to_numpy()
            n = table["n_shingles"].to_numpy().astype(float)
            registers = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
            nodes, near = [], []
            if more or hot is not None:
                # A bucket of many blocks counts as one neighbourhood; full sets decide about it later.
                hot = ids[0] if hot is None else hot
                nodes.append(ids[: starts[1]])
                near.append(np.full(starts[1], hot))
                starts = starts[1:]
                hot = hot if more else None
            sizes = np.diff(starts)
            pairs = starts[:-1][sizes == 2]
            same = (registers[pairs] == registers[pairs + 1]).sum(axis=1)
            linked = _may_link(same, n[pairs], n[pairs + 1], threshold)
            nodes.append(ids[pairs[linked]])
            near.append(ids[pairs[linked] + 1])
            for a, b in zip(starts[:-1][sizes > 2], starts[1:][sizes > 2]):
                same = np.zeros((b - a, b - a), np.uint8)
                for column in registers[a:b].T:
                    same += column[:, None] == column
                roots = smallest_linked(_may_link(same, n[a:b, None], n[a:b], threshold))
                nodes.append(ids[a:b])
                near.append(ids[a + roots])
            nodes, near = np.concatenate(nodes), np.concatenate(near)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[nodes != near]), pa.array(near[nodes != near])], ["node", "near"])

    return run


def _may_link(same: np.ndarray, n: np.ndarray, m: np.ndarray, threshold: float) -> np.ndarray:
    spread = np.sqrt(threshold * (1 - threshold) / np.minimum(REGISTERS, np.minimum(n, m)))
    fits = np.minimum(n, m) >= threshold * np.maximum(n, m)
    return fits & (estimate(same, n, m) >= threshold - SLACK * spread)


def _confirm(threshold_percent: int):
    """Compare the full sets of each block of texts; return each one's smallest connected one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts, more in key_groups(batches, ["root", "one", "two"], 1 << 30):
            ids = table["id"].to_numpy()
            texts = table["text"].combine_chunks()
            nodes, near = [], []
            for a, b in zip(starts[:-1], starts[1:]):
                order = np.argsort(ids[a:b])
                found = [_sets(texts.slice(a + k, 1)) for k in order]
                linked = 100 * (shared := intersections(found)) >= threshold_percent * _unions(found, shared)
                own = ids[a:b][order]
                roots = smallest_linked(linked)
                nodes.append(own)
                near.append(own[roots])
            nodes, near = np.concatenate(nodes), np.concatenate(near)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[nodes != near]), pa.array(near[nodes != near])], ["node", "near"])

    return run


def _match_pivots(threshold_percent: int):
    """Link the texts of each block with those of its pivots that have enough shingles in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts, _ in key_groups(batches, ["root", "block"], 1 << 30):
            ids, pivot = table["id"].to_numpy(), table["pivot"].to_numpy()
            texts = table["text"].combine_chunks()
            for a, b in zip(starts[:-1], starts[1:]):
                pivots = [(ids[k], _sets(texts.slice(k, 1))) for k in a + np.flatnonzero(pivot[a:b])]
                for first, last, data, offsets in text_slices(texts.slice(a, b - a)):
                    row, found = shingles(data, offsets)
                    n = np.bincount(row, minlength=last - first)
                    for near, members in pivots:
                        at = np.minimum(np.searchsorted(members, found), len(members) - 1)
                        shared = np.bincount(row[members[at] == found], minlength=last - first)
                        linked = 100 * shared >= threshold_percent * (n + len(members) - shared)
                        nodes = ids[a + first : a + last][linked]
                        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(np.full(len(nodes), near))], ["node", "near"])

    return run


def _blocks(which: Column) -> Column:
    """Number of blocks that the chosen members of a group fill."""
    rows, size = F.count(F.when(which, 1)), F.coalesce(F.sum(F.when(which, F.col("bytes"))), F.lit(0))
    return F.ceil(F.greatest(rows / BLOCK_ROWS, size / BLOCK_BYTES)).cast("int")


def _confirmed(texts: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Return links (node, near) that connect all texts of a neighbourhood that real links connect.

    ``members`` has id, root and bytes. A neighbourhood of one block is compared in one task. In a
    larger one every text first meets a few pivots. Texts that these connect need no comparison
    with each other, so the largest such set only meets the blocks of the rest, and those
    meet each other: work grows with the size of the group times that of the rest.
    """
    members = checkpoint(members.join(members.groupBy("root").agg(_blocks(F.lit(True)).alias("blocks")), "root"))
    large = members.where("blocks > 1")
    joined, links = members.withColumn("joined", F.lit(False)), None
    if not large.isEmpty():
        order = Window.partitionBy("root").orderBy(F.xxhash64("id"), "id")
        pivots = large.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PIVOTS)
        dealt = large.select("id", "root", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), F.lit(False).alias("pivot"))
        dealt = dealt.unionByName(pivots.select("id", "root", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("pivot")))
        met = texts.join(dealt, "id").repartition("root", "block").sortWithinPartitions("root", "block")
        links = components(met.mapInArrow(_match_pivots(percent), "node bigint, near bigint"))
        sets = large.join(links.select(F.col("node").alias("id"), F.col("root").alias("set")), "id", "left").select("id", "root", F.coalesce("set", "id").alias("set"))
        largest = sets.groupBy("root", "set").count().groupBy("root").agg(F.max_by("set", F.struct("count", "set")).alias("set"))
        joined = members.join(sets.join(largest, ["root", "set"]).select("id", F.lit(True).alias("joined")), "id", "left").fillna(False, "joined")
        joined = checkpoint(joined)

    sides = joined.groupBy("root").agg(_blocks(~F.col("joined")).alias("rest"), _blocks(F.col("joined")).alias("held")).where("rest > 0")
    block = F.when(F.col("joined"), F.col("rest") + F.pmod(F.xxhash64("id"), F.greatest("held", F.lit(1)))).otherwise(F.pmod(F.xxhash64("id"), "rest"))
    meets = F.explode(F.sequence(F.lit(0), F.when(F.col("joined"), F.col("rest")).otherwise(F.col("rest") + F.col("held")) - 1))
    placed = joined.join(sides, "root").withColumn("block", block.cast("int")).withColumn("other", meets)
    placed = placed.where("rest + held = 1 OR other != block").select("id", "root", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    compared = texts.join(placed, "id").repartition("root", "one", "two").sortWithinPartitions("root", "one", "two")
    found = compared.mapInArrow(_confirm(percent), "node bigint, near bigint")
    return found if links is None else found.unionByName(links.select("node", F.col("root").alias("near")))


def _sets(text: pa.Array) -> np.ndarray:
    return next(shingles(data, offsets)[1] for _, _, data, offsets in text_slices(text))


def _unions(sets: list[np.ndarray], shared: np.ndarray) -> np.ndarray:
    n = np.array([len(s) for s in sets], float)
    return n[:, None] + n - shared


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Return the size of the intersection of every two of some sets."""
    if len(sets) == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), shared], [shared, len(sets[1])]], float)
    members = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(members, kind="stable")
    owner, members = owner[order], members[order]
    new = np.append(True, members[1:] != members[:-1])
    term = np.cumsum(new) - 1
    shared = np.zeros((len(sets), len(sets)))
    columns = 4096
    for first in range(0, int(term[-1]) + 1, columns):
        a, b = np.searchsorted(term, [first, first + columns])
        has = np.zeros((len(sets), columns), np.float32)
        has[owner[a:b], term[a:b] - first] = 1
        shared += has @ has.T
    return shared


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 85) -> DataFrame:
    """Return (id, n_shingles, component_id, kept) for every row.

    Two texts are linked when 100 * |A and B| >= percent * |A or B| for their sets of distinct
    word shingles. component_id is the smallest id that links reach, and kept marks its row. A
    text that is null, empty or only white space is linked with nothing. Ids should be unique;
    rows that repeat an id with one text come back as often as they are there. A row without an
    id joins the component of an equal text and is otherwise alone, with a null component_id.

    Equal sets are first merged into one. Sketches then form neighbourhoods that hold every
    likely link, passing on no more pairs than rows, and full sets are compared within them.
    """
    ship_library(docs.sparkSession)
    threshold = percent / 100
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketched = checkpoint(texts.mapInArrow(_sketch, SKETCH))
    filled = sketched.where("n_shingles > 0")
    sets = checkpoint(filled.where("id IS NOT NULL").groupBy("signature").agg(F.min("id").alias("first"), F.min_by(F.struct("n_shingles", "registers", "bytes"), "id").alias("of")))

    width = band_size(threshold)
    band = F.posexplode(F.array([F.expr(f"substring(registers, {2 * width * k + 1}, {2 * width})") for k in range(REGISTERS // width)])).alias("band", "key")
    buckets = sets.select(F.col("first").alias("id"), "of.*").select("id", "n_shingles", "registers", band)
    buckets = buckets.select("band", F.xxhash64("key").alias("key"), "id", "n_shingles", "registers")
    likely = buckets.repartition("band", "key").sortWithinPartitions("band", "key").mapInArrow(_candidates(threshold), "node bigint, near bigint")
    around = components(likely)

    around = checkpoint(around.unionByName(around.select(F.col("root").alias("node"), "root").distinct()))
    members = around.join(sets.select(F.col("first").alias("node"), F.col("of.bytes").alias("bytes")), "node").withColumnRenamed("node", "id")
    links = components(_confirmed(texts, members, percent))

    roots = sets.select("signature", "first").join(links.withColumnRenamed("node", "first"), "first", "left")
    roots = roots.select("signature", F.coalesce("root", "first").alias("component_id"))
    result = filled.select("id", "n_shingles", "signature").join(roots, "signature", "left").select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    alone = sketched.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return result.unionByName(alone).select(
        F.col("id").alias(id_column), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def without_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 85) -> DataFrame:
    """Return the rows of ``docs``, with all their columns, that are the first of their component.

    Rows without an id take part under a number drawn from their text, so that one of their
    copies stays too. Ids should be unique; rows that repeat one stay or go together.
    """
    drawn = F.xxhash64(F.col(text_column)).bitwiseAND((1 << 62) - 1) + F.lit(1 << 62)
    known = docs.withColumn("__id", F.coalesce(F.col(id_column).cast("bigint"), drawn))
    kept = near_copies(known, "__id", text_column, percent).where("kept").select("__id")
    return known.join(kept, "__id", "left_semi").select(docs.columns)


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
