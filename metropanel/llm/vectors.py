"""Near-duplicate vectors: balanced binary codes find candidates, the vectors themselves decide."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from metropanel.llm.arrays import key_groups, smallest_linked
from metropanel.llm.components import checkpoint, components, paired_blocks
from metropanel.llm.workers import ship_library

#: Vectors on which the rotations are learnt at most.
MAX_SAMPLE = 20_000
#: Tables of a code, and the bits by which a table is keyed. Bits are balanced by centring, but
#: that widens the angles between vectors with a strong mean, so more codes are added then.
TABLES, BITS = 4, 16
#: Share of pairs at the least cosine that must meet in some table, and the fewest and most codes.
#: Those after the first CENTRED cut through the origin, which finds such pairs wherever they lie.
RECALL, MIN_CODES, CENTRED, MAX_CODES = 0.998, 4, 32, 256
#: Vectors that are compared at a time.
BLOCK_ROWS = 1000
#: Vectors of one length from which codes look for candidates. Those of rarer lengths are all
#: compared with each other; the most common length always has codes.
LEAST_CODED = 10_000


def learn_codes(units: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Return projections (codes, dimensions, TABLES * BITS) and the values (codes, TABLES * BITS) at which their bits change.

    None if even MAX_CODES codes would miss too many pairs.

    Each centred code starts at random and alternates between the nearest binary codes and the
    rotation that fits them best, which keeps the bits balanced. Codes are added until RECALL
    of the sample's vectors meet a neighbour that lies at the least cosine from them.
    """
    random = np.random.default_rng(0)
    size, width = units.shape[1], TABLES * BITS
    middle = units.mean(axis=0)
    aside = random.normal(size=units.shape)
    aside -= (aside * units).sum(axis=1, keepdims=True) * units
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    neighbours = min_cosine * units + np.sqrt(max(0.0, 1 - min_cosine**2)) * aside
    met = np.zeros(len(units), bool)
    turns, cuts = [], []
    while len(turns) < MIN_CODES or met.mean() < RECALL:
        if len(turns) == MAX_CODES:
            return None
        turn = np.concatenate([np.linalg.qr(random.normal(size=(size, size)))[0] for _ in range(-(-width // size))], axis=1)[:, :width]
        cut = np.zeros(width)
        if len(turns) < CENTRED:
            projected, fit = (units - middle) @ turn, np.eye(width)
            for _ in range(20):
                left, _, right = np.linalg.svd(projected.T @ np.where(projected @ fit >= 0, 1.0, -1.0))
                fit = left @ right
            turn = turn @ fit
            cut = middle @ turn
        same = (units @ turn >= cut) == (neighbours @ turn >= cut)
        met |= same.reshape(-1, TABLES, BITS).all(axis=2).any(axis=1)
        turns.append(turn)
        cuts.append(cut)
    return np.stack(turns), np.stack(cuts)


def _units(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _keys(turns: np.ndarray, cuts: np.ndarray):
    powers = 1 << np.arange(BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(batch.column(1)) if batch.num_rows else np.zeros((0, turns.shape[1]))
            bits = np.concatenate([units @ turn >= cut for turn, cut in zip(turns, cuts)], axis=1).reshape(len(units), -1, BITS)
            keys = pa.FixedSizeListArray.from_arrays(pa.array((bits @ powers).astype(np.int32).ravel()), len(turns) * TABLES)
            yield pa.RecordBatch.from_arrays([*batch.columns, keys.cast(pa.list_(pa.int32()))], ["id", "vector", "label", "copies", "keys"])

    return run


def _compare(min_cosine: float, one_length: bool):
    """Count links and connect vectors within each group; a pair counts in its first common table only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts, _ in key_groups(batches, ["label", "at", "key", "one", "two"], 1 << 30):
            ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
            block, blocks = table["block"].to_numpy(), table["blocks"].to_numpy()
            at, one, two = (table[c].to_numpy() for c in ("at", "one", "two"))
            vectors = table["vector"].combine_chunks()
            units = _units(vectors) if one_length else None
            keys = table["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            links, near = np.zeros(len(ids), np.int64), ids.copy()
            for a, b in zip(starts[:-1], starts[1:]):
                if b - a < 2:
                    continue
                own_units = units[a:b] if one_length else _units(vectors.slice(a, b - a))
                linked = own_units @ own_units.T >= min_cosine
                order = np.argsort(ids[a:b])
                near[a:b][order] = ids[a:b][order][smallest_linked(linked[np.ix_(order, order)])]
                np.fill_diagonal(linked, False)
                for earlier in range(at[a]):
                    column = keys[a:b, earlier]
                    linked &= column[:, None] != column
                # With many blocks a block meets itself in several groups; the one with its successor counts.
                own = np.isin((block[a:b] + 1) % blocks[a], [one[a], two[a]])
                linked &= own[:, None] | (block[a:b, None] != block[a:b])
                links[a:b] = linked @ copies[a:b]
            told = (links > 0) | (near != ids)
            yield pa.RecordBatch.from_arrays([pa.array(ids[told]), pa.array(near[told]), pa.array(links[told])], ["node", "near", "links"])

    return run


def _links(keyed: DataFrame, vectors: DataFrame, min_cosine: float, one_length: bool) -> DataFrame:
    """Compare the vectors of each bucket; ``keyed`` says with id, label, at and key which those are."""
    crowds = keyed.groupBy("label", "at", "key").count().where("count > 1")
    crowds = crowds.select("label", "at", "key", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    placed = paired_blocks(keyed.join(crowds, ["label", "at", "key"])).drop("label")
    groups = ["label", "at", "key", "one", "two"]
    compared = placed.join(vectors, "id").repartition(*groups).sortWithinPartitions(*groups)
    return compared.mapInArrow(_compare(min_cosine, one_length), "node bigint, near bigint, links bigint")


def near_vectors(
    vectors: DataFrame, min_cosine: float = 0.98, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> DataFrame:
    """Return (id, n_links, component_id, kept) for every row.

    Two vectors are linked if their labels are equal and not null, their lengths are equal, and
    their cosine, in double precision, is at least ``min_cosine``. component_id is the smallest id
    that links reach. Vectors that are null, empty, zero, or hold null or non-finite numbers are
    linked with nothing. Ids should be unique: rows that repeat one come back as often as they
    are there, with the links of one of them. A row without an id has no links. An empty table
    gives an empty one, and further columns aren't read.

    Equal vectors are merged first. Only ids and keys are shuffled to find tables' buckets;
    vectors go to buckets with company. A large bucket is cut into blocks that tasks compare
    two by two, and each passes on one row a vector, whatever the number of pairs. Where codes
    would miss too many pairs, and among vectors of rare lengths, a length is one bucket.
    """
    ship_library(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.col(label_column).alias("label"))
    # Scaled by the largest component first, so that no square overflows or vanishes.
    top = F.array_max(F.transform("vector", F.abs))
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("vector") > 0)).where(top > 0)
    usable = checkpoint(usable.select("id", F.transform("vector", lambda x: x / top).alias("vector"), "label").dropDuplicates(["id"]))
    merged = usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    merged = checkpoint(merged.select("id", "vector", "label", "copies"))

    lengths = merged.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n")
    common = {row.n for row in [*lengths.limit(1).collect(), *lengths.where(F.col("count") >= LEAST_CODED).collect()]}
    schema = StructType([*merged.schema, StructField("keys", ArrayType(IntegerType()))])
    found, coded_lengths = [], []
    for n in sorted(common):
        own = merged.where(F.size("vector") == n)
        sample = own.orderBy(F.xxhash64("id")).limit(MAX_SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
        if codes := learn_codes(_units(sample), min_cosine):
            coded = checkpoint(own.mapInArrow(_keys(*codes), schema))
            found.append(_links(coded.select("id", "label", F.posexplode("keys").alias("at", "key")), coded, min_cosine, True))
            coded_lengths.append(n)
    rest = merged.where(~F.size("vector").isin(coded_lengths)).withColumn("keys", F.array(F.size("vector")))
    if not rest.isEmpty():
        found.append(_links(rest.select("id", "label", F.posexplode("keys").alias("at", "key")), rest, min_cosine, False))
    if not found:
        return _result(rows, None, id_column)
    links = checkpoint(reduce(DataFrame.unionByName, found))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(links.select("node", "near"))
    known = merged.join(counts.withColumnRenamed("node", "id"), "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left")
    known = known.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("root"))
    return _result(rows, usable.join(known, ["label", "vector"]).select("id", "n_links", "root"), id_column)


def _result(rows: DataFrame, known: DataFrame | None, id_column: str) -> DataFrame:
    ids = rows.select("id")
    if known is None:
        joined = ids.select("id", F.lit(0).cast("bigint").alias("n_links"), F.lit(None).cast("bigint").alias("root"))
    else:
        joined = ids.join(known, "id", "left")
    return joined.select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("root", "id").alias("component_id"),
        F.coalesce(F.col("root") == F.col("id"), F.lit(True)).alias("kept"),
    )


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
