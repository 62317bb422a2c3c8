"""Quality scores from two views of a document that teach each other."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metropanel.llm.arrays import LOWER, NOT_SPACE, hash_spans, mix, text_slices, words
from metropanel.llm.components import checkpoint
from metropanel.llm.workers import ship_library

#: Labelled rows on which the classifiers are fitted at most. Unlabelled ones have no bound.
MAX_LABELLED = 20_000
#: With fewer labels of a class in either half, all of them serve every purpose, and weights are
#: held closer to 0.
FEW_LABELS = 8
#: Rounds in which the views exchange labels, and the log odds from which a view is sure of one.
ROUNDS, SURE = 3, 3.0
#: Buckets by which words, and pairs of words, are counted, and documents that a bucket needs.
BUCKETS, MIN_DOCUMENTS = 1 << 16, 2
#: Documents with a lower score are rejected.
MIN_SCORE = 0.5

#: What the text view measures: how far its words and pairs of words speak for good quality, and
#: shares of its bytes or words.
TEXT_VIEW = ["word_odds", "pair_odds", "upper", "digit", "mark", "pipe", "other", "repeated", "distinct", "ends_in_mark", "long_word", "short_word"]
#: What the page view measures: size, layout and origin.
LANGUAGES, SOURCES = 8, 16
PAGE_VIEW = ["bytes", "words", "lines", "line_bytes", "word_bytes", "spaces", *(f"lang{k}" for k in range(LANGUAGES)), *(f"source{k}" for k in range(SOURCES))]

#: What tells a document from others with its id.
KNOWN = ["id", "lang", "source", "digest"]

KINDS = np.zeros((256, 5), np.float32)
KINDS[65:91, 0] = 1
KINDS[48:58, 1] = 1
KINDS[[*b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{}~"], 2] = 1
KINDS[ord("|"), 3] = 1
KINDS[[*range(0, 9), *range(14, 32), 127], 4] = 1


def buckets(hashes: np.ndarray, row: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (row, bucket) of all words, and of all pairs of neighbours in one text."""
    both = row[1:] == row[:-1]
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])[both]
    return [(row, (hashes % np.uint64(BUCKETS)).astype(np.int64)), (row[1:][both], (pairs % np.uint64(BUCKETS)).astype(np.int64))]


def features(data: np.ndarray, offsets: np.ndarray, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text view and the layout part of the page view, a row for each text.

    ``odds`` has for words and for pairs what each bucket says about quality.
    """
    rows = len(offsets) - 1
    size = np.diff(offsets)
    full = np.maximum(size, 1)
    owner = np.repeat(np.arange(rows), size)
    kinds = [np.bincount(owner[at], minlength=rows) / full for at in (np.flatnonzero(column[data]) for column in KINDS.T)]
    starts, ends, row = words(data, offsets, NOT_SPACE)
    n = np.bincount(row, minlength=rows)
    some = np.maximum(n, 1)
    hashes = hash_spans(LOWER[data], starts, ends)
    share = lambda at: np.bincount(row[at], minlength=rows) / some
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])) + 1
    order = np.lexsort((hashes, row))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (row[order][1:] != row[order][:-1])
    distinct = np.bincount(row[order][new], minlength=rows) / np.sqrt(some)
    length = ends - starts
    said = [np.bincount(at, of[bucket], rows) / np.maximum(1, np.bincount(at, minlength=rows)) for of, (at, bucket) in zip(odds, buckets(hashes, row))]
    text = [*said, *kinds, share(again), np.log1p(distinct), share(KINDS[data[ends - 1], 2] > 0), share(length > 12), share(length < 3)]
    lines = np.bincount(owner[data == 10], minlength=rows) + 1
    inside = np.bincount(row, ends - starts, minlength=rows)
    page = [np.log1p(size), np.log1p(n), np.log1p(lines), np.log1p(size / lines), inside / some, 1 - inside / full]
    return np.stack(text, axis=1), np.stack(page, axis=1)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count in how many texts of each quality every bucket occurs; the last one counts the texts."""
    counts = np.zeros((2, 2, BUCKETS + 1), np.int64)
    for batch in batches:
        quality = batch.column(1).to_numpy().astype(np.int64)
        for first, last, data, offsets in text_slices(batch.column(0)):
            starts, ends, row = words(data, offsets, NOT_SPACE)
            for kind, (at, bucket) in enumerate(buckets(hash_spans(LOWER[data], starts, ends), row)):
                found = np.unique(at * BUCKETS + bucket)
                np.add.at(counts[kind], (quality[first:last][found // BUCKETS], found % BUCKETS), 1)
            counts[:, :, BUCKETS] += np.bincount(quality[first:last], minlength=2)
    place = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(counts.ravel()[place])], ["place", "n"])


def bucket_odds(texts: DataFrame) -> np.ndarray:
    """Return for words and for pairs how each bucket shifts the log odds of good quality, given (text, quality)."""
    counts = np.zeros((2, 2, BUCKETS + 1))
    for place, n in texts.mapInArrow(_count_buckets, "place bigint, n bigint").groupBy("place").agg(F.sum("n")).collect():
        counts.flat[place] = n
    share = (counts[:, :, :-1] + 0.5) / (counts[:, :, -1:] + 1)
    return np.where(counts[:, :, :-1].sum(axis=1) >= MIN_DOCUMENTS, np.log(share[:, 1] / share[:, 0]), 0.0)


def _measure(odds: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = [
                np.array([zlib.crc32((name or "").encode()) % size for name in batch.column(k).to_pylist()], np.int64)
                for k, size in ((1, LANGUAGES), (2, SOURCES))
            ]
            for first, last, data, offsets in text_slices(batch.column(3)):
                text, page = features(data, offsets, odds)
                origin = [np.eye(size)[values[first:last]] for values, size in zip(named, (LANGUAGES, SOURCES))]
                both = np.concatenate([text, page, *origin], axis=1, dtype=np.float32)
                values = pa.FixedSizeListArray.from_arrays(pa.array(both.ravel()), both.shape[1]).cast(pa.list_(pa.float32()))
                filled = pa.array(page[:, 1] > 0)
                known = [batch.column(k).slice(first, last - first) for k in (0, 1, 2, 4)]
                yield pa.RecordBatch.from_arrays([*known, filled, values], [*KNOWN, "filled", "features"])

    return run


def _design(x: np.ndarray, scale: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    return np.concatenate([np.clip((x - scale[0]) / scale[1], -8, 8), np.ones((len(x), 1))], axis=1)


def _newton_sums(x: np.ndarray, y: np.ndarray, weights: np.ndarray, most: bool = False) -> np.ndarray:
    """Slope of the logistic loss and, below it, its curvature, summed over all rows.

    ``most`` gives the most that the curvature can be anywhere, so that a single step can't
    overshoot where weights already tell the classes apart.
    """
    p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
    curvature = np.full(len(x), 0.25) if most else p * (1 - p) + 1e-6
    return np.concatenate([(x.T @ (p - y))[None], (x * curvature[:, None]).T @ x])


def _newton_step(sums: np.ndarray, weights: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(sums[1:] + penalty * np.eye(len(weights)), sums[0] + penalty * weights)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Return logistic regression weights, by Newton's method with an L2 penalty."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        step = _newton_step(_newton_sums(x, y, weights), weights, penalty)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


#: Columns of a design row that each view sees; the last is constant.
VIEWS = [np.append(np.arange(len(TEXT_VIEW)), -1), np.arange(len(TEXT_VIEW), len(TEXT_VIEW) + len(PAGE_VIEW) + 1)]


def _teach(scale: tuple[np.ndarray, np.ndarray], fitted: list[np.ndarray]):
    """Sum up, for each view, the rows of whose label the other view is sure."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(w) + 1, len(w))) for w in fitted]
        rows = np.zeros(2)
        for batch in batches:
            x = _design(batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1), scale)
            odds = [x[:, columns] @ w for columns, w in zip(VIEWS, fitted)]
            for view, told in ((0, odds[1]), (1, odds[0])):
                sure = np.abs(told) > SURE
                sums[view] += _newton_sums(x[sure][:, VIEWS[view]], told[sure] > 0, fitted[view], most=True)
                rows[view] += sure.sum()
        values = np.concatenate([rows, *(part.ravel() for part in sums)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

    return run


def co_train(x: np.ndarray, y: np.ndarray, unlabelled: DataFrame) -> np.ndarray:
    """Fit both views and return the weights of their combination, for ``score_rows``.

    Each view is first fitted on the labels. In every round Spark then goes through all unlabelled
    rows, and each view takes a step that counts the rows of which the other is sure, together as
    much as the labelled ones at most. On held back labels the two views' log odds are
    calibrated and combined.
    """
    few = min((y == 0).sum(), (y == 1).sum()) < FEW_LABELS
    penalty = 3.0 if few else 1.0
    held = np.arange(len(x)) % 2 == 1
    used, held = (held | True, held | True) if few else (~held, held)
    scale = (x.mean(axis=0), x.std(axis=0) + 1e-3)
    design = _design(x, scale)
    fitted = [fit_logistic(design[used][:, columns], y[used], penalty) for columns in VIEWS]
    for _ in range(ROUNDS):
        sums = unlabelled.mapInArrow(_teach(scale, fitted), "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value"))
        values = np.array([row.value for row in sums.orderBy("place").collect()] or np.zeros(2 + sum((len(w) + 1) * len(w) for w in fitted)))
        at = 2
        for view, weights in enumerate(fitted):
            size = (len(weights) + 1) * len(weights)
            taught = values[at : at + size].reshape(-1, len(weights)) * min(1, used.sum() / max(1, values[view]))
            at += size
            own = _newton_sums(design[used][:, VIEWS[view]], y[used], weights, most=True)
            fitted[view] = weights - _newton_step(own + taught, weights, penalty)
    odds = np.stack([np.clip(design[held][:, c] @ w, -12, 12) for c, w in zip(VIEWS, fitted)] + [np.ones(held.sum())], axis=1)
    joint = fit_logistic(odds, y[held], penalty=0.1 if few else 0.01)
    width = x.shape[1] + 1
    return np.stack([np.append(scale[0], 0), np.append(scale[1], 1), *(_spread(w, c, width) for w, c in zip(fitted, VIEWS)), _spread(joint, np.arange(3), width)])


def _spread(weights: np.ndarray, columns: np.ndarray, size: int) -> np.ndarray:
    full = np.zeros(size)
    full[columns] = weights
    return full


def score_rows(x: np.ndarray, model: np.ndarray) -> np.ndarray:
    """Return the probability that each row is of good quality."""
    design = _design(x, (model[0, :-1], model[1, :-1]))
    odds = np.clip(design @ model[2:4].T, -12, 12)
    return 1 / (1 + np.exp(-np.clip(odds @ model[4, :2] + model[4, 2], -30, 30)))


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (id, score, kept) for every row: the probability of good quality, and whether it suffices.

    ``docs`` may have lang and source columns, ``labels`` has the id and a quality of 0 or 1;
    others count as unlabelled. Texts that are null, empty or white space score 0. Without
    any label of one class nothing can be learnt: every text with words then scores 1. Repeated
    rows come back as often as they are there.

    Labels are taken from MAX_LABELLED rows at most, chosen by a hash of the id. Half of them say
    what each word speaks for, the others fit the classifiers. One pass measures every whole text,
    and all unlabelled rows take part in the exchange of labels. Repeated ids share their label.
    """
    return _scored(docs, labels, id_column, text_column).select(F.col("id").alias(id_column), "score", "kept")


def _scored(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return the columns KNOWN, score and kept for every row."""
    ship_library(docs.sparkSession)
    origin = [(F.col(c).cast("string") if c in docs.columns else F.lit(None).cast("string")).alias(c) for c in ("lang", "source")]
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), *origin, F.col(text_column).cast("string").alias("text"), F.xxhash64(text_column).alias("digest"))
    known = "id bigint, lang string, source string, digest bigint"
    graded = labels.where("quality IN (0, 1)").groupBy(F.col(id_column).cast("bigint").alias("id")).agg(F.max("quality").cast("int").alias("quality"))
    order = F.xxhash64("id")
    sample = checkpoint(graded.where("id IS NOT NULL").orderBy(order, "id").limit(MAX_LABELLED).withColumn("part", F.pmod(F.shiftright(order, 7), F.lit(2))))
    known_classes = {row.quality: row["count"] for row in sample.groupBy("quality").count().collect()}
    few = min(known_classes.get(0, 0), known_classes.get(1, 0)) < 2 * FEW_LABELS
    teaching = sample if few else sample.where("part = 0")
    # The sample's bound keeps it small enough to be sent to the texts.
    odds = bucket_odds(rows.join(F.broadcast(teaching), "id").select("text", "quality"))
    measured = checkpoint(rows.mapInArrow(_measure(odds), f"{known}, filled boolean, features array<float>"))
    chosen = sample if few else sample.where("part = 1")
    table = measured.where("filled").join(F.broadcast(chosen), "id").orderBy(order, "features").limit(MAX_LABELLED).select("features", "quality").toArrow()
    x = np.array(table["features"].to_pylist(), float).reshape(-1, len(TEXT_VIEW) + len(PAGE_VIEW))
    y = np.array(table["quality"].to_pylist(), float)
    unlabelled = measured.where("filled").join(graded, "id", "left_anti").select("features")
    model = co_train(x, y, unlabelled) if len(set(y)) == 2 else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filled = batch.column(4).to_numpy(zero_copy_only=False)
            x = batch.column(5).flatten().to_numpy().reshape(len(filled), -1)
            score = np.where(filled, 1.0 if model is None else score_rows(x, model), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(score), pa.array(score >= MIN_SCORE)], [*KNOWN, "score", "kept"])

    return measured.mapInArrow(run, f"{known}, score double, kept boolean")


def without_rejected(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return the rows of ``docs``, with all their columns, whose quality suffices.

    Each row is decided by itself, also where ids are null or repeated.
    """
    kept = _scored(docs, labels, id_column, text_column).where("kept").select(*(F.col(c).alias(f"__{c}") for c in KNOWN)).distinct()
    same = docs[id_column].cast("bigint").eqNullSafe(F.col("__id")) & (F.xxhash64(docs[text_column]) == F.col("__digest"))
    for column in ("lang", "source"):
        if column in docs.columns:
            same &= docs[column].cast("string").eqNullSafe(F.col(f"__{column}"))
    return docs.join(kept, same, "left_semi")


def score_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
