"""Benchmark decontamination: texts are streamed through a suffix automaton of all test items."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metropanel.llm.arrays import IN_WORD, LOWER, hash_spans, text_slices, words
from metropanel.llm.components import checkpoint
from metropanel.llm.workers import ship_library

#: Consecutive words that a text must share with an item, unless the whole item is shorter.
WINDOW = 10
#: Texts of which a larger share of words is hit are dropped as a whole.
MAX_SHARE = 0.5
#: Words of items in one automaton. Larger benchmarks are worked off automaton by automaton,
#: and after every PASSES_AT_ONCE of them the texts are stored.
BLOCK_WORDS, PASSES_AT_ONCE = 250_000, 4

STATE = "id bigint, text string, n_words bigint, hits array<bigint>, items array<string>"


@dataclass
class Automaton:
    """Generalised suffix automaton: a state stands for words that end at the same places of the items."""

    window: int
    steps: list[dict[int, int]] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    lengths: list[int] = field(default_factory=lambda: [0])
    #: For each state the one on its way to the root that holds the last ``window`` words.
    tops: list[int] = field(default_factory=list)
    #: State and length of whole items that are shorter than the window.
    shorts: dict[int, int] = field(default_factory=dict)
    #: Items by the state of their windows.
    owners: dict[int, set[str]] = field(default_factory=dict)

    def _state(self, length: int, steps: dict[int, int], link: int) -> int:
        self.lengths.append(length)
        self.steps.append(steps)
        self.links.append(link)
        return len(self.links) - 1

    def _split(self, state: int, target: int, word: int) -> int:
        """Return the state for just one word more than ``state``, cut off from ``target`` if that has longer ones."""
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        own = self._state(self.lengths[state] + 1, dict(self.steps[target]), self.links[target])
        self.links[target] = own
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = own
            state = self.links[state]
        return own

    def add(self, item: list[int]) -> None:
        last = 0
        for word in item:
            if word in self.steps[last]:
                last = self._split(last, self.steps[last][word], word)
                continue
            new = self._state(self.lengths[last] + 1, {}, 0)
            while last >= 0 and word not in self.steps[last]:
                self.steps[last][word] = new
                last = self.links[last]
            if last >= 0:
                self.links[new] = self._split(last, self.steps[last][word], word)
            last = new

    def finish(self, items: list[list[int]], names: list[str | None]) -> None:
        """Record which items each window belongs to."""
        self.tops = [0] * len(self.links)
        for state in sorted(range(1, len(self.links)), key=self.lengths.__getitem__):
            link = self.links[state]
            self.tops[state] = self.tops[link] if self.lengths[link] >= self.window else state
        for item, name in zip(items, names):
            if 0 < len(item) < self.window:
                state = 0
                for word in item:
                    state = self.steps[state][word]
                self.shorts[state] = len(item)
                self.owners.setdefault(state, set()).add(name)
        for item, name in zip(items, names):
            if len(item) >= self.window:
                for _, _, state in self.windows(item):
                    if state not in self.shorts:
                        self.owners.setdefault(state, set()).add(name)

    def windows(self, text: list[int]) -> Iterator[tuple[int, int, int]]:
        """Yield (first word, word after the last, state) of every window that occurs in ``text``.

        ``state`` and ``length`` follow the longest words ending here that some item has too.
        """
        steps, links, lengths, tops, shorts = self.steps, self.links, self.lengths, self.tops, self.shorts
        state = length = 0
        for end, word in enumerate(text, 1):
            while word not in steps[state] and state:
                state = links[state]
                length = lengths[state]
            if word not in steps[state]:
                continue
            state = steps[state][word]
            length += 1
            if length >= self.window:
                yield end - self.window, end, tops[state]
            if shorts:
                at = state if length == lengths[state] else links[state]
                while at > 0:
                    if at in shorts:
                        yield end - shorts[at], end, at
                    at = links[at]


@dataclass
class Benchmark:
    """An automaton with what finds the parts of a text that are worth streaming."""

    automaton: Automaton
    vocabulary: np.ndarray
    pairs: np.ndarray
    shortest: int


def build(names: list[str | None], items: list[np.ndarray], window: int) -> Benchmark:
    """Build the automaton of some items, given as hashes of their words."""
    vocabulary = np.unique(np.concatenate([*items, np.zeros(0, np.uint64)]))
    numbered = [np.searchsorted(vocabulary, item) for item in items]
    pairs = np.unique(np.concatenate([*(item[:-1] * len(vocabulary) + item[1:] for item in numbered), np.zeros(0, np.int64)]))
    automaton = Automaton(window)
    listed = [item.tolist() for item in numbered]
    for item in listed:
        automaton.add(item)
    automaton.finish(listed, names)
    return Benchmark(automaton, vocabulary, pairs, min([window, *(len(item) for item in items if len(item))]))


def _member(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(known):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at, known[at] == values


def _runs(hashes: np.ndarray, row: np.ndarray, known: Benchmark) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's number, and start and end of runs that the automaton can follow.

    Where a word, or two words in a row, occur in no item, the automaton would start anew.
    """
    number, listed = _member(hashes, known.vocabulary)
    joined = listed[1:] & listed[:-1] & (row[1:] == row[:-1])
    at = np.flatnonzero(joined)
    joined[at] = _member(number[at] * len(known.vocabulary) + number[at + 1], known.pairs)[1]
    starts = np.flatnonzero(listed & ~np.append(False, joined))
    ends = np.flatnonzero(listed & ~np.append(joined, False)) + 1
    long = ends - starts >= known.shortest
    return number, starts[long], ends[long]


def _find(broadcast: Broadcast[Benchmark]):
    """Add to each text's hits and items those of one automaton."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = broadcast.value
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                part = batch.slice(first, last - first)
                lower = LOWER[data]
                starts, ends, row = words(lower, offsets, IN_WORD)
                n = np.bincount(row, minlength=part.num_rows)
                before = np.cumsum(n) - n
                change = np.zeros(len(row) + 1, np.int64)
                hits, items = part.column(3).to_pylist(), part.column(4).to_pylist()
                for k, own in enumerate(hits):
                    np.add.at(change, before[k] + np.array(own[::2], np.int64), 1)
                    np.add.at(change, before[k] + np.array(own[1::2], np.int64), -1)
                number, begins, stops = _runs(hash_spans(lower, starts, ends), row, known)
                for a, b in zip(begins.tolist(), stops.tolist()):
                    owner, states = row[a], set()
                    for one, other, state in known.automaton.windows(number[a:b].tolist()):
                        change[a + one] += 1
                        change[a + other] -= 1
                        states.add(state)
                    if states:
                        found = set(items[owner]).union(*(known.automaton.owners[state] for state in states))
                        items[owner] = sorted(found - {None})
                hit = np.cumsum(change[:-1]) > 0
                edges = np.append(hit, False) != np.append(False, hit)
                # A hit at the end of one text and one at the start of the next are two.
                edge = np.flatnonzero(edges)
                spans = [[] for _ in range(part.num_rows)]
                for a, b in zip(edge[::2].tolist(), edge[1::2].tolist()):
                    for k in range(row[a], row[b - 1] + 1):
                        if n[k]:
                            spans[k] += [max(a, before[k]) - before[k], min(b, before[k] + n[k]) - before[k]]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(n, pa.int64()), pa.array(spans, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
                    ["id", "text", "n_words", "hits", "items"],
                )

    return run


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column(1)):
            lower = LOWER[data]
            starts, ends, row = words(lower, offsets, IN_WORD)
            cuts = np.searchsorted(row, np.arange(last - first + 1)).astype(np.int32)
            hashes = pa.ListArray.from_arrays(cuts, pa.array(hash_spans(lower, starts, ends).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), hashes], ["name", "words"])


def find_leaks(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text"
) -> DataFrame:
    """Return (id, text, n_words, hits, items) for every row of ``docs``.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower case. ``window``
    consecutive words of an item, or all words of a shorter one, are a leak wherever a text has
    them. hits lists first and last + 1 of each run of leaked words, and items the ids of
    the items that they come from. Null and empty texts have no words and no hits; items
    without words are ignored, and one without an id has hits but isn't listed. Rows without an
    id and repeated ones come back as they are, an empty table gives an empty one, and no other
    column is read.

    The items are split into blocks of about BLOCK_WORDS words, each with an automaton of its
    own, so what a task holds has a bound whatever the size of the benchmark.
    """
    spark = docs.sparkSession
    ship_library(spark)
    named = items.select(F.col(item_column).cast("string").alias("name"), F.make_valid_utf8(F.col(item_text_column)).alias("text"))
    hashed = checkpoint(named.mapInArrow(_hash_words, "name string, words array<bigint>").where(F.size("words") > 0))
    blocks = -(-(hashed.agg(F.sum(F.size("words"))).first()[0] or 0) // BLOCK_WORDS)
    none = [F.lit(0).cast("bigint").alias("n_words"), F.array().cast("array<bigint>").alias("hits"), F.array().cast("array<string>").alias("items")]
    found = docs.select(F.col(id_column).cast("bigint").alias("id"), F.make_valid_utf8(F.col(text_column)).alias("text"), *none)
    for k in range(max(1, blocks)):
        block = hashed.where(F.pmod(F.xxhash64("words"), F.lit(max(1, blocks))) == k).toArrow()
        lists = [np.array(own, np.int64).view(np.uint64) for own in block["words"].to_pylist()]
        known = build(block["name"].to_pylist(), lists, window)
        found = found.mapInArrow(_find(spark.sparkContext.broadcast(known)), STATE)
        if k % PASSES_AT_ONCE == PASSES_AT_ONCE - 1:
            found = checkpoint(found)
    return found.withColumnRenamed("id", id_column)


def _hit_words() -> F.Column:
    signed = F.transform("hits", lambda x, k: F.when(k % 2 == 0, -x).otherwise(x))
    return F.aggregate(signed, F.lit(0).cast("bigint"), lambda total, x: total + x)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for k, hits in enumerate(batch.column(2).to_pylist()):
            if hits:
                blob = texts[k].encode()
                starts, ends, _ = words(LOWER[np.frombuffer(blob, np.uint8)], np.array([0, len(blob)]), IN_WORD)
                cuts = [0, *(int(x) for a, b in zip(hits[::2], hits[1::2]) for x in (starts[a], ends[b - 1])), len(blob)]
                texts[k] = b"".join(blob[a:b] for a, b in zip(cuts[::2], cuts[1::2])).decode()
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])


def without_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_share: float = MAX_SHARE, **columns: str) -> DataFrame:
    """Return (id, text) without the leaked spans; texts of which over ``max_share`` of the words are leaked are dropped.

    What stands between the words that stay is kept as it is. See ``find_leaks`` for what
    counts as a leak and for odd rows.
    """
    id_column = columns.get("id_column", "doc_id")
    found = find_leaks(docs, items, window, **columns).where(_hit_words() <= F.lit(max_share) * F.col("n_words"))
    return found.select(F.col(id_column).alias("id"), "text", "hits").mapInArrow(_cut, "id bigint, text string").withColumnRenamed("id", id_column)


def find_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mark the documents that hold passages of the benchmark."""
    found = find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = _hit_words()
    listed = F.sha2(F.concat_ws(",", F.array_sort("items")), 256)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"), listed.alias("items_sha256"), (hit > 0).alias("contaminated")
    )
