"""Byte-level BPE: texts to token ids and back, from a published rank file."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metropanel.llm.arrays import hash_spans, ranges, text_slices
from metropanel.llm.workers import ship_library

RANK_FILE = "byte_bpe_50k.tiktoken"

#: Pieces whose ids a worker remembers from task to task; beyond that it starts anew.
REMEMBERED_PIECES = 500_000

#: Pieces of up to so many bytes are merged in a plain list, which is faster than a heap for them.
SHORT_PIECE = 100
#: Stands for the rank of two neighbours that don't join.
NO_RANK = 1 << 31

# What a character is to the split pattern
#   's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
# LAST_*: white space before a character that is none; SHORT and LONG: an apostrophe
# before the letters of a contraction, of one and of two letters.
LETTER, NUMBER, OTHER, LAST_SPACE, LAST_WHITE, WHITE, SHORT, LONG = range(8)
# What the characters so far leave open. CLOSED: nothing, so the next one begins a piece.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, IN_WHITE, ONE_LETTER, TWO_LETTERS = range(8)
BLOCK = 256


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Return next state and "begins a piece" for 8 * character + state.

    Characters 8 to 15 are 0 to 7 as the first of a text, where the state doesn't count.
    """
    after = {
        LETTER: [IN_LETTERS] * 6 + [CLOSED, ONE_LETTER],
        NUMBER: [IN_NUMBERS] * 8,
        OTHER: [IN_OTHERS] * 8,
        LAST_SPACE: [AFTER_SPACE] * 8,
        LAST_WHITE: [CLOSED] * 8,
        WHITE: [IN_WHITE] * 8,
        SHORT: [IN_OTHERS if s in (IN_OTHERS, AFTER_SPACE) else ONE_LETTER for s in range(8)],
        LONG: [IN_OTHERS if s in (IN_OTHERS, AFTER_SPACE) else TWO_LETTERS for s in range(8)],
    }
    joins = {
        LETTER: {IN_LETTERS, AFTER_SPACE, ONE_LETTER, TWO_LETTERS},
        NUMBER: {IN_NUMBERS, AFTER_SPACE},
        WHITE: {IN_WHITE},
        LAST_SPACE: set(),
        LAST_WHITE: set(),
    }
    step = np.array([after[c] for c in range(8)], np.uint8)
    begins = np.array([[s not in joins.get(c, {IN_OTHERS, AFTER_SPACE}) for s in range(8)] for c in range(8)])
    first = np.repeat(step[:, CLOSED], 8).reshape(8, 8)
    return np.concatenate([step, first]).ravel(), np.concatenate([begins, np.ones((8, 8), bool)]).ravel()


STEP, BEGINS = _automaton()


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Return LETTER, NUMBER, WHITE or OTHER for every code point.

    The tokeniser's library says which characters each class of the split pattern matches, as
    other libraries may go by another version of Unicode.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (WHITE, r"\s")):
        own = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks={bytes([k]): k for k in range(256)}, special_tokens={})
        found = own.decode_bytes(own.encode_ordinary(every)).decode()
        classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return classes


def piece_starts(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Return where the pieces of the split pattern begin, among the code points of many texts.

    ``firsts`` are the places where a text begins. Each character is a function from state
    to state; functions compose associatively, so blocks of characters are composed side
    by side, then the blocks with each other, which gives every block its first state.
    """
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    classes = character_classes()[points]
    is_first = np.zeros(n + 3, bool)
    is_first[firsts] = True
    is_first[n:] = True
    white = classes == WHITE
    last = white[:-1] & ~white[1:] & ~is_first[1:n]
    classes[:-1][last] = np.where(points[:-1][last] == 0x20, LAST_SPACE, LAST_WHITE)
    marks = np.flatnonzero(points == ord("'"))
    near = np.append(points, np.zeros(2, points.dtype))
    one, two = near[marks + 1], near[marks + 2]
    same = ~is_first[marks + 1]
    pair = (two == ord("e")) & ((one == ord("r")) | (one == ord("v"))) | (one == ord("l")) & (two == ord("l"))
    classes[marks[same & np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    classes[marks[same & pair & ~is_first[marks + 2]]] = LONG
    classes[is_first[:n]] += 8

    blocks = -(-n // BLOCK)
    rows = np.full(blocks * BLOCK, OTHER, np.uint8)
    rows[:n] = classes
    rows = np.ascontiguousarray(rows.reshape(blocks, BLOCK).T) << 3
    through = np.repeat(np.arange(8, dtype=np.uint8)[:, None], blocks, axis=1)
    for row in rows:
        through = STEP[row + through]
    span = 1
    while span < blocks:
        through[:, span:] = np.take_along_axis(through[:, span:], through[:, :-span], axis=0)
        span *= 2
    state = np.append(np.uint8(CLOSED), through[CLOSED, :-1])
    begins = np.empty(rows.shape, bool)
    for k, row in enumerate(rows):
        at = row + state
        begins[k], state = BEGINS[at], STEP[at]
    return np.flatnonzero(begins.T.ravel()[:n])


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Return the ids of one piece: join the neighbours of lowest rank, leftmost first, until none has one.

    A heap of pairs keeps this at n log n steps for a long piece of n bytes.
    """
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    if n <= SHORT_PIECE:
        return _merge_short(piece, ranks)
    ends, before = list(range(1, n + 1)), list(range(-1, n))
    pairs = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, i, end = heappop(pairs)
        middle = ends[i]
        if not 0 < middle < n or ends[middle] != end:
            continue
        ends[i], ends[middle] = end, -1
        before[end] = i
        left = before[i]
        if left >= 0 and (rank := ranks.get(piece[left:end])) is not None:
            heappush(pairs, (rank, left, end))
        if end < n and (rank := ranks.get(piece[i : ends[end]])) is not None:
            heappush(pairs, (rank, i, ends[end]))
    return [ranks[piece[i:end]] for i, end in enumerate(ends) if end > 0]


def _merge_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    cuts = list(range(len(piece) + 1))
    joined = [ranks.get(piece[i : i + 2], NO_RANK) for i in range(len(piece) - 1)]
    while joined and (lowest := min(joined)) != NO_RANK:
        i = joined.index(lowest)
        del cuts[i + 1], joined[i]
        if i:
            joined[i - 1] = ranks.get(piece[cuts[i - 1] : cuts[i + 1]], NO_RANK)
        if i < len(joined):
            joined[i] = ranks.get(piece[cuts[i] : cuts[i + 2]], NO_RANK)
    return [ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: on each line a token in base64, a space and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Pieces(dict):
    """Number of each piece seen, with the ids of all of them in one array."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.ids, self.first = array("i"), array("q", [0])

    def __missing__(self, piece: bytes) -> int:
        self.ids.extend(merge_pairs(piece, self.ranks))
        self.first.append(len(self.ids))
        self[piece] = number = len(self.first) - 2
        return number


@lru_cache(maxsize=2)
def _ranks_on_worker(name: str) -> dict[bytes, int]:
    return read_ranks(SparkFiles.get(name))


@lru_cache(maxsize=1)
def _pieces_on_worker(name: str) -> Pieces:
    return Pieces(_ranks_on_worker(name))


@lru_cache(maxsize=2)
def _bytes_on_worker(name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes in one array, with first byte and length by id."""
    ranks = _ranks_on_worker(name)
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    firsts = np.zeros_like(lengths)
    at = 0
    for token, rank in ranks.items():
        firsts[rank], lengths[rank] = at, len(token)
        at += len(token)
    return np.frombuffer(b"".join(ranks), np.uint8), firsts, lengths


def _ship(spark: SparkSession, rank_path: str) -> str:
    """Send the rank file to every executor; return the name it has there."""
    ship_library(spark)
    spark.sparkContext.addFile(rank_path)
    return os.path.basename(rank_path)


def _encoded(texts: pa.Array, pieces: Pieces, lengths: np.ndarray) -> Iterator[tuple[int, int, pa.Array, pa.Array]]:
    for first, last, data, offsets in text_slices(texts):
        if len(pieces) > REMEMBERED_PIECES:
            pieces.__init__(pieces.ranks)
            pieces.clear()
        blob = data.tobytes()
        if blob.isascii():
            at_byte, points = None, data
        else:
            points = np.frombuffer(blob.decode().encode("utf-32-le"), np.uint32)
            at_byte = np.flatnonzero((data & 0xC0) != 0x80)
        firsts = offsets[:-1][np.diff(offsets) > 0]
        starts = piece_starts(points, firsts if at_byte is None else np.searchsorted(at_byte, firsts))
        starts = starts if at_byte is None else at_byte[starts]
        stops = np.append(starts[1:], len(blob))[: len(starts)]
        # Equal pieces are found by a 64-bit hash within the slice, and each is looked up once.
        _, one, which = np.unique(hash_spans(data, starts, stops), return_index=True, return_inverse=True)
        spans = map(slice, starts[one].tolist(), stops[one].tolist())
        seen = np.fromiter(map(pieces.__getitem__, map(blob.__getitem__, spans)), np.int64, len(one))[which]
        ends_of = np.array(pieces.first)
        sizes = ends_of[seen + 1] - ends_of[seen]
        ids = np.array(pieces.ids, np.int32)[ranges(ends_of[seen], sizes)]
        rows = np.append(0, np.cumsum(sizes))[np.searchsorted(starts, offsets)].astype(np.int32)
        ends = np.cumsum(lengths[ids]) - np.repeat(offsets[:-1], np.diff(rows))
        yield first, last, pa.ListArray.from_arrays(rows, ids), pa.ListArray.from_arrays(rows, ends.astype(np.int32))


def encode(docs: DataFrame, rank_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (id, ids, ends): each whole text's token ids, and the byte at which each token ends.

    Every match of the split pattern is merged by itself and there are no special tokens.
    A null or empty text has no tokens; bytes that aren't UTF-8 count as U+FFFD. One row
    comes back for each row, repeated ones too; no other column is read. Memory follows
    ``REMEMBERED_PIECES`` and the longest text.
    """
    name = _ship(docs.sparkSession, rank_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces_on_worker(name)
        lengths = _bytes_on_worker(name)[2]
        for batch in batches:
            for first, last, ids, ends in _encoded(batch.column(1), pieces, lengths):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), ids, ends], ["id", "ids", "ends"])

    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.make_valid_utf8(text_column).alias("text"))
    return texts.mapInArrow(run, "id bigint, ids array<int>, ends array<int>").withColumnRenamed("id", id_column)


def decode(tokens: DataFrame, rank_path: str, keep: list[str]) -> DataFrame:
    """Return the columns ``keep`` and ``decoded``, the bytes that ``ids`` and ``ends`` stand for.

    Each token's bytes go to the place where ``ends`` has them. Null or empty ids give no bytes.
    """
    name = _ship(tokens.sparkSession, rank_path)
    schema = tokens.select(*keep).schema.add("decoded", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, firsts, lengths = _bytes_on_worker(name)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids, ends = part.column(part.num_columns - 2), part.column(part.num_columns - 1)
                tokens_in = ids.flatten().to_numpy()
                sizes = lengths[tokens_in]
                counts = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
                last_ends = np.append(0, ends.flatten().to_numpy())[counts[1:]] * (np.diff(counts) > 0)
                offsets = np.append(0, np.cumsum(last_ends))
                places = ends.flatten().to_numpy() - sizes + np.repeat(offsets[:-1], np.diff(counts))
                data = np.zeros(int(offsets[-1]), np.uint8)
                data[ranges(places, sizes)] = table[ranges(firsts[tokens_in], sizes)]
                decoded = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], decoded], schema.names)

    return tokens.select(*keep, "ids", "ends").mapInArrow(run, schema)


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Encode and decode every text; return token counts and digests of the ids and the decoded bytes."""
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    tokens = encode(docs, rank_path).select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), "ids", "ends")
    return decode(tokens, rank_path, ["doc_id", "n_tokens", "ids_sha256"]).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def default_ranks() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), default_ranks())
