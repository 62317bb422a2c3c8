"""Alignment of two tokenizers over the same texts: which tokens of one cover which of the other."""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from uuid import uuid4

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metropanel.llm.arrays import hash_spans, mix, ranges, text_slices
from metropanel.llm.workers import ship_library
from metropanel.session import work_dir

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Windows whose alignment a worker remembers; beyond that it starts anew.
REMEMBERED_WINDOWS = 200_000
#: Token pairs whose counts a task holds at a time.
BLOCK_PAIRS = 4_000_000

ALIGNED = "id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, a array<int>, b array<int>, times array<int>"
SCORED = ALIGNED + ", n_best bigint, count_sum bigint"


def _printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the others from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in own]
    return {chr(byte): byte for byte in own} | {chr(0x100 + k): byte for k, byte in enumerate(rest)}


class ByteTokenizer:
    """Byte-level BPE from a vocabulary whose ids are in the order of the merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as source:
            content = json.load(source)
        special = {token["content"] for token in content["added_tokens"]}
        of = _printable_bytes()
        ranks = {bytes(of[c] for c in token): rank for token, rank in content["model"]["vocab"].items() if token not in special}
        self.own = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def encode(self, text: str) -> np.ndarray:
        return self.own.encode_to_numpy(f" {text}")


class PieceTokenizer:
    """A sentencepiece model, which puts a space before each text itself."""

    def __init__(self, path: str):
        self.own = sentencepiece.SentencePieceProcessor(model_file=path)
        self.tokens = [self._bytes(k) for k in range(self.own.get_piece_size())]

    def _bytes(self, k: int) -> bytes:
        piece = self.own.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if self.own.is_byte(k) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> np.ndarray:
        return self.own.encode_as_numpy(text)


def align(a: list[int], b: list[int], a_tokens: list[bytes], b_tokens: list[bytes]) -> tuple[list[str], list[tuple[int, int]]] | None:
    """Return the groups between common token ends, as text, and every pair of tokens that overlap.

    None if the two token lists don't stand for the same bytes. ``ahead`` is by how many bytes
    the current token of ``a`` ends after that of ``b``.
    """
    a_parts, b_parts = [a_tokens[k] for k in a], [b_tokens[k] for k in b]
    if b"".join(a_parts) != b"".join(b_parts):
        return None
    groups, links = [], []
    i = j = a_from = b_from = 0
    ahead = len(a_parts[0]) - len(b_parts[0])
    while True:
        links.append((a[i], b[j]))
        if ahead < 0:
            i += 1
            ahead += len(a_parts[i])
        elif ahead > 0:
            j += 1
            ahead -= len(b_parts[j])
        else:
            i, j = i + 1, j + 1
            if i - a_from == 1 == j - b_from:
                groups.append(f"{a[a_from]}|{b[b_from]}")
            else:
                groups.append(f"{','.join(map(str, a[a_from:i]))}|{','.join(map(str, b[b_from:j]))}")
            if i == len(a):
                return groups, links
            a_from, b_from = i, j
            ahead = len(a_parts[i]) - len(b_parts[j])


class Windows(dict):
    """Number of each window seen, by the ids of its tokens, with all alignments in shared arrays."""

    def __init__(self, a_tokens: list[bytes], b_tokens: list[bytes]):
        self.tokens = a_tokens, b_tokens
        self.forget()

    def forget(self) -> None:
        self.clear()
        # A pair that is looked up for the first time gets the next number.
        self.pairs: defaultdict[tuple[int, int], int] = defaultdict(count().__next__)
        self.groups: list[str] = []
        self.n_groups, self.links, self.first = array("i"), array("i"), array("q", [0])

    def __missing__(self, key: tuple[bytes, bytes]) -> int:
        found = align(*[memoryview(ids).cast("I").tolist() for ids in key], *self.tokens)
        # A window of unequal bytes has no groups, which marks its text.
        groups, links = found or ([], [])
        self.groups.append(";".join(groups))
        self.n_groups.append(len(groups))
        self.links.extend(map(self.pairs.__getitem__, links))
        self.first.append(len(self.links))
        self[key] = number = len(self.groups) - 1
        return number


@lru_cache(maxsize=1)
def _on_worker(byte_file: str, piece_file: str) -> tuple:
    a, b = ByteTokenizer(SparkFiles.get(byte_file)), PieceTokenizer(SparkFiles.get(piece_file))
    sizes = [np.array([len(token) for token in x.tokens]) for x in (a, b)]
    marked = [np.array([token.startswith(b" ") for token in x.tokens]) for x in (a, b)]
    return a, b, sizes, marked, Windows(a.tokens, b.tokens)


def _windows(texts: list[str | None], tools: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokenise some texts, and return the tokens of both kinds for each, and text and number of every window.

    Windows are cut where both tokenizers have a token that begins with a space at one place.
    Texts whose tokens don't have the same bytes have none.
    """
    *both, sizes, marked, seen = tools
    rows = len(texts)
    ids = [[x.encode(text) if text else np.zeros(0, np.uint32) for text in texts] for x in both]
    counts = [np.array([len(own) for own in x]) for x in ids]
    tokens = [np.concatenate(x) for x in ids]
    owner = [np.repeat(np.arange(rows), n) for n in counts]
    lengths = [np.bincount(row, size[own], minlength=rows) for row, size, own in zip(owner, sizes, tokens)]
    good = lengths[0] == lengths[1]
    keep = [good[row] for row in owner]
    tokens, owner = [x[k] for x, k in zip(tokens, keep)], [x[k] for x, k in zip(owner, keep)]
    starts = [np.cumsum(size[own]) - size[own] for size, own in zip(sizes, tokens)]
    firsts = [np.append(True, row[1:] != row[:-1])[: len(row)] for row in owner]
    shared = np.ones(int(lengths[0][good].sum()) + 1, np.uint8)
    for start, first, space, own in zip(starts, firsts, marked, tokens):
        shared[start[first | space[own]]] += 1
    cuts = [np.append(np.flatnonzero(shared[start] == 3), len(start)) for start in starts]
    blobs = [np.ascontiguousarray(own, np.uint32).tobytes() for own in tokens]
    spans = [(4 * cut[:-1], 4 * cut[1:]) for cut in cuts]
    hashes = [hash_spans(np.frombuffer(blob, np.uint8), *span) for blob, span in zip(blobs, spans)]
    _, one, which = np.unique(mix(hashes[0] + np.uint64(1)) ^ hashes[1], return_index=True, return_inverse=True)
    keys = zip(*([blob[a:b] for a, b in zip(span[0][one].tolist(), span[1][one].tolist())] for blob, span in zip(blobs, spans)))
    number = np.fromiter(map(seen.__getitem__, keys), np.int64, len(one))[which]
    row = owner[0][cuts[0][:-1]]
    bad = np.zeros(rows, bool)
    bad[row[np.array(seen.n_groups, np.int64)[number] == 0]] = True
    good &= ~bad
    right = good[row]
    return counts[0] * good, counts[1] * good, row[right], number[right]


def _align(byte_file: str, piece_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = _on_worker(byte_file, piece_file)
        seen: Windows = tools[-1]
        for batch in batches:
            for first, last, _, _ in text_slices(batch.column(1)):
                if len(seen) > REMEMBERED_WINDOWS:
                    seen.forget()
                rows = last - first
                n_a, n_b, row, number = _windows(batch.column(1).slice(first, rows).to_pylist(), tools)
                cuts = np.searchsorted(row, np.arange(rows + 1)).tolist()
                texts = [seen.groups[k] for k in number.tolist()]
                digests = [hashlib.sha256(";".join(texts[a:b]).encode()).hexdigest() if b > a else "" for a, b in zip(cuts, cuts[1:])]
                begins = np.array(seen.first)
                links = begins[number + 1] - begins[number]
                pair = np.array(seen.links, np.int64)[ranges(begins[number], links)]
                linked = np.sort(np.repeat(row, links) << 32 | pair)
                new = np.flatnonzero(np.append(True, linked[1:] != linked[:-1])[: len(linked)])
                times = np.diff(np.append(new, len(linked))).astype(np.int32)
                ids = np.array(list(seen.pairs), np.int32).reshape(-1, 2)[linked[new] & 0xFFFFFFFF]
                offsets = pa.array(np.searchsorted(linked[new] >> 32, np.arange(rows + 1)).astype(np.int32))
                totals = [n_a, n_b, np.bincount(row, np.array(seen.n_groups)[number], rows), np.bincount(row, links, rows)]
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(x))) for x in (ids[:, 0], ids[:, 1], times)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, rows), *(pa.array(x.astype(np.int64)) for x in totals), pa.array(digests), *lists],
                    ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "a", "b", "times"],
                )

    return run


def _score(broadcast: Broadcast):
    """Add to each text what the pairs of one block say about its links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, best = broadcast.value
        for batch in batches:
            a, b, times = (batch.column(k).flatten().to_numpy().astype(np.int64) for k in (6, 7, 8))
            key = a << 32 | b
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            times[keys[at] != key] = 0
            cuts = np.append(0, np.cumsum(batch.column(6).value_lengths().to_numpy()))
            sums = [np.append(0, np.cumsum(values))[cuts] for values in (times * best[at], times * counts[at])]
            before = [batch.column(k).to_numpy() for k in (9, 10)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:9], *(pa.array(x + np.diff(s)) for x, s in zip(before, sums))], batch.schema.names)

    return run


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Return (a, b, n, best): in how many texts each pair is linked, and whether no other b is linked with a in more."""
    found = aligned.select(F.inline(F.arrays_zip("a", "b"))).groupBy("a", "b").agg(F.count("*").alias("n"))
    return found.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("a")))


def align_texts(docs: DataFrame, byte_path: str, piece_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row.

    A space and the text are tokenised by a byte-level BPE vocabulary (a) and a piece model
    (b), without special tokens. Tokens whose bytes overlap are linked, and places where both
    have a token's end cut them into groups. A pair counts once for each text that has it
    linked: n_best is the number of links that no other b of the same a beats in this, and
    count_sum adds the counts of all links. Null and empty texts, and those that the piece
    model changes, have no tokens, and an empty groups_sha256. Repeated rows count and come
    back as often as they are there, an empty table gives an empty one, and no other column
    is read.

    Texts are tokenised once, and their distinct pairs stored. The counts of all pairs, which
    the two vocabularies bound, then pass by the texts in blocks of BLOCK_PAIRS.
    """
    spark = docs.sparkSession
    ship_library(spark)
    for path in (byte_path, piece_path):
        spark.sparkContext.addFile(path)
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.make_valid_utf8(F.col(text_column)).alias("text"))
    target = f"{work_dir(spark)}/alignment-{uuid4().hex}"
    texts.mapInArrow(_align(os.path.basename(byte_path), os.path.basename(piece_path)), ALIGNED).write.parquet(f"{target}/texts")
    aligned = spark.read.parquet(f"{target}/texts")
    pair_counts(aligned).write.parquet(f"{target}/pairs")
    pairs = spark.read.parquet(f"{target}/pairs")
    blocks = -(-pairs.count() // BLOCK_PAIRS)
    scored = aligned.withColumns({"n_best": F.lit(0).cast("bigint"), "count_sum": F.lit(0).cast("bigint")})
    for k in range(blocks):
        table = pairs.where(F.pmod(F.xxhash64("a", "b"), F.lit(blocks)) == k).toArrow()
        keys = table["a"].to_numpy().astype(np.int64) << 32 | table["b"].to_numpy()
        order = np.argsort(keys)
        block = [keys[order], table["n"].to_numpy()[order], table["best"].to_numpy()[order]]
        scored = scored.mapInArrow(_score(spark.sparkContext.broadcast(block)), SCORED)
    return scored.select(F.col("id").alias(id_column), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def align_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokenizers of the folder that the environment variable TOKENIZER_DIR names."""
    of = os.environ["TOKENIZER_DIR"]
    return align_texts(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(of, BYTE_FILE), os.path.join(of, PIECE_FILE))
