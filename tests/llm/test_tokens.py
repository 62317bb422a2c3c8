import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import tiktoken

from metropanel.llm import bpe
from tests.llm.rows import documents, odd_rows

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def noise(count: int) -> list[str]:
    """Random strings of characters that the split pattern tells apart."""
    pick = random.Random(3)
    parts = ["'", "s", "t", "re", "ve", "ll", "d", " ", "  ", "\n", " ", "a", "Z", "é", "7", "½", ".", "_", "́", "漢", "\x00", "\x1c", "\x85", "😀"]
    return ["".join(pick.choices(parts, k=pick.randrange(1, 700))) for _ in range(count)]


def test_ids_equal_the_published_tokeniser_and_decode_to_the_text(spark):
    rows = odd_rows() + list(enumerate(noise(300), 1000))
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(bpe.default_ranks()), special_tokens={})
    found = bpe.encode(documents(spark, rows), bpe.default_ranks()).collect()
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(((row.doc_id, row.ids) for row in found), key=key) == sorted(((k, own.encode_ordinary(text or "")) for k, text in rows), key=key)

    digests = bpe.token_digests(documents(spark, rows), bpe.default_ranks()).collect()
    expected = sorted(hashlib.sha256((text or "").encode()).hexdigest() for _, text in rows)
    assert sorted(row.decoded_sha256 for row in digests) == expected


def test_every_code_point_splits_as_in_the_published_tokeniser():
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(bpe.default_ranks()), special_tokens={})
    pieces, sizes = bpe.Pieces(own._mergeable_ranks), np.array([len(token) for token in own.token_byte_values()])
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    for first in range(0, len(points), 100_000):
        texts = [f"{chr(c)} a{chr(c)}'s1{chr(c)}" for c in points[first : first + 100_000]]
        found = [ids for *_, ids, _ in bpe._encoded(pa.array(texts), pieces, sizes)]
        assert pa.chunked_array(found).to_pylist() == own.encode_ordinary_batch(texts)


def test_no_rows_give_no_rows(spark):
    assert bpe.token_digests(documents(spark, []), bpe.default_ranks()).count() == 0


def test_memory_follows_a_slice_and_not_the_batch():
    ranks = bpe.read_ranks(bpe.default_ranks())
    pieces, sizes = bpe.Pieces(ranks), np.ones(len(ranks), np.int64)
    texts = pa.array(["to be or not to be " * 50] * 8_000)
    bpe.character_classes()
    tracemalloc.start()
    rows = sum(last - first for first, last, *_ in bpe._encoded(texts, pieces, sizes))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 8_000
    assert peak < 80 << 20
