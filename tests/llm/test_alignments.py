import hashlib
import os
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from metropanel.llm import alignments
from tests.llm.rows import documents, odd_rows, prose

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, name) for name in (alignments.BYTE_FILE, alignments.PIECE_FILE)]


def plain(texts: list[str | None]) -> list[tuple]:
    """Align by comparing the byte ranges of all tokens, with the published tokenizers."""
    a_own, b_own = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a_own.encode_special_tokens = True
    of = alignments._printable_bytes()
    found = []
    for text in texts:
        a = a_own.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_own.encode(text) if text else []
        parts = [[bytes(of[c] for c in a_own.id_to_token(k)) for k in a], []]
        for k in b:
            piece = b_own.id_to_piece(k)
            parts[1].append(bytes([int(piece[3:5], 16)]) if b_own.is_byte(k) else piece.replace("▁", " ").encode())
        if not text or any(b"".join(x) != f" {text}".encode() for x in parts):
            found.append(([], [], "", []))
            continue
        ends = [[sum(map(len, x[: k + 1])) for k in range(len(x))] for x in parts]
        common = sorted(set(ends[0]) & set(ends[1]))
        groups, links, low = [], [], 0
        for high in common:
            own = [[(e - len(t), e, i) for i, t, e in zip(ids, x, end) if low < e <= high] for ids, x, end in zip((a, b), parts, ends)]
            groups.append("|".join(",".join(str(i) for *_, i in x) for x in own))
            links += [(i, j) for s, e, i in own[0] for t, f, j in own[1] if s < f and t < e]
            low = high
        found.append((a, b, ";".join(groups), links))
    return found


def noise(count: int) -> list[str]:
    pick = random.Random(9)
    parts = ["'s", " ", "  ", "\n", "a", "the", " of", "é", "7", "½", ".", "漢字", "\x00", " ", "😀", "<s>", "<|endoftext|>", "ation", "▁"]
    weights = [4] * (len(parts) - 1) + [0.1]
    return ["".join(pick.choices(parts, weights, k=pick.randrange(1, 60))) for _ in range(count)]


def test_alignment_equals_a_comparison_of_all_byte_ranges(spark, monkeypatch):
    rows = odd_rows() + list(enumerate(noise(150) + prose(5, 30) + ["a▁b", "the the the"], 1000))
    expected = plain([text for _, text in rows])
    counts = Counter(pair for *_, links in expected for pair in set(links))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    want = Counter(
        (
            key, len(a), len(b), groups.count(";") + 1 if groups else 0, len(links), sum(counts[x] == highest[x[0]] for x in links),
            sum(counts[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )
        for (key, _), (a, b, groups, links) in zip(rows, expected)
    )
    for block in (alignments.BLOCK_PAIRS, 100):
        monkeypatch.setattr(alignments, "BLOCK_PAIRS", block)
        assert Counter(map(tuple, alignments.align_texts(documents(spark, rows), *PATHS).collect())) == want


def test_very_long_texts_and_no_rows(spark):
    rows = [(1, " " * 300_000 + "x"), (2, "漢" * 100_000), (3, "word " * 200_000)]
    found = {row.doc_id: row for row in alignments.align_texts(documents(spark, rows), *PATHS).collect()}
    assert all(found[key].n_links >= found[key].n_a > 0 for key in found)
    assert alignments.align_texts(documents(spark, []), *PATHS).count() == 0


def test_memory_follows_a_slice_and_not_the_batch(monkeypatch):
    monkeypatch.setattr(alignments.SparkFiles, "get", lambda name: os.path.join(FOLDER, name))
    run = alignments._align(alignments.BYTE_FILE, alignments.PIECE_FILE)
    alignments._on_worker(alignments.BYTE_FILE, alignments.PIECE_FILE)
    batch = pa.RecordBatch.from_arrays([pa.array(range(8_000)), pa.array(["to be or not to be " * 50] * 8_000)], ["id", "text"])
    tracemalloc.start()
    rows = sum(part.num_rows for part in run(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 8_000
    assert peak < 120 << 20
