import random
import re

from metropanel.llm import leaks
from tests.llm.rows import documents, odd_rows, prose

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split(text: str | None) -> list[str]:
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text: str | None, items: list[tuple], window: int) -> tuple[int, set[int], set[str]]:
    """Try every window of every item at every place."""
    own, hit, found = split(text), set(), set()
    for name, item in items:
        parts = split(item)
        width = min(window, len(parts))
        for k in range(len(parts) - width + 1 if parts else 0):
            for at in range(len(own) - width + 1):
                if own[at : at + width] == parts[k : k + width]:
                    hit |= set(range(at, at + width))
                    found.add(name)
    return len(own), hit, {str(name) for name in found if name is not None}


def cases() -> tuple[list[tuple], list[tuple]]:
    pick = random.Random(6)
    some = lambda n, of=6: " ".join(f"v{pick.randrange(of)}" for _ in range(n))
    items = [(k, some(pick.randrange(1, 30))) for k in range(25)] + [(25, "only one"), (26, "word"), (27, None), (28, " .. "), (None, "no name has this item here"), (3, some(12))]
    items += [(40, items[5][1]), (41, "word")]
    rows = odd_rows() + list(enumerate(prose(20, 60), 200))
    rows += [(300 + k, f"{some(15)}, {(items[k % 25][1] or '').upper()}! {some(20)} Word") for k in range(40)]
    rows += [(400, "no name HAS this, item here"), (401, " ".join(item or "" for _, item in items))]
    return rows, items


def test_hits_equal_a_plain_search(spark, monkeypatch):
    rows, items = cases()
    table = spark.createDataFrame([(*item, "x") for item in items], "item_id bigint, text string, words string")
    for block_words in (leaks.BLOCK_WORDS, 60):
        monkeypatch.setattr(leaks, "BLOCK_WORDS", block_words)
        found = leaks.find_leaks(documents(spark, rows), table, window=4).collect()
        assert len(found) == len(rows)
        texts = {text or "": plain(text, items, 4) for _, text in rows}
        for row in found:
            hits = {k for a, b in zip(row.hits[::2], row.hits[1::2]) for k in range(a, b)}
            assert (row.n_words, hits, set(row["items"])) == texts[row.text or ""], row.text


def test_leaked_spans_are_cut_and_leaked_texts_dropped(spark):
    item = "one two three four five six seven eight nine ten eleven"
    table = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    long = " ".join(f"w{k}" for k in range(50_000))
    rows = [(1, f"Before it, {item.upper()}; after."), (2, f"{long} {item}. End é"), (3, item[4:-7]), (4, None), (5, "")]
    left = {row.doc_id: row.text for row in leaks.without_leaks(documents(spark, rows), table, max_share=0.8).collect()}
    assert left == {1: "Before it, ; after.", 2: f"{long} . End é", 3: item[4:-7], 4: None, 5: ""}
    assert {row.doc_id for row in leaks.without_leaks(documents(spark, rows), table).collect()} == {2, 3, 4, 5}


def test_no_items_and_no_rows(spark):
    table = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert leaks.find_leaks(documents(spark, []), table).count() == 0
    assert leaks.find_leaks(documents(spark, [(1, "a b")]), table.limit(0)).first().hits == []
