"""Small tables for the corpus tests. All texts are made up for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

#: Extra columns carry names that the operators use inside.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, row int, size string, digest int, node int, part string"

ODD_TEXTS = [
    None,
    "",
    "   ",
    "\n\t ",
    "one",
    "It's we'll I'M they'd'the 'sun ''ll",
    "a  b  c　　d \r\n\r\n e   ",
    "Größe 東京 हिन्दी 👩‍👩‍👧 ½ ² Ⅷ ١٢٣",
    "x" * 3000,
    " " * 500 + "end",
    "line\n\nline\n line \nother",
    "!!! --- ??? 12345678901234567890",
]


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    """Documents in two named sources and one without a name."""
    rows = [(key, text, "en", [None, "a", "b"][(key or 0) % 3], len(text or ""), "x", 1, "y", 2, 3, "z") for key, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Odd texts, copies of them under other ids, a row that comes twice, and one without an id."""
    rows = list(enumerate(ODD_TEXTS, 1))
    rows += [(key + 100, text) for key, text in rows[::2]]
    return [*rows, rows[4], (None, "no id here"), (None, "one")]


def prose(count: int, words: int, seed: int = 1) -> list[str]:
    """Random texts over a small vocabulary."""
    pick = random.Random(seed)
    return [" ".join(f"w{pick.randrange(500)}" for _ in range(words)) for _ in range(count)]


def edited(text: str, changes: int, seed: int) -> str:
    """The text with some words replaced."""
    pick, parts = random.Random(seed), text.split(" ")
    for k in range(changes):
        parts[pick.randrange(len(parts))] = f"new{seed}x{k}"
    return " ".join(parts)


def smallest_reachable(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    """The smallest id that links reach from each id."""
    root = {key: key for key in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root
