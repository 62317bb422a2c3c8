"""Licence scan: rare words of known notices lead to the places where their text may stand."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metropanel.llm.arrays import IN_WORD, LOWER, hash_spans, text_slices, words
from metropanel.llm.workers import ship_library

#: Phrases that name a licence wherever their words stand consecutively.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: (label, notice, phrase that must be in it) of common licence notices, as words.
NOTICES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "free of charge"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("apache", "you may not use this file except in compliance with the license", "except in compliance with the license"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "general public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "general public license"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license", "attribution noncommercial"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
]
#: Rarest words of a notice that are looked up, how many must agree on a place, and the share
#: of the notice's words that must stand there.
ANCHORS, AGREEING, MIN_SHARE = 4, 2, 0.8

VOCABULARY = sorted({word for text in [*PHRASES, *(notice for _, notice, _ in NOTICES)] for word in text.split()})
NUMBER = {word: k for k, word in enumerate(VOCABULARY)}
COLUMNS = "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"


def _known_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row and number in VOCABULARY (or -1) of every word."""
    data = LOWER[data]
    starts, ends, row = words(data, offsets, IN_WORD)
    found = hash_spans(data, starts, ends)
    listed = np.frombuffer("".join(VOCABULARY).encode(), np.uint8)
    last = np.cumsum([len(word) for word in VOCABULARY])
    hashes = hash_spans(listed, np.append(0, last[:-1]), last)
    order = np.argsort(hashes)
    at = order[np.minimum(np.searchsorted(hashes[order], found), len(order) - 1)]
    return row, np.where(hashes[at] == found, at, -1)


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(VOCABULARY), np.int64)
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column(0)):
            row, word = _known_words(data, offsets)
            pairs = np.unique(row[word >= 0] * len(VOCABULARY) + word[word >= 0])
            counts += np.bincount(pairs % len(VOCABULARY), minlength=len(VOCABULARY))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["word", "n"])


def document_counts(texts: DataFrame) -> np.ndarray:
    """Return in how many texts each word of VOCABULARY occurs, over all texts."""
    counts = np.zeros(len(VOCABULARY), np.int64)
    for word, n in texts.mapInArrow(_count_documents, "word bigint, n bigint").groupBy("word").agg(F.sum("n")).collect():
        counts[word] = n
    return counts


def places(phrase: list[int], word: np.ndarray, row: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return where all words of a phrase stand consecutively in one text, led by its rarest word."""
    anchor = int(np.argmin(counts[phrase]))
    starts = np.flatnonzero(word == phrase[anchor]) - anchor
    starts = starts[(starts >= 0) & (starts + len(phrase) <= len(word))]
    for k, one in enumerate(phrase):
        starts = starts[word[starts + k] == one]
    return starts[row[starts] == row[starts + len(phrase) - 1]]


def aligned(notice: list[int], word: np.ndarray, row: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, start, share) of places where the rarest words of a notice agree on its start."""
    anchors = np.argsort(counts[notice], kind="stable")[:ANCHORS]
    found = np.concatenate([np.unique(row[at] * (len(word) + 1000) + at - k + 500) for k in anchors for at in [np.flatnonzero(word == notice[k])]])
    found, votes = np.unique(found, return_counts=True)
    found = found[votes >= min(AGREEING, len(anchors))]
    rows, starts = found // (len(word) + 1000), found % (len(word) + 1000) - 500
    share = np.zeros(len(starts))
    for k, one in enumerate(notice):
        at = np.clip(starts + k, 0, max(0, len(word) - 1))
        share += (at == starts + k) & (word[at] == one) & (row[at] == rows)
    return rows, starts, share / len(notice)


def _scan(counts: np.ndarray):
    phrases = [([NUMBER[w] for w in text.split()], label) for text, label in PHRASES.items()]
    notices = [([NUMBER[w] for w in text.split()], label, [NUMBER[w] for w in key.split()]) for label, text, key in NOTICES]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                rows = last - first
                row, word = _known_words(data, offsets)
                n_words = np.bincount(row, minlength=rows)
                before = np.cumsum(n_words) - n_words
                n_base, score = np.zeros(rows, np.int64), np.zeros(rows)
                low, high = np.full(rows, len(word)), np.full(rows, -1)
                base: dict[int, set[str]] = {}
                more: dict[int, set[str]] = {}
                for phrase, label in phrases:
                    starts = places(phrase, word, row, counts)
                    owner = row[starts]
                    np.add.at(n_base, owner, 1)
                    np.minimum.at(low, owner, starts - before[owner])
                    np.maximum.at(high, owner, starts - before[owner])
                    for k in np.unique(owner).tolist():
                        base.setdefault(k, set()).add(label)
                        more.setdefault(k, set()).add(label)
                for notice, label, key in notices:
                    owner, starts, share = aligned(notice, word, row, counts)
                    verified = places(key, word, row, counts)
                    near = np.searchsorted(verified, starts)
                    has_key = np.append(verified, len(word) + len(notice))[near] + len(key) <= starts + len(notice)
                    good = has_key & (share >= MIN_SHARE)
                    np.maximum.at(score, owner[good], share[good])
                    for k in np.unique(owner[good]).tolist():
                        more.setdefault(k, set()).add(label)
                none = n_base == 0
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, rows),
                        pa.array(n_words, pa.int64()),
                        pa.array(n_base),
                        pa.array(low, pa.int64(), mask=none),
                        pa.array(high, pa.int64(), mask=none),
                        pa.array([",".join(sorted(base.get(k, ()))) for k in range(rows)], pa.string()),
                        pa.array([",".join(sorted(more.get(k, ()))) for k in range(rows)], pa.string()),
                        pa.array(score),
                    ],
                    ["id", *(c.split()[0] for c in COLUMNS.split(", "))],
                )

    return run


def scan_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return for every row what licences its text names, and where.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower case. n_base
    counts all places of PHRASES, first_word and last_word are the smallest and largest of
    their starts (null if there is none), and base_labels their labels. labels adds those of
    NOTICES that stand nearly word for word, key phrase included; score is the largest share
    of such a notice's words in place, else 0. A null or empty text has no words and no
    labels. Repeated rows and null ids come back as they are.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    counts = document_counts(texts.select("text"))
    return texts.mapInArrow(_scan(counts), f"id bigint, {COLUMNS}").withColumnRenamed("id", id_column)


def scan_licences_job(spark: SparkSession, folder: str) -> DataFrame:
    return scan_licences(spark.read.parquet(f"{folder}/documents.parquet"))
