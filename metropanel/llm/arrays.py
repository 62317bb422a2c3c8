"""Array helpers that run inside Spark tasks: texts as bytes, words, word hashes, key groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at a time; one longer text is taken alone and whole.
#: Arrays over its characters, words or tokens take up to fifty times as much, and a worker
#: keeps the memory of its largest slice.
SLICE_BYTES = 1 << 20

#: Maps A-Z to a-z and leaves every other byte, so UTF-8 sequences stay as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that are not ASCII white space (space, tab, line feed to carriage return).
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of lower-case words: digits, letters and everything beyond ASCII.
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, bytes, row offsets) of runs of whole texts.

    A null text counts as empty. Offsets start at 0 and have one entry more than rows.
    """
    texts = pc.fill_null(column, "").cast(pa.large_binary())
    rows = len(texts)
    if not rows:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, rows + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return start, end and row of every maximal run of bytes for which ``part`` holds."""
    inside = part[data]
    cuts = offsets[:-1][np.diff(offsets) > 0]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[cuts] = inside[cuts]
    ends[:-1] &= ~inside[1:]
    lasts = offsets[1:][np.diff(offsets) > 0] - 1
    ends[lasts] = inside[lasts]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, "right") - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the bytes of each span, read eight at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left = (ends - starts).astype(np.uint64)
    hashes = mix(left + np.uint64(0x9E3779B97F4A7C15))
    live, at = np.arange(len(starts)), starts
    while live.size:
        part = eight[at]
        short = left < 8
        part[short] &= (np.uint64(1) << (left[short] * np.uint64(8))) - np.uint64(1)
        hashes[live] = mix(hashes[live] ^ part)
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - np.uint64(8)
    return hashes


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


def key_groups(batches: Iterator[pa.RecordBatch], keys: list[str], limit: int) -> Iterator[tuple[pa.Table, np.ndarray, bool]]:
    """Cut batches sorted by ``keys`` into tables of whole groups.

    Yields (table, group starts with the row count at the end, more). A group of over
    ``limit`` rows comes in pieces, each a table of its own; all but its last have ``more``
    set. Only the pending group is held in memory.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < 2_000:
            continue
        table = pa.Table.from_batches(held)
        starts = _starts(table, keys)
        last = int(starts[-2])
        if last:
            yield table.slice(0, last), starts[:-1], False
            table = table.slice(last)
        while table.num_rows > limit:
            yield table.slice(0, limit), np.array([0, limit]), True
            table = table.slice(limit)
        held = table.combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, _starts(table, keys), False


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(new), table.num_rows)


def smallest_linked(linked: np.ndarray) -> np.ndarray:
    """Return for each row of a symmetric link matrix the first row that it is connected to."""
    labels = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        new = np.where(linked, labels, len(labels)).min(axis=1)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new
