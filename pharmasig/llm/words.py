"""Vectorised word splitting and hashing over Arrow batches of text.

A word is a run of bytes of a given class in the UTF-8 text. Every class here
contains all bytes from 0x80 up, so letters outside ASCII are never cut. A-Z
count as a-z. Words and word n-grams are known by 64-bit hashes, which do not
depend on the batch, the process or the machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Text bytes worked on at once; the arrays made on the way take about 40 times that.
SLICE_BYTES = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20240607))
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_GRAM_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def byte_class(excluded: str) -> np.ndarray:
    """Membership table of the word bytes: all bytes but the ``excluded`` ASCII ranges."""
    table = np.ones(256, bool)
    for part in excluded.split():
        low, _, high = part.partition("-")
        table[int(low, 16) : int(high or low, 16) + 1] = False
    return table


# Runs between white space, and runs of letters and digits.
BETWEEN_SPACES = byte_class("09-0D 20")
ALPHANUMERIC = byte_class("00-2F 3A-40 5B-60 7B-7F")
LETTERS = byte_class("00-40 5B-60 7B-7F")


class Words(NamedTuple):
    """Words of some texts in order: hash, row of the text, and words per row."""

    hashes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray
    stems: np.ndarray | None = None


def _powers(n: int, cache: dict = {}) -> np.ndarray:
    if len(cache.get("p", ())) < n:
        steps = np.full(max(n, 4096), _STEP, np.uint64)
        steps[0] = 1
        cache["p"] = np.cumprod(steps)
    return cache["p"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offsets of the texts in them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray, stem: int = 0) -> Words:
    """The words of ``texts``; with ``stem``, also hashes of their first ``stem`` bytes."""
    raw, offsets = text_bytes(texts)
    n = len(offsets) - 1
    at = np.flatnonzero(word_bytes[raw])
    if not len(at):
        none = np.zeros(0, np.uint64)
        return Words(none, np.zeros(0, np.int64), np.zeros(n, np.int64), none if stem else None)
    first = np.empty(len(at), bool)
    first[0] = True
    np.not_equal(at[1:], at[:-1] + 1, out=first[1:])
    heads = np.searchsorted(at, offsets[:-1])
    first[heads[heads < len(at)]] = True
    starts = np.flatnonzero(first)
    lengths = np.diff(starts, append=len(at))
    place = np.arange(len(at)) - np.repeat(starts, lengths)
    values = _BYTE_VALUES[raw[at]] * _powers(int(lengths.max()))[place]
    rows = np.searchsorted(offsets, at[starts], side="right") - 1
    stems = mix(np.add.reduceat(np.where(place < stem, values, np.uint64(0)), starts)) if stem else None
    return Words(mix(np.add.reduceat(values, starts)), rows, np.bincount(rows, minlength=n), stems)


def grams(words: Words, n: int, whole: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words and their rows, in order.

    With ``whole``, a text of fewer words than ``n``, but not none, gives one run of all its words.
    """
    h, rows = words.hashes, words.rows
    if len(h) >= n:
        keep = rows[n - 1 :] == rows[: len(h) - n + 1]
        out = np.zeros(len(h) - n + 1, np.uint64)
        for j in range(n):
            out = out * _GRAM_STEP + h[j : len(h) - n + 1 + j]
        out, at = mix(out[keep]), rows[: len(h) - n + 1][keep]
    else:
        out, at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    short = np.flatnonzero((words.counts > 0) & (words.counts < n)) if whole else ()
    if len(short):
        ends = np.cumsum(words.counts)
        extra = np.zeros(len(short), np.uint64)
        for j in range(n - 1):
            has = words.counts[short] > j
            extra[has] = extra[has] * _GRAM_STEP + h[(ends - words.counts)[short[has]] + j]
        out = np.concatenate([out, mix(extra)])
        at = np.concatenate([at, short])
        order = np.argsort(at, kind="stable")
        out, at = out[order], at[order]
    return out, at


def distinct(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each row, ascending within it. ``rows`` must not fall."""
    if not len(values):
        return values, rows
    values = values.copy()
    ends = np.append(np.flatnonzero(rows[1:] != rows[:-1]) + 1, len(rows))
    start = 0
    for end in ends.tolist():
        values[start:end].sort()
        start = end
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[new], rows[new]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose texts hold about ``limit`` bytes, one text at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def lists(values: np.ndarray, rows: np.ndarray, n: int, kind: pa.DataType = pa.int64()) -> pa.ListArray:
    """One list of values for each of ``n`` rows; ``rows`` must not fall."""
    offsets = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
