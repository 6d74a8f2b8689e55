"""Exact duplicates of arriving documents against an archive and each other.

The archive is an immutable snapshot: a table of text digests in buckets, and for
each bucket a static binary fuse filter of little more than a byte a digest. Arriving
digests are grouped among themselves first, then screened by the filters. Only
those that pass meet the exact digests of the archive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pharmasig.llm.tables import stored
from pharmasig.llm.words import mix

# Digests in a bucket, about; one bucket and its filter are in memory at once.
BUCKET_ROWS = 5_000
SEGMENT = 1 << 10


def _places(keys: np.ndarray, seed: int, segments: int) -> np.ndarray:
    """The three slots of each key, in three neighbouring segments."""
    h = mix(keys + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
    base = ((h >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    parts = [(h >> np.uint64(s)) & np.uint64(SEGMENT - 1) for s in (0, 10, 20)]
    return np.stack([(base + np.uint64(j)) * np.uint64(SEGMENT) + p for j, p in enumerate(parts)]).astype(np.int64)


def _prints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys) >> np.uint64(56)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> bytes:
    """A binary fuse filter of distinct 64-bit keys: seed and segments as eight bytes, then a byte a slot.

    Keys that are alone in a slot are peeled off in rounds, and in the reverse
    order each gets the value that makes its three slots add up to its print.
    If some keys never come free, another seed is tried, with more room.
    """
    keys = np.unique(keys)
    for seed in range(1000):
        segments = max(2, int(len(keys) * (1.2 + 0.02 * seed) / SEGMENT) + 1)
        slots = _places(keys, seed, segments)
        size = (segments + 2) * SEGMENT
        degree = np.bincount(slots.ravel(), minlength=size)
        held = np.zeros(size, np.int64)  # sum of the numbers of the keys in a slot
        for row in slots:
            np.add.at(held, row, np.arange(len(keys)))
        rounds, left, free = [], len(keys), np.flatnonzero(degree == 1)
        while len(free):
            who, first = np.unique(held[free], return_index=True)
            rounds.append((who, free[first]))
            left -= len(who)
            gone = slots[:, who]
            np.subtract.at(degree, gone.ravel(), 1)
            np.subtract.at(held, gone.ravel(), np.tile(who, 3))
            free = np.unique(gone[degree[gone] == 1])
        if not left:
            table, prints = np.zeros(size, np.uint8), _prints(keys)
            for who, slot in reversed(rounds):
                table[slot] = 0
                table[slot] = prints[who] ^ np.bitwise_xor.reduce(table[slots[:, who]], axis=0)
            return np.array([seed, segments], np.uint32).tobytes() + table.tobytes()
    raise RuntimeError("no seed gives a filter")


def passes_filter(built: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter: always if it is, in one of 256 cases if not."""
    seed, segments = np.frombuffer(built[:8], np.uint32).tolist()
    table = np.frombuffer(built, np.uint8, offset=8)
    return np.bitwise_xor.reduce(table[_places(keys, seed, segments)], axis=0) == _prints(keys)


def normalised(text: Column) -> Column:
    """``text`` without white space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_sha256`` (of the text without white space) and ``length`` (code points of the text as it is)."""
    return docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"), F.coalesce(F.length("text"), F.lit(0)).alias("length"))


def _groups(digests: DataFrame, buckets: int) -> DataFrame:
    """One row for each digest: its rows, and the one that stays."""
    # Larger length first, then smaller doc_id; a row without doc_id comes last.
    best = F.min(F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("nameless"), "doc_id"))
    key = F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long")
    return digests.groupBy("text_sha256").agg(F.count("*").alias("rows"), best.alias("best")).select("*", key.alias("key"), F.pmod(key, F.lit(buckets)).alias("bucket"))


def snapshot_filters(archive: DataFrame) -> DataFrame:
    """The filter of each bucket of an archive's digests: ``bucket``, ``filter``."""

    def build(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": part["bucket"].iloc[:1], "filter": [build_filter(part["key"].to_numpy().view(np.uint64))]})

    return archive.select("bucket", "key").groupBy("bucket").applyInPandas(build, "bucket long, filter binary")


def screen(arriving: DataFrame, filters: DataFrame) -> DataFrame:
    """The arriving digests that may be in the archive: ``text_sha256``."""

    def run(new: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
        if new.empty or old.empty:
            return new.iloc[:0][["text_sha256"]]
        return new.loc[passes_filter(old["filter"].iloc[0], new["key"].to_numpy().view(np.uint64)), ["text_sha256"]]

    return arriving.select("bucket", "key", "text_sha256").groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(run, "text_sha256 string")


def deduplicate(archive: DataFrame, arriving: DataFrame) -> DataFrame:
    """Every row of both tables with the row that stays of those with its text.

    Texts are equal when they are identical without white space; null counts as
    empty. The row with the longest original text stays, then the one with the
    smallest doc_id; rows without doc_id come last. Returns ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` for each row. Of rows that repeat the
    doc_id that stays, each with the group's longest text is marked kept. Other columns
    are ignored.
    """
    old, new = stored(text_digests(archive)), stored(text_digests(arriving))
    buckets = max(1, old.count() // BUCKET_ROWS)
    snapshot, batch = stored(_groups(old, buckets)), stored(_groups(new, buckets))
    known = screen(batch, snapshot_filters(snapshot))
    # The exact digests decide; what isn't in the archive forms groups of its own.
    seen = batch.join(known, "text_sha256", "left_semi").join(snapshot.select("text_sha256"), "text_sha256", "left_semi")
    seen = stored(seen.select("text_sha256", F.col("rows").alias("more"), F.col("best").alias("other")))
    grown = snapshot.join(seen, "text_sha256", "left").select("text_sha256", (F.col("rows") + F.coalesce("more", F.lit(0))).alias("rows"), F.least("best", "other").alias("best"))
    groups = grown.union(batch.join(seen, "text_sha256", "left_anti").select("text_sha256", "rows", "best"))
    return old.union(new).join(groups, "text_sha256").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("rows").alias("group_size"),
        (F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("length") == -F.col("best.shorter"))).alias("kept"), "text_sha256",
    )
