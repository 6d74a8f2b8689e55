"""Passages that repeat across documents, whole or with some words changed.

Texts share a passage where they share windows of ten words, so every window is known by a
hash and counted, wherever it begins. The least hash of a window's five-word runs
(its MinHash) changes only at every few words and tells first which windows can repeat at all.
Repeated windows make up stretches. Stretches with changed words between them are one passage if
their runs make up enough of all runs. No text is compared with another one, so common
passages cost no more than their length.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmasig.llm.tables import build_screen, passes, settled, stored
from pharmasig.llm.words import ALPHANUMERIC, grams, mix, slices, split_words

RUN_WORDS = 5
# Runs in a window of ten words.
RUNS = 6
# Runs that the other text has at least where this one was changed: those across the place of a word left out.
OTHER_RUNS = RUN_WORDS - 1
# Shares of the texts whose passages are made one after another, so that less of their windows is on disk at once.
SHARES = 4
# Stands for a missing doc_id.
NAMELESS = 2**63 - 1


class Windows(NamedTuple):
    """Windows of some texts in order: row of the text, first word, hash, and mixed least hash of the runs."""

    rows: np.ndarray
    place: np.ndarray
    ids: np.ndarray
    keys: np.ndarray

    def follows(self) -> np.ndarray:
        """Whether each window has one before it in its text."""
        return np.diff(self.rows, prepend=-1) == 0

    def turns(self) -> np.ndarray:
        """Whether each window is the first one of its text or has another key than the one before."""
        return ~self.follows() | (np.diff(self.keys, prepend=np.uint64(0)) != 0)


def _windows(batch: pa.RecordBatch, least_words: int) -> Windows:
    """All windows of the batch's texts of ``least_words`` words or more."""
    words = split_words(batch.column("text"), ALPHANUMERIC)
    runs, rows = grams(words, RUN_WORDS, whole=False)
    last = RUNS - 1
    at = np.flatnonzero((rows[last:] == rows[: max(len(rows) - last, 0)]) & (words.counts[rows[last:]] >= least_words))
    least = runs[at]
    for j in range(1, RUNS):
        least = np.minimum(least, runs[at + j])
    place = at - np.searchsorted(rows, np.arange(batch.num_rows))[rows[at]]
    return Windows(rows[at], place, mix(runs[at] * np.uint64(0x9E3779B97F4A7C15) + runs[at + last]), mix(least))


def _marks(doc_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """A hash of each document's window."""
    return mix(mix(doc_ids.view(np.uint64)) + ids.view(np.uint64))


def _text_starts(found: pa.Table) -> np.ndarray:
    """Whether each row is the first one of its text."""
    doc, version = found.column("doc_id").to_numpy(), found.column("version").to_numpy()
    return np.append(True, (doc[1:] != doc[:-1]) | (version[1:] != version[:-1]))


def _passages(found: pa.Table, percent: int, least_words: int) -> pa.RecordBatch:
    """The passages that repeated windows make up, which come by text and first word."""
    doc, first_doc, place, part, documents = (found.column(name).to_numpy() for name in ("doc_id", "first", "first_word", "id", "documents"))
    text, removed = np.cumsum(_text_starts(found)), first_doc != doc
    # In the first document, too, only the first of equal windows is new.
    new = np.flatnonzero(~removed)
    new = new[np.lexsort((place[new], part[new], text[new]))]
    removed[new[1:]] = (part[new[1:]] == part[new[:-1]]) & (text[new[1:]] == text[new[:-1]])
    order = np.lexsort((place, removed, text))
    doc, first_doc, text, removed, place, part, documents = (x[order] for x in (doc, first_doc, text, removed, place, part, documents))
    other = np.append(True, (text[1:] != text[:-1]) | (removed[1:] != removed[:-1]))
    missing = np.diff(place, prepend=0) - RUNS
    first = np.flatnonzero(other | (missing > 0))
    last = np.append(first[1:], len(place)) - 1
    # Shared runs count for a passage and others against it. Nothing outweighs the step to another text, nor
    # words between stretches that come from different documents: no text has these words in their place.
    gain = (100 - percent) * (place[last] - place[first] + RUNS)
    apart = other[first] | (first_doc[first] != first_doc[first - 1])
    loss = np.where(apart, gain.sum() + 1, percent * (missing[first] + OTHER_RUNS))
    after = np.cumsum(gain - loss)
    before = after - gain
    best = np.maximum.accumulate(after[::-1])
    end = len(first) - 1 - np.searchsorted(best, before)
    # Passages that overlap are one.
    reach = np.maximum.accumulate(end)
    head = np.flatnonzero(np.append(True, np.arange(1, len(first)) > reach[:-1]))
    tail = np.append(head[1:], len(first)) - 1
    begin = first[head]
    n_words = place[last[tail]] + RUNS + RUN_WORDS - 1 - place[begin]
    rows = pa.record_batch({
        "doc_id": pa.array(doc[begin]), "first_word": pa.array(place[begin]), "n_words": pa.array(n_words), "passage": pa.array(part[begin]),
        "documents": pa.array(np.minimum.reduceat(documents, begin)), "removed": pa.array(removed[begin]),
    })
    return rows.filter(pa.array(n_words >= least_words))


@settled
def repeated_passages(docs: DataFrame, percent: int = 80, least_words: int = 20) -> DataFrame:
    """Passages of ``docs`` that other documents have too, or nearly so.

    Returns a row for each: ``doc_id``, ``first_word`` (from 0), ``n_words``, ``passage`` (a number for
    its first ten words), ``documents`` (how many have the least
    common of its parts, seen at every sixth word or closer) and ``removed``, false where its parts occur first (by
    doc_id). Words are runs of letters and digits, A-Z as a-z. A passage is a stretch of words that others
    have too, or several of the same earlier document with changed words between them if the runs of five words that
    others have can be ``percent`` per cent of the union with the other text's. It has
    ``least_words`` in all, ten at least. Fewer than ten words before the first change or after the last may
    be left out. A passage that is new here may overlap one that is not by up to nine words.
    Null, empty and shorter texts have none. Rows without doc_id, and
    rows with the same one, count as one document. Other columns are ignored.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(NAMELESS)).alias("doc_id"), "text")
    # Only if doc_ids repeat, texts need more than these to tell them apart.
    again = bool(docs.groupBy("doc_id").count().filter("count > 1").head(1))
    docs = docs.withColumn("version", F.xxhash64("text") if again else F.lit(0).cast("long"))
    spark = docs.sparkSession

    def window_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            w = _windows(batch, least_words)
            at = np.flatnonzero(w.turns())
            yield pa.record_batch({"key": pa.array(w.keys[at].view(np.int64)), "doc_id": batch.column("doc_id").take(pa.array(w.rows[at]))})

    everywhere = docs.mapInArrow(window_keys, "key long, doc_id long").groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
    likely = spark.sparkContext.broadcast(build_screen(everywhere.filter("a <> b").select("key")))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            w = _windows(batch, least_words)
            at = np.flatnonzero(passes(likely.value, w.keys))
            at = at[np.lexsort((w.ids[at], w.rows[at]))]
            at = at[np.append(True, (np.diff(w.ids[at]) != 0) | (np.diff(w.rows[at]) != 0))[: len(at)]]
            yield pa.record_batch({"id": pa.array(w.ids[at].view(np.int64)), "doc_id": batch.column("doc_id").take(pa.array(w.rows[at]))})

    holders = docs.mapInArrow(suspects, "id long, doc_id long")
    holders = holders.distinct() if again else holders
    counts = stored(holders.groupBy("id").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first")))

    def first_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"key": pa.array(_marks(batch.column("first").to_numpy(), batch.column("id").to_numpy()).view(np.int64))})

    # Windows of one document only, and repeated ones in their first document.
    shared = counts.filter("documents > 1")
    edges = counts.filter("documents = 1").select(F.col("id").alias("key")).union(shared.select("first", "id").mapInArrow(first_marks, "key long"))
    special = spark.sparkContext.broadcast(build_screen(edges))

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The windows that may repeat, but inside of stretches that are not new only so many that no run is left out."""
        for batch in slices(batches):
            w = _windows(batch, least_words)
            may = passes(likely.value, w.keys)
            marks = _marks(batch.column("doc_id").to_numpy()[w.rows], w.ids)
            plain = np.concatenate([[False], may & ~passes(special.value, w.ids) & ~passes(special.value, marks), [False]])
            follows = np.append(w.follows(), False)
            inside = plain[:-2] & plain[1:-1] & plain[2:] & follows[:-1] & follows[1:]
            at = np.flatnonzero(may & (~inside | (w.place % RUNS == 0)))
            rows = pa.array(w.rows[at])
            yield pa.record_batch({
                "id": pa.array(w.ids[at].view(np.int64)), "doc_id": batch.column("doc_id").take(rows),
                "version": batch.column("version").take(rows), "first_word": pa.array(w.place[at], pa.int64()),
            })

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([left, rows]) if left else rows
            # The last text may go on in the next batch.
            cut = int(np.flatnonzero(_text_starts(rows))[-1])
            if cut:
                yield _passages(rows.slice(0, cut), percent, least_words)
            left = rows.slice(cut)
        if left:
            yield _passages(left, percent, least_words)

    def passages(some: DataFrame) -> DataFrame:
        found = some.mapInArrow(outline, "id long, doc_id long, version long, first_word long").join(shared, "id")
        # A text's windows lie together and in order.
        found = found.repartition("doc_id", "version").sortWithinPartitions("doc_id", "version", "first_word")
        return found.mapInArrow(join_up, "doc_id long, first_word long, n_words long, passage long, documents long, removed boolean")

    # Every text is in one share. The windows of a share move twice, and are freed before the next one.
    share = F.pmod(F.xxhash64("doc_id", "version"), F.lit(SHARES))
    every = functools.reduce(DataFrame.union, [stored(passages(docs.filter(share == k))) for k in range(SHARES)])
    return every.withColumn("doc_id", F.nullif("doc_id", F.lit(NAMELESS)))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of some length that documents share with others."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
