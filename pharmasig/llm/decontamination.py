"""Passages of test items found in training documents, by winnowing.

From every window of words, the smallest hash of its short word runs is kept as
the window's fingerprint. Equal windows have equal fingerprints wherever they
stand, so joining the fingerprints of documents and items misses no shared span
as long as a window. Hits are then extended to the whole window and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pharmasig.llm.tables import build_screen, passes, stored
from pharmasig.llm.words import ALPHANUMERIC, Words, grams, slices, split_words

# Words of a fingerprint's run; shorter windows are their own run.
RUN_WORDS = 5

_FOUND = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("mark", pa.int64()), ("passage", pa.int64())])


def _windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of ``length`` words: row, first word in the row, fingerprint, and hash of the whole."""
    whole, rows = grams(words, length, whole=False)
    first = np.cumsum(words.counts) - words.counts
    inside = np.arange(len(whole)) - np.searchsorted(rows, rows)
    run = min(RUN_WORDS, length)
    h = words.hashes
    if not len(whole):
        return rows, inside, whole, whole
    runs, _ = grams(Words(h, np.zeros(len(h), np.int64), np.array([len(h)])), run, whole=False)
    at = first[rows] + inside
    least = runs[at]
    for j in range(1, length - run + 1):
        np.minimum(least, runs[at + j], out=least)
    return rows, inside, least, whole


def _item_windows(items: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"), ALPHANUMERIC)
            for n in range(1, length + 1):
                rows, _, marks, passages = _windows(words, n)
                mine = np.ones(len(rows), bool) if n == length else words.counts[rows] == n
                ids = batch.column("item_id").take(pa.array(rows[mine]))
                yield pa.record_batch({
                    "item_id": ids, "length": pa.array(np.full(len(ids), n)),
                    "mark": pa.array(marks[mine].view(np.int64)), "passage": pa.array(passages[mine].view(np.int64)),
                })

    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(run, "item_id string, length long, mark long, passage long")


def benchmark_overlap(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """What test items and documents share.

    Words are runs of letters and digits, A-Z as a-z. A passage is ``length``
    words in a row of an item's text, or the whole text if it has fewer. Returns a
    row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words that lie
    inside any passage), ``spans`` (first word and end of each passage found) and
    ``items`` (ids of the items found, as sorted strings). Null and empty texts, and
    an empty ``items`` table, give no hits. Items without an id are found but not named.
    Other columns are ignored.
    """
    tests = stored(_item_windows(items, length))
    lengths = sorted(r.length for r in tests.select("length").distinct().collect())  # ``length`` of them at most
    screen = docs.sparkSession.sparkContext.broadcast(build_screen(tests.select("mark")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"), ALPHANUMERIC)
            found = [np.zeros((5, 0), np.int64)]
            for n in lengths:
                rows, start, marks, passages = _windows(words, n)
                at = np.flatnonzero(passes(screen.value, marks))
                found.append(np.stack([rows[at], start[at], np.full(len(at), n), marks[at].view(np.int64), passages[at].view(np.int64)]))
            every = np.concatenate(found, axis=1)
            every = every[:, np.argsort(every[0], kind="stable")]
            offsets = np.searchsorted(every[0], np.arange(batch.num_rows + 1)).astype(np.int32)
            hits = pa.StructArray.from_arrays([pa.array(x) for x in every[1:]], fields=list(_FOUND))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(words.counts, pa.int64()), "found": pa.ListArray.from_arrays(pa.array(offsets), hits)})

    schema = "doc_id long, n_words long, found array<struct<start: long, length: long, mark: long, passage: long>>"
    rows = stored(docs.select("doc_id", "text").mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()))
    passages = tests.groupBy("mark", "passage", "length").agg(F.collect_set("item_id").alias("ids"))
    hits = stored(rows.select("row", F.inline("found")).join(passages, ["mark", "passage", "length"]).select("row", "start", (F.col("start") + F.col("length")).alias("end"), "ids"))
    before = F.max("end").over(Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0))))
    words = hits.withColumn("fresh", fresh).groupBy("row").agg(F.sum("fresh").alias("n_hit"), F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    named = hits.select("row", F.explode("ids").alias("id")).distinct().groupBy("row").agg(F.sort_array(F.collect_list("id")).alias("items"))
    none = F.array().cast("array<struct<start: long, end: long>>")
    return rows.select("row", "doc_id", "n_words").join(words, "row", "left").join(named, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", none).alias("spans"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat a passage of the benchmark, and the items they come from."""
    docs, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_overlap(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
