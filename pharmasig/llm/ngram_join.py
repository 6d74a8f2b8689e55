"""Documents linked by the Jaccard similarity of their word n-grams.

A grouped prefix join. Each document is the set of its distinct word n-grams,
put in one order for the whole corpus, rare ones first. Two sets can only be
similar enough if their first few n-grams meet, so only those are joined.
Documents with equal sets are one class, and classes with equal prefixes and
sizes are one group; groups are joined and filtered, and only then are their
members compared n-gram by n-gram.

The links are wanted for what they connect. So a first join compares every
group with one leader for each n-gram of its prefix, and a second join looks only
at pairs that the first left in different components. Most of a large set of near copies
costs as many comparisons as it has members, and no link between components is lost. Those
that link with no leader still meet all others of their set. They are compared in blocks,
by counts of n-grams alone, so that only pairs which may link become rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmasig.llm.components import connected_components
from pharmasig.llm.tables import build_screen, discard, passes, settled, stored
from pharmasig.llm.words import BETWEEN_SPACES, distinct, grams, lists, slices, split_words

# Slots of the tables of word and n-gram counts. Their size is fixed: what shares a
# slot is only ordered less well, which costs time but no link.
SLOT_BITS = 18
# N-grams looked through at once for those that repeat.
BLOCK_GRAMS = 1 << 22
# A set's n-grams are counted in parts, by hash. Two sets can share no more than the lesser count in each. Parts are a
# power of two, these at least, and hold eight n-grams at most on average: with more, unlike sets would have like counts.
PARTS = 64
PART_GRAMS = 8
# Groups that share an n-gram are joined as rows if they are this few, else their documents are compared in blocks of about so many.
FEW_GROUPS = 16
BLOCK_DOCS = 64
# Of the n-grams that a document shares with more groups, so many tell where it met another one before.
EARLIER = 8
# Pairs of a block looked at together.
BLOCK_PAIRS = 1 << 14
# Steps of a level for each doubling of a count, and the level of a count of one.
STEPS = 4
ONE = 64


class Levels(NamedTuple):
    """What to expect of an n-gram's count in the corpus, as levels: by its words, and where it repeats more than they tell."""

    words: np.ndarray
    grams: np.ndarray
    total: int


def _slot(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _count_levels(docs: DataFrame, n: int) -> Levels:
    """Levels from the counts of all words, and from the n-grams that repeat within a few million."""
    size = 1 << SLOT_BITS

    def repeats(found: list[np.ndarray]) -> np.ndarray:
        values, counts = np.unique(np.concatenate(found), return_counts=True)
        more = counts > 1
        return np.bincount(_slot(values[more]), counts[more] - 1, size).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting = np.zeros((2, size), np.int64), []
        for batch in slices(batches):
            words = split_words(batch.column("text"), BETWEEN_SPACES)
            total[0] += np.bincount(_slot(words.hashes), minlength=size)
            waiting.append(grams(words, n)[0])
            if sum(map(len, waiting)) >= BLOCK_GRAMS:
                total[1] += repeats(waiting)
                waiting = []
        if waiting:
            total[1] += repeats(waiting)
        blocks = total.reshape(512, -1)
        for k in np.flatnonzero(blocks.any(axis=1)):
            yield pa.record_batch({"block": pa.array([k], pa.int64()), "counts": pa.array([blocks[k].tobytes()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, row in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                sums[k] = sums.get(k, 0) + np.frombuffer(row, np.int64)
        for k, v in sums.items():
            yield pa.record_batch({"block": pa.array([k], pa.int64()), "counts": pa.array([v.tobytes()], pa.binary())})

    parts = docs.select("text").mapInArrow(count, "block long, counts binary")
    out = np.zeros((512, size // 256), np.int64)
    for row in parts.repartition("block").mapInArrow(add, "block long, counts binary").collect():  # 512 rows at most, 4 MB
        out[row.block] = np.frombuffer(row.counts, np.int64)
    words, repeated = out.reshape(2, -1)
    # Most slots hold chance repeats only; what they hold counts for none.
    repeated = np.maximum(repeated - 2 * int(np.median(repeated)), 0)
    levels = [np.round(STEPS * np.log2(x + 1)).astype(np.uint8) for x in (words, repeated)]
    return Levels(*levels, int(STEPS * np.log2(words.sum() + 1)))


def _ordered_sets(texts: pa.Array, n: int, levels: Levels) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text and their rows, those first that are likely rare in the corpus.

    An n-gram is its level in 8 bits, then 56 bits of its hash, so that all texts have them in the same order.
    """
    words = split_words(texts, BETWEEN_SPACES)
    found, rows = grams(words, n)
    level = levels.grams[_slot(found)].astype(np.int64)
    if len(words.hashes) >= n:
        sums = np.append(0, np.cumsum(levels.words[_slot(words.hashes)], dtype=np.int64))
        runs = (sums[n:] - sums[:-n])[words.rows[n - 1 :] == words.rows[: len(words.rows) - n + 1]]
        long = words.counts[rows] >= n
        level[long] = np.maximum(level[long], runs - (n - 1) * levels.total)
    level = np.clip(level + ONE, 0, 255).astype(np.uint64)
    return distinct((level << np.uint64(56)) | (found >> np.uint64(8)), rows)


def _part_counts(found: np.ndarray, rows: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The n-grams in each part of each set; null where one is too large for two bytes."""
    parts = PARTS << np.ceil(np.log2(np.maximum(sizes / (PARTS * PART_GRAMS), 1))).astype(np.int64)
    starts = np.cumsum(parts) - parts
    counts = np.bincount(starts[rows] + (found % parts[rows].astype(np.uint64)).astype(np.int64), minlength=int(parts.sum()))
    large = np.maximum.reduceat(counts, starts) > np.iinfo(np.int16).max
    of_sets = lists(counts.astype(np.int16), np.repeat(np.arange(len(sizes)), parts), len(sizes), pa.int16())
    return pc.if_else(pa.array(large), pa.scalar(None, of_sets.type), of_sets)


def _prefixes(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per row: doc_id, size of its set, a 128-bit digest of the set, n-grams in each part, and the set's prefix."""
    levels = _count_levels(docs, n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, rows = _ordered_sets(batch.column("text"), n, levels)
            ends = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            sizes = np.diff(ends)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(found)])
            squares = np.concatenate([[np.uint64(0)], np.cumsum((found >> np.uint64(7)) * found)])
            take = np.minimum(sizes, sizes - -(-percent * sizes // 100) + 1)
            first = np.arange(len(found)) - ends[rows] < take[rows]
            # The level goes last, as the screens go by the first bits.
            prefix = (found[first] << np.uint64(8)) | (found[first] >> np.uint64(56))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                "d1": pa.array((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)), "d2": pa.array((squares[ends[1:]] - squares[ends[:-1]]).view(np.int64)),
                "counts": _part_counts(found, rows, sizes),
                "prefix": lists(prefix.view(np.int64), rows[first], batch.num_rows),
            })

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, d1 long, d2 long, counts array<short>, prefix array<long>")


def _shared_grams(classes: DataFrame) -> DataFrame:
    """The entries of all prefixes whose n-gram another prefix may have too: ``mark``, ``n_shingles``, ``head``, ``place``, ``gram``."""
    grams_of = classes.select(F.explode("prefix").alias("gram")).groupBy("gram").count().filter("count > 1").select("gram")
    screen = classes.sparkSession.sparkContext.broadcast(build_screen(grams_of))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = batch.column("prefix")
            ends = prefix.offsets.to_numpy()
            found = prefix.values.to_numpy()[ends[0] : ends[-1]]
            rows = np.repeat(np.arange(batch.num_rows), np.diff(ends))
            at = np.flatnonzero(passes(screen.value, found.view(np.uint64)))
            rest = batch.select(["n_shingles", "mark", "head"]).take(pa.array(rows[at]))
            yield pa.record_batch([*rest.columns, pa.array(at - (ends[:-1] - ends[0])[rows[at]]), pa.array(found[at])], [*rest.schema.names, "place", "gram"])

    return classes.select("n_shingles", "mark", "head", "prefix").mapInArrow(run, "n_shingles long, mark long, head long, place long, gram long")


@settled
def _entries(classes: DataFrame) -> DataFrame:
    """The shared n-grams of all groups' prefixes, as ``_shared_grams`` has them, with ``groups`` (that have it) and ``lead``, the first of these."""
    groups = stored(classes.groupBy("n_shingles", "mark").agg(F.min("doc").alias("head"), F.first("prefix").alias("prefix")))
    entries = stored(_shared_grams(groups))
    discard(groups)
    busy = entries.groupBy("gram").agg(F.count("*").alias("groups"), F.min(F.struct("place", "n_shingles", "head", "mark")).alias("lead")).filter("groups > 1")
    return entries.join(busy, "gram")


def _sets(docs: DataFrame, n: int, wanted: DataFrame) -> DataFrame:
    """The whole sets of the documents whose doc_id is in the only column of ``wanted``, and of a few others."""
    screen = docs.sparkSession.sparkContext.broadcast(build_screen(wanted.select(F.xxhash64(wanted.columns[0]))))
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.filter(pa.array(passes(screen.value, batch.column("key").to_numpy().view(np.uint64))))
            if not batch.num_rows:
                continue
            found, rows = distinct(*grams(split_words(batch.column("text"), BETWEEN_SPACES), n))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "grams": lists(found.view(np.int64), rows, batch.num_rows)})

    return docs.mapInArrow(run, "doc_id long, grams array<long>")


@settled
def _linked(pairs: DataFrame, counts: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of documents whose whole sets are similar enough.

    The counts of their parts rule out most others, so that few whole sets are made.
    """
    pairs = stored(pairs)
    size = "aggregate({}, 0L, (s, x) -> s + x)"
    # Of sets with twice the parts, two each are put together. More than twice has only a set too large to link.
    parts = "least(size(counts_a), size(counts_b))"
    half = "transform(slice({0}, 1, {1}), (x, i) -> int(x) + {0}[i + {1}])"
    a, b = (f"case size({c}) when {parts} then cast({c} as array<int>) when 2 * {parts} then {half.format(c, parts)} end" for c in ("counts_a", "counts_b"))
    most = size.format(f"zip_with({a}, {b}, (x, y) -> least(x, y))")
    pairs = pairs.join(counts.select(F.col("doc").alias("a"), F.col("counts").alias("counts_a")), "a")
    pairs = pairs.join(counts.select(F.col("doc").alias("b"), F.col("counts").alias("counts_b")), "b")
    may = f"{100 + percent} * {most} >= {percent} * ({size.format('counts_a')} + {size.format('counts_b')})"
    pairs = stored(pairs.filter(F.coalesce(F.expr(may), F.lit(True))).select("a", "b").distinct())
    # Rows that repeat a document would each meet all repeats of its partner.
    sets = stored(_sets(docs, n, pairs.select("a").union(pairs.select("b"))).distinct())
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    return (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("grams_a")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("grams_b")), "b")
        .filter(100 * common >= percent * (F.size("grams_a") + F.size("grams_b") - common))
        .select("a", "b")
    )


def _block_counts(counts: pa.Array) -> np.ndarray:
    """The n-grams of each set in as many parts as the smallest sets have; without counts, more than any set has."""
    sizes = pc.fill_null(pc.list_value_length(counts), 0).to_numpy(zero_copy_only=False)
    part = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.repeat(np.arange(len(sizes)), sizes) * PARTS + part % PARTS
    out = np.bincount(at, counts.flatten().to_numpy(), len(sizes) * PARTS).astype(np.int32).reshape(-1, PARTS)
    out[sizes == 0] = np.iinfo(np.int32).max // PARTS
    return out


def _pairs_of_blocks(docs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of documents in different components that share an n-gram and whose counts allow a link.

    ``docs`` has a row for each document and n-gram: ``gram``, ``blocks`` (to make of all that have it), ``apart`` (false
    for those of one component), ``doc``, ``part`` (its component), ``n_shingles``, ``place``, ``earlier`` (some of its n-grams
    here that come before this one) and ``counts``. A pair known to share an earlier one is left to that.
    """
    block = F.pmod(F.xxhash64("doc"), "blocks").alias("block")

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        row = F.struct("doc", "part", "n_shingles", "place", "earlier", "counts")
        # Dealt by n-gram first, rows move once for both the blocks and their join.
        return rows.repartition("gram").groupBy("gram", block).agg(F.collect_list(row).alias(name)).select("gram", name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sides = []
            for side in (batch.column("x"), batch.column("y")):
                *numbers, earlier, counts = side.flatten().flatten()
                earlier = earlier.flatten().to_numpy().reshape(-1, EARLIER)
                sides.append((pc.list_value_length(side).to_numpy().astype(np.int64), [v.to_numpy() for v in numbers], earlier, _block_counts(counts)))
            (x_sizes, x, x_earlier, x_counts), (y_sizes, y, y_earlier, y_counts) = sides
            x_starts, y_starts, ends = np.cumsum(x_sizes) - x_sizes, np.cumsum(y_sizes) - y_sizes, np.cumsum(x_sizes * y_sizes)
            for start in range(0, int(ends[-1]), BLOCK_PAIRS):
                pair = np.arange(start, min(start + BLOCK_PAIRS, int(ends[-1])))
                row = np.searchsorted(ends, pair, side="right")
                pair -= (ends - x_sizes * y_sizes)[row]
                i, j = x_starts[row] + pair // y_sizes[row], y_starts[row] + pair % y_sizes[row]
                (doc_x, part_x, n_x, place_x), (doc_y, part_y, n_y, place_y) = ([v[i] for v in x], [v[j] for v in y])
                least = percent * (n_x + n_y)
                at = np.flatnonzero((part_x != part_y) & ((100 + percent) * np.minimum(n_x - place_x, n_y - place_y) >= least))
                met = (x_earlier[i[at], :, None] == y_earlier[j[at], None, :]) & (x_earlier[i[at], :, None] != 0)
                at = at[~met.any(axis=(1, 2))]
                most = np.minimum(x_counts[i[at]], y_counts[j[at]]).sum(axis=1, dtype=np.int64)
                at = at[(100 + percent) * most >= least[at]]
                yield pa.record_batch({"a": pa.array(np.minimum(doc_x, doc_y)[at]), "b": pa.array(np.maximum(doc_x, doc_y)[at])})

    return blocks(docs.filter("apart"), "x").join(blocks(docs, "y"), "gram").select("x", "y").mapInArrow(run, "a long, b long")


@settled
def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Every document with the component that links of similar n-gram sets put it in.

    Two documents link when their sets of distinct ``n``-word runs share at
    least ``percent`` per cent of their union. Words are what lies between white
    space, A-Z as a-z. A text of fewer than ``n`` words is one run.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_shingles`` (size of
    the set) and ``component_id`` (smallest doc_id reachable by links, its own
    included). Null and empty texts have size 0 and no links. A row without doc_id
    is returned with a null component unless its set equals that of a row with one.
    Rows that repeat a doc_id count as one document. Other columns are ignored.
    """
    rows = stored(_prefixes(docs, n, percent))
    classes = (
        rows.filter("n_shingles > 0").groupBy("n_shingles", "d1", "d2")
        .agg(F.min("doc_id").alias("doc"), F.first("prefix").alias("prefix"), F.first("counts").alias("counts"))
    )
    classes = stored(classes.withColumn("mark", F.xxhash64("prefix")))
    # Prefixes and counts are most of the data, so they stay no longer than they are needed.
    whole = rows
    rows = stored(whole.select("doc_id", "n_shingles", "d1", "d2"))
    discard(whole)
    entries = _entries(classes.filter("doc is not null"))
    whole = classes
    classes = stored(whole.drop("prefix"))
    discard(whole)
    members = classes.filter("doc is not null").select("n_shingles", "mark", "doc")
    groups = members.groupBy("n_shingles", "mark").agg(F.min("doc").alias("head"), F.count("*").alias("members"))

    # The shared n-gram is the first that both sets have in common, or another does better.
    def may_link(x: str, y: str) -> F.Column:
        left = F.least(F.expr(f"{x}.n_shingles - {x}.place"), F.expr(f"{y}.n_shingles - {y}.place"))
        return (100 + percent) * left >= percent * F.expr(f"{x}.n_shingles + {y}.n_shingles")

    suspects = entries.select(F.col("head").alias("doc")).union(groups.filter("members > 1").select("head")).distinct()
    suspects = members.join(groups.select("n_shingles", "mark", "head"), ["n_shingles", "mark"]).join(suspects.withColumnRenamed("doc", "head"), "head")
    suspects = stored(suspects.select("doc", "head", "n_shingles", "mark"))

    # First join: each member against the leaders that its group meets, and against the head of its group.
    led = entries.alias("x").filter(may_link("x", "lead")).select("head", F.col("lead.head").alias("b")).filter("head <> b").distinct()
    first = suspects.join(led, "head").select(F.col("doc").alias("a"), "b").union(suspects.select(F.col("doc").alias("a"), F.col("head").alias("b")))
    near = stored(connected_components(_linked(first.filter("a <> b").distinct(), classes, docs, n, percent)))

    # Second join: pairs of groups that are not yet known to be in one component.
    placed = stored(
        suspects.join(near, suspects.doc == near.node, "left").select("doc", "head", F.coalesce("component", "doc").alias("part"))
    )
    parts = placed.groupBy("head").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    lead_parts = parts.select(F.col("head").alias("lead_head"), F.col("low").alias("lead_part"))
    mixed = (
        entries.select("gram", "head", F.col("lead.head").alias("lead_head")).join(parts, "head").join(lead_parts, "lead_head")
        .filter("low <> high or low <> lead_part").select("gram", "lead_part").distinct()
    )
    met = stored(entries.select("gram", "groups", "head", "n_shingles", "mark", "place").join(mixed, "gram").join(parts, "head"))
    discard(entries)
    few = met.filter(F.col("groups") <= FEW_GROUPS)
    x, y = few.filter("low <> high or low <> lead_part").alias("x"), few.alias("y")
    pairs = (
        x.join(y, (F.col("x.gram") == F.col("y.gram")) & F.expr("x.head <> y.head and (x.low <> x.high or y.low <> y.high or x.low <> y.low)") & may_link("x", "y"))
        .select(F.least("x.head", "y.head").alias("g"), F.greatest("x.head", "y.head").alias("h")).distinct()
        .union(parts.filter("low <> high").select(F.col("head").alias("g"), F.col("head").alias("h")))
    )
    left = placed.select(F.col("head").alias("g"), F.col("doc").alias("a"), F.col("part").alias("part_a"))
    right = placed.select(F.col("head").alias("h"), F.col("doc").alias("b"), F.col("part").alias("part_b"))
    second = pairs.join(left, "g").join(right, "h").filter("part_a <> part_b and (g <> h or a < b)").select("a", "b")
    many = met.filter(F.col("groups") > FEW_GROUPS)
    group = ["head", "n_shingles", "mark"]
    firsts = many.groupBy(*group).agg(F.slice(F.array_sort(F.collect_list(F.struct("place", "gram"))), 1, EARLIER).alias("firsts"))
    # As many for each, with 0 for none.
    earlier = F.transform(F.sequence(F.lit(0), F.lit(EARLIER - 1)), lambda k: F.coalesce(F.when(F.get("firsts", k).place < F.col("place"), F.get("firsts", k).gram), F.lit(0)))
    many = many.join(firsts, group).join(placed, "head").join(classes.select("doc", "n_shingles", "mark", "counts"), ["doc", "n_shingles", "mark"]).select(
        "gram", F.ceil(F.col("groups") / BLOCK_DOCS).alias("blocks"), (F.col("part") != F.col("lead_part")).alias("apart"),
        "doc", "part", "n_shingles", "place", earlier.alias("earlier"), "counts",
    )
    second = second.union(_pairs_of_blocks(stored(many), percent).distinct())
    links = _linked(second, classes, docs, n, percent)
    found = connected_components(near.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))

    named = classes.join(found, classes.doc == found.node, "left").select("n_shingles", "d1", "d2", F.coalesce("component", "doc").alias("component_id"))
    return rows.select("doc_id", "n_shingles", "d1", "d2").join(named, ["n_shingles", "d1", "d2"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def similar_by_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose three-word runs agree to 90 per cent, as components."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), n=3, percent=90)
