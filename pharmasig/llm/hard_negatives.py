"""Hard negatives: vectors of other labels that come close to an anchor's positives.

Rows are dealt by hash over blocks of bounded size, and each block gets a cover tree. Every
vector is given one more component, which makes all norms of a block equal. The inner
product with an anchor then falls as the distance to it grows, so a node's center and its
covering radius bound the products of all vectors below it. A search takes the most
promising nodes first, leaves out those whose bounds lie outside all wanted score windows
or below the rows found so far, and computes exact products for the rest.

Anchors are sent to every block, the vectors move once for each of the two searches, and a
task holds one block and one batch of anchors at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pharmasig.llm.tables import stored

# Vectors of a block, about; and anchors compared with it at once.
BLOCK_ROWS = 16384
BATCH_ANCHORS = 256
# Nodes of so few vectors aren't divided.
LEAF_ROWS = 64
# Centers chosen at once while a node is divided.
CENTERS = 256


class Node(NamedTuple):
    """Rows of a block within ``radius`` of the row ``center``, and its children; a leaf has none."""

    center: int
    radius: float
    rows: np.ndarray
    children: list[Node]


def augmented(vectors: np.ndarray) -> np.ndarray:
    """The vectors with a component more, which gives all of them the norm of the longest."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(squares.max(initial=0.0) - squares)])


def _distances(points: np.ndarray, rows: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Distances of ``rows`` to ``centers``, on a sphere around the origin."""
    square = 2 * (points[centers[0]] @ points[centers[0]])
    return np.sqrt(np.maximum(0.0, square - 2 * (points[rows] @ points[centers].T)))


def _cover(points: np.ndarray, rows: np.ndarray, radius: float) -> Iterator[tuple[int, np.ndarray]]:
    """Centers more than ``radius`` apart, each with the rows that it is the first to cover."""
    while len(rows):
        some = rows[:CENTERS]
        near = _distances(points, some, some) <= radius
        chosen: list[int] = []
        for n in range(len(some)):
            if not near[n, chosen].any():
                chosen.append(n)
        covered = _distances(points, rows, some[chosen]) <= radius
        covered[chosen, range(len(chosen))] = True
        first = np.where(covered.any(axis=1), covered.argmax(axis=1), -1)
        order = np.argsort(first, kind="stable")
        ends = np.searchsorted(first[order], np.arange(len(chosen) + 1))
        for n, (start, end) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
            yield some[chosen[n]], rows[order[start:end]]
        rows = rows[first < 0]


def cover_tree(points: np.ndarray) -> Node:
    """The tree over ``points``, all of one norm. A level's covering radius is half that of the level above."""
    scale = float(np.linalg.norm(points[0])) if len(points) else 0.0

    def node(center: int, rows: np.ndarray) -> Node:
        radius = float(_distances(points, rows, np.array([center])).max())
        if len(rows) <= LEAF_ROWS or radius <= 1e-6 * scale:
            return Node(center, radius, rows, [])
        return Node(center, radius, rows, [node(c, own) for c, own in _cover(points, rows, radius / 2)])

    return node(0, np.arange(len(points)))


class Found(NamedTuple):
    """The best rows so far for each anchor and window: scores, ids, highest first; places not filled have score -inf."""

    scores: np.ndarray
    ids: np.ndarray


def _add(found: Found, at: np.ndarray, scores: np.ndarray, ids: np.ndarray, fits: np.ndarray) -> None:
    """Enter the best of the ``fits`` (anchor, window, row) for the anchors ``at``; ``ids`` rise, so the first of equal scores wins."""
    k = found.scores.shape[2]
    for w in range(fits.shape[1]):
        rest = np.where(fits[:, w], scores, -np.inf)
        best = np.empty((len(at), min(k, len(ids))), np.int64)
        for n in range(best.shape[1]):
            best[:, n] = rest.argmax(axis=1)
            if n == 0:
                top = np.take_along_axis(rest, best[:, :1], 1)
            else:
                top = np.concatenate([top, np.take_along_axis(rest, best[:, n : n + 1], 1)], axis=1)
            np.put_along_axis(rest, best[:, n : n + 1], -np.inf, 1)
        every, names = np.concatenate([found.scores[at, w], top], axis=1), np.concatenate([found.ids[at, w], ids[best]], axis=1)
        order = np.lexsort((names, -every), axis=1)[:, :k]
        found.scores[at, w], found.ids[at, w] = np.take_along_axis(every, order, 1), np.take_along_axis(names, order, 1)


class Block(NamedTuple):
    """Vectors of a block by rising id, and their tree."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    points: np.ndarray
    tree: Node


def search(block: Block, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int) -> Found:
    """For each anchor and score window, the ``k`` highest rows whose label is the ``same`` or another; the anchor itself is left out."""
    found = Found(np.full((*low.shape, k), -np.inf), np.zeros((*low.shape, k), np.int64))
    norms = np.einsum("ij,ij->i", anchors, anchors)
    norm = float(block.points[0] @ block.points[0])
    # Room for rounding, so that no bound is tighter than it should be.
    slack = 1e-7 * (norms + norm) + 1e-9

    def verify(at: np.ndarray, rows: np.ndarray) -> None:
        rows = np.sort(rows)
        scores = anchors[at] @ block.vectors[rows].T
        wanted = ((labels[at, None] == block.labels[rows]) == same) & (ids[at, None] != block.ids[rows])
        fits = wanted[:, None] & (scores[:, None] >= low[at, :, None]) & (scores[:, None] <= high[at, :, None])
        _add(found, at, scores, block.ids[rows], fits)

    def promising(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Anchors that a node with these bounds may still give a row."""
        return np.flatnonzero(((upper[:, None] >= np.maximum(low, found.scores[:, :, -1])) & (lower[:, None] <= high)).any(axis=1))

    order = count()
    everything = np.full(len(anchors), np.inf)
    heap = [(0.0, next(order), everything, -everything, block.tree)]
    while heap:
        _, _, upper, lower, node = heapq.heappop(heap)
        at = promising(upper, lower)
        if not len(at):
            continue
        single = [c.rows for c in node.children if len(c.rows) == 1]
        if not node.children or single:
            verify(at, np.concatenate(single) if single else node.rows)
        inner = [c for c in node.children if len(c.rows) > 1]
        if not inner:
            continue
        products = anchors @ block.vectors[[c.center for c in inner]].T
        away = np.sqrt(np.maximum(0.0, norms[:, None] + norm - 2 * products))
        radius = np.array([c.radius for c in inner])
        uppers = (norms[:, None] + norm - np.maximum(0.0, away - radius) ** 2) / 2 + slack[:, None]
        lowers = (norms[:, None] + norm - (away + radius) ** 2) / 2 - slack[:, None]
        for n, child in enumerate(inner):
            heapq.heappush(heap, (-float(uppers[at, n].max()), next(order), uppers[:, n], lowers[:, n], child))
    return found


_ROW = "part long, query boolean, id long, label string, vector array<double>, low array<double>, high array<double>"


def _best_rows(rows: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """``anchor``, number of its ``window``, ``id`` and ``score``: the ``k`` best rows of each block; ``anchors`` have arrays ``low`` and ``high``."""
    parts = max(1, -(-rows.count() // BLOCK_ROWS))
    none = F.array().cast("array<double>")
    size = F.size("vector")
    # Only vectors of one length can be compared, so the length is part of the block's number.
    data = rows.select((F.pmod(F.xxhash64("id"), F.lit(parts)) + size * parts).alias("part"), F.lit(False).alias("query"), "id", "label", "vector", none.alias("low"), none.alias("high"))
    sent = anchors.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda n: (n + size * parts).cast("long"))).alias("part"), F.lit(True).alias("query"), "id", "label", "vector", "low", "high")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting, block = None, [], None
        for batch in batches:
            keys = batch.column("part").to_numpy() * 2 + batch.column("query").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(keys, prepend=-1, append=-1))
            for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                piece = batch.slice(start, end - start)
                if piece.column("part")[0].as_py() != part:
                    part, waiting, block = piece.column("part")[0].as_py(), [], None
                if not piece.column("query")[0].as_py():
                    waiting.append(piece)
                    continue
                if block is None and waiting:
                    block, waiting = _block(waiting), []
                if block is not None:
                    for first in range(0, piece.num_rows, BATCH_ANCHORS):
                        yield _answers(block, piece.slice(first, BATCH_ANCHORS), same, k)

    dealt = data.union(sent).repartition("part").sortWithinPartitions("part", "query", "id")
    return dealt.mapInArrow(run, "anchor long, window int, id long, score double")


def _matrix(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    column = batch.column(name)
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _block(pieces: list[pa.RecordBatch]) -> Block:
    table = pa.Table.from_batches(pieces)
    vectors = _matrix(table, "vector")
    points = augmented(vectors)
    labels = np.array(table.column("label").to_pylist(), object)
    return Block(table.column("id").to_numpy(), labels, vectors, points, cover_tree(points))


def _answers(block: Block, batch: pa.RecordBatch, same: bool, k: int) -> pa.RecordBatch:
    ids = batch.column("id").to_numpy()
    labels = np.array(batch.column("label").to_pylist(), object)
    # Anchors may have fewer windows than others; those they lack fit no score.
    low, high = batch.column("low").to_pylist(), batch.column("high").to_pylist()
    width = max(map(len, low))
    low = np.array([x + [np.inf] * (width - len(x)) for x in low])
    high = np.array([x + [-np.inf] * (width - len(x)) for x in high])
    found = search(block, _matrix(batch, "vector"), ids, labels, low, high, same, k)
    anchor, window, place = np.nonzero(found.scores > -np.inf)
    return pa.record_batch({
        "anchor": pa.array(ids[anchor]), "window": pa.array(window.astype(np.int32)),
        "id": pa.array(found.ids[anchor, window, place]), "score": pa.array(found.scores[anchor, window, place]),
    })


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Rows of other labels that score between ``low`` and ``high`` per cent of an anchor's positives.

    ``vectors`` has ``id``, ``label`` and ``vector`` (numbers); ``is_anchor`` is a condition
    on these. A row's score is its inner product with the anchor; higher scores come first,
    then smaller ids. An anchor's positives are its first ``positives`` other rows of the same
    label. For each of them come the first ``negatives`` rows of other labels within the bounds.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``. Rows without id, label or vector, and vectors that are empty or hold
    a null or non-finite number, take no part. Of rows that repeat an id the one with the smallest
    label, then vector counts. Vectors of different lengths aren't compared. Scores are exact
    for whole numbers below 2^53. Other columns are ignored.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("id").cast("long"), F.col("label").cast("string"), F.col("vector").cast("array<double>"))
    rows = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
    rows = stored(rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    anchors = stored(rows.filter(is_anchor))

    def first(found: DataFrame, n: int, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)

    anywhere = anchors.withColumn("low", F.array(F.lit(float("-inf")))).withColumn("high", F.array(F.lit(float("inf"))))
    near = stored(first(_best_rows(rows, anywhere, True, positives), positives, "anchor"))
    bounds = near.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", (F.col("score") * low / 100).alias("low"), (F.col("score") * high / 100).alias("high")))).alias("of"))
    windows = anchors.join(bounds, "id").select("id", "label", "vector", "of.low", "of.high")
    hard = first(_best_rows(rows, windows, False, negatives), negatives, "anchor", "window")
    return hard.join(near.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
