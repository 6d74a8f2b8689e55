"""Toxicity of texts, learnt from confirmed toxic examples and unlabelled text.

A linear model over the distinct words of a text and their first letters. Texts without
a confirmed label aren't clean examples: some are toxic too. The non-negative
positive-unlabelled risk corrects for their share, the class prior, and keeps the
estimated risk of the clean class from falling below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmasig.llm.holdout import held_out
from pharmasig.llm.words import LETTERS, distinct, lists, slices, split_words

FEATURE_BITS = 18
STEM_BYTES = 5
# Documents of either kind that a model is fitted on, drawn by a hash from all there are.
FIT_POSITIVE = 3000
FIT_UNLABELLED = 9000
# Standard errors by which a feature's share of the toxic texts must differ from its share of all.
TELLING = 5.0


class ToxicityModel(NamedTuple):
    weights: np.ndarray
    bias: float


def _features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the distinct words and word beginnings in each text, or the wanted ones of them, and their rows."""
    words = split_words(texts, LETTERS, stem=STEM_BYTES)
    both = np.stack([words.hashes, ~words.stems], axis=1).ravel() >> np.uint64(64 - FEATURE_BITS)
    rows = np.repeat(words.rows, 2)
    if wanted is not None:
        keep = wanted[both.astype(np.int64)]
        both, rows = both[keep], rows[keep]
    return distinct(both, rows)


def _sums(weights: np.ndarray, features: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(rows, weights=weights[features], minlength=n)


def _telling(positive: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """Numbers of the features that toxic texts have more often than texts as a whole."""
    p, u = (np.bincount(np.concatenate(x), minlength=1 << FEATURE_BITS) for x in (positive, unlabelled))
    both = (p + u) / (len(positive) + len(unlabelled))
    error = np.sqrt(both * (1 - both) * (1 / len(positive) + 1 / len(unlabelled))) + 1e-9
    return np.flatnonzero(p / len(positive) - u / len(unlabelled) > TELLING * error)


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 600, rate: float = 0.3) -> ToxicityModel:
    """Fit the model on feature numbers of both kinds of text; ``prior`` is the toxic share of the unlabelled."""
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    telling = _telling(positive, unlabelled) if positive and unlabelled else np.zeros(0, np.int64)
    if not len(telling):
        return ToxicityModel(weights, -10.0)
    texts = unlabelled + positive
    features = np.concatenate(texts)
    rows = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    place = np.searchsorted(telling, features).clip(max=len(telling) - 1)
    known = telling[place] == features
    place, rows, n = place[known], rows[known], len(unlabelled)
    w, square, bias, bias_square = np.zeros(len(telling)), 1e-6, float(np.log(prior / (1 - prior))), 1e-6

    def scores() -> np.ndarray:
        return np.bincount(rows, weights=w[place], minlength=len(texts)) + bias

    for _ in range(steps):
        toxic = 1 / (1 + np.exp(-np.clip(scores(), -30, 30)))
        loss = -np.log1p(-np.minimum(toxic, 1 - 1e-12))
        # Risk of clean texts: that of all unlabelled ones, less what the toxic among them add.
        if loss[:n].mean() - prior * loss[n:].mean() >= 0:
            slope = np.concatenate([toxic[:n] / n, np.full(len(positive), -prior / len(positive))])
        else:
            slope = np.concatenate([-toxic[:n] / n, prior * toxic[n:] / len(positive)])
        gradient = np.bincount(place, weights=slope[rows], minlength=len(w))
        square = square + gradient**2
        w -= rate * gradient / np.sqrt(square)
        bias_square += slope.sum() ** 2
        bias -= rate * slope.sum() / np.sqrt(bias_square)
    # As many of the unlabelled texts count as toxic as the prior says; texts that tie with the next one don't.
    ranked = np.sort(scores()[:n])[::-1]
    level = ranked[min(n - 1, int(prior * n))]
    above = ranked[ranked > level + 1e-9]
    weights[telling] = w
    return ToxicityModel(weights, float(bias - (level + above[-1]) / 2 if len(above) else bias - level - 1))


def _sample(docs: DataFrame, ids: DataFrame, limit: int) -> DataFrame:
    """The texts of up to ``limit`` documents that a hash picks from ``ids``. Texts of others stay where they are."""
    hashed = F.xxhash64("doc_id", F.lit("sample")).alias("h")
    picked = ids.select(hashed).orderBy("h").limit(limit)
    # Rows with equal doc_ids have one hash, so the limit is needed again.
    return docs.select("text", hashed).join(F.broadcast(picked), "h", "left_semi").orderBy("h").limit(limit).select("text")


def _sampled_features(docs: DataFrame, ids: DataFrame, limit: int) -> list[np.ndarray]:
    """Features of up to ``limit`` documents that a hash picks from ``ids``; a text has 2 ** FEATURE_BITS at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, rows = _features(batch.column("text"))
            yield pa.record_batch({"features": lists(found.astype(np.int32), rows, batch.num_rows, pa.int32())})

    table = _sample(docs, ids, limit).mapInArrow(run, "features array<int>").toArrow()
    return [x.values.to_numpy() for x in table.column("features")] if table.num_rows else []


def train(docs: DataFrame, labels: DataFrame, positives: int = FIT_POSITIVE, unlabelled: int = FIT_UNLABELLED) -> ToxicityModel:
    """Learn from texts that ``labels`` marks toxic and from ``docs`` as a whole.

    The class prior is the toxic share of the labelled rows. Labels other than 0
    and 1 don't count. Without toxic examples every text scores 0.
    """
    marked = labels.filter("toxic in (0, 1)").select("doc_id", "toxic")
    prior = marked.agg(F.avg("toxic")).first()[0] or 0.0
    ids = docs.select("doc_id")
    toxic = ids.join(marked.filter("toxic = 1").select("doc_id"), "doc_id", "left_semi")
    return fit(_sampled_features(docs, toxic, positives), _sampled_features(docs, ids, unlabelled), min(max(prior, 1e-3), 0.9))


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All rows and columns of ``docs`` with ``toxicity``, from 0 to 1; null counts as an empty text."""
    docs = docs.drop("toxicity")
    kind = docs.select("*", F.lit(0.0).alias("toxicity")).schema

    wanted = model.weights != 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, rows = _features(batch.column("text"), wanted)
            sums = _sums(model.weights, found.astype(np.int64), rows, batch.num_rows) + model.bias
            yield pa.record_batch([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(run, kind)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen a fifth of them."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    known = ~held_out(F.col("doc_id"))
    scored = score_texts(docs.select("doc_id", "text"), train(docs.filter(known), labels.filter(known)))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
