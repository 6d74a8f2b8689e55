"""Language of texts by a small convolutional network over their bytes.

Filters of several widths run over windows of bytes; the highest answer of each filter in
a window feeds a softmax over the languages. The network is trained in numpy on labelled
text. A text is cut into windows that cover all of it, and their answers are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pharmasig.llm.holdout import held_out
from pharmasig.llm.words import slices, text_bytes

WINDOW_BYTES = 128
WIDTHS = (2, 3, 4)
FILTERS = 12
# A network is trained on so many documents of each language, drawn by a hash, and so many windows of each.
FIT_DOCUMENTS = 500
FIT_WINDOWS = 4
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class LanguageModel(NamedTuple):
    """Filters as one row for each byte at each place, and the layer above them."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    top: np.ndarray
    top_bias: np.ndarray


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that cover all texts, padded with spaces: their bytes, rows, and share of text."""
    raw, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    many = -(-sizes // WINDOW_BYTES)
    rows = np.repeat(np.arange(len(sizes)), many)
    number = np.arange(len(rows)) - np.repeat(np.cumsum(many) - many, many)
    start = offsets[rows] + number * WINDOW_BYTES
    length = np.minimum(offsets[rows + 1] - start, WINDOW_BYTES)
    at = start[:, None] + np.arange(WINDOW_BYTES)
    inside = np.arange(WINDOW_BYTES) < length[:, None]
    padded = np.where(inside, _LOWER[raw[np.minimum(at, max(0, len(raw) - 1))]], 32) if len(rows) else np.zeros((0, WINDOW_BYTES))
    return padded.astype(np.uint8), rows, length


def _strongest(model: LanguageModel, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The highest answer of each filter in each window, and where it is."""
    best, where = [], []
    for table in model.filters:
        width = len(table)
        answer = table[0][windows[:, : WINDOW_BYTES - width + 1]]
        for j in range(1, width):
            answer += table[j][windows[:, j : WINDOW_BYTES - width + 1 + j]]
        at = answer.argmax(axis=1)
        where.append(at)
        best.append(np.take_along_axis(answer, at[:, None], 1)[:, 0])
    return np.concatenate(best, axis=1) + model.bias, np.stack(where)


def _highest(model: LanguageModel, windows: np.ndarray) -> np.ndarray:
    """The highest answers alone, with as little memory traffic as possible."""
    best = []
    for table in model.filters:
        width = len(table)
        answer = np.take(table[0], windows[:, : WINDOW_BYTES - width + 1], axis=0)
        for j in range(1, width):
            answer += np.take(table[j], windows[:, j : WINDOW_BYTES - width + 1 + j], axis=0)
        best.append(answer.max(axis=1))
    return np.concatenate(best, axis=1) + model.bias


def _softmax(model: LanguageModel, pooled: np.ndarray) -> np.ndarray:
    z = np.maximum(pooled, 0) @ model.top + model.top_bias
    z = np.exp(z - z.max(axis=1, keepdims=True))
    return z / z.sum(axis=1, keepdims=True)


def fit(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 1) -> LanguageModel:
    """Train a network on byte windows and the numbers of their languages, by Adam."""
    rng = np.random.Generator(np.random.PCG64(seed))
    model = LanguageModel(
        languages, [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS], np.zeros(FILTERS * len(WIDTHS), np.float32),
        rng.normal(0, 0.2, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32), np.zeros(len(languages), np.float32),
    )
    values = [*model.filters, model.bias, model.top, model.top_bias]
    means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(epochs if len(windows) else 0):
        for part in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // batch)):
            x, step = windows[part], step + 1
            pooled, where = _strongest(model, x)
            error = _softmax(model, pooled)
            error[np.arange(len(part)), labels[part]] -= 1
            error /= len(part)
            below = (error @ model.top.T) * (pooled > 0)
            slopes = []
            for k, table in enumerate(model.filters):
                slope, mine = np.zeros_like(table), below[:, k * FILTERS : (k + 1) * FILTERS]
                for j in range(len(table)):
                    np.add.at(slope[j], (np.take_along_axis(x, where[k] + j, 1), np.arange(FILTERS)), mine)
                slopes.append(slope)
            slopes += [below.sum(axis=0), np.maximum(pooled, 0).T @ error, error.sum(axis=0)]
            for value, slope, mean, square in zip(values, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model


def train(docs: DataFrame, documents: int = FIT_DOCUMENTS, windows: int = FIT_WINDOWS) -> LanguageModel:
    """Learn the languages in the column ``lang`` of ``docs`` from bounded samples of each."""
    some = docs.filter("lang is not null and length(text) > 0").select("lang", "text", F.xxhash64("doc_id").alias("h"))
    some = some.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("h"))).filter(F.col("n") <= documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, rows, _ = cut_windows(batch.column("text"))
            many = np.bincount(rows, minlength=batch.num_rows)
            first = np.cumsum(many) - many
            # Evenly spread over the text.
            picks = np.unique((first[:, None] + many[:, None] * np.arange(windows) // windows)[many > 0].ravel())
            yield pa.record_batch({"lang": batch.column("lang").take(pa.array(rows[picks])), "bytes": pa.array([x.tobytes() for x in found[picks]], pa.binary())})

    table = some.select("lang", "text").mapInArrow(run, "lang string, bytes binary").toArrow()
    names = np.array(table.column("lang").to_pylist(), dtype=object)
    languages = sorted(set(names.tolist()))
    x = np.frombuffer(b"".join(table.column("bytes").to_pylist()), np.uint8).reshape(-1, WINDOW_BYTES)
    order = np.lexsort((mix_rows(x), names.astype(str))) if len(x) else np.zeros(0, np.int64)
    numbers = {name: i for i, name in enumerate(languages)}
    return fit(x[order], np.array([numbers[n] for n in names[order]], np.int64), languages)


def mix_rows(x: np.ndarray) -> np.ndarray:
    """A number for each window, to put windows in an order that doesn't depend on how they arrived."""
    return x.astype(np.uint64) @ np.random.Generator(np.random.PCG64(2)).integers(1, 2**63, x.shape[1], dtype=np.uint64)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred`` and ``lang_score``, the share of the text's windows' votes.

    A null text, or one without letters, is ``und`` with score 0. So is every text if the model knows no language.
    """
    docs = docs.drop("lang_pred", "lang_score")
    kind = docs.select("*", F.lit("").cast("string").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=1 << 18):
            found, rows, length = cut_windows(batch.column("text"))
            votes = np.zeros((batch.num_rows, max(1, len(model.languages))))
            if model.languages:
                for start in range(0, len(found), 256):
                    part = slice(start, start + 256)
                    np.add.at(votes, rows[part], _softmax(model, _highest(model, found[part])) * length[part, None])
            best = votes.argmax(axis=1)
            score = votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1e-9)
            letters = [bool(x and _LETTER.search(x)) and bool(model.languages) for x in batch.column("text").to_pylist()]
            names = [model.languages[b] if has else UNKNOWN for b, has in zip(best, letters, strict=True)]
            yield pa.record_batch([*batch.columns, pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0))], [*batch.schema.names, "lang_pred", "lang_score"])

    return docs.mapInArrow(run, kind)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a network that has not seen a fifth of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify(docs.select("doc_id", "text"), train(docs.filter(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
