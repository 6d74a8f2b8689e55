"""Token counts of texts under a byte-level BPE tokenizer, without a shuffle of words.

The tokenizer cuts a text into pre-tokens and encodes each by itself, so a text's count is
the sum of its pre-tokens' counts. Two tiers hold those: a table of frequent pre-tokens,
sent to every task, and a cache that each worker fills by encoding what the table lacks.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pharmasig.llm.words import slices

# The published split pattern of this kind of tokenizer.
PRE_TOKENS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Scripts in which all versions of Unicode agree on letters and digits. A text with other
# characters is left to the tokenizer as a whole.
UNSETTLED = regex.compile(r"[^\x00-՗‐-⁤ぁ-ゖ゠-ヿ一-龥가-힣]")
# Documents whose pre-tokens fill the table, and entries of the table. Both only
# decide how often a worker has to encode for itself.
TABLE_DOCUMENTS = 1000
TABLE_ENTRIES = 50_000
# Pre-tokens longer than this aren't cached; a cache is emptied when it holds so many.
CACHED_CHARS = 64
CACHE_ENTRIES = 1_000_000


@lru_cache(maxsize=2)
def _load(name: str) -> tuple[Tokenizer, regex.Pattern | None]:
    """The tokenizer in the file sent along as ``name``, and a pattern of its special strings."""
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        text = file.read()
    spec = json.loads(text)
    kind = spec["pre_tokenizer"] or {}
    if kind.get("type") != "ByteLevel" or kind.get("add_prefix_space") or not kind.get("use_regex", True) or spec["normalizer"] or spec["model"].get("ignore_merges"):
        raise ValueError("only byte-level BPE tokenizers without normalizer or prefix space can be counted by pre-token")
    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added = [regex.escape(x["content"]) for x in spec["added_tokens"]]
    return tokenizer, regex.compile("|".join(added)) if added else None


@lru_cache(maxsize=2)
def _worker_cache(name: str) -> dict[str, int]:
    """Counts that this worker has found for itself, kept from task to task."""
    return {}


def _encoded(tokenizer: Tokenizer, texts: list[str]) -> list[int]:
    return [len(x.ids) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _pre_tokens(text: str, special: regex.Pattern | None) -> Iterator[str]:
    """The text's pre-tokens; a special string is one by itself."""
    at = 0
    for m in special.finditer(text) if special else ():
        yield from PRE_TOKENS.findall(text[at : m.start()])
        yield m[0]
        at = m.end()
    yield from PRE_TOKENS.findall(text[at:] if at else text)


def frequent_pre_tokens(docs: DataFrame, name: str) -> dict[str, int]:
    """Token counts of the most frequent pre-tokens in ``TABLE_DOCUMENTS`` documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, special = _load(name)
        seen: Counter = Counter()
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                seen.update(_pre_tokens(text or "", special))
        words = [w for w, _ in seen.most_common(TABLE_ENTRIES) if len(w) <= CACHED_CHARS]
        yield pa.record_batch({"word": pa.array(words, pa.string()), "tokens": pa.array(_encoded(tokenizer, words), pa.int64())})

    # Any documents would do; a hash picks them from all parts of the table.
    some = docs.select("text", F.xxhash64("doc_id").alias("h")).orderBy("h").limit(TABLE_DOCUMENTS).select("text")
    return {r.word: r.tokens for r in some.coalesce(1).mapInArrow(run, "word string, tokens long").collect()}


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    Counts are those of the ``tokenizers`` library for the whole text, with special
    strings in it read as special tokens and none added. Null is an empty text.
    ``tokenizer_file`` is a JSON file of a byte-level BPE tokenizer on the driver; it is
    sent to the executors. Other columns are ignored.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    table = spark.sparkContext.broadcast(frequent_pre_tokens(docs, name))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, special = _load(name)
        frequent = table.value
        cache = _worker_cache(name)
        for batch in slices(batches):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            counts = np.zeros(len(texts), np.int64)
            whole = [i for i, x in enumerate(texts) if not x.isascii() and UNSETTLED.search(x)]
            counts[whole] = _encoded(tokenizer, [texts[i] for i in whole])
            for i in sorted(set(range(len(texts))).difference(whole)):
                words = list(_pre_tokens(texts[i], special))
                known = list(map(frequent.get, words))
                if None in known:
                    known = [n or cache.get(w) for w, n in zip(words, known, strict=True)]
                if None in known:
                    missing = list({w for w, n in zip(words, known, strict=True) if n is None})
                    found = dict(zip(missing, _encoded(tokenizer, missing), strict=True))
                    known = [n or found[w] for w, n in zip(words, known, strict=True)]
                    if len(cache) > CACHE_ENTRIES:
                        cache.clear()
                    cache.update((w, n) for w, n in found.items() if len(w) <= CACHED_CHARS)
                counts[i] = sum(known)
            n_bytes = [len(x.encode()) for x in texts]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": pa.array(n_bytes, pa.int64()), "n_tokens": pa.array(counts)})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 1024) -> DataFrame:
    """Tokens of every document and whether they exceed ``limit``; the tokenizer's folder defaults to TOKENIZER_DIR."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), file)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
