"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut a text's bytes from end to end. So the token of the other side that
covers a token's first byte is the last one that starts at or before it: an as-of merge
by byte offset, keyed by document. Two tokens overlap exactly if one of them covers the
other's first byte, so the merges in both directions give every link. Places where tokens
of both sides end cut a text into groups that stand for the same characters.

Neither tokenizer has an entry that goes on over a space after other characters. So each
distinct word of a batch is encoded once, and texts' tokens are put together from those of
their words.

How often two ids are linked in the whole corpus is counted from the links of each text.
The counts of the most frequent pairs are sent to every task; the links of rare pairs
are joined to the counts, so that no text's frequent links are shuffled.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pharmasig.llm.tables import stored
from pharmasig.llm.words import lists, slices

# Pairs of ids whose counts are sent to every task; about 20 MB.
FREQUENT_PAIRS = 500_000
# Text bytes whose distinct words are encoded at once; they are aligned in smaller portions.
ENCODED_BYTES = 4 << 20
# A space between something and anything but white space (U+180E was such in older versions of Unicode).
WORD_END = re.compile("(?<=[^\\s\u180e]) (?=.)", re.DOTALL)

_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "a array<int>, b array<int>, times array<int>"
)


class Side(NamedTuple):
    """A tokenizer: its function from texts, each after a space, to ids, and its entries by id.

    These are their bytes and lengths, and ``written``: each id as text, before a comma and before a mark.
    Where ``by_word`` holds, no entry goes on over a space after other characters.
    """

    encode: Callable[[list[str]], list[list[int]]]
    by_word: bool
    entries: list[bytes]
    lengths: np.ndarray
    written: np.ndarray


def _side(encode: Callable[[list[str]], list[list[int]]], by_word: bool, entries: list[bytes], mark: str) -> Side:
    written = np.array([f"{n}{end}" for n in range(len(entries)) for end in (",", mark)], object)
    return Side(encode, by_word, entries, np.array([len(e) for e in entries]), written)


def _letter_bytes() -> dict[str, int]:
    """The byte that each letter stands for in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes have the letters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=2)
def _byte_level(name: str) -> Side:
    # Tasks keep all cores busy, so threads of the library's own would only wait for each other.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    letters = _letter_bytes()
    entries = [bytes(letters.get(c, 0x20) for c in tokenizer.id_to_token(n) or "") for n in range(tokenizer.get_vocab_size())]

    def encode(texts: list[str]) -> list[list[int]]:
        return [x.ids for x in tokenizer.encode_batch_fast([" " + x for x in texts], add_special_tokens=False)]

    cut = json.loads(tokenizer.to_str())["pre_tokenizer"] or {}
    return _side(encode, cut.get("type") == "ByteLevel" and cut.get("use_regex", True), entries, "|")


@lru_cache(maxsize=2)
def _pieces(name: str) -> Side:
    model = SentencePieceProcessor(model_file=SparkFiles.get(name))
    pieces = [model.id_to_piece(n) for n in range(model.vocab_size())]
    entries = [bytes([int(p[3:5], 16)]) if model.is_byte(n) else p.replace("▁", " ").encode() for n, p in enumerate(pieces)]
    by_word = not any(re.search("[^▁]▁", p) for p in pieces)
    return _side(lambda texts: model.encode(texts, num_threads=1), by_word, entries, ";")


class Words(NamedTuple):
    """The words of some texts: the distinct ones, the place among them of each word in order, and the row of its text."""

    distinct: list[str]
    places: np.ndarray
    rows: np.ndarray


def _split(texts: list[str], by_word: bool) -> Words:
    words = [(WORD_END.split(x) if by_word else [x]) if x else [] for x in texts]
    number = {w: n for n, w in enumerate(dict.fromkeys(chain.from_iterable(words)))}
    counts = [len(row) for row in words]
    places = np.fromiter(map(number.__getitem__, chain.from_iterable(words)), np.int64, sum(counts))
    return Words(list(number), places, np.repeat(np.arange(len(texts)), counts))


class Encoded(NamedTuple):
    """Ids of distinct words one after the other, how many each has, and whether their bytes are those of a space and the word."""

    ids: np.ndarray
    counts: np.ndarray
    whole: np.ndarray


def _encode(side: Side, words: list[str]) -> Encoded:
    found = side.encode(words) if words else []
    counts = np.fromiter(map(len, found), np.int64, len(found))
    ids = np.fromiter(chain.from_iterable(found), np.int64, counts.sum())
    sizes = np.bincount(np.repeat(np.arange(len(words)), counts), side.lengths[ids], len(words))
    whole = sizes == [len(w) + 1 if w.isascii() else len(w.encode()) + 1 for w in words]
    if not whole.all() or b"".join(map(side.entries.__getitem__, chain.from_iterable(found))) != "".join([" " + w for w in words]).encode():
        whole = np.array([b"".join(map(side.entries.__getitem__, row)) == b" " + w.encode() for w, row in zip(words, found, strict=True)], bool)
    return Encoded(ids, counts, whole)


def _tokens(side: Side, encoded: Encoded, words: Words) -> pd.DataFrame:
    """All tokens in order: ``doc`` (row of the text), ``id``, and ``start`` and ``end``, counted through all texts."""
    counts = encoded.counts[words.places]
    firsts = (np.cumsum(encoded.counts) - encoded.counts)[words.places]
    ids = encoded.ids[np.arange(counts.sum()) + np.repeat(firsts - np.cumsum(counts) + counts, counts)]
    ends = np.cumsum(side.lengths[ids])
    return pd.DataFrame({"doc": np.repeat(words.rows, counts), "id": ids, "start": ends - side.lengths[ids], "end": ends})


def _links(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """``doc`` and ids ``a`` and ``b`` of all pairs of tokens that share a byte."""
    keys = ["doc", "id", "start"]
    over_a = pd.merge_asof(a[keys], b[keys].assign(other=b.start), on="start", by="doc", suffixes=("_a", "_b"))
    over_b = pd.merge_asof(b[keys], a[keys].assign(other=a.start), on="start", by="doc", suffixes=("_b", "_a"))
    # Tokens that start together have found each other in the first merge.
    both = pd.concat([over_a, over_b[over_b.start != over_b.other]], ignore_index=True)
    return both[["doc", "id_a", "id_b"]].astype("int64").set_axis(["doc", "a", "b"], axis=1)


def _group_texts(a: pd.DataFrame, b: pd.DataFrame, side_a: Side, side_b: Side, n: int) -> tuple[np.ndarray, list[str]]:
    """Groups of each text, and their digest: ids of both sides in order, written ``a1,a2|b1;a3|b2,b3``."""
    shared = np.intersect1d(a.end, b.end, assume_unique=True)
    group_a, group_b = np.searchsorted(shared, a.end), np.searchsorted(shared, b.end)
    last_a, last_b = shared[group_a] == a.end, shared[group_b] == b.end
    written = np.empty(len(a) + len(b), object)
    written[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = side_a.written[2 * a.id + last_a]
    written[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = side_b.written[2 * b.id + last_b]
    ends = np.cumsum(np.bincount(a.doc, minlength=n) + np.bincount(b.doc, minlength=n))
    digests = [sha256("".join(written[s:e])[:-1].encode()).hexdigest() if e > s else "" for s, e in zip([0, *ends[:-1]], ends, strict=True)]
    return np.bincount(a.doc[last_a], minlength=n), digests


def _aligned(doc_ids: pa.Array, words: Words, sides: tuple[Side, Side], encoded: tuple[Encoded, Encoded]) -> pa.RecordBatch:
    """The rows of :func:`aligned_tokens` for some texts."""
    n = len(doc_ids)
    a, b = (_tokens(side, found, words) for side, found in zip(sides, encoded, strict=True))
    groups, digests = _group_texts(a, b, *sides, n)
    links = _links(a, b)
    size_a, size_b = len(sides[0].entries), len(sides[1].entries)
    pairs, times = np.unique((links.doc.to_numpy() * size_a + links.a.to_numpy()) * size_b + links.b.to_numpy(), return_counts=True)
    of = pairs // (size_a * size_b)
    found = {"a": pairs // size_b % size_a, "b": pairs % size_b, "times": times}
    return pa.record_batch({
        "doc_id": doc_ids, "n_a": pa.array(np.bincount(a.doc, minlength=n), pa.int64()), "n_b": pa.array(np.bincount(b.doc, minlength=n), pa.int64()),
        "n_groups": pa.array(groups, pa.int64()), "n_links": pa.array(np.bincount(links.doc, minlength=n), pa.int64()), "groups_sha256": pa.array(digests, pa.string()),
        **{c: lists(x.astype(np.int32), of, n, pa.int32()) for c, x in found.items()},
    })


def aligned_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """The links of each text: ids ``a`` and ``b`` of overlapping tokens and how many ``times`` they are linked in it.

    Both files lie on the driver and are sent to the executors. Returns a row for each row
    of ``docs``, with the counts and the digest that :func:`align_tokenizers` describes.
    """
    for file in (byte_level_file, piece_file):
        docs.sparkSession.sparkContext.addFile(file)
    names = os.path.basename(byte_level_file), os.path.basename(piece_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side_a, side_b = _byte_level(names[0]), _pieces(names[1])
        for batch in slices(batches, limit=ENCODED_BYTES):
            n = batch.num_rows
            words = _split([x or "" for x in batch.column("text").to_pylist()], side_a.by_word and side_b.by_word)
            ids_a, ids_b = _encode(side_a, words.distinct), _encode(side_b, words.distinct)
            damaged = np.zeros(n, bool)
            damaged[words.rows[~(ids_a.whole & ids_b.whole)[words.places]]] = True
            kept = ~damaged[words.rows]
            places, rows = words.places[kept], words.rows[kept]
            at = 0
            for portion in slices(iter([batch])):
                n = portion.num_rows
                start, end = np.searchsorted(rows, [at, at + n])
                words = words._replace(places=places[start:end], rows=rows[start:end] - at)
                at += n
                yield _aligned(portion.column("doc_id"), words, (side_a, side_b), (ids_a, ids_b))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _SCHEMA)


def pair_counts(links: DataFrame) -> DataFrame:
    """``a``, ``b``, ``pair_count`` (their links in the corpus) and ``best``: whether no other ``a`` has more links with ``b``."""
    counts = links.groupBy("a", "b").agg(F.sum("times").alias("pair_count"))
    # A window holds the partners of one id, no more than the other vocabulary has.
    return counts.withColumn("best", F.col("pair_count") == F.max("pair_count").over(Window.partitionBy("b")))


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """How the tokens of a byte-level BPE tokenizer (a) and a sentencepiece model (b) match.

    Side a reads a space and the text, side b the text, to which it adds a space itself.
    Strings of special tokens inside texts are plain text.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups`` (stretches between places where tokens of both sides end), ``n_links``
    (pairs of tokens that overlap), ``n_best`` (links with an a that b is linked to most often
    in the corpus, ties included), ``count_sum`` (corpus-wide links of its pair, summed over all
    links) and ``groups_sha256`` (digest of the groups' ids). Null and empty texts, and texts
    that a side doesn't give back byte by byte, have no tokens: all is zero and the digest
    is ''. Repeated rows count as often as they occur. Other columns are ignored.
    """
    rows = stored(aligned_tokens(docs, byte_level_file, piece_file).withColumn("row", F.monotonically_increasing_id()))
    links = rows.select("row", F.explode(F.arrays_zip("a", "b", "times")).alias("link")).select("row", "link.*")
    counts = stored(pair_counts(links))
    frequent = F.broadcast(stored(counts.orderBy(F.desc("pair_count"), "a", "b").limit(frequent_pairs)))
    sums = (
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("pair_count")).alias("count_sum"),
    )
    common = links.join(frequent, ["a", "b"]).groupBy("row").agg(*sums)
    rare = links.join(frequent, ["a", "b"], "left_anti").join(counts, ["a", "b"]).groupBy("row").agg(*sums)
    both = common.union(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.join(both, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")], "groups_sha256",
    )


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token matches of every document between two public vocabularies; their folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(spark.read.parquet(f"{data_dir}/documents.parquet"), *files)
