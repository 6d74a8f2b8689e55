"""The corpus pipeline over odd rows, and similar documents where there is little or no text."""

import itertools
import random
import time
from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from pharmasig.llm import ngram_join, passage_dedup
from pharmasig.llm.tables import stored
from pharmasig.sources.workspace import shared_root

SCHEMA = "doc_id long, text string"


def stored_tables(spark) -> set[str]:
    return {p.name for p in Path(shared_root(spark).removeprefix("file://"), "corpus").glob("*")}


def test_texts_without_words_are_linked_with_nothing(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    got = ngram_join.similar_documents(spark.createDataFrame([(1, None), (2, ""), (3, " \n")], SCHEMA)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(1, 0, 1), (2, 0, 2), (3, 0, 3)}


def test_pipeline_bears_odd_rows_and_keeps_known_texts(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, odd_dir)
    assert {*docs.columns, "shard", "slot"} <= set(out.columns)
    assert 0 < out.count() <= 3 * docs.count()
    # Whole rows come through, none is made up.
    assert out.select(*docs.columns).distinct().subtract(docs).count() == 0


def test_long_texts_link_when_their_sets_are_counted_in_different_parts(spark):
    # Made-up texts around 512 runs, where the number of parts doubles; the third shares too little.
    words = [f"w{i}" for i in range(540)]
    texts = [(1, " ".join(words[:500])), (2, " ".join(words)), (3, " ".join(words[:300] + [f"x{i}" for i in range(240)]))]
    got = ngram_join.similar_documents(spark.createDataFrame(texts, SCHEMA)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(1, 496, 1), (2, 536, 1), (3, 536, 3)}


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        files = disk.getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before = shuffled()
    table = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    # Spark frees them in the background.
    end = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.2)
    assert not shuffled() - before
    assert table.count() == 7


def test_only_the_result_of_similar_documents_stays_stored(spark):
    before = stored_tables(spark)
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "A b c d e f"), (3, "x y z")], SCHEMA)
    got = ngram_join.similar_documents(docs)
    assert len(stored_tables(spark) - before) == 1
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got.collect()} == {(1, 2, 1), (2, 2, 1), (3, 1, 3)}


def test_texts_of_all_shares_have_their_passages_and_only_these_stay_stored(spark):
    # Made-up texts: some words of their own, then the same 30 words.
    passage = [f"w{i}" for i in range(30)]
    docs = [(i, " ".join([f"x{i}-{k}" for k in range(i)] + passage)) for i in range(12)]
    before = stored_tables(spark)
    got = passage_dedup.repeated_passages(spark.createDataFrame(docs, SCHEMA))
    assert len(stored_tables(spark) - before) == 1
    # The words of x1-0 are two.
    assert {(r.doc_id, r.first_word, r.n_words, r.documents, r.removed) for r in got.collect()} == {(i, 2 * i, 30, 12, i > 0) for i in range(12)}


def test_near_copies_that_seldom_link_become_few_pairs(spark, monkeypatch):
    # Made-up copies of one text, most with too many changed words to link with another.
    rng = random.Random(8)
    base = [f"w{i}" for i in range(300)]
    texts = []
    for i in range(40):
        words = list(base)
        for at in rng.sample(range(300), 1 + i % 7):
            words[at] = f"x{i}-{at}"
        texts.append(words)
    sets = [{tuple(words[k : k + 3]) for k in range(298)} for words in texts]
    part = list(range(len(sets)))
    for _ in sets:
        for i, j in itertools.combinations(range(len(sets)), 2):
            if 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                part[i] = part[j] = min(part[i], part[j])

    made = []
    in_blocks = ngram_join._pairs_of_blocks

    def counted(docs, percent):
        pairs = stored(in_blocks(docs, percent))
        made.append((docs.count(), pairs.count()))
        return pairs

    monkeypatch.setattr(ngram_join, "_pairs_of_blocks", counted)
    monkeypatch.setattr(ngram_join, "BLOCK_DOCS", 8)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs, n=3, percent=90).collect()}
    assert got == dict(enumerate(part))
    (entries, pairs), = made
    assert entries > 16 and pairs <= 40 * 39
