"""From raw documents to shuffled shards of training text.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes it as Parquet
under ``spark.checkpoint.dir`` and gives the next stage what it reads back. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pharmasig.llm.decontamination import benchmark_overlap
from pharmasig.llm.holdout import held_out
from pharmasig.llm.mixing import mix_sources
from pharmasig.llm.ngram_join import similar_documents
from pharmasig.llm.sharding import shuffled_shards
from pharmasig.llm.tables import write_parquet
from pharmasig.llm.toxicity import score_texts, train
from pharmasig.sources.workspace import shared_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under 0.5, by a model learnt from the marked ones. Empty texts stay."""
    known = ~held_out(F.col("doc_id"))
    model = train(docs.filter(known), spark.read.parquet(f"{sf_dir}/labels.parquet").filter(known))
    return score_texts(docs, model).filter((F.col("toxicity") < 0.5) | (F.coalesce(F.length("text"), F.lit(0)) == 0)).drop("toxicity")


def _by_text(docs: DataFrame) -> DataFrame:
    """The texts with a hash of each in place of its number, which may be missing or repeated."""
    return docs.select(F.xxhash64("text").alias("doc_id"), "text")


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group linked by similar word runs. Texts without words all stay."""
    groups = similar_documents(_by_text(docs)).filter("n_shingles > 0").select(F.col("doc_id").alias("_text"), F.col("component_id").alias("_group")).distinct()
    named = docs.select("doc_id", F.xxhash64("text").alias("_text")).join(groups, "_text")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), F.col("doc_id"), F.col("_text"))).alias("first")
    # A row's text and number, which may be missing. All that takes whole texts goes by these, so that they move once.
    row = ["_text", "_id", "_nameless"]
    number, nameless = F.coalesce("doc_id", F.lit(0)).alias("_id"), F.isnull("doc_id").alias("_nameless")
    kept = named.groupBy("_group").agg(first).select("first.*").select("_text", number, nameless, F.lit(True).alias("_kept"))
    wordless = ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    # Rows that repeat the one that stays are numbered, and the first is taken.
    repeat = F.row_number().over(Window.partitionBy(*row).orderBy("source", "lang", "n_chars"))
    marked = docs.select("*", F.xxhash64("text").alias("_text"), number, nameless).withColumn("_repeat", repeat).join(kept, row, "left")
    return marked.filter(wordless | (F.col("_kept") & (F.col("_repeat") == 1))).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    hits = benchmark_overlap(_by_text(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")).filter("n_hit > 0")
    hits = hits.select(F.col("doc_id").alias("_text")).distinct()
    return docs.withColumn("_text", F.xxhash64("text")).join(hits, "_text", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as a mix of the sources by weight takes them."""
    mixed = mix_sources(docs).filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return mixed.select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in random order, with the shard and the place in it."""
    return shuffled_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_similar),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the last one's table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        write_parquet(stage(spark, docs, sf_dir), f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
