"""Mixing the sources of a corpus to target weights.

Each source first gets as many whole copies of all its documents as fit its target.
What is left is a Pareto sample: documents are ranked by their random odds divided by
their inclusion odds, and the first that fill the target are taken once more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pharmasig.llm.tables import stored

# Steps of the rank in which words are first added up, so that no task sorts a whole source.
STEPS = 1024
# Times the rest of a target is filled up with documents that still fit.
PASSES = 4
# A source's figures take some 200 bytes; so many sources are sent to every task, more are joined.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Runs of characters between white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Add ``place`` (by source name, null last), ``weight`` and ``target`` to ``source``, ``source_size``.

    Weights are dealt out in turn. The targets share all words by weight, but none
    exceeds ``most`` times its source's; what is cut goes to the others by weight.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    sources = sources.withColumn("weight", F.element_at(cycle, (F.col("place") % len(weights) + 1).cast("int")))
    # With the sources in the order in which they reach their limit, the common level
    # of words for a unit of weight is the highest that any number of full sources gives.
    rank = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    full = F.coalesce(F.sum(most * F.col("source_size")).over(rank.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(rank.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    level = F.max((F.sum("source_size").over(every) - F.col("full")) / F.col("open")).over(every)
    sources = sources.withColumn("full", full).withColumn("open", open_weight)
    return sources.withColumn("target", F.least(most * F.col("source_size"), F.col("weight") * level)).drop("full", "open")


def _rank(seed: int) -> Column:
    """Random odds over inclusion odds, as a number from 0 to 1. Longer documents have better odds."""
    u = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 40)) + 0.5) / (1 << 40)
    share = F.least(F.greatest(F.try_divide("rest", "source_size"), F.lit(1e-6)), F.lit(1 - 1e-6))
    relative = F.least(F.try_divide(F.col("size") * F.col("source_rows"), "source_size"), F.lit(3.0))
    chance = 1 - F.pow(1 - share, F.greatest(relative, F.lit(0.1)))
    odds = (u / (1 - u)) / (chance / (1 - chance))
    return F.coalesce(odds / (1 + odds), u)


def _fill(rows: DataFrame, sources: DataFrame, k: int) -> DataFrame:
    """Add the rank up to which pass ``k`` takes documents that fit, ``upto{k}``, and what then remains, ``gap{k+1}``."""
    gap = F.col(f"gap{k}")
    fits = rows.join(sources.select("place", gap), "place").filter(~_taken(k) & (F.col("size") <= gap))
    fits = fits.withColumn("step", F.floor(F.col("rank") * STEPS))
    steps = fits.groupBy("place", "step", gap).agg(F.sum("size").alias("words"), F.max("rank").alias("top"))
    steps = stored(steps.withColumn("sum", F.sum("words").over(Window.partitionBy("place").orderBy("step"))))
    whole = steps.filter(F.col("sum") <= gap).select("place", F.col("top").alias("upto"), "sum")
    # The first step that doesn't fit as a whole is taken up to the last document that does.
    edge = steps.filter(F.col("sum") > gap).groupBy("place").agg(F.min(F.struct("step", (F.col("sum") - F.col("words")).alias("before"))).alias("edge")).select("place", "edge.*")
    part = fits.join(F.broadcast(edge) if sources.count() <= BROADCAST_SOURCES else edge, ["place", "step"])
    part = part.withColumn("sum", F.col("before") + F.sum("size").over(Window.partitionBy("place").orderBy("rank")))
    best = whole.union(part.filter(F.col("sum") <= gap).select("place", F.col("rank").alias("upto"), "sum")).groupBy("place").agg(F.max(F.struct("upto", "sum")).alias("best"))
    found = sources.join(best, "place", "left")
    return found.withColumn(f"upto{k}", F.coalesce("best.upto", F.lit(-1.0))).withColumn(f"gap{k + 1}", gap - F.coalesce("best.sum", F.lit(0))).drop("best")


def _taken(passes: int) -> Column:
    """Whether one of the first passes takes a document."""
    hits = [(F.col("size") <= F.col(f"gap{k}")) & (F.col("rank") <= F.col(f"upto{k}")) for k in range(passes)]
    return reduce(lambda a, b: a | b, hits, F.lit(False))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 1) -> DataFrame:
    """All rows and columns of ``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    Sources in order of their names, null last, weigh ``weights`` in turn, and their
    targets share the words of the corpus (see ``source_targets``). ``copies`` says how
    often the mix takes the document, ``most`` times at most. Equal rows get equal
    copies, and reruns agree. Texts that are null or have no words have size 0 and
    are copied like their source; a source without any word is taken once. Columns with the names of new ones are replaced.
    """
    new = ["size", "source_size", "target", "copies"]
    docs = docs.drop(*new)
    given = docs.columns
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in given]).alias("row"), "doc_id", "text", "source").withColumn("size", word_count(F.col("text")))
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    sources = source_targets(sources, weights, most)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size") + 1e-9), F.lit(0))
    sources = sources.withColumn("whole", whole).withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
    sources = stored(sources.withColumn("gap0", F.col("rest")))
    few = sources.count() <= BROADCAST_SOURCES

    def with_source(table: DataFrame, columns: DataFrame) -> DataFrame:
        columns = columns.withColumnRenamed("source", "_source")
        return table.join(F.broadcast(columns) if few else columns, F.col("source").eqNullSafe(F.col("_source")))

    figures = sources.select("source", "place", "source_size", "source_rows", "rest")
    ranked = stored(with_source(rows.drop("row"), figures).select("place", "size", _rank(seed).alias("rank")))
    for k in range(PASSES):
        tried = sources.select("place", *[c for c in sources.columns if c.startswith(("gap", "upto"))])
        left = ranked.join(F.broadcast(tried.drop(f"gap{k}")) if few else tried.drop(f"gap{k}"), "place")
        sources = stored(_fill(left, sources, k))
    out = with_source(rows, sources).withColumn("rank", _rank(seed))
    copies = F.least(F.lit(most).cast("long"), F.col("whole") + _taken(PASSES).cast("long"))
    copies = F.when(F.col("source_size") == 0, F.lit(1).cast("long")).otherwise(copies)
    return out.withColumn("copies", copies).select("row.*", *new)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighing 5, 2 and 1 in turn, takes of each document."""
    mix = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
