"""Shuffled shards of near-equal row counts, by a two-pass external shuffle.

The first pass scatters the rows over buckets that fit in memory, by a seeded hash.
The second gives each bucket a Fisher-Yates permutation, and its rows the next free
places in the overall order, which is then dealt out to the shards in turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pharmasig.llm.tables import stored

# Text bytes of a bucket, about.
BUCKET_BYTES = 16 << 20


def shuffled_shards(docs: DataFrame, shards: int = 8, seed: int = 1, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All rows and columns of ``docs`` with ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0).

    The shards' row counts are at most one apart. Equal settings and rows give
    equal shards. Columns named ``shard`` or ``slot`` are replaced. Null and empty
    texts, null ids and repeated rows are dealt out like any other row.
    """
    docs = docs.drop("shard", "slot")
    given = docs.columns
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    # The text takes part in the hash, so that rows without an id don't meet in one bucket.
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in given]).alias("_row"), size.alias("_size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("_hash"))
    total = row.agg(F.sum("_size")).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    row = row.withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    counts = stored(row.groupBy("_bucket").agg(F.count("*").alias("_rows")).repartitionByRange("_bucket").sortWithinPartitions("_bucket"))
    before = F.sum("_rows").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("_bucket", F.coalesce(before, F.lit(0)).alias("_start"))
    orders = stored(counts.select("_bucket", F.shuffle(F.sequence(F.lit(0), F.col("_rows") - 1), seed).alias("_order")).join(starts, "_bucket"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy("_hash", "_size"))
    dealt = row.withColumn("_place", place).join(orders, "_bucket").withColumn("_at", F.col("_start") + F.element_at("_order", F.col("_place")))
    return dealt.select("_row.*", (F.col("_at") % shards).cast("int").alias("shard"), F.floor(F.col("_at") / shards).alias("slot"))


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write ``docs`` to one folder for each shard under ``path``, sorted by slot; the folder must be new."""
    shuffled_shards(docs, **options).repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in eight shuffled shards of equal row counts."""
    dealt = shuffled_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
    text = F.coalesce("text", F.lit(""))
    return dealt.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
