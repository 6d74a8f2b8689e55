"""Streaming jobs: continuous cleaning with running counts and signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from pharmasig.options import NOTEBOOK
from pharmasig.plans.cleaning import CLEAN_REPORTS_NOTEBOOK_SQL, SERIOUS_REPORTS_NOTEBOOK_SQL
from pharmasig.plans.inputs import keywords_for, workspace
from pharmasig.sources.results import SERIES_SCHEMA, SIGNAL_SCHEMA
from pharmasig.sources.tables import MENTIONS
from pharmasig.streaming.pipeline import (
    PAIR_SCHEMA,
    QUARTER_SCHEMA,
    StreamTables,
    compact_clean,
    latest_table,
    start_mentions_stream,
)


def run_mentions_stream(spark: SparkSession, data_dir: str, source: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamTables:
    """Process every mention file not yet seen, resuming from the checkpoint.

    ``source`` is the landing folder (or glob) new mention files arrive in; by
    default the ``report_mentions`` files of ``data_dir``.  The biologic
    keywords come from ``data_dir``.  Progress and state live in the shared
    workspace of the source, so a stopped run resumes where it ended.
    """
    if source is None:
        source, file_glob = data_dir, f"{MENTIONS}*.parquet"
    else:
        file_glob = None
    tables = StreamTables(workspace(spark, source).path("stream_notebook"))
    query = start_mentions_stream(
        spark, source, keywords_for(spark, data_dir, NOTEBOOK), tables, file_glob, max_files_per_trigger
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return tables


def stream_clean_reports(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Clean table kept current by the stream, compacted from its change log."""
    return compact_clean(spark, run_mentions_stream(spark, data_dir, source))


def stream_serious_pair_counts(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Running serious cases per non-null (drug, reaction)."""
    t = run_mentions_stream(spark, data_dir, source)
    counts = latest_table(spark, t.pair_counts, PAIR_SCHEMA)
    return counts.filter(F.col("drug").isNotNull() & F.col("reaction").isNotNull()).select(
        "drug", "reaction", F.col("n").alias("cases")
    )


def stream_outcome_by_quarter(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Running clean rows per (receipt quarter, outcome), late rows in their own quarter."""
    t = run_mentions_stream(spark, data_dir, source)
    return latest_table(spark, t.quarter_counts, QUARTER_SCHEMA).select(
        "quarter", "outcome", F.col("n").alias("reports")
    )


def stream_signal_detection(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """The signal table as rewritten after the latest micro-batch."""
    t = run_mentions_stream(spark, data_dir, source)
    return latest_table(spark, t.signals, SIGNAL_SCHEMA)


def stream_signal_timeseries(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Quarterly serious cases of the pairs tracked now, as rewritten after the latest micro-batch."""
    t = run_mentions_stream(spark, data_dir, source)
    return latest_table(spark, t.series, SERIES_SCHEMA)


def signal_changes(spark: SparkSession, signals_root: str) -> DataFrame:
    """Pairs that entered or left the signal table at each micro-batch.

    Batch ``n`` rewrites the signal table as version ``n`` (every batch writes
    one, so versions are consecutive).  A pair entered at ``n`` when it is in
    version ``n`` but not ``n - 1`` (all pairs of the first version entered);
    it left at ``n`` when it is in ``n - 1`` but not ``n``.  Two anti joins on
    (drug, reaction, batch); the values shown are those of the version the
    pair is in.
    """
    with_version = T.StructType(SIGNAL_SCHEMA.fields + [T.StructField("v", T.LongType())])
    try:
        versions = spark.read.schema(with_version).parquet(signals_root)
    except AnalysisException:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    cur = versions.select("drug", "reaction", "cases", "prr", "priority", F.col("v").alias("batch_id"))
    prev = cur.withColumn("batch_id", F.col("batch_id") + 1)
    keys = ["drug", "reaction", "batch_id"]
    last = versions.agg(F.max("v")).scalar()
    entered = cur.join(prev.select(*keys), keys, "left_anti").withColumn("change", F.lit("entered"))
    left = prev.filter(F.col("batch_id") <= last).join(cur.select(*keys), keys, "left_anti").withColumn(
        "change", F.lit("left")
    )
    return entered.unionByName(left).select("batch_id", "change", "drug", "reaction", "cases", "prr", "priority")


def signal_changes_by_batch(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Run the stream over what has arrived, then list the signal table's changes per batch."""
    t = run_mentions_stream(spark, data_dir, source)
    return signal_changes(spark, t.signals)


CHANGE_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("change", T.StringType()),
     T.StructField("drug", T.StringType()), T.StructField("reaction", T.StringType()),
     T.StructField("cases", T.LongType()), T.StructField("prr", T.DoubleType()),
     T.StructField("priority", T.StringType())]
)


# Reference SQL (DuckDB dialect): the final state once every row has arrived.
STREAM_SERIOUS_PAIR_COUNTS_SQL = f"""
SELECT drug, reaction, count(*) AS cases FROM ({SERIOUS_REPORTS_NOTEBOOK_SQL}) s
WHERE drug IS NOT NULL AND reaction IS NOT NULL GROUP BY drug, reaction
"""
STREAM_OUTCOME_BY_QUARTER_SQL = f"""
SELECT quarter, outcome, count(*) AS reports FROM ({CLEAN_REPORTS_NOTEBOOK_SQL}) c
WHERE report_date IS NOT NULL GROUP BY quarter, outcome
"""
