"""Input resolution shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pharmasig.operators.cleaning import prepare_reports
from pharmasig.options import Preset, preset
from pharmasig.sources.tables import (
    KEYWORDS,
    MENTIONS,
    SAFETY,
    keyword_list,
    read_keywords,
    read_mentions,
    read_safety_reports,
    table_path,
)
from pharmasig.sources.workspace import Workspace


# Stored bytes that one task takes of reports dealt out by number: some 350,000 mentions in Parquet.
PART_BYTES = 8 << 20


def spread_by_report(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition rows by report id into parts of a bounded size, at least one per task slot.

    Whatever sorts or counts the rows of a part then needs no more memory when the input
    grows.  Left in the splits of the scan, a part may be a whole large file, which
    deduplication would sort before it moves anything.  Partitioning by the report id is
    free for deduplication: rows of one (report, drug, reaction) triple share a report id,
    so the dedup window needs no second exchange.
    """
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-size // PART_BYTES)), key)


def raw_reports(spark: SparkSession, data_dir: str, p: "Preset | str | None" = None) -> DataFrame:
    """The raw extract of the preset's layout, spread over the task slots for deduplication."""
    p = preset(p)
    if p.layout == "mentions":
        return spread_by_report(read_mentions(spark, table_path(data_dir, MENTIONS)), "report_id")
    return spread_by_report(read_safety_reports(spark, table_path(data_dir, SAFETY)), "safetyreportid")


def keywords_for(spark: SparkSession, data_dir: str, p: "Preset | str | None" = None) -> list[str]:
    """Biologic keywords of the preset's lists."""
    return keyword_list(read_keywords(spark, table_path(data_dir, KEYWORDS)), preset(p).keyword_lists)


def prepared_reports(spark: SparkSession, data_dir: str, p: "Preset | str | None" = None) -> DataFrame:
    """Row-level cleaned reports, before deduplication."""
    p = preset(p)
    return prepare_reports(raw_reports(spark, data_dir, p), keywords_for(spark, data_dir, p), p)


def workspace(spark: SparkSession, data_dir: str) -> Workspace:
    return Workspace.for_inputs(spark, data_dir)
