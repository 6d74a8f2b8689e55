"""Merging a newly loaded batch of raw mentions into a stored clean table.

The stored clean table is versioned (copy-on-write): merging writes version
n+1 from version n and the batch, keeping for every (report, drug, reaction)
the row with the smallest line number across both.  Re-merging a batch
produces identical rows, so a retried or repeated merge changes nothing.

Keys compare a stored null drug or reaction equal to an incoming empty text:
the clean table turns empty names into null only after deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmasig.operators.cleaning import clean_columns, clean_reports, serious_subset
from pharmasig.options import NOTEBOOK, Preset, preset
from pharmasig.plans.inputs import keywords_for, raw_reports, workspace
from pharmasig.sources.stored import read_table, write_table
from pharmasig.sources.versions import latest_version, version_path
from pharmasig.sources.workspace import checkpointed, stored_once

MERGE_KEYS = ("_k_report", "_k_drug", "_k_reaction")
# Most distinct report ids of a batch, or line numbers of rows that give way, that are
# broadcast (8-byte numbers: about 16 MB before hashing).
MAX_BROADCAST_REPORTS = 2_000_000


def _lines(df: DataFrame, name: str) -> DataFrame:
    """The merge keys of each row and its line number under ``name``."""
    drug, reaction = (F.coalesce(F.col(c), F.lit("")) for c in ("drug", "reaction"))
    return df.select(F.col("report_id").alias("_k_report"), drug.alias("_k_drug"), reaction.alias("_k_reaction"),
                     F.col("line_no").alias(name))


def _without(df: DataFrame, lines: DataFrame, max_broadcast: int) -> DataFrame:
    """Rows of ``df`` whose line number is not in ``lines``; few of these leave ``df`` unshuffled."""
    lines = lines.toDF("_line")
    if lines.count() <= max_broadcast:
        lines = F.broadcast(lines)
    return df.join(lines, F.col("line_no") == F.col("_line"), "left_anti")


def clean_batch(raw_batch: DataFrame, keywords, p: "Preset | str | None" = None) -> DataFrame:
    """Clean one batch on its own (the rows it would contribute to a full run)."""
    return clean_reports(raw_batch, keywords, p)


def merge_clean(stored: DataFrame, raw_batch: DataFrame, keywords, p: "Preset | str | None" = None,
                max_broadcast_reports: int = MAX_BROADCAST_REPORTS) -> DataFrame:
    """Upsert a raw batch into clean rows: smallest line number per triple wins.

    Only a triple that is both stored and in the batch loses a row: the one with the larger
    line number, or the batch's if both are copies.  Keys and line numbers alone tell which
    rows these are, so whole rows are written on without a shuffle while at most
    ``max_broadcast_reports`` give way on either side.  Stored keys are compared only for
    the batch's reports if there are at most so many.  The stored table holds one row per
    key, as every clean and merge run leaves it, and a line number names one of its rows.
    """
    p = preset(p)
    incoming = stored_once(clean_batch(raw_batch, keywords, p))
    current = stored.select(*clean_columns(p))
    known = _lines(current, "stored_line")
    reports = checkpointed(incoming.select(F.col("report_id").alias("_batch_report")).distinct())
    if reports.count() <= max_broadcast_reports:
        known = known.join(F.broadcast(reports), F.col("_k_report").eqNullSafe(F.col("_batch_report")), "left_semi")
    both = known.unionByName(_lines(incoming, "batch_line"), allowMissingColumns=True)
    lines = both.repartition("_k_report").groupBy(*MERGE_KEYS).agg(
        F.min("stored_line").alias("stored_line"), F.min("batch_line").alias("batch_line"))
    met = checkpointed(lines.filter("stored_line is not null and batch_line is not null").drop(*MERGE_KEYS))
    replaced = met.filter("batch_line < stored_line").select("stored_line")
    late = met.filter("batch_line >= stored_line").select("batch_line")
    return _without(current, replaced, max_broadcast_reports).unionByName(_without(incoming, late, max_broadcast_reports))


class VersionedCleanTables:
    """A clean table and its serious subset, stored as numbered versions."""

    def __init__(self, spark: SparkSession, root: str, p: "Preset | str | None" = None):
        self.spark = spark
        self.root = root
        self.p = preset(p)

    @property
    def clean_path(self) -> str:
        return f"{self.root}/clean"

    @property
    def serious_path(self) -> str:
        return f"{self.root}/serious"

    def write(self, clean: DataFrame, n: int) -> DataFrame:
        """Write version n of the clean table, then the serious subset cut from it."""
        write_table(clean, version_path(self.clean_path, n))
        stored = self.read(n, clean.schema)
        write_table(serious_subset(stored), version_path(self.serious_path, n))
        return stored

    def read(self, n: int, schema) -> DataFrame:
        return read_table(self.spark, version_path(self.clean_path, n), schema)

    def latest(self) -> int | None:
        return latest_version(self.spark, self.serious_path)


def utc_instant(text: str) -> F.Column:
    """The instant named by ``yyyy-MM-dd HH:mm:ss`` read as UTC, whatever the session time zone."""
    return F.to_timestamp(F.lit(text.strip().replace(" ", "T") + "Z"))


def append_batches(spark: SparkSession, raw: DataFrame, cut: str, keywords, tables: VersionedCleanTables) -> DataFrame:
    """Build the clean table from rows loaded before ``cut``, then merge the rest."""
    p = tables.p
    cut_ts = utc_instant(cut)
    first = raw.filter(F.col("load_ts") < cut_ts)
    second = raw.filter(~(F.col("load_ts") < cut_ts) | F.col("load_ts").isNull())
    v0 = tables.write(clean_reports(first, keywords, p), 0)
    return tables.write(merge_clean(v0, second, keywords, p), 1)


def append_clean_batch(spark: SparkSession, data_dir: str, cut: str = "2021-01-01 00:00:00") -> DataFrame:
    """Clean the rows loaded before ``cut`` (UTC), then upsert the later rows; returns the merged table."""
    tables = VersionedCleanTables(spark, workspace(spark, data_dir).path("incremental_notebook"), NOTEBOOK)
    raw = raw_reports(spark, data_dir, NOTEBOOK)
    return append_batches(spark, raw, cut, keywords_for(spark, data_dir, NOTEBOOK), tables)
