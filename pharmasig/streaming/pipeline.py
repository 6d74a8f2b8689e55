"""Continuous cleaning of the flattened extract, with running counts and signals.

Raw mentions are read as a stream (a landing folder of Parquet files here; a
message bus works the same way).  Per micro-batch:

1. Row-level cleaning, the same expressions as the batch job; the rows are
   appended to a log (one folder per batch) as they are, without a shuffle.
2. The log's few columns that decide on counts are grouped by (report, drug,
   reaction) triple.  The kept row of a triple is the one with the smallest line
   number, so one pass tells which row was kept before the batch and which is
   kept now, also when an earlier line number arrives late.
3. Where the two differ, +1 / -1 goes into the serious case counts per pair and
   quarter and into the quarter-outcome counts; the pair counts, the signal
   table and the quarterly series of the tracked pairs are then rewritten from them.

A batch reads the log but moves only rows of its own reports.  If it has many, their
ids aren't sent to the tasks that read the log, only those of reports that earlier batches
have too.  The count tables are bounded by
the drug x reaction x quarter and quarter x outcome vocabularies.  Every sink output of
batch ``n`` is written as version ``n`` from versions before ``n``, so a batch
replayed after a restart overwrites its own output rather than counting
twice; the checkpoint holds the source offsets.  The clean and serious tables
are compacted from the log on demand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from pharmasig.functions.labels import OUTCOME_ORDER
from pharmasig.functions.text import blank_to_null
from pharmasig.operators.cleaning import (
    CLEAN_COLUMNS_MENTIONS,
    TRIPLE,
    deduplicate,
    prepare_reports,
    serious_subset,
)
from pharmasig.operators.disproportion import contingency_from_pairs, signals_from_cells
from pharmasig.operators.trends import pairs_over_quarters, series_from_quarterly, tracked_signals
from pharmasig.options import NOTEBOOK
from pharmasig.plans.inputs import spread_by_report
from pharmasig.sources.results import CLEAN_MENTIONS_SCHEMA as MENTIONS_CLEAN_SCHEMA
from pharmasig.sources.stored import read_table, store, write_table
from pharmasig.sources.tables import MENTIONS_SCHEMA
from pharmasig.sources.versions import latest_version, version_path
from pharmasig.sources.workspace import checkpointed

# Most rows of a batch whose report ids are broadcast to pick their rows from the log.
FEW_ROWS = 100_000
# Most reports shared with earlier batches that are broadcast likewise (about 40 MB once hashed).
FEW_SHARED = 500_000

LOG_SCHEMA = T.StructType(MENTIONS_CLEAN_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
PAIR_SCHEMA = T.StructType(
    [T.StructField("drug", T.StringType()), T.StructField("reaction", T.StringType()), T.StructField("n", T.LongType())]
)
QUARTER_SCHEMA = T.StructType(
    [T.StructField("quarter", T.StringType()), T.StructField("outcome", T.StringType()), T.StructField("n", T.LongType())]
)
CASE_SCHEMA = T.StructType(
    [T.StructField("drug", T.StringType()), T.StructField("reaction", T.StringType()),
     T.StructField("quarter", T.StringType()), T.StructField("n", T.LongType())]
)


class StreamTables:
    """Folder layout of one continuous cleaning pipeline."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/_checkpoint"
        self.changes = f"{self.root}/changes"
        self.case_counts = f"{self.root}/case_counts"
        self.pair_counts = f"{self.root}/pair_counts"
        self.quarter_counts = f"{self.root}/quarter_counts"
        self.signals = f"{self.root}/signals"
        self.series = f"{self.root}/series"
        self.clean = f"{self.root}/clean"
        self.serious = f"{self.root}/serious"


def _cell() -> F.Column:
    """Quarter and outcome as one number, which aggregations hold in place: '2016Q1' and DE give 20161 * 8 + 1."""
    quarter = F.coalesce(F.replace("quarter", F.lit("Q"), F.lit("")).cast("int"), F.lit(0))
    return (quarter * 8 + F.array_position(F.lit(list(OUTCOME_ORDER)), F.col("outcome"))).cast("int")


def _of_cell(cell: str) -> tuple[F.Column, F.Column]:
    """The quarter (null if the row has none) and the outcome of a number made by ``_cell``."""
    digits = F.lpad(F.floor(F.col(cell) / 8).cast("string"), 5, "0")
    quarter = F.when(F.col(cell) >= 8, F.concat(F.substring(digits, 1, 4), F.lit("Q"), F.substring(digits, 5, 1)))
    return quarter.alias("quarter"), F.element_at(F.lit(list(OUTCOME_ORDER)), F.col(cell) % 8).alias("outcome")


def count_changes(log: DataFrame, batch_id: int) -> DataFrame:
    """Kept rows that a batch adds (or takes, as negative ``n``) per drug, reaction, quarter and outcome.

    ``log`` has the cleaned rows of this batch and of those before it.
    """
    earlier_line = F.when(F.col("batch_id") < batch_id, F.col("line_no"))
    rows = log.select(*TRIPLE, "line_no", earlier_line.alias("earlier_line"), _cell().alias("cell"))
    kept = spread_by_report(rows, "report_id").groupBy(*TRIPLE).agg(
        F.min_by("cell", "line_no").alias("now"), F.min_by("cell", "earlier_line").alias("was"))
    moved = kept.filter(~F.col("now").eqNullSafe(F.col("was")))
    steps = F.array(F.struct(F.col("now").alias("cell"), F.lit(1).alias("n")), F.struct(F.col("was").alias("cell"), F.lit(-1).alias("n")))
    drug, rxn = blank_to_null("drug").alias("drug"), blank_to_null("reaction").alias("reaction")
    counts = moved.select(drug, rxn, F.inline(steps)).filter("cell is not null").groupBy("drug", "reaction", "cell")
    return counts.agg(F.sum("n").alias("n")).filter("n != 0").select("drug", "reaction", *_of_cell("cell"), "n")


def rows_to_compare(log: DataFrame, batch_id: int, few_rows: bool, few_shared: int = FEW_SHARED) -> DataFrame:
    """The rows of a batch and the earlier rows of its reports, on which alone its changes depend.

    Most reports of a large batch are new.  One count over the report ids of the log tells those
    that are not.  More than ``few_shared`` of them are not picked out: the whole log is returned.
    """
    if batch_id == 0:
        return log
    batch = log.filter(F.col("batch_id") == batch_id)
    if few_rows:
        reports = batch.select(F.col("report_id").alias("_report")).distinct()
    else:
        seen = log.groupBy(F.col("report_id").alias("_report")).agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("last"))
        reports = checkpointed(seen.filter((F.col("first") < batch_id) & (F.col("last") == batch_id)).select("_report"))
        if reports.count() > few_shared:
            return log
    earlier = log.filter(F.col("batch_id") < batch_id)
    return batch.unionByName(earlier.join(F.broadcast(reports), F.col("report_id").eqNullSafe(F.col("_report")), "left_semi"))


def _previous(spark: SparkSession, path: str, schema, batch_id: int) -> DataFrame:
    n = latest_version(spark, path, before=batch_id)
    if n is None:
        return spark.createDataFrame([], schema)
    return read_table(spark, version_path(path, n), schema)


def _write_version(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write ``df`` as version ``batch_id`` of the table at ``path`` and read it back."""
    write_table(df, version_path(path, batch_id))
    return read_table(df.sparkSession, version_path(path, batch_id), df.schema)


def _fold(prev: DataFrame, deltas: DataFrame, keys) -> DataFrame:
    return prev.unionByName(deltas).groupBy(*keys).agg(F.sum("n").cast("long").alias("n")).filter(F.col("n") != 0)


def _read_log(spark: SparkSession, tables: StreamTables) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(tables.changes)


def apply_changes(rows: DataFrame, batch_id: int, tables: StreamTables, p=NOTEBOOK) -> None:
    """The sink of one micro-batch of cleaned rows (idempotent for a given ``batch_id``)."""
    spark = rows.sparkSession
    written = Observation()
    write_table(rows.observe(written, F.count(F.lit(1)).alias("n")), f"{tables.changes}/batch_id={batch_id}")
    log = _read_log(spark, tables).filter(F.col("batch_id") <= batch_id)
    rows = rows_to_compare(log, batch_id, written.get["n"] <= FEW_ROWS)
    changes = checkpointed(count_changes(rows, batch_id))

    serious = changes.filter(F.col("outcome") != "OT").select(*CASE_SCHEMA.names)
    dated = changes.filter(F.col("quarter").isNotNull()).select(*QUARTER_SCHEMA.names)
    cases = _fold(_previous(spark, tables.case_counts, CASE_SCHEMA, batch_id), serious, CASE_SCHEMA.names[:3])
    cases = _write_version(cases, tables.case_counts, batch_id)
    pairs = _write_version(pairs_over_quarters(cases), tables.pair_counts, batch_id)
    quarters = _fold(_previous(spark, tables.quarter_counts, QUARTER_SCHEMA, batch_id), dated, QUARTER_SCHEMA.names[:2])
    _write_version(quarters, tables.quarter_counts, batch_id)
    signals = _write_version(signals_from_cells(contingency_from_pairs(pairs), p), tables.signals, batch_id)
    _write_version(series_from_quarterly(cases, tracked_signals(signals, p), p), tables.series, batch_id)


def start_mentions_stream(spark: SparkSession, source: str, keywords, tables: StreamTables,
                          file_glob: str | None = None, max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Start the pipeline over the Parquet mention files in folder ``source``.

    ``file_glob`` limits the files taken from the folder (new files matching
    it are picked up as they land); returns the StreamingQuery.
    """
    reader = spark.readStream.schema(MENTIONS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source)
    prepared = prepare_reports(raw, keywords, NOTEBOOK, complete_only=True).select(*CLEAN_COLUMNS_MENTIONS)
    writer = (
        prepared.writeStream.option("checkpointLocation", tables.checkpoint)
        .foreachBatch(lambda df, batch_id: apply_changes(df, batch_id, tables))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def compact_clean(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Materialise the clean and serious tables from the log; returns the clean table."""
    try:
        log = _read_log(spark, tables)
    except AnalysisException:
        return spark.createDataFrame([], MENTIONS_CLEAN_SCHEMA)
    kept = deduplicate(spread_by_report(log.drop("batch_id"), "report_id"))
    clean = kept.withColumns({"drug": blank_to_null("drug"), "reaction": blank_to_null("reaction")})
    clean = store(clean.select(*CLEAN_COLUMNS_MENTIONS), tables.clean)
    store(serious_subset(clean), tables.serious)
    return clean


def latest_table(spark: SparkSession, path: str, schema) -> DataFrame:
    n = latest_version(spark, path)
    if n is None:
        return spark.createDataFrame([], schema)
    return read_table(spark, version_path(path, n), schema)
