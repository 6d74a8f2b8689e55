"""The whole analysis job of one layout: signals, tracked series, coefficients."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pharmasig.operators import disproportion as D
from pharmasig.operators import model as M
from pharmasig.operators import trends as T
from pharmasig.options import MODULE, Preset, preset
from pharmasig.plans.cleaning import clean_tables
from pharmasig.sources.stored import read_table, write_table
from pharmasig.sources.workspace import Workspace


def run_analysis(clean: DataFrame, serious: DataFrame, out: Workspace, p: "Preset | str | None" = None,
                 n_tracked: int = 50) -> DataFrame:
    """Signals, tracked series and coefficients from stored clean and serious tables.

    One checkpointed (drug, reaction, quarter) count table feeds both the
    cells and the series, so the serious rows are read once; the signal table
    is written and read back once, so the tracked-pair branch does not
    recompute the contingency.  An empty series or coefficient table
    is not written; the signal table is always written, empty or not.
    """
    p = preset(p)
    by_quarter = T.quarterly_pairs(serious)
    cells = D.contingency_from_pairs(T.pairs_over_quarters(by_quarter))
    signals = D.signals_from_cells(cells, p)
    write_table(signals, out.path("signals"))
    signals = read_table(clean.sparkSession, out.path("signals"), signals.schema)
    ts = T.series_from_quarterly(by_quarter, T.tracked_signals(signals, p, n_tracked), p)
    write_table(ts, out.path("timeseries"), skip_empty=True)
    try:
        coefs = M.outcome_model(clean, p)
    except M.SingleClassError:
        coefs = None
    if coefs is not None:
        write_table(coefs, out.path("coefficients"), skip_empty=True)
    return signals


def run_analysis_module(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean job, then the analysis job over the stored clean and serious tables.

    Each run writes its tables to a new folder, so none of them is left from another run.
    """
    clean, serious = clean_tables(spark, data_dir, MODULE)
    out = Workspace(Workspace.for_inputs(spark, data_dir).path("analysis_module", uuid.uuid4().hex))
    return run_analysis(clean, serious, out, MODULE)
