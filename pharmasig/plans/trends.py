"""Quarterly follow-up jobs of the tracked High signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmasig.operators import disproportion as D
from pharmasig.operators import trends as T
from pharmasig.options import MODULE, NOTEBOOK, Preset, preset
from pharmasig.plans.cleaning import (
    SERIOUS_REPORTS_MODULE_SQL,
    SERIOUS_REPORTS_NOTEBOOK_SQL,
    serious_view,
)
from pharmasig.plans.signals import DETECT_SIGNALS_MODULE_SQL, DETECT_SIGNALS_NOTEBOOK_SQL
from pharmasig.plans.inputs import workspace
from pharmasig.sources.stored import store


def signals_and_series(serious: DataFrame, p: "Preset | str | None" = None, n: int = 50) -> tuple[DataFrame, DataFrame]:
    """Signal table and tracked quarterly series from one pass over the serious rows."""
    p = preset(p)
    by_quarter = T.quarterly_pairs(serious)
    signals = D.signals_from_cells(D.contingency_from_pairs(T.pairs_over_quarters(by_quarter)), p)
    return signals, T.series_from_quarterly(by_quarter, T.tracked_signals(signals, p, n), p)


def timeseries_job(spark: SparkSession, data_dir: str, p: "Preset | str | None" = None, n: int = 50) -> DataFrame:
    """The quarterly series of the tracked pairs, stored."""
    p = preset(p)
    return store(series_view(spark, data_dir, p, n), workspace(spark, data_dir).path(f"timeseries_{p.name}"))


def signal_timeseries_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries_job(spark, data_dir, NOTEBOOK)


def signal_timeseries_module(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries_job(spark, data_dir, MODULE)


def series_view(spark: SparkSession, data_dir: str, p: "Preset | str | None" = None, n: int = 50) -> DataFrame:
    """The tracked series from the raw extract, storing no table (the quarterly counts are checkpointed)."""
    return signals_and_series(serious_view(spark, data_dir, p), p, n)[1]


def tracked_signals_notebook(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    return T.tracked_signals(D.detect_signals(serious_view(spark, data_dir, NOTEBOOK), NOTEBOOK), NOTEBOOK, n)


def tracked_signals_module(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    return T.tracked_signals(D.detect_signals(serious_view(spark, data_dir, MODULE), MODULE), MODULE, n)


def pair_series(spark: SparkSession, data_dir: str, drug: str | None = None, reaction: str | None = None) -> DataFrame:
    """One pair's series; by default the first tracked pair by drug, then reaction.

    The default pair is picked inside the plan (a one-row broadcast semi
    join), so detection runs once and nothing waits on the driver. A drug
    without a reaction, or the reverse, is an error.
    """
    if (drug is None) != (reaction is None):
        raise ValueError("name both the drug and the reaction of a pair, or neither")
    signals, ts = signals_and_series(serious_view(spark, data_dir, NOTEBOOK), NOTEBOOK)
    if drug is not None:
        return T.pair_series(ts, drug, reaction)
    first = T.tracked_signals(signals, NOTEBOOK).orderBy("drug", "reaction").limit(1).select(*T.PAIR)
    return ts.join(F.broadcast(first), list(T.PAIR), "left_semi").orderBy("quarter").select("quarter", "cases")


def rolling_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.rolling_cases(series_view(spark, data_dir, NOTEBOOK))


def series_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.series_peak(series_view(spark, data_dir, NOTEBOOK))


def quarter_over_quarter_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.quarter_over_quarter_change(series_view(spark, data_dir, NOTEBOOK))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views named after the input tables.
# ---------------------------------------------------------------------------
TRACKED_SIGNALS_NOTEBOOK_SQL = f"""
SELECT drug, reaction, prr, cases FROM ({DETECT_SIGNALS_NOTEBOOK_SQL}) s WHERE priority = 'High'
ORDER BY drug, reaction LIMIT 50
"""
TRACKED_SIGNALS_MODULE_SQL = f"""
SELECT drug, reaction, prr, cases FROM ({DETECT_SIGNALS_MODULE_SQL}) s WHERE priority = 'High'
ORDER BY prr DESC, drug, reaction LIMIT 50
"""
SIGNAL_TIMESERIES_NOTEBOOK_SQL = f"""
SELECT s.drug, s.reaction, s.quarter, count(*) AS cases
FROM ({SERIOUS_REPORTS_NOTEBOOK_SQL}) s JOIN ({TRACKED_SIGNALS_NOTEBOOK_SQL}) t
  ON s.drug = t.drug AND s.reaction = t.reaction
WHERE s.report_date IS NOT NULL GROUP BY 1, 2, 3
"""
SIGNAL_TIMESERIES_MODULE_SQL = f"""
WITH s AS ({SERIOUS_REPORTS_MODULE_SQL})
SELECT s.drug, s.reaction, coalesce(s.quarter, 'NaT') AS quarter, count(*) AS cases
FROM s JOIN ({TRACKED_SIGNALS_MODULE_SQL}) t ON s.drug = t.drug AND s.reaction = t.reaction
WHERE (SELECT count(report_date) FROM s) > 0 GROUP BY 1, 2, 3
"""
PAIR_SERIES_SQL = f"""
SELECT quarter, cases FROM ({SIGNAL_TIMESERIES_NOTEBOOK_SQL}) ts
WHERE (drug, reaction) = (SELECT (drug, reaction) FROM ({TRACKED_SIGNALS_NOTEBOOK_SQL}) t ORDER BY drug, reaction
  LIMIT 1)
ORDER BY quarter
"""
ROLLING_CASES_SQL = f"""
SELECT drug, reaction, quarter, cases,
  avg(cases) OVER (PARTITION BY drug, reaction ORDER BY quarter ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
    AS rolling_avg
FROM ({SIGNAL_TIMESERIES_NOTEBOOK_SQL}) ts
"""
SERIES_PEAK_SQL = f"""
SELECT drug, reaction, CAST(sum(cases) AS BIGINT) AS total_cases, max(cases) AS peak_cases,
  arg_min(quarter, (-cases, quarter)) AS peak_quarter
FROM ({SIGNAL_TIMESERIES_NOTEBOOK_SQL}) ts GROUP BY 1, 2
"""
QUARTER_OVER_QUARTER_CHANGE_SQL = f"""
SELECT drug, reaction, quarter, cases, lag(quarter) OVER w AS previous_quarter, lag(cases) OVER w AS previous_cases,
  cases - lag(cases) OVER w AS change
FROM ({SIGNAL_TIMESERIES_NOTEBOOK_SQL}) ts WINDOW w AS (PARTITION BY drug, reaction ORDER BY quarter)
"""
