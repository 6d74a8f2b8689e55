"""Review jobs over the stored signal table and the clean table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pharmasig.operators import review
from pharmasig.options import NOTEBOOK
from pharmasig.plans.cleaning import CLEAN_REPORTS_NOTEBOOK_SQL, clean_view
from pharmasig.plans.inputs import keywords_for, workspace
from pharmasig.plans.signals import DETECT_SIGNALS_NOTEBOOK_SQL, signals_view
from pharmasig.sources.results import read_results
from pharmasig.sources.stored import write_table


def signals_with_biologic_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signal table, written by the signal job and reloaded, with the biologic tag."""
    path = workspace(spark, data_dir).path("signals_for_review", uuid.uuid4().hex)
    write_table(signals_view(spark, data_dir, NOTEBOOK), path)
    return read_results(spark, path, "signals", keywords=keywords_for(spark, data_dir, NOTEBOOK))


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signals and their tag as a lazy plan, for jobs that only look at them once."""
    return review.with_biologic_flag(signals_view(spark, data_dir, NOTEBOOK), keywords_for(spark, data_dir, NOTEBOOK), overwrite=True)


def _view(spark, data_dir):
    return review.filter_signals(_tagged(spark, data_dir))


def filter_signals(spark: SparkSession, data_dir: str, drugs=(), min_prr: float = 2.0, min_ror: float = 1.0,
                   priorities=("High", "Medium"), biologic_only: bool = False) -> DataFrame:
    return review.filter_signals(_tagged(spark, data_dir), drugs, min_prr, min_ror,
                                 priorities, biologic_only)


def signal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review view's display columns, strongest PRR first."""
    return review.signal_table(_view(spark, data_dir))


def view_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.view_metrics(_view(spark, data_dir))


def drug_top_reactions(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    return review.drug_top_reactions(_view(spark, data_dir), n)


def ratio_comparison(spark: SparkSession, data_dir: str, n: int = 2000) -> DataFrame:
    return review.ratio_comparison(_view(spark, data_dir), n)


def dataset_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.dataset_headline(clean_view(spark, data_dir, NOTEBOOK))


def signal_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.signal_headline(_tagged(spark, data_dir))


def signals_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.signals_by_class(_tagged(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views named after the input tables.
# ---------------------------------------------------------------------------
SIGNALS_WITH_BIOLOGIC_FLAG_SQL = f"""
SELECT s.*, coalesce((SELECT bool_or(contains(s.drug, k.keyword)) FROM biologic_keywords k
  WHERE k.list_name = 'core'), false) AS is_biologic
FROM ({DETECT_SIGNALS_NOTEBOOK_SQL}) s
"""
FILTER_SIGNALS_SQL = f"""
SELECT * FROM ({SIGNALS_WITH_BIOLOGIC_FLAG_SQL}) v
WHERE prr >= 2 AND coalesce(ror, 0) >= 1 AND priority IN ('High', 'Medium')
"""
SIGNAL_TABLE_SQL = f"""
SELECT drug, reaction, cases, prr, prr_lower, prr_upper, ror, ror_lower, ror_upper, priority, is_biologic
FROM ({FILTER_SIGNALS_SQL}) v
"""
VIEW_METRICS_SQL = f"""
SELECT count(*) AS signals, count(*) FILTER (WHERE priority = 'High') AS high_signals,
  count(DISTINCT drug) AS drugs, count(DISTINCT reaction) AS reactions FROM ({FILTER_SIGNALS_SQL}) v
"""
DRUG_TOP_REACTIONS_SQL = f"""
SELECT drug, reaction, prr, prr_upper, prr_upper - prr AS error_width, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY drug ORDER BY prr DESC, reaction) AS rank FROM ({FILTER_SIGNALS_SQL}) v
) r WHERE rank <= 15
"""
RATIO_COMPARISON_SQL = f"""
SELECT drug, reaction, prr, ror, priority FROM ({FILTER_SIGNALS_SQL}) v
WHERE prr IS NOT NULL AND ror IS NOT NULL ORDER BY prr DESC, drug, reaction LIMIT 2000
"""
DATASET_HEADLINE_SQL = f"""
SELECT count(*) AS rows, CAST(sum(coalesce(try_cast(serious AS DOUBLE), 0)) AS BIGINT) AS serious_total,
  count(*) FILTER (WHERE is_serious) AS serious_rows, count(DISTINCT drug) AS unique_drugs,
  count(DISTINCT reaction) AS unique_reactions
FROM ({CLEAN_REPORTS_NOTEBOOK_SQL}) c
"""
SIGNAL_HEADLINE_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (WHERE priority = 'High') AS high,
  count(*) FILTER (WHERE is_biologic) AS biologic FROM ({SIGNALS_WITH_BIOLOGIC_FLAG_SQL}) v
"""
SIGNALS_BY_CLASS_SQL = f"""
SELECT is_biologic, priority, count(*) AS signals,
  CASE WHEN is_biologic THEN 'Biologic' ELSE 'Small Molecule' END AS drug_class
FROM ({SIGNALS_WITH_BIOLOGIC_FLAG_SQL}) v GROUP BY is_biologic, priority
"""
