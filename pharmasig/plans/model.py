"""Outcome-model jobs: vocabulary, encodings, coefficients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pharmasig.operators import backtest
from pharmasig.operators import model as M
from pharmasig.options import MODULE, NOTEBOOK, Preset, preset
from pharmasig.plans.cleaning import (
    CLEAN_REPORTS_MODULE_SQL,
    CLEAN_REPORTS_NOTEBOOK_SQL,
    clean_view,
)
from pharmasig.plans.inputs import workspace
from pharmasig.sources.stored import store, write_table
from pharmasig.sources.workspace import checkpointed


def model_job(spark: SparkSession, data_dir: str, p: "Preset | str | None" = None, write_empty: bool = True) -> DataFrame:
    """Fit the model on the clean rows and store the coefficient table.

    The rows are read several times, so the few columns that the model needs are written down first.
    """
    p = preset(p)
    clean = checkpointed(clean_view(spark, data_dir, p).select(*M.MODEL_COLUMNS))
    coefs = M.outcome_model(clean, p)
    path = workspace(spark, data_dir).path(f"coefficients_{p.name}")
    if write_empty:
        return store(coefs, path)
    write_table(coefs, path, skip_empty=True)
    return coefs


def outcome_model_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_job(spark, data_dir, NOTEBOOK)


def outcome_model_module(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_job(spark, data_dir, MODULE, write_empty=False)


def feature_vocabulary_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.feature_vocabulary(clean_view(spark, data_dir, NOTEBOOK), NOTEBOOK)


def feature_vocabulary_module(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.feature_vocabulary(clean_view(spark, data_dir, MODULE), MODULE)


def ordinal_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.ordinal_encodings(clean_view(spark, data_dir, NOTEBOOK))


def outcome_model_backtest(spark: SparkSession, data_dir: str, first_year: int = 2023) -> DataFrame:
    """How well the model fitted on the years before ``first_year`` predicts each year from then on."""
    return backtest.backtest_by_year(clean_view(spark, data_dir, NOTEBOOK), first_year, NOTEBOOK)


def top_predictors(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return M.extreme_predictors(outcome_model_notebook(spark, data_dir), n, "top")


def bottom_predictors(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return M.extreme_predictors(outcome_model_notebook(spark, data_dir), n, "bottom")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views named after the input tables.
# ---------------------------------------------------------------------------
ORDINAL_ENCODINGS_SQL = f"""
WITH c AS ({CLEAN_REPORTS_NOTEBOOK_SQL}),
v AS (
  SELECT 'sex' AS column_name, coalesce(sex, 'UNKNOWN') AS value, count(*) AS rows FROM c GROUP BY 1, 2
  UNION ALL
  SELECT 'age_group', coalesce(age_group, 'Unknown'), count(*) FROM c GROUP BY 1, 2)
SELECT column_name, value,
  CAST(dense_rank() OVER (PARTITION BY column_name ORDER BY value COLLATE "C" ) - 1 AS INTEGER) AS code, rows
FROM v
"""


def _vocabulary_sql(clean_sql: str, style: str) -> str:
    if style == "notebook":
        name = "regexp_replace(translate(value, ' -/', '___'), '[()]', '', 'g')"
        drug, rxn = "coalesce(drug, 'UNKNOWN')", "coalesce(reaction, 'UNKNOWN')"
    else:
        name = "regexp_replace(value, '[^\\pL\\p{Nd}_]', '_', 'g')"
        drug, rxn = "drug", "reaction"
    return f"""
WITH c AS ({clean_sql}),
d AS (SELECT {drug} AS value, count(*) AS n FROM c WHERE {drug} IS NOT NULL GROUP BY 1
      ORDER BY n DESC, value COLLATE "C" LIMIT 20),
r AS (SELECT {rxn} AS value, count(*) AS n FROM c WHERE {rxn} IS NOT NULL GROUP BY 1
      ORDER BY n DESC, value COLLATE "C" LIMIT 20),
ind AS (
  SELECT 1000 + row_number() OVER (ORDER BY n DESC, value COLLATE "C") AS o, 'drug_' || {name} AS feature,
    'drug' AS source_column, value AS source_value FROM d
  UNION ALL
  SELECT 2000 + row_number() OVER (ORDER BY n DESC, value COLLATE "C"), 'rxn_' || {name}, 'reaction', value FROM r),
allf AS (
  SELECT 0 AS position, 'sex_enc' AS feature, 'sex' AS source_column, CAST(NULL AS VARCHAR) AS source_value
  UNION ALL SELECT 1, 'age_enc', 'age_group', NULL
  UNION ALL SELECT 2, 'bio_enc', 'is_biologic', NULL
  UNION ALL SELECT CAST(2 + row_number() OVER (ORDER BY o) AS INTEGER), feature, source_column, source_value FROM ind)
SELECT CAST(position AS INTEGER) AS position,
  CASE WHEN row_number() OVER (PARTITION BY feature ORDER BY position) > 1
    THEN feature || '_' || CAST(row_number() OVER (PARTITION BY feature ORDER BY position) AS VARCHAR)
    ELSE feature END AS feature, source_column, source_value
FROM allf
"""


FEATURE_VOCABULARY_NOTEBOOK_SQL = _vocabulary_sql(CLEAN_REPORTS_NOTEBOOK_SQL, "notebook")
FEATURE_VOCABULARY_MODULE_SQL = _vocabulary_sql(CLEAN_REPORTS_MODULE_SQL, "module")
