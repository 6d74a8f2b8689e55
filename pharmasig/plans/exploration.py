"""Exploration jobs over the clean flattened extract (read-only, nothing written)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmasig.operators import approx, explore, spelling
from pharmasig.options import NOTEBOOK
from pharmasig.plans.cleaning import (
    CLEAN_REPORTS_NOTEBOOK_SQL,
    SERIOUS_REPORTS_NOTEBOOK_SQL,
    clean_view,
    serious_view,
)
from pharmasig.sources.workspace import checkpointed


def _clean(spark, data_dir):
    return clean_view(spark, data_dir, NOTEBOOK)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.dataset_summary(_clean(spark, data_dir))


def dataset_summary_serious(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.dataset_summary(serious_view(spark, data_dir, NOTEBOOK))


def top_drugs(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return explore.top_drugs(_clean(spark, data_dir), n)


def misspelt_drug_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug names that look like misspellings of a far more common one, for review before names are merged."""
    names = _clean(spark, data_dir).filter("drug is not null").groupBy(F.col("drug").alias("name")).agg(F.count(F.lit(1)).alias("reports"))
    return spelling.misspelt_names(checkpointed(names)).withColumnRenamed("name", "drug").select(
        "drug", "correction", "edits", "reports", "correction_reports"
    )


def top_reactions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return explore.top_reactions(_clean(spark, data_dir), n)


def top_manufacturers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return explore.top_manufacturers(_clean(spark, data_dir), n)


def top_countries(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    return explore.top_countries(_clean(spark, data_dir), n)


def top_routes(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return explore.top_routes(_clean(spark, data_dir), n)


def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.outcome_distribution(_clean(spark, data_dir))


def outcome_distribution_serious(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.outcome_distribution(serious_view(spark, data_dir, NOTEBOOK))


def outcome_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.outcome_by_age_group(_clean(spark, data_dir))


def annual_trend(spark: SparkSession, data_dir: str, lo: int = 2015, hi: int = 2025) -> DataFrame:
    return explore.annual_trend(_clean(spark, data_dir), lo, hi)


def annual_trend_pivot(spark: SparkSession, data_dir: str, lo: int = 2015, hi: int = 2025) -> DataFrame:
    """Receipt year x outcome label matrix of clean rows; absent cells are null.

    The label list is given to ``pivot``, so Spark needs no extra pass to
    find the distinct labels.
    """
    return explore.annual_trend_pivot(explore.annual_trend(_clean(spark, data_dir), lo, hi))


def quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.quarterly_trend(_clean(spark, data_dir))


def outcome_by_drug_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.outcome_by_drug_class(_clean(spark, data_dir))


def sex_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.sex_distribution(_clean(spark, data_dir))


def outcome_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.outcome_by_sex(_clean(spark, data_dir))


def approx_distinct_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_by_quarter(_clean(spark, data_dir))


def approx_median_age_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_median_age_by_outcome(_clean(spark, data_dir))


def approx_top_drugs(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return approx.approx_top_drugs(_clean(spark, data_dir), n)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views named after the input tables.
# ---------------------------------------------------------------------------
_CLEAN = f"({CLEAN_REPORTS_NOTEBOOK_SQL})"
_SERIOUS = f"({SERIOUS_REPORTS_NOTEBOOK_SQL})"
_LABEL = (
    "CASE outcome_code WHEN 'DE' THEN 'Death' WHEN 'LT' THEN 'Life-threatening' WHEN 'HO' THEN 'Hospitalised' "
    "WHEN 'DS' THEN 'Disabled' WHEN 'OT' THEN 'Other' ELSE outcome_code END"
)


def _summary_sql(src: str) -> str:
    return f"""
SELECT count(*) AS total_reports, count(DISTINCT drug) AS unique_drugs, count(DISTINCT reaction) AS unique_reactions,
  min(report_date) AS date_min, max(report_date) AS date_max,
  round_even(avg(CASE WHEN age IS NULL THEN 1.0 ELSE 0.0 END) * 100, 1) AS pct_missing_age,
  round_even(avg(CASE WHEN patient_weight_kg IS NULL OR isnan(patient_weight_kg) THEN 1.0 ELSE 0.0 END) * 100, 1)
    AS pct_missing_weight
FROM {src} c
"""


def _top_sql(col: str, out: str, n: int) -> str:
    return f"""
SELECT {col} AS {out}, count(*) AS reports FROM {_CLEAN} c WHERE {col} IS NOT NULL
GROUP BY 1 ORDER BY reports DESC, 1 LIMIT {n}
"""


def _with_label(inner: str) -> str:
    return f"SELECT *, {_LABEL} AS outcome_label FROM ({inner}) q"


DATASET_SUMMARY_SQL = _summary_sql(_CLEAN)
DATASET_SUMMARY_SERIOUS_SQL = _summary_sql(_SERIOUS)
TOP_DRUGS_SQL = _top_sql("drug", "drug", 10)
TOP_REACTIONS_SQL = _top_sql("reaction", "reaction", 10)
TOP_MANUFACTURERS_SQL = _top_sql("manufacturer", "manufacturer", 10)
TOP_COUNTRIES_SQL = _top_sql("country", "country", 15)
TOP_ROUTES_SQL = _top_sql("route", "route", 10)
OUTCOME_DISTRIBUTION_SQL = _with_label(
    f"SELECT outcome AS outcome_code, count(*) AS reports FROM {_CLEAN} c GROUP BY 1"
)
OUTCOME_DISTRIBUTION_SERIOUS_SQL = _with_label(
    f"SELECT outcome AS outcome_code, count(*) AS reports FROM {_SERIOUS} c GROUP BY 1"
)
OUTCOME_BY_AGE_GROUP_SQL = _with_label(f"""
WITH c AS (SELECT *, CASE WHEN age IS NULL OR age <= -1 THEN 'Unknown' WHEN age <= 2 THEN '<2'
    WHEN age <= 11 THEN '2-11' WHEN age <= 17 THEN '12-17' WHEN age <= 64 THEN '18-64' WHEN age <= 85 THEN '65-85'
    ELSE '>85' END AS band FROM {_CLEAN} x),
bands AS (SELECT unnest(['<2', '2-11', '12-17', '18-64', '65-85', '>85', 'Unknown']) AS age_group),
outs AS (SELECT DISTINCT outcome AS outcome_code FROM c)
SELECT age_group, outcome_code,
  (SELECT count(*) FROM c WHERE c.band = bands.age_group AND c.outcome = outs.outcome_code) AS reports
FROM bands, outs
""")
ANNUAL_TREND_SQL = _with_label(f"""
SELECT year, outcome AS outcome_code, count(*) AS reports FROM {_CLEAN} c
WHERE year BETWEEN 2015 AND 2025 GROUP BY 1, 2
""")
ANNUAL_TREND_PIVOT_SQL = f"""
SELECT year,
  sum(reports) FILTER (WHERE outcome_label = 'Death') AS "Death",
  sum(reports) FILTER (WHERE outcome_label = 'Life-threatening') AS "Life-threatening",
  sum(reports) FILTER (WHERE outcome_label = 'Hospitalised') AS "Hospitalised",
  sum(reports) FILTER (WHERE outcome_label = 'Disabled') AS "Disabled",
  sum(reports) FILTER (WHERE outcome_label = 'Other') AS "Other"
FROM ({ANNUAL_TREND_SQL}) t GROUP BY year
"""
QUARTERLY_TREND_SQL = f"SELECT coalesce(quarter, 'NaT') AS quarter, count(*) AS reports FROM {_CLEAN} c GROUP BY 1"
OUTCOME_BY_DRUG_CLASS_SQL = f"""
SELECT is_biologic, outcome AS outcome_code, count(*) AS reports,
  CASE WHEN is_biologic THEN 'Biologic' ELSE 'Small Molecule' END AS drug_class,
  CASE outcome WHEN 'DE' THEN 'Death' WHEN 'LT' THEN 'Life-threatening' WHEN 'HO' THEN 'Hospitalised'
    WHEN 'DS' THEN 'Disabled' WHEN 'OT' THEN 'Other' ELSE outcome END AS outcome_label
FROM {_CLEAN} c GROUP BY is_biologic, outcome
"""
_SEX = "CASE WHEN sex IN ('1', 'Male') THEN 'Male' WHEN sex IN ('2', 'Female') THEN 'Female' ELSE 'Unknown' END"
SEX_DISTRIBUTION_SQL = f"SELECT {_SEX} AS sex, count(*) AS reports FROM {_CLEAN} c GROUP BY 1"
OUTCOME_BY_SEX_SQL = _with_label(
    f"SELECT {_SEX} AS sex_label, outcome AS outcome_code, count(*) AS reports FROM {_CLEAN} c GROUP BY 1, 2"
)
