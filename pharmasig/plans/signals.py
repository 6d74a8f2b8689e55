"""Signal detection jobs over the serious tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pharmasig.operators import disproportion as D
from pharmasig.operators import review
from pharmasig.options import MODULE, NOTEBOOK, Preset, preset
from pharmasig.plans.cleaning import (
    COMBINED_CLEAN_REPORTS_SQL,
    SERIOUS_REPORTS_MODULE_SQL,
    SERIOUS_REPORTS_NOTEBOOK_SQL,
    clean_view,
    combine_clean,
    serious_view,
)
from pharmasig.plans.inputs import workspace
from pharmasig.sources.stored import store


def signal_job(spark: SparkSession, data_dir: str, p: "Preset | str | None" = None) -> DataFrame:
    """Detect signals from the columns of the raw extract that they need, and store the signal table."""
    p = preset(p)
    return store(signals_view(spark, data_dir, p), workspace(spark, data_dir).path(f"signals_{p.name}"))


def detect_signals_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_job(spark, data_dir, NOTEBOOK)


def detect_signals_module(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_job(spark, data_dir, MODULE)


def signals_view(spark: SparkSession, data_dir: str, p: "Preset | str | None" = None) -> DataFrame:
    """The signal table as a lazy plan from the raw extract (nothing written)."""
    p = preset(p)
    return D.detect_signals(serious_view(spark, data_dir, p), p)


def pair_counts(spark: SparkSession, data_dir: str, min_cases: int = 3) -> DataFrame:
    return D.pair_counts(serious_view(spark, data_dir, NOTEBOOK), min_cases)


def contingency_cells_module(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.contingency(serious_view(spark, data_dir, MODULE))


def pair_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.pair_ratios(serious_view(spark, data_dir, NOTEBOOK))


def priority_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.priority_counts(signals_view(spark, data_dir, NOTEBOOK))


def top_signals(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return D.top_signals(signals_view(spark, data_dir, NOTEBOOK), n)


def signals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.signals_by_year(serious_view(spark, data_dir, NOTEBOOK), NOTEBOOK)


def combined_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals found separately within each layout of the combined clean table.

    Both extracts are cleaned by their own preset and put in one canonical
    table; detection then runs with the layout (``source``) as a stratum, so
    each layout has its own N, totals and cells, under the notebook rules.
    """
    combined = combine_clean(clean_view(spark, data_dir, NOTEBOOK), clean_view(spark, data_dir, MODULE))
    return D.detect_signals(combined.filter("is_serious"), NOTEBOOK, strata=("source",))


def top_reactions_per_drug(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return review.top_reactions_per_drug(serious_view(spark, data_dir, NOTEBOOK), n)


def signal_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.distinct_values(signals_view(spark, data_dir, NOTEBOOK), "drug")


def drugs_by_signal_count(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return review.drugs_by_signal_count(signals_view(spark, data_dir, NOTEBOOK), n)


def reactions_by_signal_count(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return review.reactions_by_signal_count(signals_view(spark, data_dir, NOTEBOOK), n)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views named after the input tables.
# ---------------------------------------------------------------------------


def cells_sql(serious_sql: str, strata: str = "", min_cases: int = 3) -> str:
    """Cells a, b, c, d of every candidate pair (optionally within strata columns)."""
    s = f"{strata}, " if strata else ""
    on = f"{strata}, " if strata else ""
    tot_join = f"JOIN tot USING ({strata})" if strata else ", tot"
    return f"""
WITH s AS ({serious_sql}),
pairs AS (SELECT {s}drug, reaction, count(*) AS n FROM s GROUP BY ALL),
dt AS (SELECT {s}drug, sum(n) AS t FROM pairs WHERE drug IS NOT NULL GROUP BY ALL),
rt AS (SELECT {s}reaction, sum(n) AS t FROM pairs WHERE reaction IS NOT NULL GROUP BY ALL),
tot AS (SELECT {s}sum(n) AS total FROM pairs {'GROUP BY ALL' if strata else ''})
SELECT {('p.' + strata + ', ') if strata else ''}p.drug, p.reaction, CAST(p.n AS BIGINT) AS a,
  CAST(dt.t - p.n AS BIGINT) AS b, CAST(rt.t - p.n AS BIGINT) AS c,
  CAST(tot.total - dt.t - rt.t + p.n AS BIGINT) AS d
FROM pairs p JOIN dt USING ({on}drug) JOIN rt USING ({on}reaction) {tot_join}
WHERE p.n >= {min_cases} AND p.drug IS NOT NULL AND p.reaction IS NOT NULL
"""


def ratios_sql(cells: str) -> str:
    """Unrounded PRR / ROR and bounds; PRR null when a or c is 0, ROR when any cell is 0."""
    return f"""
SELECT *, exp(ln(prr) - 1.96::DOUBLE * se_prr) AS prr_lower, exp(ln(prr) + 1.96::DOUBLE * se_prr) AS prr_upper,
  exp(ln(ror) - 1.96::DOUBLE * se_ror) AS ror_lower, exp(ln(ror) + 1.96::DOUBLE * se_ror) AS ror_upper
FROM (
  SELECT *,
    CASE WHEN a > 0 AND c > 0 THEN (a::DOUBLE / (a + b)) / (c::DOUBLE / (c + d)) END AS prr,
    CASE WHEN a > 0 AND c > 0 THEN sqrt(1.0 / a - 1.0 / (a + b) + 1.0 / c - 1.0 / (c + d)) END AS se_prr,
    CASE WHEN least(a, b, c, d) > 0 THEN (a::DOUBLE * d) / (b::DOUBLE * c) END AS ror,
    CASE WHEN least(a, b, c, d) > 0 THEN sqrt(1.0 / a + 1.0 / b + 1.0 / c + 1.0 / d) END AS se_ror
  FROM ({cells}) x
) y
"""


def _r(col: str, k: int) -> str:
    return f"round_even({col} * {10 ** k}, 0) / {10 ** k} AS {col}"


def signals_sql(serious_sql: str, preset_name: str, strata: str = "") -> str:
    s = f"{strata}, " if strata else ""
    cells = cells_sql(serious_sql, strata)
    if preset_name == "notebook":
        scored = ratios_sql(f"SELECT * FROM ({cells}) q WHERE least(a, b, c, d) > 0")
        kept = f"SELECT * FROM ({scored}) z WHERE prr > 2 AND prr_lower > 1"
        rounded = f"SELECT {s}drug, reaction, a AS cases, " + ", ".join(
            _r(c, 2) for c in ("prr", "prr_lower", "prr_upper", "ror", "ror_lower", "ror_upper")) + f" FROM ({kept}) k"
        return f"""SELECT *, CASE WHEN prr > 3 AND cases >= 10 THEN 'High' WHEN prr > 2 THEN 'Medium' ELSE 'Low' END
  AS priority FROM ({rounded}) r"""
    scored = ratios_sql(cells)
    rounded = f"SELECT {s}drug, reaction, a AS cases, a, b, c, d, " + ", ".join(
        _r(c, 4) for c in ("prr", "prr_lower", "prr_upper", "ror", "ror_lower", "ror_upper")) + f" FROM ({scored}) k"
    return f"""SELECT *, CASE WHEN prr > 3 AND cases >= 10 THEN 'High' ELSE 'Medium' END AS priority
FROM ({rounded}) r WHERE prr > 2 AND prr_lower > 1"""


DETECT_SIGNALS_NOTEBOOK_SQL = signals_sql(SERIOUS_REPORTS_NOTEBOOK_SQL, "notebook")
DETECT_SIGNALS_MODULE_SQL = signals_sql(SERIOUS_REPORTS_MODULE_SQL, "module")
SIGNALS_BY_YEAR_SQL = signals_sql(
    f"SELECT * FROM ({SERIOUS_REPORTS_NOTEBOOK_SQL}) y WHERE year IS NOT NULL", "notebook", strata="year"
)
COMBINED_SIGNALS_SQL = signals_sql(
    f"SELECT * FROM ({COMBINED_CLEAN_REPORTS_SQL}) c WHERE is_serious", "notebook", strata="source"
)
PAIR_COUNTS_SQL = f"""
SELECT drug, reaction, count(*) AS cases FROM ({SERIOUS_REPORTS_NOTEBOOK_SQL}) s
WHERE drug IS NOT NULL AND reaction IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
"""
CONTINGENCY_CELLS_MODULE_SQL = cells_sql(SERIOUS_REPORTS_MODULE_SQL)
PAIR_RATIOS_SQL = f"""
SELECT drug, reaction, a, b, c, d, prr, prr_lower, prr_upper, ror, ror_lower, ror_upper
FROM ({ratios_sql(f"SELECT * FROM ({cells_sql(SERIOUS_REPORTS_NOTEBOOK_SQL)}) q WHERE least(a, b, c, d) > 0")}) r
"""
PRIORITY_COUNTS_SQL = f"SELECT priority, count(*) AS signals FROM ({DETECT_SIGNALS_NOTEBOOK_SQL}) s GROUP BY priority"
TOP_SIGNALS_SQL = f"""
SELECT drug, reaction, cases, prr, ror, priority FROM ({DETECT_SIGNALS_NOTEBOOK_SQL}) s
ORDER BY prr DESC, drug, reaction LIMIT 10
"""
TOP_REACTIONS_PER_DRUG_SQL = f"""
SELECT drug, reaction, cases, CAST(rank AS INTEGER) AS rank FROM (
  SELECT drug, reaction, count(*) AS cases,
    row_number() OVER (PARTITION BY drug ORDER BY count(*) DESC, reaction) AS rank
  FROM ({SERIOUS_REPORTS_NOTEBOOK_SQL}) s WHERE drug IS NOT NULL AND reaction IS NOT NULL GROUP BY drug, reaction
) r WHERE rank <= 5
"""
SIGNAL_DRUGS_SQL = f"SELECT DISTINCT drug FROM ({DETECT_SIGNALS_NOTEBOOK_SQL}) s WHERE drug IS NOT NULL ORDER BY drug"
DRUGS_BY_SIGNAL_COUNT_SQL = f"""
SELECT drug, count(*) AS signals FROM ({DETECT_SIGNALS_NOTEBOOK_SQL}) s WHERE drug IS NOT NULL
GROUP BY drug ORDER BY signals DESC, drug LIMIT 10
"""
REACTIONS_BY_SIGNAL_COUNT_SQL = f"""
SELECT reaction, count(*) AS signals FROM ({DETECT_SIGNALS_NOTEBOOK_SQL}) s WHERE reaction IS NOT NULL
GROUP BY reaction ORDER BY signals DESC, reaction LIMIT 10
"""
