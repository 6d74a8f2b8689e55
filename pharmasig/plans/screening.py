"""Jobs that judge signals further: shrunken, adjusted and tested ratios, and their status over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pharmasig.operators import adjusted, discovery, emergence, interactions, shrinkage
from pharmasig.operators.trends import quarterly_pairs
from pharmasig.options import NOTEBOOK
from pharmasig.plans.cleaning import SERIOUS_REPORTS_NOTEBOOK_SQL, serious_view
from pharmasig.plans.signals import cells_sql, ratios_sql


def empirical_bayes_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed-to-expected ratio of every pair with three cases, shrunk towards the pattern of all pairs."""
    return shrinkage.shrunken_ratios(serious_view(spark, data_dir, NOTEBOOK))


def adjusted_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting odds ratio of every candidate pair, adjusted for sex and age."""
    return adjusted.adjusted_ratios(serious_view(spark, data_dir, NOTEBOOK))


def signal_false_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs that still stand out once chance findings among all tested pairs are accounted for."""
    return discovery.false_discovery(serious_view(spark, data_dir, NOTEBOOK))


def signal_emergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter in which each pair first became a signal, and whether it still is one."""
    return emergence.signal_emergence(quarterly_pairs(serious_view(spark, data_dir, NOTEBOOK)))


def signal_status_at_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the pair of each serious row was already a signal when the row arrived, and since when."""
    serious = serious_view(spark, data_dir, NOTEBOOK)
    rows = emergence.status_at_receipt(serious.select("line_no", "report_id", "drug", "reaction", "quarter"), quarterly_pairs(serious))
    return rows.select("line_no", "report_id", "drug", "reaction", "quarter", "known_signal", "signal_since")


def drug_interaction_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two drugs and a reaction reported more often together than either drug alone explains."""
    return interactions.drug_interactions(serious_view(spark, data_dir, NOTEBOOK))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views named after the input tables.
# ---------------------------------------------------------------------------

# Every dated serious row once for each quarter from its own on; detection within these is detection up to a quarter.
_ROWS_UP_TO_SQL = f"""
SELECT q.quarter AS upto, s.drug, s.reaction FROM ({SERIOUS_REPORTS_NOTEBOOK_SQL}) s
JOIN (SELECT DISTINCT quarter FROM ({SERIOUS_REPORTS_NOTEBOOK_SQL}) x WHERE quarter IS NOT NULL) q ON s.quarter <= q.quarter
"""
_FLAGGED_SQL = f"""
SELECT upto, drug, reaction, a, prr, prr_lower
FROM ({ratios_sql(f"SELECT * FROM ({cells_sql(_ROWS_UP_TO_SQL, 'upto')}) c WHERE least(a, b, c, d) > 0")}) r
WHERE prr > 2 AND prr_lower > 1
"""
SIGNAL_EMERGENCE_SQL = f"""
WITH f AS ({_FLAGGED_SQL})
SELECT drug, reaction, min(upto) AS first_quarter, arg_min(a, upto) AS cases, arg_min(prr, upto) AS prr,
  arg_min(prr_lower, upto) AS prr_lower, max(upto) = (SELECT max(upto) FROM ({_ROWS_UP_TO_SQL}) q) AS still_flagged
FROM f GROUP BY drug, reaction
"""
SIGNAL_STATUS_AT_RECEIPT_SQL = f"""
WITH s AS MATERIALIZED (SELECT * FROM ({SERIOUS_REPORTS_NOTEBOOK_SQL}) x WHERE quarter IS NOT NULL),
q AS (SELECT quarter, row_number() OVER (ORDER BY quarter) AS place FROM (SELECT DISTINCT quarter FROM s)),
f AS (SELECT drug, reaction, place, place - row_number() OVER (PARTITION BY drug, reaction ORDER BY place) AS run
      FROM ({_FLAGGED_SQL}) x JOIN q ON upto = quarter),
h AS (SELECT drug, reaction, place + 1 AS place, min(place) OVER (PARTITION BY drug, reaction, run) AS since FROM f)
SELECT line_no, report_id, s.drug, s.reaction, s.quarter, h.since IS NOT NULL AS known_signal, b.quarter AS signal_since
FROM s JOIN q USING (quarter) LEFT JOIN h ON s.drug = h.drug AND s.reaction = h.reaction AND q.place = h.place LEFT JOIN q b ON b.place = h.since
WHERE s.drug IS NOT NULL AND s.reaction IS NOT NULL
"""
_STRATA_SQL = f"""
SELECT drug, reaction,
  CASE WHEN sex IN ('1', 'Male') THEN 'm' WHEN sex IN ('2', 'Female') THEN 'f' ELSE 'u' END ||
  CASE WHEN age IS NULL OR age <= -1 THEN 0 WHEN age <= 2 THEN 1 WHEN age <= 11 THEN 2 WHEN age <= 17 THEN 3
    WHEN age <= 64 THEN 4 WHEN age <= 85 THEN 5 ELSE 6 END AS stratum
FROM ({SERIOUS_REPORTS_NOTEBOOK_SQL}) s
"""
ADJUSTED_SIGNALS_SQL = f"""
WITH s AS MATERIALIZED ({_STRATA_SQL}),
o AS (SELECT drug, reaction, a AS cases, ror
      FROM ({ratios_sql(f"SELECT * FROM ({cells_sql('SELECT * FROM s')}) c WHERE least(a, b, c, d) > 0")}) r),
k AS (SELECT stratum, count(*) AS n FROM s GROUP BY 1),
dt AS (SELECT drug, stratum, count(*) AS n FROM s GROUP BY ALL), rt AS (SELECT reaction, stratum, count(*) AS n FROM s GROUP BY ALL),
pt AS (SELECT drug, reaction, stratum, count(*) AS n FROM s GROUP BY ALL),
c AS (
  SELECT o.*, k.n, coalesce(pt.n, 0) AS a, coalesce(dt.n, 0) - coalesce(pt.n, 0) AS b, coalesce(rt.n, 0) - coalesce(pt.n, 0) AS c,
    k.n - coalesce(dt.n, 0) - coalesce(rt.n, 0) + coalesce(pt.n, 0) AS d
  FROM o CROSS JOIN k LEFT JOIN dt ON dt.drug = o.drug AND dt.stratum = k.stratum
  LEFT JOIN rt ON rt.reaction = o.reaction AND rt.stratum = k.stratum
  LEFT JOIN pt ON pt.drug = o.drug AND pt.reaction = o.reaction AND pt.stratum = k.stratum),
t AS (SELECT drug, reaction, cases, ror, a * d / n AS r, b * c / n AS s, (a + d) / n AS p, (b + c) / n AS q FROM c),
g AS (SELECT drug, reaction, cases, ror, sum(r) AS r, sum(s) AS s, sum(p * r) AS pr, sum(p * s + q * r) AS m, sum(q * s) AS qs
      FROM t GROUP BY ALL),
v AS (SELECT *, CASE WHEN r > 0 AND s > 0 THEN sqrt(pr / (2 * r * r) + m / (2 * r * s) + qs / (2 * s * s)) END AS e FROM g)
SELECT drug, reaction, cases, ror, CASE WHEN s > 0 THEN r / s END AS ror_adjusted,
  CASE WHEN e IS NOT NULL THEN exp(ln(r / s) - 1.96::DOUBLE * e) END AS ror_adjusted_lower,
  CASE WHEN e IS NOT NULL THEN exp(ln(r / s) + 1.96::DOUBLE * e) END AS ror_adjusted_upper
FROM v
"""
DRUG_INTERACTION_SIGNALS_SQL = f"""
WITH s AS MATERIALIZED (SELECT DISTINCT report_id, drug, reaction FROM ({SERIOUS_REPORTS_NOTEBOOK_SQL}) x),
d AS MATERIALIZED (SELECT DISTINCT report_id, drug FROM s WHERE drug IS NOT NULL),
r AS MATERIALIZED (SELECT DISTINCT report_id, reaction FROM s WHERE reaction IS NOT NULL),
p AS MATERIALIZED (SELECT a.report_id, a.drug AS drug_1, b.drug AS drug_2 FROM d a JOIN d b ON a.report_id = b.report_id AND a.drug < b.drug),
nd AS (SELECT drug, count(*) AS n FROM d GROUP BY 1), nr AS (SELECT reaction, count(*) AS n FROM r GROUP BY 1),
np AS (SELECT drug, reaction, count(*) AS n FROM d JOIN r USING (report_id) GROUP BY ALL),
t AS (SELECT drug_1, drug_2, count(*) AS t FROM p GROUP BY ALL),
f AS (SELECT drug_1, drug_2, reaction, count(*) AS n FROM p JOIN r USING (report_id) GROUP BY ALL HAVING count(*) >= 3),
g AS (
  SELECT f.*, t.t, d1.n - t.t AS g1, p1.n - f.n AS h1, d2.n - t.t AS g2, p2.n - f.n AS h2,
    (SELECT count(DISTINCT report_id) FROM s) - d1.n - d2.n + t.t AS g0, nr.n - p1.n - p2.n + f.n AS h0
  FROM f JOIN t USING (drug_1, drug_2) JOIN nd d1 ON d1.drug = drug_1 JOIN nd d2 ON d2.drug = drug_2 JOIN nr USING (reaction)
  JOIN np p1 ON p1.drug = drug_1 AND p1.reaction = f.reaction JOIN np p2 ON p2.drug = drug_2 AND p2.reaction = f.reaction),
o AS (
  SELECT *, CASE WHEN g0 = 0 THEN 0 ELSE h0 / nullif(g0 - h0, 0) END AS o0, CASE WHEN g1 = 0 THEN 0 ELSE h1 / nullif(g1 - h1, 0) END AS o1,
    CASE WHEN g2 = 0 THEN 0 ELSE h2 / nullif(g2 - h2, 0) END AS o2
  FROM g),
e AS (SELECT *, CASE WHEN o0 + o1 + o2 IS NULL THEN t ELSE t * (1 - 1 / (greatest(o0, o1) + greatest(o0, o2) - o0 + 1)) END AS expected FROM o)
SELECT drug_1, drug_2, reaction, n AS reports, expected, log2((n + 0.5) / (expected + 0.5)) AS interaction,
  log2((n + 0.5) / (expected + 0.5)) - 1.96::DOUBLE / (ln(2) * sqrt(n)) AS interaction_lower
FROM e
"""
