"""Cleaning jobs: clean and serious tables, audits, quarantines, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmasig.operators import explore
from pharmasig.operators.cleaning import (
    TRIPLE,
    canonical_columns,
    clean_reports,
    deduplicate,
    prepare_reports,
    serious_subset,
)
from pharmasig.functions.dates import parse_report_date
from pharmasig.functions.text import blank_to_null
from pharmasig.options import MODULE, NOTEBOOK, Preset, preset
from pharmasig.plans.inputs import keywords_for, prepared_reports, raw_reports, spread_by_report, workspace
from pharmasig.sources.extract import read_ordered_extract
from pharmasig.sources.stored import store
from pharmasig.sources.tables import MENTIONS, read_mentions, table_path


def clean_view(spark: SparkSession, data_dir: str, p: "Preset | str | None" = None) -> DataFrame:
    """The clean table as a lazy plan (nothing written)."""
    p = preset(p)
    return clean_reports(raw_reports(spark, data_dir, p), keywords_for(spark, data_dir, p), p)


def serious_view(spark: SparkSession, data_dir: str, p: "Preset | str | None" = None) -> DataFrame:
    """The serious subset as a lazy plan (nothing written)."""
    return serious_subset(clean_view(spark, data_dir, p))


def clean_tables(spark: SparkSession, data_dir: str, p: "Preset | str | None" = None) -> tuple[DataFrame, DataFrame]:
    """Write the clean table, then the serious subset of the stored clean table.

    Returns both stored tables.  The serious table is cut from the stored clean
    table, so the deduplication shuffle runs once.
    """
    p = preset(p)
    ws = workspace(spark, data_dir)
    clean = store(clean_view(spark, data_dir, p), ws.path(f"clean_{p.name}"))
    serious = store(serious_subset(clean), ws.path(f"serious_{p.name}"))
    return clean, serious


def clean_reports_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_tables(spark, data_dir, NOTEBOOK)[0]


def clean_reports_module(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_tables(spark, data_dir, MODULE)[0]


def serious_reports_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_tables(spark, data_dir, NOTEBOOK)[1]


def serious_reports_module(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_tables(spark, data_dir, MODULE)[1]


def stage_counts(prepared: DataFrame, p: "Preset | str | None" = None) -> DataFrame:
    """Rows at input, after dedup, after the null drop (if any) and in the serious subset.

    One pass: a row number over the triple marks the kept rows, and a single
    aggregation counts every stage.
    """
    p = preset(p)
    kept = F.col("_rn") == 1
    complete = kept & F.col("drug").isNotNull() & F.col("reaction").isNotNull()
    from pyspark.sql import Window

    w = Window.partitionBy(*TRIPLE).orderBy("line_no")
    marked = prepared.select(*TRIPLE, "line_no", "is_serious").withColumn("_rn", F.row_number().over(w))
    counts = {"input": F.count(F.lit(1)), "deduplicated": F.count_if(kept)}
    if p.drop_incomplete:
        counts["complete"] = F.count_if(complete)
        counts["serious"] = F.count_if(complete & F.col("is_serious"))
    else:
        counts["serious"] = F.count_if(kept & F.col("is_serious"))
    one = marked.agg(*[c.cast("long").alias(k) for k, c in counts.items()])
    names = list(counts)
    structs = [
        F.struct(
            F.lit(n).alias("stage"),
            F.col(n).alias("rows"),
            (F.col(names[i - 1]) - F.col(n) if i else F.lit(0).cast("long")).alias("removed"),
        )
        for i, n in enumerate(names)
    ]
    return one.select(F.inline(F.array(*structs)))


def clean_extract(spark: SparkSession, extract: str, data_dir: str) -> DataFrame:
    """Clean a regulator-layout extract of CSV files; the row that comes first in them is kept of each triple.

    ``extract`` is the folder of the files, ``data_dir`` that of the biologic keywords. Both the
    clean table and its serious subset are stored; the clean table is returned. It has no line numbers.
    """
    rows = spread_by_report(canonical_columns(read_ordered_extract(spark, extract), MODULE), "report_id")
    cleaned = clean_reports(rows, keywords_for(spark, data_dir, MODULE), MODULE).drop("line_no")
    ws = workspace(spark, extract)
    clean = store(cleaned, ws.path("clean_extract"))
    store(serious_subset(clean), ws.path("serious_extract"))
    return clean


def cleaning_audit_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_counts(prepared_reports(spark, data_dir, NOTEBOOK), NOTEBOOK)


def cleaning_audit_module(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_counts(prepared_reports(spark, data_dir, MODULE), MODULE)


def delivered_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw flattened extract as scanned, for jobs that do not deduplicate."""
    return read_mentions(spark, table_path(data_dir, MENTIONS))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw flattened extract."""
    return explore.null_profile(delivered_mentions(spark, data_dir))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date range, missing dates and ages, median age, biologic rows, before dedup."""
    return explore.field_profile(prepare_reports(delivered_mentions(spark, data_dir), keywords_for(spark, data_dir, NOTEBOOK), NOTEBOOK))


def load_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered mention rows per load quarter and receipt-to-load delay band."""
    return explore.load_delay_profile(prepare_reports(delivered_mentions(spark, data_dir), keywords_for(spark, data_dir, NOTEBOOK), NOTEBOOK))


def find_unparsed_dates(raw: DataFrame) -> DataFrame:
    """Distinct rows whose receipt date is present but unreadable."""
    return (
        raw.filter(F.col("receive_date").isNotNull() & parse_report_date("receive_date").isNull())
        .select("line_no", "report_id", "receive_date")
        .distinct()
    )


def unparsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table of raw mentions with an unreadable receipt date."""
    rows = find_unparsed_dates(delivered_mentions(spark, data_dir))
    return store(rows, workspace(spark, data_dir).path("quarantine_unparsed_dates"))


def find_lost_serious_followups(prepared: DataFrame, p: "Preset | str | None" = None) -> DataFrame:
    """Triples whose kept first row is OT although a later copy is serious.

    One aggregation per triple (map-side partial): the first row's outcome and
    the earliest serious row.
    """
    p = preset(p)
    g = prepared.groupBy(*TRIPLE).agg(
        F.min("line_no").alias("kept_line_no"),
        F.min_by("outcome", "line_no").alias("kept_outcome"),
        F.min(F.when(F.col("is_serious"), F.struct("line_no", "outcome"))).alias("_ser"),
    )
    lost = g.filter((F.col("kept_outcome") == "OT") & F.col("_ser").isNotNull())
    if p.drop_incomplete:
        lost = lost.filter(F.col("drug").isNotNull() & F.col("reaction").isNotNull())
        lost = lost.withColumns({"drug": blank_to_null("drug"), "reaction": blank_to_null("reaction")})
    return lost.select(
        "report_id", "drug", "reaction", "kept_line_no", "kept_outcome",
        F.col("_ser.line_no").alias("serious_line_no"), F.col("_ser.outcome").alias("serious_outcome"),
    )


def lost_serious_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = find_lost_serious_followups(prepared_reports(spark, data_dir, NOTEBOOK), NOTEBOOK)
    return store(rows, workspace(spark, data_dir).path("audit_lost_serious_followups"))


# Outcome flags compared between a kept first row and its follow-up copies,
# as (reported name, field of the flattened extract).
FOLLOWUP_FLAGS = (
    ("death", "is_fatal"),
    ("life_threatening", "is_life_threat"),
    ("hospitalised", "is_hospitalized"),
    ("disabling", "is_disabling"),
)


def find_followup_flag_changes(prepared: DataFrame) -> DataFrame:
    """Per outcome flag: triples with follow-up copies and those whose copies change the flag.

    A follow-up copy is a row of a (report, drug, reaction) triple with a
    larger line number than the kept first row; exact re-deliveries share the
    kept line number and are not follow-ups.  A flag is set when it equals 1.
    Plan: one window over the triple (the report id is part of the key, so a
    dominant product is no hot partition) marks each row against the kept
    row, a per-triple aggregation on the same partitioning folds the rows, and
    a global aggregation of that gives one row per flag.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*TRIPLE).orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flags = {name: F.coalesce(F.col(c).cast("double") == 1.0, F.lit(False)) for name, c in FOLLOWUP_FLAGS}
    rows = prepared.select(*TRIPLE, "line_no", *[v.alias(k) for k, v in flags.items()])
    kept_line = F.first("line_no").over(w)
    marked = rows.select(
        *TRIPLE,
        (F.col("line_no") > kept_line).alias("followup"),
        *[(F.col(k) != F.first(k).over(w)).alias(f"ch_{k}") for k in flags],
    )
    per_triple = marked.groupBy(*TRIPLE).agg(
        F.max("followup").alias("has_followup"),
        F.count_if("followup").alias("followups"),
        *[F.max(F.col("followup") & F.col(f"ch_{k}")).alias(f"t_{k}") for k in flags],
        *[F.count_if(F.col("followup") & F.col(f"ch_{k}")).alias(f"r_{k}") for k in flags],
    )
    totals = per_triple.agg(
        F.count_if("has_followup").cast("long").alias("triples_with_followups"),
        F.sum("followups").cast("long").alias("followup_rows"),
        *[F.count_if(f"t_{k}").cast("long").alias(f"t_{k}") for k in flags],
        *[F.sum(f"r_{k}").cast("long").alias(f"r_{k}") for k in flags],
    )
    per_flag = [
        F.struct(
            F.lit(k).alias("flag"),
            F.col("triples_with_followups"),
            F.col(f"t_{k}").alias("triples_changed"),
            F.coalesce(F.col("followup_rows"), F.lit(0).cast("long")).alias("followup_rows"),
            F.coalesce(F.col(f"r_{k}"), F.lit(0).cast("long")).alias("rows_changed"),
        )
        for k in flags
    ]
    return totals.select(F.inline(F.array(*per_flag)))


def followup_flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often follow-up copies of the flattened extract change an outcome flag of the kept row."""
    return find_followup_flag_changes(prepared_reports(spark, data_dir, NOTEBOOK))


def combine_clean(mentions_clean: DataFrame, safety_clean: DataFrame) -> DataFrame:
    """Both layouts' clean rows in one canonical table, tagged by source."""
    cols = ["line_no", "report_id", "drug", "reaction", "report_date", "outcome", "is_serious", "is_biologic"]

    def part(df, source):
        return df.select(F.lit(source).alias("source"), *[
            F.col(c).cast("string").alias(c) if c == "report_id" else F.col(c) for c in cols
        ])

    return part(mentions_clean, "mentions").unionByName(part(safety_clean, "safety"))


def combined_clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    combined = combine_clean(clean_view(spark, data_dir, NOTEBOOK), clean_view(spark, data_dir, MODULE))
    return store(combined, workspace(spark, data_dir).path("clean_combined"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views named after the input tables.
# Tests compare the Spark jobs with these independent formulations.
# ---------------------------------------------------------------------------

# Unicode white space plus the ASCII separators, as an RE2 character class.
_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _norm_sql(col: str) -> str:
    return f"nullif(trim(regexp_replace(upper({col}), '{_WS}', ' ', 'g')), 'NAN')"


def _date_sql(col: str) -> str:
    return (
        f"CAST(CASE WHEN regexp_full_match({col}, '[0-9]{{8}}') THEN try_strptime({col}, '%Y%m%d') "
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({col}, '%Y-%m-%d') "
        f"END AS TIMESTAMP)"
    )


_OUTCOME_LABEL_SQL = (
    "CASE outcome WHEN 'DE' THEN 'Death' WHEN 'LT' THEN 'Life-threatening' WHEN 'HO' THEN 'Hospitalised' "
    "WHEN 'DS' THEN 'Disabled' WHEN 'OT' THEN 'Other' ELSE outcome END"
)

PREPARED_MENTIONS_SQL = f"""
SELECT line_no, report_id, receive_date,
  {_norm_sql('suspect_drug')} AS drug, {_norm_sql('primary_reaction')} AS reaction,
  {_date_sql('receive_date')} AS report_date,
  CASE WHEN isnan(patient_age_years) THEN NULL ELSE patient_age_years END AS age,
  patient_weight_kg, patient_sex AS sex, age_group, manufacturer, country, drug_route AS route, serious, load_ts,
  CASE WHEN coalesce(is_fatal = 1, false) THEN 'DE' WHEN coalesce(is_life_threat = 1, false) THEN 'LT'
       WHEN coalesce(is_hospitalized = 1, false) THEN 'HO' WHEN coalesce(is_disabling = 1, false) THEN 'DS'
       ELSE 'OT' END AS outcome
FROM report_mentions
"""

_BIO_SQL = (
    "coalesce((SELECT bool_or(contains(p.drug, k.keyword)) FROM biologic_keywords k "
    "WHERE k.list_name IN ({lists})), false)"
)

PREPARED_MENTIONS_FULL_SQL = f"""
SELECT p.*, CAST(year(report_date) AS INTEGER) AS year,
  CAST(year(report_date) AS VARCHAR) || 'Q' || CAST(quarter(report_date) AS VARCHAR) AS quarter,
  {_OUTCOME_LABEL_SQL} AS outcome_label, outcome <> 'OT' AS is_serious,
  {_BIO_SQL.format(lists="'core'")} AS is_biologic
FROM ({PREPARED_MENTIONS_SQL}) p
"""

CLEAN_REPORTS_NOTEBOOK_SQL = f"""
SELECT line_no, report_id, nullif(drug, '') AS drug, nullif(reaction, '') AS reaction, report_date, year, quarter,
  age, patient_weight_kg, sex, age_group, manufacturer, country, route, serious, load_ts, outcome, outcome_label,
  is_serious, is_biologic
FROM ({PREPARED_MENTIONS_FULL_SQL}) x
WHERE drug IS NOT NULL AND reaction IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY report_id, drug, reaction ORDER BY line_no) = 1
"""

SERIOUS_REPORTS_NOTEBOOK_SQL = f"SELECT * FROM ({CLEAN_REPORTS_NOTEBOOK_SQL}) c WHERE is_serious"


def _flag_sql(col: str) -> str:
    return f"coalesce(regexp_replace({col}, '^{_WS}|{_WS}$', '', 'g') IN ('1', '1.0', 'True', 'Y'), false)"


PREPARED_SAFETY_SQL = f"""
SELECT p.*, CAST(year(report_date) AS INTEGER) AS year,
  CAST(year(report_date) AS VARCHAR) || 'Q' || CAST(quarter(report_date) AS VARCHAR) AS quarter,
  {_OUTCOME_LABEL_SQL} AS outcome_label, outcome <> 'OT' AS is_serious,
  {_BIO_SQL.format(lists="'core', 'extended'")} AS is_biologic
FROM (
  SELECT line_no, CAST(safetyreportid AS VARCHAR) AS report_id,
    nullif({_norm_sql('drugname')}, '') AS drug, nullif({_norm_sql('reactionmeddrapt')}, '') AS reaction,
    {_date_sql('receivedate')} AS report_date,
    CASE try_cast(patientagegroup AS DOUBLE) WHEN 1 THEN '<2' WHEN 2 THEN '2-11' WHEN 3 THEN '12-17'
      WHEN 4 THEN '18-64' WHEN 5 THEN '65-85' WHEN 6 THEN '>85' ELSE 'Unknown' END AS age_group,
    patientsex AS sex,
    nullif({_norm_sql('primarysourcecountry')}, '') AS country,
    nullif({_norm_sql('manufacturername')}, '') AS manufacturer,
    nullif({_norm_sql('drugadministrationroute')}, '') AS route,
    nullif({_norm_sql('drugindication')}, '') AS indication,
    CASE WHEN {_flag_sql('seriousnessdeath')} THEN 'DE' WHEN {_flag_sql('seriousnesslifethreatening')} THEN 'LT'
         WHEN {_flag_sql('seriousnesshospitalization')} THEN 'HO' WHEN {_flag_sql('seriousnessdisabling')} THEN 'DS'
         ELSE 'OT' END AS outcome
  FROM safety_reports
) p
"""

CLEAN_REPORTS_MODULE_SQL = f"""
SELECT line_no, report_id, drug, reaction, report_date, year, quarter, age_group, sex, country, manufacturer, route,
  indication, outcome, outcome_label, is_serious, is_biologic
FROM ({PREPARED_SAFETY_SQL}) x
QUALIFY row_number() OVER (PARTITION BY report_id, drug, reaction ORDER BY line_no) = 1
"""

SERIOUS_REPORTS_MODULE_SQL = f"SELECT * FROM ({CLEAN_REPORTS_MODULE_SQL}) c WHERE is_serious"

CLEANING_AUDIT_NOTEBOOK_SQL = f"""
WITH p AS ({PREPARED_MENTIONS_FULL_SQL}),
k AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY report_id, drug, reaction ORDER BY line_no) = 1),
s AS (
  SELECT (SELECT count(*) FROM p) AS i, (SELECT count(*) FROM k) AS d,
         (SELECT count(*) FROM k WHERE drug IS NOT NULL AND reaction IS NOT NULL) AS c,
         (SELECT count(*) FROM k WHERE drug IS NOT NULL AND reaction IS NOT NULL AND is_serious) AS r)
SELECT 'input' AS stage, i AS rows, 0 AS removed FROM s
UNION ALL SELECT 'deduplicated', d, i - d FROM s
UNION ALL SELECT 'complete', c, d - c FROM s
UNION ALL SELECT 'serious', r, c - r FROM s
"""

CLEANING_AUDIT_MODULE_SQL = f"""
WITH s AS (
  SELECT (SELECT count(*) FROM safety_reports) AS i, (SELECT count(*) FROM ({CLEAN_REPORTS_MODULE_SQL}) a) AS d,
         (SELECT count(*) FROM ({SERIOUS_REPORTS_MODULE_SQL}) b) AS r)
SELECT 'input' AS stage, i AS rows, 0 AS removed FROM s
UNION ALL SELECT 'deduplicated', d, i - d FROM s
UNION ALL SELECT 'serious', r, d - r FROM s
"""

NULL_PROFILE_SQL = """
UNPIVOT (
  SELECT
    count(*) FILTER (WHERE line_no IS NULL) AS line_no,
    count(*) FILTER (WHERE report_id IS NULL) AS report_id,
    count(*) FILTER (WHERE receive_date IS NULL) AS receive_date,
    count(*) FILTER (WHERE suspect_drug IS NULL) AS suspect_drug,
    count(*) FILTER (WHERE primary_reaction IS NULL) AS primary_reaction,
    count(*) FILTER (WHERE is_fatal IS NULL) AS is_fatal,
    count(*) FILTER (WHERE is_life_threat IS NULL) AS is_life_threat,
    count(*) FILTER (WHERE is_hospitalized IS NULL) AS is_hospitalized,
    count(*) FILTER (WHERE is_disabling IS NULL) AS is_disabling,
    count(*) FILTER (WHERE patient_age_years IS NULL OR isnan(patient_age_years)) AS patient_age_years,
    count(*) FILTER (WHERE patient_weight_kg IS NULL OR isnan(patient_weight_kg)) AS patient_weight_kg,
    count(*) FILTER (WHERE patient_sex IS NULL) AS patient_sex,
    count(*) FILTER (WHERE age_group IS NULL) AS age_group,
    count(*) FILTER (WHERE manufacturer IS NULL) AS manufacturer,
    count(*) FILTER (WHERE country IS NULL) AS country,
    count(*) FILTER (WHERE drug_route IS NULL) AS drug_route,
    count(*) FILTER (WHERE serious IS NULL) AS serious,
    count(*) FILTER (WHERE load_ts IS NULL) AS load_ts
  FROM report_mentions
) ON COLUMNS(*) INTO NAME column_name VALUE missing
"""

FIELD_PROFILE_SQL = f"""
SELECT min(report_date) AS date_min, max(report_date) AS date_max,
  count(*) FILTER (WHERE report_date IS NULL) AS missing_dates, count(*) FILTER (WHERE age IS NULL) AS missing_age,
  median(age) AS median_age, count(*) FILTER (WHERE is_biologic) AS biologic_rows
FROM ({PREPARED_MENTIONS_FULL_SQL}) p
"""

LOAD_DELAY_PROFILE_SQL = f"""
WITH p AS (
  SELECT CAST(load_ts AS DATE) AS load_day, CAST({_date_sql('receive_date')} AS DATE) AS report_date
  FROM report_mentions WHERE load_ts IS NOT NULL),
m AS (
  SELECT load_day, report_date,
    (year(load_day) * 12 + month(load_day)) - (year(report_date) * 12 + month(report_date)) AS months
  FROM p)
SELECT year(load_day) || 'Q' || quarter(load_day) AS load_quarter,
  CASE WHEN report_date IS NULL THEN 'undated' WHEN months < 0 THEN 'before receipt'
       WHEN months <= 5 THEN '0-5' WHEN months <= 11 THEN '6-11' WHEN months <= 23 THEN '12-23' ELSE '24+' END
    AS delay_band,
  count(*) AS rows
FROM m GROUP BY ALL
"""

_FLAG_SQL = "coalesce(CAST({c} AS DOUBLE) = 1, false)"

FOLLOWUP_FLAG_CHANGES_SQL = f"""
WITH p AS (
  SELECT line_no, report_id, {_norm_sql('suspect_drug')} AS drug, {_norm_sql('primary_reaction')} AS reaction,
    {_FLAG_SQL.format(c='is_fatal')} AS death, {_FLAG_SQL.format(c='is_life_threat')} AS life_threatening,
    {_FLAG_SQL.format(c='is_hospitalized')} AS hospitalised, {_FLAG_SQL.format(c='is_disabling')} AS disabling
  FROM report_mentions),
k AS (
  SELECT report_id, drug, reaction, min(line_no) AS kept_line,
    arg_min(death, line_no) AS k_death, arg_min(life_threatening, line_no) AS k_lt,
    arg_min(hospitalised, line_no) AS k_hosp, arg_min(disabling, line_no) AS k_dis
  FROM p GROUP BY ALL),
f AS (
  SELECT p.report_id, p.drug, p.reaction,
    p.death <> k.k_death AS c_death, p.life_threatening <> k.k_lt AS c_lt,
    p.hospitalised <> k.k_hosp AS c_hosp, p.disabling <> k.k_dis AS c_dis
  FROM p JOIN k ON p.report_id = k.report_id AND p.drug IS NOT DISTINCT FROM k.drug
    AND p.reaction IS NOT DISTINCT FROM k.reaction
  WHERE p.line_no > k.kept_line),
t AS (
  SELECT report_id, drug, reaction, count(*) AS n, bool_or(c_death) AS t_death, bool_or(c_lt) AS t_lt,
    bool_or(c_hosp) AS t_hosp, bool_or(c_dis) AS t_dis,
    count(*) FILTER (WHERE c_death) AS r_death, count(*) FILTER (WHERE c_lt) AS r_lt,
    count(*) FILTER (WHERE c_hosp) AS r_hosp, count(*) FILTER (WHERE c_dis) AS r_dis
  FROM f GROUP BY ALL),
s AS (
  SELECT count(*) AS triples, coalesce(sum(n), 0) AS rows_n,
    count(*) FILTER (WHERE t_death) AS t_death, count(*) FILTER (WHERE t_lt) AS t_lt,
    count(*) FILTER (WHERE t_hosp) AS t_hosp, count(*) FILTER (WHERE t_dis) AS t_dis,
    coalesce(sum(r_death), 0) AS r_death, coalesce(sum(r_lt), 0) AS r_lt,
    coalesce(sum(r_hosp), 0) AS r_hosp, coalesce(sum(r_dis), 0) AS r_dis
  FROM t)
SELECT 'death' AS flag, triples AS triples_with_followups, t_death AS triples_changed, rows_n AS followup_rows,
  r_death AS rows_changed FROM s
UNION ALL SELECT 'life_threatening', triples, t_lt, rows_n, r_lt FROM s
UNION ALL SELECT 'hospitalised', triples, t_hosp, rows_n, r_hosp FROM s
UNION ALL SELECT 'disabling', triples, t_dis, rows_n, r_dis FROM s
"""

UNPARSED_DATES_SQL = f"""
SELECT DISTINCT line_no, report_id, receive_date FROM ({PREPARED_MENTIONS_SQL}) p
WHERE receive_date IS NOT NULL AND report_date IS NULL
"""

LOST_SERIOUS_FOLLOWUPS_SQL = f"""
WITH p AS ({PREPARED_MENTIONS_SQL}),
g AS (
  SELECT report_id, drug, reaction, min(line_no) AS kept_line_no, arg_min(outcome, line_no) AS kept_outcome,
    min(line_no) FILTER (WHERE outcome <> 'OT') AS serious_line_no
  FROM p GROUP BY ALL)
SELECT g.report_id, nullif(g.drug, '') AS drug, nullif(g.reaction, '') AS reaction, kept_line_no, kept_outcome,
  serious_line_no,
  (SELECT any_value(outcome) FROM p q WHERE q.line_no = g.serious_line_no) AS serious_outcome
FROM g
WHERE kept_outcome = 'OT' AND serious_line_no IS NOT NULL AND g.drug IS NOT NULL AND g.reaction IS NOT NULL
"""

COMBINED_CLEAN_REPORTS_SQL = f"""
SELECT 'mentions' AS source, line_no, CAST(report_id AS VARCHAR) AS report_id, drug, reaction, report_date, outcome,
  is_serious, is_biologic FROM ({CLEAN_REPORTS_NOTEBOOK_SQL}) a
UNION ALL
SELECT 'safety', line_no, report_id, drug, reaction, report_date, outcome, is_serious, is_biologic
FROM ({CLEAN_REPORTS_MODULE_SQL}) b
"""
