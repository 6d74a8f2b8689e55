"""Cleaning: canonical names, normalised text, dates, outcomes, deduplication.

The row-level steps (:func:`prepare_reports`) are pure projections that fuse
into one whole-stage-codegen span next to the Parquet scan.  The only shuffle
of the cleaning job is :func:`deduplicate`, which partitions on the
(report, drug, reaction) triple; because the triple includes the report id, a
product that dominates the extract does not make a hot partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pharmasig.functions.dates import parse_report_date, quarter_label
from pharmasig.functions.labels import SERIOUS_OUTCOMES, age_band_from_code, outcome_code, outcome_label
from pharmasig.functions.numeric import nan_to_null
from pharmasig.functions.text import blank_to_null, contains_any, has_name, normalize_name, strip_all
from pharmasig.options import Preset, preset

TRIPLE = ("report_id", "drug", "reaction")

# Flattened extract -> canonical names.
MENTIONS_RENAMES = {
    "suspect_drug": "drug",
    "primary_reaction": "reaction",
    "patient_sex": "sex",
    "drug_route": "route",
}

# Regulator field names (lower-cased, stripped) -> canonical names.
SAFETY_RENAMES = {
    "safetyreportid": "report_id",
    "receivedate": "receive_date",
    "drugname": "drug",
    "reactionmeddrapt": "reaction",
    "patientsex": "sex",
    "primarysourcecountry": "country",
    "manufacturername": "manufacturer",
    "drugadministrationroute": "route",
    "drugindication": "indication",
}

# The raw field of each layout that reports each serious outcome.
OUTCOME_FIELDS = {
    "mentions": {"DE": "is_fatal", "LT": "is_life_threat", "HO": "is_hospitalized", "DS": "is_disabling"},
    "safety": {
        "DE": "seriousnessdeath",
        "LT": "seriousnesslifethreatening",
        "HO": "seriousnesshospitalization",
        "DS": "seriousnessdisabling",
    },
}

# Texts that mean "yes" in a regulator seriousness field (after trimming).
TRUE_TEXTS = ("1", "1.0", "True", "Y")

# Output columns of the two clean tables, in order.
CLEAN_COLUMNS_MENTIONS = (
    "line_no", "report_id", "drug", "reaction", "report_date", "year", "quarter", "age",
    "patient_weight_kg", "sex", "age_group", "manufacturer", "country", "route", "serious",
    "load_ts", "outcome", "outcome_label", "is_serious", "is_biologic",
)
CLEAN_COLUMNS_SAFETY = (
    "line_no", "report_id", "drug", "reaction", "report_date", "year", "quarter", "age_group",
    "sex", "country", "manufacturer", "route", "indication", "outcome", "outcome_label",
    "is_serious", "is_biologic",
)

_OPTIONAL_TEXT = ("sex", "age_group", "manufacturer", "country", "route", "serious", "indication")


def clean_columns(p: Preset) -> tuple[str, ...]:
    return CLEAN_COLUMNS_MENTIONS if p.layout == "mentions" else CLEAN_COLUMNS_SAFETY


def canonical_columns(raw: DataFrame, p: "Preset | str | None" = None) -> DataFrame:
    """Rename raw fields to canonical names for the preset's layout."""
    p = preset(p)
    if p.layout == "safety":
        df = raw.toDF(*[c.strip().lower() for c in raw.columns])
        renames = {k: v for k, v in SAFETY_RENAMES.items() if k in df.columns}
        df = df.withColumnsRenamed(renames)
        if "report_id" in df.columns:
            df = df.withColumn("report_id", F.col("report_id").cast("string"))
        return df
    renames = {k: v for k, v in MENTIONS_RENAMES.items() if k in raw.columns}
    return raw.withColumnsRenamed(renames)


def normalize_text(df: DataFrame, cols: Sequence[str], blank_is_null: bool = False) -> DataFrame:
    """Upper-case, collapse white space, trim; 'NAN' (and optionally '') to null."""
    exprs = {}
    for c in cols:
        if c in df.columns:
            e = normalize_name(c)
            exprs[c] = blank_to_null(e) if blank_is_null else e
    return df.withColumns(exprs) if exprs else df


def add_report_dates(df: DataFrame, source: str = "receive_date") -> DataFrame:
    """``report_date`` (timestamp_ntz) from the receipt text, then year and quarter."""
    return df.withColumn("report_date", parse_report_date(source)).withColumns(
        {"year": F.year("report_date").cast("int"), "quarter": quarter_label("report_date")}
    )


def _flag_true(col: str, p: Preset) -> Column:
    """A flag is true when it equals 1 (notebook) or its trimmed text is a yes-text (module)."""
    c = F.col(col)
    if p.layout == "mentions":
        return F.coalesce(c.cast("double") == 1.0, F.lit(False))
    return F.coalesce(strip_all(c.cast("string")).isin(*TRUE_TEXTS), F.lit(False))


def add_outcome(df: DataFrame, p: "Preset | str | None" = None) -> DataFrame:
    """``outcome`` (DE > LT > HO > DS > OT), its label and ``is_serious``.

    Absent fields count as false; congenital and "other" seriousness never counts.
    """
    p = preset(p)
    fields = OUTCOME_FIELDS[p.layout]
    flags = [_flag_true(fields[code], p) if fields[code] in df.columns else F.lit(False) for code in SERIOUS_OUTCOMES]
    out = df.withColumn("outcome", outcome_code(*flags))
    return out.withColumns({"outcome_label": outcome_label("outcome"), "is_serious": F.col("outcome") != "OT"})


def tag_biologics(df: DataFrame, keywords: Sequence[str], col: str = "drug", out: str = "is_biologic",
                  overwrite: bool = True) -> DataFrame:
    """``is_biologic``: the drug contains any keyword (case-sensitive); null drug is false."""
    if not overwrite and out in df.columns:
        return df
    return df.withColumn(out, contains_any(col, keywords))


def deduplicate(df: DataFrame, keys: Sequence[str] = TRIPLE, order_by: str = "line_no") -> DataFrame:
    """Keep the first row (smallest ``order_by``) per key; null keys match each other.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated rows are thinned map-side.  Rows tied on
    ``order_by`` are exact copies, so the pick among them does not matter.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).asc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def drop_incomplete(df: DataFrame, cols: Sequence[str] = ("drug", "reaction")) -> DataFrame:
    """Drop rows in which any of ``cols`` is null or would be once normalised.

    Meant for names as submitted: the filter then runs in the scan, before names are normalised.
    """
    for c in cols:
        df = df.filter(has_name(c))
    return df


def serious_subset(df: DataFrame) -> DataFrame:
    """Rows whose derived outcome is serious."""
    return df.filter(F.col("is_serious"))


def _ensure_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    missing = {n: F.lit(None).cast("string") for n in names if n not in df.columns}
    return df.withColumns(missing) if missing else df


def prepare_reports(raw: DataFrame, keywords: Sequence[str], p: "Preset | str | None" = None,
                    complete_only: bool = False) -> DataFrame:
    """Every row-level cleaning step, before deduplication.

    Output has the canonical columns plus the raw ``receive_date``; one input
    row gives one output row, or none with ``complete_only`` if it lacks a drug or reaction.
    """
    p = preset(p)
    df = canonical_columns(raw, p)
    df = _ensure_columns(df, ("drug", "reaction", "receive_date") + _OPTIONAL_TEXT)
    if complete_only:
        df = drop_incomplete(df)
    df = normalize_text(df, ("drug", "reaction") + p.extra_text_columns, p.blank_is_null_before_dedup)
    df = add_report_dates(df, "receive_date")
    if p.layout == "mentions":
        age = nan_to_null("patient_age_years") if "patient_age_years" in df.columns else F.lit(None).cast("double")
        df = df.withColumn("age", age)
        if "patient_weight_kg" not in df.columns:
            df = df.withColumn("patient_weight_kg", F.lit(None).cast("double"))
        if "load_ts" not in df.columns:
            df = df.withColumn("load_ts", F.lit(None).cast("timestamp"))
    else:
        df = df.withColumn("age_group", age_band_from_code("patientagegroup") if "patientagegroup" in df.columns
                           else F.lit("Unknown"))
    df = add_outcome(df, p)
    return tag_biologics(df, keywords)


def finish_clean(deduped: DataFrame, p: "Preset | str | None" = None) -> DataFrame:
    """Steps after deduplication: late blank-to-null, final projection."""
    p = preset(p)
    df = deduped
    if not p.blank_is_null_before_dedup:
        df = df.withColumns({"drug": blank_to_null("drug"), "reaction": blank_to_null("reaction")})
    return df.select(*clean_columns(p))


def clean_reports(raw: DataFrame, keywords: Sequence[str], p: "Preset | str | None" = None) -> DataFrame:
    """The whole cleaning job: prepare rows, keep the first row per triple, finish.

    A serious follow-up of a triple whose first row is not serious is lost here,
    on purpose: deduplication precedes the serious filter.  Rows without a drug or reaction
    share their triple with no other rows, so they can go first.
    """
    p = preset(p)
    return finish_clean(deduplicate(prepare_reports(raw, keywords, p, complete_only=p.drop_incomplete)), p)
