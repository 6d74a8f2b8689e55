"""Profiling and exploration: counts, top-k lists, cross-tabulations.

All grouped counts leave out null keys unless the operator says otherwise.
Top-k lists break ties by key ascending so results are deterministic; Spark
plans ``orderBy(...).limit(n)`` as a distributed top-k (TakeOrderedAndProject)
over the already-aggregated counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pharmasig.functions.dates import quarter_label, quarter_or_nat
from pharmasig.functions.labels import AGE_BANDS, age_band_from_years, drug_class, outcome_label, sex_label
from pharmasig.functions.numeric import nan_to_null, round_half_even


def _missing(col: str, dtype) -> F.Column:
    c = F.col(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values (null, or NaN in a floating column) per column, one row each.

    One pass: a single global aggregation of ``count_if`` per column, then an
    unpivot of the one-row result.
    """
    fields = df.schema.fields
    agg = df.agg(*[F.count_if(_missing(f.name, f.dataType)).alias(f"c{i}") for i, f in enumerate(fields)])
    names = F.array(*[F.lit(f.name) for f in fields])
    counts = F.array(*[F.col(f"c{i}").cast("long") for i in range(len(fields))])
    return agg.select(F.inline(F.arrays_zip(names.alias("column_name"), counts.alias("missing"))))


def field_profile(prepared: DataFrame) -> DataFrame:
    """Date range, missing dates, missing and median age, biologic rows (before dedup)."""
    return prepared.agg(
        F.min("report_date").alias("date_min"),
        F.max("report_date").alias("date_max"),
        F.count_if(F.col("report_date").isNull()).cast("long").alias("missing_dates"),
        F.count_if(F.col("age").isNull()).cast("long").alias("missing_age"),
        F.median("age").cast("double").alias("median_age"),
        F.count_if(F.col("is_biologic")).cast("long").alias("biologic_rows"),
    )


# Delay bands of whole calendar months from receipt to load: (label, first, last).
DELAY_BANDS = (("0-5", 0, 5), ("6-11", 6, 11), ("12-23", 12, 23), ("24+", 24, None))


def utc_day(col: str) -> F.Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(col)) / 86400).cast("int"))


def load_delay_profile(prepared: DataFrame) -> DataFrame:
    """Delivered rows per load quarter (UTC) and delay band from receipt to load.

    Every delivered line counts, re-deliveries and follow-up copies included:
    this sizes what arrives late, not the clean table.  Rows with no readable
    receipt date fall in ``undated``; a load dated before its receipt falls in
    ``before receipt``.  One aggregation with map-side partial counts; the
    result is bounded by quarters x bands.
    """
    load_day = utc_day("load_ts")
    months = (F.year(load_day) * 12 + F.month(load_day)) - (
        F.year("report_date") * 12 + F.month("report_date")
    )
    band = F.when(F.col("report_date").isNull(), F.lit("undated")).when(months < 0, F.lit("before receipt"))
    for label, _first, last in DELAY_BANDS:
        band = band.when(months <= last, F.lit(label)) if last is not None else band.otherwise(F.lit(label))
    return (
        prepared.filter(F.col("load_ts").isNotNull())
        .groupBy(quarter_label(load_day).alias("load_quarter"), band.alias("delay_band"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def dataset_summary(df: DataFrame) -> DataFrame:
    """Rows, distinct drugs and reactions, date range, % missing age and weight (1 dp)."""
    age = F.col("age") if "age" in df.columns else None
    weight = F.col("patient_weight_kg") if "patient_weight_kg" in df.columns else None

    def pct_missing(c):
        if c is None:
            return F.lit(None).cast("double")
        return round_half_even(F.avg((c.isNull() | F.isnan(c)).cast("double")) * 100, 1)

    return df.agg(
        F.count(F.lit(1)).cast("long").alias("total_reports"),
        F.count_distinct("drug").cast("long").alias("unique_drugs"),
        F.count_distinct("reaction").cast("long").alias("unique_reactions"),
        F.min("report_date").alias("date_min"),
        F.max("report_date").alias("date_max"),
        pct_missing(age).alias("pct_missing_age"),
        pct_missing(weight).alias("pct_missing_weight"),
    )


def top_values(df: DataFrame, col: str, n: int = 10, out: str | None = None, count_name: str = "reports") -> DataFrame:
    """The n most frequent non-null values of ``col`` with their row counts."""
    out = out or col
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(F.col(col).alias(out))
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.desc(count_name), F.asc(out))
        .limit(n)
    )


def top_drugs(df: DataFrame, n: int = 10) -> DataFrame:
    return top_values(df, "drug", n)


def top_reactions(df: DataFrame, n: int = 10) -> DataFrame:
    return top_values(df, "reaction", n)


def top_manufacturers(df: DataFrame, n: int = 10) -> DataFrame:
    return top_values(df, "manufacturer", n)


def top_countries(df: DataFrame, n: int = 15) -> DataFrame:
    return top_values(df, "country", n)


def top_routes(df: DataFrame, n: int = 10) -> DataFrame:
    return top_values(df, "route", n)


def outcome_distribution(df: DataFrame) -> DataFrame:
    """Rows per outcome code with its label."""
    return (
        df.groupBy(F.col("outcome").alias("outcome_code"))
        .agg(F.count(F.lit(1)).alias("reports"))
        .withColumn("outcome_label", outcome_label("outcome_code"))
    )


def outcome_by_age_group(df: DataFrame, age_col: str = "age") -> DataFrame:
    """Every age band x every observed outcome, zero-filled.

    One aggregation per outcome holds a conditional count per band (partial
    counts map-side, so a dominant outcome is no hot partition); ``inline``
    then turns the seven counts into seven rows.  The grid therefore needs
    no second pass over the rows for the distinct outcomes, and no join.
    A null outcome matches no cell, so its counts are zero.
    """
    band = age_band_from_years(nan_to_null(age_col))
    per_outcome = df.groupBy(F.col("outcome").alias("outcome_code")).agg(
        *[F.count_if(band == F.lit(b)).alias(f"band_{i}") for i, b in enumerate(AGE_BANDS)]
    )
    cells = F.array(
        *[
            F.struct(F.lit(b).alias("age_group"), F.col(f"band_{i}").alias("reports"))
            for i, b in enumerate(AGE_BANDS)
        ]
    )
    return (
        per_outcome.select("outcome_code", F.inline(cells))
        .select(
            "age_group",
            "outcome_code",
            F.when(F.col("outcome_code").isNull(), F.lit(0)).otherwise(F.col("reports")).cast("long").alias("reports"),
        )
        .withColumn("outcome_label", outcome_label("outcome_code"))
    )


def annual_trend(df: DataFrame, lo: int = 2015, hi: int = 2025) -> DataFrame:
    """Rows per (year, outcome) for years lo..hi inclusive."""
    if "year" not in df.columns:
        df = df.withColumn("year", F.year("report_date").cast("int"))
    return (
        df.filter(F.col("year").between(lo, hi))
        .groupBy("year", F.col("outcome").alias("outcome_code"))
        .agg(F.count(F.lit(1)).alias("reports"))
        .withColumn("outcome_label", outcome_label("outcome_code"))
    )


def annual_trend_pivot(trend: DataFrame, labels: Sequence[str] = ("Death", "Life-threatening", "Hospitalised",
                                                                   "Disabled", "Other")) -> DataFrame:
    """Year x outcome-label matrix of an annual trend; absent cells are null."""
    return trend.groupBy("year").pivot("outcome_label", list(labels)).agg(F.sum("reports"))


def quarterly_trend(df: DataFrame) -> DataFrame:
    """Rows per receipt quarter; rows without a date form the quarter 'NaT'."""
    q = quarter_or_nat(quarter_label("report_date") if "quarter" not in df.columns else F.col("quarter"))
    return df.groupBy(q.alias("quarter")).agg(F.count(F.lit(1)).alias("reports"))


def outcome_by_drug_class(df: DataFrame) -> DataFrame:
    """Rows per (is_biologic, outcome) with class and outcome labels."""
    return (
        df.groupBy("is_biologic", F.col("outcome").alias("outcome_code"))
        .agg(F.count(F.lit(1)).alias("reports"))
        .withColumn("drug_class", drug_class("is_biologic"))
        .withColumn("outcome_label", outcome_label("outcome_code"))
    )


def sex_distribution(df: DataFrame) -> DataFrame:
    """Rows per sex label."""
    return df.groupBy(sex_label("sex").alias("sex")).agg(F.count(F.lit(1)).alias("reports"))


def outcome_by_sex(df: DataFrame) -> DataFrame:
    """Rows per (sex label, outcome) that occur."""
    return (
        df.groupBy(sex_label("sex").alias("sex_label"), F.col("outcome").alias("outcome_code"))
        .agg(F.count(F.lit(1)).alias("reports"))
        .withColumn("outcome_label", outcome_label("outcome_code"))
    )
