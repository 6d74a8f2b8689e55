"""Typed readers of stored job outputs: clean, serious, signals, series, coefficients.

Every reader takes the path a job wrote to and returns the table with its
schema; a missing result table gives an empty table of that schema, so a
review step over a job that has not run yet sees no rows rather than an
error.  Column subsets are selected right after the scan, so only those
columns are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from pharmasig.functions.dates import quarter_label
from pharmasig.functions.text import contains_any
from pharmasig.sources.stored import read_csv, read_table

# Types of the clean-table columns that are not text.
_CLEAN_TYPES = {
    "line_no": T.LongType(),
    "report_date": T.TimestampNTZType(),
    "year": T.IntegerType(),
    "age": T.DoubleType(),
    "patient_weight_kg": T.DoubleType(),
    "load_ts": T.TimestampType(),
    "is_serious": T.BooleanType(),
    "is_biologic": T.BooleanType(),
}


def clean_schema(columns: Sequence[str], report_id_type: T.DataType = T.LongType()) -> T.StructType:
    """Schema of a clean table with the given columns (text unless typed above)."""
    types = {**_CLEAN_TYPES, "report_id": report_id_type}
    return T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in columns])


CLEAN_MENTIONS_SCHEMA = clean_schema(
    ("line_no", "report_id", "drug", "reaction", "report_date", "year", "quarter", "age", "patient_weight_kg",
     "sex", "age_group", "manufacturer", "country", "route", "serious", "load_ts", "outcome", "outcome_label",
     "is_serious", "is_biologic")
)
CLEAN_SAFETY_SCHEMA = clean_schema(
    ("line_no", "report_id", "drug", "reaction", "report_date", "year", "quarter", "age_group", "sex", "country",
     "manufacturer", "route", "indication", "outcome", "outcome_label", "is_serious", "is_biologic"),
    T.StringType(),
)

RATIO_NAMES = ("prr", "prr_lower", "prr_upper", "ror", "ror_lower", "ror_upper")
SIGNAL_SCHEMA = T.StructType(
    [T.StructField("drug", T.StringType()), T.StructField("reaction", T.StringType()),
     T.StructField("cases", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in RATIO_NAMES]
    + [T.StructField("priority", T.StringType())]
)
SERIES_SCHEMA = T.StructType(
    [T.StructField("drug", T.StringType()), T.StructField("reaction", T.StringType()),
     T.StructField("quarter", T.StringType()), T.StructField("cases", T.LongType())]
)
COEFFICIENT_SCHEMA = T.StructType(
    [T.StructField("feature", T.StringType()), T.StructField("coefficient", T.DoubleType()),
     T.StructField("odds_ratio", T.DoubleType())]
)

# Suffixes some stored signal tables give the bound columns (prr_lower_ci,
# prr_lower_95ci); read as the plain names.
_BOUND_SUFFIXES = ("_ci", "_95ci")


def read_clean(spark: SparkSession, path: str, schema: T.StructType = CLEAN_MENTIONS_SCHEMA,
               columns: Sequence[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Scan a stored clean table; ``year`` and ``quarter`` are rebuilt from ``report_date``."""
    df = read_table(spark, path, schema, fmt, missing_ok=True)
    if "report_date" in df.columns:
        df = df.withColumns({"year": F.year("report_date").cast("int"), "quarter": quarter_label("report_date")})
    return df.select(*columns) if columns else df


def read_serious(spark: SparkSession, path: str, schema: T.StructType = CLEAN_MENTIONS_SCHEMA,
                 columns: Sequence[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Scan a stored serious table, optionally only some columns (pruned at the scan)."""
    return read_clean(spark, path, schema, columns, fmt)


def _scan_stored(spark: SparkSession, path: str, fmt: str) -> DataFrame | None:
    """The stored table with the schema it was written with (CSV: text), or None when absent."""
    try:
        return read_csv(spark, path, null_tokens=(), multi_line=True) if fmt == "csv" else spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise


def read_results(spark: SparkSession, path: str, kind: str, fmt: str = "parquet",
                 keywords: Sequence[str] = ()) -> DataFrame:
    """Scan a stored ``signals``, ``series`` or ``coefficients`` table; missing gives an empty table.

    Signal bounds stored as ``prr_lower_ci`` or ``prr_lower_95ci`` are read as
    ``prr_lower``; signals gain ``is_biologic`` from ``keywords``.
    """
    schemas = {"signals": SIGNAL_SCHEMA, "series": SERIES_SCHEMA, "coefficients": COEFFICIENT_SCHEMA}
    if kind not in schemas:
        raise ValueError(f"unknown result kind {kind!r}; expected one of {sorted(schemas)}")
    schema = schemas[kind]
    df = _scan_stored(spark, path, fmt)
    if df is None:
        df = spark.createDataFrame([], schema)
    else:
        renames = {
            name + suffix: name
            for name in RATIO_NAMES
            for suffix in _BOUND_SUFFIXES
            if name + suffix in df.columns and name not in df.columns
        }
        df = df.withColumnsRenamed(renames)
        df = df.select(*[
            F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ])
    if kind == "signals":
        df = df.withColumn("is_biologic", contains_any("drug", keywords))
    return df
