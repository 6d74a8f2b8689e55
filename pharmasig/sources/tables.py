"""Scans of the raw extracts and the biologic keyword lookup.

Every scan uses an explicit schema, so a file never decides its own types and
Parquet column pruning and filter pushdown apply from the first operator.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Flattened extract: one row per (report, suspect drug, reaction) mention.
MENTIONS_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("report_id", T.LongType()),
        T.StructField("receive_date", T.StringType()),
        T.StructField("suspect_drug", T.StringType()),
        T.StructField("primary_reaction", T.StringType()),
        T.StructField("is_fatal", T.IntegerType()),
        T.StructField("is_life_threat", T.IntegerType()),
        T.StructField("is_hospitalized", T.IntegerType()),
        T.StructField("is_disabling", T.IntegerType()),
        T.StructField("patient_age_years", T.DoubleType()),
        T.StructField("patient_weight_kg", T.DoubleType()),
        T.StructField("patient_sex", T.StringType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("drug_route", T.StringType()),
        T.StructField("serious", T.StringType()),
        T.StructField("load_ts", T.TimestampType()),
    ]
)

# Regulator field layout: every field arrives as text.
SAFETY_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())]
    + [
        T.StructField(name, T.StringType())
        for name in (
            "safetyreportid",
            "receivedate",
            "drugname",
            "reactionmeddrapt",
            "patientagegroup",
            "patientsex",
            "primarysourcecountry",
            "manufacturername",
            "drugadministrationroute",
            "drugindication",
            "seriousnesscongenitalanomali",
            "seriousnessdeath",
            "seriousnessdisabling",
            "seriousnesshospitalization",
            "seriousnesslifethreatening",
            "seriousnessother",
        )
    ]
)

KEYWORD_SCHEMA = T.StructType(
    [T.StructField("keyword", T.StringType()), T.StructField("list_name", T.StringType())]
)

MENTIONS = "report_mentions"
SAFETY = "safety_reports"
KEYWORDS = "biologic_keywords"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table inside a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_mentions(spark: SparkSession, path: str) -> DataFrame:
    """Scan the flattened mention extract with its schema."""
    return spark.read.schema(MENTIONS_SCHEMA).parquet(path)


def read_safety_reports(spark: SparkSession, path: str) -> DataFrame:
    """Scan the regulator-layout extract with its schema."""
    return spark.read.schema(SAFETY_SCHEMA).parquet(path)


def read_keywords(spark: SparkSession, path: str) -> DataFrame:
    """Scan the biologic keyword lookup."""
    return spark.read.schema(KEYWORD_SCHEMA).parquet(path)


# Most keywords the biologic tag inlines as one expression.  The lookup is a
# fixed reference list of a few dozen stems; a list past this bound is refused
# rather than pulled whole to the driver.
MAX_KEYWORDS = 2000


def keyword_list(keywords: DataFrame, lists=("core",)) -> list[str]:
    """Collect the keywords of the given lists (at most ``MAX_KEYWORDS``).

    The lookup is a fixed-size reference table that does not grow with the
    report volume, so bringing it to the driver to build one column
    expression is bounded; the bound is checked, not assumed.
    """
    rows = (
        keywords.filter(keywords.list_name.isin(*lists)).select("keyword").distinct()
        .limit(MAX_KEYWORDS + 1).collect()
    )
    if len(rows) > MAX_KEYWORDS:
        raise ValueError(f"more than {MAX_KEYWORDS} biologic keywords; the tag inlines them as one expression")
    return sorted(r.keyword for r in rows if r.keyword)


def biologic_keywords(spark: SparkSession, data_dir: str, lists=("core",)) -> list[str]:
    """Keywords of the given lists from ``<data_dir>/biologic_keywords.parquet``."""
    return keyword_list(read_keywords(spark, table_path(data_dir, KEYWORDS)), lists)
