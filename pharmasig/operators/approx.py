"""Bounded-memory approximate aggregates over clean rows.

Each aggregate keeps a fixed-size sketch per group and merges sketches in the
final aggregation, so memory per task does not grow with the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation for distinct counts.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most 1/accuracy of the group's rows.
QUANTILE_ACCURACY = 10000
# Frequent-items sketch capacity: estimates are within a small fraction of N.
TOP_K_TRACKED = 10000


def approx_distinct_by_quarter(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact rows and HLL estimates of distinct drugs and reactions per dated quarter."""
    return (
        clean.filter(F.col("report_date").isNotNull())
        .groupBy("quarter")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("drug", rsd).cast("double").alias("drugs_estimate"),
            F.approx_count_distinct("reaction", rsd).cast("double").alias("reactions_estimate"),
        )
    )


def approx_median_by(clean: DataFrame, value: str, by: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median of ``value`` per ``by`` among rows with a value."""
    return (
        clean.filter(F.col(value).isNotNull())
        .groupBy(by)
        .agg(
            F.count(F.lit(1)).alias(f"rows_with_{value}"),
            F.percentile_approx(value, 0.5, accuracy).cast("double").alias(f"median_{value}"),
        )
    )


def approx_median_age_by_outcome(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    return approx_median_by(clean, "age", "outcome", accuracy)


def approx_top_values(df: DataFrame, col: str, n: int = 10, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """Approximate n most frequent non-null values from a frequent-items sketch."""
    sketch = df.filter(F.col(col).isNotNull()).agg(
        F.expr(f"approx_top_k(`{col}`, {int(n)}, {int(tracked)})").alias("top")
    )
    return sketch.select(F.inline("top")).select(
        F.col("item").alias(col), F.col("count").cast("double").alias("reports_estimate")
    )


def approx_top_drugs(clean: DataFrame, n: int = 10, tracked: int = TOP_K_TRACKED) -> DataFrame:
    return approx_top_values(clean, "drug", n, tracked)
