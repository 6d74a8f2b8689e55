"""Signal review queries: the filtered view and its headline tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pharmasig.functions.labels import drug_class
from pharmasig.functions.numeric import number_from_text
from pharmasig.operators.cleaning import tag_biologics
from pharmasig.operators.explore import top_values

DISPLAY_COLUMNS = (
    "drug", "reaction", "cases", "prr", "prr_lower", "prr_upper", "ror", "ror_lower", "ror_upper",
    "priority", "is_biologic",
)


def with_biologic_flag(signals: DataFrame, keywords: Sequence[str], overwrite: bool = False) -> DataFrame:
    """Add ``is_biologic`` from the drug name unless the table already has it."""
    return tag_biologics(signals, keywords, overwrite=overwrite)


def filter_signals(signals: DataFrame, drugs: Sequence[str] = (), min_prr: float = 2.0, min_ror: float = 1.0,
                   priorities: Sequence[str] = ("High", "Medium"), biologic_only: bool = False) -> DataFrame:
    """Inclusive PRR / ROR thresholds (null ROR counts as 0), priority, drug and class filters."""
    if not priorities:
        return signals.limit(0)
    cond = (F.col("prr") >= min_prr) & (F.coalesce(F.col("ror"), F.lit(0.0)) >= min_ror)
    cond = cond & F.col("priority").isin(*priorities)
    if drugs:
        cond = cond & F.col("drug").isin(*drugs)
    if biologic_only:
        cond = cond & F.col("is_biologic")
    return signals.filter(cond)


def view_metrics(view: DataFrame) -> DataFrame:
    """Signals, High signals, distinct drugs and reactions of a view."""
    return view.agg(
        F.count(F.lit(1)).alias("signals"),
        F.count_if(F.col("priority") == "High").cast("long").alias("high_signals"),
        F.count_distinct("drug").alias("drugs"),
        F.count_distinct("reaction").alias("reactions"),
    )


def signal_table(view: DataFrame) -> DataFrame:
    """Whichever display columns exist, PRR descending."""
    cols = [c for c in DISPLAY_COLUMNS if c in view.columns]
    return view.select(*cols).orderBy(F.desc("prr"), "drug", "reaction")


def drug_top_reactions(view: DataFrame, n: int = 15) -> DataFrame:
    """Each drug's n highest-PRR reactions with the upper error-bar width."""
    w = Window.partitionBy("drug").orderBy(F.desc("prr"), F.asc("reaction"))
    return (
        view.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("drug", "reaction", "prr", "prr_upper", (F.col("prr_upper") - F.col("prr")).alias("error_width"),
                F.col("rank").cast("int"))
    )


def ratio_comparison(view: DataFrame, n: int = 2000) -> DataFrame:
    """First n rows with both PRR and ROR, by PRR descending."""
    return (
        view.filter(F.col("prr").isNotNull() & F.col("ror").isNotNull())
        .orderBy(F.desc("prr"), "drug", "reaction")
        .limit(n)
        .select("drug", "reaction", "prr", "ror", "priority")
    )


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct non-null values of a column."""
    return df.select(col).filter(F.col(col).isNotNull()).distinct().orderBy(col)


def dataset_headline(clean: DataFrame) -> DataFrame:
    """Rows, submitter serious total (numeric text summed, other text 0), serious rows, distinct names.

    A number too large for a whole-number column is no mark of seriousness and counts as 0 too;
    a total that is too large is null.
    """
    number = number_from_text("serious")
    serious_num = F.when(F.abs(number) < float(2**63), number).otherwise(0.0)
    return clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(serious_num).try_cast("long").alias("serious_total"),
        F.count_if(F.col("is_serious")).cast("long").alias("serious_rows"),
        F.count_distinct("drug").alias("unique_drugs"),
        F.count_distinct("reaction").alias("unique_reactions"),
    )


def signal_headline(signals: DataFrame) -> DataFrame:
    """Total, High and biologic signals."""
    return signals.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("priority") == "High").cast("long").alias("high"),
        F.count_if(F.col("is_biologic")).cast("long").alias("biologic"),
    )


def drugs_by_signal_count(signals: DataFrame, n: int = 10) -> DataFrame:
    return top_values(signals, "drug", n, count_name="signals")


def reactions_by_signal_count(signals: DataFrame, n: int = 10) -> DataFrame:
    return top_values(signals, "reaction", n, count_name="signals")


def signals_by_class(signals: DataFrame) -> DataFrame:
    """Signals per (is_biologic, priority) with the class label."""
    return (
        signals.groupBy("is_biologic", "priority")
        .agg(F.count(F.lit(1)).alias("signals"))
        .withColumn("drug_class", drug_class("is_biologic"))
    )


def top_reactions_per_drug(serious: DataFrame, n: int = 5) -> DataFrame:
    """Each drug's n reactions with the most serious rows (counted first, then ranked)."""
    counts = (
        serious.filter(F.col("drug").isNotNull() & F.col("reaction").isNotNull())
        .groupBy("drug", "reaction")
        .agg(F.count(F.lit(1)).alias("cases"))
    )
    w = Window.partitionBy("drug").orderBy(F.desc("cases"), F.asc("reaction"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("drug", "reaction", "cases", F.col("rank").cast("int"))
    )
