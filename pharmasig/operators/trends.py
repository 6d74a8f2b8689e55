"""Quarterly follow-up of high-priority signals.

The tracked pairs are a top-n list (n = 50 by default), so their size is
bounded by ``n`` whatever the data volume; they are broadcast into a
left-semi join with the serious rows.  All windows partition by the pair, so
no window runs over unpartitioned report-level rows.

Detection and the series can share one pass over the serious rows: a
(drug, reaction, quarter) count table, checkpointed once, gives the pair
table (summed over quarters) and the tracked series (semi-joined).  Its size
follows the pair vocabulary times the quarters, not the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pharmasig.functions.dates import quarter_label, quarter_or_nat
from pharmasig.options import Preset, preset
from pharmasig.sources.workspace import checkpointed

PAIR = ("drug", "reaction")


def tracked_signals(signals: DataFrame, p: "Preset | str | None" = None, n: int = 50, order: str | None = None) -> DataFrame:
    """The first n High signals, by name (drug, reaction) or by PRR descending."""
    p = preset(p)
    order = order or p.tracked_order
    keys = ["drug", "reaction"] if order == "name" else [F.desc("prr"), "drug", "reaction"]
    return signals.filter(F.col("priority") == "High").orderBy(*keys).limit(n).select("drug", "reaction", "prr", "cases")


def signal_timeseries(serious: DataFrame, tracked: DataFrame, p: "Preset | str | None" = None) -> DataFrame:
    """Cases per (drug, reaction, quarter) of the tracked pairs; empty quarters absent.

    Rows without a date are left out (notebook) or counted in the quarter
    'NaT' (module).  When no row has a date at all the series is empty.
    """
    p = preset(p)
    rows = serious.join(F.broadcast(tracked.select(*PAIR)), list(PAIR), "left_semi")
    q = quarter_label("report_date")
    if p.nat_quarter_in_series:
        any_dated = serious.agg(F.count("report_date")).scalar() > 0
        rows = rows.filter(any_dated)
        q = quarter_or_nat(q)
    else:
        rows = rows.filter(F.col("report_date").isNotNull())
    return rows.groupBy(*PAIR, q.alias("quarter")).agg(F.count(F.lit(1)).alias("cases"))


def quarterly_pairs(serious: DataFrame) -> DataFrame:
    """Rows per (drug, reaction, quarter), checkpointed; undated rows under a null quarter.

    Null drugs and reactions stay, since they count in the totals of the
    2x2 cells.
    """
    return checkpointed(
        serious.groupBy(*PAIR, quarter_label("report_date").alias("quarter")).agg(F.count(F.lit(1)).alias("n"))
    )


def pairs_over_quarters(by_quarter: DataFrame) -> DataFrame:
    """The pair table (drug, reaction, n) of a quarterly count table."""
    return by_quarter.groupBy(*PAIR).agg(F.sum("n").alias("n"))


def series_from_quarterly(by_quarter: DataFrame, tracked: DataFrame, p: "Preset | str | None" = None) -> DataFrame:
    """``signal_timeseries`` read from a quarterly count table instead of the rows."""
    p = preset(p)
    rows = by_quarter.join(F.broadcast(tracked.select(*PAIR)), list(PAIR), "left_semi")
    q = F.col("quarter")
    if p.nat_quarter_in_series:
        any_dated = by_quarter.agg(F.count("quarter")).scalar() > 0
        rows = rows.filter(any_dated)
        q = quarter_or_nat(q)
    else:
        rows = rows.filter(q.isNotNull())
    return rows.groupBy(*PAIR, q.alias("quarter")).agg(F.sum("n").cast("long").alias("cases"))


def pair_series(ts: DataFrame, drug: str, reaction: str) -> DataFrame:
    """One pair's series in quarter order (exact text match)."""
    return ts.filter((F.col("drug") == drug) & (F.col("reaction") == reaction)).orderBy("quarter").select("quarter", "cases")


def rolling_cases(ts: DataFrame, width: int = 4) -> DataFrame:
    """Mean of cases over this and up to ``width - 1`` earlier observed quarters of the pair."""
    w = Window.partitionBy(*PAIR).orderBy("quarter").rowsBetween(-(width - 1), 0)
    return ts.select(*PAIR, "quarter", "cases", F.avg("cases").over(w).alias("rolling_avg"))


def series_peak(ts: DataFrame) -> DataFrame:
    """Total cases, peak cases and the earliest quarter holding the peak, per pair."""
    return ts.groupBy(*PAIR).agg(
        F.sum("cases").cast("long").alias("total_cases"),
        F.max("cases").cast("long").alias("peak_cases"),
        F.min_by("quarter", F.struct(-F.col("cases"), F.col("quarter"))).alias("peak_quarter"),
    )


def quarter_over_quarter_change(ts: DataFrame) -> DataFrame:
    """Cases against the pair's previous observed quarter."""
    w = Window.partitionBy(*PAIR).orderBy("quarter")
    return ts.select(
        *PAIR,
        "quarter",
        "cases",
        F.lag("quarter").over(w).alias("previous_quarter"),
        F.lag("cases").over(w).cast("long").alias("previous_cases"),
    ).withColumn("change", (F.col("cases") - F.col("previous_cases")).cast("long"))
