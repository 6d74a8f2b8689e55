"""Disproportionality analysis: 2x2 cells, PRR / ROR with 95% bounds, flags.

For a (drug, reaction) pair among serious rows: ``a`` rows have both, ``b`` the
drug with another (or no) reaction, ``c`` the reaction with another (or no)
drug and ``d`` the rest, so ``a + b + c + d = N``.

Plan shape: one partial/final aggregation of the serious rows into a pair
table (map-side combine, so a product holding a tenth of all rows costs one
partial count per task, not a hot partition).  Drug totals, reaction totals
and ``N`` are re-aggregations of that pair table, whose size is bounded by the
vocabulary, not by the row count; ``N`` enters as a scalar subquery rather
than a cross join.  Adaptive execution picks broadcast or sort-merge for the
two total joins from their measured size.

Starting from serious rows, the pair table is written once to the shared
checkpoint folder before the cells are built.  Each of its four readers gets
different filters pushed below the aggregation, so Spark cannot reuse one
exchange for them; without the checkpoint every reader would rescan and
re-deduplicate the serious rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pharmasig.functions.numeric import round_half_even
from pharmasig.options import Preset, preset
from pharmasig.sources.workspace import checkpointed

Z95 = 1.96  # two-sided 95% normal quantile, as used for the bounds

RATIO_COLUMNS = ("prr", "prr_lower", "prr_upper", "ror", "ror_lower", "ror_upper")
CELL_COLUMNS = ("a", "b", "c", "d")


def signal_columns(p: Preset) -> tuple[str, ...]:
    cells = CELL_COLUMNS if p.keep_cells else ()
    return ("drug", "reaction", "cases") + cells + RATIO_COLUMNS + ("priority",)


def pair_table(serious: DataFrame, strata: Sequence[str] = ()) -> DataFrame:
    """Rows per (strata..., drug, reaction), null drugs and reactions included."""
    return serious.groupBy(*strata, "drug", "reaction").agg(F.count(F.lit(1)).alias("n"))


def pair_counts(serious: DataFrame, min_cases: int = 3, strata: Sequence[str] = ()) -> DataFrame:
    """Rows per non-null (drug, reaction) with at least ``min_cases`` rows."""
    return (
        pair_table(serious, strata)
        .filter(F.col("drug").isNotNull() & F.col("reaction").isNotNull() & (F.col("n") >= min_cases))
        .withColumnRenamed("n", "cases")
    )


def contingency_from_pairs(pairs: DataFrame, min_cases: int = 3, strata: Sequence[str] = ()) -> DataFrame:
    """Cells of every candidate pair from a pair table (columns strata, drug, reaction, n).

    Totals are taken over the whole pair table first (pairs below the minimum
    and null drugs or reactions count), the minimum applies afterwards.
    """
    strata = list(strata)
    drug_tot = pairs.filter(F.col("drug").isNotNull()).groupBy(*strata, "drug").agg(F.sum("n").alias("drug_total"))
    rxn_tot = (
        pairs.filter(F.col("reaction").isNotNull())
        .groupBy(*strata, "reaction")
        .agg(F.sum("n").alias("reaction_total"))
    )
    cand = pairs.filter(F.col("drug").isNotNull() & F.col("reaction").isNotNull() & (F.col("n") >= min_cases))
    cells = cand.join(drug_tot, strata + ["drug"]).join(rxn_tot, strata + ["reaction"])
    if strata:
        totals = pairs.groupBy(*strata).agg(F.sum("n").alias("total"))
        # One row per stratum, such as a year or a layout; shuffling pairs on so few values would make hot partitions.
        cells = cells.join(F.broadcast(totals), strata)
        n_all = F.col("total")
    else:
        n_all = pairs.agg(F.sum("n")).scalar()
    a = F.col("n")
    b = F.col("drug_total") - a
    c = F.col("reaction_total") - a
    return cells.select(
        *strata,
        "drug",
        "reaction",
        a.cast("long").alias("a"),
        b.cast("long").alias("b"),
        c.cast("long").alias("c"),
        (n_all - a - b - c).cast("long").alias("d"),
    )


def stored_pair_table(serious: DataFrame, strata: Sequence[str] = ()) -> DataFrame:
    """The pair table computed once and checkpointed to the shared folder.

    One row per (strata..., drug, reaction): its size follows the vocabulary,
    not the row count, so the write is small next to the scan it saves.
    """
    return checkpointed(pair_table(serious, strata))


def contingency(serious: DataFrame, min_cases: int = 3, strata: Sequence[str] = ()) -> DataFrame:
    """Cells (a, b, c, d) of every non-null pair with ``a >= min_cases``."""
    return contingency_from_pairs(stored_pair_table(serious, strata), min_cases, strata)


def positive_cells(cells: DataFrame) -> DataFrame:
    """Pairs whose four cells are all above zero."""
    return cells.filter(F.least("a", "b", "c", "d") > 0)


def _bounds(ratio: Column, se: Column, sign: float) -> Column:
    return F.exp(F.log(ratio) + F.lit(sign * Z95) * se)


def with_ratios(cells: DataFrame) -> DataFrame:
    """Add PRR and ROR with 95% bounds (unrounded).

    PRR and its bounds are null when a or c is 0; ROR and its bounds when any
    cell is 0.  Divisions go through ``try_divide`` because ANSI mode raises on
    division by zero even behind a filter.
    """
    a, b, c, d = (F.col(x).cast("double") for x in CELL_COLUMNS)
    prr_ok = (a > 0) & (c > 0)
    ror_ok = F.least("a", "b", "c", "d") > 0
    prr = F.try_divide(F.try_divide(a, a + b), F.try_divide(c, c + d))
    se_prr = F.sqrt(
        F.try_divide(F.lit(1.0), a) - F.try_divide(F.lit(1.0), a + b)
        + F.try_divide(F.lit(1.0), c) - F.try_divide(F.lit(1.0), c + d)
    )
    ror = F.try_divide(a * d, b * c)
    se_ror = F.sqrt(
        F.try_divide(F.lit(1.0), a) + F.try_divide(F.lit(1.0), b)
        + F.try_divide(F.lit(1.0), c) + F.try_divide(F.lit(1.0), d)
    )
    null = F.lit(None).cast("double")
    out = cells.withColumns(
        {
            "prr": F.when(prr_ok, prr).otherwise(null),
            "_se_prr": F.when(prr_ok, se_prr).otherwise(null),
            "ror": F.when(ror_ok, ror).otherwise(null),
            "_se_ror": F.when(ror_ok, se_ror).otherwise(null),
        }
    )
    return out.withColumns(
        {
            "prr_lower": _bounds(F.col("prr"), F.col("_se_prr"), -1.0),
            "prr_upper": _bounds(F.col("prr"), F.col("_se_prr"), 1.0),
            "ror_lower": _bounds(F.col("ror"), F.col("_se_ror"), -1.0),
            "ror_upper": _bounds(F.col("ror"), F.col("_se_ror"), 1.0),
        }
    ).drop("_se_prr", "_se_ror")


def round_ratios(df: DataFrame, digits: int) -> DataFrame:
    """Round the six ratio columns half to even on x * 10**digits."""
    return df.withColumns({c: round_half_even(c, digits) for c in RATIO_COLUMNS})


def flag_signals(scored: DataFrame, p: "Preset | str | None" = None) -> DataFrame:
    """Keep PRR > 2 with lower bound > 1 (both strict), rounding as the preset says."""
    p = preset(p)
    if p.round_before_flag:
        rounded = round_ratios(scored, p.round_digits)
        return rounded.filter((F.col("prr") > 2) & (F.col("prr_lower") > 1))
    kept = scored.filter((F.col("prr") > 2) & (F.col("prr_lower") > 1))
    return round_ratios(kept, p.round_digits)


def signal_priority(signals: DataFrame, p: "Preset | str | None" = None) -> DataFrame:
    """High if rounded PRR > 3 and cases >= 10; Medium if > 2 (module: always); else Low."""
    p = preset(p)
    high = (F.col("prr") > 3) & (F.col("cases") >= 10)
    if p.has_low_priority:
        pr = F.when(high, "High").when(F.col("prr") > 2, "Medium").otherwise("Low")
    else:
        pr = F.when(high, "High").otherwise("Medium")
    return signals.withColumn("priority", pr)


def score_pairs(cells: DataFrame, p: "Preset | str | None" = None) -> DataFrame:
    """Cells -> unrounded ratios, dropping zero-cell pairs when the preset says so."""
    p = preset(p)
    if p.drop_zero_cells:
        cells = positive_cells(cells)
    return with_ratios(cells).withColumn("cases", F.col("a"))


def signals_from_cells(cells: DataFrame, p: "Preset | str | None" = None, strata: Sequence[str] = ()) -> DataFrame:
    """Score, flag, rank and project the signal table from contingency cells."""
    p = preset(p)
    flagged = signal_priority(flag_signals(score_pairs(cells, p), p), p)
    return flagged.select(*strata, *signal_columns(p))


def detect_signals(serious: DataFrame, p: "Preset | str | None" = None, min_cases: int = 3,
                   strata: Sequence[str] = ()) -> DataFrame:
    """Flagged disproportionate pairs among serious rows (the signal table)."""
    return signals_from_cells(contingency(serious, min_cases, strata), p, strata)


def signals_by_year(serious: DataFrame, p: "Preset | str | None" = None, min_cases: int = 3) -> DataFrame:
    """Signal detection run separately inside each receipt year (own N, cells, totals)."""
    dated = serious.filter(F.col("year").isNotNull())
    return detect_signals(dated, p, min_cases, strata=("year",))


def pair_ratios(serious: DataFrame, min_cases: int = 3) -> DataFrame:
    """Unrounded ratios and bounds of every candidate pair with four positive cells."""
    cells = positive_cells(contingency(serious, min_cases))
    return with_ratios(cells).select("drug", "reaction", *CELL_COLUMNS, *RATIO_COLUMNS)


def priority_counts(signals: DataFrame) -> DataFrame:
    """Signals per priority."""
    return signals.groupBy("priority").agg(F.count(F.lit(1)).alias("signals"))


def top_signals(signals: DataFrame, n: int = 10) -> DataFrame:
    """The n highest rounded PRRs, ties by drug then reaction."""
    return (
        signals.orderBy(F.desc("prr"), "drug", "reaction")
        .limit(n)
        .select("drug", "reaction", "cases", "prr", "ror", "priority")
    )
