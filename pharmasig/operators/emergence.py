"""When pairs became signals as reports accumulated, quarter by quarter.

At the end of each quarter the flagging rules apply to all rows dated up to then. A pair
can change its status in a quarter without a row of its own, as totals grow. So every
candidate pair is judged at the end of every quarter since the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pharmasig.operators.disproportion import positive_cells, with_ratios
from pharmasig.operators.parts import PAIR, cells_by_part


def flagged_by_quarter(by_quarter: DataFrame, min_cases: int = 3) -> tuple[DataFrame, list[str]]:
    """Pairs flagged at the end of each quarter, and the quarters in order.

    ``by_quarter`` counts rows (``n``) by drug, reaction and quarter. The result has ``part``
    (number of the quarter), the cells and the unrounded ratios.
    """
    dated = by_quarter.filter(F.col("quarter").isNotNull())
    rows = dated.groupBy("quarter").agg(F.sum("n").alias("n")).orderBy("quarter").collect()  # a row for each quarter
    quarters = [r.quarter for r in rows]
    part = F.array_position(F.lit(quarters).cast("array<string>"), F.col("quarter")) - 1
    cells = cells_by_part(dated.select(*PAIR, part.cast("int").alias("part"), "n"), [r.n for r in rows], running=True, min_cases=min_cases)
    scored = with_ratios(positive_cells(cells.filter(F.col("a") >= min_cases)))
    return scored.filter((F.col("prr") > 2) & (F.col("prr_lower") > 1)), quarters


def _name(part: str, quarters: list[str]) -> F.Column:
    return F.get(F.lit(quarters).cast("array<string>"), F.col(part))


def signal_emergence(by_quarter: DataFrame) -> DataFrame:
    """Every pair that was ever a signal: when first, with which values, and whether it is one at the end."""
    flagged, quarters = flagged_by_quarter(by_quarter)
    first = F.min(F.struct("part", "a", "prr", "prr_lower")).alias("first")
    pairs = flagged.groupBy(*PAIR).agg(first, F.max("part").alias("last"))
    return pairs.withColumn("part", F.col("first.part")).select(
        *PAIR, _name("part", quarters).alias("first_quarter"), F.col("first.a").alias("cases"), "first.prr", "first.prr_lower",
        (F.col("last") == len(quarters) - 1).alias("still_flagged"),
    )


def status_at_receipt(rows: DataFrame, by_quarter: DataFrame) -> DataFrame:
    """``rows`` with ``known_signal`` and ``signal_since``: the status of their pair at the end of the last quarter before theirs.

    ``signal_since`` is the first quarter of the unbroken run in which the pair was a signal.
    ``rows`` have drug, reaction and quarter; those with a null in any of them are left out. The
    status of a pair is looked up by the quarter it holds for, so rows meet one entry at most.
    """
    flagged, quarters = flagged_by_quarter(by_quarter)
    # Quarters in a row rise as fast as their place, so the difference names the run.
    run = F.col("part") - F.row_number().over(Window.partitionBy(*PAIR).orderBy("part"))
    runs = flagged.select(*PAIR, "part").withColumn("run", run)
    since = runs.withColumn("since", F.min("part").over(Window.partitionBy(*PAIR, "run")))
    held = since.withColumn("next", F.col("part") + 1).select(*PAIR, _name("next", quarters).alias("quarter"), _name("since", quarters).alias("signal_since"))
    known = rows.dropna(subset=[*PAIR, "quarter"]).join(held, [*PAIR, "quarter"], "left")
    return known.withColumn("known_signal", F.col("signal_since").isNotNull())
