"""Reactions reported more often with two drugs together than either alone explains.

Reports are counted, not rows: a report has every drug and reaction that any of its rows
has. Two drugs can only share three reports of a reaction if each has three of its own.
So within a report's reaction only drugs with that support are paired, and a report that
lists very many drugs adds few pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pharmasig.operators.disproportion import Z95
from pharmasig.sources.workspace import checkpointed

DRUGS = ("drug_1", "drug_2")


def _count(rows: DataFrame, name: str, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _couples(rows: DataFrame, *keys: str) -> DataFrame:
    """Both drugs, in text order, of every two rows that agree in ``keys``."""
    first, second = rows.withColumnRenamed("drug", "drug_1"), rows.withColumnRenamed("drug", "drug_2")
    return first.join(second, list(keys)).filter("drug_1 < drug_2")


def drug_interactions(serious: DataFrame, min_reports: int = 3) -> DataFrame:
    """``reports``, ``expected``, ``interaction`` and its lower bound for two drugs and a reaction with ``min_reports`` reports.

    ``expected`` adds up the odds of the reaction that each drug has without the other, over
    those without both. ``interaction`` is the binary logarithm of observed over expected
    reports, each half a report higher so that small numbers say little.
    """
    rows = checkpointed(serious.select("report_id", "drug", "reaction").distinct())
    drugs = rows.filter("drug is not null").select("report_id", "drug").distinct()
    reactions = rows.filter("reaction is not null").select("report_id", "reaction").distinct()
    both = checkpointed(drugs.join(reactions, "report_id"))
    total = rows.select("report_id").distinct().agg(F.count(F.lit(1))).scalar()

    of_pair = checkpointed(_count(both, "n_pair", "drug", "reaction").filter(F.col("n_pair") >= min_reports))
    supported = both.join(of_pair, ["drug", "reaction"], "left_semi")
    found = checkpointed(_count(_couples(supported, "report_id", "reaction"), "n", *DRUGS, "reaction").filter(F.col("n") >= min_reports))
    named = found.select(F.explode(F.array(*DRUGS)).alias("drug")).distinct()
    together = _couples(drugs.join(named, "drug", "left_semi"), "report_id").join(found.select(*DRUGS).distinct(), list(DRUGS), "left_semi")

    joined = found.join(_count(together, "t", *DRUGS), list(DRUGS)).join(_count(reactions, "n_reaction", "reaction"), "reaction")
    of_drug = _count(drugs, "n_drug", "drug")
    for k in (1, 2):
        joined = joined.join(of_drug.select(F.col("drug").alias(f"drug_{k}"), F.col("n_drug").alias(f"n_{k}")), f"drug_{k}")
        own = of_pair.select(F.col("drug").alias(f"drug_{k}"), "reaction", F.col("n_pair").alias(f"r_{k}"))
        joined = joined.join(own, [f"drug_{k}", "reaction"])

    n, t, r1, r2, n1, n2 = (F.col(c) for c in ("n", "t", "r_1", "r_2", "n_1", "n_2"))

    def odds(having: Column, reports: Column) -> Column:
        """Infinite if all reports have the reaction, 0 if there is none."""
        return F.when(reports == 0, 0.0).when(having == reports, float("inf")).otherwise(F.try_divide(having, reports - having))

    o1, o2 = odds(r1 - n, n1 - t), odds(r2 - n, n2 - t)
    o0 = odds(F.col("n_reaction") - r1 - r2 + n, total - n1 - n2 + t)
    scored = joined.withColumns({"o0": o0, "o1": o1, "o2": o2})
    without = F.greatest("o0", "o1") + F.greatest("o0", "o2") - F.col("o0") + 1
    expected = F.when(F.greatest("o0", "o1", "o2") == float("inf"), t.cast("double")).otherwise(t * (1 - 1 / without))
    scored = scored.withColumn("expected", expected).withColumn("interaction", F.log2((n + 0.5) / (F.col("expected") + 0.5)))
    return scored.select(
        *DRUGS, "reaction", n.alias("reports"), "expected", "interaction",
        (F.col("interaction") - Z95 / (math.log(2) * F.sqrt(n))).alias("interaction_lower"),
    )
