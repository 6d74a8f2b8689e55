"""2x2 cells of every candidate pair in every part of the rows, such as quarters or strata.

A pair has cells in parts where it has no row of its own, since totals count there. So each
drug, each reaction and each pair gets one array with an entry for every part; two joins
bring the arrays together and one row for each pair and part is cut from them in place.
What moves grows with the pairs, not with pairs times parts. Parts are few: quarters since
the first report, or combinations of a few labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR = ("drug", "reaction")


def _by_part(counts: DataFrame, keys: Sequence[str], parts: int, running: bool, name: str) -> DataFrame:
    """``keys`` and an array of their rows in each part, or up to each part."""
    known = counts.filter(" and ".join(f"{k} is not null" for k in keys))
    found = known.groupBy(*keys, "part").agg(F.sum("n").alias("n")).groupBy(*keys).agg(F.collect_list(F.struct("part", "n")).alias("found"))

    def rows(part: Column) -> Column:
        counted = (lambda x: x.part <= part) if running else (lambda x: x.part == part)
        return F.aggregate("found", F.lit(0).cast("long"), lambda total, x: total + F.when(counted(x), x.n).otherwise(0))

    return found.select(*keys, F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), rows).alias(name))


def cells_by_part(counts: DataFrame, totals: Sequence[int], running: bool = False, min_cases: int = 3) -> DataFrame:
    """``drug``, ``reaction``, ``part`` and the cells ``a``, ``b``, ``c``, ``d`` of each pair with ``min_cases`` rows in all.

    ``counts`` has ``drug``, ``reaction``, ``part`` (number from 0) and ``n`` rows; ``totals`` has the
    rows of each part. With ``running``, cells of a part count all parts up to it as well.
    """
    if not totals:
        return counts.sparkSession.createDataFrame([], "drug string, reaction string, part int, a long, b long, c long, d long")
    every = [sum(totals[: n + 1]) if running else totals[n] for n in range(len(totals))]
    pairs = _by_part(counts, PAIR, len(totals), running, "of_pair")
    enough = F.element_at("of_pair", -1) if running else F.aggregate("of_pair", F.lit(0).cast("long"), lambda s, x: s + x)
    pairs = pairs.filter(enough >= min_cases)
    drugs = _by_part(counts, ["drug"], len(totals), running, "of_drug")
    reactions = _by_part(counts, ["reaction"], len(totals), running, "of_reaction")
    joined = pairs.join(drugs, "drug").join(reactions, "reaction")
    arrays = F.arrays_zip("of_pair", "of_drug", "of_reaction", F.lit([int(x) for x in every]).cast("array<long>").alias("every"))
    rows = joined.select(*PAIR, F.posexplode(arrays).alias("part", "of"))
    a, drug, reaction, n = (F.col(f"of.{x}") for x in ("of_pair", "of_drug", "of_reaction", "every"))
    return rows.select(*PAIR, "part", a.alias("a"), (drug - a).alias("b"), (reaction - a).alias("c"), (n - drug - reaction + a).alias("d"))
