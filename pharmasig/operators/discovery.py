"""Control of chance findings among all tested pairs.

Each pair of a drug and a reaction is tested by the chance of as many rows or more if the
drug's rows were drawn at random. The step-up procedure of Benjamini and Hochberg then
compares every probability with its place among all tests, which needs a total order. Equal
probabilities are counted first; ranges of them are ordered apart, and a small table with
one row for each range carries counts upwards and least values downwards between them.
Pairs never reported together have probability 1: they are counted, not listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pharmasig.functions.gamma import hypergeometric_tail
from pharmasig.operators.disproportion import contingency_from_pairs, stored_pair_table
from pharmasig.sources.workspace import checkpointed

# Probabilities below this count as 0.
LEAST = 1e-300


def chance_of_cases(cells: DataFrame) -> DataFrame:
    """``drug``, ``reaction``, ``cases``, ``expected`` and ``p_value`` from 2x2 cells."""
    drug, reaction = F.col("a") + F.col("b"), F.col("a") + F.col("c")
    total = drug + F.col("c") + F.col("d")
    tests = cells.select("drug", "reaction", F.col("a").alias("cases"), drug.alias("drawn"), reaction.alias("marked"), total.alias("total"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            p = hypergeometric_tail(batch.cases, batch.drawn, batch.marked, batch.total)
            yield pd.DataFrame({
                "drug": batch.drug, "reaction": batch.reaction, "cases": batch.cases,
                "expected": batch.drawn.astype(float) * batch.marked / batch.total, "p_value": pd.Series(p, batch.index).where(p >= LEAST, 0.0),
            })

    return tests.mapInPandas(run, "drug string, reaction string, cases long, expected double, p_value double")


def step_up(values: DataFrame, tests: int) -> DataFrame:
    """``p_value`` and ``q_value`` of every distinct ``p_value``: the least ``tests * x / rank(x)`` over all values x from it on.

    ``values`` has one row for each test with a probability below 1, and any others; ``tests`` counts all.
    """
    counted = values.groupBy("p_value").agg(F.count(F.lit(1)).alias("n"))
    # Which range a value falls into may change if it is computed again, so it is written down.
    ranged = checkpointed(counted.repartitionByRange("p_value").withColumn("span", F.spark_partition_id()))
    spans = ranged.groupBy("span").agg(F.sum("n").alias("inside"))  # a row for each partition
    before = spans.select("span", (F.sum("inside").over(Window.orderBy("span")) - F.col("inside")).alias("before"))
    up = Window.partitionBy("span").orderBy("p_value")
    rank = F.col("before") + F.sum("n").over(up)
    levels = checkpointed(ranged.join(F.broadcast(before), "span").withColumn("level", F.least(F.lit(1.0), tests * F.col("p_value") / rank)))
    least = levels.groupBy("span").agg(F.min("level").alias("least"))
    later = least.select("span", F.min("least").over(Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)).alias("later"))
    down = Window.partitionBy("span").orderBy(F.desc("p_value"))
    # A null, where no later range is, is passed over.
    return levels.join(F.broadcast(later), "span").select("p_value", F.least(F.min("level").over(down), F.col("later")).alias("q_value"))


def false_discovery(serious: DataFrame, min_cases: int = 3) -> DataFrame:
    """Pairs with ``min_cases`` rows, the chance of so many, and the share of false findings if all pairs up to it are taken for signals."""
    pairs = stored_pair_table(serious)
    drugs, reactions = pairs.agg(F.count_distinct("drug"), F.count_distinct("reaction")).first()
    tested = checkpointed(chance_of_cases(contingency_from_pairs(pairs, 1)))
    levels = step_up(tested.select("p_value"), drugs * reactions)
    return tested.filter(F.col("cases") >= min_cases).join(levels, "p_value").select("drug", "reaction", "cases", "expected", "p_value", "q_value")
