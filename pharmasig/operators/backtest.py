"""How well the outcome model predicts reports of years it has not seen.

Rows with equal features get equal predictions, so everything is computed from the design
table: its size is bounded by the feature combinations and years. The area under the curve
is exact, with ties: each score's serious rows are set against the other rows below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pharmasig.operators.model import MODEL_COLUMNS, fit_design, vocabulary_and_design
from pharmasig.options import Preset, preset
from pharmasig.sources.workspace import checkpointed


def scored_years(scores: DataFrame) -> DataFrame:
    """Measures of each year from ``year``, ``label`` (1 serious, 0 other), ``weight`` (rows) and ``z`` (log odds predicted)."""
    z, serious = F.col("z"), F.col("label") == 1
    # 1 / (1 + exp(-z)), and the loss of a row as log(1 + exp(x)), in forms that don't overflow.
    away = F.when(serious, -z).otherwise(z)
    loss = F.greatest(away, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))
    rows = scores.withColumns({"p": 1 / (1 + F.exp(-z)), "loss": loss})
    hits, others = F.sum(F.when(serious, F.col("weight")).otherwise(0.0)), F.sum(F.when(serious, 0.0).otherwise(F.col("weight")))
    by_score = rows.groupBy("year", "p").agg(hits.alias("hits"), others.alias("others"), F.sum(F.col("loss") * F.col("weight")).alias("loss"))
    below = F.sum("others").over(Window.partitionBy("year").orderBy("p")) - F.col("others") / 2
    years = by_score.withColumn("won", F.col("hits") * below).groupBy("year").agg(
        F.sum("hits").alias("hits"), F.sum("others").alias("others"), F.sum("won").alias("won"), F.sum("loss").alias("loss"),
        F.sum(F.col("p") * (F.col("hits") + F.col("others"))).alias("predicted"),
    )
    reports = F.col("hits") + F.col("others")
    return years.select(
        "year", reports.cast("long").alias("reports"), F.col("hits").cast("long").alias("serious"), (F.col("predicted") / reports).alias("mean_predicted"),
        (F.col("loss") / reports).alias("log_loss"), F.try_divide("won", F.col("hits") * F.col("others")).alias("auc"),
    )


def backtest_by_year(clean: DataFrame, first_year: int, p: "Preset | str | None" = None) -> DataFrame:
    """One row for each year from ``first_year`` on, predicted by a model fitted on the years before.

    The features and their codes come from all rows. Rows without a year take no part in the
    fit or the test. ``auc`` is null for a year with serious rows only, or none. Raises
    ``SingleClassError`` if the rows fitted are all serious or all not.
    """
    p = preset(p)
    clean = checkpointed(clean.select("year", *MODEL_COLUMNS))
    vocabulary, design = vocabulary_and_design(clean, p, by=("year",))
    design = checkpointed(design)
    weights, intercept = fit_design(design.filter(F.col("year") < first_year).drop("year"), vocabulary, p)
    z = sum((F.lit(w) * F.col(f"f{v[0]}") for w, v in zip(weights, vocabulary, strict=True)), F.lit(intercept))
    return scored_years(design.filter(F.col("year") >= first_year).select("year", "label", "weight", z.alias("z")))
