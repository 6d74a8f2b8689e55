"""Logistic model of a serious outcome, reported as odds ratios.

Features: ordinal codes of sex and age group, the biologic flag, and 0/1
indicators for the 20 most frequent drugs and reactions.  The fit runs on
Spark ML, but first collapses rows into distinct (features, target)
combinations with their count as weight: the loss is a weighted sum, so the
minimiser is the same and the optimiser iterates over a table whose size is
bounded by the feature combinations, not by the row count.

scikit-learn-style objective ``1/2 |w|^2 + C * sum(loss)`` with C = 1 maps to
Spark's averaged loss with ``regParam = 1 / total weight`` and no feature
standardisation.  A penalised intercept is fitted as an ordinary weight on a
column of ones; because Spark zeroes the weight of a constant column, every
row is paired with its mirror ``(-x, 1 - y)`` at half weight, which leaves the
loss unchanged and makes the column non-constant.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pharmasig.options import Preset, preset
from pharmasig.sources.workspace import checkpointed

ENCODED = (("sex_enc", "sex", "UNKNOWN"), ("age_enc", "age_group", "Unknown"))
# What the model reads of a clean row.
MODEL_COLUMNS = ("drug", "reaction", "sex", "age_group", "is_biologic", "is_serious")
TOP_K = 20
# Design rows per partition during the fit: the design table is bounded by the
# feature combinations, so its partitions follow its size, not the shuffle
# setting, and each optimiser iteration runs as few tasks as that size needs.
FIT_ROWS_PER_PARTITION = 1_000_000

VOCAB_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("source_column", T.StringType()),
        T.StructField("source_value", T.StringType()),
    ]
)
COEF_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("odds_ratio", T.DoubleType()),
    ]
)


class SingleClassError(ValueError):
    """The rows are all serious or all not, so there is nothing to fit."""


def value_counts(clean: DataFrame, specs: "list[tuple[str, F.Column]]") -> DataFrame:
    """Rows per (column_name, value) for several columns in one aggregation.

    Each row is expanded into one (column, value) entry per spec and counted
    with a partial aggregation, so one scan serves every column and a value
    that fills a third of the table costs one partial count per task.  The
    result is bounded by the columns' vocabularies, not by the row count.
    """
    entries = F.array(
        *[F.struct(F.lit(name).alias("column_name"), v.cast("string").alias("value")) for name, v in specs]
    )
    return clean.select(F.inline(entries)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def _encoding_specs() -> "list[tuple[str, F.Column]]":
    return [(col, F.coalesce(F.col(col).cast("string"), F.lit(fill))) for _, col, fill in ENCODED]


def _vocabulary_specs(p: Preset) -> "list[tuple[str, F.Column]]":
    if p.unknown_in_vocabulary:
        return [(col, F.coalesce(F.col(col), F.lit("UNKNOWN"))) for col in ("drug", "reaction")]
    return [(col, F.col(col)) for col in ("drug", "reaction")]


def ordinal_encodings_from_counts(counts: DataFrame) -> DataFrame:
    """Codes of sex and age-group texts from a :func:`value_counts` table."""
    parts = counts.filter(F.col("column_name").isin([col for _, col, _ in ENCODED]))
    w = Window.partitionBy("column_name").orderBy("value")
    return parts.select("column_name", "value", (F.dense_rank().over(w) - 1).cast("int").alias("code"), "rows")


def ordinal_encodings(clean: DataFrame) -> DataFrame:
    """Codes of sex and age-group texts: 0-based rank in ascending byte order.

    Nulls become 'UNKNOWN' (sex) or 'Unknown' (age group) first; ``rows``
    counts clean rows per value.  Ranking runs over the aggregated values.
    """
    return ordinal_encodings_from_counts(value_counts(clean, _encoding_specs()))


def _safe_name(prefix: str, value: F.Column, style: str) -> F.Column:
    if style == "notebook":
        body = F.regexp_replace(F.translate(value, " -/", "___"), r"[()]", "")
    else:
        body = F.regexp_replace(value, r"[^\p{L}\p{Nd}_]", "_")
    return F.concat(F.lit(prefix), body)


def _name_forms(name: Column, n: Column) -> Column:
    """The name, then the name with the suffixes ``_2`` to ``_n``."""
    return F.transform(F.sequence(F.lit(1), n), lambda i: F.when(i == 1, name).otherwise(F.concat(name, F.lit("_"), i.cast("string"))))


def feature_vocabulary_from_counts(counts: DataFrame, p: "Preset | str | None" = None, k: int = TOP_K) -> DataFrame:
    """:func:`feature_vocabulary` from a :func:`value_counts` table of drug and reaction.

    The k most frequent values of each column come from one ranking window
    partitioned by column (ties by value); drug indicators take positions
    3 onwards, reaction indicators follow the last drug.
    """
    p = preset(p)
    spark = counts.sparkSession
    fixed = spark.createDataFrame(
        [(0, "sex_enc", "sex", None), (1, "age_enc", "age_group", None), (2, "bio_enc", "is_biologic", None)],
        VOCAB_SCHEMA,
    )
    by_count = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc("value"))
    top = (
        counts.filter(F.col("column_name").isin("drug", "reaction") & F.col("value").isNotNull())
        .withColumn("rank", F.row_number().over(by_count))
        .filter(F.col("rank") <= k)
    )
    is_drug = F.col("column_name") == "drug"
    drugs = top.filter(is_drug).agg(F.count(F.lit(1))).scalar()
    ind = top.select(
        (F.col("rank") + 2 + F.when(is_drug, F.lit(0)).otherwise(drugs)).cast("int").alias("position"),
        F.when(is_drug, _safe_name("drug_", F.col("value"), p.feature_names))
        .otherwise(_safe_name("rxn_", F.col("value"), p.feature_names))
        .alias("feature"),
        F.col("column_name").alias("source_column"),
        F.col("value").alias("source_value"),
    )
    # At most 3 + 2k names, settled in order: each takes the first form that none before it has.
    listed = fixed.unionByName(ind).agg(F.sort_array(F.collect_list(F.struct(*VOCAB_SCHEMA.names))).alias("features"))
    names = F.aggregate(
        F.col("features.feature"),
        F.array().cast("array<string>"),
        lambda given, name: F.concat(given, F.slice(F.array_except(_name_forms(name, F.size(given) + 1), given), 1, 1)),
    )
    return listed.select(F.inline(F.arrays_zip(F.col("features"), names.alias("name")))).select(
        "features.position", F.col("name").alias("feature"), "features.source_column", "features.source_value"
    )


def feature_vocabulary(clean: DataFrame, p: "Preset | str | None" = None, k: int = TOP_K) -> DataFrame:
    """Feature names in model order: encodings, ``drug_*`` then ``rxn_*`` indicators.

    Names are made safe per the preset; a name equal to an earlier one gets
    the suffix ``_2``, ``_3`` and so on.  Drug and reaction counts come from
    one aggregation.
    """
    p = preset(p)
    return feature_vocabulary_from_counts(value_counts(clean, _vocabulary_specs(p)), p, k)


def model_frame(clean: DataFrame, vocabulary: list, encodings: DataFrame, by: "tuple[str, ...]" = ()) -> DataFrame:
    """Weighted design table: one row per distinct (features, target) with its row count.

    ``vocabulary`` is the collected feature list (position, feature, column,
    value), bounded by 3 + 2k entries.  Rows that differ in the columns ``by``
    are counted apart and keep them.
    """
    # Equal rows are counted first, so the codes meet a small table and no
    # shuffle of all rows runs on the few values of sex or age group.
    raw = [F.coalesce(F.col(col).cast("string"), F.lit(fill)).alias(f"_v_{name}") for name, col, fill in ENCODED]
    flags, cols = [], []
    for pos, _, column, value in vocabulary:
        if column in ("sex", "age_group"):
            name = "sex_enc" if column == "sex" else "age_enc"
            cols.append(F.coalesce(F.col(name), F.lit(0)).cast("double").alias(f"f{pos}"))
            continue
        flag = F.col("is_biologic") if column == "is_biologic" else F.col(column) == F.lit(value)
        flags.append(F.coalesce(flag.cast("double"), F.lit(0.0)).alias(f"f{pos}"))
        cols.append(F.col(f"f{pos}"))
    rows = clean.select(*by, *raw, *flags, F.coalesce(F.col("is_serious").cast("double"), F.lit(0.0)).alias("label"))
    rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    for name, col, _ in ENCODED:
        enc = encodings.filter(F.col("column_name") == col).select(F.col("value").alias(f"_v_{name}"), F.col("code").alias(name))
        rows = rows.join(enc, f"_v_{name}", "left")
    design = rows.select(*by, *cols, "label", "weight")
    return design.groupBy(*[c for c in design.columns if c != "weight"]).agg(F.sum("weight").alias("weight"))


def fit_weighted_logistic(design: DataFrame, feature_cols: list[str], penalize_intercept: bool,
                          max_iter: int = 500, tol: float = 1e-9) -> tuple[list[float], float]:
    """Minimise 1/2|w|^2 (+ 1/2 b^2 if penalised) + sum(weight * log-loss); returns (w, b)."""
    stats = design.agg(F.sum("weight").alias("n"), F.countDistinct("label").alias("classes")).first()
    if stats is None or not stats.n or stats.classes < 2:
        raise SingleClassError("the target has a single class; a logistic model cannot be fitted")
    total = float(stats.n)
    data = design
    cols = list(feature_cols)
    if penalize_intercept:
        data = data.withColumn("_one", F.lit(1.0))
        cols = cols + ["_one"]
        mirror = data.select(
            *[(-F.col(c)).alias(c) for c in cols], (1.0 - F.col("label")).alias("label"), F.col("weight")
        )
        data = data.select(*cols, "label", "weight").unionByName(mirror).withColumn("weight", F.col("weight") / 2.0)
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(data)
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        regParam=1.0 / total,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=not penalize_intercept,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    model = lr.fit(assembled)
    coef = [float(x) for x in model.coefficients.toArray()]
    if penalize_intercept:
        return coef[:-1], coef[-1]
    return coef, float(model.intercept)


def vocabulary_and_design(clean: DataFrame, p: Preset, k: int = TOP_K, by: "tuple[str, ...]" = ()) -> tuple[list, DataFrame]:
    """The model's features as a list, and the design table of all rows."""
    # One scan counts drugs, reactions, sexes and age groups; the vocabulary
    # and the encodings both read the checkpointed counts.
    counts = checkpointed(value_counts(clean, _vocabulary_specs(p) + _encoding_specs()))
    vocab_rows = feature_vocabulary_from_counts(counts, p, k).orderBy("position").collect()
    vocabulary = [(r.position, r.feature, r.source_column, r.source_value) for r in vocab_rows]
    return vocabulary, model_frame(clean, vocabulary, ordinal_encodings_from_counts(counts), by)


def fit_design(design: DataFrame, vocabulary: list, p: Preset) -> tuple[list[float], float]:
    """Weights and intercept fitted to a design table, which is read once."""
    design = design.persist()
    try:
        rows = design.count()  # fills the cache with the aggregation's full parallelism
        fit_input = design.coalesce(max(1, math.ceil(rows / FIT_ROWS_PER_PARTITION)))
        return fit_weighted_logistic(fit_input, [f"f{v[0]}" for v in vocabulary], p.penalize_intercept)
    finally:
        design.unpersist()


def outcome_model(clean: DataFrame, p: "Preset | str | None" = None, k: int = TOP_K) -> DataFrame:
    """Coefficient and odds ratio per feature, in vocabulary order (no intercept row)."""
    p = preset(p)
    spark: SparkSession = clean.sparkSession
    vocabulary, design = vocabulary_and_design(clean, p, k)
    w, _ = fit_design(design, vocabulary, p)
    rows = [(v[1], float(c), math.exp(c)) for v, c in zip(vocabulary, w)]
    return spark.createDataFrame(rows, COEF_SCHEMA)


def odds_ratio_table(coefficients: DataFrame) -> DataFrame:
    """Coefficients by odds ratio, largest first."""
    return coefficients.orderBy(F.desc("odds_ratio"), "feature")


def extreme_predictors(coefficients: DataFrame, n: int = 10, end: str = "top") -> DataFrame:
    """The n features with the highest (``top``) or lowest (``bottom``) odds ratio."""
    order = F.desc("odds_ratio") if end == "top" else F.asc("odds_ratio")
    return coefficients.orderBy(order, "feature").limit(n)
