"""Reporting odds ratios adjusted for who takes the drug.

The Mantel-Haenszel estimate weighs the odds ratios found within strata of patients, so an
association that only mirrors the patients' sex and age disappears. Strata without a case
count too, as their other cells say how many cases chance would give. Bounds follow the
variance of Robins, Breslow and Greenland.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmasig.functions.labels import age_band_from_years, sex_label
from pharmasig.functions.numeric import nan_to_null
from pharmasig.operators.disproportion import Z95
from pharmasig.operators.parts import PAIR, cells_by_part
from pharmasig.sources.workspace import checkpointed


def adjusted_ratios(serious: DataFrame, min_cases: int = 3) -> DataFrame:
    """``ror`` and ``ror_adjusted`` with bounds for every pair with ``min_cases`` rows whose four cells are all above zero.

    Strata are the combinations of sex label and age band, unknown ones included. Without any
    row that speaks against the pair in its own stratum the adjusted values are null.
    """
    stratum = F.concat_ws("/", sex_label("sex"), age_band_from_years(nan_to_null("age")))
    counts = checkpointed(serious.groupBy(*PAIR, stratum.alias("stratum")).agg(F.count(F.lit(1)).alias("n")))
    rows = counts.groupBy("stratum").agg(F.sum("n").alias("n")).orderBy("stratum").collect()  # 21 at most
    part = F.array_position(F.lit([r.stratum for r in rows]).cast("array<string>"), F.col("stratum")) - 1
    cells = cells_by_part(counts.select(*PAIR, part.cast("int").alias("part"), "n"), [r.n for r in rows], min_cases=min_cases)

    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    n = a + b + c + d
    parts = cells.withColumns({"r": a * d / n, "s": b * c / n, "p": (a + d) / n, "q": (b + c) / n})
    r, s, p, q = (F.col(x) for x in "rspq")
    sums = {"r": r, "s": s, "pr": p * r, "mixed": p * s + q * r, "qs": q * s, **{x: F.col(x) for x in "abcd"}}
    pairs = parts.groupBy(*PAIR).agg(*[F.sum(v).alias(k) for k, v in sums.items()]).filter(F.least("a", "b", "c", "d") > 0)
    ratio = F.try_divide("r", "s")
    variance = F.try_divide("pr", 2 * r * r) + F.try_divide("mixed", 2 * r * s) + F.try_divide("qs", 2 * s * s)
    bound = lambda sign: F.when((r > 0) & (s > 0), F.exp(F.log(ratio) + sign * Z95 * F.sqrt(variance)))
    return pairs.select(
        *PAIR, F.col("a").alias("cases"), (a * d / (b * c)).alias("ror"), ratio.alias("ror_adjusted"),
        bound(-1).alias("ror_adjusted_lower"), bound(1).alias("ror_adjusted_upper"),
    )
