"""Names that look like misspellings of a far more common name.

Two names at most two edits apart share one third of the common name unchanged, and it
has moved by two places at most. So each common name is known by its thirds, and each
other name looks for them at the few places where they can stand. That is one join on
equal text, whatever the number or length of the names; only names that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2


def _third(name: Column, length: Column, part: int, shift: int = 0) -> Column:
    """A third of a name of ``length`` characters, taken from ``name`` with a shift; null where it would stick out."""
    start, end = F.floor(length * part / 3), F.floor(length * (part + 1) / 3)
    inside = (length >= 0) & (start + shift >= 0) & (end + shift <= F.char_length(name))
    text = F.substring(name, (start + shift + 1).cast("int"), (end - start).cast("int"))
    return F.when(inside, F.struct(length.cast("int").alias("length"), F.lit(part).alias("part"), text.alias("text")))


def misspelt_names(names: DataFrame, times: int = 10, long_name: int = 8) -> DataFrame:
    """Likely corrections in a table of ``name`` and ``reports``.

    A name is taken as misspelt if another has ``times`` its reports, the same digits in the same
    order, and is one edit away, or two if the misspelt name has ``long_name`` characters. An edit
    inserts, deletes or replaces a character. Returned are ``name``, ``correction`` (fewest edits, then
    most reports, then first in text order), ``edits``, ``reports`` and ``correction_reports``.
    """
    digits = F.regexp_replace("name", "[^0-9]", "").alias("digits")
    length = F.char_length("name")
    thirds = F.array(*[_third(F.col("name"), length, part) for part in range(3)])
    common = names.filter(F.col("reports") >= times).select(F.col("name").alias("correction"), F.col("reports").alias("correction_reports"), digits, F.explode(thirds).alias("third"))
    near = range(-MOST_EDITS, MOST_EDITS + 1)
    places = F.array(*[_third(F.col("name"), length + more, part, shift) for more in near for part in range(3) for shift in near])
    others = names.select("name", "reports", digits, F.explode(F.array_distinct(F.array_compact(places))).alias("third"))

    met = others.join(common, ["third", "digits"]).filter((F.col("correction_reports") >= times * F.col("reports")) & (F.col("name") != F.col("correction")))
    allowed = F.when(length >= long_name, MOST_EDITS).otherwise(1)
    compared = met.select("name", "reports", "correction", "correction_reports").distinct().withColumn("edits", F.levenshtein("name", "correction"))
    best = F.min(F.struct("edits", (-F.col("correction_reports")).alias("fewer"), "correction")).alias("best")
    return compared.filter(F.col("edits") <= allowed).groupBy("name", "reports").agg(best).select(
        "name", "best.correction", "best.edits", "reports", (-F.col("best.fewer")).alias("correction_reports")
    )
