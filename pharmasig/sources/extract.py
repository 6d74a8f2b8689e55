"""CSV extracts whose row order carries meaning.

A delivery has no line numbers: its first copy of a report is the one that comes first in
its files, taken in name order. Spark gives rows no order, so the scan attaches one: the
file's path and a number that rises through the file. A quoted field may hold line breaks,
so a file is read from its start by one task; large extracts should come in many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmasig.functions.text import blank_to_null
from pharmasig.sources.stored import CSV_OPTIONS


def read_ordered_extract(spark: SparkSession, path: str, order: str = "line_no") -> DataFrame:
    """All fields of the headed CSV files in ``path`` as text, and their row order in the column ``order``.

    Header names are lower-cased and trimmed. Only empty fields are null, quoted or not; all
    other text stays as it is. Values of ``order`` compare like the rows' places, but aren't line numbers.
    """
    raw = spark.read.options(header=True, multiLine=True, **CSV_OPTIONS).csv(path)
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("row"))
    fields = [blank_to_null(F.col(f"`{c}`")).alias(c.strip().lower()) for c in raw.columns if c.strip().lower() != order]
    return raw.select(*fields, place.alias(order))
