"""Stored result tables: Parquet (default) or headed CSV, written whole.

``write_table`` replaces what is at a path. ``store`` writes each run into a new
folder and reads it back with the schema it was written with, so results that
callers still hold stay readable; reading back also cuts the lineage, so a table
consumed by several later steps is computed once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# Text tokens a CSV reader turns into null (pandas' default missing markers
# that matter for these extracts).
CSV_NULL_TOKENS = ("", "NA", "N/A", "NULL", "None", "nan", "NaN")

# Options for files in which nothing but the fields' own characters counts: doubled quotes
# stand for one, and white space around a value belongs to it.
CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# The folder this process wrote last under each path given to ``store``.
_newest: dict[str, str] = {}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", skip_empty: bool = False) -> bool:
    """Overwrite ``path`` with ``df``; with ``skip_empty`` an empty table is not written.

    Returns whether the table was written.
    """
    if skip_empty and df.isEmpty():
        return False
    w = df.write.mode("overwrite")
    if fmt == "csv":
        w.options(header=True, **CSV_OPTIONS).csv(path)
    else:
        w.parquet(path)
    return True


def store(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` into a new folder under ``path`` and return it read back with the same schema.

    Of the folders one process writes under ``path``, the newest stays; those it
    superseded go when the process ends, as a result read from them may still be in use.
    """
    folder = f"{path.rstrip('/')}/{uuid.uuid4().hex}"
    write_table(df, folder, fmt)
    if path in _newest:
        context = df.sparkSession.sparkContext
        old = context._jvm.org.apache.hadoop.fs.Path(_newest[path])
        old.getFileSystem(context._jsc.hadoopConfiguration()).deleteOnExit(old)
    _newest[path] = folder
    return read_table(df.sparkSession, folder, df.schema, fmt)


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
               missing_ok: bool = False) -> DataFrame:
    """Read a stored table with its schema; a missing table gives an empty one when allowed.

    A CSV table comes back as ``write_table`` was given it, with line breaks, white space and
    texts like 'NA'; only empty texts come back as nulls, which CSV can't tell from them.
    """
    try:
        if fmt == "csv":
            return read_csv(spark, path, schema, null_tokens=(), multi_line=True)
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if missing_ok and "PATH_NOT_FOUND" in (getattr(e, "getErrorClass", lambda: "")() or str(e)):
            return spark.createDataFrame([], schema)
        if missing_ok and "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_tokens=CSV_NULL_TOKENS, multi_line: bool = False) -> DataFrame:
    """Scan a headed CSV; fields stay text unless a schema is given, missing tokens become null.

    Doubled quotes inside quoted fields are read as one quote.  ``multiLine``
    is opt-in because it stops a file from being split across tasks.
    """
    reader = spark.read.options(header=True, multiLine=multi_line, **CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if not null_tokens:
        return df
    exprs = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            exprs[f.name] = F.when(F.col(f.name).isin(*null_tokens), F.lit(None).cast("string")).otherwise(F.col(f.name))
    return df.withColumns(exprs) if exprs else df
