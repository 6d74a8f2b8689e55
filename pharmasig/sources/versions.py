"""Numbered versions of a stored table: ``<path>/v=<n>``.

A job that replaces a table it also reads writes the next version instead of
overwriting in place; readers take the highest version that finished writing
(its ``_SUCCESS`` marker exists).  Rewriting a version number overwrites it,
so a retried step is idempotent.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def version_path(path: str, n: int) -> str:
    return f"{path.rstrip('/')}/v={n}"


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Highest finished version number under ``path`` (optionally below ``before``)."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    best = None
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith("v=")):
            continue
        try:
            n = int(name[2:])
        except ValueError:
            continue
        if before is not None and n >= before:
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")) and (best is None or n > best):
            best = n
    return best
