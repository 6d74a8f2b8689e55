"""Intermediate tables of the corpus operators, and fixed-size screens of their keys."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from weakref import WeakKeyDictionary

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmasig.sources.workspace import shared_root

# Bits of a screen. Its size is fixed: more keys let more others through, so what passes is joined or checked.
SCREEN_BITS = 26
# Whether Spark frees what a query shuffled at its end, and not only when the driver collects its garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The tables stored so far on the way to the result that ``settled`` waits for.
_on_the_way: ContextVar[list[DataFrame] | None] = ContextVar("on_the_way", default=None)
# Where the tables are that ``stored`` wrote.
_places: WeakKeyDictionary[DataFrame, JavaObject] = WeakKeyDictionary()


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` to the new folder ``path`` and free the shuffle files this took."""
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)


def _files(spark: SparkSession, place: JavaObject) -> JavaObject:
    """The file system of ``place``."""
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once, written as Parquet to the shared checkpoint folder, and read back.

    Later steps neither recompute it nor depend on executors that may be lost. The
    files go when the driver's process ends, if not before by ``discard`` or ``settled``.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"
    write_parquet(df, path)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    _files(spark, place).deleteOnExit(place)
    table = spark.read.schema(df.schema).parquet(path)
    _places[table] = place
    if (on_the_way := _on_the_way.get()) is not None:
        on_the_way.append(table)
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` returned and that nothing reads any more."""
    if place := _places.pop(table, None):
        files = _files(table.sparkSession, place)
        files.delete(place, True)
        files.cancelDeleteOnExit(place)


def settled(make: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``make`` with its result stored, after which the tables go that it stored on the way."""

    @functools.wraps(make)
    def run(*args, **options) -> DataFrame:
        passing: list[DataFrame] = []
        before = _on_the_way.set(passing)
        try:
            made = make(*args, **options)
        finally:
            _on_the_way.reset(before)
        result = stored(made)
        for table in passing:
            discard(table)
        return result

    return run


def slots(keys: np.ndarray) -> np.ndarray:
    """The bit of each 64-bit key: its highest ones."""
    return (keys >> np.uint64(64 - SCREEN_BITS)).astype(np.int64)


def build_screen(keys: DataFrame) -> np.ndarray:
    """The bits of all keys in the only column of ``keys``, as bytes: 8 MB, whatever the number of keys."""
    slot = F.shiftrightunsigned(F.col(keys.columns[0]), 64 - SCREEN_BITS) + 1
    blocks = keys.groupBy(F.bitmap_bucket_number(slot).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros((1 << SCREEN_BITS) // 8, np.uint8)
    blocks = stored(blocks)
    for row in blocks.toLocalIterator():
        out[(row.block - 1) * 4096 : row.block * 4096] = np.frombuffer(row.bits, np.uint8)
    discard(blocks)
    return out


def passes(screen: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be one of the screen's: always if it is."""
    slot = slots(keys)
    return ((screen[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1).astype(bool)
