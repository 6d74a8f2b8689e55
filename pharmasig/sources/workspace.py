"""Where jobs keep the tables they write.

Tables live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), one sub-folder per input data set, so every
executor can read what another wrote.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

PACKAGE_FOLDER = "pharmasig"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A single-machine session (``local`` master) with no folder set gets a
    fresh scratch folder of its own; on a cluster the setting is required,
    because a folder local to the driver is not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and spark.sparkContext.master.startswith("local"):
        root = os.path.join(tempfile.mkdtemp(prefix="run-"), "checkpoints")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs write their tables under the "
            "cluster's shared checkpoint folder"
        )
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    Meant for small aggregates that several branches of one plan read: the
    branches then scan the written copy instead of recomputing the input.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def stored_once(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from Parquet in the shared checkpoint folder.

    Meant for tables as large as the input, which a checkpoint would write uncompressed. The
    files go when the process ends.
    """
    spark = df.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(shared_root(spark), PACKAGE_FOLDER, "once", uuid.uuid4().hex))
    df.write.parquet(path.toString())
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(path.toString())


class Workspace:
    """A folder of named tables belonging to one input data set."""

    def __init__(self, root: str):
        self.root = root

    @classmethod
    def for_inputs(cls, spark: SparkSession, data_dir: str, tag: str = "") -> "Workspace":
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
        # The full address, so a relative path or URI names one workspace wherever the job starts.
        place = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place)
        digest = hashlib.sha1(place.toString().encode()).hexdigest()[:12]
        name = f"{digest}-{tag}" if tag else digest
        return cls(os.path.join(shared_root(spark), PACKAGE_FOLDER, name))

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)
