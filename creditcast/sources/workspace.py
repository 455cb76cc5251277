"""Where jobs write their tables.

Jobs write into the shared folder named by the session setting
``creditcast.work.dir`` or, failing that, Spark's ``spark.checkpoint.dir``.
Each run takes a fresh sub-folder, so nothing is ever overwritten or deleted.
On a local master with neither setting, a private temporary folder is created
and registered as the checkpoint folder; on a cluster that is an error,
because a machine-local folder is not visible to the executors.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

WORK_DIR_KEY = "creditcast.work.dir"


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get(WORK_DIR_KEY, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {WORK_DIR_KEY} or spark.checkpoint.dir to a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="creditcast-")
        spark.conf.set(WORK_DIR_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` (nothing is created until written)."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df):
    """Write ``df`` as Parquet into a fresh shared folder and return the stored table.

    Later stages read only the columns that they need instead of recomputing
    the lineage, which also bounds the work lost to a failed executor.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "stored")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
