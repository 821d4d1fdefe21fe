"""Where jobs put their outputs.

Jobs write under the shared folder that the cluster names in
``spark.checkpoint.dir`` (shared storage such as HDFS or an object store, never
a machine-local folder).  Every run gets a new folder named with its start
time, so no run overwrites another one's output.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder: ``spark.checkpoint.dir``, or else the SparkContext's
    checkpoint directory."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder on shared storage")
    return folder.rstrip("/")


def checkpointable(spark: SparkSession) -> SparkSession:
    """Make sure ``DataFrame.checkpoint`` writes under the shared folder: when
    the SparkContext has no checkpoint directory yet, point it there."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_folder(spark)}/reviewlake/_checkpoints")
    return spark


def run_stamp() -> str:
    """UTC start time plus a short random suffix, usable in paths and table names."""
    now = datetime.now(timezone.utc)
    return f"{now:%Y%m%dT%H%M%S}{now.microsecond // 1000:03d}Z_{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, not yet existing folder for one run of ``job``."""
    return f"{shared_folder(spark)}/reviewlake/{job}/{run_stamp()}"


def table_name(job: str, stamp: str) -> str:
    """Catalog-safe name for a table created by one run."""
    return f"{job}_{stamp}".replace("-", "_").lower()


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return it read back, so that
    later steps, and reruns after a lost executor, start from the files."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files under ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength()


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
