"""Reading document tables and keeping intermediate results.

Results that several later steps read are written once to a new folder under
the shared folder of the cluster and read back: this cuts the lineage, so a
lost executor costs a re-read instead of a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.sources.workspace import run_folder


def read_documents(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new run folder of ``job`` and return it read back."""
    path = run_folder(df.sparkSession, f"corpus/{job}")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, *names: str) -> list[str]:
    """Quoted columns of ``df`` except ``names`` (compared as Spark compares
    them, without case): the ones an operator carries along beside its own."""
    taken = {n.lower() for n in names}
    return [f"`{c.replace('`', '``')}`" for c in df.columns if c.lower() not in taken]
