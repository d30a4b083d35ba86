"""Session-level helpers: shared scratch folders and written intermediates."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the session uses for checkpoints.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``SparkContext.setCheckpointDir``). When neither is set, a folder inside
    the session's warehouse (``spark.sql.warehouse.dir``) is used, which all
    executors can reach as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_scratch"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique folder path under the shared checkpoint folder.

    The folder is not created; writers create it. Each call gets its own
    path, so concurrent jobs never share output.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tabfit-{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    As ``written``, for large intermediate tables: the files are columnar and
    compressed. They stay until the owner of the checkpoint folder clears it.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return the written copy.

    Cuts the lineage: reading the result re-runs nothing, so inputs kept in
    memory for the job can be released first, and a lost executor costs a
    re-read of files rather than a re-run of the job.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
