"""Table access and shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, job outputs and stream state go below it, so that they
    survive the loss of any executor. The setting is read from the session.
    Where it is unset, a local session uses a folder below its warehouse
    directory, which is then registered as the checkpoint folder too; a
    cluster's machines may not share that directory, so there it is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: name a folder that all machines share, for checkpoints and job output")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/shipshape-work"
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared root, unique to this call."""
    return f"{shared_root(spark)}/shipshape/{label}-{uuid.uuid4().hex}"


def checkpoint_or_persist(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint in the shared folder."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        shared_root(spark)
    return df.checkpoint(eager=True)
