"""Session helpers: the shared folder for written state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as the cluster names it in
    ``spark.checkpoint.dir``. Only a local session without one gets a fresh folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wattmesh-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_store_root(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared folder for one job's written state."""
    return f"{shared_dir(spark)}/wattmesh/{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, cutting its lineage
    so a lost executor costs a re-read, not a recomputation."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
