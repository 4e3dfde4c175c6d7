"""Checkpoints and scratch directories on shared storage, where intermediate data survives executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from aftertaste.sources import storage

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_shared_dir_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _shared_dir_lock:
        shared_dir = (
            spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can reach"
                )
            shared_dir = tempfile.mkdtemp(prefix="aftertaste-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named directory on shared storage that lasts until the application exits."""
    return storage.create_temp_dir(
        spark, get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage with a reliable checkpoint."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()
