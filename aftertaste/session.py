"""SparkSession builder with defaults tuned for these jobs. The library also works with any other session."""

from pyspark.sql import SparkSession

from aftertaste.plans.sizing import cores
from aftertaste.sources import storage

# Minimum shuffle partitions per core on a cluster, and maximum compressed input size per partition.
PARTITIONS_PER_CORE = 4
INPUT_BYTES_PER_PARTITION = 256 << 20

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job compiles more generated classes than the default cache size of 100, and reuses them in every pass and fold.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every Column operation makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None,
    conf: dict[str, str] | None = None,
    input_path: str | None = None,
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit.

    Unless already configured, the shuffle partition count is derived from the core count and the size of `input_path`.
    """
    builder = SparkSession.builder.appName("aftertaste").config(
        map=DEFAULT_SPARK_CONF | (conf or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        n_bytes = (
            storage.get_size_bytes(spark, input_path)
            if input_path and storage.exists(spark, input_path)
            else 0
        )
        spark.conf.set(
            "spark.sql.shuffle.partitions", estimate_initial_partitions(spark, n_bytes)
        )
    return spark


def estimate_initial_partitions(spark: SparkSession, input_bytes: int) -> int:
    """Estimate the initial shuffle partition count. AQE coalesces small partitions but never adds more."""
    partitions_per_core = (
        1 if spark.sparkContext.master.startswith("local") else PARTITIONS_PER_CORE
    )
    return max(
        partitions_per_core * cores(spark), input_bytes // INPUT_BYTES_PER_PARTITION
    )
