from pathlib import Path

import pytest
from pyspark import SparkFiles
from pyspark.sql import functions as F

from aftertaste.llm.frames import STEP_SETTINGS, skew_aware_join, materialise
from tests.support import assert_same_rows, collect_rows


def test_materialise_preserves_session_config_and_caller_shuffle_files(spark):
    def list_shuffle_files() -> set[Path]:
        return set(
            Path(SparkFiles.getRootDirectory())
            .parents[1]
            .glob("blockmgr-*/*/shuffle_*.data")
        )

    files_before = list_shuffle_files()
    caller_df = spark.range(100).repartition(3).rdd.toDF("id long")
    assert caller_df.count() == 100
    caller_shuffle_file = max(
        list_shuffle_files() - files_before, key=lambda file: file.stat().st_size
    )
    assert materialise(caller_df.repartition(2)).count() == 100
    assert caller_shuffle_file.exists() and all(
        spark.conf.get(name, None) is None for name in STEP_SETTINGS
    )


@pytest.mark.usefixtures("many_partitions", "few_hot_keys", "no_automatic_broadcasts")
def test_skew_aware_join_balances_hot_and_null_keys_across_partitions(spark):
    skewed_df = spark.range(9000).withColumn(
        "key", F.expr("CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id div 9 END")
    )
    lookup_df = materialise(
        skewed_df.where("key < 900")
        .groupBy("key")
        .agg(F.count("*").alias("n"), F.min("id").alias("first"))
    )
    joined_df = skew_aware_join(skewed_df, lookup_df, "key", "n", spread_by=["id"])
    assert_same_rows(
        joined_df,
        collect_rows(
            skewed_df.join(lookup_df, "key", "left").select(*joined_df.columns)
        ),
    )
    partition_sizes = [
        size
        for _, size in collect_rows(
            joined_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.25 * min(
        partition_sizes
    )
