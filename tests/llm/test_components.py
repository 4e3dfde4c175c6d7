import pytest
from pyspark.sql import functions as F

from aftertaste.llm import components
from aftertaste.llm.frames import materialise
from tests.support import assert_same_rows, create_df, collect_rows


@pytest.mark.usefixtures("many_partitions", "few_hot_keys", "no_automatic_broadcasts")
def test_pointer_jumping_balances_partitions_for_changed_and_unchanged_hot_roots(spark):
    stable_edges = [(node, 0) for node in range(10, 3010)]
    relabelled_edges = [(node, 2) for node in range(4000, 7000)]
    pairs = [(2, 1), *((node + 1, node) for node in range(10_000, 16_000, 2))]
    edges_df = materialise(
        create_df(
            spark,
            components.EDGE_SCHEMA,
            [*stable_edges, *relabelled_edges, *pairs, (5, 4), (4, 3)],
        )
    )
    result_df = components._jump_pointers(
        edges_df, components._summarise_roots(edges_df)
    )
    assert_same_rows(
        result_df,
        [
            *stable_edges,
            *((node, 1) for node, _ in relabelled_edges),
            *pairs,
            (5, 3),
            (4, 3),
        ],
    )
    counts_df = (
        result_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("root"))
    )
    partition_sizes = [size for _, size in collect_rows(counts_df)]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.25 * min(
        partition_sizes
    )
