"""Top-N and row numbering that avoid shuffling an entire group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftertaste.plans.joins import SideTable
from aftertaste.plans.scratch import checkpoint

SortOrder = Sequence[Column | str]


def top(
    df: DataFrame, n: int, order_by: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` rows per group, ranked from 1 in `place`. Each task applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def with_row_number(
    df: DataFrame,
    order_by: SortOrder,
    output_col: str,
    within: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers within each group. `order_by` must not produce ties.

    A window function would sort each group in a single task. Instead, the rows are range-partitioned and sorted,
    and each partition is offset by the number of rows its group has in the preceding partitions.
    """
    sorted_df = checkpoint(
        df.repartitionByRange(*within, *order_by)
        .sortWithinPartitions(*within, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    if not within and sorted_df.rdd.getNumPartitions() == 1:
        return sorted_df.select(
            *df.columns, (F.col("_serial") + start).alias(output_col)
        )
    join_keys = ["_range", *within]
    counts_df = sorted_df.groupBy(*join_keys).agg(
        F.count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*within).orderBy("_range")
    ) - F.col("_size")
    offsets_df = counts_df.select(
        *join_keys, (preceding_count - F.col("_first") + start).alias("_shift")
    )
    if within:
        joined_df = SideTable(offsets_df).join_to(
            sorted_df, join_keys, spread_by=["_serial"]
        )
    else:
        # Without groups there is exactly one offset per partition, so the table is small enough to broadcast.
        joined_df = sorted_df.join(F.broadcast(offsets_df), join_keys)
    return joined_df.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )
