"""Many-to-one joins for heavily skewed data, where a single join key may account for a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftertaste.plans.scratch import checkpoint
from aftertaste.plans.sizing import measure_size_bytes

BROADCAST_BYTES = 64 << 20
NUM_SALTS = 4096


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join that spreads each key's rows over up to `NUM_SALTS` tasks by hashing the `spread_by` columns.

    Each row of `lookup_df` is replicated only for the salts its key occurs with, so rare keys add little overhead.
    `rows` is read twice.
    """
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), F.lit(NUM_SALTS))
    )
    replicated_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_preserving_partitioning(
    rows: DataFrame, lookup_df: DataFrame, key: str, extra_keys: Sequence[str]
) -> DataFrame:
    """Left join on `key` and `extra_keys` without reshuffling rows that are already partitioned by `key`.

    Spark would repartition by all equi-join columns, so `extra_keys` are compared with range predicates instead. Each
    `key` value must have few rows.
    """
    right_df = lookup_df.withColumnsRenamed(
        {name: f"_{name}" for name in (key, *extra_keys)}
    )
    range_conditions = [
        F.col(name).between(F.col(f"_{name}"), F.col(f"_{name}")) for name in extra_keys
    ]
    joined_df = rows.join(
        right_df, [F.col(key) == F.col(f"_{key}"), *range_conditions], "left"
    )
    return joined_df.drop(*(f"_{name}" for name in (key, *extra_keys)))


class SideTable:
    """A lookup table that grows with the data. It is checkpointed once and broadcast only if it is small enough."""

    def __init__(self, lookup_df: DataFrame):
        self.rows = checkpoint(lookup_df)
        self.small = measure_size_bytes(self.rows) <= BROADCAST_BYTES

    def join_to(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        spread_by: Sequence[str],
        how: str = "inner",
        renamed: dict[str, str] | None = None,
    ) -> DataFrame:
        """Join this table's columns, optionally `renamed`, to `rows`. See `salted_join` for the arguments."""
        lookup_df = self.rows.withColumnsRenamed(renamed or {})
        if self.small:
            return rows.join(F.broadcast(lookup_df), list(keys), how)
        return salted_join(rows, lookup_df, keys, spread_by, how)
