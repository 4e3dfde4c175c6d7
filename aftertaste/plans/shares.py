"""Helpers for splitting and unioning DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_hash(df: DataFrame, n_shards: int, *keys: str) -> list[DataFrame]:
    """Split `df` by a hash of `keys` into shards of roughly equal size. Each row belongs to exactly one shard."""
    shard_id = F.pmod(F.xxhash64(*keys), F.lit(n_shards))
    return [df.where(shard_id == i) for i in range(n_shards)] if n_shards > 1 else [df]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
