"""Look up each element of an array column in a table, preserving order and duplicates.

An explode, join and regroup would shuffle every token in the corpus. Instead, a bounded subset of the table is
inlined in the query plan as a literal and evaluated per row in the JVM. A small table is inlined in full and needs
no shuffle. For a large table, the most frequent keys are inlined and only the unresolved tokens are joined.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from aftertaste.functions.arrays import let
from aftertaste.plans.joins import SideTable
from aftertaste.plans.scratch import checkpoint
from aftertaste.plans.sizing import collect_up_to

# Together these limit the inlined entries to 16 MB.
INLINE_ENTRIES = 1 << 16
INLINE_ENTRY_BYTES = 256

# Spark map lookups are linear scans, so the entries are hash-bucketed into many small maps.
ENTRIES_PER_MAP = 8

Combine = Callable[[Column, Column], Column]


class Lookup:
    """Key-value lookup over a stored or checkpointed table with unique keys. Null values are treated as missing.

    `frequency` names the column holding each key's frequency in the rows to be looked up. The table may include
    frequent keys with null values so that they skip the join. `join_only` disables inlining.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        key: str,
        value: Column | str,
        frequency: str | None = None,
        join_only: bool = False,
    ):
        weight = F.col(frequency) if frequency else F.lit(1)
        entries_df = lookup_df.select(F.col(key).cast("string"), value, weight).toDF(
            "_key", "_value", "_weight"
        )
        non_null_df = entries_df.where(F.col("_value").isNotNull()).drop("_weight")
        value_type = entries_df.schema["_value"].dataType
        all_entries = (
            None
            if join_only
            else collect_up_to(
                _serialize_entries(non_null_df, F.col("_value")), INLINE_ENTRIES
            )
        )
        if all_entries is not None and all(entry for _, entry in all_entries):
            self._find = _build_literal_lookup(all_entries, value_type)
            self._rest = None
            self._everything = all_entries
        else:
            # Wrap each value in an array to distinguish a key with a null value from a key that is not inlined.
            hot_entries = (
                []
                if join_only
                else _serialize_entries(
                    _select_hot_entries(entries_df), F.array("_value")
                )
                .dropna()
                .collect()
            )
            self._find = _build_literal_lookup(hot_entries, ArrayType(value_type))
            self._rest = SideTable(non_null_df)

    @property
    def is_inline(self) -> bool:
        return self._rest is None

    def as_dict(self) -> dict:
        """Return all entries as a dict. Requires `is_inline`. Structs become dicts of their non-null fields."""
        return json.loads(
            "{" + ",".join(entry[1:-1] for _, entry in self._everything) + "}"
        )

    def apply(
        self, rows: DataFrame, keys: Column, into: str, combine: Combine | None = None
    ) -> DataFrame:
        """Add array column `into` with the value, or `combine(key, value)`, of each key. Unknown keys have null values.

        With a large lookup table, all columns of `rows` are checkpointed once, so select only the ones you need.
        """
        if self.is_inline:
            combine_fn = combine or (lambda key, value: value)
            return rows.withColumn(
                into, F.transform(keys, lambda key: combine_fn(key, self._find(key)))
            )
        values = F.zip_with(keys, "_values", combine) if combine else F.col("_values")
        return self._with_values(rows, keys).withColumn(into, values).drop("_values")

    def _with_values(self, rows: DataFrame, keys: Column) -> DataFrame:
        """Add `_values` for `keys`. Only unresolved keys are checkpointed, and only their rows are shuffled."""

        def tag_unresolved_key(key: Column, pos: Column) -> Column:
            is_unresolved = F.col("_boxes")[pos].isNull() & key.isNotNull()
            return F.when(
                is_unresolved,
                F.struct(pos.alias("_at"), key.cast("string").alias("_key")),
            )

        wrapped_df = rows.withColumn("_keys", keys).withColumn(
            "_boxes", F.transform("_keys", lambda key: self._find(key))
        )
        # Checkpoint to make the row IDs stable; they could otherwise change when a task is retried.
        indexed_df = checkpoint(
            wrapped_df.select(
                *rows.columns,
                F.transform("_boxes", lambda wrapped: wrapped[0]).alias("_values"),
                F.array_compact(F.transform("_keys", tag_unresolved_key)).alias(
                    "_open"
                ),
                F.monotonically_increasing_id().alias("_row"),
            )
        )
        matches_df = self._rest.join_to(
            indexed_df.select("_row", F.inline("_open")), ["_key"], ["_row"]
        )
        row_matches_df = matches_df.groupBy("_row").agg(
            F.collect_list(F.struct("_at", "_value")).alias("_answers")
        )

        # When sorted with the inlined values, each joined value directly follows the null it replaces.
        def keep_last_per_position(sorted_entries: Column) -> Column:
            return F.filter(
                sorted_entries,
                lambda entry, i: ~entry["_at"].eqNullSafe(
                    F.get(sorted_entries, i + 1)["_at"]
                ),
            )

        indexed_values = F.transform(
            "_values",
            lambda value, pos: F.struct(pos.alias("_at"), value.alias("_value")),
        )
        merged_values = let(
            F.sort_array(F.concat(indexed_values, "_answers")), keep_last_per_position
        )["_value"]
        has_unresolved = F.coalesce(F.array_size("_open") > 0, F.lit(False))
        resolved_df = (
            indexed_df.where(has_unresolved)
            .drop("_open")
            .join(row_matches_df, "_row", "left")
        )
        resolved_df = resolved_df.withColumn(
            "_values", F.coalesce(merged_values, "_values")
        ).drop("_answers")
        return (
            indexed_df.where(~has_unresolved)
            .drop("_open")
            .unionByName(resolved_df)
            .drop("_row")
        )


def _serialize_entries(entries_df: DataFrame, value: Column) -> DataFrame:
    """Return each key's hash and its entry as a JSON object. The JSON is null if it is too large to inline."""
    entry_json = F.to_json(F.create_map("_key", value))
    inline_json = F.when(F.octet_length(entry_json) <= INLINE_ENTRY_BYTES, entry_json)
    return entries_df.select(F.hash("_key").alias("hash"), inline_json.alias("json"))


def _build_literal_lookup(
    entries: Sequence[Row], value_type: DataType
) -> Callable[[Column], Column]:
    """Build a key-to-value function over the collected `entries`, which Catalyst constant-folds into one literal."""
    buckets = [[] for _ in range(len(entries) // ENTRIES_PER_MAP + 1)]
    for key_hash, entry in entries:
        buckets[key_hash % len(buckets)].append(entry[1:-1])
    buckets_json = (
        "[" + ",".join("{" + ",".join(bucket) + "}" for bucket in buckets) + "]"
    )
    maps = F.from_json(
        F.lit(buckets_json), ArrayType(MapType(StringType(), value_type))
    )
    n_maps = F.lit(len(buckets))

    def get_value(key: Column) -> Column:
        key_str = key.cast("string")
        return maps[F.pmod(F.hash(key_str), n_maps)][key_str]

    return get_value


def _select_hot_entries(entries_df: DataFrame) -> DataFrame:
    """Select up to `INLINE_ENTRIES` of the highest-weight entries, using a histogram to avoid sorting the table."""
    weight_bin = F.floor(F.log2(F.greatest("_weight", F.lit(1))) * 4)
    remaining, selected_bins = INLINE_ENTRIES, []
    for bin_id, bin_size in sorted(
        entries_df.groupBy(weight_bin).count().collect(), reverse=True
    ):
        if bin_size > remaining:
            return entries_df.where(weight_bin.isin(selected_bins)).union(
                entries_df.where(weight_bin == bin_id).limit(remaining)
            )
        remaining -= bin_size
        selected_bins.append(bin_id)
    return entries_df
