"""Versioned Parquet tables with atomic writes and merge-on-read upserts that write only the changed rows."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aftertaste.sources import storage
from aftertaste.sources.catalog import create_empty_df
from aftertaste.sources.versions import VersionStore

MergeFunction = Callable[[DataFrame], DataFrame]

# Changes are compacted into a snapshot once they reach both this many writes and this fraction of the snapshot's
# size. The size threshold keeps the rewrite cost proportional to the data written, regardless of table size.
COMPACT_AFTER_WRITES = 16
COMPACT_AFTER_SHARE = 0.1

MERGED_FILE_BYTES = 64 << 20


class Table:
    """A versioned table stored under `path`. If `key` is set, added rows are upserted.

    `merge` reduces rows of the table's schema to one per key. It must be associative, because it may be applied in
    stages. The default is last-write-wins.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        merge: MergeFunction | None = None,
    ):
        self.spark = spark
        self._path = path
        self._versions = VersionStore(spark, path)
        self._schema = schema
        self._fields = StructType.fromDDL(schema)
        self._key = list(key)
        self._merge = merge or self._last_written

    def exists(self) -> bool:
        return any(self._versions.current())

    def has(self, tag: str) -> bool:
        """Return whether a write with this `tag` has been committed."""
        return self._versions.has(tag)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table has never been written."""
        snapshot, changes = self._versions.current()
        if not self._key or len(snapshot + changes) <= 1:
            return self._scan(snapshot + changes).drop("_version")
        if not snapshot or self._are_sizeable(changes, snapshot):
            return self._merged(self._scan(snapshot + changes))
        # The changes are small relative to the snapshot, so re-aggregate only the affected keys.
        snapshot_df = self._scan(snapshot)
        changes_df = self._scan(changes)
        affected_df = snapshot_df.join(changes_df, self._key, "left_semi").unionByName(
            changes_df
        )
        return self._merged(affected_df).unionByName(
            snapshot_df.join(changes_df, self._key, "left_anti").drop("_version")
        )

    def require(self) -> DataFrame:
        """Return the current rows, or raise FileNotFoundError if the table has never been written."""
        if not self.exists():
            raise FileNotFoundError(f"The table {self._path} has not been written yet")
        return self.read()

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with `rows` and return them as stored."""
        return self._write(rows, "snapshot")

    def add(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Append `rows`, or upsert them (at most one per key) into a keyed table. Returns them as stored."""
        return self._write(rows, "changes", tag)

    def compact_if_due(self) -> None:
        """Compact accumulated small writes so that readers open fewer directories. The table's rows are unchanged."""
        snapshot, changes = self._versions.current()
        if len(changes) < COMPACT_AFTER_WRITES:
            return
        if not self._key:
            self._merge_appends(changes[:COMPACT_AFTER_WRITES])
        elif self._are_sizeable(changes, snapshot):
            self.replace(self.read())

    def _merge_appends(self, change_paths: list[str]) -> None:
        """Compact appends only if that at least doubles the oldest one, keeping write amplification logarithmic."""
        *newer_sizes, oldest_size = (
            storage.get_size_bytes(self.spark, path) for path in change_paths
        )
        if sum(newer_sizes) >= oldest_size:
            self._write_merged(change_paths)

    def _write_merged(self, change_paths: list[str]) -> None:
        n_files = math.ceil(
            sum(storage.get_size_bytes(self.spark, path) for path in change_paths)
            / MERGED_FILE_BYTES
        )
        self._versions.write_merged(
            self._scan(change_paths).coalesce(max(n_files, 1)).write.format("parquet"),
            change_paths[-1],
        )

    def _write(self, rows: DataFrame, kind: str, tag: str | None = None) -> DataFrame:
        cast_exprs = [
            f"cast(`{field.name}` as {field.dataType.simpleString()}) as `{field.name}`"
            for field in self._fields
        ]
        version_number = self._versions.next_number()
        writer = rows.selectExpr(
            *cast_exprs, f"{version_number} as _version"
        ).write.format("parquet")
        return self._scan(
            [self._versions.write(writer, kind, tag, version_number)]
        ).drop("_version")

    def _are_sizeable(self, changes: list[str], snapshot: list[str]) -> bool:
        change_bytes, snapshot_bytes = (
            sum(storage.get_size_bytes(self.spark, path) for path in paths)
            for paths in (changes, snapshot)
        )
        return change_bytes >= COMPACT_AFTER_SHARE * snapshot_bytes

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = f"{self._schema}, _version int"
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self._merge(rows).select(*self._fields.names)

    def _last_written(self, rows: DataFrame) -> DataFrame:
        value_columns = [name for name in self._fields.names if name not in self._key]
        # Aggregate each column separately so that column pruning keeps unused columns out of the shuffle.
        latest_values = (
            F.max_by(name, "_version").alias(name) for name in value_columns
        )
        return rows.groupBy(*self._key).agg(F.max("_version"), *latest_values)
