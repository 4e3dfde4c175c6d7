"""Immutable versioning for a directory: replace or append to its contents without overwriting or deleting files.

Each write is a regular Spark write to a new numbered subdirectory, and is committed once Spark creates its _SUCCESS
marker. The current contents are the latest snapshot plus the changes after it, so a failed job leaves the previous
contents intact and concurrent readers are unaffected. Cleanup of subdirectories superseded by a snapshot or a
compaction is left to the storage retention policy. Only one writer per directory is supported at a time.
"""

import math
import re

from pyspark.sql import DataFrameWriter, SparkSession

from aftertaste.sources import storage

_VERSION_DIR_PATTERN = re.compile(
    r"(?P<number>\d{10})-(?P<kind>snapshot|changes|merged|journal)(?:-(?P<tag>.+))?"
)


class VersionStore:
    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def next_number(self) -> int:
        return max((int(version["number"]) for version in self._all()), default=0) + 1

    def write(
        self,
        writer: DataFrameWriter,
        kind: str,
        tag: str | None = None,
        number: int | None = None,
    ) -> str:
        """Write the next version, of kind 'snapshot' or 'changes', and return its path. Pass `number` if known."""
        path = f"{self._folder}/{number or self.next_number():010d}-{kind}" + (
            f"-{tag}" if tag else ""
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            path
        )
        return path

    def write_merged(self, writer: DataFrameWriter, oldest_path: str) -> str:
        """Write a compacted version that supersedes the changes at `oldest_path` and all later ones."""
        return self.write(
            writer,
            "merged",
            str(
                _first_write_number(
                    _VERSION_DIR_PATTERN.fullmatch(oldest_path.rpartition("/")[2])
                )
            ),
        )

    def current(self) -> tuple[list[str], list[str]]:
        """Return the paths of the latest committed snapshot, if any, and of later committed changes, newest first."""
        change_paths, min_covered_number = [], math.inf
        for version in reversed(self._all()):
            if int(version["number"]) < min_covered_number and self._is_complete(
                version
            ):
                path = f"{self._folder}/{version[0]}"
                if version["kind"] == "snapshot":
                    return [path], change_paths
                change_paths.append(path)
                min_covered_number = _first_write_number(version)
        return [], change_paths

    def start_journal(self) -> str:
        """Create a journal directory for tasks to write to while the next version is computed, and return its path."""
        path = f"{self._folder}/{self.next_number():010d}-journal"
        storage.touch(self._spark, f"{path}/_STARTED")
        return path

    def open_journal(self) -> str | None:
        """Return the path of the latest journal, or None if there is none or a later version has been committed."""
        for version in reversed(self._all()):
            if version["kind"] == "journal":
                return f"{self._folder}/{version[0]}"
            if self._is_complete(version):
                break
        return None

    def has(self, tag: str) -> bool:
        tagged_versions = (
            version
            for version in self._all()
            if version["kind"] != "merged" and version["tag"] == tag
        )
        return any(map(self._is_complete, tagged_versions))

    def _all(self) -> list[re.Match]:
        return list(
            filter(
                None,
                map(
                    _VERSION_DIR_PATTERN.fullmatch,
                    storage.children(self._spark, self._folder),
                ),
            )
        )

    def _is_complete(self, version: re.Match) -> bool:
        return storage.exists(self._spark, f"{self._folder}/{version[0]}/_SUCCESS")


def _first_write_number(version: re.Match) -> int:
    """Return the number of the earliest write included in this version."""
    return int(version["tag" if version["kind"] == "merged" else "number"])
