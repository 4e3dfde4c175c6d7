"""A write-ahead log written directly by tasks, so that paid API responses survive task and application failures.

Each entry is one checksum-prefixed line in a file with a single writer. Writes therefore need no locks, reads or
listings, and partially written entries are ignored. On a mounted file system, each task appends to one file. On object
stores and HDFS, which PyArrow accesses with the executors' own credentials, each entry is a separate small file.
"""

import heapq
import json
import os
import re
import time
import uuid
import weakref
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

from pyarrow import ArrowException, fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Marker file that tells tasks still writing to a journal that their run has ended.
SEAL_MARKER = "_SEALED"

# Every entry is flushed to the OS immediately. Entries written within this interval share one fsync.
SYNC_INTERVAL_SECONDS = 0.25

_CHECKSUM_DIGITS = 10


class JournalSealedError(RuntimeError):
    """Raised when a later run has sealed the journal, so a zombie task must stop sending requests."""


@dataclass(frozen=True)
class Journal:
    """The journal location for one batch of `n_requests` requests, each uniquely identified by the `key` columns."""

    uri: str
    key: Sequence[str]
    n_requests: int

    def deal(
        self,
        requests_df: DataFrame,
        n_partitions: int,
        partition_by: str | None = None,
        enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Partition and sort requests deterministically, so that a retried task gets the same rows in the same order.

        Requests with the same `partition_by` value are co-located. `enrich` adds columns that need not be shuffled.
        """
        key_hash = F.xxhash64(*self.key)
        partitioned_df = enrich(
            requests_df.repartition(n_partitions, partition_by or key_hash)
        )
        return partitioned_df.withColumn("ticket", key_hash).sortWithinPartitions(
            "ticket"
        )


class JournalWriter:
    """Writes the current task's journal entries to its partition's subdirectory under `uri`."""

    def __init__(self, uri: str):
        self.files, self.root = _resolve_filesystem(uri)
        self._share = TaskContext.get().partitionId()
        self._folder = f"{self.root}/{self._share:06d}"
        self._name = uuid.uuid4().hex
        self._n_saves, self._synced = 0, time.monotonic()
        self.files.create_dir(self._folder)

    def save(self, rows: list[dict], last: bool = False) -> None:
        payload = json.dumps(
            {"share": self._share, "last": last, "rows": rows}
        ).encode()
        line = _checksum(payload) + payload + b"\n"
        self._n_saves += 1
        if not isinstance(self.files, fs.LocalFileSystem):
            with self.files.open_output_stream(
                f"{self._folder}/{self._name}.{self._n_saves:010d}.log"
            ) as file:
                file.write(line)
            return
        self._file.write(line)
        self._file.flush()
        if last or time.monotonic() - self._synced >= SYNC_INTERVAL_SECONDS:
            os.fsync(self._file)
            self._synced = time.monotonic()

    def is_sealed(self) -> bool:
        if isinstance(self.files, fs.LocalFileSystem):
            return os.access(f"{self.root}/{SEAL_MARKER}", os.F_OK)
        return self.files.get_file_info(f"{self.root}/{SEAL_MARKER}").is_file

    def earlier(self) -> list[Iterator[dict]]:
        """Return one iterator per previous writer of this partition, yielding its rows in write order."""
        paths = sorted(
            file.path
            for file in self.files.get_file_info(fs.FileSelector(self._folder))
        )
        by_writer = groupby(
            paths, lambda path: path.rpartition("/")[2].partition(".")[0]
        )
        return [self._rows(list(writer_paths)) for _, writer_paths in by_writer]

    @cached_property
    def _file(self) -> BinaryIO:
        """The log file, kept open for the writer's lifetime because opening it costs more than writing an entry."""
        file = open(f"{self._folder}/{self._name}.log", "ab")
        weakref.finalize(self, file.close)
        return file

    def _rows(self, paths: Iterable[str]) -> Iterator[dict]:
        for path in paths:
            for line in self._lines(path):
                checksum = line[:_CHECKSUM_DIGITS]
                payload = line[_CHECKSUM_DIGITS:].rstrip(b"\n")
                if payload and checksum == _checksum(payload):
                    yield from json.loads(payload)["rows"]

    def _lines(self, path: str) -> Iterator[bytes]:
        if isinstance(self.files, fs.LocalFileSystem):
            with open(path, "rb") as file:
                yield from file
        else:
            with self.files.open_input_stream(path) as file:
                yield file.read()


class TaskJournal:
    """A single task's view of a journal. A retried task reuses the responses saved by previous attempts."""

    def __init__(self, journal: Journal):
        self._log = JournalWriter(journal.uri)
        self._key = ["ticket", *journal.key]
        self._earlier = heapq.merge(*self._log.earlier(), key=itemgetter("ticket"))
        self._upcoming = next(self._earlier, None)
        self._unsaved = []
        self.save()

    def recall(self, request: dict) -> dict | None:
        """Return the saved response to `request`, if any. Requests must be looked up in `Journal.deal` order."""
        while self._upcoming and self._upcoming["ticket"] <= request["ticket"]:
            saved_row, self._upcoming = self._upcoming, next(self._earlier, None)
            if all(saved_row[name] == request[name] for name in self._key):
                return saved_row
        return None

    def note(self, request: dict, response: dict) -> None:
        self._unsaved.append({name: request[name] for name in self._key} | response)

    def save(self, last: bool = False) -> None:
        """Flush buffered responses. The seal is checked after writing, so at most one entry can miss recovery."""
        self._log.save(self._unsaved, last)
        self._unsaved = []
        if self._log.is_sealed():
            raise JournalSealedError(
                f"Another run has taken over from {self._log.root}"
            )


def is_pyarrow_accessible(uri: str) -> bool:
    """Return whether tasks can write to `uri` through PyArrow, which lacks some file systems that Hadoop supports."""
    try:
        _resolve_filesystem(uri)
    except (ArrowException, OSError):
        return False
    return True


def read_journal_entries(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the journal entries in `folder` that have a valid checksum.

    Returns the columns `share` (partition ID), `last` (final entry flag) and `rows` (an array of `schema` structs).
    """
    lines_df = spark.read.text(folder, recursiveFileLookup=True)
    checksum = F.left("value", F.lit(_CHECKSUM_DIGITS))
    payload = F.substr("value", F.lit(_CHECKSUM_DIGITS + 1))
    valid_df = lines_df.where(
        (checksum.try_cast("long") == F.crc32(payload)) & (payload != "")
    )
    return valid_df.select(
        F.inline(
            F.array(
                F.from_json(
                    payload, f"share int, last boolean, rows array<struct<{schema}>>"
                )
            )
        )
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _checksum(payload: bytes) -> bytes:
    return b"%0*d" % (_CHECKSUM_DIGITS, zlib.crc32(payload))
