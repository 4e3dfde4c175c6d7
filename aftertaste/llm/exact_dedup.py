"""Exact text deduplication by sorting and comparing the full content of adjacent rows."""

from collections.abc import Iterable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aftertaste.llm.frames import (
    drop_rows,
    skew_aware_join,
    materialise,
    text_hash,
    text_or_empty,
)

# Length of the text prefix in the range partition key. Keeps the sampled keys small regardless of text length.
SPLITTER_BYTES = 48

_CARRIED_COLUMNS = ["doc_id", "text_hash", "digest", "serial"]


def find_exact_duplicates(
    documents: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group texts that are identical after ASCII lower-casing, and keep the smallest or largest id in each group.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept`, `text_hash`, and the SHA-256 `digest`
    of the normalised text. Null text is treated as empty. Exactly one row per group is kept, even if entire rows are
    duplicated. A row with a null id is kept only if all ids in its group are null. Texts are compared in full
    regardless of length. Other columns are ignored, and empty input gives empty output.

    Rows are range-partitioned by text prefix, then digest, then id, so neither a common prefix nor a large duplicate
    group causes skew. Runs of equal texts that cross a partition boundary are compared and merged afterwards.
    """
    id_order = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}[keep](
        "doc_id"
    )
    ascii_lower_udf = F.arrow_udf(lambda texts: pc.ascii_lower(texts), "string")
    prefix = F.rpad(F.col("content"), SPLITTER_BYTES, F.lit(b"\0"))
    marked = materialise(
        documents.select(
            F.col(doc_id).cast("long").alias("doc_id"),
            text_hash(text).alias("text_hash"),
            ascii_lower_udf(text_or_empty(text)).cast("binary").alias("content"),
        )
        .withColumn("digest", F.unhex(F.sha2("content", 256)))
        .withColumn("splitter", F.concat(prefix, "digest"))
        .repartitionByRange("splitter", id_order)
        .sortWithinPartitions("content", id_order)
        .withColumn("serial", F.monotonically_increasing_id())
        .mapInArrow(
            _mark_runs,
            "doc_id long, text_hash long, digest binary, serial long, run long, content binary",
        )
    )
    # At most two rows per partition, so this is small enough to broadcast.
    boundary_runs = marked.where(F.col("serial").isNull()).select(
        "run", F.min("run").over(Window.partitionBy("content")).alias("whole_run")
    )
    rows = (
        marked.where(F.col("serial").isNotNull())
        .join(F.broadcast(boundary_runs), "run", "left")
        .select(*_CARRIED_COLUMNS, F.coalesce("whole_run", "run").alias("run"))
    )
    groups = rows.groupBy("run").agg(
        F.min_by("doc_id", "serial").alias("first_id"), F.count("*").alias("size")
    )
    return skew_aware_join(
        rows, materialise(groups.where("size > 1")), "run", "size", spread_by=["serial"]
    ).select(
        "doc_id",
        F.coalesce("first_id", "doc_id").alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (F.col("serial") == F.col("run")).alias("kept"),
        "text_hash",
        "digest",
    )


def drop_exact_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, with all their original columns."""
    by_document = find_exact_duplicates(documents, doc_id=doc_id, text=text).groupBy(
        "doc_id", "text_hash"
    )
    return drop_rows(
        documents,
        by_document.agg(F.bool_or("kept").alias("kept")).where("NOT kept"),
        doc_id,
        text,
    )


def _mark_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each run of equal texts in a sorted partition with the `serial` of its first row.

    Also emits trailing rows with a null `serial` that hold the full text of the runs at the partition's boundaries.
    """
    last_content, last_run, boundary_runs = None, 0, {}
    for batch in filter(len, batches):
        content = batch["content"]
        splitters = batch["splitter"]
        is_run_start = np.append(
            content[0].as_py() != last_content, pc.not_equal(content[1:], content[:-1])
        )
        runs = np.maximum.accumulate(np.where(is_run_start, batch["serial"], last_run))
        last_content = content[-1].as_py()
        last_run = runs[-1]
        for splitter in pc.min_max(splitters).values():
            row_idx = splitters.index(splitter).as_py()
            boundary_runs[splitter.as_py()] = {
                "run": runs[row_idx],
                "content": content[row_idx].as_py(),
            }
        boundary_runs = {
            splitter: boundary_runs[splitter]
            for splitter in (min(boundary_runs), max(boundary_runs))
        }
        columns = {name: batch[name] for name in _CARRIED_COLUMNS} | {
            "run": runs,
            "content": pa.nulls(len(runs), content.type),
        }
        marked = pa.record_batch(columns)
        yield marked
    if boundary_runs:
        yield pa.RecordBatch.from_pylist(list(boundary_runs.values()), marked.schema)
