"""Remove substrings that already occur in an earlier document, using a suffix array built in buckets.

Each window of `min_bytes` has an anchor (minimizer): the shorter substring inside it with the lowest hash. Equal
windows have equal anchors, so suffixes can be partitioned by anchor and sorted per bucket without missing a match.
Consecutive windows usually share an anchor and are shuffled together as one record, called a stretch.

1. Shuffle only the anchor hashes to find the stretches whose anchor occurs in more than one document.
2. Shuffle those stretches with their bytes and sort their suffixes, which makes equal windows adjacent.
3. Route windows that also occur under a smaller id back to their documents, merge them into spans and remove them.

Very frequent windows are handled by a tree reduction: each bucket has bounded fan-in and forwards only the smallest id.

Stretches and spans are tiny, so all records from one text block to the same bucket are packed into a single row.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from aftertaste.llm.arrays import (
    iter_blocks,
    sizes_to_bounds,
    to_binary_array,
    flatten_bytes,
    concat_ranges,
    run_starts,
    mix64,
)
from aftertaste.llm.frames import materialise, text_or_empty
from aftertaste.llm.suffix_sort import (
    BASES,
    min_owner_ids,
    prefix_hashes,
    padded_substrings,
)
from aftertaste.plans.shares import union_all

ANCHOR_BYTES = 24
MAX_STRETCH_WINDOWS = 128
# Target bytes of text per bucket, for anchors and spans and for suffix sorting respectively.
ANCHOR_BUCKET_BYTES = 8 << 20
SORT_BUCKET_BYTES = 512 << 10
# An anchor this frequent is hot and would skew a bucket, so its windows are routed individually. Hot anchors are capped.
CROWD = 4096
MAX_HOT_ANCHORS = 1 << 22
# A bucket receives a hot window from about this many text blocks, or buckets in the previous reduction level.
FAN_IN = 32

_MIN_SAMPLE_HITS = 32
_SCAN_BYTES = 64 << 10
_OFFSET_MASK = np.uint64(0xFF)
_OWNER_KEYS = ["doc_id", "variant"]
_ROUTED_SCHEMA = "bucket int, records binary"
# A run of consecutive windows in one text. `variant` is a text checksum that distinguishes rows with the same id.
_WINDOW_FIELDS = [("doc_id", "<i8"), ("variant", "<u4"), ("start", "<i4")]
_SPAN_DTYPE = np.dtype([*_WINDOW_FIELDS, ("count", "<i4")])
_STRETCH_DTYPE = np.dtype([*_WINDOW_FIELDS, ("count", "u1"), ("key", "<u4")])


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = 50,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_bytes` that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal removed `spans` as `start` and `stop` byte offsets,
    and the `kept` bytes, which may begin or end mid-character. Matches are computed on the original input and never
    cross document boundaries; repeats within a document are ignored. Null text is treated as empty. Rows that share an
    id are processed independently and not compared with each other. Rows with a null id are left intact and cause no
    removals. Other columns are ignored, and empty input gives empty output. Very long texts are processed in
    overlapping chunks, which does not affect the result. `documents` is scanned several times, so it should be a
    stored table.
    """
    content = text_or_empty(text).cast("binary")
    texts = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.crc32(content).alias("variant"),
        content.alias("content"),
    )
    regions = texts.where(F.col("doc_id").isNotNull()).withColumn("start", F.lit(0))
    layout = _Layout.of(regions, min_bytes)
    duplicate_windows = _find_duplicate_windows(
        _find_shared_regions(regions, layout), layout
    )
    spans = materialise(_spans_by_document(duplicate_windows, reach=min_bytes - 1))
    deduped_content = F.arrow_udf(_remove_spans, "binary")(
        F.when(F.col("spans").isNotNull(), F.col("content")), "spans"
    )
    return texts.join(spans, _OWNER_KEYS, "left").select(
        "doc_id",
        F.octet_length("content").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce(deduped_content, "content").alias("kept"),
    )


@dataclass(frozen=True)
class _Layout:
    """Parameters for grouping and partitioning windows. Affects how work is distributed, never the result."""

    window: int
    n_bytes: int
    crowded: Broadcast | None = None

    @classmethod
    def of(cls, regions: DataFrame, window: int) -> "_Layout":
        base_layout = cls(window, _total_bytes(regions))
        hot_threshold = max(
            CROWD, base_layout.n_bytes / base_layout.mean_stretch / MAX_HOT_ANCHORS
        )
        sample_rate = min(1.0, _MIN_SAMPLE_HITS / hot_threshold)
        hot_anchors_df = (
            regions.sample(sample_rate, seed=0)
            .mapInArrow(
                partial(_count_anchors, layout=base_layout), "anchor long, n long"
            )
            .groupBy("anchor")
            .agg(F.sum("n").alias("n"))
            .where(F.col("n") >= hot_threshold * sample_rate)
            .limit(MAX_HOT_ANCHORS)
        )
        hot_anchors = np.sort(
            hot_anchors_df.toArrow()["anchor"].to_numpy().view(np.uint64)
        )
        return cls(
            window,
            base_layout.n_bytes,
            regions.sparkSession.sparkContext.broadcast(hot_anchors),
        )

    @property
    def longest_stretch(self) -> int:
        return min(
            max(self.window - ANCHOR_BYTES, self.window // 2) + 1, MAX_STRETCH_WINDOWS
        )

    @property
    def mean_stretch(self) -> float:
        return (self.longest_stretch + 1) / 2

    @property
    def n_buckets(self) -> int:
        return self.n_bytes // ANCHOR_BUCKET_BYTES + 1

    @property
    def filled_stretch(self) -> np.dtype:
        """The stretch dtype extended with the anchor's `offset` in the first window and the stretch's `bytes`."""
        return np.dtype(
            [
                *_STRETCH_DTYPE.descr,
                ("offset", "u1"),
                ("bytes", "u1", (self.window + self.longest_stretch - 1,)),
            ]
        )

    def is_crowded(self, anchors: np.ndarray) -> np.ndarray:
        hot_anchors = self.crowded.value
        if not len(hot_anchors):
            return np.zeros(len(anchors), bool)
        return (
            hot_anchors.take(np.searchsorted(hot_anchors, anchors), mode="clip")
            == anchors
        )

    def stretches(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start offset, window count, anchor hash and anchor offset of each stretch in flattened texts."""
        breaks = np.union1d(bounds, bounds - self.window + 1)
        starts = [np.empty(0, np.int64)]
        minimizers = [np.empty(0, np.uint64)]
        for chunk_start in range(0, len(data) - self.window + 1, _SCAN_BYTES):
            # Replace the low byte of each hash with its offset in the window, so ties resolve to the leftmost.
            chunk = data[chunk_start : chunk_start + _SCAN_BYTES + self.window - 1]
            min_hashes = (
                _rolling_hashes(chunk, self.window - self.longest_stretch + 1)
                & ~_OFFSET_MASK
            )
            width = 1
            while step := min(width, self.longest_stretch - width):
                min_hashes = np.minimum(
                    min_hashes[:-step], min_hashes[step:] + np.uint64(step)
                )
                width = width + step
            is_start = np.append(True, min_hashes[1:] + np.uint64(1) != min_hashes[:-1])
            is_start[
                breaks[
                    slice(
                        *np.searchsorted(
                            breaks, [chunk_start, chunk_start + len(is_start)]
                        )
                    )
                ]
                - chunk_start
            ] = True
            positions = np.flatnonzero(is_start)
            starts.append(positions + chunk_start)
            minimizers.append(min_hashes[positions])
        starts = np.concatenate(starts)
        minimizers = np.concatenate(minimizers)
        counts = np.diff(starts, append=len(data) - self.window + 1)
        in_bounds = starts + self.window <= np.repeat(
            bounds[1:], np.diff(np.searchsorted(starts, bounds))
        )
        return (
            starts[in_bounds],
            counts[in_bounds],
            mix64(minimizers[in_bounds] >> 8),
            minimizers[in_bounds] & _OFFSET_MASK,
        )

    def send_home(self, *windows: np.ndarray) -> pa.RecordBatch:
        """Build rows that route windows back to their documents. These rows use negative bucket ids."""
        spans = _merged(
            np.concatenate(
                [part[list(_SPAN_DTYPE.names)].astype(_SPAN_DTYPE) for part in windows]
            ),
            reach=0,
        )
        return _pack_by_bucket(
            spans,
            -1
            - _hash_to_bucket(mix64(spans["doc_id"].astype(np.uint64)), self.n_buckets),
        )


@dataclass(frozen=True)
class _BucketPlan:
    """The first `n_final` buckets get all copies of a window; the next `n_final` get copies split by `n_salts` salts."""

    n_final: int
    n_salts: int

    def of_crowded(self, windows: np.ndarray) -> np.ndarray:
        salts = mix64(windows["doc_id"].astype(np.uint64)) % np.uint64(self.n_salts)
        return _hash_to_bucket(mix64(salts << 32 | windows["key"]), self.n_final) + (
            self.n_final if self.n_salts > 1 else 0
        )


def _total_bytes(regions: DataFrame) -> int:
    return regions.agg(F.sum(F.octet_length("content"))).first()[0] or 0


def _find_shared_regions(regions: DataFrame, layout: _Layout) -> DataFrame:
    """Return the text regions whose anchors also occur in another document, split into chunks of bounded size."""
    anchors = regions.mapInArrow(partial(_emit_anchors, layout=layout), _ROUTED_SCHEMA)
    shared = _in_buckets(
        anchors,
        lambda _, parts: layout.send_home(
            _filter_shared_anchors(_unpack_records(parts, _STRETCH_DTYPE))
        ),
    )
    spans = materialise(_spans_by_document(shared, reach=0))
    length = F.least(F.col("stop") - F.col("start"), F.lit(_SCAN_BYTES)) + (
        layout.window - 1
    )
    return materialise(
        regions.join(spans, _OWNER_KEYS)
        .select(*_OWNER_KEYS, "content", F.inline("spans"))
        .withColumn(
            "start",
            F.explode(F.sequence("start", F.col("stop") - 1, F.lit(_SCAN_BYTES))),
        )
        .select(
            *_OWNER_KEYS,
            "start",
            F.substring("content", F.col("start") + 1, length).alias("content"),
        )
    )


def _find_duplicate_windows(regions: DataFrame, layout: _Layout) -> DataFrame:
    """Find every window that also occurs under a smaller id, as rows routed back to the window's document.

    Stretches overlap, so sorting is split into enough passes to keep each shuffle within twice the corpus size.
    """
    n_bytes = _total_bytes(regions)
    shuffle_bytes = n_bytes / layout.mean_stretch * layout.filled_stretch.itemsize
    n_passes = math.ceil((shuffle_bytes + 1) / (2 * layout.n_bytes + 1))
    n_buckets = n_bytes // (n_passes * SORT_BUCKET_BYTES) + 1
    n_salts = (
        math.ceil((n_bytes + 1) / SORT_BUCKET_BYTES / FAN_IN)
        if len(layout.crowded.value)
        else 1
    )
    buckets = _BucketPlan(n_buckets, n_salts)
    emit = partial(_emit_stretches, layout=layout, buckets=buckets, n_passes=n_passes)
    passes, levels = [
        regions.mapInArrow(partial(emit, this_pass=pass_index), _ROUTED_SCHEMA)
        for pass_index in range(n_passes)
    ], []
    while True:
        next_buckets = replace(buckets, n_salts=math.ceil(buckets.n_salts / FAN_IN))
        sort = partial(_sort_bucket, layout=layout, onward=next_buckets)
        levels.append(
            union_all(materialise(_in_buckets(routed, sort)) for routed in passes)
        )
        if buckets.n_salts == 1:
            return union_all(levels).where("bucket < 0")
        passes, buckets = [levels[-1].where("bucket >= 0")], next_buckets


def _group_by_bucket(routed: DataFrame) -> GroupedData:
    """Group by bucket, assigning buckets to partitions round-robin. They are few and large, so hashing would skew."""
    n_partitions = int(routed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return routed.repartitionById(n_partitions, "bucket").groupBy("bucket")


def _in_buckets(
    routed: DataFrame, work: Callable[[int, Iterator[pa.RecordBatch]], pa.RecordBatch]
) -> DataFrame:
    """Apply `work` to each bucket's id and rows. Rows already routed back to their documents pass through unchanged."""

    def process_bucket(
        key: tuple[pa.Scalar, ...], parts: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from parts if key[0].as_py() < 0 else [work(key[0].as_py(), parts)]

    return _group_by_bucket(routed).applyInArrow(process_bucket, _ROUTED_SCHEMA)


def _spans_by_document(routed: DataFrame, reach: int) -> DataFrame:
    """Return each text's maximal `spans`, covering the first byte of each window and the `reach` bytes after it."""

    def collect_spans(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = _merged(_unpack_records(parts, _SPAN_DTYPE), reach)
        group_starts = run_starts(spans["doc_id"], spans["variant"])
        intervals = pa.StructArray.from_arrays(
            [spans["start"].copy(), spans["start"] + spans["count"]], ["start", "stop"]
        )
        span_lists = pa.ListArray.from_arrays(
            np.append(group_starts, len(spans)), intervals
        )
        key_columns = spans["doc_id"][group_starts], spans["variant"][
            group_starts
        ].astype(np.int64)
        yield pa.record_batch([*key_columns, span_lists], [*_OWNER_KEYS, "spans"])

    schema = "doc_id long, variant long, spans array<struct<start:int, stop:int>>"
    return _group_by_bucket(routed).applyInArrow(collect_spans, schema)


def _count_anchors(
    batches: Iterable[pa.RecordBatch], layout: _Layout
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_blocks(batch["content"]):
            anchors, counts = np.unique(
                layout.stretches(*flatten_bytes(batch["content"][block]))[2],
                return_counts=True,
            )
            yield pa.record_batch({"anchor": anchors.view(np.int64), "n": counts})


def _emit_anchors(
    batches: Iterable[pa.RecordBatch], layout: _Layout
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_blocks(batch["content"]):
            data, bounds = flatten_bytes(batch["content"][block])
            starts, counts, anchors, _ = layout.stretches(data, bounds)
            stretches = _build_stretch_records(
                batch[block], bounds, starts, counts, anchors
            )
            is_hot = layout.is_crowded(anchors)
            yield layout.send_home(stretches[is_hot])
            yield _pack_by_bucket(
                stretches[~is_hot], _hash_to_bucket(anchors[~is_hot], layout.n_buckets)
            )


def _filter_shared_anchors(stretches: np.ndarray) -> np.ndarray:
    order = np.argsort(stretches["key"])
    group_starts = run_starts(stretches["key"][order])
    doc_ids = stretches["doc_id"][order]
    is_shared = np.minimum.reduceat(doc_ids, group_starts) != np.maximum.reduceat(
        doc_ids, group_starts
    )
    return stretches.take(
        order[np.repeat(is_shared, np.diff(group_starts, append=len(order)))]
    )


def _emit_stretches(
    batches: Iterable[pa.RecordBatch],
    layout: _Layout,
    buckets: _BucketPlan,
    n_passes: int,
    this_pass: int,
) -> Iterator[pa.RecordBatch]:
    """Route each stretch to its sort bucket, unless a block-local sort finds a full copy under a smaller id."""
    for batch in batches:
        for block in iter_blocks(batch["content"], SORT_BUCKET_BYTES):
            data, bounds = flatten_bytes(batch["content"][block])
            columns = _split_hot_anchors(data, *layout.stretches(data, bounds), layout)
            in_pass = columns[2] % np.uint64(n_passes) == this_pass
            starts, counts, anchors, offsets, is_hot = (
                column[in_pass] for column in columns
            )
            stretches = _build_stretch_records(
                batch[block], bounds, starts, counts, anchors
            )
            is_duplicate = _is_fully_duplicated(data, starts, stretches, layout)
            yield layout.send_home(stretches[is_duplicate])

            records = np.empty(np.count_nonzero(~is_duplicate), layout.filled_stretch)
            records[list(_STRETCH_DTYPE.names)], records["offset"] = (
                stretches[~is_duplicate],
                offsets[~is_duplicate],
            )
            lengths = counts[~is_duplicate] + layout.window - 1
            records["bytes"] = padded_substrings(
                data, starts[~is_duplicate], lengths, records["bytes"].shape[1]
            )
            anchor_buckets = _hash_to_bucket(anchors[~is_duplicate], buckets.n_final)
            yield _pack_by_bucket(
                records,
                np.where(
                    is_hot[~is_duplicate], buckets.of_crowded(records), anchor_buckets
                ),
            )


def _split_hot_anchors(
    data: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    anchors: np.ndarray,
    offsets: np.ndarray,
    layout: _Layout,
) -> list[np.ndarray]:
    """Split stretches with a hot anchor into single windows, each keyed by a hash of all its bytes and flagged hot."""
    is_hot = layout.is_crowded(anchors)
    hot_starts = concat_ranges(starts[is_hot], counts[is_hot])
    hashes = (
        mix64(_rolling_hashes(data, layout.window)[hot_starts])
        if len(hot_starts)
        else anchors[:0]
    )
    hot_columns = (
        hot_starts,
        np.ones_like(hot_starts),
        hashes,
        np.zeros_like(hashes),
        np.ones(len(hot_starts), bool),
    )
    columns = starts, counts, anchors, offsets, is_hot
    return [
        np.concatenate([old[~is_hot], new]) for old, new in zip(columns, hot_columns)
    ]


def _sort_bucket(
    bucket: int, parts: Iterable[pa.RecordBatch], layout: _Layout, onward: _BucketPlan
) -> pa.RecordBatch:
    """Deduplicate whole stretches by sorting their first suffixes as batches arrive, then sort all remaining suffixes.

    Stretches left in a salted bucket may match a smaller id under another salt, so they are forwarded to the `onward`
    buckets instead.
    """
    distinct = np.empty(0, layout.filled_stretch)
    duplicates = []
    width = distinct["bytes"].shape[1]
    for part in parts:
        distinct = np.concatenate(
            [distinct, _unpack_records([part], layout.filled_stretch)]
        )
        is_duplicate = _is_fully_duplicated(
            distinct["bytes"].ravel(),
            np.arange(len(distinct)) * width,
            distinct,
            layout,
        )
        duplicates.append(
            distinct[list(_SPAN_DTYPE.names)].astype(_SPAN_DTYPE)[is_duplicate]
        )
        distinct = distinct[~is_duplicate]
    if bucket >= onward.n_final:
        return pa.concat_batches(
            [
                layout.send_home(*duplicates),
                _pack_by_bucket(distinct, onward.of_crowded(distinct)),
            ]
        )

    distinct = _filter_shared_anchors(distinct)
    stretch_indices = np.repeat(np.arange(len(distinct)), distinct["count"])
    shifts = concat_ranges(0, distinct["count"])
    windows = (
        distinct[list(_SPAN_DTYPE.names)].astype(_SPAN_DTYPE).take(stretch_indices)
    )
    windows["start"] += shifts
    windows["count"] = 1
    groups = (distinct["key"].astype(np.int64) << 8 | distinct["offset"])[
        stretch_indices
    ] - shifts
    depths = np.full(len(windows), layout.window)
    doc_ids = windows["doc_id"]
    min_ids = min_owner_ids(
        distinct["bytes"].ravel(),
        stretch_indices * width + shifts,
        depths,
        groups,
        doc_ids,
    )
    return layout.send_home(*duplicates, windows[min_ids < doc_ids])


def _is_fully_duplicated(
    data: np.ndarray, starts: np.ndarray, stretches: np.ndarray, layout: _Layout
) -> np.ndarray:
    counts = stretches["count"].astype(np.int64)
    doc_ids = stretches["doc_id"]
    groups = stretches["key"].astype(np.int64) << 8 | counts
    return (
        min_owner_ids(data, starts, counts + layout.window - 1, groups, doc_ids)
        < doc_ids
    )


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = prefix_hashes(data, BASES[0])
    return hashes[length:] - hashes[:-length] * np.uint64(
        pow(BASES[0], length, 1 << 64)
    )


def _build_stretch_records(
    regions: pa.RecordBatch,
    bounds: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    anchors: np.ndarray,
) -> np.ndarray:
    row_indices = np.searchsorted(bounds, starts, "right") - 1
    stretches = np.empty(len(starts), _STRETCH_DTYPE)
    for name in _OWNER_KEYS:
        stretches[name] = regions[name].to_numpy()[row_indices]
    stretches["start"] = (
        starts + (regions["start"].to_numpy() - bounds[:-1])[row_indices]
    )
    stretches["count"], stretches["key"] = counts, anchors >> 32
    return stretches


def _merged(spans: np.ndarray, reach: int) -> np.ndarray:
    """Extend each span by `reach`, then merge overlapping or adjacent spans within each text."""
    spans = spans.take(
        np.lexsort(
            [spans["variant"].astype(np.int64) << 31 | spans["start"], spans["doc_id"]]
        )
    )
    # Shift each text's positions past those of the previous text, so a single running maximum covers all texts.
    text_gaps = np.zeros(len(spans), np.int64)
    text_gaps[run_starts(spans["doc_id"], spans["variant"])] = 1 << 32
    starts = np.cumsum(text_gaps) + spans["start"]
    stops = np.maximum.accumulate(starts + spans["count"] + reach)
    group_starts = np.flatnonzero(starts > np.append(0, stops)[:-1])
    merged = spans.take(group_starts)
    merged["count"] = np.maximum.reduceat(stops, group_starts) - starts[group_starts]
    return merged


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> 4 & np.uint64((1 << 28) - 1)) % np.uint64(n_buckets)).astype(
        np.int64
    )


def _pack_by_bucket(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialise the records into one row per bucket, preserving their order."""
    order = np.argsort(
        np.abs(buckets).astype(np.min_scalar_type(np.abs(buckets).max(initial=0))),
        kind="stable",
    )
    bucket_starts = run_starts(buckets[order])
    packed = to_binary_array(records.take(order), np.append(bucket_starts, len(order)))
    return pa.record_batch(
        {"bucket": buckets[order[bucket_starts]].astype(np.int32), "records": packed}
    )


def _unpack_records(parts: Iterable[pa.RecordBatch], kind: np.dtype) -> np.ndarray:
    return np.concatenate([flatten_bytes(part["records"])[0] for part in parts]).view(
        kind
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, bounds = flatten_bytes(texts.fill_null(b""))
    n_spans = spans.value_lengths().fill_null(0).to_numpy()
    intervals = spans.flatten()
    starts, stops = (
        np.repeat(bounds[:-1], n_spans) + intervals.field(name).to_numpy()
        for name in ("start", "stop")
    )
    split_points = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), [len(data)]]
    )
    kept_bytes, _ = flatten_bytes(
        to_binary_array(data, split_points).take(np.arange(0, len(split_points), 2))
    )
    deduped_texts = to_binary_array(
        kept_bytes, bounds - sizes_to_bounds(stops - starts)[sizes_to_bounds(n_spans)]
    )
    return pc.if_else(texts.is_valid(), deduped_texts, None)
