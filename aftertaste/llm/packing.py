"""Pack tokenised documents into fixed-size context windows using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, which has at most `capacity`
entries regardless of corpus size. Each piece is then assigned a slot by its rank among pieces of the same length.

Some length distributions leave a lot of slack however they are packed. In that case the emptiest windows are evicted,
and their pieces are split to fill the largest gaps in the remaining windows. This is also planned on the histogram.
"""

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aftertaste.llm.arrays import (
    StringCache,
    iter_blocks,
    sizes_to_bounds,
    to_binary_array,
    flatten_bytes,
    concat_ranges,
)
from aftertaste.llm.frames import (
    skew_aware_join,
    materialise,
    filter_by_keys,
    text_or_empty,
)
from aftertaste.llm.segments import join_segments, translate
from aftertaste.llm.vocabulary import broadcast_tokenizer
from aftertaste.plans.joins import SideTable
from aftertaste.plans.ranking import with_row_number

DEFAULT_CAPACITY = 1024
MAX_PADDING = 0.01
TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNKS_PER_BATCH = 32
_PIECE_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "ids")


class _PieceRun(NamedTuple):
    """A run of equal-length pieces with consecutive ranks."""

    slot_length: int
    first_rank: int
    end_rank: int


class _Lane(NamedTuple):
    """A range of `width` token positions at the same offset in consecutive windows, holding `room` tokens in total."""

    first_sequence: int
    first_offset: int
    width: int
    room: int


def cut_pieces(
    documents: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    end_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenise each text in full, append `end_id`, and split only the documents that exceed `capacity` tokens.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `ids` (packed little-endian uint32). A null or empty text
    yields only `end_id`. Every row is processed, including duplicates and null ids. Other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = StringCache(_SegmentEncoder(tokenizer.value))
        for batch in batches:
            for block in iter_blocks(batch["text"]):
                yield _build_piece_batch(
                    batch["doc_id"][block],
                    translate(batch["text"][block], cache),
                    capacity,
                    end_id,
                )

    texts_df = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.make_valid_utf8(text_or_empty(text)).alias("text"),
    )
    return texts_df.mapInArrow(
        tokenise, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence, both contiguous from 0.

    Pieces are split only while the padding ratio exceeds `max_padding` and splitting can save a window. Each fragment
    of a split piece is a row with its own `start` and `length`, and its own `ids` if that column is present.

    `pieces_df` requires `doc_id`, `start` and a `length` from 1 to `capacity`. Other columns are passed through, and
    existing columns with the output names are overwritten. Pieces of equal length are assigned slots in order of a hash
    of `doc_id` and `start`. Duplicate rows each get a slot. Empty input returns an empty DataFrame.
    """
    keyed_df = materialise(
        pieces_df.select(
            "length",
            F.xxhash64("doc_id", "start").alias("draw"),
            F.struct("*").alias("piece"),
        )
    )
    histogram = dict(keyed_df.groupBy("length").count().limit(capacity + 1).collect())
    if not histogram.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"Pieces must have 1 to {capacity} tokens")
    patterns, evicted_counts = _evict_emptiest_windows(
        fill_windows(histogram, capacity), capacity, max_padding
    )
    slots_df = pieces_df.sparkSession.createDataFrame(
        _assign_slots(patterns, evicted_counts, capacity)
    )
    ranked_df = with_row_number(keyed_df, ["draw"], "rank", within=["length"], start=0)

    # `at` is the piece's token offset in its lane. Each window it overlaps gets the fragment from `low` to `high`.
    fragments_df = (
        ranked_df.join(
            F.broadcast(slots_df),
            F.expr("length = slot_length AND rank >= first_rank AND rank < end_rank"),
        )
        .withColumn("at", F.expr("shift + (rank - first_rank) * length"))
        .where("at + length > 0 AND at < room")
        .selectExpr(
            "*",
            "explode(sequence(greatest(at, 0) div width, (least(at + length, room) - 1) div width)) turn",
        )
        .selectExpr(
            "*",
            "greatest(at, turn * width) AS low",
            "least(at + length, (turn + 1) * width) AS high",
        )
    )
    piece = (
        F.col("piece")
        .withField("start", F.expr("piece.start + low - at"))
        .withField("length", F.expr("high - low"))
        .withField("sequence_id", F.expr("first_sequence + turn"))
        .withField("offset", F.expr("first_offset + low - turn * width"))
    )
    if "ids" in pieces_df.columns:
        piece = piece.withField(
            "ids",
            slice_ids(F.col("piece.ids"), F.expr("low - at"), F.expr("high - low")),
        )
    return fragments_df.select(piece.alias("piece")).select("piece.*")


def packing_manifest(
    documents: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    doc_id: str = "doc_id",
    **tokenise_kwargs: str | int,
) -> DataFrame:
    """Return each piece's placement from `cut_pieces` and `pack_pieces`, with an `ids_crc32` checksum instead of `ids`.

    To avoid storing or shuffling tokens, documents with a split piece are tokenised a second time.
    """
    tokenise = partial(cut_pieces, capacity=capacity, doc_id=doc_id, **tokenise_kwargs)
    piece_key = F.struct(
        "doc_id", "start", "length", F.crc32("ids").alias("crc32")
    ).alias("whole")
    packed_df = pack_pieces(
        tokenise(documents).select(
            "doc_id", "start", "length", "doc_tokens", piece_key
        ),
        capacity,
    )
    is_split = F.col("length") < F.col("whole.length")
    manifest_df = packed_df.where(~is_split).withColumn(
        "ids_crc32", F.col("whole.crc32")
    )
    fragments_df = packed_df.where(is_split)
    if not fragments_df.isEmpty():
        split_doc_keys = SideTable(
            fragments_df.select(F.struct("doc_id").alias("key")).distinct()
        )
        keyed_df = documents.select(
            F.struct(F.col(doc_id).cast("long").alias("doc_id")).alias("key"),
            F.struct("*"),
        )
        retokenised_df = tokenise(
            filter_by_keys(
                keyed_df.toDF("key", "row"), split_doc_keys, "left_semi"
            ).select("row.*")
        )
        originals_df = materialise(
            retokenised_df.select(piece_key, "ids")
            .groupBy("whole")
            .agg(F.first("ids"), F.count("*"))
        )
        joined_df = skew_aware_join(
            fragments_df,
            originals_df.toDF("whole", "ids", "n"),
            "whole",
            "n",
            spread_by=["sequence_id"],
        )
        fragment_ids = slice_ids(
            F.col("ids"), F.col("start") - F.col("whole.start"), F.col("length")
        )
        manifest_df = manifest_df.union(
            joined_df.select(*fragments_df.columns, F.crc32(fragment_ids))
        )
    return manifest_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def slice_ids(ids: Column, offset: Column, length: Column) -> Column:
    return F.substring(
        ids,
        (offset * TOKEN_ID_DTYPE.itemsize + 1).cast("int"),
        (length * TOKEN_ID_DTYPE.itemsize).cast("int"),
    )


def assemble_sequences(
    packed_df: DataFrame, capacity: int = DEFAULT_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per window with `sequence_id`, `n_tokens`, the `offsets` and `doc_ids` of its pieces, and `ids`.

    `ids` is padded to `capacity` unless the token count is already a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    windows_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("all")
    )
    ids = F.aggregate(
        "all.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded_ids = F.rpad(
        ids,
        padded_length * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    offsets = F.col("all.offset").alias("offsets")
    doc_ids = F.col("all.doc_id").alias("doc_ids")
    return windows_df.select(
        "sequence_id", "n_tokens", offsets, doc_ids, padded_ids.alias("ids")
    )


def fill_windows(
    histogram: dict[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (length pattern, window count) pairs that together use every piece exactly once.

    Each pattern is repeated until one of its lengths runs out, so the bound on the number of patterns depends only on
    `capacity`.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        pattern = _min_slack_pattern(remaining, capacity)
        n_windows = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= n_windows * count
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_windows


def _min_slack_pattern(remaining: dict[int, int], capacity: int) -> Counter:
    """Return the pattern that includes the longest piece and leaves the least slack. Ties favour longer pieces."""
    longest = next(iter(remaining))
    free_space = capacity - longest
    subset_sums = 1
    mask = (2 << free_space) - 1
    dp_states = []
    for length in takewhile(lambda length: length <= free_space, reversed(remaining)):
        available = min(remaining[length] - (length == longest), free_space // length)
        dp_states.append((length, available, subset_sums))
        for _ in range(available):
            subset_sums |= subset_sums << length & mask
    pattern = Counter([longest])
    target_sum = subset_sums.bit_length() - 1
    for length, available, shorter_sums in reversed(dp_states):
        count = min(available, target_sum // length)
        while not shorter_sums >> (target_sum - count * length) & 1:
            count -= 1
        if count:
            pattern[length] += count
            target_sum -= count * length
    return pattern


def _evict_emptiest_windows(
    patterns: Iterable[tuple[Counter, int]], capacity: int, max_padding: float
) -> tuple[list[tuple[Counter, int]], Counter]:
    """Return the retained patterns, emptiest first, and the length histogram of the pieces from evicted windows."""
    patterns = sorted(patterns, key=lambda entry: sum(entry[0].elements()))
    ideal_windows = (
        sum(sum(pattern.elements()) * n_windows for pattern, n_windows in patterns)
        / capacity
    )
    max_windows = max(
        math.ceil(ideal_windows), math.floor(ideal_windows / (1 - max_padding))
    )
    n_excess = max(sum(n_windows for _, n_windows in patterns) - max_windows, 0)
    retained = []
    evicted_counts = Counter()
    for pattern, n_windows in patterns:
        n_evicted = min(n_windows, n_excess)
        n_excess -= n_evicted
        evicted_counts += Counter(
            {length: count * n_evicted for length, count in pattern.items()}
        )
        if n_evicted < n_windows:
            retained.append((pattern, n_windows - n_evicted))
    return retained, evicted_counts


def _assign_slots(
    patterns: Iterable[tuple[Counter, int]], evicted_counts: Counter, capacity: int
) -> pa.Table:
    """Build the lookup table from runs to lanes. `shift` is the run's token offset from the start of the lane."""
    slots = []
    gaps = []
    next_rank = Counter()
    sequence_id = 0

    def allocate_run(length: int, count: int) -> _PieceRun:
        next_rank[length] += count
        return _PieceRun(length, next_rank[length] - count, next_rank[length])

    for pattern, n_windows in patterns:
        offset = 0
        for length, n_per_window in pattern.items():
            width = length * n_per_window
            slots.append(
                (
                    *allocate_run(length, n_windows * n_per_window),
                    *_Lane(sequence_id, offset, width, n_windows * width),
                    0,
                )
            )
            offset += width
        gaps.append(
            _Lane(
                sequence_id, offset, capacity - offset, n_windows * (capacity - offset)
            )
        )
        sequence_id += n_windows
    slots += _match_runs_to_gaps(
        [allocate_run(length, count) for length, count in evicted_counts.items()],
        iter(gaps),
    )
    column_names = [*_PieceRun._fields, *_Lane._fields, "shift"]
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(column_names)).T), column_names
    )


def _match_runs_to_gaps(
    runs: list[_PieceRun], gaps: Iterator[_Lane]
) -> Iterator[tuple[int, ...]]:
    """Treat the runs and the gaps as two sequences of adjacent token intervals, and yield each overlapping pair."""
    cursor = gap_end = 0
    for run in runs:
        run_start = cursor
        run_end = cursor + (run.end_rank - run.first_rank) * run.slot_length
        while cursor < run_end:
            if cursor == gap_end:
                gap = next(gaps)
                gap_end += gap.room
            yield *run, *gap, run_start - (gap_end - gap.room)
            cursor = min(run_end, gap_end)


class _SegmentEncoder:
    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def __call__(self, segments: pa.Array) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        encodings = chain.from_iterable(
            map(encode, batched(join_segments(segments), _CHUNKS_PER_BATCH))
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )
        return to_binary_array(
            ids,
            np.searchsorted(
                sizes_to_bounds(self._token_bytes[ids]), flatten_bytes(segments)[1]
            ),
        )


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.Array, capacity: int, end_id: int
) -> pa.RecordBatch:
    data, byte_bounds = flatten_bytes(encoded)
    ids = np.insert(
        data.view(TOKEN_ID_DTYPE), byte_bounds[1:] // TOKEN_ID_DTYPE.itemsize, end_id
    )
    doc_tokens = np.diff(byte_bounds) // TOKEN_ID_DTYPE.itemsize + 1
    n_pieces = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(doc_ids)), n_pieces)
    starts = concat_ranges(0, n_pieces) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    columns = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        doc_tokens[doc_indices],
        to_binary_array(ids, sizes_to_bounds(lengths)),
    ]
    return pa.record_batch(columns, _PIECE_COLUMNS)
