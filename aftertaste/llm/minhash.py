"""SuperMinHash signatures of word shingles (Ertl, 2017)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from aftertaste.llm.arrays import (
    StringCache,
    iter_blocks,
    sizes_to_bounds,
    to_binary_array,
    concat_ranges,
    mix64,
)

SIGNATURE_SCHEMA = "doc_id long, text_hash long, n_bytes long, n_shingles long, fingerprint binary, signature binary"
SLOT_DTYPE = np.dtype("<u2")

# Odd constant used as the state increment of a SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_SLOT = np.iinfo(np.uint64).max


def shingle_set(text: bytes, n_words: int) -> set[tuple[bytes, ...]]:
    """Return the set of `n_words`-word shingles, with ASCII letters lower-cased.

    A text with fewer words gives a single shingle, and a text with no words gives an empty set.
    """
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(n_words, len(words))))))


def sign(
    batches: Iterable[pa.RecordBatch], n_words: int, n_slots: int
) -> Iterator[pa.RecordBatch]:
    """Compute the `SIGNATURE_SCHEMA` columns for each text. Equal shingle sets have equal 128-bit fingerprints."""
    word_hash_cache = StringCache(_hash_words)
    for batch in batches:
        for block in iter_blocks(batch["text"]):
            rows = batch[block]
            shingle_sets = _hashed_shingles(rows["text"], word_hash_cache, n_words)
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            signatures = super_minhash(np.concatenate(shingle_sets), sizes, n_slots)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "text_hash": rows["text_hash"],
                    "n_bytes": pc.binary_length(rows["text"]).cast(pa.int64()),
                    "n_shingles": sizes,
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "signature": to_binary_array(
                        signatures.ravel(), np.arange(len(rows) + 1) * n_slots
                    ),
                }
            )


def list_shingles(
    batches: Iterable[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of `doc_id` and `shingles`, the document's distinct shingle hashes."""
    word_hash_cache = StringCache(_hash_words)
    for batch in batches:
        for block in iter_blocks(batch["text"]):
            sets = _hashed_shingles(
                batch["text"][block].view(pa.string()), word_hash_cache, n_words
            )
            lists = pa.ListArray.from_arrays(
                sizes_to_bounds(list(map(len, sets))),
                np.concatenate(sets).view(np.int64),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"][block], "shingles": lists})


def super_minhash(elements: np.ndarray, sizes: np.ndarray, n_slots: int) -> np.ndarray:
    """Compute one signature per set, given the sets' concatenated 64-bit `elements` and their `sizes`.

    Each element seeds its own permutation of the slots and generates a candidate value in [j, j + 1) for the j-th
    slot. Because every element uses each rank once, the slots are negatively correlated, which reduces variance. A set
    terminates early once all its slots are filled, since later candidates cannot be smaller. Values are truncated to
    their low 16 bits.
    """
    min_values = np.full((len(sizes), n_slots), _EMPTY_SLOT)
    active = np.flatnonzero(sizes)
    states = elements
    swaps = np.empty((0, len(elements)), np.min_scalar_type(n_slots))
    for rank in range(n_slots):
        states = states + _GOLDEN_GAMMA
        random_bits = mix64(states)
        swap = (rank + ((random_bits >> 40) * np.uint64(n_slots - rank) >> 24)).astype(
            swaps.dtype
        )
        # Undo the earlier Fisher-Yates swaps to find which slot is now at the sampled index.
        slots = swap.copy()
        for prev_rank in reversed(range(rank)):
            np.putmask(slots, slots == swaps[prev_rank], prev_rank)
        candidates = np.uint64(rank << 40) | (random_bits & np.uint64((1 << 40) - 1))
        np.minimum.at(
            min_values.ravel(),
            np.repeat(active * n_slots, sizes[active]) + slots,
            candidates,
        )
        unfilled = min_values[active].max(axis=1, initial=0) == _EMPTY_SLOT
        if not unfilled.any():
            break
        remaining = np.flatnonzero(np.repeat(unfilled, sizes[active]))
        active = active[unfilled]
        states = states[remaining]
        swaps = np.vstack([swaps, swap]).take(remaining, axis=1)
    return min_values.astype(SLOT_DTYPE)


def _hash_words(words: pa.Array) -> pa.Array:
    return pa.array(
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
    )


def _hashed_shingles(
    texts: pa.Array, word_hash_cache: StringCache, n_words: int
) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `shingle_set`."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.ascii_lower(trimmed))
    word_hashes, indices = word_hash_cache.look_up(words.flatten())
    lengths = words.value_lengths().to_numpy()
    # Zero-pad each text so that its shingles do not extend into the next text.
    offsets = sizes_to_bounds(lengths + n_words - 1)
    padded = np.zeros(offsets[-1] + n_words, np.uint64)
    padded[concat_ranges(offsets[:-1], lengths)] = word_hashes.take(indices).to_numpy()
    hashes = padded[:-n_words]
    for shift in range(1, n_words):
        hashes = hashes * _GOLDEN_GAMMA + padded[shift : shift - n_words]
    counts = np.where(
        pc.binary_length(trimmed).to_numpy() > 0,
        np.maximum(lengths - n_words + 1, 1),
        0,
    )
    sorted_hashes = (
        np.sort(hashes[start : start + count])
        for start, count in zip(offsets.tolist(), counts.tolist())
    )
    return [
        np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
        for values in sorted_hashes
    ]
