"""Array utilities for processing text within a task: flat byte buffers, bounded blocks and per-value caching."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 2 << 20
MAX_CACHE_BYTES = 16 << 20

# Spans up to this size use a vectorised hash, eight bytes per step. Longer spans are hashed one at a time.
_SHORT_SPAN_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their bounds: each start offset, then the final end offset."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array with one value for the items between each pair of consecutive bounds."""
    offsets = pa.array(bounds * items.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, offsets, pa.py_buffer(items.view(np.uint8))],
    )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def character_bounds(data: np.ndarray) -> np.ndarray:
    """Return the start offset of each UTF-8 character, followed by the final end offset."""
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on all 64 input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span defined by `starts` and `sizes`."""
    words = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    seeds = mix64(np.arange(1, _SHORT_SPAN_BYTES + 2, dtype=np.uint64)).take(
        sizes, mode="clip"
    )
    hashes = mix64(seeds ^ words[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip"))
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        next_words = words[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            sizes[pending] - offset, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ next_words)
        pending = pending[sizes[pending] > offset + 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] :][: sizes[span]])
    return hashes


def iter_blocks(texts: pa.Array, n_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most `n_bytes`, excluding the last row of each slice.

    Freed memory is released to the OS between blocks, since reused workers would otherwise retain their peak usage.
    """
    starts = run_starts(
        sizes_to_bounds(pc.binary_length(texts).to_numpy())[:-1] // n_bytes
    ).tolist()
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        yield slice(start, stop)
        _release_freed_memory()


def _release_freed_memory() -> None:
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


class StringCache:
    """Caches one computed value per distinct string. When full, evicts the newer half, whose keys tend to be rarer."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._keys = pa.array([], pa.binary())
        self._values = compute(self._keys)

    def look_up(self, keys: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return all cached values and each key's index into them, computing any that are missing."""
        n_cached = len(self._keys) // (
            2 if self._keys.nbytes + self._values.nbytes > MAX_CACHE_BYTES else 1
        )
        encoded = pa.concat_arrays(
            [self._keys[:n_cached], keys.cast(pa.binary())]
        ).dictionary_encode()
        self._keys = encoded.dictionary
        _release_freed_memory()
        self._values = pa.concat_arrays(
            [self._values[:n_cached], self._compute(self._keys[n_cached:])]
        )
        return self._values, encoded.indices[n_cached:]
