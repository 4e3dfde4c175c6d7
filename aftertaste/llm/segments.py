"""Split texts into segments, each a run of whitespace plus the characters up to the next run.

Words and byte-level BPE tokens never cross a segment boundary, so expensive work runs once per distinct segment.
"""

import numpy as np
import pyarrow as pa

from aftertaste.llm.arrays import StringCache, to_binary_array, flatten_bytes

# Second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_SEGMENTS_PER_CHUNK = 64


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all segments and the offsets of each text in that array."""
    data, text_bounds = flatten_bytes(texts)
    split_mask = _safe_split_mask(data)
    split_mask[text_bounds] = True
    bounds = np.flatnonzero(split_mask)
    return to_binary_array(data, bounds), np.searchsorted(bounds, text_bounds)


def join_segments(segments: pa.Array) -> list[str]:
    """Concatenate segments into fewer strings, joining only where splitting would restore the boundary."""
    data, bounds = flatten_bytes(segments)
    is_chunk_boundary = ~_safe_split_mask(data)[bounds]
    is_chunk_boundary[::_SEGMENTS_PER_CHUNK] = True
    return (
        to_binary_array(data, bounds[is_chunk_boundary]).cast(pa.string()).to_pylist()
    )


def translate(texts: pa.Array, cache: StringCache) -> pa.Array:
    """Replace each segment of every text with the bytes that `cache` maps it to."""
    segments, text_bounds = split_segments(texts)
    values, indices = cache.look_up(segments)
    data, bounds = flatten_bytes(values.take(indices))
    return to_binary_array(data, bounds[text_bounds])


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to `len(data)`, true where ASCII whitespace follows definite non-whitespace."""
    is_space = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_space[1:] & ~is_space[:-1]
    multibyte_indices = np.flatnonzero(split_mask[2:-1] & (data[1:-1] >= 0x80))
    split_mask[
        multibyte_indices[np.isin(data[multibyte_indices], _WIDE_SPACE_BYTES)] + 2
    ] = False
    return split_mask
