"""Int8 scalar quantisation of vector directions, with bounds on the resulting cosine similarity error."""

import numpy as np
import pyarrow as pa

from aftertaste.llm.arrays import sizes_to_bounds, to_binary_array, flatten_bytes

# Allows for float32 rounding in similarities computed from codes.
_FLOAT_TOLERANCE = 1e-4


def encode(vectors: pa.Array) -> pa.Array:
    """Scale each vector to a maximum magnitude of 127 and round. Vectors must be non-empty, non-zero and finite."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    lengths = vectors.value_lengths().to_numpy()
    bounds = sizes_to_bounds(lengths)
    max_abs = np.maximum.reduceat(np.abs(values), bounds[:-1])
    return to_binary_array(
        np.rint(values / np.repeat(max_abs, lengths) * 127).astype(np.int8), bounds
    )


def decode(codes: pa.Array) -> np.ndarray:
    """Decode equal-length codes into unit vectors."""
    matrix = _as_matrix(codes)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def uncertainty_range(codes: pa.Array, threshold: float) -> tuple[float, float]:
    """Return the range of code similarities that are inconclusive for the cosine similarity `threshold`.

    Below this range the original vectors are guaranteed to miss the threshold, and above it to meet it.
    Rounding changes each component by at most 0.5, which bounds the angle between a vector and its code.
    """
    matrix = _as_matrix(codes)
    angle_error = np.arcsin(
        min(np.sqrt(matrix.shape[1]) / 2 / np.linalg.norm(matrix, axis=1).min(), 1)
    )
    low, high = np.cos(
        np.clip(np.arccos(threshold) + [2 * angle_error, -2 * angle_error], 0, np.pi)
    ).tolist()
    return low - _FLOAT_TOLERANCE, high + _FLOAT_TOLERANCE


def _as_matrix(codes: pa.Array) -> np.ndarray:
    return (
        flatten_bytes(codes)[0].view(np.int8).reshape(len(codes), -1).astype(np.float32)
    )
