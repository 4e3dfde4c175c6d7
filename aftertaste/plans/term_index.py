"""Binary search over a sorted Arrow string array, which uses far less memory per task than a dict."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def find_sorted_indices(sorted_terms: pa.Array, query_terms: pa.Array) -> np.ndarray:
    """Return each query term's index in `sorted_terms`, or -1 if absent. `sorted_terms` must be unique and ascending."""
    if not len(sorted_terms):
        return np.full(len(query_terms), -1)
    encoded = query_terms.dictionary_encode(null_encoding="encode")
    unique_terms = encoded.dictionary
    indices = np.zeros(len(unique_terms), np.int64)
    span = len(sorted_terms)
    while span > 1:
        half = span // 2
        indices += half * np.asarray(
            pc.less_equal(sorted_terms.take(indices + half), unique_terms).fill_null(
                False
            )
        )
        span -= half
    found = np.asarray(
        pc.equal(sorted_terms.take(indices), unique_terms).fill_null(False)
    )
    return np.where(found, indices, -1)[encoded.indices.to_numpy()]
