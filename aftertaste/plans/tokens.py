"""Dictionary-encoded tokens for an Arrow batch of texts, so a task processes each distinct token only once."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# This byte never occurs in valid UTF-8, so it can delimit texts that are concatenated and transformed as one string.
SEPARATOR = b"\xff"


@dataclass(frozen=True)
class Tokens:
    """The tokens of `height` texts, in order. Each token has a row index in `rows` and a `strings` index in `codes`."""

    height: int
    rows: np.ndarray
    codes: np.ndarray
    strings: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize `texts` on ASCII whitespace. Null texts produce no tokens."""
        token_lists = pc.ascii_split_whitespace(texts)
        encoded = token_lists.flatten().dictionary_encode()
        row_indices = np.repeat(
            np.arange(len(texts)), token_lists.value_lengths().fill_null(0).to_numpy()
        )
        return cls(
            len(texts), row_indices, encoded.indices.to_numpy(), encoded.dictionary
        ).at_least(1)

    def rewritten(self, strings: pa.Array) -> "Tokens":
        return replace(self, strings=strings)

    def at_least(self, min_length: int) -> "Tokens":
        """Keep tokens with at least `min_length` code points. Their codes and `strings` are unchanged."""
        mask = (pc.utf8_length(self.strings).to_numpy() >= min_length)[self.codes]
        return replace(self, rows=self.rows[mask], codes=self.codes[mask])

    def per_row(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum the per-token `values` in each row, from left to right. Defaults to counting the tokens."""
        return np.bincount(self.rows, values, minlength=self.height)

    def lists(self, values: np.ndarray | None = None) -> pa.Array:
        """Group the per-token `values` into one list per row. Defaults to the token strings."""
        offsets = np.append(0, np.cumsum(self.per_row())).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, self.strings.take(self.codes) if values is None else values
        )

    def tally(self) -> tuple["Tokens", np.ndarray]:
        """Return each row's distinct tokens in code point order, and their counts. `strings` must be unique."""
        sort_indices = pc.array_sort_indices(self.strings).to_numpy()
        pairs, counts = np.unique(
            self.rows * len(sort_indices) + np.argsort(sort_indices)[self.codes],
            return_counts=True,
        )
        return (
            Tokens(
                self.height,
                *np.divmod(pairs, max(len(sort_indices), 1)),
                self.strings.take(sort_indices)
            ),
            counts,
        )
