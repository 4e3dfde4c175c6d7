"""Precompute exact token counts for every prefix of a text, so later queries do not need the tokenizer.

A prefix table is delta-encoded, with one signed byte per character: the change in token count when that character is
appended. Deltas can be negative, as when "th" and "e" merge into "the", so the first prefix to reach a token budget is
not necessarily the longest one within it.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from aftertaste.llm.arrays import (
    StringCache,
    iter_blocks,
    character_bounds,
    to_binary_array,
    flatten_bytes,
)
from aftertaste.llm.frames import text_or_empty
from aftertaste.llm.segments import join_segments, translate
from aftertaste.llm.vocabulary import broadcast_tokenizer

# Pre-tokenization pattern that byte-level BPE uses to split text into words before applying merges.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
# Below this code point, all Unicode versions agree on which characters are letters or numbers.
STABLE_CHAR_LIMIT = "\u0370"

_ID_BITS = 24
_MAX_CACHED_PAIRS = 1 << 19


def with_prefix_table(
    documents: DataFrame,
    text: str = "text",
    output_col: str = "prefix_table",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Add a column with the prefix table of each full text, without a shuffle.

    All rows are kept, including duplicates. Null and empty texts get an empty table (0 tokens). A special token's
    string counts as a single token. An existing `output_col` is overwritten, and other columns are unchanged.
    Long texts are not truncated, and empty input gives empty output.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    @F.arrow_udf("binary")
    def prefix_table(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = StringCache(_PrefixCounter(json.loads(tokenizer.value)).steps)
        return (
            translate(texts[block], cache)
            for texts in batches
            for block in iter_blocks(texts)
        )

    return documents.withColumn(
        output_col, prefix_table(F.make_valid_utf8(text_or_empty(text)))
    )


def tokens_in_prefix(table: Column | str, n_chars: Column) -> Column:
    """Count the tokens in the first `n_chars` characters of a text, or in the full text if `n_chars` is null."""

    @F.arrow_udf("long")
    def count_tokens(tables: pa.Array, lengths: pa.Array) -> pa.Array:
        stops = (
            None if length is None else max(length, 0) for length in lengths.to_pylist()
        )
        return pa.array(
            [
                deltas[:stop].sum()
                for deltas, stop in zip(_iter_prefix_tables(tables), stops)
            ],
            pa.int64(),
        )

    return count_tokens(table, n_chars)


def fit_budget(table: Column | str, budget: int) -> Column:
    """Find the longest prefix of a text with at most `budget` tokens.

    Returns a struct of the full text's `n_tokens` and the prefix's length as `fit_chars` and `fit_tokens`.
    """
    if budget < 0:
        raise ValueError("A budget cannot be negative")

    def fit_batch(tables: pa.Array) -> pa.Array:
        results = np.zeros((3, len(tables)), np.int64)
        for row, deltas in enumerate(_iter_prefix_tables(tables)):
            counts = np.zeros(len(deltas) + 1, np.int32)
            np.cumsum(deltas, dtype=np.int32, out=counts[1:])
            prefix_length = np.flatnonzero(counts <= budget)[-1]
            results[:, row] = counts[-1], prefix_length, counts[prefix_length]
        return pa.StructArray.from_arrays(
            list(results), ["n_tokens", "fit_chars", "fit_tokens"]
        )

    # Use an iterator UDF, like the one that builds the tables, so Spark can run both in one Python worker.
    @F.arrow_udf("n_tokens long, fit_chars long, fit_tokens long")
    def fit_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(fit_batch, batches)

    return fit_batches(table)


def _iter_prefix_tables(tables: pa.Array) -> Iterator[np.ndarray]:
    data, bounds = flatten_bytes(tables)
    return (
        data[start:stop].view(np.int8) for start, stop in zip(bounds[:-1], bounds[1:])
    )


class _MergeLookup(dict):
    """Cache that maps a prefix's last token and the next token to the token the latter merges into, or 0 if none.

    As BPE merges are applied, the prefix ends first in its last byte and then in successively longer tokens, each the
    right half of the next. The next token merges with the first of these for which that merge ranks ahead of the one
    that would otherwise consume it.
    """

    def __init__(self, model: dict):
        vocab = model["vocab"]
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges, self._origins = {}, {}
        for rank, (left, right) in enumerate(merge_pairs):
            self._merges[vocab[left] << _ID_BITS | vocab[right]] = vocab[left + right]
            self._origins[vocab[left + right]] = rank, vocab[right]

    def __missing__(self, pair: int) -> int:
        last_token, next_token = divmod(pair, 1 << _ID_BITS)
        rank_limit, result = len(self._merges), 0
        while last_token is not None:
            merged = self._merges.get(last_token << _ID_BITS | next_token)
            if merged and self._origins[merged][0] < rank_limit:
                result = merged
            rank_limit, last_token = self._origins.get(last_token, (None, None))
        if len(self) > _MAX_CACHED_PAIRS:
            self.clear()
        self[pair] = result
        return result


class _PrefixCounter:
    """Count the tokens in every prefix by dynamic programming.

    Dropping the last token from a prefix's encoding gives the encoding of a shorter prefix.
    """

    def __init__(self, tokenizer: dict):
        vocab = tokenizer["model"]["vocab"]
        # In the vocabulary, printable bytes map to themselves and the rest map to code points from 256 upwards.
        remapped = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        self._byte_ids = [
            vocab[chr(256 + remapped.index(byte) if byte in remapped else byte)]
            for byte in range(256)
        ]
        self._sizes = {token_id: len(token) for token, token_id in vocab.items()}
        self._absorptions = _MergeLookup(tokenizer["model"])
        self._pattern = regex.compile(WORD_PATTERN)
        self._splitter = ByteLevel(add_prefix_space=False)
        special_tokens = sorted(
            (token["content"] for token in tokenizer["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._split_specials = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        ).split

    def steps(self, segments: pa.Array) -> pa.Array:
        """Return the prefix table of each segment."""
        counts = [0]
        for text in join_segments(segments):
            *parts, tail = self._split_specials(text)
            for plain_text, special_token in zip(parts[::2], parts[1::2]):
                self._extend(counts, plain_text + special_token)
                counts[-1] = counts[-1 - len(special_token.encode())] + 1
            self._extend(counts, tail)
        data, bounds = flatten_bytes(segments)
        char_bounds = character_bounds(data)
        return to_binary_array(
            np.diff(np.array(counts)[char_bounds]).astype(np.int8),
            np.searchsorted(char_bounds, bounds),
        )

    def _words(self, text: str) -> list[str]:
        """Split `text` into words, using the regex where it is safe to do so.

        The library's pre-tokenizer is much slower, but the result for newer characters depends on its Unicode version.
        """
        if text.isascii() or max(text) < STABLE_CHAR_LIMIT:
            return self._pattern.findall(text)
        return [
            text[start:stop]
            for _, (start, stop) in self._splitter.pre_tokenize_str(text)
        ]

    def _extend(self, counts: list[int], text: str) -> None:
        """Append the running token count after each byte of `text`, treating special tokens as plain text."""
        prev_word, overrides = "", {}
        for word in self._words(text):
            word_start = len(counts)
            self._extend_by_word(counts, word)
            # A prefix splits differently from the full text if it ends inside a contraction or a run of whitespace.
            if word in LONG_CONTRACTIONS:
                overrides[word_start + 1] = counts[word_start] + 1
            elif prev_word.isspace() and len(self._words(prev_word + word[0])) == 1:
                whitespace_counts = [counts[word_start - 1 - len(prev_word.encode())]]
                self._extend_by_word(whitespace_counts, prev_word + word[0])
                overrides[word_start - 1 + len(word[0].encode())] = whitespace_counts[
                    -1
                ]
            prev_word = word
        for index, count in overrides.items():
            counts[index] = count

    def _extend_by_word(self, counts: list[int], word: str) -> None:
        merge_lookup = self._absorptions
        sizes = self._sizes
        byte_ids = self._byte_ids
        offset, last_tokens = len(counts) - 1, [0]
        for stop, byte in enumerate(word.encode(), 1):
            token, start = byte_ids[byte], stop - 1
            while start and (merged := merge_lookup[last_tokens[start] | token]):
                token, start = merged, stop - sizes[merged]
            last_tokens.append(token << _ID_BITS)
            counts.append(counts[offset + start] + 1)
