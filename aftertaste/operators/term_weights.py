"""Vocabularies, term counts and TF-IDF weights. The vocabulary is a DataFrame and has no size limit."""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftertaste.functions.arrays import let
from aftertaste.functions.text import is_ascii, or_empty, terms
from aftertaste.operators.tallies import with_token_counts
from aftertaste.plans.lookup import Lookup
from aftertaste.plans.once import pin_columns
from aftertaste.plans.ranking import with_row_number
from aftertaste.plans.scratch import checkpoint
from aftertaste.plans.sizing import measure_size_bytes, should_use_arrow_batches
from aftertaste.plans.term_index import find_sorted_indices
from aftertaste.plans.tokens import Tokens

TERM_KEYS = "term_keys"
TERM_COUNTS = "term_counts"
TERM_WEIGHTS = "term_weights"

# Maximum vocabulary size to broadcast for vectorization. Above this, rare terms are looked up with a join.
BROADCAST_BYTES = 128 << 20

# Lowercases ASCII letters and maps ASCII non-word characters to spaces.
_TERM_TRANSLATION_TABLE = re.sub(rb"[^\w\x80-\xff]", b" ", bytes(range(256)).lower())


def with_terms(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add each text's distinct `terms` in code point order and their `frequencies`, as input for `Vocabulary`."""
    if not should_use_arrow_batches(rows):
        return with_token_counts(rows, terms(text), "terms", "frequencies")

    @F.arrow_udf("terms array<string>, frequencies array<int>")
    def count_terms_udf(texts: pa.Array) -> pa.Array:
        normalized = [
            data.translate(_TERM_TRANSLATION_TABLE)
            for data in texts.to_numpy(zero_copy_only=False)
        ]
        distinct_terms, counts = (
            Tokens.of(pa.array(normalized, pa.string())).at_least(2).tally()
        )
        list_arrays = distinct_terms.lists(), distinct_terms.lists(
            counts.astype(np.int32)
        )
        return pa.StructArray.from_arrays(list_arrays, ["terms", "frequencies"])

    # Only non-ASCII texts need the regex tokenizer. The translation table leaves their terms unchanged.
    input_text = F.when(is_ascii(text), or_empty(text)).otherwise(
        F.array_join(terms(text), " ")
    )
    counted_df = pin_columns(
        rows.withColumn("_tally", input_text.cast("binary")), "_tally"
    ).withColumn("_tally", count_terms_udf("_tally"))
    return counted_df.withColumns(
        {name: F.col("_tally")[name] for name in ("terms", "frequencies")}
    ).drop("_tally")


@dataclass
class Vocabulary:
    """A TF-IDF vocabulary of `size` terms, stored in `table` as (term, term_index, n_reviews, idf).

    idf is ln((1 + n) / (1 + n_reviews)) + 1. A term's weight is its count times its idf, L2-normalized per review.
    Out-of-vocabulary terms are ignored.
    """

    table: DataFrame
    size: int

    @classmethod
    def learn(
        cls, train_df: DataFrame, frequent_first: bool = False, min_reviews: int = 1
    ) -> "Vocabulary":
        """Fit a vocabulary indexed consecutively from 0, by code point or, if `frequent_first`, by n_reviews desc."""
        # Append one null per review so the same pass also counts the reviews.
        terms_df = train_df.select(
            F.explode(F.array_append("terms", None)).alias("term")
        )
        counts_df = checkpoint(
            terms_df.groupBy("term").agg(F.count("*").alias("n_reviews"))
        )
        in_vocabulary = F.col("term").isNotNull() & (F.col("n_reviews") >= min_reviews)
        size, n_docs = counts_df.agg(
            F.count_if(in_vocabulary), F.coalesce(F.max("n_reviews"), F.lit(0))
        ).first()
        order_by = [F.desc("n_reviews"), "term"] if frequent_first else ["term"]
        indexed_df = with_row_number(
            counts_df.where(in_vocabulary), order_by, "term_index", start=0
        )
        return cls(
            indexed_df.withColumn(
                "idf", F.log((1 + n_docs) / (1 + F.col("n_reviews"))) + 1
            ),
            size,
        )

    def term_rows(
        self, rows: DataFrame, *keep: str, weighted: bool = True
    ) -> DataFrame:
        """Return one (term, frequency, term_index, idf) row per review and term, plus `weight` if `weighted`."""
        columns = {
            "term": "terms",
            "frequency": "frequencies",
            "term_index": "_entries.at",
            "idf": "_entries.idf",
        }
        arrays = [F.col(source).alias(name) for name, source in columns.items()]
        if weighted:
            arrays.append(_tfidf_weights().alias("weight"))
        entries_df = self._look_up(rows.select(*keep, "terms", "frequencies"))
        matched_df = entries_df.select(*keep, F.inline(F.arrays_zip(*arrays))).dropna(
            subset="term_index"
        )
        return matched_df.withColumn("frequency", F.col("frequency").cast("bigint"))

    def vectorize(self, rows: DataFrame) -> DataFrame:
        """Add the parallel arrays `TERM_KEYS`, `TERM_COUNTS` and `TERM_WEIGHTS`, in the terms' code point order."""
        if broadcast_vocab := self._shared:

            @F.arrow_udf(
                f"{TERM_KEYS} array<bigint>, {TERM_COUNTS} array<int>, {TERM_WEIGHTS} array<double>"
            )
            def vectorize_udf(term_lists: pa.Array, frequencies: pa.Array) -> pa.Array:
                return _vectors(term_lists, frequencies, broadcast_vocab.value)

            vectorized_df = pin_columns(rows, "terms", "frequencies").withColumn(
                "_vectors", vectorize_udf("terms", "frequencies")
            )
            arrays = {
                name: F.col("_vectors")[name]
                for name in (TERM_KEYS, TERM_COUNTS, TERM_WEIGHTS)
            }
            return vectorized_df.withColumns(arrays).drop("_vectors")
        counts = F.zip_with(
            "frequencies",
            "_entries",
            lambda count, entry: F.when(entry.isNotNull(), count),
        )
        arrays = {
            TERM_KEYS: F.col("_entries.at"),
            TERM_COUNTS: counts,
            TERM_WEIGHTS: _tfidf_weights(),
        }
        compacted = {name: F.array_compact(array) for name, array in arrays.items()}
        return self._look_up(rows).withColumns(compacted).drop("_entries")

    @property
    def is_broadcast(self) -> bool:
        """Whether the vocabulary is broadcast, so `vectorize` needs no materialization or shuffle."""
        return self._shared is not None

    @cached_property
    def _shared(self) -> Broadcast | None:
        entries_df = self.table.select("term", "term_index", "idf")
        if measure_size_bytes(entries_df) > BROADCAST_BYTES:
            return None
        sorted_table = entries_df.toArrow().sort_by("term")
        return entries_df.sparkSession.sparkContext.broadcast(
            [column.combine_chunks() for column in sorted_table.columns]
        )

    def _look_up(self, rows: DataFrame) -> DataFrame:
        return self._lookup.apply(rows, F.col("terms"), "_entries")

    @cached_property
    def _lookup(self) -> Lookup:
        return Lookup(
            self.table,
            "term",
            F.struct(F.col("term_index").alias("at"), "idf"),
            frequency="n_reviews",
        )


def assemble_features(
    rows: DataFrame, numbers: Column, n_numeric: int, vocabulary: Vocabulary
) -> DataFrame:
    """Add a sparse vector (n_features, feature_indices, feature_values) of `numbers` followed by TF-IDF weights."""
    term_indices = F.transform(TERM_KEYS, lambda index: (index + n_numeric).cast("int"))
    feature_cols = {
        "n_features": F.lit(n_numeric + vocabulary.size).cast("int"),
        "feature_indices": F.concat(
            F.sequence(F.lit(0), F.lit(n_numeric - 1)), term_indices
        ),
        "feature_values": F.concat(numbers, TERM_WEIGHTS),
    }
    return (
        vocabulary.vectorize(rows)
        .withColumns(feature_cols)
        .drop(TERM_KEYS, TERM_COUNTS, TERM_WEIGHTS)
    )


def _vectors(
    term_lists: pa.Array, frequencies: pa.Array, vocabulary: list[pa.Array]
) -> pa.Array:
    """Compute a batch's term indices, counts and weights from the vocabulary's sorted terms, indices and idf."""
    sorted_terms, indices, idf = vocabulary
    positions = find_sorted_indices(sorted_terms, term_lists.flatten())
    in_vocabulary = positions >= 0
    row_indices = np.repeat(
        np.arange(len(term_lists)), term_lists.value_lengths().fill_null(0).to_numpy()
    )[in_vocabulary]
    positions = positions[in_vocabulary]
    counts = frequencies.flatten().to_numpy()[in_vocabulary].astype(np.int32)
    tfidf = counts * idf.to_numpy()[positions]
    arrays = (
        indices.to_numpy()[positions],
        counts,
        tfidf / np.sqrt(np.bincount(row_indices, tfidf * tfidf))[row_indices],
    )
    offsets = np.searchsorted(row_indices, np.arange(len(term_lists) + 1)).astype(
        np.int32
    )
    list_arrays = [
        pa.ListArray.from_arrays(offsets, array, mask=term_lists.is_null())
        for array in arrays
    ]
    return pa.StructArray.from_arrays(
        list_arrays, [TERM_KEYS, TERM_COUNTS, TERM_WEIGHTS]
    )


def _tfidf_weights() -> Column:
    """Return the L2-normalized TF-IDF weights of the looked-up terms, with null for out-of-vocabulary terms."""

    def l2_normalize(weights: Column) -> Column:
        sum_of_squares = F.aggregate(
            weights,
            F.lit(0.0),
            lambda acc, weight: F.coalesce(acc + weight * weight, acc),
        )
        return let(
            F.sqrt(sum_of_squares),
            lambda norm: F.transform(weights, lambda weight: weight / norm),
        )

    return let(
        F.zip_with(
            "frequencies", "_entries", lambda count, entry: count * entry["idf"]
        ),
        l2_normalize,
    )
