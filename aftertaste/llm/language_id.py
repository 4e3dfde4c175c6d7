"""Word-based language identification, with backoff to shorter character n-grams for out-of-vocabulary words."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftertaste.llm.arrays import (
    StringCache,
    iter_blocks,
    character_bounds,
    flatten_bytes,
    hash_spans,
    concat_ranges,
    run_starts,
)
from aftertaste.llm.frames import materialise, text_or_empty
from aftertaste.llm.segments import split_segments
from aftertaste.plans.sizing import collect_up_to

UNDETERMINED = "und"

# Backoff order: the whole word first, then character n-grams of decreasing length.
WHOLE_WORD = 0
LEVELS = (WHOLE_WORD, 5, 4, 3, 2, 1)
# A feature not seen in a language is assigned a relative frequency of 10 ** -UNSEEN_PENALTY.
UNSEEN_PENALTY = 7.0

# Size of a scoring block, measured as text bytes times number of languages.
_BLOCK_CELLS = 8 << 20


@dataclass(frozen=True)
class Features:
    """Sparse feature table for one backoff level, in CSR layout.

    `hashes` holds the sorted 64-bit feature hashes, and `bounds` their offsets into `languages` and `gains`.
    A gain is the feature's log frequency in a language minus that of an unseen feature.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, counts: pa.Table) -> "Features":
        counts = counts.sort_by([("feature", "ascending"), ("language", "ascending")])
        hashes, languages, n = (
            counts[name].to_numpy() for name in ("feature", "language", "n")
        )
        gains = np.maximum(
            np.log10(n / np.bincount(languages, n)[languages]) + UNSEEN_PENALTY, 0
        )
        starts = run_starts(hashes)
        return cls(
            hashes[starts],
            np.append(starts, len(hashes)),
            languages,
            gains.astype(np.float32),
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up `hashes` and return the indices of the matches in the input and in this table."""
        order = np.argsort(hashes)
        positions = np.searchsorted(self.hashes, hashes[order])
        in_bounds = np.flatnonzero(positions < len(self.hashes))
        matches = in_bounds[
            self.hashes[positions[in_bounds]] == hashes[order[in_bounds]]
        ]
        return order[matches], positions[matches]


@dataclass(frozen=True)
class LanguageIdModel:
    """A fitted model: `languages` in descending order of frequency, and all training features by backoff level."""

    languages: list[str]
    levels: dict[int, Features]

    def evidence(self, segments: pa.Array) -> pa.Array:
        """Return each segment's total gain per language, followed by its word count and recognised word count."""
        words, segment_ids = _words(segments)
        width = len(self.languages) + 2
        totals = np.zeros((len(segments), width), np.float32)
        totals[:, -2] = np.bincount(segment_ids, minlength=len(segments))
        for level in LEVELS:
            table = self.levels[level]
            features, word_ids = _features(words, level)
            known, rows = table.find(features)
            n_known = np.bincount(word_ids[known], minlength=len(words))
            n_entries = table.bounds[rows + 1] - table.bounds[rows]
            entries = concat_ranges(table.bounds[rows], n_entries)
            word_ids = np.repeat(word_ids[known], n_entries)
            flat_indices = segment_ids[word_ids] * width + table.languages[entries]
            np.add.at(
                totals.ravel(),
                flat_indices,
                (table.gains[entries] / n_known[word_ids]).astype(np.float32),
            )
            totals[:, -1] += np.bincount(
                segment_ids[n_known > 0], minlength=len(segments)
            )
            words = words.filter(n_known == 0)
            segment_ids = segment_ids[n_known == 0]
        return pa.FixedSizeListArray.from_arrays(totals.ravel(), width)

    def predict(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        cache = StringCache(self.evidence)
        width = len(self.languages) + 2
        for texts in batches:
            for block in iter_blocks(texts, _BLOCK_CELLS // width):
                segments, offsets = split_segments(texts[block])
                values, indices = cache.look_up(segments)
                segment_scores = (
                    values.flatten()
                    .to_numpy()
                    .reshape(-1, width)
                    .take(indices.to_numpy(), axis=0)
                )
                totals = np.zeros((len(offsets) - 1, width))
                non_empty = np.diff(offsets) > 0
                totals[non_empty] = np.add.reduceat(
                    segment_scores, offsets[:-1][non_empty]
                )
                yield self._decide(totals[:, :-2], totals[:, -2], totals[:, -1])

    def _decide(
        self, gains: np.ndarray, n_words: np.ndarray, n_recognised: np.ndarray
    ) -> pa.Array:
        best = np.full(len(gains), len(self.languages))
        score = np.zeros(len(gains))
        if self.languages:
            n_clipped = np.maximum(n_words, 1)
            # Words in a text are strongly correlated, so divide the log odds by the square root of the word count.
            odds = 10 ** (
                (gains - gains.max(axis=1, keepdims=True)) / np.sqrt(n_clipped)[:, None]
            )
            best = np.where(n_words > 0, gains.argmax(axis=1), best)
            score = n_recognised / n_clipped / odds.sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return pa.StructArray.from_arrays(
            [labels.take(best), score], ["lang_pred", "score"]
        )


def fit_language_model(
    documents: DataFrame,
    sample_size: int = 5000,
    sample_bytes: int = 128 << 20,
    max_languages: int = 1000,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> LanguageIdModel:
    """Fit a model on all words and n-grams in a stratified sample of documents, selected by a hash of id and text.

    Sampling bounds the model size: each language contributes about `sample_size` documents or an equal share of
    `sample_bytes`, whichever is smaller, and at least one document. Rows with a null `lang` are ignored, and duplicate
    rows are each counted. With no labelled rows, the model has no languages. Raises `ValueError` if there are more
    than `max_languages` languages.
    """
    labelled = documents.where(F.col(lang).isNotNull()).select(
        F.col(lang).cast("string").alias("lang"),
        text_or_empty(text).alias("text"),
        (F.pmod(F.xxhash64(doc_id, text), F.lit(1 << 52)) / (1 << 52)).alias("draw"),
    )
    aggs = (
        F.count("*").alias("n_rows"),
        F.sum(F.octet_length("text")).alias("n_bytes"),
        F.min("draw").alias("draw"),
    )
    lang_stats = collect_up_to(labelled.groupBy("lang").agg(*aggs), max_languages)
    if lang_stats is None:
        raise ValueError(f"Column {lang} has more than {max_languages} values")
    lang_stats.sort(key=lambda stats: (-stats.n_rows, stats.lang))
    languages = [stats.lang for stats in lang_stats]
    fractions = [
        max(
            min(
                sample_size / stats.n_rows,
                sample_bytes / len(lang_stats) / max(stats.n_bytes, 1),
            ),
            stats.draw,
        )
        for stats in lang_stats
    ]
    lang_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")).cast(
            "int"
        )
        - 1
    )
    counts = materialise(
        labelled.where(
            F.col("draw") <= F.get(F.lit(fractions).cast("array<double>"), lang_index)
        )
        .select(lang_index.alias("language"), F.make_valid_utf8("text").alias("text"))
        .mapInArrow(_count_words, "language int, word string, n long")
        .groupBy("language", "word")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(_count_features, "language int, level int, feature long, n long")
        .groupBy("language", "level", "feature")
        .agg(F.sum("n").alias("n"))
    )
    by_level = {
        level: counts.where(F.col("level") == level).drop("level") for level in LEVELS
    }
    return LanguageIdModel(
        languages,
        {
            level: Features.of(level_df.toArrow())
            for level, level_df in by_level.items()
        },
    )


def identify_languages(
    documents: DataFrame, model: LanguageIdModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score` columns, classifying each document independently and without a shuffle.

    The score, from 0 to 1, is the top language's normalised odds times the fraction of words recognised at any level.
    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model has no languages.
    Ties resolve to the more frequent language. Long texts are not truncated. All rows are preserved, including
    duplicates, and empty input gives empty output. Existing `lang_pred` and `score` columns are overwritten.
    """
    # Broadcast only plain arrays, so that executors can deserialise them without this package installed.
    languages, arrays = model.languages, {
        level: vars(features) for level, features in model.levels.items()
    }
    broadcast_arrays = documents.sparkSession.sparkContext.broadcast(arrays)

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        levels = {
            level: Features(**features)
            for level, features in broadcast_arrays.value.items()
        }
        return LanguageIdModel(languages, levels).predict(batches)

    # Mark the UDF as nondeterministic so that the optimiser does not duplicate the call in a downstream filter.
    prediction = predict.asNondeterministic()(F.make_valid_utf8(text_or_empty(text)))
    scored = documents.select(F.struct("*").alias("row"), prediction.alias("found"))
    row = (
        F.col("row")
        .withField("lang_pred", F.col("found.lang_pred"))
        .withField("score", F.col("found.score"))
    )
    return scored.select(row.alias("row")).select("row.*")


def _words(segments: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise segments into lower-case words, returning the words and the segment index of each.

    A word is a run of Unicode letters and marks that contains at least one letter.
    """
    texts = pc.utf8_lower(pc.ascii_trim_whitespace(segments.cast(pa.string())))
    is_alpha = np.asarray(pc.utf8_is_alpha(texts))
    tokens = pc.split_pattern_regex(texts.filter(~is_alpha), r"[^\pL\pM]+")
    has_letter = np.asarray(pc.match_substring_regex(tokens.flatten(), r"\pL"))
    segment_ids = np.flatnonzero(~is_alpha)[
        pc.list_parent_indices(tokens).to_numpy()[has_letter]
    ]
    words = pa.concat_arrays(
        [texts.filter(is_alpha), tokens.flatten().filter(has_letter)]
    )
    return words, np.concatenate([np.flatnonzero(is_alpha), segment_ids])


def _features(words: pa.Array, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the words or their character n-grams, and the word index of each hash.

    For n > 1, words are padded with a space on both sides.
    """
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise("", words, "", " ") if level > 1 else words
    )
    starts = offsets[:-1]
    stops = offsets[1:]
    word_ids = np.arange(len(words))
    if level != WHOLE_WORD:
        char_offsets = character_bounds(data)
        word_starts = np.searchsorted(char_offsets, offsets)
        n_grams = np.maximum(np.diff(word_starts) - level + 1, 0)
        positions = concat_ranges(word_starts[:-1], n_grams)
        starts = char_offsets[positions]
        stops = char_offsets[positions + level]
        word_ids = np.repeat(word_ids, n_grams)
    return hash_spans(data, starts, stops - starts).view(np.int64), word_ids


def _sum_counts(**columns) -> list[pa.RecordBatch]:
    """Sum column `n`, grouping by all other columns."""
    keys = [name for name in columns if name != "n"]
    sums = pa.table(columns).group_by(keys, use_threads=False).aggregate([("n", "sum")])
    return sums.select([*keys, "n_sum"]).rename_columns([*keys, "n"]).to_batches()


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_blocks(batch["text"]):
            segments, offsets = split_segments(batch["text"][block])
            languages = np.repeat(batch["language"][block].to_numpy(), np.diff(offsets))
            for counts in _sum_counts(
                language=languages, segment=segments, n=np.ones(len(segments), np.int64)
            ):
                words, segment_ids = _words(counts["segment"])
                yield pa.record_batch(
                    {
                        "language": counts["language"].take(segment_ids),
                        "word": words,
                        "n": counts["n"].take(segment_ids),
                    }
                )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for level in LEVELS:
            features, word_ids = _features(batch["word"], level)
            languages = batch["language"].take(word_ids)
            levels = np.full(len(word_ids), level, np.int32)
            yield from _sum_counts(
                language=languages,
                level=levels,
                feature=features,
                n=batch["n"].take(word_ids),
            )
