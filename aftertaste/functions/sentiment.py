"""Rule-based sentiment scoring from word valences, based on VADER (Hutto and Gilbert, 2014)."""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from aftertaste.functions.arrays import let
from aftertaste.functions.text import (
    SPACE_CHARS,
    Text,
    extract_matches,
    or_empty,
    normalise_unicode_spaces,
)
from aftertaste.plans.tokens import Tokens

# Published VADER constants.
CAPITALS_EMPHASIS = 0.733
BOOST_BY_DISTANCE = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
CONTRAST_WORD = "but"
BEFORE_CONTRAST = 0.5
AFTER_CONTRAST = 1.5
PER_EXCLAMATION, MAX_EXCLAMATIONS = 0.292, 4
PER_QUESTION, MANY_QUESTIONS = 0.18, 0.96
NORMALISATION_ALPHA = 15

_ALL_CAPS_PATTERN = r"\A(?=\P{Ll}*+\z)\P{Lu}*+\p{Lu}"


def sentiment_tokens(text: Text) -> Column:
    """Split on whitespace, trim ASCII punctuation from each token, and keep tokens of two or more characters."""
    boundary_char = rf"[^{SPACE_CHARS}\p{{Punct}}]"
    return extract_matches(text, f"{boundary_char}[^{SPACE_CHARS}]*{boundary_char}")


def compound_score(
    text: Text, tokens_col: str, lowercase_col: str, entries_col: str
) -> Column:
    """Compute a score from -1 to 1, given the columns of original tokens, lowercase tokens and lexicon entries.

    Each entry is a struct of valence, boost and negates, or null for a token that is not in the lexicon.
    """
    return _normalise_valence(
        F.expr(_valence_sum(tokens_col, lowercase_col, entries_col)), text
    )


def batched_compound_score(text: Text, lexicon: Mapping[str, Mapping]) -> Column:
    """Compute `compound_score`, summing the valences in a vectorised Arrow UDF."""
    vocabulary = pa.array(list(lexicon), pa.string())
    # The extra last row is the default for out-of-vocabulary tokens.
    entry_rows = [
        [entry.get(name) or 0 for name in ("valence", "boost", "negates")]
        for entry in [*lexicon.values(), {}]
    ]
    entries = np.array(entry_rows, float)

    @F.arrow_udf("double")
    def valence_sum(texts: pa.Array) -> pa.Array:
        return pa.array(
            _batched_valence_sums(Tokens.of(texts), vocabulary, entries), pa.float64()
        )

    return _normalise_valence(valence_sum(normalise_unicode_spaces(text)), text)


def _normalise_valence(valence_sum: Column, text: Text) -> Column:
    rounded_sum = _round_to_decimals(valence_sum, 9)
    emphasised = let(
        rounded_sum,
        lambda value: value + F.signum(value) * _punctuation_emphasis(or_empty(text)),
    )
    return let(
        emphasised,
        lambda value: _round_to_decimals(
            value / F.sqrt(value * value + NORMALISATION_ALPHA), 4
        ),
    )


def _valence_sum(tokens_col: str, lowercase_col: str, entries_col: str) -> str:
    """Build the SQL that sums the adjusted valences. The outer lambda binds text-level values to evaluate them once."""
    preceding = [
        f"get({entries_col}, i - {distance})"
        for distance in range(1, len(BOOST_BY_DISTANCE) + 1)
    ]
    boosts = " + ".join(
        f"coalesce({entry}.boost * {weight}D, 0D)"
        for entry, weight in zip(preceding, BOOST_BY_DISTANCE)
    )
    negations = " * ".join(
        f"if({entry}.negates, {NEGATION_FACTOR}D, 1D)" for entry in preceding
    )
    return f"""
        transform(
          array(struct(exists({tokens_col}, token -> token NOT RLIKE r'{_ALL_CAPS_PATTERN}') AS mixed_case,
                       array_position({lowercase_col}, '{CONTRAST_WORD}') - 1 AS contrast_at)),
          whole -> aggregate(
            transform({entries_col}, (entry, i) -> if(entry.valence != 0,
              (entry.valence + signum(entry.valence) * ({boosts}
                + if(whole.mixed_case AND {tokens_col}[i] RLIKE r'{_ALL_CAPS_PATTERN}', {CAPITALS_EMPHASIS}D, 0D)))
              * {negations}
              * CASE WHEN whole.contrast_at IN (-1, i) THEN 1D
                     WHEN i < whole.contrast_at THEN {BEFORE_CONTRAST}D ELSE {AFTER_CONTRAST}D END,
              0D)),
            0D, (so_far, valence) -> so_far + valence))[0]"""


def _batched_valence_sums(
    words: Tokens, vocabulary: pa.Array, entries: np.ndarray
) -> np.ndarray:
    """Compute `_valence_sum` for each text in a batch, in the same operation order so that rounding is identical."""
    tokens = words.rewritten(pc.ascii_trim(words.strings, string.punctuation)).at_least(
        2
    )
    rows, codes = tokens.rows, tokens.codes
    lowercase = pa.array(
        [token.lower() for token in tokens.strings.to_numpy(zero_copy_only=False)],
        pa.string(),
    )
    valence, boost, negates = entries.T
    entry_ids = (
        pc.index_in(lowercase, vocabulary).fill_null(len(vocabulary)).to_numpy()[codes]
    )
    positions = np.flatnonzero(valence[entry_ids])

    boosts, negations = 0.0, []
    for distance, weight in enumerate(BOOST_BY_DISTANCE, 1):
        prev_pos = np.maximum(positions - distance, 0)
        prev_ids = np.where(
            (positions >= distance) & (rows[prev_pos] == rows[positions]),
            entry_ids[prev_pos],
            len(vocabulary),
        )
        boosts += boost[prev_ids] * weight
        negations.append(np.where(negates[prev_ids], NEGATION_FACTOR, 1.0))
    is_all_caps = np.asarray(
        pc.match_substring_regex(tokens.strings, r"^\P{Ll}*\p{Lu}\P{Ll}*$")
    )[codes]
    is_emphasised = (
        is_all_caps[positions] & (tokens.per_row(~is_all_caps) > 0)[rows[positions]]
    )
    adjusted = valence[entry_ids[positions]] + np.sign(
        valence[entry_ids[positions]]
    ) * (boosts + CAPITALS_EMPHASIS * is_emphasised)

    contrast_positions = np.flatnonzero(
        np.asarray(pc.equal(lowercase, CONTRAST_WORD))[codes]
    )
    first_contrast = np.full(tokens.height, np.nan)
    np.fmin.at(first_contrast, rows[contrast_positions], contrast_positions)
    contrast_factor = np.select(
        [
            positions < first_contrast[rows[positions]],
            positions > first_contrast[rows[positions]],
        ],
        [BEFORE_CONTRAST, AFTER_CONTRAST],
        1.0,
    )
    for factor in (*negations, contrast_factor):
        adjusted *= factor
    return np.bincount(rows[positions], adjusted, minlength=tokens.height)


def _punctuation_emphasis(text: Column) -> Column:
    n_exclamations, n_questions = (
        F.regexp_count(text, F.lit(mark)) for mark in ("!", r"\?")
    )
    exclamation_boost = (
        F.least(n_exclamations, F.lit(MAX_EXCLAMATIONS)) * PER_EXCLAMATION
    )
    question_boost = (
        F.when(n_questions > 3, MANY_QUESTIONS)
        .when(n_questions > 1, n_questions * PER_QUESTION)
        .otherwise(0.0)
    )
    return F.when(text.contains("!"), exclamation_boost).otherwise(0.0) + F.when(
        text.contains("?"), question_boost
    ).otherwise(0.0)


def _round_to_decimals(value: Column, places: int) -> Column:
    """Round without the string conversion that Spark's `round` performs. Adding zero normalises -0.0 to 0.0."""
    return F.rint(value * 10**places) / 10**places + 0.0
