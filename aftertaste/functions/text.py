"""Tokenisers, flags and character-level cleaning. Null text is treated as an empty string."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex character class bodies for word characters (Unicode letters, numbers, underscore) and Unicode whitespace.
WORD_CHARS = r"\p{L}\p{N}_"
SPACE_CHARS = r"\p{IsWhite_Space}"

_NON_ASCII_SPACE = rf"[\x80-\uffff&&{SPACE_CHARS}]"
# Java evaluates nested character classes from the outside in, so letters and whitespace short-circuit first.
_DIGIT_OR_MARK = rf"[^\p{{L}}[{SPACE_CHARS}[_!\p{{Nl}}\p{{No}}]]]"

# Phrases after which a number from 0 to 10 is interpreted as the reviewer's own rating.
RATING_CUES = (
    "give it a",
    "rate",
    "rated",
    "score",
    "i give",
    "i give this",
    "its a",
    "it's a",
    "i rate",
    "rating",
)

Text = Column | str


def literal_pattern(text: str) -> str:
    """Escape `text` for literal matching in a Java regex. The result is also safe inside a character class."""
    return "".join(
        char if char.isascii() and char.isalnum() else f"\\x{{{ord(char):x}}}"
        for char in text
    )


def or_empty(text: Text) -> Column:
    return F.coalesce(text, F.lit(""))


def lowered(text: Text) -> Column:
    """Lowercase the text using Unicode rules. Without the collation, Spark would use the JVM's locale."""
    return F.collate(F.lower(F.collate(or_empty(text), "UNICODE")), "UTF8_BINARY")


def is_ascii(text: Text) -> Column:
    non_null_text = or_empty(text)
    return (F.octet_length(non_null_text) == F.length(non_null_text)) & F.is_valid_utf8(
        non_null_text
    )


def normalise_unicode_spaces(text: Text) -> Column:
    """Replace non-ASCII whitespace with plain spaces. The result is valid UTF-8 and has the same `words`."""
    return F.when(is_ascii(text), or_empty(text)).otherwise(
        F.regexp_replace(text, _NON_ASCII_SPACE, " ")
    )


def extract_matches(text: Text, pattern: str) -> Column:
    return F.regexp_extract_all(or_empty(text), F.lit(pattern), 0)


def words(text: Text) -> Column:
    """Split the text on whitespace."""
    return split_on_spaces(F.regexp_replace(text, f"{SPACE_CHARS}(?<! )", " "))


def split_on_spaces(text: Text) -> Column:
    """Split the text on plain spaces. Equivalent to `words` if it contains no other whitespace."""
    return F.array_remove(F.split(or_empty(text), " "), "")


def tokenise_with_exclamations(text: Text) -> Column:
    """Split the text on whitespace, treating each '!' as a separate token."""
    return extract_matches(text, f"!|[^!{SPACE_CHARS}]+")


def terms(text: Text) -> Column:
    """Extract lowercase runs of two or more word characters, the tokens used for vocabularies and n-grams."""
    return extract_matches(lowered(text), f"[{WORD_CHARS}]{{2,}}")


def encoder_tokens(text: Text) -> Column:
    """Extract lowercase runs of word characters, with any other non-whitespace character as a separate token."""
    return extract_matches(lowered(text), f"[{WORD_CHARS}]+|[^{SPACE_CHARS}]")


def n_words(text: Text) -> Column:
    return F.size(words(text))


def batched_n_words(text: Text) -> Column:
    """Compute `n_words` with a vectorised Arrow UDF."""

    @F.arrow_udf("int")
    def count(texts: pa.Array) -> pa.Array:
        trimmed = pc.ascii_trim_whitespace(texts)
        return pc.if_else(
            pc.equal(trimmed, ""), 0, pc.ascii_split_whitespace(trimmed).value_lengths()
        ).cast("int32")

    return F.coalesce(count(normalise_unicode_spaces(text)), F.lit(0))


def is_blank(text: Text) -> Column:
    return ~or_empty(text).rlike(f"[^{SPACE_CHARS}]")


def strip_spaces(text: Text) -> Column:
    return F.regexp_extract(
        or_empty(text), f"(?s)[^{SPACE_CHARS}](?:.*[^{SPACE_CHARS}])?", 0
    )


def collapse_spaces(text: Text) -> Column:
    """Collapse each whitespace run to one space and trim. Single spaces, the common case, are not rewritten."""
    return F.trim(
        F.regexp_replace(or_empty(text), f"{SPACE_CHARS}(?:{SPACE_CHARS}+|(?<! ))", " ")
    )


def remove_digits_and_punctuation(text: Text) -> Column:
    """Keep letters, numbers other than decimal digits, '_', '!' and whitespace. Delete the rest without adding spaces."""
    return F.regexp_replace(or_empty(text), f"{_DIGIT_OR_MARK}+", "")


def clean_non_ascii(text: Text) -> Column:
    """Remove non-ASCII digits, punctuation and symbols, and replace non-ASCII whitespace with plain spaces."""
    return F.regexp_replace(
        F.regexp_replace(text, rf"[\x80-\x{{10ffff}}&&{_DIGIT_OR_MARK}]", ""),
        _NON_ASCII_SPACE,
        " ",
    )


def strip_semicolons(text: Text) -> Column:
    """Strip the trailing semicolons left by spreadsheet exports. Nulls are preserved."""
    return F.rtrim(text, F.lit(";"))


def spaces_to_underscores(phrase: Text) -> Column:
    return F.replace(phrase, F.lit(" "), F.lit("_"))


def has_number(text: Text) -> Column:
    return or_empty(text).rlike(r"\p{Nd}")


def has_rating_number(text: Text, cues: Sequence[str] = RATING_CUES) -> Column:
    """Return whether an integer from 0 to 10 starts the text or follows one of the `cues` (case-insensitive)."""
    cue_pattern = "|".join(map(literal_pattern, cues)) or "(?!)"
    pattern = rf"(?:\A|(?:\A|[^{WORD_CHARS}])(?iu:{cue_pattern})[{SPACE_CHARS}]*)(?:10|[0-9])(?![{WORD_CHARS}])"
    non_null_text = or_empty(text)
    return non_null_text.rlike("[0-9]") & non_null_text.rlike(pattern)


def batched_number_flags(text: Text) -> dict[str, Column]:
    """Compute `has_number` and `has_rating_number`, using Arrow's non-backtracking regex engine for ASCII text."""
    cue_pattern = "|".join(map(literal_pattern, RATING_CUES))
    ascii_text = F.when(is_ascii(text), or_empty(text))

    def match_with_fallback(pattern: str, fallback: Column) -> Column:
        @F.arrow_udf("boolean")
        def search(texts: pa.Array) -> pa.Array:
            return pc.match_substring_regex(texts, pattern)

        return F.coalesce(search(ascii_text), fallback)

    has_rating = match_with_fallback(
        rf"(?:\A|\b(?i:{cue_pattern})[\t-\r ]*)(?:10|[0-9])\b", has_rating_number(text)
    )
    return {
        "has_number": match_with_fallback("[0-9]", has_number(text)),
        "has_rating_number": has_rating,
    }
