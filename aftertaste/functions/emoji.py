"""Detect emoji and replace them with their names."""

from collections.abc import Mapping
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from aftertaste.functions.arrays import nested_literal, let
from aftertaste.functions.text import Text, literal_pattern, extract_matches, or_empty


class EmojiNames:
    """Column expressions backed by an emoji-to-name mapping. An emoji may span multiple code points."""

    def __init__(self, names: Mapping[str, str]):
        self._labels = {emoji: f":{name}:" for emoji, name in names.items() if emoji}
        self._singles = _to_char_class_ranges(
            {emoji for emoji in self._labels if len(emoji) == 1}
        )
        first_chars = {emoji[0] for emoji in self._labels}
        longest_first = sorted(self._labels, key=lambda emoji: (-len(emoji), emoji))
        # Java regex matches enumerated ASCII characters with one table lookup, but checks ranges sequentially.
        non_emoji_ascii = literal_pattern(
            "".join(sorted(set(map(chr, range(32, 127))) - first_chars))
        )
        self._other = f"[[{non_emoji_ascii}][^{_to_char_class_ranges(first_chars)}]]"
        self._any = (
            f"(?!{self._other})(?:{'|'.join(map(literal_pattern, longest_first))})"
        )

    def present(self, text: Text) -> Column:
        """Return whether the text contains a known emoji that consists of a single code point."""
        if not self._singles:
            return F.lit(False)
        non_null_text = or_empty(text)
        return self.possible(non_null_text) & non_null_text.rlike(f"[{self._singles}]")

    def count(self, text: Text) -> Column:
        """Count the emoji that `spell_out` would replace."""
        if not self._labels:
            return F.lit(0)
        non_null_text = or_empty(text)
        return F.when(
            self.possible(non_null_text),
            F.regexp_count(non_null_text, F.lit(self._any)),
        ).otherwise(0)

    def spell_out(self, text: Text) -> Column:
        """Replace known emoji with ':name:', left to right, longest match first. Inserted names are not rescanned."""
        if not self._labels:
            return or_empty(text)
        labels = nested_literal(self._labels, "map<string,string>")

        def replace_emoji(value: Column) -> Column:
            segments = extract_matches(value, f"(?s){self._other}+|{self._any}|.")
            replaced = F.array_join(
                F.transform(
                    segments, lambda segment: F.coalesce(labels[segment], segment)
                ),
                "",
            )
            return F.when(self.possible(value), replaced).otherwise(value)

        return let(or_empty(text), replace_emoji)

    def possible(self, text: Column) -> Column:
        """Return whether the text could contain an emoji. This cheap prefilter lets ASCII text skip the regex."""
        if any(emoji.isascii() for emoji in self._labels):
            return F.lit(True)
        return F.octet_length(text) > F.length(text)


def _to_char_class_ranges(characters: set[str]) -> str:
    """Build the body of a regex character class, merging consecutive code points into ranges."""
    ranges = []
    for _, group in groupby(
        enumerate(sorted(characters)), key=lambda pair: ord(pair[1]) - pair[0]
    ):
        escaped_chars = [literal_pattern(character) for _, character in group]
        ranges.append(f"{escaped_chars[0]}-{escaped_chars[-1]}")
    return "".join(ranges)
