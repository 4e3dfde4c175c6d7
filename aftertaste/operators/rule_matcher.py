"""Apply a large list of ordered replacement rules to a text, trying only rules whose phrases occur in it."""

import re
from collections import defaultdict
from collections.abc import Sequence
from itertools import groupby

from aftertaste.plans.tokens import SEPARATOR

# Phrases are located by a prefix of up to this many bytes, then confirmed with a full lookup.
PREFIX_BYTES = 8


class RuleMatcher:
    """Prefix-indexed matcher for ordered, UTF-8 encoded (phrase, replacement) pairs. Phrases must be non-empty.

    The search normalizes underscores to spaces, so it need not be repeated after a rule that only joins words.
    """

    def __init__(self, rules: Sequence[tuple[bytes, bytes]]):
        self._rules = rules
        self._numbers = defaultdict(list)
        self._lengths = defaultdict(set)
        for rule_index, (phrase, _) in enumerate(rules):
            self._numbers[_underscores_to_spaces(phrase)].append(rule_index)
        prefix = None
        for phrase in sorted(self._numbers):
            if prefix is None or not phrase.startswith(prefix):
                prefix = phrase[:PREFIX_BYTES]
            self._lengths[prefix].add(len(phrase))
        self._openings = re.compile(
            b"(?=(%b))" % _build_trie_pattern(list(self._lengths))
        )

    def apply(self, text: bytes) -> bytes:
        pending = self._due(text, -1)
        while pending:
            phrase, replacement = self._rules[rule_index := pending.pop()]
            if phrase in text:
                text = text.replace(phrase, replacement)
                if _underscores_to_spaces(phrase) != _underscores_to_spaces(
                    replacement
                ):
                    pending = self._due(text, rule_index)
        return text

    def _due(self, text: bytes, after_index: int) -> list[int]:
        """Return the indices of rules after `after_index` that may match the text, in descending order."""
        text = _underscores_to_spaces(text)
        candidates = set()
        for match in self._openings.finditer(text):
            start = match.start()
            for length in self._lengths[match[1]]:
                if (substring := text[start : start + length]) in self._numbers:
                    candidates.update(self._numbers[substring])
        return sorted(
            (rule_index for rule_index in candidates if rule_index > after_index),
            reverse=True,
        )


def replace_in_all(
    texts: Sequence[bytes], rules: Sequence[tuple[bytes, bytes]]
) -> list[bytes]:
    """Apply a short list of rules to a batch of texts, scanning the concatenated batch once per rule."""
    joined = SEPARATOR.join(texts)
    for phrase, replacement in rules:
        joined = replacement.join(joined.split(phrase))
    results = [joined] if len(texts) == 1 else joined.split(SEPARATOR)
    return (
        results
        if len(results) == len(texts)
        else [replace_in_all([text], rules)[0] for text in texts]
    )


def _underscores_to_spaces(text: bytes) -> bytes:
    return text.replace(b"_", b" ")


def _build_trie_pattern(sorted_strings: Sequence[bytes]) -> bytes:
    """Build a regex that matches each shared prefix only once. No input string may be a prefix of another."""
    if len(sorted_strings) == 1:
        return re.escape(sorted_strings[0])
    groups = groupby(sorted_strings, lambda string: string[:1])
    return b"(?:%b)" % b"|".join(
        re.escape(first) + _build_trie_pattern([string[1:] for string in group])
        for first, group in groups
    )
