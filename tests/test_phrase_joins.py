"""Tests for rule tables that are too large to inline in the query plan. The texts and rules are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from aftertaste.operators import phrases
from aftertaste.operators.phrase_index import PhraseIndex
from aftertaste.operators.phrases import PhraseRules
from tests.awkward_rows import ASTRAL_LETTER
from tests.support import (
    assert_same_rows,
    collect_column,
    create_df,
    collect_rows,
    table,
    texts,
)

ALPHABET = f"aaabbb   _.$\\\n{ASTRAL_LETTER}"


@pytest.fixture(autouse=True)
def no_inlined_rules(monkeypatch):
    monkeypatch.setattr(phrases, "INLINE_RULES", 0)


def strings(seed: int, count: int, min_length: int, max_length: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ALPHABET, k=rng.randint(min_length, max_length)))
        for _ in range(count)
    ]


def test_phrase_index_matches_brute_force_substring_search(spark):
    entries = strings(1, 200, 1, 12)
    samples = list(enumerate([*strings(2, 60, 0, 80), *entries]))
    index = PhraseIndex(
        create_df(spark, "phrase string", zip(entries)), F.col("phrase")
    )
    matches_df = index.occurrences(
        create_df(spark, "row long, text string", samples)
    ).select("row", "phrase")
    assert_same_rows(
        matches_df,
        [
            (row_id, phrase)
            for row_id, text in samples
            for phrase in entries
            if phrase in text
        ],
    )


@pytest.mark.parametrize("whole_words", [False, True])
def test_joined_rules_match_sequential_replacement(spark, whole_words):
    rules = [
        (1, 2 * i, *rule)
        for i, rule in enumerate(zip(strings(3, 60, 3, 6), strings(4, 60, 0, 4)))
    ]
    rules += [
        (1, 2 * i + 1, phrase, phrase.replace(" ", "_"))
        for i, phrase in enumerate(strings(6, 60, 2, 5))
    ]
    samples = expected = strings(5, 80, 0, 60)
    boundaries = (r"(?<!\w)", r"(?!\w)") if whole_words else ("", "")
    for *_, phrase, replacement in sorted(rules):
        expected = [
            replacement.join(re.split(re.escape(phrase).join(boundaries), text))
            for text in expected
        ]
    phrase_rules = PhraseRules(table(spark, "phrase_rules", rules))
    assert (
        collect_column(
            phrase_rules.merge(texts(spark, *samples), "text", "text", whole_words),
            "text",
        )
        == expected
        != samples
    )


def test_rule_applies_to_output_of_earlier_rules(spark):
    rules = [
        (1, 1, "at all ", ""),
        (1, 2, "not good", None),
        (2, 1, "not_good food", "bad"),
        *[(3, 1, "d", "dd")] * 2,
    ]
    phrase_rules = PhraseRules(table(spark, "phrase_rules", rules))
    reviews_df = create_df(
        spark,
        "row long, text string",
        [*[(1, "not at all good food")] * 2, (None, None), (2, "fine")],
    )
    expected = [(1, "badddd"), (1, "badddd"), (None, ""), (2, "fine")]
    assert_same_rows(phrase_rules.merge(reviews_df, "text", "text"), expected)
    assert not collect_rows(phrase_rules.merge(texts(spark), "text", "merged"))
