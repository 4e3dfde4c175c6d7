"""Tests for rule tables that are too large to evaluate every rule on every text. The texts and rules are synthetic."""

import random
from functools import reduce

import pytest

from aftertaste.operators import phrases
from aftertaste.operators.phrases import PhraseRules
from aftertaste.operators.rule_matcher import RuleMatcher
from tests.support import collect_column, table, texts


def strings(seed: int, count: int, min_length: int, max_length: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(
            rng.choices("aaabbb   _.$\\\né🙂", k=rng.randint(min_length, max_length))
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("inline_rules", [10_000, 0])
def test_large_rule_set_applies_in_order_without_scan_or_join(
    spark, monkeypatch, inline_rules
):
    monkeypatch.setattr(phrases, "INLINE_RULES", inline_rules)
    monkeypatch.delattr(PhraseRules, "_apply")
    rules = [
        (1, 2 * i, *rule)
        for i, rule in enumerate(zip(strings(1, 200, 3, 12), strings(2, 200, 0, 4)))
    ]
    rules += [
        (1, 2 * i + 1, phrase, phrase.replace(" ", "_"))
        for i, phrase in enumerate(strings(3, 200, 1, 10))
    ]
    samples = [None, *strings(4, 300, 0, 80), *(rule[2] for rule in rules)]
    expected = [
        reduce(lambda text, rule: text.replace(*rule[2:]), sorted(rules), text or "")
        for text in samples
    ]
    merged_df = PhraseRules(table(spark, "phrase_rules", rules)).merge(
        texts(spark, *samples), "text", "text"
    )
    assert collect_column(merged_df, "text") == expected


def test_only_matching_rules_are_candidates_when_phrases_share_prefix():
    matcher = RuleMatcher(
        [(b"go back w%dx" % i, b"go_back_w%dx" % i) for i in range(20_000)]
    )
    assert matcher._due(b"we go back w7x and go back w123x", -1) == [123, 7]
