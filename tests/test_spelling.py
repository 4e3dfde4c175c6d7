"""Tests that the similarity join matches a brute-force comparison of every word with every term."""

import random
from functools import cache

import pytest

from aftertaste.operators.nearest_terms import SpellingDictionary
from tests.awkward_rows import ASTRAL_LETTER
from tests.support import assert_same_rows, create_df, table


@cache
def alignment_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left) + len(right)
    costs = [
        alignment_distance(left[1:], right[1:]) + (left[0] != right[0]),
        alignment_distance(left[1:], right) + 1,
        alignment_distance(left, right[1:]) + 1,
    ]
    if len(left) > 1 and left[:2] == right[1::-1]:
        costs.append(alignment_distance(left[2:], right[2:]) + 1)
    return min(costs)


def nearest(spark, words, term_counts: dict[str, int]):
    dictionary = SpellingDictionary(table(spark, "spelling_terms", term_counts.items()))
    return dictionary.nearest(
        create_df(spark, "word string", ((word,) for word in words))
    )


def test_search_results_are_cached_per_word_and_dictionary(spark, monkeypatch):
    search_sizes = []
    search = SpellingDictionary._search
    search_cache = {}
    monkeypatch.setattr(
        SpellingDictionary,
        "_search",
        lambda self, df: search_sizes.append(df.count()) or search(self, df),
    )
    for term, words in [
        ("soup", ["sopu", "zzzz"]),
        ("soup", ["sopu"]),
        ("soup", ["sopu", "sup"]),
        ("sop", ["sopu"]),
    ]:
        dictionary = SpellingDictionary(
            table(spark, "spelling_terms", [(term, 1)]), search_cache
        )
        matches_df = dictionary.nearest(create_df(spark, "word string", zip(words)))
        assert_same_rows(
            matches_df, [(word, term, 1) for word in words if word != "zzzz"]
        )
    assert search_sizes == [2, 1, 1]


def random_strings(rng: random.Random, n: int) -> list[str]:
    return sorted(
        {
            "".join(rng.choices(f"abé{ASTRAL_LETTER}", k=rng.randint(1, 7)))
            for _ in range(n)
        }
    )


@pytest.mark.parametrize(("n_words", "n_terms"), [(3000, 25), (300, 300), (30, 1000)])
def test_nearest_terms_match_brute_force(spark, n_words, n_terms):
    rng = random.Random(n_words)
    words = random_strings(rng, n_words)
    terms = {term: rng.randint(1, 3) for term in random_strings(rng, n_terms)}
    best_matches = {
        word: min(
            (alignment_distance(word, term), -terms[term], term) for term in terms
        )
        for word in words
    }
    expected = [
        (word, term, distance)
        for word, (distance, _, term) in best_matches.items()
        if distance <= 2
    ]
    assert {1, 2} <= {distance for _, _, distance in expected}
    assert_same_rows(nearest(spark, words, terms), expected)


def test_edit_distance_is_exact_for_all_variants_of_a_term(spark):
    def generate_edits(word: str) -> set[str]:
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {
            head + char + tail[n_deleted:]
            for head, tail in splits
            for char in ("", "a", "c", "x")
            for n_deleted in (0, 1)
        }
        return edits | {head + tail[1::-1] + tail[2:] for head, tail in splits}

    words = {"abcab"}
    for _ in range(3):
        words = set().union(*map(generate_edits, words))
    distances = {word: alignment_distance(word, "abcab") for word in words}
    expected = [
        (word, "abcab", distance)
        for word, distance in distances.items()
        if distance <= 2
    ]
    assert_same_rows(nearest(spark, words, {"abcab": 1}), expected)


def test_uses_optimal_string_alignment_and_does_not_truncate_long_words(spark):
    prefix = "antidisestablishmentarianism" * 3
    terms = {"abc": 1, prefix + "north": 9, prefix + "south": 1}
    assert_same_rows(
        nearest(spark, ["ca", prefix + "suoth", "y" * 50_000], terms),
        [(prefix + "suoth", prefix + "south", 1)],
    )
