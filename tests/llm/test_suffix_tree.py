import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from aftertaste.llm import queries, suffix_tree
from aftertaste.llm.arrays import hash_spans
from aftertaste.llm.suffix_tree import SuffixTreeConfig, fit_suffix_tree, score_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_words,
    documents,
    read_rows,
    remainder,
)
from tests.support import assert_same_rows, collect_rows

END = b""


class ReferenceSuffixTree:
    """Pure-Python reference model that stores contexts as word tuples and processes one token at a time."""

    def __init__(
        self, texts: list[str | None], config: SuffixTreeConfig = SuffixTreeConfig()
    ):
        self.growth = config
        self.followers = defaultdict(Counter)
        for history, word in (step for text in texts for step in self.steps(text)):
            for start in range(len(history) + 1):
                self.followers[history[start:]][word] += 1
        self.counts = self.followers.pop((), Counter())
        self.n_tokens = self.counts.total()
        min_support = max(
            config.min_context_count, config.min_context_share * self.n_tokens
        )
        self.nodes, self.retained = {}, {()}
        for context in sorted(
            (
                context
                for context, counts in self.followers.items()
                if counts.total() >= min_support
            ),
            key=len,
        ):
            self.add(context)

    def add(self, context: tuple) -> None:
        counts = self.followers[context]
        total = self.followers[context].total()
        parent_probs = {
            word: self.probability(context[1:], word)
            for word, n in counts.items()
            if n >= self.growth.min_count
        }
        probs = {
            word: (counts[word] + len(counts) * parent_probs[word])
            / (total + len(counts))
            for word in parent_probs
        }
        self.nodes[context] = probs, (1 - sum(probs.values())) / (
            1 - sum(parent_probs.values())
        )
        parent_counts = self.followers.get(context[1:], self.counts)
        count_pairs = [(counts[word], parent_counts[word]) for word in parent_probs]
        parent_total = parent_counts.total()
        count_pairs.append(
            (
                total - sum(n for n, _ in count_pairs),
                parent_total - sum(n for _, n in count_pairs),
            )
        )
        divergence = sum(
            n * math.log(n / total * parent_total / n_parent)
            for n, n_parent in count_pairs
            if n
        )
        if probs and divergence > self.growth.penalty * len(probs) * math.log(total):
            self.retained |= {context[start:] for start in range(len(context))}

    def steps(self, text: str | None) -> list[tuple[tuple, bytes]]:
        tokens = (END, *ascii_words(text), END)
        return [
            (tokens[max(i - self.growth.max_depth, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context: tuple, word: bytes) -> float:
        if not context:
            return (self.counts[word] + 1) / (self.n_tokens + len(self.counts) + 1)
        probs, backoff = self.nodes[context]
        return (
            probs[word]
            if word in probs
            else backoff * self.probability(context[1:], word)
        )

    def state(self, history: tuple) -> tuple:
        return history if history in self.retained else self.state(history[1:])

    def score(self, text: str | None) -> tuple:
        steps = [(self.state(history), word) for history, word in self.steps(text)]
        base_score = sum(math.log10(self.probability((), word)) for _, word in steps)
        score = sum(math.log10(self.probability(*step)) for step in steps)
        mean_depth = sum(len(state) for state, _ in steps) / len(steps)
        return (
            len(steps),
            sum(word in self.counts for _, word in steps),
            base_score,
            score,
            mean_depth,
        )


def random_markov_text(rng: random.Random, n_words: int) -> str:
    """Generate random words in which 'a' is usually followed by 'b', and 'c d e' by 'f'."""
    words = []
    common_words = ["a", "b", "c d", "d", "e", "e", "F", "é"]
    while len(words) < n_words:
        likely_word = (
            "b"
            if words[-1:] == ["a"]
            else "f" if words[-3:] == ["c", "d", "e"] else None
        )
        random_word = (
            rng.choice(common_words)
            if rng.random() < 0.8
            else f"w{rng.randrange(3000)}"
        )
        words += (
            likely_word if likely_word and rng.random() < 0.9 else random_word
        ).split()
    return " ".join(words)


@pytest.fixture(scope="module")
def training() -> list[str | None]:
    rng = random.Random(1)
    return [
        random_markov_text(rng, rng.randint(1, 150)) for _ in range(300)
    ] + EDGE_CASE_TEXTS * 2


@pytest.fixture(scope="module")
def tree(spark, training):
    return fit_suffix_tree(documents(spark, enumerate(training)))


@pytest.mark.parametrize("n_common", [0, 30, 1 << 18])
def test_scores_match_reference_for_any_broadcast_size(
    spark, few_hot_keys, monkeypatch, training, tree, n_common
):
    monkeypatch.setattr(suffix_tree, "COMMON_TRANSITIONS", n_common)
    rng = random.Random(2)
    reference = ReferenceSuffixTree(training)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *training[:20],
                random_markov_text(rng, 60_000),
                "c d",
                "e f",
            ]
        ),
        (None, "a b c d e f"),
    ]
    rows += [(9, training[1])] * 2 + [(9, "a b"), (None, "a b c d e f")]
    assert_same_rows(
        score_texts(documents(spark, rows), tree),
        [(i, *reference.score(text)) for i, text in rows],
    )


def test_hot_keys_specific_to_scored_texts_are_not_shuffled(
    spark, monkeypatch, training, tree
):
    original_rare_keys = suffix_tree._rare_keys
    shuffled_dfs = []

    def spy_rare_keys(*args):
        shuffled_dfs.append(original_rare_keys(*args))
        return shuffled_dfs[-1]

    monkeypatch.setattr(suffix_tree, "_rare_keys", spy_rare_keys)
    monkeypatch.setattr(suffix_tree, "COMMON_TRANSITIONS", 30)
    monkeypatch.setattr(suffix_tree, "CROWDED_COUNT", 100)
    rng = random.Random(5)
    reference = ReferenceSuffixTree(training)
    rare_word = next(word.decode() for word, n in reference.counts.items() if n == 1)
    rows = [
        (i, f"{random_markov_text(rng, 5)} {f'a {rare_word} unheard ' * 10}")
        for i in range(300)
    ]
    assert_same_rows(
        score_texts(documents(spark, rows), tree),
        [(i, *reference.score(text)) for i, text in rows],
    )
    assert (
        0
        < max(n for _, n in collect_rows(shuffled_dfs[0].groupBy("key").count()))
        < 200
    )


def test_retains_informative_contexts_with_normalized_probabilities(training, tree):
    reference = ReferenceSuffixTree(training)
    assert {(b"a",), (b"c", b"d", b"e")} <= reference.retained
    uninformative = [
        context
        for context in reference.nodes
        if len(context) > 1 and context[-1] != b"e"
    ]
    assert sum(context in reference.retained for context in uninformative) < 0.03 * len(
        uninformative
    )
    assert (
        tree.contexts.table["retained"].sum()
        == len(reference.retained)
        < len(reference.nodes) / 10
    )
    for context in reference.retained:
        assert sum(
            reference.probability(context, word)
            for word in [*reference.counts, b"unknown"]
        ) == pytest.approx(1)


def test_unseen_text_scores_above_unigram_baseline_and_shuffled_text(spark, tree):
    rng = random.Random(3)
    words = random_markov_text(rng, 3000).split()
    rows = [(0, " ".join(words)), (1, " ".join(rng.sample(words, len(words))))]
    unseen, shuffled = sorted(score_texts(documents(spark, rows), tree).collect())
    assert unseen.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < unseen.base_score < unseen.score - 0.1 * unseen.n_tokens


def test_sample_with_edge_cases_matches_reference(spark, odd_dir):
    rows = [
        (row["doc_id"], remainder(row["doc_id"], 7) == 2, row["text"])
        for row in read_rows(odd_dir)
    ]
    reference = ReferenceSuffixTree(
        [text for _, held_out, text in rows if not held_out]
    )
    scores = [reference.score(text) for *_, text in rows]
    expected = [
        (*row[:2], *score[:2], reference.n_tokens, *score[2:])
        for row, score in zip(rows, scores)
    ]
    assert len(reference.retained) > 20
    assert_same_rows(queries.document_probabilities(spark, odd_dir), expected)


def test_handles_empty_training_and_scoring_input(spark, tree):
    empty_tree = fit_suffix_tree(documents(spark, []))
    assert collect_rows(score_texts(documents(spark, [(1, "a b")]), empty_tree)) == [
        (1, 3, 0, 0, 0, 0)
    ]
    assert not collect_rows(score_texts(documents(spark, []), tree))


def test_span_hashes_match_only_for_identical_bytes():
    rng = np.random.default_rng(4)
    data = rng.choice(np.array([0, 97], np.uint8), 4000, p=[0.98, 0.02])
    starts = rng.integers(3900, size=20_000)
    sizes = rng.integers(101, size=20_000)
    spans = [data[start : start + size].tobytes() for start, size in zip(starts, sizes)]
    hashes = hash_spans(data, starts, sizes).tolist()
    assert (
        len(set(spans)) == len(set(hashes)) == len(set(zip(spans, hashes))) < len(spans)
    )
