import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from aftertaste.llm import queries
from aftertaste.llm.language_id import (
    LEVELS,
    UNSEEN_PENALTY,
    WHOLE_WORD,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import documents, random_text, read_rows, remainder
from tests.support import assert_same_rows, collect_column, collect_rows

TRAINING_ROWS = [
    (1, "The cat, the night", "en"),
    (2, "the", "en"),
    (3, "Die Nacht über", "de"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, [*TRAINING_ROWS, (4, "zzz", None), (5, None, "en")])
    )


def test_known_word_scores_by_frequency_and_unknown_word_backs_off_to_longest_ngrams(
    model,
):
    known_scores, backoff_scores = model.evidence(
        pa.array([b" THE", "xüber".encode()])
    ).to_pylist()
    assert model.languages == ["en", "de"]
    assert known_scores == pytest.approx([UNSEEN_PENALTY + math.log10(3 / 5), 0, 1, 1])
    # Of the six German 5-grams, only "über " occurs in the word.
    assert backoff_scores == pytest.approx(
        [0, UNSEEN_PENALTY + math.log10(1 / 6), 1, 1]
    )


def test_handles_edge_case_texts(spark, model):
    expected = [
        (None, "und"),
        ("", "und"),
        ("12 ?! \u0301", "und"),
        ("日本語", "en"),
        ("ü", "de"),
        ("nachts", "de"),
    ]
    expected += [
        ("the " * 50_000 + "die " * 60_000, "de"),
        ("the" * 100_000, "en"),
        ("ü", "de"),
    ]
    df = documents(
        spark, [(i, text, "xx") for i, (text, _) in enumerate(expected)]
    ).withColumn("score", F.lit("x"))
    result_df = identify_languages(df, model)
    assert result_df.columns == [*df.columns, "lang_pred"]
    assert collect_column(result_df, "lang_pred") == [
        language for _, language in expected
    ]
    scores = collect_column(result_df, "score")
    assert scores[:4] == [0] * 4 and all(0.9 < score <= 1 for score in scores[4:])


def test_empty_model_predicts_undetermined_and_empty_input_returns_no_rows(
    spark, model
):
    empty_model = fit_language_model(documents(spark, []))
    assert collect_column(
        identify_languages(documents(spark, [(1, "the")]), empty_model), "lang_pred"
    ) == ["und"]
    assert not collect_rows(
        identify_languages(documents(spark, []), model).select("score")
    )


def test_rare_training_words_are_scored_without_backoff(spark):
    words = sorted(set(random_text(random.Random(1), 200_000).split()))
    fitted_model = fit_language_model(
        documents(spark, [(1, " ".join(words), "rich"), (2, "zz zz", "poor")])
    )
    scores = (
        fitted_model.evidence(pa.array(words, pa.binary()))
        .flatten()
        .to_numpy()
        .reshape(len(words), -1)
    )
    assert len(words) > 100_000 and fitted_model.languages == ["poor", "rich"]
    assert np.allclose(scores, [0, UNSEEN_PENALTY - math.log10(len(words)), 1, 1])


def test_training_sample_respects_document_and_byte_limits_and_covers_every_language(
    spark,
):
    rng = random.Random(2)
    df = documents(
        spark,
        [
            *((i, random_text(rng, 1) + "x" * 95, "many") for i in range(2000)),
            (0, "q" * 9000, "few"),
        ],
    )
    for limit in ({"sample_size": 50}, {"sample_bytes": 10_000}):
        n_majority, n_minority = np.bincount(
            fit_language_model(df, **limit).levels[WHOLE_WORD].languages
        )
        assert 30 < n_majority < 70 and n_minority == 1
    with pytest.raises(ValueError, match="more than 1 "):
        fit_language_model(df, max_languages=1)


def test_sample_data_with_edge_cases_matches_reference_scorer(spark, odd_dir):
    def tokenize(text: str | None) -> list[str]:
        return [
            token
            for token in regex.findall(r"[\pL\pM]+", (text or "").lower())
            if regex.search(r"\pL", token)
        ]

    def extract_features(word: str, level: int) -> list[str]:
        padded = f" {word} " if level > 1 else word
        return (
            [padded[i : i + level] for i in range(len(padded) - level + 1)]
            if level
            else [word]
        )

    rows = read_rows(odd_dir)
    counts = defaultdict(Counter)
    expected = []
    training_rows = [
        row
        for row in rows
        if row["lang"] is not None and remainder(row["doc_id"], 4) != 2
    ]
    for row in training_rows:
        for level in LEVELS:
            counts[row["lang"], level].update(
                feature
                for word in tokenize(row["text"])
                for feature in extract_features(word, level)
            )
    doc_counts = Counter(row["lang"] for row in training_rows)
    totals = {key: counter.total() for key, counter in counts.items()}
    languages = sorted(
        doc_counts, key=lambda language: (-doc_counts[language], language)
    )

    def score_feature(feature: str, *key) -> float:
        return (
            math.log10(counts[key][feature] / totals[key]) + UNSEEN_PENALTY
            if feature in counts[key]
            else 0
        )

    def score_word(word: str) -> np.ndarray:
        for level in LEVELS:
            scores = (
                [score_feature(feature, language, level) for language in languages]
                for feature in extract_features(word, level)
            )
            if known_scores := list(filter(any, scores)):
                return np.mean(known_scores, axis=0)
        return np.zeros(len(languages))

    for row in rows:
        prediction = "und", 0.0
        if len(
            word_scores := np.array(
                [score_word(word) for word in tokenize(row["text"])]
            )
        ):
            odds = 10 ** (
                (word_scores.sum(axis=0) - word_scores.sum(axis=0).max())
                / math.sqrt(len(word_scores))
            )
            prediction = languages[odds.argmax()], float(
                word_scores.any(axis=1).mean() / odds.sum()
            )
        expected.append((row["doc_id"], remainder(row["doc_id"], 4) == 2, *prediction))
    assert_same_rows(
        queries.document_languages(spark, odd_dir), expected, tolerance=1e-4
    )


def test_held_out_accuracy(spark, medium_dir):
    predictions_df = queries.document_languages(spark, medium_dir).join(
        queries.read_documents(spark, medium_dir), "doc_id"
    )
    n_held_out, n_correct = (
        predictions_df.where("held_out")
        .agg(F.count("*"), F.count_if(F.expr("lang = lang_pred")))
        .first()
    )
    assert n_held_out > 200 and n_correct >= 0.97 * n_held_out
