"""Tests for the Arrow batch path used on large corpora, with thresholds lowered so small inputs trigger it.

All texts are synthetic.
"""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aftertaste.ml import log_loss, logistic
from aftertaste.operators import features, normalize
from aftertaste.operators.resources import Resources
from aftertaste.operators.term_weights import with_terms
from aftertaste.plans import sizing
from aftertaste.sources.catalog import Catalog
from tests.support import create_df, collect_rows, table

TEXT_FRAGMENTS = (
    *"good GOOD Good! (bad) BAD very slightly not but BUT the soups suop soup a A 10 7 11 ٣ rate RATED it's".split(),
    *"I give this ſcore score: x_y ... ! ?? é ÉCLAIR éclair İ ΟΔΟΣ 𐐀𐐨 ａａ ½ Ⅷ 寿司 👍 👍🏽 🙂 :) e\u0301".split(),
    *("good soup", "give it a", "\x00", "\x1f", "\x7f", "\u200b"),
)
SEPARATORS = (
    *" " * 12,
    "",
    "",
    "   ",
    "\t",
    "\r\n",
    "\x0b",
    "\x0c",
    "\x85",
    "\xa0",
    "\u2028",
    "\u3000",
)
TABLES = {
    "emoji_names": [("👍", "Thumb_up"), ("👍🏽", "thumb-2 é")],
    "spelling_terms": [
        ("soup", 9),
        ("good", 9),
        ("soups", 2),
        ("the", 9),
        ("but", 9),
        ("not", 9),
        ("bad", 9),
    ],
    "word_lists": [("the", "stopword"), ("a", "stopword")],
    "lemma_forms": [("soups", "Soup")],
    "phrase_rules": [
        (1, 1, "good soup", "very GOOD"),
        (2, 1, "very GOOD", None),
        (2, 2, "é ", ""),
    ],
    "sentiment_lexicon": [
        ("good", 1.9, None, False),
        ("bad", -2.5, 0.1, False),
        ("éclair", 0.7, None, False),
        ("οδος", 0.3, None, True),
        ("but", 0.2, None, False),
        ("very", None, 0.293, False),
        ("slightly", 0.0, -0.293, False),
        ("not", None, None, True),
    ],
}
STEPS = {
    "cleaned": lambda df, resources: normalize.with_cleaned_text(df, resources.emoji),
    "word_counts": lambda df, resources: normalize.clean_and_count_words(df, resources)[
        1
    ],
    "phrases": lambda df, resources: resources.phrase_rules.merge(df, "text", "merged"),
    "sentiment": lambda df, resources: features.with_sentiment(df, resources.lexicon),
    "measures": lambda df, resources: features.with_text_metrics(df, resources.lexicon),
    "terms": lambda df, resources: with_terms(df),
    "light_features": features.light_features,
    "word_features": lambda df, resources: with_terms(
        features.word_features(df, resources), "processed_text"
    ),
}


@pytest.fixture(scope="module")
def resources(spark):
    return Resources(
        Catalog(
            spark, **{name: table(spark, name, rows) for name, rows in TABLES.items()}
        ),
        searches={},
    )


@pytest.fixture(scope="module")
def reviews(spark):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choice(TEXT_FRAGMENTS) + rng.choice(SEPARATORS)
            for _ in range(rng.randrange(9))
        )
        for _ in range(3000)
    ]
    # Include deliberately invalid UTF-8, followed by a batch with no tokens.
    encoded_texts = [
        *(text.encode() for text in texts),
        b"good\xffgood soup",
        b"bad \x80 7",
        b"not good\xc3",
    ]
    batches = enumerate(encoded_texts), [(-1, None), (-2, b""), (-3, b" ")]
    texts_df, blank_df = (
        create_df(spark, "doc_id bigint, text binary", batch).coalesce(1)
        for batch in batches
    )
    return texts_df.union(blank_df).withColumn("text", F.col("text").cast("string"))


def collect_dtypes_and_rows(df):
    columns = (
        F.col(name).cast("binary") if dtype == "string" else name
        for name, dtype in df.dtypes
    )
    return df.dtypes, sorted(collect_rows(df.select(*columns)))


@pytest.mark.parametrize("step", STEPS)
def test_batched_output_matches_row_wise_output(reviews, resources, monkeypatch, step):
    monkeypatch.setattr(sizing, "BATCHED_BYTES", float("inf"))
    expected = collect_dtypes_and_rows(STEPS[step](reviews, resources))
    monkeypatch.setattr(sizing, "BATCHED_BYTES", 0)
    assert collect_dtypes_and_rows(STEPS[step](reviews, resources)) == expected


def test_large_corpus_plan_avoids_higher_order_functions(
    reviews, resources, monkeypatch
):
    monkeypatch.setattr(sizing, "BATCHED_BYTES", 0, raising=False)
    plan = (
        STEPS["word_features"](reviews, resources)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not [
        name
        for name in ("aggregate(", "exists(", "filter(", "sort_array(", "split(")
        if name in plan
    ]


@pytest.mark.parametrize("head_terms", [100, 11])
def test_large_fit_computes_and_converts_rows_only_once(spark, monkeypatch, head_terms):
    columns = (
        "int(id % 7 < 3 OR id % 11 = 0) AS target",
        "array(double(id % 5)) AS numbers",
    )
    term_columns = (
        "array(id % 3, 3 + id % 11) AS keys",
        "array(if(id < 12, 9D, 1D), 0.5D) AS values",
    )
    df = spark.range(400, numPartitions=2).selectExpr(*columns, *term_columns)

    def compute_margins(train_df):
        model = logistic.fit_logistic(train_df, ["numbers"], "keys", "values")
        return collect_rows(
            model.with_margin(df, "keys", "values", "margin")
            .sort(*df.columns)
            .select("margin")
        )

    expected = compute_margins(df)
    rows_computed = spark.sparkContext.accumulator(0)

    @F.arrow_udf("array<double>")
    def count_rows(values: pa.Array) -> pa.Array:
        rows_computed.add(len(values))
        return values

    scanned_dfs, original_add_up = [], log_loss.add_up
    monkeypatch.setattr(logistic, "MANY_REVIEWS", 0)
    monkeypatch.setattr(logistic, "HEAD_TERMS", head_terms)
    monkeypatch.setattr(
        log_loss,
        "add_up",
        lambda input_df, size, func: scanned_dfs.append(input_df)
        or original_add_up(input_df, size, func),
    )
    np.testing.assert_allclose(
        compute_margins(df.withColumn("values", count_rows("values"))),
        expected,
        atol=0.01,
    )
    assert {dtype for input_df in scanned_dfs for _, dtype in input_df.dtypes} == {
        "binary"
    }
    assert rows_computed.value == 400


def test_correlated_terms_do_not_slow_convergence_of_large_fit(spark, monkeypatch):
    monkeypatch.setattr(log_loss, "COUPLED_TERMS", 2)
    passes, original_add_up = [], log_loss.add_up
    monkeypatch.setattr(
        log_loss, "add_up", lambda *args: passes.append(1) or original_add_up(*args)
    )
    term_columns = (
        "array(id % 20, 20 + if(id % 97 = 0, id % 19, id % 20)) AS keys",
        "array(1D, 0.2D + id % 20 / 9) AS values",
    )
    df = spark.range(20_000, numPartitions=2).selectExpr(
        "int(pmod(hash(id), 23) <= id % 20) AS target", *term_columns
    )
    logistic.fit_logistic(df, [], "keys", "values")
    assert len(passes) <= 8
