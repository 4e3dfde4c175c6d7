"""End-to-end query tests on small synthetic inputs with hand-computed expected results."""

import json
import math
from datetime import datetime

from aftertaste.queries import labelling, phrases, statistics, text
from tests.support import assert_same_rows, table


def write_input_tables(spark, tmp_path, **tables) -> str:
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def reviews(*texts: str) -> list[tuple]:
    return [
        (doc_id, review_text, "train", 1) for doc_id, review_text in enumerate(texts)
    ]


def test_pointwise_mutual_information(spark, tmp_path):
    # Nine tokens in total: ice 2, tea 4, hot 3.
    input_dir = write_input_tables(
        spark,
        tmp_path,
        reviews=reviews("ice tea", "Ice tea, hot tea", "hot tea", "hot"),
    )
    expected = [
        (1, "ice tea", 2, round(math.log2(2 * 9 / 8), 6)),
        (2, "hot tea", 2, round(math.log2(2 * 9 / 12), 6)),
    ]
    assert_same_rows(
        phrases.pmi_bigrams(spark, input_dir).where("scope = 'all'").drop("scope"),
        expected,
    )


def test_box_plot_stats(spark, tmp_path):
    # The quartiles are 10.25, 11.5 and 12.75, so the outlier fences are 6.5 and 16.5.
    rows = reviews(*("x" * length for length in (1, 10, 11, 12, 13, 40)))
    stats_df = statistics.box_stats(
        spark, write_input_tables(spark, tmp_path, reviews=rows, sentiment_lexicon=[])
    )
    assert_same_rows(
        stats_df.where("measure = 'text_length'"),
        [(1, "text_length", 10.25, 11.5, 12.75, 10.0, 13.0, 1, 1)],
    )


def test_earlier_phrase_rule_removes_and_creates_matches_for_later_rules(
    spark, tmp_path
):
    rules = [
        (1, 1, "go back", "return"),
        (2, 1, "never go", None),
        (2, 2, "never return", None),
    ]
    input_dir = write_input_tables(
        spark,
        tmp_path,
        reviews=reviews("Never go back, go back", "never go"),
        phrase_rules=rules,
    )
    expected = [
        (1, 1, "go back", 2, 1, 2),
        (2, 1, "never go", 1, 1, 2),
        (2, 2, "never return", 1, 1, 0),
    ]
    assert_same_rows(text.phrase_rule_hits(spark, input_dir), expected)


def test_mine_phrase_rules(spark, tmp_path):
    input_dir = write_input_tables(
        spark,
        tmp_path,
        reviews=reviews("went back soon", "ice tea", "hot soup"),
        emoji_names=[],
        spelling_terms=[],
        lemma_forms=[("went", "go")],
        judge_replies=[
            ("phrase", "ice tea", None, "1"),
            ("phrase", "hot soup", None, "1"),
        ],
        word_lists=[("hot soup", "phrase_remove"), ("fish pie", "phrase_add")],
        phrase_rules=[(2, 7, "so good", "great"), (4, 1, "old rule", None)],
    )
    expected = [(2, 7, "so good", "great"), (3, 1, "go back soon", "go_back_soon")]
    expected += [(4, 1, "fish pie", "fish_pie"), (4, 2, "ice tea", "ice_tea")]
    assert_same_rows(phrases.mine_phrase_rules(spark, input_dir), expected)


def test_annotation_retries_failed_calls_until_done(spark, tmp_path):
    response_body = json.dumps({"choices": [{"message": {"content": "1"}}]})
    call_log = [
        (0, "alpha", 500),
        (0, "alpha", 429),
        (0, "alpha", 200),
        (1, "alpha", 200),
        (0, "beta", 200),
    ]
    call_log += [(1, "beta", None), (1, "beta", 200)]
    calls = [
        (call_id, doc_id, annotator, datetime(2025, 1, 1), status, response_body)
        for call_id, (doc_id, annotator, status) in enumerate(call_log)
    ]
    input_dir = write_input_tables(
        spark, tmp_path, reviews=reviews("a", "b"), annotator_calls=calls
    )
    expected = [(1, "alpha", 2, 1), (2, "alpha", 1, 1), (3, "alpha", 1, 0)]
    expected += [(1, "beta", 2, 1), (2, "beta", 1, 0), (3, "beta", 0, 0)]
    assert_same_rows(labelling.annotate_until_done(spark, input_dir), expected)
