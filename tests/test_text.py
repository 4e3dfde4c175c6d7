"""Example-based tests for the text processing rules, using synthetic reviews."""

import math

import pytest
from pyspark.sql import functions as F

from aftertaste.functions import text
from aftertaste.functions.emoji import EmojiNames
from aftertaste.functions.replies import parse_rating, parse_verdict
from aftertaste.operators.features import with_sentiment
from aftertaste.operators.normalize import clean_text, light_clean, normalize
from aftertaste.operators.phrases import PhraseRules
from aftertaste.operators.resources import Resources, with_extra_stopwords
from aftertaste.sources.catalog import Catalog
from tests.awkward_rows import ASTRAL_LETTER, NO_BREAK, THUMB, TONE, ZERO_WIDTH
from tests.support import collect_column, table, texts

EMOJI = EmojiNames({THUMB: "thumbs_up", THUMB + TONE: "Thumb-2", TONE: f"tone{THUMB}"})


def assert_expression_results(spark, expression, cases: dict):
    assert dict(zip(cases, collect_column(texts(spark, *cases), expression))) == cases


def test_lowercasing_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        assert_expression_results(
            spark, clean_text("text", EMOJI), {"I LIKE CAFÉ": "i like café"}
        )
        assert_expression_results(
            spark,
            F.concat(text.terms("text"), text.encoder_tokens("text")),
            {"ÉCLAIR": ["éclair"] * 2},
        )
    finally:
        locale_class.setDefault(original_locale)


def test_clean_text_removes_characters_without_leaving_extra_spaces(spark):
    cases = {
        "Soup  was 10/10, WOW!": "soup was wow!",
        "We did n't re-order": "we did nt reorder",
        "Crème brûlée, $9.50": "crème brûlée",
        f"nice{THUMB}": "nicethumbs_up",
        f"{THUMB}{TONE}": "Thumb",
        f"a{NO_BREAK}\tb{ZERO_WIDTH}c ½{ASTRAL_LETTER}": f"a bc ½{ASTRAL_LETTER}",
        "İYİ ΟΔΟΣ": "iyi οδος",
        "42 ...": "",
        None: "",
    }
    assert_expression_results(spark, clean_text("text", EMOJI), cases)


def test_light_clean_replaces_longest_emoji_match_non_recursively(spark):
    cases = {
        " Soup \r\n was 10/10, WOW! ": "Soup was 10/10, WOW!",
        f"a{THUMB}{TONE}{THUMB}b": "a:Thumb-2::thumbs_up:b",
        TONE: f":tone{THUMB}:",
        "\N{DUMPLING}": "\N{DUMPLING}",
    }
    assert_expression_results(spark, light_clean("text", EMOJI), cases)


def test_emoji_names_support_ascii_keys_and_empty_mapping(spark):
    assert_expression_results(
        spark,
        EmojiNames({":)": "smile", "^": "hat"}).spell_out("text"),
        {"a:):^": "a:smile:::hat:"},
    )
    empty_names = EmojiNames({})
    assert_expression_results(
        spark,
        F.concat_ws("/", empty_names.spell_out("text"), empty_names.count("text")),
        {THUMB: f"{THUMB}/0"},
    )


def test_rating_number_must_follow_cue_phrase_or_start_text(spark):
    matches = ["I give it a 9", "RATED10", "2 of us ate", f"(it's a{NO_BREAK}0)"]
    non_matches = [
        "score 11",
        "rating: 5",
        "overrated 3 times",
        " 2 of us",
        "rate 05",
        "rate 5é",
        "i  give 5",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        text.has_rating_number("text"),
        dict.fromkeys(matches, True) | dict.fromkeys(non_matches, False),
    )


def test_tokenisers(spark):
    sample = "Don't go_back: 5 A1 cafés!! x"
    assert_expression_results(
        spark, text.terms("text"), {sample: ["don", "go_back", "a1", "cafés"], None: []}
    )
    assert_expression_results(
        spark,
        text.tokenise_with_exclamations("text"),
        {"so!good, !!": ["so", "!", "good,", "!", "!"]},
    )
    assert_expression_results(
        spark,
        text.encoder_tokens("text"),
        {f"It's 5{THUMB}": ["it", "'", "s", "5", THUMB]},
    )
    assert_expression_results(
        spark, text.n_words("text"), {"": 0, " ": 0, f"a{NO_BREAK}b\nc{ZERO_WIDTH}d": 3}
    )


def test_parses_ratings_and_verdicts_from_replies(spark):
    reply = F.col("text")
    parsed = F.array(
        parse_rating(reply),
        parse_rating(reply, strict=True),
        parse_verdict(reply),
        parse_verdict(reply, True),
    )
    cases = {
        "-1 negative": [-1, -1, 1, None],
        "1.": [None, None, 1, None],
        "10": [10, None, 1, None],
        " 0": [0, 0, 0, 0],
        "+01": [1, 1, 1, 1],
        "yes": [None, None, 0, None],
        None: [None, None, None, None],
    }
    assert_expression_results(spark, parsed, cases)


@pytest.mark.parametrize(
    ("whole_words", "expected"),
    [
        (
            False,
            [
                "nno_return",
                "nice_team",
                "ice_tea ice_tea",
                f"{ASTRAL_LETTER}ice_tea",
                "$0\\ a-b",
            ],
        ),
        (
            True,
            [
                "no_return",
                "nice team",
                "ice_tea ice_tea",
                f"{ASTRAL_LETTER}ice tea",
                "$0\\ a-b",
            ],
        ),
    ],
)
def test_phrase_rules_apply_literally_and_in_order(spark, whole_words, expected):
    rules = [
        (2, 1, "ice tea", None),
        (1, 2, "never again", "no_return"),
        (1, 1, "ever again", "no_return"),
    ]
    phrase_rules = PhraseRules(
        table(spark, "phrase_rules", [*rules, (3, 1, "a.b", "$0\\"), (3, 2, "", "x")])
    )
    reviews_df = texts(
        spark,
        "never again",
        "nice team",
        "ice tea ice tea",
        f"{ASTRAL_LETTER}ice tea",
        "a.b a-b",
    )
    assert (
        collect_column(
            phrase_rules.merge(reviews_df, "text", "merged", whole_words), "merged"
        )
        == expected
    )


def test_sentiment_rules(spark):
    entries = [
        ("tasty", 2.0, None, False),
        ("bad", -1.0, None, False),
        ("very", None, 0.293, False),
    ]
    lexicon_df = table(
        spark, "sentiment_lexicon", [*entries, ("not", None, None, True)]
    )
    raw_scores = {
        "Tasty": 2,
        "not a tasty": -1.48,
        "not not tasty": 2 * 0.74**2,
        "not one two three tasty": 2,
        "tasty !": 2.292,
        "bad!!!!!!": -1 - 4 * 0.292,
        "tasty?": 2,
        "tasty???": 2.54,
        "tasty????": 2.96,
        "TASTY": 2,
        "so TASTY": 2.733,
        "very, very so BAD": -1 - 0.733 - 0.293 * (0.95 + 0.9),
        "tasty BUT bad but bad": 1 - 3,
        "tasty bad bad !": 0,
        None: 0,
    }
    scored_df = with_sentiment(
        texts(spark, *raw_scores),
        Resources(Catalog(spark, sentiment_lexicon=lexicon_df)).lexicon,
    )
    assert collect_column(scored_df, "sentiment") == [
        round(score / math.sqrt(score**2 + 15), 4) for score in raw_scores.values()
    ]


def test_normalize_corrects_spelling_then_lemmatises_once_then_drops_stopwords(spark):
    catalog = Catalog(
        spark,
        spelling_terms=table(
            spark, "spelling_terms", [("pastas", 9), ("the", 9), ("good!", 9)]
        ),
        word_lists=table(
            spark,
            "word_lists",
            [("the", "stopword"), ("i", "stopword"), ("pestos", "whitelist")],
        ),
        lemma_forms=table(
            spark, "lemma_forms", [("pastas", "pasta"), ("pasta", "dough"), ("me", "I")]
        ),
    )
    normalized_df = normalize(
        texts(spark, "The psatas, the pestos: good!", "i me", "the", None),
        Resources(catalog),
    )
    assert collect_column(normalized_df, "final_text") == [
        "pasta pestos good !",
        "I",
        "",
        "",
    ]


def test_extra_stopwords_are_removed_when_enabled(spark):
    catalog = Catalog(
        spark,
        word_lists=table(
            spark, "word_lists", [("the", "stopword"), ("oh", "extra_stopword")]
        ),
    )
    normalized_df = normalize(
        texts(spark, "Oh the soup"), Resources(with_extra_stopwords(catalog))
    )
    assert collect_column(normalized_df, "final_text") == ["soup"]


def test_normalize_without_resources_only_cleans_text(spark):
    assert collect_column(
        normalize(texts(spark, "The psata!"), Resources(Catalog(spark))), "final_text"
    ) == ["the psata !"]
