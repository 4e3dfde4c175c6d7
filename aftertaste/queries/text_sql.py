"""Reference SQL for the queries in `text`."""

from aftertaste.queries.common_sql import (
    CLEANED,
    FLAGS,
    LIGHT,
    NORMALIZED,
    RULES,
    WORD,
    concat_tokens_sql,
    listed_words_sql,
    merged,
    posexplode_sql,
    sentiment_sql,
    build_query,
    words,
)
from aftertaste.queries.phrases_sql import MINED_RULES
from aftertaste.queries.spelling_sql import JUDGED_CORRECTIONS

TEXT_FLAGS = build_query(FLAGS, "SELECT * FROM flags")

CLEANED_TEXTS = build_query(CLEANED, "SELECT doc_id, cleaned FROM cleaned")

LIGHT_TEXTS = build_query(LIGHT, "SELECT * FROM light")

LEMMA_TEXTS = build_query(
    f"""forms AS (
      FROM {posexplode_sql("reviews", words("replace(lower(text), '!', ' ! ')"))} LEFT JOIN lemma_forms ON token = form)""",
    f"""
    SELECT doc_id, {concat_tokens_sql("forms", "coalesce(lemma, token)")} AS lemma_text,
           (SELECT count(*) FROM forms f WHERE f.doc_id = r.doc_id AND lemma <> token)::INTEGER AS n_changed
    FROM reviews r""",
)

TEXTS_WITHOUT_STOPWORDS = build_query(
    f"""tokens AS (
      SELECT *, token IN {listed_words_sql("stopword")} AS standard, token IN {listed_words_sql("extra_stopword")} AS extra
      FROM {posexplode_sql("reviews", words("text"))})""",
    f"""
    SELECT doc_id, {concat_tokens_sql("tokens", condition="NOT standard")} AS kept_text,
           (SELECT count(*) FROM tokens t WHERE t.doc_id = r.doc_id AND standard)::INTEGER AS n_removed,
           {concat_tokens_sql("tokens", condition="NOT standard AND NOT extra")} AS kept_text_extra
    FROM reviews r""",
)


def _delimit_words(text: str) -> str:
    """Return SQL that wraps each word in control characters, so that a literal replace matches whole words only."""
    return rf"regexp_replace({text}, '[{WORD}]+', chr(1) || '\0' || chr(2), 'g')"


_LOWERED = "lower(coalesce(text, ''))"

MERGED_TEXTS = build_query(
    RULES,
    f"""
    SELECT doc_id, {merged(_LOWERED)} AS merged_text,
           translate({merged(*map(_delimit_words, (_LOWERED, "phrase", "replacement")))}, chr(1) || chr(2), '')
             AS whole_word_text
    FROM reviews""",
)

RULE_HITS = build_query(
    RULES,
    """steps(turn, original, after, hits, alone) AS (
      SELECT 0::BIGINT, lower(text), lower(text), 0::BIGINT, 0::BIGINT FROM reviews WHERE text IS NOT NULL
      UNION ALL
      SELECT rules.turn, original, replace(after, phrase, replacement),
             if(phrase = '', 0, len(string_split(after, phrase)) - 1),
             if(phrase = '', 0, len(string_split(original, phrase)) - 1)
      FROM steps JOIN rules ON rules.turn = steps.turn + 1)""",
    """
    SELECT pass_no, ord, phrase, coalesce(sum(hits), 0)::BIGINT AS n_replaced, count(*) FILTER (hits > 0) AS n_reviews,
           coalesce(sum(alone), 0)::BIGINT AS n_alone
    FROM rules LEFT JOIN steps USING (turn) GROUP BY ALL""",
)

SENTIMENT_SCORES = build_query(
    sentiment_sql("reviews", "text"), "SELECT * FROM sentiments"
)

PREPROCESSED_REVIEWS = build_query(
    NORMALIZED,
    FLAGS,
    LIGHT,
    """
    SELECT doc_id, text, target, has_number, has_rating_number, final_text, light_text
    FROM normalized JOIN flags USING (doc_id) JOIN light USING (doc_id) WHERE target IN (0, 1)""",
)

ENRICHED_REVIEWS = build_query(
    NORMALIZED,
    FLAGS,
    RULES,
    sentiment_sql("normalized", "final_text"),
    f"""
    SELECT doc_id, target, has_number, has_rating_number, final_text_enriched,
           length(final_text)::INTEGER AS text_length, len({words("final_text_enriched")})::INTEGER AS n_tokens,
           sentiment
    FROM (SELECT *, {merged("final_text")} AS final_text_enriched FROM normalized WHERE target IN (0, 1))
    JOIN flags USING (doc_id) JOIN sentiments USING (doc_id)""",
)

# Each CTE shadows the input table of the same name for all queries nested inside it.
ADAPTED_REVIEWS = f"""
    WITH reviews AS (FROM reviews WHERE target IN (0, 1)) FROM (
      WITH word_lists AS MATERIALIZED (
        SELECT word, if(kind = 'extra_stopword', 'stopword', kind) AS kind FROM word_lists WHERE kind <> 'whitelist'
        UNION SELECT word, 'whitelist' FROM ({JUDGED_CORRECTIONS}) WHERE verdict = 1) FROM (
        WITH phrase_rules AS MATERIALIZED ({MINED_RULES})
        SELECT doc_id, target, has_number, has_rating_number, final_text, final_text_enriched, text_length, n_tokens,
               sentiment
        FROM ({ENRICHED_REVIEWS}) JOIN (SELECT doc_id, final_text FROM ({PREPROCESSED_REVIEWS})) USING (doc_id)))"""
