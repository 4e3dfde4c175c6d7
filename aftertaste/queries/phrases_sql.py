"""Reference SQL for the exact queries in `phrases`."""

from aftertaste.queries.common_sql import (
    CONTENT_TERMS,
    NORMALIZED,
    SCOPED,
    bigram_ranks_sql,
    followers,
    listed_words_sql,
    posexplode_sql,
    build_query,
    terms,
    verdict,
    words,
)

_CANDIDATES = f"""{CONTENT_TERMS},
    candidates AS (
      SELECT bigram, frequency, if(by_frequency <= 50, frequency, NULL) AS frequency_x,
             if(by_pmi <= 50, frequency, NULL) AS frequency_y, if(by_pmi <= 50, pmi_score, NULL) AS pmi_score
      FROM bigrams WHERE scope = 'all' AND (by_frequency <= 50 OR by_pmi <= 50))"""

_VERDICT = verdict("phrase", "subject = bigram")

_CURATED = f"""
    curated AS (
      SELECT phrase, row_number() OVER (ORDER BY phrase)::INTEGER AS ord, replace(phrase, ' ', '_') AS replacement
      FROM ((SELECT bigram AS phrase FROM candidates WHERE {_VERDICT} = 1 EXCEPT {listed_words_sql("phrase_remove")})
            UNION {listed_words_sql("phrase_add")}))"""

_CORPUS = f"{NORMALIZED}, corpus AS (FROM normalized WHERE target IN (0, 1))"

_TOP_NGRAMS_SELECT = """
    SELECT scope, n, row_number() OVER (PARTITION BY scope, n ORDER BY count(*) DESC, ngram)::INTEGER AS place, ngram,
           count(*) AS frequency
    FROM (SELECT scope, unnest([2, 3]) AS n, unnest([bigram, trigram]) AS ngram FROM scoped)
    WHERE ngram IS NOT NULL GROUP BY scope, n, ngram QUALIFY place <= 20"""

TOP_NGRAMS = build_query(CONTENT_TERMS, _TOP_NGRAMS_SELECT)

TOP_NORMALIZED_NGRAMS = build_query(
    _CORPUS,
    f"content AS {followers(posexplode_sql('corpus', terms('final_text')))}",
    SCOPED,
    _TOP_NGRAMS_SELECT,
)

TOP_PMI_BIGRAMS = build_query(
    CONTENT_TERMS,
    "SELECT scope, by_pmi AS place, bigram, frequency, pmi_score FROM bigrams WHERE by_pmi <= 20",
)

ANCHOR_TRIGRAMS = build_query(
    CONTENT_TERMS,
    """
    SELECT trigram, count(*) AS frequency, row_number() OVER (ORDER BY count(*) DESC, trigram) AS place
    FROM content WHERE contains(trigram, 'go back') GROUP BY trigram""",
)

BIGRAM_RANKING_COMPARISON = build_query(
    CONTENT_TERMS,
    """lists AS (
      SELECT scope, bigram, unnest(['frequency', 'pmi']) AS measure, unnest([by_frequency, by_pmi]) AS place,
             unnest([frequency, pmi_score]) AS score
      FROM bigrams)""",
    """
    SELECT measure, place, n.bigram AS bigram_0, n.score AS score_0, p.bigram AS bigram_1, p.score AS score_1
    FROM (FROM lists WHERE scope = 'negative' AND place <= 20) n
    FULL JOIN (FROM lists WHERE scope = 'positive' AND place <= 20) p USING (measure, place)""",
)

CANDIDATE_BIGRAMS = build_query(
    _CANDIDATES,
    """
    SELECT bigram,
           row_number() OVER (ORDER BY pmi_score DESC NULLS LAST, frequency_x DESC NULLS LAST, bigram)::INTEGER
             AS place, frequency_x, frequency_y, pmi_score
    FROM candidates""",
)

JUDGED_BIGRAMS = build_query(
    _CANDIDATES,
    f"SELECT bigram, frequency, pmi_score, {_VERDICT} AS verdict FROM candidates",
)

CURATED_PHRASES = build_query(
    _CANDIDATES,
    _CURATED,
    f"SELECT *, if(phrase IN {listed_words_sql('phrase_add')}, 'added', 'judged') AS origin FROM curated",
)

KEYWORD_BIGRAMS = build_query(
    CONTENT_TERMS,
    """
    SELECT keyword, bigram, count(*) AS frequency, bigram IN (SELECT phrase FROM phrase_rules) AS has_rule
    FROM (SELECT bigram, unnest(['good', 'food', 'service', 'restaurant', 'price']) AS keyword FROM content)
    WHERE contains(bigram, keyword) GROUP BY keyword, bigram""",
)

MINED_RULES = build_query(
    _CORPUS,
    f"by_term AS (SELECT *, 'all' AS scope FROM {followers(posexplode_sql('corpus', terms('final_text')))})",
    f"by_word AS (SELECT *, 'all' AS scope FROM {followers(posexplode_sql('corpus', words('final_text')))})",
    f"""candidates AS (
      SELECT bigram FROM {bigram_ranks_sql("by_term")} WHERE by_frequency <= 50
      UNION SELECT bigram FROM {bigram_ranks_sql("by_word")} WHERE by_pmi <= 50)""",
    _CURATED,
    """
    SELECT pass_no, ord, phrase, replacement FROM phrase_rules WHERE pass_no IN (1, 2)
    UNION ALL
    SELECT 3, row_number() OVER (ORDER BY trigram)::INTEGER, trigram, replace(trigram, ' ', '_')
    FROM by_term WHERE contains(trigram, 'go back') GROUP BY trigram
    UNION ALL
    SELECT 4, ord, phrase, replacement FROM curated""",
)
