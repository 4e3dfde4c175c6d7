"""Reference SQL for the queries in `spelling`."""

from aftertaste.queries.common_sql import (
    CORRECTED,
    SPACE,
    SUGGESTIONS,
    corrected_words_sql,
    concat_tokens_sql,
    build_query,
    verdict,
)
from aftertaste.queries.phrases_sql import CANDIDATE_BIGRAMS

_JUDGED = f"""{corrected_words_sql("blocklist")},
    judged AS (
      SELECT doc_id, pos::INTEGER AS word_no, token AS word, suggestion,
             {verdict("word", "j.doc_id = c.doc_id AND subject = token")} AS verdict
      FROM corrected c WHERE suggestion IS NOT NULL)"""

NEAREST_TERMS = build_query(
    SUGGESTIONS, "SELECT * FROM strange LEFT JOIN suggestions USING (word)"
)

CORRECTED_TEXTS = build_query(
    CORRECTED,
    f"""
    SELECT doc_id, {concat_tokens_sql("corrected", "coalesce(suggestion, token)")} AS corrected_text,
           (SELECT string_agg(token, '; ' ORDER BY pos) FROM corrected c
            WHERE c.doc_id = r.doc_id AND suggestion IS NOT NULL) AS corrections
    FROM reviews r""",
)

CORRECTION_COUNTS = build_query(
    CORRECTED,
    """
    SELECT token AS word, suggestion, count(*) AS n_occurrences, count(DISTINCT doc_id) AS n_reviews
    FROM corrected WHERE suggestion IS NOT NULL GROUP BY ALL""",
)

JUDGED_CORRECTIONS = build_query(_JUDGED, "SELECT * FROM judged")

OFFLINE_VERDICTS = build_query(
    corrected_words_sql("blocklist"),
    f"""questions AS (
      SELECT DISTINCT 'word' AS kind, doc_id, token AS subject, token IN (SELECT token FROM encoder_vocab) AS approved
      FROM corrected WHERE suggestion IS NOT NULL
      UNION ALL SELECT 'phrase', NULL, bigram, pmi_score IS NOT NULL FROM ({CANDIDATE_BIGRAMS}))""",
    """
    SELECT kind, doc_id, subject, if(approved, 'Answer: 1', '0') AS reply, approved::INTEGER AS verdict,
           (1 + length(subject) % 2)::INTEGER AS answered_in
    FROM questions""",
)

WHITELIST_WORDS = f"""
    SELECT word, row_number() OVER (ORDER BY word) AS place, count(*) AS n_replies,
           count(*) FILTER (contains(reply, '1')) AS n_approvals
    FROM (SELECT regexp_replace(subject, '^[{SPACE}]+|[{SPACE}]+$', '', 'g') AS word, reply FROM judge_replies
          WHERE kind = 'word' AND reply IS NOT NULL)
    WHERE word <> '' GROUP BY word HAVING n_approvals > 0"""

SECOND_PASS_CORRECTED_TEXTS = build_query(
    _JUDGED,
    """second_pass AS (
      SELECT *, if(token IN (SELECT word FROM judged WHERE verdict = 1), NULL, suggestion) AS upheld FROM corrected)""",
    """
    SELECT doc_id, coalesce(string_agg(coalesce(upheld, token), ' ' ORDER BY pos), '') AS corrected_text,
           count(suggestion)::INTEGER AS n_first, count(upheld)::INTEGER AS n_second
    FROM reviews LEFT JOIN second_pass USING (doc_id) GROUP BY doc_id""",
)
