"""Reference SQL for the output tables of `streams` after all input has been processed."""

from aftertaste.queries.common_sql import (
    DECISIONS,
    LIGHT,
    NORMALIZED,
    PARSED_CALLS,
    RECORDS,
    posexplode_sql,
    sentiment_sql,
    build_query,
    terms,
)

LATEST_RECORDS = build_query(RECORDS, "SELECT * FROM latest_records")

STORED_VOTES = build_query(
    PARSED_CALLS, "SELECT doc_id, annotator, rating, call_id FROM votes"
)

CURRENT_LABELS = build_query(
    PARSED_CALLS,
    DECISIONS,
    """
    SELECT doc_id,
           CASE WHEN count(*) = 1 THEN 'single' WHEN count(DISTINCT rating) = 1 THEN 'agreed'
                WHEN decision IS NULL THEN 'disputed' ELSE 'decided' END AS label_status,
           if(count(DISTINCT rating) = 2, decision, max(rating) FILTER (annotator = 'alpha')) AS label
    FROM votes LEFT JOIN decisions USING (doc_id) WHERE annotator IN ('alpha', 'beta') GROUP BY doc_id, decision""",
)

DAILY_CALL_OUTCOMES = build_query(
    PARSED_CALLS,
    """
    SELECT annotator, called_at::DATE AS call_day, count(*) AS n_calls, count(*) FILTER (status = 429) AS n_throttled,
           count(*) FILTER (status IS NULL OR status >= 400 AND status <> 429) AS n_failed,
           count(*) FILTER (status < 400 AND rating IS NULL) AS n_unusable, count(rating) AS n_rated,
           count(rating) / count(*) AS rated_share
    FROM calls GROUP BY ALL""",
)

PREPROCESSED_TEXTS = build_query(
    NORMALIZED,
    LIGHT,
    "SELECT doc_id, final_text, light_text FROM normalized JOIN light USING (doc_id)",
)

TERM_TOTALS = f"""
    SELECT token AS term, count(*) AS n_occurrences, count(DISTINCT doc_id) AS n_reviews,
           count(*) FILTER (target = 0) AS n_negative, count(*) FILTER (target = 1) AS n_positive
    FROM {posexplode_sql("reviews", terms("text"))} JOIN reviews USING (doc_id) GROUP BY token"""

DAILY_SENTIMENT = build_query(
    sentiment_sql("reviews", "text"),
    """
    SELECT posted_at::DATE AS posted_day, count(*) AS n_reviews, count(*) FILTER (sentiment > 0) AS n_positive,
           count(*) FILTER (sentiment < 0) AS n_negative, avg(sentiment) AS mean_sentiment
    FROM reviews JOIN sentiments USING (doc_id) WHERE posted_at IS NOT NULL GROUP BY ALL""",
)
