"""Reference SQL for the exact queries in `statistics`."""

from aftertaste.queries.common_sql import (
    CLEANED,
    CONTENT_TERMS,
    LABELLED,
    NORMALIZED,
    RULES,
    listed_words_sql,
    merged,
    sentiment_sql,
    build_query,
    words,
)
from aftertaste.queries.text_sql import ENRICHED_REVIEWS

MEASURES = f"""{sentiment_sql("reviews", "text")},
    measures AS (
      SELECT target, unnest(['text_length', 'n_tokens', 'sentiment']) AS measure,
             unnest([length(text), len({words("text")}), sentiment]) AS value
      FROM {LABELLED} JOIN sentiments USING (doc_id) WHERE text <> '')"""

_QUARTILES = "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3"

TOP_WORDS = build_query(
    CLEANED,
    f"""
    SELECT target, row_number() OVER (PARTITION BY target ORDER BY count(*) DESC, token)::INTEGER AS place,
           token AS word, count(*) AS frequency,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY target) AS freq_percent
    FROM cleaned_words JOIN {LABELLED} USING (doc_id) WHERE token NOT IN {listed_words_sql("stopword")}
    GROUP BY target, token QUALIFY place <= 20""",
)

WORD_SHARES = build_query(
    NORMALIZED,
    RULES,
    f"""staged AS (
      SELECT unnest(['before', 'after']) AS stage, target, unnest([final_text, enriched]) AS text
      FROM (SELECT *, {merged("final_text")} AS enriched FROM normalized WHERE target IN (0, 1)))""",
    f"""
    SELECT stage, target, row_number() OVER (PARTITION BY stage, target ORDER BY count(*) DESC, word)::INTEGER AS place,
           word, count(*) AS frequency, sum(count(*)) OVER (PARTITION BY stage, target)::BIGINT AS n_words,
           100 * frequency / n_words AS freq_percent
    FROM (SELECT stage, target, unnest({words("text")}) AS word FROM staged)
    GROUP BY stage, target, word QUALIFY place <= 20""",
)

_SUMMARY = f"""
    SELECT target, measure, count(*) AS n_reviews, avg(value) AS mean_value, stddev_samp(value) AS std_value,
           min(value) AS min_value, {_QUARTILES}, max(value) AS max_value
    FROM measures GROUP BY ALL"""

CLASS_SUMMARIES = build_query(MEASURES, _SUMMARY)

ENRICHED_CLASS_SUMMARIES = build_query(
    f"""measures AS (
      SELECT target, unnest(['text_length', 'n_tokens', 'sentiment']) AS measure,
             unnest([text_length, n_tokens, sentiment]) AS value
      FROM ({ENRICHED_REVIEWS}))""",
    _SUMMARY,
)

BOX_PLOT_STATS = build_query(
    MEASURES,
    f"""boxes AS (
      SELECT *, round(q1 - 1.5 * (q3 - q1), 8) AS low, round(q3 + 1.5 * (q3 - q1), 8) AS high
      FROM (SELECT target, measure, {_QUARTILES} FROM measures GROUP BY ALL))""",
    """
    SELECT target, measure, q1, q2, q3, min(value) FILTER (value >= low) AS whisker_low,
           max(value) FILTER (value <= high) AS whisker_high, count(*) FILTER (value < low) AS n_below,
           count(*) FILTER (value > high) AS n_above
    FROM measures JOIN boxes USING (target, measure) GROUP BY ALL""",
)

VENUE_DIGESTS = build_query(
    CONTENT_TERMS,
    """favourites AS (
      SELECT venue_id, target, token FROM content JOIN reviews USING (doc_id) GROUP BY venue_id, target, token
      QUALIFY row_number() OVER (PARTITION BY venue_id, target ORDER BY count(*) DESC, token) = 1)""",
    """
    SELECT venue_id, count(*) AS n_reviews, count(*) FILTER (target IN (0, 1)) AS n_labelled,
           avg(target) FILTER (target IN (0, 1)) AS positive_share, max(token) FILTER (target = 1) AS top_positive,
           max(token) FILTER (target = 0) AS top_negative
    FROM reviews LEFT JOIN favourites USING (venue_id, target) WHERE venue_id IS NOT NULL GROUP BY venue_id""",
)
