"""SQL equivalents of the queries in `audits`."""

from aftertaste.queries.common_sql import (
    CLEANED,
    CORRECTED,
    FLAGS,
    RATED,
    listed_words_sql,
    build_query,
    words,
)

COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
           (SELECT count(*) FROM {table}) AS n_rows, n_filled
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE n_filled)
    JOIN (DESCRIBE {table}) USING (column_name)"""
    for table in ("reviews", "annotator_calls")
)

FLAG_COUNTS = build_query(
    FLAGS,
    """attributes AS (
      SELECT split, target::VARCHAR AS target, ends_with(text, ';')::VARCHAR AS ends_with_semicolon,
             if(text IS NULL, NULL, has_emoji)::VARCHAR AS has_emoji,
             if(text IS NULL, NULL, has_number)::VARCHAR AS has_number
      FROM reviews JOIN flags USING (doc_id))""",
    """
    SELECT split, attribute, attribute_value, count(*) AS n_reviews,
           count(*) / sum(count(*)) OVER (PARTITION BY split, attribute) AS share
    FROM attributes UNPIVOT (attribute_value FOR attribute IN (target, ends_with_semicolon, has_emoji, has_number))
    GROUP BY split, attribute, attribute_value""",
)

MISSING_TEXTS = build_query(
    CLEANED,
    f"""
    SELECT * FROM (
      SELECT doc_id, text, split, target,
             CASE WHEN text IS NULL THEN 'null_text' WHEN len({words("text")}) = 0 THEN 'blank'
                  WHEN cleaned = '' THEN 'no_words'
                  WHEN doc_id NOT IN (SELECT doc_id FROM cleaned_words WHERE token NOT IN {listed_words_sql("stopword")})
                  THEN 'only_stopwords' END AS reason
      FROM cleaned)
    WHERE reason IS NOT NULL""",
)

SPOT_CHECK_LISTS = build_query(
    RATED,
    FLAGS,
    CORRECTED,
    """members AS (
      SELECT 'neutral' AS list_name, doc_id, NULL AS last_place FROM rated WHERE consensus = 0
      UNION SELECT 'number', doc_id, 3 FROM flags WHERE has_number
      UNION SELECT 'rating', doc_id, NULL FROM flags WHERE has_rating_number
      UNION SELECT 'corrected', doc_id, 5 FROM corrected WHERE suggestion IS NOT NULL)""",
    """
    SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY doc_id) AS place, doc_id, text
    FROM members JOIN reviews USING (doc_id) QUALIFY last_place IS NULL OR place <= last_place""",
)
