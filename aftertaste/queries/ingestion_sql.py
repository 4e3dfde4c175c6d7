"""Reference SQL for the queries in `ingestion`."""

from aftertaste.queries.common_sql import DICTIONARY, RECORDS, RULES, build_query

DELIVERED_RECORDS = build_query(
    RECORDS, "SELECT file_name, doc_id, split, text FROM records"
)

FILE_CHECKS = build_query(
    RECORDS,
    """
    SELECT file_name, arg_min(is_header, line_no) AS header_ok, count(*) AS n_lines,
           count(*) FILTER (kind = 'skipped') AS n_skipped, count(*) FILTER (kind = 'no_separator') AS n_no_separator,
           count(*) FILTER (kind = 'bad_id') AS n_bad_id, count(*) FILTER (kind = 'bad_text') AS n_bad_text,
           count(doc_id) AS n_records, count(doc_id) - count(DISTINCT doc_id) AS n_repeated_ids,
           count(doc_id) FILTER (ends_with(field, ';')) AS n_semicolon
    FROM lines GROUP BY file_name""",
)

MERGED_REVIEWS = build_query(
    RECORDS,
    """old AS (
      SELECT doc_id, split, nullif(if(split = 'train', rtrim(text, ';'), text), '') AS text, target FROM reviews)""",
    """
    SELECT doc_id, split, text, if(merge_action IN ('kept', 'unchanged'), target, NULL) AS target, merge_action
    FROM (SELECT coalesce(o.doc_id, n.doc_id) AS doc_id, coalesce(o.split, n.split) AS split,
                 if(n.doc_id IS NULL, o.text, n.text) AS text, target,
                 CASE WHEN n.doc_id IS NULL THEN 'kept' WHEN o.doc_id IS NULL THEN 'inserted'
                      WHEN o.text IS DISTINCT FROM n.text THEN 'updated' ELSE 'unchanged' END AS merge_action
          FROM old o FULL JOIN latest_records n ON o.doc_id = n.doc_id)""",
)

CSV_ROUNDTRIP_REVIEWS = "SELECT doc_id, text, split, target FROM reviews"

SPELLING_DICTIONARY = build_query(DICTIONARY, "SELECT * FROM dictionary")

PUBLISHED_ENTRIES = build_query(
    RULES,
    """
    SELECT kind AS resource, row_number() OVER (PARTITION BY kind ORDER BY word)::INTEGER AS place, word AS entry,
           NULL::VARCHAR AS replacement
    FROM (SELECT DISTINCT * FROM word_lists WHERE kind IN ('blocklist', 'whitelist'))
    UNION ALL
    SELECT ['trigram_groups', 'bigram_groups', 'trigram_list', 'bigram_list'][pass_no],
           row_number() OVER (PARTITION BY pass_no ORDER BY ord)::INTEGER, phrase, replacement
    FROM rules WHERE pass_no BETWEEN 1 AND 4""",
)
