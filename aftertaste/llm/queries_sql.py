"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

EXACT_DUPLICATES = """
WITH normalised AS (
    SELECT doc_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY content)
"""

FILTER_ORDERS = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part,
        concat(
            if(len(words) < 100, 'A', ''),
            if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(content, '[A-Z]')) > 10 * length(content), 'C', ''),
            if(regexp_matches(content, '[#$%&*|]'), 'D', ''),
            if(min(doc_id) OVER (PARTITION BY content) < doc_id, 'E', '')
        ) AS failed,
        EXISTS (FROM labels WHERE labels.doc_id = texts.doc_id AND quality = 1) AS good,
        EXISTS (FROM labels WHERE labels.doc_id = texts.doc_id AND toxic = 1) AS harmful
    FROM texts
),
fates AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
        translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM judged, orders, range(1, 6) AS steps(step) WHERE length(filter_order) = 5
)
SELECT part, filter_order, step::INTEGER AS step, count(*) FILTER (NOT fails AND NOT gone) AS kept,
    count(*) FILTER (fails AND NOT gone) AS removed, count(*) FILTER (fails AND gone) AS redundant,
    count(*) FILTER (failed = letter) AS unique_fails, count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
    count(*) FILTER (fails AND NOT gone AND harmful) AS toxic_lost,
    (sum(count(*) FILTER (fails AND NOT gone)) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM fates GROUP BY part, filter_order, step, letter
"""
