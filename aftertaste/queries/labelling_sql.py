"""Reference SQL for the queries in `labelling`."""

from aftertaste.queries.common_sql import (
    PARSED_CALLS,
    RATED,
    posexplode_sql,
    build_query,
    vote_sql,
    words,
)
from aftertaste.queries.ingestion_sql import MERGED_REVIEWS


def _offline_answers_sql(source: str) -> str:
    return f"""balances AS (
      SELECT doc_id, coalesce(sum(sign(valence)), 0) AS balance
      FROM {posexplode_sql(source, words("lower(text)"))} LEFT JOIN sentiment_lexicon USING (token) GROUP BY doc_id),
    replies AS (
      SELECT doc_id, unnest(['terse', 'wordy']) AS annotator,
             unnest([sign(balance)::VARCHAR,
                     CASE WHEN length(text) > 1000 THEN NULL WHEN balance >= 2 THEN '1 positive'
                          WHEN balance <= -2 THEN '-1 negative' ELSE 'unsure' END]) AS reply
      FROM {source} LEFT JOIN balances USING (doc_id)),
    answers AS (SELECT *, try_cast(split_part(reply, ' ', 1) AS INTEGER) AS rating FROM replies)"""


def _pairs(*annotators: str) -> str:
    return f"pairs AS (SELECT doc_id, unnest({list(annotators)}) AS annotator FROM reviews WHERE split = 'train')"


PARSED_REPLIES = build_query(
    PARSED_CALLS,
    """
    SELECT call_id, doc_id, annotator, reply, rating,
           CASE WHEN status IS NULL OR status >= 400 THEN 'failed' WHEN reply IS NULL THEN 'malformed'
                WHEN rating IS NULL THEN 'unreadable' ELSE 'rated' END AS outcome
    FROM calls""",
)

VOTE_MATRIX = build_query(
    PARSED_CALLS,
    f"""
    SELECT doc_id, {", ".join(f"{vote_sql(name)} AS rating_{name}" for name in ("alpha", "beta", "gamma", "delta"))}
    FROM reviews r WHERE split = 'train'""",
)

OFFLINE_ANSWERS = build_query(
    _offline_answers_sql("reviews"), "SELECT *, reply IS NULL AS failed FROM answers"
)

RATINGS_AFTER_DELIVERY = build_query(
    f"merged AS (FROM ({MERGED_REVIEWS}) WHERE split = 'train')",
    _offline_answers_sql("merged"),
    """
    SELECT doc_id, annotator, rating,
           CASE WHEN merge_action = 'inserted' THEN 'new' WHEN merge_action = 'updated' THEN 'edited'
                WHEN rating IS NULL THEN 'retried' ELSE 'saved' END AS origin,
           if(origin IN ('new', 'saved'), 1, 2) AS n_calls
    FROM answers JOIN merged USING (doc_id)""",
)

ATTEMPTS_PER_RATING = build_query(
    PARSED_CALLS,
    _pairs("alpha", "beta", "gamma"),
    """last_calls AS (
      FROM calls WHERE attempt <= 3
      QUALIFY row_number() OVER (
        PARTITION BY doc_id, annotator ORDER BY if(rating IS NULL, NULL, attempt) NULLS LAST, attempt DESC) = 1)""",
    """
    SELECT doc_id, annotator, if(rating IS NULL, 3, attempt)::INTEGER AS attempts, rating, status AS last_status
    FROM pairs LEFT JOIN last_calls USING (doc_id, annotator)""",
)

RESUMED_VOTES = build_query(
    PARSED_CALLS,
    _pairs("alpha", "beta"),
    """
    SELECT doc_id, annotator, rating,
           CASE WHEN rating IS NULL THEN 'missing' WHEN called_at < '2025-04-01' THEN 'saved' ELSE 'resumed' END
             AS origin,
           (SELECT count(*) FROM calls c
            WHERE c.doc_id = p.doc_id AND c.annotator = p.annotator AND c.called_at >= '2025-04-01'
              AND c.attempt <= coalesce(v.attempt, c.attempt)) AS n_new_calls
    FROM pairs p LEFT JOIN votes v USING (doc_id, annotator)""",
)

PASS_REPORT = build_query(
    PARSED_CALLS,
    _pairs("alpha", "beta"),
    """
    SELECT pass_no::INTEGER AS pass_no, annotator, count(*) FILTER (attempt IS NULL OR attempt >= pass_no) AS n_asked,
           count(*) FILTER (attempt IS NULL OR attempt > pass_no) AS n_remaining
    FROM (SELECT *, unnest(range(1, 11)) AS pass_no FROM pairs LEFT JOIN votes USING (doc_id, annotator))
    GROUP BY pass_no, annotator QUALIFY sum(n_asked) OVER (PARTITION BY pass_no) > 0""",
)

LABELLED_REVIEWS = build_query(
    PARSED_CALLS,
    f"""
    SELECT doc_id, rtrim(text, ';') AS text, {vote_sql("alpha", "attempt <= 10")} AS rating_alpha,
           {vote_sql("beta", "attempt <= 10")} AS rating_beta
    FROM reviews r WHERE split = 'train'""",
)

VOTE_COMBINATIONS = build_query(
    RATED,
    """
    SELECT row_number() OVER (ORDER BY count(*) DESC, rating_alpha NULLS LAST, rating_beta NULLS LAST)::INTEGER
             AS place, rating_alpha, rating_beta, count(*) AS n_reviews
    FROM rated GROUP BY rating_alpha, rating_beta QUALIFY place <= 10""",
)

CONSENSUS = build_query(RATED, "SELECT doc_id, agreement_score, consensus FROM rated")

DISPUTE_QUEUE = build_query(
    RATED,
    """
    SELECT doc_id, turn // 10 AS batch_no, (turn % 10)::INTEGER AS slot, text, rating_alpha, rating_beta
    FROM (SELECT *, row_number() OVER (ORDER BY doc_id) - 1 AS turn FROM rated WHERE rating_alpha <> rating_beta)""",
)

THREE_CLASS_LABELS = build_query(
    RATED,
    """
    SELECT doc_id, label,
           CASE WHEN agreement_score = 2 THEN if(label IS NULL, 'undecided', 'human')
                ELSE if(label IS NULL, 'unrated', 'votes') END AS origin,
           if(agreement_score = 2, decided_at::DATE, NULL) AS decided_on
    FROM rated""",
)

FINAL_LABELS = build_query(
    RATED,
    """
    SELECT doc_id, text, (label = 1)::INTEGER AS target, if(agreement_score = 2, 'human', 'votes') AS origin
    FROM rated WHERE label IN (-1, 1)""",
)

LABEL_FUNNEL = build_query(
    RATED,
    """
    SELECT agreement_score,
           CASE WHEN label IS NULL THEN 'unlabelled' WHEN label = 1 THEN 'positive' WHEN label = 0 THEN 'neutral'
                WHEN label = -1 THEN 'negative' ELSE 'out_of_range' END AS outcome,
           count(*) AS n_reviews, count(*) / sum(count(*)) OVER () AS share
    FROM rated GROUP BY agreement_score, outcome""",
)

UNINTERRUPTED_RATINGS = build_query(
    "sent AS (SELECT doc_id, rtrim(text, ';') AS text FROM reviews WHERE split = 'train')",
    _offline_answers_sql("sent"),
    "SELECT doc_id, annotator, rating FROM answers",
)
