"""Reference SQL for the exact queries in `evaluation`."""

from aftertaste.queries.common_sql import (
    LABELLED,
    MAJORITY_CLASS,
    PARSED_CALLS,
    build_query,
)

_CONFUSION_COUNTS = f"""{PARSED_CALLS},
    answers AS (
      SELECT 'majority' AS predictor, target AS truth, {MAJORITY_CLASS} AS predicted, doc_id FROM {LABELLED}
      UNION ALL
      SELECT annotator, target, (rating = 1)::INTEGER, doc_id FROM {LABELLED} JOIN votes USING (doc_id)
      WHERE rating IN (-1, 1)),
    grid AS (
      SELECT predictor, unnest([0, 0, 1, 1]) AS truth, unnest([0, 1, 0, 1]) AS predicted
      FROM (SELECT unnest(['majority', 'alpha', 'beta', 'gamma']) AS predictor)),
    cells AS (
      SELECT predictor, truth, predicted, count(doc_id) AS n_reviews
      FROM grid LEFT JOIN answers USING (predictor, truth, predicted) GROUP BY ALL)"""


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce({numerator} / nullif({denominator}, 0), 0)"


CONFUSION_CELLS = build_query(
    _CONFUSION_COUNTS,
    f"SELECT *, {_safe_divide_sql('n_reviews', 'sum(n_reviews) OVER (PARTITION BY predictor)')} AS share FROM cells",
)

CLASSIFICATION_SCORES = build_query(
    _CONFUSION_COUNTS,
    f"""classes AS (
      SELECT predictor, truth::VARCHAR AS report_row,
             {_safe_divide_sql("n_reviews", "sum(n_reviews) OVER (PARTITION BY predictor, predicted)")} AS precision_score,
             {_safe_divide_sql("n_reviews", "sum(n_reviews) OVER (PARTITION BY predictor, truth)")} AS recall_score,
             {_safe_divide_sql("2 * precision_score * recall_score", "precision_score + recall_score")} AS f1_score,
             sum(n_reviews) OVER (PARTITION BY predictor, truth)::BIGINT AS support,
             {_safe_divide_sql("sum(n_reviews) FILTER (truth = predicted) OVER whole", "sum(n_reviews) OVER whole")} AS accuracy
      FROM cells WINDOW whole AS (PARTITION BY predictor) QUALIFY truth = predicted)""",
    f"""
    SELECT * FROM classes
    UNION ALL
    SELECT predictor, 'macro', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT, accuracy
    FROM classes GROUP BY predictor, accuracy
    UNION ALL
    SELECT predictor, 'weighted', {_safe_divide_sql("sum(precision_score * support)", "sum(support)")},
           {_safe_divide_sql("sum(recall_score * support)", "sum(support)")}, {_safe_divide_sql("sum(f1_score * support)", "sum(support)")},
           sum(support)::BIGINT, accuracy
    FROM classes GROUP BY predictor, accuracy""",
)
