"""Reference SQL for the exact queries in `models`."""

from aftertaste.queries.common_sql import MAJORITY_CLASS, build_query
from aftertaste.queries.features_sql import SEQUENCES
from aftertaste.queries.ingestion_sql import DELIVERED_RECORDS

MAJORITY_PREDICTIONS = f"""
    SELECT *, if(target IN (0, 1), target = prediction, NULL) AS correct
    FROM (SELECT doc_id, target, {MAJORITY_CLASS} AS prediction FROM reviews)"""

VECTOR_SUM_LOGITS = build_query(
    SEQUENCES,
    """
    SELECT doc_id, coalesce(sum(vector[1]::DOUBLE), 0) AS logit_0, coalesce(sum(vector[2]::DOUBLE), 0) AS logit_1,
           (logit_1 > logit_0)::INTEGER AS prediction
    FROM (SELECT doc_id, unnest(ids) AS token_id FROM sequences) LEFT JOIN encoder_vocab USING (token_id)
    GROUP BY doc_id""",
)

DELIVERED_VECTOR_SUM_PREDICTIONS = f"""
    WITH delivered AS MATERIALIZED (SELECT *, row_number() OVER () AS record FROM ({DELIVERED_RECORDS})),
    reviews AS (SELECT record AS doc_id, text FROM delivered)
    SELECT file_name, delivered.doc_id, text, prediction::DOUBLE AS best
    FROM delivered JOIN ({VECTOR_SUM_LOGITS}) scored ON scored.doc_id = record"""
