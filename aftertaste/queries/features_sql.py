"""Reference SQL for the exact queries in `features`."""

from aftertaste.queries.common_sql import (
    FLAGS,
    LABELLED,
    LIGHT,
    NORMALIZED,
    RULES,
    SPACE,
    WORD,
    merged,
    posexplode_sql,
    sentiment_sql,
    build_query,
    terms,
    words,
)

_NUMERIC_FEATURES = (
    "has_number",
    "has_rating_number",
    "text_length",
    "n_tokens",
    "sentiment",
)

_FEATURES = f"""{FLAGS}, {sentiment_sql("processed", "processed_text")},
    features AS (
      SELECT doc_id, processed_text, has_number::INTEGER AS has_number, has_rating_number::INTEGER AS has_rating_number,
             length(processed_text)::INTEGER AS text_length, len({words("processed_text")})::INTEGER AS n_tokens,
             sentiment
      FROM processed JOIN flags USING (doc_id) JOIN sentiments USING (doc_id))"""

_LIGHT_FEATURES = f"{LIGHT}, processed AS (SELECT doc_id, light_text AS processed_text FROM light), {_FEATURES}"


def _scaled(name: str) -> str:
    mean, stddev = (
        f"{agg_func}({name}) FILTER (target IN (0, 1)) OVER ()"
        for agg_func in ("avg", "stddev_pop")
    )
    return f"({name} - {mean}) / coalesce(nullif({stddev}, 0), 1) AS {name}"


_SCALED = f"""{_LIGHT_FEATURES},
    scaled AS (SELECT doc_id, {", ".join(map(_scaled, _NUMERIC_FEATURES))} FROM features JOIN reviews USING (doc_id))"""

_TFIDF_WEIGHTS = f"""
    counts AS (
      SELECT doc_id, token AS term, count(*) AS frequency FROM {posexplode_sql("reviews", terms("text"))} GROUP BY ALL),
    vocabulary AS (
      SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index,
             ln((1 + (SELECT count(*) FROM {LABELLED})) / (1 + count(*))) + 1 AS idf
      FROM counts JOIN {LABELLED} USING (doc_id) GROUP BY term),
    weights AS (
      SELECT *, frequency * idf / sqrt(sum(pow(frequency * idf, 2)) OVER (PARTITION BY doc_id)) AS weight
      FROM counts JOIN vocabulary USING (term))"""

_ENCODER_TOKENS = (
    f"regexp_extract_all(lower(coalesce(text, '')), '[{WORD}]+|[^{SPACE}]')"
)

_ENCODER_TOKEN_IDS = f"""
    read_tokens AS (
      SELECT doc_id, pos, token_id FROM {posexplode_sql("reviews", _ENCODER_TOKENS)} LEFT JOIN encoder_vocab USING (token))"""

SEQUENCES = f"""{_ENCODER_TOKEN_IDS},
    sequences AS (
      SELECT doc_id, [101] || coalesce(list(coalesce(token_id, 100) ORDER BY pos) FILTER (pos <= 126), []) || [102]
               AS ids, count(pos) > 126 AS truncated
      FROM reviews LEFT JOIN read_tokens USING (doc_id) GROUP BY doc_id)"""

WORD_FEATURES = build_query(
    NORMALIZED,
    RULES,
    f"processed AS (SELECT doc_id, {merged('final_text')} AS processed_text FROM normalized)",
    _FEATURES,
    "SELECT * FROM features",
)

LIGHT_FEATURES = build_query(_LIGHT_FEATURES, "SELECT * FROM features")

SCALED_FEATURES = build_query(_SCALED, "SELECT * FROM scaled")

TERM_COUNTS = build_query(
    _TFIDF_WEIGHTS, "SELECT doc_id, term, term_index, frequency FROM weights"
)

TERM_WEIGHTS = build_query(
    _TFIDF_WEIGHTS, "SELECT doc_id, term, idf, weight FROM weights"
)

MEAN_EMBEDDINGS = build_query(
    _ENCODER_TOKEN_IDS,
    """gathered AS (
      SELECT doc_id, count(pos)::INTEGER AS n_tokens, count(token_id)::INTEGER AS n_known,
             list(vector::DOUBLE[]) FILTER (token_id IS NOT NULL) AS vectors
      FROM reviews LEFT JOIN (FROM read_tokens WHERE pos <= 128) USING (doc_id)
      LEFT JOIN encoder_vocab USING (token_id) GROUP BY doc_id)""",
    """
    SELECT doc_id, n_tokens, n_known,
           coalesce([part / n_known FOR part IN sums], list_resize([]::DOUBLE[], 384, 0)) AS embedding
    FROM (SELECT *, list_reduce(vectors, lambda a, b: [pair[1] + pair[2] FOR pair IN list_zip(a, b)]) AS sums
          FROM gathered)""",
)

ENCODED_SEQUENCES = build_query(
    SEQUENCES,
    """
    SELECT doc_id, list_resize(ids, 128, 0) AS input_ids, list_resize([1 FOR id IN ids], 128, 0) AS attention_mask,
           truncated
    FROM sequences""",
)

SPARSE_VECTORS = build_query(
    _SCALED,
    _TFIDF_WEIGHTS,
    f"""
    SELECT doc_id, (SELECT 5 + count(*) FROM vocabulary)::INTEGER AS n_features,
           (range(5) || coalesce(positions, []))::INTEGER[] AS feature_indices,
           [{", ".join(_NUMERIC_FEATURES)}] || coalesce(numbers, []) AS feature_values
    FROM scaled LEFT JOIN (
      SELECT doc_id, list(5 + term_index ORDER BY term_index) AS positions, list(weight ORDER BY term_index) AS numbers
      FROM weights GROUP BY doc_id) USING (doc_id)""",
)

CLASS_WEIGHTS = f"""
    SELECT doc_id, target,
           count(*) OVER () / (count(DISTINCT target) OVER () * count(*) OVER (PARTITION BY target)) AS weight
    FROM {LABELLED}"""
