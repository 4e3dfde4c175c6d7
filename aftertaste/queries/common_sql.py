"""Shared fragments for the `*_sql` modules, which define the expected result of each exact query in DuckDB SQL.

The statements reference the input tables by name. They are written for clarity rather than scale, share no logic with
the Spark code, and serve as the reference implementation in the tests.
"""

SPACE = r"\p{Z}\t-\r\x{85}"
WORD = r"\p{L}\p{N}_"
LABELLED = "(SELECT * FROM reviews WHERE target IN (0, 1))"


def build_query(*parts: str) -> str:
    """Build a query from common table expressions (CTEs) followed by the final SELECT."""
    *ctes, select = parts
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select


def words(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '[^{SPACE}]+')"


def terms(text: str) -> str:
    return f"regexp_extract_all(lower(coalesce({text}, '')), '[{WORD}]{{2,}}')"


def listed_words_sql(*kinds: str) -> str:
    return (
        "(SELECT word FROM word_lists WHERE kind IN ("
        + ", ".join(f"'{kind}'" for kind in kinds)
        + "))"
    )


def posexplode_sql(source: str, array: str) -> str:
    """Return a subquery that explodes `array` into one (doc_id, pos, token) row per element."""
    return f"""(SELECT doc_id, unnest(range(1, len(items) + 1)) AS pos, unnest(items) AS token
               FROM (SELECT doc_id, {array} AS items FROM {source}))"""


def concat_tokens_sql(
    tokens: str, token: str = "token", condition: str = "true"
) -> str:
    """Return an expression that joins the tokens of the outer query's review `r` into a space-separated string."""
    return f"""coalesce((SELECT string_agg({token}, ' ' ORDER BY pos) FROM {tokens} t
                         WHERE t.doc_id = r.doc_id AND {condition}), '')"""


def normalize_whitespace_sql(text: str) -> str:
    return f"trim(regexp_replace({text}, '[{SPACE}]+', ' ', 'g'), ' ')"


def replace_emoji_sql(cte_name: str, text: str) -> str:
    """Return a CTE that adds `named` (`text` with each emoji replaced by its name) and `n_emoji` to the reviews."""
    return f"""
    {cte_name} AS (
      SELECT * EXCLUDE (pieces, labels),
             coalesce(array_to_string([coalesce(labels[piece], piece) FOR piece IN pieces], ''), '') AS named,
             len([piece FOR piece IN pieces IF map_contains(labels, piece)])::INTEGER AS n_emoji
      FROM (SELECT r.*, labels, regexp_extract_all(coalesce({text}, ''), pattern) AS pieces
            FROM reviews r,
                 (SELECT map(list(emoji), list(':' || name || ':')) AS labels,
                         concat_ws('|', string_agg(regexp_escape(emoji), '|' ORDER BY length(emoji) DESC), '(?s).')
                           AS pattern
                  FROM emoji_names)))"""


CLEANED = rf"""{replace_emoji_sql("lowered", "lower(text)")},
    cleaned AS (
      SELECT *, {normalize_whitespace_sql(rf"regexp_replace(named, '\p{{Nd}}|[^{WORD}!{SPACE}]', '', 'g')")} AS cleaned FROM lowered),
    cleaned_words AS {posexplode_sql("cleaned", words("cleaned"))}"""

LIGHT = f"""{replace_emoji_sql("as_written", "text")},
    light AS (SELECT doc_id, {normalize_whitespace_sql("named")} AS light_text, n_emoji FROM as_written)"""

_RATING_CUES = (
    "give it a|rate|rated|score|i give|i give this|its a|it''s a|i rate|rating"
)

FLAGS = rf"""
    flags AS (
      SELECT doc_id,
             EXISTS (FROM emoji_names WHERE length(emoji) = 1 AND contains(r.text, emoji)) AS has_emoji,
             regexp_matches(coalesce(text, ''), '\p{{Nd}}') AS has_number,
             regexp_matches(coalesce(text, ''), '(^|(^|[^{WORD}])(?i:{_RATING_CUES})[{SPACE}]*)(10|[0-9])($|[^{WORD}])')
               AS has_rating_number
      FROM reviews r)"""

DICTIONARY = f"""
    dictionary AS (
      SELECT term, sum(freq)::BIGINT AS freq FROM spelling_terms
      WHERE freq > 0 AND regexp_full_match(term, '[^{SPACE}]+') GROUP BY term)"""


def _deletion_variants_sql(source: str, column: str) -> str:
    """Return a subquery that pairs each value with every variant obtained by deleting up to two characters."""
    delete_char = "unnest([left(rest, i) || substr(rest, i + 2) FOR i IN range(length(rest) + 1)]) AS rest"
    single_deletes = f"(SELECT {column}, {delete_char} FROM (SELECT {column}, {column} AS rest FROM {source}))"
    return f"(SELECT DISTINCT {column}, {delete_char} FROM {single_deletes})"


# DuckDB's Damerau-Levenshtein distance is unrestricted, so it may edit a substring twice. Up to a distance of 2 it
# equals the restricted (optimal string alignment) distance if no transposition is needed, or if the prefixes and
# suffixes around some transposition differ by one edit in total.
SUGGESTIONS = f"""{CLEANED}, {DICTIONARY},
    strange AS (
      SELECT token AS word, count(*) AS n_occurrences FROM cleaned_words
      WHERE length(token) >= 3 AND token NOT IN (SELECT term FROM dictionary) GROUP BY token),
    within_reach AS (FROM strange WHERE length(word) <= (SELECT max(length(term)) + 2 FROM dictionary)),
    near AS (
      SELECT word, term, damerau_levenshtein(translate(word, letters, plain), translate(term, letters, plain)) AS edits,
             translate(word, letters, plain) AS a, translate(term, letters, plain) AS b
      FROM (SELECT word, term, array_to_string(list_distinct(string_split(word || term, '')), '') AS letters,
                   array_to_string([chr(i::INTEGER) FOR i IN range(33, 127)], '') AS plain
            FROM (SELECT DISTINCT word, term
                  FROM {_deletion_variants_sql("within_reach", "word")} JOIN {_deletion_variants_sql("dictionary", "term")} USING (rest)))),
    suggestions AS (
      SELECT word, term AS suggestion, edits::INTEGER AS distance FROM near JOIN dictionary USING (term)
      WHERE CASE WHEN edits > 2 THEN false WHEN edits = 1 OR levenshtein(a, b) = 2 THEN true
            ELSE list_bool_or(flatten([[
              substr(a, i, 2) = reverse(substr(b, j, 2)) AND damerau_levenshtein(left(a, i - 1), left(b, j - 1))
                + damerau_levenshtein(substr(a, i + 2), substr(b, j + 2)) <= 1
              FOR j IN range(1, length(b))] FOR i IN range(1, length(a))])) END
      QUALIFY row_number() OVER (PARTITION BY word ORDER BY edits, freq DESC, term) = 1)"""


def corrected_words_sql(*protected_kinds: str) -> str:
    return f"""{SUGGESTIONS},
    corrected AS (
      SELECT doc_id, pos, token, suggestion FROM cleaned_words
      LEFT JOIN (FROM suggestions WHERE word NOT IN {listed_words_sql(*protected_kinds)}) ON token = word)"""


CORRECTED = corrected_words_sql("blocklist", "whitelist")

NORMALIZED = f"""{CORRECTED},
    split_words AS (
      SELECT doc_id, [pos, unnest(range(len(parts)))] AS pos, unnest(parts) AS form
      FROM (SELECT *, regexp_extract_all(coalesce(suggestion, token), '!|[^!]+') AS parts FROM corrected)),
    base_forms AS (
      SELECT doc_id, pos, coalesce(lemma, form) AS token FROM split_words LEFT JOIN lemma_forms USING (form)),
    normalized AS (
      SELECT r.*, {concat_tokens_sql("base_forms", condition=f"token NOT IN {listed_words_sql('stopword')}")} AS final_text
      FROM reviews r)"""

RULES = """
    rules AS (
      SELECT pass_no, ord, phrase, coalesce(replacement, replace(phrase, ' ', '_')) AS replacement,
             row_number() OVER (ORDER BY pass_no, ord) AS turn
      FROM phrase_rules)"""


def merged(text: str, phrase: str = "phrase", replacement: str = "replacement") -> str:
    ordered_rules = f"(SELECT coalesce(list([{phrase}, {replacement}] ORDER BY turn), []) FROM rules)"
    return f"list_reduce([[{text}]] || {ordered_rules}, lambda so_far, step: [replace(so_far[1], step[1], step[2])])[1]"


def sentiment_sql(source: str, text: str) -> str:
    """Return CTEs that score the sentiment of the `text` column, ending in `sentiments` (doc_id, sentiment)."""
    punctuation = "[[:punct:]]+"
    boosts = " + ".join(
        f"{weight} * lag(boost, {offset}, 0) OVER w"
        for offset, weight in ((1, 1), (2, 0.95), (3, 0.9))
    )
    negations = " + ".join(f"lag(negates, {offset}, 0) OVER w" for offset in (1, 2, 3))
    return rf"""
    felt AS (
      SELECT doc_id, pos, coalesce(valence, 0) AS valence, coalesce(boost, 0) AS boost,
             coalesce(negates::INTEGER, 0) AS negates,
             regexp_matches(bare, '\p{{Lu}}') AND NOT regexp_matches(bare, '\p{{Ll}}') AS shouted,
             min(pos) FILTER (lower(bare) = 'but') OVER (PARTITION BY doc_id) AS turning
      FROM (SELECT doc_id, pos, regexp_replace(token, '^{punctuation}|{punctuation}$', '', 'g') AS bare
            FROM {posexplode_sql(source, words(text))})
      LEFT JOIN sentiment_lexicon ON token = lower(bare) WHERE length(bare) >= 2),
    adjusted AS (
      SELECT doc_id,
             (valence + sign(valence) * ({boosts}
                + if(shouted AND NOT bool_and(shouted) OVER (PARTITION BY doc_id), 0.733, 0)))
             * pow(-0.74, {negations})
             * CASE WHEN pos < turning THEN 0.5 WHEN pos > turning THEN 1.5 ELSE 1 END AS part
      FROM felt WINDOW w AS (PARTITION BY doc_id ORDER BY pos)),
    stressed AS (
      SELECT doc_id, len(regexp_extract_all({text}, '\?')) AS questions,
             coalesce(s + sign(s) * (0.292 * least(4, len(regexp_extract_all({text}, '!')))
               + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END), 0) AS total
      FROM {source} LEFT JOIN (SELECT doc_id, round(sum(part), 9) AS s FROM adjusted GROUP BY doc_id) USING (doc_id)),
    sentiments AS (SELECT doc_id, round(total / sqrt(total * total + 15), 4) + 0 AS sentiment FROM stressed)"""


PARSED_CALLS = f"""
    replies AS (
      SELECT DISTINCT * EXCLUDE (body),
             CASE WHEN status < 400 AND json_valid(body) THEN
               CASE WHEN json_type(body, '$.choices[0].message.content') = 'VARCHAR'
                    THEN json_extract_string(body, '$.choices[0].message.content') END END AS reply
      FROM annotator_calls),
    calls AS (
      SELECT *, CASE WHEN regexp_full_match({words("reply")}[1], '[+-]?[0-9]{{1,9}}')
                     THEN {words("reply")}[1]::INTEGER END AS rating,
             row_number() OVER (PARTITION BY doc_id, annotator ORDER BY called_at, call_id) AS attempt
      FROM replies),
    votes AS (
      FROM calls WHERE rating IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY doc_id, annotator ORDER BY attempt) = 1)"""


def vote_sql(annotator: str, condition: str = "true") -> str:
    """Return a correlated subquery for the annotator's rating of the outer query's review `r`."""
    return f"(SELECT rating FROM votes v WHERE v.doc_id = r.doc_id AND annotator = '{annotator}' AND {condition})"


DECISIONS = """
    decisions AS (
      SELECT doc_id, target AS decision, decided_at FROM label_overrides WHERE target IN (-1, 0, 1)
      QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY decided_at DESC, target) = 1)"""

RATED = f"""{PARSED_CALLS}, {DECISIONS},
    rated AS (
      SELECT *, len(list_distinct([rating_alpha, rating_beta]))::INTEGER AS agreement_score,
             if(agreement_score = 1, rating_alpha, NULL) AS consensus,
             if(agreement_score = 2, decision, rating_alpha) AS label
      FROM (SELECT doc_id, rtrim(text, ';') AS text, {vote_sql("alpha")} AS rating_alpha,
                   {vote_sql("beta")} AS rating_beta
            FROM reviews r WHERE split = 'train')
      LEFT JOIN decisions USING (doc_id))"""

RECORDS = r"""
    lines AS (
      SELECT *, regexp_full_match(line, '\|input;*') AS is_header, substr(line, instr(line, '|') + 1) AS rest,
             CASE WHEN is_header OR line = '' THEN 'skipped'
                  WHEN NOT contains(line, '|') THEN 'no_separator'
                  WHEN NOT regexp_matches(line, '^[0-9]{1,18}\|') THEN 'bad_id'
                  WHEN NOT regexp_full_match(rest, '|[^|"\r\n][^|\r\n]*|"([^"\r\n]|"")*"') THEN 'bad_text'
                  ELSE 'record' END AS kind,
             if(kind = 'record', split_part(line, '|', 1), NULL)::BIGINT AS doc_id,
             if(starts_with(rest, '"'), replace(rest[2:-2], '""', '"'), rest) AS field
      FROM review_lines),
    records AS (
      SELECT file_name, line_no, doc_id, if(ends_with(file_name, '_train.csv'), 'train', 'valid') AS split,
             nullif(if(split = 'train', rtrim(field, ';'), field), '') AS text
      FROM lines WHERE kind = 'record'),
    latest_records AS (
      SELECT doc_id, file_name, split, text, count(*) OVER (PARTITION BY doc_id) AS n_records FROM records
      QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY file_name DESC, line_no DESC) = 1)"""


def followers(tokens: str) -> str:
    """Return a subquery of each token with the next token, and the bigram and trigram starting at its position."""
    return f"""(SELECT doc_id, token, lead(token) OVER w AS follower, token || ' ' || follower AS bigram,
                      bigram || ' ' || lead(token, 2) OVER w AS trigram
               FROM {tokens} WINDOW w AS (PARTITION BY doc_id ORDER BY pos))"""


def bigram_ranks_sql(source: str) -> str:
    """Return a subquery of each scope's bigrams with their frequency, PMI and rank by each metric."""
    unigram_counts = (
        f"(SELECT scope, token, count(*)::DOUBLE AS n FROM {source} GROUP BY ALL)"
    )
    return f"""(
      SELECT scope, bigram, frequency,
             if(frequency >= 2, round(log2(frequency * n_tokens / (one.n * two.n)), 6), NULL) AS pmi_score,
             row_number() OVER (PARTITION BY scope ORDER BY frequency DESC, bigram)::INTEGER AS by_frequency,
             if(frequency >= 2, row_number() OVER (PARTITION BY scope ORDER BY pmi_score DESC, bigram), NULL)::INTEGER
               AS by_pmi
      FROM (SELECT scope, token, follower, bigram, count(*) AS frequency FROM {source} GROUP BY ALL)
      JOIN {unigram_counts} one USING (scope, token)
      JOIN {unigram_counts} two(scope, follower, n) USING (scope, follower)
      JOIN (SELECT scope, count(*) AS n_tokens FROM {source} GROUP BY ALL) USING (scope))"""


SCOPED = """
    scoped AS (
      SELECT content.*, unnest(['all'] || CASE target WHEN 0 THEN ['negative'] WHEN 1 THEN ['positive'] ELSE [] END)
               AS scope
      FROM content JOIN reviews USING (doc_id))"""

CONTENT_TERMS = f"""
    content AS {followers(f"(FROM {posexplode_sql('reviews', terms('text'))} WHERE token NOT IN {listed_words_sql('stopword')})")},
    {SCOPED},
    bigrams AS {bigram_ranks_sql("scoped")}"""


def verdict(kind: str, condition: str) -> str:
    return f"(SELECT max(contains(reply, '1')::INTEGER) FROM judge_replies j WHERE kind = '{kind}' AND {condition})"


MAJORITY_CLASS = "(SELECT (count(*) FILTER (target = 1) > count(*) FILTER (target = 0))::INTEGER FROM reviews)"
