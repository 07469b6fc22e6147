"""Shared common table expressions (CTEs) used to build each query's SQL."""


def trim_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing characters up to U+0020 from ``expr``."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def tokenize_sql(expr: str) -> str:
    """Build SQL that tokenizes ``expr`` into a list. Requires a ``stop_list`` table in scope."""
    lowercase_sql = f"lower(replace(coalesce({expr}, ''), chr(304), 'i' || chr(775)))"
    words_sql = f"regexp_extract_all({lowercase_sql}, '[a-z0-9]{{3,}}')"
    return f"list_filter({words_sql}, lambda t: NOT list_contains(stop_list.words, t))"


def sampling_ctes(source: str, tie_break: str = "review_id") -> str:
    """Build the ``valid``, ``books``, ``capped``, ``drawn`` and ``sampled`` CTEs over raw reviews.

    ``drawn`` holds all qualified books, with a running review total in sampling order.
    """
    return f"""
valid AS (
    SELECT *, text AS reviewText, title AS summary, rating AS overall,
           coalesce(try_cast(helpful_vote AS INTEGER), 0) AS helpful_up,
           coalesce(try_cast(helpful_vote AS INTEGER), 0) AS helpful_total
    FROM {source} WHERE asin IS NOT NULL AND replace(text, ' ', '') <> ''),
books AS (SELECT asin, count(*) AS n_reviews FROM valid GROUP BY asin),
capped AS (
    SELECT * FROM valid
    QUALIFY count(*) OVER (PARTITION BY asin) >= 10
        AND row_number() OVER (PARTITION BY asin ORDER BY helpful_up DESC, {tie_break}) <= 200),
drawn AS (
    SELECT asin, count(*) AS review_count,
           (sum(count(*)) OVER (ORDER BY md5('42:' || asin), asin) - count(*))::BIGINT AS reviews_before
    FROM capped GROUP BY asin),
sampled AS (SELECT * FROM capped WHERE asin IN (SELECT asin FROM drawn WHERE reviews_before < 10000))"""


def cleaning_ctes(source: str) -> str:
    """Build the ``cleaned`` and ``kept`` CTEs over a source with a ``text`` column.

    In ``kept``, ``text`` is replaced with the cleaned text.
    """
    collapse_whitespace_sql = r"regexp_replace(unlinked, '[\t-\r ]+', ' ', 'g')"
    return rf"""
cleaned AS (
    SELECT *, regexp_replace(coalesce(text, ''), '<[^>]+>', '', 'g') AS untagged,
           regexp_replace(untagged, '(http|www)[^\t-\r ]+', '', 'g') AS unlinked,
           {trim_sql(collapse_whitespace_sql)} AS text_clean,
           length(text_clean)::INTEGER AS text_length,
           text_length BETWEEN 50 AND 2000 AS is_kept
    FROM {source}),
kept AS (SELECT * REPLACE (text_clean AS text) FROM cleaned WHERE is_kept)"""


def scoring_ctes(source: str = "kept", stop_lines: str = "stop_word_lines") -> str:
    """Build the CTEs from ``sentences`` to ``vectors`` over a source with ``review_id``, ``asin`` and ``text``."""
    fragments_sql = rf"list_transform(regexp_extract_all(text, '(?s).*?(?:[.!?][\t-\r ]+|$)'), lambda p: {trim_sql('p')})"
    return rf"""
stop_words AS (SELECT DISTINCT lower({trim_sql("raw_line")}) AS word FROM {stop_lines} WHERE word <> ''),
stop_list AS (SELECT coalesce(list(word), []) AS words FROM stop_words),
pieces AS (
    SELECT review_id, asin, list_filter({fragments_sql},
           lambda p: length(regexp_replace(p, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g')) >= 10) AS found
    FROM {source}),
sentences AS (
    SELECT review_id, (generate_subscripts(found, 1) - 1)::INTEGER AS pos, asin, unnest(found) AS sentence FROM pieces),
tokenized AS (
    SELECT sentences.*, {tokenize_sql("sentence")} AS tokens FROM sentences, stop_list WHERE len(tokens) > 0),
occurrences AS (SELECT review_id, pos, asin, len(tokens) AS n_tokens, unnest(tokens) AS term FROM tokenized),
frequencies AS (
    SELECT review_id, pos, asin, term, count(*)::INTEGER AS n, count(*) / max(n_tokens) AS tf
    FROM occurrences GROUP BY ALL),
vocabulary AS (
    SELECT term, count(*) AS df, ln(((SELECT count(*) FROM sentences) + 1) / (count(*) + 1)) AS idf
    FROM frequencies GROUP BY term),
scores AS (SELECT review_id, pos, term, asin, tf * idf AS tfidf FROM frequencies JOIN vocabulary USING (term)),
vectors AS (
    SELECT review_id, pos, s.asin, sentence, list({{'term': term, 'tfidf': tfidf}} ORDER BY term) AS tfidf_vector,
           sum(tfidf) AS score, sqrt(sum(tfidf * tfidf)) AS norm
    FROM scores JOIN sentences s USING (review_id, pos) GROUP BY ALL)"""


def _parse_number_sql(field: str) -> str:
    raw_value_sql = f"(record ->> '$.{field}')"
    is_number_sql = f"json_type(record, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return rf"CASE WHEN {is_number_sql} OR regexp_full_match({raw_value_sql}, '-?[0-9]+(\.[0-9]+)?') THEN {raw_value_sql} END"


# ``lines`` holds every raw line, with ``record`` set only for JSON objects; ``parsed`` maps those to the raw schema.
PARSING_CTES = f"""
lines AS (
    SELECT *, if(json_type(if(json_valid(raw_line), raw_line, NULL)) = 'OBJECT', raw_line, NULL) AS record
    FROM review_lines),
parsed AS (
    SELECT file_name, record ->> '$.asin' AS asin, record ->> '$.title' AS title, record ->> '$.text' AS text,
           ({_parse_number_sql("rating")})::DOUBLE AS rating,
           try_cast(trunc(try_cast({_parse_number_sql("helpful_vote")} AS DECIMAL(38, 12))) AS BIGINT) AS helpful_vote
    FROM lines WHERE record IS NOT NULL)"""

EMPTY_STOP_LINES_SQL = "(SELECT '' AS raw_line)"
SAMPLING_CTES = sampling_ctes("reviews")
CLEANING_CTES = cleaning_ctes("reviews")
CORPUS_CTES = f"{CLEANING_CTES}, {scoring_ctes()}"
