"""Explicit schemas, which avoid a schema inference pass and preserve all-null columns."""

# Intermediate datasets passed between jobs.
RAW_REVIEW = (
    "asin string, title string, text string, rating double, helpful_vote bigint"
)
RAW_REVIEW_COLUMNS = tuple(column.split()[0] for column in RAW_REVIEW.split(", "))
SAMPLED_REVIEW = "asin string, reviewText string, summary string, overall double, helpful_up int, helpful_total int"
PREPROCESSED_REVIEW = "asin string, text string, text_length int"

TFIDF_VECTOR = "array<struct<term:string,tfidf:double>>"
SCORED_SENTENCES = f"array<struct<sentence:string,tfidf_vector:{TFIDF_VECTOR}>>"
REVIEW_VECTORS = f"review_id bigint, asin string, sentences {SCORED_SENTENCES}"
BOOK_VECTORS = f"asin string, reviews array<{SCORED_SENTENCES}>, num_reviews bigint"

TERM_COUNTS = "term string, df bigint"

# Parquet tables read by the built-in queries.
REVIEW = (
    "review_id bigint, asin string, parent_asin string, user_id string, rating double, title string, text string, "
    "helpful_vote bigint, verified_purchase boolean, reviewed_at timestamp, "
    "images array<struct<url:string,kind:string>>"
)
FEED_MESSAGE = (
    f"delivery_id bigint, received_at timestamp, changed_at timestamp, {REVIEW}"
)
TABLES = {
    "reviews": REVIEW,
    "review_feed": FEED_MESSAGE,
    "review_lines": "file_name string, raw_line string",
    "stop_word_lines": "raw_line string",
    "search_phrases": "phrase_id bigint, phrase string",
    "documents": "doc_id bigint, text string",
}
