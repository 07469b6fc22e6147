"""Pure-Python reference implementations of the corresponding built-in queries, written from their descriptions."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from statistics import fmean

from tests import brute_force
from tests.brute_force import (
    Sentence,
    books,
    kept_reviews,
    sentences,
    stop_list,
    table,
    tokenize,
)


def _group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def _ratio(numerator, denominator) -> float | None:
    return numerator / denominator if denominator else None


def _mean_min_max(values) -> tuple:
    values = list(values)
    return (fmean(values), min(values), max(values)) if values else (None, None, None)


def _sum_vectors(rows: list[Sentence]) -> Counter:
    total = Counter()
    for row in rows:
        total.update(row.vector)
    return total


def _normalize(vector: dict) -> dict:
    norm = math.hypot(*vector.values())
    return {term: value / norm if norm else 0.0 for term, value in vector.items()}


def _dot(left: dict, right: dict) -> float:
    return math.fsum(value * right.get(term, 0) for term, value in left.items())


def _document_frequencies(rows: list[Sentence]) -> Counter:
    return Counter(term for row in rows for term in row.vector)


def _scored_sentences(folder: str) -> list[Sentence]:
    return [row for row in sentences(folder) if row.tokens]


def _column_by_review_id(folder: str, column: str) -> dict:
    return {row["review_id"]: row[column] for row in table(folder, "reviews")}


def _polarity_by_review_id(folder: str) -> dict:
    polarities = {1: "con", 2: "con", 4: "pro", 5: "pro"}
    return {
        review_id: polarities.get(rating)
        for review_id, rating in _column_by_review_id(folder, "rating").items()
    }


def _top_k_sentences(rows: list[Sentence], score_fn, k: int):
    """Return the top ``k`` distinct sentences by score, with their ranks. The stable sort keeps ties in input order."""
    deduplicated = [
        duplicates[0] for duplicates in _group_by(rows, lambda row: row.text).values()
    ]
    return enumerate(
        sorted(deduplicated, key=lambda row: -round(score_fn(row), 9))[:k], 1
    )


def _valid_books(folder: str) -> dict[str, list[dict]]:
    rows = [
        row
        for row in table(folder, "reviews")
        if row["asin"] is not None and (row["text"] or "").strip(" ")
    ]
    for row in rows:
        votes = row["helpful_vote"] or 0
        row["votes"] = votes if -(2**31) <= votes < 2**31 else 0
    return _group_by(
        sorted(rows, key=lambda row: (-row["votes"], row["review_id"])),
        lambda row: row["asin"],
    )


def _capped_books(folder: str) -> dict[str, list[dict]]:
    return {
        asin: rows[:200]
        for asin, rows in _valid_books(folder).items()
        if len(rows) >= 10
    }


def _sample_reviews(folder: str) -> list[dict]:
    capped, sample = _capped_books(folder), []
    for asin in sorted(
        capped, key=lambda asin: hashlib.md5(f"42:{asin}".encode()).hexdigest()
    ):
        sample += capped[asin] if len(sample) < 10_000 else []
    return sample


def qualified_reviews(folder):
    qualified = (
        row for rows in _valid_books(folder).values() if len(rows) >= 10 for row in rows
    )
    return (
        (row["review_id"], row["asin"], row["votes"], row["text"]) for row in qualified
    )


def sampling_threshold_sweep(folder):
    counts = list(map(len, _valid_books(folder).values()))
    for min_reviews, cap in product([1, 5, 10, 20, 50], [50, 100, 200, 500]):
        sizes = [size for size in counts if size >= min_reviews]
        capped = [min(size, cap) for size in sizes]
        n_truncated = sum(size > cap for size in sizes)
        yield min_reviews, cap, len(sizes), n_truncated, sum(capped), _ratio(
            max(capped, default=0), sum(capped)
        )


def sample_rating_bias(folder):
    valid, capped = (
        sum(load_books(folder).values(), [])
        for load_books in (_valid_books, _capped_books)
    )
    for stage, rows in {
        "valid": valid,
        "capped": capped,
        "sampled": _sample_reviews(folder),
    }.items():
        by_rating = _group_by(
            rows, lambda row: int(row["rating"]) if row["rating"] in range(1, 6) else 0
        )
        for rating, group in by_rating.items():
            avg_votes = fmean(row["votes"] for row in group)
            avg_length = fmean(len(row["text"]) for row in group)
            yield stage, rating, len(group), len(group) / len(
                rows
            ), avg_votes, avg_length


def book_attrition(folder):
    cleaned_ids = {row["review_id"] for row in kept_reviews(folder)}
    scored_ids = {row.review_id for row in _scored_sentences(folder)}
    for asin, rows in _capped_books(folder).items():
        ids = {row["review_id"] for row in rows}
        yield asin, len(ids), len(ids & cleaned_ids), len(ids & scored_ids), len(
            ids & scored_ids
        ) < 10


def sample_idf_drift(folder):
    ids = {row["review_id"] for row in _sample_reviews(folder)}
    corpus = sentences(folder)
    sample = [row for row in corpus if row.review_id in ids]
    sample_doc_freq = _document_frequencies(sample)
    for term, doc_freq in _document_frequencies(corpus).items():
        sample_idf = math.log((len(sample) + 1) / (sample_doc_freq[term] + 1))
        yield term, doc_freq, math.log(
            (len(corpus) + 1) / (doc_freq + 1)
        ), sample_doc_freq[term], sample_idf


def cleaning_effects(folder):
    def classify_outcome(text: str | None) -> str:
        length = len(brute_force.clean(text))
        checks = {
            "null_text": text is None,
            "empty": not length,
            "too_short": length < 50,
            "too_long": length > 2000,
        }
        return next((reason for reason in checks if checks[reason]), "kept")

    for outcome, group in _group_by(
        _column_by_review_id(folder, "text").values(), classify_outcome
    ).items():
        texts = [(text or "", brute_force.strip_tags(text)) for text in group]
        n_with_tags = sum(raw != stripped for raw, stripped in texts)
        n_with_urls = sum(
            bool(re.search(r"(http|www)\S", stripped, re.ASCII))
            for _, stripped in texts
        )
        lengths = sum(len(raw) for raw, _ in texts), sum(
            len(brute_force.clean(raw)) for raw, _ in texts
        )
        yield outcome, len(texts), n_with_tags, n_with_urls, *lengths


def stop_list_review(folder):
    corpus = sentences(folder)
    stop_words = stop_list(folder)
    doc_freq = Counter(word for row in corpus for word in set(tokenize(row.text)))
    for word in stop_words | {
        word for word in doc_freq if 100 * doc_freq[word] >= len(corpus)
    }:
        yield word, word in stop_words, doc_freq[word], _ratio(
            doc_freq[word], len(corpus)
        )


def preprocess_profile(folder):
    reviews = kept_reviews(folder)
    sizes = Counter(row["asin"] for row in reviews)
    yield len(reviews), *_mean_min_max(len(row["text"]) for row in reviews), len(
        sizes
    ), *_mean_min_max(sizes.values())


def tfidf_profile(folder):
    scored = _scored_sentences(folder)
    per_review = Counter((row.asin, row.review_id) for row in scored)
    per_book = Counter(asin for asin, _ in per_review)
    counts = map(
        len,
        (
            kept_reviews(folder),
            sentences(folder),
            scored,
            _document_frequencies(scored),
            per_book,
        ),
    )
    token_stats = _mean_min_max(len(row.tokens) for row in scored)
    yield *counts, *token_stats, *_mean_min_max(per_review.values()), *_mean_min_max(
        per_book.values()
    )


def indexed_unit_vectors(folder):
    doc_freq = _document_frequencies(sentences(folder))
    term_index = {
        term: i
        for i, term in enumerate(
            sorted(doc_freq, key=lambda term: (-doc_freq[term], term))
        )
    }
    for row in _scored_sentences(folder):
        yield row.review_id, row.pos, *zip(
            *sorted(
                (term_index[term], value)
                for term, value in _normalize(row.vector).items()
            )
        )


def book_level_tfidf(folder):
    documents = {
        asin: Counter(token for row in rows for token in row.tokens)
        for asin, rows in books(folder).items()
    }
    doc_freq = Counter(term for counts in documents.values() for term in counts)
    for asin, counts in documents.items():
        n_tokens = counts.total()
        for term, n in counts.items():
            yield asin, term, n, n / n_tokens * math.log(
                (len(documents) + 1) / (doc_freq[term] + 1)
            )


def review_vectors_parquet(folder):
    def to_struct(row: Sentence) -> dict:
        vector = [{"term": term, "tfidf": tfidf} for term, tfidf in row.vector.items()]
        return {"sentence": row.text, "tfidf_vector": vector}

    for key, rows in _group_by(
        _scored_sentences(folder), lambda row: (row.review_id, row.asin)
    ).items():
        yield *key, list(map(to_struct, rows))


def book_keywords(folder):
    for asin, rows in books(folder).items():
        weights, doc_freq = {
            term: total / len(rows) for term, total in _sum_vectors(rows).items()
        }, _document_frequencies(rows)
        for rank, term in enumerate(
            sorted(weights, key=lambda term: (-round(weights[term], 9), term))[:10], 1
        ):
            yield asin, rank, term, weights[term], doc_freq[term]


def book_key_phrases(folder):
    for asin, rows in books(folder).items():
        bigrams = [
            (" ".join(pair), row.review_id)
            for row in rows
            for pair in pairwise(row.tokens)
        ]
        counts = [
            (phrase, len(set(group)), len(group))
            for phrase, group in _group_by(bigrams, lambda x: x[0]).items()
        ]
        ranked = sorted(
            (entry for entry in counts if entry[1] >= 2),
            key=lambda entry: (-entry[1], -entry[2], entry),
        )
        yield from ((asin, rank, *entry) for rank, entry in enumerate(ranked[:10], 1))


def term_cooccurrence(folder):
    corpus = sentences(folder)
    doc_freq = _document_frequencies(sentences(folder))
    pairs = Counter(pair for row in corpus for pair in combinations(row.vector, 2))
    return (
        (a, b, n, n * len(corpus) / (doc_freq[a] * doc_freq[b]))
        for (a, b), n in pairs.items()
        if n >= 5
    )


def terms_by_rating(folder):
    polarities = _polarity_by_review_id(folder)
    groups = _group_by(sentences(folder), lambda row: polarities[row.review_id])
    pro_freq = _document_frequencies(groups["pro"])
    con_freq = _document_frequencies(groups["con"])
    for term in pro_freq + con_freq:
        ratio = (
            (pro_freq[term] + 1)
            / (len(groups["pro"]) + 1)
            / ((con_freq[term] + 1) / (len(groups["con"]) + 1))
        )
        yield term, pro_freq[term], con_freq[term], ratio


def search_sentences(folder):
    corpus = sentences(folder)
    doc_freq = _document_frequencies(sentences(folder))
    for phrase in table(folder, "search_phrases"):
        counts = Counter(
            term
            for term in tokenize(phrase["phrase"], stop_list(folder))
            if term in doc_freq
        )
        query = _normalize(
            {
                term: n * math.log((len(corpus) + 1) / (doc_freq[term] + 1))
                for term, n in counts.items()
            }
        )
        hits = [
            (row, _dot(query, _normalize(row.vector)))
            for row in corpus
            if _dot(query, row.vector) > 0
        ]
        for rank, (row, similarity) in enumerate(
            sorted(hits, key=lambda hit: -round(hit[1], 9))[:10], 1
        ):
            yield phrase["phrase_id"], rank, *row[:4], similarity


def _key_sentences(folder: str) -> list[tuple[Sentence, Sentence]]:
    """Return the highest-scoring sentence and the first scored sentence of each review."""
    reviews = _group_by(_scored_sentences(folder), lambda row: row.review_id).values()
    return [
        (max(rows, key=lambda row: round(sum(row.vector.values()), 9)), rows[0])
        for rows in reviews
    ]


def review_key_sentence(folder):
    return (
        (row.review_id, row.asin, row.pos, row.text, sum(row.vector.values()))
        for row, _ in _key_sentences(folder)
    )


def book_summary_centroid(folder):
    for asin, rows in books(folder).items():
        centroid = _normalize(_sum_vectors(rows))
        for rank, row in _top_k_sentences(
            rows, lambda row: _dot(_normalize(row.vector), centroid), 5
        ):
            yield asin, rank, row.review_id, row.pos, row.text, _dot(
                _normalize(row.vector), centroid
            )


def book_summary_pros_cons(folder):
    polarities = _polarity_by_review_id(folder)
    for asin, rows in books(folder).items():
        groups = _group_by(rows, lambda row: polarities[row.review_id])
        for polarity, opposite in [("pro", "con"), ("con", "pro")]:
            centroids = _normalize(_sum_vectors(groups[polarity])), _normalize(
                _sum_vectors(groups[opposite])
            )
            cosines = {
                row.text: [
                    _dot(_normalize(row.vector), centroid) for centroid in centroids
                ]
                for row in groups[polarity]
            }
            for rank, row in _top_k_sentences(
                groups[polarity],
                lambda row: cosines[row.text][0] - cosines[row.text][1],
                3,
            ):
                yield asin, polarity, rank, row.review_id, row.pos, row.text, *cosines[
                    row.text
                ]


def representative_review(folder):
    for asin, rows in books(folder).items():
        book_vec, scores = _sum_vectors(rows), []
        for review_id, review_rows in _group_by(
            rows, lambda row: row.review_id
        ).items():
            review_vec = _sum_vectors(review_rows)
            scores.append(
                (
                    review_id,
                    _dot(
                        _normalize(review_vec),
                        _normalize(
                            {
                                term: book_vec[term] - review_vec[term]
                                for term in book_vec
                            }
                        ),
                    ),
                )
            )
        if len(scores) > 1:
            yield asin, *max(scores, key=lambda review: round(review[1], 9)), len(
                scores
            )


def summary_title_overlap(folder):
    titles = {
        key: tokenize(title, stop_list(folder))
        for key, title in _column_by_review_id(folder, "title").items()
    }
    for method_index, method in enumerate(["key", "lead"]):
        metrics = []
        for row in (candidates[method_index] for candidates in _key_sentences(folder)):
            if title := titles[row.review_id]:
                overlap = (Counter(row.tokens) & Counter(title)).total()
                precision = overlap / len(row.tokens)
                recall = overlap / len(title)
                metrics.append(
                    (
                        precision,
                        recall,
                        overlap and 2 * precision * recall / (precision + recall),
                    )
                )
        yield method, len(metrics), *(
            map(fmean, zip(*metrics)) if metrics else [None] * 3
        )


def summary_term_coverage(folder):
    summary_keys = {
        (review_id, pos) for _, _, review_id, pos, _, _ in book_summary_centroid(folder)
    }
    for asin, rows in books(folder).items():
        summary, weights = [
            row for row in rows if row[:2] in summary_keys
        ], _sum_vectors(rows)
        covered = [weights[term] for term in _sum_vectors(summary)]
        length_ratio = sum(len(row.text) for row in summary) / sum(
            len(row.text) for row in rows
        )
        yield asin, len(rows), len(weights), len(covered), _ratio(
            sum(covered), weights.total()
        ), length_ratio


def graph_nodes(folder: str) -> dict[str, list[Sentence]]:
    capped_ids = {
        row["review_id"] for rows in _capped_books(folder).values() for row in rows
    }
    return _group_by(
        (row for row in _scored_sentences(folder) if row.review_id in capped_ids),
        lambda row: row.asin,
    )


def sentence_similarity_graph(folder):
    for asin, rows in graph_nodes(folder).items():
        for (src, src_vec), (dst, dst_vec) in combinations(
            [(row[:2], _normalize(row.vector)) for row in rows], 2
        ):
            if (
                not src_vec.keys().isdisjoint(dst_vec)
                and round(similarity := _dot(src_vec, dst_vec), 9) >= 0.2
            ):
                yield asin, *src, *dst, similarity


def recurring_opinions(folder):
    components = {row[:2]: frozenset([row[:4]]) for row in sentences(folder)}
    for _, *endpoints, similarity in sentence_similarity_graph(folder):
        if round(similarity, 9) >= 0.5:
            merged = components[tuple(endpoints[:2])] | components[tuple(endpoints[2:])]
            components.update({member[:2]: merged for member in merged})
    for members in set(components.values()):
        if (n_reviews := len({member[0] for member in members})) >= 2:
            yield *min(members), len(members), n_reviews


def approx_length_quantiles(folder):
    measures = {
        "text_length": [
            len(brute_force.clean(text))
            for text in _column_by_review_id(folder, "text").values()
        ],
        "sentences_per_review": list(
            Counter(row.review_id for row in sentences(folder)).values()
        ),
        "tokens_per_sentence": [len(row.tokens) for row in _scored_sentences(folder)],
        "reviews_per_book": list(map(len, _valid_books(folder).values())),
    }
    for (measure, values), percentile in product(
        measures.items(), [1, 5, 25, 50, 75, 95, 99]
    ):
        if values:
            yield measure, percentile, len(values), sorted(values)[
                math.ceil(percentile * len(values) / 100) - 1
            ]


def compare_book_summaries(folder, summaries: dict[str, list[tuple[str, str]]]):
    valid = _valid_books(folder)
    for asin, (method, summary_rows) in product(graph_nodes(folder), summaries.items()):
        texts = [text for book, text in summary_rows if book == asin]
        tokens = [tokenize(text, stop_list(folder)) for text in texts]
        titles, recalls = [
            tokenize(row["title"], stop_list(folder)) for row in valid[asin]
        ], []
        for ngrams in (iter, pairwise):
            candidate, references = Counter(
                ngram for sentence in tokens for ngram in ngrams(sentence)
            ), [Counter(ngrams(t)) for t in titles]
            recalls.append(
                _ratio(
                    sum((title & candidate).total() for title in references),
                    sum(map(Counter.total, references)),
                )
            )
        words = sum(tokens, [])
        yield asin, method, sum(map(len, texts)), *recalls, _ratio(
            len(words) - len(set(words)), len(words)
        )
