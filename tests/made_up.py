"""Small test tables. All reviews, users and malformed lines are synthetic."""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=timezone.utc)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_DELIVERY_FIELDS = [
    ("delivery_id", pa.int64()),
    ("received_at", _TIMESTAMP_TYPE),
    ("changed_at", _TIMESTAMP_TYPE),
]
_REVIEW_FIELDS = [
    ("review_id", pa.int64()),
    ("asin", pa.string()),
    ("parent_asin", pa.string()),
    ("user_id", pa.string()),
    ("rating", pa.float64()),
    ("title", pa.string()),
    ("text", pa.string()),
    ("helpful_vote", pa.int64()),
    ("verified_purchase", pa.bool_()),
    ("reviewed_at", _TIMESTAMP_TYPE),
    ("images", pa.list_(pa.struct([("url", pa.string()), ("kind", pa.string())]))),
]
SCHEMAS = {
    "reviews": pa.schema(_REVIEW_FIELDS),
    "review_feed": pa.schema([*_DELIVERY_FIELDS, *_REVIEW_FIELDS]),
    "review_lines": pa.schema([("file_name", pa.string()), ("raw_line", pa.string())]),
    "stop_word_lines": pa.schema([("raw_line", pa.string())]),
    "search_phrases": pa.schema([("phrase_id", pa.int64()), ("phrase", pa.string())]),
    "documents": pa.schema([("doc_id", pa.int64()), ("text", pa.string())]),
}

STOP_WORD_LINES = [
    "the",
    " AND\t",
    "the",
    "",
    "  ",
    "of",
    "was",
    "two words",
    "don't",
    "Été",
    "plot ",
]
STOP_WORDS = frozenset(
    {"the", "and", "of", "was", "two words", "don't", "été", "plot "}
)

_VOCABULARY = (
    "the plot and story was hero dragon ending pace villain prose magic twist castle voyage letters winter garden "
    "sisters murder island empire robots desert harbour"
).split() + [f"name{i}" for i in range(120)]
_BOILERPLATE_SENTENCE = "Could not put the book down."

EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "\t\n",
    "<br />",
    "http://example.test/only-a-link",
    "x" * 49,
    "y" * 50,
    "z" * 2000,
    "z" * 2001,
    "the and was the and was. The and the was and the! Was the and was the?",
    "Hi. Ok. No. Eh. So. Hm. Oh. Ah. Yo. Um. Er. Ha. Ho. He. Ow.",
    "dragon " * 60,
    f"{_BOILERPLATE_SENTENCE} " * 6,
    "A <b\nclass='x'>bold</b> plot, 1 < 2 and 3 > 2, awwwesome www.example.test <> and an <unclosed tail of words.",
    "İstanbul at 300 Kelvin, cafés and cafés. No break here.\x0bBut\x01 here! "
    + "\x01\U0001f600\U0001f600 nice. The end\x1f",
    "Прекрасная книга. " * 4,
    "Dr. Smith said so.It was TRUE!  Wait... what?! Really now\u0085then, snake_case 3.14abc",
]

MALFORMED_LINES = [
    "",
    " \t",
    "null",
    "42",
    '"text"',
    "<html>gateway busy</html>",
    '{"asin": "HOT", "text": "cut off in the mid',
    '{"asin": "HOT", "text": "junk follows"} junk',
    '{"asin": "HOT", "text": "first"}{"asin": "HOT", "text": "second"}',
    '{"asin": "HOT", "text": "first"}, {"asin": "HOT", "text": "second"}',
    '{"asin": "HOT", "text": "closes an array"}]',
    '[{"asin": "HOT", "text": "inside an array"}]',
    "{'asin': 'HOT', 'text': 'single quotes'}",
]

_INVALID_NUMBERS = [
    '"1e2"',
    '"1,204"',
    '" 4"',
    '"4."',
    '"4\\n"',
    '"NaN"',
    '""',
    "true",
    "[4]",
    "null",
]

# Each case is (raw JSON value, expected rating, expected helpful_vote).
NUMBER_PARSING_CASES = [
    ("4", 4.0, 4),
    ("4.50", 4.5, 4),
    ("-2.9", -2.9, -2),
    ("1e2", 100.0, 100),
    ("0.0000001", 1e-7, 0),
    ("9223372036854775807", 2.0**63, 2**63 - 1),
    ("9223372036854775808", 2.0**63, None),
    ("1e19", 1e19, None),
    ('"4.0"', 4.0, 4),
    ('"12.6"', 12.6, 12),
    ('"-0.5"', -0.5, 0),
    ('"007"', 7.0, 7),
    *((raw_value, None, None) for raw_value in _INVALID_NUMBERS),
]


def make_review(
    review_id: int | None, asin: str | None, text: str | None, **extra_fields
) -> dict:
    """Build a review row. Omitted columns are written as null."""
    return {"review_id": review_id, "asin": asin, "text": text, **extra_fields}


def make_feed_message(
    delivery_id: int, changed_hours: float | None, payload: dict, delay_hours: float = 1
) -> dict:
    """Build a feed message for a change made ``changed_hours`` hours after ``BASE_TIMESTAMP``."""
    changed_at = (
        None
        if changed_hours is None
        else BASE_TIMESTAMP + timedelta(hours=changed_hours)
    )
    received_at = BASE_TIMESTAMP + timedelta(hours=(changed_hours or 0) + delay_hours)
    return {
        "delivery_id": delivery_id,
        "received_at": received_at,
        "changed_at": changed_at,
        **payload,
    }


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table_name]), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def generate_text(rng: random.Random) -> str:
    """Generate a few sentences with Zipf-distributed word frequencies."""
    frequencies = [1 / (rank + 1) for rank in range(len(_VOCABULARY))]
    sentences = [
        " ".join(
            rng.choices(_VOCABULARY, frequencies, k=rng.randint(3, 9))
        ).capitalize()
        + rng.choice(".!?")
        for _ in range(rng.randint(1, 4))
    ]
    return " ".join(sentences + [_BOILERPLATE_SENTENCE] * (rng.random() < 0.15))


def generate_topic_texts(n_subjects: int, n_texts: int) -> list[tuple[int, str]]:
    """Generate ``(topic, text)`` pairs. Each text uses only the eight words unique to its topic."""
    rng = random.Random(11)

    def generate_sentence(topic: int) -> str:
        return (
            " ".join(f"subject{topic}x{word}" for word in rng.sample(range(8), 4)) + "."
        )

    return [
        (i % n_subjects, " ".join(generate_sentence(i % n_subjects) for _ in range(3)))
        for i in range(n_texts)
    ]


def get_word_topic(word: str) -> int:
    """Return the topic of a word produced by ``generate_topic_texts``."""
    return int(word.removeprefix("subject").partition("x")[0])


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all tables, with a book over the review cap, books near the minimum, and edge cases in every column."""
    rng = random.Random(7)
    review_counts = {
        "HOT": 215,
        "WARM": 40,
        "NINE": 9,
        "TEN": 10,
        "0012": 12,
        "12": 3,
        "hot ": 2,
        "": 11,
        None: 5,
        "ONE": 1,
    }
    texts = [
        (asin, generate_text(rng))
        for asin, count in review_counts.items()
        for _ in range(count)
    ]
    texts += [("ODD", text) for text in EDGE_CASE_TEXTS] + [
        ("NO TOKENS", EDGE_CASE_TEXTS[10])
    ] * 10
    for asin in ("First", "Second"):
        texts.append(
            (asin, f"Captain Quill sails the glass ocean with Marlow. {asin} edition.")
        )
    rng.shuffle(texts)
    reviews = [
        make_review(
            3 * i - 20,
            asin,
            text,
            rating=rng.choice(
                [5.0, 5.0, 5.0, 4.0, 3.0, 2.0, 1.0, 1.0, 4.5, -1.0, 1e30, None]
            ),
            title=rng.choice([None, "", "the", (text or "")[:30], "plot plot dragon"]),
            helpful_vote=rng.choice(
                [0, 0, 0, 0, 1, 2, 7, -3, None, 2**31 - 1, 2**31, -(2**31)]
            ),
            reviewed_at=rng.choice(
                [
                    None,
                    datetime(1970, 1, 1, tzinfo=timezone.utc),
                    BASE_TIMESTAMP - timedelta(days=i * 9),
                ]
            ),
        )
        for i, (asin, text) in enumerate(texts)
    ]
    phrases = [
        "dragon",
        "DRAGON dragon castle",
        "glass unheardof",
        "unheardof",
        "the and",
        "",
        None,
        "dragon",
    ]
    feed = _make_edge_case_feed(rng, reviews)
    lines = _make_edge_case_lines(rng, reviews)
    documents = [
        *EDGE_CASE_TEXTS,
        "\n".join(generate_text(rng) for _ in range(60)),
        "one line\nanother.\nA third line",
    ]
    return {
        "reviews": reviews,
        "review_feed": feed,
        "review_lines": lines,
        "stop_word_lines": [{"raw_line": line} for line in STOP_WORD_LINES],
        "search_phrases": [
            {"phrase_id": i, "phrase": phrase} for i, phrase in enumerate(phrases)
        ],
        "documents": [{"doc_id": i, "text": text} for i, text in enumerate(documents)],
    }


def _make_edge_case_feed(rng: random.Random, reviews: list[dict]) -> list[dict]:
    def get_first_review(asin: str) -> dict:
        return next(row for row in reviews if row["asin"] == asin)

    payloads = [
        {**get_first_review("TEN"), "asin": "NINE"},
        {**get_first_review("ONE"), "text": None},
        make_review(None, "HOT", generate_text(rng)),
    ]
    for row in rng.choices(
        [row for row in reviews if row["asin"] in ("HOT", "WARM", None)][:60], k=70
    ):
        change = rng.choice(
            [
                {"helpful_vote": rng.randint(-9, 9)},
                {"text": generate_text(rng)},
                {"asin": None},
            ]
        )
        payloads.append({**row, **change})
    payloads += [
        make_review(
            5000 + i,
            rng.choice(["HOT", "NEW"]),
            f"{generate_text(rng)} Unseen word{i} arrives.",
        )
        for i in range(25)
    ]
    feed = [
        make_feed_message(
            i,
            None if i % 20 == 19 else 12 * rng.randint(0, 7),
            payload,
            rng.choice([1, 1, 24, 24.001, 400]),
        )
        for i, payload in enumerate(payloads)
    ]
    feed += rng.choices(feed, k=15) + [feed[19]]
    rng.shuffle(feed)
    return feed


def _make_edge_case_lines(rng: random.Random, reviews: list[dict]) -> list[dict]:
    fields = ["asin", "title", "text", "rating", "helpful_vote"]
    lines = [
        json.dumps(
            {name: row[name] for name in rng.sample(fields, 5)},
            ensure_ascii=rng.random() < 0.5,
        )
        for row in reviews
    ]
    lines += [
        f'{{"asin": "0012", "text": "{generate_text(rng)}", "rating": {n}, "helpful_vote": {n}}}'
        for n, _, _ in NUMBER_PARSING_CASES
    ]
    lines += [
        "{}",
        ' {"ASIN": "HOT", "reply": {"asin": "HOT", "text": "nested"}, "images": [], "verified_purchase": true}\t',
        '{"\\u0061sin": "TEN", "text": "An escaped field name, and a field that sampling adds.", "summary": "its own"}',
        *MALFORMED_LINES,
    ]
    lines += lines[:8]
    return [
        {
            "file_name": rng.choice(["a.jsonl", "dir/b c.jsonl", "", "007"]),
            "raw_line": line,
        }
        for line in lines
    ]
