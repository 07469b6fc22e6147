"""Helpers for building small document tables in tests. All text is synthetic."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_SYLLABLES = {
    "aa": "ka ki ku ta te to na ni mo mi ra ro".split(),
    "bb": "sch ung ein ber lich ge ver keit zu rö".split(),
    "cc": "eau oi que ment ée ier aux ça lle eux".split(),
}
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "identity kept size shard slot rank row key root decision removed_lines ids _identity _kept".split()
SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        *(
            (name, pa.string())
            for name in ("text", "lang", "source", *CONFLICTING_COLUMNS, "odd.name")
        ),
    ]
)


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        **dict.fromkeys(SCHEMA.names[4:], "own"),
    }


def make_edge_case_documents() -> list[dict]:
    """Generate regular documents plus exact and near duplicates, a skewed source and edge-case rows."""
    rng = random.Random(3)
    rows = []
    for i in range(150):
        lang = rng.choice(list(_SYLLABLES))
        text = "\n".join(
            generate_text(rng, rng.randint(8, 50), lang)
            for _ in range(rng.randint(1, 5))
        )
        rows.append(
            make_document(
                7 * i - 100,
                text,
                lang,
                rng.choice(["web", "web", "books", "Émile", "Zine", None]),
            )
        )
    long_text = generate_text(rng, 900)
    rows += [
        make_document(2000 + i, rows[i % 3]["text"], rows[i % 3]["lang"])
        for i in range(12)
    ]
    rows += [
        make_document(3000 + i, apply_random_edits(rng, long_text, i % 4))
        for i in range(12)
    ]
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "\n\n",
        "1 2 3 !",
        "ka",
        "Ka  KI",
        "ka ki\r\nka ki\r\n",
        "tomo " * 700,
    ]
    edge_cases += [
        "\U0001f600 中文 é İSTANBUL ΟΔΟΣ a\xa0b\x1cc\x00d\x0be",
        "▁ka <s> <|endoftext|>",
    ]
    rows += [make_document(4000 + i, text, None) for i, text in enumerate(edge_cases)]
    rows += [
        make_document(2**62 + 1, generate_text(rng, 30_000)),
        make_document(5000, None, source="silent"),
    ]
    rows += [
        make_document(None, generate_text(rng, 30)),
        make_document(None, rows[5]["text"]),
        make_document(None, None, None, None),
    ]
    rows += [
        rows[10],
        rows[10],
        rows[0],
        make_document(rows[11]["doc_id"], generate_text(rng, 20)),
    ]
    rng.shuffle(rows)
    return rows


def write_documents(output_dir: Path, rows: list[dict]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), output_dir / "documents.parquet")
    return str(output_dir)


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def id_order(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders IDs ascending, nulls last."""
    return doc_id is None, doc_id or 0


def connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components
