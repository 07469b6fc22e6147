"""Test malformed HTML parsing, block labeller gradients and main text extraction on unseen pages."""

import html
import re

import numpy as np
import pytest

from shelftalk.llm import block_labeller, html_extraction, queries
from shelftalk.llm.block_labeller import BlockLabeller, Pages
from shelftalk.llm.html_blocks import parse_leaf_blocks
from shelftalk.llm.html_lessons import build_training_pages
from tests.llm import corpus

# The pages below are synthetic test data.
ARTICLE_LINES = [
    "Flood in the lower town",
    "The river rose through the night, and by morning the lower town stood in a foot of brown water that nobody had "
    "foreseen.",
    "Shopkeepers carried what they could to the upper floors, while the ferry took the pupils of two schools across "
    "the square.",
    "The council meets on Monday to decide whether the old dyke is to be raised or rebuilt further from the bank.",
]
TITLE = f"<h1>{ARTICLE_LINES[0]}</h1>"
BODY = "".join(f"<p>{text}</p>" for text in ARTICLE_LINES[1:])
NAV_LINKS = "<ul><li><a href='/'>Home</a><li><a href='/news'>Local news</a><li><a href='/sport'>Sport</a></ul>"
UNRELATED_PARAGRAPH = "<p>This sentence is as long as any in the story and is written just as well, but it belongs elsewhere.</p>"
LAYOUTS = {
    "tags": f"<header><h1>Gazette</h1></header><nav>{NAV_LINKS}</nav><main><article><header>{TITLE}</header>{BODY}"
    f"</article><section id=comments><h2>Replies</h2><article>{UNRELATED_PARAGRAPH}</article></section></main><aside>{UNRELATED_PARAGRAPH}</aside>"
    f"<form><label>Your address</label><button>Send</button></form><footer>{UNRELATED_PARAGRAPH}</footer>",
    "names": f"<div id='cookieBar'>{UNRELATED_PARAGRAPH}</div><div class='top-menu'>{NAV_LINKS}</div><div class='post'>{TITLE}"
    f"<div class='ad-slot'>{UNRELATED_PARAGRAPH}</div>{BODY}</div><div class='sidebar'>{UNRELATED_PARAGRAPH}</div><div id='footer'>2020</div>",
    "shape only": f"<div class=x1>{NAV_LINKS}</div><div class=x2>{TITLE}{BODY}</div><div class=x3>{NAV_LINKS}</div>"
    "<div class=x4>&copy; Gazette</div>",
    "bare": TITLE + BODY,
}


@pytest.fixture(scope="module")
def labeller(data_dir):
    pages = [row["html"] for row in corpus.read_rows(data_dir, "pages")[:100]]
    return block_labeller.train(
        build_training_pages(pages, html_extraction.N_LAYOUTS, seed=1), seed=1
    )


def reference_article_text(page: str) -> str:
    parts = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<[^>]+>", " ", text)).split())
                for text in parts
            ),
        )
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<P>a <b>b</b>c<br>d<p>\n e&nbsp;&amp;&#x66;&lt;p&gt; ",
            ["a bc d", "e &f<p>"],
        ),
        (
            "<title>t</title><script>'</p>'</SCRIPT ><style>p{}</style><!-- <p>c --><!DOCTYPE x>a",
            ["a"],
        ),
        (
            "<div title='>'>1 < 2<div>in</div>out</span></div></div>",
            ["1 < 2", "in", "out"],
        ),
        (
            "<p hidden>a<p style='display: none'>b<p>c<svg><text>d</text></svg><select><option>e</select>",
            ["c"],
        ),
        ("a<script>never closed", ["a"]),
        ("<div>" * 3000 + "deep" + "<i" * 3000, ["deep"]),
        ("&#" + "9" * 5000 + ";", [chr(0xFFFD)]),
    ],
    ids=[
        "inline",
        "not text",
        "nested",
        "hidden",
        "cut off",
        "deep",
        "overlong reference",
    ],
)
def test_splits_visible_text_into_blocks(page, texts):
    assert [block.text for block in parse_leaf_blocks(page)] == texts


def test_unclosed_elements_get_implied_end_tags():
    blocks = parse_leaf_blocks("<ul class='mainNav top'><li><a>x<li>y</ul><p><b>z<p>w")
    assert ["/".join(name for name, _ in block.path) for block in blocks] == [
        "ul/li/a",
        "ul/li",
        "p/b",
        "p",
    ]
    assert (blocks[0].path[0].words, blocks[0].link_share) == (
        ("main", "nav", "top"),
        1,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    blocks, labels = zip(*build_training_pages([BODY], 3, seed=0), strict=True)
    pages = Pages.of(blocks)
    is_main = np.concatenate(labels)
    model = BlockLabeller(
        *(rng.normal(0, 0.2, param.shape) for param in BlockLabeller.untrained(rng))
    )

    def compute_loss(**overrides) -> float:
        probabilities = model._replace(**overrides).probabilities(pages)
        return -np.log(np.where(is_main, probabilities, 1 - probabilities)).mean()

    for name, param, gradient in zip(
        model._fields, model, model.gradient(pages, is_main), strict=True
    ):
        step = rng.normal(0, 1e-6, param.shape)
        difference = (
            compute_loss(**{name: param + step}) - compute_loss(**{name: param - step})
        ) / 2
        assert difference == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_block_score_depends_on_adjacent_blocks_but_not_other_pages(labeller):
    def score_middle(before: str, after: str, *other_pages: str) -> float:
        pages = [f"{before}<div>Some words</div>{after}", *other_pages]
        return labeller.probabilities(
            Pages.of([parse_leaf_blocks(page) for page in pages])
        )[1]

    link = "<div><a>Home</a></div>"
    assert (
        len(
            {
                score_middle(TITLE, UNRELATED_PARAGRAPH),
                score_middle(link, UNRELATED_PARAGRAPH),
                score_middle(TITLE, link),
            }
        )
        == 3
    )
    assert score_middle(
        TITLE, UNRELATED_PARAGRAPH, "", LAYOUTS["tags"]
    ) == pytest.approx(score_middle(TITLE, UNRELATED_PARAGRAPH), abs=1e-5)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    assert html_extraction.extract_main_text_batch(labeller, [LAYOUTS[layout]]) == [
        "\n".join(ARTICLE_LINES)
    ]


def test_handles_edge_case_pages(spark, labeller):
    long_page = f"<nav>{NAV_LINKS}</nav><article>{BODY * 2000}</article>"
    expected = {
        None: "",
        "": "",
        "<br>": "",
        f"<nav>{NAV_LINKS}</nav>": "",
        long_page: "\n".join(ARTICLE_LINES[1:] * 2000),
    }
    pages_df = spark.createDataFrame(
        [(page, "own") for page in [*expected] * 2], "html string, text string"
    )
    actual = pages_df.select(
        "html", html_extraction.extract_main_text(spark, labeller, "html")
    ).collect()
    assert actual == [*expected.items()] * 2


def test_extracts_articles_from_provided_pages(spark, data_dir):
    expected = {
        row["page_id"]: (row["url"], reference_article_text(row["html"]))
        for row in corpus.read_rows(data_dir, "pages")
    }
    rows = queries.page_texts(spark, data_dir).collect()
    assert len(rows) == len(expected) > html_extraction.MAX_PAGES
    assert {
        row.page_id: (row.url, row.text) for row in rows if row.n_chars == len(row.text)
    } == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert queries.page_texts(spark, str(tmp_path)).collect() == []
