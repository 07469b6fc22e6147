"""Generate weakly supervised training data for the HTML block classifier.

Many pages identify their main content in the markup, so their blocks are labelled from those cues. The page text is
also reused in random synthetic layouts, with and without markup cues, so that the classifier learns to recognise
main content from its position and structure as well.
"""

import html
import random
from collections.abc import Sequence
from typing import NamedTuple

from shelftalk.llm.html_blocks import Block, parse_leaf_blocks


class Region(NamedTuple):
    """A page region type, identified by its HTML tags or by keywords in a class, id or role attribute."""

    tags: str
    words: str


ARTICLE = Region("article main", "article content entry main post story")
BOILERPLATE_REGIONS = {
    "menu": Region(
        "menu nav",
        "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar",
    ),
    "header": Region("header", "banner header logo masthead topbar"),
    "footer": Region("footer", "colophon contentinfo copyright foot footer legal"),
    "sidebar": Region(
        "aside",
        "aside complementary popular recommended related side sidebar trending widget",
    ),
    "notice": Region(
        "dialog", "alert consent cookie cookies gdpr modal notice paywall popup"
    ),
    "advert": Region(
        "aside", "ad ads advert advertisement advertising promo sponsor sponsored"
    ),
    "form": Region("form", "form login newsletter search signup subscribe"),
    "sharing": Region("nav", "share sharing social tags"),
    "comments": Region(
        "", "comment comments discussion disqus replies reply respond responses"
    ),
}
_ARTICLE_TAGS, _ARTICLE_WORDS = (frozenset(cues.split()) for cues in ARTICLE)
_OTHER_TAGS, _OTHER_WORDS = (
    frozenset(" ".join(cues).split()) for cues in zip(*BOILERPLATE_REGIONS.values())
)
# Generic class names that do not indicate a region type.
_NEUTRAL_WORDS = "block body box col container grid inner item layout page row text wrap wrapper".split()
# Common phrases in boilerplate regions.
_BOILERPLATE_PHRASES = (
    "Accept cookies",
    "Advertisement",
    "All rights reserved",
    "Home",
    "Leave a reply",
    "Read more",
    "Sign in",
)
# Private-use character that marks main content blocks while a synthetic layout is parsed.
_MARKER_CHAR = chr(0xE000)
_MAX_TEXT_LENGTH = 120


class LabelledPage(NamedTuple):
    """The blocks of a page, each labelled as main content or not."""

    blocks: list[Block]
    is_main: list[bool]


def build_training_pages(
    pages: Sequence[str], n_layouts: int, seed: int
) -> list[LabelledPage]:
    """Label the pages that mark up their main content, and add ``n_layouts`` synthetic pages built from all page text."""
    parsed_pages = [parse_leaf_blocks(page) for page in pages]
    labelled_pages = [
        LabelledPage(blocks, [is_marked_as_main(block) for block in blocks])
        for blocks in parsed_pages
    ]
    words = [
        word
        for blocks in parsed_pages
        for block in blocks
        for word in block.text.replace(_MARKER_CHAR, "").split()
    ]
    generator = _LayoutGenerator(
        words or " ".join(_BOILERPLATE_PHRASES).split(), random.Random(seed)
    )
    return [page for page in labelled_pages if any(page.is_main)] + [
        generator.lesson() for _ in range(n_layouts)
    ]


def is_marked_as_main(block: Block) -> bool:
    """Return whether a block is inside an article, outside any boilerplate, and not link-only (unless in an ``h1``)."""
    in_article = False
    for tag, words in block.path:
        boilerplate_cues = {tag} & _OTHER_TAGS | _OTHER_WORDS.intersection(words)
        if boilerplate_cues - ({"header"} if in_article else set()):
            return False
        in_article = (
            in_article or tag in _ARTICLE_TAGS or not _ARTICLE_WORDS.isdisjoint(words)
        )
    return in_article and (
        block.link_share < 1 or any(element.name == "h1" for element in block.path)
    )


class _LayoutGenerator:
    """Generates labelled synthetic pages with random boilerplate around an article."""

    def __init__(self, words: Sequence[str], rng: random.Random):
        self._words, self._chance = words, rng
        self._cue_share = self._tag_share = 1.0

    def lesson(self) -> LabelledPage:
        rng = self._chance
        self._cue_share, self._tag_share = rng.choice(
            [0.0, 0.0, 0.7, 1.0, 1.0, 1.0]
        ), rng.choice([0.0, 0.5, 1.0])
        region_prob = rng.choice([0.0, *[0.6] * 6])
        # Omit the article only when all cues are present. Without them, such a page looks like a short article.
        article = (
            "" if self._cue_share == 1 and rng.random() < 0.05 else self._article()
        )
        centre = self._some(region_prob / 3, "menu", "sidebar", "advert") + article
        centre += self._some(
            region_prob / 1.5, "sharing", "comments", "sidebar", "advert", "form"
        )
        centre = (
            self._region(ARTICLE, centre)
            if rng.random() < 0.3
            else self._wrapped(centre)
        )
        top = self._some(region_prob, "notice", "header", "menu", "advert")
        bottom = self._some(region_prob, "footer", "notice")
        page = (
            self._wrapped(top + centre + bottom)
            if rng.random() < 0.95
            else self._fragment()
        )
        blocks = parse_leaf_blocks(page)
        cleaned_blocks = [
            block._replace(text=block.text.replace(_MARKER_CHAR, ""))
            for block in blocks
        ]
        return LabelledPage(
            cleaned_blocks, [_MARKER_CHAR in block.text for block in blocks]
        )

    def _fragment(self) -> str:
        text = _MARKER_CHAR + self._prose(self._chance.choice([8, _MAX_TEXT_LENGTH]))
        return self._chance.choice(
            [text, _render_element("p", text), _render_element("div", text)]
        )

    def _article(self) -> str:
        rng = self._chance
        tag = self._chance.choice(["p", "p", "div"])
        title = (
            _render_element(
                rng.choice(["h1", "h1", "h2"]), _MARKER_CHAR + self._text(12)
            )
            if rng.random() < 0.9
            else ""
        )
        title = rng.choice(
            [
                title,
                title,
                _render_element("header", title),
                _render_element("div", title, "entry-header"),
            ]
        )
        parts = "".join(
            self._article_part(tag) for _ in range(round(rng.triangular(1, 18, 1)))
        )
        body = (
            self._region(ARTICLE, parts) if rng.random() < 0.3 else self._wrapped(parts)
        )
        return self._region(
            ARTICLE,
            title
            + body
            + self._some(0.12 * self._cue_share, "sharing", "footer", "comments"),
        )

    def _article_part(self, paragraph_tag: str) -> str:
        rng = self._chance

        def render_items(tag: str, max_words: int) -> str:
            return "".join(
                _render_element(tag, _MARKER_CHAR + self._prose(max_words))
                for _ in range(rng.randint(1, 4))
            )

        renderers = [
            lambda: _render_element(
                rng.choice(["h2", "h3", "h4"]), _MARKER_CHAR + self._text(8)
            ),
            lambda: _render_element(rng.choice(["ul", "ol"]), render_items("li", 25)),
            lambda: _render_element(
                rng.choice(["blockquote", "section", "div"]),
                render_items("p", _MAX_TEXT_LENGTH),
            ),
            lambda: _render_element(
                rng.choice(["blockquote", "pre"]), _MARKER_CHAR + self._prose(60)
            ),
            lambda: f"<table><tr>{render_items('th', 3)}</tr><tbody><tr>{render_items('td', 8)}</tr></tbody></table>",
            lambda: _render_element(
                "figure", _render_element("figcaption", _MARKER_CHAR + self._text(15))
            ),
            lambda: self._around(
                rng.choice(["advert", "advert", "sidebar", "form", "sharing", "notice"])
            ),
        ]
        if rng.random() < 0.3:
            return rng.choice(renderers if self._cue_share == 1 else renderers[:-1])()
        return _render_element(
            paragraph_tag, _MARKER_CHAR + self._prose(_MAX_TEXT_LENGTH)
        )

    def _some(self, probability: float, *region_types: str) -> str:
        selected = [
            region_type
            for region_type in region_types
            if self._chance.random() < probability
        ]
        return "".join(map(self._around, self._chance.sample(selected, len(selected))))

    def _around(self, region_type: str) -> str:
        rng = self._chance
        heading = (
            _render_element(rng.choice(["h2", "h3", "h4"]), self._label())
            if rng.random() < 0.4
            else ""
        )
        if region_type in ("menu", "sharing"):
            inner_html = self._links() + (self._note() if rng.random() < 0.2 else "")
        elif region_type == "comments":
            inner_html = heading + "".join(
                self._comment() for _ in range(rng.randint(1, 4))
            )
        elif region_type == "header":
            inner_html = (
                _render_element(rng.choice(["div", "h1", "p"]), self._label())
                + self._links_or_note()
            )
        elif region_type in ("sidebar", "footer"):
            inner_html = heading + "".join(
                self._links_or_note() for _ in range(rng.randint(1, 3))
            )
        else:
            inner_html = rng.choice(
                [self._note(), self._prose(60), heading + self._note()]
            )
        return self._region(
            BOILERPLATE_REGIONS[region_type], self._wrapped(inner_html, "content")
        )

    def _links_or_note(self) -> str:
        return self._links() if self._chance.random() < 0.5 else self._note()

    def _comment(self) -> str:
        author = _render_element(
            self._chance.choice(["b", "div", "h4", "span"]), self._text(3)
        )
        body = _render_element("p", self._prose(80))
        return _render_element(
            self._chance.choice(["article", "div", "div", "li"]),
            author + self._wrapped(body, "content"),
        )

    def _links(self) -> str:
        links = [
            _render_element("a", self._label())
            for _ in range(self._chance.randint(1, 6))
        ]
        if self._chance.random() < 0.6:
            return _render_element(
                "ul", "".join(_render_element("li", link) for link in links)
            )
        return self._chance.choice([" ", " | "]).join(links)

    def _note(self) -> str:
        tag = self._chance.choice(["p", "p", "div", "span", "label"])
        return _render_element(tag, self._prose(self._chance.choice([15, 80])))

    def _label(self) -> str:
        return (
            self._chance.choice(_BOILERPLATE_PHRASES)
            if self._chance.random() < 0.2
            else self._text(5)
        )

    def _prose(self, max_words: int) -> str:
        text = self._text(max_words)
        tag = self._chance.choice(["a", "b", "em", "span", "strong", *[""] * 10])
        if not tag:
            return text
        if tag != "a" and self._chance.random() < 0.3:
            return _render_element(tag, text)
        return f"{text} {_render_element(tag, self._text(4))}"

    def _text(self, max_words: int) -> str:
        start = self._chance.randrange(len(self._words))
        return html.escape(
            " ".join(
                self._words[
                    start : start + round(self._chance.triangular(1, max_words, 1))
                ]
            )
        )

    def _region(self, region: Region, inner_html: str) -> str:
        rng = self._chance
        if rng.random() >= self._cue_share:
            return _render_element("div", inner_html, rng.choice(["", *_NEUTRAL_WORDS]))
        if region.tags and rng.random() < self._tag_share:
            return _render_element(rng.choice(region.tags.split()), inner_html)
        region_class = rng.choice(region.words.split())
        extra_class = (
            rng.choice([*_NEUTRAL_WORDS, *ARTICLE.words.split()])
            if rng.random() < 0.3
            else ""
        )
        return _render_element(
            rng.choice(["div", "div", "div", "section", "td"]),
            inner_html,
            f"{region_class} {extra_class}",
        )

    def _wrapped(self, inner_html: str, *class_names: str) -> str:
        while self._chance.random() < 0.3:
            inner_html = _render_element(
                "div",
                inner_html,
                self._chance.choice(["", *class_names, *_NEUTRAL_WORDS]),
            )
        return inner_html


def _render_element(tag: str, inner_html: str, class_name: str = "") -> str:
    return (
        f'<{tag} class="{class_name}">{inner_html}</{tag}>'
        if class_name
        else f"<{tag}>{inner_html}</{tag}>"
    )
