"""Parse possibly malformed HTML into leaf blocks: the runs of visible text between block-level boundaries."""

import html
import re
from typing import NamedTuple

# HTML elements, grouped by how they affect the visible text.
_BLOCK_TAGS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul
    """.split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PAGE_STRUCTURE_TAGS = frozenset("body head html".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAG_PATTERN = "iframe|noscript|script|style|textarea|title"
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
}
# As in browsers, elements that would be nested deeper become siblings. Their text is kept.
_MAX_DEPTH = 256

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !-- (?: -?> | .*?(?:-->|\Z) )
            | [!?] [^>]*+ >?
            | (?P<raw>{_RAW_TEXT_TAG_PATTERN}) (?=[\s>]) {_ATTRIBUTE_LIST_PATTERN} (?<!/)> .*? (?: </(?P=raw)(?=[\s/>])[^>]*+>? | \Z )
            | (?P<slash>/?) (?P<name>[a-z][^\s/>]*+) (?P<attributes>{_ATTRIBUTE_LIST_PATTERN}) >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|style", re.IGNORECASE)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Element(NamedTuple):
    """A tag name and the lowercased words of its class, id and role attributes."""

    name: str
    words: tuple[str, ...] = ()


class Block(NamedTuple):
    """Normalized text, its enclosing elements, its link density, and the number of block elements closed before it."""

    text: str
    path: tuple[Element, ...]
    link_share: float
    n_ended: int


class _OpenElement(NamedTuple):
    name: str
    path: tuple[Element, ...]
    in_link: bool
    hidden: bool


def parse_leaf_blocks(page: str) -> list[Block]:
    """Return the visible text blocks in document order, with character references decoded and whitespace collapsed."""
    parser, end = _BlockParser(), 0
    for markup in _MARKUP_PATTERN.finditer(page):
        if markup.start() > end:
            parser.text(page[end : markup.start()])
        end = markup.end()
        _, slash, name, attributes = markup.groups()
        if slash:
            parser.end_tag(name.lower())
        elif name:
            parser.start_tag(name.lower(), attributes)
    parser.text(page[end:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Tracks the stack of open elements and buffers the text of the current block."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [_OpenElement("", (), False, False)]
        self._parts: list[str] = []
        self._path: tuple[Element, ...] | None = None
        self._n_chars = self._n_link_chars = self._n_ended = 0

    def text(self, raw_text: str) -> None:
        parent = self._open[-1]
        if parent.hidden:
            return
        text = (
            html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._parts.append(text)
        if n_chars := len(text.strip()):
            self._n_chars += n_chars
            self._n_link_chars += n_chars * parent.in_link
            if self._path is None or len(parent.path) < len(self._path):
                self._path = parent.path

    def start_tag(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_block()
            self._close({"p"}, _BLOCK_TAGS)
        if name in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[name])
        if name == "br":
            self.text(" ")
        if (
            name in _VOID_TAGS
            or name in _PAGE_STRUCTURE_TAGS
            or (attributes.endswith("/") and name != "a")
        ):
            return
        words, hidden = (
            _parse_attributes(attributes)
            if _RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
            else ((), False)
        )
        del self._open[_MAX_DEPTH:]
        parent = self._open[-1]
        hidden = hidden or parent.hidden or name in _NON_TEXT_TAGS
        self._open.append(
            _OpenElement(
                name,
                (*parent.path, Element(name, words)),
                parent.in_link or name == "a",
                hidden,
            )
        )

    def end_tag(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_block()
        self._close(
            _HEADING_TAGS if name in _HEADING_TAGS else {name},
            () if name in _BLOCK_TAGS or name in _NON_TEXT_TAGS else _BLOCK_TAGS,
        )

    def end_block(self) -> None:
        if self._n_chars:
            text = " ".join("".join(self._parts).split())
            self.blocks.append(
                Block(
                    text, self._path, self._n_link_chars / self._n_chars, self._n_ended
                )
            )
            self._path, self._n_chars, self._n_link_chars, self._n_ended = None, 0, 0, 0
        self._parts.clear()

    def _close(self, target_tags, boundary_tags) -> None:
        """Close the innermost open element in ``target_tags`` and its descendants, unless a boundary comes first."""
        for depth in range(len(self._open) - 1, 0, -1):
            name = self._open[depth].name
            if name in target_tags:
                while len(self._open) > depth:
                    self._n_ended += self._open.pop().name in _BLOCK_TAGS
                return
            if name in boundary_tags:
                return


def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return the lowercased words of an element's class, id and role, and whether the element is hidden."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return tuple(word.lower() for word in _NAME_WORD_PATTERN.findall(names)), hidden
