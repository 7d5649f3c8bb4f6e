"""Lenient parsing of HTML into elements and text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start and end a block of text.
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Elements without content or an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not rendered as body text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}
_LONG_NUMERIC_CHARREF = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element. ``parent`` and ``block`` are indices into the page's element list."""

    tag: str
    names: str
    parent: int
    block: int
    unread: bool = False
    linked: bool = False


class TextRun(NamedTuple):
    """A run of plain text, with the index of its innermost element and its block number."""

    text: str
    element: int
    line: int


def parse_page(html: str) -> tuple[list[Element], list[TextRun]]:
    """Return a page's elements in preorder (root at index 0) and its visible text runs in order."""
    parser = _PageParser()
    # HTMLParser raises on two inputs that browsers accept: unknown marked sections (rewritten as
    # comments) and numeric character references with thousands of digits (truncated to eight).
    parser.feed(_LONG_NUMERIC_CHARREF.sub(r"&#\1", html).replace("<![", "<!-["))
    parser.close()
    return parser.elements, parser.runs


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("html", "", 0, 0)]
        self.runs = []
        self._open = [0]
        self._open_tags = Counter()
        self._line = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._line += 1
            while tag != "br" and self._open_block() in {
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            }:
                self.handle_endtag(self._open_block())
        elif tag == "a":
            self.handle_endtag("a")
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        idx = len(self.elements)
        parent = self.elements[self._open[-1]]
        hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        self.elements.append(
            Element(
                tag,
                " ".join(
                    attributes[name]
                    for name in ("class", "id", "role")
                    if name in attributes
                ),
                parent=self._open[-1],
                block=idx if tag in BLOCK_TAGS else parent.block,
                unread=parent.unread or hidden or tag in _SKIPPED_TAGS,
                linked=parent.linked or (tag == "a" and "href" in attributes),
            )
        )
        self._open.append(idx)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._line += tag in BLOCK_TAGS
        while self._open_tags[tag]:
            closed_tag = self.elements[self._open.pop()].tag
            self._open_tags[closed_tag] -= 1
            self._line += closed_tag in BLOCK_TAGS
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.elements[self._open[-1]].unread:
            self.runs.append(TextRun(data, self._open[-1], self._line))

    def _open_block(self) -> str:
        return self.elements[self.elements[self._open[-1]].block].tag
