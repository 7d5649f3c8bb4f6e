"""Main content extraction from web pages by scoring DOM elements.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with
decreasing weight. Element scores are discounted by link density. The top-scoring container is
selected, along with siblings that score well or look like prose. Pages are independent, so
extraction runs in a single pass without a shuffle.
"""

import re
from collections import Counter
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.html_tree import HEADINGS, Element, TextRun, parse_page

# Tags, and keywords in the class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Prefixes of names such as `has-sidebar`, which describe an element's context or topic.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Prose elements, whose scores are assigned to the enclosing container.
_PROSE_TAGS = HEADINGS | frozenset("blockquote dd dl dt li ol p pre ul".split())
_ARTICLE_TAGS = frozenset(("article", "main"))
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 3, 1 / 6, 1 / 12)
# An `article` gets a score bonus, plus a multiplier if it is the container of an `h1`.
_ARTICLE_BONUS, _HEADLINE_GAIN = 5, 4
_SIBLING_SCORE_RATIO = 0.2
_MAX_SIBLING_LINKS, _MAX_LIST_LINKS = 0.5, 0.9


class _Block(NamedTuple):
    text: str
    element: int
    link_chars: int


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace ``text`` with the main content extracted from each row's ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Null, empty and boilerplate-only pages produce an empty string.
    Malformed markup and arbitrarily deep nesting are supported. All rows are preserved, including
    duplicates.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(html.as_py() or "") for html in html_batch), pa.string()
        )

    return pages.withColumn("text", extract(F.col("html").cast("string")))


def extract_main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    elements, runs = parse_page(html)
    blocks = _build_blocks(elements, runs)
    if not blocks:
        return ""
    text_chars = _subtree_sums(
        elements, [(block.element, len(block.text)) for block in blocks]
    )
    link_chars = _subtree_sums(
        elements, [(block.element, block.link_chars) for block in blocks]
    )
    link_density = [
        linked / max(total, 1) for linked, total in zip(link_chars, text_chars)
    ]
    scores = {
        idx: score * (1 - link_density[idx])
        for idx, score in _score_elements(elements, blocks).items()
    }
    selected = _select_content_elements(elements, scores, link_density)
    for idx, element in enumerate(elements):
        is_link_list = (
            element.tag in ("div", "ol", "ul") and link_density[idx] > _MAX_LIST_LINKS
        )
        if element.parent in selected and not is_link_list:
            selected.add(idx)
    return "\n".join(block.text for block in blocks if block.element in selected)


def _subtree_sums(elements: list[Element], values: list[tuple[int, int]]) -> list[int]:
    sums = [0] * len(elements)
    for idx, value in values:
        sums[idx] += value
    for idx in range(len(elements) - 1, 0, -1):
        sums[elements[idx].parent] += sums[idx]
    return sums


def _looks_like_boilerplate(element: Element) -> bool:
    for name in element.names.split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if _MODIFIER_WORDS.isdisjoint(words) and not _BOILERPLATE_WORDS.isdisjoint(
            words
        ):
            return element.tag not in ("html", "body", "main")
    return element.tag in _BOILERPLATE_TAGS


def _find_boilerplate(elements: list[Element], runs: list[TextRun]) -> set[int]:
    """Return boilerplate element indices, excluding forms and containers that wrap the article."""
    text_chars = _subtree_sums(
        elements, [(run.element, len(run.text.strip())) for run in runs]
    )
    landmark_counts = _subtree_sums(
        elements,
        [
            (idx, 1)
            for idx, element in enumerate(elements)
            if element.tag in ("h1", "main")
        ],
    )
    boilerplate = set()
    for idx, element in enumerate(elements):
        may_wrap = element.tag == "form" or element.tag not in _BOILERPLATE_TAGS
        wraps_article = (
            may_wrap and landmark_counts[idx] and 2 * text_chars[idx] > text_chars[0]
        )
        if element.parent in boilerplate or (
            _looks_like_boilerplate(element) and not wraps_article
        ):
            boilerplate.add(idx)
    return boilerplate


def _build_blocks(elements: list[Element], runs: list[TextRun]) -> list[_Block]:
    boilerplate = _find_boilerplate(elements, runs)
    blocks = []
    for _, line in groupby(
        (r for r in runs if r.element not in boilerplate), lambda run: run.line
    ):
        line_runs = list(line)
        if text := " ".join("".join(run.text for run in line_runs).split()):
            link_text = " ".join(
                run.text for run in line_runs if elements[run.element].linked
            )
            link_chars = min(len(" ".join(link_text.split())), len(text))
            blocks.append(
                _Block(text, elements[line_runs[0].element].block, link_chars)
            )
    return blocks


def _score_elements(elements: list[Element], blocks: list[_Block]) -> Counter:
    containers = []
    for idx, element in enumerate(elements):
        is_prose_or_inline = element.tag in _PROSE_TAGS or element.block != idx
        containers.append(containers[element.parent] if is_prose_or_inline else idx)
    scores = Counter()
    for block in blocks:
        block_score = sum(map(block.text.count, ",，、،")) + min(
            len(block.text) / 25, 1
        )
        block_score += min(len(block.text) / 100, 3)
        idx = containers[block.element]
        for weight in _ANCESTOR_WEIGHTS:
            scores[idx] += block_score * weight
            if not idx:
                break
            idx = containers[elements[idx].parent]
    h1_containers = {
        containers[b.element] for b in blocks if elements[b.element].tag == "h1"
    }
    for idx in scores:
        if elements[idx].tag == "article":
            scores[idx] = (scores[idx] + _ARTICLE_BONUS) * (
                _HEADLINE_GAIN if idx in h1_containers else 1
            )
    return scores


def _select_content_elements(
    elements: list[Element], scores: dict[int, float], link_density: list[float]
) -> set[int]:
    best = max(scores, key=scores.get)
    if not scores[best]:
        return set()
    min_sibling_score = _SIBLING_SCORE_RATIO * scores[best]
    # Promote the top candidate to its enclosing article, or its outermost single-child wrapper.
    ancestors = [best]
    while ancestors[-1] and elements[ancestors[-1]].tag not in _ARTICLE_TAGS:
        ancestors.append(elements[ancestors[-1]].parent)
    if elements[ancestors[-1]].tag == "article":
        best = ancestors[-1]
    else:
        child_counts = Counter(
            element.parent for element in elements[1:] if not element.unread
        )
        best = next(
            (idx for idx in ancestors if child_counts[elements[idx].parent] > 1),
            ancestors[-1],
        )

    scored_child_counts = Counter(elements[idx].parent for idx in scores)

    def is_content_sibling(idx: int, element: Element) -> bool:
        if elements[best].tag in _ARTICLE_TAGS:
            return (
                element.tag == elements[best].tag
                and scores.get(idx, 0) >= min_sibling_score
            )
        has_same_names = element.names and element.names == elements[best].names
        # Multiple child containers suggest a comment thread or teaser list, regardless of score.
        scores_well = (
            scores.get(idx, 0) >= min_sibling_score and scored_child_counts[idx] < 2
        )
        is_prose = element.tag in _PROSE_TAGS or has_same_names or scores_well
        return bool(is_prose) and link_density[idx] <= _MAX_SIBLING_LINKS

    parent = elements[best].parent
    siblings = (
        idx for idx in range(1, len(elements)) if elements[idx].parent == parent
    )
    return {best, *(idx for idx in siblings if is_content_sibling(idx, elements[idx]))}
