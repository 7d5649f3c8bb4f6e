import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbflow.llm.html_text import extract_main_text, with_main_text
from tests.compare import collect_dicts
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    add_conflicting_columns,
)

# All pages and reader comments are synthetic test data.
FIRST_PARAGRAPH = (
    "The river rose overnight, and by morning, the lower fields were under water."
)
SECOND_PARAGRAPH = (
    "Farmers moved their herds uphill, while the council, for once, met early."
)
COMMENT_HTML = (
    "<p>Well, I think, on the whole, that this is, to be fair, a long, long remark.</p>"
)
COMMENT_SECTION_HTML = COMMENT_HTML * 9
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another story, number {n}, to read</a>' for n in range(9)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav><ul>{LINKS_HTML}</ul></nav><article>{ARTICLE_HTML}"
    f"</article><aside>{COMMENT_SECTION_HTML}</aside><footer>&copy; us, now</footer>",
    "named": f'<body class="sidebar"><div class="page has-sidebar"><div id="cookieNotice">We bake.'
    f'</div><div class="story">{ARTICLE_HTML}</div><div class="reader_comments">{COMMENT_SECTION_HTML}</div></div>',
    "unnamed": f"<div><ul>{LINKS_HTML}</ul></div><div><div>{ARTICLE_HTML}</div></div><div>Imprint</div>",
    "unnamed remarks": f"<div>{ARTICLE_HTML}</div><div>{'<div><p>Yes, quite, well said.</div>' * 3}</div>",
    "outweighed": f"<main><article>{ARTICLE_HTML}</article><div><div>{COMMENT_HTML * 4}</div></div></main>",
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>Flood<br>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>Top",
    "siblings": f'<div><h1>Flood</h1><div><p>{FIRST_PARAGRAPH}</div><div class="ad">Buy, buy, buy</div>'
    f"<div><p>{SECOND_PARAGRAPH}</div><ul>{LINKS_HTML}</ul></div>",
    "sections": f"<article><h1>Flood</h1><section><div><p>{FIRST_PARAGRAPH}</div></section>"
    f"<section><p>{SECOND_PARAGRAPH}</section></article><p>Not part of it</p>",
    "in a form": f"<form><nav>Home</nav><div>{ARTICLE_HTML}<form>Your name <input></form></div></form>",
    "interrupted": f'<article>{ARTICLE_HTML}<script>x = "</p><p>no"</script><style>p {{}}</style>'
    f'<!-- <p>no --><p hidden>no<p style="display: none">no</p><button>no</button>'
    f'<ul>{LINKS_HTML}</ul><section id="comments"><article>{COMMENT_SECTION_HTML}</article></section></article>',
    "unclosed": f"<title>no</title><article><h1>Flood</h1><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}</article>"
    "<footer>no",
    "bare": ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_main_text(LAYOUTS[layout]) == ARTICLE_TEXT


def test_decodes_entities_once_and_normalizes_whitespace():
    html = """<article><p> a&amp;lt;b &#233;&#x263A;\n\tun<i>broken</i> <a href="/">link</a>.</p>
        <ul><li>one<li>two</ul><p><a href="/">Source</a></p><p>Ok.<pre> x\n y</pre></article>"""
    assert (
        extract_main_text(html)
        == "a&lt;b é☺ unbroken link.\none\ntwo\nSource\nOk.\nx y"
    )


def test_returns_empty_text_for_page_without_article():
    assert (
        extract_main_text(
            f"<nav>Home</nav><div><ul>{LINKS_HTML}</ul></div><footer>Us</footer>"
        )
        == ""
    )


MARKUP_FRAGMENTS = "<p> </p> <div> </div> <a href=x> </a> <![ <![x]> <!-- --> <? </ < > & &#x; &#99999999;"


@given(
    st.lists(
        st.sampled_from(
            [*MARKUP_FRAGMENTS.split(), "<li>", "<br/>", "<script>", "text, ", "\n"]
        )
    )
)
def test_handles_malformed_markup(fragments):
    lines = extract_main_text("".join(fragments)).splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


def test_extracts_full_text_for_every_row(spark):
    cases = [
        (None, ""),
        ("", ""),
        (ARTICLE_HTML, ARTICLE_TEXT),
        (ARTICLE_HTML, ARTICLE_TEXT),
        ("<div><b>" * 20_000 + "deep" + "</i>" * 20_000, "deep"),
        (f"<p>&#{'9' * 5000};", "\ufffd"),
        (f"<p>{FIRST_PARAGRAPH}" * 20_000, "\n".join([FIRST_PARAGRAPH] * 20_000)),
    ]
    pages_df = spark.createDataFrame(
        [(None, html) for html, _ in cases], "page_id long, html string"
    )
    rows = collect_dicts(with_main_text(add_conflicting_columns(pages_df, "text")))
    assert [(row["html"], row["text"]) for row in rows] == cases
    assert_conflicting_columns_unchanged(rows)
