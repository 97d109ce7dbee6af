"""Test article extraction on synthetic HTML pages with a variety of layouts."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gustline.llm.main_text import extract_main_text, extract_article_text
from gustline.llm.queries import page_texts, read_table
from tests.llm.corpus import TextGenerator
from tests.support import data_dir, to_sorted_tuples

WRITER = TextGenerator(24)
TITLE, *BLOCKS = (WRITER.text(count) for count in (6, 70, 2, 90, 50, 1))
HEADLINE = f"<h1>{TITLE}</h1>"
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS]
BODY = "".join(PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in WRITER.words(8))
    + "</ul>"
)
SHORT = WRITER.text(8, "bb")
LONG = WRITER.text(300, "bb")
COMMENTS = f"<div><a href='/u'>someone</a><span>today</span><p>{SHORT}</p></div>" * 3
MENU = f"<div>{LINKS}</div>"
SUBHEAD = f"<h2>{TITLE}</h2>"
LEAD = PARAGRAPHS[0]
REST = "".join(PARAGRAPHS[1:])
THREAD = (
    f"<div><b>someone</b> <i>today</i><p>{LONG}</p><a href='#r'>Answer</a></div>" * 3
)
TEASERS = f"<article><h3><a href='/more'>{SHORT}</a></h3><p>{LONG}</p></article>" * 3

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>
        <header>{HEADLINE}</header>{BODY}<footer>{SHORT}</footer></article>
        <aside><p>{LONG}</p></aside></main><footer>{LONG}</footer>""",
    "class names": f"""<div id="cookieBanner">{LONG}</div><div class="post">{HEADLINE}{BODY}</div>
        <div class="user-comments"><article><p>{LONG}</p></article></div>""",
    "no hints": f"""<div><div>{LINKS}</div><div><p>{SHORT}</p></div><div>{HEADLINE}{BODY}</div>
        <div><h3>Remarks</h3>{COMMENTS}</div><div>{SHORT}</div></div>""",
    "long remarks": f"""<div>{HEADLINE}{BODY}</div>
        <div>{COMMENTS.replace(SHORT, BLOCKS[2]) * 3}</div>""",
    "site name as headline": f"""<div><div><h1>Site</h1></div><div><h2>{TITLE}</h2>{BODY}</div>
        <div><p>{SHORT}</p></div></div>""",
    "no wrapper": f"{LINKS}<div>{SHORT}</div>{HEADLINE}{BODY}<div>{SHORT}</div>{LINKS}",
    "headline apart": f"<div>{LINKS}</div><div>{HEADLINE}<div>{BODY}</div></div><p>{SHORT}</p>",
    "sections": f"""<div><section>{HEADLINE}{"".join(PARAGRAPHS[:3])}</section>
        <section>{"".join(PARAGRAPHS[3:])}</section></div><div>{SHORT}</div>""",
    "table": f"""<table><tr><td colspan=2>{SHORT}<tr><td>{LINKS}<td>{HEADLINE}
        {"<br><br>".join(BLOCKS)}<tr><td>{SHORT}</table>""",
    "divs as paragraphs": f"""{LINKS}<div>{HEADLINE}{BODY.replace("p>", "div>")}</div>{COMMENTS}""",
    "furniture inside": f"""<article>{HEADLINE}{PARAGRAPHS[0]}<div class="ad">{LONG}</div>
        <form><p>{SHORT}</p><button>Go</button></form><p hidden>{SHORT}</p>
        {"".join(PARAGRAPHS[1:])}{LINKS}</article>""",
    "marked wrapper": f"""<form><div class="with-sidebar"><div>{HEADLINE}{BODY}</div>
        <div class="sidebar">{SHORT}</div></div></form>""",
    "unclosed tags": f"<nav>{LINKS}</nav></span><div>{HEADLINE}<p><b>{'<p><i>'.join(BLOCKS)}",
    "state in a class": f"""<article class="post comments-open">{HEADLINE}{BODY}</article>
        <div class="comments"><p>{LONG}</p></div>""",
    "topic in a class": f"<div class='has-sidebar tag-ads'>{SUBHEAD}{BODY}</div><aside>{LONG}",
    "wrapper named for its sidebar": f"""<div class="layout-sidebar"><div>{SUBHEAD}{BODY}</div>
        <div class="sidebar">{SHORT}</div></div>""",
    "page in a form": f"<form>{MENU}<div>{SUBHEAD}{BODY}</div></form>",
    "headline with an id": f"<article><h1 id='related-work'>{TITLE}</h1>{BODY}</article>",
    "header by class": f"<div><div class='entry-header'>{HEADLINE}</div><div>{BODY}</div></div>",
    "header in a div": f"<header><h1>Site</h1></header><div><header>{HEADLINE}</header>{BODY}",
    "role of main": f"{MENU}<div role='main'>{SUBHEAD}{BODY}</div><div><p>{LONG}</p></div>",
    "titled comments": f"<article>{HEADLINE}{BODY}<section><h3>1 Comment</h3><p>{LONG}</p>",
    "thread inside": f"{MENU}<div>{HEADLINE}{BODY}<div>{THREAD}</div></div>",
    "thread as a list": f"<div>{HEADLINE}{BODY}<ol>{THREAD.replace('div>', 'li>')}</ol></div>",
    "thread of articles": f"<div>{SUBHEAD}{BODY}</div><div>{THREAD.replace('div>', 'article>')}",
    "thread in a section": f"<main><section>{HEADLINE}{BODY}</section><section>{THREAD}</section>",
    "teasers": f"{MENU}<div>{SUBHEAD}{BODY}</div><div>{TEASERS}</div>",
    "notice with a button": f"<div><p>{LONG}</p><button>Accept</button></div>{HEADLINE}{BODY}",
    "field inside": f"<div>{HEADLINE}{LEAD}<div><p>{SHORT}</p><input></div>{REST}</div>",
    "titled links": f"<article>{HEADLINE}{BODY}<div><h3>Read next</h3>{LINKS}</div></article>",
    "cut by an advert": f"""<div><div class="a">{HEADLINE}{LEAD}</div><div class="ad">{SHORT}</div>
        <div class="a">{REST}</div></div>""",
    "lead apart": f"{MENU}<div><div>{HEADLINE}{LEAD}</div><div class='postBody'>{REST}</div></div>",
    "plain body": f"{MENU}<div><div>{HEADLINE}{LEAD}</div><div>{REST}</div></div><p>{SHORT}</p>",
}

# Article sections that resemble boilerplate. Each has a label followed by a paragraph.
SECTION_TEMPLATES = {
    "sections": "<div><h3>{}</h3><p>{}</p></div>",
    "anchored sections": "<section><h2><a href='#here'>{}</a></h2><p>{}</p></section>",
    "steps": "<li><b>{}</b><p>{}</p></li>",
    "interview": "<div><p><b>{}</b></p><p>{}</p></div>",
    "code": "<div><pre>{}</pre><button>Copy</button></div><p>{}</p>",
    "table": "<table><tr><td>{}<td>{}</table>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<head><title>Site</title><style>p{}</style><script>x='</p>'</script></head>"
    page = f"<!DOCTYPE html><html>{head}<body><!-- note -->{LAYOUTS[layout]}"
    assert extract_article_text(page).split("\n") == [TITLE, *BLOCKS]


@pytest.mark.parametrize("holder", ["div", "main", "article"])
@pytest.mark.parametrize("part", SECTION_TEMPLATES)
def test_article_sections_are_not_classified_as_boilerplate(part, holder):
    lead, label, paragraph = BLOCKS[:3]
    sections = SECTION_TEMPLATES[part].format(label, paragraph) * 3
    page = f"{MENU}<{holder}>{HEADLINE}{LEAD}<div>{sections}</div></{holder}><div>{SHORT}</div>"
    assert extract_article_text(page).split("\n") == [
        TITLE,
        lead,
        *[label, paragraph] * 3,
    ]


@pytest.mark.parametrize("after", [f"<p>{SHORT}</p>", COMMENTS, THREAD, TEASERS])
def test_single_paragraph_article_excludes_trailing_boilerplate(after):
    page = f"{MENU}<div><div>{HEADLINE}{LEAD}</div><div>{after}</div></div>"
    assert extract_article_text(page).split("\n") == [TITLE, BLOCKS[0]]


def test_extraction_stops_at_end_of_main_element():
    page = f"<div><main>{HEADLINE}{LEAD}</main><div>{REST}</div></div>"
    assert extract_article_text(page).split("\n") == [TITLE, BLOCKS[0]]


def test_entities_are_decoded_once_and_inline_tags_do_not_split_words():
    page = "<p> a&amp;lt;b \n\t<b>c</b>d&nbsp;&#x1F600; <a href=x>e</a></p><ul><li>f<li>g</ul>"
    assert extract_article_text(page) == "a&lt;b cd 😀 e\nf\ng"


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_article_text(PARAGRAPHS[0] * 20_000).count("\n") == 19_999
    assert (
        extract_article_text("<div><b>" * 20_000 + "deep" + "</i>" * 20_000) == "deep"
    )


HTML_FRAGMENTS = "<p> </p> <div> </div> <nav> <article> <h1> <li> <td> <a <![ <!-- &# < > x <br/>".split()
HTML_FRAGMENTS += [
    "<a href=x>",
    "<main>",
    "</html>",
    "<header>",
    "<input>",
    "<form>",
    "<h2>",
    "<b>",
    " ",
]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = extract_article_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_null_empty_and_duplicate_pages_and_column_conflicts(spark):
    records = [
        (page, "stale") for page in (None, "", f"<nav>{SHORT}</nav>", "😀 b", "😀 b")
    ]
    pages = spark.createDataFrame(records, "html string, Text string")
    assert (
        to_sorted_tuples(extract_main_text(pages), "text", "n_chars")
        == [("", 0)] * 3 + [("😀 b", 3)] * 2
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_page_texts_match_article_elements(spark):
    input_dir = data_dir("sf0.01")
    pages = page_texts(spark, input_dir).join(
        read_table(spark, input_dir, "pages"), "page_id"
    )
    for page in pages.collect():
        blocks = re.split(
            "<p>|<h1>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        assert page.text == "\n".join(filter(None, lines))
