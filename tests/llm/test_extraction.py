"""Test main-text extraction on synthetic HTML pages with known article text."""

import random

import pytest

from termloom.llm.extraction import extract_main_text
from tests.llm.corpora import (
    LONG_TEXT,
    collect_multiset,
    prose,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id BIGINT, html STRING, url STRING, text STRING"

LAYOUTS = {
    "semantic": """<header><h1>Site</h1><p>{line}</p></header><nav>{links}</nav><main><article>
        <header><h1>{title}</h1></header>{body}<footer>{line}</footer></article>
        <section id="comments">{comments}</section></main><aside><p>{note}</p></aside>
        <form><label>Name</label><button>Send</button></form><footer>{note}</footer>""",
    "named": """<div class="page has-sidebar"><div id="topMenu">{links}</div>
        <div class="cookie-notice">{note}</div><div class="post"><h1>{title}</h1>
        <div class="ad-slot">{line}</div><div class="post-body">{body}</div>
        <div class="comment-list">{comments}</div></div>
        <div class="sidebar"><p>{note}</p></div><div class="site-footer">{line}</div></div>""",
    "meaningless names": """<div class="qa">{links}</div><div class="qb">{note}</div>
        <div class="qc"><h1>{title}</h1>{body}</div><div class="qd">{comments}</div>
        <div class="qe"><p>{line}</p></div>""",
    "no names": """<div>{links}</div><div><p>{line}</div><div><h1>{title}</h1>{body}</div>
        <div>{comments}</div><div><p>{line}</div>""",
    "table": """<table><tr><td>{links}<td><h2>{title}</h2>{body}<td>{line}</table>""",
    "one form": """<form><ul>{links}</ul><div><h1>{title}</h1>{body}</div></form>""",
}


def extract_texts(spark, pages):
    result = extract_main_text(table(spark, enumerate(pages), PAGES_SCHEMA)).orderBy(
        "page_id"
    )
    return [row.text for row in result.collect()]


def make_page_and_article(rng, layout):
    title, heading, item = (prose(rng, size)[:-1] for size in (6, 2, 3))
    paragraphs = [prose(rng, rng.randint(25, 90)) for _ in range(rng.randint(2, 8))]
    body = "".join(f"<p>{paragraph}</p>\n" for paragraph in paragraphs)
    comment = "<div><div>{}</div><div><p>{}</p></div></div>"
    html = layout.format(
        title=title,
        body=f"{body}<h3>{heading}</h3><ul><li>{item}<li>{item}</ul><p>So.",
        links="".join(
            f'<li><a href="/{i}">{prose(rng, 4)}</a></li>' for i in range(12)
        ),
        line=prose(rng, 8),
        note=prose(rng, 30),
        comments="".join(
            comment.format(prose(rng, 2), prose(rng, 40)) for _ in range(6)
        ),
    )
    article = " ".join([title, *paragraphs, heading, item, item, "So."])
    return f"<html><head><title>{title} | Site</title></head><body>{html}", article


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text(spark, layout):
    rng = random.Random(layout)
    pages, articles = zip(
        *(make_page_and_article(rng, LAYOUTS[layout]) for _ in range(20))
    )
    assert extract_texts(spark, pages) == [
        " ".join(article.split()) for article in articles
    ]


def test_ratios_alone_distinguish_prose_from_labels(spark):
    text = prose(random.Random(4), 60).replace("\n", " ")
    labels = "<div class=x>red green blue</div>" * 60
    assert extract_texts(spark, [f"{labels}<div class=y>{text}</div>{labels}"]) == [
        text
    ]


def test_strips_markup_and_decodes_html_entities(spark):
    cases = {
        "<p>A&amp;B &lt;i&gt; &#233;&#x1F600;&nbsp; un<b>bro</b>ken<br>line": (
            "A&B <i> é😀 unbroken line"
        ),
        '<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><P title="a>b">yes': "yes",
        "<p>1 < 2, <a href=x>a link</a> stays in prose.<p hidden>no<p>and <span": (
            "1 < 2, a link stays in prose. and"
        ),
        "</div></p>plain text<!-- never closed": "plain text",
        "<nav><a href=x>Home</a></nav><footer>Only furniture.</footer>": "",
        f"<p>&#{'9' * 5000};": "\ufffd",
        "<div>" * 20_000 + "deep." + "</b>" * 20_000: "deep.",
    }
    assert extract_texts(spark, cases) == list(cases.values())


def test_returns_one_row_per_edge_case_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>é😀", "u"),
        (3, LONG_TEXT),
        (3, LONG_TEXT, None, "own"),
    ]
    result = extract_main_text(
        with_conflicting_columns(table(spark, rows, PAGES_SCHEMA))
    )
    assert collect_multiset(result) == {
        (1, None, "", 0): 1,
        (2, None, "", 0): 1,
        (None, "u", "é😀", 2): 1,
        (3, None, LONG_TEXT, len(LONG_TEXT)): 2,
    }
    assert extract_texts(spark, []) == []


def test_ratios_filter_labels_inside_article_element(spark):
    text = prose(random.Random(5), 200).replace("\n", " ")
    labels = "<div class=x><div>red green blue</div></div>" * 20
    page = f"<article><h1>Title</h1><p>{text}</p>{labels}</article>"
    assert extract_texts(spark, [page]) == [f"Title {text}"]


def test_extracts_untitled_article_nested_in_boilerplate(spark):
    rng = random.Random(6)
    text, comment = (prose(rng, 80).replace("\n", " ") for _ in range(2))
    article = f"<article><p>{text}</p><div class=comments>{comment}</div></article>"
    wrapped = f"<div class=content-sidebar-wrap>{article}</div>"
    pages = [f"<form>{article}</form>", wrapped, f"<form>{wrapped}</form>"]
    pages += [
        f"<p>Open daily, from nine.</p>{page}<footer>Site.</footer>" for page in pages
    ]
    pages.append(f"<form><p>{text}</p><div class=comments>{comment}</div></form>")
    assert extract_texts(spark, pages) == [text] * 7


def test_extracts_all_article_sections_across_containers(spark):
    rng = random.Random(7)
    main_text, extra_text, comment = (
        prose(rng, size).replace("\n", " ") for size in (400, 70, 40)
    )
    title = "<header><h1>Title</h1></header>"
    body = f"<div class=entry-content><p>{main_text}</p></div>"
    code = "<div class=highlight><pre>x = 1</pre></div>"
    cases = {
        body: main_text,
        f"<div class=lede>In short.</div><div class=ad>Buy.</div>{body}": f"In short. {main_text}",
        f"{body}{code}{body}{code}": f"{main_text} x = 1 {main_text} x = 1",
        f"<p>{main_text}<h2 id=side-effects>Effects</h2><h2 id=search>Search</h2><p>{extra_text}": (
            f"{main_text} Effects Search {extra_text}"
        ),
        f"{body}<section id=social-history><p>{extra_text}</p></section>": f"{main_text} {extra_text}",
        f"{body}<section id=discussion><p>{extra_text}</p></section>": f"{main_text} {extra_text}",
        f"{body}<section class=discussion><p>{comment}</p></section>": main_text,
        f"{body}<div id=social-links><p>{comment}</p></div><div>Filed under news</div>": main_text,
    }
    pages = [f"<article>{title}{content}</article>" for content in cases]
    assert extract_texts(spark, pages) == [f"Title {text}" for text in cases.values()]
