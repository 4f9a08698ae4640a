from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventwarden.llm.main_text import (
    extract_main_text,
    main_texts,
    gaussian_smooth,
    upper_cluster_mask,
)
from tests.comparing import row_multiset
from tests.llm.corpora import pages_df, random_text, with_clashing_columns

FIRST, SECOND, THIRD, REMARK = (random_text(Random(seed), 60) for seed in range(4))
TITLE = "<h1>The title of it</h1>"
BODY = f"<p>{FIRST}</p><p>Short.</p><h2>Part</h2><p>{SECOND}</p><p>{THIRD}</p>"
TEXT = f"The title of it\n{FIRST}\nShort.\nPart\n{SECOND}\n{THIRD}"
MENU = "<ul>" + '<li><a href="/">A section</a></li>' * 8 + "</ul>"
COMMENTS_HTML = f"<div><span><a href='/u'>Reader</a></span><p>{REMARK}</p></div>" * 9

LAYOUTS = {
    "semantic": f"""
        <head><title>Tab</title><style>p {{}}</style><script>x = "</p>"</script></head>
        <header><h1>Site</h1><p>{REMARK}</p></header><nav>{MENU}</nav>
        <main><article>{TITLE}{BODY}</article><aside><p>{REMARK}</p></aside></main>
        <footer>{REMARK}</footer>""",
    "named": f"""
        <body class="has-sidebar"><div id="cookieNotice">{REMARK}</div>
        <div class="menu">{MENU}</div>
        <div class="post tag-social">{TITLE}{BODY}<div class="ad-slot">{REMARK}</div></div>
        <div id="comments">{COMMENTS_HTML}</div>""",
    "unnamed": f"""
        <div>{MENU}</div><div>{REMARK}</div>
        <div><div>{TITLE}{BODY}</div><div><h3>Replies</h3>{COMMENTS_HTML}</div></div><div>© Site</div>""",
    "known by the page's title": f"""
        <title>The title of it – Site</title><div><div><h1>Site</h1>{MENU}</div></div>
        <div><div>The title of it</div>{BODY}</div><div>{f"<p>{REMARK}" * 9}</div>""",
    "title apart from the body": f"<div>{MENU}</div>{TITLE}<div>{BODY}</div><div>© Site</div>",
    "body in a container": f"<div>{MENU}</div><div>{TITLE}<div>{BODY}</div></div><p>© Site",
    "flat": f"<body>{MENU}<p>Log in</p>{MENU}{TITLE}{BODY}{MENU}<p>© Site</p>",
    "table": f"<table><tr><td>{MENU}<td>{TITLE}{BODY}<td>{REMARK}<tr><td>© Site</table>",
    "inside a form": f"<form><nav>{MENU}</nav><div>{TITLE}{BODY}</div><button>Go</button></form>",
    "furniture inside": f"""
        <article><header>{TITLE}<p>By somebody</p></header>{BODY}<p hidden>{REMARK}</p>{MENU}
        <form><label>{REMARK}</label></form><article><p>{REMARK}</p></article>
        <section class="comments">{COMMENTS_HTML}</section><footer>Filed under</footer></article>""",
    "replies as articles": f"<article>{TITLE}{BODY}</article>"
    + f"<article>{REMARK}</article>" * 9,
    "sections": f"""
        {MENU}<div>{TITLE}<section><p>{FIRST}<p>Short.</section>
        <div><h2>Part</h2><p>{SECOND}</div><div>{THIRD}</div></div><div>© Site</div>""",
    "line breaks": f"{MENU}<div>{TEXT.replace(chr(10), '<br><br>')}</div><div>© Site</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_main_text(LAYOUTS[layout]) == TEXT


def test_decodes_html_entities_and_collapses_whitespace_within_blocks():
    html = """<article><p> a&amp;amp;b &#x1D518;\n<b>bo</b>ld <a href=x>link</a>&hellip;<!-- no -->
        <ul><li>one<li>two</ul><pre><span class="comment"># why</span></pre>tail"""
    assert extract_main_text(html) == "a&amp;b 𝔘 bold link…\none\ntwo\n# why\ntail"


def test_keeps_single_link_paragraph_and_drops_navigation_links():
    html = f"<article><p>{FIRST}<p><a>Source</a><p>{SECOND}<p><a>Previous</a> | <a>Next</a>"
    assert extract_main_text(html) == f"{FIRST}\nSource\n{SECOND}"


def test_drops_boilerplate_when_article_is_short_or_missing():
    boilerplate = (
        f"<nav>{MENU}</nav><div class=ad>{REMARK}</div><footer>{REMARK}</footer>"
    )
    assert extract_main_text(f"{boilerplate}<article><p>Hi</article>") == "Hi"
    assert extract_main_text(boilerplate + MENU) == ""


def test_smoothing_keeps_low_density_line_between_dense_lines():
    ratios = np.array([0, 0, 1, 0, 0, 9, 9, 1, 9, 9, 0, 0], float)
    assert np.flatnonzero(upper_cluster_mask(ratios)).tolist() == [5, 6, 8, 9]
    assert np.flatnonzero(upper_cluster_mask(gaussian_smooth(ratios, 1))).tolist() == [
        5,
        6,
        7,
        8,
        9,
    ]


@settings(database=None, deadline=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <tr> <td> <div> </div> <h1> </h1> <header> <article> </article> <main> "
            "<a> <svg> <form> <br/> <body> </html> <![x <!-- &# < > text text".split()
        ),
        max_size=30,
    )
)
def test_parser_handles_malformed_html(fragments):
    assert all(
        line == line.strip()
        for line in extract_main_text("".join(fragments)).split("\n")
    )


def test_handles_edge_case_pages(spark):
    long_page = "<article>" + "<div>" * 5000 + f"<p>{FIRST}" * 5000 + f"&#{'9' * 5000};"
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "u", ""),
        (3, "u", "𝔘 x"),
        (4, "u", long_page),
    ]
    assert row_multiset(
        main_texts(with_clashing_columns(pages_df(spark, rows))), "page_id", "n_chars"
    ) == {
        (1, 0): 2,
        (None, 0): 1,
        (3, 3): 1,
        (4, 5000 * (len(FIRST) + 1)): 1,
    }
    assert main_texts(pages_df(spark, [])).isEmpty()


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Deliberately malformed: 0xFF is not a valid UTF-8 start byte.
    page_df = spark.sql(
        "SELECT 1 AS page_id, 'u' AS url, CAST(X'61FF62' AS string) AS html"
    )
    assert row_multiset(main_texts(page_df), "text") == {
        ("a\N{REPLACEMENT CHARACTER}b",): 1
    }
