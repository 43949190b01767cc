"""Tests for main-text extraction. All pages are synthetic, and some are deliberately malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstats.llm.main_text import extract_main_text, main_text, find_text_regions
from tests.comparing import assert_rows_equal
from tests.llm.samples import prose

BLOCKS = [
    "A headline",
    prose(1, 60),
    "Short.",
    "Yes.",
    "No.",
    "Maybe.",
    prose(2, 90),
    "The end.",
]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(9)) + "</ul>"
)
ASIDE, CHATTER = prose(3, 25), prose(4, 400)

LAYOUTS = {
    "semantic": f"""<html><head><title>{ASIDE}</title><style>p{{margin:0}}</style>
        <script>var t="</p><p>{ASIDE}";</script></head><body><header>{ASIDE}</header>
        <nav>{LINKS}</nav><!-- <p>{ASIDE}</p> --><article>{ARTICLE}</article>
        <aside>{CHATTER}</aside>
        <form><label>{ASIDE}<input></label></form><footer>{ASIDE}</footer>""",
    "named boxes": f"""<body class="comments-open"><div class="page has-sidebar">
        <div class="cookieNotice">{ASIDE}</div><div id=story>{ARTICLE}</div>
        <div id="comments"><div><p>{CHATTER}</div></div><div class='ad-slot'>{ASIDE}</div></div>""",
    "nameless boxes": f"""<div class=a1>{ASIDE}</div><div class=a2>{LINKS}</div>
        <div class=a3>{ARTICLE}</div><div class=a4>{ASIDE}</div><div class=a5>Legal</div>""",
    "nameless comments": f"""<div class=a1><h1>{BLOCKS[0]}</h1></div>
        <div class=a2>{ARTICLE.partition("</h1>")[2]}</div>
        <div class=a3>{f"<div class=a4><b>Someone</b><p>{ASIDE}</div>" * 15}</div>""",
    "named cells": f"<table><tr><td id=a1>{ASIDE}<td id=a2>{ARTICLE}<td id=a3>{ASIDE}</table>",
    "table": f"<table><tr><td>Welcome{LINKS}<td>{ARTICLE}<td>{LINKS}Legal</table>",
    "teasers": f"<main><article>{ASIDE}</article><article>{ARTICLE}</article>{ASIDE}</main>",
    "comments in the article": f"""<article><header><h1>{BLOCKS[0]}</h1></header>
        {"<div class=advert>Buy</div>".join(f"<div><div><p>{b}</div></div>" for b in BLOCKS[1:])}
        <p hidden>{ASIDE}
        <section class=comments><article>{CHATTER}</article></section></article>""",
    "a box per block": "".join(f'<div class="text">{block}</div>' for block in BLOCKS),
    "layout named after its sidebar": f"""<header><h1>Site</h1></header><p>Skip to content</p>
        <div class="content-sidebar-wrap"><article>{ARTICLE}</article>
        <div class=sidebar><article><h1>Teaser</h1><p>{CHATTER}</article></div></div>""",
    "headline in a sidebar": f"""<div class=sidebar><article><h1>Teaser</h1><p>{CHATTER}</article>
        </div><div>{ARTICLE}</div>""",
    "form around an article": f"<form><nav>{LINKS}</nav><article>{ARTICLE}</article></form>",
    "form around all": f"<form><div>{ASIDE}</div><div role=main>{ARTICLE}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == BLOCKS


def test_article_continues_after_link_list():
    page = f"<p>{prose(1)}</p>{LINKS}<p>{prose(2)}</p>{LINKS}<p>{ASIDE}</p>"
    assert main_text(page) == f"{prose(1)}\n{prose(2)}"


IMAGE = "<div class=image><img></div>"
SINGLE_CONTAINER_LAYOUTS = {
    "image": f"<div class=post><h1>T</h1><p>%s</p>{IMAGE}<p>%s</p></div>",
    "menu": f"<div><h1>T</h1><p>%s</p>{LINKS}<p>%s</p></div>",
    "inner box": f"<div class=post><h1>T</h1><p>%s</p>{IMAGE}<div id=more><p>%s</p></div></div>",
    "two boxes": "<div><div id=one><h1>T</h1><p>%s</p></div><div id=two><p>%s</p></div></div>",
    "boxes of one name": f"<div class=text><h1>T</h1>%s</div>{IMAGE}<div class=text>%s</div>",
}
LEAD_AND_BODY_LAYOUTS = {
    "lead box": "<div class=intro><h1>T</h1><p>%s</p></div><div class=story><p>%s</p></div>",
    "headline box": f"<div id=top><h1>T</h1></div><div id=lead>%s</div>{IMAGE}<div id=s>%s</div>",
    "links between": f"<div class=intro><h1>T</h1>%s</div>{LINKS}<div class=story>%s</div>",
}
PAGE_WRAPPERS = [
    "%s",
    f"<div id=a><div id=a1>{ASIDE}</div>{LINKS}%s<div id=a2>{ASIDE}</div></div>",
]


@pytest.mark.parametrize("layout", SINGLE_CONTAINER_LAYOUTS)
@pytest.mark.parametrize("n_words", [(750, 180), (20_000, 20), (20, 20_000)])
def test_keeps_article_sections_regardless_of_relative_length(layout, n_words):
    parts = tuple(map(prose, (1, 2), n_words))
    for wrapper in PAGE_WRAPPERS:
        assert main_text(wrapper % SINGLE_CONTAINER_LAYOUTS[layout] % parts).split(
            "\n"
        ) == ["T", *parts]


@pytest.mark.parametrize("layout", LEAD_AND_BODY_LAYOUTS)
@pytest.mark.parametrize("n_words", [(60, 225), (60, 40), (60, 20_000)])
def test_merges_lead_paragraph_with_following_body(layout, n_words):
    parts = tuple(map(prose, (1, 2), n_words))
    for wrapper in PAGE_WRAPPERS:
        assert main_text(wrapper % LEAD_AND_BODY_LAYOUTS[layout] % parts).split(
            "\n"
        ) == ["T", *parts]


@pytest.mark.parametrize("gap", [IMAGE, LINKS], ids=["image", "menu"])
def test_long_article_without_container_keeps_last_paragraph(gap):
    first, last = prose(1, 20_000), prose(2)
    assert main_text(f"<p>{first}</p>{gap}<p>{last}</p>").split("\n") == [first, last]


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p> a\n\t<b>b</b>c&nbsp; <a href=x>d</a> <br>e<p>f", "a bc d\ne\nf"),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F642; &copy &unknown;",
            "<p> &amp; é🙂 © &unknown;",
        ),
        ("1 < 2 > 0 <p title='a>b'>x</i></div></p>", "1 < 2 > 0\nx"),
        ("<P>kept<SCRIPT>never closed <p>lost", "kept"),
        ("&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", "\ufffdA"),
        (
            f"<nav>{LINKS}</nav><div class=ad>{ASIDE}</div><article><p>Hi</article>",
            "Hi",
        ),
        (f"<nav>{LINKS}</nav><article></article><footer>{ASIDE}</footer>", ""),
    ],
    ids=range(7),
)
def test_handles_blocks_html_entities_and_malformed_markup(page, text):
    assert main_text(page) == text


def test_text_regions_span_from_density_rise_to_drop():
    lengths = [0, 5, 0, 0, 0, 9, 90, 0, 0, 80, 0, 0, 0]
    assert list(find_text_regions(lengths, 3)) == [(slice(1, 4), 5), (slice(5, 12), 99)]


@pytest.mark.parametrize(
    "part",
    [
        "<a ",
        "<div>x",
        '<p a="',
        "<i></b>",
        "<!--",
        "<p>word ",
        "<article><h1>",
        "<nav><h1>",
    ],
)
def test_pathological_pages_parse_in_linear_time(part):
    start_time = time.process_time()
    main_text(part * 100_000)
    assert time.process_time() - start_time < 20


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/=\"' &;#xpa\n", "li", "div", "nav", "article", "!--"])
    )
)
def test_arbitrary_markup_yields_non_empty_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert all(block == " ".join(block.split()) != "" for block in text.splitlines())


def test_extract_main_text_returns_text_for_every_row(frame):
    long_text = prose(0, 400_000)
    rows = [
        (None, None, "old"),
        (1, "", "old"),
        *[(2, "<p>a", None)] * 2,
        (3, long_text, ""),
    ]
    schema = "page_id long, html string, text string"
    expected = [(None, ""), (1, ""), (2, "a"), (2, "a"), (3, long_text)]
    assert_rows_equal(extract_main_text(frame(schema, rows)).drop("html"), expected)
    assert extract_main_text(frame(schema, [])).collect() == []
