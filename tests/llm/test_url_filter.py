"""Tests for URL rule matching and block propagation across aliases. All URLs are synthetic."""

import pytest

from reelstats.llm.url_filter import Rule, extract_alias_urls, classify_urls
from tests.comparing import assert_rows_equal

PAGES_SCHEMA = "page_id long, url string, html string"
RULES = [
    Rule("block", "bad.test"),
    Rule("allow", "bad.test", "/fine"),
    Rule("allow", "good.test"),
    Rule("block", "tie.test"),
    Rule("allow", "tie.test"),
]


def make_canonical_link(target: str) -> str:
    return f'<link rel="canonical" href="{target}">'


def test_longest_matching_rule_takes_precedence(frame):
    cases = {
        "https://bad.test/x?q=1#f": ("bad.test", "/x", "bad.test/", "block"),
        "ftp://WWW.Bad.Test/Fine": ("www.bad.test", "/Fine", "bad.test/", "block"),
        "http://a.bad.test/finest\n": (
            "a.bad.test",
            "/finest\n",
            "bad.test/fine",
            "allow",
        ),
        "http://notbad.test/": ("notbad.test", "/", None, "allow"),
        "http://É.test/?u=http://bad.test/": ("É.test", "/", None, "allow"),
        "http://bad.test#/x": ("bad.test", "", None, "allow"),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "allow"),
        "bad.test/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = frame(
        f"{PAGES_SCHEMA}, host int, node int", [(None, url) for url in cases] * 2
    )
    assert_rows_equal(
        classify_urls(pages, RULES),
        [(None, *expected, None) for expected in cases.values()] * 2,
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(frame, no_broadcast):
    blocked_alias = "bad.test/x"
    pages = [
        (1, "http://short.test/1?utm_source=feed&gclid=2#top", None),
        (
            2,
            "http://mirror.test/a/b",
            "<META HTTP-EQUIV=Refresh CONTENT='0; URL=../c'>",
        ),
        (
            3,
            "https://mirror.test/c",
            "x" * 2_000_000 + make_canonical_link("//bad.test/x"),
        ),
        (4, "http://good.test/", make_canonical_link("http://bad.test/x")),
        (5, "http://other.test/", make_canonical_link("http://bad.test/fine")),
        (
            6,
            "http://mirror.test/c?page=2",
            f"<!-- {make_canonical_link('http://bad.test/x')} -->",
        ),
        (7, None, make_canonical_link("http://bad.test/x")),
        (8, "no address", None),
    ]
    link_farm_html = make_canonical_link("http://short.test/9")
    link_farm_pages = [
        (n, f"http://farm.test/{n}", link_farm_html) for n in range(100, 3000)
    ]
    redirect_rows = [
        (f"http://short.test/{n}", f"https://short.test/{n + 1}") for n in range(200)
    ]
    redirect_rows += [
        ("http://short.test/200", "http://bad.test/x"),
        (None, "http://other.test/"),
    ]
    redirects = frame("url string, target string", redirect_rows)
    classified_df = classify_urls(
        frame(PAGES_SCHEMA, pages + link_farm_pages), RULES, redirects
    )
    blocked = [(n, "block", blocked_alias) for n in (1, 2, 3, *range(100, 3000))]
    allowed = [(n, "allow", None) for n in range(4, 9)]
    assert_rows_equal(
        classified_df.select("page_id", "verdict", "blocked_alias"), blocked + allowed
    )


def test_extract_alias_urls_ignores_invalid_and_unrelated_tags():
    page = (
        make_canonical_link("http://[broken")
        + make_canonical_link(" ")
        + '<meta http-equiv="refresh" content="30">'
    )
    page += '<link rel=stylesheet href=/s><link href="?a=1&amp;b=2" rel="alternate Canonical">'
    assert list(extract_alias_urls("http://a.test/p", page)) == [
        "http://a.test/p?a=1&b=2"
    ]


def test_empty_input_empty_rules_and_invalid_rule(frame):
    assert classify_urls(frame(PAGES_SCHEMA, []), RULES).collect() == []
    assert (
        classify_urls(frame(PAGES_SCHEMA, [(1, "http://bad.test/")]), [])
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(ValueError):
        Rule("deny", "bad.test")
