"""Tests for main text extraction. All pages and URLs built here are synthetic."""

import html
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billwright.llm import queries
from billwright.llm.alignment import aligned_positions
from billwright.llm.html_lines import FURNITURE, text_lines
from billwright.llm.page_differencing import extract_main_text
from tests.llm.corpora import by_id, collect_as_dicts, with_clashing_columns

FULL_PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style></head>
<body class="has-sidebar"><header><h1>Site</h1></header><div id="cookie-notice">We use cookies</div>
<ul><li><a href="/">Home</a><li><a href="/x">News</a></ul>
<main><article><header><h1>Fish &amp; chips</h1></header>
<p>First  <b>bo</b>ld
 line.<br>Second.<script>document.write("</p><p>no")</script>
<div class="advert">Buy now</div><p class=notice>Sponsored<p><a href="/y" title="a>b">A link</a>
<form><label>Name</label></form><!-- <p>gone</p> --><p>1 < 2 &lt;p&gt; &#233;</p>
<section id="comments"><article><p>Nice post</p></article></section></article><p>Page 1 of 3</main>
<aside>More</aside><footer>&copy; Site</footer>"""


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def wrap_in_divs(*lines):
    return "".join(f"<div>{line}</div>" for line in lines)


def test_main_text_returns_full_article_for_each_page(spark, shop):
    result = by_id(queries.main_text(spark, shop.dir), "page_id")

    for page in shop.rows("pages"):
        article = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        row = result.pop(page["page_id"])
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            text,
            len(text),
        )
    assert not result


def test_removes_unmarked_boilerplate_by_comparing_neighbouring_urls(spark, prose):
    rows, articles = [], {}
    for host, section, count in (
        ("a", "news", 200),
        ("a", "shop", 8),
        ("b", "news", 2),
    ):
        top, middle, bottom = (prose.text(12) for _ in range(3))
        for n in range(count):
            lines = [
                prose.text(9),
                "Quoted now and then" if n % 9 == 3 else prose.text(5),
            ]
            url = f"https://{'www.' * (n % 2)}{host}.example/{section}/{n:03}?utm_source=x"
            articles[len(rows)] = " ".join(lines)
            rows.append(
                (len(rows), url, wrap_in_divs(top, lines[0], middle, lines[1], bottom))
            )

    extracted = by_id(extract_main_text(make_pages_df(spark, rows)), "page_id")

    assert {page_id: row["text"] for page_id, row in extracted.items()} == articles
    assert {row["n_shared_lines"] for row in extracted.values()} == {3}


def test_removes_article_lines_only_if_shared_by_all_non_duplicate_neighbours(
    spark, prose
):
    bodies = [prose.text(20) for _ in range(7)]
    sites = {
        "plug": [
            f"<article><p>{body}<p>Tell your friends</article>" for body in bodies
        ],
        "quote": [
            f"<article><p>{bodies[n]}<p>{'Well said' * (n > 0)}" for n in range(7)
        ],
        "versions": [
            f"<nav>{n}</nav><article><p>{bodies[0]}<p>Version {n}" for n in range(7)
        ],
        "mirror": [wrap_in_divs(bodies[0])] * 7,
    }
    rows = [
        (0, f"http://{s}.example/{n}", page)
        for s in sites
        for n, page in enumerate(sites[s])
    ]

    extracted = by_id(extract_main_text(make_pages_df(spark, rows)), "url")

    assert [extracted[f"http://{site}.example/3"]["lines"] for site in sites] == [
        [bodies[3]],
        [bodies[3], "Well said"],
        [bodies[0], "Version 3"],
        [bodies[0]],
    ]


def test_compares_recrawls_and_duplicates_against_distinct_pages(spark):
    sites = {
        "captures": [(f"5?utm_source={n}#top", ["Same"]) for n in range(20)],
        "sessions": [(f"5?session={n}", ["Same"]) for n in range(150)],
        "edits": [("5", ["Same", *[f"Edit {n}"] * (1 + n % 3)]) for n in range(150)],
    }
    rows, articles = [], {}
    for site, pages in sites.items():
        for path, lines in [*pages, *((n, [f"Story {n}"]) for n in (1, 4, 6, 9))]:
            articles[len(rows)] = lines
            url = f"http://{site}.example/{path}"
            rows.append((len(rows), url, wrap_in_divs("Menu", *lines, "Footer")))

    extracted = by_id(extract_main_text(make_pages_df(spark, rows)), "page_id")

    assert {page_id: row["lines"] for page_id, row in extracted.items()} == articles


def test_neighbour_search_skips_all_superset_pages(spark):
    pages = {f"a?reply={n}": ["Story", f"Reply {n}"] for n in range(300)}
    pages |= {"a": ["Story"], "b": ["Another"], "c": ["A third"]}
    rows = [
        (0, f"http://a.example/{p}", wrap_in_divs("Menu", *pages[p], "Footer"))
        for p in pages
    ]

    extracted = by_id(extract_main_text(make_pages_df(spark, rows)), "url")

    assert extracted["http://a.example/a"]["lines"] == ["Story"]


def test_handles_edge_case_rows(spark):
    long_lines = [f"line {n}" for n in range(50_000)]
    rows = [(1, None, FULL_PAGE), (2, "http://a.example/", None), (3, "no url", "")]
    rows += [(4, "http://a.example/4", "<p>Twice")] * 2 + [(None, "", "Hi")]
    rows += [(5, "http://b.example/5", wrap_in_divs("Menu", *long_lines))]
    rows += [(6, "http://b.example/6", wrap_in_divs("Menu", "😀"))]

    extracted = collect_as_dicts(
        extract_main_text(with_clashing_columns(make_pages_df(spark, rows), "text"))
    )

    assert len(extracted) == len(rows)
    assert all(row["n_chars"] == len(row["text"]) for row in extracted)
    assert {row["page_id"]: row["text"] for row in extracted} == {
        1: "Fish & chips First bold line. Second. A link 1 < 2 <p> é",
        2: "",
        3: "",
        None: "Hi",
        4: "Twice",
        5: " ".join(long_lines),
        6: "😀",
    }


def test_handles_empty_input(spark):
    assert collect_as_dicts(extract_main_text(make_pages_df(spark, []))) == []


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        ("a<script>never closed", ["a"]),
        ("a<!-- never closed", ["a"]),
        ('a<p class="cut off', ["a"]),
        ("</b></div><P>a<TD>b", ["a", "b"]),
        ("<p hidden>a<p style='display: none'>b<p>c<svg/>d", ["cd"]),
        (
            "<ul><li class=ad>a<li>b</ul><p class=shadow>c <span class=ad>d</span>e",
            ["b", "c e"],
        ),
        ("<nav><b>a</nav>b", ["b"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_lines_from_malformed_html(page, lines):
    assert [line.text for line in text_lines(page) if line.zone != FURNITURE] == lines


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 5), max_size=25)] * 2)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1), diagonal)

    positions = aligned_positions(left, right)
    right_iter = iter(right)

    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(left[position] in right_iter for position in positions)
