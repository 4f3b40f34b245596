"""Tests for the HTML parser, the decoder (against exhaustive search) and the trained extractor.

All pages are synthetic.
"""

import html
import itertools
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import collect_by_key, random_text, with_conflicting_columns
from tillwatch.llm import html_extraction, queries
from tillwatch.llm.dom import NodeFlag, parse_pages
from tillwatch.llm.layouts import generate_example_pages
from tillwatch.operators.reshape import create_local_df

ARTICLE_BLOCKS = [
    random_text(1, 6),
    *(random_text(n, 25 + 7 * n) + "." for n in range(2, 7)),
]
PARAGRAPHS = "".join(f"<p>{text}</p>\n" for text in ARTICLE_BLOCKS[1:])
LINKS = "".join(
    f'<li><a href="/{n}">{random_text(n, 2)}</a></li>' for n in range(20, 26)
)
COMMENT_TEXTS = [random_text(n, 60) + "." for n in range(30, 38)]
HAND_WRITTEN_PAGES = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header>
        <div id="cookieBanner"><p>{random_text(9, 25)}.</p><button>Accept</button></div>
        <main><article><h1>{ARTICLE_BLOCKS[0]}</h1>{PARAGRAPHS}</article>
        <section id="comments">{"".join(f"<article><p>{text}</p></article>" for text in COMMENT_TEXTS)}
        </section></main><aside><p>{random_text(8, 80)}.</p></aside><footer>{random_text(7, 12)}</footer>""",
    "named": f"""<div id="top"><ul class="menu">{LINKS}</ul></div><div class="wrap has-sidebar">
        <div class="post"><h2 class="title">{ARTICLE_BLOCKS[0]}</h2><div class="entry-content">{PARAGRAPHS}
        <div class="ad">{random_text(9, 30)}.</div></div></div>
        <div class="comment-list">{"".join(f"<div><p>{text}</p></div>" for text in COMMENT_TEXTS)}</div>
        <div class="sidebar">{random_text(8, 50)}</div></div><div id="footer"><p>{random_text(7, 20)}.</div>""",
    "bare": f"""<div><ul>{LINKS}</ul></div><div><div><h1>{ARTICLE_BLOCKS[0]}</h1>{PARAGRAPHS}</div>
        <div><h3>More</h3><ul>{LINKS}</ul></div></div><form><label>Mail</label><input></form>
        <div>{random_text(7, 9)}</div>""",
    "split": f"""<nav>{LINKS}</nav><div role=main><h1>{ARTICLE_BLOCKS[0]}</h1><div><p>{ARTICLE_BLOCKS[1]}</div>
        <span class="sponsored">{random_text(9, 12)}</span><div><p>{"<p>".join(ARTICLE_BLOCKS[2:])}</div></div>
        <div><p>{random_text(7, 25)}.</div><site-footer id=footer>{random_text(8, 9)}</site-footer>""",
    "table": f"""<form id="page"><table><tr><td><ul>{LINKS}</ul><td><h1>{ARTICLE_BLOCKS[0]}</h1>
        {"<br><br>".join(ARTICLE_BLOCKS[1:])}<tr><td colspan=2>
        <a href="/">{random_text(7, 3)}</a></table></form>""",
}


@pytest.fixture(scope="module")
def extractor(spark):
    return html_extraction.default_extractor(spark)


def extract_texts(spark, extractor, pages):
    df = with_conflicting_columns(
        create_local_df(spark, enumerate(pages), "n int, html string")
    )
    df = df.withColumnRenamed("node", "text")
    extracted = collect_by_key(html_extraction.extract_main_text(df, extractor), "n")
    return [extracted[n].text for n in range(len(pages))]


def test_parser_repairs_malformed_html_and_decodes_entities():
    page = """<title>no</title><script>var p = "</p><p>no";</script><!-- <p>no --><style>no</style>
        <P title='a > b'>one&nbsp; <b>t</b>wo\n&amp &#x41;&lt;p&gt;
        <p>3 < 4<br>five<br> <br>six</span>
        <ul><li>seven<li><a href=x>eight</ul></div><svg/>nine<svg><text>no</text></svg><b"""
    expected_blocks = ["one two & A<p>", "3 < 4 five", "six", "seven", "eight", "nine"]
    assert [text for text in parse_pages([page]).text if text] == expected_blocks


def test_unclosed_link_or_iframe_does_not_consume_rest_of_page():
    forest = parse_pages(
        [f"<div><a href=/>menu</div><a name=top><iframe/><p>text &#{'9' * 5000};"]
    )
    blocks = [
        (text, n) for text, n in zip(forest.text, forest.n_linked, strict=True) if text
    ]
    assert blocks == [("menu", 4), ("text \N{REPLACEMENT CHARACTER}", 0)]


def test_decode_finds_optimal_valid_labelling():
    forest = parse_pages(["<div>a<p>b</p><div><p>c</p>d</div></div><p></p>", ""])
    nodes = np.arange(len(forest.parent))
    labellings = np.array(list(itertools.product([False, True], repeat=len(nodes))))
    has_child = labellings @ (
        (forest.parent[:, None] == nodes) & (nodes[:, None] != nodes)
    )
    is_valid = ~labellings | (
        labellings[:, forest.parent] & (has_child | (forest.marks & NodeFlag.TEXT > 0))
    )
    valid_labellings = labellings[is_valid.all(axis=1)]
    for margins in np.random.default_rng(1).normal(size=(200, len(nodes))):
        expected = valid_labellings[(valid_labellings @ margins).argmax()]
        assert html_extraction.decode(forest, margins).tolist() == expected.tolist()


def test_extracts_article_from_hand_written_layouts(spark, extractor):
    actual = dict(
        zip(
            HAND_WRITTEN_PAGES,
            extract_texts(spark, extractor, HAND_WRITTEN_PAGES.values()),
            strict=True,
        )
    )
    assert actual == dict.fromkeys(HAND_WRITTEN_PAGES, "\n".join(ARTICLE_BLOCKS))


def test_f1_score_on_held_out_generated_pages(spark, extractor):
    held_out_pages = generate_example_pages(
        spark, 300, first_seed=html_extraction.MAX_PAGES
    )
    n_matched_chars = n_total_chars = 0
    for row in html_extraction.extract_main_text(held_out_pages, extractor).collect():
        n_matched_chars += sum(
            map(len, set(row.text.split("\n")) & set(row.main_text.split("\n")))
        )
        n_total_chars += len(row.text.replace("\n", "")) + len(
            row.main_text.replace("\n", "")
        )
    assert 2 * n_matched_chars / n_total_chars > 0.97


def test_handles_edge_case_pages(spark, extractor):
    long_article = "".join(f"<p>{random_text(n, 60)}." for n in range(3000))
    pages = [None, "", "<p", "<p> </p>", "<script>", f"<article>{long_article}"]
    pages.append("<div>" * 20_000 + "x")
    actual = extract_texts(spark, extractor, [*pages, pages[5]])
    assert actual[:5] == [""] * 5 and actual[6] in ("", "x")
    assert actual[5] == actual[7] == long_article[3:].replace("<p>", "\n")
    assert extract_texts(spark, extractor, []) == []
    unlabelled = create_local_df(spark, [("x", None)], "html string, main_text string")
    with pytest.raises(ValueError, match="no labelled page"):
        html_extraction.fit_extractor(unlabelled)


def test_page_texts_query_on_sample_pages(spark, folders, extractor, monkeypatch):
    monkeypatch.setattr(html_extraction, "default_extractor", lambda _: extractor)
    actual = collect_by_key(queries.page_texts(spark, folders["medium"]), "page_id")
    for page in pq.read_table(f"{folders['medium']}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.S)[1]
        parts = (re.sub("<.*?>", " ", part) for part in article.split("<p>"))
        blocks = (html.unescape(part).split() for part in parts)
        text = "\n".join(" ".join(words) for words in blocks if words)
        assert tuple(actual[page["page_id"]]) == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )
