"""Tests for main text extraction on synthetic HTML pages with various layouts."""

import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hazecast.llm import queries
from hazecast.llm.main_text import (
    find_max_subarray,
    extract_main_text,
    learn_weights,
    extract_page_text,
    score_tokens,
    weights_from_counts,
)
from hazecast.llm.markup import tokenize_html
from hazecast.sources.tables import small_table
from tests.llm.corpora import random_text, collect_records, with_colliding_columns

FIRST = random_text(60, 1)
SECOND = random_text(45, 2)
CHATTER = random_text(150, 3)
render_article = f"<h1>Title</h1><p>{FIRST}</p>{{}}<p>{SECOND}</p><p>End.</p>".format
EXPECTED = f"Title\n{FIRST}\n{SECOND}\nEnd."
MENU = "<ul>" + "<li><a href='/x'>Section name</a></li>" * 8 + "</ul>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{render_article("")}
        </article><section id="comments"><article><p>{CHATTER}</p></article></section></main>
        <aside><p>{CHATTER}</p></aside><footer>All rights</footer>""",
    "named boxes": f"""<div id="topMenu">{MENU}</div><div class="cookie-bar">{random_text(40, 4)}</div>
        <div class="post">{render_article("")}</div><div class="comment_list"><p>{CHATTER}</p></div>""",
    "unnamed boxes": f"""<div>{MENU}</div><div>{random_text(12, 5)}</div><div>{render_article("")}</div>
        <div><h3>More</h3>{MENU}<p>{random_text(14, 6)}</p></div><div>Small print here</div>""",
    "table": f"<table><tr><td>{MENU}</td><td>{render_article('')}</td></tr><tr><td>Small print</table>",
    "inset in an article": f"<article>{render_article(f'<div class=ad><p>{CHATTER}</div>')}</article>",
    "inset in a box": f"<div>{render_article('<form>Sign up <button>Go</button></form>')}</div>",
    "wrapper": f"<form><div class='with-sidebar'>{MENU}<div>{render_article('')}</div></div></form>",
    "teasers": f"<article>{render_article('')}</article>"
    + f"<article><p>{random_text(70, 7)}</p></article>" * 3,
    "own header": f"""<article><header><h1>Title</h1><p>By someone</p></header><p>{FIRST}
        <section><p>{SECOND}</section><section><p>End.</section><footer>Tags</footer></article>""",
    "scripts": render_article(
        "<script>x='<p>no</p>'</script><!-- <p>no --><STYLE>p{}</STYLE><p hidden>no"
    ),
}


@pytest.fixture(scope="module")
def weights(spark, corpus_dir):
    return learn_weights(spark.read.parquet(f"{corpus_dir}/pages.parquet"))


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_find_max_subarray_matches_brute_force(scores):
    start, stop = find_max_subarray(scores)
    sums = [sum(scores[a:b]) for b in range(len(scores) + 1) for a in range(b + 1)]
    assert sum(scores[start:stop]) == max(sums)


def test_extracts_articles_from_sample_pages(spark, corpus_dir):
    pages = pq.read_table(f"{corpus_dir}/pages.parquet").sort_by("page_id").to_pylist()
    for page in pages:
        article = re.search("<article>(.*)</article>", page.pop("html"), re.DOTALL)[1]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", article)
        )
        page["text"] = "\n".join(" ".join(words) for words in blocks if words)
        page["n_chars"] = len(page["text"])
    assert collect_records(queries.page_texts(spark, corpus_dir), "page_id") == pages


def test_learned_weights_extract_unseen_pages_without_article_tags(weights, tiny_dir):
    assert all(
        (score > 0) == role.endswith("word") for (_, role), score in weights.items()
    )
    for page in pq.read_table(f"{tiny_dir}/pages.parquet")["html"].to_pylist():
        unlabelled_page = page.replace("article>", "div>")
        assert extract_page_text(unlabelled_page, weights) == extract_page_text(
            page, weights
        )
        tokens = tokenize_html(unlabelled_page)
        start, stop = find_max_subarray(score_tokens(tokens, weights))
        assert not any("furniture" in token.role for token in tokens[start:stop])


def test_training_on_labelled_pages_changes_weights(spark):
    link_list = "<p>Read these</p>" + "<p><a href=x>one</a></p>" * 3
    pages = small_table(
        spark,
        ({"html": f"<article>{link_list}</article>{n}"} for n in range(200)),
        "html string",
    )
    assert extract_page_text(link_list, weights_from_counts(Counter())) == "Read these"
    assert (
        extract_page_text(link_list, learn_weights(pages))
        == "Read these\none\none\none"
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_across_layouts(weights, layout):
    page = f"<html><head><title>Tab</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_page_text(page, weights) == EXPECTED
    assert extract_page_text(page, weights_from_counts(Counter())) == EXPECTED


def test_handles_html_entities_whitespace_and_inline_markup(weights):
    page = '<p title="a>b"> Fish&nbsp;&amp;\n ch<b>ip</b>s &lt;p&gt; 1 < 2 &#233; <a>go</a><li>Next'
    assert (
        extract_page_text(page, weights).split("\n")[0] == "Fish & chips <p> 1 < 2 é go"
    )


def test_handles_edge_case_pages(spark, weights):
    long_text = random_text(100_000, 8)
    expected_by_html = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "no markup": "no markup",
        "<p>cut <a href='": "cut",
        "<p>kept<script>never closed": "kept",
        "<div>" * 20_000 + "deep" + "</span>" * 20_000: "deep",
        "<a " * 50_000: "",
        "<p>&#" + "1" * 5000 + "; big": "� big",
        f"<p>{long_text}": long_text,
    }
    records = [
        {"page_id": None, "n": n, "html": page}
        for n, page in enumerate(expected_by_html)
    ] * 2
    pages_df = with_colliding_columns(
        small_table(spark, records, "page_id long, n int, html string, text int")
    )
    extracted_df = extract_main_text(
        pages_df, weights, keep=["page_id", "n", "kept", "a.b", "text"]
    )
    assert [row["text"] for row in collect_records(extracted_df, "n")[::2]] == list(
        expected_by_html.values()
    )
    assert extract_main_text(
        pages_df.limit(0), learn_weights(pages_df.limit(0))
    ).isEmpty()
