"""Test main-text extraction on synthetic pages and held-out sample pages."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import sorted_rows, random_text, with_conflicting_columns
from tests.support import data_dir
from tickflow.llm.corpus import read_table
from tickflow.llm.main_text import (
    find_best_region,
    extract_main_text,
    fit_weights,
    label_by_markup,
    extract_page_text,
    score_tokens,
)
from tickflow.llm.page_tokens import is_tag, tokenize

PAGES_SCHEMA = "page_id long, html string"
BODY = random_text("body", 40)


@given(st.lists(st.integers(-5, 5), max_size=20))
def test_best_region_has_maximum_subarray_sum(scores):
    start, stop = find_best_region(scores)
    assert sum(scores[start:stop]) == max(
        sum(scores[i:j]) for j in range(len(scores) + 1) for i in range(j + 1)
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just  words\n&amp; more", "just words & more"),
        (
            "<p>1 < 2 &lt;b&gt; a<b>b</b>c<br>d<p title='>'>next",
            "1 < 2 <b> abc d\n\nnext",
        ),
        (
            "<script>var p = '</p>';</script><style>p {}</style><!-- <p>no</p> --><p>yes<script>cut off",
            "yes",
        ),
        (
            f"<nav><a href=/>Home</a></nav><article><header><h1>Title</h1></header><p>{BODY}</p></article>",
            f"Title\n\n{BODY}",
        ),
        (
            f"<p>{BODY}</p><div class='x ad-slot'><div>{BODY}</div> buy</div><p>{BODY}</p>",
            f"{BODY}\n\n{BODY}",
        ),
        (
            f"<div class=has-sidebar><p>{BODY}</div><section id=comments><p>{BODY} {BODY}</section>",
            BODY,
        ),
        (f"<form><p>{BODY}</form><p hidden>gone<p>stays<footer>{BODY}", "stays"),
    ],
)
def test_removes_markup_and_boilerplate(page, text):
    assert extract_page_text(page, {}) == text


ARTICLE_HTML = f"<h1>Title</h1><p>{BODY}</p>"
BOILERPLATE_TEXT = random_text("chatter", 300)


@pytest.fixture(scope="module")
def sample_weights(spark):
    return fit_weights(
        label_by_markup(read_table(spark, data_dir("sf0.001"), "pages"), sample_size=20)
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=x1>{BOILERPLATE_TEXT}</div><article>{ARTICLE_HTML}</article><div class=x2><p>{BOILERPLATE_TEXT}</div>",
        f"<main><article>{ARTICLE_HTML}</article><article><p>{BOILERPLATE_TEXT}</article><p>{BOILERPLATE_TEXT}</main>",
        f"<div>{BOILERPLATE_TEXT}</div><main>{ARTICLE_HTML}</main>",
        f"<article><p>a teaser</article><nav></nav><div>{ARTICLE_HTML}</div>",
        f"<article><h1>Title</h1><div class=share>Share</div><aside>{BOILERPLATE_TEXT}</aside><p>{BODY}</article>",
        f"<form id=page><div class=masthead><h1>Site</h1></div><div>{ARTICLE_HTML}</div><footer>{BOILERPLATE_TEXT}</footer></form>",
        f"<div class=content-sidebar-wrap><main>{ARTICLE_HTML}</main><aside>{BOILERPLATE_TEXT}</aside></div>",
        f"<article class='post comments-open'>{ARTICLE_HTML}</article>",
        f"<div class=cookieBanner>{BOILERPLATE_TEXT}</div><div>{ARTICLE_HTML}</div><div id=side-bar>{BOILERPLATE_TEXT}</div>",
        f"<div>{ARTICLE_HTML}</div><div class=related><article><h1>Other</h1><p>{BOILERPLATE_TEXT}</article></div>",
    ],
    ids=lambda page: page[:24],
)
def test_weights_generalize_to_other_layouts(sample_weights, page):
    assert (
        extract_page_text(page, sample_weights)
        == extract_page_text(page, {})
        == f"Title\n\n{BODY}"
    )


@pytest.mark.parametrize("wrapper", ["article", "main"])
@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            '<p>closed at <span class="share-price">12.50</span> <b class=share>up</b>',
            ["closed at 12.50 up"],
        ),
        (
            '<h2 id="social-security">Pensions</h2><h2 id=navigation>At sea</h2>',
            ["Pensions", "At sea"],
        ),
        (
            '<section id="related-work"><h2>Related work</h2><p>None.</section>',
            ["Related work", "None."],
        ),
        ("<ul><li>one</li><li><a href=/>two</a></li></ul>", ["one", "two"]),
        (
            "<div><table><tbody><tr><td>1</td><td>2</td></tr></tbody></table></div>",
            ["1", "2"],
        ),
        (
            "<div class=related-posts><p>Read on</div><div class=shareButtons>Share</div><p>End",
            ["End"],
        ),
    ],
)
def test_preserves_article_text_regardless_of_class_or_id(
    sample_weights, wrapper, markup, blocks
):
    page = f"<nav>Home</nav><{wrapper}><header><h1>My title</h1></header><p>{BODY}</p>{markup}</{wrapper}><p>Imprint"
    assert (
        extract_page_text(page, sample_weights)
        == extract_page_text(page, {})
        == "\n\n".join(["My title", BODY, *blocks])
    )


HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <a> </a> <li> <nav> </nav> <article> </article> <h1>".split()
)
HTML_FRAGMENTS += ["<div class=ad>", " one ", " two words ", " three more words "]


@given(
    st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join), st.randoms()
)
def test_extraction_matches_brute_force(page, rng):
    tokens = tokenize(page)
    features = sorted(
        {
            token.feature(marked)
            for token in tokens
            for marked in (range(0), range(-1, 0), range(99))
        }
    )
    # Use square roots of primes so that only spans with the same tokens tie. Round to integers to keep sums exact.
    magnitudes = (
        round(2**20 * (1 + n**0.5 % 1))
        for n in range(2, 9999)
        if all(n % d for d in range(2, n))
    )
    weights = {
        name: next(magnitudes) * (-1 if is_tag(name) else rng.choice([0, 1, 1, 2]))
        for name in features
    }
    scores = score_tokens(tokens, weights)
    spans = [(i, j) for j in range(len(scores)) for i in range(j + 1) if scores[i] > 0]
    first, last = max(
        spans, key=lambda span: sum(scores[span[0] : span[1] + 1]), default=(None, None)
    )
    blocks = {}
    for token, score in zip(tokens, scores):
        if score > 0 and tokens[first].block <= token.block <= tokens[last].block:
            blocks.setdefault(token.block, []).extend(token.text.split())
    assert extract_page_text(page, weights) == "\n\n".join(
        map(" ".join, blocks.values())
    )


def test_selects_first_region_on_tie():
    assert (
        extract_page_text(
            "<p>first one</p>" + "<div></div>" * 9 + "<p>second one</p>", {}
        )
        == "first one"
    )


def test_labels_override_boilerplate_hints(spark):
    page = f"<div class=comment><p>{BOILERPLATE_TEXT}</p></div><footer>Imprint</footer>"
    weights = fit_weights(
        spark.createDataFrame(
            [(page, BOILERPLATE_TEXT)], "html string, main_text string"
        )
    )
    assert (extract_page_text(page, {}), extract_page_text(page, weights)) == (
        "",
        BOILERPLATE_TEXT,
    )


def test_weights_from_semantic_markup_generalize_to_non_semantic_pages(spark):
    def make_page(seed, wrapper):
        return f"<{wrapper}>{ARTICLE_HTML}</{wrapper}><blockquote>{random_text(seed, 25)}</blockquote>"

    semantic_pages = spark.createDataFrame(
        [(seed, make_page(seed, "article")) for seed in range(20)], PAGES_SCHEMA
    )
    div_page = make_page(99, "div")
    expected = f"Title\n\n{BODY}"
    assert (
        extract_page_text(div_page, {})
        != expected
        == extract_page_text(div_page, fit_weights(label_by_markup(semantic_pages)))
    )


def test_labels_override_semantic_markup(spark):
    page = f"<article>{ARTICLE_HTML}</article><p>{BOILERPLATE_TEXT}</p>"
    full_text = f"Title\n\n{BODY}\n\n{BOILERPLATE_TEXT}"
    weights = fit_weights(
        spark.createDataFrame([(page, full_text)], "html string, main_text string")
    )
    assert extract_page_text(page, weights) == full_text


def make_non_semantic_page(seed):
    """Return the HTML and main text of a div-based page where only scores separate the article from nearby links."""
    rng = random.Random(seed)
    blocks = [random_text(rng.random(), n_words) for n_words in (4, 30, 2, 50, 3)]
    links = "".join(
        f"<div><a href=/>{random_text(rng.random(), 4)}</a></div>" for _ in range(6)
    )
    article = f"<h2>{blocks[0]}</h2>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    return (
        f"<div>{links}</div><div>{article}</div><div>{links}<div>a short legal line</div></div>",
        "\n\n".join(blocks),
    )


def test_fits_weights_from_labelled_pages(spark):
    labelled = [make_non_semantic_page(seed) for seed in range(30)] + [
        (None, None),
        ("<p>x", None),
        (None, "x"),
    ]
    weights = fit_weights(
        spark.createDataFrame(labelled, "html string, main_text string")
    )
    assert (
        weights["<div>"]
        < weights["<p>"]
        < 0
        < weights["link in div"]
        < weights["word in p"]
    )
    for seed in range(100, 120):
        page, text = make_non_semantic_page(seed)
        assert extract_page_text(page, weights) == text


def expected_main_text(page):
    """Return the main text of a sample page, relying on the layout shared by all sample pages."""
    article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = [
        html.unescape(re.sub("<[^>]*>", "", block)).split()
        for block in re.split("</?(?:p|h1)>", article)
    ]
    return "\n\n".join(" ".join(words) for words in blocks if words)


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_extracts_held_out_articles_with_or_without_semantic_markup(
    spark, sample_weights, wrapper
):
    pages = read_table(spark, data_dir("sf0.1"), "pages")
    pages = pages.selectExpr(
        f"replace(html, 'article>', '{wrapper}>') AS html", "html AS source"
    )
    for row in extract_main_text(pages, sample_weights).collect():
        assert row.text == expected_main_text(row.source)


def test_handles_edge_case_pages_empty_input_and_conflicting_columns(spark):
    long_text = random_text("long", 120_000)
    rows = [
        (None, None),
        (1, ""),
        (2, "<p>🙂é"),
        (2, "<p>🙂é"),
        (3, "<div>" * 20_000 + long_text + "<a " * 20_000),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr("*", "1 AS text")
    )
    actual = extract_main_text(pages, fit_weights(label_by_markup(pages))).select(
        "page_id", "text", "n_chars", "row"
    )
    expected_texts = ["", "", "🙂é", "🙂é", long_text]
    assert sorted_rows(actual.collect()) == sorted_rows(
        (row[0], text, len(text), "extra row")
        for row, text in zip(rows, expected_texts)
    )
    empty_df = spark.createDataFrame([], PAGES_SCHEMA)
    assert (
        extract_main_text(empty_df, fit_weights(label_by_markup(empty_df))).collect()
        == []
    )
