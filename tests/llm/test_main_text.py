"""Main text extraction from synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm import jobs
from orderloom.llm.html_tokens import LINKED_WORD, WORD, tokenize
from orderloom.llm.main_text import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_weights,
)
from orderloom.llm.page_regions import UNMARKED
from tests.helpers import assert_rows_equal, create_df, read_table, collect_tuples
from tests.llm.helpers import with_conflicting_columns

STORY = "The river rose all night and by morning the lower road was gone for good."
ARTICLE = f"<h1>Flood</h1><p>{STORY}<p>Un<b>safe</b> &amp;\n cold.<br>Stay&#32;in.</p>"
EXPECTED_TEXT = f"Flood {STORY} Unsafe & cold. Stay in."
BOILERPLATE_TEXT = "Readers had a great many things to say about all this. " * 9
BOILERPLATE_HTML = f"""<!DOCTYPE html><html><head><title>{BOILERPLATE_TEXT}</title><style>p{{}}</style>
<script>var end = "</p>";</script></head><body class="has-sidebar"><header><h2>Site</h2></header>
<ul id="mainMenu"><li><a href="/?a>b">Home</a><li>News</ul><!-- <p>{BOILERPLATE_TEXT}</p> -->
<div class="cookie-notice"><p>{BOILERPLATE_TEXT}</div>%s<aside><p>{BOILERPLATE_TEXT}</p></aside>
<section id=comments><article><p>{BOILERPLATE_TEXT}</p></article></section>
<form><label>Your name</label><input></form><footer>{BOILERPLATE_TEXT}</footer>"""


def create_pages_df(spark, pages):
    rows = [(page_id, None, page) for page_id, page in enumerate(pages)]
    return with_conflicting_columns(
        create_df(spark, rows, "page_id long, url string, html string")
    )


def extract_texts(spark, pages, weights) -> list[str]:
    texts = extract_main_text(create_pages_df(spark, pages), weights).orderBy("page_id")
    return [text for (text,) in collect_tuples(texts, "text")]


@pytest.fixture(scope="module", params=["priors", "learnt"])
def weights(request, spark, sample_tables) -> TokenWeights:
    labelled = jobs.read_table(spark, sample_tables, "pages")
    return fit_weights(
        labelled if request.param == "learnt" else create_pages_df(spark, [])
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-9, 9)))
def test_max_subarray_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[find_max_subarray(scores)]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


def test_words_score_positive_and_tags_negative(weights):
    for feature in [
        *weights.counts,
        (UNMARKED, "", WORD),
        (UNMARKED, "ad", "unheard-of"),
    ]:
        assert (weights.weight(*feature) > 0) == (feature[2] in (WORD, LINKED_WORD))


def test_tokenize_counts_every_body_word():
    num_words = sum(token.words for token in tokenize(BOILERPLATE_HTML % "<p>one two"))
    assert num_words == 2 + len(
        f"Site Home News Your name {BOILERPLATE_TEXT * 4}".split()
    )


def test_removes_boilerplate(spark, weights):
    article_with_ad = ARTICLE.replace(
        "<p>Un", "<div class='ad slot'><p>Buy it now</p></div><p>Un"
    )
    links = "<div><a href=a>One</a></div><div><a href=b>Two</a></div>"
    bodies = [
        f"<article>{ARTICLE}</article>",
        f"<main><article>{article_with_ad}</article><div>Share this story</div></main>",
        f"<article>{ARTICLE}</article><div><p>{BOILERPLATE_TEXT}</p></div>",
        f"{links}<div>{ARTICLE}</div>{links}",
    ]
    assert extract_texts(
        spark, [BOILERPLATE_HTML % body for body in bodies], weights
    ) == [EXPECTED_TEXT] * len(bodies)


def test_wrapper_and_incidental_boilerplate_hints_do_not_drop_content(spark, weights):
    table = "<table><tr><th>Day</th><th>Level</th></tr><tr><td>1</td><td>4</td></tr></table>"
    teaser = (
        "<div class='related-stories'><article><p>Read this next</p></article></div>"
    )
    story = f"<p>{STORY}</p>"
    repeated_story = f"{STORY} {STORY}"
    cases = {
        f'<article class="post comments-open">{story}</article>': STORY,
        f'<div class="content-sidebar-wrap"><article>{story}</article>{teaser}</div>': STORY,
        f"<form><nav>Home</nav><article>{story}</article></form>": STORY,
        f'<article>{story}<section id="related-work">{story}</section></article>': repeated_story,
        f'<article><section id="binary-search">{story}</section>{story}</article>': repeated_story,
        f'<article>{story}<pre>x <span class="hljs-comment"># y</span></pre>': f"{STORY} x # y",
        f"{story}{table}{story}": f"{STORY} Day Level 1 4 {STORY}",
        f"<article></article><div>{BOILERPLATE_TEXT}</div>": "",
        f"<article>{story}<div id=gpt-ad-1>Buy</div>{story}<p class=reader-comments>Hm": repeated_story,
    }
    pages = [
        *cases,
        *(BOILERPLATE_HTML % f"{body}</article>" for body in cases),
        f"<form>{ARTICLE}</form>",
    ]
    assert extract_texts(spark, pages, weights) == [
        *cases.values(),
        *cases.values(),
        EXPECTED_TEXT,
    ]


def test_handles_edge_case_pages(spark, weights):
    cases = {
        None: "",
        "": "",
        BOILERPLATE_HTML % "": "",
        "<header><h1>Site</h1><nav>one two three</nav></header>": "",
        "<article>kept<div id=user-comments>not this</div></article>": "kept",
        "a < b, and no markup": "a < b, and no markup",
        "<p>cut off <a href='": "cut off",
        "<p>kept</p><script>never closed": "kept",
        "</b></p>stray ends": "stray ends",
        "<form><main>wrapped</main></form>": "wrapped",
        "<div>" * 50_000 + "deep": "deep",
        "<article>" + "<p>on and on" * 50_000: " ".join(["on and on"] * 50_000),
    }
    assert extract_texts(spark, [*cases, *cases], weights) == [*cases.values()] * 2


def test_learns_content_tags_from_labels(spark):
    pages = ["<div>a b c<hr>d e<hr>f g</div><p>not this</p>"] * 200
    fitted = fit_weights(create_pages_df(spark, pages), F.lit("a b c d e f g"))
    assert extract_texts(spark, pages[:1], TokenWeights()) == ["a b c"]
    assert extract_texts(spark, pages[:1], fitted) == ["a b c d e f g"]


def test_learns_hint_weights_from_labels(spark):
    notice = "<p class=notice>Mind the gap.</p>"
    promo = "<p id=search-our-shop>Buy things.</p>"
    pages = [f"<article><p>{STORY}</p>{notice}{promo}<p>{STORY}</p></article>"] * 200
    fitted = fit_weights(
        create_pages_df(spark, pages), F.lit(f"{STORY} Mind the gap. {STORY}")
    )
    assert extract_texts(spark, pages[:1], TokenWeights()) == [
        f"{STORY} Buy things. {STORY}"
    ]
    assert extract_texts(spark, pages[:1], fitted) == [f"{STORY} Mind the gap. {STORY}"]


def test_preserves_counts_with_high_cardinality_tag_names(spark):
    page = "<article>" + "".join(f"<x-{i}>word " for i in range(5000))
    counts = fit_weights(create_pages_df(spark, [page])).counts
    assert (
        sum(total for (region, *_), (_, total) in counts.items() if region == UNMARKED)
        == 10_001
    )
    assert len(counts) < 10


@pytest.mark.parametrize("max_pages", [3, 4, 5])
def test_unlabelled_pages_do_not_count_toward_max_pages(spark, max_pages):
    unlabelled = [
        "<p>a",
        "<main></main>a",
        "<!-- <article> -->a",
        "<aside><article>a",
    ] * 250
    labelled = [
        "<ARTICLE>a b</ARTICLE>",
        "<main class=x>a b</main>",
        "<i>a b",
        "<i>a b",
    ]
    label_col = F.when(F.col("html") == "<i>a b", "a b")
    fitted = fit_weights(
        create_pages_df(spark, unlabelled + labelled), label_col, max_pages=max_pages
    )
    assert (
        fitted.counts.get((UNMARKED, "", WORD))
        == (2 * min(max_pages, len(labelled)),) * 2
    )


def test_job_extracts_article_from_every_sample_page(spark, large_tables):
    expected = []
    for page in read_table(large_tables, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(jobs.page_texts(spark, large_tables), expected)
