import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marksdue.llm.html_tokens import tokenize
from marksdue.llm.main_text import (
    TokenWeights,
    find_max_sum_region,
    extract_main_text,
    fit_weights,
)
from marksdue.llm.queries import main_texts, read
from marksdue.runtime import create_small_df
from tests.llm.support import generate_text
from tests.support import read_table_rows, collect_tuples

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 40)
CHATTER = generate_text(3, 150)
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(9)) + "</ul>"
)
BODY_HTML = f"<h1>Title</h1><p>{FIRST}</p>\n<p>{SECOND}</p><p>End.</p>"
EXPECTED_TEXT = f"Title\n\n{FIRST}\n\n{SECOND}\n\nEnd."
BROKEN_MARKUP = "< > </ <p <a <li <nav <script <!-- = \" ' &#x110000; & x /".split()
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><p>Our motto</p></header><nav>{NAV_LINKS_HTML}</nav><main><article>"
    f"{BODY_HTML}</article><section id='comments'><article><p>{CHATTER}</p></article></section></main>"
    f"<aside><p>{CHATTER}</p></aside><footer>Imprint</footer>",
    "named": f'<div class="cookie-notice"><p>{CHATTER}</p></div><div class="page has-sidebar">'
    f'<div id="content">{BODY_HTML}</div><div class=sidebar><p>{CHATTER}</p></div></div>',
    "nameless": f"<div>{NAV_LINKS_HTML}</div><div><div>{BODY_HTML}</div></div><div>{NAV_LINKS_HTML}</div>"
    "<div>Fine print</div>",
    "opaque": f'<div class="a"><p>{SECOND}</p></div><div class="b">{BODY_HTML}</div><div class="c">'
    + f'<div class="d"><b>Kim</b><p>{FIRST}</p></div>' * 5,
    "in sections": f"<main><div><h1>Title</h1><section><p>{FIRST}</section>{NAV_LINKS_HTML}<section><p>"
    f'{SECOND}<p>End.</section></div><div class="x"><p>{SECOND}</div></main>',
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{BODY_HTML}<tr><td>Fine print</table>",
    "wrapped in a form": f"<form><nav>{NAV_LINKS_HTML}</nav><div>{BODY_HTML}</div></form>",
    "interrupted": f"<article><header><h1>Title</h1></header><p>{FIRST}<div class='ad'>Buy</div><p>"
    f"{SECOND}<script>x='</p><p>no'</script><form><p>Sign up</form><p hidden>No"
    "<p>End.<!-- <p>No -->",
}


def extract_texts(spark, html_pages, weights=TokenWeights()):
    pages_df = create_small_df(spark, enumerate(html_pages), "page_id int, html string")
    return [
        text
        for _, _, text in sorted(collect_tuples(extract_main_text(pages_df, weights)))
    ]


@pytest.fixture(scope="module")
def learned(spark, small):
    return fit_weights(read(spark, small, "pages"))


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_sum_region_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[i] for i in find_max_sum_region(scores)) == max(sums)


@given(st.lists(st.sampled_from(BROKEN_MARKUP)))
@settings(deadline=None)
def test_tokenizer_handles_malformed_html(fragments):
    assert all(token.kind for token in tokenize("".join(fragments)))


def test_extracts_article_from_unseen_layouts(spark, learned):
    for weights in (learned, TokenWeights()):
        texts = extract_texts(spark, LAYOUTS.values(), weights)
        assert dict(zip(LAYOUTS, texts)) == dict.fromkeys(LAYOUTS, EXPECTED_TEXT)


def test_prefers_main_content_over_single_teaser_article(spark, learned):
    # These pages are synthetic test data.
    teasers = [
        f"<article>{heading}<p>Read this too</p></article>"
        for heading in ("", "<h1>Next</h1>")
    ]
    bodies = [f"<main>{BODY_HTML}</main>", f"<div>{BODY_HTML}</div>"]
    pages = [
        page
        for teaser in teasers
        for body in bodies
        for page in (teaser + body, body + teaser)
    ]
    for weights in (learned, TokenWeights()):
        assert extract_texts(spark, pages, weights) == [EXPECTED_TEXT] * len(pages)


def test_prefers_short_titled_article_over_longer_boilerplate(spark, learned):
    boilerplate = f"<div><p>{CHATTER}</p></div>"
    page = f"<header><h1>Site</h1></header><article>{BODY_HTML}</article>{boilerplate}"
    assert (
        extract_texts(spark, [page, f"<div>{page}</div>"], learned)
        == [EXPECTED_TEXT] * 2
    )


def test_weights_are_negative_for_tags_only(learned):
    assert learned.counts
    for kind, context in learned.counts:
        assert (learned.of(kind, context) < 0) == kind.startswith("<")


def test_learns_article_boundary_from_manual_labels(spark):
    template = "<p>{}</p><p>Thanks.</p><hr><p>More soon</p>"
    rows = [
        (template.format(generate_text(i, 30)), f"{generate_text(i, 30)}\n\nThanks.")
        for i in range(400)
    ]
    weights = fit_weights(
        create_small_df(spark, rows, "html string, truth string"), label="truth"
    )
    unseen_pages = [f"<p>{FIRST}</p><p>{SECOND}</p><hr><p>Read on</p>"]
    assert extract_texts(spark, unseen_pages) == [f"{FIRST}\n\n{SECOND}\n\nRead on"]
    assert extract_texts(spark, unseen_pages, weights) == [f"{FIRST}\n\n{SECOND}"]


def test_decodes_entities_normalizes_whitespace_and_handles_edge_cases(spark):
    cases = {
        "<p> Fish\n&amp;  chi<b>ps</b>&nbsp;&#233;&lt;p&gt;": "Fish & chips é<p>",
        "<p>So<br>1 < 2 <a title='>'>here</a>": "So 1 < 2 here",
        "one two<br> <br>three four": "one two\n\nthree four",
        "<div>" * 50_000 + "deep": "deep",
        f"<p>{FIRST}" * 5000: "\n\n".join([FIRST] * 5000),
        "<nav>menu</nav><script>never closed": "",
        "": "",
        None: "",
    }
    assert extract_texts(spark, cases) == list(cases.values())


def test_preserves_duplicate_rows_and_overwrites_text_column(spark):
    pages_df = create_small_df(
        spark, [("old", "<p>new", None)] * 2, "text string, html string, kind int"
    )
    assert (
        collect_tuples(extract_main_text(pages_df, fit_weights(pages_df)))
        == [("new", "<p>new", None)] * 2
    )


def test_extracts_full_article_with_and_without_semantic_markup(spark, medium, learned):
    expected = {}
    for page in read_table_rows(medium, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<br?>", " ", block) for block in re.split("</?(?:p|h1)>", article)
        )
        blocks = (" ".join(html.unescape(block).split()) for block in blocks)
        expected[page["page_id"]] = "\n\n".join(filter(None, blocks))
    assert (
        dict(collect_tuples(main_texts(spark, medium), "page_id", "text")) == expected
    )
    non_semantic_html = F.regexp_replace(
        "html", '(?<=<|</)(article|nav|footer|div class="ad")', "div"
    )
    pages_df = read(spark, medium, "pages").withColumn("html", non_semantic_html)
    actual = collect_tuples(extract_main_text(pages_df, learned), "page_id", "text")
    assert sum(text == expected[page_id] for page_id, text in actual) >= 0.97 * len(
        expected
    )
