"""Test main-text extraction on synthetic HTML pages with a variety of layouts."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    make_docs,
    make_table,
    get_physical_plan,
    prose,
    read_stored_rows,
)
from tillbook.llm.html_examples import generate_synthetic_pages
from tillbook.llm.html_text import (
    find_max_subarray,
    extract_main_text,
    score_tokens,
    train_content_model,
)
from tillbook.llm.html_tokens import tokenize_page
from tillbook.llm.html_weights import TokenScorer
from tillbook.llm.reports import page_texts

PAGES_SCHEMA = "page_id bigint, html string"
BLOCKS = [
    "A short headline",
    prose(1, 60),
    "Part two",
    prose(2, 45),
    prose(3, 4),
    "The end.",
]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "<p>{1}</p><h2>{2}</h2><p>{3}</p>%s<ul><li>{4}</li></ul><p>{5}</p>".format(
    *BLOCKS
)
STORY = HEADLINE + BODY % ""
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{prose(i, 3)}</a>' for i in range(10, 22))
    + "</ul>"
)
COMMENTS = "".join(
    f'<div><div><a href="/u">reader</a></div><p>{prose(i, 70)}</p></div>'
    for i in range(30, 36)
)
NOTICE = prose(40, 35)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{LINKS}</header><main><article><header>{HEADLINE}</header>"
    + BODY % f'<aside>{LINKS}</aside><div class="ad-slot">{NOTICE}</div>'
    + f'<footer>{NOTICE}</footer></article><section id="comments">{COMMENTS}</section></main>',
    "class names": f'<div class="cookieNotice">{NOTICE}</div><div class="page has-sidebar">'
    f'{HEADLINE}<div class="post-body">{BODY % ""}</div><div class="sidebar"><p>{NOTICE}</div>'
    f'<div class="comment-list">{COMMENTS}</div></div>',
    "no names": f"<div>{LINKS}</div><div><div>{STORY}</div><div>{COMMENTS}</div></div>"
    f"<div>{NOTICE}</div>",
    "flat": f"<body>{LINKS}{STORY}{LINKS}<div><a href=/>Home</a></div></body>",
    "table": f"<TABLE><TR><TD>{LINKS}<TD>{STORY}<TD>{prose(41, 6)}</TABLE>",
    "inside a form": f"<form><nav>{LINKS}</nav><div>{STORY}</div><footer>{NOTICE}</footer></form>",
    "nameless comments": f"<div>{STORY}<div>{COMMENTS}</div></div>",
    "misleading wrapper": f'<div class="layout sidebar-left"><h2>{BLOCKS[0]}</h2>{BODY % ""}</div>',
    "two headlines": f"<div><h1>Site</h1>{LINKS}</div><div>{STORY}</div><div><p>{NOTICE}</p></div>",
    "short article": f"<article>{STORY}</article><div><p>{prose(43, 900)}</p></div>",
    "no headline": f'<div>{NOTICE}</div><div id="c"><h2>{BLOCKS[0]}</h2>'
    + BODY % "<form><label>Mail</label><input><input></form>"
    + f"</div><div><p>{NOTICE}</p></div>",
    "sections": "<div><section><h2>{0}</h2><p>{1}</p></section><section><h2>{2}</h2><p>{3}</p>"
    "<p>{4}</p><p>{5}</p></section></div><div><p>{6}</p></div>".format(*BLOCKS, NOTICE),
    "teasers": f"<article>{STORY}</article><div><article><p>{prose(42, 15)}</article></div>"
    f"<form><label>{NOTICE}</label><input name=q></form>",
}
STEPS = [text for n in range(1, 5) for text in (f"Step {n}", prose(50 + n, 50))]
CELLS = [f"{row}.{column}" for row in range(12) for column in range(3)]
CHINESE = [
    "春天的故事",
    *(
        "今天的天气很好，我们一起去公园散步，看见许多花都开了。" * n
        for n in range(1, 6)
    ),
]
SITE_TEMPLATE = f"<nav>{LINKS}</nav>%s<footer>{NOTICE}</footer>"
# Articles whose content partly resembles boilerplate, each paired with its expected text blocks.
EDGE_CASE_ARTICLES = {
    "steps": (
        f"<article>{HEADLINE}<p>{BLOCKS[1]}</p>"
        + ("<section><p>{}</p><p>{}</p></section>" * 4).format(*STEPS)
        + "</article>",
        BLOCKS[:2] + STEPS,
    ),
    "misleading ids": (
        "<article><h1>{0}</h1><p>{1}</p>"
        '<section id="social-history"><h2>{2}</h2><p>{3}</p></section>'
        '<section id="related-work"><h2>{4}</h2><p>{5}</p></section></article>'.format(
            *BLOCKS
        ),
        BLOCKS,
    ),
    "named heading": (
        f"<article>{STORY}</article>".replace("<h2>", '<h2 class="section-header">'),
        BLOCKS,
    ),
    "data table": (
        f"<div>{HEADLINE}<p>{BLOCKS[1]}</p><table>"
        + ("<tr><td>{}</td><td>{}</td><td>{}</td></tr>" * 12).format(*CELLS)
        + f"</table><p>{BLOCKS[3]}</p></div>",
        [*BLOCKS[:2], *CELLS, BLOCKS[3]],
    ),
    "Chinese": (
        ("<div><h1>{}</h1>" + "<p>{}</p>" * 5 + "</div>").format(*CHINESE),
        CHINESE,
    ),
    "inline advert": (
        f'<article>{HEADLINE}<p>{BLOCKS[1]} <span class="ad">Buy now!</span> {BLOCKS[3]}</p>'
        f'<span class="ad">{NOTICE}</span><p>{BLOCKS[5]}</p></article>',
        [BLOCKS[0], f"{BLOCKS[1]} {BLOCKS[3]}", BLOCKS[5]],
    ),
    "labelled steps": (
        f"<article>{HEADLINE}<p>{BLOCKS[1]}</p>"
        + ('<div class="step"><div>{}</div><p>{}</p></div>' * 4).format(*STEPS)
        + "</article>",
        BLOCKS[:2] + STEPS,
    ),
    "twenty words": (
        f'<div class="layout sidebar-left"><article><p>{prose(60, 20)}</p></article></div>',
        [prose(60, 20)],
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    return train_content_model(generate_synthetic_pages(spark))


def extract_texts(spark, model, pages):
    rows = [(page_id, page, "to be replaced") for page_id, page in enumerate(pages)]
    result = extract_main_text(
        make_docs(spark, rows, f"{PAGES_SCHEMA}, text string"), model
    )
    assert "Exchange" not in get_physical_plan(result)
    return [row.text for row in sorted(result.collect())]


def test_handwritten_layouts_require_trained_weights(spark, model):
    cases = {
        name: (page, BLOCKS) for name, page in LAYOUTS.items()
    } | EDGE_CASE_ARTICLES
    cases |= {
        f"{name} in a site": (SITE_TEMPLATE % page, blocks)
        for name, (page, blocks) in EDGE_CASE_ARTICLES.items()
    }
    pages, expected_blocks = zip(*cases.values(), strict=True)

    def get_failing_cases(weights):
        results = zip(
            cases, extract_texts(spark, weights, pages), expected_blocks, strict=True
        )
        return [name for name, text, blocks in results if text != "\n\n".join(blocks)]

    assert (
        get_failing_cases(model) == [] and len(get_failing_cases({})) > len(cases) / 2
    )


def test_held_out_accuracy(spark, model):
    pages, texts = zip(
        *generate_synthetic_pages(spark, 300, seed=1).collect(), strict=True
    )
    assert sum(map(str.__eq__, extract_texts(spark, model, pages), texts)) > 0.9 * len(
        pages
    )


def test_handles_markup_and_edge_case_pages(spark, model):
    paragraphs = [prose(i, 30) for i in range(8000)]
    expected = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><footer>{NOTICE}</footer>": "",
        f"<div>{LINKS}</div>": "",
        "a&#" + "9" * 5000 + ";b": "a\ufffdb",
        "just 1 < 2 words": "just 1 < 2 words",
        "<p>a&amp;b &lt;i&gt; &#233;&#x21;&nbsp; un<b>broken</b>\n\tend": "a&b <i> é! unbroken end",
        "<article>one<br>two<br> <br>three</article>": "one two\n\nthree",
        '<title>t</title><p title="a>b">x<!-- <p>no --><script>"</p>"</script> y<style>p{}': "x y",
        "<article><p>a<button>b</button> <svg><text>c</text></svg>d<p hidden>e<p>f": "a d\n\nf",
        "<div>" * 20_000 + "deep": "deep",
        "<article><p>" + "<p>".join(paragraphs): "\n\n".join(paragraphs),
    }
    assert extract_texts(spark, model, [*expected, ""]) == [*expected.values(), ""]


def test_model_learns_weights_from_labels(spark):
    first, second = prose(1, 40), "a few words"
    page = f"<div>{first}</div><div>{second}</div>"
    for text in (first, f"{first}\n\n{second}"):
        rows = [(page, text)] * 200 + [(None, ""), (page, None)]
        model = train_content_model(make_table(spark, rows, "html string, text string"))
        assert extract_texts(spark, model, [page]) == [text]


def test_words_score_positive_and_tags_negative(model):
    tokens = tokenize_page(LAYOUTS["semantic"])
    for token, score in zip(
        tokens, score_tokens(TokenScorer(model), tokens), strict=True
    ):
        assert score > 0 if token.words else score < 0


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=14))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([-1, 2, -3, 2]) == slice(1, 2)


def test_empty_input(spark):
    pages = make_docs(spark, [], f"{PAGES_SCHEMA}, text string")
    untrained_model = train_content_model(pages)
    assert extract_main_text(pages, untrained_model).collect() == []


def reference_article_text(page):
    blocks = re.split(
        "</?(?:h1|p)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n\n".join(filter(None, texts))


def test_sample_report_matches_reference(spark, sample):
    expected = {
        i: reference_article_text(page)
        for i, page in read_stored_rows(sample, "pages", "page_id", "html")
    }
    rows = page_texts(spark, sample).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)


def test_sample_accuracy_without_semantic_markup(spark, sample, model):
    pages = [page for (page,) in read_stored_rows(sample, "pages", "html")]
    stripped_pages = [
        re.sub('(?<=[</])(article|nav|footer|div class="ad")>', "div>", p)
        for p in pages
    ]
    texts = extract_texts(spark, model, stripped_pages)
    n_correct = sum(
        text == reference_article_text(page)
        for text, page in zip(texts, pages, strict=True)
    )
    assert n_correct > 0.95 * len(pages)
