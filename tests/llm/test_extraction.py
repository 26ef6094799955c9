import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seriesmart.llm.extraction import (
    ExtractionModel,
    max_sum_subarray,
    fit_extraction_model,
    label_by_markup,
)
from seriesmart.llm.markup import tokenize
from tests.llm.corpus import make_df, generate_text, evaluate_on_texts

PAGES_SCHEMA = "page_id long, html string"
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))

# Synthetic page templates, each with placeholders for the article markup and boilerplate text.
LAYOUTS = {
    "marked": "<!DOCTYPE html><title>{other}</title><script>var a='</p>'</script><nav><ul>{links}"
    '</ul></nav><!-- ad --><div class="ad">{other}</div><article>{article}</article>'
    "<footer>{other}",
    "long comments": "<header><h1>Site</h1></header><main><article>{article}</article><section "
    "id='comments'><article><p>{other} {other} {other} {other}</p></article></section></main>",
    "named boxes": '<body class="has-sidebar"><div id="topMenu">{links}</div><div class="post">'
    '{article}</div><div class="right_sidebar"><p>{other}</p></div><p class="cookie-bar">{other}',
    "bare boxes": "<div><ul>{links}</ul><p>{other}</p></div><div>{article}</div><div><p>{other}",
    "bare comments": "<div><div>{article}</div><div><div><a>Reader</a><p>{other} {other}</p></div>"
    "<div><a>Another</a><p>{other} {other} {other}</p></div></div></div>",
    "tables": "<table><tr><td><ul>{links}</ul><td>{article}<td><p>{other}</p></table>",
    "one big form": "<form><nav>{links}</nav><div>{article}</div><aside>{other}</aside></form>",
}


def make_page(layout, seed):
    sizes = (6, 50, 1, 70, 1 + seed % 3)
    blocks = [
        " ".join(generate_text(9 * seed + n, size).split())
        for n, size in enumerate(sizes)
    ]
    article = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    return layout.format(
        article=article, links=LINKS, other=generate_text(~seed, 15)
    ), "\n".join(blocks)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, make_page(LAYOUTS["marked"], n)[0]) for n in range(80)]
    pages = make_df(spark, PAGES_SCHEMA, [*rows, rows[0], (80, None), (None, "<p>")])
    return fit_extraction_model(label_by_markup(pages, max_pages=60))


@given(st.lists(st.integers(-9, 9)))
def test_max_sum_subarray_matches_brute_force(scores):
    start, stop = max_sum_subarray(scores)
    bounds = range(len(scores) + 1)
    assert sum(scores[start:stop]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_unseen_pages(model, layout):
    for seed in range(100, 110):
        html, expected = make_page(LAYOUTS[layout], seed)
        assert model.extract(html) == expected


def test_words_score_positive_and_tags_negative(model):
    for token in (
        t for layout in LAYOUTS.values() for t in tokenize(make_page(layout, 0)[0])
    ):
        assert model.score(token) < 0 if token.tag else model.score(token) > 0


def test_training_on_labelled_pages_overrides_markup_priors(spark):
    def make_page_with_note(seed):
        note = "A closing note in a box of its own"
        html, text = make_page(f"{{article}}<section><p>{note}</p></section>", seed)
        return html, f"{text}\n{note}"

    rows = [*map(make_page_with_note, range(200)), (None, "x"), ("<p>x", None)]
    trained_model = fit_extraction_model(
        make_df(spark, "html string, main_text string", rows)
    )
    html, expected = make_page_with_note(999)
    assert trained_model.extract(html) == expected != ExtractionModel().extract(html)


def test_decodes_entities_and_removes_boilerplate_within_article(model):
    html = """<article><header><h1>Fish &amp; <i>chips</i></h1><p>By staff</p></header>
        <p><b>Un</b>broken   words,\n caf&eacute; &#8364;5 &lt;p&gt;<br>next line
        <div class="inline-ad"><p>Buy now</p></div><form><input>Sign up</form><p hidden>No</p>
        <ul><li>one<li>two</ul><style>p {}</style><p>See <a href="/x">this page</a></p></article>"""
    lines = ["Fish & chips", "Unbroken words, café €5 <p>", "next line", "one", "two"]
    assert model.extract(html).split("\n") == [*lines, "See this page"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from("< > </ <! <![ <? <!-- &# & p a td tr nav script x /".split())
    )
)
def test_handles_malformed_html(parts):
    assert isinstance(ExtractionModel().extract("".join(parts)), str)


def test_edge_case_pages(spark, model):
    pages = [None, "", "<nav>only menus</nav>", "bare text", "<div>" * 5000 + "deep"]
    pages.append("<article>" + "<p>two words</p>" * 80_000)
    expected = ["", "", "", "bare text", "deep", "\n".join(["two words"] * 80_000)]
    assert evaluate_on_texts(spark, pages, model.main_text) == expected


def test_empty_training_set_falls_back_to_priors(spark):
    assert (
        fit_extraction_model(label_by_markup(make_df(spark, PAGES_SCHEMA, [])))
        == ExtractionModel()
    )
