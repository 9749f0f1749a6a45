"""Tests for main text extraction on synthetic web pages."""

from math import e, log

import pytest
from hypothesis import given
from hypothesis import strategies as st

from slotsync.llm.html_text import composite_density, extract_main_text, with_main_text
from tests.llm.corpora import make_corpus, random_text
from tests.llm.pages import STYLES, random_page
from tests.rows import values

BLOCKS = [
    "A title",
    random_text(1, 80),
    "Short.",
    "A heading",
    random_text(2, 60),
    random_text(3, 50),
    "End.",
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
ARTICLE_START = f"<p>{BLOCKS[1]}<p><b>{BLOCKS[2]}"
ARTICLE_REST = (
    f"<h2>{BLOCKS[3]}</h2><p>{BLOCKS[4]}</p><ul><li>{BLOCKS[5]}<li>{BLOCKS[6]}</ul>"
)
LINKS = (
    "<ul>" + "".join(f"<li><a href=/{n}/>Section {n}</a>" for n in range(12)) + "</ul>"
)
ASIDE = random_text(4, 12)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav>
        <article><header>{TITLE}</header>{ARTICLE_START}{ARTICLE_REST}<footer>{ASIDE}</footer></article>
        <aside><p>{random_text(5, 900)}</aside>""",
    "named": f"""<div id=topMenu>{LINKS}</div><div class="page with-sidebar"><div>{TITLE}{ARTICLE_START}
        <div class='ad-slot'>{ASIDE}</div>{ARTICLE_REST}</div>
        <div class=comments><article><p>{random_text(5, 90)}</article></div></div>""",
    "anonymous": f"""<div>{LINKS}</div><div>{ASIDE}</div><div><div>{TITLE}<div>{ARTICLE_START}{LINKS}{ARTICLE_REST}
        </div></div><div>{LINKS}<p>{ASIDE}</div></div><div>{ASIDE}</div>""",
    "coded names": f"""<div class=c1><h1><a href=/>Site</a></h1>{ASIDE}</div><div class=c2>
        <div class=post-header>{TITLE}</div><div class=c3>{ARTICLE_START}{ARTICLE_REST}</div>
        <div class=c4><p>{random_text(6, 60)}<p>{random_text(7, 60)}</div></div>""",
    "sections": f"<div>{LINKS}</div><div><div>{TITLE}{ARTICLE_START}</div><div>{ARTICLE_REST}</div></div>{LINKS}",
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{ARTICLE_START}{ARTICLE_REST}<tr><td>{ASIDE}</table>",
    "site title": f"""<div><h1>Site</h1><p>{random_text(5, 20)}</div><div>{TITLE}{ARTICLE_START}{ARTICLE_REST}</div>
        <div><div>About</div><p>{ASIDE}</div>""",
    "site header": f"""<div><header><h1>Site</h1>{ASIDE}</header><nav>{LINKS}</nav>
        <div class="tag-social hasComments"><header>{TITLE}</header>{ARTICLE_START}{ARTICLE_REST}</div>
        <div class=comments><p>{random_text(5, 900)}</div></div>""",
    "one form": f"<form>{LINKS}<div>{TITLE}{ARTICLE_START}{ARTICLE_REST}<form><label>Search</form></div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = "<!DOCTYPE html><head><title>Tab</title><script>s = '<p>code</p>'</script>"
    assert extract_main_text(f"{head}<BODY>{LAYOUTS[layout]}").split("\n") == BLOCKS


@pytest.mark.parametrize(
    ("opening", "name", "length"),
    [
        (f"<div>{TITLE}", "more", 19),
        (f"<div><header>{TITLE}</header>", "more", 19),
        (TITLE, "body", 12),
    ],
    ids=["other class", "title in a header", "short tail"],
)
def test_article_split_across_two_containers_is_not_truncated(opening, name, length):
    paragraphs = [random_text(seed, 60) for seed in range(length)]
    start = "<p>".join(paragraphs[:10])
    tail = "<p>".join(paragraphs[10:])
    html = f"{LINKS}{opening}<div class=body><p>{start}</div><div class={name}><p>{tail}</div>"
    assert extract_main_text(html).split("\n") == [BLOCKS[0], *paragraphs]


@pytest.mark.parametrize("style", STYLES)
def test_random_pages_have_full_recall_and_few_false_positives(style):
    pages = [random_page(seed, style) for seed in range(200)]
    results = [(extract_main_text(html).split("\n"), blocks) for html, blocks in pages]
    assert all(set(expected) <= set(actual) for actual, expected in results)
    assert sum(actual == expected for actual, expected in results) >= 0.98 * len(pages)


@pytest.mark.parametrize(
    "html",
    [
        f"<div>{TITLE}<p>{random_text(5, 20)}</div><div><div>By someone</div>{ARTICLE_START}</div>",
        f"<div><h2>Title</h2>{ARTICLE_START}{ARTICLE_REST}</div><div><h1>About</h1><p>{random_text(5, 20)}</div>",
        f"""<div><h1>Site</h1><p>{random_text(5, 20)}</div><div>May 1<h2>Title</h2>{ARTICLE_START}</div>
            <div>About<p>{ASIDE}</div>""",
    ],
    ids=["signed body", "late title", "dated post"],
)
def test_article_is_not_misclassified_as_comment_or_notice(html):
    assert BLOCKS[1] in extract_main_text(html).split("\n")


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain < text", "plain < text"),
        ("<p> a\n\t&lt;b&gt;&nbsp;&amp;amp; &#x1F600;<i>c</i> </p>", "a <b> &amp; 😀c"),
        (
            "<p title='1 > 0'>one<br>two <a href=x>link</a><!-- <p>no --></p>",
            "one\ntwo link",
        ),
        (
            "<p>seen<span hidden>not</span><span style='display: none'>not</span> too",
            "seen too",
        ),
        ("<p>cut off<a href='", "cut off"),
        ("<p>kept</p><script>never closed<p>", "kept"),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_parses_html_leniently(html, text):
    assert extract_main_text(html) == text


def test_composite_density_matches_published_formula():
    base = log(200 / 160 * 40 + 0.25 * 200 + e)
    assert composite_density(200, 8, 40, 2, 0.25) == pytest.approx(
        25 * log(5 * 4, base)
    )
    assert composite_density(200, 8, 200, 8, 0.25) == 0


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a> </a> <li> <h1> <article> </div> <nav> < x".split()
        )
    )
)
def test_malformed_html_yields_trimmed_blocks(fragments):
    assert all(
        line == line.strip()
        for line in extract_main_text("".join(fragments)).split("\n")
    )


def test_with_main_text_handles_edge_cases_and_preserves_columns(spark):
    nested_html = "<div>" * 20_000 + "deep"
    long_html = "<article>" + "<p>word word" * 20_000
    pages_df = make_corpus(
        spark, zip([None, "", nested_html, nested_html, long_html]), "html string"
    )
    extracted_df = with_main_text(pages_df.selectExpr("*", "1 AS text"))
    assert extracted_df.columns == [*pages_df.columns, "text"]
    assert values(extracted_df, "text") == [
        "",
        "",
        "deep",
        "deep",
        "\n".join(["word word"] * 20_000),
    ]
    assert with_main_text(make_corpus(spark, [], "html string")).collect() == []
