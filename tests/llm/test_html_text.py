"""Tests for main-text extraction on synthetic HTML pages with various layouts."""

import html
import random
import re

import pytest

from graphkiln.llm import queries
from graphkiln.llm.html_text import extract_main_text, main_text
from tests.llm.support import index_by_first_column, generate_text, read_sample_rows
from tests.support import collect_rows

BLOCKS = [
    "A short title",
    generate_text(1, 60),
    "Yes.",
    generate_text(2, 90),
    generate_text(3, 40),
]
PARAGRAPHS_HTML = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>{PARAGRAPHS_HTML}"
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(10 + i, 3)}</a>' for i in range(8))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>reader</b><p>{generate_text(20 + i, 120)}</p></div>" for i in range(6)
)
BOILERPLATE_TEXT = generate_text(30, 25)

PAGE_LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside>{BOILERPLATE_TEXT}</aside></main><footer>{BOILERPLATE_TEXT}</footer>",
    "named": f'<div id="cookieNotice">{BOILERPLATE_TEXT}</div><div class="page has-sidebar"><div class="post">{ARTICLE_HTML}</div>'
    f'<div class="sidebar">{BOILERPLATE_TEXT}</div></div><div id="comments">{COMMENTS_HTML}</div>',
    "unnamed": f"<div>{LINKS_HTML}</div><div>{BOILERPLATE_TEXT}</div><div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}{BOILERPLATE_TEXT}</div></div><p>{BOILERPLATE_TEXT}",
    "title apart": f"<div>{LINKS_HTML}</div><div><h1>{BLOCKS[0]}</h1><div>{PARAGRAPHS_HTML}</div></div><div>{BOILERPLATE_TEXT}</div>",
    "title in header": f"<article><header><h1>{BLOCKS[0]}</h1></header><section>{PARAGRAPHS_HTML}</section></article>",
    "table": f"<table><tr><td colspan=2>{BOILERPLATE_TEXT}<tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>{BOILERPLATE_TEXT}</table>",
    "one form": f'<form action="/"><nav>{LINKS_HTML}</nav><div>{ARTICLE_HTML}</div><input name="q"><button>Go</button></form>',
    "flat": f"<nav>{LINKS_HTML}</nav>{ARTICLE_HTML}<footer>{BOILERPLATE_TEXT}</footer>",
    "comments as articles": f'<article>{ARTICLE_HTML}</article><section class="comments"><article>{COMMENTS_HTML}</article></section>',
    "unnamed comments": f"<article>{ARTICLE_HTML}</article><section>{COMMENTS_HTML}</section>",
    "unnamed thread": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>6 replies</h3>{COMMENTS_HTML}</div></div>",
    "named title": f'<div class="header"><h1>Site</h1></div><div class="post"><div class="post-header"><h1>{BLOCKS[0]}'
    f"</h1></div><div>{PARAGRAPHS_HTML}</div></div>",
    "furniture inside": f'<article>{ARTICLE_HTML}<div class="ad-slot">{BOILERPLATE_TEXT}</div>{LINKS_HTML}<form>{BOILERPLATE_TEXT}</form>'
    f'<p hidden>{BOILERPLATE_TEXT}</p><div style="display: none"><p>{BOILERPLATE_TEXT}</div><div role="alert">{BOILERPLATE_TEXT}</div></article>',
}


@pytest.mark.parametrize("design", PAGE_LAYOUTS)
def test_extracts_article_from_each_layout(design):
    head = '<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>x="</p><p>no"</script></head>'
    assert (
        main_text(f"{head}<body>{PAGE_LAYOUTS[design]}</body></html>").split("\n")
        == BLOCKS
    )


def test_merges_article_split_across_text_dense_containers():
    first, second = (
        [generate_text(seed, 70) for seed in seeds] for seeds in ((1, 2, 3), (4, 5, 6))
    )
    parts = [
        "<div><div>" + "".join(f"<p>{block}" for block in part) + "</div></div>"
        for part in (first, second)
    ]
    assert (
        main_text(
            f"<div>{LINKS_HTML}</div>{parts[0]}<div>{BOILERPLATE_TEXT}</div>{parts[1]}"
        ).split("\n")
        == first + second
    )


def render_paragraphs(blocks) -> str:
    return "".join(f"<p>{block}</p>" for block in blocks)


def test_keeps_long_article_after_titled_teaser():
    paragraphs = [generate_text(seed) for seed in range(10)]
    teaser = f"<article><h1>Teaser</h1><p>{BOILERPLATE_TEXT}</p></article>"
    assert (
        main_text(
            f"<nav>{LINKS_HTML}</nav>{teaser}<div>{render_paragraphs(paragraphs)}</div>"
        ).split("\n")[-10:]
        == paragraphs
    )


def test_merges_multiple_titled_article_elements():
    parts = [
        [f"Part {part}", *(generate_text(10 * part + i) for i in range(size))]
        for part, size in enumerate((4, 5, 4))
    ]
    page = "".join(
        f"<article><h1>{title}</h1>{render_paragraphs(blocks)}</article>"
        for title, *blocks in parts
    )
    assert main_text(f"<nav>{LINKS_HTML}</nav>{page}").split("\n") == sum(parts, [])


@pytest.mark.parametrize(
    "blocks",
    [["Yes."], [generate_text(seed) for seed in range(30)]],
    ids=["short", "long"],
)
def test_excludes_comment_thread_without_class_or_id(blocks):
    page = f"<nav>{LINKS_HTML}</nav><article><h1>Title</h1>{render_paragraphs(blocks)}</article><section>{COMMENTS_HTML}</section>"
    assert main_text(page).split("\n") == ["Title", *blocks]


@pytest.mark.parametrize("title", [["Title"], []], ids=["titled", "untitled"])
@pytest.mark.parametrize(
    "section", ["<section>{}</section>", "<div><div>{}</div></div>"]
)
def test_keeps_all_sections_of_uneven_length(section, title):
    parts = [
        [generate_text(10 * part + i) for i in range(size)]
        for part, size in enumerate((10, 4, 4, 4, 1))
    ]
    article = "".join(
        [
            *(f"<h1>{line}</h1>" for line in title),
            *(section.format(render_paragraphs(part)) for part in parts),
        ]
    )
    assert main_text(
        f"<div>{LINKS_HTML}</div><div>{article}</div><div>{BOILERPLATE_TEXT}</div>"
    ).split("\n") == sum(parts, title)


def test_sections_after_long_introduction_are_not_classified_as_comments():
    sections = "".join(
        f"<div><h2>Part {seed}</h2><p>{generate_text(seed, 150)}</p></div>"
        for seed in range(4)
    )
    text = main_text(
        f"<div>{LINKS_HTML}</div><div><div><h1>Title</h1><p>{generate_text(9)}</p></div><div>{sections}</div></div>"
    )
    assert text.split("\n") == [
        "Title",
        generate_text(9),
        *(x for i in range(4) for x in (f"Part {i}", generate_text(i, 150))),
    ]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p> a \n\t b&nbsp;&amp;amp; &#233;&#x1F33F; &lt;i&gt; </p><p>  </p>",
            "a b &amp; é\U0001f33f <i>",
        ),
        (
            "<p>un<b>break</b>able <a href=x>link</a><br>next<P>last",
            "unbreakable link\nnext\nlast",
        ),
        ('<p title="a > b">1 < 2<!-- <p>no --> ok</i></div>', "1 < 2 ok"),
        ("<p>same<p>same", "same\nsame"),
        ("<ul><li>one<li>two</ul><p>cut <a href=", "one\ntwo\ncut"),
        ("<p>a<svg><text>no</text><path/></svg>b<script>never closed", "ab"),
        ("<p>&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", "\ufffdA"),
    ],
)
def test_strips_tags_decodes_entities_and_normalizes_whitespace(markup, text):
    assert main_text(f"<article>{markup}") == text


def test_malformed_markup_never_raises():
    rng = random.Random(7)
    fragments = [
        "<",
        ">",
        "</",
        "<!--",
        "<![",
        '"',
        "=",
        "&#",
        "word ",
        "<p hidden>",
        "<a href=x>",
        "</a>",
        "<br/>",
    ]
    fragments += [
        f"<{slash}{tag}>"
        for slash in ("", "/")
        for tag in "p div li h1 article main nav svg select td".split()
    ]
    for _ in range(3000):
        assert isinstance(
            main_text("".join(rng.choices(fragments, k=rng.randrange(40)))), str
        )


def test_handles_nulls_long_and_nested_pages_duplicates_column_collisions_and_empty_input(
    spark,
):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS_HTML}</nav>", ""),
        ("bare é", "bare é"),
        ("bare é", "bare é"),
    ]
    cases += [
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>word" * 50_000, "\n".join(["word"] * 50_000)),
    ]
    schema = "url string, html string, TEXT int, n_chars string"
    pages_df = spark.createDataFrame(
        [(None, page, 1, "old") for page, _ in cases], schema
    )
    assert collect_rows(extract_main_text(pages_df).drop("html")) == [
        (None, text, len(text)) for _, text in cases
    ]
    assert collect_rows(extract_main_text(pages_df.limit(0))) == []


def test_extracts_article_text_from_sample_data(spark, sample_dir):
    rows_by_id = index_by_first_column(queries.main_texts(spark, sample_dir))
    for page in read_sample_rows(sample_dir, "pages"):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                [" ".join(html.unescape(fragment).split()) for fragment in fragments],
            )
        )
        assert rows_by_id[page["page_id"]] == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )
