"""Tests for main-text extraction on pages not seen in training. The inline pages are synthetic."""

import html
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_count

from chartlake.llm.html_blocks import extract_text_blocks
from chartlake.llm.html_extraction import fit_block_tree
from chartlake.llm.jobs import page_texts
from chartlake.llm.page_layouts import generate_synthetic_pages
from chartlake.runtime import create_small_table
from tests.llm.made_up import generate_prose, with_conflicting_columns
from tests.support.compare import assert_same_rows, load

FIRST, SECOND, ASIDE = (
    " ".join(generate_prose(seed, 70).split()) + "." for seed in range(3)
)
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href='/a>b'>About us</a></ul>"
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}<p>Short.</p><p>{SECOND}</p>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}"
    f"<section id=comments><article><p>{ASIDE}</p></article></section></article></main>"
    f"<aside><article>{ASIDE}</article></aside><footer>{ASIDE}</footer>",
    "classes": f'<body class="sidebar-left"><div class="cookieNotice">{ASIDE}</div><div class="page has-sidebar">'
    f'<div class="entry-content">{ARTICLE_HTML}<div class="ad-slot">{ASIDE}</div><form><p>Sign up now.</p></form></div>'
    f'<div id="sidebar">{ASIDE}</div><div>{ASIDE}</div></div>',
    "plain": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>© Site <a href=/>Terms</a></div>",
    "in a form": f'<form><nav>{MENU_HTML}</nav><div id="content">{ARTICLE_HTML}<p hidden>{ASIDE}</p></div></form>',
    "own header": f"<article>{ARTICLE_HTML.replace('<h1>', '<header><h1>').replace('</h1>', '</h1></header>')}</article>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_synthetic_pages(spark))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a<b>b</b> <i>c</i><br>d\n\te</p><p> </p>f", ["ab c d e", "f"]),
        ("&lt;p&gt; &amp;amp; &#x1F3BB;&nbsp;&eacute; 1 < 2", ["<p> &amp; 🎻 é 1 < 2"]),
        (
            '<SCRIPT>t="</p>"</script ><style>p{}</style><!-- <p>no</p> --><title>no</title>yes',
            ["yes"],
        ),
        ("<p title='a>b'>a</span></div>b<svg/><p>c<!-- cut off", ["a", "b", "c"]),
        ("a<p class='cut off", ["a"]),
        ("&#" + "9" * 5000, ["�"]),
    ],
    ids=[
        "inline",
        "references",
        "textless",
        "stray tags",
        "cut off",
        "overlong reference",
    ],
)
def test_extracts_text_blocks(page, texts):
    assert [block.text for block in extract_text_blocks(page)] == texts


@pytest.mark.parametrize(
    ("attributes", "hidden"),
    [
        ("HIDDEN", True),
        ('title="a" hidden="" lang=en', True),
        ("style='display: none'", True),
        ('title="a hidden b=c"', False),
        ("data-hidden hiddenly", False),
        pytest.param(f'title="{" hidden" * 200_000} "', False, id="endless value"),
    ],
)
def test_hidden_elements_are_marked_as_boilerplate(attributes, hidden):
    assert [
        block.context.in_furniture
        for block in extract_text_blocks(f"<p {attributes}>text")
    ] == [hidden]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(tree, layout):
    assert tree.main_texts([LAYOUTS[layout]]) == [
        "\n\n".join(["A title", FIRST, "Short.", SECOND])
    ]


def test_word_level_accuracy_on_held_out_layouts(spark, tree):
    def count_occurrences(column: str, word: str):
        return F.sum(regexp_count(column, lit(word)))

    totals = (
        count_occurrences("main_text", "story"),
        count_occurrences("text", "story"),
        count_occurrences("text", "other"),
    )
    expected, true_positives, false_positives = (
        tree.extract(generate_synthetic_pages(spark, seed=1)).agg(*totals).first()
    )
    assert true_positives >= 0.99 * expected and false_positives <= 0.01 * expected


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*?)(?:</article>|$)", page, re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = [
        (page.page_id, page.url, extract_article(page.html))
        for page in load(sample_dir, "pages")
    ]
    assert_same_rows(
        page_texts(spark, sample_dir), [(*row, len(row[2])) for row in expected]
    )


def test_handles_empty_duplicate_large_and_malformed_pages(spark, tree):
    expected = [
        *[
            (page, "")
            for page in (
                None,
                "",
                "",
                f"<nav>{MENU_HTML}</nav><footer>{ASIDE}</footer>",
                "<a " * 200_000,
            )
        ],
        ("<article>" + f"<p>{FIRST}" * 10_000, "\n\n".join([FIRST] * 10_000)),
        ("<article>" + "<div>" * 100_000 + FIRST + "</li>" * 100_000, FIRST),
    ]
    pages = with_conflicting_columns(
        create_small_table(spark, [row[:1] for row in expected], "html string"), "text"
    )
    assert_same_rows(tree.extract(pages), expected)


def test_tree_trained_without_labelled_blocks_keeps_all_text(spark):
    unlabelled = create_small_table(
        spark, [(None, ""), ("<p>a</p>", None)], "html string, main_text string"
    )
    assert fit_block_tree(unlabelled).main_texts([MENU_HTML]) == ["Home\n\nAbout us"]
