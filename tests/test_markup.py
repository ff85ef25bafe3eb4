"""Compare the HTML scanner with a tree-based parser. All markup is synthetic, much of it deliberately malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartlake.sources.markup import Page
from tests.support import brute_force
from tests.support.made_up import ALBUM_CELLS, CHART_CELLS

HTML_FRAGMENTS = [
    *(
        "<table>",
        '<table class="albumlist">',
        "<TABLE Class='a\talbumlist'>",
        '<table class="albumlist-nav">',
    ),
    *(
        "<table class=chartlist>",
        "</table>",
        "<tr>",
        '<tr class="pos">',
        "<tr/>",
        "</tr>",
        "</TR >",
        "<th>",
        "</th>",
    ),
    *(
        "<td>",
        '<td class="pos">',
        '<td class="pos">1</td>',
        '<td class="aat nam">A &amp;amp; B</td>',
        '<td class="">',
    ),
    *(
        '<td class="POS">',
        "<td class>",
        '<td class="att"/>',
        "<td class=att/>",
        '<td title="a > b" class = "ayr">',
    ),
    *(
        '<td data-class="pos" class="&#97;ch">',
        '<td class="x" class="sta">',
        "<td\nclass='des'\n>",
        "</td>",
        "</td>",
    ),
    *(
        "<b>",
        "</b>",
        "<div>",
        "</div>",
        "<br>",
        "<br/>",
        "</br>",
        "<span/>",
        "</span>",
        '<a title="</td>">',
        "</a>",
    ),
    *(
        "<!-- <td> -->",
        "<!DOCTYPE html>",
        "<?x y?>",
        "<script>a<b '</td>'</script>",
        "<STYLE>td{}</style >",
    ),
    *(
        "text",
        " ",
        "\n",
        "&nbsp;",
        "&eacute;",
        "&#x2003;",
        "&lt;td&gt;",
        "R&B",
        "&am",
        "p;",
        " 1 < 2 ",
        "🎻",
    ),
]


def parse_cells(html: str | None) -> list[tuple]:
    page = Page(html)
    return list(zip(page.cell_classes, map(page.text, page.cells)))


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join),
    st.sampled_from(["", "albumlist", "chartlist"]),
)
def test_scanner_matches_reference_parser(markup, outer_table_class):
    html = (
        f'<table class="{outer_table_class}"><tr></tr><tr>{markup}'
        if outer_table_class
        else markup
    )
    page = Page(html)
    assert list(page.records("albumlist", ALBUM_CELLS, first_table_only=False))[
        1:
    ] == brute_force.album_rows(html)
    assert list(page.records("chartlist", CHART_CELLS, first_table_only=True))[
        1:
    ] == brute_force.chart_rows(html)
    assert page.table_cells() == brute_force.table_cells(html)


@pytest.mark.parametrize(
    ("html", "cells"),
    [
        (None, []),
        ("<td>&nbsp;<b>R</b>&amp;B&#10;</td>", [(None, "R&B")]),
        ("<td class=a>1<td class=b>2", [("a", "12"), ("b", "2")]),
        ("<b><td>in</b>out", [(None, "in")]),
        ("<td>a</i>b</td>", [(None, "ab")]),
        ('<td>kept<a href="cut off', [(None, "kept")]),
        ("<td>kept<!-- <td>never closed", [(None, "kept")]),
        ("<td>kept<script><td>never closed", [(None, "kept")]),
        (f"<td>&#{'9' * 5000};</td>", [(None, "\N{REPLACEMENT CHARACTER}")]),
    ],
    ids=range(9),
)
def test_parses_malformed_html(html, cells):
    assert parse_cells(html) == cells


@pytest.mark.parametrize(
    "piece", ["<a ", '<a b="', "<!--", "<script ", "<", "<p></i>", '<td class="a">']
)
def test_parses_pathological_input_in_linear_time(piece):
    start_time = time.perf_counter()
    Page(piece * 100_000)
    assert time.perf_counter() - start_time < 5
