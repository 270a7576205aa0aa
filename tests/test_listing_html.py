"""Unit tests for the HTML table parser. The markup is synthetic, and much of it is intentionally malformed."""

import html

import pytest
from hypothesis import given
from hypothesis import strategies as st

from termgrid.functions.text import WHITE_SPACE
from termgrid.sources.listing_html import NO_LISTING, split_page
from tests.builders import page, section_html

TABLE_OPEN_TAG = "<table class=datadisplaytable>"


def summarize_sections(source: str) -> list[tuple]:
    return [
        (section["header"], section.get("detail"), section["notes"])
        for section in split_page(source)
    ]


@pytest.mark.parametrize(
    "source",
    [
        None,
        "",
        "<p>Try later",
        "<table class=datadisplaytable2><tr><th>A",
        "<table title='class=datadisplaytable'><tr><th>A",
        f"<!-- {TABLE_OPEN_TAG} -->",
        f"<script>write('{TABLE_OPEN_TAG}')</script>",
        '<table class="datadisplaytable"',
    ],
)
def test_page_without_listing_returns_sentinel(source):
    assert [section["pos"] for section in split_page(source)] == [NO_LISTING]


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("", []),
        ("<tr><td>before<tr><th>A<tr><td>b<tr><td>c<td>d", [("A", "b", ["cd"])]),
        (
            "<TR><TH>A</TH><TH>second</TH></TR><TR><TH>B",
            [("A", None, []), ("B", None, [])],
        ),
        ("<th>A</tr><td>b", [("A", "b", [])]),
        ("<thead><tr><th>A</thead><tbody><td>b</tbody><td>c", [("A", "b", ["c"])]),
        ("<tr><th>A</td>B</th><tr>", [("AB", "", [])]),
        (
            "<tr><th>A<!-- <tr><th>x -->&amp;&eacute;&nbsp;<tr><td>1 < 2\r\n3",
            [("A&é", "1 < 2\n3", [])],
        ),
        ('<tr><th><a title="a>b">A</a><tr><td>cut <a href="of', [("A", "cut", [])]),
        ("<tr><th>A<tr>stray<td>b</td>text</tr>", [("A", "b", [])]),
        ("<tr><th>A<tr><td>b<table><tr><td>d</td>c</table>", [("A", "bcd", ["d"])]),
        (
            "<tr><th>A<tr><td><table><tr><th>B</table>",
            [("A", None, []), ("B", None, []), ("B", None, [])],
        ),
        (f"<tr><th>A</table>{TABLE_OPEN_TAG}<tr><th>B", [("A", None, [])]),
        ("<tr><th>A</tr><table><tr><th>B", [("A", None, [])]),
    ],
)
def test_table_structure(markup, expected):
    assert summarize_sections(TABLE_OPEN_TAG + markup) == expected


def test_extracts_only_data_cells_of_captioned_tables_in_detail_row():
    nested = "<table class='x bordertable'><caption> Seats <tr><td>label<td class='dbdefault y'> 7 </table>"
    uncaptioned = "<table class=bordertable><tr><td class=dbdefault>1</table>"
    (section,) = split_page(
        f"{TABLE_OPEN_TAG}<tr><th>A<tr><td>{uncaptioned}{nested}<tr><td>{nested}"
    )
    assert section["captioned"] == [{"caption": "Seats", "cells": ["7"]}]


@given(st.text(st.characters(exclude_characters="\r\0", exclude_categories=["Cs"])))
def test_escaped_text_round_trips(text):
    assert summarize_sections(f"{TABLE_OPEN_TAG}<tr><th>{html.escape(text)}") == [
        (text.strip(WHITE_SPACE), None, [])
    ]


@given(
    st.lists(
        st.sampled_from(
            [
                TABLE_OPEN_TAG,
                *'</table> <tr> </tr> <td> <th> </th> <caption> </tbody> < x "'.split(),
            ]
        )
    )
)
def test_malformed_html_parses_without_error(fragments):
    positions = [section["pos"] for section in split_page("".join(fragments))]
    assert positions in ([NO_LISTING], list(range(len(positions))))


def test_truncated_page_preserves_earlier_sections():
    source = page(1, section_html(), section_html("Second - 2 - CSCI 2000U - 002"))[
        "html"
    ]
    all_sections = split_page(source)
    for length in range(source.index("Second"), len(source)):
        assert split_page(source[:length])[0] == all_sections[0]
