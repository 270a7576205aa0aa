"""Parse the HTML table structure of listing pages, the only ingestion step Spark's built-ins cannot handle.

Spark's XML functions require well-formed input, but listings omit end tags and may be truncated. This parser applies
the HTML5 table rules and only extracts text, which Spark expressions then interpret (see `operators.listings`).
"""

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

from termgrid.functions.text import WHITE_SPACE

# CSS classes for the sections table, the tables nested in a section, and their data cells.
LISTING_CLASS = "datadisplaytable"
NESTED_CLASS = "bordertable"
DATA_CLASS = "dbdefault"

# Sentinel `pos` for the placeholder row returned when a page has no listing.
NO_LISTING = -1

SECTION_TYPE = pa.struct(
    {
        "pos": pa.int32(),
        "header": pa.string(),
        "detail": pa.string(),
        "notes": pa.list_(pa.string()),
        "captioned": pa.list_(
            pa.struct({"caption": pa.string(), "cells": pa.list_(pa.string())})
        ),
    }
)
_SECTIONS_PER_BATCH = 2_000

# Expected parent tag of each table element. Row groups only matter because they close the open row.
_PARENTS = {"tr": "table", "caption": "table", "td": "tr", "th": "tr"}
_ROW_GROUPS = ("thead", "tbody", "tfoot", "colgroup", "col")
_RAW_TEXT = ("script", "style", "textarea", "title")

_MARKUP = re.compile(
    "(<(?:/[a-z]++>|"
    + "".join(rf"{tag}(?=[\s/>])[^>]*>.*?(?=</{tag}[\s/>]|\Z)|" for tag in _RAW_TEXT)
    + r"""/?[a-z][^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)?+[^>=]*+)*+>?"""
    + r"|!--(?:-?>|.*?(?:--!?>|\Z))"
    + r"|(?:[!?]|/(?!\Z))[^>]*+>?))",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_TAG_NAME = re.compile(
    rf"<(/?)({'|'.join(['table', *_PARENTS, *_ROW_GROUPS, *_RAW_TEXT])})(?=[\s/>])",
    re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")


@dataclass(slots=True)
class _Element:
    """A table element spanning the page's `texts[start:stop]`. `stop` is None if the element is never closed."""

    tag: str
    classes: list[str]
    start: int
    stop: int | None = None


def _parse_tag(markup: str) -> tuple[str, bool, list[str]] | None:
    """Return `(tag, is_end, classes)`, or None if the markup is truncated or irrelevant to table parsing."""
    tag_match = _TAG_NAME.match(markup)
    if not tag_match or ">" not in markup:
        return None
    attributes = _ATTRIBUTE.findall(markup, tag_match.end())
    classes = next(
        (
            "".join(value).split()
            for name, *value in attributes
            if name.lower() == "class"
        ),
        [],
    )
    return tag_match[2].lower(), bool(tag_match[1]), classes


class _Page:
    """A parsed page: its text nodes and its table elements, indexed by tag in document order."""

    def __init__(self, source: str):
        tokens = _MARKUP.split(
            source.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
        )
        self.texts = texts = [
            html.unescape(text) if "&" in text else text for text in tokens[::2]
        ]
        self.root = _Element("html", [], 0)
        self._elements: dict[str, list[_Element]] = defaultdict(list)
        self._open = stack = [self.root]
        markup_tokens = tokens[1::2]
        parsed_tags = {markup: _parse_tag(markup) for markup in set(markup_tokens)}
        for text_index, parsed_tag in enumerate(
            map(parsed_tags.get, markup_tokens), start=1
        ):
            if parsed_tag:
                tag, is_end, classes = parsed_tag
                if is_end and stack[-1].tag == tag:
                    stack.pop().stop = text_index
                elif is_end:
                    self._end(tag, text_index)
                elif tag in _RAW_TEXT:
                    texts[text_index] = markup_tokens[text_index - 1].partition(">")[2]
                elif stack[-1].tag == _PARENTS.get(tag) or self._make_room(
                    tag, text_index
                ):
                    stack.append(_Element(tag, classes, text_index))
                    self._elements[tag].append(stack[-1])
            if (
                texts[text_index]
                and stack[-1].tag in ("tr", "table")
                and texts[text_index].strip(" \t\n\f")
            ):
                self._move_before_table(text_index)
        self._starts = {
            tag: [element.start for element in elements]
            for tag, elements in self._elements.items()
        }

    def _make_room(self, tag: str, text_index: int) -> bool:
        """Close elements that cannot contain `tag` and insert any implied `tr`. Return whether `tag` opens an element."""
        if tag == "table":
            if self._open[-1].tag in ("tr", "table"):
                self._end("table", text_index)
            return True
        if self._open[-1] is self.root:
            return False
        parent = _PARENTS.get(tag, "table")
        while self._open[-1].tag not in (parent, "table"):
            self._open.pop().stop = text_index
        if self._open[-1].tag != parent:
            self._open.append(_Element(parent, [], text_index))
            self._elements[parent].append(self._open[-1])
        return tag in _PARENTS

    def _end(self, tag: str, text_index: int) -> None:
        """Close the innermost table's open `tag` and its descendants. Unmatched end tags are ignored."""
        if tag in _ROW_GROUPS:
            self._make_room(tag, text_index)
        nearest = next(
            (
                element
                for element in reversed(self._open)
                if element.tag in (tag, "table")
            ),
            self.root,
        )
        while nearest.tag == tag and nearest.stop is None:
            self._open.pop().stop = text_index

    def _move_before_table(self, text_index: int) -> None:
        """Move text found outside a table's cells to just before the table (HTML5 foster parenting)."""
        table = next(
            element for element in reversed(self._open) if element.tag == "table"
        )
        self.texts[table.start - 1] += self.texts[text_index]
        self.texts[text_index] = ""

    def text(self, element: _Element) -> str:
        return "".join(self.texts[element.start : element.stop]).strip(WHITE_SPACE)

    def find(
        self, ancestor: _Element, tag: str, css_class: str | None = None
    ) -> list[_Element]:
        """Return the descendants of `ancestor` matching `tag` and any `css_class`. `tag` must differ from `ancestor.tag`."""
        starts = self._starts.get(tag, [])
        first = bisect_left(starts, ancestor.start)
        last = bisect_left(starts, ancestor.stop or len(self.texts))
        descendants = self._elements[tag][first:last]
        return (
            [element for element in descendants if css_class in element.classes]
            if css_class
            else descendants
        )


def split_page(source: str | None) -> list[dict]:
    """Split a page into sections. A row with a `th` starts a section; the next row is its detail, the rest are notes."""
    page = _Page(source or "")
    listings = page.find(page.root, "table", LISTING_CLASS)
    if not listings:
        return [{"pos": NO_LISTING, "notes": [], "captioned": []}]
    sections = []
    for row in page.find(listings[0], "tr"):
        if headers := page.find(row, "th"):
            sections.append(
                {
                    "pos": len(sections),
                    "header": page.text(headers[0]),
                    "notes": [],
                    "captioned": [],
                }
            )
        elif sections and "detail" in sections[-1]:
            sections[-1]["notes"].append(page.text(row))
        elif sections:
            sections[-1]["detail"] = page.text(row)
            sections[-1]["captioned"] = [
                {
                    "caption": page.text(captions[0]),
                    "cells": list(map(page.text, page.find(table, "td", DATA_CLASS))),
                }
                for table in page.find(row, "table", NESTED_CLASS)
                if (captions := page.find(table, "caption"))
            ]
    return sections


def split_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each distinct page's `html` into one row per `section`, keeping its other columns. For `mapInArrow`."""
    seen_page_ids = set()
    for batch in batches:
        page_indices, sections = [], []
        for index, (page_id, source) in enumerate(
            zip(batch.column("page_id").to_pylist(), batch.column("html"))
        ):
            page_sections = (
                [] if page_id in seen_page_ids else split_page(source.as_py())
            )
            seen_page_ids.add(page_id)
            sections += page_sections
            page_indices += [index] * len(page_sections)
            if len(sections) >= _SECTIONS_PER_BATCH or index == batch.num_rows - 1:
                page_metadata = batch.drop_columns("html").take(
                    pa.array(page_indices, pa.int32())
                )
                yield page_metadata.append_column(
                    "section", pa.array(sections, SECTION_TYPE)
                )
                page_indices, sections = [], []
