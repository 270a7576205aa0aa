import gzip
import hashlib
from collections import Counter
from functools import partial

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from termgrid.llm import queries, warc, warc_chains
from termgrid.llm.warc_format import encode_record
from tests.builders import read_rows
from tests.llm.samples import (
    generate_text,
    run_concurrently,
    table,
    with_conflicting_columns,
)

# Synthetic test data: a well-formed record to embed in payloads, and a fake header whose length points far ahead.
FORGED_RECORD = encode_record(
    {"WARC-Type": "response", warc.PAGE_ID_FIELD: 666}, b"forged", None
)
FAKE_RECORD_HEADER = "WARC/1.1\r\nContent-Length: 2000\r\n\r\n"
PAGES = [
    *((n, f"https://a.example/{n}", "é" * 500) for n in (3, 9, 5)),
    *((n, "https://a.example/short", "x" * 999) for n in (10, 11)),
    (12, None, None),
    (13, "https://a.example/\r\nPage-ID: 666", ""),
    (14, "https://a.example/nested", FORGED_RECORD.decode() * 40),
    (
        15,
        "https://a.example/false",
        FAKE_RECORD_HEADER + "\r\n" * 1500 + FORGED_RECORD.decode()[:-4],
    ),
    (16, f"https://a.example/{'long' * 3000}", generate_text(1, 30_000)),
    (None, "https://a.example/no-id", "é" * 500),
    (9, "https://a.example/9", "é" * 500),
]


def expected_index(pages):
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = max(
            other_id
            for other_id, _, other_html in pages
            if other_html == html and other_id is not None
        )
        is_revisit = len(payload) >= 1000 and page_id not in (None, original_id)
        type_fields = ("revisit", original_id) if is_revisit else ("response", None)
        rows.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_fields)
        )
    return Counter(rows)


def make_third_party_records(gzip_level):
    """Return payloads and records that mimic another tool's output, including nested gzipped and plain archives."""
    nested_gzip = gzip.compress(FORGED_RECORD, mtime=0)
    blocks = [
        b"software: test",
        nested_gzip * 9,
        FORGED_RECORD * 9,
        b"",
        bytes(range(256)) * 3,
    ] * 4
    return blocks, [
        encode_record({"WARC-Type": "resource"}, block, gzip_level) for block in blocks
    ]


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory, tiny_dir):
    root = tmp_path_factory.mktemp("web archives")
    (root / "foreign").mkdir()
    for name, gzip_level in (("a.warc", None), ("a.warc.gz", 0)):
        archive_bytes = b"".join(make_third_party_records(gzip_level)[1])
        (root / "foreign" / name).write_bytes(archive_bytes)
        (root / "foreign" / f"cut-{name}").write_bytes(archive_bytes[:-300])
    (root / "foreign" / "empty.warc").touch()
    (root / "foreign" / "other.warc").write_bytes(b"no archive " + FORGED_RECORD)

    def round_trip(name, pages, gzip_level):
        pages_df = with_conflicting_columns(
            table(spark, "pages", pages), "payload digest original record_type"
        )
        n_written = warc.write_archives(pages_df, f"{root}/{name}", gzip_level)
        return (
            n_written,
            warc.index_archived_pages(
                warc.read_archives(spark, f"{root}/{name}", split_bytes=700)
            ).collect(),
        )

    return root, run_concurrently(
        plain=partial(round_trip, "plain", PAGES, None),
        compressed=partial(round_trip, "compressed", PAGES, 6),
        empty=partial(round_trip, "empty", [], 6),
        foreign=lambda: warc.read_archives(
            spark, f"{root}/foreign", split_bytes=257
        ).collect(),
        sample=lambda: queries.archived_pages(spark, tiny_dir).collect(),
    )


@pytest.mark.parametrize(
    ("name", "pages"), [("plain", PAGES), ("compressed", PAGES), ("empty", [])]
)
def test_round_trip_preserves_pages_and_ignores_magic_bytes_in_payloads(
    runs, name, pages
):
    n_written, index = runs[1][name].result()
    assert (n_written, Counter(row[:5] for row in index)) == (
        len(pages),
        expected_index(pages),
    )


def test_sample_data_round_trips(runs, tiny_dir):
    pages = [tuple(row.values()) for row in read_rows(tiny_dir, "pages")]
    assert Counter(row[:5] for row in runs[1]["sample"].result()) == expected_index(
        pages
    )


def test_archives_can_be_read_sequentially_by_other_tools(runs):
    type_counts = Counter()
    for path in (runs[0] / "compressed").glob("*.warc.gz"):
        with gzip.open(path) as archive:
            while archive.readline() == b"WARC/1.1\r\n":
                fields = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(archive.readline, b"\r\n")
                )
                assert archive.read(int(fields["Content-Length"])).startswith(
                    b"HTTP/1.1 200"
                )
                assert archive.read(4) == b"\r\n\r\n"
                type_counts[fields["WARC-Type"]] += 1
    assert type_counts == {"response": len(PAGES) - 2, "revisit": 2}


@pytest.mark.parametrize(("name", "gzip_level"), [("a.warc", None), ("a.warc.gz", 0)])
def test_reads_nested_archives_as_payloads_and_reports_truncation(
    runs, name, gzip_level
):
    def get_records(file_name):
        rows = sorted(
            (
                row
                for row in runs[1]["foreign"].result()
                if row.file.endswith(f"/{file_name}")
            )
        )
        return [(row.record_type, row.length, row.payload) for row in rows]

    expected = [
        ("resource", len(encoded), block)
        for block, encoded in zip(*make_third_party_records(gzip_level))
    ]
    assert get_records(name) == expected
    assert get_records(f"cut-{name}") == [
        *expected[:-1],
        ("unreadable", expected[-1][1] - 300, None),
    ]
    assert (get_records("empty.warc"), get_records("other.warc")) == (
        [],
        [("unreadable", len(FORGED_RECORD) + 11, None)],
    )


@given(st.dictionaries(st.integers(0, 60), st.integers(1, 5)), st.integers(0, 60))
def test_pointer_jumping_matches_sequential_traversal(lengths, entry_offset):
    def walk(offset):
        return (
            [offset, *walk(offset + lengths[offset])] if offset in lengths else [offset]
        )

    offsets = np.array(sorted(lengths), np.int64)
    successors = np.array([offset + lengths[offset] for offset in offsets], np.int64)
    assert warc_chains.find_chain_exits(offsets, successors).tolist() == [
        walk(offset)[-1] for offset in offsets
    ]
    assert (
        offsets[warc_chains.reachable_mask(offsets, successors, entry_offset)].tolist()
        == walk(entry_offset)[:-1]
    )


def test_indexing_corrupt_archive_raises_unless_skip_damage_is_set(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        b"".join(make_third_party_records(None)[1])[:-300]
    )
    records = warc.read_archives(spark, str(tmp_path))
    with pytest.raises(Exception, match="cut.warc is unreadable from byte"):
        warc.index_archived_pages(records)
    assert warc.index_archived_pages(records, skip_damage=True).collect() == []
