from random import Random

import numpy as np
import pyarrow as pa
import pytest

from termgrid.llm import decontamination, queries
from termgrid.llm.qgram_filter import PassageIndex
from termgrid.llm.text_arrays import normalise_texts
from tests.builders import read_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_doc,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.metering import rows_made


def substring_edit_distance(passage, text):
    """Return the minimum edit distance between `passage` and any substring of `text`, using the full DP table."""
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(text, n_edits, rng, alphabet="abc"):
    """Return a copy of `text` with up to `n_edits` random insertions, deletions or substitutions."""
    chars = list(text)
    for _ in range(n_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    return "".join(chars)


@pytest.mark.parametrize("seed", range(25))
def test_qgram_filter_and_banded_alignment_match_brute_force(seed):
    rng = Random(seed)
    alphabet = rng.choice(["ab", "abc", "abcdefgh"])
    q = rng.randint(2, 4)

    def make_noise(length):
        return "".join(rng.choices(alphabet, k=length))

    passages = [make_noise(rng.randint(8, 30)) for _ in range(4)]
    edit_budgets = np.array(
        [rng.randint(0, len(passage) // q - 1) for passage in passages]
    )
    copies = [
        apply_random_edits(rng.choice(passages), rng.randint(0, 7), rng, alphabet)
        for _ in range(12)
    ]
    texts = [
        make_noise(rng.choice([0, 25])) + copy + make_noise(rng.choice([0, 25]))
        for copy in copies
    ]
    index = PassageIndex(passages, edit_budgets, q)
    normalised = normalise_texts(pa.array(texts), str.isalnum, index.span)
    actual = {}
    for passage, edits, _, end in index.search(
        normalised.symbols, hits_at_once=rng.choice([20, 10**6])
    ).tolist():
        key = (
            passage,
            int(np.searchsorted(normalised.text_starts, end - 1, "right")) - 1,
        )
        actual[key] = min(edits, actual.get(key, edits))
    distances = {
        (p, t): substring_edit_distance(passages[p], f" {texts[t]} ")
        for p in range(4)
        for t in range(12)
    }
    assert actual == {
        key: edits for key, edits in distances.items() if edits <= edit_budgets[key[0]]
    }


@pytest.fixture(scope="module")
def planted(spark):
    item = generate_text(1, 40)
    german_item = generate_text(2, 8, "de")
    items = [
        (0, item),
        (0, item),
        (1, item),
        (None, german_item),
        (3, None),
        (4, ""),
        (5, "one"),
        (6, "x" * 300),
    ]
    texts = {
        100: f"Ünrelated start. {item} And the end.",
        101: item.upper().replace(" ", ",\n "),
        102: f"{generate_text(3, 30)} {apply_random_edits(item, 12, Random(0))}",
        103: f"{generate_text(4, 400_000)} {item[50:190]}",
        None: german_item,
        104: f"{generate_text(5, 30)} {item[:50]}",
        105: f"{item[50:100]} {generate_text(6, 30)}",
    } | dict(enumerate(EDGE_CASE_TEXTS))
    docs = table(
        spark,
        "documents",
        [make_doc(doc_id, text) for doc_id, text in texts.items()]
        + [make_doc(100, texts[100])],
    )
    benchmark = with_conflicting_columns(
        table(spark, "benchmark", items), "doc_id passage budget"
    )
    return (
        with_conflicting_columns(docs, "item_id passage start edits"),
        benchmark,
        texts,
        item,
    )


@pytest.mark.parametrize("block_size", [3, 1000])
def test_finds_leaks_despite_casing_edits_and_document_length(planted, block_size):
    docs, benchmark, texts, item = planted
    leaks = decontamination.find_contamination(
        docs, benchmark, block_size=block_size
    ).collect()
    leaks_by_key = {(leak.doc_id, leak.item_id): leak for leak in leaks}
    expected = {(doc_id, item_id) for doc_id in range(100, 104) for item_id in (0, 1)}
    assert len(leaks) == len(leaks_by_key) and set(leaks_by_key) == expected | {
        (None, None),
        (len(EDGE_CASE_TEXTS) - 1, 6),
    }
    full = leaks_by_key[100, 0]
    partial = leaks_by_key[103, 0]
    assert (texts[100][full.start : full.end], full.min_edits, full.passages_found) == (
        item,
        0,
        full.n_passages,
    )
    assert 0 < partial.passages_found < partial.n_passages


def test_decontaminate_keeps_clean_rows_with_all_columns(planted):
    docs, benchmark, *_ = planted
    clean_ids = [104, 105, *range(len(EDGE_CASE_TEXTS) - 1)]
    actual = decontamination.decontaminate(docs, benchmark).collect()
    assert sorted(actual) == sorted(docs.filter(docs.doc_id.isin(clean_ids)).collect())


def test_finds_all_verbatim_leaks_in_sample_with_few_extra_matches(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    items = read_rows(sample_dir, "benchmark")
    verbatim = {
        (row["doc_id"], item["item_id"])
        for row in docs
        for item in items
        if item["text"] in row["text"]
    }
    actual = {
        (leak.doc_id, leak.item_id)
        for leak in queries.benchmark_leaks(spark, sample_dir).collect()
    }
    assert verbatim and verbatim <= actual and len(actual) <= 1.2 * len(verbatim)


def test_empty_inputs_return_no_rows(spark, planted):
    docs, benchmark, *_ = planted
    assert (
        decontamination.find_contamination(documents(spark, []), benchmark).collect()
        == []
    )
    assert (
        decontamination.find_contamination(
            docs, table(spark, "benchmark", [])
        ).collect()
        == []
    )


def test_finds_passage_length_substring_at_any_offset(spark):
    item = generate_text(11, 50)
    size = decontamination.Matching().passage_chars
    texts = [
        f"{'0' * 20}{item[start : start + size]}{'0' * 20}"
        for start in range(len(item) - size + 1)
    ]
    leaks = decontamination.find_contamination(
        documents(spark, texts), table(spark, "benchmark", [(0, item)])
    )
    assert sorted(leak.doc_id for leak in leaks.collect()) == list(range(len(texts)))


def apply_substitutions(text, positions):
    """Return a copy of `text` with the characters at `positions` replaced by "7"."""
    return "".join("7" if pos in positions else char for pos, char in enumerate(text))


@pytest.mark.parametrize(
    ("size", "edits"), [(60, 0), (66, 6), (80, 4), (80, 8), (110, 11), (150, 15)]
)
def test_finds_edited_substring_at_any_offset(spark, size, edits):
    item, rng = generate_text(12, 70), Random(size)
    middle_positions = range((size - edits) // 2, (size + edits) // 2)
    texts = [
        f"{'0' * 20}{apply_substitutions(item[start : start + size], positions)}{'0' * 20}"
        for start in range(len(item) - size + 1)
        for positions in (rng.sample(range(size), edits), middle_positions)
    ]
    leaks = decontamination.find_contamination(
        documents(spark, texts), table(spark, "benchmark", [(0, item)])
    )
    assert sorted(leak.doc_id for leak in leaks.collect()) == list(range(len(texts)))


def has_leaked_prefix(item_suffix, text):
    """Return whether `text` approximately contains a prefix of `item_suffix`, using the full DP table.

    The edit distance must be at most 10% of the prefix length, and the length minus the distance at least 60.
    """
    text_chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    row = np.zeros_like(offsets)
    for prefix_len, char in enumerate(item_suffix, 1):
        row = np.append(
            prefix_len, np.minimum(row[:-1] + (text_chars != char), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - offsets) + offsets
        if prefix_len - row.min() >= 60 and 10 * row.min() <= prefix_len:
            return True
        if 10 * row.min() > len(item_suffix):
            break
    return False


def test_matched_passage_counts_equal_brute_force(spark):
    item, rng = generate_text(13, 50), Random(0)
    substrings = [
        item[start : start + rng.randint(45, 130)]
        for start in range(0, len(item) - 60, 6)
    ]
    texts = [
        " ".join(
            f"{generate_text(n, 3)} {apply_random_edits(substring, rng.randint(0, 20), rng)} {generate_text(n + 50, 3)}".split()
        )
        for n, substring in enumerate(substrings, 100)
    ]
    counts = [
        sum(has_leaked_prefix(item[start:], f" {text} ") for start in range(len(item)))
        for text in texts
    ]
    leaks = decontamination.find_contamination(
        documents(spark, texts), table(spark, "benchmark", [(0, item)])
    )
    assert 0 < counts.count(0) < len(counts)
    assert {leak.doc_id: leak.passages_found for leak in leaks.collect()} == {
        n: c for n, c in enumerate(counts) if c
    }


def test_scans_corpus_once_for_multi_block_benchmark(spark, tmp_path):
    documents(spark, [generate_text(n, 12) for n in range(5000)]).write.parquet(
        str(tmp_path / "docs")
    )
    docs = spark.read.parquet(str(tmp_path / "docs"))
    items = table(spark, "benchmark", [(n, generate_text(n, 12)) for n in range(9)])
    with rows_made(spark) as row_counts:
        leaks = decontamination.find_contamination(docs, items, block_size=2).collect()
    assert (
        sorted(leak[:2] for leak in leaks) == [(n, n) for n in range(9)]
        and 5000 <= row_counts["read"] < 5200
    )


def test_short_items_are_searched_or_reported_depending_on_min_bytes(spark, caplog):
    items = table(
        spark,
        "benchmark",
        enumerate(["中国最长的河流是哪一条", "Who wrote Hamlet?", "Yes", None]),
    )
    docs = documents(
        spark, ["问题：中国最长的河流是哪一条？", "Yes, but who wrote Hamlet then"]
    )
    assert [
        leak[:2] for leak in decontamination.find_contamination(docs, items).collect()
    ] == [(0, 0)]
    assert "3 benchmark items" in caplog.text
    assert sorted(decontamination.unsearched_items(items).collect()) == [
        (1, "who wrote hamlet"),
        (2, "yes"),
        (3, ""),
    ]
    leaks = decontamination.find_contamination(
        docs, items, decontamination.Matching(q=3, min_bytes=1)
    ).collect()
    assert sorted(leak[:2] for leak in leaks) == [(0, 0), (1, 1), (1, 2)]


def test_long_repetitive_match_avoids_redundant_alignments(monkeypatch):
    config = decontamination.Matching()
    original_align = PassageIndex._align
    segment_counts = []

    def align_spy(index, text, segments, *args):
        segment_counts.append(len(segments))
        return original_align(index, text, segments, *args)

    monkeypatch.setattr(PassageIndex, "_align", align_spy)
    sizes = config.sizes()[None]
    index = PassageIndex(
        [f"{generate_text(1, 10)}{' 0' * 60}"], config.budgets(sizes), config.q, sizes
    )
    matches = index.search(
        normalise_texts(pa.array(["0 " * 500_000]), str.isalnum, index.span).symbols
    )
    assert (matches[:, 1] == 0).sum() == 61 and sum(segment_counts) < 1_000_000 / 50
