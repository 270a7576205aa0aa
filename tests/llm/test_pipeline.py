from random import Random
from string import ascii_lowercase

import pytest

import corpus_pipeline
from termgrid.llm.queries import load
from termgrid.llm.steps import stored
from tests.llm.samples import (
    make_doc,
    documents,
    generate_text,
    run_concurrently,
    table,
    with_conflicting_columns,
    write_tables,
)

BENCHMARK_ITEM = generate_text(1000, 40)
CLEAN_DOCS = [
    make_doc(n, generate_text(n, 120, lang), lang)
    for n, lang in enumerate(["en", "de"] * 20)
]
CLEAN_DOCS += [
    make_doc(40, generate_text(40, 100_000)),
    make_doc(41, generate_text(41, 120), None, None),
    make_doc(None, generate_text(42, 120)),
]

# Rows that each filtering stage is expected to remove.
REMOVED_DOCS_BY_STAGE = {
    "language_id": [
        make_doc(100, None),
        make_doc(101, ""),
        make_doc(102, "12345 " * 50),
    ],
    "quality_rules": [
        make_doc(110, generate_text(110, 6)),
        make_doc(111, generate_text(111, 120).replace(" ", "### ")),
        make_doc(112, generate_text(112, 9) * 9),
    ],
    "near_duplicates": [
        CLEAN_DOCS[0],
        make_doc(120, CLEAN_DOCS[0][1]),
        make_doc(121, f"{CLEAN_DOCS[2][1].upper()} the end"),
    ],
    "decontamination": [make_doc(130, f"{generate_text(130, 80)} {BENCHMARK_ITEM}")],
}
ROWS = CLEAN_DOCS + sum(REMOVED_DOCS_BY_STAGE.values(), [])


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    docs = table(spark, "documents", ROWS)
    benchmark = table(spark, "benchmark", [(0, BENCHMARK_ITEM)])
    data_dir = write_tables(
        tmp_path_factory.mktemp("corpus"), documents=docs, benchmark=benchmark
    )
    empty_data_dir = write_tables(
        tmp_path_factory.mktemp("none"),
        documents=documents(spark, []),
        benchmark=benchmark.limit(0),
    )

    def collect_stage_outputs():
        outputs = {}
        df = with_conflicting_columns(
            docs, "row score kept component_id count passage ids"
        )
        for name, stage in corpus_pipeline.STAGES:
            df = stored(stage(spark, df, data_dir))
            outputs[name] = df.collect()
        return outputs

    return run_concurrently(
        stages=collect_stage_outputs,
        whole=lambda: corpus_pipeline.run(spark, data_dir).collect(),
        empty=lambda: corpus_pipeline.run(spark, empty_data_dir).collect(),
    )


def test_each_stage_removes_expected_rows_and_preserves_columns(runs):
    remaining = list(ROWS)
    for name, removed in REMOVED_DOCS_BY_STAGE.items():
        for row in removed:
            remaining.remove(row)
        expected = [
            (doc_id, text, lang or "en", *rest, *["extra"] * 7)
            for doc_id, text, lang, *rest in remaining
        ]
        assert sorted(map(tuple, runs["stages"].result()[name]), key=repr) == sorted(
            expected, key=repr
        ), name


def test_packs_exactly_the_clean_documents_without_truncation(runs):
    for sequences in (runs["whole"].result(), runs["stages"].result()["packing"]):
        pieces = [piece for sequence in sequences for piece in sequence.pieces]
        assert {piece.doc_id for piece in pieces} == {row[0] for row in CLEAN_DOCS}
        assert sum(piece.length for piece in pieces) == sum(
            piece.doc_tokens for piece in pieces if piece.start == 0
        )


def test_empty_corpus(runs):
    assert runs["empty"].result() == []


def test_removes_unseen_languages_in_known_script(spark, sample_dir):
    # The Finnish and Italian passages and the random letters are synthetic test data.
    rng = Random(0)
    texts = [
        "Eilen illalla kävelimme järven rannalla ja katselimme kuinka aurinko laski metsän taakse. Lapset keräsivät "
        "kiviä ja heittelivät niitä veteen, kunnes tuli pimeää ja kylmää. Kotona joimme kuumaa teetä ja söimme leipää.",
        "Ieri sera abbiamo camminato lungo il lago e guardato il sole che tramontava dietro il bosco. I bambini "
        "raccoglievano sassi e li gettavano nell'acqua, finché non è diventato buio e freddo.",
        " ".join(
            "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
            for _ in range(1000)
        ),
    ]
    sample_docs = load(spark, sample_dir, "documents")
    unseen_lang_docs = table(
        spark,
        "documents",
        [make_doc(-1, text, lang) for text in texts for lang in (None, "en")],
    )
    filtered_docs = corpus_pipeline.keep_known_languages(
        spark, sample_docs.union(unseen_lang_docs), sample_dir
    )
    retained_ids = {row.doc_id for row in filtered_docs.select("doc_id").collect()}
    assert -1 not in retained_ids
    assert {
        row.doc_id for row in sample_docs.collect() if len(set(row.text.split())) >= 10
    } <= retained_ids
