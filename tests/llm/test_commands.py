"""The pages, documents and chat turns in these tests are synthetic."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from termgrid.llm import cli
from termgrid.llm.licence_templates import TEMPLATES
from tests.llm.samples import (
    make_doc,
    generate_text,
    run_concurrently,
    table,
    write_tables,
)

BENCHMARK_ITEM = generate_text(1000, 40)
ARTICLE = generate_text(1001, 50)
TOKENIZER_ARGS = "--byte-bpe {vocabularies}/byte_bpe_50k.json --sentencepiece {vocabularies}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    rows = [make_doc(n, generate_text(n, 100)) for n in range(20)]
    rows += [
        make_doc(20, generate_text(20, 100, "de"), "de"),
        make_doc(21, generate_text(21, 8)),
        make_doc(22, generate_text(0, 100)),
        make_doc(23, BENCHMARK_ITEM),
    ]
    licence_df = table(spark, "documents", [make_doc(1, TEMPLATES[0][1])])
    data_dir = write_tables(
        tmp_path_factory.mktemp("commands"),
        docs=table(spark, "documents", rows),
        items=table(spark, "benchmark", [(0, BENCHMARK_ITEM)]),
        pages=table(
            spark, "pages", [(1, "https://a.example/", f"<nav>Home</nav><p>{ARTICLE}")]
        ),
        turns=table(
            spark,
            "conversations",
            [(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes"), (1, 2, "user", "Bye")],
        ),
        files=licence_df.withColumns({"repo": F.lit("one"), "path": F.lit("LICENSE")}),
    )
    placeholders = {
        "data": data_dir,
        "docs": f"--docs {data_dir}/docs.parquet",
        "vocabularies": os.environ["TOKENIZER_DIR"],
    }

    def make_cli_job(*commands):
        def run():
            spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
            for command in commands:
                output_dir = f"{data_dir}/{command.split()[0]}"
                cli.main([*command.format(**placeholders).split(), "--out", output_dir])
            return pq.read_table(output_dir).to_pydict()

        return run

    return run_concurrently(
        unique=make_cli_job("drop-near-duplicates {docs}"),
        scores=make_cli_job(
            "train-ngram-model {docs} --order 2",
            "score {docs} --model {data}/train-ngram-model",
        ),
        records=make_cli_job(
            "write-archives --pages {data}/pages.parquet",
            "read-archives --archives {data}/write-archives",
        ),
        licences=make_cli_job("scan-licences --source-files {data}/files.parquet"),
        best=make_cli_job(
            "build-search-index {docs}",
            "search --index {data}/build-search-index --queries {data}/items.parquet --k 1",
        ),
        distinct=make_cli_job(
            "drop-exact-duplicates --source {data}/docs.parquet --state {data}/state"
        ),
        aligned=make_cli_job(f"align-tokens {{docs}} {TOKENIZER_ARGS}"),
        mapped=make_cli_job(f"map-vocabularies {{docs}} {TOKENIZER_ARGS}"),
        good=make_cli_job("keep-quality {docs}"),
        english=make_cli_job(
            "keep-languages {docs} --labelled {data}/docs.parquet --languages en --min-score 0"
        ),
        clean=make_cli_job("decontaminate {docs} --benchmark {data}/items.parquet"),
        texts=make_cli_job("extract-text --pages {data}/pages.parquet"),
        examples=make_cli_job("expand-conversations --turns {data}/turns.parquet"),
        packed=make_cli_job(
            "pack {docs} --tokenizer {vocabularies}/byte_bpe_50k.json --end-id 2 --sequence-length 64"
        ),
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [("english", 20), ("good", 21), ("unique", 22), ("clean", 23), ("distinct", 0)],
)
def test_each_filter_drops_only_the_expected_document(outputs, name, dropped):
    assert sorted(outputs[name].result()["doc_id"]) == [
        n for n in range(24) if n != dropped
    ]


def test_saved_model_scores_every_document(outputs):
    scores = outputs["scores"].result()
    assert sorted(scores["doc_id"]) == list(range(24)) and max(scores["score"]) < 0


def test_archive_round_trip_and_text_extraction(outputs):
    assert (
        f"<nav>Home</nav><p>{ARTICLE}".encode()
        in outputs["records"].result()["payload"]
    )
    assert outputs["texts"].result()["text"] == [ARTICLE]


def test_licence_scan_conversation_expansion_and_sequence_packing(outputs):
    assert outputs["licences"].result()["licence"] == [TEMPLATES[0][0]]
    assert outputs["examples"].result()["n_turns"] == [2]
    assert max(outputs["packed"].result()["n_tokens"]) == 64


def test_saved_index_finds_document_containing_query(outputs):
    assert outputs["best"].result()["doc_id"] == [23]


def test_token_alignment_and_vocabulary_mapping_have_equal_link_totals(outputs):
    assert (
        sum(outputs["aligned"].result()["n_links"])
        == sum(outputs["mapped"].result()["n_links"])
        > 0
    )


def test_rejects_existing_output_directory(spark, tmp_path):
    with pytest.raises(SystemExit, match="already exists"):
        cli.main(["keep-quality", "--docs", "unread", "--out", str(tmp_path)])
