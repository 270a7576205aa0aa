"""CLI for the corpus operators. Run `python -m termgrid.llm <command>`, or pass `__main__.py` to spark-submit.

Tables are read and written as Parquet, so commands can be chained. `--out` must be a new directory: existing output
is never overwritten.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from termgrid.llm import (
    chat,
    decontamination,
    exact_dedup,
    html_extraction,
    jaccard_join,
    kneser_ney,
    language_id,
    licences,
    packing,
    quality,
    ranked_search,
    token_alignment,
    warc,
)
from termgrid.session import start_session
from termgrid.sources import files
from termgrid.sources.scratch import temporary_tables

_COMMANDS: dict[str, Callable] = {}
_SIMILARITY = jaccard_join.Similarity()
_MATCHING = decontamination.Matching()
_SCORING = ranked_search.Scoring()


def command(function: Callable) -> Callable:
    """Register a function as a subcommand. Parameters become options; a returned DataFrame is written to `--out`."""
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def write_archives(pages: DataFrame, out: str) -> None:
    """Write pages to WARC files, with revisit records for duplicate payloads."""
    warc.write_archives(pages, out)


@command
def read_archives(spark: SparkSession, archives: str) -> DataFrame:
    """Read all records from a directory of WARC files."""
    return warc.read_archives(spark, archives)


@command
def extract_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page."""
    return html_extraction.extract_main_text(pages)


@command
def keep_languages(
    docs: DataFrame,
    labelled: DataFrame,
    languages: str = "",
    min_score: float = language_id.MIN_SCORE,
    min_share: float = language_id.MIN_SHARE,
) -> DataFrame:
    """Train a language classifier on labelled documents and filter by comma-separated languages (default: any)."""
    model = language_id.train_calibrated_model(labelled)
    return language_id.keep_languages(
        docs, model, languages.split(",") if languages else None, min_score, min_share
    )


@command
def keep_quality(docs: DataFrame, fence: float = quality.IQR_MULTIPLIER) -> DataFrame:
    """Keep the documents that pass the quality thresholds for their language and source."""
    return quality.filter_by_quality(docs, fence=fence)


@command
def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = _SIMILARITY.shingle_words,
    percent: int = _SIMILARITY.percent,
) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(
        docs, jaccard_join.Similarity(shingle_words, percent)
    )


@command
def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    passage_chars: int = _MATCHING.passage_chars,
    edit_percent: int = _MATCHING.edit_percent,
    intact_chars: int = _MATCHING.intact_chars,
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    config = decontamination.Matching(
        passage_chars, edit_percent, intact_chars=intact_chars
    )
    return decontamination.decontaminate(docs, benchmark, config)


@command
def unsearched_items(benchmark: DataFrame) -> DataFrame:
    """List the benchmark items that are too short to indicate contamination."""
    return decontamination.unsearched_items(benchmark)


@command
def train_ngram_model(docs: DataFrame, out: str, order: int = 3) -> None:
    """Train a Kneser-Ney model on all texts."""
    kneser_ney.train_ngram_model(docs, out, order)


@command
def score(spark: SparkSession, docs: DataFrame, model: str) -> DataFrame:
    """Compute each document's perplexity under a trained model."""
    return kneser_ney.score_documents(docs, kneser_ney.load_ngram_model(spark, model))


@command
def scan_licences(source_files: DataFrame) -> DataFrame:
    """Detect the licence that applies to each file in each repository."""
    return licences.scan_licences(source_files)


@command
def expand_conversations(turns: DataFrame) -> DataFrame:
    """Create one training example per assistant turn."""
    return chat.expand_conversations(turns).filter("has_target")


@command
def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    pad_id: int = 0,
    sequence_length: int = 4096,
) -> DataFrame:
    """Pack related documents into fixed-length token sequences."""
    return packing.pack_documents(
        docs, packing.Packing(tokenizer, end_id, pad_id, sequence_length)
    )


@command
def build_search_index(
    docs: DataFrame,
    k1_tenths: int = _SCORING.k1_tenths,
    b_percent: int = _SCORING.b_percent,
) -> DataFrame:
    """Build a BM25 search index over all terms in all documents."""
    return ranked_search.build_index(docs, ranked_search.Scoring(k1_tenths, b_percent))


@command
def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Retrieve the top-k documents from an index for each query."""
    return ranked_search.search(index, queries, k)


@command
def drop_exact_duplicates(spark: SparkSession, source: str, state: str) -> DataFrame:
    """Ingest source files not yet recorded in the state directory, and keep one document per distinct text."""
    exact_dedup.deduplicate_stream(spark, source, state).awaitTermination()
    return exact_dedup.read_deduplicated(spark, source, state)


@command
def align_tokens(docs: DataFrame, byte_bpe: str, sentencepiece: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score how typical its alignments are."""
    config = token_alignment.Tokenizers(byte_bpe, sentencepiece)
    return token_alignment.compute_document_scores(
        token_alignment.align_corpus(docs, config, keep_groups=True)
    )


@command
def map_vocabularies(docs: DataFrame, byte_bpe: str, sentencepiece: str) -> DataFrame:
    """Compute the count and document frequency of each overlapping token pair across two tokenizers."""
    return token_alignment.align_corpus(
        docs, token_alignment.Tokenizers(byte_bpe, sentencepiece)
    ).pairs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "python -m termgrid.llm", description="Prepare text corpora for training."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in inspect.signature(function).parameters.values():
            flag = f"--{parameter.name.replace('_', '-')}"
            if parameter.annotation is DataFrame:
                subparser.add_argument(flag, required=True, help="a Parquet table")
            elif parameter.default is not parameter.empty:
                subparser.add_argument(
                    flag,
                    type=parameter.annotation,
                    default=parameter.default,
                    help="%(default)r",
                )
            elif parameter.name not in ("spark", "out"):
                subparser.add_argument(flag, type=parameter.annotation, required=True)
        subparser.add_argument(
            "--out", required=True, help="a folder that does not exist yet"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    function = _COMMANDS[args["command"]]
    settings = dict(setting.partition("=")[::2] for setting in args["conf"])
    spark = args["spark"] = SparkSession.getActiveSession() or start_session(
        settings=settings
    )
    if files.exists(spark, args["out"]):
        raise SystemExit(f"termgrid.llm: {args['out']} already exists")
    kwargs = {
        name: (
            spark.read.parquet(args[name])
            if parameter.annotation is DataFrame
            else args[name]
        )
        for name, parameter in inspect.signature(function).parameters.items()
    }
    with temporary_tables(spark):
        if (result_df := function(**kwargs)) is not None:
            result_df.write.parquet(args["out"], compression="zstd")
