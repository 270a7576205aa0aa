"""Language identification by cosine similarity between a text's hyperdimensional profile and language prototypes.

Bundling is a sum, so prototypes are trained by aggregation: Spark counts the letter n-grams of each language over all
labelled texts, each task bundles its partition of those counts, and Spark sums the partial vectors.
"""

from collections.abc import Collection, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.llm.hypervectors import (
    NgramCounts,
    VectorSpace,
    bundle,
    count_ngrams,
    l2_normalise,
)
from termgrid.llm.steps import map_batches
from termgrid.llm.text_arrays import split_batches

UNDETERMINED = "und"
MAX_LANGUAGES = 500
MIN_SCORE = 0.08
MIN_SHARE = 0.5
_FOLDS = 5


class LanguageModel(NamedTuple):
    """The sorted `languages` and their `prototypes`, one unit-norm row per language.

    `usual_scores` holds tuples of (language, distinct n-gram count, mean score of held-out texts of that size).
    """

    space: VectorSpace
    languages: list[str]
    prototypes: np.ndarray
    usual_scores: tuple[tuple[str, float, float], ...] = ()


def train_language_model(
    docs: DataFrame, space: VectorSpace = VectorSpace()
) -> LanguageModel:
    """Train a prototype for each `lang` on all its texts.

    Rows with no language or no letters do not contribute, and duplicate rows are counted each time. Empty input
    produces a model with no languages. To bound the model's size, more than `MAX_LANGUAGES` raises a ValueError.
    """
    max_rows = MAX_LANGUAGES * space.dimensions
    sums = (
        docs.select("lang", "text")
        .dropna()
        .transform(
            map_batches,
            partial(_count_by_language, space),
            "lang string, gram array<int>, n long",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .transform(
            map_batches,
            partial(_bundle_by_language, space),
            "lang string, profile array<double>",
        )
        .selectExpr("lang", "posexplode(profile) AS (dimension, value)")
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .limit(max_rows + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    if sums.num_rows > max_rows:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    prototypes = l2_normalise(sums["value"].to_numpy().reshape(-1, space.dimensions))
    return LanguageModel(space, sums["lang"].unique().to_pylist(), prototypes)


def train_calibrated_model(
    docs: DataFrame, space: VectorSpace = VectorSpace()
) -> LanguageModel:
    """Run `train_language_model` and add the expected score for each language and log2 bucket of text size.

    Expected scores are means over a 20% holdout, scored by a model trained on the rest. Duplicate texts go to the same
    split. Rows with no language or no text are ignored, and empty input produces a model with no languages or scores.
    """
    labelled_docs = docs.select("lang", "text").dropna()
    is_holdout = F.pmod(F.xxhash64("text"), _FOLDS) == 0
    mean_scores = (
        labelled_docs.filter(is_holdout)
        .select(
            "lang",
            _prediction_column(
                docs, train_language_model(labelled_docs.filter(~is_holdout), space)
            ),
        )
        .filter("lang = lang_pred AND n_grams > 0")
        .groupBy("lang", F.floor(F.log2("n_grams")))
        .agg(
            F.avg("n_grams").alias("n_grams"), F.round(F.avg("score"), 6).alias("score")
        )
        .select("lang", "n_grams", "score")
    )
    return train_language_model(docs, space)._replace(
        usual_scores=tuple(sorted(map(tuple, mean_scores.collect())))
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, its nearest language as `lang_pred`, and the cosine similarity (0 to 1) as `score`.

    The prediction uses only the text, which is never truncated. If the text is null or has no letters, or the model has
    no languages, the result is `und` with score 0. Ties go to the first language in sort order. Duplicate rows and
    null ids are preserved, other columns are ignored, and empty input returns an empty result.
    """
    return docs.select("doc_id", _prediction_column(docs, model)).select(
        "doc_id", "lang_pred", "score"
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
    min_score_ratio: float = MIN_SHARE,
) -> DataFrame:
    """Filter to the rows that `identify_languages` assigns to one of `languages` (default: any in the model).

    All columns are preserved, and a null `lang` is filled with the prediction. The default `min_score` is about five
    times the chance score of unrelated texts in the default space, so it rejects unknown scripts but keeps even very
    short texts.

    Unseen languages in a known script score higher than that. To reject them, a calibrated model also requires
    `min_score_ratio` times the expected score for the text's language and size. This check is skipped for languages
    with no held-out texts.
    """
    is_target_lang = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return (
        docs.select(F.struct("*").alias("row"), _prediction_column(docs, model))
        .filter(
            is_target_lang
            & (
                F.col("score")
                >= F.greatest(F.lit(min_score), min_score_ratio * F.col("usual_score"))
            )
        )
        .select(
            F.col("row")
            .withField("lang", F.coalesce("row.lang", "lang_pred"))
            .alias("row")
        )
        .select("row.*")
    )


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    """Return an expression that expands to `lang_pred`, `score`, `n_grams` and `usual_score`.

    Wrapping the UDF in a generator prevents Spark from re-evaluating it for a downstream filter.
    """
    space = model.space
    languages = model.languages
    mean_scores = model.usual_scores
    broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(model.prototypes)

    @F.arrow_udf("lang_pred string, score double, n_grams long, usual_score double")
    def predict(texts: pa.Array) -> pa.Array:
        worker_model = LanguageModel(
            space, languages, broadcast_prototypes.value, mean_scores
        )
        chunks = split_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_predict_nearest_language(worker_model, chunk["text"]) for chunk in chunks]
        )

    return F.inline(F.array(predict("text")))


def _predict_nearest_language(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    n_ngrams = np.zeros(len(texts), np.int64)
    expected_scores = np.zeros(len(texts))
    if model.languages:
        matrix = count_ngrams(texts, model.space.gram_length)
        n_ngrams = np.bincount(matrix.rows, minlength=len(texts))
        has_ngrams = n_ngrams > 0
        cosines = (
            l2_normalise(bundle(matrix, len(texts), model.space)) @ model.prototypes.T
        )[has_ngrams]
        predictions[has_ngrams] = np.array(model.languages, object)[
            cosines.argmax(axis=1)
        ]
        scores[has_ngrams] = cosines.max(axis=1).clip(0, 1).round(9)
    for language, size, score in model.usual_scores:
        # Scores grow with text size, but no faster than its square root, so each calibration point gives a lower bound
        # for all other sizes.
        rows = np.flatnonzero(predictions == language)
        expected_scores[rows] = np.maximum(
            expected_scores[rows], score * np.sqrt(np.minimum(n_ngrams[rows] / size, 1))
        )
    columns = [pa.array(predictions, pa.string()), scores, n_ngrams, expected_scores]
    return pa.StructArray.from_arrays(
        columns, ["lang_pred", "score", "n_grams", "usual_score"]
    )


def _count_by_language(
    space: VectorSpace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        matrix = count_ngrams(chunk["text"], space.gram_length)
        labels = chunk["lang"].dictionary_encode()
        shape = len(labels.dictionary), len(matrix.grams)
        flat_indices = np.ravel_multi_index(
            (labels.indices.to_numpy()[matrix.rows], matrix.columns), shape
        )
        totals = np.bincount(flat_indices, matrix.counts).astype(np.int64)
        label_ids, ngram_ids = np.unravel_index(np.flatnonzero(totals), shape)
        ngrams = _to_list_array(matrix.grams[ngram_ids].astype(np.int32))
        yield pa.record_batch(
            {
                "lang": labels.dictionary.take(label_ids),
                "gram": ngrams,
                "n": totals[totals > 0],
            }
        )


def _bundle_by_language(
    space: VectorSpace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["lang"].dictionary_encode()
        ngrams = batch["gram"].flatten().to_numpy().reshape(-1, space.gram_length)
        matrix = NgramCounts(
            labels.indices.to_numpy(),
            np.arange(len(ngrams)),
            batch["n"].to_numpy(),
            ngrams,
        )
        profiles = bundle(matrix, len(labels.dictionary), space, np.float64)
        yield pa.record_batch(
            {"lang": labels.dictionary, "profile": _to_list_array(profiles)}
        )


def _to_list_array(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
    )
