"""Detect the licence that applies to each file in a set of repositories.

Each file's full text and all its comments, paragraphs and lines are matched against the templates map-side (see
`licence_vectors`), so no text is shuffled or skipped. A file that declares no licence inherits one from the nearest
ancestor directory with a licence file, resolved by joining on paths.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from termgrid.llm.licence_templates import RIGHTS_RESERVED, TEMPLATES, UNRECOGNISED
from termgrid.llm.licence_vectors import TemplateVectors
from termgrid.llm.steps import Batches, broadcast_if_small, map_batches, stored
from termgrid.llm.text_arrays import parent_indices, runs
from termgrid.operators.skew import join_summary

MIN_COSINE = 0.6
VERBATIM_COSINE = 0.95
MAX_BROADCAST_ROWS = 100_000
MAX_TEMPLATE_CHARS = 50_000_000

# Patterns for licence file names, source code comments, SPDX tag lines, and generic licence notices.
LICENCE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying|copyright)([-_][^/.]*(\.\d+)*)?(\.(txt|md|rst|lesser|lib))?\z"
COMMENT_PATTERN = (
    r"(?s:/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z))|(?m:^[ \t]*+(?:#|//|--|;|%).*+\R?)++"
)
SPDX_TAG_PATTERN = r"(?m)^[^\p{L}\n]*+SPDX-License-Identifier:[ \t]*+(\S.*?)(?:-only|-or-later)?[^\w\n]*$"
LICENCE_NOTICE_PATTERN = (
    r"(?:icen[cs]ed|eleased) under (?:the |an? )?\p{Lu}[^.\n]{0,60}Licen[cs]e"
)

_MATCHES_TYPE = pa.list_(
    pa.struct({"licence": pa.string(), "cosine": pa.float64(), "terms": pa.int64()})
)


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Return the `licence` and its provenance for each row of `doc_id`, `repo`, `path` and `text`.

    `origin` is "own", "inherited" or "none". `stated_in` is the path of the file that declares the licence, and `score`
    is the cosine similarity of that match. `templates` pairs each licence with a full text, a header or a notice.

    A licence file is matched as a whole; a verbatim notice inside it counts only if the file matches no longer
    template. NOASSERTION is reported for an unmatched licence file, a notice for an unknown licence or version, a
    notice that matches two licences, and an SPDX tag that is not exactly one licence from the templates. It stops the
    file, or the licence file's directory, from inheriting a licence. Multiple declarations are resolved in this order
    of precedence: SPDX tag, matched licence, NOASSERTION, "all rights reserved". Ties go to the longer template, then
    the higher cosine, then the first licence and path in sort order.

    The full text is searched for notices, regardless of length. Null or empty text declares no licence. A null path is
    treated as a file in the repository root, and rows with a null `repo` form one repository. Duplicate rows and null
    ids are preserved, other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates must have from 1 to {MAX_TEMPLATE_CHARS} characters"
        )
    vectors = TemplateVectors(templates, min_cosine)
    has_notice = (
        F.col("text").contains("ed under ")
        & F.col("text").rlike(LICENCE_NOTICE_PATTERN)
    ).alias("has_notice")
    file_features = files.select(
        "doc_id",
        "repo",
        "path",
        _is_licence_file(),
        _extract_spdx_licence(templates),
        has_notice,
        _split_passages(),
    )
    schema = file_features.drop("passages").schema.add(
        "matches", from_arrow_type(_MATCHES_TYPE)
    )
    file_licences = stored(
        map_batches(file_features, partial(_match_files, vectors), schema).select(
            "doc_id",
            "repo",
            "path",
            "is_licence_file",
            _directory_key(),
            _licence_precedence().alias("own"),
        )
    )
    effective_licence = F.coalesce("own", "inherited")
    return file_licences.join(
        broadcast_if_small(
            stored(_resolve_inherited_licences(file_licences)), MAX_BROADCAST_ROWS
        ),
        "directory",
        "left",
    ).select(
        "doc_id",
        "repo",
        "path",
        effective_licence["licence"].alias("licence"),
        F.when(F.isnotnull("own"), "own")
        .when(F.isnull("inherited"), "none")
        .otherwise("inherited")
        .alias("origin"),
        effective_licence["stated_in"].alias("stated_in"),
        F.round(1 - effective_licence["distance"], 6).alias("score"),
    )


def _match_files(vectors: TemplateVectors, batches: Batches) -> Batches:
    for batch in batches:
        passage_counts = pc.list_value_length(batch["passages"]).fill_null(0).to_numpy()
        file_ids = parent_indices(passage_counts)
        is_full_text = runs(0, passage_counts) == 0
        in_licence_file = batch["is_licence_file"].to_numpy(zero_copy_only=False)[
            file_ids
        ]
        matches = [[] for _ in range(len(batch))]
        full_match_terms = [0] * len(batch)
        for passage_id, match in vectors.matches(
            batch["passages"].flatten(), in_licence_file & is_full_text
        ):
            file_id = file_ids[passage_id]
            if is_full_text[passage_id]:
                full_match_terms[file_id] = match.terms
            elif in_licence_file[passage_id] and (
                match.terms < full_match_terms[file_id]
                or match.cosine < VERBATIM_COSINE
            ):
                continue
            matches[file_id].append(match._asdict())
        yield batch.drop_columns("passages").append_column(
            "matches", pa.array(matches, _MATCHES_TYPE)
        )


def _is_licence_file() -> Column:
    return F.coalesce(F.col("path").rlike(LICENCE_FILE_PATTERN), F.lit(False)).alias(
        "is_licence_file"
    )


def _directory_key() -> Column:
    """Build a join key from the repository and the file's parent folders. A struct lets null repositories match too."""
    folders = F.regexp_extract_all(
        F.coalesce("path", F.lit("")), F.lit("(?<![^/])([^/]++)/")
    )
    return F.struct("repo", F.array_remove(folders, ".").alias("folders")).alias(
        "directory"
    )


def _split_passages() -> Column:
    """Return an array of distinct passages: the full text first, then its comments, paragraphs and lines."""
    text = F.make_valid_utf8("text")
    parts = (
        F.regexp_extract_all(text, F.lit(COMMENT_PATTERN), 0),
        F.split(text, r"\n[^\p{L}\p{N}\n]*+\n"),
        F.split(text, "\n"),
    )
    return F.array_distinct(F.concat(F.array(text), *parts)).alias("passages")


def _extract_spdx_licence(templates: Sequence[tuple[str, str]]) -> Column:
    """Extract the licence from the first SPDX tag, or null if there is none. Tags are identifiers, so match exactly."""
    licence_lookup = {licence.lower(): licence for licence, _ in templates}
    spdx_id = F.lower(F.regexp_extract("text", SPDX_TAG_PATTERN, 1))
    canonical_id = F.try_element_at(
        F.map_from_arrays(
            F.lit(list(licence_lookup)), F.lit(list(licence_lookup.values()))
        ),
        spdx_id,
    )
    is_tagged = F.col("text").contains("SPDX") & (spdx_id != "")
    return F.when(is_tagged, F.coalesce(canonical_id, F.lit(UNRECOGNISED))).alias("tag")


def _licence_precedence() -> Column:
    """Return a file's own licence declaration as a sortable struct, where the smallest value takes precedence."""

    def build_declaration(
        tier: Column | int, licence: Column, n_terms: Column | int, cosine: Column | int
    ) -> Column:
        sort_keys = F.lit(tier).alias("tier"), (-F.lit(n_terms)).cast("long").alias(
            "brevity"
        )
        distance = (1.0 - F.when(licence != UNRECOGNISED, cosine).otherwise(0)).alias(
            "distance"
        )
        return F.struct(
            *sort_keys,
            distance,
            licence.alias("licence"),
            F.col("path").alias("stated_in"),
        )

    def match_to_declaration(match: Column) -> Column:
        tier = (
            F.when(match.licence == RIGHTS_RESERVED, 3)
            .when(match.licence == UNRECOGNISED, 2)
            .otherwise(1)
        )
        return build_declaration(tier, match.licence, match.terms, match.cosine)

    unrecognised = build_declaration(2, F.lit(UNRECOGNISED), 0, 0)
    return F.coalesce(
        F.when(F.isnotnull("tag"), build_declaration(0, F.col("tag"), 0, 1)),
        F.least(
            F.array_min(F.transform("matches", match_to_declaration)),
            F.when(F.col("has_notice"), unrecognised),
        ),
        F.when(F.col("is_licence_file"), unrecognised),
    )


def _resolve_inherited_licences(file_licences: DataFrame) -> DataFrame:
    """Return the declaration each `directory` inherits from its nearest ancestor (or itself) with a licence file."""
    directory_licences = (
        file_licences.where("is_licence_file")
        .groupBy("directory")
        .agg(F.min("own"))
        .toDF("ancestor", "own")
    )
    ancestors = (
        file_licences.select("directory")
        .distinct()
        .withColumn("depth", F.expr("explode(sequence(0, size(directory.folders)))"))
        .withColumn(
            "ancestor",
            F.expr(
                "struct(directory.repo AS repo, slice(directory.folders, 1, depth) AS folders)"
            ),
        )
    )
    nearest_licence = F.max_by("own", "depth").alias("inherited")
    return (
        join_summary(ancestors, directory_licences, "ancestor")
        .groupBy("directory")
        .agg(nearest_licence)
    )
