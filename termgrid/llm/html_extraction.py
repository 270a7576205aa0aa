"""Main-text extraction from web pages by wrapper induction, with one wrapper per template of each host.

Each page is parsed once into a page-level wrapper and its text blocks. Only the wrappers are shuffled. A template's
wrappers are tree-reduced a few hundred at a time, so every page contributes and a skewed template, even one covering a
third of the crawl, is spread across tasks. Merge groups and merge order are determined by page hashes, never by the
input partitioning.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.llm.article_slots import extract_article_blocks
from termgrid.llm.steps import Batches, broadcast_if_small, map_batches, stored
from termgrid.llm.text_arrays import split_batches
from termgrid.llm.wrappers import (
    dump_blocks,
    dumps,
    expression,
    generalise,
    loads,
    build_page_wrapper,
    template_fingerprint,
)
from termgrid.operators.skew import repartition_by_keys

BROADCAST_BYTES = 32 << 20
WRAPPERS_PER_MERGE = 256
PAGES_PER_SALT = 2_000
MAX_SALTED_TEMPLATES = 100_000
_WRAPPERS_PER_BATCH = 128


def infer_wrappers(pages: DataFrame, per_merge: int = WRAPPERS_PER_MERGE) -> DataFrame:
    """Infer a `wrapper` for each `template`, with the number of `pages` merged into it and a readable `expression`.

    A template is identified by the host and the containers around the headline. Single-page templates are omitted.
    """
    wrappers = _tree_reduce_wrappers(_parse_pages(pages), per_merge)
    return map_batches(
        wrappers,
        _add_wrapper_expressions,
        "template string, wrapper string, pages long, expression string",
    )


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    max_broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Extract the article `text` (one line per block) and its `n_chars` for each row of `page_id`, `url` and `html`.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are removed. `wrappers` may
    come from an earlier crawl; by default they are inferred from these pages. A page with no matching wrapper falls
    back to its page-level wrapper.

    Null or empty HTML and pages without an article produce empty text. Malformed markup is parsed on a best-effort
    basis, and long or deeply nested pages are not truncated. Pages without a parseable URL share one host. Ties between
    candidate article bodies go to the first. Duplicate rows and null ids are preserved, other columns are ignored, and
    empty input gives an empty result.
    """
    parsed = _parse_pages(pages)
    template_wrappers = stored(
        (_tree_reduce_wrappers(parsed) if wrappers is None else wrappers).select(
            "template", "wrapper"
        )
    )
    (n_bytes,) = template_wrappers.agg(
        F.sum(F.octet_length("wrapper") + F.octet_length("template"))
    ).first()
    if (n_bytes or 0) <= max_broadcast_bytes:
        joined = parsed.join(F.broadcast(template_wrappers), "template", "left")
    else:
        joined = salted_wrapper_join(parsed, template_wrappers)
    texts = map_batches(
        joined, _extract_text_batches, "page_id long, url string, text string"
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def salted_wrapper_join(
    pages: DataFrame, wrappers: DataFrame, pages_per_salt: int = PAGES_PER_SALT
) -> DataFrame:
    """Left join pages to their `wrapper` on `template`, salting the join key to spread skewed templates across tasks.

    Each wrapper is replicated once per `pages_per_salt` pages. Only the `MAX_SALTED_TEMPLATES` largest templates are
    salted, which bounds the broadcast. Any other template has less than 1 / `MAX_SALTED_TEMPLATES` of the pages and is
    joined unsalted.
    """
    template_hash = F.xxhash64("template").alias("key")
    salt_counts = pages.groupBy(template_hash).agg(
        F.ceil(F.count("*") / pages_per_salt).alias("salts")
    )
    skewed_templates = F.broadcast(
        stored(
            salt_counts.filter("salts > 1")
            .orderBy(F.desc("salts"), "key")
            .limit(MAX_SALTED_TEMPLATES)
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = (
            df.select("*", template_hash)
            .join(skewed_templates, "key", "left")
            .fillna(1, "salts")
        )
        return with_salt_counts.selectExpr(*df.columns, f"{salt_expr} AS salt")

    replicated_wrappers = add_salt(wrappers, "explode(sequence(0L, salts - 1))").hint(
        "merge"
    )
    return (
        add_salt(pages, "pmod(xxhash64(page_id, url), salts)")
        .join(replicated_wrappers, ["template", "salt"], "left")
        .drop("salt")
    )


def _url_host() -> Column:
    host = F.regexp_extract(
        F.lower("url"),
        r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)",
        1,
    )
    return F.coalesce(host, F.lit("")).alias("host")


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into its `template`, its page-level wrapper (`own`) and that wrapper's text `blocks`."""
    html = F.make_valid_utf8(F.coalesce("html", F.lit(""))).alias("html")
    with_host = pages.select(F.col("page_id").cast("long"), "url", _url_host(), html)
    return stored(
        map_batches(
            with_host,
            _parse_batches,
            "page_id long, url string, template string, own string, blocks string",
        )
    )


def _tree_reduce_wrappers(
    parsed: DataFrame, per_merge: int = WRAPPERS_PER_MERGE
) -> DataFrame:
    """Hash each template's pages into buckets (`share`), merge each bucket, then adjacent buckets until one remains."""
    bucket_counts = parsed.groupBy("template").agg(
        F.ceil(F.count("*") / per_merge).alias("shares")
    )
    large_templates = stored(bucket_counts.filter("shares > 1"))
    wrappers = (
        parsed.selectExpr(
            "template", "own AS wrapper", "xxhash64(page_id, url, own) AS turn"
        )
        .join(
            broadcast_if_small(large_templates, MAX_SALTED_TEMPLATES),
            "template",
            "left",
        )
        .selectExpr(
            "template", "wrapper", "turn", "pmod(turn, coalesce(shares, 1)) AS share"
        )
    )
    max_bucket_id = (large_templates.agg(F.max("shares")).first()[0] or 1) - 1
    while True:
        sorted_wrappers = repartition_by_keys(
            wrappers, "template", "share"
        ).sortWithinPartitions("template", "share", "turn")
        merged = map_batches(
            sorted_wrappers,
            _merge_wrapper_batches,
            "template string, share long, wrapper string, pages long",
        )
        if not max_bucket_id:
            return merged.filter("pages > 1").drop("share")
        wrappers = merged.selectExpr(
            "template", "wrapper", "share AS turn", f"share div {per_merge} AS share"
        )
        max_bucket_id //= per_merge


def _parse_batches(batches: Batches) -> Batches:
    def parse_page(host: str, html: str) -> tuple[str, str, str]:
        page_wrapper = build_page_wrapper(html)
        return (
            f"{host}/{template_fingerprint(page_wrapper)}",
            dumps(page_wrapper),
            dump_blocks(page_wrapper),
        )

    for chunk in split_batches(batches, "html"):
        columns = map(
            list,
            zip(*map(parse_page, chunk["host"].to_pylist(), chunk["html"].to_pylist())),
        )
        column_names = ["page_id", "url", "template", "own", "blocks"]
        yield pa.record_batch([chunk["page_id"], chunk["url"], *columns], column_names)


def _merge_wrapper_batches(batches: Batches) -> Batches:
    """Merge consecutive wrappers with the same `template` and `share`, in input order."""

    def merge_groups() -> Iterator[dict]:
        rows = (
            row
            for chunk in split_batches(batches, "wrapper")
            for row in chunk.to_pylist()
        )
        for (template, bucket_id), group_rows in groupby(
            rows, itemgetter("template", "share")
        ):
            wrapper = loads(next(group_rows)["wrapper"])
            for other in group_rows:
                generalise(wrapper, loads(other["wrapper"]))
            yield {
                "template": template,
                "share": bucket_id,
                "wrapper": dumps(wrapper),
                "pages": wrapper.pages,
            }

    return (
        pa.RecordBatch.from_pylist(list(rows))
        for rows in batched(merge_groups(), _WRAPPERS_PER_BATCH)
    )


def _add_wrapper_expressions(batches: Batches) -> Batches:
    for chunk in split_batches(batches, "wrapper"):
        yield chunk.append_column(
            "expression",
            pa.array(map(expression, map(loads, chunk["wrapper"].to_pylist()))),
        )


def _extract_text_batches(batches: Batches) -> Batches:
    cached_loads = lru_cache(_WRAPPERS_PER_BATCH)(loads)
    for chunk in split_batches(batches, "blocks"):
        pages = zip(*(chunk[name].to_pylist() for name in ("own", "blocks", "wrapper")))
        texts = [
            "\n".join(
                extract_article_blocks(
                    loads(page_wrapper, blocks), wrapper and cached_loads(wrapper)
                )
            )
            for page_wrapper, blocks, wrapper in pages
        ]
        yield pa.record_batch(
            {"page_id": chunk["page_id"], "url": chunk["url"], "text": texts}
        )
