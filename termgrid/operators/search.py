"""Keyword search for courses.

Words match as substrings of one timetable row's text. `+word` is required and the others are alternatives. By default
the required words apply only to the first alternative: `+a +b c d` finds rows with `(a and b and c) or d`. With
`strict=True` they apply to all of them: `a and b and (c or d)`.
"""

from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrid.functions import any_of
from termgrid.functions.clock import format_time, meeting_id, weekday_ordinal
from termgrid.functions.text import is_null_or_empty
from termgrid.operators.matching import substring_join
from termgrid.operators.skew import join_summary, apply_bloom_filter, tiled_join, top
from termgrid.sources.scratch import (
    materialise,
    materialise_with_count,
    materialise_with_metric,
)
from termgrid.sources.tables import requested_terms_filter, gather_terms

MAX_COURSES = 100

# Approximate number of words per clause bucket, checked against a text at once. Affects performance, not results.
WORDS_PER_SHELF = 4096
_BUCKETS_PER_TILE = 200
_BUCKET_KEY = ["semester", "word", "shelf"]

# With at least this many texts, single-word clauses start with a prefix scan of the texts with the lowest codes, about
# one in `PREFIX_SCAN_DIVISOR`. This also affects only performance.
MIN_TEXTS_FOR_OPENING = 200_000
PREFIX_SCAN_DIVISOR = 16
_CODE_SAMPLE_SIZE = 1024

# A word is a run of these characters in lower-cased text.
WORD_PATTERN = "[a-z0-9+]+"

# The columns that uniquely identify a meeting in a search result.
MEETING_COLUMNS = (
    "code",
    "title",
    "weekday",
    "starthour",
    "startmin",
    "endhour",
    "endmin",
    "instructor",
    "room",
    "schtype",
    "prereq",
    "coreq",
)

# The searchable fields. Spaces are stripped from the code so that `csci1060` matches `CSCI 1060U`.
SEARCH_FIELDS = ("replace(code, ' ')", "title", "room", "instructor", "schtype")

# Sentinel token indexed for every row. It cannot occur in parsed keywords and is used by searches with no words.
_MATCH_ALL = "*"

_SEARCH_KEY = ["semester", "keywords"]
_CLAUSE_KEY = ["semester", "clause"]
_TOKEN_KEY = ["semester", "token"]
_COURSE_KEY = ["semester", "code"]

# Up to this many tokens are pushed down as a filter on the stored index; larger sets use a join. Parquet prunes pages
# for a long IN list only by its min and max values, so the filter is split into several short lists.
MAX_PUSHDOWN_TOKENS = 10_000
_PUSHDOWN_IN_LISTS = 20


class TokenIndex(NamedTuple):
    """The stored `token_counts` and `token_postings` of a `search_text` table, and optionally the source `texts`."""

    tokens: DataFrame
    postings: DataFrame
    texts: DataFrame | None = None


def search_text(schedule: DataFrame) -> DataFrame:
    """Concatenate the `SEARCH_FIELDS` of each row, separated by spaces."""
    text_sql = " || ' ' || ".join(SEARCH_FIELDS)
    return schedule.selectExpr(
        "semester", "code", "title", f"{text_sql} AS search_text"
    )


def keyword_clauses(keywords: Column, strict: bool = False) -> Column:
    """Parse keywords into clauses, each an array of words. A text matches if it contains every word of any clause."""
    words = F.regexp_extract_all(F.lower(keywords), F.lit(WORD_PATTERN), 0)
    plus_words = F.filter(words, lambda word: word.startswith("+") & (word != "+"))
    required = F.transform(plus_words, lambda word: F.substr(word, F.lit(2)))
    alternatives = F.filter(words, lambda word: ~word.startswith("+"))

    def build_clause(word: Column, index: Column) -> Column:
        with_required = F.sort_array(F.array_union(required, F.array(word)))
        return (
            with_required
            if strict
            else F.when(index == 0, with_required).otherwise(F.array(word))
        )

    clauses = F.array_distinct(F.transform(alternatives, build_clause))
    return F.when(F.size(alternatives) > 0, clauses).otherwise(
        F.array(F.sort_array(F.array_distinct(required)))
    )


def keyword_match(texts: DataFrame, keywords: str, strict: bool = False) -> DataFrame:
    """Return the `search_text` rows that match the keywords. A search with no words matches every row."""
    # Evaluate the clauses once, on a single row, so that the scan only needs plain `contains` predicates.
    clauses = (
        texts.sparkSession.sql("VALUES (1)")
        .select(keyword_clauses(F.lit(keywords), strict))
        .first()[0]
    )
    predicates = (
        " AND ".join(f"contains(_text, '{word}')" for word in clause) or "true"
        for clause in clauses
    )
    return (
        texts.withColumn("_text", F.lower("search_text"))
        .filter(" OR ".join(predicates))
        .drop("_text")
    )


def course_meetings(schedule: DataFrame, courses: DataFrame) -> DataFrame:
    """Return the distinct meetings of the given (semester, code) pairs, formatted for display."""
    # Deduplicating after the join would depend on the join's partitioning and prevent splitting a skewed course.
    return _format_meetings(
        schedule.select("semester", *MEETING_COLUMNS)
        .distinct()
        .join(courses, _COURSE_KEY, "left_semi")
    )


def bulk_course_meetings(schedule: DataFrame, courses: DataFrame) -> DataFrame:
    """Like `course_meetings`, for stored `courses` that may be too large to broadcast. Prefilters before shuffling."""
    candidates = apply_bloom_filter(
        schedule.select("semester", *MEETING_COLUMNS), courses, _COURSE_KEY
    )
    return _format_meetings(
        tiled_join(candidates, courses.select(*_COURSE_KEY), _COURSE_KEY, distinct=True)
    )


def _format_meetings(meetings: DataFrame) -> DataFrame:
    return meetings.select(
        "semester",
        meeting_id().alias("slot_id"),
        *MEETING_COLUMNS,
        weekday_ordinal().alias("weekday_o"),
        format_time("starthour", "startmin").alias("start_time"),
        format_time("endhour", "endmin").alias("end_time"),
    )


def find_meetings(
    schedule: DataFrame,
    semester: str,
    keywords: str,
    strict: bool = False,
    max_courses: int | None = MAX_COURSES,
    texts: DataFrame | None = None,
) -> DataFrame:
    """Find the term's first `max_courses` courses by code with a matching row, and return all of their meetings.

    Pass `max_courses=None` for no limit. `texts` is the timetable's stored `search_text`, if available.
    """
    if not semester:
        raise ValueError("A term is required")
    if not keywords:
        raise ValueError("Keywords are required")
    in_term = F.col("semester") == semester
    texts = search_text(schedule) if texts is None else texts
    courses = (
        keyword_match(texts.filter(in_term), keywords, strict)
        .select("semester", "code")
        .distinct()
    )
    if max_courses is not None:
        courses = courses.orderBy("code").limit(max_courses)
    return course_meetings(schedule.filter(in_term), courses).drop("semester")


def sort_meetings(meetings: DataFrame) -> DataFrame:
    """Sort by weekday, start time and code, with unknown times first."""
    return meetings.orderBy("weekday_o", "starthour", "startmin", "code")


def search_courses(
    schedule: DataFrame,
    semester: str,
    keywords: str,
    strict: bool = False,
    max_courses: int | None = MAX_COURSES,
    texts: DataFrame | None = None,
) -> DataFrame:
    """Run `find_meetings` for one search and sort the result by weekday, start time and code."""
    return sort_meetings(
        find_meetings(schedule, semester, keywords, strict, max_courses, texts)
    )


def _with_status(requests: DataFrame) -> DataFrame:
    status = (
        F.when(is_null_or_empty("semester"), "missing_semester")
        .when(is_null_or_empty("keywords"), "missing_keywords")
        .otherwise("ok")
    )
    return requests.withColumn("status", status)


def _limit_codes_per_group(
    matches: DataFrame, keys: list[str], max_courses: int | None
) -> DataFrame:
    """Return the first `max_courses` distinct codes of each group, or all of them if it is None."""
    codes = matches.select(*keys, "code").distinct()
    return (
        codes
        if max_courses is None
        else top(codes, keys, ["code"], max_courses).drop("place")
    )


def _explode_tokens(texts: DataFrame) -> DataFrame:
    """Explode each lower-case `text` into one row per `token`, including the `_MATCH_ALL` sentinel."""
    return texts.selectExpr(
        "*",
        f"explode(array_append(regexp_extract_all(text, '{WORD_PATTERN}', 0), '{_MATCH_ALL}')) AS token",
    )


def _distinct_texts(texts: DataFrame) -> DataFrame:
    return texts.selectExpr("semester", "code", "lower(search_text) AS text").distinct()


def _cluster_texts_by_course(texts: DataFrame) -> DataFrame:
    """Lower-case the texts and cluster them by course to improve compression and partial aggregation of tokens.

    Duplicates across input partitions are kept. They do not affect matches, and a hot text can then span several tasks.
    """
    rows = texts.select(
        *_COURSE_KEY, "search_text", F.spark_partition_id().alias("split")
    )
    return (
        rows.repartitionByRange(*rows.columns)
        .distinct()
        .selectExpr(*_COURSE_KEY, "lower(search_text) AS text")
    )


def token_postings(texts: DataFrame) -> DataFrame:
    """Build an inverted index from term and `token` to each text's `code` and `text_id`. Store it sorted by token.

    The output is clustered by term for writing. This happens before the explode, as a text has about a dozen postings.
    """
    tokens = _explode_tokens(gather_terms(_distinct_texts(texts)))
    return tokens.selectExpr("semester", "token", "code", "xxhash64(text) AS text_id")


def token_counts(postings: DataFrame) -> DataFrame:
    """Count postings per term and token. Query words are matched as substrings against this vocabulary."""
    return postings.groupBy("semester", "token").agg(F.count("*").alias("frequency"))


def _match_words_to_tokens(
    words: DataFrame, tokens: DataFrame, frequency: Column
) -> DataFrame:
    """Join each word to the tokens that contain it."""
    vocabulary = tokens.groupBy("token").agg(frequency.alias("frequency"))
    return materialise(
        substring_join(words.select("word").distinct(), "word", vocabulary, "token")
    )


def _rebuild_texts_from_postings(
    postings: DataFrame, word_tokens: DataFrame
) -> DataFrame:
    """Rebuild texts from their matched tokens only. Each contains the same query words as its original."""
    matched_tokens = word_tokens.select("token").distinct()
    literals = sorted(
        f"'{token}'"
        for (token,) in matched_tokens.limit(MAX_PUSHDOWN_TOKENS + 1).collect()
    )
    if len(literals) <= MAX_PUSHDOWN_TOKENS:
        in_lists = batched(literals, len(literals) // _PUSHDOWN_IN_LISTS + 1)
        matched_postings = postings.filter(
            any_of([F.expr(f"token IN ({', '.join(tokens)})") for tokens in in_lists])
        )
    else:
        matched_postings = postings.join(matched_tokens, "token", "left_semi")
    text = F.array_join(F.sort_array(F.collect_set("token")), " ").alias("text")
    return (
        matched_postings.groupBy("semester", "code", "text_id")
        .agg(text)
        .drop("text_id")
        .distinct()
    )


def _look_up(
    words: DataFrame, texts: DataFrame | TokenIndex
) -> tuple[DataFrame, DataFrame, int]:
    """Return the word-to-token matches, the materialised candidate texts of the requested terms, and their count."""
    term_filter = requested_terms_filter(words)
    if isinstance(texts, TokenIndex):
        word_tokens = _match_words_to_tokens(
            words, texts.tokens.filter(term_filter), F.sum("frequency")
        )
        # Above the pushdown limit, nearly every text would be rebuilt from a full scan of the much larger postings.
        if (
            texts.texts is not None
            and word_tokens.select("token").distinct().count() > MAX_PUSHDOWN_TOKENS
        ):
            candidate_texts = _cluster_texts_by_course(texts.texts.filter(term_filter))
        else:
            candidate_texts = _rebuild_texts_from_postings(
                texts.postings.filter(term_filter), word_tokens
            )
        return word_tokens, *materialise_with_count(candidate_texts)
    candidate_texts, n_texts = materialise_with_count(
        _cluster_texts_by_course(texts.filter(term_filter))
    )
    return (
        _match_words_to_tokens(words, _explode_tokens(candidate_texts), F.count("*")),
        candidate_texts,
        n_texts,
    )


def _index_by_rarest_word(words: DataFrame, word_tokens: DataFrame) -> DataFrame:
    """Key each clause by its rarest `word`. Clauses with a word that occurs in no text cannot match and are dropped."""
    return (
        join_summary(
            words,
            word_tokens.groupBy("word").agg(F.sum("frequency").alias("frequency")),
            "word",
            "left",
        )
        .groupBy("semester", "clause")
        .agg(F.expr("min(struct(frequency, word)) AS rarest"))
        .filter("rarest.frequency IS NOT NULL")
        .select("semester", "clause", "rarest.word")
    )


def _bucket_clauses(clauses: DataFrame) -> tuple[DataFrame, bool]:
    """Hash each word's clauses into buckets of about `WORDS_PER_SHELF` words, and report if any word needs several."""
    clauses, n_other_words = materialise_with_metric(
        clauses, F.expr("coalesce(sum(greatest(size(clause) - 1, 0)), 0)")
    )
    if n_other_words < WORDS_PER_SHELF:
        return clauses.withColumn("shelf", F.lit(0)), False
    n_buckets = F.expr(
        f"if(count(DISTINCT other) > {WORDS_PER_SHELF}, ceil(count(*) / {WORDS_PER_SHELF}), 1) AS n"
    )
    counts = (
        clauses.withColumn("other", F.explode_outer("clause"))
        .groupBy("semester", "word")
        .agg(n_buckets)
    )
    bucketed = join_summary(clauses, counts, ["semester", "word"]).withColumn(
        "shelf", F.pmod(F.xxhash64("clause"), "n")
    )
    return materialise_with_metric(bucketed.drop("n"), F.expr("bool_or(shelf > 0)"))


def _match_single_word_clauses(
    words: DataFrame, word_tokens: DataFrame, tokens: DataFrame, max_courses: int | None
) -> DataFrame:
    """Return the first codes per single-word clause. They are among its tokens' first codes, so no text is needed."""
    lookups = materialise(words.join(word_tokens, "word").select(*_CLAUSE_KEY, "token"))
    codes = materialise(
        _limit_codes_per_group(
            apply_bloom_filter(tokens, lookups, _TOKEN_KEY), _TOKEN_KEY, max_courses
        )
    )
    if max_courses is not None:
        # A short word matches much of the vocabulary. Prune tokens whose lowest code already ranks beyond the limit.
        min_codes = codes.groupBy(*_TOKEN_KEY).agg(F.min("code").alias("head"))
        rank = F.dense_rank().over(Window.partitionBy(*_CLAUSE_KEY).orderBy("head"))
        ranked = lookups.join(min_codes, _TOKEN_KEY).withColumn("rank", rank)
        lookups = ranked.filter(F.col("rank") <= max_courses).select(*lookups.columns)
    return _limit_codes_per_group(
        codes.join(lookups, _TOKEN_KEY), _CLAUSE_KEY, max_courses
    )


def _match_by_prefix_scan(
    words: DataFrame, word_tokens: DataFrame, texts: DataFrame, max_courses: int
) -> DataFrame:
    """Run `_match_single_word_clauses` on the texts with the lowest codes.

    Only clauses that reach `max_courses` are returned, since no higher code can change their results.
    """
    sample = (
        texts.orderBy(F.xxhash64(*texts.columns))
        .limit(_CODE_SAMPLE_SIZE)
        .select("code")
        .collect()
    )
    codes = sorted(code or "" for (code,) in sample)
    tokens = _explode_tokens(
        texts.filter(
            F.isnull("code")
            | (F.col("code") <= codes[len(codes) // PREFIX_SCAN_DIVISOR])
        )
    )
    matches = _match_single_word_clauses(
        words, apply_bloom_filter(word_tokens, tokens, ["token"]), tokens, max_courses
    )
    with_counts = matches.withColumn(
        "n", F.count("*").over(Window.partitionBy(*_CLAUSE_KEY))
    )
    return materialise(with_counts.filter(F.col("n") == max_courses).drop("n"))


def _match_multi_word_clauses(
    words: DataFrame, word_tokens: DataFrame, tokens: DataFrame, max_courses: int | None
) -> DataFrame:
    """Return the first matching codes of each multi-word clause.

    Clauses are indexed by their rarest word. A text is checked once per index word, however many clauses share it, and
    reduced to the subset of those clauses' words it contains (`company`). Clauses are then joined only to the distinct
    word sets and their first codes. A word that co-occurs with very many others has its clauses split into buckets
    (`shelf`) to limit row size. Its texts are checked once per bucket, using a tiled join.
    """
    clauses, has_multiple_buckets = _bucket_clauses(
        _index_by_rarest_word(words, word_tokens)
    )
    join = (
        partial(tiled_join, tile_rows=_BUCKETS_PER_TILE)
        if has_multiple_buckets
        else DataFrame.join
    )
    buckets = (
        clauses.withColumn("other", F.explode_outer("clause"))
        .groupBy(*_BUCKET_KEY)
        .agg(F.sort_array(F.collect_set("other")).alias("others"))
    )
    lookups = materialise(join(buckets, word_tokens.select("word", "token"), ["word"]))
    candidates = join(
        apply_bloom_filter(tokens, lookups, _TOKEN_KEY), lookups, _TOKEN_KEY
    ).withColumn("company", F.expr("filter(others, other -> contains(text, other))"))
    word_set_key = [*_BUCKET_KEY, "company"]
    word_set_codes = materialise(
        _limit_codes_per_group(candidates, word_set_key, max_courses)
    )
    clause_word_sets = tiled_join(
        clauses, word_set_codes.select(*word_set_key).distinct(), _BUCKET_KEY
    )
    satisfied = clause_word_sets.filter("size(array_except(clause, company)) = 0")
    return _limit_codes_per_group(
        satisfied.join(word_set_codes, word_set_key), _CLAUSE_KEY, max_courses
    )


def _match_clauses(
    clauses: DataFrame, texts: DataFrame | TokenIndex, max_courses: int | None
) -> DataFrame:
    """Return the first matching codes of each distinct (semester, clause).

    Words never span a separator, so a text contains a word if and only if one of its tokens does.
    """
    words = clauses.withColumn("word", F.explode_outer("clause")).fillna(
        {"word": _MATCH_ALL}
    )
    word_tokens, candidate_texts, n_texts = _look_up(words, texts)
    single_words = words.filter("size(clause) <= 1")
    tokens = _explode_tokens(candidate_texts)
    if max_courses is None or n_texts < MIN_TEXTS_FOR_OPENING:
        matches = _match_single_word_clauses(
            single_words, word_tokens, tokens, max_courses
        )
    else:
        prefix_matches = _match_by_prefix_scan(
            single_words, word_tokens, candidate_texts, max_courses
        )
        remaining = single_words.join(
            prefix_matches.select(*_CLAUSE_KEY).distinct(), _CLAUSE_KEY, "left_anti"
        )
        matches = prefix_matches.unionByName(
            _match_single_word_clauses(remaining, word_tokens, tokens, max_courses)
        )
    return matches.unionByName(
        _match_multi_word_clauses(
            words.filter("size(clause) > 1"), word_tokens, tokens, max_courses
        )
    )


def find_courses(
    requests: DataFrame,
    texts: DataFrame | TokenIndex,
    strict: bool = False,
    max_courses: int | None = MAX_COURSES,
) -> DataFrame:
    """Return the first `max_courses` codes (all if None) whose `search_text` matches each valid (semester, keywords).

    Duplicate searches are evaluated once. If `texts` is a stored index, only its vocabulary and the postings of tokens
    containing a query word are read. When too many tokens match, the index's texts are read instead, if available.
    """
    searches = (
        _with_status(requests).filter("status = 'ok'").select(*_SEARCH_KEY).distinct()
    )
    clauses = materialise(
        searches.withColumn(
            "clause", F.explode(keyword_clauses(F.col("keywords"), strict))
        )
    )
    # Limiting per clause is safe: a code in a search's top N is also in the top N of the clause that matched it.
    matches = _match_clauses(
        clauses.select("semester", "clause").distinct(), texts, max_courses
    )
    return materialise(
        _limit_codes_per_group(
            join_summary(clauses, matches, ["semester", "clause"]),
            _SEARCH_KEY,
            max_courses,
        )
    )


def request_hits(
    requests: DataFrame,
    schedule: DataFrame,
    strict: bool = False,
    max_courses: int = MAX_COURSES,
) -> DataFrame:
    """Return one row per distinct valid request and matching course, with the course's rank in `place`."""
    ranked = top(
        find_courses(requests, search_text(schedule), strict, max_courses),
        _SEARCH_KEY,
        ["code"],
        max_courses,
    )
    hits = tiled_join(
        requests.select("request_id", *_SEARCH_KEY).distinct(), ranked, _SEARCH_KEY
    )
    return hits.select("request_id", "code", "place")


def request_replies(
    requests: DataFrame, matches: DataFrame, meetings: DataFrame
) -> DataFrame:
    """Build one reply per distinct request from the outputs of `find_courses` and `course_meetings`.

    `codes` lists the matching courses and `n_meetings` counts their meetings; both are null unless `status` is "ok".
    """
    results = (
        join_summary(
            matches, meetings.groupBy("semester", "code").count(), ["semester", "code"]
        )
        .groupBy(*_SEARCH_KEY)
        .agg(
            F.sort_array(F.collect_list("code")).alias("codes"),
            F.sum("count").alias("n_meetings"),
        )
    )
    distinct_requests = _with_status(
        requests.select("request_id", *_SEARCH_KEY).distinct()
    )
    return join_summary(distinct_requests, results, _SEARCH_KEY, "left").selectExpr(
        "request_id",
        "semester",
        "status",
        "if(status = 'ok', coalesce(codes, array()), NULL) AS codes",
        "if(status = 'ok', coalesce(n_meetings, 0), NULL) AS n_meetings",
    )


def frequent_words(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the words in at least `min_share` of the distinct requests that have keywords, with a `requests` count.

    The counts are exact. They are partially aggregated before the shuffle, so a sketch would save little.
    """
    searches = (
        requests.filter("keywords IS NOT NULL")
        .select("request_id", "keywords")
        .distinct()
    )
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("keywords"), F.lit("[a-z0-9]+"), 0)
    )
    counts = (
        searches.select(F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("requests"))
    )
    return counts.filter(
        F.col("requests") / searches.agg(F.count("*")).scalar() >= min_share
    )
