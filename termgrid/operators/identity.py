"""Entity resolution for instructor name variants and roster entries.

Names that differ only in case, spacing, accents or punctuation share a normalised *form* and resolve to one person.
Forms are then linked by three rules: an added middle initial, a first name abbreviated to its initial, or reordered
words. Links need supporting evidence, and ambiguous links are dropped because a false merge costs more than a missed
match. Each rule derives a single join key from a form, so names are never compared pairwise.

Email addresses take precedence over name similarity. Where equal or linked forms would merge different addresses, each
address is a separate person. A name variant is assigned to the only person with that name, or else stays separate.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.functions.codes import extract_subject
from termgrid.functions.labels import full_name, is_named_instructor
from termgrid.operators.graph import connected_components
from termgrid.sources.scratch import materialise

# Maps accented Latin letters to their base letters; Unicode has no decomposition for the last three.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and unicodedata.normalize("NFD", letter) != letter
} | {"ø": "o", "ł": "l", "đ": "d"}


def normalise_name(name: Column) -> Column:
    """Normalise a name to lower-case words without accents, punctuation or remarks such as `(on leave)`.

    Falls back to the original name if the result would be empty.
    """
    unaccented = F.translate(
        F.lower(name), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    stripped = F.regexp_replace(unaccented, r"['’\p{M}]|\([^()]*\)", "")
    normalised = F.trim(F.regexp_replace(stripped, r"[^\p{L}\p{N}]+", " "))
    return F.coalesce(F.nullif(normalised, F.lit("")), name)


def _candidate_links(forms: DataFrame) -> DataFrame:
    """Return the (`a`, `b`, `rule`) rows where applying the rule to form `a` produces another existing form `b`."""
    abbreviated = forms.selectExpr(
        "form AS a",
        r"""stack(2, 'middle initial', regexp_replace(form, r' \S(?= )', ''),
                     'first initial', regexp_replace(form, r'\A(\S)\S+ ', '$1 ')) AS (rule, b)""",
    ).join(forms.selectExpr("form AS b"), "b", "left_semi")
    tokenised = forms.withColumn("words", F.sort_array(F.split("form", " ")))
    reordered = tokenised.join(
        tokenised.groupBy("words").agg(F.min("form").alias("b")), "words"
    )
    return abbreviated.unionByName(
        reordered.selectExpr("form AS a", "b", "'word order' AS rule")
    ).filter("a != b")


def _filter_supported_links(links: DataFrame, evidence: DataFrame) -> DataFrame:
    """Keep links whose forms share a subject or email, or where either has no teaching records that could conflict."""
    supported_links = links.join(evidence.toDF("a", "kind", "value"), "a").join(
        evidence.toDF("b", "kind", "value"), ["b", "kind", "value"], "left_semi"
    )
    forms_with_subjects = evidence.filter("kind = 'subject'").select("form")
    links_missing_subjects = links.join(
        forms_with_subjects.toDF("a"), "a", "left_anti"
    ).unionByName(links.join(forms_with_subjects.toDF("b"), "b", "left_anti"))
    return (
        supported_links.select("a", "b", "rule")
        .unionByName(links_missing_subjects)
        .distinct()
    )


def _drop_ambiguous_links(links: DataFrame) -> DataFrame:
    """Drop links to an abbreviated form that matches multiple longer forms."""
    ambiguous = (
        links.filter("rule != 'word order'")
        .groupBy("b", "rule")
        .count()
        .filter("count > 1")
    )
    return links.join(ambiguous, ["b", "rule"], "left_anti")


def _with_owners(records: DataFrame) -> DataFrame:
    """Add `owner`, which splits a `label` with multiple email addresses into separate people and is otherwise empty."""
    records_with_email = records.filter("address IS NOT NULL")
    for key in ("label", "form", "name"):
        unique_email = F.expr(
            f"if(min(address) = max(address), min(address), '') AS by_{key}"
        )
        records = records.join(
            records_with_email.groupBy(key).agg(unique_email), key, "left"
        )
    owner_sql = "coalesce(address, nullif(by_name, ''), nullif(by_form, ''), 'unknown ' || form)"
    return records.withColumn("owner", F.expr(f"if(by_label = '', {owner_sql}, '')"))


def resolve_identities(schedule: DataFrame, roster: DataFrame) -> DataFrame:
    """Return one row per name variant of a named instructor and per roster entry, with the person it resolves to.

    `source` is "timetable" or "roster", and `n_rows` counts the timetable rows that match `name` exactly. `person_id`
    is the same for all records of one person. `person_name` is their roster name, falling back to their most frequent
    name variant, with ties broken by the longest normalised form.
    """
    named_rows = schedule.filter(is_named_instructor())
    subject_counts = materialise(
        named_rows.groupBy("instructor", extract_subject().alias("subject")).count()
    )
    name_counts = subject_counts.groupBy(F.col("instructor").alias("name")).agg(
        F.sum("count").alias("n_rows")
    )
    roster_entries = (
        roster.withColumn("name", full_name())
        .join(name_counts, "name", "left")
        .fillna({"n_rows": 0})
    )
    records = materialise(
        name_counts.withColumn("source", F.lit("timetable"))
        .unionByName(
            roster_entries.withColumn("source", F.lit("roster")),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                "form": normalise_name(F.col("name")),
                "address": F.expr("nullif(lower(trim(email)), '')"),
            }
        )
    )
    subjects = subject_counts.select(
        normalise_name(F.col("instructor")), F.lit("subject"), "subject"
    )
    emails = records.filter("address IS NOT NULL").selectExpr(
        "form", "'email'", "address"
    )
    evidence = subjects.union(emails).toDF("form", "kind", "value")

    forms = records.select("form").distinct()
    links = _drop_ambiguous_links(
        materialise(
            _filter_supported_links(materialise(_candidate_links(forms)), evidence)
        )
    )
    labelled = records.join(
        connected_components(forms.toDF("node"), links).toDF("form", "label"), "form"
    )
    resolved = materialise(_with_owners(materialise(labelled)))
    people = resolved.groupBy("label", "owner").agg(
        F.expr(
            "min(form) || if(owner = '', '', ' #' || hex(xxhash64(owner))) AS person_id"
        ),
        F.expr(
            "min(struct(source != 'roster', -n_rows, -length(form), name)).name AS person_name"
        ),
    )
    return resolved.join(people, ["label", "owner"]).select(
        "source", "name", "lastname", "firstname", "n_rows", "person_id", "person_name"
    )
