"""Parse uploaded roster files and upsert them into the staff roster.

Each file is stored as a single column value and must load atomically. Spark's CSV reader is unsuitable: it takes paths,
skips blank lines and pads short records. Records and fields are extracted with regular expressions instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid import schemas

PERSON_KEY = ["lastname", "firstname"]
DETAIL_COLUMNS = ["category", "email", "faculty"]

# A CSV field may start with a quoted section, in which quotes are escaped by doubling; elsewhere a quote is literal.
_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_FIELD_PARTS_PATTERN = rf'(?s)\A(?:"({_QUOTED_PATTERN})"?)?(.*)'


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Return one row per CSV record, including blank lines, with the five roster columns and `n_fields`."""

    def unquote(field: Column) -> Column:
        quoted, unquoted = (
            F.regexp_extract(field, _FIELD_PARTS_PATTERN, group) for group in (1, 2)
        )
        return F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), unquoted)

    records = uploads.withColumn(
        "record", F.explode(F.regexp_extract_all("csv_text", F.lit(_RECORD_PATTERN), 1))
    )
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), "record"), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return records.withColumn("fields", F.transform(fields, unquote)).selectExpr(
        "upload_id",
        "uploaded_at",
        *(
            f"get(fields, {index}) AS {name}"
            for index, name in enumerate(schemas.ROSTER.names)
        ),
        "size(fields) AS n_fields",
    )


def refused_files(records: DataFrame) -> DataFrame:
    """Return the uploads that fail validation, with a `reason` of "bad_field_count" or "repeated_person"."""
    has_bad_field_count = F.bool_or(F.col("n_fields") != len(schemas.ROSTER))
    return (
        records.groupBy("upload_id", *PERSON_KEY)
        .agg(has_bad_field_count.alias("misshapen"), F.count("*").alias("entries"))
        .filter("misshapen OR entries > 1")
        .groupBy("upload_id")
        .agg(
            F.expr(
                "if(bool_or(misshapen), 'bad_field_count', 'repeated_person') AS reason"
            )
        )
    )


def accepted_records(records: DataFrame, rejected_uploads: DataFrame) -> DataFrame:
    return records.join(rejected_uploads, "upload_id", "left_anti").drop("n_fields")


def merge_roster(roster: DataFrame, accepted: DataFrame) -> DataFrame:
    """Upsert accepted records into `roster`, keeping the latest per person. Empty uploaded detail fields become null.

    The result retains `uploaded_at` and `upload_id`, so later merges are idempotent and independent of upload order.
    """
    updates = accepted.withColumns(
        {name: F.nullif(name, F.lit("")) for name in DETAIL_COLUMNS}
    )
    latest_record = F.max(F.struct("uploaded_at", "upload_id", *DETAIL_COLUMNS)).alias(
        "newest"
    )
    merged = (
        roster.unionByName(updates, allowMissingColumns=True)
        .groupBy(*PERSON_KEY)
        .agg(latest_record)
    )
    return merged.select(
        *PERSON_KEY,
        *(f"newest.{name}" for name in (*DETAIL_COLUMNS, "upload_id", "uploaded_at")),
    )


def classify_roster_changes(merged: DataFrame, original: DataFrame) -> DataFrame:
    """Label each merged record as "inserted", "updated" or "unchanged" relative to the original roster."""
    details = F.struct(*DETAIL_COLUMNS)
    outcome = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") == details, "unchanged")
        .otherwise("updated")
    )
    joined = merged.join(
        original.select(*PERSON_KEY, details.alias("before")), PERSON_KEY, "left"
    )
    return joined.select(
        *PERSON_KEY, *DETAIL_COLUMNS, "upload_id", outcome.alias("outcome")
    )
