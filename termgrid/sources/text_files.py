"""Text outputs for downstream tools: CSV reports, JSON Lines and the semicolon-delimited timetable export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid import schemas

# Standard CSV: quotes are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Export format: `;` delimiter, nulls written as `None`, and empty strings written as empty fields.
EXPORT_FORMAT = {"sep": ";", "nullValue": "None", "emptyValue": "", "lineSep": "\n"}

# The CSV writer quotes a record that starts with its comment character, so use one that requires quoting anyway.
_NO_COMMENTS = {"comment": "\r"}

# About 40 MB per file: small enough to open in common tools and to read in a single task.
EXPORT_RECORDS_PER_FILE = 200_000

_EXPORT_RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'


def write_csv(path: str, df: DataFrame) -> None:
    """Write a CSV report with a header in every file."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def write_json(path: str, df: DataFrame, keep_nulls: bool = True) -> None:
    """Write one JSON object per row."""
    df.write.json(path, ignoreNullFields=not keep_nulls)


def _plain_decimal(name: str) -> Column:
    """Format a number as its shortest decimal, avoiding Spark's scientific notation for very small or large values."""
    mantissa = f"split_part(abs({name}), 'E', 1)"
    exponent = f"int(get(split({name}, 'E'), 1))"
    digits = f"trim(TRAILING '0' FROM replace({mantissa}, '.'))"
    sign = f"if({name} < 0, '-', '')"
    padded = f"rpad({digits}, greatest(length({digits}), {exponent} + 2), '0')"
    return F.expr(
        f"""CASE WHEN {exponent} IS NULL THEN string({name})
                 WHEN {exponent} < 0 THEN {sign} || '0.' || repeat('0', -{exponent} - 1) || {digits}
                 ELSE {sign} || overlay({padded} PLACING '.' FROM {exponent} + 2 FOR 0) END"""
    )


def write_export(path: str, schedule: DataFrame) -> None:
    """Write the 22 timetable columns in `EXPORT_FORMAT`. Only values with a `;`, a quote or a line break are quoted."""
    records = schedule.selectExpr(*schemas.SCHEDULE.names).withColumn(
        "credits", _plain_decimal("credits")
    )
    writer = records.write.options(
        **_CSV_OPTIONS,
        **EXPORT_FORMAT,
        **_NO_COMMENTS,
        maxRecordsPerFile=EXPORT_RECORDS_PER_FILE,
    )
    writer.csv(path)


def read_export_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw export records into a `line` column, skipping headers. Quoted line breaks do not end a record."""
    records = F.posexplode(
        F.regexp_extract_all("value", F.lit(_EXPORT_RECORD_PATTERN), 1)
    ).alias("index", "line")
    return (
        spark.read.text(path, wholetext=True)
        .select(records)
        .filter("index > 0")
        .select("line")
    )
