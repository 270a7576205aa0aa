"""Small test corpora. All text is synthetic."""

import re
import string
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termgrid.llm import queries

SYLLABLES_BY_LANG = {
    "en": "th he in er an re on at nd st ing tion wh ly",
    "de": "sch ei ung ich ver ge zu tz pf keit ä ü ß be",
    "ru": "ст но то на ен ов ни ра во ко ый ть",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "1234 #$% ...",
    "one",
    "One  ONE\tone",
    "É é İ 𝒳 😀 no\xa0break line \x00 nul",
    "a a a a a a",
    "same line\nsame line\n\n\nsame line \n \n ",
    "<|endoftext|> it's x^2, J̌.",
    "x" * 5000,
]


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = Random(seed)
    syllables = SYLLABLES_BY_LANG[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def make_doc(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, text and len(text) or None


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(queries.TABLE_SCHEMAS[name])
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(
        spark,
        "documents",
        (make_doc(doc_id, text) for doc_id, text in enumerate(texts)),
    )


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add dummy columns whose names collide with an operator's own columns."""
    return df.withColumns({name: F.lit("extra") for name in column_names.split()})


def write_tables(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def run_reference_sql(data_dir: str, statement: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in queries.TABLE_SCHEMAS:
        if (path := Path(data_dir, f"{name}.parquet")).exists():
            connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
    return sorted(connection.sql(queries.load_sql(statement)).fetchall())


def run_concurrently(**jobs: Callable) -> dict[str, Future]:
    """Run Spark jobs concurrently to use otherwise idle cores. Errors surface in the test that reads the result."""
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(job) for name, job in jobs.items()}
