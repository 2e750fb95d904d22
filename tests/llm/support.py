"""Synthetic documents and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from postvigil import definitions
from postvigil.llm.corpus import SCHEMAS

SYLLABLES = {
    "aa": "ba be bi bo la le li lo ma me mi mo ra re ri ro".split(),
    "bb": "sch ung keit tz ch pf ö ü ver ge en st".split(),
    "cc": "жа ни ко ст пр ов ли да ет мы".split(),
}

# Synthetic abusive terms.
INSULTS = ["zugwump", "quaffnik", "dweezle", "fnordy"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t",
    "?!",
    "12 34",
    "a",
    "two words",
    "İSTANBUL ΟΔΟΣ Straße",
    "e\u0301 \u00a0 \x00 \x1c 😀 日本語",
    "line one\r\nline two\n\nline one",
    "x" * 3000,
    "ab " * 40_000,
]


def generate_text(seed: object, num_words: int = 80, language: str = "aa") -> str:
    """Generate synthetic text that is deterministic for a given ``seed``."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def abusive(seed: int) -> str:
    """Generate synthetic text with three terms from ``INSULTS`` at random positions."""
    words = generate_text(seed).split()
    rng = random.Random(seed)
    for insult in rng.sample(INSULTS, 3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def reference_tokenize(text: str | None) -> list[str]:
    """Split text into runs of ASCII alphanumeric and non-ASCII characters, lowercasing only A-Z."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def frame(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    return spark.createDataFrame(_table(rows, schema_ddl)).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return frame(spark, rows, "doc_id long, text string")


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return a row for each edge-case text, a pair of duplicate rows, and a row with a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        *[(first_id + 500, generate_text("twice"))] * 2,
        (None, generate_text("no id")),
    ]


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names conflict with an operator's internal columns. Each holds its own name as a literal."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in (*column_names, "odd.name"))
    )


def assert_columns_preserved(result_df: DataFrame, *column_names: str) -> None:
    """Assert that the columns added by :func:`with_conflicting_columns` are unchanged."""
    column_names = (*column_names, "odd.name")
    assert result_df.select(
        *(f"`{name}`" for name in column_names)
    ).distinct().collect() == [column_names]


def write_corpus(corpus_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema_ddl in SCHEMAS.items():
        pq.write_table(
            _table(tables.get(name, []), schema_ddl), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def run_sql_query(corpus_dir: str | Path, query_name: str) -> list[dict]:
    """Run the named SQL query against a corpus directory in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.register(
                table, pq.read_table(Path(corpus_dir, f"{table}.parquet"))
            )
        return (
            connection.sql(definitions.build_statement(query_name))
            .to_arrow_table()
            .to_pylist()
        )


def _table(rows: Iterable[tuple], schema_ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
