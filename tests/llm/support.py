"""Synthetic text generators and edge-case data helpers for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from transitgraph.sql import build_statement

SYLLABLES = "ba co di fu ge ha ji ko lu me ni po ra si tu ve wa xi yo zu".split()


def random_words(
    random: Random, count: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    return [
        "".join(random.choices(syllables, k=random.randint(1, 4))) for _ in range(count)
    ]


def prose(random: Random, count: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(random_words(random, count, syllables))


def junk(random: Random, count: int) -> str:
    """Generate low-quality text using one of three synthetic corruption patterns."""
    words = random_words(random, count)
    return " ".join(
        random.choice(
            [
                [f"{w.upper()}!!" for w in words],
                [f"{w}###" for w in words],
                words[:1] * count,
            ]
        )
    )


def replace_random_words(random: Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for i in random.sample(range(len(tokens)), num_edits):
        tokens[i] = f"q{random.randrange(10**6)}"
    return " ".join(tokens)


def table(
    spark: SparkSession,
    records: Iterable[tuple],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, record)) for record in records],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type).coalesce(3)


def with_conflicting_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns({name: F.lit("extra") for name in col_names})


def run_reference_sql(data_dir: Path, query_name: str) -> list[tuple]:
    """Run a library SQL statement in DuckDB against the corpus tables in ``data_dir`` and return its rows."""
    conn = duckdb.connect()
    for corpus_table in ("documents", "benchmark", "pages"):
        conn.sql(
            f"CREATE VIEW {corpus_table} AS FROM '{data_dir / corpus_table}.parquet'"
        )
    return conn.sql(build_statement(query_name)).fetchall()


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
