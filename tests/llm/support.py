"""Small edge-case inputs and brute-force reference helpers shared across tests."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row",
    "_bucket",
    "_salt",
    "content",
    "address",
    "identity",
    "place",
    "odd.`name",
)


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*COLLIDING_COLUMNS, *extra_columns))
    )


def assert_colliding_columns_preserved(rows: Iterable) -> None:
    assert {row[name] for row in rows for name in COLLIDING_COLUMNS} == {"mine"}


def prose(seed: int, num_words: int) -> str:
    """Generate synthetic text varied enough to pass the repetition quality filters."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "né", "Su", "tra", "ve", "zu", "on", "ix"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls, empty and long texts, unusual whitespace, and duplicate rows and ids."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", "a"),
        (4, "One", "b"),
        (5, "ONE\ttwo", "b"),
        (
            6,
            "a\xa0b c\x85d \U0001f600 ΟΔΟΣ İ é \u0301e <|endoftext|> it's 12.5\x00",
            "é",
        ),
        (7, prose(1, 30_000), "a"),
        (8, prose(2, 80), "b"),
        (8, prose(2, 80), "b"),
        (8, prose(3, 70), "b"),
        (None, prose(4, 60), "B"),
        (-9, prose(2, 80), None),
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def groups_of(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def duckdb_from_tables(**tables: DataFrame) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return connection


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out
