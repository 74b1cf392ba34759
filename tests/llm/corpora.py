"""Small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sé", "vor", "na", "ßi", "pel"]


def generate_text(num_words: int, seed: int = 0, words_per_line: int = 12) -> str:
    rng = Random(seed)

    def generate_word(position: int) -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return (
            synthetic_word if position % 4 else rng.choice(["the", "of", "and", "with"])
        )

    return "".join(
        generate_word(i) + (" " if i % words_per_line else ".\n")
        for i in range(1, num_words + 1)
    ).rstrip()


# Null, empty and blank texts; null, duplicate and negative IDs; duplicate rows; special characters; very long texts.
EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (None, None),
    (None, generate_text(30, seed=1)),
    (4, generate_text(40, seed=2)),
    (4, generate_text(40, seed=2)),
    (4, generate_text(50, seed=3)),
    (-5, "one"),
    (6, "  emoji 😀 中文 no-break  　 é \x00 nul  \r\n\n ▁ <s> it's.\n"),
    (2**40, generate_text(30_000, seed=4)),
    (7, "x" * 20_000),
]


def create_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a documents DataFrame with the rows spread across three partitions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(documents: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus a null column whose name needs quoting."""
    return documents.withColumns(
        {name: lit("mine") for name in names} | {"odd.name": lit(None).cast("int")}
    )


def run_sql(statement: str, documents: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        return (
            connection.register("documents", documents.toArrow())
            .sql(statement)
            .to_arrow_table()
        )


def capture_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def assert_no_python(plan: str) -> None:
    assert not [
        node
        for node in ("Python", "Pandas", "Arrow", "NestedLoop", "Cartesian")
        if node in plan
    ]
