"""Small synthetic corpora for tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.data import make_df

# Columns a caller might plausibly have, which the operators must neither use nor modify.
PASSTHROUGH_COLUMNS = ("key", "hash", "size", "_work0", "_WORK1", "a.b")


def random_text(seed: int, length: int, vocabulary: int = 5000) -> str:
    """Generate a text of ``length`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[f"x{rng.randrange(40)}"], [words[position], "más"], []]
        )
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n "),
    (None, None),
    (None, random_text(9004, 40)),
    (9005, random_text(9005, 40)),
    (9005, random_text(9005, 40)),
    (9006, random_text(9006, 40)),
    (9006, random_text(9007, 40)),
    (9008, "Él dijo: «ÑANDÚ» 日本語 😀\x00 fin\r\n"),
    (9009, random_text(9009, 20_000, vocabulary=10**6) + " " + "z" * 3000),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], *conflicting_cols: str
) -> DataFrame:
    """Build a DataFrame from (ID, text) rows, adding passthrough columns and columns that collide with operator output."""
    extra_cols = {
        name: F.lit("mine") for name in (*PASSTHROUGH_COLUMNS, *conflicting_cols)
    }
    return (
        make_df(spark, "doc_id long, text string", rows)
        .repartition(3)
        .withColumns(extra_cols)
    )


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, asserting that the passthrough columns are unchanged and removing them."""
    rows = df.toArrow().to_pylist()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row.pop(name) == "mine" for row in rows for name in PASSTHROUGH_COLUMNS)
    return rows


def sort_rows(rows) -> list:
    """Sort rows deterministically for order-independent comparison."""
    return sorted(rows, key=repr)


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return list(
        zip(
            *pq.read_table(
                Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


def query_duckdb(query: str, **tables: pa.Table) -> list[tuple]:
    """Run a DuckDB query against the given tables and return its rows."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(query).fetchall()
