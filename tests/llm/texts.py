"""Synthetic texts and tables for testing the corpus operators."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from reelgraph.sources.tables import create_report_table

# Column names that the operators also use internally.
COLLIDING_COLUMNS = [
    "key",
    "data",
    "lines",
    "node",
    "size",
    "values",
    "template",
    "position",
    "label",
    "document",
]


def random_words(seed, count: int) -> list[str]:
    """Generate random lowercase words that are unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(5, 9)))
        for _ in range(count)
    ]


def random_text(seed, count: int) -> str:
    return " ".join(random_words(seed, count))


def make_documents_df(spark, rows, num_partitions: int = 3):
    """Build a DataFrame from ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    df = create_report_table(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in COLLIDING_COLUMNS))


def preserves_other_columns(df) -> bool:
    return {tuple(row) for row in df.select(COLLIDING_COLUMNS).collect()} == {
        ("mine",) * len(COLLIDING_COLUMNS)
    }


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def query_documents(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        return connection.sql(sql).to_arrow_table()
