"""Readers for the input tables, stored in one directory as ``<name>.parquet``, and table output helpers."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelgraph.operators.nodes import union_as_nodes
from reelgraph.storage import SUCCESS_MARKER_OPTIONS

GENRE_CODES = range(19)

SCHEMAS = {
    "ratings": "line_no bigint, user_id bigint, item_id bigint, rating int, rated_at bigint",
    "rating_messages": "message_id bigint, batch_no int, arrived_at timestamp, payload binary",
    "rating_lines": "line_id bigint, delivery_id bigint, line_text string",
    "summary_lines": "line_id bigint, delivery_id bigint, line_text string",
    "user_profiles": "user_id bigint, age int, gender string, occupation string, zip string",
    "user_lines": "line_id bigint, line_text string",
    "films": "item_id bigint, title string, release_date string, video_release_date string, url string, "
    + ", ".join(f"genre_{code} int" for code in GENRE_CODES),
    "lookup_lines": "line_id bigint, list_name string, line_text string",
    "user_vectors": "user_id bigint, embedding array<float>",
    "item_vectors": "item_id bigint, embedding array<float>",
    "train_triples": "triple_id bigint, step_no int, user_id bigint, pos_item_id bigint, neg_item_id bigint",
}

# Force static overwrite, regardless of the session default, so a rerun leaves no stale partitions.
STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    **SUCCESS_MARKER_OPTIONS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_stored_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user and item vectors as one DataFrame: ``kind``, ``id``, ``embedding``."""
    return union_as_nodes(
        read_table(spark, data_dir, "user_vectors"),
        read_table(spark, data_dir, "item_vectors"),
    )


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    df.write.options(**STATIC_OVERWRITE_OPTIONS).parquet(
        path, mode="overwrite", partitionBy=list(partition_by) or None
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def create_report_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from metrics collected by a driver loop, one row per iteration."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(arrow_table, schema)
