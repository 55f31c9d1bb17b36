"""Read text files as DataFrames of numbered lines, the input format of all parsers."""

from pyspark.sql import DataFrame, SparkSession

from reelgraph.operators.positions import ROW_BITS, with_row_number
from reelgraph.scratch import materialize


def read_lines(
    spark: SparkSession, path: str, stable_deliveries: bool = False
) -> DataFrame:
    """Read a file, directory or glob as ``line_id``, ``delivery_id``, ``line_text``.

    ``line_id`` is unique and increases, with gaps, by file name and position in the file.
    ``delivery_id`` is the file's sequence number or, with ``stable_deliveries``, a hash of its path that
    does not change when files are added. Only the input splits are sorted, not the lines. The lines are
    materialized first because Spark splits files differently when the number of executors changes.
    """
    split_key = ["file", "offset"]
    lines = materialize(
        spark.read.text(path).selectExpr(
            "value AS line_text",
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS offset",
            f"monotonically_increasing_id() & {(1 << ROW_BITS) - 1} AS row_no",
        ),
        **{"parquet.enable.dictionary#file": "true"},
    )
    splits = materialize(lines.select(split_key).distinct())
    files = splits.select("file").distinct()
    if stable_deliveries:
        files = files.selectExpr("file", "xxhash64(file) AS delivery_id")
    else:
        files = with_row_number(files, ["file"], "delivery_id")
    numbered_splits = materialize(
        with_row_number(splits, split_key, "split_no").join(files, "file")
    )
    line_id_sql = f"shiftleft(split_no, {ROW_BITS}) + row_no AS line_id"
    return lines.join(numbered_splits, split_key).selectExpr(
        line_id_sql, "delivery_id", "line_text"
    )
