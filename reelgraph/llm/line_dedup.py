"""Line-level deduplication of boilerplate shared by many documents, such as menus, footers and licence notices."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.corpus import (
    join_results,
    row_key,
    text_or_empty,
    unique_column_name,
    workspace,
)
from reelgraph.llm.line_index import LineIndex
from reelgraph.scratch import Scratch, materialize

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def drop_common_lines(
    docs: DataFrame,
    min_docs: int = 5,
    min_chars: int = 40,
    batches: int = 4,
    index: LineIndex | None = None,
) -> DataFrame:
    """Drop lines that appear in at least ``min_docs`` documents, except from the document with the largest id.

    Lines are split on ``\\n``, trimmed of ASCII whitespace, lowercased (A-Z only) and compared by a 128-bit
    hash. Lines shorter than ``min_chars`` code points after trimming are never dropped. Replaces ``text`` with
    the remaining lines and adds ``n_lines`` (the original count) and ``dropped_lines`` (zero-based indices).

    Documents are added to ``index`` in ``batches`` batches to limit the size of each shuffle. Pass a
    persistent index to also count documents from earlier calls; each document must be submitted only once.

    A null or empty text counts as one empty line and is left unchanged. Rows with the same id count as
    one document, as do all rows with a null id, which sorts below every other id.
    """
    spark = docs.sparkSession
    with workspace(spark) as result_scratch:
        index = index or LineIndex(spark, Scratch(spark).path)
        lines = materialize(_hash_lines(docs, min_chars))
        occurrences = lines.select("line_hash", "key.doc_id")
        for batch_id in range(batches):
            index.add(
                occurrences.where(
                    F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch_id
                )
            )

        common = lines.join(materialize(index.common_lines(min_docs)), "line_hash")
        duplicates = common.where(~F.col("key.doc_id").eqNullSafe(F.col("keeper")))
        dropped = result_scratch.table(
            duplicates.groupBy("key").agg(
                F.sort_array(F.collect_set("line")).alias("dropped_lines")
            )
        )
    return _remove_dropped_lines(join_results(docs, dropped))


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = docs.select(row_key().alias("key"), "text").select(
        "key", F.posexplode(_split_lines()).alias("line", "content")
    )
    trimmed = lines.withColumn("content", F.btrim("content", F.lit(_WHITE_SPACE)))
    is_ascii = F.length("content") == F.octet_length("content")
    # lower() is much faster than translate(), but would also lowercase non-ASCII letters.
    lowercased = F.when(is_ascii, F.lower("content")).otherwise(
        F.translate("content", string.ascii_uppercase, string.ascii_lowercase)
    )
    eligible_lines = trimmed.where(
        F.length(F.left("content", F.lit(min_chars))) == min_chars
    )
    return eligible_lines.select(
        "key", "line", F.unhex(F.md5(lowercased)).alias("line_hash")
    )


def _remove_dropped_lines(docs: DataFrame) -> DataFrame:
    lines_col = unique_column_name(docs, "lines")
    lines = F.col(lines_col)
    dropped = F.col("dropped_lines")
    remaining_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped),
        lambda i: lines[i],
    )
    output_columns = {
        "text": F.when(dropped.isNull(), F.col("text")).otherwise(
            F.array_join(remaining_lines, "\n")
        ),
        "n_lines": F.size(lines).cast("bigint"),
        "dropped_lines": F.coalesce(dropped, F.array().cast("array<int>")),
    }
    return (
        docs.withColumn(lines_col, _split_lines())
        .withColumns(output_columns)
        .drop(lines_col)
    )
