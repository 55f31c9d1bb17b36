"""Sequence packing: concatenate all documents and split them into fixed-length training sequences.

The first pass tokenizes the texts and stores each partition's token stream. Prefix sums over the
partition token counts give every token a global offset, and the second pass splits the global stream
into windows. Only the few windows that span a boundary between stored blocks are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.corpus import (
    LARGE_ROW_WRITE_OPTIONS,
    list_array,
    compute_partition_offsets,
    slice_batches,
    text_bytes,
    workspace,
)
from reelgraph.llm.tokenizing import ID_TYPE, TEXT_BYTES_PER_CALL, SharedEncoder

_BLOCK_SCHEMA = (
    "partition bigint, tokens_before bigint, n_tokens bigint, ids binary, "
    "doc_ids array<bigint>, doc_tokens array<bigint>"
)
_BOUNDARY_FIELDS = ["doc_id", "start", "length", "doc_tokens", "offset"]
_WINDOW_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, "
    f"boundaries array<struct<{', '.join(f'{name}: bigint' for name in _BOUNDARY_FIELDS)}>>"
)


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    seq_len: int = 1024,
    pad_id: int | None = None,
) -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of ``seq_len`` tokens.

    Returns ``sequence_id`` (consecutive from 0), ``n_tokens``, ``ids`` (little-endian unsigned 32-bit
    integers) and ``boundaries``, which lists each document segment's ``doc_id``, its ``start`` in the
    document, its ``length``, the document's total ``doc_tokens`` and its ``offset`` in the sequence.

    Only the last sequence can be short. Unless its length is a power of two, it is padded with
    ``pad_id`` (default: ``end_id``). Documents are packed in input order. Null text is treated as
    empty, and rows with a null or duplicate id are packed like any other.
    """
    if seq_len < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = SharedEncoder(docs.sparkSession, tokenizer_path, end_id)
    with workspace(docs.sparkSession) as result_scratch:
        blocks = result_scratch.table(
            _tokenize_to_blocks(docs, encoder), **LARGE_ROW_WRITE_OPTIONS
        )
    partition_offsets = compute_partition_offsets(blocks)
    stored_dtype = encoder.dtype

    def build_windows(complete: bool) -> DataFrame:
        def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (row for batch in batches for row in batch.to_struct_array()):
                block_start = (
                    partition_offsets[block["partition"].as_py()]
                    + block["tokens_before"].as_py()
                )
                block_end = block_start + block["n_tokens"].as_py()
                aligned_start = min(block_end, block_start + -block_start % seq_len)
                aligned_end = max(aligned_start, block_end - block_end % seq_len)
                for start, end in (
                    [(aligned_start, aligned_end)]
                    if complete
                    else [(block_start, aligned_start), (aligned_end, block_end)]
                ):
                    if start < end:
                        yield _split_into_windows(
                            block,
                            stored_dtype,
                            block_start,
                            np.r_[start:end:seq_len, end],
                            seq_len,
                        )

        return blocks.mapInArrow(split_blocks, _WINDOW_SCHEMA)

    merged_windows = _merge_fragments(
        build_windows(complete=False), seq_len, end_id if pad_id is None else pad_id
    )
    return build_windows(complete=True).unionByName(merged_windows)


def explode_sequences(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per document segment, with that segment's token ``ids``."""
    segments = sequences.select("sequence_id", "ids", F.inline("boundaries"))
    byte_offset, byte_length = (
        (F.col(name) * ID_TYPE.itemsize).cast("int") for name in ("offset", "length")
    )
    return segments.withColumn("ids", F.substring("ids", byte_offset + 1, byte_length))


def _tokenize_to_blocks(docs: DataFrame, encoder: SharedEncoder) -> DataFrame:
    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in slice_batches(batches, "data", TEXT_BYTES_PER_CALL):
            ids, lengths = encoder.encode(batch["data"])
            yield pa.record_batch(
                {
                    "partition": [TaskContext.get().partitionId()],
                    "tokens_before": [token_offset],
                    "n_tokens": [len(ids)],
                    "ids": [ids.tobytes()],
                    "doc_ids": list_array(batch["doc_id"], [len(batch)]),
                    "doc_tokens": list_array(lengths, [len(batch)]),
                }
            )
            token_offset += len(ids)

    return docs.select(
        F.col("doc_id").cast("bigint"), text_bytes().alias("data")
    ).mapInArrow(tokenize_partition, _BLOCK_SCHEMA)


def _split_into_windows(
    block: pa.StructScalar,
    dtype: np.dtype,
    block_start: int,
    splits: np.ndarray,
    seq_len: int,
) -> pa.RecordBatch:
    """Split a block starting at global offset ``block_start`` into windows delimited by the global offsets ``splits``."""
    ids = np.frombuffer(block["ids"].as_buffer(), dtype)
    doc_tokens = block["doc_tokens"].values.to_numpy()
    doc_starts = block_start + np.cumsum(doc_tokens) - doc_tokens

    bounds = np.union1d(
        splits, doc_starts[(doc_starts > splits[0]) & (doc_starts < splits[-1])]
    )
    segment_starts = bounds[:-1]
    doc_idx = np.searchsorted(doc_starts, segment_starts, "right") - 1
    doc_ids = block["doc_ids"].values.take(doc_idx)
    columns = [
        doc_ids,
        segment_starts - doc_starts[doc_idx],
        np.diff(bounds),
        doc_tokens[doc_idx],
        segment_starts % seq_len,
    ]
    return pa.record_batch(
        {
            "sequence_id": splits[:-1] // seq_len,
            "n_tokens": np.diff(splits),
            "ids": [
                window.astype(ID_TYPE).tobytes()
                for window in np.split(ids, splits - block_start)[1:-1]
            ],
            "boundaries": list_array(
                pa.StructArray.from_arrays(columns, _BOUNDARY_FIELDS),
                np.diff(bounds.searchsorted(splits)),
            ),
        }
    )


def _merge_fragments(fragments: DataFrame, seq_len: int, pad_id: int) -> DataFrame:
    """Reassemble windows that span multiple blocks. Each window has at most ``seq_len`` fragments."""
    fragment = F.struct(F.col("boundaries")[0].offset, "ids", "boundaries")
    grouped = fragments.groupBy("sequence_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sort_array(F.collect_list(fragment)).alias("fragments"),
    )
    ids = F.aggregate("fragments.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.rpad(
        ids, seq_len * ID_TYPE.itemsize, F.lit(np.array([pad_id], ID_TYPE).tobytes())
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        F.flatten("fragments.boundaries").alias("boundaries"),
    )
