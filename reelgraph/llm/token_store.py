"""On-disk storage for token ids, compressed per document with a shared zstandard dictionary.

Short documents compress poorly on their own, and compressing many together would mean decompressing
them all to read one. A dictionary trained on id arrays gives each frame that shared context while
preserving random access.

A store is a directory with two Parquet tables:

``blocks``
    Groups of documents in ascending id order. ``frames`` holds one zstandard frame per document, and
    ``entries`` indexes them: document id, frame byte offset and size, and token offset in the partition.
``manifest``
    One row, written last: the dictionary, its SHA-256, the dtype of the stored ids, and the token
    offset of each partition. Blocks also record the hash, so mixing two stores is detected.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from hashlib import sha256
from operator import or_

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.corpus import (
    LARGE_ROW_WRITE_OPTIONS,
    to_keyed_bytes,
    list_array,
    compute_partition_offsets,
    slice_batches,
    workspace,
)
from reelgraph.llm.samples import bounded_sample
from reelgraph.llm.tokenizing import ID_TYPE, TEXT_BYTES_PER_CALL, SharedEncoder
from reelgraph.sources.tables import create_report_table

BLOCK_BYTES = 256 << 10

_BLOCK_SCHEMA = (
    "partition bigint, n_tokens bigint, dictionary_sha256 string, frames binary, "
    "entries array<struct<doc_id: bigint, offset: bigint, size: bigint, tokens_before: bigint>>"
)
_MANIFEST_SCHEMA = "dictionary binary, dictionary_sha256 string, id_type string, partition_starts array<bigint>"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_SHORT_TEXT_BYTES = 4096


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    eos_id: int,
    dictionary_bytes: int = 110 << 10,
    dictionary_docs: int = 3000,
    compression_level: int = 3,
) -> "TokenStore":
    """Tokenize every text, append ``eos_id``, and write the token ids in ascending ``doc_id`` order.

    The dictionary is trained on the short texts in a sample of at most ``dictionary_docs`` documents,
    and is empty if there are too few. A null text is treated as empty and yields only ``eos_id``.
    Null document ids sort first, and rows that share an id are all stored, ordered by text hash.
    ``store_dir`` must not already contain a store.
    """
    spark = docs.sparkSession
    texts = to_keyed_bytes(docs)
    encoder = SharedEncoder(spark, tokenizer_path, eos_id)
    dictionary = _train_dictionary(
        texts, encoder, dictionary_bytes, dictionary_docs, compression_level
    )
    digest = sha256(dictionary).hexdigest()

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            compression_level, zstd_dict, write_checksum=True, write_dict_id=False
        )
        tokens_written = 0
        for batch in slice_batches(batches, "data", TEXT_BYTES_PER_CALL):
            ids, lengths = encoder.encode(batch["data"])
            starts = np.cumsum(lengths) - lengths
            frames = [
                compressor.compress(doc_tokens)
                for doc_tokens in np.split(ids, starts[1:])
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "frame": frames,
                "n_tokens": lengths,
                "before": tokens_written + starts,
            }
            for documents in slice_batches(
                [pa.record_batch(columns)], "frame", BLOCK_BYTES
            ):
                yield _build_block(documents, digest)
            tokens_written += len(ids)

    sort_keys = ["key.doc_id", "key.text_hash"]
    sorted_texts = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("key.doc_id", "data")
    )
    doc_id_bounds = {
        "first_doc_id": F.array_min("entries.doc_id"),
        "last_doc_id": F.array_max("entries.doc_id"),
    }
    blocks = sorted_texts.mapInArrow(compress, _BLOCK_SCHEMA).withColumns(doc_id_bounds)
    with workspace(spark):
        blocks.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(f"{store_dir}/blocks")

    partition_offsets = compute_partition_offsets(
        spark.read.schema(_BLOCK_SCHEMA).parquet(f"{store_dir}/blocks")
    )
    manifest = create_report_table(
        spark,
        [(dictionary, digest, encoder.dtype.str, partition_offsets)],
        _MANIFEST_SCHEMA,
    )
    manifest.write.parquet(f"{store_dir}/manifest")
    return TokenStore(spark, store_dir)


class TokenStore:
    """Reads documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, regardless of their width on disk.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.manifest = (
            spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{store_dir}/manifest").first()
        )
        self.blocks = spark.read.parquet(f"{store_dir}/blocks")
        if (
            sha256(self.manifest.dictionary).hexdigest()
            != self.manifest.dictionary_sha256
        ):
            raise ValueError(f"the dictionary in {store_dir} does not match its hash")

    def read(self) -> DataFrame:
        """Decode all documents, without a shuffle."""
        return self._decode(self.blocks)

    def fetch(self, doc_ids: Sequence[int]) -> DataFrame:
        """Look up a few documents by id, reading only their row groups and decompressing only their frames."""
        range_predicates = (
            (F.col("first_doc_id") <= doc_id) & (F.col("last_doc_id") >= doc_id)
            for doc_id in doc_ids
        )
        matching_entries = F.filter(
            "entries", lambda entry: entry.doc_id.isin(list(doc_ids))
        )
        return self._decode(
            self.blocks.where(reduce(or_, range_predicates, F.lit(False))).withColumn(
                "entries", matching_entries
            )
        )

    def _decode(self, blocks: DataFrame) -> DataFrame:
        dictionary, digest, id_type, partition_offsets = self.manifest

        def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(bytes(dictionary))
            )
            for batch in slice_batches(batches, "frames", 4 * BLOCK_BYTES):
                rows = []
                for block in batch.to_pylist():
                    if block["dictionary_sha256"] != digest:
                        raise ValueError(
                            "a block was compressed under another dictionary"
                        )
                    for doc_id, offset, size, tokens_before in (
                        entry.values() for entry in block["entries"]
                    ):
                        ids = np.frombuffer(
                            decompressor.decompress(
                                block["frames"][offset : offset + size]
                            ),
                            id_type,
                        )
                        start = partition_offsets[block["partition"]] + tokens_before
                        rows.append(
                            (doc_id, start, len(ids), ids.astype(ID_TYPE).tobytes())
                        )
                if rows:
                    *int_columns, ids = zip(*rows, strict=True)
                    columns = [
                        *(pa.array(column, pa.int64()) for column in int_columns),
                        pa.array(ids),
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )

        return blocks.select(
            "partition", "dictionary_sha256", "frames", "entries"
        ).mapInArrow(decompress, _DOCUMENT_SCHEMA)


def _train_dictionary(
    texts: DataFrame,
    encoder: SharedEncoder,
    dictionary_bytes: int,
    max_docs: int,
    compression_level: int,
) -> bytes:
    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "data", TEXT_BYTES_PER_CALL):
            ids, lengths = encoder.encode(batch["data"])
            yield pa.record_batch(
                {
                    "ids": [
                        doc_tokens.tobytes()
                        for doc_tokens in np.split(ids, np.cumsum(lengths)[:-1])
                    ]
                }
            )

    sample = bounded_sample(
        texts, max_docs, F.xxhash64("key"), where=F.length("data") <= _SHORT_TEXT_BYTES
    )
    training_data = sorted(
        sample.select("data")
        .mapInArrow(serialize, "ids binary")
        .toArrow()["ids"]
        .to_pylist()
    )
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, training_data, k=64, d=6, level=compression_level
        ).as_bytes()
    except zstandard.ZstdError:  # not enough training data
        return b""


def _build_block(documents: pa.RecordBatch, digest: str) -> pa.RecordBatch:
    frames = documents["frame"].to_pylist()
    sizes = np.array([len(frame) for frame in frames])
    entries = pa.StructArray.from_arrays(
        [documents["doc_id"], np.cumsum(sizes) - sizes, sizes, documents["before"]],
        ["doc_id", "offset", "size", "tokens_before"],
    )
    return pa.record_batch(
        {
            "partition": [TaskContext.get().partitionId()],
            "n_tokens": [documents["n_tokens"].sum().as_py()],
            "dictionary_sha256": [digest],
            "frames": [b"".join(frames)],
            "entries": list_array(entries, [len(entries)]),
        }
    )
