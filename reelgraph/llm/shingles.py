"""Word shingle sets for texts, represented as sorted 64-bit hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from reelgraph.llm.corpus import list_array, slice_batches

_SHINGLE_SET_SCHEMA = "size bigint, digest binary, shingles array<bigint>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all n-grams of ``shingle_size`` words.

    A shorter text yields one shingle, and a text with no words yields none.
    Words are split on ASCII whitespace, and A-Z are lowercased.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    num_shingles = max(1, len(words) - shingle_size + 1)
    shingles = word_hashes[:num_shingles]
    for offset in range(1, min(shingle_size, len(words))):
        shingles = shingles * _HASH_MULTIPLIER
        shingles ^= shingles >> 29
        shingles += word_hashes[offset : offset + num_shingles]
    sorted_shingles = np.sort(shingles.view(np.int64))
    return np.concatenate(
        [
            sorted_shingles[:1],
            sorted_shingles[1:][sorted_shingles[1:] != sorted_shingles[:-1]],
        ]
    )


def shingle_sets(
    texts: DataFrame, shingle_size: int, prefix_percent: int = 100
) -> DataFrame:
    """Replace the binary column ``data`` with its shingle set's ``size``, 128-bit ``digest`` and ``shingles``.

    ``shingles`` holds the lowest ``prefix_percent`` percent of the hashes, rounded up.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "data", 4 << 20):
            sets = [
                shingle_set(text, shingle_size) for text in batch["data"].to_pylist()
            ]
            prefixes = [
                shingles[: -(-len(shingles) * prefix_percent // 100)]
                for shingles in sets
            ]
            yield (
                batch.drop_columns("data")
                .append_column("size", pa.array(map(len, sets), pa.int64()))
                .append_column(
                    "digest", pa.array(map(xxh3_128_digest, sets), pa.binary())
                )
                .append_column(
                    "shingles", list_array(np.concatenate(prefixes), map(len, prefixes))
                )
            )

    return texts.mapInArrow(
        shingle_batches,
        StructType(
            [*texts.drop("data").schema, *StructType.fromDDL(_SHINGLE_SET_SCHEMA)]
        ),
    )
