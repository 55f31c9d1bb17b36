"""Compression-based text quality classifier.

One zstandard dictionary is trained on good text and another on bad text. A text compresses better
with the dictionary of its own class, so the difference in compressed size, normalised by text length,
measures quality. Logistic calibration on separate labelled texts converts that to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.calibration import Calibration
from reelgraph.llm.corpus import text_bytes, workspace
from reelgraph.llm.samples import LABELS, sample_labelled_texts

# Compress in chunks, since a long text would mostly match against itself rather than the dictionary.
CHUNK_BYTES = 1024

_COMPRESSION_LEVEL = 3
_DICTIONARY_CHUNKS = 8000
# Text length at which the measured compressed sizes and the prior for very short texts have equal weight.
_SMOOTHING_BYTES = 64
_DEFAULT_CALIBRATION = Calibration(0.0, (1.0, 0.0))


@dataclass(frozen=True)
class QualityModel:
    bad_dictionary: bytes
    good_dictionary: bytes
    calibration: Calibration = _DEFAULT_CALIBRATION

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``saving`` (bytes the good dictionary saves over the bad, as a percentage of text size) and ``score`` (0 to 1).

        Requires no shuffle. Null and empty texts have zero saving and score like very short labelled texts.
        """
        features = self.measures()
        return docs.withColumns(
            {"saving": features[0], "score": self.calibration.probability(features)}
        )

    def measures(self) -> list[Column]:
        """Return the feature columns: the normalised difference in compressed size and the smoothing weight."""
        dictionaries = (self.bad_dictionary, self.good_dictionary)

        @F.arrow_udf("bigint")
        def size_difference(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compress_bad, compress_good = (
                zstandard.ZstdCompressor(
                    _COMPRESSION_LEVEL,
                    zstandard.ZstdCompressionDict(dictionary),
                    write_dict_id=False,
                ).compress
                for dictionary in dictionaries
            )
            for texts in batches:
                diffs = (
                    sum(
                        len(compress_bad(chunk)) - len(compress_good(chunk))
                        for chunk in _iter_chunks(text.as_py())
                    )
                    for text in texts
                )
                yield pa.array(diffs, pa.int64())

        smoothed_size = F.length(text_bytes()) + _SMOOTHING_BYTES
        return [
            100 * size_difference(text_bytes()) / smoothed_size,
            _SMOOTHING_BYTES / smoothed_size,
        ]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 6000,
    dictionary_bytes: int = 110 << 10,
) -> QualityModel:
    """Fit the model on at most ``max_per_label`` documents per class; ``labels`` has ``doc_id`` and ``label`` columns.

    Half of the texts train the dictionaries and half fit the calibration, with duplicates in the same split.
    A label with no texts gets an empty dictionary; with no labels at all, every score is 0.5.
    """
    with workspace(docs.sparkSession):
        sample = sample_labelled_texts(docs, labels, max_per_label)
        is_calibration = F.pmod(F.xxhash64("text"), F.lit(2)) == 0
        texts_by_label = (
            sample.where(~is_calibration & (F.col("label") == label))
            for label in LABELS
        )
        model = QualityModel(
            *(_train_dictionary(texts, dictionary_bytes) for texts in texts_by_label)
        )
        return replace(
            model,
            calibration=_DEFAULT_CALIBRATION.fitted(
                sample.where(is_calibration), model.measures()
            ),
        )


def _train_dictionary(texts: DataFrame, dictionary_bytes: int) -> bytes:
    """Train a dictionary on a bounded number of chunks, sampled round-robin so that long texts do not dominate."""
    data = text_bytes()
    max_start = F.greatest(F.least(F.length(data), F.lit(dictionary_bytes)), F.lit(1))
    chunk_starts = texts.select(
        "text",
        F.explode(F.sequence(F.lit(1), max_start, F.lit(CHUNK_BYTES))).alias("start"),
    )
    chunks = chunk_starts.select(
        "start", F.substring(data, F.col("start"), CHUNK_BYTES).alias("chunk")
    )
    samples = (
        chunks.orderBy("start", F.xxhash64("chunk"))
        .limit(_DICTIONARY_CHUNKS)
        .toArrow()["chunk"]
        .to_pylist()
    )
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except (
        zstandard.ZstdError
    ):  # Too little training data; use the raw text as the dictionary.
        return b"".join(samples)[:dictionary_bytes]


def _iter_chunks(text: bytes) -> Iterator[bytes]:
    return (
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    )
