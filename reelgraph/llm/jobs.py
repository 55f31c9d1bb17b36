"""Predefined ``(spark, data_dir) -> DataFrame`` jobs that each run one operator over a full table.

The jobs pin the production parameters and output digests instead of the texts and token ids that
the underlying operators return.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.corpus import read_corpus_table, text_or_empty
from reelgraph.llm.decontamination import Decontaminator
from reelgraph.llm.embedding_dedup import embedding_components
from reelgraph.llm.jaccard_join import JaccardJoin
from reelgraph.llm.line_dedup import drop_common_lines
from reelgraph.llm.packing import pack_sequences, explode_sequences
from reelgraph.llm.quality import fit_quality_model
from reelgraph.llm.suffix_dedup import remove_duplicate_substrings
from reelgraph.llm.token_store import write_token_store
from reelgraph.llm.tokenizing import resolve_tokenizer_path
from reelgraph.llm.toxicity import ToxicityModel, fit_toxicity_model
from reelgraph.scratch import resolve_output_folder

QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.5, 0.3
STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0

# Maps each label to (number of folds, fold held out for measuring accuracy).
HOLDOUT_FOLDS = {"quality": (3, 1), "toxic": (4, 2)}


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the compression-based quality model, holding out a third of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, _load_training_labels(spark, data_dir, "quality"))
    return _select_predictions(model.score(docs), "quality", QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the clause-level toxicity model, holding out a quarter of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _select_predictions(
        toxicity_model(spark, data_dir).score(docs), "toxic", TOXICITY_THRESHOLD
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents in ``data_dir``, excluding the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return fit_toxicity_model(docs, _load_training_labels(spark, data_dir, "toxic"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 5-word shingle sets have a Jaccard similarity of at least 0.8."""
    return JaccardJoin().components(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95, keeping the lowest id in each cluster."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and report each document's removal counts and remaining-text digest."""
    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    report = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    # Rebalance to avoid many small files: the partitions were sized for full texts, not these narrow rows.
    return report.hint("rebalance")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with different numbers, names or units."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return (
        Decontaminator()
        .mark(docs, benchmark)
        .select(
            "doc_id",
            "contaminated",
            F.size(F.array_distinct("leaks.item_id")).cast("bigint").alias("n_items"),
            F.coalesce(F.array_max("leaks.coverage"), F.lit(0.0)).alias("coverage"),
            F.exists("leaks", lambda leak: leak.changed_slots > 0).alias(
                "reparameterised"
            ),
        )
    )


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop long lines shared by five or more documents and report each document's line counts and remaining-text digest."""
    return drop_common_lines(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("bigint").alias("n_dropped"),
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to the token store at ``<output>/tokens``, then read it back and summarize each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    store_path = f"{resolve_output_folder(spark, output)}/tokens"
    store = write_token_store(
        docs,
        store_path,
        resolve_tokenizer_path(STORE_TOKENIZER, tokenizer_dir),
        STORE_END_ID,
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1024-token sequences and report the position of each document segment."""
    return piece_report(read_corpus_table(spark, data_dir, "documents"), tokenizer_dir)


def piece_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` and return one row per document segment with a checksum of its token ids."""
    segments = explode_sequences(
        pack_sequences(
            docs,
            resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
            PACKING_END_ID,
        )
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _is_holdout(label: str) -> Column:
    n_folds, holdout_fold = HOLDOUT_FOLDS[label]
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(holdout_fold)


def _load_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.where(~_is_holdout(label)).select(
        "doc_id", F.col(label).alias("label")
    )


def _select_predictions(scored: DataFrame, label: str, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        _is_holdout(label).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
