"""Five-stage pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame``, where ``sf_dir`` is the directory
containing ``documents``, ``labels`` and ``benchmark``. Each stage consumes the full output of the
previous one, and all but the last preserve the columns of ``docs``. See the operator docstrings for
how nulls, empty texts, duplicate rows and extra columns are handled.

Stages whose final pass runs in Python materialize it inside a ``workspace``. If deferred to the caller's
write, that pass would use the session's much larger batches, and a task holds several copies of a batch.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm import jobs
from reelgraph.llm.corpus import LARGE_ROW_WRITE_OPTIONS, read_corpus_table, workspace
from reelgraph.llm.decontamination import Decontaminator
from reelgraph.llm.jaccard_join import JaccardJoin
from reelgraph.llm.line_dedup import drop_common_lines
from reelgraph.scratch import Scratch, resolve_output_folder


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose toxic clauses reach the toxicity threshold."""
    model = jobs.toxicity_model(spark, sf_dir)
    with workspace(spark) as scratch:
        return scratch.table(
            model.drop_toxic(docs, jobs.TOXICITY_THRESHOLD), **LARGE_ROW_WRITE_OPTIONS
        )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in many documents, and recompute ``n_chars`` where the text changes."""
    cleaned_df = drop_common_lines(
        docs.select("doc_id", "text", F.struct("*").alias("document"))
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.size("dropped_lines") > 0, text_length).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return cleaned_df.select(document.alias("document")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates."""
    return JaccardJoin().keep_one_per_group(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return Decontaminator().drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens, and return the position of each piece."""
    with workspace(spark) as scratch:
        return scratch.table(jobs.piece_report(docs))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, write each result to ``<output_dir>/<stage>``, and return the last.

    ``output_dir`` must not contain results from a previous run.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    base_path = resolve_output_folder(spark, output_dir)
    for name, stage in STAGES:
        with Scratch(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(f"{base_path}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{base_path}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    print(
        f"{run(session, arguments.data_dir, arguments.output_dir).count()} pieces packed"
    )
