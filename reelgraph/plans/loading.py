"""Jobs that ingest delivered files into typed tables, topics and databases."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelgraph.concurrency import run_concurrently
from reelgraph.operators.splits import TEST, TRAIN, split_every_fifth
from reelgraph.scratch import resolve_output_folder
from reelgraph.sources import catalogue, profiles, summaries
from reelgraph.sources.rating_files import (
    FIELDS,
    loadable_and_rejected,
    typed_ratings,
    well_formed_ratings,
)
from reelgraph.sources.stores import FolderStore, Store
from reelgraph.sources.tables import SCHEMAS, read_table, write_table
from reelgraph.sources.text_files import read_lines
from reelgraph.sources.topics import FolderTopic, publish_lines

# Supported input file types and their line formats.
FILE_KINDS = {
    "ratings": "user, item, rating and Unix seconds, tab-separated",
    "summaries": "a count, a space, and users, items or ratings; one file per rating file",
    "users": "user_id|age|gender|occupation|zip",
    "films": "item_id|title|release date|video release date|url and 19 genre flags",
    "genres": "name|code",
    "occupations": "one name per line",
}


def import_files(
    spark: SparkSession,
    data_dir: str,
    files: Mapping[str, str | None],
    encoding: str = "UTF-8",
) -> None:
    """Write the input tables derived from ``files``, which maps some or all of ``FILE_KINDS`` to paths."""

    def write_input(name: str, df: DataFrame) -> DataFrame:
        return write_table(
            df.to(StructType.fromDDL(SCHEMAS[name])), f"{data_dir}/{name}.parquet"
        )

    if path := files.get("ratings"):
        write_input(
            "ratings",
            typed_ratings(write_input("rating_lines", read_lines(spark, path))),
        )
    if path := files.get("summaries"):
        write_input("summary_lines", read_lines(spark, path))
    if path := files.get("users"):
        write_input(
            "user_profiles",
            profiles.parse_profiles(write_input("user_lines", read_lines(spark, path))),
        )
    if path := files.get("films"):
        write_input("films", catalogue.read_film_files(spark, path, encoding=encoding))
    lookup_paths = {
        "genre": files.get("genres"),
        "occupation": files.get("occupations"),
    }
    if lookup_dfs := [
        read_lines(spark, path).withColumn("list_name", F.lit(name))
        for name, path in lookup_paths.items()
        if path
    ]:
        write_input("lookup_lines", reduce(DataFrame.union, lookup_dfs))


def load_rating_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load rating lines into a typed table, and quarantine invalid lines with their raw text and rejection reason.

    Returns one row per line with its ``status``; the four rating fields are null unless the status is 'ok'.
    """
    output = resolve_output_folder(spark, output)
    valid, rejected = loadable_and_rejected(read_table(spark, data_dir, "rating_lines"))
    loaded, quarantined = run_concurrently(
        spark,
        lambda: write_table(valid, f"{output}/ratings"),
        lambda: write_table(rejected, f"{output}/quarantine"),
    )
    all_lines = loaded.withColumn("status", F.lit("ok")).unionByName(
        quarantined, allowMissingColumns=True
    )
    return all_lines.select("line_id", "delivery_id", "status", *FIELDS)


def load_user_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load profile lines into one typed row per user, with flags for known occupation and completeness."""
    parsed = profiles.parse_profiles(read_table(spark, data_dir, "user_lines"))
    checked = profiles.with_occupation_check(
        parsed, read_table(spark, data_dir, "lookup_lines")
    )
    flagged = checked.withColumn("complete", profiles.is_complete())
    return write_table(flagged, f"{resolve_output_folder(spark, output)}/profiles")


def load_film_catalogue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the catalogue with trimmed strings, parsed dates and an array of genre codes per film."""
    parsed = catalogue.parse_catalogue(read_table(spark, data_dir, "films"))
    return write_table(parsed, f"{resolve_output_folder(spark, output)}/catalogue")


def film_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the genre flags into one row per film and genre, and look up genre names where available."""
    genre_names = catalogue.parse_genre_names(
        read_table(spark, data_dir, "lookup_lines")
    )
    return (
        catalogue.explode_genres(read_table(spark, data_dir, "films"))
        .join(genre_names, "genre_code", "left")
        .select("item_id", "genre_code", "genre_name")
    )


def reconcile_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery's declared user, item and rating counts with the actual counts."""
    declared_counts = summaries.parse_declared_counts(
        read_table(spark, data_dir, "summary_lines")
    )
    lines = read_table(spark, data_dir, "rating_lines")
    parsed_counts = (
        well_formed_ratings(lines)
        .groupBy("delivery_id")
        .agg(*summaries.summary_counts())
    )
    actual_counts = (
        lines.select("delivery_id")
        .distinct()
        .join(parsed_counts, "delivery_id", "left")
    )

    joined = declared_counts.alias("declared").join(
        actual_counts.alias("arrived"), "delivery_id", "full"
    )
    stack_args = ", ".join(
        f"'{label}', declared.{label}, coalesce(arrived.{label}, 0)"
        for label in summaries.LABELS
    )
    unpivoted = joined.selectExpr(
        "delivery_id",
        f"stack({len(summaries.LABELS)}, {stack_args}) AS (label, declared, counted)",
    )
    return unpivoted.selectExpr("*", "declared <=> counted AS agrees")


def publish_rating_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each well-formed rating line as a JSON message, and return the topic's messages as text."""
    topic = FolderTopic(spark, f"{resolve_output_folder(spark, output)}/topic")
    publish_lines(read_table(spark, data_dir, "rating_lines"), topic)
    return topic.read().selectExpr("string(payload) AS payload")


def append_and_scan_rating_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Stage ratings for training by appending them to train and test tables, then read both back.

    Each table is appended in two batches: even line numbers, then odd. The tables are written to
    ``store``, which may be a database using the caller's credentials and defaults to a ``FolderStore``.
    """
    store = store or FolderStore(spark, resolve_output_folder(spark, output))
    split = split_every_fifth(read_table(spark, data_dir, "ratings"))

    def append_and_scan(side: str) -> DataFrame:
        table = store.table(side, SCHEMAS["ratings"])
        for parity in (0, 1):
            table.append(
                split.where(f"side = '{side}' AND pmod(line_no, 2) = {parity}"),
                batch_id=parity,
            )
        return table.query().withColumn("side", F.lit(side))

    return append_and_scan(TRAIN).union(append_and_scan(TEST))
