"""Readers and parsers for the film catalogue, its genre flags and the genre name lookup."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.functions.text import (
    parse_day_month_year,
    trim_to_null,
    parse_unsigned_int,
)
from reelgraph.sources.tables import GENRE_CODES, SCHEMAS

_CODE_DIGITS = 9


def read_film_files(
    spark: SparkSession, path: str, separator: str = "|", encoding: str = "UTF-8"
) -> DataFrame:
    """Read unquoted catalogue files using the films table schema."""
    return spark.read.csv(
        path, SCHEMAS["films"], sep=separator, encoding=encoding, quote=""
    )


def parse_catalogue(films: DataFrame) -> DataFrame:
    """Return one row per film with trimmed strings, parsed dates and ``genre_codes``."""
    return films.select(
        "item_id",
        trim_to_null(F.col("title")).alias("title"),
        *(
            parse_day_month_year(F.col(name)).alias(name)
            for name in ("release_date", "video_release_date")
        ),
        trim_to_null(F.col("url")).alias("url"),
        _genre_codes().alias("genre_codes"),
    )


def explode_genres(films: DataFrame) -> DataFrame:
    """Return one row per film and genre: ``item_id``, ``genre_code``."""
    return films.select("item_id", F.explode(_genre_codes()).alias("genre_code"))


def parse_genre_names(lookup_lines: DataFrame) -> DataFrame:
    """Parse ``name|code`` lines into ``genre_code`` and ``genre_name``, keeping the first valid line per code."""
    fields = F.split("line_text", r"\|")
    name, code = (trim_to_null(F.get(fields, index)) for index in range(2))
    genre_lines = lookup_lines.where(
        (F.col("list_name") == "genre") & (F.size(fields) == 2)
    )
    parsed = genre_lines.select(
        "line_id",
        name.alias("name"),
        parse_unsigned_int(code, _CODE_DIGITS).cast("int").alias("genre_code"),
    )
    return (
        parsed.dropna()
        .groupBy("genre_code")
        .agg(F.min_by("name", "line_id").alias("genre_name"))
    )


def _genre_codes() -> Column:
    codes_sql = ", ".join(f"if(genre_{code} = 1, {code}, NULL)" for code in GENRE_CODES)
    return F.expr(f"array_compact(array({codes_sql}))")
