"""Parsing and validation of user profiles, delivered as ``user_id|age|gender|occupation|zip``."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.functions.text import trim_to_null, parse_unsigned_int
from reelgraph.operators.joins import skew_aware_join

TEXT_FIELDS = ["gender", "occupation", "zip"]

_AGE_DIGITS = 3


def parse_profiles(lines: DataFrame) -> DataFrame:
    """Return one typed row per user, parsed from the latest line with five fields and a numeric id."""
    fields = F.split("line_text", r"\|")
    user_id, age, *text_columns = (
        trim_to_null(F.get(fields, index)) for index in range(5)
    )
    profile = F.struct(
        parse_unsigned_int(age, _AGE_DIGITS).cast("int").alias("age"),
        *(column.alias(name) for column, name in zip(text_columns, TEXT_FIELDS)),
    )
    parsed = lines.where(F.size(fields) == 5).withColumns(
        {"user_id": parse_unsigned_int(user_id), "row": profile}
    )
    latest = (
        parsed.where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.max_by("row", "line_id").alias("row"))
    )
    return latest.select("user_id", "row.*")


def with_occupation_check(profiles: DataFrame, lookup_lines: DataFrame) -> DataFrame:
    """Add ``occupation_known``: whether the occupation is in the lookup list (case-insensitive)."""
    occupations = (
        lookup_lines.where("list_name = 'occupation'")
        .selectExpr("lower(trim(line_text)) AS _listed")
        .distinct()
    )
    with_join_key = profiles.withColumn("_listed", F.lower("occupation"))
    joined = skew_aware_join(
        with_join_key, occupations.withColumn("_found", F.lit(True)), "_listed", "left"
    )
    return joined.select(
        *profiles.columns, F.col("_found").isNotNull().alias("occupation_known")
    )


def is_complete() -> Column:
    """Return a predicate for profiles with a non-null age and no null or blank text field."""
    return reduce(
        and_,
        (trim_to_null(F.col(name)).isNotNull() for name in TEXT_FIELDS),
        F.col("age").isNotNull(),
    )
