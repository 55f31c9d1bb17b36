"""Dataset summaries: ``<count> <label>`` lines, where the label is 'users', 'items' or 'ratings'."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.functions.text import MAX_DIGITS, anchor_pattern

LABELS = ["users", "items", "ratings"]

_LINE_PATTERN = anchor_pattern(f"([0-9]{{1,{MAX_DIGITS}}}) +(?i)({'|'.join(LABELS)})")


def summary_counts() -> list[Column]:
    """Return the aggregate expressions for a ratings summary, aliased by label."""
    counts = (F.count_distinct("user_id"), F.count_distinct("item_id"), F.count("*"))
    return [count.alias(label) for count, label in zip(counts, LABELS)]


def parse_declared_counts(lines: DataFrame) -> DataFrame:
    """Return one row per delivery and one column per label, holding its last valid count or null."""
    count, label = (
        F.regexp_extract(F.trim("line_text"), _LINE_PATTERN, group) for group in (1, 2)
    )
    declared_counts = lines.select(
        "delivery_id",
        "line_id",
        count.try_cast("bigint").alias("count"),
        label.alias("label"),
    )
    latest_count_exprs = (
        f"max_by(count, line_id) FILTER (WHERE label RLIKE '(?i){name}') AS {name}"
        for name in LABELS
    )
    return declared_counts.groupBy("delivery_id").agg(*map(F.expr, latest_count_exprs))


def write_summary(ratings: DataFrame, path: str) -> None:
    """Write the three summary lines for ``ratings`` as text."""
    lines = F.array(*(F.concat_ws(" ", label, F.lit(label)) for label in LABELS))
    ratings.agg(*summary_counts()).select(F.explode(lines)).write.mode(
        "overwrite"
    ).text(path)
