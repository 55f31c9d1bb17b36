"""Encoding and parsing of rating messages, which are UTF-8 JSON objects with four integer fields."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.functions.text import anchor_pattern
from reelgraph.operators.nodes import PAIR_KEY, drop_null_ids
from reelgraph.sources.tables import read_table

# Payload fields and their types, and the event columns they map to.
PAYLOAD_SCHEMA = {
    "user_id": "int",
    "item_id": "int",
    "rating": "int",
    "timestamp": "bigint",
}
EVENT_SCHEMA = {
    "user_id": "bigint",
    "item_id": "bigint",
    "rating": "int",
    "rated_at": "bigint",
}

EVENT_COLUMNS = list(EVENT_SCHEMA)
EVENT_DDL = ", ".join(f"{name} {dtype}" for name, dtype in EVENT_SCHEMA.items())

# A canonical payload interleaves these fragments with the four field values.
_PAYLOAD_FRAGMENTS = [
    '{"user_id": ',
    ', "item_id": ',
    ', "rating": ',
    ', "timestamp": ',
    "}",
]

# Unsigned integers without leading zeros, limited in length so they cannot overflow their type.
_INTEGER_PATTERNS = {"int": "(?:0|[1-9][0-9]{0,8})", "bigint": "(?:0|[1-9][0-9]{0,17})"}


def encode_payload() -> Column:
    """Encode a row's four non-null event columns as a JSON string."""
    parts = [
        part
        for fragment, name in zip(_PAYLOAD_FRAGMENTS, EVENT_COLUMNS)
        for part in (F.lit(fragment), F.col(name).cast("string"))
    ]
    return F.concat(*parts, F.lit(_PAYLOAD_FRAGMENTS[-1]))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Replace ``payload`` with the four event columns in a batch or streaming DataFrame.

    A missing or mistyped value nulls only its own column. A payload that is not exactly one JSON
    object nulls all four. Nearly all payloads use the publisher's canonical format and take a
    substring fast path at half the cost of the JSON parser.
    """
    payload = F.col("payload").cast("string")
    # Filters are not pushed through a generator, so each payload is matched or parsed exactly once.
    with_json = messages.withColumn(
        "_json",
        F.explode(
            F.array(
                F.when(~_is_canonical_payload(payload), _parse_json_strict(payload))
            )
        ),
    )
    is_valid_sql = "size(_json) = 2 AND get(_json, 1)._end = sha2(payload, 256)"
    column_exprs = []
    for key, (name, dtype), next_fragment in zip(
        PAYLOAD_SCHEMA, EVENT_SCHEMA.items(), _PAYLOAD_FRAGMENTS[1:]
    ):
        fast_path_sql = f"TRY_CAST(substring_index(substring_index(string(payload), '{next_fragment}', 1), ' ', -1) AS {dtype})"
        column_exprs.append(
            f"CASE WHEN _json IS NULL THEN {fast_path_sql} WHEN {is_valid_sql} THEN get(_json, 0).{key} END AS {name}"
        )
    return with_json.selectExpr("* EXCEPT (payload, _json)", *column_exprs)


def parse_usable_events(messages: DataFrame) -> DataFrame:
    """Parse the messages and drop events with a null user or item id."""
    return drop_null_ids(parse_messages(messages))


def read_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user-item pairs from the archive and all recorded messages, including duplicates."""
    archive = read_table(spark, data_dir, "ratings")
    messages = read_table(spark, data_dir, "rating_messages")
    return (
        drop_null_ids(archive)
        .select(PAIR_KEY)
        .union(parse_usable_events(messages).select(PAIR_KEY))
    )


def _is_canonical_payload(payload: Column) -> Column:
    value_patterns = [
        *(_INTEGER_PATTERNS[dtype] for dtype in PAYLOAD_SCHEMA.values()),
        "",
    ]
    return payload.rlike(
        anchor_pattern(
            "".join(
                re.escape(fragment) + pattern
                for fragment, pattern in zip(_PAYLOAD_FRAGMENTS, value_patterns)
            )
        )
    )


def _parse_json_strict(payload: Column) -> Column:
    """Parse the payload wrapped in a JSON array with a trailing sentinel; the result is never null.

    ``from_json`` alone would accept trailing content after the object. With the wrapper, such content
    is detected by a missing or corrupted sentinel. The sentinel holds the hash of the payload, so a
    producer cannot forge it.
    """
    fields_ddl = ", ".join(f"{key}: {dtype}" for key, dtype in PAYLOAD_SCHEMA.items())
    wrapped = F.concat(
        F.lit("["),
        F.try_validate_utf8(payload),
        F.lit(',{"_end":"'),
        F.sha2(payload, 256),
        F.lit('"}]'),
    )
    parsed = F.from_json(
        wrapped,
        f"array<struct<{fields_ddl}, _end: string>>",
        {"allowSingleQuotes": "false"},
    )
    return F.coalesce(parsed, F.array())
