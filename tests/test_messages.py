"""Tests for publishing and parsing rating messages. The malformed payloads are synthetic."""

import json
from hashlib import sha256

import pytest
from reelgraph.sources.messages import parse_messages
from tests.support import rows
from tests.tiny_data import make_payload

NULL_EVENT = (None, None, None, None)
PARSE_CASES = [
    (make_payload(1, 2, 3, 4), (1, 2, 3, 4)),
    (make_payload(0, 999_999_999, 0, 10**18 - 1), (0, 999_999_999, 0, 10**18 - 1)),
    (
        make_payload(2**31 - 1, -(2**31), -1, 2**63 - 1),
        (2**31 - 1, -(2**31), -1, 2**63 - 1),
    ),
    (make_payload(2**31, 2, 2**31, 2**63), (None, 2, None, None)),
    (make_payload(7.0, "7", None, 4), (None, None, None, 4)),
    (make_payload(1, 2, float("nan"), True), (1, 2, None, None)),
    (make_payload({"user_id": 5}, [2], 3, 4), (None, None, 3, 4)),
    (
        b' {"timestamp":4,\n"note":{"rating":9},"item_id":2,"user_id":1} ',
        (1, 2, None, 4),
    ),
    (b'{"User_id": 1, "item_id": 2}', (None, 2, None, None)),
    (b'{"user_id": 01, "item_id": 2, "rating": 3, "timestamp": 4}', NULL_EVENT),
    (b"{'user_id': 1, 'item_id': 2}", NULL_EVENT),
    (b'{"user_id": 1, "item_id": 2, "note": "\xff"}', NULL_EVENT),
    (make_payload(1, 2)[:-1], NULL_EVENT),
    (make_payload(1, 2) + b"}", NULL_EVENT),
    (make_payload(1, 2) * 2, NULL_EVENT),
    (make_payload(1, 2) + b"," + make_payload(1, 2), NULL_EVENT),
    (b"[" + make_payload(1, 2) + b"]", NULL_EVENT),
    (make_payload(1, 2) + b',{"_end":true}] junk', NULL_EVENT),
    (
        make_payload(1, 2)
        + b',{"_end":"'
        + sha256(make_payload(1, 2)).hexdigest().encode()
        + b'"}] junk',
        NULL_EVENT,
    ),
    (b"7", NULL_EVENT),
    (b"null", NULL_EVENT),
    (b"", NULL_EVENT),
    (None, NULL_EVENT),
]


def make_lines_df(spark, *lines: str):
    return spark.createDataFrame(
        list(enumerate(lines)), "line_id bigint, line_text string"
    )


def test_parses_each_payload_field_independently(spark):
    messages = [(index, payload) for index, (payload, _) in enumerate(PARSE_CASES)]
    parsed_df = parse_messages(
        spark.createDataFrame(messages, "number int, payload binary")
    )
    assert [row[1:] for row in rows(parsed_df)] == [
        expected for _, expected in PARSE_CASES
    ]
