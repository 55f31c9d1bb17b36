"""Small input tables for tests. All data is synthetic, including the malformed lines and payloads."""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from reelgraph.sources.tables import SCHEMAS

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
HOT_USER = 13
NEARLY_DONE_USER = 7
WIDE_ID = 2**40 + 5
USERS = [*range(1, 37), -3, WIDE_ID]
ITEMS = [*range(1, 24), -8, WIDE_ID]


def write(data_dir, **tables: list[tuple]) -> str:
    """Write each table in ``SCHEMAS`` as Parquet and return the directory. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            {column: _TYPES[dtype] for column, dtype in map(str.split, ddl.split(", "))}
        )
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def make_payload(user_id, item_id, rating=3, timestamp=1_704_067_200) -> bytes:
    return json.dumps(
        {
            "user_id": user_id,
            "item_id": item_id,
            "rating": rating,
            "timestamp": timestamp,
        }
    ).encode()


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    return {
        "ratings": _make_ratings(rng),
        "rating_messages": _make_messages(rng),
        "rating_lines": _make_rating_lines(rng),
        "summary_lines": _with_row_ids(
            [
                (1, "3 users"),
                (1, " 0026   ITEMS "),
                (1, "9 ratings"),
                (1, "40 ratings"),
                (1, "about 5 users"),
            ]
            + [
                (2, ""),
                (2, "7\titems"),
                (2, "4 films"),
                (9, "0 ratings"),
                (77, "1 users"),
                (3, f"{10**18} users"),
            ]
        ),
        "user_profiles": _make_profiles(rng),
        "user_lines": _with_row_ids(
            (text,)
            for text in [
                "1|20|M|baker|01234",
                "001|21|F| Baker |Q1",
                "2|1000|M|CAFÉ OWNER|",
                "3|7ish||\t|9",
                "4|30|M",
            ]
            + [
                "",
                "user_id|age|gender|occupation|zip",
                "5|0|F|a|b|c",
                ' 6 | 999 | X | "potter | 1-2 ',
                "|3|M|x|y",
            ]
            + ["7|5|M||1", "-8|5|M|baker|1", "1|22|F|baker"]
        ),
        "films": _make_films(rng),
        "lookup_lines": _with_row_ids(
            [
                ("genre", text)
                for text in [
                    "name|code",
                    " Opérette | 01",
                    "Other|1",
                    "|2",
                    "Heist|2",
                    "A|3|4",
                    "B",
                    "",
                ]
            ]
            + [
                ("occupation", text)
                for text in ["baker", " baker ", "Café owner", "", "  ", "Chase|4"]
            ]
        ),
        "user_vectors": _vectors(
            rng,
            [user for user in USERS if user not in (4, 5)] + [90],
            zero=9,
            twins=(10, 11),
        ),
        "item_vectors": _vectors(
            rng,
            [item for item in ITEMS if item != 6] + [70, 71],
            zero=3,
            twins=(70, 71, 2),
        ),
        "train_triples": _make_triples(rng),
    }


def _with_row_ids(rows) -> list[tuple]:
    return [(3 * index, *row) for index, row in enumerate(rows)]


def _make_ratings(rng: random.Random) -> list[tuple]:
    pairs = [
        (rng.choice(USERS), rng.choice(ITEMS[: rng.randint(3, len(ITEMS))]))
        for _ in range(230)
    ]
    pairs += [(HOT_USER, item) for item in ITEMS * 4] + [(HOT_USER, 1)] * 70
    pairs += [(user, item) for user in (NEARLY_DONE_USER, 8) for item in ITEMS[1:] * 2]
    edge_case_pairs = [(None, 1), (None, 60), (2, None), (61, None), (None, None)]
    edge_case_pairs += [(50, 500), (51, 500), (51, 501), (52, 502)]
    pairs += edge_case_pairs * 2
    rng.shuffle(pairs)
    line_nos = sorted(rng.sample(range(-20, 700), len(pairs) - 2)) + [2**50, 2**62]
    rating_values = [1, 2, 3, 4, 5] * 6 + [None, 0, 10]
    timestamps = [1_704_067_200, 1_600_000_000] * 9 + [None, 0, 1_704_067_200_000]
    rows = [
        (line_no, *pair, rng.choice(rating_values), rng.choice(timestamps))
        for line_no, pair in zip(line_nos, pairs)
    ]
    rows += [(705, 90, 1, 3, 0), (710, 1, 777, 3, 0), (715, 91, 778, 3, 0)]
    rng.shuffle(rows)
    return rows


def _make_messages(rng: random.Random) -> list[tuple]:
    timestamps = [
        1_704_067_200,
        1_704_067_199,
        1_704_200_000,
        -1,
        0,
        1_704_067_200_000,
        None,
    ]
    users = [*USERS[:20], 80, 81, *[HOT_USER] * 10]
    items = [*ITEMS, 600, 601]
    payloads = [
        make_payload(
            rng.choice(users),
            rng.choice(items),
            rng.choice([1, 3, 5, 9, None, 2.5]),
            rng.choice(timestamps),
        )
        for _ in range(150)
    ]
    payloads += payloads[:25] + [
        make_payload(7.0, 1),
        make_payload("7", 1),
        make_payload(2**31, 1),
        make_payload(1, 2, float("nan")),
    ]
    payloads += [
        None,
        b"",
        b"{}",
        b"[1]",
        b"\x8f\xc0",
        make_payload(1, 2)[:-1],
        make_payload(1, 2) + b" x",
        b'{"User_ID": 1}',
    ]
    rng.shuffle(payloads)
    rows = [
        (
            index * 10**9,
            rng.choice([0, 0, 2, 11]),
            NEW_YEAR + timedelta(hours=rng.randrange(72)),
            payload,
        )
        for index, payload in enumerate(payloads)
    ]
    return [*rows, (-1, 5, NEW_YEAR, b"a batch without a usable message")]


def _make_rating_lines(rng: random.Random) -> list[tuple]:
    valid = [
        f"{rng.randint(1, 12)}\t{rng.randint(1, 26)}\t{rng.randint(1, 5)}\t1704067200"
        for _ in range(120)
    ]
    malformed = [
        "",
        "   ",
        "\t\t\t",
        "1,2,3,4",
        "1\t2\t3",
        "1\t2\t3\t4\t",
        "1\t 2\t3\t4",
        "1\t2\t2.5\t4",
        "-1\t2\t3\t4",
    ]
    malformed += ["1\t2\t3\t4 ", "1\t٢\t3\t4", f"{10**18}\t2\t3\t4", '"1"\t2\t3\t4']
    edge_cases = [
        "007\t0900\t05\t0",
        "1\t2\t0\t4",
        f"1\t2\t{10**17}\t4",
        f"{10**17}\t900\t3\t4",
    ]
    edge_cases += ["100\t2\t3\t4", "99\t2\t3\t4"]
    return _with_row_ids(
        [
            (index % 3 + 1, text)
            for index, text in enumerate(valid + valid[:3] + malformed + edge_cases)
        ]
        + [(9, "")]
    )


def _make_profiles(rng: random.Random) -> list[tuple]:
    ages = [19, 20, 35, 999, 0, -5, None]
    genders = ["M", "F", " f", "", None]
    occupations = ["baker", " Baker ", "CAFÉ OWNER", "café owner", " ", None, "Unknown"]
    rows = [
        (user, rng.choice(ages), rng.choice(genders), rng.choice(occupations), "00123")
        for user in [*USERS[15:], 200]
    ]
    rows += [
        (HOT_USER, 40, "F", "baker", "1"),
        (NEARLY_DONE_USER, 0, "M", "potter", "Q"),
        (8, 30, "M", "baker", "  "),
    ]
    return rows + rows[-5:]


def _make_films(rng: random.Random) -> list[tuple]:
    titles = ["Tide", " Tide ", "", None, "潮", "\tTabbed"]
    dates = [
        "07-Mar-2011",
        " 7-mAR-2011 ",
        "29-Feb-2023",
        "29-Feb-2024",
        "2011-03-07",
        "",
        None,
    ]
    dates += ["1-Foo-2011", "0-Jan-1999", "7-March-2011", "1-Jan-1500", "01-Dec-99"]
    return [
        (
            item,
            rng.choice(titles),
            dates[index % len(dates)],
            rng.choice(dates),
            rng.choice(titles),
        )
        + tuple(
            rng.choice([0, 0, 0, 0, 1, 2, None]) if index and genre_code < 18 else 0
            for genre_code in range(19)
        )
        for index, item in enumerate([*ITEMS[1:], 300])
    ]


def _vectors(
    rng: random.Random, ids: list[int], zero: int, twins: tuple[int, ...]
) -> list[tuple]:
    vectors = {node_id: [rng.gauss(0, 0.3) for _ in range(64)] for node_id in ids}
    return list(
        (vectors | {zero: [0.0] * 64} | dict.fromkeys(twins, vectors[twins[0]])).items()
    )


def _make_triples(rng: random.Random) -> list[tuple]:
    users = [*USERS, 90, *[HOT_USER] * 120]
    triples = [
        (rng.choice([2, 3, 10]), rng.choice(users), *rng.choices([*ITEMS, 70], k=2))
        for _ in range(400)
    ]
    return _with_row_ids(triples + triples[:9] + [(1, 4, 1, 2), (2, 1, 5, 5)])


def make_clustered_tables() -> dict[str, list[tuple]]:
    """Generate four user clusters that mostly rate their own cluster's items, giving the model a learnable signal."""
    rng = random.Random(8)

    def sample_pair(user: int) -> tuple[int, int]:
        return (
            user,
            4 * rng.randrange(20)
            + (user if rng.random() < 0.9 else rng.randrange(4)) % 4,
        )

    pairs = [
        sample_pair(user) for user in range(120) for _ in range(rng.randint(1, 24))
    ]
    pairs += [(HOT_USER, item) for item in range(80)] * 5 + [
        (None, 3),
        (4, None),
        (500, 600),
    ]
    rng.shuffle(pairs)
    message_pairs = [sample_pair(rng.randrange(100, 130)) for _ in range(240)] + [
        (101, 90),
        (None, 1),
    ]
    return {
        "ratings": [(line_no, *pair, 4, 0) for line_no, pair in enumerate(pairs)],
        "rating_lines": [
            (line_no, 1, f"{user}\t{item}\t4\t0")
            for line_no, (user, item) in enumerate(pairs)
        ],
        "rating_messages": [
            (index, index // 130, NEW_YEAR, make_payload(*pair))
            for index, pair in enumerate(message_pairs)
        ],
        "user_vectors": _vectors(
            rng, list(range(3, 115)) + [900], zero=9, twins=(10, 11)
        ),
        "item_vectors": _vectors(rng, list(range(2, 80)), zero=3, twins=(7, 8)),
    }
