"""Tests for the output files and tables of batch jobs, read back without using reelgraph."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelgraph.operators.splits import split_all_but_n
from reelgraph.plans import loading, profiling, splitting
from tests import tiny_data
from tests.support import rows, read_part_file_lines

TABLES = tiny_data.make_edge_case_tables()
IN_FILE_ORDER = sorted(TABLES["ratings"], key=lambda row: row[0])


def as_sorted_text(ratings) -> list[str]:
    """Format ratings as TSV lines sorted by user, item and line number. Nulls sort first and become empty fields."""
    sorted_rows = rows(
        [
            (user, item, line_no, rating, timestamp)
            for line_no, user, item, rating, timestamp in ratings
        ]
    )
    return [
        "\t".join("" if field is None else str(field) for field in (*row[:2], *row[3:]))
        for row in sorted_rows
    ]


def assert_split_files(split_dir: Path, is_test: list[bool]) -> None:
    for side, is_test_side in (("test", True), ("base", False)):
        expected = [
            row
            for row, held_out in zip(IN_FILE_ORDER, is_test, strict=True)
            if held_out == is_test_side
        ]
        assert read_part_file_lines(split_dir / f"side={side}") == as_sorted_text(
            expected
        )


def user_positions() -> list[int]:
    users = [row[1] for row in IN_FILE_ORDER]
    return [
        0 if user is None else users[: index + 1].count(user)
        for index, user in enumerate(users)
    ]


def test_holdout_splits_contain_first_and_second_ten_ratings_per_user(
    spark, tiny_dir, tmp_path
):
    splitting.write_holdout_splits(spark, tiny_dir, str(tmp_path))
    assert_split_files(
        tmp_path / "holdouts/split=a",
        [1 <= position <= 10 for position in user_positions()],
    )
    assert_split_files(
        tmp_path / "holdouts/split=b",
        [11 <= position <= 20 for position in user_positions()],
    )


@pytest.mark.parametrize(
    ("max_test", "held_out"), [(0, [9, 10, 10]), (25, [9, 10, 6]), (29, [9, 10, 10])]
)
def test_holdout_size_limit_is_applied_in_file_order(spark, max_test, held_out):
    users = [user for user in (9, 10, 11) for _ in range(user)]
    ratings_df = spark.createDataFrame(
        list(enumerate(users)), "line_no bigint, user_id bigint"
    )
    test_df = split_all_but_n(ratings_df, 1, 10, max_test).where("side = 'test'")
    assert rows(test_df.groupBy("user_id").count()) == list(zip((9, 10, 11), held_out))


def test_every_line_is_either_loaded_or_quarantined_with_its_text(
    spark, tiny_dir, tmp_path
):
    loading.load_rating_files(spark, tiny_dir, str(tmp_path))
    loaded_ids = set(pq.read_table(tmp_path / "ratings")["line_id"].to_pylist())
    quarantined = pq.read_table(tmp_path / "quarantine")
    assert rows(quarantined.drop("status")) == [
        row for row in TABLES["rating_lines"] if row[0] not in loaded_ids
    ]
    assert set(quarantined["status"].to_pylist()) == {
        "blank",
        "field_count",
        "not_integer",
        "rating_range",
    }


def test_summary_matches_cleaned_data(spark, tiny_dir, tmp_path):
    _, users, items, *_ = zip(
        *rows(profiling.clean_rating_dataset(spark, tiny_dir, str(tmp_path)))
    )
    expected_summary = [
        f"{len(set(users))} users",
        f"{len(set(items))} items",
        f"{len(users)} ratings",
    ]
    assert read_part_file_lines(tmp_path / "summary") == expected_summary
    assert sorted(
        pq.read_table(tmp_path / "profiles")["user_id"].to_pylist()
    ) == sorted(set(users))


def test_cold_start_filter_writes_only_retained_ratings(spark, tiny_dir, tmp_path):
    retained_ids = {
        row[0]
        for row in rows(splitting.cold_start_filter(spark, tiny_dir, str(tmp_path)))
        if row[-1] == "kept"
    }
    assert retained_ids and rows(pq.read_table(tmp_path / "test")) == [
        row for row in IN_FILE_ORDER if row[0] in retained_ids
    ]
