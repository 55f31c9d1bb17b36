"""Idempotency tests: restarts, retries and reruns must not lose or duplicate rows, or must be rejected."""

import pyarrow.parquet as pq
import pytest

from reelgraph.operators.splits import pair_hash_split_label
from reelgraph.plans import indexing, loading, loading_sql
from reelgraph.sources.tables import SCHEMAS, create_report_table
from tests.support import assert_tables_equal, query_duckdb, rows


def make_rating_lines_df(spark, *deliveries: list[tuple[int, int]]):
    """Build a ``rating_lines`` DataFrame from one list of (user, item) pairs per delivery."""
    lines = [
        (delivery_id, f"{user}\t{item}\t3\t0")
        for delivery_id, pairs in enumerate(deliveries)
        for user, item in pairs
    ]
    return create_report_table(
        spark,
        [(line_id, *line) for line_id, line in enumerate(lines)],
        SCHEMAS["rating_lines"],
    )


def test_append_is_idempotent_and_rejects_rerun_with_different_rows(
    spark, tiny_dir, sample_dir, tmp_path
):
    for _ in range(2):
        appended_df = loading.append_and_scan_rating_tables(
            spark, tiny_dir, str(tmp_path)
        )
    assert_tables_equal(
        appended_df, query_duckdb(tiny_dir, loading_sql.APPENDED_RATINGS)
    )
    with pytest.raises(ValueError, match="other rows"):
        loading.append_and_scan_rating_tables(spark, sample_dir, str(tmp_path))


def test_extend_id_dictionaries_is_idempotent(spark, tiny_dir, tmp_path):
    first_run, second_run = (
        rows(indexing.extend_id_dictionaries(spark, tiny_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert first_run == second_run and len(
        pq.read_table(tmp_path / "dictionary")
    ) == len(first_run)
