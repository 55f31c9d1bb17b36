"""Tests for line deduplication against brute-force counts, and for compaction of the line index's runs."""

from collections import defaultdict

from pyspark.sql import functions as F

from reelgraph.llm import jobs, jobs_sql
from reelgraph.llm.line_dedup import drop_common_lines
from reelgraph.llm.line_index import LineIndex
from tests.llm.texts import (
    make_documents_df,
    preserves_other_columns,
    query_documents,
    random_text,
)
from tests.support import assert_tables_equal, rows

FOOTER = random_text("footer", 9)
RARE = random_text("rare", 9)
SHORT = "é" * 39
ACCENTED = "Z" + "é" * 39


def brute_force_dedup(corpus: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in corpus:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id: int | None, line: str) -> bool:
        return (
            len(normalize(line)) < 40
            or len(ids := doc_ids_by_line[normalize(line)]) < 5
            or doc_id == max(ids - {None})
        )

    results = []
    for doc_id, text in corpus:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        results.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return results


def test_edge_cases_match_brute_force(spark):
    corpus = [
        (n, f"{random_text(n, 9)}\n{FOOTER}\n{SHORT}\n{ACCENTED}\n") for n in range(6)
    ]
    corpus += [(10 + n, f"{RARE}\n{RARE}") for n in range(4)] + [
        (10, RARE),
        (1, corpus[1][1]),
        (2, "namesake"),
    ]
    corpus += [
        (
            -1,
            f" \t{FOOTER.encode().upper().decode()}\r\nz{ACCENTED[1:]}\n{ACCENTED.upper()}\n\xa0{FOOTER}",
        )
    ]
    corpus += [
        (99, f"{FOOTER}\n{FOOTER}"),
        (None, FOOTER),
        (20, None),
        (21, ""),
        (22, f"{FOOTER}\nx\n" * 20_000),
    ]
    cleaned_df = drop_common_lines(make_documents_df(spark, corpus))
    assert_tables_equal(
        cleaned_df.select("doc_id", "text", "n_lines", F.size("dropped_lines")),
        brute_force_dedup(corpus),
    )
    assert preserves_other_columns(cleaned_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(make_documents_df(spark, []), batches=2).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    assert_tables_equal(
        jobs.common_line_report(spark, sample_dir),
        query_documents(sample_dir, jobs_sql.COMMON_LINE_REPORT),
    )


def test_persistent_index_accumulates_counts_and_compacts_runs(spark, tmp_path, capsys):
    def deduplicate_batch(*doc_ids: int) -> list[int]:
        index = LineIndex(spark, str(tmp_path), buckets=2, fanout=2)
        docs_df = make_documents_df(
            spark, [(n, f"{FOOTER}\n{random_text(n, 9)}") for n in doc_ids]
        )
        cleaned_df = drop_common_lines(docs_df, batches=1, index=index)
        return [
            doc_id
            for (doc_id,) in rows(
                cleaned_df.where("size(dropped_lines) > 0").select("doc_id")
            )
        ]

    assert [
        deduplicate_batch(1, 9),
        deduplicate_batch(2, 3),
        deduplicate_batch(4, 5),
    ] == [[], [], [4, 5]]
    index = LineIndex(spark, str(tmp_path))
    assert index.runs() == [(1, 0), (0, 2)]
    assert (
        spark.read.parquet(
            f"{tmp_path}/level=1/run=0", f"{tmp_path}/level=0/run=2"
        ).count()
        == 7
    )
    assert not spark.catalog.listTables()

    index.unseen(
        spark.range(9)
        .selectExpr("binary(string(id)) AS line_hash")
        .repartition(2, "line_hash")
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (2, 1)
