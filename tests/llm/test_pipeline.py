"""End-to-end pipeline tests on a synthetic corpus in which every stage has something to remove."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelgraph.llm.corpus import SCHEMAS
from reelgraph.sources.tables import create_report_table
from tests.llm.texts import make_documents_df, preserves_other_columns, random_text
from tests.support import rows

FOOTER = random_text("footer", 30)
QUESTION = random_text("question", 20)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    texts = {doc_id: f"{random_text(doc_id, 40)}\n{FOOTER}" for doc_id in range(5)}
    # Without its footer, doc 0 duplicates doc 10. Doc 20 is toxic, so it must not be chosen to keep the footer.
    texts |= {
        10: random_text(0, 40),
        11: f"{random_text(11, 40)} {QUESTION}",
        12: None,
        13: "",
        20: f"You idiot!\n{FOOTER}",
    }
    texts |= {None: random_text("nameless", 40)}
    docs = [
        (doc_id, text, None, "web", text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    tables = {"documents": [*docs, docs[1]], "labels": [], "benchmark": [(1, QUESTION)]}
    for name, records in tables.items():
        create_report_table(spark, records, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_outputs = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        output.column_names == ["doc_id", "text", "lang", "source", "n_chars"]
        for output in stage_outputs
    )
    assert [[row[0] for row in rows(output)] for output in stage_outputs] == [
        [None, 0, 1, 1, 2, 3, 4, 10, 11, 12, 13],
        [None, 0, 1, 1, 2, 3, 4, 10, 11, 12, 13],
        [None, 0, 1, 2, 3, 4, 11, 12, 13],
        [None, 0, 1, 2, 3, 4, 12, 13],
    ]
    assert [row[0] for row in rows(stage_outputs[-1]) if FOOTER in (row[1] or "")] == [
        4
    ]
    assert all(
        n_chars == len(text or "") for _, text, *_, n_chars in rows(stage_outputs[-1])
    )
    assert rows(packed_df.select("doc_id").distinct()) == [
        row[:1] for row in rows(stage_outputs[-1])
    ]


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_toxic_documents, corpus_pipeline.pack_documents]
)
def test_no_arrow_udf_is_deferred_to_session_batch_size(spark, tmp_path, capsys, stage):
    for name in ("documents", "labels"):
        create_report_table(spark, [], SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = stage(
        spark, make_documents_df(spark, [(1, random_text(1, 40))]), str(tmp_path)
    )
    result_df.explain()
    assert "Arrow" not in capsys.readouterr().out
    assert [row.doc_id for row in result_df.collect()] == [1]


def test_line_dedup_preserves_input_columns_with_colliding_names(spark):
    docs_df = make_documents_df(spark, [(1, "text")]).selectExpr(
        "*", "'mine' AS n_lines", "'mine' AS dropped_lines"
    )
    cleaned_df = corpus_pipeline.drop_shared_lines(spark, docs_df, "unused")
    assert rows(cleaned_df) == rows(docs_df) and preserves_other_columns(cleaned_df)
