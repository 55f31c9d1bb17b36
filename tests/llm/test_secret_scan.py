"""Tests for secret scanning. All keys, tokens and passwords here are fake test data."""

import random
import string
from statistics import fmean

import pytest

from reelgraph.llm.secret_scan import find_candidates, fit_secret_model
from reelgraph.sources.tables import create_report_table
from tests.llm.texts import make_documents_df, random_text
from tests.support import rows

FINDINGS_SCHEMA = "value string, before string, after string, path string, label int"
KEY = "Zq7Lx02pVb9RkT4mYw8n"


def make_findings(seed: int, count: int) -> list[tuple]:
    """Generate labelled findings, some distinguishable only by value, preceding context or path."""
    rng = random.Random(seed)

    def random_string(alphabet: str) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(20, 40)))

    alphanumeric = string.ascii_letters + string.digits
    hexadecimal = "0123456789abcdef"
    factories = [
        lambda: (random_string(alphanumeric), 'api_key = "', '"', "deploy/app.env", 1),
        lambda: (random_string(hexadecimal), 'token = "', '"', "src/app.py", 1),
        lambda: (random_string(hexadecimal), 'commit = "', '"', "src/app.py", 0),
        lambda: (
            random_string(alphanumeric),
            'api_key = "',
            '"',
            "tests/fixture.py",
            0,
        ),
        lambda: (
            "_".join(rng.sample(["YOUR", "API", "KEY", "HERE", "SECRET"], 4)),
            'token = "',
            '"',
            "src/app.py",
            0,
        ),
    ]
    return [rng.choice(factories)() for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None, None, None, 0),
        ("", "", "", "", None),
        (KEY, "", "", "", 5),
    ]
    return fit_secret_model(
        create_report_table(
            spark, make_findings(1, 600) + edge_case_rows, FINDINGS_SCHEMA
        )
    )


def test_finds_candidates_with_offsets_and_context(spark):
    texts = [
        f'é password = "hunter2!" and {KEY}\nurl://me:pa55w0rd@db.invalid/?sig=abcdefgh&x=1',
        f"{random_text(1, 30_000)} {KEY}",
        "Internationalization and counterrevolutionaries are just long words.",
        "",
        None,
    ]
    corpus = [*enumerate(texts), (0, texts[0]), (None, KEY)]
    candidates_df = find_candidates(make_documents_df(spark, corpus), "label")
    values = [(0, "hunter2!"), (0, KEY), (0, "pa55w0rd"), (0, "abcdefgh"), (1, KEY)]
    expected = [
        (None, 0, KEY),
        *((doc_id, texts[doc_id].index(value), value) for doc_id, value in values),
    ]
    assert rows(candidates_df.select("doc_id", "start", "value")) == expected
    assert rows(
        candidates_df.where("start = 14").select("path", "before", "after")
    ) == [("mine", 'é password = "', '" and ')]


def test_classifies_held_out_findings_without_python_udfs(spark, model, capsys):
    scored_df = model.score(
        create_report_table(spark, make_findings(2, 400), FINDINGS_SCHEMA).selectExpr(
            "*", "'mine' AS size"
        )
    )
    assert (
        fmean(
            (row.score >= 0.5) == row.label and row.size == "mine"
            for row in scored_df.collect()
        )
        >= 0.98
    )
    scored_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "UDF" not in plan


def test_scoring_handles_null_strings_and_empty_tables(spark, model):
    assert (
        0
        <= model.score(create_report_table(spark, [(None,) * 5], FINDINGS_SCHEMA))
        .first()
        .score
        <= 1
    )
    assert model.score(find_candidates(make_documents_df(spark, []))).isEmpty()


@pytest.mark.parametrize(("labelled", "score"), [([], 1), ([(KEY, "", "", "", 0)], 0)])
def test_falls_back_to_constant_score_without_both_classes(spark, labelled, score):
    untrained_model = fit_secret_model(
        create_report_table(spark, labelled, FINDINGS_SCHEMA)
    )
    assert (
        untrained_model.score(find_candidates(make_documents_df(spark, [(1, KEY)])))
        .first()
        .score
        == score
    )
