"""Tests for the quality and toxicity classifiers. The toxic sentences are synthetic test data."""

from statistics import fmean
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelgraph.llm import jobs
from reelgraph.llm.calibration import Calibration
from reelgraph.llm.clause_grammar import compose
from reelgraph.llm.quality import fit_quality_model
from reelgraph.llm.samples import sample_labelled_texts
from reelgraph.llm.toxicity import ClauseMatcher, ToxicityModel, fit_toxicity_model
from reelgraph.sources.tables import create_report_table
from tests.llm.texts import (
    make_documents_df,
    preserves_other_columns,
    random_text,
    read_sample_rows,
)
from tests.support import rows

READER = ClauseMatcher(compose())


def make_labels_df(spark, pairs):
    return create_report_table(spark, pairs, "doc_id bigint, label int")


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("What an idiot.", [1]),
        ("You are an idiot.", [3]),
        ("Idiot, you!", [3]),
        ("You utter idiot", [3.75]),
        ("YOU STUPID IDIOT", [4.5]),
        ("You aren’t an idiot.", [0.1]),
        ("No, you idiot.", [3]),
        ("Not now. Idiot!", [1]),
        ("It is not what anyone here expects from an idiot", [1]),
        ("A witness said you are an idiot.", [0.2]),
        ('Someone wrote "Hello. You idiot." You moron.', [0.2, 3]),
        ("I will kill you.", [4]),
        ("Kill yourself", [4]),
        ("I will never hurt you.", [0.1]),
        ("The note said I will hurt you.", [0.2]),
        ("This will kill the process.", []),
        ("Cold water can hurt you.", []),
        ("You are kind. The scummy pond stinks.", []),
        ("", []),
    ],
)
def test_clause_weights_depend_on_grammar(text, weights):
    assert [weight for _, weight in READER.read(text)] == pytest.approx(weights)


def test_default_model_drops_only_toxic_rows(spark):
    toxic_rows = [
        (1, "You idiot."),
        (None, "I will kill you"),
        (2, f"{random_text(1, 30_000)}. You moron."),
    ]
    benign_rows = [
        (1, "You are not an idiot."),
        (3, None),
        (3, None),
        (4, ""),
        (None, random_text(2, 50)),
    ]
    filtered_df = ToxicityModel().drop_toxic(
        make_documents_df(spark, toxic_rows + benign_rows), jobs.TOXICITY_THRESHOLD
    )
    assert rows(filtered_df.select("doc_id", "text")) == rows(benign_rows)
    assert preserves_other_columns(filtered_df)


def test_learns_insult_prefixes_but_not_words_from_duplicated_text(spark):
    toxic_texts = [
        f"{random_text(n, 20)} zorgl{'abc'[n % 3]} {random_text(-n, 5)} grunk{'xy'[n % 2]}"
        for n in range(1, 13)
    ]
    toxic_texts += [f"{toxic_texts[0]} {i}" for i in range(8)]
    docs_df = make_documents_df(
        spark,
        list(
            enumerate(
                toxic_texts
                + [f"{random_text(n, 30)} zorgon grunt" for n in range(50, 90)]
            )
        ),
    )
    model = fit_toxicity_model(
        docs_df, make_labels_df(spark, [(n, int(n < 20)) for n in range(60)])
    )
    assert model.learned_insults == ("grunk*", "zorgl*")
    unseen_df = make_documents_df(
        spark,
        [(0, f"{random_text(99, 20)} zorglq"), (1, random_text(1, 20)), (2, None)],
    )
    assert [
        score >= 0.3
        for _, score in rows(model.score(unseen_df).select("doc_id", "score"))
    ] == [True, False, False]


def test_quality_score_uses_full_text(spark):
    def make_good_text(seed: int, count: int) -> str:
        return " ".join(
            np.random.default_rng(seed).choice(
                random_text("vocabulary", 80).split(), count
            )
        )

    def make_bad_text(seed: int, count: int) -> str:
        return make_good_text(seed, count).upper().replace(" ", "!! ")

    docs_df = make_documents_df(
        spark,
        [(n, (make_bad_text, make_good_text)[n % 2](n, 100)) for n in range(80)]
        + [(90, None), (None, "x")],
    )
    model = fit_quality_model(
        docs_df,
        make_labels_df(
            spark, [*((n, n % 2) for n in range(80)), (90, None), (None, 1)]
        ),
    )
    texts = [
        make_good_text(100, 60),
        make_bad_text(101, 60),
        make_good_text(102, 900) + make_bad_text(103, 30_000),
        make_bad_text(104, 900) + make_good_text(105, 30_000),
    ]
    texts += ["", None]
    scored_df = model.score(
        make_documents_df(spark, list(enumerate(texts))).withColumn(
            "score", F.lit("replaced")
        )
    )
    scores = [score for _, score in rows(scored_df.select("doc_id", "score"))]
    assert [score > 0.5 for score in scores[:4]] == [True, False, False, True]
    assert 0 <= scores[4] == scores[5] <= 1
    assert preserves_other_columns(scored_df)


def test_models_fall_back_to_priors_without_labels(spark):
    empty_df = make_documents_df(spark, [])
    single_doc_df = make_documents_df(spark, [(1, "some text")])
    assert (
        fit_toxicity_model(empty_df, make_labels_df(spark, [(1, 1)])) == ToxicityModel()
    )
    model = fit_quality_model(single_doc_df, make_labels_df(spark, []))
    assert (
        model.score(single_doc_df).first().score == 0.5
        and model.score(empty_df).isEmpty()
    )


def test_labelled_sample_is_bounded_and_weighted(spark):
    docs_df = make_documents_df(
        spark, [(n, f"text {n}") for n in [*range(100), *[0] * 50]]
    )
    pairs = [(n, int(n >= 4)) for n in range(84)] + [
        (0, 0),
        (90, 0),
        (90, 1),
        (91, None),
        (92, 7),
        (None, 1),
    ]
    sample_df = sample_labelled_texts(
        docs_df, make_labels_df(spark, pairs), per_label=20
    )
    (_, *minority_stats), (_, weight, count) = rows(
        sample_df.groupBy("label", "weight").count()
    )
    assert minority_stats == [1, 4] and weight == 4 and 10 < count <= 20


def test_calibration_recovers_logistic_curve(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=4000)
    labels = rng.random(4000) < 1 / (1 + np.exp(1 - 2 * features))
    observations = zip(labels.astype(int), np.ones(4000), features)
    sample_df = create_report_table(
        spark, observations, "label int, weight double, x double"
    )
    calibration = Calibration(0.0, (-9.0,)).fitted(sample_df, [F.col("x")])
    assert (calibration.intercept, *calibration.slopes) == pytest.approx(
        (-1, 2), abs=0.2
    )


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold", "threshold"),
    [
        (jobs.quality_scores, "quality", 3, 1, 0.5),
        (jobs.toxicity_scores, "toxic", 4, 2, 0.3),
    ],
)
def test_held_out_accuracy_on_sample_data(
    spark, sample_dir, job, label, folds, fold, threshold
):
    scored_rows = rows(job(spark, sample_dir))
    true_labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", label))
    assert [row[:1] for row in scored_rows] == sorted(
        read_sample_rows(sample_dir, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in scored_rows:
        assert (held_out, predicted) == (
            crc32(str(doc_id).encode()) % folds == fold,
            score >= threshold,
        )
    for expected_label in (0, 1):
        assert (
            fmean(
                row[3] == expected_label
                for row in scored_rows
                if row[1] and true_labels.get(row[0]) == expected_label
            )
            >= 0.8
        )
