"""Tests for detecting verbatim and re-parameterised benchmark leaks. The questions are synthetic test data."""

import re

import pytest

from reelgraph.llm import jobs
from reelgraph.llm.decontamination import Decontaminator
from reelgraph.sources.tables import create_report_table
from tests.llm.texts import (
    make_documents_df,
    preserves_other_columns,
    random_text,
    read_sample_rows,
)
from tests.support import rows

TEMPLATE = (
    "Every morning {0} walks {4} {5} to the market, while {1} walks twice as far. "
    "On the way back {2} takes a shortcut. How many {6} does {3} walk in all if the shortcut saves {7}?"
)
ITEM = TEMPLATE.format("Tom", "Mary", "Tom", "Mary", 3, "miles", "miles", 1)
VARIANT = TEMPLATE.format(
    "Zoë", "Ahmed", "Zoë", "Ahmed", "1,200.5", "km", "km", "seven"
)
SHORT = "Which river flows through the old town?"
FIGURES = "1 2 3 4 5 6 7 8 9 10 11 12 13 14"
LONG = random_text("long", 60)
BENCHMARK = [
    (1, ITEM),
    (1, ITEM),
    (2, SHORT),
    (3, FIGURES),
    (None, LONG),
    (5, None),
    (6, ""),
    (7, "the old town"),
]

# Maps each case name to its text and the expected (item_id, changed_slots) of each leak.
CASES = {
    "plain copy": (f"{random_text(1, 30)} {ITEM} {random_text(2, 30)}", [(1, 0)]),
    "shouted": ("!! ".join(ITEM.upper().split()), [(1, 0)]),
    "lower case": (ITEM.lower().replace(" ", "\n"), [(1, 0)]),
    "other names, numbers and units": (f"{random_text(3, 9)} {VARIANT}", [(1, 8)]),
    "two versions": (f"{ITEM} {random_text(4, 5)} {VARIANT}", [(1, 0), (1, 8)]),
    "a word slipped in": (ITEM.replace("as far.", "as far. oh"), [(1, 0)]),
    "deep in a long text": (f"{random_text(5, 40_000)} {ITEM}", [(1, 0)]),
    "a short item": (f"so {SHORT}", [(2, 0)]),
    "the same figures": (FIGURES, [(3, 0)]),
    "a long stretch of an item": (" ".join(LONG.split()[20:35]), [(None, 0)]),
    "names that do not correspond": (
        TEMPLATE.format("Ann", "Bob", "Cy", "Dee", 9, "km", "feet", 2),
        [],
    ),
    "other figures": (" ".join(map(str, range(20, 40))), []),
    "a few words of an item": (" ".join(LONG.split()[20:30]), []),
    "a phrase too short to count": ("we saw the old town", []),
    "clean": (random_text(6, 200), []),
    "empty": ("", []),
    "null": (None, []),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_report_table(spark, BENCHMARK, "item_id bigint, text string")


@pytest.fixture(scope="module")
def marked(spark, benchmark):
    docs_df = make_documents_df(
        spark, list(enumerate(text for text, _ in CASES.values()))
    )
    return dict(
        zip(
            CASES,
            Decontaminator().mark(docs_df, benchmark).orderBy("doc_id").collect(),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_detects_expected_leaks(marked, case):
    assert [(leak.item_id, leak.changed_slots) for leak in marked[case].leaks] == CASES[
        case
    ][1]
    assert marked[case].contaminated == bool(CASES[case][1])


def test_leak_reports_first_token_and_coverage(marked):
    assert [
        (leak.first_token, leak.coverage) for leak in marked["plain copy"].leaks
    ] == [(30, 1.0)]


def test_drops_contaminated_rows_by_text_not_doc_id(spark, benchmark):
    corpus = [
        (1, ITEM),
        (1, ITEM),
        (1, "namesake"),
        (None, VARIANT),
        (None, "nameless"),
        (2, None),
        (2, None),
    ]
    filtered_df = Decontaminator().drop_contaminated(
        make_documents_df(spark, corpus), benchmark
    )
    assert rows(filtered_df.select("doc_id", "text")) == [
        (None, "nameless"),
        (1, "namesake"),
        (2, None),
        (2, None),
    ]
    assert preserves_other_columns(filtered_df)


def test_handles_empty_tables(spark, benchmark):
    assert Decontaminator().mark(make_documents_df(spark, []), benchmark).isEmpty()
    assert (
        Decontaminator()
        .drop_contaminated(make_documents_df(spark, [(1, ITEM)]), benchmark.limit(0))
        .count()
        == 1
    )


def test_job_flags_only_documents_containing_benchmark_items(spark, sample_dir):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.upper()))

    items = [
        normalize(text) for (text,) in read_sample_rows(sample_dir, "benchmark", "text")
    ]
    docs = [
        (doc_id, normalize(text))
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in docs
    )
    assert (
        rows(jobs.benchmark_leaks(spark, sample_dir).select("doc_id", "contaminated"))
        == expected
    )
