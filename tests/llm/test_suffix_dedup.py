"""Tests for induced sorting against a naive sort, and substring deduplication against brute-force window counts."""

import os
import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelgraph.llm import jobs
from reelgraph.llm.induced_sorting import permuted_lcp, suffix_array
from reelgraph.llm.suffix_dedup import anchor_runs, remove_duplicate_substrings
from reelgraph.scratch import Scratch
from tests.llm.texts import (
    make_documents_df,
    preserves_other_columns,
    random_text,
    read_sample_rows,
)
from tests.support import assert_tables_equal

hypothesis_settings = settings(deadline=None, database=None, max_examples=200)
repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"ab", b"aab", b"\0", b"\xff", b"abaab" * 4]), max_size=50
).map(b"".join)


def brute_force_dedup(corpus: list[tuple], window_size: int) -> list[tuple]:
    """Return the document ID, retained bytes and number of removed spans for each row."""
    texts = [(text or "").encode() for _, text in corpus]
    window_hashes = [
        [
            hash(text[pos : pos + window_size])
            for pos in range(len(text) - window_size + 1)
        ]
        for text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    results = []
    for (doc_id, _), text, doc_hashes in zip(corpus, texts, window_hashes):
        duplicate_mask = bytearray(len(text))
        for pos in (
            pos for pos, window_hash in enumerate(doc_hashes) if counts[window_hash] > 1
        ):
            duplicate_mask[pos : pos + window_size] = b"x" * window_size
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, kept_bytes, len(re.findall(b"x+", duplicate_mask))))
    return results


@hypothesis_settings
@given(repetitive_bytes | st.binary(max_size=200))
def test_induced_sorting_matches_naive_sort(data):
    order = sorted(range(len(data)), key=lambda start: data[start:])
    assert suffix_array(data).tolist() == order
    expected_lcp = [
        len(os.path.commonprefix([data[prev:], data[curr:]]))
        for prev, curr in zip([len(data), *order], order)
    ]
    assert permuted_lcp(data, suffix_array(data))[order].tolist() == expected_lcp


@hypothesis_settings
@given(repetitive_bytes, st.integers(1, 12))
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(text, anchor_bytes):
    runs = anchor_runs(text, 12, anchor_bytes)
    windows = [
        (pos, anchor - pos)
        for start, end, anchor in runs
        for pos in range(start, end - 11)
    ]
    assert [pos for pos, _ in windows] == list(range(len(text) - 11))
    assert all(0 <= offset <= 12 - anchor_bytes for _, offset in windows)
    window_anchors = {(text[pos : pos + 12], offset) for pos, offset in windows}
    assert len(window_anchors) == len(dict(window_anchors))


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 600], ids=["roomy shards", "hot anchors"]
)
def test_edge_cases_match_brute_force(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr("reelgraph.llm.suffix_dedup.SHARD_BYTES", shard_bytes)
    monkeypatch.setattr("reelgraph.llm.suffix_dedup.WINDOWS_AT_ONCE", 150)
    passages = [
        random_text(size, 90).replace("é", "e")[:size] for size in (38, 39, 40, 41, 300)
    ]
    texts = [
        f"{random_text(n, n % 7)}{chr(33 + n)}{passages[n % 5]}{chr(33 + n)}{random_text(-n, 6)}"
        for n in range(60)
    ]
    texts += [
        None,
        "",
        "a" * 40,
        "b" * 41,
        "cd" * 200,
        "é" * 19 + "ê!è" + "é" * 19,
        "€" * 14,
        "€" * 13 + "₭",
    ]
    texts += [
        f"{random_text('inner', 12)} and {random_text('inner', 12)}!",
        random_text("long", 9000),
        random_text("long", 400),
    ]
    # The first two texts would duplicate the third only if a match could span a document boundary.
    texts += ["0123456789" * 2, "klmnopqrst" * 2, "0123456789" * 2 + "klmnopqrst" * 2]
    corpus = [
        *enumerate(texts),
        (None, passages[4]),
        (3, random_text("namesake", 20)),
        *[(-5, random_text("twice", 20))] * 2,
    ]
    cleaned_df = remove_duplicate_substrings(
        make_documents_df(spark, corpus), min_bytes=40
    )
    assert_tables_equal(
        cleaned_df.select("doc_id", "kept", F.size("removed")),
        brute_force_dedup(corpus, 40),
    )
    assert preserves_other_columns(cleaned_df)


def test_minimum_duplicate_length_is_measured_in_bytes_not_words(spark, tmp_path):
    # Synthetic data: passages of over 50 words, each in two documents, plus one document with no duplicates.
    passages = {
        size: " ".join(f"{size % 7}w{n}" for n in range(300))[:size]
        for size in (300, 399, 400, 900)
    }
    cases = [
        (delimiter + passage + delimiter, size * (size >= 400))
        for size, passage in passages.items()
        for delimiter in "<>"
    ]
    cases.append((random_text("clean", 200), 0))
    make_documents_df(
        spark, [(n, text) for n, (text, _) in enumerate(cases)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = jobs.repeated_bytes_report(spark, str(tmp_path)).select(
        "doc_id", "n_bytes", "n_removed"
    )
    assert all(len(passage.split()) > 50 for passage in passages.values())
    assert_tables_equal(
        report_df,
        [
            (n, len(text.encode()), n_removed)
            for n, (text, n_removed) in enumerate(cases)
        ],
    )


def test_segment_fetch_sorts_only_documents_with_candidate_segments(spark, monkeypatch):
    overlapping_texts = [
        f"{random_text(-n, 20)} {random_text(f'passage {n % 3}', 30)} {random_text(f'end {n}', 20)}"
        for n in range(101, 107)
    ]
    corpus = list(
        enumerate(
            [
                *overlapping_texts,
                *(random_text(n, 70) for n in range(50)),
                *[random_text("copy", 70)] * 20,
            ]
        )
    )
    docs_df = make_documents_df(spark, corpus)
    sorted_ids = set()
    original_drop_duplicates = type(docs_df).dropDuplicates

    def spy_drop_duplicates(df, subset):
        sorted_ids.update(row.doc_id for row in df.select("key.doc_id").collect())
        return original_drop_duplicates(df, subset)

    monkeypatch.setattr(type(docs_df), "dropDuplicates", spy_drop_duplicates)
    assert_tables_equal(
        remove_duplicate_substrings(docs_df, min_bytes=40).select(
            "doc_id", "kept", F.size("removed")
        ),
        brute_force_dedup(corpus, 40),
    )
    assert sorted_ids == set(range(len(overlapping_texts)))


def test_unique_texts_leave_no_scratch_rows_or_cached_rdds(spark, monkeypatch):
    corpus = [(n, random_text(n, 70)) for n in range(50)]
    written_row_counts = []
    original_table = Scratch.table
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())

    def spy_table(scratch, df, **options):
        written_df = original_table(scratch, df, **options)
        written_row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(Scratch, "table", spy_table)
    cleaned_df = remove_duplicate_substrings(
        make_documents_df(spark, corpus), min_bytes=60
    )
    assert_tables_equal(
        cleaned_df.select("doc_id", "kept", F.size("removed")),
        brute_force_dedup(corpus, 60),
    )
    assert set(written_row_counts) == {0}
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, sample_dir):
    corpus = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            n_spans,
            sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, kept_bytes, n_spans) in zip(
            corpus, brute_force_dedup(corpus, 400)
        )
    ]
    assert_tables_equal(jobs.repeated_bytes_report(spark, sample_dir), expected)
