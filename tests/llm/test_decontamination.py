"""Tests for benchmark contamination detection, checked against a brute-force n-gram lookup."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from holdfast.functions.literals import create_literal_df
from holdfast.llm import jobs
from holdfast.llm.decontamination import mark_contamination
from holdfast.llm.texts import ALPHANUMERIC, Spans, TextBuffer
from holdfast.llm.wu_manber import WuManber
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_mixed_corpus,
    generate_prose,
    read_documents,
)
from tests.support import assert_rows, read_table_rows


def create_items_df(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def tokenize_texts(*texts):
    return TextBuffer.of(pa.array(texts)).words(ALPHANUMERIC)


def find_matches(matcher, words):
    return sorted(
        pair
        for starts, patterns in matcher.search(words)
        for pair in zip(starts.tolist(), patterns.tolist())
    )


@pytest.mark.parametrize("pass_bytes", [700, 1 << 20])
def test_hits_match_brute_force_for_any_number_of_passes(spark, pass_bytes):
    rng = random.Random(1)
    docs = generate_mixed_corpus()
    sources = [text.split() for _, text in docs if text and 300 < len(text) < 5000]
    excerpts = [
        ", ".join(rng.choice(sources)[3 : 3 + size]).upper()
        for size in (1, 2, 3, 5, 9, 10, 11, 30, 30)
    ]
    items = [
        *enumerate([*excerpts, *EDGE_CASE_TEXTS[:10]], 5),
        (99, excerpts[-1]),
        (99, excerpts[-1]),
        (None, " ".join(sources[0])),
    ]
    marked_df = mark_contamination(
        create_documents_df(spark, docs),
        create_items_df(spark, items),
        pass_bytes=pass_bytes,
    )
    assert_rows(
        marked_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        brute_force.find_contamination(docs, items),
    )


def test_spans_cover_hits_without_crossing_document_boundaries(spark):
    docs = [
        (1, "É: One, two! Or one\ntwo one two."),
        (2, "one two"),
        (3, "one"),
        (4, "two"),
    ]
    docs_df = (
        create_documents_df(spark, docs).coalesce(1).sortWithinPartitions("doc_id")
    )
    marked_rows = mark_contamination(
        docs_df, create_items_df(spark, [(1, "ONE TWO")])
    ).collect()
    passages = [
        [row.text.encode()[start:end].decode() for start, end in row.hit_spans]
        for row in marked_rows
    ]
    assert passages == [["One, two", "one\ntwo one two"], ["one two"], [], []]


@pytest.mark.parametrize("items", [[], [(1, None)], [(1, " ?! ")]])
def test_benchmark_without_words_flags_no_documents(spark, items):
    marked_df = mark_contamination(
        create_documents_df(spark, [(1, "a b")]), create_items_df(spark, items)
    )
    assert tuple(marked_df.first()) == (1, "a b", 2, 0, [], [], False)


@pytest.mark.parametrize("length", [1, 2, 3, 7])
def test_wu_manber_shifts_do_not_skip_matches(length):
    rng = random.Random(length)
    source = rng.choices("abc", k=25)
    text = rng.choices("abcd", (9, 9, 9, 1), k=3000)
    matcher = WuManber(tokenize_texts(" ".join(source)), np.arange(0, 18, 3), length)
    patterns = [source[start : start + length] for start in range(0, 18, 3)]
    expected = [
        (start, pattern_id)
        for start in range(3000)
        for pattern_id, pattern in enumerate(patterns)
        if text[start : start + length] == pattern
    ]
    assert find_matches(matcher, tokenize_texts(" ".join(text))) == expected != []


def test_wu_manber_skips_most_words(monkeypatch):
    rng = random.Random(2)
    hashed_indices = []
    original_hashes = Spans.hashes
    matcher = WuManber(tokenize_texts(generate_prose(rng, 500)), np.arange(491), 10)
    monkeypatch.setattr(
        Spans,
        "hashes",
        lambda self, indices: hashed_indices.extend(indices)
        or original_hashes(self, indices),
    )
    assert (
        find_matches(matcher, tokenize_texts(generate_prose(rng, 20_000))) == []
        and len(set(hashed_indices)) < 6000
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Spans, "hashes", lambda self, indices: np.zeros(len(indices), np.uint64)
    )
    assert find_matches(
        WuManber(tokenize_texts("a b c"), np.array([0]), 3),
        tokenize_texts("a x c a b c a bb c"),
    ) == [(3, 0)]


def test_contamination_job_matches_brute_force(spark, medium_data):
    items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(medium_data, "benchmark")
    ]
    expected = brute_force.find_contamination(read_documents(medium_data), items)
    for row in expected:
        digest = hashlib.sha256(",".join(row["item_ids"]).encode()).hexdigest()
        row |= {
            "n_items": len(row["item_ids"]),
            "items_sha256": digest,
            "contaminated": row["n_hit"] > 0,
        }
    assert any(row["contaminated"] for row in expected)
    assert_rows(jobs.benchmark_contamination(spark, medium_data), expected)
