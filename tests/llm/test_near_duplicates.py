"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import jobs, near_duplicates
from holdfast.llm.minhash import InvertedIndex, MinHash
from holdfast.llm.near_duplicates import (
    TILE_BYTES,
    drop_near_duplicates,
    near_duplicate_groups,
)
from holdfast.llm.texts import TextBuffer
from tests.llm import brute_force
from tests.llm.samples import (
    create_documents_df,
    apply_random_edits,
    generate_mixed_corpus,
    generate_prose,
    read_documents,
)
from tests.support import assert_same_rows


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def assert_matches_brute_force(spark, docs, size=4, tile_bytes=TILE_BYTES):
    actual = near_duplicate_groups(
        create_documents_df(spark, docs), MinHash(size), tile_bytes
    ).collect()
    assert_same_rows(actual, brute_force.near_duplicate_groups(docs, size))


@pytest.mark.parametrize(("size", "tile_bytes"), [(4, TILE_BYTES), (5, 16_384)])
def test_groups_match_brute_force(spark, size, tile_bytes):
    docs = generate_mixed_corpus()
    edge_case_rows = [*docs[28:40], (None, docs[30][1]), (docs[31][0], docs[32][1])]
    assert_matches_brute_force(spark, docs + edge_case_rows, size, tile_bytes)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        make_numbered_words(f"w{pair}_", 0, end)
        for pair in range(150)
        for end in (103, 83 - pair % 2)
    ]
    actual = {
        row.doc_id: row.kept
        for row in near_duplicate_groups(
            create_documents_df(spark, enumerate(texts)), MinHash(4)
        ).collect()
    }
    assert actual == {doc_id: doc_id % 4 != 1 for doc_id in range(300)}


def test_transitive_matches_form_one_group(spark):
    ids = random.Random(3).sample(range(30), 30)
    assert_matches_brute_force(
        spark,
        [
            (doc_id, make_numbered_words("w", 8 * step, 8 * step + 100))
            for step, doc_id in enumerate(ids)
        ],
    )


def test_bucket_split_across_tiles_preserves_all_edges(spark):
    """Distant variants of a text share a bucket with its many near-duplicates but match only each other."""
    rng = random.Random(4)
    original = generate_prose(rng, 150)
    variants = [apply_random_edits(rng, original, 5) for _ in range(25)]
    texts = (
        [apply_random_edits(rng, original, 1) for _ in range(120)]
        + variants
        + [apply_random_edits(rng, text, 2) for text in variants]
    )
    assert_matches_brute_force(
        spark, list(zip(rng.sample(range(500), len(texts)), texts)), tile_bytes=100_000
    )


def test_near_duplicate_group_needs_one_comparison_per_member(monkeypatch):
    rng = random.Random(5)
    minhash = MinHash()
    compared = []
    original_similar = MinHash.similar
    base_text = generate_prose(rng, 200)
    shingles, offsets = minhash.shingle_sets(
        TextBuffer.of(
            pa.array([apply_random_edits(rng, base_text, 1) for _ in range(300)])
        )
    )
    monkeypatch.setattr(
        MinHash,
        "similar",
        lambda self, query, candidates: compared.extend(candidates)
        or original_similar(self, query, candidates),
    )
    shingle_sets = np.split(shingles, offsets[1:-1])
    edges = list(
        minhash.spanning_links(
            shingle_sets, minhash.signatures(shingles, offsets), np.arange(300)
        )
    )
    assert len(edges) == len(compared) == 299


@pytest.mark.parametrize("at_least", [1, 14, 30])
def test_prefix_and_skip_merging_finds_all_rows_meeting_threshold(at_least):
    signatures = np.random.default_rng(6).integers(0, 2, (50, 30)) * 30 + np.arange(30)
    signatures[40] = signatures[4]
    index = InvertedIndex(signatures)
    candidate_mask = np.arange(50) % 7 > 0
    for row in range(50):
        collisions = (signatures[:row] == signatures[row]).sum(axis=1) * candidate_mask[
            :row
        ]
        expected = sorted(
            np.flatnonzero(collisions >= at_least),
            key=lambda candidate: -collisions[candidate],
        )
        assert index.matches(row, at_least, candidate_mask).tolist() == expected


def test_match_threshold_is_derived_from_false_negative_rate():
    assert (MinHash().min_matches, MinHash(percent=100).min_matches) == (34, 64)
    with pytest.raises(ValueError, match="too few coordinates"):
        MinHash(coordinates=4)


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = make_numbered_words("a", 0, 100)
    other_text = make_numbered_words("b", 0, 100)
    docs = [
        (2, text),
        (2, text),
        (5, text + " more"),
        (7, other_text),
        (8, None),
        (9, None),
        (None, text),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, docs).selectExpr(
            "'x' AS place", "*", "doc_id AS root"
        )
    )
    assert deduplicated_df.columns == ["place", "doc_id", "text", "root"]
    assert_same_rows(
        deduplicated_df.collect(), [("x", *doc, doc[0]) for doc in (docs[0], *docs[3:])]
    )


def test_near_duplicate_groups_job(spark, medium_data):
    expected = brute_force.near_duplicate_groups(read_documents(medium_data), 4)
    assert_same_rows(jobs.near_duplicate_groups(spark, medium_data).collect(), expected)


def test_skewed_doc_ids_do_not_cause_row_explosion(spark, monkeypatch):
    member_dfs = []
    original_members = near_duplicates._members
    rng = random.Random(5)
    monkeypatch.setattr(
        near_duplicates,
        "_members",
        lambda *args: member_dfs.append(original_members(*args)) or member_dfs[-1],
    )
    texts = [generate_prose(rng, 60) for _ in range(101)]
    docs = [
        *((999, text) for text in texts[1:]),
        *enumerate((f"{text} more" for text in texts[1:]), 1),
    ]
    group_sizes_df = (
        near_duplicate_groups(create_documents_df(spark, docs + [(0, texts[0])] * 500))
        .groupBy("component_id")
        .count()
    )
    assert dict(group_sizes_df.collect()) == {0: 500, 1: 200}
    assert member_dfs[0].count() == len(docs)
