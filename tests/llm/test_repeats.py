"""Tests for suffix sorting and repeated passage removal, checked against brute force."""

import hashlib
import random
import tracemalloc
from os.path import commonprefix

import numpy as np
import pytest

from holdfast.llm import jobs, repeats, spill
from holdfast.llm.induced_sort import iter_sorted_suffixes
from holdfast.llm.repeats import mark_repeats, remove_repeats
from tests.llm import brute_force
from tests.llm.samples import (
    create_documents_df,
    generate_mixed_corpus,
    generate_prose,
    read_documents,
)
from tests.support import assert_same_rows


def assert_suffixes_sorted(text, max_lcp, capacity):
    blocks = list(
        iter_sorted_suffixes(np.frombuffer(text, np.uint8), max_lcp, capacity)
    )
    expected_order = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    prefixes = [text[start : start + max_lcp] for start in expected_order]
    assert [start for starts, _ in blocks for start in starts] == expected_order
    assert [lcp for _, lcps in blocks for lcp in lcps] == [
        len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]


def assert_matches_brute_force(spark, docs, width, **options):
    rows = mark_repeats(create_documents_df(spark, docs), width, **options).collect()
    actual = [
        (row.doc_id, bytes(row.kept_bytes), [tuple(span) for span in row.removed_spans])
        for row in rows
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force.remove_repeated_spans(docs, width), key=repr
    )


@pytest.mark.parametrize("capacity", [4, 64, 1 << 20])
def test_suffix_order_and_lcp_on_random_texts(capacity):
    rng = random.Random(capacity)
    for _ in range(40):
        text = bytes(
            rng.choices(
                rng.choice([b"a", b"ab", b"\0a\xff", bytes(range(256))]),
                k=rng.randrange(120),
            )
        )
        assert_suffixes_sorted(
            text + text[: rng.randrange(120)] + text[::-1],
            rng.choice([1, 7, 50]),
            capacity,
        )


def test_suffix_sort_handles_worst_case_recursion():
    shorter, longer = b"b", b"a"
    while len(longer) < 900:
        shorter, longer = longer, longer + shorter
    assert_suffixes_sorted(longer, 300, 128)


def test_peak_memory_stays_well_below_suffix_array_size(monkeypatch):
    text = np.frombuffer(generate_prose(random.Random(1), 200_000).encode(), np.uint8)
    spill_calls = []
    original_spill_file = spill.spill_file
    monkeypatch.setattr(
        spill, "spill_file", lambda: spill_calls.append(1) or original_spill_file()
    )
    tracemalloc.start()
    try:
        total = sum(
            int(positions.sum())
            for positions, _ in iter_sorted_suffixes(text, 50, capacity=1 << 15)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        total == len(text) * (len(text) - 1) // 2
        and spill_calls
        and peak_bytes < 10 * len(text) / 2
    )


def test_spillable_queue_preserves_insertion_order_across_spills():
    for newest_first in (False, True):
        queue = spill.SpillablePriorityQueue(np.array([0, 5, 10]), capacity=4, block=3)
        for i in range(11):
            queue.push(np.array([[2, 7], [i, -i], [0, 0]]))
        drained = np.hstack(list(queue.drain(0, newest_first)))[1].tolist()
        assert drained == list(range(11))[:: -1 if newest_first else 1]
        queue.close()


@pytest.mark.parametrize(
    ("width", "work"),
    [
        (50, {}),
        (50, {"block_bytes": 9000, "hot_documents": 4, "sort_capacity": 1024}),
        (13, {"hot_documents": 10}),
        (1, {"hot_documents": 50}),
    ],
)
def test_removal_matches_brute_force_regardless_of_partitioning(spark, width, work):
    docs = generate_mixed_corpus()
    assert_matches_brute_force(
        spark,
        [*docs, *docs[28:40], (None, docs[30][1]), (docs[31][0], docs[32][1])],
        width,
        **work,
    )


def test_match_boundaries(spark):
    shared = "".join(random.Random(2).choices("abcdefgh", k=60))
    docs = [
        (1, shared[:25]),
        (2, shared[25:]),
        (3, shared),
        (4, "!" + shared[:49]),
        (5, "?" + shared[:50] + "?" + shared[10:]),
        (6, "z" * 20_000),
        (7, "y" + "z" * 9000 + "y"),
    ]
    removed_spans = {
        row.doc_id: [tuple(span) for span in row.removed_spans]
        for row in mark_repeats(create_documents_df(spark, docs)).collect()
    }
    assert removed_spans == {
        1: [],
        2: [],
        3: [],
        4: [],
        5: [(1, 51), (52, 102)],
        6: [],
        7: [(1, 9001)],
    }


@pytest.mark.parametrize("hot_documents", [2, 1000])
def test_intra_document_repeats_are_removed_only_if_first_occurrence_is_removed(
    spark, hot_documents
):
    rng = random.Random(3)
    docs = [
        (
            doc_id,
            generate_prose(rng, 5)
            + rng.choice(["ho hum. ", "tra la "]) * (40 * doc_id),
        )
        for doc_id in range(40)
    ]
    assert_matches_brute_force(spark, docs * 2, 50, hot_documents=hot_documents)


def test_duplicate_rows_do_not_inflate_blocks(spark, monkeypatch):
    row_counts = []
    original_mark = repeats._mark
    text = generate_prose(random.Random(4), 30)
    monkeypatch.setattr(
        repeats,
        "_mark",
        lambda df, *args: row_counts.append(df.count()) or original_mark(df, *args),
    )
    marked_df = mark_repeats(
        create_documents_df(spark, [(1, text), *[(2, text + "!"), (None, None)] * 3000])
    )
    counts = marked_df.groupBy("doc_id", "kept_text").count().collect()
    assert_same_rows(counts, [(1, text, 1), (2, "!", 3000), (None, None, 3000)])
    assert row_counts == [3]


def test_drops_partial_characters_and_emptied_documents(spark):
    passage = "0123456789" * 5
    docs = [
        (1, passage + "é"),
        (2, "kept " + passage + "è too"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    assert_same_rows(
        remove_repeats(create_documents_df(spark, docs)).collect(),
        [docs[0], (2, "kept  too"), *docs[3:]],
    )


def test_texts_are_shuffled_once(spark, small_data):
    result_df = jobs.repeated_passages(spark, small_data)
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1 and final_plan.count("ReusedExchange") == 2
    assert "hashpartitioning(block" not in final_plan


def test_repeated_passages_job(spark, medium_data):
    expected = []
    for doc_id, kept_bytes, spans in brute_force.remove_repeated_spans(
        read_documents(medium_data), 50
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(jobs.repeated_passages(spark, medium_data).collect(), expected)
