"""Tests for unigram token counts, checked against a brute-force enumeration of all segmentations."""

import random

import pyarrow as pa
import pytest

from holdfast.llm import jobs
from holdfast.llm.token_counts import UnigramModel, count_tokens, aggregate_token_counts
from tests.llm import brute_force
from tests.llm.samples import create_documents_df, read_documents
from tests.support import assert_same_rows

# "ab" has the same score as "a" + "b". "abca" is a prefix of a piece but is not in the vocabulary itself.
PIECES = {
    " ": -1.0,
    "a": -2.0,
    "b": -2.5,
    "ab": -4.5,
    " a": -2.25,
    "bc": -3.0,
    " abcab": -5.0,
    "abcab": -6.0,
    "é": -4.0,
}
SCORES = {bytes([value]): -16.0 for value in range(256)} | {
    piece.encode(): score for piece, score in PIECES.items()
}


def test_counts_and_scores_match_brute_force(spark):
    rng = random.Random(1)
    words = [
        "".join(
            rng.choices(
                ["a", "b", "c", "ab", "abc", "é", "云", "\0"], k=rng.randint(1, 5)
            )
        )
        for _ in range(900)
    ]
    texts = [
        None,
        "",
        " \n",
        "abcab",
        *("\t".join(words[start : start + 9]) for start in range(0, 900, 6)),
    ]
    counts_df = count_tokens(
        create_documents_df(spark, enumerate(texts)), UnigramModel.from_pieces(PIECES)
    )
    expected = [
        (doc_id, *brute_force.token_counts(text, SCORES))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(counts_df.drop("text").collect(), expected)
    n_tokens = sum(row[2] for row in expected)
    n_pretokens = sum(row[1] for row in expected)
    assert tuple(aggregate_token_counts(counts_df).first()) == (
        len(texts),
        n_tokens,
        pytest.approx(n_tokens / n_pretokens),
    )


def test_prefix_sharing_does_not_affect_segmentation():
    model = UnigramModel.from_sentencepiece()
    words = [b" inter", b" international", b" in", b" internal", b" x", b""]
    per_word_results = [
        model.segment(pa.array([word]))[:, 0].tolist() for word in words
    ]
    assert model.segment(pa.array(words)).T.tolist() == per_word_results
    assert [n_tokens for n_tokens, _, _ in per_word_results] == [1, 1, 1, 1, 1, 0]


def test_long_word_is_split_at_character_boundaries_and_fully_counted(spark):
    (row,) = count_tokens(
        create_documents_df(spark, [(1, "a" + "é" * 500_000)]),
        UnigramModel.from_pieces(PIECES),
    ).collect()
    assert row.n_pretokens == 1954 and row.n_tokens == 500_000 + 1954


def test_document_token_counts_job(spark, small_data):
    counts_by_doc_id = {
        row.doc_id: row
        for row in jobs.document_token_counts(spark, small_data).collect()
    }
    for doc_id, text in read_documents(small_data):
        row = counts_by_doc_id[doc_id]
        assert (
            len(brute_force.split_on_whitespace(text))
            == row.n_pretokens
            <= row.n_tokens
            <= len(text) + 1
        )
        assert row.log_prob <= row.log_likelihood < 0
