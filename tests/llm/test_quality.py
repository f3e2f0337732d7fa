"""Tests for quality filtering: the line model and counts against brute force, and accuracy on held-out documents."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from holdfast.functions.literals import create_literal_df
from holdfast.llm import jobs
from holdfast.llm.crf import LinearChainCRF
from holdfast.llm.quality import PRIOR_MODEL, fit_line_model, judge_quality
from holdfast.sources.tables import read_table
from tests.llm import brute_force
from tests.llm.samples import (
    create_documents_df,
    generate_mixed_corpus,
    generate_prose,
    read_documents,
)
from tests.support import assert_rows

COUNT_COLUMNS = list(brute_force.quality_counts(""))


def score(model, features, labels):
    return (features @ model.weights) @ labels + sum(
        model.transitions[transition] for transition in pairwise(labels)
    )


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = np.random.default_rng(1)
    for _ in range(20):
        model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
        features, offsets = rng.normal(size=(14, 3)), np.array([0, 1, 1, 6, 14])
        best_paths = [
            max(
                product((0, 1), repeat=end - start),
                key=lambda labels: score(model, features[start:end], labels),
            )
            for start, end in pairwise(offsets)
        ]
        assert model.decode(features, offsets).tolist() == [
            label for labels in best_paths for label in labels
        ]


def test_training_maximizes_brute_force_posterior():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(40, 2))
    labels = rng.integers(-1, 2, 40)

    def log_posterior(parameters):
        model = LinearChainCRF(parameters[:2], parameters[2:].reshape(2, 2))
        total = -parameters @ parameters / 2
        for seq_features, seq_labels in zip(
            np.split(features, 10), np.split(labels, 10)
        ):
            paths = np.array(list(product((0, 1), repeat=4)))
            potentials = np.exp([score(model, seq_features, path) for path in paths])
            total += np.log(
                potentials[((paths == seq_labels) | (seq_labels < 0)).all(axis=1)].sum()
                / potentials.sum()
            )
        return total

    fitted = LinearChainCRF(np.zeros(2), np.zeros((2, 2))).fit(
        features, np.arange(0, 41, 4), labels, pull=1
    )
    optimum = np.append(fitted.weights, fitted.transitions)
    assert all(
        log_posterior(optimum + delta) < log_posterior(optimum)
        for delta in 0.02 * np.vstack([np.eye(6), -np.eye(6)])
    )


def test_counts_match_brute_force(spark):
    fifty_words = [f"w{i}" for i in range(45)] + ["w0", "w1", "w2", "w3", "w4"]
    boundary_texts = [
        " ".join(words)
        for words in (
            fifty_words,
            fifty_words[:9],
            fifty_words[:10],
            fifty_words[:20] + fifty_words[21:],
        )
    ]
    docs = [*generate_mixed_corpus(), *enumerate(boundary_texts, 2000)]
    expected = [
        {"doc_id": doc_id} | brute_force.quality_counts(text) for doc_id, text in docs
    ]
    assert [row["base_failed"] for row in expected[-4:]] == [False, True, False, True]
    assert_rows(
        judge_quality(create_documents_df(spark, docs)).select(
            "doc_id", *COUNT_COLUMNS
        ),
        expected,
    )


def test_content_share_determines_whether_document_is_kept(spark):
    rng = random.Random(3)
    body = generate_prose(rng, 25)
    menu = " | ".join(generate_prose(rng, 20).lower().split()) + " |"
    long_menu = " | ".join(generate_prose(rng, 90).lower().split()) + " |"
    docs_df = create_documents_df(
        spark,
        [
            (1, f"{body} {generate_prose(rng, 25)}\n{menu}"),
            (2, f"{body}\n{long_menu}"),
            (3, None),
        ],
    )
    mostly_prose, mostly_menu, null_text = (
        judge_quality(docs_df).orderBy("doc_id").collect()
    )
    assert [row.kept for row in (mostly_prose, mostly_menu, null_text)] == [
        True,
        False,
        False,
    ]
    assert not mostly_menu.base_failed and (
        mostly_menu.n_lines,
        mostly_menu.n_content_lines,
    ) == (2, 1)
    assert [
        mostly_prose.text.encode()[start:end].decode()
        for start, end in mostly_prose.boilerplate_spans
    ] == [menu]
    assert (
        judge_quality(docs_df, min_content_share=mostly_menu.content_share)
        .filter("kept")
        .count()
        == 2
    )


def test_line_label_depends_on_adjacent_lines(spark):
    rng, line = random.Random(4), "tea & cake now"
    menus = [
        " | ".join(generate_prose(rng, 9).lower().split()) + " |" for _ in range(2)
    ]
    docs = enumerate(
        [
            f"{generate_prose(rng, 20)}\n{line}\n{generate_prose(rng, 20)}",
            f"{menus[0]}\n{line}\n{menus[1]}",
        ]
    )
    assert [
        row.n_content_lines
        for row in judge_quality(create_documents_df(spark, docs))
        .orderBy("doc_id")
        .collect()
    ] == [3, 0]


def test_trained_model_classifies_held_out_documents(spark, medium_data):
    docs_df, labels_df = (
        read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    model = fit_line_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    assert not np.allclose(model.weights, PRIOR_MODEL.weights)
    held_out_df = (
        judge_quality(docs_df, model)
        .filter("NOT base_failed")
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    )
    keep_rates = dict(
        held_out_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1


@pytest.mark.parametrize(
    "verdicts", [[], [(1, 1), (2, None), (None, 0)], [(1, 1), (2, 0), (2, 1), (3, 0)]]
)
def test_fit_falls_back_to_prior_when_a_class_is_missing(spark, verdicts):
    docs_df = create_documents_df(
        spark, [(1, "Good text."), (2, "bad | text"), (3, None)]
    )
    assert (
        fit_line_model(
            docs_df, create_literal_df(spark, verdicts, "doc_id long, quality int")
        )
        is PRIOR_MODEL
    )


def test_document_quality_job(spark, medium_data):
    quality_df = jobs.document_quality(spark, medium_data)
    expected = [
        {"doc_id": doc_id} | brute_force.quality_counts(text)
        for doc_id, text in read_documents(medium_data)
    ]
    assert (
        quality_df.columns[:8] == ["doc_id", *COUNT_COLUMNS, "kept"]
        and quality_df.filter("kept AND base_failed").isEmpty()
    )
    assert_rows(quality_df.select("doc_id", *COUNT_COLUMNS), expected)
