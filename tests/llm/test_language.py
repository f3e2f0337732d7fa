"""Tests for language identification, checked by held-out accuracy and against exact n-gram sets."""

import random
import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest

from holdfast.functions.literals import create_literal_df
from holdfast.llm import arrays, jobs
from holdfast.llm.language import (
    NGRAM_BYTES,
    LanguageFilters,
    fit_language_filters,
    identify_language,
)
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, generate_prose
from tests.support import read_table_rows


def fit(spark, rows):
    return fit_language_filters(
        create_literal_df(spark, rows, "lang string, text string")
    )


def predict_languages(spark, filters, texts):
    predictions_df = identify_language(
        create_documents_df(spark, enumerate(texts)), filters
    )
    return [
        (row.lang_pred, row.score) for row in predictions_df.orderBy("doc_id").collect()
    ]


def ngram_hashes(text):
    data = np.frombuffer(
        re.sub(rb"[^a-z\x80-\xff]+", b"\0", f" {text.lower()} ".encode()), np.uint8
    )
    return np.concatenate([arrays.rolling_hash(data, size) for size in NGRAM_BYTES])


def test_corrected_popcounts_approximate_exact_match_ratios():
    rng = random.Random(1)
    first, second, unknown = (
        "".join(rng.choices(string.ascii_lowercase + " ", k=2800)) for _ in range(3)
    )
    ngrams = {
        "first": np.unique(ngram_hashes(first)),
        "second": np.unique(ngram_hashes(second[:500])),
    }
    texts = [first, second + unknown, (first + unknown) * 30]
    expected = [
        [np.isin(ngram_hashes(text), hashes).mean() for hashes in ngrams.values()]
        for text in texts
    ]
    filters = LanguageFilters.of(ngrams)
    assert filters.false_positive_rates[0] > 0.015
    assert filters.shares(pa.array(texts)) == pytest.approx(
        np.array(expected), abs=0.005
    )


def test_batch_scores_match_individual_scores():
    texts = [*EDGE_CASE_TEXTS, generate_prose(random.Random(2), 20_000), "Ba de."]
    filters = LanguageFilters.of(
        {"xx": np.unique(ngram_hashes(" ".join(filter(None, texts))[:3000]))}
    )
    assert filters.shares(pa.array(texts)).tolist() == [
        filters.shares(pa.array([text], pa.string()))[0].tolist() for text in texts
    ]


def test_supports_more_than_eight_languages(spark):
    rng = random.Random(3)

    def generate_text(lang_index):
        return "".join(
            rng.choices(string.ascii_lowercase[2 * lang_index :][:3] + " ", k=400)
        )

    filters = fit(spark, [(f"l{i}", generate_text(i)) for i in range(11)])
    predictions = predict_languages(
        spark, filters, [generate_text(i).upper() for i in range(11)]
    )
    assert [lang for lang, _ in predictions] == [f"l{i}" for i in range(11)]


def test_handles_non_alphabetic_text_unknown_scripts_and_ties(spark):
    filters = fit(
        spark,
        [
            ("few", "abc"),
            ("many", "abc"),
            ("many", "abc"),
            (None, "xyz"),
            ("void", None),
            ("void", "1"),
        ],
    )
    predictions = predict_languages(
        spark, filters, [None, "", "12 € – 😀", "abc", "云"]
    )
    assert predictions[:4] == [("und", 0.0)] * 3 + [("many", 1.0)] and predictions[4][
        0
    ] in ("few", "many")


def test_empty_training_set_predicts_undetermined(spark):
    assert predict_languages(spark, fit(spark, []), ["abc", None]) == [("und", 0.0)] * 2


def test_job_predicts_held_out_documents(spark, medium_data):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_data, "documents")
    }
    rows = jobs.document_languages(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        len(rows) == len(labels)
        and np.mean(
            [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_job_excludes_held_out_documents_from_training(spark, out):
    rows = [
        (doc_id, "abc", "held" if zlib.crc32(str(doc_id).encode()) % 5 == 0 else None)
        for doc_id in range(30)
    ]
    data_dir = out.path.replace("[1]", "")
    create_literal_df(
        spark, rows, "doc_id long, text string, lang string"
    ).write.parquet(f"{data_dir}/documents.parquet")
    assert {
        row.lang_pred for row in jobs.document_languages(spark, data_dir).collect()
    } == {"und"}
