"""Contract tests for all document operators: empty input, nulls, duplicate rows and column name collisions."""

import random

import pytest
from pyspark.sql import functions as F

from holdfast.functions.literals import create_literal_df
from holdfast.llm import (
    decontamination,
    language,
    licenses,
    near_duplicates,
    packing,
    quality,
    repeats,
    token_counts,
)
from tests.llm.samples import create_documents_df, generate_prose

TEXT = generate_prose(random.Random(1), 50)
ROWS = [
    (1, TEXT),
    (1, TEXT),
    (2, None),
    (3, ""),
    (None, TEXT),
    (None, None),
    (2**63 - 1, TEXT),
    (-(2**63), "x"),
]
RESERVED_COLUMN_NAMES = [
    "block",
    "root",
    "place",
    "pool",
    "start",
    "row_hash",
    "_salt",
    "_aside0",
    "a.b",
    "x`y",
    "lang",
]


def mark_contamination(docs):
    items_df = create_literal_df(
        docs.sparkSession, [(1, TEXT)], "item_id long, text string"
    )
    return decontamination.mark_contamination(docs, items_df)


def count_tokens(docs):
    return token_counts.count_tokens(
        docs, token_counts.UnigramModel.from_pieces({"a": -1.0})
    )


def identify_language(docs):
    training_df = create_literal_df(
        docs.sparkSession, [("xx", TEXT)], "lang string, text string"
    )
    return language.identify_language(docs, language.fit_language_filters(training_df))


def pack(docs):
    return packing.pack_pieces(packing.tokenize_and_split(docs))


ANNOTATION_OPERATORS = [
    quality.judge_quality,
    mark_contamination,
    count_tokens,
    identify_language,
    licenses.scan_licenses,
    repeats.mark_repeats,
]
REPORT_OPERATORS = [near_duplicates.near_duplicate_groups, pack]


@pytest.mark.parametrize("operator", ANNOTATION_OPERATORS + REPORT_OPERATORS)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("operator", ANNOTATION_OPERATORS)
def test_preserves_input_and_overwrites_conflicting_output_columns(spark, operator):
    docs = create_documents_df(spark, ROWS)
    baseline_df = operator(docs)
    added_names = baseline_df.columns[2:]
    extra_cols = [F.lit(name).alias(name) for name in RESERVED_COLUMN_NAMES]
    conflicting_cols = [F.lit("old").alias(name.upper()) for name in added_names]
    result_df = operator(
        docs.select(
            *conflicting_cols,
            "*",
            *extra_cols,
            F.lit(None).cast("int").alias("nothing")
        )
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        *RESERVED_COLUMN_NAMES,
        "nothing",
        *added_names,
    ]
    expected = [
        (*row[:2], *RESERVED_COLUMN_NAMES, None, *row[2:])
        for row in baseline_df.collect()
    ]
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert sorted((row[:2] for row in expected), key=repr) == sorted(ROWS, key=repr)


@pytest.mark.parametrize("operator", REPORT_OPERATORS)
def test_reports_every_row_and_ignores_extra_columns(spark, operator):
    docs = create_documents_df(spark, ROWS)
    baseline_df = operator(docs)
    extra_names = dict.fromkeys(RESERVED_COLUMN_NAMES + baseline_df.columns[1:])
    result_df = operator(
        docs.select("*", *(F.lit("old").alias(name) for name in extra_names))
    )
    assert result_df.schema == baseline_df.schema
    assert sorted((row[:4] for row in result_df.collect()), key=repr) == sorted(
        (row[:4] for row in baseline_df.collect()), key=repr
    )
    assert result_df.count() == len(ROWS)
