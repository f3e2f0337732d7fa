"""Tests for the corpus pipeline, in which each stage processes the previous stage's output."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from holdfast.functions.literals import create_literal_df
from tests.llm import brute_force
from tests.llm.samples import generate_prose, read_documents
from tests.support import read_table_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, medium_data, out):
    packed_rows = corpus_pipeline.run(spark, medium_data, out.path).collect()
    tables = [
        pq.read_table(Path(out.path, name)) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        table.column_names == ["doc_id", "text", "lang", "source", "n_chars"]
        for table in tables
    )
    assert all(row["n_chars"] == len(row["text"]) for row in tables[-1].to_pylist())
    filtered, deduplicated, trimmed, decontaminated = (
        dict(zip(*table.select(["doc_id", "text"]).to_pydict().values()))
        for table in tables
    )

    raw = dict(read_documents(medium_data))
    assert filtered.items() < raw.items()
    passing_labels = [
        row
        for row in read_table_rows(medium_data, "labels")
        if not brute_force.quality_counts(raw[row["doc_id"]])["base_failed"]
    ]
    assert (
        sum((row["doc_id"] in filtered) != row["quality"] for row in passing_labels)
        <= len(passing_labels) / 100
    )

    groups = brute_force.near_duplicate_groups(list(filtered.items()), 5)
    assert (
        deduplicated
        == {doc_id: filtered[doc_id] for doc_id, _, _, is_kept in groups if is_kept}
        != filtered
    )

    expected_trimmed = brute_force.remove_repeated_spans(list(deduplicated.items()), 50)
    assert (
        trimmed
        == {
            doc_id: kept_bytes.decode(errors="ignore")
            for doc_id, kept_bytes, _ in expected_trimmed
            if kept_bytes
        }
        != deduplicated
    )

    benchmark_items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(medium_data, "benchmark")
    ]
    contamination = brute_force.find_contamination(
        list(trimmed.items()), benchmark_items
    )
    assert (
        decontaminated
        == {
            row["doc_id"]: trimmed[row["doc_id"]]
            for row in contamination
            if not row["n_hit"]
        }
        != trimmed
    )
    assert {row.doc_id for row in packed_rows} == decontaminated.keys()


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, small_data, medium_data, out, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    first_stage = corpus_pipeline.STAGES[0]
    last_stage = corpus_pipeline.STAGES[-1]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, (last_stage[0], interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, small_data, out.path)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first_stage[0], interrupt), last_stage]
    )
    assert corpus_pipeline.run(spark, small_data, out.path).count() > 0
    with pytest.raises(ValueError, match="other inputs"):
        corpus_pipeline.run(spark, medium_data, out.path)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, small_data, name, stage
):
    rng = random.Random(1)
    text = generate_prose(rng, 60)
    long_text = generate_prose(rng, 100_000)
    rows = [(1, text, None, None, None)] * 2 + [
        (2, None, "en", "a", 0),
        (3, "", "en", "a", 0),
    ]
    rows += [
        (None, text, "en", "a", 1),
        (4, long_text, "en", "a", 1),
        (5, text, "en", "a", 1),
    ]
    colliding_columns = (
        "kept",
        "contaminated",
        "kept_text",
        "block",
        "root",
        "n_words",
        "start",
        "ids",
    )
    docs_df = create_literal_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(colliding_columns, F.lit("mine"))
    )
    expected = {
        "quality": [1, 1, 4, 5, None],
        "near_duplicates": [1, 2, 3, 4, None],
        "repeated_passages": [1, 1, 2, 3, 4, None],
    }.get(name, [1, 1, 2, 3, 4, 5, None])
    result_df = stage(spark, docs_df, small_data)
    actual = (
        result_df.filter("start = 0") if name == "packing" else result_df
    ).collect()
    assert sorted((row.doc_id for row in actual), key=repr) == expected
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes and {row[5:] for row in actual} == {
            ("mine",) * len(colliding_columns)
        }
    assert stage(spark, docs_df.limit(0), small_data).collect() == []
