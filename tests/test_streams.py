"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from holdfast.plans import streams
from holdfast.settings import StreamSettings
from holdfast.storage import Folder
from holdfast.streaming.deliveries import watch_folder
from holdfast.streaming.runner import RunningStream, read_stream, start, without_copies
from holdfast.streaming.tables import AppendTable
from tests.awkward import REFERENCE_TABLES, EDGE_CASE_FILES
from tests.support import assert_same_rows, read_table_rows, write_files

SOURCE_TABLES = {
    streams.stream_customer_warnings: "score_requests",
    streams.stream_latest_risk: "score_requests",
    streams.stream_daily_risk_summary: "score_requests",
    streams.stream_high_risk_alerts: "score_requests",
    streams.stream_feed_dedup: "feed_rows",
    streams.stream_folder_load: "customer_files",
    streams.stream_retention_plans: "plan_replies",
}


def backdate_file(path, days):
    os.utime(path, (time.time() - days * 86_400,) * 2)


@pytest.mark.parametrize("job", SOURCE_TABLES)
def test_results_are_unaffected_by_late_data_old_files_and_crash_recovery(
    spark, awkward_data, tmp_path, out, monkeypatch, job
):
    reference_paths = [
        Path(awkward_data, f"{name}.parquet") for name in REFERENCE_TABLES
    ]
    data_dir = write_files(
        tmp_path / "data", {path.name: path.read_bytes() for path in reference_paths}
    )
    settings = StreamSettings(files_per_batch=1, compact_every=3)
    table = pq.read_table(f"{awkward_data}/{SOURCE_TABLES[job]}.parquet")
    input_dir = Path(data_dir, f"{SOURCE_TABLES[job]}.parquet")
    shuffled_indices = random.Random(3).sample(range(len(table)), len(table))
    input_dir.mkdir()

    def add_files_and_run(*file_indices):
        for index in file_indices:
            pq.write_table(
                table.take(shuffled_indices[index::5]), input_dir / f"{index}.parquet"
            )
            backdate_file(
                input_dir / f"{index}.parquet", {3: 30, 4: 4000}.get(index, 0)
            )
        return job(spark, data_dir, out.path, stream=settings)

    def write_then_crash(self, batch_df, batch_id, original_write=AppendTable.write):
        original_write(self, batch_df, batch_id)
        if batch_id == 2:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "write", write_then_crash)
        add_files_and_run(0, 1, 2)
    assert_same_rows(
        add_files_and_run(3, 4).collect(), job(spark, awkward_data).collect()
    )
    assert spark.streams.active == []


def test_hot_key_is_partially_deduplicated_before_shuffle(spark, out):
    input_dir = out / "inbox"
    input_dir.write_table(
        spark.range(0, 9000, 1, 3).selectExpr("if(id % 3 = 0, -1, id) AS id")
    )
    deduplicated_df = without_copies(
        read_stream(spark, input_dir.path, "id bigint", StreamSettings()), "id"
    )
    sink = AppendTable(out / "table", deduplicated_df.schema)
    query = start(deduplicated_df, sink.write, sink.folder, StreamSettings())
    assert RunningStream(sink, (query,)).result().count() == 6001
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 3
    )


def test_incomplete_requests_are_quarantined_once(spark, awkward_data, out):
    streams.stream_customer_warnings(spark, awkward_data, out.path)
    missing_features = {
        request["request_id"]: [
            name
            for name, value in request.items()
            if value is None and name != "customer_id"
        ]
        for request in read_table_rows(awkward_data, "score_requests")
    }
    rejected_df = (
        (out / "rejected_requests")
        .read_table()
        .select("request_id", "missing_features")
    )
    assert_same_rows(
        rejected_df.collect(), [entry for entry in missing_features.items() if entry[1]]
    )


def test_watch_folder_loads_each_file_once_regardless_of_name_size_or_age(
    spark, tmp_path, out, monkeypatch
):
    def add_files_and_run(files, days_old=0):
        input_dir = write_files(tmp_path / "inbox [1]", files)
        for name in files:
            backdate_file(Path(input_dir, name), days_old)
        return watch_folder(
            Folder(spark, input_dir),
            out,
            StreamSettings(files_per_batch=3, compact_every=2),
        ).result()

    def write_then_crash(self, batch_df, batch_id, original_write=AppendTable.write):
        original_write(self, batch_df, batch_id)
        raise InterruptedError

    initial_files = {
        "b 1%.csv": b"customerID,Churn\nA,No\nB,Yes\n",
        "bad.csv": b'Churn\n"No',
        "old/c.csv": b"Churn\nNo",
    }
    late_files = {
        name: EDGE_CASE_FILES[name] for name in ("_under.csv", ".dot.csv", "empty.csv")
    }
    add_files_and_run(initial_files)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "write", write_then_crash)
        add_files_and_run(
            late_files | {"a.csv": "customerID,Churn\n云,No\n".encode("gbk")},
            days_old=30,
        )
    add_files_and_run({})
    records_df = add_files_and_run({})
    expected = [
        ("b 1%", 1, "A"),
        ("b 1%", 2, "B"),
        ("a", 1, "云"),
        ("_under", 1, "Q"),
        (".dot", 1, "R"),
    ]
    assert_same_rows(
        records_df.select("source_name", "record_no", "customer_id").collect(), expected
    )
    skipped_df = (
        (out / "files")
        .read_table()
        .filter("status != 'loaded'")
        .select("file_path", "status")
    )
    assert_same_rows(
        skipped_df.collect(),
        [("bad.csv", "malformed"), ("old/c.csv", "ignored"), ("empty.csv", "empty")],
    )
    assert (out / "claims" / "snapshots").names() == ["batch_id=1"]


def test_watch_folder_rejects_existing_batches_without_claims(spark, tmp_path, out):
    (out / "files" / "batch_id=0").write_file("part", b"")
    with pytest.raises(ValueError, match="no claims"):
        watch_folder(Folder(spark, write_files(tmp_path / "inbox", {})), out)


def test_stream_with_trigger_interval_stays_active(spark, tmp_path, out):
    input_dir = Folder(spark, write_files(tmp_path / "inbox", {}))
    stream = watch_folder(input_dir, out, StreamSettings("100 milliseconds"))
    try:
        write_files(tmp_path, {"a.csv": b"Churn\nNo\n"})
        (tmp_path / "a.csv").rename(tmp_path / "inbox" / "a.csv")
        deadline = time.monotonic() + 120
        while not (out / "files").names() and time.monotonic() < deadline:
            stream.queries[0].awaitTermination(1)
        assert stream.table.read().count() == 1 and stream.queries[0].isActive
    finally:
        stream.stop()
