"""Tests that writes are atomic and jobs that overwrite a table are safe to rerun."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from holdfast.session import shared_root
from holdfast.sources.tables import collect_small_table, read_table
from holdfast.storage import Folder, compute_fingerprint


def test_failed_write_leaves_no_output(spark, out):
    def write_then_crash(staging_dir):
        spark.range(3).write.parquet(staging_dir.path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        (out / "table").create(write_then_crash)
    assert out.names() == []
    assert (out / "table").ensure_table(lambda: spark.range(5)).count() == 5
    assert (out / "table").ensure_table(lambda: spark.range(9)).count() == 5
    with pytest.raises(FileExistsError):
        (out / "table").write_table(spark.range(9))


def test_temp_paths_are_under_shared_root(spark):
    assert Folder.fresh(spark, "test").path.startswith(shared_root(spark))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_collect_small_table_enforces_row_limit(spark):
    with pytest.raises(ValueError, match="at most 3 levels"):
        collect_small_table(spark.range(4), 3, "levels")


def test_json_writes_are_atomic_for_concurrent_readers(out):
    path = Path(out.path, "manifest.json")
    payloads = [["old"] * 20_000, ["new"] * 30_000]
    out.write_json(path.name, payloads[0])
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(
            lambda: [out.write_json(path.name, payload) for payload in payloads * 10]
        )
        while not write_future.done():
            assert json.loads(path.read_bytes()) in payloads
    assert (
        write_future.result()
        and out.read_json(path.name) == payloads[1]
        and out.names() == [path.name]
    )


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    df = spark.range(50).selectExpr("id", "map('key', id) AS extra")
    assert (
        compute_fingerprint(df)
        == compute_fingerprint(df.repartition(7))
        != compute_fingerprint(df.replace(3, 4, "id"))
    )
