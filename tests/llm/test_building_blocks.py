"""Tests for the helpers shared by the corpus operators."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from holdfast.functions.literals import create_literal_df
from holdfast.llm import arrays, parcels
from holdfast.llm.components import connected_components
from holdfast.llm.frames import (
    rebatch_by_size,
    join_group_aggregates,
    distribute_package,
    split_by_bloom_filter,
)
from holdfast.llm.texts import NOT_SPACE, TextBuffer
from tests.llm.brute_force import split_on_whitespace
from tests.llm.samples import EDGE_CASE_TEXTS
from tests.support import assert_same_rows


def test_tokenizes_sliced_array_and_hashes_words_without_collisions():
    texts = [
        *EDGE_CASE_TEXTS,
        "a a\0 a\0\0 12345678 123456789 abcdefgh12345678 12345678abcdefgh",
    ]
    words = TextBuffer.of(pa.array(["left out", *texts])[1:]).words(NOT_SPACE)
    expected = [word.encode() for text in texts for word in split_on_whitespace(text)]
    assert words.to_arrow().to_pylist() == expected
    assert words.counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert (
        len(set(words.hashes()))
        == len(set(zip(words.hashes(), expected)))
        == len(set(expected))
    )


@pytest.mark.parametrize("width", [1, 2, 3, 5, 25, 5000])
def test_rolling_hash_depends_only_on_window_contents(width):
    values = np.random.default_rng(width).integers(0, 2, 3000)
    windows = [
        values[start : start + width].tobytes()
        for start in range(len(values) - width + 1)
    ]
    hashes = arrays.rolling_hash(values, width).tolist()
    assert len(hashes) == len(windows) and len(set(hashes)) == len(
        set(zip(hashes, windows))
    ) == len(set(windows))


def test_rebatch_preserves_rows_and_does_not_split_long_texts():
    texts = ["a" * size if size else None for size in (3, 0, 50, 2, 2, 2, 9)]
    batches = [
        batch["text"].to_pylist()
        for batch in rebatch_by_size([pa.record_batch({"text": texts})], 10)
    ]
    assert sum(batches, []) == texts and len(batches) == 3


def test_group_aggregates_match_window_function_and_avoid_skew(spark, spark_settings):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(0, 8000, 1, 4).selectExpr(
        "if(id % 2 = 0, -1, id div 5) AS key", "id"
    )
    joined_df = join_group_aggregates(df, ["key"], {"least": F.min("id")}, ["id"])
    assert_same_rows(
        joined_df.collect(),
        df.select("*", F.min("id").over(Window.partitionBy("key"))).collect(),
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 2000
    )


@pytest.mark.parametrize("fan_out", [2, 100])
def test_shuffle_routes_records_to_target_groups_for_any_fan_out(spark, fan_out):
    distribute_package(spark)
    shuffle = parcels.ParcelShuffle(
        np.dtype([("to", "<u4"), ("value", "<i8")]), 7, fan_out
    )

    def pack_records(table):
        records = np.array(
            [(value % 7, value) for value in table["id"].to_pylist()], shuffle.dtype
        )
        return shuffle.pack(records, table["sender"][0].as_py())

    def unpack_records(key, table):
        values = shuffle.unpack(table)["value"]
        return pa.table(
            {"group": np.full(len(values), key[0].as_py()), "value": values}
        )

    packed_df = (
        spark.range(200)
        .selectExpr("id", "id % 5 AS sender")
        .groupBy("sender")
        .applyInArrow(pack_records, parcels.PARCEL_SCHEMA)
    )
    unpacked_df = shuffle.deliver(packed_df).applyInArrow(
        unpack_records, "group long, value long"
    )
    assert_same_rows(
        unpacked_df.collect(), [(value % 7, value) for value in range(200)]
    )


@pytest.mark.parametrize("n_groups", [2049, 2600, 5000])
def test_shuffle_split_size_stays_bounded_with_many_senders(n_groups):
    shuffle = parcels.ParcelShuffle(np.dtype([("to", "<u4")]), n_groups)
    records = np.arange(n_groups, dtype="<u4").view(shuffle.dtype)
    packed = pa.concat_tables(shuffle.pack(records, sender) for sender in range(300))
    split_sizes = (
        packed.group_by(["group", "lane"])
        .aggregate([("n_records", "sum")])["n_records_sum"]
        .to_numpy()
    )
    assert split_sizes.sum() == 300 * len(records) and split_sizes.max() < 1.1 * len(
        records
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = random.Random(5).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(100, 400)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (77, 77),
    ]
    components_df = connected_components(
        create_literal_df(spark, edges * 2, "node long, root long")
    )
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 400), 900)
    ]
    assert_same_rows(components_df.collect(), [*expected, (-1, -3), (-2, -3)])


@pytest.mark.parametrize(("n_bits", "at_most"), [(1, 1000), (256, 200), (1 << 26, 21)])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, n_bits, at_most
):
    df = spark.range(1000).selectExpr("id", "nullif(id, 0) AS key")
    keys_df = df.filter("id % 50 = 0").select("key")
    matched, unmatched = (
        [row.id for row in split_df.collect()]
        for split_df in split_by_bloom_filter(df, keys_df, ["key"], n_bits)
    )
    assert sorted(matched + unmatched) == list(range(1000))
    assert set(range(0, 1000, 50)) <= set(matched) and len(matched) <= at_most
