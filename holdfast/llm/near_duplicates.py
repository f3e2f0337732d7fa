"""Find groups of near duplicates with an inverted-index join on MinHash signatures.

1. Deduplicate documents with identical shingle sets, using the smallest id as the representative.
2. Index the representatives by their (coordinate, value) tokens and compute posting list lengths.
3. Apply prefix filtering: two signatures with enough matching coordinates must share one of their rarest
   tokens (their *prefixes*). Assign each document to a candidate bucket (the `meeting` column) per prefix
   token. Buckets are keyed by the smallest id in the token's posting list, so the tokens shared by a group
   map to only one or two buckets.
4. Within each bucket, count collisions by prefix and skip merging, verify pairs that meet the match
   threshold against their full shingle sets, and emit only a spanning forest of the edges.
5. Split buckets too large for one task into overlapping tiles, which connect a group of near duplicates
   in linear time. Then compare only the tile pairs that contain documents in different components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm import arrays
from holdfast.llm.components import local_connected_components, connected_components
from holdfast.llm.frames import (
    with_text_annotations,
    checkpoint_and_release,
    rebatch_by_size,
    join_group_aggregates,
    restore_passthrough_columns,
    alias_passthrough_columns,
    get_shuffle_partitions,
)
from holdfast.llm.minhash import MinHash
from holdfast.llm.texts import TextBuffer

TILE_BYTES = 4 << 20

_CHUNK_BYTES = 1 << 19
_MIN_WEIGHT = 8192
# One in this many bucket members is also assigned to a second tile.
_OVERLAP = 4
# The hash distinguishes texts that share an id, so each is indexed and assigned to tiles independently.
_TEXT_KEY = ["doc_id", "text_hash"]


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept` for each row.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle size
    has one shingle; a null or blank text has none and matches nothing. Rows with the same id form one node
    with the edges of all their texts. A row with a null id matches nothing, has a null `component_id` and
    is kept. Other columns are ignored. `tile_bytes` limits how much text a task compares at once.
    """
    docs = alias_passthrough_columns(docs)
    signatures = _compute_signatures(docs, minhash)
    roots = _find_duplicate_components(
        docs, signatures, minhash, tile_bytes
    ).withColumnRenamed("node", "doc_id")
    component_id = F.coalesce("root", "doc_id").alias("component_id")
    is_kept = F.col("root").isNull().alias("kept")
    return signatures.join(roots, "doc_id", "left").select(
        "doc_id", "n_shingles", component_id, is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return the rows of `docs` that `near_duplicate_groups` marks as kept, preserving all columns.

    Rows with the same id are deduplicated to the one whose text sorts first. All rows with a null id are kept.
    """
    aliased_docs = alias_passthrough_columns(docs)
    duplicate_ids = _find_duplicate_components(
        aliased_docs, _compute_signatures(aliased_docs, minhash), minhash, tile_bytes
    ).select(F.col("node").alias("doc_id"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    )
    representatives = aliased_docs.filter(F.col("doc_id").isNotNull()).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    deduplicated = (
        representatives.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .drop("place")
    )
    return restore_passthrough_columns(
        deduplicated.unionByName(aliased_docs.filter(F.col("doc_id").isNull())),
        docs,
        [],
    )


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.hash("text").alias("text_hash"), "text")


def _compute_signatures(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each row's `text_hash`, shingle count, MinHash signature and 128-bit shingle set fingerprint."""

    def compute_sketches(column: pa.Array) -> dict:
        shingles, offsets = minhash.shingle_sets(TextBuffer.of(column))
        tokens = minhash.signatures(shingles, offsets)
        return {
            "n_shingles": np.diff(offsets),
            "set_low": arrays.segment_sums(shingles, offsets, np.uint64).view(np.int64),
            "set_high": arrays.segment_sums(
                arrays.splitmix64(shingles), offsets, np.uint64
            ).view(np.int64),
            "tokens": pa.ListArray.from_arrays(
                np.arange(0, tokens.size + 1, minhash.coordinates), tokens.ravel()
            ),
        }

    schema = "n_shingles long, set_low long, set_high long, tokens array<long>"
    return checkpoint_and_release(
        with_text_annotations(
            _select_keyed_texts(docs), compute_sketches, schema, _CHUNK_BYTES
        ).drop("text")
    )


def _find_duplicate_components(
    docs: DataFrame, signatures: DataFrame, minhash: MinHash, tile_bytes: int
) -> DataFrame:
    """Return (`node`, `root`) for every document that is not the root of its connected component."""
    signatures = signatures.filter(
        (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    )
    fingerprint_cols = ["set_low", "set_high"]
    id_bounds = {"root": F.min("node"), "last": F.max("node")}
    exact_duplicates = signatures.select(
        F.col("doc_id").cast("long").alias("node"), *fingerprint_cols
    )
    exact_duplicates = join_group_aggregates(
        exact_duplicates,
        fingerprint_cols,
        id_bounds,
        ["node"],
        F.col("root") < F.col("last"),
    )
    exact_duplicates = checkpoint_and_release(
        exact_duplicates.filter(F.col("node") != F.col("root")).select(
            "node", "root", *fingerprint_cols
        )
    )
    # Partial aggregation reduces duplicate rows before the shuffle, and each is indexed only once.
    dedup_aggs = F.min("text_hash").alias("text_hash"), F.first("tokens").alias(
        "tokens"
    )
    signatures = signatures.groupBy("doc_id", *fingerprint_cols).agg(*dedup_aggs)
    representatives = signatures.join(
        exact_duplicates.withColumnRenamed("node", "doc_id"),
        ["doc_id", *fingerprint_cols],
        "left_anti",
    )

    members = _members(
        docs, _find_candidate_buckets(representatives, minhash.min_matches)
    )
    # Shrink tiles to the average partition size, but not below a quarter of the requested size.
    bytes_per_partition = (
        members.agg(F.sum("weight")).first()[0] or 0
    ) // get_shuffle_partitions(docs)
    tile_bytes = min(tile_bytes, max(bytes_per_partition, tile_bytes // 4))
    members = join_group_aggregates(
        members,
        ["meeting"],
        {"n_tiles": F.ceil(F.sum("weight") / tile_bytes)},
        _TEXT_KEY,
    )
    roots = connected_components(
        exact_duplicates.select("node", "root").union(
            _find_verified_edges(_assign_overlapping_tiles(members), minhash)
        )
    )
    tile_pairs = checkpoint_and_release(
        _assign_tile_pairs(members.filter(F.col("n_tiles") > 1), roots, tile_bytes)
    )
    if tile_pairs.isEmpty():
        return roots
    cross_tile_edges = _find_verified_edges(
        tile_pairs.withColumn("tile", F.explode("tiles")), minhash
    )
    return (
        roots
        if cross_tile_edges.isEmpty()
        else connected_components(roots.union(cross_tile_edges))
    )


def _find_candidate_buckets(signatures: DataFrame, min_matches: int) -> DataFrame:
    """Return the key and candidate buckets (`meetings`) of each text that shares a prefix token with another."""
    postings = signatures.select(*_TEXT_KEY, F.explode("tokens").alias("token"))
    posting_list_aggs = {"length": F.count("*"), "head": F.min("doc_id")}
    shared_postings = join_group_aggregates(
        postings, ["token"], posting_list_aggs, _TEXT_KEY, F.col("length") > 1
    )
    rarest_first = F.array_sort(F.collect_set(F.struct("length", "token", "head")))
    tokens_by_text = (
        shared_postings.groupBy(*_TEXT_KEY)
        .agg(rarest_first.alias("shared"))
        .filter(F.size("shared") >= min_matches)
    )
    # Tokens unique to this document would sort first and implicitly fill the rest of the prefix.
    prefix_buckets = F.slice("shared.head", 1, F.size("shared") - min_matches + 1)
    return checkpoint_and_release(
        tokens_by_text.select(
            *_TEXT_KEY, F.array_distinct(prefix_buckets).alias("meetings")
        )
    )


def _members(docs: DataFrame, meetings: DataFrame) -> DataFrame:
    """Return one row per text and candidate bucket, with the `weight` used to size tiles."""
    texts = _select_keyed_texts(docs).join(meetings.hint("shuffle_hash"), _TEXT_KEY)
    # A minimum weight for short texts also bounds the number of rows per tile.
    weight = F.greatest(F.octet_length("text"), F.lit(_MIN_WEIGHT))
    texts = checkpoint_and_release(
        texts.dropDuplicates([*_TEXT_KEY, "text"]).withColumn("weight", weight)
    )
    bucket = F.explode("meetings").alias("meeting")
    return texts.select(
        F.col("doc_id").cast("long"), "text_hash", "text", "weight", bucket
    )


def _hash_choice(n_choices: Column | str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64(*_TEXT_KEY, "meeting", F.lit(seed)), n_choices)


def _assign_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Assign each bucket member to a tile, replicating a sample to a second tile so components can span tiles."""
    second_tile = F.when(
        _hash_choice(F.lit(_OVERLAP), 1) == 0, _hash_choice("n_tiles", 2)
    ).otherwise(_hash_choice("n_tiles"))
    tiles = F.array_distinct(F.array(_hash_choice("n_tiles"), second_tile))
    return members.select(
        "meeting",
        F.explode(tiles).alias("tile"),
        "doc_id",
        F.col("doc_id").alias("root"),
        "text",
    )


def _assign_tile_pairs(
    members: DataFrame, roots: DataFrame, tile_bytes: int
) -> DataFrame:
    """Assign members of large buckets to tile pairs that cover all cross-component comparisons.

    A bucket's `core` is its largest component. Core tiles are paired with non-core tiles but not with each other.
    """
    members = members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    members = members.withColumn("root", F.coalesce("root", "doc_id"))
    component_weights = members.groupBy("meeting", "root").agg(
        F.sum("weight").alias("weight")
    )
    layout = component_weights.groupBy("meeting").agg(
        F.max(F.struct("weight", "root"))["root"].alias("core"),
        F.ceil(F.max("weight") / tile_bytes).alias("n_core"),
        F.ceil((F.sum("weight") - F.max("weight")) / tile_bytes).alias("n_outside"),
    )
    salts = F.explode(F.sequence(F.lit(0), F.lit(63))).alias("salt")
    layout = layout.filter(F.col("n_outside") > 0).select("*", salts)
    members = members.withColumn("salt", _hash_choice(F.lit(64), 3)).join(
        layout, ["meeting", "salt"]
    )

    in_core = F.col("root") == F.col("core")
    n_tiles = F.col("n_outside") + F.col("n_core")
    tile = F.when(in_core, F.col("n_outside") + _hash_choice("n_core")).otherwise(
        _hash_choice("n_outside")
    )
    paired_tiles = F.sequence(
        F.lit(0), F.when(in_core, F.col("n_outside")).otherwise(n_tiles) - 1
    )
    pair_ids = F.transform(
        paired_tiles,
        lambda other: F.least(tile, other) * n_tiles + F.greatest(tile, other),
    )
    return members.select("meeting", pair_ids.alias("tiles"), "doc_id", "root", "text")


def _find_verified_edges(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Verify candidate pairs in each tile and return (`node`, `root`) edges that preserve their connectivity."""

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = (
            (doc_ids[row], doc_ids[neighbor])
            for doc_ids, roots, signatures, shingle_sets in _iter_complete_tiles(
                batches, minhash
            )
            for row, neighbor in minhash.spanning_links(shingle_sets, signatures, roots)
        )
        root_by_node = local_connected_components(edges)
        yield pa.record_batch(
            {
                "node": pa.array(root_by_node, pa.int64()),
                "root": pa.array(root_by_node.values(), pa.int64()),
            }
        )

    tile_rows = tiles.select("meeting", "tile", "doc_id", "root", "text")
    n_partitions = get_shuffle_partitions(tiles)
    # Assign a bucket's tiles to consecutive partitions to avoid skew from hash collisions.
    partition_id = (
        (F.pmod(F.xxhash64("meeting"), F.lit(n_partitions)) + F.col("tile"))
        % n_partitions
    ).cast("int")
    tile_rows = tile_rows.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions("meeting", "tile", "doc_id")
    return checkpoint_and_release(
        tile_rows.mapInArrow(find_partition_edges, "node long, root long")
    )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[tuple]:
    """Yield the ids, known roots, signatures and shingle sets of each tile with at least two texts.

    Small tiles are batched together for hashing.
    """

    def iter_documents() -> Iterator[tuple]:
        for chunk in rebatch_by_size(batches, _CHUNK_BYTES):
            shingles, offsets = minhash.shingle_sets(TextBuffer.of(chunk["text"]))
            shingle_sets = [
                shingles[start:end] for start, end in pairwise(offsets.tolist())
            ]
            columns = (
                chunk[name].to_pylist()
                for name in ("meeting", "tile", "doc_id", "root")
            )
            yield from (
                row
                for row in zip(
                    *columns, minhash.signatures(shingles, offsets), shingle_sets
                )
                if len(row[-1])
            )

    for _, tile_rows in groupby(iter_documents(), key=lambda row: row[:2]):
        _, _, doc_ids, roots, signatures, shingle_sets = zip(*tile_rows)
        if len(shingle_sets) > 1:
            yield doc_ids, np.array(roots), np.stack(signatures), list(shingle_sets)
