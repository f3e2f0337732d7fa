"""Deduplicate exact substrings across documents using suffix arrays over shards of the corpus.

A *window* is a substring of `min_bytes` bytes. The corpus is sharded so that equal windows are co-located:

1. Documents are hash-partitioned into blocks of a few megabytes. Every window gets an *anchor* (minimizer):
   the minimum hash of its substrings of about half its length, so equal windows have equal anchors.
2. Each block emits its distinct anchors. An anchor found in only one document can't be part of a
   cross-document duplicate. Every other anchor gets a *route*: a partition key derived from its first
   occurrence in the corpus.
3. Consecutive windows with the same route are merged into a *piece*, so a copied passage is shuffled as
   a unit. Pieces are partitioned by route, and each partition is a shard.
4. Each shard's suffixes are sorted by external induced sorting. Adjacent suffixes with a common prefix of
   `min_bytes` bytes start with the same window, which is kept only in the document with the smallest id.

Identical pieces are deduplicated before and after the shuffle, keeping the earliest. A duplicate within
the same document is shuffled without its bytes: it references the first occurrence through `echo_of` and
inherits its result. To avoid skew, the windows of a *hot* anchor (one found in very many documents) are
partitioned individually by their own hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.llm import arrays, parcels, spill
from holdfast.llm.frames import (
    group_round_robin,
    restore_passthrough_columns,
    alias_passthrough_columns,
    distribute_package,
    get_shuffle_partitions,
)
from holdfast.llm.induced_sort import iter_sorted_suffixes
from holdfast.llm.texts import SPANS_TYPE, TextBuffer
from holdfast.session import checkpoint

_OCCURRENCE_DTYPE = np.dtype(
    [
        ("to", "<u4"),
        ("check", "<u4"),
        ("block", "<u4"),
        ("n_docs", "<u4"),
        ("place", "<i8"),
    ]
)
_ROUTE_DTYPE = np.dtype([("to", "<u4"), ("anchor", "<i8"), ("route", "<i8")])
_PIECE_SCHEMA = "block int, start long, n_windows long, echo_of long, doc_id long, route long, piece binary"
_REPEAT_SCHEMA = "block int, start long, n_windows long, echo_of long"
_ANNOTATION_SCHEMA = f"kept_bytes binary, kept_text string, removed_spans {SPANS_TYPE}"

# Sentinel route for hot anchors, and the lower bound on the hot threshold derived from documents per task.
_HOT, _FEWEST_HOT = -1, 256
# Per-row overhead in a block, excluding the text.
_ROW_BYTES = 64
_WINDOWS_PER_PIECE = 1 << 12
# Number of windows hashed at a time, chosen to keep the arrays in the CPU cache.
_CHUNK_SIZE = 1 << 16


def mark_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    block_bytes: int = 4 << 20,
    hot_documents: int = 2048,
    sort_capacity: int = 1 << 20,
) -> DataFrame:
    """Annotate `docs` with their text after removing every `min_bytes` window that also occurs in a smaller `doc_id`.

    Adds `kept_bytes`, `kept_text` (the same bytes decoded, dropping partially removed characters) and
    `removed_spans` (maximal byte ranges). Existing columns with these names are replaced; others pass through.
    Duplicates are detected against the original input, and those within a single document are kept.
    The keyword-only arguments affect performance only: the text size per block, the document count at
    which an anchor is hot, and the number of tuples each sort queue keeps in memory.

    Every row is returned. Null text produces empty `kept_bytes` and null `kept_text`. Rows with the same
    id are not deduplicated against each other. Rows with a null id are excluded from matching.
    """
    if not 0 < min_bytes < 1 << 16:
        raise ValueError("min_bytes must be from 1 to 65535")
    distribute_package(docs.sparkSession)
    rows = alias_passthrough_columns(docs).withColumn(
        "row_hash", F.xxhash64("doc_id", "text")
    )
    added_schema = StructType.fromDDL(_ANNOTATION_SCHEMA)
    size = F.max(F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES).alias(
        "size"
    )
    distinct_df = rows.groupBy("doc_id", "row_hash").agg(
        size, (F.count("*") > 1).alias("is_repeated")
    )
    n_rows, n_bytes, has_duplicate_rows = distinct_df.selectExpr(
        "count(*)", "sum(size)", "bool_or(is_repeated)"
    ).first()
    n_blocks = max(
        math.ceil((n_bytes or 0) / block_bytes),
        2 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    # An anchor is also hot if its document count exceeds the average per task.
    skew_threshold = max(_FEWEST_HOT, n_rows // get_shuffle_partitions(docs))
    job = _RepeatDetectionJob(
        min_bytes, n_blocks, min(hot_documents, skew_threshold), sort_capacity
    )
    if not has_duplicate_rows:
        return restore_passthrough_columns(
            _mark(rows, job, added_schema), docs, added_schema.names
        )
    # Rows with the same id and text would all hash to one block, so deduplicate them and join the result back.
    marked_df = checkpoint(
        _mark(rows.select("doc_id", "text", "row_hash").distinct(), job, added_schema)
    )
    join_key = F.struct("doc_id", "row_hash").alias("row_key")
    return restore_passthrough_columns(
        rows.select("*", join_key).join(
            marked_df.select(join_key, *added_schema.names), "row_key"
        ),
        docs,
        added_schema.names,
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove the duplicate spans found by `mark_repeats` from `text`, dropping documents that become empty."""
    rows = alias_passthrough_columns(docs)
    marked_df = mark_repeats(rows, min_bytes).filter(
        (F.size("removed_spans") == 0) | (F.col("kept_text") != "")
    )
    return restore_passthrough_columns(
        marked_df.withColumn("text", F.col("kept_text")), docs, []
    )


def _mark(rows: DataFrame, job: _RepeatDetectionJob, added: StructType) -> DataFrame:
    """Build one query plan for the four deduplication steps. Its three passes over the blocks reuse one shuffle."""
    rows = rows.withColumn("block", F.pmod("row_hash", F.lit(job.n_blocks)).cast("int"))
    blocks = group_round_robin(rows, "block")
    occurrences_df = blocks.applyInArrow(
        lambda block: job.report_anchors(block), parcels.PARCEL_SCHEMA
    )
    routes_df = job.sightings.deliver(occurrences_df).applyInArrow(
        lambda bucket: job.choose_routes(bucket), parcels.PARCEL_SCHEMA
    )
    pieces_df = blocks.cogroup(job.routes.deliver(routes_df)).applyInArrow(
        lambda block, packed_routes: job.cut(block, packed_routes), _PIECE_SCHEMA
    )
    repeats_df = _partition_by_route(pieces_df, job.width).mapInArrow(
        job.search_shard, _REPEAT_SCHEMA
    )
    return blocks.cogroup(group_round_robin(repeats_df, "block")).applyInArrow(
        lambda block, repeats: job.remove(block, repeats),
        StructType(rows.schema.fields + added.fields),
    )


def _partition_by_route(pieces_df: DataFrame, window_size: int) -> DataFrame:
    """Partition pieces by route. `piece` is null for `echo_of` references and pieces already known to be duplicates."""
    is_hot = (F.col("route") == _HOT) & F.col("piece").isNotNull()
    piece = F.col("piece")
    pieces_df = pieces_df.withColumn(
        "skip",
        F.explode(
            F.sequence(F.lit(0), F.when(is_hot, F.col("n_windows") - 1).otherwise(0))
        ),
    )
    window_bytes = F.substring(piece, F.col("skip").cast("int") + 1, window_size)
    pieces_df = pieces_df.withColumns(
        {
            "start": F.col("start") + F.col("skip"),
            "n_windows": F.when(is_hot, 1).otherwise(F.col("n_windows")),
            "piece": F.when(is_hot, window_bytes).otherwise(piece),
            "route": F.when(is_hot, F.xxhash64(window_bytes))
            .when(piece.isNull(), F.xxhash64("block", "start"))
            .otherwise(F.col("route")),
        }
    )
    by_route = Window.partitionBy("route")
    by_route_and_piece = Window.partitionBy("route", "piece")
    pieces_df = pieces_df.withColumn(
        "has_rival", F.min(piece).over(by_route) != F.max(piece).over(by_route)
    )
    pieces_df = pieces_df.withColumn(
        "piece",
        F.when(F.col("doc_id") == F.min("doc_id").over(by_route_and_piece), piece),
    )
    return pieces_df.filter(piece.isNull() | F.col("has_rival")).drop(
        "route", "skip", "has_rival"
    )


@dataclass(frozen=True)
class _Block:
    """A block's rows in deterministic order, so byte positions in its texts are stable across passes."""

    number: int
    rows: pa.Table
    texts: TextBuffer
    doc_ids: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _Block:
        pa.default_memory_pool().release_unused()
        rows = rows.sort_by([("doc_id", "ascending"), ("row_hash", "ascending")])
        doc_ids = rows["doc_id"].cast(pa.int64()).drop_null().to_numpy()
        return cls(rows["block"][0].as_py(), rows, TextBuffer.of(rows["text"]), doc_ids)

    def doc_id_at(self, positions: np.ndarray) -> np.ndarray:
        return self.doc_ids[self.texts.row_at(positions)]

    @staticmethod
    def first_copies(starts: np.ndarray, values: pa.Array) -> np.ndarray:
        """Return the start position of each value's first occurrence. `starts` must be ascending."""
        codes = values.dictionary_encode().indices.to_numpy()
        return starts[arrays.run_start_mask(np.maximum.accumulate(codes))][codes]


@dataclass(frozen=True)
class _RepeatDetectionJob:
    """The deduplication steps that run on executors."""

    width: int
    n_blocks: int
    hot_documents: int
    sort_capacity: int

    @property
    def sightings(self) -> parcels.ParcelShuffle:
        return parcels.ParcelShuffle(_OCCURRENCE_DTYPE, -(-self.n_blocks // 2))

    @property
    def routes(self) -> parcels.ParcelShuffle:
        return parcels.ParcelShuffle(_ROUTE_DTYPE, self.n_blocks)

    def _anchor_runs(self, block: _Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, ends and anchors of runs of windows that share an anchor.

        An anchor encodes a bucket id and 32 check bits.
        """
        data = block.texts.data
        offsets = block.texts.offsets[: len(block.doc_ids) + 1]
        is_window_start = arrays.spans_to_mask(
            offsets[:-1], np.maximum(offsets[1:] - self.width, offsets[:-1]), len(data)
        )
        ngram_size = max(1, self.width // 2)
        n_windows = max(0, len(data) - self.width + 1)
        starts = [np.zeros(0, np.int64)]
        min_hashes = [np.zeros(0, np.uint64)]
        for chunk_start in range(0, n_windows, _CHUNK_SIZE):
            hashes = arrays.rolling_hash(
                data[chunk_start : chunk_start + _CHUNK_SIZE + self.width - 1],
                ngram_size,
            )
            hashes = arrays.rolling_min(hashes, self.width - ngram_size + 1)
            run_starts = np.flatnonzero(
                arrays.run_start_mask(
                    hashes, is_window_start[chunk_start : chunk_start + len(hashes)]
                )
            )
            starts.append(chunk_start + run_starts)
            min_hashes.append(hashes[run_starts])
        starts = np.concatenate(starts)
        hashes = (arrays.splitmix64(np.concatenate(min_hashes)) >> np.uint64(1)).astype(
            np.int64
        )
        ends = np.append(starts, n_windows)[1:]
        is_valid = is_window_start[starts]
        return (
            starts[is_valid],
            ends[is_valid],
            hashes[is_valid] % (self.sightings.n_groups << 32),
        )

    def report_anchors(self, rows: pa.Table) -> pa.Table:
        """Emit one occurrence record per distinct anchor in a block."""
        block = _Block.of(rows)
        starts, _, anchors = self._anchor_runs(block)
        row_indices = block.texts.row_at(starts)
        piece_indices = (
            starts - block.texts.offsets[row_indices]
        ) // _WINDOWS_PER_PIECE
        # A location is only used as a partition key, so collisions are harmless.
        locations = ((block.doc_ids[row_indices] << 16) + piece_indices) % (1 << 62)
        order = np.argsort(anchors, kind="stable")
        anchors = anchors[order]
        run_starts = np.flatnonzero(arrays.run_start_mask(anchors))
        occurrences = np.empty(len(run_starts), _OCCURRENCE_DTYPE)
        occurrences["to"], occurrences["check"] = np.divmod(
            anchors[run_starts], 1 << 32
        )
        occurrences["block"], occurrences["place"] = (
            block.number,
            locations[order[run_starts]],
        )
        occurrences["n_docs"] = arrays.segment_sums(
            arrays.run_start_mask(anchors, row_indices[order]),
            np.append(run_starts, len(order)),
        )
        return self.sightings.pack(occurrences, block.number)

    def choose_routes(self, bucket: pa.Table) -> pa.Table:
        """Assign a route to each anchor found in multiple documents and emit it to every block containing the anchor."""
        bucket_id = bucket["group"][0].as_py()
        occurrences = self.sightings.unpack(bucket)
        order = np.argsort(occurrences["check"])
        check_bits = occurrences["check"][order]
        offsets = np.append(
            np.flatnonzero(arrays.run_start_mask(check_bits)), len(order)
        )
        n_docs = arrays.segment_sums(occurrences["n_docs"][order], offsets)
        route = np.where(
            n_docs >= self.hot_documents,
            _HOT,
            np.minimum.reduceat(occurrences["place"][order], offsets[:-1]),
        )
        anchor_indices = arrays.lengths_to_segment_ids(np.diff(offsets))
        shared_indices = np.flatnonzero(n_docs[anchor_indices] > 1)
        routes = np.empty(len(shared_indices), _ROUTE_DTYPE)
        routes["to"], routes["route"] = (
            occurrences["block"][order[shared_indices]],
            route[anchor_indices[shared_indices]],
        )
        routes["anchor"] = check_bits[shared_indices].astype(np.int64) + (
            bucket_id << 32
        )
        return self.routes.pack(routes, bucket_id)

    def cut(self, rows: pa.Table, packed_routes: pa.Table) -> pa.Table:
        """Split a block into pieces of consecutive windows that share a route."""
        block = _Block.of(rows)
        routes = self.routes.unpack(packed_routes)
        routes = routes[np.argsort(routes["anchor"])]
        starts, ends, anchors = self._anchor_runs(block)
        matched, route_indices = arrays.find(
            np.ascontiguousarray(routes["anchor"]), anchors
        )
        starts = starts[matched]
        ends = ends[matched]
        route = routes["route"][route_indices]
        is_run_start = arrays.run_start_mask(route) | (starts != np.roll(ends, 1))
        starts = starts[is_run_start]
        ends = ends[np.roll(is_run_start, -1)]
        route = route[is_run_start]
        is_hot = route == _HOT
        plain_tables = [
            *self._plain_pieces(block, starts[~is_hot], ends[~is_hot], route[~is_hot])
        ]
        return pa.concat_tables(
            [*plain_tables, *self._hot_pieces(block, starts[is_hot], ends[is_hot])]
        )

    def _plain_pieces(
        self, block: _Block, starts: np.ndarray, ends: np.ndarray, route: np.ndarray
    ) -> Iterator[pa.Table]:
        n_pieces = -(-(ends - starts) // _WINDOWS_PER_PIECE)
        run_indices = arrays.lengths_to_segment_ids(n_pieces)
        starts = (
            starts[run_indices] + arrays.concat_ranges(0, n_pieces) * _WINDOWS_PER_PIECE
        )
        ends = np.minimum(ends[run_indices], starts + _WINDOWS_PER_PIECE)
        route = route[run_indices]
        first_positions = block.first_copies(
            starts, self._contents(block, starts, ends)
        )
        is_first = first_positions == starts
        yield self._pieces(block, starts[is_first], ends[is_first], route[is_first])
        yield from self._copies(
            block, starts[~is_first], ends[~is_first], first_positions[~is_first]
        )

    def _hot_pieces(
        self, block: _Block, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[pa.Table]:
        positions = arrays.concat_ranges(starts, ends - starts)
        for chunk_start in range(0, len(positions), 4 * _CHUNK_SIZE):
            chunk = positions[chunk_start : chunk_start + 4 * _CHUNK_SIZE]
            windows = pa.py_buffer(
                np.ascontiguousarray(
                    sliding_window_view(block.texts.data, self.width)[chunk]
                )
            )
            first_positions = block.first_copies(
                chunk,
                pa.Array.from_buffers(
                    pa.binary(self.width), len(chunk), [None, windows]
                ),
            )
            distinct_starts = chunk[first_positions == chunk]
            is_duplicate = first_positions != chunk
            is_run_start = arrays.run_start_mask(
                distinct_starts - np.arange(len(distinct_starts)),
                distinct_starts // self.width,
            )
            yield self._pieces(
                block,
                distinct_starts[is_run_start],
                distinct_starts[np.roll(is_run_start, -1)] + 1,
                np.full(is_run_start.sum(), _HOT),
            )
            yield from self._copies(
                block,
                chunk[is_duplicate],
                chunk[is_duplicate] + 1,
                first_positions[is_duplicate],
            )

    def _copies(
        self,
        block: _Block,
        starts: np.ndarray,
        ends: np.ndarray,
        first_positions: np.ndarray,
    ) -> Iterator[pa.Table]:
        """Yield rows for runs of windows that already occur in the block at `first_positions`.

        A run is a known duplicate if its first occurrence has a smaller `doc_id`, otherwise an `echo_of` reference.
        """
        is_later_doc = block.doc_id_at(starts) > block.doc_id_at(first_positions)
        yield self._pieces(
            block, *arrays.merge_spans(starts[is_later_doc], ends[is_later_doc])
        )
        starts = starts[~is_later_doc]
        ends = ends[~is_later_doc]
        first_positions = first_positions[~is_later_doc]
        is_run_start = arrays.run_start_mask(starts - first_positions) | (
            starts != np.roll(ends, 1)
        )
        yield self._pieces(
            block,
            starts[is_run_start],
            ends[np.roll(is_run_start, -1)],
            echo_of=first_positions[is_run_start],
        )

    def _contents(
        self, block: _Block, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        raw, tail_length = block.texts.raw, self.width - 1
        return pa.array(
            [
                raw[start : end + tail_length]
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
            pa.binary(),
        )

    def _pieces(
        self,
        block: _Block,
        starts: np.ndarray,
        ends: np.ndarray,
        route: np.ndarray | None = None,
        echo_of: np.ndarray | None = None,
    ) -> pa.Table:
        """Build one row per run of windows.

        Rows without a route are known duplicates or `echo_of` references, and have a null `piece`.
        """
        is_unrouted = route is None
        nulls = pa.nulls(len(starts), pa.int64())
        return pa.table(
            {
                "block": np.full(len(starts), block.number, np.int32),
                "start": starts,
                "n_windows": ends - starts,
                "echo_of": nulls if echo_of is None else echo_of,
                "doc_id": block.doc_id_at(starts),
                "route": nulls if is_unrouted else route,
                "piece": (
                    pa.nulls(len(starts), pa.binary())
                    if is_unrouted
                    else self._contents(block, starts, ends)
                ),
            }
        )

    def search_shard(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the runs of duplicate windows in one shard. The shard is spilled to disk, so it can be any size."""
        metadata_cols = ("block", "start", "n_windows", "doc_id")
        output_cols = ["block", "start", "n_windows", "echo_of"]
        with spill.spill_file() as text_file, spill.spill_file() as offsets_file, spill.spill_file() as metadata_file:
            for batch in batches:
                yield batch.filter(batch["piece"].is_null()).select(output_cols)
                if len(batch := batch.filter(batch["piece"].is_valid())):
                    texts = TextBuffer.of(batch["piece"])
                    data = texts.data.copy()
                    # 0xFF never occurs in UTF-8, so runs of the same byte can't cross a piece boundary.
                    data[texts.offsets[1:] - 1] = 0xFF
                    offsets_file.write(text_file.tell() + texts.offsets[:-1])
                    metadata_file.write(
                        np.column_stack(
                            [batch[name].to_numpy() for name in metadata_cols]
                        )
                    )
                    text_file.write(data)
            if text_file.tell():
                piece_starts = spill.memory_map(offsets_file, np.int64)
                block_ids, starts, n_windows, doc_ids = (
                    spill.memory_map(metadata_file, np.int64)
                    .reshape(-1, len(metadata_cols))
                    .T
                )
                is_duplicate = self._repeated_windows(
                    spill.memory_map(text_file, np.uint8),
                    piece_starts,
                    n_windows,
                    doc_ids,
                )
                for chunk_start in range(0, len(is_duplicate), self.sort_capacity):
                    run_starts, run_ends = arrays.find_true_runs(
                        is_duplicate[chunk_start : chunk_start + self.sort_capacity]
                    )
                    piece_indices = (
                        np.searchsorted(
                            piece_starts, chunk_start + run_starts, side="right"
                        )
                        - 1
                    )
                    block_positions = (
                        starts[piece_indices]
                        + chunk_start
                        + run_starts
                        - piece_starts[piece_indices]
                    )
                    nulls = pa.nulls(len(piece_indices), pa.int64())
                    yield pa.record_batch(
                        [
                            block_ids[piece_indices].astype(np.int32),
                            block_positions,
                            run_ends - run_starts,
                            nulls,
                        ],
                        output_cols,
                    )

    def _repeated_windows(
        self,
        text: np.ndarray,
        piece_starts: np.ndarray,
        n_windows: np.ndarray,
        doc_ids: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the shard positions whose window also occurs in a document with a smaller id."""
        is_duplicate = spill.allocate_zeros(len(text), bool, 8 * self.sort_capacity)
        # The last window's group may continue in the next batch, so carry over its positions in the earliest document.
        carryover = np.zeros(0, np.int64)
        for positions, lcp in iter_sorted_suffixes(
            text, self.width, self.sort_capacity
        ):
            groups = np.append(np.zeros_like(carryover), np.cumsum(lcp < self.width))
            positions = np.append(carryover, positions)
            last_group = groups[-1]
            is_candidate = (np.bincount(groups)[groups] > 1) | (groups == last_group)
            positions = positions[is_candidate]
            groups = groups[is_candidate]
            piece_indices = np.searchsorted(piece_starts, positions, side="right") - 1
            is_full_window = (
                positions - piece_starts[piece_indices] < n_windows[piece_indices]
            )
            positions = positions[is_full_window]
            groups = groups[is_full_window]
            window_doc_ids = doc_ids[piece_indices[is_full_window]]
            is_group_start = arrays.run_start_mask(groups)
            is_later_doc = (
                window_doc_ids
                > np.minimum.reduceat(window_doc_ids, np.flatnonzero(is_group_start))[
                    np.cumsum(is_group_start) - 1
                ]
            )
            is_duplicate[positions[is_later_doc]] = True
            carryover = positions[~is_later_doc & (groups == last_group)]
        return is_duplicate

    def remove(self, rows: pa.Table, repeats: pa.Table) -> pa.Table:
        """Return a block's rows with `kept_bytes`, `kept_text` and `removed_spans` appended."""
        block = _Block.of(rows)
        texts = block.texts
        starts, ends = arrays.find_true_runs(_repeat_mask(repeats, len(texts.raw)))
        starts, ends = arrays.merge_spans(starts, ends + self.width - 1)
        keep_mask = ~arrays.spans_to_mask(starts, ends, len(texts.raw))
        keep_mask[texts.offsets[1:] - 1] = False
        kept_buffer = texts.data[keep_mask].tobytes()
        offsets = arrays.lengths_to_offsets(
            arrays.segment_sums(keep_mask, texts.offsets)
        ).tolist()
        kept_bytes = [
            kept_buffer[start:end] for start, end in zip(offsets, offsets[1:])
        ]
        is_null_text = block.rows["text"].is_null().to_numpy()
        kept_text = pa.array(
            [value.decode(errors="ignore") for value in kept_bytes],
            pa.string(),
            mask=is_null_text,
        )
        rows = block.rows.append_column(
            "kept_bytes", pa.array(kept_bytes, pa.binary())
        ).append_column("kept_text", kept_text)
        return rows.append_column("removed_spans", texts.span_column(starts, ends))


def _repeat_mask(repeats: pa.Table, size: int) -> np.ndarray:
    """Return a mask of the block positions where a duplicate window starts."""
    starts, counts, source_starts = (
        repeats[name].fill_null(-1).to_numpy()
        for name in ("start", "n_windows", "echo_of")
    )
    is_reference = source_starts >= 0
    mask = arrays.spans_to_mask(
        starts[~is_reference], starts[~is_reference] + counts[~is_reference], size
    )
    mask[arrays.concat_ranges(starts[is_reference], counts[is_reference])] = mask[
        arrays.concat_ranges(source_starts[is_reference], counts[is_reference])
    ]
    return mask
