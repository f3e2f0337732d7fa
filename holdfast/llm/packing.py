"""Tokenize documents and pack them into training sequences using minimum bin slack bin packing.

A document is split only if it exceeds the sequence capacity. The pieces are distributed round-robin
into pools of a few thousand, and each pool is packed independently: a sequence starts with the longest
remaining piece, and a subset-sum search over the other lengths minimizes the unused capacity.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from holdfast.llm import arrays
from holdfast.llm.frames import (
    repartition_if_small,
    rebatch_by_size,
    restore_passthrough_columns,
    alias_passthrough_columns,
    distribute_package,
)
from holdfast.llm.texts import NOT_SPACE, TextBuffer
from holdfast.session import checkpoint

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = "start long, length long, doc_tokens long, ids binary"
_CACHE_BYTES = 32 << 20
_ENCODE_BATCH_WORDS = 512


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 4096,
    eos_id: int = 2,
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split it into pieces of at most `capacity` tokens.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian unsigned 32-bit integers);
    other columns are ignored. The tokenizer is a `tokenizers` file, by default `word_bpe_49k.json` in
    `TOKENIZER_DIR`. If it drops whitespace, each distinct word is encoded only once, which is much faster.

    Every row is treated as a document, including duplicates and rows with a null id. Null or empty text
    produces only `eos_id`.
    """
    path = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    distribute_package(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_broadcast.value)
        for batch in rebatch_by_size(batches, 4 << 20):
            ids, offsets = encoder.encode(TextBuffer.of(batch["text"]))
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_tokens = np.diff(offsets) + 1
            n_pieces = -(-doc_tokens // capacity)
            row_indices = arrays.lengths_to_segment_ids(n_pieces)
            starts = arrays.concat_ranges(0, n_pieces) * capacity
            lengths = np.minimum(doc_tokens[row_indices] - starts, capacity)
            byte_offsets = (
                arrays.lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize
            ).astype(np.int32)
            ids_column = pa.Array.from_buffers(
                pa.binary(),
                len(row_indices),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
            )
            yield pa.record_batch(
                [
                    batch["doc_id"].take(row_indices),
                    starts,
                    lengths,
                    doc_tokens[row_indices],
                    ids_column,
                ],
                schema.names,
            )

    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    return repartition_if_small(
        alias_passthrough_columns(docs).select("doc_id", "text")
    ).mapInArrow(tokenize_partition, schema)


def pack_pieces(
    pieces_df: DataFrame, capacity: int = 4096, pool_size: int = 4096
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each piece from `tokenize_and_split`.

    Pieces in a sequence are contiguous from offset 0. Sequence ids are unique but not necessarily
    consecutive. Existing columns with these two names are replaced; others pass through. Pieces of equal
    length are used in order of `doc_id` and `start`. A task holds one pool of about `pool_size` pieces at a time.
    """
    distribute_package(pieces_df.sparkSession)
    input_cols = ("doc_id", "start", "length")
    # Assign pools by row number to avoid skew from the ids. The checkpoint keeps the row numbers stable.
    row_number = F.monotonically_increasing_id() + F.pmod(
        F.xxhash64(F.spark_partition_id()), F.lit(1 << 32)
    )
    pooled_df = checkpoint(
        alias_passthrough_columns(pieces_df, input_cols).withColumn("pool", row_number)
    )
    n_pools = max(1, -(-pooled_df.count() // pool_size))
    pooled_df = pooled_df.withColumn("pool", F.col("pool") % n_pools)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        local_sequence_ids, offsets = pack_minimum_slack(
            pool["length"].to_pylist(), capacity
        )
        sequence_ids = local_sequence_ids * n_pools + pool["pool"].to_numpy()
        return pool.append_column("sequence_id", pa.array(sequence_ids)).append_column(
            "offset", pa.array(offsets)
        )

    added_schema = StructType.fromDDL("sequence_id long, offset long")
    packed_df = pooled_df.groupBy("pool").applyInArrow(
        pack_pool, StructType(pooled_df.schema.fields + added_schema.fields)
    )
    return restore_passthrough_columns(
        packed_df, pieces_df, added_schema.names, input_cols
    )


def assemble_sequences(
    packed_df: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into one row per sequence with `n_tokens`, `boundaries` (piece offsets) and `ids`.

    The ids are padded to `capacity` unless the token count is a power of two, which forms its own batch shape.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    ids = F.aggregate("parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"]))
    target_bytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(capacity)
        * _TOKEN_ID_DTYPE.itemsize
    )
    padded_ids = F.rpad(
        ids,
        target_bytes.cast("int"),
        F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.offset").alias("boundaries"),
        padded_ids.alias("ids"),
    )


def pack_minimum_slack(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack pieces of the given lengths and return each piece's sequence id and offset."""
    indices_by_length = defaultdict(list)
    for index in reversed(range(len(lengths))):
        indices_by_length[lengths[index]].append(index)
    if not all(
        length is not None and 0 < length <= capacity for length in indices_by_length
    ):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    available_counts = Counter(lengths)
    sorted_lengths = sorted(indices_by_length)
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    sequence_id = 0
    while sorted_lengths:
        longest = sorted_lengths[-1]
        available_counts[longest] -= 1
        selected_counts = solve_subset_sum(
            sorted_lengths, available_counts, capacity - longest
        )
        available_counts.subtract(selected_counts)
        offset = 0
        for length in [longest, *selected_counts.elements()]:
            index = indices_by_length[length].pop()
            sequence_ids[index], offsets[index] = sequence_id, offset
            offset += length
            if not indices_by_length[length]:
                del sorted_lengths[bisect_right(sorted_lengths, length) - 1]
        sequence_id += 1
    return sequence_ids, offsets


def solve_subset_sum(
    sorted_lengths: list[int], available_counts: Counter, capacity: int
) -> Counter:
    """Return the piece counts per length that maximize the total without exceeding `capacity`.

    `sorted_lengths` must be ascending. Bit s of `reachable` is set if some subset sums to s. Long pieces
    are tried first and the search stops at an exact fit, which saves short pieces for later sequences.
    A length available n times is split into groups of 1, 2, 4 and so on (binary decomposition), which
    can form any count up to n.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for index in reversed(range(bisect_right(sorted_lengths, capacity))):
        length = sorted_lengths[index]
        remaining = min(available_counts[length], capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            steps.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected_counts = Counter()
    for prev_reachable, length, group_size in reversed(steps):
        if not prev_reachable >> total & 1:
            selected_counts[length] += group_size
            total -= length * group_size
    return selected_counts


class _CachingTokenizer:
    """Tokenizer wrapper that encodes word by word when possible and caches token ids until the cache is full."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()
        self._by_word = self._drops_white_space()

    def _drops_white_space(self) -> bool:
        text = " one  two,\n\tthree \r\n"
        full_text_ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(full_text_ids, _TOKEN_ID_DTYPE).tobytes() == b"".join(
            self._encode_words(text.encode().split())
        )

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            decoded_texts = (
                texts.raw[start : end - 1].decode(errors="replace")
                for start, end in pairwise(texts.offsets)
            )
            ids = [
                np.array(
                    self._tokenizer.encode(text, add_special_tokens=False).ids,
                    _TOKEN_ID_DTYPE,
                )
                for text in decoded_texts
            ]
            return np.concatenate(ids), arrays.lengths_to_offsets(list(map(len, ids)))
        words = texts.words(NOT_SPACE)
        dict_encoded = words.to_arrow().dictionary_encode()
        distinct_words = dict_encoded.dictionary.cast(pa.binary())
        cache_hits = self._known.filter(pc.is_in(self._known["word"], distinct_words))
        cache_misses = distinct_words.filter(
            pc.invert(pc.is_in(distinct_words, cache_hits["word"]))
        )
        new_entries = pa.table(
            [cache_misses, list(self._encode_words(cache_misses.to_pylist()))],
            schema=cache_hits.schema,
        )
        if len(new_entries) and self._known.nbytes < _CACHE_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])
        lookup = pa.concat_tables([cache_hits, new_entries])
        ids = (
            lookup["ids"]
            .cast(pa.large_binary())
            .take(pc.index_in(distinct_words, lookup["word"]))
            .combine_chunks()
        )
        data, offsets = arrays.get_string_buffers(ids.take(dict_encoded.indices))
        return (
            data.view(_TOKEN_ID_DTYPE),
            offsets[words.offsets] // _TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        for batch_start in range(0, len(words), _ENCODE_BATCH_WORDS):
            batch = [
                word.decode(errors="replace")
                for word in words[batch_start : batch_start + _ENCODE_BATCH_WORDS]
            ]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, _TOKEN_ID_DTYPE).tobytes()
            byte_offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * _TOKEN_ID_DTYPE.itemsize
            ).tolist()
            yield from (ids[start:end] for start, end in pairwise(byte_offsets))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> _CachingTokenizer:
    """Return one encoder per Python worker, so all tasks on that worker share its word cache."""
    return _CachingTokenizer(definition)
