"""Detect benchmark contamination in documents, so that evaluation data doesn't leak into training data.

The benchmark is compiled into broadcast Wu-Manber tables, and documents are scanned within their
partitions, without a shuffle. A benchmark too large for one broadcast is searched in multiple passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm import arrays
from holdfast.llm.frames import (
    repartition_if_small,
    rebatch_by_size,
    restore_passthrough_columns,
    alias_passthrough_columns,
    distribute_package,
)
from holdfast.llm.texts import ALPHANUMERIC, SPANS_TYPE, Spans, TextBuffer
from holdfast.llm.wu_manber import WuManber
from holdfast.session import checkpoint

_ROW_BYTES = 32


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    pass_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate `docs` with the spans that match word windows (n-grams) from `benchmark` (`item_id`, `text`).

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. Words are
    runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Adds or replaces `n_words`,
    `n_hit` (matched word count), `hit_spans` (maximal runs of matched words, as byte offsets), `item_ids`
    (distinct, sorted strings) and `contaminated`. The benchmark size is computed up front, and each pass
    broadcasts an index of about `pass_bytes` of its text.

    Results depend only on a row's text, so duplicate rows get the same result and other columns may be
    null. Null text in either table has no words. Items with a null ID match but are omitted from `item_ids`.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    distribute_package(docs.sparkSession)
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    n_bytes = items.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    n_passes = max(1, -(-n_bytes // pass_bytes))
    result_cols = {
        "n_words": F.lit(0).cast("long"),
        "n_hit": F.lit(0).cast("long"),
        "hit_spans": F.array().cast(SPANS_TYPE),
        "item_ids": F.array().cast("array<string>"),
    }
    df = repartition_if_small(alias_passthrough_columns(docs)).withColumns(result_cols)
    for pass_index in range(n_passes):
        shard_df = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes)) == pass_index
        )
        # Checkpoint between passes so that no task holds more than one broadcast index.
        df = _match_windows(
            checkpoint(df) if pass_index else df,
            _WindowIndex(shard_df.toArrow(), window_words),
        )
    df = df.withColumns(
        {
            "item_ids": F.array_sort(F.array_distinct("item_ids")),
            "contaminated": F.col("n_hit") > 0,
        }
    )
    return restore_passthrough_columns(df, docs, [*result_cols, "contaminated"])


def _match_windows(df: DataFrame, window_index: _WindowIndex) -> DataFrame:
    """Match each row against `window_index` and merge the results with those from earlier passes."""
    broadcast_index = df.sparkSession.sparkContext.broadcast(window_index)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, 4 << 20):
            texts = TextBuffer.of(batch["text"]).lower()
            words = texts.words(ALPHANUMERIC)
            match_mask, row_indices, item_ids = broadcast_index.value.find(words)
            match_mask |= _word_mask_from_spans(texts, words, batch["hit_spans"])
            run_starts, run_ends = _find_match_runs(match_mask, words)
            row_indices = np.append(
                row_indices, pc.list_parent_indices(batch["item_ids"])
            )
            item_ids = pa.concat_arrays([item_ids, batch["item_ids"].flatten()])
            order = np.argsort(row_indices)
            result_cols = {
                "n_words": pa.array(words.counts),
                "n_hit": pa.array(arrays.segment_sums(match_mask, words.offsets)),
                "hit_spans": texts.span_column(
                    words.starts[run_starts], words.ends[run_ends - 1]
                ),
                "item_ids": arrays.build_list_array(
                    row_indices[order], item_ids.take(order), len(texts)
                ),
            }
            yield pa.record_batch(
                {
                    name: result_cols.get(name, batch[name])
                    for name in batch.schema.names
                }
            )

    return df.mapInArrow(match_batches, df.schema)


def _word_mask_from_spans(
    texts: TextBuffer, words: Spans, spans: pa.ListArray
) -> np.ndarray:
    text_offsets = np.repeat(texts.offsets[:-1], spans.value_lengths())
    flat_spans = spans.flatten()
    starts, ends = (
        np.searchsorted(words.starts, text_offsets + flat_spans.field(name).to_numpy())
        for name in ("start", "end")
    )
    return arrays.spans_to_mask(starts, ends, len(words))


def _find_match_runs(
    match_mask: np.ndarray, words: Spans
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of matched words, split at document boundaries."""
    indices = np.flatnonzero(match_mask)
    is_run_start = arrays.run_start_mask(
        indices - np.arange(len(indices)),
        np.searchsorted(words.offsets, indices, side="right"),
    )
    return indices[is_run_start], indices[np.roll(is_run_start, -1)] + 1


class _WindowIndex:
    """Index of distinct benchmark windows, with one matcher per length so short items don't reduce shift distances."""

    def __init__(self, items: pa.Table, window_words: int):
        self._item_ids = items["item_id"].combine_chunks()
        words = TextBuffer.of(items["text"]).lower().words(ALPHANUMERIC)
        word_ids = words.to_arrow().dictionary_encode().indices.to_numpy()
        lengths = np.minimum(words.counts, window_words)
        self._by_length = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            n_windows = np.where(lengths == length, words.counts - length + 1, 0)
            window_starts = arrays.concat_ranges(words.offsets[:-1], n_windows)
            window_keys = np.ascontiguousarray(
                np.lib.stride_tricks.sliding_window_view(word_ids, length)[
                    window_starts
                ]
            )
            window_keys = window_keys.view(f"V{length * word_ids.itemsize}").ravel()
            _, unique_indices, pattern_ids = np.unique(
                window_keys, return_index=True, return_inverse=True
            )
            pattern_ids, postings = _distinct_pairs(
                pattern_ids, arrays.lengths_to_segment_ids(n_windows)
            )
            posting_offsets = np.searchsorted(
                pattern_ids, np.arange(len(unique_indices) + 1)
            )
            self._by_length.append(
                (
                    WuManber(words, window_starts[unique_indices], length),
                    posting_offsets,
                    postings,
                )
            )

    def find(self, words: Spans) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return a mask of matched words, and the distinct (row index, item ID) pairs as parallel arrays."""
        match_mask = np.zeros(len(words), bool)
        pairs = [np.zeros((2, 0), np.int64)]
        for matcher, posting_offsets, postings in self._by_length:
            for starts, pattern_ids in matcher.search(words):
                match_mask[starts[:, None] + np.arange(matcher.length)] = True
                row_indices, pattern_ids = _distinct_pairs(
                    np.searchsorted(words.offsets, starts, side="right") - 1,
                    pattern_ids,
                )
                n_postings = (
                    posting_offsets[pattern_ids + 1] - posting_offsets[pattern_ids]
                )
                item_indices = postings[
                    arrays.concat_ranges(posting_offsets[pattern_ids], n_postings)
                ]
                pairs.append(
                    np.stack(
                        _distinct_pairs(
                            np.repeat(row_indices, n_postings), item_indices
                        )
                    )
                )
        row_indices, item_indices = _distinct_pairs(*np.hstack(pairs))
        item_ids = self._item_ids.take(item_indices)
        return (
            match_mask,
            row_indices[item_ids.is_valid().to_numpy(zero_copy_only=False)],
            item_ids.drop_null(),
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)
