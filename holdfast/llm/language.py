"""Identify the language of documents with bit-sliced Bloom filters over n-grams.

Each language has a Bloom filter of its typical n-grams. The filters are stored slot by slot, one bit
per language, so ANDing an n-gram's slots gives a bitmask of all matching languages. A document's hits
are counted per language and corrected for the false positive rate of that language's filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm import arrays
from holdfast.llm.frames import (
    repartition_if_small,
    with_text_annotations,
    rebatch_by_size,
    distribute_package,
)
from holdfast.llm.texts import TextBuffer, byte_class
from holdfast.session import checkpoint
from holdfast.sources.tables import collect_small_table

UNDETERMINED = "und"
NGRAM_BYTES = (3, 5)
MAX_LANGUAGES = 256

_N_HASHES = 2
_SLOTS_PER_NGRAM = 12
_LETTER = byte_class(rb"[a-z\x80-\xFF]")
_HASH_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language. Bit b of `slots[p, s]` is slot s of the filter for language 8 * p + b."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(cls, ngrams_by_lang: dict[str, np.ndarray]) -> LanguageFilters:
        """Build filters from each language's n-gram hashes. The order of the languages breaks prediction ties."""
        n_slots = (
            1
            << (
                _SLOTS_PER_NGRAM * max(map(len, ngrams_by_lang.values()), default=0)
            ).bit_length()
        )
        slots = np.zeros((-(-len(ngrams_by_lang) // 8), n_slots), np.uint8)
        fp_rates = np.zeros(len(ngrams_by_lang))
        for lang_index, hashes in enumerate(ngrams_by_lang.values()):
            used_slots = np.unique(
                np.concatenate(list(_iter_probe_slots(hashes, n_slots)))
            )
            slots[lang_index // 8, used_slots] |= 1 << lang_index % 8
            fp_rates[lang_index] = (len(used_slots) / n_slots) ** _N_HASHES
        return cls(tuple(ngrams_by_lang), slots, fp_rates)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        hits = np.zeros((len(texts), len(self.languages)))
        ngram_counts = np.zeros((len(texts), 1))
        for hashes, offsets in _iter_ngram_hashes(texts):
            ngram_counts[:, 0] += np.diff(offsets)
            probed_slots = (
                self.slots.take(probe, axis=1)
                for probe in _iter_probe_slots(hashes, self.slots.shape[1])
            )
            masks = np.bitwise_and.reduce(list(probed_slots))
            for lang_index in range(len(self.languages)):
                hits[:, lang_index] += _popcounts(
                    masks[lang_index // 8] & (1 << lang_index % 8), offsets
                )
        fp_rates = self.false_positive_rates
        return np.clip(
            (hits / np.maximum(ngram_counts, 1) - fp_rates) / (1 - fp_rates), 0, 1
        )


def fit_language_filters(
    docs_df: DataFrame, min_rate: float = 1e-5, min_ratio: float = 0.25
) -> LanguageFilters:
    """Fit filters on the n-gram counts of all rows with a non-null `text` and `lang`.

    A language's filter holds the n-grams whose relative frequency is at least `min_rate` and at least
    `min_ratio` times that in any other language, which excludes n-grams from foreign quotations. Only these
    are collected to the driver: at most 1 / `min_rate` for each of at most `MAX_LANGUAGES` languages.
    Prediction ties go to the language with more training text.
    """
    distribute_package(docs_df.sparkSession)
    labelled_df = repartition_if_small(docs_df.select("lang", "text").dropna())
    counts_df = labelled_df.mapInArrow(
        _count_ngrams, "lang string, gram long, uses long"
    )
    counts_df = checkpoint(
        counts_df.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    )
    totals_df = counts_df.groupBy("lang").agg(F.sum("uses").alias("total"))
    lang_totals = sorted(
        collect_small_table(totals_df, MAX_LANGUAGES, "languages"),
        key=lambda row: (-row.total, row.lang),
    )
    rates_df = counts_df.join(F.broadcast(totals_df), "lang").withColumn(
        "rate", F.col("uses") / F.col("total")
    )
    rates_df = rates_df.withColumn(
        "top_rate", F.max("rate").over(Window.partitionBy("gram"))
    )
    is_typical = F.col("rate") >= F.greatest(
        F.lit(min_rate), min_ratio * F.col("top_rate")
    )
    selected = rates_df.filter(is_typical).select("lang", "gram").toArrow()
    ngrams_by_lang = {
        row.lang: selected.filter(pc.field("lang") == row.lang)["gram"]
        .to_numpy()
        .view(np.uint64)
        for row in lang_totals
    }
    return LanguageFilters.of(ngrams_by_lang)


def identify_language(docs_df: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and `score`, the fraction of the text's n-grams that match the predicted language (0 to 1).

    Texts that are null or contain no letters get `und` and 0, as do all texts if `filters` has no languages.
    Predictions depend only on `text`, so duplicate rows get the same result and other columns may be null.
    Existing `lang_pred` and `score` columns are replaced.
    """
    broadcast_filters = docs_df.sparkSession.sparkContext.broadcast(filters)

    def predict_batch(texts: pa.Array) -> dict:
        labels = np.array([*broadcast_filters.value.languages, UNDETERMINED], object)
        scores = np.column_stack(
            [broadcast_filters.value.shares(texts), np.zeros(len(texts))]
        )
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        best_indices = np.where(has_letter, scores.argmax(axis=1), -1)
        return {
            "lang_pred": labels[best_indices],
            "score": scores[np.arange(len(texts)), best_indices],
        }

    return with_text_annotations(
        docs_df, predict_batch, "lang_pred string, score double"
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_size(batches, 4 << 20):
        for lang in chunk["lang"].unique():
            texts = chunk["text"].filter(pc.equal(chunk["lang"], lang))
            hashes = np.concatenate(
                [
                    np.zeros(0, np.uint64),
                    *(hashes for hashes, _ in _iter_ngram_hashes(texts)),
                ]
            ).view(np.int64)
            hashes.sort()
            run_starts = np.flatnonzero(arrays.run_start_mask(hashes))
            counts = np.diff(run_starts, append=len(hashes))
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(run_starts)),
                    "gram": hashes[run_starts],
                    "uses": counts,
                }
            )


def _iter_ngram_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes of all n-grams in `texts`, in chunks of (hashes, per-text offsets).

    Texts are lowercased, and each run of non-letter ASCII characters is collapsed to a single separator.
    """
    buffer = TextBuffer.of(pc.utf8_lower(texts))
    is_letter = buffer.mask(_LETTER)
    keep_mask = is_letter | np.roll(is_letter, 1)
    normalized = np.append(np.uint8(0), (buffer.data * is_letter)[keep_mask])
    # Adjacent texts share a separator: the one after a text's last word also precedes the next text's first word.
    bounds = arrays.lengths_to_offsets(arrays.segment_sums(keep_mask, buffer.offsets))
    for size in NGRAM_BYTES:
        is_valid_start = arrays.spans_to_mask(
            bounds[:-1], np.maximum(bounds[1:] - size + 2, bounds[:-1]), len(normalized)
        )
        for chunk_start in range(0, len(normalized), _HASH_CHUNK_SIZE):
            starts = np.flatnonzero(
                is_valid_start[chunk_start : chunk_start + _HASH_CHUNK_SIZE]
            )
            hashes = arrays.rolling_hash(
                normalized[chunk_start : chunk_start + _HASH_CHUNK_SIZE + size - 1],
                size,
            )
            yield hashes[starts], np.searchsorted(starts, bounds - chunk_start)


def _iter_probe_slots(hashes: np.ndarray, n_slots: int) -> Iterator[np.ndarray]:
    for i in range(_N_HASHES):
        yield (hashes >> np.uint64(64 // _N_HASHES * i)).view(np.int64) & (n_slots - 1)


def _popcounts(bits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the set `bits` between each pair of consecutive offsets."""
    packed = np.append(np.packbits(bits, bitorder="little"), np.uint8(0))
    byte_offsets, bit_offsets = np.divmod(offsets, 8)
    prefix_counts = arrays.lengths_to_offsets(np.bitwise_count(packed))[byte_offsets]
    return np.diff(
        prefix_counts
        + np.bitwise_count(packed[byte_offsets] & ((1 << bit_offsets) - 1))
    )
