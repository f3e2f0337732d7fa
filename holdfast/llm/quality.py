"""Score document quality by labelling each line as content or boilerplate.

A conditional random field labels the lines of a document jointly, so a heading inside prose counts as
content and an isolated sentence inside a menu doesn't. A document is kept if it passes two base rules
and enough of its characters are in content lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm import arrays
from holdfast.llm.crf import LinearChainCRF
from holdfast.llm.frames import with_text_annotations
from holdfast.llm.texts import NOT_SPACE, SPANS_TYPE, TextBuffer, byte_class

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# Line features and their weights before training. Positive weights favour the content label.
PRIOR_WEIGHTS = {
    "bias": 1.0,
    "log_words": 0.3,
    "log_word_length": 0.0,
    "symbols_per_word": -8.0,
    "exclamations_per_word": -4.0,
    "capitals_share": -4.0,
    "digits_share": -1.0,
    "starts_with_capital": 0.5,
    "ends_sentence": 1.0,
    "stutter_share": -8.0,
    "repeat_share": -2.0,
    "is_duplicate": -4.0,
}
PRIOR_MODEL = LinearChainCRF(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[1.0, 0.0], [0.0, 1.0]])
)

_CHARACTER = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
_SYMBOL = byte_class(rb"[#*$%&|<>]")
_EXCLAMATION = byte_class(rb"!")
_CAPITAL = byte_class(rb"[A-Z]")
_DIGIT = byte_class(rb"[0-9]")
_SENTENCE_END = byte_class(rb"[.?:\"')]")

_ANNOTATION_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    f"kept boolean, n_lines long, n_content_lines long, content_share double, boilerplate_spans {SPANS_TYPE}"
)


def judge_quality(
    docs: DataFrame, model: LinearChainCRF = PRIOR_MODEL, min_content_share: float = 0.5
) -> DataFrame:
    """Annotate `docs` with quality metrics, line labels and a `kept` flag. Words are split on ASCII whitespace.

    Adds `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line),
    `n_repeat_words` (words in 5-grams that occur more than once in the text), `base_failed` (fewer than ten
    words, or over 20% of them repeated), `n_lines` (non-blank), `n_content_lines`, `content_share` (fraction of
    `word_chars`) and `boilerplate_spans` (byte ranges of lines). Existing columns with these names are replaced.

    Each row is scored on its text alone, so duplicate rows get the same result and other columns may be
    null. Null or blank text has no words and isn't kept. The `min_content_share` threshold is inclusive.
    """

    def score_batch(column: pa.Array) -> dict:
        texts = TextBuffer.of(column)
        lines = _Lines.of(texts)
        is_content = model.decode(lines.features, lines.offsets)
        totals = {
            name: arrays.segment_sums(counts, lines.offsets)
            for name, counts in lines.counts.items()
        }
        n_words = totals["n_words"]
        word_chars = lines.counts["word_chars"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * totals["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        content_share = arrays.segment_sums(
            word_chars * is_content, lines.offsets
        ) / np.maximum(totals["word_chars"], 1)
        return totals | {
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= min_content_share),
            "n_lines": np.diff(lines.offsets),
            "n_content_lines": arrays.segment_sums(is_content, lines.offsets),
            "content_share": content_share,
            "boilerplate_spans": texts.span_column(
                lines.starts[~is_content], lines.ends[~is_content]
            ),
        }

    return with_text_annotations(docs, score_batch, _ANNOTATION_SCHEMA)


def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 4000, max_lines: int = 100
) -> LinearChainCRF:
    """Train the line model from document-level labels. `labels` has `doc_id` and `quality` (0 or 1).

    Lines of a high-quality document are labelled as content and those of a low-quality one as boilerplate.
    A line that duplicates an earlier line in its document is boilerplate. A line shared by several
    documents is left unlabelled, because both classes contain the same headers. Null and conflicting
    labels are ignored. Returns `PRIOR_MODEL` unless both classes are present.

    Samples at most `max_documents` labelled documents by id hash, then keeps those with at most
    `max_lines` lines. Only their line features are collected for fitting, not the text.
    """

    def extract_features(column: pa.Array) -> dict:
        lines = _Lines.of(TextBuffer.of(column))
        return {
            "features": pa.ListArray.from_arrays(
                lines.offsets * len(PRIOR_WEIGHTS), lines.features.ravel()
            ),
            "hashes": pa.ListArray.from_arrays(
                lines.offsets, lines.hashes.view(np.int64)
            ),
        }

    doc_labels_df = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    doc_labels_df = (
        doc_labels_df.filter(F.col("quality").isin(0, 1))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    sample_df = docs.select("doc_id", "text").join(F.broadcast(doc_labels_df), "doc_id")
    sample_df = with_text_annotations(
        sample_df, extract_features, "features array<double>, hashes array<long>"
    ).drop("text")
    sample_df = sample_df.filter(F.size("hashes").between(1, max_lines))
    table = sample_df.orderBy("doc_id", "hashes").limit(max_documents).toArrow()
    if len(table["quality"].unique()) < 2:
        return PRIOR_MODEL

    hashes = table["hashes"].combine_chunks()
    n_lines = hashes.value_lengths().to_numpy()
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(PRIOR_WEIGHTS))
    )
    line_labels = np.repeat(table["quality"].to_numpy().astype(np.int64), n_lines)
    _, inverse, hash_counts = np.unique(
        hashes.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    line_labels[hash_counts[inverse] > 1] = -1
    line_labels[features[:, list(PRIOR_WEIGHTS).index("is_duplicate")] == 1] = 0
    return PRIOR_MODEL.fit(features, arrays.lengths_to_offsets(n_lines), line_labels)


@dataclass(frozen=True)
class _Lines:
    """Non-blank lines and their features. The lines of text i are the slice `offsets[i]:offsets[i + 1]`."""

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer) -> _Lines:
        words = texts.words(NOT_SPACE)
        lines = texts.lines()
        first_word_indices = np.searchsorted(words.starts, lines.starts)
        has_word = np.diff(first_word_indices, append=len(words)) > 0
        lines = texts.spans(lines.starts[has_word], lines.ends[has_word])
        word_offsets = np.append(first_word_indices[has_word], len(words))
        byte_offsets = np.append(lines.starts, len(texts.raw))

        def count_per_line(byte_table: bytes) -> np.ndarray:
            return arrays.segment_sums(texts.mask(byte_table), byte_offsets)

        word_hashes = words.hashes()
        word_rows = words.rows
        line_hashes = lines.hashes()
        ngram_hashes = arrays.rolling_hash(word_hashes, REPEAT_WINDOW)
        valid_starts = np.flatnonzero(
            word_rows[: len(ngram_hashes)] == word_rows[REPEAT_WINDOW - 1 :]
        )
        repeat_starts = valid_starts[
            _duplicate_mask(
                ngram_hashes[valid_starts] + word_rows[valid_starts].astype(np.uint64)
            )
        ]
        is_duplicate = np.ones(len(lines), bool)
        is_duplicate[
            np.unique(line_hashes + lines.rows.astype(np.uint64), return_index=True)[1]
        ] = False
        n_words = np.diff(word_offsets)
        n_chars = count_per_line(_CHARACTER)
        counts = {
            "n_words": n_words,
            "word_chars": n_chars,
            "n_symbols": count_per_line(_SYMBOL),
            "n_dup_lines": is_duplicate,
            "n_repeat_words": arrays.segment_sums(
                arrays.spans_to_mask(
                    repeat_starts, repeat_starts + REPEAT_WINDOW, len(words)
                ),
                word_offsets,
            ),
        }
        n_chars = np.maximum(n_chars, 1)
        starts_with_capital = np.frombuffer(_CAPITAL, np.uint8)[
            texts.data[words.starts[word_offsets[:-1]]]
        ]
        features = {
            "bias": np.ones(len(lines)),
            "log_words": np.log(np.minimum(n_words, 100)),
            "log_word_length": np.log(np.minimum(n_chars / n_words, 20) / 5),
            "symbols_per_word": np.minimum(counts["n_symbols"] / n_words, 1),
            "exclamations_per_word": np.minimum(
                count_per_line(_EXCLAMATION) / n_words, 1
            ),
            "capitals_share": (count_per_line(_CAPITAL) - starts_with_capital)
            / n_chars,
            "digits_share": count_per_line(_DIGIT) / n_chars,
            "starts_with_capital": starts_with_capital,
            "ends_sentence": np.frombuffer(_SENTENCE_END, np.uint8)[
                texts.data[words.ends[word_offsets[1:] - 1] - 1]
            ],
            "stutter_share": arrays.segment_sums(
                ~arrays.run_start_mask(word_hashes, word_rows), word_offsets
            )
            / n_words,
            "repeat_share": counts["n_repeat_words"] / n_words,
            "is_duplicate": is_duplicate,
        }
        feature_matrix = np.column_stack([features[name] for name in PRIOR_WEIGHTS])
        return cls(
            lines.offsets, lines.starts, lines.ends, line_hashes, counts, feature_matrix
        )


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for each key that occurs more than once."""
    order = np.argsort(keys)
    is_duplicate = np.empty(len(keys), bool)
    is_run_start = arrays.run_start_mask(keys[order])
    is_duplicate[order] = ~(is_run_start & np.roll(is_run_start, -1))
    return is_duplicate
