"""Detect license statements in documents using prioritized regex rules.

Rules match normalized text (lowercase words joined by single spaces), so punctuation and line breaks
are ignored. Each rule runs only on texts that contain its keyword; most documents contain no keywords
and skip regex matching entirely. A detection is suppressed if it is contained in another detection or
overlaps one with a higher priority.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm import arrays
from holdfast.llm.frames import with_text_annotations
from holdfast.llm.license_rules import RULES, Rule
from holdfast.llm.texts import ALPHANUMERIC, Spans, TextBuffer

# These phrases always produce their label, regardless of the configured rules.
BASE_RULES = (
    Rule("mit", 90, "mit", "under the mit license"),
    Rule("apache-2", 90, "apache", "apache license version 2"),
    Rule("cc-by-nc", 70, "nc", "cc by nc"),
)

_WORD = re.compile(rb"[0-9a-z\x80-\xFF]+")
_ANNOTATION_SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "detections array<struct<first_word: long, end_word: long, label: string, priority: int>>"
)
_EMPTY_RESULT = {
    "n_base": 0,
    "first_word": None,
    "last_word": None,
    "base_labels": "",
    "labels": "",
    "score": 0.0,
    "detections": [],
}


class Detection(NamedTuple):
    """A rule match over the word range [first_word, end_word). A null label marks non-license text."""

    first_word: int
    end_word: int
    label: str | None
    priority: int


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Annotate `docs` with the licenses detected in each text.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. Adds or replaces:

    - `n_words`: the word count.
    - `n_base`, `base_labels`: the count and labels of `BASE_RULES` matches.
    - `first_word`, `last_word`: the start positions of the first and last base match, or null if none.
    - `detections`: the matches of `rules` that remain after overlap suppression.
    - `labels`: the distinct labels of base matches and detections, sorted and comma-separated.
    - `score`: their highest priority divided by 100, or 0 if there are none.

    Results depend only on the text, so duplicate rows get the same result and other columns may be
    null. A null text has no words. Ties on span and priority are resolved in favor of the earlier rule.
    """
    scanner = _LicenseScanner(rules)
    return with_text_annotations(docs, scanner.scan, _ANNOTATION_SCHEMA)


def suppress_overlaps(detections: Iterable[Detection]) -> list[Detection]:
    """Drop nested detections, then any that are unlabeled or overlap a remaining one with a higher priority."""
    outermost: list[Detection] = []
    for detection in sorted(
        detections, key=lambda d: (d.first_word, -d.end_word, -d.priority)
    ):
        if not outermost or detection.end_word > outermost[-1].end_word:
            outermost.append(detection)
    suppressed = set()
    for i, detection in enumerate(outermost):
        j = i + 1
        while j < len(outermost) and outermost[j].first_word < detection.end_word:
            if outermost[j].priority != detection.priority:
                suppressed.add(j if outermost[j].priority < detection.priority else i)
            j += 1
    return [
        detection
        for i, detection in enumerate(outermost)
        if i not in suppressed and detection.label
    ]


class _LicenseScanner:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = [
            (rule, re.compile(f" ({rule.pattern})(?= )".encode()))
            for rule in (*BASE_RULES, *rules)
        ]
        keywords = TextBuffer.of(
            pa.array([rule.keyword for rule, _ in self._rules])
        ).words(ALPHANUMERIC)
        if (keywords.counts != 1).any():
            raise ValueError("a rule's keyword must be one word")
        self._keywords, keyword_ids = np.unique(keywords.hashes(), return_inverse=True)
        self._gated = [
            np.flatnonzero(keyword_ids == keyword_id).tolist()
            for keyword_id in range(len(self._keywords))
        ]
        self._is_outline = np.zeros(1 << 20, bool)
        self._is_outline[_word_prefilter_keys(keywords)] = True

    def scan(self, column: pa.Array) -> dict:
        texts = TextBuffer.of(column).lower()
        words = texts.words(ALPHANUMERIC)
        candidates = np.flatnonzero(self._is_outline[_word_prefilter_keys(words)])
        is_keyword, keyword_ids = arrays.find(self._keywords, words.hashes(candidates))
        rule_ids_by_row = defaultdict(set)
        for row, keyword_id in set(
            zip(
                texts.row_at(words.starts[candidates[is_keyword]]).tolist(),
                keyword_ids.tolist(),
            )
        ):
            rule_ids_by_row[row].update(self._gated[keyword_id])
        results = [_EMPTY_RESULT] * len(texts)
        for row, rule_ids in rule_ids_by_row.items():
            results[row] = self._judge(
                texts.raw[texts.offsets[row] : texts.offsets[row + 1]], sorted(rule_ids)
            )
        return {
            name: [result[name] for result in results] for name in _EMPTY_RESULT
        } | {"n_words": words.counts}

    def _judge(self, text: bytes, rule_ids: list[int]) -> dict:
        normalized = b" %b " % b" ".join(_WORD.findall(text))
        space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
        base_detections, detections = [], []
        for rule_id in rule_ids:
            rule, pattern = self._rules[rule_id]
            if byte_spans := [
                match.span(pattern.groupindex.get("at", 1))
                for match in pattern.finditer(normalized)
            ]:
                word_spans = (
                    np.searchsorted(space_offsets, byte_spans, side="right") - 1
                ).tolist()
                (base_detections if rule_id < len(BASE_RULES) else detections).extend(
                    Detection(start, end, rule.label, rule.priority)
                    for start, end in word_spans
                )
        detections = suppress_overlaps(detections)
        return {
            "n_base": len(base_detections),
            "first_word": min(
                (detection.first_word for detection in base_detections), default=None
            ),
            "last_word": max(
                (detection.first_word for detection in base_detections), default=None
            ),
            "base_labels": ",".join(
                sorted({detection.label for detection in base_detections})
            ),
            "labels": ",".join(
                sorted({detection.label for detection in base_detections + detections})
            ),
            "score": max(
                (detection.priority for detection in base_detections + detections),
                default=0,
            )
            / 100,
            "detections": detections,
        }


def _word_prefilter_keys(words: Spans) -> np.ndarray:
    """Pack each word's first byte, last byte and length into a 20-bit key, to reject most words before hashing."""
    first_bytes = words.data[words.starts].astype(np.int64)
    last_bytes = words.data[words.ends - 1].astype(np.int64)
    return first_bytes << 12 | last_bytes << 4 | (words.ends - words.starts) & 15
