"""Naive reference implementations of the corpus operators that share no code with the production versions."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

from tests.llm.samples import Docs


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def word_ngrams(words: list[str], ngram_size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def quality_counts(text: str | None) -> dict:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(word_ngrams(words, 5))
    repeated = {
        start + offset
        for start, ngram in enumerate(word_ngrams(words, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    }


def find_contamination(docs: Docs, items: Docs, ngram_size: int = 10) -> list[dict]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := extract_normalized_words(text):
            for ngram in word_ngrams(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    results = []
    for doc_id, text in docs:
        words = extract_normalized_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(word_ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        item_ids = sorted(map(str, matched_ids - {None}))
        results.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "n_hit": len(hit_positions),
                "item_ids": item_ids,
            }
        )
    return results


def near_duplicate_groups(docs: Docs, shingle_size: int) -> list[tuple]:
    doc_words = [split_on_whitespace(lowercase_ascii(text)) for _, text in docs]
    shingle_sets = [
        set(word_ngrams(words, min(shingle_size, len(words)))) if words else set()
        for words in doc_words
    ]
    roots = {doc_id: doc_id for doc_id, _ in docs}
    candidates = [
        (doc_id, shingles)
        for (doc_id, _), shingles in zip(docs, shingle_sets)
        if shingles and doc_id is not None
    ]
    for (left_id, left), (right_id, right) in combinations(candidates, 2):
        n_shared = len(left & right) if 0.8 <= len(left) / len(right) <= 1.25 else 0
        if 100 * n_shared >= 80 * (len(left) + len(right) - n_shared):
            low, high = sorted((roots[left_id], roots[right_id]))
            roots = (
                {
                    doc_id: low if root == high else root
                    for doc_id, root in roots.items()
                }
                if low < high
                else roots
            )
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for (doc_id, _), shingles in zip(docs, shingle_sets)
    ]


def remove_repeated_spans(
    docs: Docs, width: int
) -> list[tuple[int | None, bytes, list[tuple[int, int]]]]:
    """Return the ID, remaining bytes and removed spans for each document."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_ids = {}
    for doc_id, data in sorted(doc for doc in encoded if doc[0] is not None):
        for start in range(len(data) - width + 1):
            first_doc_ids.setdefault(data[start : start + width], doc_id)
    results = []
    for doc_id, data in encoded:
        removed_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + width]] < doc_id
            ):
                removed_mask[start : start + width] = b"\1" * width
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append((doc_id, remaining, [(run[0], run[-1] + 1) for run in runs]))
    return results


def segmentations(word: bytes, scores: dict[bytes, float]) -> list[tuple[float, int]]:
    """Return the score and token count of every segmentation of `word`."""
    if not word:
        return [(0.0, 0)]
    prefixes = (word[:end] for end in range(1, len(word) + 1) if word[:end] in scores)
    return [
        (scores[prefix] + score, count + 1)
        for prefix in prefixes
        for score, count in segmentations(word[len(prefix) :], scores)
    ]


def token_counts(
    text: str | None, scores: dict[bytes, float]
) -> tuple[int, int, float, float]:
    paths_by_word = [
        segmentations(f" {word}".encode(), scores) for word in split_on_whitespace(text)
    ]
    best_paths = [
        min(paths, key=lambda path: (-path[0], path[1])) for paths in paths_by_word
    ]
    log_likelihood = sum(
        math.log(sum(math.exp(score) for score, _ in paths)) for paths in paths_by_word
    )
    return (
        len(paths_by_word),
        sum(count for _, count in best_paths),
        sum((score for score, _ in best_paths), 0.0),
        float(log_likelihood),
    )
