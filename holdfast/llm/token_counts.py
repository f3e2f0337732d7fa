"""Count document tokens with a unigram model, reusing computation across common prefixes.

The best segmentation of a word's first n bytes doesn't depend on later bytes. The distinct
pre-tokens in each batch are therefore arranged in a trie, and forward scores are computed once per
node, one level at a time. A pre-token's terminal node holds its token count.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm import arrays
from holdfast.llm.frames import with_text_annotations
from holdfast.llm.texts import NOT_SPACE, TextBuffer

_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_FALLBACK_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramModel:
    """A vocabulary stored as a byte-level trie. State 0 is the root, and sorted edge i leads to state i + 1."""

    edges: np.ndarray
    log_probs: np.ndarray

    @classmethod
    def from_pieces(cls, pieces: dict[str, float]) -> UnigramModel:
        """Build a model from piece log probabilities, with a low-probability byte fallback. A space starts a word."""
        fallback_score = min(pieces.values(), default=0.0) - _FALLBACK_PENALTY
        scores = {bytes([value]): fallback_score for value in range(256)}
        scores |= {piece.encode(): score for piece, score in pieces.items() if piece}
        prefixes = {piece[:end] for piece in scores for end in range(len(piece) + 1)}
        states = {
            prefix: state
            for state, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        edges = [states[prefix[:-1]] << 8 | prefix[-1] for prefix in states if prefix]
        return cls(
            np.array(edges),
            np.array([scores.get(prefix, -np.inf) for prefix in states]),
        )

    @classmethod
    def from_sentencepiece(cls, path: str | None = None) -> UnigramModel:
        """Load a SentencePiece model file, by default `piece_bpe_32k.model` in `TOKENIZER_DIR`.

        Unigram scores are used unchanged. BPE models only store integer ranks, so their piece
        probabilities are estimated from the ranks using Zipf's law.
        """
        path = path or str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([processor.get_score(piece_id) for piece_id in ids])
        if np.array_equal(scores, scores.round()):
            weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(weights / weights.sum())
        pieces = (
            processor.id_to_piece(piece_id).replace(_WORD_BOUNDARY_MARKER, " ")
            for piece_id in ids
        )
        return cls.from_pieces(dict(zip(pieces, scores.tolist())))

    def segment(self, pretokens: pa.Array) -> np.ndarray:
        """Return a 3 x n array of each pre-token's Viterbi token count, Viterbi score and marginal score.

        Scores are log probabilities. Ties are broken in favor of the segmentation with fewer tokens.
        """
        order = pc.sort_indices(pretokens).to_numpy().astype(np.int64)
        data, offsets = arrays.get_string_buffers(pretokens.take(order))
        results = np.zeros((3, len(order)))
        active = np.flatnonzero(np.diff(offsets))
        nodes, depth = np.zeros(len(active), np.int64), 0
        # Track each node's partial piece matches: their vocabulary states and the forward values at their start nodes.
        match_offsets = np.array([0, 1])
        states = np.zeros(1, np.int64)
        start_values = np.zeros((3, 1))
        while len(active):
            symbols = data[offsets[active] + depth]
            is_new_node = arrays.run_start_mask(nodes, symbols)
            parents = nodes[is_new_node]
            nodes = np.cumsum(is_new_node) - 1

            n_matches = np.diff(match_offsets)[parents]
            matches = arrays.concat_ranges(match_offsets[parents], n_matches)
            match_nodes = arrays.lengths_to_segment_ids(n_matches)
            found, edges = arrays.find(
                self.edges, states[matches] << 8 | symbols[is_new_node][match_nodes]
            )
            states = edges + 1
            start_values = start_values.take(matches[found], axis=1)
            match_nodes = match_nodes[found]

            node_starts = np.flatnonzero(arrays.run_start_mask(match_nodes))
            piece_scores = self.log_probs[states]
            scores = start_values[1] + piece_scores
            best = np.maximum.reduceat(scores, node_starts)
            n_tokens = np.minimum.reduceat(
                np.where(
                    scores >= best[match_nodes] - 1e-9, start_values[0] + 1, np.inf
                ),
                node_starts,
            )
            marginal = best + np.log(
                np.add.reduceat(
                    np.exp(start_values[2] + piece_scores - best[match_nodes]),
                    node_starts,
                )
            )
            forward = np.stack([n_tokens, best, marginal])

            states = np.insert(states, node_starts, 0)
            start_values = np.insert(start_values, node_starts, forward, axis=1)
            match_offsets = np.append(
                node_starts + np.arange(len(node_starts)), len(states)
            )
            depth = depth + 1
            is_terminal = offsets[active] + depth == offsets[active + 1]
            results[:, order[active[is_terminal]]] = forward[:, nodes[is_terminal]]
            active = active[~is_terminal]
            nodes = nodes[~is_terminal]
        return results


def count_tokens(
    docs: DataFrame, model: UnigramModel, pretoken_bytes: int = 512
) -> DataFrame:
    """Add `n_pretokens`, `n_tokens`, `log_prob` (best segmentation) and `log_likelihood` (all segmentations).

    A pre-token is a space followed by a run with no ASCII whitespace. Runs longer than `pretoken_bytes`
    bytes are split into several pre-tokens at character boundaries, which bounds the depth of the trie.

    Counts depend only on a row's text, so duplicate rows get the same result and other columns may be
    null. Null or blank text yields zeros. Existing columns with the output names are overwritten.
    """
    if not 4 <= pretoken_bytes <= 1000:
        raise ValueError("pretoken_bytes must be from 4 to 1000")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def count_batch_tokens(column: pa.Array) -> dict:
        texts = TextBuffer.of(column)
        pretokens = texts.spans(*_split_long_words(texts, pretoken_bytes))
        encoded = pretokens.to_arrow().dictionary_encode()
        stats = broadcast_model.value.segment(
            pc.binary_replace_slice(encoded.dictionary, 0, 0, b" ")
        )
        indices = encoded.indices.to_numpy()
        n_tokens, best, marginal = (
            arrays.segment_sums(values[indices], pretokens.offsets, np.float64)
            for values in stats
        )
        return {
            "n_pretokens": pretokens.counts,
            "n_tokens": n_tokens,
            "log_prob": best,
            "log_likelihood": marginal,
        }

    return with_text_annotations(
        docs,
        count_batch_tokens,
        "n_pretokens long, n_tokens long, log_prob double, log_likelihood double",
        4 << 20,
    )


def aggregate_token_counts(token_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate `count_tokens` output into document count, token count and tokens per pre-token for each group."""
    return token_counts.groupBy(*group_cols).agg(
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.try_divide(F.sum("n_tokens"), F.sum("n_pretokens")).alias("fertility"),
    )


def _split_long_words(
    texts: TextBuffer, chunk_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word starts and ends, splitting long words every `chunk_bytes`, rounded down to a character boundary."""
    words = texts.words(NOT_SPACE)
    long_indices = np.flatnonzero(words.ends - words.starts > chunk_bytes)
    n_splits = (
        words.ends[long_indices] - words.starts[long_indices] - 1
    ) // chunk_bytes
    word_indices = np.repeat(long_indices, n_splits)
    split_offsets = words.starts[word_indices] + chunk_bytes * arrays.concat_ranges(
        1, n_splits
    )
    for _ in range(3):
        split_offsets -= (texts.data[split_offsets] & 0xC0) == 0x80
    return np.insert(words.starts, word_indices + 1, split_offsets), np.insert(
        words.ends, word_indices, split_offsets
    )
