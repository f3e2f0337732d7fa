"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from holdfast.llm.arrays import concat_ranges


@dataclass(frozen=True)
class LinearChainCRF:
    """Binary CRF that scores `features @ weights` per item labelled 1, plus `transitions[a, b]` per transition.

    Input sequences are concatenated: sequence i occupies rows `offsets[i]:offsets[i + 1]`.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding. Ties resolve to label 1."""
        scores = (features @ self.weights).tolist()
        labels = bytearray(len(features))
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        for start, end in pairwise(offsets.tolist()):
            if start == end:
                continue
            best_0 = 0.0
            best_1 = scores[start]
            backpointers = []
            for score in scores[start + 1 : end]:
                score_00 = best_0 + trans_00
                score_10 = best_1 + trans_10
                score_01 = best_0 + trans_01
                score_11 = best_1 + trans_11
                backpointers.append((score_10 >= score_00, score_11 >= score_01))
                best_0 = max(score_00, score_10)
                best_1 = max(score_01, score_11) + score
            labels[end - 1] = best_1 >= best_0
            for i in range(end - 1, start, -1):
                labels[i - 1] = backpointers[i - start - 1][labels[i]]
        return np.frombuffer(labels, bool)

    def fit(
        self,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        pull: float = 0.1,
    ) -> LinearChainCRF:
        """Return the maximum a posteriori (MAP) model under a Gaussian prior centred on this model.

        Labels of -1 are unknown and are marginalized out. `pull` is the prior precision (L2 penalty strength).
        """
        prior_mean = np.append(self.weights, self.transitions)
        label_log_mask = np.where(
            np.column_stack([labels == 1, labels == 0]), -np.inf, 0.0
        )
        inference = _ForwardBackward(offsets)

        def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
            scores = np.column_stack([np.zeros(len(features)), features @ params[:-4]])
            transitions = params[-4:].reshape(2, 2)
            delta = params - prior_mean
            unconstrained = inference.expect(scores, transitions)
            constrained = inference.expect(scores + label_log_mask, transitions)
            nll, emission_grad, transition_grad = (
                expected - observed
                for expected, observed in zip(unconstrained, constrained)
            )
            return (
                nll + pull * delta @ delta / 2,
                np.append(emission_grad @ features, transition_grad) + pull * delta,
            )

        fitted_params = (
            _minimize_bfgs(loss_and_grad, prior_mean) if len(features) else prior_mean
        )
        return LinearChainCRF(fitted_params[:-4], fitted_params[-4:].reshape(2, 2))


class _ForwardBackward:
    """Forward-backward algorithm, vectorized across sequences at each position."""

    def __init__(self, offsets: np.ndarray):
        self._lengths = np.diff(offsets)[np.diff(offsets) > 0]
        positions = concat_ranges(0, self._lengths)
        self._followers = np.flatnonzero(positions)
        self._by_depth = [
            np.flatnonzero(positions == position)
            for position in range(1, self._lengths.max(initial=0))
        ]

    def expect(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the summed log partition functions, per-item marginals for label 1, and expected transition counts."""
        forward = scores.copy()
        backward = np.zeros_like(scores)
        for rows in self._by_depth:
            prev_scores = forward[rows - 1]
            forward[rows] += np.logaddexp(
                prev_scores[:, :1] + transitions[0], prev_scores[:, 1:] + transitions[1]
            )
        for rows in reversed(self._by_depth):
            next_scores = backward[rows] + scores[rows]
            backward[rows - 1] = np.logaddexp(
                next_scores[:, :1] + transitions[:, 0],
                next_scores[:, 1:] + transitions[:, 1],
            )
        log_z = np.logaddexp(*forward[np.cumsum(self._lengths) - 1].T)
        backward -= np.repeat(log_z, self._lengths)[:, None]
        rows = self._followers
        transition_counts = np.exp(
            forward[rows - 1, :, None]
            + transitions
            + (scores + backward)[rows, None, :]
        ).sum(axis=0)
        return log_z.sum(), np.exp(forward + backward)[:, 1], transition_counts


def _minimize_bfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 60,
) -> np.ndarray:
    """Minimize a loss using BFGS with a backtracking line search."""
    loss, grad = loss_and_grad(params)
    inv_hessian = np.eye(len(params))
    identity = np.eye(len(params))
    for _ in range(max_iter):
        step = -inv_hessian @ grad
        step /= max(1.0, np.linalg.norm(step) / 2)
        while (trial := loss_and_grad(params + step))[
            0
        ] > loss + 1e-4 * grad @ step and np.linalg.norm(step) > 1e-9:
            step /= 4
        grad_delta = trial[1] - grad
        improvement = loss - trial[0]
        params, (loss, grad) = params + step, trial
        if improvement < 1e-6 * max(1.0, loss):
            break
        if (curvature := step @ grad_delta) > 1e-12:
            projection = identity - np.outer(step, grad_delta) / curvature
            inv_hessian = (
                projection @ inv_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
    return params
