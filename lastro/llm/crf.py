"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) tagging.

The model follows Lafferty, McCallum and Pereira (2001). Sequences are concatenated into one array
and processed as a batch. Each sequence has an implicit OUTSIDE tag before its first token and after
its last.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np

from lastro.llm.logistic import minimize

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: per-feature ``weights`` for BEGIN and INSIDE, and tag transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return emission scores by token and tag. Each column of ``features`` is one token."""
        scores = np.zeros((len(TAGS), features.shape[1]))
        for tag_scores, tag_weights in zip(scores[BEGIN:], self.weights):
            for feature_ids in features:
                tag_scores += tag_weights.take(feature_ids)
        return scores.T

    def rarer(self, factor: float) -> "ChainModel":
        """Return a model adjusted for spans ``factor`` times rarer than in the training data."""
        transitions = self.transitions.copy()
        transitions[OUTSIDE, BEGIN:] -= np.log(factor)
        return ChainModel(self.weights, transitions)


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, start_mask: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring tags of all sequences. ``start_mask`` marks their first tokens.

    Each token is represented as a score matrix from the previous tag to its own. The max-plus
    product of these matrices is computed by pairwise tree reduction, so decoding is vectorized even
    for a single long sequence. Backtracking descends the tree, using the tags at both ends of each
    pair to choose the tag between them.
    """
    boundary_scores = transitions[:, [OUTSIDE]] + transitions[OUTSIDE]
    # Append a sentinel token to terminate the last sequence.
    token_transitions = np.where(
        np.append(start_mask, True),
        boundary_scores[:, :, None],
        transitions[:, :, None],
    )
    products = token_transitions + np.pad(scores.T, ((0, 0), (0, 1)))
    levels = []
    while (size := products.shape[2]) > 1:
        left, right = products[:, :, : size - 1 : 2].copy(), products[:, :, 1::2].copy()
        levels.append((left, right))
        best_scores = reduce(
            np.maximum, (left[:, tag, None] + right[tag] for tag in TAGS)
        )
        products = np.concatenate(
            [best_scores, products[:, :, size - size % 2 :]], axis=2
        )

    tags = np.array([OUTSIDE, OUTSIDE])
    for left, right in reversed(levels):
        pairs = np.arange(left.shape[2])
        midpoint_scores = (
            left[tags[pairs], :, pairs].T + right[:, tags[pairs + 1], pairs]
        )
        tags = np.insert(tags, pairs + 1, midpoint_scores.argmax(axis=0))
    return tags[1:-1]


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, start_mask: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, per-token tag marginals and expected transition counts.

    Runs the forward-backward algorithm with tokens reordered so that each timestep is one slice.
    """
    starts, ends, timesteps = _index_by_timestep(start_mask)
    log_potentials = scores.T.copy()
    log_potentials[:, starts] += transitions[OUTSIDE, :, None]
    log_potentials[:, ends] += transitions[:, OUTSIDE, None]
    order = np.concatenate([starts, *timesteps])
    max_scores = log_potentials.max(axis=0)
    exp_transitions = np.exp(transitions)
    emissions = np.exp(log_potentials - max_scores).take(order, axis=1)
    offsets = np.cumsum([0, len(starts), *map(len, timesteps)])
    slice_pairs = [
        (slice(a, a + c - b), slice(b, c))
        for a, b, c in zip(offsets, offsets[1:], offsets[2:])
    ]

    scales = emissions.sum(axis=0)
    forward = emissions / scales
    for prev, curr in slice_pairs:
        unnormalized = (
            np.einsum("ab,an->bn", exp_transitions, forward[:, prev])
            * emissions[:, curr]
        )
        scales[curr] = unnormalized.sum(axis=0)
        forward[:, curr] = unnormalized / scales[curr]
    backward = np.ones_like(forward)
    expected_counts = np.zeros_like(exp_transitions)
    for prev, curr in reversed(slice_pairs):
        message = emissions[:, curr] * backward[:, curr] / scales[curr]
        backward[:, prev] = np.einsum("ab,bn->an", exp_transitions, message)
        expected_counts += (
            np.einsum("an,bn->ab", forward[:, prev], message) * exp_transitions
        )

    marginals = np.empty_like(forward)
    marginals[:, order] = forward * backward
    expected_counts[OUTSIDE] += marginals[:, starts].sum(axis=1)
    expected_counts[:, OUTSIDE] += marginals[:, ends].sum(axis=1)
    return float(np.log(scales).sum() + max_scores.sum()), marginals.T, expected_counts


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    start_mask: np.ndarray,
    n_features: int,
    l2_penalty: float,
) -> ChainModel:
    """Fit a CRF to the given tags by L2-regularized maximum likelihood."""
    active_ids, local_ids = np.unique(features, return_inverse=True)
    local_ids, n_transitions = np.ascontiguousarray(local_ids), len(TAGS) ** 2
    observed_counts = np.zeros((len(TAGS), len(TAGS)))
    np.add.at(
        observed_counts, (np.where(start_mask, OUTSIDE, np.roll(tags, 1)), tags), 1
    )
    np.add.at(observed_counts, (tags[np.roll(start_mask, -1)], OUTSIDE), 1)
    one_hot_tags = np.eye(len(TAGS))[:, tags].copy().T

    def unpack_model(params: np.ndarray) -> ChainModel:
        return ChainModel(
            params[n_transitions:].reshape(2, -1),
            params[:n_transitions].reshape(observed_counts.shape),
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack_model(params)
        scores = model.scores(local_ids)
        log_partition, marginals, expected_counts = forward_backward(
            scores, model.transitions, start_mask
        )
        loss = (
            log_partition
            - (scores * one_hot_tags).sum()
            - (observed_counts * model.transitions).sum()
        )
        residuals = np.ascontiguousarray((marginals - one_hot_tags).T[BEGIN:])
        weight_grads = (
            sum(np.bincount(row, residual, len(active_ids)) for row in local_ids)
            for residual in residuals
        )
        gradient = np.concatenate(
            [(expected_counts - observed_counts).ravel(), *weight_grads]
        )
        return loss + l2_penalty / 2 * (params**2).sum(), gradient + l2_penalty * params

    fitted_model = unpack_model(
        minimize(
            objective, np.zeros(n_transitions + 2 * len(active_ids)), iterations=60
        )
    )
    weights = np.zeros((2, n_features), np.float32)
    weights[:, active_ids] = fitted_model.weights
    return ChainModel(weights, fitted_model.transitions)


def _index_by_timestep(
    start_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the indices of first tokens, last tokens and the tokens at each later timestep.

    First tokens and timesteps are ordered by descending sequence length.
    """
    starts = np.flatnonzero(start_mask)
    lengths = np.diff(starts, append=len(start_mask))
    sorted_starts = starts[np.argsort(-lengths, kind="stable")]
    batch_sizes = len(starts) - np.cumsum(np.bincount(lengths))
    timesteps = [
        sorted_starts[:count] + step for step, count in enumerate(batch_sizes[1:-1], 1)
    ]
    return sorted_starts, starts + lengths - 1, timesteps
