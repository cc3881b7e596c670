"""A linear-chain conditional random field that tags each word as inside or outside a span.

With two tags, a labelling's score is the sum of the emission scores of its inside words, plus a
transition score (`cohesion`) for each adjacent pair of inside words. A word's emission score is a
bias plus the weights of its hashed features: the word itself, its prefixes and its suffixes, after
lowercasing and trimming punctuation.
"""

import string
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerflow.llm.blocks import SpanHasher, byte_view

NUM_FEATURE_BUCKETS = 2**21

_PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8, 10)
_SUFFIX_LENGTHS = (4, 6)
_PUNCTUATION = string.punctuation + "«»‘’“”„…¡¿"
_MAX_EMISSION_SCORE = 40.0
_CONVERGENCE_TOLERANCE = 1e-12


def hash_word_features(words: pa.Array) -> np.ndarray:
    """Return one row of hashes per feature type, with 0 where a word is too short to have it."""
    data, offsets = byte_view(pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION))
    hasher = SpanHasher(data)
    starts = offsets[:-1]
    ends = offsets[1:]
    lengths = ends - starts
    features = [hasher(starts, ends) + 1]
    for size in _PREFIX_LENGTHS:
        features.append(
            (hasher(starts, np.minimum(starts + size, ends)) + 2) * (lengths >= size)
        )
    for size in _SUFFIX_LENGTHS:
        features.append(
            (hasher(np.maximum(ends - size, starts), ends) + 3) * (lengths >= size)
        )
    return np.stack(features).view(np.int64)


class Posterior(NamedTuple):
    marginals: np.ndarray
    expected_pairs: float
    log_partition: float


def forward_backward(
    emissions: np.ndarray, text_ids: np.ndarray, transition_score: float
) -> Posterior:
    """Run exact inference over a batch of texts, where `text_ids` maps each word to its text."""
    odds = np.exp(np.clip(emissions, -_MAX_EMISSION_SCORE, _MAX_EMISSION_SCORE))
    is_same_text = text_ids[1:] == text_ids[:-1]
    transitions = np.where(is_same_text, np.exp(transition_score), 1.0)
    forward = odds * _propagate_messages(odds, transitions)
    backward = _propagate_messages(odds[::-1], transitions[::-1])[::-1]
    belief = forward * backward

    left, right = forward[:-1], (odds * backward)[1:]
    joint = left * transitions * right
    expected_pairs = (joint / (1 + left + right + joint))[is_same_text].sum()
    return Posterior(belief / (1 + belief), expected_pairs, np.log1p(forward).sum())


def _propagate_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute each word's forward message: the factor by which earlier words scale its odds.

    The recurrence is vectorised over all words, then repeated only for the successors of words
    whose message changed.
    """
    messages = np.ones(len(odds))
    messages[1:] = (1 + transitions * odds[:-1]) / (1 + odds[:-1])
    senders = np.flatnonzero(np.abs(messages[:-1] - 1) > _CONVERGENCE_TOLERANCE)
    while len(senders):
        belief = odds[senders] * messages[senders]
        receivers = senders + 1
        updated = (1 + transitions[senders] * belief) / (1 + belief)
        has_changed = (
            np.abs(updated - messages[receivers]) > _CONVERGENCE_TOLERANCE * updated
        )
        messages[receivers] = updated
        senders = receivers[has_changed & (receivers < len(transitions))]
    return messages


@dataclass(frozen=True)
class SpanTagger:
    weights: np.ndarray
    bias: float
    cohesion: float

    @classmethod
    def fit(
        cls, words: pa.ListArray, tags: pa.ListArray, l2_penalty: float = 0.3
    ) -> "SpanTagger":
        """Maximise the conditional log-likelihood of boolean `tags` with L2 regularisation."""
        encoded = words.flatten().dictionary_encode()
        text_ids = words.value_parent_indices().to_numpy()
        word_ids = encoded.indices.to_numpy()
        is_inside = tags.flatten().to_numpy(zero_copy_only=False)
        buckets, feature_ids = np.unique(
            _compute_feature_indices(encoded.dictionary), return_inverse=True
        )
        observed_pairs = np.count_nonzero(
            is_inside[1:] & is_inside[:-1] & (text_ids[1:] == text_ids[:-1])
        )

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, (bias, transition_score) = params[:-2], params[-2:]
            emissions = (bias + weights[feature_ids].sum(axis=0))[word_ids]
            posterior = forward_backward(emissions, text_ids, transition_score)
            errors = np.bincount(
                word_ids, posterior.marginals - is_inside, feature_ids.shape[1]
            )
            weight_gradient = np.bincount(
                feature_ids.ravel(), np.tile(errors, len(feature_ids)), len(buckets)
            )
            weight_gradient[buckets == 0] = 0
            gradient = np.append(
                weight_gradient,
                [errors.sum(), posterior.expected_pairs - observed_pairs],
            )
            gold_score = (
                np.minimum(emissions[is_inside], _MAX_EMISSION_SCORE).sum()
                + transition_score * observed_pairs
            )
            loss = (
                posterior.log_partition - gold_score + l2_penalty / 2 * params @ params
            )
            return loss, gradient + l2_penalty * params

        best_params = minimise_lbfgs(loss_and_gradient, np.zeros(len(buckets) + 2))
        weights = np.zeros(NUM_FEATURE_BUCKETS, np.float32)
        weights[buckets] = best_params[:-2]
        return cls(weights, *best_params[-2:])

    def marginals(
        self, vocabulary: pa.Array, word_ids: np.ndarray, text_ids: np.ndarray
    ) -> np.ndarray:
        """Return the probability that each word is inside a span.

        `word_ids` indexes into `vocabulary`, and `text_ids` maps each word to its text.
        """
        emissions = self.bias + self.weights[_compute_feature_indices(vocabulary)].sum(
            axis=0, dtype=np.float64
        )
        return forward_backward(emissions[word_ids], text_ids, self.cohesion).marginals


def _compute_feature_indices(words: pa.Array) -> np.ndarray:
    return hash_word_features(words) & (NUM_FEATURE_BUCKETS - 1)


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-4,
    history_size: int = 6,
) -> np.ndarray:
    """Minimise a strictly convex objective with limited-memory BFGS, starting from `params`.

    `objective` returns the loss and its gradient. Iteration stops once a step's relative
    improvement is at most `tolerance`.
    """
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=history_size)
    while gradient.any():
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction -= alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction *= step @ grad_delta / (grad_delta @ grad_delta)
        else:
            direction /= np.linalg.norm(gradient)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step

        while (
            not (trial := objective(params + direction))[0]
            <= loss + 1e-4 * gradient @ direction
        ):
            direction /= 2
        history.append((direction, trial[1] - gradient))
        params, improvement, (loss, gradient) = (
            params + direction,
            loss - trial[0],
            trial,
        )
        if improvement <= tolerance * abs(loss):
            break
    return params
