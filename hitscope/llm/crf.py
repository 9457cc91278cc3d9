"""A binary linear-chain conditional random field (CRF) over hashed word features.

The score of a tag sequence is the sum of the feature weights of its tagged words, plus a transition weight for each
adjacent tagged pair. With two tags this is fully general: the other three transitions are absorbed into the bias.
"""

from dataclasses import dataclass

import numpy as np

from hitscope.llm.arrays import mix64
from hitscope.llm.words import Words

FEATURE_BITS = 20
PREFIX_SIZES = range(4, 9)
# Number of leading feature types that describe the word itself rather than its neighbours.
FEATURES_PER_WORD = 1 + len(PREFIX_SIZES)
_LOGIT_LIMIT = 40


@dataclass(frozen=True)
class Chains:
    """Featurised word sequences: a row of weight indexes per feature type and a mask of words with a left neighbour."""

    features: np.ndarray
    linked: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Chains":
        """Build hashed features from each word, its prefixes and its two neighbours."""
        hashes = words.hashes()
        linked = np.ones(len(hashes) + 1, bool)
        linked[words.bounds] = False
        neighbours = np.roll(hashes, 1) * linked[:-1], np.roll(hashes, -1) * linked[1:]
        hash_rows = [hashes, *words.prefixes(PREFIX_SIZES), *neighbours]
        seeds = mix64(np.arange(1, len(hash_rows) + 1))
        features = [
            (mix64(row + seed) >> np.uint64(64 - FEATURE_BITS))
            for row, seed in zip(hash_rows, seeds)
        ]
        return cls(np.array(features, np.int32), linked[:-1])


@dataclass
class Crf:
    """CRF parameters: feature weights, a bias per tagged word and a transition weight per adjacent tagged pair."""

    weights: np.ndarray
    bias: float
    transition: float

    def marginals(self, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability that each word is tagged, and that both it and its left neighbour are tagged."""
        logits = (
            sum(self.weights.take(indexes) for indexes in chains.features).astype(float)
            + self.bias
        )
        return forward_backward(logits, self.transition, chains.linked)


def fit_crf(
    batches: list[tuple[Chains, np.ndarray]],
    steps: int = 300,
    lr: float = 0.5,
    l2_reg: float = 0.01,
) -> Crf:
    """Maximise the L2-regularised likelihood of the given tags with Adagrad, cycling through the batches."""
    num_tagged = sum(tags.sum() for _, tags in batches)
    num_words = sum(len(tags) for _, tags in batches)
    model = Crf(np.zeros(2**FEATURE_BITS, np.float32), -_LOGIT_LIMIT, 0.0)
    if not num_tagged:
        return model
    model.bias = np.log(num_tagged / (num_words - num_tagged + 1))
    grad_sq_sum = np.ones(2**FEATURE_BITS)
    shared_sq_sum = np.ones(2)
    active_by_batch = [
        np.flatnonzero(np.bincount(chains.features.ravel())).astype(np.int32)
        for chains, _ in batches
    ]
    for step in range(steps):
        (chains, tags), active = (
            batches[step % len(batches)],
            active_by_batch[step % len(batches)],
        )
        unary_probs, pair_probs = model.marginals(chains)
        error = unary_probs - tags
        grad = np.bincount(
            chains.features.ravel(), np.tile(error, len(chains.features))
        )[active]
        grad = grad + l2_reg * model.weights[active]
        grad_sq_sum[active] += grad**2
        model.weights[active] -= lr * grad / np.sqrt(grad_sq_sum[active])
        shared_grad = np.array(
            [
                error.sum(),
                pair_probs.sum() - (tags & np.roll(tags, 1) & chains.linked).sum(),
            ]
        )
        shared_sq_sum += shared_grad**2
        model.bias, model.transition = (
            model.bias,
            model.transition,
        ) - lr * shared_grad / np.sqrt(shared_sq_sum)
    return model


def forward_backward(
    logits: np.ndarray, transition: float, linked: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute exact unary and pairwise (word and left neighbour) marginals for chains of any length.

    With two tags, each message is a scalar: the odds of the tag. A new chain starts wherever ``linked`` is false.
    """
    odds = np.exp(np.clip(logits, -_LOGIT_LIMIT, _LOGIT_LIMIT))
    edge_potential = np.where(linked, np.exp(transition), 1.0)
    ones = np.ones(len(odds))
    forward = _solve_recurrence(odds * edge_potential, odds, ones, ones)
    backward = _solve_recurrence(
        (odds * np.roll(edge_potential, -1))[::-1], odds[::-1], ones, ones
    )[::-1]
    posterior_odds = forward * backward / odds
    unary_probs = posterior_odds / (1 + posterior_odds)
    left_odds = np.roll(forward, 1) * edge_potential * linked
    return unary_probs, unary_probs * left_odds / (1 + left_odds)


def _solve_recurrence(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Compute x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + d[t]) for all t, with an initial value of 0.

    Two steps compose into one of the same form, so recursive halving avoids a loop over the elements.
    """
    if len(a) <= 1:
        return b / d
    a0, b0, c0, d0 = (coeff[:-1:2] for coeff in (a, b, c, d))
    a1, b1, c1, d1 = (coeff[1::2] for coeff in (a, b, c, d))
    composed = (
        a1 * a0 + b1 * c0,
        a1 * b0 + b1 * d0,
        c1 * a0 + d1 * c0,
        c1 * b0 + d1 * d0,
    )
    scale = 1 / (composed[1] + composed[3])
    values = np.zeros(len(a) + 1)
    values[2::2] = _solve_recurrence(*(coeff * scale for coeff in composed))
    previous = values[:-1:2]
    values[1::2] = (a[::2] * previous + b[::2]) / (c[::2] * previous + d[::2])
    return values[1:]
