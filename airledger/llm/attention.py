"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages, and only the bag has a label. A hidden layer encodes every passage,
gated attention weights the passages of a bag, and a logistic unit scores their weighted mean. Bags are
given as offsets: bag ``b`` spans rows ``offsets[b]:offsets[b + 1]`` and must not be empty.
"""

from typing import NamedTuple

import numpy as np

from airledger.llm.ragged import lengths_to_offsets, concat_ranges

_HIDDEN_DIM = 32
_GATE_DIM = 16
_BAGS_PER_STEP = 32
_PASSAGES_PER_STEP = 1024
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _repeat_per_passage(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.repeat(values, np.diff(offsets), axis=0)


class PoolingOutput(NamedTuple):
    """Forward pass outputs: activations and ``attention`` per passage, ``pooled`` and ``scores`` per bag."""

    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class Network(NamedTuple):
    """Model weights, or their gradients with the same shapes."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, n_features: int, rng: np.random.Generator) -> "Network":
        """Initialize random weights, with a zeroed output layer so that every score starts at 0.5."""
        return cls(
            rng.normal(0, 0.3, (n_features, _HIDDEN_DIM)),
            np.zeros(_HIDDEN_DIM),
            rng.normal(0, _HIDDEN_DIM**-0.5, (_HIDDEN_DIM, _GATE_DIM)),
            rng.normal(0, _HIDDEN_DIM**-0.5, (_HIDDEN_DIM, _GATE_DIM)),
            rng.normal(0, _GATE_DIM**-0.5, _GATE_DIM),
            np.zeros(_HIDDEN_DIM),
            np.zeros(1),
        )

    def encode(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(features @ self.encoder + self.encoder_bias)

    def pool(self, hidden: np.ndarray, offsets: np.ndarray) -> PoolingOutput:
        content = np.tanh(hidden @ self.content)
        gate = _sigmoid(hidden @ self.gate)
        relevance = (content * gate) @ self.relevance
        weights = np.exp(
            relevance
            - _repeat_per_passage(np.maximum.reduceat(relevance, offsets[:-1]), offsets)
        )
        attention = weights / _repeat_per_passage(
            np.add.reduceat(weights, offsets[:-1]), offsets
        )
        pooled = np.add.reduceat(attention[:, None] * hidden, offsets[:-1])
        return PoolingOutput(
            content,
            gate,
            attention,
            pooled,
            _sigmoid(pooled @ self.output + self.output_bias),
        )

    def gradient(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> "Network":
        """Compute the gradient of the mean cross-entropy loss over the bags."""
        hidden = self.encode(features)
        content, gate, attention, pooled, scores = self.pool(hidden, offsets)
        d_logit = (scores - labels) / len(labels)
        d_pooled = _repeat_per_passage(np.outer(d_logit, self.output), offsets)
        d_relevance = attention * (
            (hidden - _repeat_per_passage(pooled, offsets)) * d_pooled
        ).sum(axis=1)
        d_gated = np.outer(d_relevance, self.relevance)
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_hidden = (
            attention[:, None] * d_pooled
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_encoder = d_hidden * (1 - hidden**2)
        return Network(
            features.T @ d_encoder,
            d_encoder.sum(axis=0),
            hidden.T @ d_content,
            hidden.T @ d_gate,
            (content * gate).T @ d_relevance,
            pooled.T @ d_logit,
            d_logit.sum(keepdims=True),
        )


def train(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> Network:
    """Train with Adam and linear learning rate decay on random mini-batches, using fewer bags if large."""
    rng = np.random.default_rng(seed)
    network = Network.untrained(features.shape[1], rng)
    if not len(labels):
        return network
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    sizes = np.diff(offsets)
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=_BAGS_PER_STEP)
        batch = batch[
            : np.searchsorted(np.cumsum(sizes[batch]), _PASSAGES_PER_STEP) + 1
        ]
        rows = concat_ranges(offsets[batch], sizes[batch])
        grads = network.gradient(
            features[rows].astype(float),
            lengths_to_offsets(sizes[batch]),
            labels[batch],
        )
        bias_correction = np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        step_size = _LEARNING_RATE * (1 - (step - 1) / steps) * bias_correction
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            grad += _WEIGHT_DECAY * weights
            m += (1 - _MEAN_DECAY) * (grad - m)
            v += (1 - _SQUARE_DECAY) * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network
