"""Multiple-instance classifier for bags of passages, trained on bag-level labels.

Implements the gated attention pooling of Ilse et al., "Attention-based Deep Multiple Instance Learning"
(2018). Each passage ``x`` is encoded as ``h = tanh(x E)``. Its attention weight is the softmax, within
its bag, of ``(tanh(h V) * sigmoid(h U)) w``. A logistic layer scores the weighted sum of the encodings.
"""

from typing import NamedTuple

import numpy as np

from hiremill.execution import register_pickle_by_value
from hiremill.llm.passages import Bags

register_pickle_by_value(__name__)

HIDDEN, ATTENTION = 32, 16
STEPS = 500
BAGS_PER_STEP = 128
LEARNING_RATE = 0.02
WEIGHT_DECAY = 3e-4
# Features are proportions, so floor the standard deviation to avoid amplifying those that are
# nearly constant in the training sample.
_MIN_FEATURE_STD = 0.1


class Weights(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields have one row per passage, the rest one row per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


class AttentionModel(NamedTuple):
    """Trained weights, with the mean (``centre``) and standard deviation (``spread``) used to standardize features."""

    centre: np.ndarray
    spread: np.ndarray
    weights: Weights

    def apply(self, bags: Bags) -> Activations:
        return forward(
            self.weights, Bags((bags.features - self.centre) / self.spread, bags.bounds)
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def init_weights(n_features: int, rng: np.random.Generator) -> Weights:
    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)

    attention_layers = (
        init_layer(HIDDEN, ATTENTION),
        init_layer(HIDDEN, ATTENTION),
        init_layer(ATTENTION),
    )
    return Weights(
        init_layer(n_features, HIDDEN),
        np.zeros(HIDDEN),
        *attention_layers,
        init_layer(HIDDEN),
        np.zeros(1)
    )


def forward(weights: Weights, bags: Bags) -> Activations:
    bag_starts = bags.bounds[:-1]
    bag_sizes = np.diff(bags.bounds)
    encoded = np.tanh(bags.features @ weights.encoder + weights.encoder_bias)
    content = np.tanh(encoded @ weights.content)
    gate = _sigmoid(encoded @ weights.gate)
    logits = (content * gate) @ weights.attention
    exp_logits = np.exp(
        logits - np.repeat(np.maximum.reduceat(logits, bag_starts), bag_sizes)
    )
    attention = exp_logits / np.repeat(
        np.add.reduceat(exp_logits, bag_starts), bag_sizes
    )
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
    score = _sigmoid(pooled @ weights.classifier + weights.classifier_bias)
    return Activations(encoded, content, gate, attention, pooled, score)


def compute_gradients(weights: Weights, bags: Bags, labels: np.ndarray) -> Weights:
    """Compute the gradient of the mean bag-level cross-entropy loss with respect to each weight."""
    encoded, content, gate, attention, pooled, score = forward(weights, bags)
    bag_indices = np.repeat(np.arange(len(labels)), np.diff(bags.bounds))
    error = (score - labels) / len(labels)
    weighted_error = error[bag_indices] * attention
    grad_logits = weighted_error * (
        (encoded - pooled[bag_indices]) @ weights.classifier
    )
    grad_gated = np.outer(grad_logits, weights.attention)
    grad_content = grad_gated * gate * (1 - content**2)
    grad_gate = grad_gated * content * gate * (1 - gate)
    grad_encoded = (
        np.outer(weighted_error, weights.classifier)
        + grad_content @ weights.content.T
        + grad_gate @ weights.gate.T
    )
    grad_preactivation = grad_encoded * (1 - encoded**2)
    return Weights(
        encoder=bags.features.T @ grad_preactivation,
        encoder_bias=grad_preactivation.sum(axis=0),
        content=encoded.T @ grad_content,
        gate=encoded.T @ grad_gate,
        attention=(content * gate).T @ grad_logits,
        classifier=pooled.T @ error,
        classifier_bias=error.sum(keepdims=True),
    )


def fit(bags: Bags, labels: np.ndarray, seed: int = 0) -> AttentionModel:
    """Train with Adam on random mini-batches. If the training set is empty, the model scores every bag as 1."""
    rng = np.random.default_rng(seed)
    n_features = bags.features.shape[1]
    weights = init_weights(n_features, rng)
    if not len(labels):
        return AttentionModel(
            np.zeros(n_features),
            np.ones(n_features),
            weights._replace(classifier_bias=np.inf),
        )
    feature_mean = bags.features.mean(axis=0, dtype=float)
    feature_std = np.maximum(bags.features.std(axis=0, dtype=float), _MIN_FEATURE_STD)
    moments = [np.zeros((2, *param.shape)) for param in weights]
    for step in range(1, STEPS + 1):
        batch_indices = rng.choice(
            len(labels), min(BAGS_PER_STEP, len(labels)), replace=False
        )
        features, offsets = bags.take(batch_indices)
        gradients = compute_gradients(
            weights,
            Bags((features - feature_mean) / feature_std, offsets),
            labels[batch_indices],
        )
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, (first_moment, second_moment) in zip(
            weights, gradients, moments
        ):
            grad += WEIGHT_DECAY * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return AttentionModel(feature_mean, feature_std, weights)
