"""A small neural network that predicts a masked token from its left and right context.

The context embeddings feed one tanh layer. The output is a two-level hierarchical softmax, first
over token blocks and then within the target's block. It is exactly normalized and much cheaper
than a full softmax.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Logits up to this magnitude can be exponentiated in float32 without subtracting the maximum.
_SAFE_LOGIT = 80


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions; ``reach`` is the number of context tokens on each side of the target."""

    blocks: int = 64
    block_size: int = 128
    reach: int = 2
    embedding: int = 16
    hidden: int = 32

    @property
    def tokens(self) -> int:
        return self.blocks * self.block_size

    @property
    def layers(self) -> dict[str, tuple[int, ...]]:
        # The last embedding pads text boundaries. The last weight of an output row is its bias.
        return {
            "embeddings": (self.tokens + 1, self.embedding),
            "mixing": (2 * self.reach * self.embedding, self.hidden),
            "blocks": (self.blocks, self.hidden + 1),
            "tokens": (self.blocks, self.block_size, self.hidden + 1),
        }


class WindowNetwork:
    """A masked-token model whose layers are views into one flat ``parameters`` vector."""

    def __init__(self, config: NetworkConfig, parameters: np.ndarray | None = None):
        end_offsets = np.cumsum([math.prod(shape) for shape in config.layers.values()])
        self.shape = config
        self.parameters = (
            np.zeros(end_offsets[-1], np.float32) if parameters is None else parameters
        )
        flat_layers = zip(
            config.layers.items(), np.split(self.parameters, end_offsets[:-1])
        )
        self.layers = {
            name: weights.reshape(shape) for (name, shape), weights in flat_layers
        }

    @classmethod
    def from_counts(
        cls, config: NetworkConfig, counts: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """Create a network whose initial predictions are the smoothed token frequencies."""
        network = cls(config)
        rng = np.random.default_rng(seed)
        layers = network.layers
        smoothed = counts.reshape(config.blocks, config.block_size) + 0.01
        layers["embeddings"][:] = rng.normal(0, 0.3, layers["embeddings"].shape)
        layers["mixing"][:] = rng.normal(
            0, len(layers["mixing"]) ** -0.5, layers["mixing"].shape
        )
        layers["blocks"][..., -1] = np.log(smoothed.sum(axis=1) / smoothed.sum())
        layers["tokens"][..., -1] = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        )
        return network

    def log_probabilities(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        gradient: "WindowNetwork | None" = None,
    ) -> np.ndarray:
        """Return the log-probability of each target.

        If ``gradient`` is given, the gradient of their sum is accumulated into it.
        """
        layers = self.layers
        order = np.argsort(targets)
        contexts = contexts[order]
        block_ids, token_offsets = np.divmod(targets[order], self.shape.block_size)
        inputs = layers["embeddings"].take(contexts, axis=0).reshape(len(targets), -1)
        activations = inputs @ layers["mixing"]
        hidden = np.ones((len(targets), self.shape.hidden + 1), inputs.dtype)
        hidden[:, :-1] = np.tanh(activations, out=activations)
        log_probs = np.zeros(len(targets))
        hidden_grad = np.zeros_like(hidden) if gradient else None
        ones = np.ones(
            max(self.shape.blocks, self.shape.block_size, hidden.shape[1]), inputs.dtype
        )

        def accumulate_log_softmax(
            layer: str, layer_index, rows: slice, labels: np.ndarray
        ) -> None:
            weights = layers[layer][layer_index]
            label_indices = (labels, np.arange(len(labels)))
            scores = weights @ hidden[rows].T
            if (np.abs(weights) @ ones[: hidden.shape[1]]).max() > _SAFE_LOGIT:
                scores -= scores.max(axis=0)
            logits = scores[label_indices]
            sum_exp = ones[: len(weights)] @ np.exp(scores, out=scores)
            log_probs[rows] += logits - np.log(sum_exp)
            if gradient:
                scores *= -1 / sum_exp
                scores[label_indices] += 1
                gradient.layers[layer][layer_index] += scores @ hidden[rows]
                hidden_grad[rows] += scores.T @ weights

        accumulate_log_softmax("blocks", slice(None), slice(None), block_ids)
        bounds = np.searchsorted(block_ids, np.arange(self.shape.blocks + 1)).tolist()
        for block_id, (start, end) in enumerate(pairwise(bounds)):
            if start < end:
                accumulate_log_softmax(
                    "tokens", block_id, slice(start, end), token_offsets[start:end]
                )
        if gradient:
            self._pass_back(
                hidden_grad[:, :-1] * (1 - activations**2), inputs, contexts, gradient
            )
        result = np.empty_like(log_probs)
        result[order] = log_probs
        return result

    def _pass_back(
        self, preactivation_grad, inputs, contexts, gradient: "WindowNetwork"
    ) -> None:
        gradient.layers["mixing"] += inputs.T @ preactivation_grad
        flat_indices = contexts[..., None] * self.shape.embedding + np.arange(
            self.shape.embedding
        )
        input_grad = preactivation_grad @ self.layers["mixing"].T
        np.add.at(
            gradient.layers["embeddings"].reshape(-1),
            flat_indices.ravel(),
            input_grad.ravel(),
        )


class Adagrad:
    """Gradient ascent on a copy of a network, with a per-parameter adaptive learning rate."""

    def __init__(self, network: WindowNetwork, learning_rate: float):
        self.network = WindowNetwork(network.shape, network.parameters.copy())
        self.rate = learning_rate
        self._gradient = WindowNetwork(network.shape)
        self._squares = np.ones_like(network.parameters)

    def step(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        grad = self._gradient.parameters
        grad.fill(0)
        self.network.log_probabilities(contexts, targets, self._gradient)
        self._squares += grad * grad
        grad /= np.sqrt(self._squares)
        self.network.parameters += self.rate * grad
