"""A bidirectional LSTM that labels blocks as main content or boilerplate (after Leonhardt, Anand and Khosla, 2020).

Each block is represented by the sum of its hashed tag path embeddings, the mean of its hashed word embeddings, and two
numeric features. Both directions read the whole page, so each prediction can depend on every other block.
"""

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple
from zlib import crc32

import numpy as np

from shelftalk.llm import lstm
from shelftalk.llm.html_blocks import Block, Element
from shelftalk.llm.html_lessons import LabelledPage

_PATH_TABLE, _WORD_TABLE = (12, 2**14), (4, 2**12)
_N_NUMERIC_FEATURES = 2
_N_HIDDEN = 24
_MAX_CLOSED_ELEMENTS = 5

_EPOCHS = 7
_PAGES_PER_BATCH = 24
_LEARNING_RATE = 0.02
_ADAM_BETAS = (0.9, 0.99)
# Words vary between sites far more than structure does, so a lower learning rate limits the model's reliance on them.
_WORD_LEARNING_RATE_FACTOR = 0.1


class Bags(NamedTuple):
    """One non-empty bag of hashed features per block, flattened into a single array."""

    features: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, hashes: Sequence[Sequence[int]], n_buckets: int) -> "Bags":
        """Build the bags by mapping each block's feature hashes to ``n_buckets`` buckets."""
        features = np.fromiter(chain.from_iterable(hashes), np.int64) % n_buckets
        return cls(features, np.fromiter(map(len, hashes), np.int64))

    def sums(self, embeddings: np.ndarray) -> np.ndarray:
        """Sum the feature embeddings of each block. ``embeddings`` has one column per bucket."""
        return np.add.reduceat(
            embeddings.take(self.features, axis=1),
            np.cumsum(self.sizes) - self.sizes,
            axis=1,
        ).T

    def gradient(self, grad_sums: np.ndarray, n_buckets: int) -> np.ndarray:
        """Backpropagate the gradient with respect to ``sums`` to the embedding table."""
        return np.array(
            [
                np.bincount(self.features, np.repeat(grad, self.sizes), n_buckets)
                for grad in grad_sums.T
            ]
        )


class Pages(NamedTuple):
    """Block feature arrays for a batch of pages."""

    paths: Bags
    words: Bags
    measures: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Sequence[Block]]) -> "Pages":
        """Extract the features of a batch of pages. At least one page must contain a block."""
        blocks = list(chain.from_iterable(pages))
        path_keys = [
            (block.path, min(block.n_ended, _MAX_CLOSED_ELEMENTS)) for block in blocks
        ]
        hashes_by_key = {key: _path_hashes(*key) for key in set(path_keys)}
        paths = Bags.of([hashes_by_key[key] for key in path_keys], _PATH_TABLE[1])
        words = Bags.of(
            [list(map(crc32, block.text.encode().lower().split())) for block in blocks],
            _WORD_TABLE[1],
        )
        numeric_features = np.column_stack(
            [np.log(words.sizes) / 2 - 1, [2 * block.link_share for block in blocks]]
        )
        return cls(
            paths, words, numeric_features, np.fromiter(map(len, pages), np.int64)
        )


class BlockLabeller(NamedTuple):
    """Model weights: two embedding tables, the forward and reverse LSTMs, and the output layer with its bias last."""

    paths: np.ndarray
    words: np.ndarray
    ahead: np.ndarray
    behind: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "BlockLabeller":
        """Initialize random weights. Embeddings start at zero, so features unseen in training have no effect."""
        n_inputs = _PATH_TABLE[0] + _WORD_TABLE[0] + _N_NUMERIC_FEATURES
        lstm_weights = (
            lstm.initial_weights(n_inputs, _N_HIDDEN, rng) for _ in range(2)
        )
        params = (
            np.zeros(_PATH_TABLE),
            np.zeros(_WORD_TABLE),
            *lstm_weights,
            rng.normal(0, 0.2, 2 * _N_HIDDEN + 1),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def probabilities(self, pages: Pages) -> np.ndarray:
        """Predict the probability that each block is main content."""
        return self._forward(pages)[-1]

    def gradient(self, pages: Pages, is_main: np.ndarray) -> "BlockLabeller":
        """Compute the gradient of the mean cross-entropy loss over the blocks by backpropagation through time."""
        inputs, traces, states, probabilities = self._forward(pages)
        grad_logits = (probabilities - is_main) / len(is_main)
        grad_states = np.hsplit(np.outer(grad_logits, self.output[:-1]), 2)
        grad_fwd, grad_inputs_fwd = lstm.backward(
            self.ahead, inputs, traces[0], grad_states[0]
        )
        grad_rev, grad_inputs_rev = lstm.backward(
            self.behind, inputs, traces[1], grad_states[1]
        )
        grad_paths, grad_words, _ = np.hsplit(
            grad_inputs_fwd + grad_inputs_rev,
            np.cumsum([len(self.paths), len(self.words)]),
        )
        return BlockLabeller(
            pages.paths.gradient(grad_paths, self.paths.shape[1]),
            pages.words.gradient(
                grad_words / pages.words.sizes[:, None], self.words.shape[1]
            ),
            grad_fwd,
            grad_rev,
            np.append(grad_logits @ states, grad_logits.sum()),
        )

    def _forward(self, pages: Pages):
        word_means = pages.words.sums(self.words) / pages.words.sizes[:, None]
        inputs = np.hstack(
            [pages.paths.sums(self.paths), word_means, pages.measures]
        ).astype(self.ahead.dtype)
        traces = [
            lstm.forward(self.ahead, inputs, pages.lengths, reverse=False),
            lstm.forward(self.behind, inputs, pages.lengths, reverse=True),
        ]
        states = np.hstack([trace.hidden for trace in traces])
        return (
            inputs,
            traces,
            states,
            lstm.sigmoid(states @ self.output[:-1] + self.output[-1]),
        )


def train(examples: Sequence[LabelledPage], seed: int) -> BlockLabeller:
    """Train a labeller with Adam on mini-batches of whole pages, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    examples = [
        examples[index]
        for index in rng.permutation(len(examples))
        if examples[index].blocks
    ]
    raw_batches = (
        zip(*examples[start : start + _PAGES_PER_BATCH])
        for start in range(0, len(examples), _PAGES_PER_BATCH)
    )
    batches = [
        (Pages.of(pages), np.concatenate(labels)) for pages, labels in raw_batches
    ]

    model = BlockLabeller.untrained(rng)
    lr_factors = BlockLabeller(1.0, _WORD_LEARNING_RATE_FACTOR, 1.0, 1.0, 1.0)
    moments = [np.zeros((2, *param.shape), np.float32) for param in model]
    batch_order = np.concatenate(
        [rng.permutation(len(batches)) for _ in range(_EPOCHS)]
    )
    for step, index in enumerate(batch_order.tolist(), start=1):
        lr = (
            _LEARNING_RATE
            * (1 - step / len(batch_order))
            * (1 - _ADAM_BETAS[1] ** step) ** 0.5
            / (1 - _ADAM_BETAS[0] ** step)
        )
        for param, grad, (exp_avg, exp_avg_sq), lr_factor in zip(
            model, model.gradient(*batches[index]), moments, lr_factors
        ):
            grad = grad.astype(np.float32)
            exp_avg += (1 - _ADAM_BETAS[0]) * (grad - exp_avg)
            exp_avg_sq += (1 - _ADAM_BETAS[1]) * (grad**2 - exp_avg_sq)
            param -= lr * lr_factor * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return model


def _path_hashes(path: tuple[Element, ...], n_closed: int) -> list[int]:
    """Hash the path's tags and attribute words, its innermost tag, and the number of elements closed before it."""
    features = {f"<{element.name}" for element in path} | {
        word for element in path for word in element.words
    }
    features |= {f">{path[-1].name if path else ''}", f"/{n_closed}"}
    return sorted(crc32(feature.encode()) for feature in features)
