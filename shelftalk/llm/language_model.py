"""A fastText-style language classifier: linear softmax over averaged hashed subword embeddings (Joulin et al., 2017)."""

import re
import zlib
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np

BUCKET_BITS = 16
DIMENSIONS = 16
_MAX_SUBWORD_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Process long texts in chunks that end at word boundaries to keep memory usage bounded.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,65536}\S{0,64}", re.DOTALL)
_MAX_EXCERPT_WORDS = 12

_EPOCHS = 4
_MIN_STEPS = 4000
_LEARNING_RATE = 0.5
_OUTPUT_LEARNING_RATE = 0.002
_HELD_OUT_EVERY = 5
_LOGIT_SCALE_GRID = np.geomspace(0.1, 10, 41)
_HALF_SATURATION_GRID = (0, 3, 10, 30, 100, 300)


class SubwordBag(NamedTuple):
    """The distinct subword hash buckets of a text and their counts."""

    buckets: np.ndarray
    counts: np.ndarray


class TrainingExample(NamedTuple):
    """A labelled text, with a short excerpt that keeps the model from being overconfident on short inputs."""

    lang: str
    whole: SubwordBag
    excerpt: SubwordBag


class LanguageModel(NamedTuple):
    """Model weights and calibration. Logits are scaled by up to ``sharpness``, and by half that at ``half_trust`` subwords."""

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 0.0

    def embed(self, text: str) -> tuple[np.ndarray, int]:
        """Return the mean subword embedding of ``text`` and the subword count, which is 0 if it has no letters."""
        total, n_subwords = np.zeros(DIMENSIONS), 0
        for buckets in hash_subwords(text):
            total += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            n_subwords += len(buckets)
        return total / max(n_subwords, 1), n_subwords

    def probabilities(
        self, mean_embeddings: np.ndarray, n_subwords: np.ndarray
    ) -> np.ndarray:
        """Return calibrated language probabilities for each row of ``mean_embeddings``."""
        length_weight = n_subwords / np.maximum(n_subwords + self.half_trust, 1)
        return _softmax(
            np.einsum("nd,dl->nl", mean_embeddings, self.output)
            * (self.sharpness * length_weight)[:, None]
        )


def hash_subwords(text: str) -> Iterator[np.ndarray]:
    """Yield hash buckets for the character 1- to 4-grams of lowercased alphabetic words, including word boundaries."""
    for chunk in _TEXT_CHUNK_PATTERN.findall(text):
        code_points = np.frombuffer(f" {chunk.lower()} ".encode("utf-32-le"), "<u4")
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        code_points = code_points * is_letter + np.uint32(1)
        hashes = code_points * _HASH_MULTIPLIER
        subword_hashes = [hashes[is_letter]]
        within_word = is_letter[:-1] | is_letter[1:]
        for length in range(2, _MAX_SUBWORD_LENGTH + 1):
            hashes = (
                hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[length - 1 :]
            ) * _HASH_MULTIPLIER
            subword_hashes.append(hashes[within_word])
            within_word = within_word[:-1] & is_letter[length - 1 : -1]
        yield np.concatenate(subword_hashes) >> 32 - BUCKET_BITS


def build_subword_bag(text: str) -> SubwordBag:
    """Count the hashed subwords of the full text. The result has at most one entry per bucket, regardless of length."""
    counts = np.zeros(2**BUCKET_BITS, np.int64)
    for buckets in hash_subwords(text):
        np.add.at(counts, buckets, 1)
    buckets = np.flatnonzero(counts > 0)
    return SubwordBag(buckets.astype(np.int32), counts[buckets].astype(np.float32))


def sample_excerpt(text: str) -> str:
    """Return a short span of consecutive words, selected deterministically by a hash of the text."""
    words = text.split()
    offset, length = divmod(zlib.crc32(text.encode()), _MAX_EXCERPT_WORDS)
    start = offset % max(1, len(words) - length)
    return " ".join(words[start : start + length + 1])


def fit(examples: Sequence[TrainingExample], seed: int) -> LanguageModel:
    """Train on 80% of each language's examples and calibrate the probabilities on the held-out 20%."""
    languages = sorted(
        {example.lang for example in examples if len(example.whole.buckets)}
    )
    training, held_out = [], []
    for label, lang in enumerate(languages):
        for index, example in enumerate(
            (example for example in examples if example.lang == lang), start=1
        ):
            bags = [
                (bag, label)
                for bag in (example.whole, example.excerpt)
                if len(bag.buckets)
            ]
            (training if index % _HELD_OUT_EVERY else held_out).extend(bags)
    model = LanguageModel(
        languages, *_train_sgd(training, len(languages), np.random.default_rng(seed))
    )
    return _calibrate(model, held_out) if held_out else model


def _train_sgd(
    examples: Sequence[tuple[SubwordBag, int]],
    n_languages: int,
    rng: np.random.Generator,
):
    """Run stochastic gradient descent with batch size 1 and a learning rate that decays linearly to zero.

    Embeddings are initialised to zero, so unseen subwords do not favour any language.
    """
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
    output_weights = rng.normal(
        0, DIMENSIONS**-0.5, (DIMENSIONS, n_languages)
    ).astype(np.float32)
    n_epochs = max(_EPOCHS, _MIN_STEPS // max(1, len(examples)))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(n_epochs)])
    for step, index in enumerate(order.tolist()):
        (buckets, counts), label = examples[index]
        freqs = counts / counts.sum()
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = freqs @ vectors
        error = _softmax(mean_embedding @ output_weights)
        error[label] -= 1
        error *= 1 - step / len(order)
        # Divide by the squared norm of the frequencies so the mean embedding's step size is independent of text length.
        embeddings[buckets] = vectors - np.outer(
            freqs * (_LEARNING_RATE / (freqs @ freqs)), output_weights @ error
        )
        output_weights -= _OUTPUT_LEARNING_RATE * np.outer(mean_embedding, error)
    return embeddings, output_weights


def _calibrate(
    model: LanguageModel, examples: Sequence[tuple[SubwordBag, int]]
) -> LanguageModel:
    """Grid-search the logit scaling by likelihood. Platt-style label smoothing limits overconfidence on small samples."""
    n_subwords = np.array([bag.counts.sum() for bag, _ in examples], np.float64)
    mean_embeddings = (
        np.array([bag.counts @ model.embeddings[bag.buckets] for bag, _ in examples])
        / n_subwords[:, None]
    )
    n_languages = len(model.languages)
    smoothing = 1 / (len(examples) + 2)
    targets = (
        np.eye(n_languages)[[label for _, label in examples]] * (1 - smoothing)
        + smoothing / n_languages
    )
    grid = product(_LOGIT_SCALE_GRID.tolist(), _HALF_SATURATION_GRID)
    candidates = (
        model._replace(sharpness=scale, half_trust=float(half_saturation))
        for scale, half_saturation in grid
    )
    return max(
        candidates,
        key=lambda candidate: (
            targets
            * np.log(candidate.probabilities(mean_embeddings, n_subwords) + 1e-300)
        ).sum(),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
