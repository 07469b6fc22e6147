"""Compute each book's main latent theme: the leading singular value and vector of its sentence-term matrix A.

Each shard computes a local theme with the Lanczos method. A typical book fits in one shard, so that result is final.
The shards of a hot book are random samples of it, so the sum of their themes is a good initial estimate, which is
refined in a few iterations of the locally optimal conjugate gradient method (Knyazev, 2001).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelftalk.operators.grouped import Rows
from shelftalk.operators.tfidf import Corpus
from shelftalk.summaries.books import for_all_books
from shelftalk.summaries.matrix import SentenceMatrix, divide_or_zero
from shelftalk.summaries.passes import StepResult, IterationSums, run_iterations

# Both methods stop when the angle between the estimate and its product with the Gram matrix is below the tolerance.
# The error in the strength (the singular value) is then roughly the tolerance squared.
_SHARD_TOLERANCE = 1e-7
_BOOK_TOLERANCE = 3e-4

_LANCZOS_STEPS = 24
# Unconverged estimates are never returned. This limit only makes non-convergence raise instead of looping forever.
MAX_ATTEMPTS = 1000


def compute_main_theme(corpus: Corpus) -> DataFrame:
    """Return each sentence with its ``weight`` in the book's main theme and that theme's ``strength``.

    The weights are non-negative and have unit L2 norm per book.
    """
    return for_all_books(
        corpus, lambda books: run_iterations(books, _LeadingThemeSolver())
    )


class _LeadingThemeSolver:
    """Iterative solver that aggregates three term vectors (estimate, residual, last update), then A^T A times each."""

    n_sums = 6
    unit_rows = False
    schema = "review_id bigint, pos int, asin string, weight double, strength double"

    def step(
        self, matrix: SentenceMatrix, book_size: int, sums: IterationSums | None
    ) -> StepResult:
        if sums is None:
            local_vectors = np.outer(
                [1, 0, 0], matrix.weighted_sum(leading_singular_vector(matrix))
            )
            return StepResult(
                _compute_partial_sums(matrix, local_vectors, 1),
                0,
                is_last=matrix.n_rows == book_size,
            )
        if sums.notes == MAX_ATTEMPTS:
            raise RuntimeError(
                f"The main theme of a book did not settle within {MAX_ATTEMPTS} passes."
            )
        # The initial sums hold each shard's product with its local theme, so the book-level products are still needed.
        vectors, is_last = (
            _rayleigh_ritz_step(sums) if sums.notes else (sums.values[:3], False)
        )
        return StepResult(
            _compute_partial_sums(matrix, vectors, sums.n_holders),
            sums.notes + 1,
            is_last,
        )

    def report(
        self,
        sentences: pa.Table,
        matrix: SentenceMatrix,
        book_size: int,
        sums: IterationSums,
    ) -> Iterator[Rows]:
        x_norm, ax_norm = np.sqrt(sums.products[0, [0, 3]])
        weight = (
            matrix.dot(sums.values[0]) / ax_norm
            if ax_norm
            else np.full(matrix.n_rows, book_size**-0.5)
        )
        strength = np.full(matrix.n_rows, divide_or_zero(ax_norm, x_norm))
        yield sentences.append_column("weight", pa.array(weight)).append_column(
            "strength", pa.array(strength)
        )


def leading_singular_vector(matrix: SentenceMatrix) -> np.ndarray:
    """Return the leading left singular vector. The matrix is non-negative, so taking absolute values is safe."""
    weight = np.full(matrix.n_rows, matrix.n_rows**-0.5)
    for _ in range(MAX_ATTEMPTS):
        weight, converged = _lanczos(matrix, weight)
        if converged:
            return np.abs(weight)
    raise RuntimeError(
        f"The main theme of a book did not settle within {MAX_ATTEMPTS} restarts."
    )


def _lanczos(
    matrix: SentenceMatrix, initial_vector: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Run one Lanczos cycle and return the estimated leading left singular vector and whether it converged."""
    basis = np.zeros((_LANCZOS_STEPS + 1, matrix.n_rows))
    projected = np.zeros((_LANCZOS_STEPS, _LANCZOS_STEPS))
    basis[0] = initial_vector
    for size in range(1, _LANCZOS_STEPS + 1):
        product = matrix.dot(matrix.weighted_sum(basis[size - 1]))
        projected[size - 1, :size] = basis[:size] @ product
        product -= projected[size - 1, :size] @ basis[:size]
        product -= basis[:size] @ product @ basis[:size]
        residual_norm = np.linalg.norm(product)
        if residual_norm <= _SHARD_TOLERANCE * projected[0, 0]:
            break
        basis[size] = product / residual_norm
    eigvals, eigvecs = np.linalg.eigh(projected[:size, :size])
    return (
        eigvecs[:, -1] @ basis[:size],
        residual_norm * abs(eigvecs[-1, -1]) <= _SHARD_TOLERANCE * eigvals[-1],
    )


def _compute_partial_sums(
    matrix: SentenceMatrix, vectors: np.ndarray, shards_per_term: np.ndarray | int
) -> np.ndarray:
    """Return a shard's contribution to each vector x (split evenly among shards with the term) and to A^T A x."""
    return np.vstack(
        [
            vectors / shards_per_term,
            *(matrix.weighted_sum(matrix.dot(vector)) for vector in vectors),
        ]
    )


def _rayleigh_ritz_step(sums: IterationSums) -> tuple[np.ndarray, bool]:
    """Maximize the Rayleigh quotient over the three vectors' span; return the new vectors and a convergence flag."""
    gram = sums.products[:3, :3]
    projected = sums.products[:3, 3:]
    scale = np.diag(divide_or_zero(1.0, np.sqrt(gram.diagonal())))
    # Drop directions in which the vectors differ only by rounding error.
    gram_eigvals, gram_eigvecs = np.linalg.eigh(scale @ gram @ scale)
    orthonormal = scale @ divide_or_zero(
        gram_eigvecs, np.sqrt(np.where(gram_eigvals > 1e-10, gram_eigvals, 0))
    )
    eigvals, eigvecs = np.linalg.eigh(orthonormal.T @ projected @ orthonormal)
    coefficients = orthonormal @ eigvecs[:, -1]
    residual = np.concatenate([-eigvals[-1] * coefficients, coefficients])
    converged = bool(
        residual @ sums.products @ residual <= (_BOOK_TOLERANCE * eigvals[-1]) ** 2
    )
    estimate = coefficients @ sums.values[:3]
    update = coefficients[1:] @ sums.values[1:3]
    return (
        np.array(
            [
                np.abs(estimate) if converged else estimate,
                residual @ sums.values,
                update,
            ]
        ),
        converged,
    )
