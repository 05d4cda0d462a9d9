"""Leading eigenpairs of a symmetric matrix that is only known by its products.

Block Jacobi-Davidson: Rayleigh-Ritz picks the best pairs in a subspace, a few steps of
MINRES solve the projected correction equation of each pair that is not yet exact, and
the corrections widen the subspace. All corrections share each product, since a product
may be a pass over a large table.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]

#: Pairs followed beyond those asked for, so that close ones do not change places.
_SPARE = 8
_INNER = 3
_ROUNDS = 200
_EPS = np.finfo(float).eps


def _corrections(
    product: Product, values: np.ndarray, pairs: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Solves (I - XX')(A - value)(I - XX') t = -residual for each column by MINRES."""

    def outside(x: np.ndarray) -> np.ndarray:
        return x - pairs @ (pairs.T @ x)

    def norm(x: np.ndarray) -> np.ndarray:
        return np.maximum(np.linalg.norm(x, axis=0), np.finfo(float).tiny)

    now = -outside(residuals)
    beta = norm(now)
    first, left = beta, beta.copy()
    now = now / beta
    before, solution = np.zeros_like(now), np.zeros_like(now)
    step, step_before = np.zeros_like(now), np.zeros_like(now)
    beta = np.zeros_like(beta)
    cos, cos_before = np.ones_like(beta), np.ones_like(beta)
    sin, sin_before = np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(_INNER):
        after = outside(product(now) - values * now)
        alpha = (now * after).sum(axis=0)
        after -= alpha * now + beta * before
        beta_after = norm(after)
        delta = cos * alpha - cos_before * sin * beta
        length = np.hypot(delta, beta_after)
        upper = sin * alpha + cos_before * cos * beta
        step, step_before = (now - upper * step - sin_before * beta * step_before) / length, step
        cos, cos_before = delta / length, cos
        sin, sin_before = beta_after / length, sin
        solution += cos * left * step
        left = -sin * left
        before, now, beta = now, after / beta_after, beta_after
        if (np.abs(left) <= 0.01 * first).all():
            break
    return outside(solution)


def _added(basis: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Unit vectors that widen an orthonormal ``basis`` by what is ``new``."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-8 * max(sizes.max(initial=0), 1e-8)]
    return new[:, : len(basis) - basis.shape[1]]


def leading_eigenpairs(product: Product, size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix of ``size`` rows by some columns. Pairs are locked once
    their residual is down to rounding; the search ends when all are, or raises an error
    if that takes too many rounds. There are ``size`` pairs at most.
    """
    k = min(k, size)
    follow = min(k + _SPARE, size)
    most = min(max(4 * follow, 64), size)
    random = np.random.Generator(np.random.PCG64(12))
    basis = np.linalg.qr(random.standard_normal((size, follow)))[0]
    image = product(basis)
    for _ in range(_ROUNDS):
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        pairs = basis @ turn[:, :follow]
        residuals = image @ turn[:, :follow] - pairs * values[:follow]
        exact = np.linalg.norm(residuals, axis=0) <= 16 * _EPS * np.sqrt(size) * abs(values[0])
        if exact[:k].all():
            return values[:k], pairs[:, :k]
        if basis.shape[1] == size:
            # The subspace is the whole space: only rounding in its products is left.
            basis = np.linalg.qr(basis @ turn)[0]
            image = product(basis)
            continue
        if most < size and basis.shape[1] + (~exact).sum() > most:
            basis, image = basis @ turn[:, : 2 * follow], image @ turn[:, : 2 * follow]
        new = _corrections(product, values[:follow][~exact], pairs, residuals[:, ~exact])
        new = _added(basis, new)
        if not new.shape[1]:
            new = _added(basis, random.standard_normal((size, 1)))
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    raise ArithmeticError("eigenpairs did not become exact")
