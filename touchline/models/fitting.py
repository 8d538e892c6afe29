"""Optimisers: distributed L-BFGS for any number of parameters, and in-memory non-negative least squares for a few."""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.folders import materialize

_LBFGS_HISTORY_SIZE = 30
_MAX_STEP_SIZE = 2.0
_LOSS_TOLERANCE = 1e-12
# Search direction basis: past steps, then past gradient differences and the current gradient divided by the curvature.
_BASIS_VECTORS_SQL = "steps || transform(turns || array(slope), turn -> turn / bend)"


class ConvergenceError(ArithmeticError):
    """Raised when a fit reaches its iteration limit without converging."""


def array_literal(values: np.ndarray) -> str:
    """Render a short vector as a single SQL constant, so that plans differing only in its values reuse generated code."""
    return f"from_json('{json.dumps(values.tolist())}', 'array<double>')"


def minimise(
    initial_params: DataFrame,
    compute_derivatives: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_passes: int = 500,
) -> DataFrame:
    """Minimise a smooth loss plus ``penalty * value^2`` per parameter, returning each ``name`` and fitted ``value``.

    Uses vector-free L-BFGS (Chen, Wang and Zhou, 2014). Each parameter's row stores its own step history, and only a
    bounded number of inner products is collected to the driver. Backtracks when a step increases the loss.

    Args:
        initial_params: Each parameter's ``name``, initial ``value`` and L2 ``penalty``.
        compute_derivatives: Maps names and values to rows with a parameter ``name`` and additive terms of the ``loss``,
            gradient (``slope``) and Hessian diagonal (``bend``). The Hessian diagonal only scales the steps.
        tolerance: The fit converges once ``sqrt(sum(slope^2 / bend))`` is below this. For a log-likelihood, that is
            the remaining parameter change in standard errors.
        max_passes: Maximum number of passes before raising ``ConvergenceError``.
    """
    empty_history = (
        f"CAST(array() AS array<double>) AS {name}" for name in ("steps", "turns")
    )
    state = initial_params.selectExpr(
        "name", "value", "penalty", "0D AS slope", "1D AS bend", *empty_history
    )
    basis_coeffs, best_loss = np.zeros(1), np.inf
    for iteration in range(max_passes):
        terms_sql = f"zip_with({_BASIS_VECTORS_SQL}, {array_literal(basis_coeffs)}, (direction, share) -> direction * share)"
        step_sql = f"aggregate({terms_sql}, 0D, (total, term) -> total + term)"
        trial = state.selectExpr(
            "*",
            f"least(greatest({step_sql}, -{_MAX_STEP_SIZE}D), {_MAX_STEP_SIZE}D) AS step",
        )
        trial = materialize(
            _evaluate_step(
                trial, compute_derivatives, _LBFGS_HISTORY_SIZE if iteration else 0
            )
        )
        products = _inner_products(
            trial, f"{_BASIS_VECTORS_SQL} || array(loss)", "turns || array(slope, 1D)"
        )
        loss = products[-1, -1]
        gradient_norm = np.sqrt(products[-2, -2])
        if not loss <= best_loss + _LOSS_TOLERANCE * abs(best_loss):
            basis_coeffs /= 3
        elif gradient_norm < tolerance:
            return trial.select("name", "value")
        else:
            state = trial
            best_loss = loss
            basis_coeffs = _lbfgs_direction(products[:-1, :-1])
    raise ConvergenceError(f"The fit did not converge in {max_passes} passes.")


def _evaluate_step(
    trial: DataFrame,
    compute_derivatives: Callable[[DataFrame], DataFrame],
    history_size: int,
) -> DataFrame:
    """Apply ``step`` and re-evaluate, prepending the step to ``steps`` and the gradient difference to ``turns``."""
    trial = trial.selectExpr(
        "name",
        "value + step AS value",
        "penalty",
        "slope AS last",
        "step",
        "steps",
        "turns",
    )
    sums = (F.sum(name).alias(name) for name in ("loss", "slope", "bend"))
    gradient_sql = "coalesce(slope, 0) + 2 * penalty * value"
    return trial.join(
        compute_derivatives(trial.select("name", "value")).groupBy("name").agg(*sums),
        "name",
        "left",
    ).selectExpr(
        "name",
        "value",
        "penalty",
        "coalesce(loss, 0) + penalty * value * value AS loss",
        f"{gradient_sql} AS slope",
        "coalesce(bend, 0) + 2 * penalty AS bend",
        f"slice(array_prepend(steps, step), 1, {history_size}) AS steps",
        f"slice(array_prepend(turns, {gradient_sql} - last), 1, {history_size}) AS turns",
    )


def _inner_products(df: DataFrame, left_sql: str, right_sql: str) -> np.ndarray:
    """Sum the outer product of two array expressions over all rows."""
    left_exploded = df.selectExpr(
        f"posexplode({left_sql}) AS (i, a)", f"{right_sql} AS other"
    )
    pairs = left_exploded.selectExpr("i", "a", "posexplode(other) AS (j, b)")
    sums = np.array(
        pairs.groupBy("i", "j").agg(F.expr("sum(a * b)")).collect()
    ).reshape(-1, 3)
    indices = sums[:, :2].astype(int)
    products = np.zeros(indices.max(axis=0, initial=1) + 1)
    products[tuple(indices.T)] = sums[:, 2]
    return products


def _lbfgs_direction(products: np.ndarray) -> np.ndarray:
    """Compute the basis coefficients of the next search direction with the L-BFGS two-loop recursion.

    Follows the standard notation: ``s`` for past steps and ``y`` for gradient differences. The last ``y`` coefficient
    applies to the current gradient.
    """
    history_size = products.shape[1] - 1
    s_products = products[:history_size]
    y_products = products[history_size:]
    valid_indices = [i for i in range(history_size) if s_products[i, i] > 0]
    s_coeffs = np.zeros(history_size)
    y_coeffs = np.eye(history_size + 1)[-1]
    for i in valid_indices:
        y_coeffs[i] = -s_products[i] @ y_coeffs / s_products[i, i]
    alphas = -y_coeffs
    if valid_indices:
        y_coeffs *= (
            s_products[valid_indices[0], valid_indices[0]]
            / y_products[valid_indices[0], valid_indices[0]]
        )
    for i in reversed(valid_indices):
        y_dot_direction = y_products[i] @ y_coeffs + s_products[:, i] @ s_coeffs
        s_coeffs[i] = alphas[i] - y_dot_direction / s_products[i, i]
    return -np.concatenate([s_coeffs, y_coeffs])


def nonnegative_least_squares(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares from X'X and X'y with the Lawson-Hanson active set method."""
    weights = np.zeros(len(xty))
    tolerance = 1e-12 * np.abs(xty).max()
    for _ in range(100 * len(xty)):
        passive_set = weights > 0
        negative_gradient = np.where(passive_set, 0, xty - xtx @ weights)
        if negative_gradient.max() <= tolerance:
            return weights
        passive_set[negative_gradient.argmax()] = True
        while True:
            candidate = np.zeros(len(xty))
            candidate[passive_set] = np.linalg.solve(
                xtx[np.ix_(passive_set, passive_set)], xty[passive_set]
            )
            if not len(infeasible := np.flatnonzero(candidate < 0)):
                break
            step_limits = weights[infeasible] / (
                weights[infeasible] - candidate[infeasible]
            )
            weights += step_limits.min() * (candidate - weights)
            passive_set[infeasible[step_limits.argmin()]] = False
        weights = candidate
    raise ConvergenceError("The least-squares fit goes round in circles.")
