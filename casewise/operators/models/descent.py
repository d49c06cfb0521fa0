"""The step from one set of logistic coefficients to the next, given the sums of a Spark pass.

The method is orthant-wise L-BFGS (Andrew and Gao, 2007), scaled by the curvature that each pass
measures anyway. That scaling lets rare and common diseases converge together, in tens of passes.

Coefficients are a matrix with a column per class, a row per feature, and a last row of intercepts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

HISTORY_SIZE = 8

# Armijo condition: a step must achieve this fraction of its expected decrease, or the line search
# backtracks to a third of the step.
SUFFICIENT_DECREASE = 1e-4
MAX_BACKTRACKS = 20

# Curvature is unreliable far from the minimum, so steps are damped to keep the score change from
# any single coefficient to roughly this limit.
MAX_SCORE_CHANGE = 1.6


@dataclass(frozen=True)
class Loss:
    """The mean log loss and its gradient, and the means of ``h * x`` and ``h * x^2``.

    ``x`` is a feature's value, and ``h`` is ``p * (1 - p)`` for a class's probability ``p``.
    """

    value: float
    gradient: np.ndarray
    coupling: np.ndarray
    curvature: np.ndarray


def minimise_objective(
    loss_fn: Callable[[np.ndarray], Loss],
    initial_coefs: np.ndarray,
    l1: np.ndarray,
    l2: np.ndarray,
    feature_scales: np.ndarray,
    tolerance: float,
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield the coefficients and their objective at the start and after each step, ever lower.

    The objective is the loss plus ``sum(l1 * |c| + l2 / 2 * c^2)``. ``magnitudes`` holds a typical
    value of each feature, and 0 for those to leave unused. The descent ends when the decrease still
    to be expected is below ``tolerance`` times the objective.
    """

    def evaluate_objective(coefs: np.ndarray) -> tuple[Loss, float, np.ndarray]:
        loss = loss_fn(coefs)
        penalty = (l1 * np.abs(coefs) + l2 / 2 * coefs**2).sum()
        return loss, float(loss.value + penalty), loss.gradient + l2 * coefs

    coefs, history = initial_coefs, deque(maxlen=HISTORY_SIZE)
    loss, objective, grad = evaluate_objective(coefs)
    while True:
        yield coefs, objective
        thresholded_grad = np.sign(grad) * np.maximum(np.abs(grad) - l1, 0)
        pseudo_grad = np.where(
            coefs == 0, thresholded_grad, grad + l1 * np.sign(coefs)
        ) * (feature_scales > 0)
        orthant = np.sign(np.where(coefs == 0, -pseudo_grad, coefs))
        precondition = _inverse_curvature(
            loss, l2 + np.abs(pseudo_grad) * feature_scales / MAX_SCORE_CHANGE
        )
        if (
            np.vdot(pseudo_grad, precondition(pseudo_grad, orthant != 0)) / 2
            <= tolerance * objective
        ):
            return

        step = _quasi_newton_step(pseudo_grad, history, precondition, orthant != 0)
        for _ in range(MAX_BACKTRACKS):
            trial_coefs = coefs - step
            trial_coefs[(trial_coefs * orthant < 0) & (l1 > 0)] = 0
            loss, trial_objective, trial_grad = evaluate_objective(trial_coefs)
            expected_decrease = max(np.vdot(pseudo_grad, coefs - trial_coefs), 0)
            if trial_objective < objective - SUFFICIENT_DECREASE * expected_decrease:
                break
            step /= 3
        else:
            return
        history.append((trial_coefs - coefs, trial_grad - grad))
        coefs, objective, grad = trial_coefs, trial_objective, trial_grad


def _inverse_curvature(loss: Loss, damping: np.ndarray) -> Callable[..., np.ndarray]:
    """Build a Newton preconditioner that assumes features are uncorrelated once centred per class."""
    centres = loss.coupling[:-1] / np.maximum(loss.coupling[-1], np.finfo(float).tiny)
    diagonal = loss.curvature + damping
    diagonal[:-1] -= centres * loss.coupling[:-1]

    def precondition(grad: np.ndarray, free_mask: np.ndarray) -> np.ndarray:
        centred = grad.copy()
        centred[:-1] -= centres * grad[-1]
        step = np.divide(
            centred, diagonal, out=np.zeros_like(grad), where=free_mask & (diagonal > 0)
        )
        step[-1] -= (centres * step[:-1]).sum(axis=0)
        return step

    return precondition


def _quasi_newton_step(
    pseudo_grad: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
    precondition: Callable[..., np.ndarray],
    free_mask: np.ndarray,
) -> np.ndarray:
    """Compute the preconditioned step with the L-BFGS two-loop recursion.

    ``history`` holds recent ``(s, y)`` pairs: the changes in the coefficients and in the gradient.
    """
    pairs = [(s * free_mask, y * free_mask) for s, y in history]
    pairs = [(s, y, np.vdot(s, y)) for s, y in pairs]
    pairs = [(s, y, s_dot_y) for s, y, s_dot_y in pairs if s_dot_y > 0]

    step, alphas = pseudo_grad.copy(), []
    for s, y, s_dot_y in reversed(pairs):
        alphas.append(np.vdot(s, step) / s_dot_y)
        step -= alphas[-1] * y
    step = precondition(step, free_mask)
    for _, y, s_dot_y in pairs[-1:]:
        step *= s_dot_y / np.vdot(y, precondition(y, free_mask))
    for s, y, s_dot_y in pairs:
        step += (alphas.pop() - np.vdot(y, step) / s_dot_y) * s
    return step
