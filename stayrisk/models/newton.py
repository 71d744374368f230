"""Proximal Newton updates from aggregated derivatives, at a cost independent of the row count."""

import numpy as np

from stayrisk.models.settings import ConvergenceError

# Newton's method converges quadratically, so the step after one this small would be about 1e-10.
STEP_TOLERANCE = 1e-5
NEGLIGIBLE_GAIN = 1e-12
SUFFICIENT_DECREASE = 1e-4
SUM_NOISE = 1e-11
ROUNDS_PER_FEATURE = 20


class NewtonDescent:
    """Minimises a smooth convex loss with an optional 'l1' or 'l2' penalty.

    The caller evaluates the loss at `trial` and passes it to `advance` until `converged`; `trial`
    is then the minimiser. Backtracking line search halves any step that fails the Armijo condition.
    """

    def __init__(self, width: int, penalty: str | None) -> None:
        self.trial = np.zeros(width)
        self.converged = False
        self._l1 = float(penalty == "l1")
        self._l2 = float(penalty == "l2")
        self._accepted = self.trial
        self._objective = np.inf
        self._expected_gain = 0.0

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        coefs = self.trial
        objective = loss + self._l1 * np.abs(coefs).sum() + self._l2 * coefs @ coefs / 2
        if not np.isfinite(objective):
            raise ValueError(
                "The loss is not finite; check the features for NaN and infinities"
            )
        gain = self._objective * (1 + SUM_NOISE) - objective
        if gain < SUFFICIENT_DECREASE * self._expected_gain:
            self.trial = (self._accepted + coefs) / 2
            self._expected_gain /= 2
            return

        gradient = gradient + self._l2 * coefs
        # Diagonal damping keeps the Hessian invertible with duplicate or constant features. It
        # shortens steps but does not change the optimum.
        hessian = hessian + np.diag(self._l2 + SUM_NOISE * (1 + hessian.diagonal()))
        if self._l1:
            self.trial = _lasso_step(coefs, gradient, hessian)
        else:
            self.trial = coefs - np.linalg.solve(hessian, gradient)

        step = self.trial - coefs
        l1_decrease = self._l1 * (np.abs(coefs) - np.abs(self.trial)).sum()
        self._accepted, self._objective = coefs, objective
        self._expected_gain = l1_decrease - gradient @ step
        self.converged = (
            np.abs(step).max() <= STEP_TOLERANCE
            or self._expected_gain <= NEGLIGIBLE_GAIN
        )


def _lasso_step(
    start: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Minimise the quadratic approximation at `start` plus the L1 norm, producing exact zeros.

    Uses an active-set method: solve for the active coefficients with their signs fixed, then drop
    the first to cross zero or, if none does, add the inactive one with the largest KKT violation.
    """
    coefs, signs = start.copy(), np.sign(start)
    for _ in range(ROUNDS_PER_FEATURE * len(start)):
        active = np.flatnonzero(signs)
        neg_gradient = -gradient - hessian @ (coefs - start)
        step = np.linalg.solve(
            hessian[np.ix_(active, active)], (neg_gradient - signs)[active]
        )
        crosses_zero = (coefs[active] + step) * signs[active] < 0
        if crosses_zero.any():
            step_sizes = -coefs[active[crosses_zero]] / step[crosses_zero]
            leaving_index = active[crosses_zero][step_sizes.argmin()]
            coefs[active] += step_sizes.min() * step
            coefs[leaving_index] = signs[leaving_index] = 0
            continue
        coefs[active] += step
        neg_gradient = np.where(signs == 0, -gradient - hessian @ (coefs - start), 0)
        entering_index = np.abs(neg_gradient).argmax()
        if abs(neg_gradient[entering_index]) <= 1 + 1e-9:
            return coefs
        signs[entering_index] = np.sign(neg_gradient[entering_index])
    raise ConvergenceError("The set of non-zero coefficients did not settle")
