"""In-memory reference implementations of the models and metrics, independent of the library."""

import numpy as np


def get_sample_weights(y, weights):
    if weights == "balanced":
        return np.array([len(y) / (2 * (y == label).sum()) for label in y])
    return np.where(y == 1, weights[1], weights[0])


def logistic(x, y, penalty="l2", c=1.0, weights=(1, 1)):
    """Fit logistic regression with the damped Newton method.

    The L1 penalty is smoothed, and the smoothing is reduced until zero coefficients can be
    identified with a threshold.
    """
    costs = c * get_sample_weights(y, weights)
    signed_x = x * y[:, None]
    w = np.zeros(x.shape[1])
    for smoothing in 10.0 ** -np.arange(13) if penalty == "l1" else [None]:
        w = _minimise(signed_x, costs, w, smoothing)
    return np.where(np.abs(w) < 1e-8, 0, w) if penalty == "l1" else w


def _minimise(signed_x, costs, w, smoothing):
    def compute_penalty(v):
        """Return the penalty's value, gradient and Hessian diagonal (log-barrier form for L1)."""
        if smoothing is None:
            return v @ v / 2, v, np.ones(len(v))
        root = np.hypot(v, smoothing)
        bound = smoothing + root
        return (
            (bound - smoothing * np.log(bound)).sum(),
            v / bound,
            smoothing / (root * bound),
        )

    def objective(v):
        return costs @ np.logaddexp(0, -signed_x @ v) + compute_penalty(v)[0]

    for _ in range(200):
        error_prob = (1 - np.tanh(signed_x @ w / 2)) / 2
        _, penalty_grad, penalty_hess = compute_penalty(w)
        gradient = penalty_grad - (costs * error_prob) @ signed_x
        hessian = signed_x.T * (
            costs * error_prob * (1 - error_prob)
        ) @ signed_x + np.diag(penalty_hess + 1e-12)
        step = np.linalg.solve(hessian, gradient)
        current_loss = objective(w)
        if step @ gradient < 1e-17:
            break
        while objective(w - step) > current_loss + 1e-14 * abs(current_loss):
            step /= 2
        w = w - step
    return w


def fit_linear_ridge(x, y, c=1.0):
    """Fit ridge regression by solving the dual problem with a linear kernel."""
    return x.T @ np.linalg.solve(x @ x.T + np.eye(len(y)) / (2 * c), y)


def kernel(left, right, gamma):
    return np.exp(
        -gamma * np.array([np.square(right - row).sum(axis=1) for row in left])
    )


def solve_rbf_duals(x, y, c=1.0, gamma=0.1):
    return np.linalg.solve(kernel(x, x, gamma) + np.eye(len(y)) / (2 * c), y)


def auroc(y, scores):
    positives = scores[y == 1][:, None]
    negatives = scores[y == -1]
    if not positives.size or not negatives.size:
        return None
    return ((positives > negatives) + (positives == negatives) / 2).mean()


def compute_metrics(y, scores, zero_is_positive=False):
    """Compute all seven classification metrics directly from their definitions."""
    y_true = y == 1
    y_pred = scores >= 0 if zero_is_positive else scores > 0

    def mean_or_zero(values):
        return np.mean(values) if len(values) else 0.0

    return {
        "accuracy": mean_or_zero(y_true == y_pred),
        "precision": mean_or_zero(y_true[y_pred]),
        "f1_score": mean_or_zero([*y_true[y_pred], *y_pred[y_true]]),
        "sensitivity": mean_or_zero(y_pred[y_true]),
        "specificity": mean_or_zero(~y_pred[~y_true]),
        "auroc": auroc(y, scores),
        "average_precision": mean_or_zero(
            [y_true[scores >= threshold].mean() for threshold in scores[y_true]]
        ),
    }


def compute_margins(x, w):
    """Compute `x @ w` in a way that guarantees identical margins for identical rows."""
    return (x * w).sum(axis=1)


def scale(raw_pdf, learn_from=None, filling="mean"):
    """Impute and min-max scale a pandas DataFrame.

    Statistics come from `learn_from` if given, and from `raw_pdf` otherwise.
    """
    fit_pdf = raw_pdf if learn_from is None else learn_from
    value_range = (fit_pdf.max() - fit_pdf.min()).replace(0, np.nan)
    return (
        ((raw_pdf.fillna(fit_pdf.agg(filling)) - fit_pdf.min()) / value_range)
        .fillna(0)
        .to_numpy()
    )
