"""Test that whitening is accurate for wide and narrow kernels without per-row solver calls."""

import numpy as np
import pytest

from stayrisk.models.kernel import rbf_kernel
from stayrisk.models.landmarks import whiten, compute_whitening_factor


@pytest.mark.parametrize("gamma", [0.001, 1.0, 100.0])
def test_whitening_matches_linalg_solve_without_calling_it(monkeypatch, gamma):
    x = np.random.default_rng(0).random((500, 8))
    factor = compute_whitening_factor(x[:150], gamma)
    kernel_matrix = rbf_kernel(x[:150], x, gamma)
    expected = np.linalg.solve(factor, kernel_matrix)
    monkeypatch.delattr(np.linalg, "solve")
    assert np.abs(whiten(factor, kernel_matrix) - expected).max() < 1e-8
