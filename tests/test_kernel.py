"""Check that kernel matrix products are exact when only upper-triangular blocks are evaluated."""

import numpy as np
import pytest

from stayrisk.models import kernel
from tests import brute_force
from tests.support import assert_rows_equal, make_dataframe


@pytest.mark.parametrize("count", [1, 3, 200])
def test_symmetric_product_matches_full_matrix_product(spark, monkeypatch, count):
    monkeypatch.setattr(kernel, "BLOCK_SIDE", 16)
    rng = np.random.default_rng(count)
    x = rng.random((count, 4))
    weights = rng.normal(size=count)
    x[::7] = x[0]
    schema = "record_id bigint, x array<double>, dual double"
    df = make_dataframe(spark, zip(range(count), x.tolist(), weights), schema)
    expected = brute_force.kernel(x, x, 0.5) @ weights
    assert_rows_equal(
        kernel.kernel_product(df, count, "dual", 0.5), enumerate(expected)
    )


def test_skips_blocks_below_diagonal():
    x = np.zeros((4 * kernel.BLOCK_SIDE, 2))
    shapes = [
        block.shape for *_, block in kernel._kernel_blocks(x, x, 1.0, upper_only=True)
    ]
    assert shapes == [(kernel.BLOCK_SIDE, kernel.BLOCK_SIDE)] * 10
