"""Test scratch directory resolution for checkpoints and default outputs."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from stayrisk.runtime import (
    CHECKPOINT_DIR_CONFIG_KEY,
    materialize,
    resolve_output_dir,
    get_scratch_dir,
)


def make_unconfigured_session(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_checkpoints_and_default_outputs_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
        and df.count() == 3
    )
    first_dir, second_dir = (resolve_output_dir(spark, None, "job") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(checkpoint_dir)


def test_cluster_session_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONFIG_KEY):
        get_scratch_dir(make_unconfigured_session("yarn"))


def test_local_session_gets_default_checkpoint_dir():
    session = make_unconfigured_session("local[2]")
    scratch_dir = get_scratch_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(scratch_dir)
