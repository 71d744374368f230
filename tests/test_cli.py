"""The CLI dispatches to jobs and reports success or failure through its exit code."""

import pytest

from stayrisk.cli import find_jobs, main
from stayrisk.experiments.datasets import DatasetConfig
from stayrisk.models.settings import Grid, Logistic
from stayrisk.options import parse_job_arguments


def test_list_shows_every_job_with_description(capsys):
    assert main(["list"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        set(listed_jobs)
        == set(find_jobs())
        >= {"score_heldout", "auroc", "stream_risk_alerts"}
    )
    assert "load_cases" not in listed_jobs and "read_table" not in listed_jobs


def test_rejects_output_dir_when_job_would_not_write_to_it(awkward_dir, tmp_path):
    with pytest.raises(SystemExit, match="--save"):
        main(["run", "auroc", "--data", awkward_dir, "--output", str(tmp_path)])


@pytest.mark.usefixtures("spark")
def test_options_are_passed_to_job(awkward_dir):
    command = ["run", "select_logreg", "--data", awkward_dir, "--set"]
    with pytest.raises(ValueError, match="Unknown metric 'recall'"):
        main([*command, "metric=recall"])
    with pytest.raises(SystemExit, match="no option 'solver'"):
        main([*command, "solver=newton"])


def test_options_are_cast_to_parameter_types():
    jobs = find_jobs()
    raw_options = {"cohort": "debug", "folds": "3", "discover": "true"}
    raw_options |= {"c_values": "10", "gammas": "1,0.5", "landmarks": "64"}
    assert parse_job_arguments(jobs["select_rbf"], raw_options) == {
        "scope": DatasetConfig("debug", folds=3, discover=True),
        "grid": Grid("rbf", (10,), gammas=(1, 0.5), landmarks=64),
    }
    for raw_value, weights in {"1,5": (1, 5), "balanced": "balanced"}.items():
        arguments = parse_job_arguments(
            jobs["holdout_report"], {"c": "0.1", "class_weight": raw_value}
        )
        assert arguments == {"model": Logistic("l1", 0.1, weights)}


@pytest.mark.usefixtures("spark")
def test_validation_fails_only_for_invalid_files(tmp_path, capsys):
    path = tmp_path / "predictions.csv"
    path.write_text("label,risk_score\n1,0.5\n")
    assert main(["validate", "--rows", "1", str(path)]) == 0
    assert main(["validate", str(path)]) == 1
    assert "predictions.csv: row_count (1999)" in capsys.readouterr().out
