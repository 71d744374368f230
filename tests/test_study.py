"""Test that the study writes every report and skips completed steps when resumed."""

import csv
from dataclasses import replace

import pytest

from stayrisk.experiments import reports, study
from stayrisk.experiments.study import Study
from stayrisk.plans import heldout, models
from stayrisk.plans.inputs import load_stays
from tests.support import Stopped, assert_rows_equal, collect_by_key


def test_interrupted_study_resumes_and_skips_completed_steps(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def raise_stopped(*_):
        raise Stopped

    with monkeypatch.context() as patcher, pytest.raises(Stopped):
        patcher.setattr(reports, "roc_report", raise_stopped)
        heldout.run_study(spark, awkward_dir, str(tmp_path))
    report_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("reports/*.csv")
    }

    monkeypatch.setattr(study, "raw_features", raise_stopped)
    steps = collect_by_key(heldout.run_study(spark, awkward_dir, str(tmp_path)), "step")
    assert steps["holdout_report"].status == "skipped"
    assert steps["weighted_roc_report"].status == "done"
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in report_mtimes.items()
    )
    for step in steps.values():
        assert (
            len((tmp_path / step.report).read_text().splitlines())
            == step.n_rows + 1
            > 1
        )

    with open(tmp_path / "reports" / "holdout_report.csv") as report_file:
        saved_metrics = [
            (row["metric"], float(row["metric_value"]))
            for row in csv.DictReader(report_file)
        ]
    assert_rows_equal(models.holdout_report(spark, awkward_dir), saved_metrics)


def test_experiments_can_be_limited_to_a_cohort(spark, awkward_dir, tmp_path):
    cohort_study = Study(
        *load_stays(spark, awkward_dir), str(tmp_path), cohort="training_subset"
    )
    assert_rows_equal(
        cohort_study.run(only=["holdout_report"]).select("n_rows"), [(7,)]
    )
    records = (
        spark.read.parquet(f"{tmp_path}/data/records/*").orderBy("row_ord").collect()
    )
    cohort_indices = [index for index, record in enumerate(records) if record.split]
    assert 15 < len(cohort_indices) and max(cohort_indices) < len(records) // 6

    with pytest.raises(ValueError, match="different cohort"):
        replace(cohort_study, cohort=None).run()
    with pytest.raises(ValueError, match="different measurements"):
        replace(cohort_study, lines=cohort_study.lines.where("pos > 0")).run()


def test_rejects_unknown_step(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="Unknown step"):
        Study(*load_stays(spark, awkward_dir), str(tmp_path)).run(only=["plots"])
