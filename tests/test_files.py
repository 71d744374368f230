"""Test file I/O and validation on disk. All data, including malformed input, is synthetic."""

import pytest

from stayrisk.plans import heldout, submissions
from stayrisk.sources.filesystem import FileSystem
from stayrisk.sources.prediction_files import (
    InvalidPredictionFile,
    check_prediction_files,
    write_prediction_file,
)
from stayrisk.sources.tables import write_table
from tests.awkward_tables import BOM
from tests.support import (
    BASE_TIMESTAMP,
    Stopped,
    assert_rows_equal,
    make_dataframe,
    sql_settings,
    collect_sorted_rows,
    write_tables,
)

LABEL_HEADER = "RecordID,In-hospital_death,30-day_mortality\n"
LOG_HEADER = "Time,Variable,Value\n"


def write_files(directory, file_contents):
    directory.mkdir(exist_ok=True)
    for name, text in file_contents.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def predictions(spark, num_rows):
    rows = [(-index, index % 3 - 1, index / 7e5) for index in range(num_rows)]
    return make_dataframe(
        spark, rows, "row_ord bigint, label int, risk_score double"
    ).repartition(5)


def test_csv_parts_are_concatenated_in_order_without_precision_loss(spark, tmp_path):
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_prediction_file(predictions(spark, 500), str(tmp_path / "out.csv"), 500)
    header, *lines = (tmp_path / "out.csv").read_text().splitlines()
    assert header == "label,risk_score"
    assert [float(line.split(",")[1]) for line in lines] == [
        i / 7e5 for i in reversed(range(500))
    ]


@pytest.mark.parametrize("job", [heldout.score_heldout, submissions.write_predictions])
def test_jobs_are_idempotent_on_filesystem_without_concat(
    spark, tmp_path, monkeypatch, job
):
    def publish_then_fail(*args):
        original_publish(*args)
        raise Stopped

    tables = {
        "outcomes": [(key, key, 1, key % 2 * 2 - 1) for key in range(12)],
        "measurements": [
            (key, 0, "00:00", "Age", 50 + key, BASE_TIMESTAMP) for key in range(12)
        ],
        "outside_scores": [("a", 10, BASE_TIMESTAMP, 1, 0.5)],
    }
    job_args = spark, write_tables(tmp_path, tables), str(tmp_path / "output")
    original_publish = FileSystem.publish
    monkeypatch.setattr(FileSystem, "can_concatenate", lambda _: False)
    first_run_rows = collect_sorted_rows(job(*job_args))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(FileSystem, "publish", publish_then_fail)
        job(*job_args)
    assert_rows_equal(job(*job_args), first_run_rows)
    assert len(first_run_rows) == 2


def test_table_is_replaced_and_backed_up_only_after_successful_write(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(3), path)
    with pytest.raises(Exception, match="made-up failure"):
        write_table(
            spark.range(1).selectExpr("INT(raise_error('made-up failure'))"), path
        )
    assert spark.read.parquet(path).count() == 3
    assert write_table(spark.range(5), path).count() == 5
    (backup_path,) = tmp_path.glob("_replaced/table-*")
    assert spark.read.parquet(str(backup_path)).count() == 3


def test_write_raises_when_output_fails_validation(spark, tmp_path):
    with pytest.raises(InvalidPredictionFile, match="row_count"):
        write_prediction_file(predictions(spark, 3), str(tmp_path / "out.csv"), 4)


def test_reports_all_violations_for_every_file(spark, tmp_path):
    valid_csv = "label,risk_score\n-1,0.1\n0,0.2\n1,0.3\n"
    file_contents = {
        "good.csv": valid_csv,
        "_hidden.csv": valid_csv,
        "windows.csv": valid_csv.replace("\n", "\r\n").rstrip(),
        "good.txt": valid_csv,
        "marked.csv": BOM + valid_csv,
        "renamed.csv": valid_csv.replace("label", "y"),
        "labels.csv": "label,risk_score\n2,0\n1.0,0\n,0\n",
        "long.csv": valid_csv + "1,0.4\n",
        "empty.csv": "",
    }
    write_files(tmp_path, file_contents)
    paths = [str(tmp_path / name) for name in [*file_contents, "absent.csv"]]
    checks_df = check_prediction_files(spark, paths, expected_rows=3)
    assert checks_df.count() == 4 * (len(paths) - 1) + 1
    violations_df = checks_df.where("NOT passed").selectExpr(
        "substring_index(file_name, '/', -1)", "rule", "violations"
    )
    assert_rows_equal(
        violations_df,
        [
            ("good.txt", "suffix", 1),
            ("marked.csv", "header", 1),
            ("renamed.csv", "header", 1),
            ("labels.csv", "label_domain", 3),
            ("long.csv", "row_count", 1),
            ("_hidden.csv", "unreadable", 1),
            *((name, "header", 1) for name in ("empty.csv", "absent.csv")),
            *((name, "row_count", 3) for name in ("empty.csv", "absent.csv")),
        ],
    )


def test_reexport_overwrites_each_scorer_file(spark, tmp_path):
    outcomes = [(key, key, 1, 1) for key in range(12)]
    for run, scores in enumerate(
        [[("a", 10, 1, 0.5), ("A", 10, 1, 0.1)], [("a", 11, None, 0.25)]]
    ):
        rows = [
            (scorer, key, BASE_TIMESTAMP, label, score)
            for scorer, key, label, score in scores
        ]
        input_dir = write_tables(
            tmp_path / str(run), {"outcomes": outcomes, "outside_scores": rows}
        )
        exported_df = submissions.write_predictions(
            spark, input_dir, str(tmp_path / "export")
        )
    assert_rows_equal(exported_df, [("a", 1, None, None), ("a", 2, None, 0.25)])
    _, manifest_entry = (tmp_path / "export" / "scorers.csv").read_text().split()
    output_path = tmp_path / "export" / "files" / manifest_entry.removeprefix("a,")
    assert output_path.read_text() == "label,risk_score\n,\n,0.25\n"
