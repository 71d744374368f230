"""Write, read and validate prediction files."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    lit,
    regexp_replace,
    sha2,
    substring,
    substring_index,
)

from stayrisk.functions.literals import small_table
from stayrisk.operators.joins import lookup_join
from stayrisk.operators.ordering import RangePartitionedRows
from stayrisk.operators.predictions import (
    PREDICTION_COLUMNS,
    PREDICTION_SUFFIX,
    build_holdout_lines,
    validate_files,
)
from stayrisk.runtime import materialize
from stayrisk.sources.filesystem import (
    HIDDEN_PREFIXES,
    FileSystem,
    escape_glob,
    split_path,
)
from stayrisk.sources.tables import SCHEMAS
from stayrisk.sources.text_files import read_lines, write_csv, write_csv_files

LINE_SCHEMA = "label int, risk_score double"


class InvalidPredictionFile(RuntimeError):
    """Raised when a newly written prediction file fails validation."""


def write_prediction_file(
    predictions: DataFrame, path: str, expected_rows: int
) -> None:
    """Write `label,risk_score` in `row_ord` order, then validate what was written."""
    write_csv(predictions, path, ["row_ord"], PREDICTION_COLUMNS)
    results = check_prediction_files(predictions.sparkSession, [path], expected_rows)
    if failed_rules := [row.rule for row in results.where("NOT passed").collect()]:
        raise InvalidPredictionFile(
            f"{path} breaks these rules: {', '.join(failed_rules)}"
        )


def check_prediction_files(
    spark: SparkSession, paths: Sequence[str], expected_rows: int
) -> DataFrame:
    """Validate the given files without stopping at invalid ones.

    Missing files are treated as empty. Hidden files cannot be read, so each gets a single
    `unreadable` violation.
    """
    nonempty, empty, hidden = [], [], []
    for path in dict.fromkeys(paths):
        if split_path(path)[1].startswith(HIDDEN_PREFIXES):
            hidden.append(path)
        else:
            (nonempty if FileSystem(spark, path).has_content(path) else empty).append(
                path
            )
    placeholder_rows = ({"file_name": path, "line_no": 1} for path in empty)
    lines = small_table(spark, placeholder_rows, SCHEMAS["submission_lines"])
    if nonempty:
        raw_lines = read_lines(spark, [escape_glob(path) for path in nonempty])
        lines = (
            raw_lines.withColumnRenamed("path", "file_name")
            .select(lines.columns)
            .union(lines)
        )
    results = validate_files(lines, expected_rows)
    violation = {"rule": "unreadable", "violations": 1, "passed": False}
    violation_rows = ({"file_name": path, **violation} for path in hidden)
    return results.union(
        small_table(spark, violation_rows, results.schema.toNullable().toDDL())
    )


def export_scorer_predictions(
    scores: DataFrame, outcomes: DataFrame, folder: str
) -> DataFrame:
    """Write one prediction file per scorer to `folder`/files and return the rows read back.

    `folder`/scorers.csv maps scorers to files. Each file name ends in a hash of the scorer name,
    because scorer names may contain any character or differ only in case.
    """
    spark = scores.sparkSession
    digest = sha2("scorer", 256)
    slug = substring(regexp_replace("scorer", "[^A-Za-z0-9]", "-"), 1, 60)
    file_name = concat(slug, lit("-"), substring(digest, 1, 24), lit(PREDICTION_SUFFIX))
    numbered = RangePartitionedRows.of_digest(
        scores.select("scorer").distinct(), digest
    ).numbered("_file_no")
    scorers = materialize(
        numbered.select("scorer", "_file_no", file_name.alias("file_name"))
    )
    write_csv(scorers, f"{folder}/scorers.csv", ["scorer"], ["scorer", "file_name"])
    if scorers.isEmpty():
        return small_table(spark, [], f"scorer string, line_no bigint, {LINE_SCHEMA}")

    lines = materialize(
        build_holdout_lines(scores, scorers.drop("file_name"), outcomes)
    )
    write_csv_files(
        lines,
        f"{folder}/files",
        _iter_file_names(scorers),
        ["line_no"],
        PREDICTION_COLUMNS,
    )

    written_lines = read_lines(
        spark, f"{escape_glob(folder)}/files/*{PREDICTION_SUFFIX}"
    ).select(
        substring_index("path", "/", -1).alias("file_name"),
        (col("line_no") - 1).alias("line_no"),
        from_csv("raw_line", LINE_SCHEMA).alias("fields"),
    )
    data_lines = lookup_join(
        written_lines.where(col("line_no") > 0), scorers, ["file_name"]
    )
    return data_lines.select("scorer", "line_no", "fields.*")


def _iter_file_names(scorers: DataFrame) -> Iterator[tuple[int, str]]:
    """Lazily fetch file numbers and names, one partition at a time."""
    yield from scorers.select("_file_no", "file_name").toLocalIterator()
