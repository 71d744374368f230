"""Command-line interface. See `python -m stayrisk --help`."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stayrisk import plans
from stayrisk.options import parse_job_arguments, get_job_options
from stayrisk.plans.heldout import score_csv_files
from stayrisk.plans.ingestion import import_csv_files
from stayrisk.runtime import materialize
from stayrisk.session import build_session
from stayrisk.sources.prediction_files import check_prediction_files
from stayrisk.sources.tables import write_table

PREVIEW_ROWS = 40


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in `stayrisk.plans` that take `data_dir`, excluding loaders."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_job = "data_dir" in inspect.signature(function).parameters
            is_helper = (
                name.startswith(("_", "load_"))
                or function.__module__ != module.__name__
            )
            if is_job and not is_helper:
                jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stayrisk").setLevel(logging.INFO)
    return arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stayrisk", description="Mortality risk jobs on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable[..., int]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list)

    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=sorted(find_jobs()), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--output", help="the folder for what the job itself writes or keeps"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    run_parser.add_argument(
        "--save", help="also write the result as a Parquet table at this path"
    )

    for name, handler in {
        "score-files": _score_files,
        "import-files": _import_files,
    }.items():
        files_parser = add_command(name, handler)
        files_parser.add_argument("--labels", required=True, help="the label CSV file")
        files_parser.add_argument(
            "--logs", required=True, help="the folder of per-record CSV files"
        )
        files_parser.add_argument(
            "--output", required=True, help="the folder to write to"
        )

    validate_parser = add_command("validate", _validate)
    validate_parser.add_argument("files", nargs="+", metavar="FILE")
    validate_parser.add_argument(
        "--rows", type=int, default=2000, help="the number of held-out records"
    )
    return parser


def _list(_: argparse.Namespace) -> int:
    """List the jobs and their options."""
    for name, job in sorted(find_jobs().items()):
        options = (f"[{option}]" for option in get_job_options(job))
        print(f"{name:27}", inspect.getdoc(job).splitlines()[0], *options)
    return 0


def _run(arguments: argparse.Namespace) -> int:
    """Run a job on a folder of input tables and show the head of its result."""
    job = find_jobs()[arguments.job]
    raw_options = {
        name: value
        for name, _, value in (item.partition("=") for item in arguments.set)
    }
    if unknown := sorted(set(raw_options) - set(get_job_options(job))):
        raise SystemExit(f"{arguments.job} has no option {unknown[0]!r}")
    options = parse_job_arguments(job, raw_options)
    if arguments.output:
        if "output_dir" not in inspect.signature(job).parameters:
            raise SystemExit(
                f"{arguments.job} writes nothing itself; use --save for its result"
            )
        options["output_dir"] = arguments.output
    result = job(_get_or_create_session(arguments), arguments.data, **options)
    if arguments.save:
        result = write_table(result, arguments.save)
    result.show(PREVIEW_ROWS, truncate=60)
    return 0


def _score_files(arguments: argparse.Namespace) -> int:
    """Predict the hold-out from a label file and a folder of per-record logs."""
    score_csv_files(
        _get_or_create_session(arguments),
        arguments.labels,
        arguments.logs,
        arguments.output,
    )
    return 0


def _import_files(arguments: argparse.Namespace) -> int:
    """Convert a label file and a folder of per-record logs into a data folder for the jobs."""
    import_csv_files(
        _get_or_create_session(arguments),
        arguments.labels,
        arguments.logs,
        arguments.output,
    )
    return 0


def _validate(arguments: argparse.Namespace) -> int:
    """Check prediction files; the exit status is 1 if any has a fault."""
    check_results = check_prediction_files(
        _get_or_create_session(arguments), arguments.files, arguments.rows
    )
    failures = materialize(check_results.where("NOT passed"))
    for failure in failures.orderBy("file_name", "rule").toLocalIterator():
        print(f"{failure.file_name}: {failure.rule} ({failure.violations})")
    return 0 if failures.isEmpty() else 1


def _get_or_create_session(arguments: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(arguments.master)
