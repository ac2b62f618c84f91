"""Command-line interface: ``sharetrail list`` and ``sharetrail run <job> <data folder> [options]``."""

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import SparkSession

from sharetrail.errors import DataQualityError
from sharetrail.operators.products import ProductDictionary
from sharetrail.plans.catalog import JOBS, get_job_summary
from sharetrail.runtime import get_spark_session
from sharetrail.settings import FeatureSettings
from sharetrail.sources.store import Store

_JOB_OPTIONS = (
    *(
        "sales_path",
        "crm_path",
        "dictionary",
        "export_dir",
        "strict",
        "compat",
        "files_per_batch",
    ),
    *("account", "delivery", "gap_limit"),
)
_FOLDER_PARAMETERS = ("output_dir", "store_dir", "export_dir")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. The exit code is 0 on success, 1 for a data quality error and 2 for a usage error."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        print("\n".join(f"{name:32}{get_job_summary(name)}" for name in JOBS))
        return 0
    try:
        job_kwargs = _build_job_arguments(options)
    except ValueError as error:
        parser.error(str(error))
    try:
        _run(get_spark_session(), options, job_kwargs)
    except DataQualityError as error:
        print(f"sharetrail: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sharetrail", description="Market share and contact features on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="show all jobs and what they are for")
    run = commands.add_parser("run", help="run one job")
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from 'sharetrail list'"
    )
    run.add_argument("data_dir", help="the folder that holds the input tables")
    run.add_argument(
        "--output", help="the store to publish to; without it, the first rows are shown"
    )
    run.add_argument(
        "--export-dir",
        help="the folder in which the whole run's tables lie at fixed paths",
    )
    run.add_argument(
        "--strict",
        action="store_true",
        default=None,
        help="fail on the first bad file or value",
    )
    run.add_argument(
        "--compat",
        action="store_true",
        default=None,
        help="use the denominator of older reports",
    )
    run.add_argument(
        "--sales-path",
        help="a folder of loose sales files, instead of the sales_files table",
    )
    run.add_argument(
        "--crm-path",
        help="a CRM export or a folder of them, instead of the crm_files table",
    )
    run.add_argument(
        "--dictionary",
        type=_load_json_file,
        help="a JSON file from canonical names to lists of spellings",
    )
    run.add_argument(
        "--files-per-batch",
        type=int,
        help="the most files that a stream takes into one batch",
    )
    run.add_argument("--account", help="the id of the one account to look at")
    run.add_argument(
        "--delivery",
        type=int,
        help="the id of the delivery after which the figures are wanted",
    )
    run.add_argument(
        "--gap-limit",
        type=int,
        help="the run of empty months beyond which a month is outlying",
    )
    run.add_argument(
        "--focus-product",
        help="the canonical name of the product whose share is measured",
    )
    run.add_argument(
        "--sales-window", type=int, help="months in the trailing mean of units"
    )
    run.add_argument(
        "--events-window", type=int, help="months in the trailing mean of contacts"
    )
    run.add_argument(
        "--event-weights",
        type=float,
        nargs="+",
        help="weights of recent contacts, oldest month first",
    )
    return parser


def _load_json_file(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_job_arguments(options: argparse.Namespace) -> dict:
    """Convert CLI options to the job's keyword arguments. Raises ``ValueError`` for options the job does not accept."""
    provided = {
        name: value for name, value in vars(options).items() if value is not None
    }
    params = inspect.signature(JOBS[options.job]).parameters
    kwargs = {name: provided[name] for name in _JOB_OPTIONS if name in provided}
    settings = {
        field.name: provided[field.name]
        for field in fields(FeatureSettings)
        if field.name in provided
    }
    unsupported = [name for name in kwargs if name not in params] + (
        [] if "settings" in params else list(settings)
    )
    if unsupported:
        raise ValueError(
            f"{options.job} does not take --{unsupported[0].replace('_', '-')}"
        )
    if settings:
        kwargs["settings"] = FeatureSettings(**settings)
    if options.output and options.export_dir:
        raise ValueError("give either --output or --export-dir")
    folder_params = [name for name in _FOLDER_PARAMETERS if name in params]
    return dict.fromkeys(folder_params[:1], options.output) | kwargs


def _run(spark: SparkSession, options: argparse.Namespace, job_kwargs: dict) -> None:
    if "dictionary" in job_kwargs:
        job_kwargs = job_kwargs | {
            "dictionary": ProductDictionary.from_mapping(spark, options.dictionary)
        }
    result = JOBS[options.job](spark, options.data_dir, **job_kwargs)
    if not options.output or "export_dir" in job_kwargs:
        result.show()
        return
    store = Store(spark, options.output)
    if not any(name in job_kwargs for name in _FOLDER_PARAMETERS):
        store.publish({options.job: result})
    for table, folders in store.latest().locations().items():
        print(f"{table}: {' '.join(folders)}")
