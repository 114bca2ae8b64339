"""Run one job on a directory of tables. A job's options are the keyword arguments of its function."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from coldspot import plans, streaming

Job = Callable[..., DataFrame]

# Help text for shared options. Job-specific options are documented in each job's docstring.
OPTION_HELP = {
    "output_dir": "where tables are written; give DATA_DIR again to keep a warehouse current in place",
    "landing_dir": "the folder of raw files",
    "run_date": "the business date, as YYYY-MM-DD",
    "calendar_start": "the first day of the date dimension, as YYYY-MM-DD",
    "calendar_end": "the last day of the date dimension, as YYYY-MM-DD",
    "reload_changed": "also load the files that were overwritten after the ledger saw them",
    "holdout_start": "models learn from the weeks before this day and are tested on the rest",
    "files_per_batch": "the most files in one batch",
    "interval": "keep running and look for new files this often, as in '5 minutes'",
}


def find_jobs() -> dict[str, Job]:
    """Return the public functions in ``plans`` and ``streaming`` that take ``spark`` and ``data_dir``, by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if _is_job(function)
    }


def build_parser(jobs: dict[str, Job] | None = None) -> argparse.ArgumentParser:
    # Unlike direct Python calls, scheduled runs default to the current date and must fail loudly.
    cli_defaults = {"run_date": datetime.now(UTC).date(), "strict": True}
    parser = argparse.ArgumentParser(prog="coldspot", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or find_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir",
            metavar="DATA_DIR",
            help="the folder that holds the tables as NAME.parquet",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(
                    subparser,
                    parameter,
                    cli_defaults.get(parameter.name, parameter.default),
                )
        subparser.add_argument(
            "--save-to", help="write the job's result to this new folder as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="print this many rows of the result (default: 20)",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    save_to = options.pop("save_to")
    show_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("coldspot").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"coldspot {job.__name__}")
    spark = builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate()

    result_df = job(spark, **options)
    if save_to:
        result_df.write.parquet(save_to)
        result_df = spark.read.parquet(save_to)
    if show_rows:
        result_df.show(show_rows, truncate=False)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_params
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, default: object
) -> None:
    """Add a flag for a job parameter. ``output_dir`` is required so scheduled runs never write to a temp directory."""
    option_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    required = default is parameter.empty or parameter.name == "output_dir"
    help_suffix = "" if required or default is None else f" (default: {default})"
    kwargs = dict(
        default=default,
        required=required,
        help=OPTION_HELP.get(parameter.name, "") + help_suffix,
    )
    flag = f"--{parameter.name.replace('_', '-')}"
    if option_type is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    else:
        parser.add_argument(
            flag,
            type=date.fromisoformat if option_type is date else option_type,
            **kwargs,
        )
