"""Run any job from the command line. A job's keyword arguments are exposed as CLI options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from marketlens.session import build_session
from marketlens.sources.database import Database
from marketlens.sources.warehouse import Warehouse

_JOB_PACKAGES = ("extract", "plans", "reports", "streaming", "models")
_TEMPORAL_OPTION_TYPES = {"as_of": datetime, "loaded_on": date}


def _is_job(function: Callable) -> bool:
    required_params = [
        p.name
        for p in inspect.signature(function).parameters.values()
        if p.default is p.empty
    ]
    return required_params == ["spark", "source"] and not function.__name__.startswith(
        "_"
    )


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions whose only required parameters are `spark` and `source`, keyed by name."""
    jobs = {}
    for package in (
        importlib.import_module(f"marketlens.{name}") for name in _JOB_PACKAGES
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            jobs |= {
                name: function for name, function in functions if _is_job(function)
            }
    return jobs


def _get_option_parser(default: object) -> Callable[[str], object]:
    """Return the argparse type converter for an option, inferred from its default value."""
    if isinstance(default, date | datetime):
        return type(default).fromisoformat
    return str if default is None else type(default)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if parameter.name == "database":
        parser.add_argument(flag, type=Database, metavar="JDBC_URL")
    elif parameter.name in _TEMPORAL_OPTION_TYPES:
        # Required, because a scheduled job that defaulted to a fixed date would silently repeat an old run.
        parser.add_argument(
            flag,
            type=_TEMPORAL_OPTION_TYPES[parameter.name].fromisoformat,
            required=True,
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, type=_get_option_parser(default[0]), nargs="+", default=default
        )
    else:
        parser.add_argument(
            flag,
            type=_get_option_parser(default),
            default=default,
            help="default: %(default)s",
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "source", help="folder that holds each input table as <name>.parquet"
        )
        job_parser.add_argument(
            "--output",
            help="warehouse folder; default: a fresh one under spark.checkpoint.dir",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name != "output":
                _add_option(job_parser, parameter)
    superseded_parser = subparsers.add_parser(
        "superseded", help="List a warehouse's folders that no current version uses."
    )
    superseded_parser.add_argument("warehouse")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show its first rows. If the job has no `output` parameter, publish its result to `--output`."""
    logging.basicConfig(level=logging.WARNING)
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job", None)
    spark = build_session()
    if job is None:
        print(*Warehouse(spark, options["warehouse"]).superseded(), sep="\n")
        return
    publish_path = (
        None if "output" in inspect.signature(job).parameters else options.pop("output")
    )
    result_df = job(spark, **options)
    if publish_path:
        result_df = Warehouse(spark, publish_path).publish(job.__name__, result_df)
    result_df.show(truncate=40)
