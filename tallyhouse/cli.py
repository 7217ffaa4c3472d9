"""Run any job by its name: ``python -m tallyhouse <job> --input-dir ... --output-dir ...``.

A job's options are the parameters of its function, and its help is the function's docstring.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import (
    billing,
    delivery,
    documents,
    loading,
    media_reports,
    predictions,
    quality,
    search,
    trees,
)
from tallyhouse.session import build_session
from tallyhouse.streaming import billing as billing_streams
from tallyhouse.streaming import descriptions as description_streams
from tallyhouse.streaming import media as media_streams

JOB_MODULES = (
    *(
        loading,
        quality,
        trees,
        documents,
        search,
        billing,
        delivery,
        media_reports,
        predictions,
    ),
    *(description_streams, billing_streams, media_streams),
)

# Maps a parameter's type annotation to its argparse options.
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "Decimal": {"metavar": "NUMBER"},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "bool": {"action": "store_true"},
    "Sequence[str]": {"nargs": "*"},
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` that take a ``spark`` parameter, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run a Spark job over a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                # Always require output_dir, since scratch tables are not usable after the command exits.
                required=parameter.default is parameter.empty
                or parameter.name == "output_dir",
                default=argparse.SUPPRESS,
                **_ARGPARSE_KWARGS_BY_TYPE[
                    parameter.annotation.removesuffix(" | None")
                ],
            )
        subparser.add_argument(
            "--conf",
            metavar="KEY=VALUE",
            action="append",
            default=[],
            help="a Spark setting",
        )
        subparser.add_argument(
            "--save",
            metavar="DIR",
            help="write the result as Parquet to this new folder",
        )
        subparser.add_argument(
            "--show", metavar="N", type=int, help="print the first N rows of the result"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the job specified in ``argv``, reusing the active Spark session or creating a new one."""
    parser = build_parser(modules)
    options = vars(parser.parse_args(argv))
    name, conf, save, show = (
        options.pop(key) for key in ("job", "conf", "save", "show")
    )
    if not (save or show or "output_dir" in options):
        parser.error(f"{name} is a report: give --save or --show")
    if not all("=" in setting for setting in conf):
        parser.error("--conf takes KEY=VALUE")

    spark_conf = dict(setting.split("=", 1) for setting in conf)
    spark = SparkSession.getActiveSession() or build_session(
        f"tallyhouse {name}", spark_conf
    )
    result = discover_jobs(modules)[name](spark, **options)
    if save:
        result.write.parquet(save)
    if show:
        result.show(show, truncate=60)
