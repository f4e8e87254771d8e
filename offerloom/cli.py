"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from offerloom.plans import (
    customer_modelling,
    evaluation,
    exploration,
    feature_choice,
    features,
    full_run,
    ingestion,
    live,
    marts,
    model_refresh,
    next_send,
    offer_modelling,
    recommendations,
)
from offerloom.session import build_session
from offerloom.sources.outputs import OutputFolder

JOB_MODULES = (
    full_run,
    ingestion,
    marts,
    features,
    feature_choice,
    offer_modelling,
    model_refresh,
    next_send,
    customer_modelling,
    evaluation,
    recommendations,
    exploration,
    live,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser from the job signatures."""
    parser = argparse.ArgumentParser(
        prog="offerloom", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **(
                    {"action": "store_true"} if arg_type is bool else {"type": arg_type}
                ),
                default=parameter.default,
                help="default: %(default)s",
            )
        subparser.add_argument(
            "--save-in", help="folder in which to store the result as a table"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="number of rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the job named on the command line."""
    options = vars(build_parser(modules).parse_args(argv))
    name = options.pop("job")
    save_in = options.pop("save_in")
    show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("offerloom").setLevel(logging.INFO)
    spark = build_session()
    result_df = discover_jobs(modules)[name](spark, **options)
    if save_in:
        result_df = OutputFolder(spark, save_in).publish(f"{name}_result", result_df)
    if show:
        result_df.show(show, truncate=False)
