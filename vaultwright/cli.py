"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vaultwright.history import jobs as history
from vaultwright.loads import jobs as loads
from vaultwright.quality import jobs as quality
from vaultwright.reports import jobs as reports
from vaultwright.session import build_session
from vaultwright.sources import jobs as sources
from vaultwright.streaming import jobs as streaming

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return the public functions defined in each package's `jobs` module, keyed by name."""
    return {
        name: function
        for module in (sources, loads, reports, history, quality, streaming)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "vaultwright", description="Load, query and audit a vault."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs().items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("folder", help="the folder to read from")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.default is not parameter.empty:
                _add_option(subparser, parameter.name, parameter.default)
            elif parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(f"--{parameter.name}", required=True)
        subparser.add_argument(
            "--output", help="write the result to this new folder, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    num_rows = options.pop("show")
    result_df = job(SparkSession.getActiveSession() or build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=40)


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, datetime):
        kwargs = {"type": datetime.fromisoformat}
    else:
        kwargs = {"type": json.loads if isinstance(default, Mapping) else type(default)}
    help_text = None if default == "" else "default: %(default)s"
    parser.add_argument(
        f"--{name.replace('_', '-')}", default=default, help=help_text, **kwargs
    )
