"""CLI with one subcommand per function in :mod:`fundgauge.api`, taking the same parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from fundgauge import api
from fundgauge.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="fundgauge")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name in api.__all__:
        function = getattr(api, name)
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(function=function)
        subparser.add_argument("data_dir", help="folder that holds the tables")
        _add_options_from_signature(subparser, function)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and save its result or print the first rows."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    function, save_path, num_rows = (
        options.pop(name) for name in ("function", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fundgauge").setLevel(logging.INFO)
    try:
        result = function(SparkSession.getActiveSession() or build_session(), **options)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=False)


def _add_options_from_signature(
    subparser: argparse.ArgumentParser, function: Callable
) -> None:
    hints = typing.get_type_hints(function)
    for name, parameter in list(inspect.signature(function).parameters.items())[2:]:
        arg_type = (typing.get_args(hints[name]) or [hints[name]])[0]
        if arg_type is bool:
            option = {"action": argparse.BooleanOptionalAction}
        else:
            option = {"type": date.fromisoformat if arg_type is date else arg_type}
        if typing.get_origin(hints[name]) is Sequence:
            option["nargs"] = "+"
        if parameter.default is parameter.empty:
            option["required"] = True
        else:
            default = (
                datetime.now(timezone.utc).date()
                if name == "today"
                else parameter.default
            )
            default_text = (
                " ".join(map(str, default)) if isinstance(default, tuple) else default
            )
            option.update(default=default, help=f"default: {default_text}")
        subparser.add_argument(f"--{name.replace('_', '-')}", **option)
