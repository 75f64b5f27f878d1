"""Command-line interface, with subcommands and options generated from `commands` functions."""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickledger.commands import COMMANDS
from clickledger.plans.adhoc import show_or_store
from clickledger.session import build_session, scratch_space


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then print or store its result if it returns one."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    output = arguments.pop("output", None)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("clickledger").setLevel(logging.INFO)
    spark = build_session()
    spark.sparkContext.setLogLevel(arguments.pop("log_level"))
    with scratch_space(spark):
        result = command(spark, **arguments)
        if result is not None:
            show_or_store(result, output)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, mapping required parameters to positional arguments and others to flags."""
    parser = argparse.ArgumentParser(
        "clickledger", description="Shop event analytics on Spark."
    )
    parser.add_argument(
        "--log-level", default="ERROR", help="of Spark; default: %(default)s"
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in COMMANDS:
        doc = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(command=command)
        signature = inspect.signature(command)
        for parameter in list(signature.parameters.values())[1:]:
            _add_argument(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="store the result as a table instead of printing"
            )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif typing.get_origin(parameter.annotation) is Sequence:
        parser.add_argument(flag, nargs="+", default=parameter.default)
    else:
        arg_type = int if parameter.annotation is int else str
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help="default: %(default)s"
        )
