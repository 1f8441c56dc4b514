"""Command-line interface. Each public function in a package's `commands` module becomes a subcommand.

Its parameters after `spark` become options, typed by their annotations. If it returns a DataFrame, the
first rows are printed.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from topicmill.plans.inspection import find_plan_risks, get_plan_text, count_shuffles
from topicmill.session import build_session, has_shared_folder, get_run_folder
from topicmill.sources.filesystem import Location
from topicmill.sources.tables import replace_table

PACKAGES = ("moderation", "chat", "marketplace", "topics", "database", "monitoring")


def get_module_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, excluding imported ones."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_public_functions(module_name: str) -> dict[str, Callable]:
    """Collect the public functions from the named module (e.g. `queries`) of every package."""
    modules = [
        import_module(f"topicmill.{package}.{module_name}") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in get_module_functions(module).items()
    }


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    explain: bool = False,
) -> DataFrame:
    """Run a predefined query over a folder of input tables, optionally saving its result."""
    queries = discover_public_functions("queries")
    if name not in queries:
        raise SystemExit(
            f"There is no query {name!r}. Choose from: {', '.join(queries)}"
        )
    result = queries[name](spark, data_dir)
    if explain:
        print(
            get_plan_text(result),
            f"Shuffles: {count_shuffles(result)}",
            *find_plan_risks(result),
            sep="\n",
        )
    return replace_table(result, output) if output else result


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    commands = {**discover_public_functions("commands"), "query": query}
    return build_command_parser(
        commands, "topicmill", "Spark jobs for keyed event streams."
    )


def build_command_parser(
    commands: dict[str, Callable], program: str, description: str
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in `commands`."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in commands.items():
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_kwargs(parameter)
            )
    return parser


def _argument_kwargs(parameter: inspect.Parameter) -> dict:
    arg_type = parameter.annotation
    if isinstance(arg_type, UnionType):
        (arg_type,) = set(get_args(arg_type)) - {NoneType}
    if arg_type is bool:
        return {"action": "store_true"}
    converter = date.fromisoformat if arg_type is date else arg_type
    kwargs = {"nargs": "+"} if get_origin(arg_type) is Sequence else {"type": converter}
    if parameter.default is parameter.empty:
        return {**kwargs, "required": True}
    return {**kwargs, "default": parameter.default, "help": "default: %(default)r"}


def run(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Parse `argv`, run the selected command and print the location of any intermediate results."""
    logging.basicConfig(
        level=logging.WARNING, format="%(levelname)s %(name)s: %(message)s"
    )
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    num_rows = options.pop("show")
    spark = build_session(f"topicmill {command.__name__}")
    result = command(spark, **options)
    if result is not None:
        result.show(num_rows, truncate=80)
    if has_shared_folder(spark) and Location(spark, get_run_folder(spark)).children():
        print(
            f"Intermediate results, which may now be deleted: {get_run_folder(spark)}",
            file=sys.stderr,
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command selected by the command-line arguments."""
    run(build_parser(), argv)
