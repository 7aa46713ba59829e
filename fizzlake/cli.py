"""Command-line interface: ``python -m fizzlake COMMAND --option VALUE``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from fizzlake.commands import COMMANDS, CommandFailed
from fizzlake.lake import DEFAULT_DATABASE, Lake
from fizzlake.session import build_session
from fizzlake.sources.storage import temporary_stages

PREVIEW_ROWS = 50

OPTION_HELP = {
    "archive": "the table of landed files with their bodies",
    "bronze": "the raw rows to read; the lake's own bronze if left out",
    "channels": "the channel file, as CSV or Parquet",
    "control": "the control items, as JSON or Parquet",
    "data_dir": "a folder with one NAME.parquet per input table",
    "feed": "take only this feed's files",
    "file_format": "parquet or orc",
    "gold": "the folder for the five gold tables; the lake's own if left out",
    "inbox": "the folder in which Parquet files arrive",
    "interval": "the time between batches; if left out, stop when the inbox is worked off",
    "landing": "the landing folder, with one subfolder per feed",
    "layer": "bronze, silver or gold",
    "months": "the months to restate, like 2024-11,2024-12",
    "name": "its name, as listed in docs/queries.md",
    "null_safe": "give nulls members of their own, so that no fact has a null key",
    "output": "the folder to write to",
    "requests": "the table of stored run requests",
    "run_id": "names the run, so that a later attempt can resume it",
    "sales": "a tab-separated sales file, or a bronze table",
    "silver": "the silver table; the lake's own if left out",
    "size_mb": "the size of the load, which decides its size class",
    "source": "the table or gold folder to check; the lake's own if left out",
    "star": "the folder of a saved product star",
    "table_name": "the feed's name",
    "version": "a version that publish-gold reported",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its result or a preview of it, and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    local_cores = options.pop("local_cores")
    spark = SparkSession.getActiveSession() or build_session(
        command.__name__, local_cores
    )
    context = spark
    if "lake" in options:
        context = Lake(spark, options.pop("lake"), options.pop("database"))
    try:
        with temporary_stages(spark):
            _show(command(context, **options))
    except (CommandFailed, FileExistsError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fizzlake", description="Jobs of the beverage sales lake."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        _add_options(
            subparsers.add_parser(name, help=help_text, description=help_text), command
        )
    return parser


def _show(result: object) -> None:
    if isinstance(result, DataFrame):
        result.show(PREVIEW_ROWS, truncate=60)
    else:
        print(result)


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    context_parameter, *parameters = inspect.signature(command).parameters.values()
    parser.set_defaults(command=command)
    if context_parameter.annotation is Lake:
        parser.add_argument("--lake", required=True, help="the lake's root folder")
        parser.add_argument(
            "--database", default=DEFAULT_DATABASE, help="its catalog database"
        )
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, help=OPTION_HELP[parameter.name], **_get_argument_kwargs(parameter)
        )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine instead of a cluster"
    )


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict:
    """Return ``add_argument`` kwargs for a boolean flag or a value of the first annotated type."""
    arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    if arg_type is bool:
        return {"action": "store_true"}
    if parameter.default is parameter.empty:
        return {"type": arg_type, "required": True}
    return {"type": arg_type, "default": parameter.default}
