"""Command-line interface. Each query and job is a subcommand, with its keyword-only parameters as options."""

from __future__ import annotations

import argparse
import inspect
import os
import re
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException

from postvigil import catalog
from postvigil.jobs.publish import SECRET_VARIABLE
from postvigil.session import build_session
from postvigil.sources.scratch import Scratch
from postvigil.streaming.runner import StreamRun

# Command-line arguments are visible to other users on the host, so secrets are read from the environment.
_EXCLUDED_PARAMETERS = {"secret"}

_SOURCE_HELP = {
    "data_dir": "the folder with the input and lookup tables",
    "input_path": "the file to read",
    "store_dir": "the folder of the listing store",
}
_OPTION_KWARGS_BY_TYPE = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "Sequence[str]": {"nargs": "+"},
    "str": {},
}
_PATH_ERRORS = {
    "PATH_NOT_FOUND": "{path} does not exist",
    "PATH_ALREADY_EXISTS": "{outputPath} exists already; choose another name or folder",
}


def build_parser(commands: Mapping[str, Callable]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per function."""
    parser = argparse.ArgumentParser(
        prog="postvigil", description="Crisis-signal analytics over community posts."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, function in commands.items():
        description = re.sub(r":func:|`", "", inspect.getdoc(function))
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(function=function)
        source_param = list(inspect.signature(function).parameters)[1]
        subparser.add_argument(source_param, help=_SOURCE_HELP[source_param])
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet instead of showing its start",
        )
        for param in _keyword_parameters(function):
            kwargs = _OPTION_KWARGS_BY_TYPE[param.annotation.removesuffix(" | None")]
            help_text = None if param.default is None else f"default: {param.default}"
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                default=argparse.SUPPRESS,
                help=help_text,
                **kwargs,
            )
    return parser


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected command and clean up its intermediate tables. ``commands`` defaults to the catalog."""
    options = vars(build_parser(commands or catalog.get_commands()).parse_args(argv))
    function = options.pop("function")
    output_path = options.pop("save")
    if "secret" in inspect.signature(function).parameters and not os.environ.get(
        SECRET_VARIABLE
    ):
        sys.exit(
            f"postvigil: set {SECRET_VARIABLE}, so that pseudonyms stay the same from run to run"
        )
    try:
        with Scratch(build_session()) as scratch:
            result_df = function(scratch.spark, **options)
            if output_path:
                result_df.write.parquet(output_path)
            else:
                result_df.show(truncate=60)
    except ValueError as error:
        sys.exit(f"postvigil: {error}")
    except AnalysisException as error:
        if error.getCondition() not in _PATH_ERRORS:
            raise
        sys.exit(
            f"postvigil: {_PATH_ERRORS[error.getCondition()].format(**error.getMessageParameters())}"
        )


def _keyword_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = list(inspect.signature(function).parameters.values())
    if function.__module__.startswith("postvigil.streaming"):
        parameters += inspect.signature(StreamRun).parameters.values()
    return [
        p
        for p in parameters
        if p.kind is p.KEYWORD_ONLY and p.name not in _EXCLUDED_PARAMETERS
    ]
