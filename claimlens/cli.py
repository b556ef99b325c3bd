"""Command-line interface: ``claimlens COMMAND --input DIR --output DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from claimlens.commands import COMMANDS, STREAMS
from claimlens.errors import ClaimLensError
from claimlens.plans.catalogue import all_queries
from claimlens.session import session_builder
from claimlens.settings import DEFAULTS, Settings
from claimlens.workspace import Workspace

log = logging.getLogger("claimlens")

_PREVIEW_ROWS = 50
_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_SCALAR_SETTINGS = [
    field for field in fields(Settings) if field.type in (bool, int, float, str)
]

_POSITIONALS = {
    "folder": {"help": "folder of delivered CSV files"},
    "run_id": {"help": "the training run whose version shall serve"},
    "jdbc_url": {"help": "JDBC URL of the dashboard's database"},
    "stream_name": {"choices": list(STREAMS)},
    "inboxes": {"nargs": "+", "help": "one folder for each input of the stream"},
    "query_name": {
        "choices": list(all_queries()),
        "metavar": "QUERY",
        "help": "%(choices)s",
    },
}
_OPTIONS = {
    "as_of": {
        **_DATE_ARG_OPTIONS,
        "help": "add late labels, and use only what was known before this month",
    },
    "run_date": {
        **_DATE_ARG_OPTIONS,
        "default": date.today(),
        "help": "date of the run (default: today)",
    },
    "first": {**_DATE_ARG_OPTIONS, "help": "first day of the range"},
    "last": {**_DATE_ARG_OPTIONS, "help": "last day of the range"},
    "sampled": {"action": "store_true", "help": "measure a sample of each day"},
    "every": {
        "help": "keep running at this interval, such as '1 hour'; else stop when caught up"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        settings = _resolve_settings(args)
        spark = session_builder(f"claimlens {args.command.__name__}").getOrCreate()
        workspace = Workspace(spark, args.input, args.output, settings)
        kwargs = {
            name: getattr(args, name) for name in _get_parameter_names(args.command)
        }
        result = args.command(workspace, **kwargs)
    except ClaimLensError as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(_PREVIEW_ROWS, truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimlens")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder that the jobs write to"
        )
        for name in _get_parameter_names(command):
            if name in _POSITIONALS:
                subparser.add_argument(name, **_POSITIONALS[name])
            else:
                subparser.add_argument(f"--{_to_kebab_case(name)}", **_OPTIONS[name])
        _add_settings_arguments(subparser)
    return parser


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "settings", "These options override the settings file."
    )
    group.add_argument("--settings", metavar="FILE", help="TOML file of settings")
    for field in _SCALAR_SETTINGS:
        bool_kwargs = {"action": argparse.BooleanOptionalAction}
        kwargs = bool_kwargs if field.type is bool else {"type": field.type}
        group.add_argument(
            f"--{_to_kebab_case(field.name)}",
            help=f"default: {field.default}",
            **kwargs,
        )


def _resolve_settings(args: argparse.Namespace) -> Settings:
    base = Settings.from_file(args.settings) if args.settings else DEFAULTS
    overrides = {field.name: getattr(args, field.name) for field in _SCALAR_SETTINGS}
    return replace(
        base, **{name: value for name, value in overrides.items() if value is not None}
    )


def _get_parameter_names(command: Callable) -> list[str]:
    return list(inspect.signature(command).parameters)[1:]


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
