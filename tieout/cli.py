"""Command-line interface. Run ``python -m tieout <command>``, or submit the same module with ``spark-submit``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date, datetime
from decimal import Decimal
from importlib import import_module

from pyspark.sql import DataFrame

from tieout import queries
from tieout.errors import TieoutError
from tieout.jobs.close import close_from_files
from tieout.jobs.exports import export_stored_marts
from tieout.jobs.handover import verify_run_folder
from tieout.jobs.layers import check_stored_staging
from tieout.jobs.loading import compact_store, load_run_folders
from tieout.jobs.rates import extract_rate_files, load_rate_file
from tieout.jobs.refresh import follow_warehouse
from tieout.jobs.waivers import apply_waiver_file
from tieout.jobs.warehouse_audit import audit_warehouse
from tieout.session import start_session

Command = Callable[..., DataFrame]

# Option value parsers, keyed by the type of the option's default.
_PARSERS = {
    type(None): str,
    str: str,
    int: int,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def get_commands() -> dict[str, Command]:
    """Return the commands by name: the jobs that read files or stored layers, plus all public queries."""
    commands = [
        verify_run_folder,
        load_run_folders,
        extract_rate_files,
        load_rate_file,
        close_from_files,
    ]
    commands += [check_stored_staging, export_stored_marts, apply_waiver_file]
    commands += [compact_store, follow_warehouse, audit_warehouse]
    for module_info in pkgutil.iter_modules(queries.__path__):
        if not module_info.ispkg:
            module = import_module(f"{queries.__name__}.{module_info.name}")
            commands += [
                function
                for name, function in inspect.getmembers(module, inspect.isfunction)
                if function.__module__ == module.__name__ and not name.startswith("_")
            ]
    return {function.__name__: function for function in commands}


def _get_parameters(command: Command) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(command).parameters.items()
        if name != "spark"
    ]


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    if is_dataclass(default):
        for field in fields(default):
            _add_option(parser, field.name, getattr(default, field.name))
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif type(default) in _PARSERS:
        parser.add_argument(
            flag,
            type=_PARSERS[type(default)],
            default=default,
            help=f"default: {default}",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command.

    Dataclass parameters (``Policy``, ``Terms``, ``Period``) are expanded into one option per field.
    """
    parser = argparse.ArgumentParser(
        prog="tieout", description="Tie out billing, provider, bank and ledger."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in sorted(get_commands().items()):
        summary = inspect.getdoc(command).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for parameter in _get_parameters(command):
            if parameter.default is parameter.empty:
                subparser.add_argument(
                    parameter.name, nargs=None if parameter.annotation is str else "+"
                )
            else:
                _add_option(subparser, parameter.name, parameter.default)
        subparser.add_argument(
            "--save-to",
            help="write the result to this new folder instead of showing its start",
        )
    return parser


def _resolve_argument(
    parameter: inspect.Parameter, options: argparse.Namespace
) -> object:
    default = parameter.default
    if is_dataclass(default):
        return replace(
            default,
            **{field.name: getattr(options, field.name) for field in fields(default)},
        )
    return getattr(options, parameter.name, default)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tieout").setLevel(logging.INFO)
    command = get_commands()[options.command]
    kwargs = {
        parameter.name: _resolve_argument(parameter, options)
        for parameter in _get_parameters(command)
    }
    try:
        result = command(start_session(), **kwargs)
    except TieoutError as error:
        logging.getLogger("tieout").error("%s", error)
        return 1
    if options.save_to:
        result.write.parquet(options.save_to)
    else:
        result.show(truncate=40)
    return 0
