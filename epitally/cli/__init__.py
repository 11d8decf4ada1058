"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from epitally.cli.commands import COMMANDS
from epitally.cli.options import FETCH_OPTIONS, OPTIONS, SETTINGS_OPTIONS
from epitally.operators.indices import IndexSettings
from epitally.session import get_session
from epitally.sources.live_feed import FetchSettings

# Parameters that expand into several CLI options, mapped to their settings class and options.
OPTION_GROUPS = {
    "settings": (IndexSettings, SETTINGS_OPTIONS),
    "fetching": (FetchSettings, FETCH_OPTIONS),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("epitally").setLevel(logging.INFO)
    command = arguments.pop("command")
    for group, (settings_cls, names) in OPTION_GROUPS.items():
        if group in inspect.signature(command).parameters:
            arguments[group] = settings_cls(
                **{name: arguments.pop(name) for name in names}
            )
    command(get_session(f"epitally {command.__name__}"), **arguments)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser that exposes each command's parameters, except the session, as options."""
    parser = argparse.ArgumentParser(
        prog="epitally", description="Daily case counts on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option, default in _get_command_options(command).items():
            required = default is inspect.Parameter.empty
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                required=required,
                default=None if required else default,
                **OPTIONS[option],
            )
    return parser


def _get_command_options(command: Callable) -> dict[str, object]:
    _, *parameters = inspect.signature(command).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in parameters}
    for group, (settings_cls, names) in OPTION_GROUPS.items():
        if defaults.pop(group, None) is not None:
            defaults |= {name: getattr(settings_cls(), name) for name in names}
    return defaults
