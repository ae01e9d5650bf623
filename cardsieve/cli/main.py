"""Run the library's jobs from the command line.

A TOPIC is a directory or kafka://host:port/name. Tables are stored as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from cardsieve.cli import live, publishing, tables
from cardsieve.jobs.detector import MODES
from cardsieve.rules import DEFAULT_THRESHOLDS, Thresholds
from cardsieve.session import build_session
from cardsieve.streaming.run import StreamRun

# Each command parameter maps to the option of the same name, except for the injected ``spark``,
# ``thresholds`` and ``run``. An option is required unless its parameter has a default.
_OPTIONS: dict[str, dict] = {
    "archive": {"help": "table of transactions"},
    "cards": {"help": "table of cards"},
    "charges": {"help": "table of bare charges"},
    "checkpoint": {"help": "where a live job keeps its progress"},
    "close": {"action": "store_true", "help": "end the topic for good"},
    "data_dir": {"help": "folder of tables"},
    "first_day": {"type": date.fromisoformat, "help": "first UTC date"},
    "health": {
        "help": "table that keeps throughput, backlog, latency and losses per batch"
    },
    "interval_s": {
        "type": float,
        "help": "keep running, with a micro-batch this often",
    },
    "journal": {"help": "table that keeps the alerts with their transaction ids"},
    "last_day": {"type": date.fromisoformat, "help": "last UTC date"},
    "ledger": {"help": "table of the messages counted so far"},
    "lines": {"help": "text files with one JSON message per line"},
    "load": {"help": "name of this delivery; a folder topic takes each name once"},
    "location_store": {"help": "store of users' last locations"},
    "max_delay_s": {"type": int, "help": "seconds to wait for stragglers"},
    "min_score": {"type": float, "help": "score from which to alert"},
    "mode": {"choices": MODES, "help": "the rules in series, or side by side"},
    "model": {"help": "folder of the fraud model"},
    "name": {
        "help": "module and function in cardsieve.plans, such as rules.cascade_alerts"
    },
    "once": {
        "action": "store_true",
        "help": "report a payment once, not for every trigger",
    },
    "quarantine": {"help": "table for the rows that cannot be used"},
    "radius_m": {"type": float, "help": "greatest distance from home"},
    "seed": {"type": int, "help": "seed of all random draws"},
    "sink": {"metavar": "TOPIC", "help": "topic to publish to"},
    "slack_s": {
        "type": int,
        "help": "seconds by which the topic may be read out of order",
    },
    "source": {"metavar": "TOPIC", "help": "topic to read"},
    "start_from": {"help": "table with which to fill the target if it is new"},
    "tap": {"action": "store_true", "help": "print decoded payments"},
    "tap_log": {"help": "folder in which to log the decoded payments as text"},
    "target": {"help": "where to store the result"},
    "users": {"help": "table of users and their homes"},
    "verdicts": {"help": "table of analysts' verdicts"},
}

_COMMANDS = (*live.COMMANDS, *publishing.COMMANDS, *tables.COMMANDS)
_RUN_OPTIONS = ("checkpoint", "interval_s", "slack_s")


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "run":
        for name in _RUN_OPTIONS:
            _add_options(parser, inspect.signature(StreamRun).parameters[name])
    elif parameter.name == "thresholds":
        group = parser.add_argument_group("thresholds of the rules")
        for name, value in asdict(DEFAULT_THRESHOLDS).items():
            group.add_argument(
                f"--{_to_kebab_case(name)}",
                type=type(value),
                default=value,
                help="default: %(default)s",
            )
    elif parameter.name != "spark":
        required = parameter.default is parameter.empty
        kwargs = {"required": True} if required else {"default": parameter.default}
        parser.add_argument(
            f"--{_to_kebab_case(parameter.name)}", **_OPTIONS[parameter.name], **kwargs
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(prog="cardsieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            _add_options(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    parameters = inspect.signature(command).parameters
    if "thresholds" in parameters:
        options["thresholds"] = Thresholds(
            **{name: options.pop(name) for name in asdict(DEFAULT_THRESHOLDS)}
        )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cardsieve").setLevel(logging.INFO)
    spark = build_session(f"cardsieve {_to_kebab_case(command.__name__)}")
    if "run" in parameters:
        with StreamRun(spark, *map(options.pop, _RUN_OPTIONS)) as run:
            command(run, **options)
    else:
        command(spark, **options)
