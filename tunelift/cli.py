"""Measure and predict what music does for short videos."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from tunelift.catalog import all_reports, get_docstring_summary
from tunelift.commands import modelling, reporting, stages, upkeep
from tunelift.records.music import SCENARIOS
from tunelift.session import build_session
from tunelift.sources.topics import START_POSITIONS

COMMANDS = (
    *stages.COMMANDS,
    *modelling.COMMANDS,
    *upkeep.COMMANDS,
    *reporting.COMMANDS,
)


def _interval(text: str) -> str | None:
    return None if text == "once" else text


OPTIONS = {
    "channels": {"help": "ids of the channels to show", "nargs": "+"},
    "comments": {"help": "folder of a saved pipeline that predicts comments"},
    "countries": {"help": "codes of the countries whose charts count", "nargs": "+"},
    "csv": {"help": "folder under which the chart's CSV files lie"},
    "data": {"help": "folder of the input tables"},
    "depths": {"help": "tree depths to try", "nargs": "+", "type": int},
    "echo": {
        "help": "also print the first events of each batch",
        "action": "store_true",
    },
    "events": {
        "help": "folder of upload events, one JSON line each; relay also follows a .jsonl or .ndjson file"
    },
    "every": {
        "help": "time between batches, or 'once' to stop when the input is used up",
        "type": _interval,
    },
    "history": {
        "help": "training data: JSON lines, or a table whose name ends in .parquet"
    },
    "index": {"help": "es://host:port/name, or the folder of a table"},
    "job": {
        "help": "folder for this job's progress and results; give it again to resume"
    },
    "likes": {"help": "folder of a saved pipeline that predicts likes"},
    "models": {"help": "folder of the saved models"},
    "music": {
        "help": "show no, other or chart music",
        "nargs": "+",
        "type": int,
        "choices": SCENARIOS,
    },
    "name": {
        "help": "a report named by 'tunelift list'",
        "choices": all_reports(),
        "metavar": "NAME",
    },
    "output": {"help": "folder for the result"},
    "patience": {
        "help": "seconds for which a short waits for its music to be recognized",
        "type": int,
    },
    "rejects": {"help": "folder for the input that is set aside"},
    "responses": {"help": "folder with one folder of JSON lines per kind of response"},
    "since": {
        "help": "the first UTC day of publication to show",
        "type": date.fromisoformat,
    },
    "sizes": {"help": "numbers of trees to try", "nargs": "+", "type": int},
    "snapshot": {
        "help": "folder of the chart snapshot; to read, also a plain file of JSON lines"
    },
    "start": {"help": "where a new job starts reading", "choices": START_POSITIONS},
    "subscribers": {
        "help": "the fewest subscribers of the channels to show",
        "type": int,
    },
    "table": {"help": "the live table to keep", "choices": upkeep.MONITORS},
    "today": {
        "help": "the last day of the snapshot; without it, the latest in the chart",
        "type": date.fromisoformat,
    },
    "topic": {
        "help": "kafka://servers/name, a folder of JSON lines, or a table whose name ends in .parquet"
    },
    "trees": {"help": "trees per model", "type": int},
    "until": {
        "help": "the last UTC day of publication to show",
        "type": date.fromisoformat,
    },
    "version": {"help": "number of the version", "type": int},
    "views": {"help": "folder of a saved pipeline that predicts views"},
}


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per command function, with an option for each of its parameters but the session."""
    parser = argparse.ArgumentParser(prog="tunelift", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    subcommands.add_parser(
        "list", help="Name the reports and say what each is for."
    ).set_defaults(command=None)
    for command in COMMANDS:
        about = get_docstring_summary(command)
        subcommand = subcommands.add_parser(
            command.__name__.replace("_", "-"), help=about, description=about
        )
        subcommand.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            option = dict(
                OPTIONS[parameter.name], required=parameter.default is parameter.empty
            )
            if not option["required"] and parameter.default is not None:
                option |= {
                    "default": parameter.default,
                    "help": f"{option['help']} (default: %(default)s)",
                }
            subcommand.add_argument(f"--{parameter.name}", **option)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A failure is raised, so the process ends with a status other than 0."""
    options = vars(build_parser().parse_args(arguments))
    command = options.pop("command")
    if command is None:
        for name, report in all_reports().items():
            print(f"{name}: {get_docstring_summary(report)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tunelift").setLevel(logging.INFO)
    command(build_session(f"tunelift {command.__name__}"), **options)
