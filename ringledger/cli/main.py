"""Command-line argument parsing and command dispatch."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date

from ringledger.cli import commands
from ringledger.operators.search import SearchCriteria
from ringledger.queries.catalog import get_all_queries, get_public_functions
from ringledger.session import build_session
from ringledger.storage.exports import export_csv
from ringledger.storage.warehouse import Warehouse


def search_criteria(text: str) -> SearchCriteria:
    """Parse a JSON object into :class:`SearchCriteria`; its keys must be field names."""
    return SearchCriteria(**json.loads(text))


_POSITIONAL_CHOICES = {
    "action": ["init", "migrate", "sync", "verify", "compare"],
    "view": ["profile", "bulk", "porting", "porting-history", "health"],
    "job": list(commands.STREAMS),
    "name": sorted(get_all_queries()),
}
_OPTIONS = {
    "drop": {"help": "folder of .ldif and .ldif.gz exports"},
    "exports": {"help": "folder of text exports"},
    "logs": {"help": "folder of switch logs"},
    "sheet": {"help": "the audit sheet as CSV"},
    "rules": {"help": "the roaming prefix rules as CSV or Parquet"},
    "requests": {"help": "all reserve and undo requests as CSV or Parquet"},
    "numbers": {"help": "text file with one number or IMSI per line"},
    "path": {"help": "the data to read"},
    "table": {"help": "folder name of a table in the warehouse"},
    "model": {"help": "folder of the saved model"},
    "to": {"help": "new folder for the CSV output"},
    "run_date": {"type": date.fromisoformat, "help": "date of the run, as YYYY-MM-DD"},
    "day": {"type": date.fromisoformat, "help": "day to read, as YYYY-MM-DD"},
    "start": {
        "type": date.fromisoformat,
        "help": "first day of the period, as YYYY-MM-DD",
    },
    "end": {
        "type": date.fromisoformat,
        "help": "last day of the period, as YYYY-MM-DD",
    },
    "subscriber_days": {"type": int, "help": "days of snapshots to keep (%(default)s)"},
    "porting_days": {
        "type": int,
        "help": "days of porting records to keep (%(default)s)",
    },
    "keep_days": {"type": int, "help": "days of reports to keep (%(default)s)"},
    "issue": {"help": "keep only this kind of issue"},
    "text": {"help": "keep only rows that contain this text"},
    "criteria": {"type": search_criteria, "help": 'JSON, such as {"ticks": ["215"]}'},
    "interval": {
        "help": "keep running and look for input this often, such as '1 minute'"
    },
    "or_all": {
        "action": "store_true",
        "help": "load all exports if none is of the run date",
    },
    "reload": {"action": "store_true", "help": "also replace dates that are stored"},
    "summary": {
        "action": "store_true",
        "help": "count the matches instead of listing them",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per public function in :mod:`ringledger.cli.commands`."""
    parser = argparse.ArgumentParser(prog="ringledger")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in get_public_functions(commands).items():
        subparser = subparsers.add_parser(name.replace("_", "-"), help=command.__doc__)
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--warehouse", required=True, help="root folder of the tables"
        )
        subparser.add_argument(
            "--location",
            action="append",
            default=[],
            metavar="TABLE=PATH",
            help="move one table",
        )
        signature = inspect.signature(command)
        for parameter in list(signature.parameters.values())[1:]:
            _add_option(subparser, parameter)
        if signature.return_annotation is not None:
            subparser.add_argument(
                "--out", help="write the whole result as CSV to this new folder"
            )
            subparser.add_argument(
                "--rows", type=int, default=100, help="rows to show (%(default)s)"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, exiting with a non-zero status on any failure."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ringledger").setLevel(logging.INFO)

    command = options.pop("command")
    out_dir = options.pop("out", None)
    max_rows = options.pop("rows", 0)
    locations = dict(location.split("=", 1) for location in options.pop("location"))
    warehouse = Warehouse(build_session(), options.pop("warehouse"), **locations)
    result_df = command(warehouse, **options)
    if out_dir:
        export_csv(result_df, out_dir)
    elif result_df is not None:
        result_df.orderBy(*result_df.columns).show(max_rows, truncate=False)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name = parameter.name
    if name in _POSITIONAL_CHOICES:
        parser.add_argument(
            name, choices=_POSITIONAL_CHOICES[name], metavar=name, help="%(choices)s"
        )
        return
    is_required = parameter.default is parameter.empty
    kwargs = {"required": True} if is_required else {"default": parameter.default}
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs, **_OPTIONS[name])
