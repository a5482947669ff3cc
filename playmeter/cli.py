"""Command-line interface: one subcommand per job, ``query`` for named reports, and ``sql`` for ad hoc queries.

Options are derived from each function's signature, so the two stay in sync. The exit status is 1
if the job refuses to run or any of its checks fails, so a scheduler can detect the failure.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from playmeter.catalogue import JOBS, QUERIES, TABLES
from playmeter.outcome import JobError, Outcome
from playmeter.session import build_session
from playmeter.sources.brokers import KafkaBroker
from playmeter.sources.lake import Lake
from playmeter.sources.tables import TableSpec
from playmeter.views import run_sql


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def seconds(text: str) -> timedelta:
    """Parse a duration in seconds."""
    return timedelta(seconds=float(text))


def table(name: str) -> TableSpec:
    """Look up a table spec by name."""
    if name not in TABLES:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(sorted(TABLES))}")
    return TABLES[name]


def retention(text: str) -> dict[str, timedelta]:
    """Parse retention periods in the format 'source=hours,source=hours'."""
    return {
        source: timedelta(hours=float(hours))
        for source, hours in (item.split("=") for item in text.split(","))
    }


def _date_option(description: str) -> dict:
    return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD", "help": description}


def _folder(description: str) -> dict:
    return {"metavar": "DIR", "help": description}


# argparse settings for each job or query parameter.
OPTIONS = {
    "as_of": {
        "type": instant,
        "metavar": "INSTANT",
        "help": "the instant that counts as now (default: now)",
    },
    "since": {
        "type": instant,
        "metavar": "INSTANT",
        "help": "look only at data from this instant on",
    },
    "day": _date_option("the UTC day to work on"),
    "days": {**_date_option("only these UTC days (default: all)"), "nargs": "+"},
    "first_day": _date_option("the first UTC day"),
    "last_day": _date_option("the last UTC day"),
    "control_day": _date_option(
        "the UTC day that must have player events before, and facts after"
    ),
    "every": {
        "type": seconds,
        "metavar": "SECONDS",
        "help": "keep running at this interval (default: drain and stop)",
    },
    "span": {
        "type": seconds,
        "metavar": "SECONDS",
        "help": "the length of the time range",
    },
    "length": {"type": int, "metavar": "N", "help": "how many entries to list"},
    "zone": {"help": "the time zone of times shown to people"},
    "table": {"type": table, "metavar": "NAME", "help": "the table to work on"},
    "retention": {
        "type": retention,
        "metavar": "SOURCE=HOURS,...",
        "help": "how long to keep each source's answers",
    },
    "watchlist_dir": _folder("a folder of watchlist JSON files"),
    "new_watchlist_dir": _folder("a new folder for the watchlist files"),
    "target_dir": _folder("the lake to rebuild into (default: scratch space)"),
    "model_dir": _folder("a new folder for the model"),
    "calls_inbox": _folder("where files shaped like api_calls arrive"),
    "messages_inbox": _folder("where files shaped like topic_messages arrive"),
    "players_inbox": _folder("where files shaped like player_events arrive"),
    "viewers_inbox": _folder("where files shaped like viewer_events arrive"),
    "runs_inbox": _folder(
        "where files shaped like job_runs arrive (default: follow the journal)"
    ),
    "forward_dir": _folder(
        "put readings into the inboxes DIR/player_events and DIR/viewer_events"
    ),
    "broker": {
        "metavar": "HOST:PORT,...",
        "help": "Kafka servers (default: topic folders in the lake)",
    },
    "rewind": {"metavar": "TOPIC", "help": "read this topic again from its start"},
    "strict": {
        "action": "store_true",
        "help": "stop at a bad message instead of quarantining it",
    },
    "force": {
        "action": "store_true",
        "help": "promote even if the control day has no player events",
    },
    "backlog": {
        "action": "store_true",
        "help": "first evaluate each quarter of an hour since the alert log ends",
    },
    "redo": {
        "action": "store_true",
        "help": "also look up the titles that already have a category",
    },
    "whole": {"action": "store_true", "help": "rewrite the whole table"},
    "keep_audience": {
        "action": "store_true",
        "help": "leave the stored audience figures as they are",
    },
    "statement": {"metavar": "SQL", "help": "a statement in Spark SQL"},
    "jdbc_url": {"metavar": "URL", "help": "the database to read"},
    "jdbc_source": {
        "metavar": "TABLE",
        "help": "the table or aliased subquery to read there",
    },
}

# Options that make a job write outside the lake.
_OUTPUT_OPTIONS = {
    "broker",
    "forward_dir",
    "model_dir",
    "new_watchlist_dir",
    "target_dir",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="playmeter", description="Game-market analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        command_parser = _add_command(subparsers, name, job, _run_job)
        destination_group = command_parser.add_mutually_exclusive_group()
        destination_group.add_argument(
            "--into",
            metavar="DIR",
            help="write to this branch and leave the lake as it is",
        )
        destination_group.add_argument(
            "--dry-run", action="store_true", help="write to scratch space only"
        )
        if name == "consume":
            help_text = "where in Kafka to start if no position has been saved (default: earliest)"
            command_parser.add_argument(
                "--starting-offsets", choices=["earliest", "latest"], help=help_text
            )
    _add_command(subparsers, "sql", run_sql, _run_query)
    query_parser = subparsers.add_parser(
        "query", help="Compute a named report without changing the lake."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in QUERIES.items():
        _add_command(query_subparsers, name, function, _run_query)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options = {
        name: value
        for name, value in vars(args).items()
        if name in OPTIONS and value is not None
    }
    if "as_of" in args:
        options.setdefault("as_of", datetime.now(UTC))
    try:
        outcome = args.run(spark or build_session(), args, options)
        if args.output:
            outcome.rows.write.parquet(args.output)
        if args.show:
            outcome.rows.show(args.show, truncate=False)
        for name, count in outcome.counts.items():
            print(f"{name}: {count}")
        outcome.require_success()
    except JobError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _add_command(
    subparsers, name: str, function: Callable, handler: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function).replace("``", "")
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(function=function, run=handler)
    parser.add_argument(
        "--lake", required=True, metavar="DIR", help="the folder that holds the tables"
    )
    for parameter in inspect.signature(function).parameters.values():
        if parameter.name in OPTIONS:
            required = (
                parameter.default is parameter.empty and parameter.name != "as_of"
            )
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                **OPTIONS[parameter.name],
            )
    parser.add_argument(
        "--output",
        metavar="DIR",
        help="also write the resulting rows to this new Parquet folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=40,
        metavar="N",
        help="print this many rows (default: 40)",
    )
    return parser


def _run_job(spark: SparkSession, given: argparse.Namespace, options: dict) -> Outcome:
    lake = Lake(spark, given.lake)
    if given.into or given.dry_run:
        lake = lake.branch(given.into)
    if given.dry_run and (external_outputs := sorted(_OUTPUT_OPTIONS & options.keys())):
        raise JobError(
            f"a dry run cannot keep writes away from {', '.join(external_outputs)}"
        )
    if "broker" in options:
        options["broker"] = KafkaBroker(
            spark, options["broker"], vars(given).get("starting_offsets") or "earliest"
        )
    return given.function(lake, **options)


def _run_query(
    spark: SparkSession, given: argparse.Namespace, options: dict
) -> Outcome:
    return Outcome(given.function(spark, given.lake, **options))
