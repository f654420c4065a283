"""Command-line interface with one subcommand per ``Deployment`` job."""

import argparse
import inspect
import logging
import signal
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from threading import Event

from barflow import catalog
from barflow.deployment import LIVE_VIEWS, SILVER_RULES, Deployment, Stopped
from barflow.plans.gold_loads import LoadFailedError
from barflow.schemas import GOLD_TABLES
from barflow.session import build_session
from barflow.settings import Settings, SettingsError
from barflow.sources.warehouse import build_create_table_sql

log = logging.getLogger(__name__)

# Options for argparse's add_argument, keyed by job parameter name.
_ARGUMENTS = {
    "once": {"action": "store_true", "help": "work through what is there, then end"},
    "keep": {"choices": SILVER_RULES, "help": "which of a second's updates to keep"},
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "local unless it has an offset; or now",
    },
    "hours": {
        "type": int,
        "help": "hours to load; more than 1 picks up rows that came late",
    },
    "first": {
        "type": datetime.fromisoformat,
        "help": "first local hour, such as 2025-03-04T09",
    },
    "last": {
        "type": datetime.fromisoformat,
        "help": "last local hour, which is included",
    },
    "view": {"choices": LIVE_VIEWS},
    "name": {
        "choices": catalog.queries(),
        "metavar": "name",
        "help": "see the command queries",
    },
    "models": {"help": "a folder that fit-forecasts has written"},
    "output": {"help": "a folder that does not exist yet"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _parser()
    arguments = vars(parser.parse_args(argv))
    command, settings_path, lake = (
        arguments.pop(name) for name in ("command", "settings", "lake")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barflow").setLevel(logging.INFO)
    try:
        if command == "queries":
            for name, query in catalog.queries().items():
                print(f"{name:30}{catalog.get_doc_summary(query)}")
        elif command == "ddl":
            print(
                *[build_create_table_sql(table, **arguments) for table in GOLD_TABLES],
                sep="\n\n",
            )
        else:
            _run_job(command, Settings.load(settings_path, lake), arguments)
    except SettingsError as error:
        parser.error(str(error))
    except LoadFailedError as error:
        log.error("The load is incomplete: %s", error)
        return 1
    except Stopped as source:
        log.info("Stopped before %s appeared", source)
    return 0


def _run_job(command: str, settings: Settings, arguments: dict) -> None:
    spark = build_session(f"barflow {command}", settings.spark)
    job = getattr(Deployment, command.replace("-", "_"))
    if "once" not in arguments:
        job(Deployment(spark, settings), **arguments)
        return
    with _stop_on_signal() as stop_event:
        job(Deployment(spark, settings, stop_event), **arguments)


@contextmanager
def _stop_on_signal() -> Iterator[Event]:
    """Yield an event that is set on SIGINT or SIGTERM so that streams can shut down gracefully."""
    stop_event = Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set()) for sig in signals
    }
    try:
        yield stop_event
    finally:
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barflow", description="Market-bar data on Spark."
    )
    parser.add_argument("--settings", help="a TOML file; see settings.example.toml")
    parser.add_argument(
        "--lake", help="the folder of all tables; overrides the settings"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in vars(Deployment).items():
        if inspect.isfunction(job) and not name.startswith("_"):
            summary = catalog.get_doc_summary(job)
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=summary, description=summary
            )
            for parameter in list(inspect.signature(job).parameters.values())[1:]:
                _add_argument(subparser, parameter)
    subparsers.add_parser("queries", help="List the queries.")
    ddl = subparsers.add_parser(
        "ddl", help="Print the SQL that creates the warehouse's tables."
    )
    ddl.add_argument(
        "--with-clustering", action="store_true", help="add CLUSTER BY clauses"
    )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    options = _ARGUMENTS[parameter.name]
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
    else:
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(flag, default=parameter.default, **options)
