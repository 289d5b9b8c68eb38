"""The command line: one command per job, each run under an environment from a settings file."""

import argparse
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from logsieve.models.registry import ModelRegistry
from logsieve.plans import ingest, scoring, status
from logsieve.session import build_session
from logsieve.settings import Environment
from logsieve.streaming import landing, live

Command = Callable[[SparkSession, Environment, argparse.Namespace], None]


def _run_ingest(
    spark: SparkSession, environment: Environment, options: argparse.Namespace
) -> None:
    """Ingest a table of log lines, or one period of it, once."""
    locations = (options.lines, options.geo_ranges, environment.store)
    ingest_kwargs = {"contract": environment.contract, "program": environment.program}
    if options.lenient:
        ingest.ingest_leniently(spark, *locations, program=environment.program)
    elif options.start:
        duration = timedelta(hours=options.hours)
        ingest.ingest_period(
            spark, *locations, options.start, duration, **ingest_kwargs
        )
    else:
        ingest.ingest(spark, *locations, **ingest_kwargs)


def _run_replay(
    spark: SparkSession, environment: Environment, options: argparse.Namespace
) -> None:
    """Finish ingesting the quarantined lines that pass the environment's contract."""
    ingest.replay_lines(
        spark, options.geo_ranges, environment.store, environment.contract
    )


def _run_backfill(
    spark: SparkSession, environment: Environment, options: argparse.Namespace
) -> None:
    """Score the whole raw table with complete windows, as a batch of its own."""
    store, bundle = environment.store, None
    if options.models:
        bundle = ModelRegistry(spark, store.location("models")).load_current()
        if bundle is None:
            raise SystemExit(f"there is no model in {store.location('models')}")
    scoring.backfill(
        spark,
        store.raw.path,
        store,
        bundle=bundle,
        suite=environment.suite,
        alert_threshold=environment.alert_threshold,
        alert_sink=environment.alert_sink,
        environment=environment.name,
    )


def _run_monitor(
    spark: SparkSession, environment: Environment, options: argparse.Namespace
) -> None:
    """Check the store once, and print the verdicts."""
    status.monitor_now(spark, environment)
    status.get_current_status(spark, environment.store).show(100, truncate=False)


def _run_tail(
    spark: SparkSession, environment: Environment, options: argparse.Namespace
) -> None:
    """Keep appending arriving text files to the store's table of log lines."""
    interval = environment.batch_interval
    query = landing.start_tailing(
        spark, options.logs, environment.store, interval=interval
    )
    query.awaitTermination()


def _run_live(
    spark: SparkSession, environment: Environment, options: argparse.Namespace
) -> None:
    """Keep ingesting, scoring and monitoring, until one of the three fails."""
    with live.run_live(spark, options.lines, options.geo_ranges, environment):
        spark.streams.awaitAnyTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logsieve", description=__doc__)
    parser.add_argument(
        "--settings", required=True, help="JSON or YAML file of environments"
    )
    parser.add_argument("--environment", required=True, help="its section to use")
    parser.add_argument(
        "--master", help="where Spark runs (default: as spark-submit says)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    ingest_parser = add_command("ingest", _run_ingest)
    live_parser = add_command("live", _run_live)
    for subparser in (ingest_parser, live_parser):
        subparser.add_argument(
            "lines", help="Parquet with line_id, received_at and line"
        )
    for subparser in (ingest_parser, live_parser, add_command("replay", _run_replay)):
        subparser.add_argument(
            "geo_ranges", help="Parquet with ip_start, ip_end and country"
        )
    mode_group = ingest_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--lenient", action="store_true", help="skip the contract and the key check"
    )
    mode_group.add_argument(
        "--start",
        type=datetime.fromisoformat,
        help="take one period, such as 2026-01-02T12:00Z",
    )
    ingest_parser.add_argument(
        "--hours", type=float, default=24, help="that period's length (default: 24)"
    )
    add_command("backfill", _run_backfill).add_argument(
        "--models",
        action="store_true",
        help="use the newest models instead of the rule",
    )
    add_command("monitor", _run_monitor)
    add_command("tail", _run_tail).add_argument(
        "logs", help="folder in which finished text files arrive"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    environment = Environment.load(options.settings, options.environment)
    spark = build_session(
        f"logsieve-{environment.name}", options.master, environment.spark
    )
    options.run(spark, environment, options)
