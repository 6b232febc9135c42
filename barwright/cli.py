"""Command-line interface with one subcommand per job and options derived from its signature."""

from __future__ import annotations

import argparse
import functools
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from barwright import schemas
from barwright.jobs import aggregate, archive, cycle, ingest, loads, replies, upkeep
from barwright.plans.catalog import QUERIES
from barwright.settings import DEFAULT_RULES, MAX_HISTORY_DAYS, SessionRules
from barwright.sources.database import DatabaseConfig, get_env_credentials
from barwright.sources.feed import DEFAULT_RATE_LIMIT, RateLimit
from barwright.sources.http_feed import HttpFeed
from barwright.sources.stores import Location
from barwright.streaming import alerts, bars, health, sessions
from barwright.streaming.runner import read_file_stream, run_stream


def run_query(
    spark: SparkSession, name: str, data_dir: str, as_of: datetime
) -> DataFrame:
    """Run a predefined query against a directory of input tables."""
    query = QUERIES[name]
    accepts_as_of = "as_of" in inspect.signature(query).parameters
    return (
        query(spark, data_dir, as_of=as_of) if accepts_as_of else query(spark, data_dir)
    )


JOBS: dict[str, Callable] = {
    "download": archive.download_histories,
    "failed-downloads": archive.failed_downloads,
    "ingest": ingest.ingest_bars,
    "repair-gaps": ingest.repair_gaps,
    "screen-updates": loads.screen_updates,
    "load-updates": loads.load_updates,
    "load-pages": loads.load_pages,
    "build-sessions": aggregate.build_sessions,
    "refresh-sessions": aggregate.refresh_sessions,
    "repair-sessions": aggregate.repair_late_bars,
    "audit-sessions": aggregate.audit_sessions,
    "history": replies.read_history,
    "live": replies.read_live,
    "fetch-live": replies.fetch_listed_live,
    "publish-history": replies.publish_history,
    "publish-live": replies.publish_live,
    "cycle": cycle.run_cycle,
    "retire": upkeep.retire_old_bars,
    "compact": upkeep.compact_bars,
    "query": run_query,
}

# Streaming jobs, each paired with the schema of its input files.
STREAMS = {
    "stream-ingest": (bars.ingest_pages, schemas.PAGES_SCHEMA),
    "stream-first-deliveries": (bars.first_deliveries, schemas.UPDATES_SCHEMA),
    "stream-closed-sessions": (
        sessions.emit_closed_sessions,
        schemas.LOADED_BARS_SCHEMA,
    ),
    "stream-current-sessions": (
        sessions.maintain_current_sessions,
        schemas.UPDATES_SCHEMA,
    ),
    "stream-sessions": (sessions.maintain_sessions, schemas.UPDATES_SCHEMA),
    "stream-gap-alerts": (alerts.maintain_gap_alerts, schemas.LOADED_BARS_SCHEMA),
    "stream-breakout-alerts": (alerts.emit_breakout_alerts, schemas.UPDATES_SCHEMA),
    "stream-feed-health": (health.maintain_feed_health, schemas.PAGES_SCHEMA),
}


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def location(text: str) -> Location:
    """Parse a path or `JDBC_URL#table`. Database credentials are read from the environment."""
    if not text.startswith("jdbc:"):
        return text
    url, separator, table = text.rpartition("#")
    if not separator or not table:
        raise argparse.ArgumentTypeError("a database location must end with #table")
    return DatabaseConfig(url, get_env_credentials()).table(table)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all batch and streaming subcommands."""
    parser = argparse.ArgumentParser(
        "barwright", description="Jobs on hourly price bars."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        command = _add_command(subparsers, name, job)
        if inspect.signature(job).return_annotation == "DataFrame":
            command.add_argument(
                "--result", help="a new folder for the rows; else some are shown"
            )
    for name, (job, _) in STREAMS.items():
        command = _add_command(subparsers, name, job)
        command.add_argument(
            "--inbox", required=True, help="the folder in which files arrive"
        )
        command.add_argument(
            "--progress", required=True, help="the folder of saved progress"
        )
        command.add_argument(
            "--every", help="an interval like '1 minute'; else catch up and stop"
        )
        command.add_argument(
            "--max-files", type=int, help="the most files in one batch"
        )
        command.add_argument(
            "--state-partitions", type=int, help="fixed by the first start"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. Failures propagate, so the process exits with a non-zero status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barwright").setLevel(logging.INFO)
    name = options["command"]
    spark = SparkSession.builder.appName(f"barwright {name}").getOrCreate()
    if name in STREAMS:
        job, schema = STREAMS[name]
        stream = read_file_stream(
            spark, options["inbox"], schema, options.get("max_files")
        )
        bound_job = functools.partial(job, **_build_job_arguments(job, options))
        run_stream(
            stream,
            bound_job,
            options["progress"],
            **_build_job_arguments(run_stream, options),
        )
        return
    result = JOBS[name](spark, **_build_job_arguments(JOBS[name], options))
    if "result" in options:
        result.write.parquet(options["result"])
    elif isinstance(result, DataFrame):
        _show(result)


def _show(rows: DataFrame) -> None:
    """Print a preview. History is shown newest first, with a limit that fits one full history."""
    if "recency" in rows.columns:
        rows.orderBy("symbol", "recency").show(MAX_HISTORY_DAYS, truncate=False)
    else:
        rows.show(truncate=False)


def _add_command(subparsers, name: str, job: Callable) -> argparse.ArgumentParser:
    summary = inspect.getdoc(job).splitlines()[0]
    command = subparsers.add_parser(
        name, help=summary, description=summary, argument_default=argparse.SUPPRESS
    )
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        required = parameter.default is parameter.empty
        flag = (
            parameter.name.removesuffix("_path")
            .removesuffix("_location")
            .replace("_", "-")
        )
        if parameter.name == "rules":
            command.add_argument(
                "--utc-offset", type=int, default=DEFAULT_RULES.utc_offset_hours
            )
            command.add_argument(
                "--open-hour", type=int, default=DEFAULT_RULES.open_hour
            )
        elif parameter.name == "pacing":
            command.add_argument(
                "--connections", type=int, default=DEFAULT_RATE_LIMIT.connections
            )
            command.add_argument(
                "--pause", type=float, default=DEFAULT_RATE_LIMIT.pause_seconds
            )
        elif parameter.name == "feed":
            command.add_argument(
                "--feed", type=HttpFeed, required=required, metavar="URL"
            )
        elif parameter.name == "as_of":
            command.add_argument("--as-of", type=moment, default=datetime.now(UTC))
        elif parameter.name == "name":
            command.add_argument("name", choices=sorted(QUERIES), metavar="NAME")
        elif parameter.annotation == "bool":
            command.add_argument(f"--{flag}", action="store_true")
        else:
            type_name = parameter.annotation.split(" | ")[0]
            parse = {"Location": location, "datetime": moment, "int": int, "str": str}[
                type_name
            ]
            command.add_argument(
                f"--{flag}", dest=parameter.name, type=parse, required=required
            )
    return command


def _build_job_arguments(job: Callable, options: dict) -> dict:
    parameters = inspect.signature(job).parameters
    kwargs = {name: value for name, value in options.items() if name in parameters}
    if "rules" in parameters:
        kwargs["rules"] = SessionRules(options["utc_offset"], options["open_hour"])
    if "pacing" in parameters:
        kwargs["pacing"] = RateLimit(options["connections"], options["pause"])
    return kwargs
