"""The command line: one subcommand per job, for a scheduler or spark-submit to call."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

from dateutil.relativedelta import relativedelta
from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.periods import GRAINS, LOCAL_ZONE, UTC, Calendar
from wattledger.jobs import readings, sync
from wattledger.jobs.dashboard import publish_panels, usage_panel
from wattledger.jobs.ingest import ingest, readings_table
from wattledger.jobs.summaries import StoredSummary
from wattledger.jobs.updates import consolidate
from wattledger.operators.keys import UID_PREFIX
from wattledger.operators.summaries import REFRESH_POLICIES, RefreshPolicy
from wattledger.plans.catalog import QUERIES
from wattledger.schema import (
    CHANGES,
    DROPPED_VALUES,
    ORDERS,
    POLLS,
    READINGS,
    RECORDS,
    VALUES,
)
from wattledger.session import build_session
from wattledger.sources.database import DatabaseTable
from wattledger.sources.dataset import load, open_table, read_table
from wattledger.sources.landing import read_landing_stream, read_polls
from wattledger.sources.layout import DEFAULT_GRAIN
from wattledger.sources.table import Table
from wattledger.streaming import panels
from wattledger.streaming.copies import start_copy, start_sync
from wattledger.streaming.operation import run_ingest_with_maintenance
from wattledger.streaming.polls import start_failure_alerts, start_ingest
from wattledger.streaming.replication import replicate_between, subscribe
from wattledger.streaming.summaries import start_closed_days, start_summary_stream

# The streams that keep one table from one landing folder, with the schema of what lands there.
STREAMS = {
    "closed-days": (start_closed_days, READINGS),
    "failure-alerts": (start_failure_alerts, POLLS),
    "meter-state": (panels.start_meter_state, READINGS),
    "order-counts": (panels.start_order_counts, ORDERS),
    "sliding-power": (panels.start_sliding_power, READINGS),
    "sync": (start_sync, READINGS),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, on a new session unless one is given."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattledger").setLevel(logging.INFO)
    args.run(spark or build_session(args.master), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query."""
    query = QUERIES[args.name]
    taken = inspect.signature(query).parameters.keys()
    options = ("now", "zone", "start", "end", "every", "days")
    given = {name: vars(args)[name] for name in options if vars(args)[name] is not None}
    if unknown := given.keys() - taken:
        raise SystemExit(f"{args.name} does not take --{min(unknown)}")
    clock = dict.fromkeys({"now", "end"} & taken, datetime.now(timezone.utc))
    _write_or_show(query(spark, args.data, **clock | given), args.out)


def _create(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create an empty readings table, unless it exists."""
    readings_table(spark, args.table, args.folders)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store captured meter responses as readings; as a stream if given a checkpoint."""
    target = args.target
    if target.startswith("jdbc:"):
        target = open_table(spark, target, args.table, _get_jdbc_options(args))
    if args.dry_run:
        _write_or_show(
            ingest(spark, args.source, target, args.format, dry_run=True), args.out
        )
    elif args.checkpoint:
        start_ingest(
            spark,
            args.source,
            target,
            args.checkpoint,
            args.format,
            args.every,
            state=args.state,
        ).awaitTermination()
    else:
        ingest(
            spark,
            args.source,
            target,
            args.format,
            load_id=args.load_id,
            state=args.state,
        )


def _operate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest into a keyed table while it is synced from a primary, compacted and summarised."""
    primary = read_table(spark, args.primary, args.table, _get_jdbc_options(args))
    run_ingest_with_maintenance(
        Table(spark, args.target), args.source, primary, args.checkpoint, args.format
    )


def _summary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build, refresh or check a stored summary, or let it follow a landing folder."""
    calendar = Calendar(args.grain, args.zone)
    summary = StoredSummary(spark, args.target, calendar, folder_grain=args.folders)
    if args.action == "follow":
        if not args.checkpoint:
            raise SystemExit("follow needs --checkpoint")
        stream = read_landing_stream(spark, args.source, READINGS)
        start_summary_stream(
            stream, summary, args.checkpoint, args.every
        ).awaitTermination()
    elif args.action == "catch-up":
        summary.catch_up(Table(spark, f"{args.source}/{args.table}"))
    elif args.action == "build":
        summary.build(_load_readings(spark, args))
    elif args.action == "refresh":
        usual = REFRESH_POLICIES[args.grain]
        policy = RefreshPolicy(
            usual.start_offset if args.start_offset is None else args.start_offset,
            usual.end_offset if args.end_offset is None else args.end_offset,
        )
        start, _ = policy.window(calendar, args.now)
        summary.refresh(_load_readings(spark, args, start), args.now, policy)
    elif args.action == "rebuild-stale":
        summary.rebuild_stale(_load_readings(spark, args))
    else:
        _write_or_show(
            summary.freshness(_load_readings(spark, args)).filter("is_stale"), args.out
        )


def _panel(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show import and export from a stored summary, with the current period live."""
    summary = StoredSummary(
        spark, args.summary, Calendar(args.grain, args.summary_zone)
    )
    live = _load_readings(
        spark, args, *Calendar(args.grain, args.zone).span_at(args.now)
    )
    _write_or_show(usage_panel(summary, live, args.now, args.zone, args.days), args.out)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh both summaries of a database table and publish the usage panels to that database."""
    source = DatabaseTable(spark, args.url, **_get_jdbc_options(args))
    publish_panels(
        source, args.panels, args.summaries, args.now, args.zone, args.month_zone
    )


def _copy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy all readings, as they are, from one data folder or JDBC URL to another."""
    rows = read_table(spark, args.source, args.table, _get_jdbc_options(args))
    sync.copy_all(
        rows,
        open_table(
            spark, args.target, args.table, _get_jdbc_options(args), args.folders
        ),
    )


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy missing readings between two data folders or JDBC URLs."""
    report = sync.sync(
        spark,
        args.source,
        args.target,
        args.table,
        args.since,
        _get_jdbc_options(args),
        args.exclude,
    )
    print(
        f"processed {report.processed}, inserted {report.inserted}, skipped {report.skipped}"
    )


def _sync_both(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give each of two stored readings tables the times that only the other has."""
    tables = Table(spark, args.first), Table(spark, args.second)
    for table, report in zip(tables, sync.sync_both_ways(*tables)):
        print(f"{table.path}: inserted {report.inserted}")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Leave one row per meter and time; the others go to <table>_set_aside."""
    table = Table(spark, args.table)
    readings.compact(table, Table(spark, f"{table.path}_set_aside"), args.since)


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move old readings to an archive, except each hour's first and last."""
    table = Table(spark, args.table)
    readings.archive(
        table, Table(spark, args.archive, table.version.layout), args.before
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill the value columns that ingest leaves empty from captured responses."""
    captured = read_polls(spark, args.source, args.format)
    gains = readings.backfill(captured, Table(spark, args.table), args.fields)
    print(f"{gains.count()} readings gained a value")


def _add_column(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give a stored table a plain or a derived column, without rewriting its rows."""
    Table(spark, args.table).add_column(args.name, args.type, args.derived_as)


def _consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files that many appends have left in any stored table."""
    consolidate(Table(spark, args.table), args.max_folders)


def _add_key(spark: SparkSession, args: argparse.Namespace) -> None:
    """Number the readings that lack an id, and derive uid."""
    print(readings.add_surrogate_key(Table(spark, args.table), args.prefix))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write all readings to a new folder, newest first."""
    readings.export_newest_first(_load_readings(spark, args), args.folder)


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the rows that land in a folder."""
    start, schema = STREAMS[args.stream]
    stream = read_landing_stream(spark, args.source, schema, args.format)
    start(stream, args.target, args.checkpoint, every=args.every).awaitTermination()


def _mirror(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append all readings that land in a folder to a table; halt at a column that it lacks."""
    start_copy(
        spark, args.source, args.target, args.checkpoint, args.every
    ).awaitTermination()


def _subscribe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a node's records once, then apply its changes as they land."""
    publisher = spark.read.schema(RECORDS).parquet(args.records)
    changes = read_landing_stream(spark, args.changes, CHANGES)
    subscribe(
        publisher,
        changes,
        args.node,
        args.target,
        args.checkpoint,
        args.first_copy,
        args.every,
    ).awaitTermination()


def _replicate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep two nodes' tables in step from the changes that land; the last update wins."""
    read = spark.read.schema(RECORDS).parquet
    nodes = [
        (read(args.records_a), args.target_a),
        (read(args.records_b), args.target_b),
    ]
    changes = read_landing_stream(spark, args.changes, CHANGES)
    replicate_between(nodes, changes, args.checkpoint, args.every).awaitTermination()


def _unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a table's folders that only old versions use."""
    for folder in Table(spark, args.table).unused_folders(args.keep_versions):
        print(folder)


def _load_readings(
    spark: SparkSession, args: argparse.Namespace, *span: datetime
) -> DataFrame:
    return load(spark, args.source, args.table, _get_jdbc_options(args), *span)


def _get_jdbc_options(args: argparse.Namespace) -> dict:
    return {
        "name": args.database_table or args.table,
        "properties": (
            json.loads(args.properties.read_text()) if args.properties else {}
        ),
        "connections": args.connections,
        "batch_size": args.batch_size,
        "meter_id": args.meter_id,
    }


def _write_or_show(rows: DataFrame, folder: str | None) -> None:
    if folder:
        rows.write.parquet(folder)
    else:
        rows.show(truncate=False)


def _moment(text: str) -> datetime:
    """An ISO time, taken as UTC if it names no zone."""
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def _offset(text: str) -> relativedelta:
    """A span such as '3 months' or '1 hour'."""
    amount, unit = text.split()
    unit = unit.removesuffix("s")
    if unit not in ("minute", "hour", *GRAINS):
        raise ValueError(f"unknown unit {unit}")
    return relativedelta(**{f"{unit}s": int(amount)})


def _interval(text: str) -> timedelta:
    """A fixed span such as '15 minutes' or '1 day'."""
    amount, unit = text.split()
    return timedelta(**{f"{unit.removesuffix('s')}s": int(amount)})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattledger", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    commands = parser.add_subparsers(required=True, metavar="command")
    now = datetime.now(timezone.utc)

    def command(run: Callable, *paths: str, **choices: Sequence[str]) -> Callable:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for choice, values in choices.items():
            sub.add_argument(
                choice, choices=values, metavar=choice, help=", ".join(values)
            )
        for path in paths:
            sub.add_argument(path)
        return sub.add_argument

    def streaming(option: Callable, required: bool) -> None:
        option(
            "--checkpoint",
            required=required,
            help="shared folder for the stream's progress",
        )
        option("--every", help="such as '15 minutes'; without it, stop when caught up")

    def output(option: Callable) -> None:
        option(
            "--out",
            help="new folder for the whole result; else its first rows are shown",
        )

    def tables(option: Callable, batch_size: int = DatabaseTable.batch_size) -> None:
        option("--table", default="meter_readings")
        option(
            "--database-table", help="the table's name in the database, if it differs"
        )
        option(
            "--properties",
            type=Path,
            help="JSON file of JDBC properties, such as the password",
        )
        option("--connections", type=int, default=DatabaseTable.connections)
        option("--batch-size", type=int, default=batch_size)
        option(
            "--meter-id",
            type=int,
            help="the meter of a database table without that column",
        )

    option = command(_query, "data", name=list(QUERIES))
    output(option)
    option("--zone")
    option("--every", type=_interval, help="a panel's interval, such as '15 minutes'")
    option("--days", type=int, help="how many days a panel shows")
    for name in ("--now", "--start", "--end"):
        option(name, type=_moment)

    option = command(_create, "table")
    option("--folders", choices=GRAINS, default=DEFAULT_GRAIN)

    option = command(_ingest, "source", "target")
    option("--format", choices=("json", "parquet"), default="json")
    option(
        "--dry-run",
        action="store_true",
        help="show what would be stored and write nothing",
    )
    option("--load-id", help="a name for this load, which makes it safe to run again")
    option(
        "--state",
        help="path that rejects and cursors are named after; needed for a JDBC URL",
    )
    output(option)
    tables(option)
    streaming(option, required=False)

    option = command(_operate, "source", "primary", "target")
    option("--format", choices=("json", "parquet"), default="json")
    option(
        "--checkpoint", required=True, help="shared folder for the progress of ingest"
    )
    tables(option)

    actions = ("build", "refresh", "catch-up", "check", "rebuild-stale", "follow")
    option = command(
        _summary, "source", "target", action=actions, grain=list(REFRESH_POLICIES)
    )
    option("--zone", default=UTC)
    option("--folders", choices=GRAINS, default=DEFAULT_GRAIN)
    option("--now", type=_moment, default=now)
    option(
        "--start-offset",
        type=_offset,
        help="how far back to refresh, such as '3 months'",
    )
    option(
        "--end-offset",
        type=_offset,
        help="how far to stay behind now, such as '1 hour'",
    )
    output(option)
    tables(option)
    streaming(option, required=False)

    option = command(_panel, "source", "summary", grain=list(REFRESH_POLICIES))
    option("--summary-zone", default=UTC)
    option("--zone", default=LOCAL_ZONE)
    option("--now", type=_moment, default=now)
    option(
        "--days",
        type=int,
        default=21,
        help="how many stored days the daily panel shows",
    )
    output(option)
    tables(option)

    option = command(_publish, "url", "summaries")
    option(
        "--panels", default="usage_panels", help="the table that the dashboard reads"
    )
    option("--zone", default=LOCAL_ZONE)
    option("--month-zone", default=UTC)
    option("--now", type=_moment, default=now)
    tables(option)

    option = command(_copy, "source", "target")
    option("--folders", choices=GRAINS, default=DEFAULT_GRAIN)
    tables(option)

    option = command(_sync, "source", "target")
    option("--since", type=_moment, help="leave earlier times alone")
    option(
        "--exclude", nargs="+", default=(), metavar="COLUMN", help="columns not to copy"
    )
    tables(option, sync.BATCH_SIZE)

    command(_sync_both, "first", "second")
    command(_compact, "table")(
        "--since", type=_moment, help="leave earlier times alone"
    )
    command(_archive, "table", "archive")("--before", type=_moment, required=True)
    command(_add_column, "table", "name", "type")(
        "--derived-as", help="a SQL expression"
    )
    command(_consolidate, "table")("--max-folders", type=int, default=16)
    command(_add_key, "table")("--prefix", default=UID_PREFIX)
    tables(command(_export, "source", "folder"))
    streaming(command(_mirror, "source", "target"), required=True)

    option = command(_backfill, "source", "table")
    option("--format", choices=("json", "parquet"), default="json")
    option("--fields", nargs="+", choices=VALUES, default=DROPPED_VALUES)

    option = command(_follow, "source", "target", stream=list(STREAMS))
    option("--format", choices=("json", "parquet"), default="parquet")
    streaming(option, required=True)

    option = command(_subscribe, "node", "records", "changes", "target")
    option("--first-copy", action=argparse.BooleanOptionalAction, default=True)
    streaming(option, required=True)

    option = command(
        _replicate, "records_a", "records_b", "changes", "target_a", "target_b"
    )
    streaming(option, required=True)

    command(_unused_folders, "table")("--keep-versions", type=int, default=2)
    return parser
