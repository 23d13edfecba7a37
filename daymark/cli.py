"""Run a job, stream or query against the tables in a warehouse directory."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from daymark.jobs import backfill, daily, intake, maintenance, publish, repair, retry
from daymark.queries import catalog
from daymark.schemas import MissingColumnsError
from daymark.session import build_session
from daymark.sources import csv_files
from daymark.sources.warehouse import Warehouse
from daymark.streaming import responses, samples
from daymark.streaming.runner import TriggerConfig

log = logging.getLogger(__name__)

Args = argparse.Namespace
# A command returns False to exit with a non-zero status.
Command = Callable[[Warehouse, Args], bool | None]

COMMANDS: dict[str, tuple[Command, dict[str, dict]]] = {}
STREAMS = {
    "daily-ingest": responses.daily_ingest,
    "late-fill": responses.late_fill,
    "ingest-and-fill": responses.ingest_and_fill,
    "open-failures": responses.open_failures,
    "fetch-health": responses.fetch_health,
    "samples": samples.deduplicate,
    "midnight-snapshots": samples.midnight_snapshots,
    "live-prices": samples.live_prices,
}

_DATE = {"type": dt.date.fromisoformat}
_COUNT = {"type": int, "default": backfill.DEFAULT_TOP_ASSETS}
_PAIRS = {"action": "append", "default": [], "type": lambda text: text.split("=", 1)}
_HEADER = {**_PAIRS, "metavar": "COLUMN=NAME", "help": "a column's name in the files"}
_TO = {"help": "the dashboard's folder; default: outputs/dashboard"}


def command(
    name: str, arguments: dict[str, dict] | None = None
) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given ``argparse`` arguments."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, arguments or {}
        return handler

    return register


@command(
    "init",
    {
        "source": {"help": "folder with the landed tables and any existing kept ones"},
        "--table": {
            **_PAIRS,
            "metavar": "NAME=PATH",
            "help": "a table that lies elsewhere",
        },
    },
)
def _init(warehouse: Warehouse, args: Args) -> None:
    """Initialize the warehouse from existing Parquet tables, which are never modified."""
    Warehouse.at(warehouse.spark, args.source, **dict(args.table)).clone(args.data)


@command("daily")
def _daily(warehouse: Warehouse, args: Args) -> bool:
    """Load the run date's row for each tracked asset. Fails if no asset has one afterwards."""
    return daily.run_daily(warehouse, args.day, args.stamp).healthy


@command("catch-up", {"first_day": _DATE})
def _catch_up(warehouse: Warehouse, args: Args) -> bool:
    """Run the daily job for every date from first_day through the run date."""
    return daily.catch_up(
        warehouse, args.first_day, args.day, args.stamp.time()
    ).healthy


@command("enqueue-missed", {"first_day": _DATE})
def _enqueue_missed(warehouse: Warehouse, args: Args) -> None:
    """Enqueue dates before the run date that are neither stored nor already queued."""
    yesterday = args.day - dt.timedelta(days=1)
    daily.enqueue_missed_days(warehouse, args.first_day, yesterday, args.stamp)


@command(
    "retry",
    {"--tolerance-hours": {"type": lambda text: dt.timedelta(hours=float(text))}},
)
def _retry(warehouse: Warehouse, args: Args) -> None:
    """Fill queued dates from the run date's retry responses."""
    retry.run_retry(warehouse, args.day, args.stamp, args.tolerance_hours)


@command("settle")
def _settle(warehouse: Warehouse, args: Args) -> None:
    """Replay the retry job for every 12-hour window in which retry responses landed."""
    retry.replay_retries(warehouse)


@command("repair")
def _repair(warehouse: Warehouse, args: Args) -> None:
    """Fill gaps through the run date from all responses, the history table and the feed."""
    repair.repair_gaps(warehouse, args.day, args.stamp).groupBy("source").count().show()


@command("backfill", {"--count": _COUNT})
def _backfill(warehouse: Warehouse, args: Args) -> bool:
    """Overwrite the history table with a backfill of the largest assets. Fails if none loads."""
    return backfill.backfill_largest(warehouse, args.day, args.count).written


@command("backfill-universe")
def _backfill_universe(warehouse: Warehouse, args: Args) -> bool:
    """Overwrite the history table with a backfill of all tracked assets. Fails if none loads."""
    return backfill.backfill_universe(warehouse).written


@command(
    "backfill-symbols",
    {"symbols": {"nargs": "*", "help": "default: those without history"}},
)
def _backfill_symbols(warehouse: Warehouse, args: Args) -> None:
    """Backfill the given symbols and merge them into the history table."""
    result = backfill.backfill_symbols(warehouse, args.day, args.symbols or None)
    result.summary.show(backfill.SYMBOL_SEARCH_DEPTH, truncate=False)


@command("seed-daily")
def _seed_daily(warehouse: Warehouse, args: Args) -> None:
    """Overwrite the daily table with rows derived from the history table."""
    maintenance.seed_daily_from_history(warehouse, args.stamp)


@command("rebuild")
def _rebuild(warehouse: Warehouse, args: Args) -> bool:
    """Rebuild the daily table from all landed responses. Fails if none is usable."""
    return maintenance.rebuild_daily(warehouse, args.stamp).written


@command("compact")
def _compact(warehouse: Warehouse, args: Args) -> None:
    """Deduplicate the daily table to one row per asset and day."""
    maintenance.compact_daily(warehouse)


@command("compact-streams")
def _compact_streams(warehouse: Warehouse, args: Args) -> None:
    """Compact the small batches in the feed streams' tables. Stop those streams first."""
    samples.compact(warehouse)


@command("restate")
def _restate(warehouse: Warehouse, args: Args) -> None:
    """Recompute returns whose base price arrived late or was revised."""
    maintenance.restate_returns(warehouse)


@command("consolidate")
def _consolidate(warehouse: Warehouse, args: Args) -> None:
    """Merge all responses and write one sample series per asset."""
    maintenance.consolidate_payloads(warehouse)


@command("archive")
def _archive(warehouse: Warehouse, args: Args) -> None:
    """Archive the union of the history and daily tables."""
    maintenance.archive_prices(warehouse)


@command("screen")
def _screen(warehouse: Warehouse, args: Args) -> None:
    """Quarantine invalid listing pages and chart responses, and count responses by verdict."""
    if warehouse.pages.exists():
        intake.validate_listing(warehouse)
    intake.validate_payloads(warehouse).groupBy("verdict").count().show()


@command(
    "import-csv",
    {
        "kind": {"choices": csv_files.SCHEMAS_BY_KIND},
        "--files": {"help": "a file, folder or pattern; default: the landed files"},
        "--header": _HEADER,
        "--adopt": {
            "action": "store_true",
            "help": "replace the kept table with the records",
        },
    },
)
def _import_csv(warehouse: Warehouse, args: Args) -> bool:
    """Import CSV files, quarantining invalid files and records. Fails if all are invalid."""
    result = intake.import_csv(warehouse, args.kind, args.files, dict(args.header))
    result.rejects.groupBy("reason").count().show()
    if result.records.isEmpty():
        return result.rejects.isEmpty()
    if args.adopt:
        intake.promote_import(warehouse, args.kind, result.records)
    return True


@command(
    "migrate",
    {"file": {"help": "the CSV file of the daily table"}, "--header": _HEADER},
)
def _migrate(warehouse: Warehouse, args: Args) -> None:
    """Overwrite the daily table from a single CSV file of any size, preserving record order."""
    table_path = warehouse.daily.path
    header_names = dict(args.header)
    result = intake.migrate_daily_csv(
        warehouse.spark, args.file, table_path, header_names
    )
    result.rejects.groupBy("reason").count().show()


@command("export", {"--to": _TO})
def _export(warehouse: Warehouse, args: Args) -> None:
    """Publish the dashboard CSV files and print the output directory."""
    print(publish.export_dashboard(warehouse, args.to).path)


@command("refresh", {"--to": _TO})
def _refresh(warehouse: Warehouse, args: Args) -> bool:
    """Run the daily and retry jobs, publishing the dashboard CSV files after each."""
    return publish.run_daily_refresh(
        warehouse, args.day, args.stamp, args.stamp, args.to
    )


@command("freeze-universe", {"--count": _COUNT})
def _freeze_universe(warehouse: Warehouse, args: Args) -> None:
    """Publish the run date's largest assets as a universe file and print the output directory."""
    publish.freeze_universe(warehouse, args.day, args.count)
    print(warehouse.export("universe").path)


@command("superseded")
def _superseded(warehouse: Warehouse, args: Args) -> None:
    """List directories whose contents are superseded and can be deleted."""
    for folder in warehouse.superseded():
        print(folder)


@command(
    "stream",
    {
        "name": {"choices": STREAMS},
        "--interval": {
            "help": "such as '1 minute'; default: stop when all is taken in"
        },
        "--files-per-batch": {"type": int},
    },
)
def _stream(warehouse: Warehouse, args: Args) -> None:
    """Run a stream, resuming from its last checkpoint."""
    STREAMS[args.name](
        warehouse, TriggerConfig(args.interval, args.files_per_batch)
    ).awaitTermination()


@command(
    "query",
    {
        "name": {
            "choices": catalog.get_queries(),
            "metavar": "name",
            "help": "see below",
        },
        "--save": {
            "choices": ["parquet", "csv"],
            "help": "store the result under outputs",
        },
    },
)
def _query(warehouse: Warehouse, args: Args) -> None:
    """Show or save the result of a predefined query. Source tables are not modified."""
    query = catalog.get_queries()[args.name]
    date_kwargs = (
        {"today": args.day} if "today" in inspect.signature(query).parameters else {}
    )
    result_df = query(warehouse.spark, args.data, **date_kwargs)
    if args.save == "parquet":
        warehouse.output(args.name).replace(result_df)
    elif args.save == "csv":
        print(warehouse.export(f"{args.name}_csv").replace(result_df))
    else:
        result_df.show(truncate=False)


def _utc_stamp(text: str) -> dt.datetime:
    timestamp = dt.datetime.fromisoformat(text)
    return (
        timestamp.astimezone(dt.UTC)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=dt.UTC)
    )


def parse_args(argv: Sequence[str] | None = None) -> Args:
    """Parse command-line arguments. This is the only place that reads the system clock."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--data", required=True, help="the warehouse's folder")
    common.add_argument(
        "--stamp", type=_utc_stamp, help="the run's stamp; default: now"
    )
    common.add_argument(
        "--day", **_DATE, help="the run day; default: the stamp's UTC date"
    )
    common.add_argument(
        "--trial", action="store_true", help="run on a temporary branch"
    )

    parser = argparse.ArgumentParser(prog="daymark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        doc = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=[common], help=doc, description=doc
        )
        subparser.set_defaults(run=handler)
        for flag, options in arguments.items():
            subparser.add_argument(flag, **options)

    subparsers.choices["query"].epilog = catalog.format_overview()
    subparsers.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter

    args = parser.parse_args(argv)
    args.stamp = args.stamp or dt.datetime.now(dt.UTC)
    args.day = args.day or args.stamp.date()
    return args


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if nothing loaded, or 2 on a file or schema error."""
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daymark").setLevel(logging.INFO)
    warehouse = Warehouse.at(build_session(), args.data)
    try:
        succeeded = (
            args.run(warehouse.branch() if args.trial else warehouse, args) is not False
        )
    except (
        FileNotFoundError,
        FileExistsError,
        PermissionError,
        MissingColumnsError,
    ) as error:
        log.error("%s", error)
        return 2
    return 0 if succeeded else 1
