"""Command-line interface to load and watch feeds, print or save reports, and maintain a store."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hpcledger.errors import LeaseLost, StoreBusy, UnknownQuarter
from hpcledger.functions.measures import SizeBins
from hpcledger.ledger import Ledger
from hpcledger.loaders.archive import Archive
from hpcledger.loaders.dimensions import declare_project, declare_quarter, declare_user
from hpcledger.loaders.dumps import FEEDS, DumpLoader
from hpcledger.loaders.legacy import import_legacy, read_legacy_tables
from hpcledger.loaders.readings import SOURCES, load_readings
from hpcledger.loaders.withdrawal import withdraw_dumps
from hpcledger.operators.identity import Directory
from hpcledger.plans.catalog import discover_jobs
from hpcledger.runtime import build_session
from hpcledger.settings import DEFAULT_SITE, Site
from hpcledger.sources.tables import SCHEMAS, read_directory
from hpcledger.store.dashboard import DashboardDatabase
from hpcledger.store.parquet import LEASE_SECONDS, LEASE_WAIT_TIMEOUT_SECONDS, Store
from hpcledger.store.tables import TABLES_BY_NAME
from hpcledger.streaming import live
from hpcledger.streaming.inbox import await_all, watch_dumps, watch_readings

Arguments = argparse.Namespace

# Exit code that tells schedulers a failure is transient and can be retried.
EXIT_TEMPFAIL = 75

# Maps each live table to its readings source and the function that applies a micro-batch.
LIVE_TABLES = {
    "project_daily_usage": ("usage_readings", live.update_project_usage),
    "job_counts": ("job_records", live.update_job_counts),
    "quota_alerts": ("quota_readings", live.update_quota_alerts),
}
WATCH_TARGETS = (*FEEDS, *SOURCES, *LIVE_TABLES)

DECLARATIONS = {
    "quarter": declare_quarter,
    "project": declare_project,
    "user": declare_user,
}

# argparse settings for report and declaration parameters. Other parameters, except dates, are plain strings.
REPORT_OPTIONS = {
    "year": {"type": int},
    "count": {"type": int},
    "days": {"type": int},
    "total": {"type": float},
    "scale": {"type": float},
    "factor": {"type": float},
    "wide": {"action": "store_true"},
    "start": {"type": datetime.fromisoformat},
    "end": {"type": datetime.fromisoformat},
    "patterns": {"nargs": "+"},
    "projects": {"nargs": "+"},
    "usernames": {"nargs": "+"},
    "status": {
        "type": lambda text: None if text == "all" else text,
        "help": "a job state, or 'all'",
    },
    "bins": {
        "type": lambda text: None if text == "off" else SizeBins.parse(text),
        "help": "edges and labels in turn, as in 0,small,16,large,inf; or 'off'",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(build_session(args.master), args)
    except (
        UnknownQuarter,
        ValueError,
        FileExistsError,
        FileNotFoundError,
        AnalysisException,
    ) as exc:
        parser.exit(2, f"{parser.prog}: {exc}\n")
    except (StoreBusy, LeaseLost) as exc:
        parser.exit(EXIT_TEMPFAIL, f"{parser.prog}: {exc}\n")


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load dump files for one feed, or Parquet files for one readings source."""
    if args.source in FEEDS:
        print(_create_loader(spark, args).load_paths(args.source, args.paths))
    else:
        readings_df = spark.read.schema(SCHEMAS[args.source]).parquet(*args.paths)
        _load_readings(
            args, args.source, _open_store(spark, args), readings_df, args.as_of
        )


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Load the dump files of several feeds into one store."""
    for report in _create_loader(spark, args).load_all(
        _get_provided_options(args, FEEDS)
    ):
        print(report)


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Load files added to the inboxes since the last run; with --every, keep polling for new files."""
    logging.basicConfig()
    logging.getLogger("hpcledger").setLevel(logging.INFO)
    loader = _create_loader(spark, args)
    stream_options = {"every": args.every, "max_files": args.max_files}

    def start_query(name: str, inbox: str) -> StreamingQuery:
        if name in FEEDS:
            return watch_dumps(loader, name, inbox, **stream_options)
        source, process_batch = LIVE_TABLES.get(
            name, (name, partial(_load_readings, args, name))
        )
        if source == "job_records":
            process_batch = partial(process_batch, as_of=args.as_of)
        return watch_readings(
            loader.store, name, source, inbox, process_batch, **stream_options
        )

    await_all(
        [
            start_query(name, inbox)
            for name, inbox in _get_provided_options(args, WATCH_TARGETS).items()
        ]
    )


def _report(spark: SparkSession, args: Arguments) -> None:
    """Generate a report from a store."""
    ledger = Ledger(
        _open_store(spark, args),
        _load_directory(spark, args),
        Site(system=args.site_system),
        args.stored_names,
    )
    _write_output(_call_with_args(partial(args.report, ledger), args), args)


def _declare(spark: SparkSession, args: Arguments) -> None:
    """Register a quarter's bounds, a project's description or a user's name before any load does."""
    _call_with_args(partial(args.declaration, _open_store(spark, args)), args)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish a store's fact, history and dimension tables to the dashboard database."""
    jdbc_options = dict(option.split("=", 1) for option in args.option)
    database = DashboardDatabase(
        args.url, args.connections, args.key_text_type, jdbc_options
    )
    for name, changes in database.publish_store(_open_store(spark, args)).items():
        print(f"{name}: {changes.count()} row(s) added, changed or removed")


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the period partitions that contain superseded rows, and list stale folders."""
    store = _open_store(spark, args)
    for name, periods in store.compact(
        [TABLES_BY_NAME[name] for name in args.tables]
    ).items():
        print(f"{name}: {len(periods)} period(s) compacted")
    for folder in store.stale_folders():
        print(f"no longer needed: the files in {folder}")


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the latest archived version of each dump as a gzip file, for rebuilding a store."""
    Archive(_open_store(spark, args), args.feed).export(args.folder)


def _withdraw(spark: SparkSession, args: Arguments) -> None:
    """Roll back loaded dump files, restoring the values and grant histories they superseded."""
    loader = _create_loader(spark, args)
    for feed, file_names in _get_provided_options(args, FEEDS).items():
        print(
            f"{feed}: {withdraw_dumps(loader, feed, file_names, args.ticket)} file(s) withdrawn"
        )


def _import(spark: SparkSession, args: Arguments) -> None:
    """Import a legacy accounting database, exported as one Parquet or CSV file per table."""
    for name, n_rejected in import_legacy(
        _open_store(spark, args), read_legacy_tables(spark, args.folder)
    ).items():
        print(f"{name}: imported, {n_rejected} row(s) refused")


def _copy(spark: SparkSession, args: Arguments) -> None:
    """Copy a store to a new location, excluding superseded rows."""
    _open_store(spark, args).copy_to(args.location)


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined job on a folder of input tables."""
    _write_output(args.job(spark, args.data_dir), args)


def _call_with_args(func: Callable, args: Arguments) -> DataFrame | None:
    return func(
        **{name: vars(args)[name] for name in inspect.signature(func).parameters}
    )


def _open_store(spark: SparkSession, args: Arguments) -> Store:
    return Store(spark, args.store, args.lease_seconds, args.patience_seconds)


def _load_directory(spark: SparkSession, args: Arguments) -> Directory | None:
    return read_directory(spark, args.directory) if args.directory else None


def _create_loader(spark: SparkSession, args: Arguments) -> DumpLoader:
    store = _open_store(spark, args)
    site = Site(system=args.site_system)
    return DumpLoader(
        store,
        _load_directory(spark, args),
        site,
        args.as_of,
        args.archive,
        growing=args.growing,
    )


def _load_readings(
    args: Arguments,
    source: str,
    store: Store,
    rows: DataFrame,
    as_of: datetime | None = None,
) -> None:
    load_readings(
        store,
        source,
        rows,
        _load_directory(store.spark, args),
        Site(system=args.site_system),
        as_of,
    )


def _get_provided_options(args: Arguments, option_names: Sequence[str]) -> dict:
    provided = {name: vars(args)[name] for name in option_names if vars(args)[name]}
    if not provided:
        raise ValueError(
            f"Give at least one of {', '.join(map(_to_cli_flag, option_names))}"
        )
    return provided


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _write_output(rows: DataFrame, args: Arguments) -> None:
    if args.output:
        rows.write.format(args.format).option("header", True).save(args.output)
    else:
        rows.show(args.preview, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    store_opts = argparse.ArgumentParser(add_help=False)
    store_opts.add_argument("--store", required=True, help="the URL of the tables")
    store_opts.add_argument(
        "--lease-seconds",
        type=float,
        default=LEASE_SECONDS,
        help="silence after which this is dead",
    )
    store_opts.add_argument(
        "--patience-seconds",
        type=float,
        default=LEASE_WAIT_TIMEOUT_SECONDS,
        help="how long to wait for others",
    )
    site_opts = argparse.ArgumentParser(add_help=False, parents=[store_opts])
    site_opts.add_argument(
        "--directory", help="a folder with host_users.parquet and host_groups.parquet"
    )
    site_opts.add_argument(
        "--site-system",
        default=DEFAULT_SITE.system,
        help="the machine that the dumps describe",
    )
    load_opts = argparse.ArgumentParser(add_help=False, parents=[site_opts])
    load_opts.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="until when unstarted jobs have waited",
    )
    load_opts.add_argument(
        "--no-archive",
        dest="archive",
        action="store_false",
        help="keep no copy of the dumps",
    )
    load_opts.add_argument(
        "--growing",
        action="store_true",
        help="follow logs that collectors keep appending to",
    )
    label_opts = argparse.ArgumentParser(add_help=False)
    label_opts.add_argument(
        "--stored-names", action="store_true", help="label users as first registered"
    )
    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output",
        help="a new folder for the whole result; without it, a preview is printed",
    )
    output_opts.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    output_opts.add_argument(
        "--preview", type=int, default=40, help="how many rows to print"
    )

    parser = argparse.ArgumentParser(prog="hpcledger", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    load = _add_subcommand(commands, "load", [load_opts], command=_load)
    load.add_argument("source", choices=(*FEEDS, *SOURCES))
    load.add_argument(
        "paths", nargs="+", help="files, folders or patterns of file names"
    )

    refresh = _add_subcommand(commands, "refresh", [load_opts], command=_refresh)
    for feed in FEEDS:
        refresh.add_argument(_to_cli_flag(feed), nargs="+", metavar="PATH")

    watch = _add_subcommand(commands, "watch", [load_opts], command=_watch)
    for name in WATCH_TARGETS:
        watch.add_argument(_to_cli_flag(name), metavar="INBOX")
    watch.add_argument("--every", help="an interval such as '5 minutes'")
    watch.add_argument("--max-files", type=int, help="the most files in one batch")

    publish = _add_subcommand(commands, "publish", [store_opts], command=_publish)
    publish.add_argument("url", help="a JDBC URL")
    publish.add_argument(
        "--connections", type=int, default=DashboardDatabase.connections
    )
    publish.add_argument("--key-text-type", help="the SQL type of text in key columns")
    publish.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a JDBC option",
    )

    _add_subcommand(commands, "copy", [store_opts], command=_copy).add_argument(
        "location"
    )
    compact = _add_subcommand(commands, "compact", [store_opts], command=_compact)
    compact.add_argument(
        "--tables",
        nargs="+",
        choices=TABLES_BY_NAME,
        default=list(TABLES_BY_NAME),
        metavar="TABLE",
    )
    export = _add_subcommand(commands, "export", [store_opts], command=_export)
    export.add_argument("feed", choices=FEEDS)
    export.add_argument("folder")
    _add_subcommand(commands, "import", [store_opts], command=_import).add_argument(
        "folder"
    )
    withdraw = _add_subcommand(commands, "withdraw", [load_opts], command=_withdraw)
    for feed in FEEDS:
        withdraw.add_argument(_to_cli_flag(feed), nargs="+", metavar="FILE_NAME")
    withdraw.add_argument(
        "--ticket",
        help="a name for this withdrawal; needed to withdraw the same names again",
    )

    declarations = _add_subcommand(
        commands, "declare", [], command=_declare
    ).add_subparsers(required=True, metavar="WHAT")
    for name, declaration in DECLARATIONS.items():
        _add_parameters(
            _add_subcommand(declarations, name, [store_opts], declaration=declaration),
            declaration,
        )

    reports = _add_subcommand(commands, "report", [], command=_report).add_subparsers(
        required=True, metavar="REPORT"
    )
    for name, method in vars(Ledger).items():
        if not name.startswith("_"):
            _add_parameters(
                _add_subcommand(
                    reports, name, [site_opts, label_opts, output_opts], report=method
                ),
                method,
            )

    jobs = _add_subcommand(commands, "run", [], command=_run).add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in discover_jobs().items():
        _add_subcommand(jobs, name, [output_opts], job=job).add_argument("data_dir")
    return parser


def _add_subcommand(
    subparsers: argparse.Action,
    name: str,
    parents: list[argparse.ArgumentParser],
    **defaults: Callable,
) -> argparse.ArgumentParser:
    """Add a subcommand for a single handler, using the first line of the handler's docstring as help text."""
    (handler,) = defaults.values()
    summary = inspect.getdoc(handler).splitlines()[0]
    parser = subparsers.add_parser(
        name, parents=parents, help=summary, description=summary
    )
    parser.set_defaults(**defaults)
    return parser


def _add_parameters(parser: argparse.ArgumentParser, func: Callable) -> None:
    """Add each parameter of ``func`` after the first as a positional argument if required, or else as an option."""
    _, *parameters = inspect.signature(func).parameters.values()
    for parameter in parameters:
        is_date = parameter.annotation == date | None
        options = (
            {"type": date.fromisoformat}
            if is_date
            else REPORT_OPTIONS.get(parameter.name, {})
        )
        if parameter.default is inspect.Parameter.empty:
            parser.add_argument(parameter.name, **options)
        else:
            parser.add_argument(
                _to_cli_flag(parameter.name), default=parameter.default, **options
            )
