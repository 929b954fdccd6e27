"""Command-line interface. Exits with 0 on success, 1 if a job fails and 2 for invalid arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from creelhouse.ingest.snapshots import ARCHIVES_KEPT
from creelhouse.model.source import SourceModel
from creelhouse.plans.refresh import STAGES, Refresh, Site, run_refresh
from creelhouse.plans.trace import stage_totals
from creelhouse.report.page import PAGE
from creelhouse.session import open_session, new_work_path
from creelhouse.sources import schemas
from creelhouse.sources.demo import demo_tables
from creelhouse.sources.json_files import write_snapshot
from creelhouse.storage.versions import VersionedFolder
from creelhouse.streaming import finance, pages, zones
from creelhouse.streaming.batches import read_parquet_stream
from creelhouse.streaming.watch import INTERVAL_SECONDS, CampaignWatcher, SiteWatcher

log = logging.getLogger(__name__)

_QUERY_PACKAGES = (
    "ingest",
    "ods",
    "warehouse",
    "marts",
    "report",
    "analytics",
    "history",
    "plans",
)

# These queries only read from ``root``. All other queries that accept it write there.
_AUDITS = ("warehouse_integrity_controls", "warehouse_key_controls")

# Audit tables printed after a refresh. Each has a small, fixed number of rows.
_SUMMARIES = {
    "ods": ("load_summary", "relation_statistics"),
    "warehouse": ("row_counts", "unknown_member_share", "integrity_controls"),
    "marts": ("reconciliation", "campaign_flaws"),
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public (spark, folder) functions of all ``queries`` modules, keyed by name."""
    modules = (
        import_module(f"creelhouse.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        if args.run is _refresh:
            args.request = _build_refresh_request(args)
        elif args.run is _query:
            args.request = _build_query_options(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return (
            args.run(SparkSession.getActiveSession() or _create_spark_session(), args)
            or 0
        )
    except Exception as error:
        log.error("%s failed: %s", args.command, error)
        return 1


def _create_spark_session() -> SparkSession:
    """Create a Spark session with unpartitioned-window warnings suppressed.

    Our unpartitioned windows only run over small, bounded aggregates.
    """
    spark = open_session()
    configurator = getattr(
        spark._jvm, "org.apache.logging.log4j.core.config.Configurator"
    )
    configurator.setLevel("org.apache.spark.sql.execution.window.WindowExec", "ERROR")
    return spark


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="creelhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        fn: Callable[..., int | None], *, root: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            fn.__name__[1:], help=fn.__doc__, description=fn.__doc__
        )
        subparser.set_defaults(run=fn)
        if root:
            subparser.add_argument(
                "root", help="the folder in which results are published"
            )
        return subparser

    refresh, watch, demo, stream = map(add_command, (_refresh, _watch, _demo, _stream))
    query = add_command(_query, root=False)
    add_command(_trace)
    add_command(_superseded)
    for command in (refresh, watch, demo, query):
        command.add_argument(
            "--date", type=date.fromisoformat, help="the day to report on"
        )

    inputs = refresh.add_mutually_exclusive_group()
    inputs.add_argument(
        "--pages", help=f"the page log (default: ROOT/{schemas.PAGE_TABLE}.parquet)"
    )
    inputs.add_argument(
        "--from-json", metavar="FOLDER", help="start from JSON snapshot files"
    )
    for stage in STAGES[:-1]:
        inputs.add_argument(
            f"--from-{stage}",
            dest="resume",
            action="store_const",
            const=stage,
            help=f"resume from the stored {stage}",
        )
    refresh.add_argument(
        "--no-report", action="store_true", help="stop after the marts"
    )
    refresh.add_argument(
        "--strict", action="store_true", help="fail on any broken constraint"
    )
    refresh.add_argument(
        "--retention", type=int, default=ARCHIVES_KEPT, help="archives to keep"
    )
    refresh.add_argument(
        "--fee-types", help="a Parquet table that replaces the built-in labels"
    )

    watch.add_argument(
        "--every", type=_positive, default=INTERVAL_SECONDS, metavar="SECONDS"
    )
    demo.add_argument(
        "--campaigns", type=_positive, default=900, help="the size of the register"
    )

    stream.add_argument(
        "kind", choices=("pages", "deliveries", "captures", "campaigns")
    )
    stream.add_argument(
        "inbox", help="the folder in which Parquet files of that kind arrive"
    )
    stream.add_argument(
        "--register", default=".", help="the folder of the static tables"
    )
    stream.add_argument(
        "--every", type=_positive, metavar="SECONDS", help="keep running"
    )

    query_names = sorted(discover_queries())
    query.add_argument(
        "name", choices=query_names, metavar="name", help=", ".join(query_names)
    )
    query.add_argument("folder", help="a folder of typed source tables")
    query.add_argument(
        "--output", help="a new folder for the whole result, instead of a preview"
    )
    query.add_argument(
        "--root", help="where a query that stores tables or files publishes them"
    )
    query.add_argument(
        "--strict", action="store_true", help="make a check fail on any violation"
    )
    return parser


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError("must be a whole number above zero")
    return int(text)


def _build_refresh_request(args: argparse.Namespace) -> Refresh:
    if args.resume:
        start, source = args.resume, None
    elif args.from_json:
        start, source = "json", args.from_json
    else:
        start = "pages"
        source = args.pages or f"{args.root}/{schemas.PAGE_TABLE}.parquet"
    last_stage = "marts" if args.no_report else "report"
    as_of = args.date or date.today()
    return Refresh(
        start, source, last_stage, as_of, args.fee_types, args.strict, args.retention
    )


def _build_query_options(args: argparse.Namespace) -> dict[str, object]:
    query_params = inspect.signature(discover_queries()[args.name]).parameters
    if "root" in query_params and not args.root and args.name not in _AUDITS:
        raise ValueError(f"{args.name} stores its results, so it needs --root")
    options = {}
    for flag, parameter in {
        "date": "as_of",
        "root": "root",
        "strict": "strict",
    }.items():
        if value := getattr(args, flag):
            if parameter not in query_params:
                raise ValueError(f"{args.name} takes no --{flag}")
            options[parameter] = value
    return options


def _run_and_summarise(site: Site, request: Refresh) -> int:
    result = run_refresh(site, request)
    for stage in (stage for stage, state in result.states.items() if state == "built"):
        version = site[stage].require()
        for table in _SUMMARIES.get(stage, ()):
            print(f"{stage}: {table}")
            version[table].show(truncate=False)
        if stage == "report":
            print(f"report: {version.path}/{PAGE}")
    return result.exit_code


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild the operational data store, warehouse, marts and report."""
    return _run_and_summarise(Site(spark, args.root), args.request)


def _demo(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a refresh on synthetic register data."""
    as_of = args.date or date.today()
    snapshot_path = new_work_path(spark, "demo")
    write_snapshot(demo_tables(spark, as_of, args.campaigns), snapshot_path)
    return _run_and_summarise(
        Site(spark, args.root), Refresh("json", snapshot_path, as_of=as_of)
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Republish the report whenever the warehouse, the marts or the date change."""
    SiteWatcher(Site(spark, args.root), lambda: args.date or date.today()).watch(
        args.every
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Stream from an inbox to ingest pages or update finances, zone weights or yearly metrics."""
    model = SourceModel(spark, args.register)
    target = VersionedFolder(spark, args.root)
    interval = f"{args.every} seconds" if args.every else None
    if args.kind == "pages":
        stream_df = read_parquet_stream(spark, args.inbox, schemas.PAGE_COLUMNS)
        pages.land_pages(stream_df, target, interval).awaitTermination()
    elif args.kind == "deliveries":
        stream_df = read_parquet_stream(spark, args.inbox, schemas.DELIVERY_COLUMNS)
        campaigns_df = model.register[schemas.CAMPAIGNS]
        finance.start_finance_stream(
            campaigns_df, stream_df, target, interval
        ).awaitTermination()
    elif args.kind == "captures":
        stream_df = read_parquet_stream(spark, args.inbox, schemas.CAPTURES.columns)
        zones.start_zone_weights_stream(
            stream_df, model, target, interval
        ).awaitTermination()
    else:
        stream_df = read_parquet_stream(spark, args.inbox, schemas.CAMPAIGNS.columns)
        watcher = CampaignWatcher(stream_df, model, args.root)
        if not args.every:
            return int(watcher.check() == "failed")
        watcher.watch(args.every)
    return 0


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query on a folder of typed source tables."""
    query = discover_queries()[args.name]
    result_df = query(spark, args.folder, **args.request)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(50, truncate=60)


def _trace(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show campaign, capture, revenue, weight and fee totals for each stage."""
    totals_df = stage_totals(Site(spark, args.root))
    totals_df.groupBy("measure").pivot("stage", list(STAGES)).sum("total").orderBy(
        "measure"
    ).show()


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List expired snapshots and unused old versions without deleting them."""
    for path in Site(spark, args.root).superseded():
        print(path)
