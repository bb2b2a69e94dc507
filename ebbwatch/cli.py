"""The command line. Every command does its work and exits, so any scheduler can call it."""

import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from pkgutil import resolve_name

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import SparkSession

from ebbwatch.functions.calendars import Mondays
from ebbwatch.jobs.customer_lists import store_customer_lists
from ebbwatch.jobs.intake import (
    load_order_export,
    store_cleaned_orders,
    take_in_replies,
)
from ebbwatch.jobs.merges import ActivityTable, MergedTable, store_segment_history
from ebbwatch.jobs.report_run import (
    BY_TERRITORY,
    run_report,
    run_stamp,
    run_territory_reports,
)
from ebbwatch.jobs.requested_runs import run_requested_reports
from ebbwatch.jobs.snapshots import backfill_weekly_snapshots
from ebbwatch.jobs.weekly_refresh import Deliveries, WeeklyRefresh
from ebbwatch.operators.activity import order_totals
from ebbwatch.operators.changes import CUSTOMER_FEED, ORDER_FEED
from ebbwatch.operators.outbox import DEFAULT_SENDER
from ebbwatch.operators.summaries import ChatModel, ModelService
from ebbwatch.plans.catalog import catalog
from ebbwatch.policy import ChurnPolicy
from ebbwatch.session import build_session
from ebbwatch.sources.configured import Sources
from ebbwatch.sources.keyed_table import KeyedTable
from ebbwatch.sources.warehouse import FILES_PER_BATCH, read_file_stream
from ebbwatch.streaming.activity import ActivityStream
from ebbwatch.streaming.buying_periods import BuyingPeriodStream
from ebbwatch.streaming.corrected_tiers import CorrectedTierStream
from ebbwatch.streaming.segment_alerts import SegmentAlertStream
from ebbwatch.streaming.weekly_orders import WeeklyOrderStream


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Bad settings or inputs end it with status 2 before a result is written."""
    args = _build_parser().parse_args(arguments)
    try:
        args.command(args)
    except (
        ValueError,
        FileNotFoundError,
        AnalysisException,
        StreamingQueryException,
    ) as error:
        print(f"ebbwatch: {error}", file=sys.stderr)
        return 2
    return 0


def report(args: Namespace) -> None:
    """Run the churn report: tables, alerts, a summary, a text file and an outbox message."""
    policy = _build_policy(args)
    sources = _resolve_sources(args)
    spark = _spark(args)
    run_time = args.run_time or datetime.now()
    customers = sources.customers(spark, *(BY_TERRITORY if args.by_territory else ()))
    if args.totals:
        totals = KeyedTable(spark, args.totals, ["o_custkey"]).read()
    else:
        totals = order_totals(sources.orders(spark))
    settings = (args.output, run_time, policy, args.sender, _build_model_service(args))
    if args.by_territory:
        recipients = sources.load(spark, "report_recipients")
        run_territory_reports(customers, totals, recipients, *settings)
    else:
        run_report(customers, totals, *settings)
    print(f"Saved under {args.output}/reports/run_stamp={run_stamp(run_time)}")


def lists(args: Namespace) -> None:
    """Store the ranked lists of lapsed and silent customers, replacing only their anchor date."""
    policy = _build_policy(args)
    sources = _resolve_sources(args)
    store_customer_lists(
        _spark(args), sources, args.output, policy, args.nulls == "first"
    )
    print(f"Saved under {args.output}/as_of={policy.as_of}")


def weekly(args: Namespace) -> None:
    """Take in new orders, branch files and changes, update the stored activity and report on it."""
    policy = _build_policy(args)
    sources = _resolve_sources(args)
    spark = _spark(args)
    settings = (
        args.run_time or datetime.now(),
        policy,
        args.sender,
        _build_model_service(args),
    )
    deliveries = Deliveries.from_sources(spark, sources)
    is_new = WeeklyRefresh(spark, args.output).run(deliveries, *settings)
    print(
        f"Saved under {args.output}/report"
        if is_new
        else "That day's run is already finished"
    )


def requests(args: Namespace) -> None:
    """Carry out the requested report runs that are not done yet."""
    policy = _build_policy(args)
    sources = _resolve_sources(args)
    spark = _spark(args)
    requested = sources.load(spark, "run_requests", "run_id", "requested_at")
    tables = sources.customers(spark), sources.orders(spark, "o_loaded_at")
    settings = (args.output, policy, args.sender, _build_model_service(args))
    done = run_requested_reports(requested, *tables, *settings)
    print(f"{done.count()} runs are finished")


def snapshots(args: Namespace) -> None:
    """Store the churned customers of each Monday in a range, replacing only those Mondays."""
    weeks = Mondays(args.start, args.end)
    policy = _build_policy(args)
    sources = _resolve_sources(args)
    spark = _spark(args)
    customers = sources.customers(spark).drop("c_name")
    backfill_weekly_snapshots(
        customers, sources.orders(spark), args.output, weeks, policy
    )


def merge(args: Namespace) -> None:
    """Bring a stored table in step with its change feed, creating it on the first run."""
    sources = _resolve_sources(args)
    spark = _spark(args)
    if args.table == "orders":
        orders = sources.load(spark, "dw_orders")
        changes = sources.load(spark, "order_changes")
        MergedTable(spark, args.output, ORDER_FEED).start_from(orders).merge(changes)
    elif args.table == "activity":
        orders = sources.orders(spark)
        changes = sources.load(spark, "order_changes")
        ActivityTable(spark, args.output).start_from(orders).refresh(orders, changes)
    elif args.table == "customers":
        filed = sources.load(spark, "dw_customers")
        edits = sources.load(spark, "customer_changes")
        MergedTable(spark, args.output, CUSTOMER_FEED).start_from(filed).merge(edits)
    else:
        edits = sources.load(spark, "customer_changes")
        store_segment_history(sources.customers(spark), edits, args.output)


def load(args: Namespace) -> None:
    """Take in order files or model replies, or store the orders without repeated loads."""
    job, table = _LOADERS[args.what]
    job(_resolve_sources(args).load(_spark(args), table), args.output)


def stream(args: Namespace) -> None:
    """Take in the Parquet files that have arrived in a folder since the last run."""
    policy = _build_policy(args)
    spark = _spark(args)
    table = "dw_orders"
    if args.job == "activity":
        job = ActivityStream(spark, args.output)
    elif args.job == "periods":
        job = BuyingPeriodStream(spark, args.output, policy)
    elif args.job == "alerts":
        job = SegmentAlertStream(
            spark, args.output, _resolve_sources(args).customers(spark), policy
        )
    elif args.job == "weeks":
        job = WeeklyOrderStream(
            spark, args.output, _resolve_sources(args).customers(spark)
        )
    else:
        fixed = _resolve_sources(args).customers(spark), _resolve_sources(args).orders(
            spark
        )
        job = CorrectedTierStream(spark, args.output, *fixed, policy)
        table = "order_changes"

    arrivals = read_file_stream(spark, args.arrivals, table, args.files_per_batch)
    if args.every:
        job.start(arrivals, args.every).awaitTermination()
    else:
        job.catch_up(arrivals)


def query(args: Namespace) -> None:
    """Run a ready-made query on a warehouse folder, and show or store its result."""
    result = catalog()[args.name](_spark(args), args.source)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def queries(args: Namespace) -> None:
    """List the ready-made queries."""
    for name, plan in catalog().items():
        print(f"{name:28} {plan.__doc__}")


_LOADERS = {
    "order-files": (load_order_export, "order_export"),
    "replies": (take_in_replies, "summary_calls"),
    "cleaned-orders": (store_cleaned_orders, "dw_orders"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="ebbwatch", description="Customer-retention analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[Namespace], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        about = command.__doc__
        added = commands.add_parser(
            command.__name__, parents=shared, help=about, description=about
        )
        added.set_defaults(command=command)
        return added

    job = _job_options()
    delivery = _delivery_options()
    of_lists = ("lapse_cutoff", "top_n")
    of_reports = [
        field.name for field in fields(ChurnPolicy) if field.name not in of_lists
    ]
    thresholds = _threshold_options(*of_reports)

    options = add(report, job, thresholds, delivery)
    options.add_argument(
        "--run-time", type=datetime.fromisoformat, help="by default, now"
    )
    options.add_argument(
        "--by-territory", action="store_true", help="one report per territory"
    )
    options.add_argument(
        "--totals", metavar="FOLDER", help="stored activity, in place of orders"
    )

    options = add(lists, job, _threshold_options("as_of", "silent_days", *of_lists))
    options.add_argument(
        "--nulls", choices=["first", "last"], default="first", help="no revenue"
    )

    undated = _threshold_options(*(name for name in of_reports if name != "as_of"))
    options = add(weekly, job, undated, delivery)
    options.add_argument(
        "--run-time", type=datetime.fromisoformat, help="by default, now"
    )

    add(requests, job, undated, delivery)

    options = add(snapshots, job, thresholds)
    options.add_argument(
        "--start", type=date.fromisoformat, required=True, metavar="DATE"
    )
    options.add_argument(
        "--end", type=date.fromisoformat, required=True, metavar="DATE"
    )

    tables = ["orders", "customers", "activity", "segment-history"]
    add(merge, job).add_argument("table", choices=tables)
    add(load, job).add_argument("what", choices=list(_LOADERS))

    options = add(stream, job, thresholds)
    options.add_argument(
        "job", choices=["activity", "alerts", "weeks", "periods", "tiers"]
    )
    options.add_argument(
        "--arrivals", required=True, metavar="FOLDER", help="the folder to watch"
    )
    options.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '5 minutes'"
    )
    options.add_argument(
        "--files-per-batch", type=int, default=FILES_PER_BATCH, metavar="N"
    )

    options = add(query)
    options.add_argument("name", choices=list(catalog()), metavar="NAME")
    options.add_argument("--source", required=True, metavar="FOLDER")
    options.add_argument(
        "--output", metavar="FOLDER", help="a new folder for Parquet files"
    )
    options.add_argument("--rows", type=int, default=40, help="how many rows to show")

    add(queries)
    return parser


def _job_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    where = options.add_mutually_exclusive_group()
    where.add_argument(
        "--source", metavar="FOLDER", help="holds each table as NAME.FORMAT"
    )
    where.add_argument(
        "--config", metavar="FILE", help="TOML with a source for each table"
    )
    options.add_argument(
        "--format", default="parquet", help="of the tables in --source"
    )
    options.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for reading --source",
    )
    options.add_argument("--output", required=True, metavar="FOLDER")
    return options


def _threshold_options(*names: str) -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    group = options.add_argument_group("thresholds")
    for field in (field for field in fields(ChurnPolicy) if field.name in names):
        flag = f"--{field.name.replace('_', '-')}"
        kind = field.type.__name__.upper()
        group.add_argument(
            flag, default=field.default, metavar=kind, help="default %(default)s"
        )
    return options


def _delivery_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument("--sender", default=DEFAULT_SENDER, metavar="ADDRESS")
    options.add_argument(
        "--model", type=_model, metavar="MODULE:FUNCTION", help="writes summaries"
    )
    for field in fields(ModelService)[1:]:
        flag = f"--model-{field.name.replace('_', '-')}"
        about = "default %(default)s"
        options.add_argument(
            flag, type=field.type, default=field.default, metavar="N", help=about
        )
    return options


def _model(name: str) -> ChatModel:
    try:
        return resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise ArgumentTypeError(str(error)) from None


def _build_model_service(args: Namespace) -> ModelService | None:
    limits = (args.model_attempts, args.model_pause_seconds, args.model_concurrency)
    return args.model and ModelService(args.model, *limits)


def _build_policy(args: Namespace) -> ChurnPolicy:
    given = (field.name for field in fields(ChurnPolicy) if field.name in args)
    return ChurnPolicy(**{name: getattr(args, name) for name in given})


def _resolve_sources(args: Namespace) -> Sources:
    if args.option and (
        args.config or not all("=" in option for option in args.option)
    ):
        raise ValueError("--option takes NAME=VALUE and goes with --source")
    if args.config:
        return Sources.from_toml(args.config)
    if args.source:
        options = dict(option.split("=", 1) for option in args.option)
        return Sources.in_folder(args.source, args.format, **options)
    raise ValueError("give --source or --config")


def _spark(args: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.master)
