"""The command line: build and update a lake, load the warehouse, and answer questions."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from spendcells.operators.checks import CheckFailed, require_zero
from spendcells.plans.export import read_export
from spendcells.plans.incremental import merge_transaction_files
from spendcells.plans.job import TASKS, JobConfig, run_job
from spendcells.plans.lake import Lake
from spendcells.plans.master import merge_customer_files
from spendcells.quality.expectations import Expectations
from spendcells.queries import QUERIES
from spendcells.session import build_session
from spendcells.streaming.alerts import start_switch_alerts
from spendcells.streaming.daily import start_daily_spend, start_feed_quality
from spendcells.streaming.layers import start_bronze, start_gold, start_silver
from spendcells.warehouse.audits import audit_warehouse, require_audits_pass
from spendcells.warehouse.load import Warehouse
from spendcells.warehouse.publish import publish_gold
from spendcells.warehouse.questions import run_analytics_queries

log = logging.getLogger("spendcells")

STREAMS = {
    "bronze": start_bronze,
    "silver": start_silver,
    "gold": start_gold,
    "daily-spend": start_daily_spend,
    "feed-quality": start_feed_quality,
    "switch-alerts": start_switch_alerts,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command. Return 1 if a check fails, the target path already exists, or the lake is missing."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(spark or build_session(args.cores), args)
    except (CheckFailed, FileExistsError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    config = JobConfig(
        root=args.root,
        namespace=args.namespace,
        customers_path=args.customers,
        transactions_path=args.transactions,
        multiline=args.multiline,
        expectations=Expectations(exact_totals=dict(args.expect)),
        strict=args.strict,
        single_file=args.single_file,
        first_task=args.first_task,
        table_format=args.format,
    )
    run_job(spark, config, resume=args.resume)


def _merge_transactions(spark: SparkSession, args: argparse.Namespace) -> None:
    changes_df = merge_transaction_files(
        _open_existing_lake(spark, args.root), args.files, args.delivery
    )
    log.info("%d Silver transactions changed", changes_df.count())


def _merge_customers(spark: SparkSession, args: argparse.Namespace) -> None:
    actions_df = merge_customer_files(_open_existing_lake(spark, args.root), args.files)
    log.info("customers: %s", dict(actions_df.groupBy("action").count().collect()))


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    STREAMS[args.job](
        _open_existing_lake(spark, args.root, args.keep_versions),
        args.inbox,
        args.every,
    ).awaitTermination()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in _open_existing_lake(spark, args.root).compact():
        print(folder)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    load_result = warehouse.load(warehouse.stage(args.stage, args.multiline))
    log.info("loaded %d new rows", load_result["new_rows"])
    require_zero("load", failed_files=load_result["failed_files"])


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    export_df = read_export(_open_existing_lake(spark, args.root))
    if not export_df.inputFiles():
        raise FileNotFoundError(
            f"no run in {args.root} has passed the gate and exported Gold"
        )
    log.info(
        "published %d cells",
        publish_gold(export_df, Warehouse(spark, args.warehouse)).count(),
    )


def _run_answers(spark: SparkSession, args: argparse.Namespace) -> None:
    for name, result_df in run_analytics_queries(
        Warehouse(spark, args.warehouse)
    ).items():
        _write_or_show(name, result_df, args.out)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    audits = audit_warehouse(Warehouse(spark, args.warehouse), args.as_of, args.days)
    for name, result_df in audits.items():
        _write_or_show(name, result_df, args.out)
    require_audits_pass(audits)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(args.name, QUERIES[args.name](spark, args.data), args.out)


def _open_existing_lake(
    spark: SparkSession, root: str, keep_versions: int | None = None
) -> Lake:
    lake = Lake(spark, root, keep_versions=keep_versions)
    if not (lake.silver_customers.version().number and lake.survivors.version().number):
        raise FileNotFoundError(
            f"{root} holds no lake; build one with the command 'run'"
        )
    return lake


def _write_or_show(name: str, result_df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        result_df.write.parquet(f"{output_dir}/{name}")
    else:
        print(name)
        result_df.show(truncate=False)


def _parse_total(text: str) -> tuple[str, int]:
    name, _, value = text.partition("=")
    return name, int(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spendcells", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        command_parser.set_defaults(command=handler)
        return command_parser

    run = add_command(
        "run", _run, "raw CSV to Bronze, Silver, Gold, validation and export"
    )
    run.add_argument(
        "--customers", help="CSV file or folder; default ROOT/raw/customers.csv"
    )
    run.add_argument(
        "--transactions", help="CSV file or folder; default ROOT/raw/card_txns.csv"
    )
    run.add_argument(
        "--namespace",
        default=JobConfig.namespace,
        help="catalog namespace for the tables",
    )
    run.add_argument(
        "--strict", action="store_true", help="let every failed check block the export"
    )
    run.add_argument(
        "--expect",
        type=_parse_total,
        nargs="+",
        default=[],
        metavar="TOTAL=N",
        help="pin control totals",
    )
    run.add_argument(
        "--single-file", action="store_true", help="export one named CSV file"
    )
    run.add_argument(
        "--first-task",
        choices=TASKS,
        default=JobConfig.first_task,
        help="leave out the tasks before",
    )
    run.add_argument(
        "--format",
        default=JobConfig.table_format,
        help="file format of the tables, such as orc",
    )
    run.add_argument("--resume", action="store_true", help="continue the latest run")

    transactions = add_command(
        "merge-transactions",
        _merge_transactions,
        "fold new transaction files into all layers",
    )
    transactions.add_argument(
        "--delivery",
        required=True,
        help="name under which the files are taken only once",
    )
    customers = add_command(
        "merge-customers",
        _merge_customers,
        "merge a new customer file, and catch up Silver and Gold",
    )
    compact = add_command(
        "compact",
        _compact,
        "gather the files of merged tables, and list the folders left unused",
    )

    stream = add_command(
        "stream",
        _run_stream,
        "keep a table current from an inbox of Parquet deliveries",
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder that the deliveries are moved into"
    )
    stream.add_argument(
        "--every",
        help="interval such as '5 minutes'; default: take what is there and stop",
    )
    stream.add_argument(
        "--keep-versions",
        type=int,
        help="free what this stream wrote once so many versions are newer",
    )

    load = add_command(
        "load", _load, "load a folder's new CSV files into the warehouse table"
    )
    load.add_argument("--stage", required=True, help="folder of exported CSV files")
    publish = add_command(
        "publish",
        _publish,
        "replace the warehouse table by the lake's export, less its refused cells",
    )
    answer = add_command(
        "answer",
        _run_answers,
        "ask the standing segmentation questions of the warehouse table",
    )
    audit = add_command(
        "audit",
        _audit,
        "show the warehouse's recent loads, and check its table against its log",
    )
    audit.add_argument("--as-of", help="end of the load history in UTC; default: now")
    audit.add_argument("--days", type=int, default=7, help="length of the load history")

    query = add_command("query", _run_query, "run one named query")
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "--data",
        required=True,
        help="folder of the input tables, or for a report a lake's root",
    )

    for subparser in (run, transactions, customers, compact, stream, publish):
        subparser.add_argument(
            "--root",
            required=True,
            help="folder of the lake: all tables and the export",
        )
    for subparser in (transactions, customers):
        subparser.add_argument("--files", required=True, help="CSV file or folder")
    for subparser in (run, load):
        subparser.add_argument(
            "--multiline",
            action="store_true",
            help="allow line breaks inside quoted values",
        )
    for subparser in (load, publish, answer, audit):
        subparser.add_argument(
            "--warehouse",
            required=True,
            help="folder of the warehouse table and its log",
        )
    for subparser in (answer, audit, query):
        subparser.add_argument(
            "--out",
            help="write Parquet under this folder instead of showing the first rows",
        )
    return parser
