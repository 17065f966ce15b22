"""Run the workflow, ingest exports, stream from a landing folder or execute a single query."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from retailcast import catalog
from retailcast.operators.export_audit import audit_files
from retailcast.plans.chain_stages import STAGES
from retailcast.plans.full_run import run_stages
from retailcast.plans.loading import ingest_exports
from retailcast.plans.store_run import run_store_exports
from retailcast.settings import ChainSettings
from retailcast.sources.exports import read_lines_with_position
from retailcast.sources.outputs import RESULT, OutputFolder
from retailcast.sources.schemas import SchemaError
from retailcast.sources.tables import STORE_CODES_SETTING, read_table
from retailcast.streaming.csv_ingest import ExportLoader
from retailcast.streaming.current_reports import (
    ChainTotals,
    CurrentReports,
    ForecastErrorMonitor,
)
from retailcast.streaming.feed_audit import FeedAudit
from retailcast.streaming.landing import export_stream, feed_stream
from retailcast.streaming.next_day import NextDayFeatures

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.log.level": "ERROR",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
_STREAMING_JOBS = {
    "exports": ExportLoader,
    "reports": CurrentReports,
    "chain-totals": ChainTotals,
    "next-day-features": NextDayFeatures,
    "forecast-errors": ForecastErrorMonitor,
    "feed-audit": FeedAudit,
}
# Maps ``ChainSettings`` fields to their CLI option and help text.
_PERIOD_OPTIONS = {
    "holdout": ("--holdout", "days on which models are compared"),
    "horizon": ("--horizon", "days to forecast"),
    "n_folds": ("--windows", "number of backtest windows"),
    "fold_size": ("--window-days", "days in a backtest window"),
}


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number of at least 1")
    return int(text)


def _handle_run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    settings = ChainSettings(
        **{field: getattr(args, field) for field in _PERIOD_OPTIONS}
    )
    return run_stages(
        spark, args.input, args.output, args.stages, args.format, settings=settings
    )


def _handle_run_stores(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    out = OutputFolder(spark, args.output)
    result = run_store_exports(
        args.input, out, args.holdout, args.horizon, args.n_folds
    )
    return result.groupBy("stage_name").count().orderBy("stage_name")


def _handle_inspect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    report = audit_files(read_lines_with_position(spark.read, args.input))
    return report.orderBy("source_file", "column_no")


def _handle_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lines = ingest_exports(
        args.input, OutputFolder(spark, args.output), args.strict_headers
    )
    return lines.groupBy("line_status").count()


def _handle_follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_type = _STREAMING_JOBS[args.job]
    out = OutputFolder(spark, args.output)
    if job_type is ForecastErrorMonitor:
        job = job_type(out, read_table(spark, args.data, "issued_forecasts"))
    else:
        job = job_type(out)
    open_stream = export_stream if job_type is ExportLoader else feed_stream
    stream = open_stream(spark, args.input, args.files_per_batch)
    job.start(stream, args.interval).awaitTermination()
    return job.result()


def _handle_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = catalog.discover_queries()[args.name]
    if "output_dir" in inspect.signature(query).parameters:
        return query(spark, args.data, args.output)
    result = query(spark, args.data)
    return (
        OutputFolder(spark, args.output).write(RESULT, result)
        if args.output
        else result
    )


def _handle_show(spark: SparkSession, args: argparse.Namespace) -> None:
    out = OutputFolder(spark, args.folder)
    for name in out.table_names():
        df = out.read(name)
        rank_columns = [column for column in df.columns if column.endswith("_rank")]
        print(name)
        df.orderBy(*rank_columns, *df.columns).show(args.rows, truncate=False)


def _add_period_arguments(parser: argparse.ArgumentParser, *fields: str) -> None:
    for field in fields:
        (option, help_text), default = _PERIOD_OPTIONS[field], getattr(
            ChainSettings, field
        )
        parser.add_argument(
            option,
            dest=field,
            type=_positive_int,
            default=default,
            help=f"{help_text} ({default})",
        )


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--rows", type=int, default=30, help="rows of the result to print"
    )
    shared.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser = argparse.ArgumentParser(prog="retailcast", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries")

    run = commands.add_parser(
        "run", parents=[shared], help="run or resume the chain workflow"
    )
    run.add_argument(
        "--input", required=True, help="daily store reports, as CSV or Parquet"
    )
    run.add_argument("--output", required=True, help="folder for the stages' tables")
    run.add_argument(
        "--stages", nargs="+", choices=STAGES, default=STAGES, metavar="STAGE"
    )
    run.add_argument(
        "--format", choices=("csv", "parquet"), help="default: by file extension"
    )
    _add_period_arguments(run, *_PERIOD_OPTIONS)
    run.set_defaults(action=_handle_run)

    stores = commands.add_parser(
        "run-stores", parents=[shared], help="test and forecast stores"
    )
    stores.add_argument("--input", required=True, help="folder of CSV exports")
    stores.add_argument(
        "--output", required=True, help="folder for the forecasts and scores"
    )
    _add_period_arguments(stores, "holdout", "horizon", "n_folds")
    stores.set_defaults(action=_handle_run_stores)

    audit = commands.add_parser(
        "inspect", parents=[shared], help="audit CSV files as they are"
    )
    audit.add_argument("--input", required=True, help="a CSV file, or a folder of them")
    audit.set_defaults(action=_handle_inspect)

    show = commands.add_parser(
        "show", parents=[shared], help="print the tables of one stage"
    )
    show.add_argument("folder", help="a stage's folder, such as out/tree_models_job")
    show.set_defaults(action=_handle_show)

    ingest = commands.add_parser(
        "ingest", parents=[shared], help="load a folder of CSV exports"
    )
    ingest.add_argument("--input", required=True, help="folder of CSV exports")
    ingest.add_argument("--output", required=True, help="folder for the loaded tables")
    ingest.add_argument(
        "--strict-headers",
        action="store_true",
        help="quarantine files with an unexpected header",
    )
    ingest.set_defaults(action=_handle_ingest)

    follow = commands.add_parser(
        "follow", parents=[shared], help="run or resume a streaming job"
    )
    follow.add_argument("job", choices=_STREAMING_JOBS)
    follow.add_argument("--input", required=True, help="folder in which new files land")
    follow.add_argument(
        "--output", required=True, help="folder for the tables and the progress"
    )
    follow.add_argument("--data", default=".", help="data folder, for forecast-errors")
    follow.add_argument(
        "--interval", help="such as '5 minutes'; default: stop when caught up"
    )
    follow.add_argument(
        "--files-per-batch", type=int, help="default: all that have landed"
    )
    follow.set_defaults(action=_handle_follow)

    query = commands.add_parser("query", parents=[shared], help="run one query or job")
    query.add_argument("name", choices=catalog.discover_queries(), metavar="NAME")
    query.add_argument("--data", required=True, help="data folder")
    query.add_argument(
        "--output", help="folder for the result and any supporting tables"
    )
    query.set_defaults(action=_handle_query)

    for command in (run, query):
        command.add_argument(
            "--store-codes",
            action="append_const",
            dest="conf",
            const=f"{STORE_CODES_SETTING}=true",
            help="store ids are text in every table, even those that look like numbers",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(catalog.discover_queries().items()):
            print(f"{name:36} {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("retailcast").setLevel(logging.INFO)
    spark_conf = _DEFAULT_SETTINGS | dict(pair.split("=", 1) for pair in args.conf)
    builder = SparkSession.builder.appName("retailcast").config(map=spark_conf)
    try:
        if (result := args.action(builder.getOrCreate(), args)) is not None:
            result.show(args.rows, truncate=False)
    except (
        AnalysisException,
        SchemaError,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        print(f"retailcast: {error}", file=sys.stderr)
        return 1
    return 0
