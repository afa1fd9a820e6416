"""Run the refresh, its stages, the reports and the streaming jobs from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.parsing import STORE_NUMBER_WIDTH
from tillwatch.plans import exports, refresh, views
from tillwatch.plans.merges import AmendmentMerge
from tillwatch.plans.warehouse import TableNotReadyError, Warehouse
from tillwatch.reports import all_reports
from tillwatch.session import start_session
from tillwatch.sources.deliveries import scan_files
from tillwatch.sources.feeds import FEEDS
from tillwatch.sources.landing import LandingReader
from tillwatch.streaming.alerts import ZeroCheckAlerts
from tillwatch.streaming.audit_context import FailedAuditContext
from tillwatch.streaming.flags import LiveTrainingFlags
from tillwatch.streaming.hourly import HourlyShopChecks
from tillwatch.streaming.ingest import DeduplicatedIngest, TransactionIngest
from tillwatch.thresholds import Thresholds

log = logging.getLogger("tillwatch")

STREAMING_JOBS = {
    "ingest": TransactionIngest,
    "deduplicate": DeduplicatedIngest,
    "training-flags": LiveTrainingFlags,
    "hourly-checks": HourlyShopChecks,
    "zero-check-alerts": ZeroCheckAlerts,
    "failed-audit-context": FailedAuditContext,
}
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show or save its result, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.run(start_session(), args)
        if result is not None:
            _save_or_show(result, args)
    except (PySparkException, Py4JJavaError, ValueError, TableNotReadyError) as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand uses its handler's docstring as help text."""
    input_parser, output_parser, data_parser, settings_parser, result_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    input_parser.add_argument(
        "--input", required=True, help="folder with the three CSV inputs"
    )
    input_parser.add_argument(
        "--multiline", action="store_true", help="allow line breaks in fields"
    )
    input_parser.add_argument("--store-width", type=int, default=STORE_NUMBER_WIDTH)
    output_parser.add_argument(
        "--output", required=True, help="folder for tables and exports"
    )
    data_parser.add_argument(
        "--data", required=True, help="landing folder with the feeds as Parquet"
    )
    settings_parser.add_argument(
        "--set",
        action="append",
        type=_parse_setting,
        default=[],
        metavar="NAME=VALUE",
        help="change a threshold or another parameter; may be repeated",
    )
    result_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    result_parser.add_argument(
        "--rows", type=int, default=40, help="how many rows to show otherwise"
    )

    parser = argparse.ArgumentParser(prog="tillwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "refresh", _refresh, input_parser, output_parser, settings_parser, result_parser
    ).add_argument(
        "--resume",
        action="append_const",
        dest="set",
        const=("resume", True),
        help="keep what a stopped run finished from the same inputs and settings",
    )
    add_command("load", _run_load, input_parser, output_parser, result_parser)
    add_command("signals", _run_signals, output_parser, settings_parser, result_parser)
    add_command("export", _run_export, output_parser, settings_parser, result_parser)
    add_command(
        "sql", _run_sql, output_parser, settings_parser, result_parser
    ).add_argument("query")
    add_command("amend", _run_amend, data_parser, output_parser)

    scan_parser = add_command("scan", _scan, result_parser)
    scan_parser.add_argument("feed", choices=FEEDS_BY_NAME)
    scan_parser.add_argument("folder")

    report_parser = add_command(
        "report", _run_report, data_parser, settings_parser, result_parser
    )
    report_parser.add_argument(
        "name", choices=all_reports(), metavar="NAME", help="one of: %(choices)s"
    )

    stream_parser = add_command("stream", _run_stream, output_parser, settings_parser)
    stream_parser.add_argument("name", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder with a subfolder for each feed"
    )
    stream_parser.add_argument(
        "--interval", help="keep running, and look for files this often"
    )
    stream_parser.add_argument("--max-files-per-batch", type=int)
    return parser


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the CSV inputs, score the cashiers and replace the dashboard exports."""
    return _call_with_settings(
        refresh.full_refresh, args, spark, _build_csv_inputs(args), args.output
    )


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the typed tables from the CSV inputs, and count their rows."""
    return refresh.load_stage(_build_csv_inputs(args), Warehouse(spark, args.output))


def _run_signals(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the cashiers that each signal flags in the loaded tables."""
    return _call_with_settings(
        refresh.signal_stage, args, Warehouse(spark, args.output)
    )


def _run_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the dashboard exports from the loaded tables."""
    exported = _call_with_settings(
        refresh.export_stage, args, Warehouse(spark, args.output), args.output
    )
    return exports.describe_exports(exported)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Query the loaded tables and the models by name."""
    _call_with_settings(views.register_views, args, Warehouse(spark, args.output))
    return spark.sql(args.query)


def _run_amend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the landed amendments into the loaded transactions."""
    AmendmentMerge(Warehouse(spark, args.output)).apply(
        LandingReader(spark, args.data).amendments()
    )


def _scan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read a folder of delivered CSV files, each by its own header."""
    return scan_files(spark, args.folder, FEEDS_BY_NAME[args.feed])


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one report over a landing folder."""
    return _call_with_settings(all_reports()[args.name], args, spark, args.data)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files in an inbox, from where it last stopped."""
    job = _call_with_settings(STREAMING_JOBS[args.name], args, spark, args.output)
    job.run(args.inbox, args.interval, args.max_files_per_batch)


def _build_csv_inputs(args: argparse.Namespace) -> refresh.CsvInputs:
    return refresh.CsvInputs(args.input, args.multiline, args.store_width)


def _call_with_settings(job: Callable, args: argparse.Namespace, *positional_args):
    """Call ``job``, passing each ``--set`` value as a threshold override or a keyword argument."""
    parameters = list(inspect.signature(job).parameters)[len(positional_args) :]
    options = dict(args.set)
    if "thresholds" in parameters:
        threshold_names = (
            options.keys() & inspect.signature(Thresholds).parameters.keys()
        )
        options["thresholds"] = Thresholds(
            **{name: options.pop(name) for name in threshold_names}
        )
    if unknown := options.keys() - parameters:
        raise ValueError(f"There is no setting called {', '.join(sorted(unknown))}")
    return job(*positional_args, **options)


def _parse_setting(text: str) -> tuple[str, int | float | str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text}")
    for numeric_type in (int, float):
        with suppress(ValueError):
            return name, numeric_type(value)
    return name, value


def _save_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)
