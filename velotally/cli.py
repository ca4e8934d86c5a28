"""Command-line interface with one subcommand per job, plus ``query`` for the predefined reports."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from velotally.dataset import Dataset
from velotally.errors import VelotallyError
from velotally.jobs import (
    build,
    daily,
    estimates,
    incremental,
    ingest,
    lengths,
    live,
    objects,
    sites,
    upkeep,
)
from velotally.plans.catalog import get_all_queries
from velotally.programmes import PROGRAMMES, Programme
from velotally.session import build_session
from velotally.storage.csv_files import write_csv
from velotally.storage.scratch import scratch_scope
from velotally.storage.warehouse import DEFAULT_DATABASE, Warehouse

logger = logging.getLogger(__name__)

# Each job takes a dataset and a warehouse, and is exposed as a subcommand of the same name.
JOBS = (
    daily.daily_refresh,
    ingest.discover_files,
    ingest.ingest_counts,
    ingest.replace_revised_files,
    ingest.reload_count_files,
    objects.import_object_lake,
    objects.export_object_lake,
    sites.ingest_sites,
    sites.merge_site_register,
    lengths.ingest_lengths,
    lengths.measure_cycle_network,
    build.build_warehouse,
    build.export_scorecard,
    incremental.refresh_flows,
    upkeep.compact_counts,
    upkeep.validate_counts,
    upkeep.summarize_coverage,
    estimates.forecast_flows,
    estimates.train_interval_model,
    estimates.score_intervals,
    live.watch_files,
    live.watch_copies,
    live.watch_flows,
    live.watch_loads,
    live.watch_completion,
)


def _programme(name: str) -> Programme:
    programmes_by_name = {programme.name: programme for programme in PROGRAMMES}
    if name not in programmes_by_name:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(programmes_by_name)}")
    return programmes_by_name[name]


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# argparse settings for the additional job and query parameters, keyed by parameter name.
_OPTIONS = {
    "as_of": {
        "type": date.fromisoformat,
        "help": "the date that decides which year is last year",
    },
    "cut_off": {
        "type": _instant,
        "help": "when the figures were published; UTC unless it names a zone",
    },
    "day_first": {
        "action": "store_true",
        "help": "read 5/4/2024 as 5 April and not as 4 May",
    },
    "files": {
        "type": json.loads,
        "help": 'whether each chosen file is day-first, as in {"2025 spring.csv": true}',
    },
    "files_per_batch": {
        "type": int,
        "help": "the most input files to take in one step",
    },
    "interval": {
        "help": "keep running and look for input this often, such as '5 minutes'"
    },
    "limit": {
        "type": int,
        "help": "number of rows to keep; in a build, of each staging model, for a test run",
    },
    "old_lake": {"help": "the folder that holds the old loader's raw/ folder"},
    "programme": {"type": _programme, "help": "strategic or cycleways"},
    "programmes": {
        "type": _programme,
        "nargs": "+",
        "help": "strategic, cycleways or both",
    },
    "year": {"type": int, "help": "the year to estimate"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        with scratch_scope(spark):
            _output_result(_run_command(spark, args), args)
    except VelotallyError as error:
        logger.error("%s", error)
        return 1
    return 0


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    if args.function not in JOBS:
        return args.function(spark, args.data, **options)
    warehouse = Warehouse(spark, args.output or args.data, args.database)
    return args.function(Dataset(spark, args.data), warehouse, **options)


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.save_parquet:
        result_df.write.parquet(args.save_parquet, mode="errorifexists")
    elif args.save_csv:
        write_csv(result_df, args.save_csv)
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="velotally", description="Roadside cycle counts on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        job_parser = _add_command(subparsers.add_parser, job)
        job_parser.add_argument(
            "--output",
            help="the warehouse folder to write to; by default the data folder",
        )
        job_parser.add_argument(
            "--database",
            default=DEFAULT_DATABASE,
            help="the catalog database to publish in",
        )
    query_parser = subparsers.add_parser("query", help="Run a ready-made report.")
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for query in get_all_queries().values():
        _add_command(query_subparsers.add_parser, query)
    return parser


def _add_command(
    add_parser: Callable[..., argparse.ArgumentParser], function: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function).replace("``", "")
    summary = description.partition("\n")[0].replace("%", "%%")
    parser = add_parser(function.__name__, help=summary, description=description)
    parser.set_defaults(function=function)
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    for parameter in list(inspect.signature(function).parameters.values())[2:]:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=parameter.default is parameter.empty,
            default=argparse.SUPPRESS,
            **_OPTIONS[parameter.name],
        )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    save_group = parser.add_mutually_exclusive_group()
    save_group.add_argument(
        "--save-parquet",
        metavar="FOLDER",
        help="write the result to a new folder, not the screen",
    )
    save_group.add_argument("--save-csv", metavar="FOLDER", help="the same, as CSV")
    return parser
