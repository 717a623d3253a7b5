"""The ``farehouse`` command-line interface."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farehouse import jobs
from farehouse.plans.etl.csv_files import clean_feed_files
from farehouse.plans.marts.batch import MartRun, run_marts
from farehouse.plans.marts.definitions import LEFT_MARTS, MARTS
from farehouse.plans.marts.scaling import measure_scaling
from farehouse.plans.star.audit import audit_star
from farehouse.plans.star.exchange import export_star, export_feather_marts, import_star
from farehouse.plans.star.store import Star, add_delivery, build_star
from farehouse.plans.star.upkeep import (
    compact_star,
    list_deliveries,
    roll_back,
    withdraw_delivery,
)
from farehouse.plans.warehouse import load_warehouse_from_csv
from farehouse.session import build_session
from farehouse.sources.handoff_csv import read_large_handoff

CommandHandler = Callable[[SparkSession, Namespace], DataFrame | None]


def _get_job_options(args: Namespace) -> dict[str, object]:
    """Return the keyword arguments for the selected job. Raise ``ValueError`` for an unsupported option."""
    if args.job not in jobs.__all__:
        raise ValueError(f"there is no job {args.job!r}; see 'farehouse jobs'")
    job_params = inspect.signature(getattr(jobs, args.job)).parameters
    options = {}
    if args.output:
        if "output_dir" not in job_params:
            raise ValueError(
                f"{args.job} writes no files of its own; keep its result with --save"
            )
        options["output_dir"] = args.output
    if args.every:
        if "every" not in job_params or not args.output:
            raise ValueError(
                "--every needs a streaming job and an --output to keep its progress in"
            )
        options["every"] = args.every
    if args.cutoff:
        if "cutoffs" in job_params:
            options["cutoffs"] = args.cutoff
        elif "cutoff" in job_params and len(args.cutoff) == 1:
            options["cutoff"] = args.cutoff[0]
        else:
            raise ValueError(
                f"{args.job} takes {'one' if 'cutoff' in job_params else 'no'} --cutoff"
            )
    return options


def _run_job(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a job on the tables in a data directory."""
    return getattr(jobs, args.job)(spark, args.data_dir, **_get_job_options(args))


def _load_warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the hand-off file, the star schema and the six marts from the feed CSV files. Rerun to resume."""
    return load_warehouse_from_csv(
        spark, args.green, args.yellow, args.output, args.wrap_midnight
    )


def _clean_feeds(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean the feed CSV files, write the clean and reject CSVs, and count the quarantined lines."""
    quarantine_df = clean_feed_files(
        spark, args.green, args.yellow, args.output, args.wrap_midnight
    )
    return quarantine_df.groupBy("feed", "reason", "bad_field").count()


def _build_star(spark: SparkSession, args: Namespace) -> None:
    """Build a star schema from hand-off CSV files, overwriting any existing one."""
    build_star(read_large_handoff(spark, args.handoff), args.star, columnar=False)


def _add_delivery(spark: SparkSession, args: Namespace) -> None:
    """Append hand-off CSV files to a star schema, unless a delivery with this name is already loaded."""
    add_delivery(
        read_large_handoff(spark, args.handoff),
        args.star,
        args.delivery,
        columnar=False,
    )


def _export_marts(spark: SparkSession, args: Namespace) -> None:
    """Export a star schema's marts as CSV. If a mart fails, the others still run but the command exits non-zero."""
    variants = LEFT_MARTS if args.left else MARTS
    marts = [variants[number] for number in sorted(set(args.only))]
    _report_mart_runs(
        run_marts(
            spark,
            partial(Star.open, spark, args.star, args.as_of),
            marts,
            args.output,
            args.incremental,
        )
    )


def _export_feather_marts(spark: SparkSession, args: Namespace) -> None:
    """Export the left-join marts directly from a directory of Feather tables, where the required tables exist."""
    _report_mart_runs(
        export_feather_marts(
            spark,
            args.folder,
            args.output,
            [LEFT_MARTS[number] for number in sorted(set(args.only))],
        )
    )


def _report_mart_runs(runs: Sequence[MartRun]) -> None:
    for run in runs:
        print(run.mart.name, run.timing)
    if any(run.error for run in runs):
        raise SystemExit(1)


def _run_scaling_benchmark(spark: SparkSession, args: Namespace) -> DataFrame:
    """Benchmark a star schema's six marts on this application's executors and append a row to the report."""
    return measure_scaling(
        Star.open(spark, args.star), list(MARTS.values()), args.output
    )


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query a star schema with Spark SQL. The fact table is registered as fatt, and each dimension under its name."""
    Star.open(spark, args.star, args.as_of).register_views()
    return spark.sql(args.query)


def _audit_star(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check key integrity for each dimension of a star schema."""
    return audit_star(Star.open(spark, args.star))


def _list_deliveries(spark: SparkSession, args: Namespace) -> None:
    """List the deliveries loaded into a star schema, oldest first."""
    for name in list_deliveries(spark, args.star):
        print(name)


def _roll_back_to_delivery(spark: SparkSession, args: Namespace) -> None:
    """Roll back a star schema to the given delivery, removing everything loaded after it."""
    roll_back(spark, args.star, args.delivery)


def _remove_delivery(spark: SparkSession, args: Namespace) -> None:
    """Remove a single delivery from a star schema so that a corrected version can be loaded."""
    withdraw_delivery(spark, args.star, args.delivery)


def _compact_star(spark: SparkSession, args: Namespace) -> None:
    """Compact a star schema's recent deliveries into a single load."""
    compact_star(spark, args.star)


def _export_feather(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export a star schema's nine tables as Feather files to a new directory."""
    return export_star(Star.open(spark, args.star), args.folder)


def _import_feather(spark: SparkSession, args: Namespace) -> None:
    """Import nine Feather tables as a new star schema."""
    import_star(spark, args.folder, args.star)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="farehouse", description="A taxi-trip data warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", required=True)
    subparsers.add_parser("jobs", help="List the jobs and what each is for.")

    def add_command(
        name: str, handler: CommandHandler, *arguments: str, has_result: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument in arguments:
            subparser.add_argument(argument)
        subparser.add_argument(
            "--master", help="Spark master; by default spark-submit decides"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
        )
        if has_result:
            subparser.add_argument(
                "--save",
                metavar="PATH",
                help="write the whole result to this new Parquet table",
            )
            subparser.add_argument(
                "--show",
                type=int,
                default=20,
                metavar="ROWS",
                help="result rows to print",
            )
        return subparser

    run_parser = add_command("run", _run_job, "job", "data_dir")
    run_parser.add_argument("--output", help="folder for the files that the job writes")
    run_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a streaming job running, such as every '5 minutes'",
    )
    run_parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        action="append",
        help="first day after a delivery or a training period",
    )
    for name, handler in (("load", _load_warehouse), ("clean", _clean_feeds)):
        add_command(name, handler, "green", "yellow", "output").add_argument(
            "--wrap-midnight",
            action="store_true",
            help="give rides past midnight their true duration",
        )
    add_command("build-star", _build_star, "handoff", "star", has_result=False)
    add_command(
        "add-delivery", _add_delivery, "handoff", "star", "delivery", has_result=False
    )
    marts_parser = add_command(
        "marts", _export_marts, "star", "output", has_result=False
    )
    marts_parser.add_argument(
        "--left", action="store_true", help="the variants that keep unmatched trips"
    )
    marts_parser.add_argument(
        "--incremental",
        action="store_true",
        help="keep subtotals per load and scan only new loads",
    )
    for export_parser in (
        marts_parser,
        add_command(
            "feather-marts", _export_feather_marts, "folder", "output", has_result=False
        ),
    ):
        export_parser.add_argument(
            "--only",
            type=int,
            nargs="+",
            choices=MARTS,
            default=list(MARTS),
            help="mart numbers",
        )
    for query_parser in (marts_parser, add_command("sql", _run_sql, "star", "query")):
        query_parser.add_argument(
            "--as-of",
            metavar="DELIVERY",
            help="read the star as it was after this delivery",
        )
    add_command("scaling", _run_scaling_benchmark, "star", "output")
    add_command("audit", _audit_star, "star")
    add_command("deliveries", _list_deliveries, "star", has_result=False)
    add_command(
        "roll-back", _roll_back_to_delivery, "star", "delivery", has_result=False
    )
    add_command("withdraw", _remove_delivery, "star", "delivery", has_result=False)
    add_command("compact", _compact_star, "star", has_result=False)
    add_command("export-feather", _export_feather, "star", "folder")
    add_command("import-feather", _import_feather, "folder", "star", has_result=False)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.name == "jobs":
        for name in jobs.__all__:
            print(f"{name:36}{inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")
        return
    if args.name == "run":
        try:
            _get_job_options(args)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farehouse").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    result = args.command(spark, args)
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    result.show(args.show, truncate=40)
