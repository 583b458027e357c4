"""CLI for running the three workflows (separately or end to end), individual jobs, and warehouse SQL queries."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelmart.functions.randomness import DEFAULT_SEED
from reelmart.models.marts import DEFAULT_MAX_YEAR
from reelmart.plans.build import BuildReport, run_archive_pipeline, build_models
from reelmart.plans.ingest import InvalidExportError, ingest_archives, ingest_csv_folder
from reelmart.plans.publish import load_by_name, publish_lake
from reelmart.quality.suite import ALL_CHECKS
from reelmart.runtime.session import build_session
from reelmart.schemas import MANIFEST, THEME_GROUPS
from reelmart.sinks.lake import hold_lake, raw_prefix, write_lake
from reelmart.sinks.lease import RunActiveError
from reelmart.sinks.warehouse import RAW, Warehouse
from reelmart.sources.seeds import load_seed
from reelmart.sources.tables import load

JOB_PACKAGES = (
    "plans",
    "sources",
    "models",
    "quality",
    "analytics",
    "changes",
    "streaming",
    "network",
    "learning",
)

_PATH_HELP = {
    "landing": "the folder in which deliveries land",
    "csv_dir": "a folder with one <table>.csv per table",
    "lake": "the lake's root folder",
    "warehouse": "the warehouse's root folder",
    "lookup": "the theme lookup, a CSV file with the header THEME,THEME_GROUP",
    "data_dir": "a folder with one <table>.parquet per table",
}

Job = Callable[..., DataFrame]
Command = Callable[[SparkSession, argparse.Namespace], int]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if an error-level check failed, and 2 if the command could not run."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "jobs":
        for name, job in all_jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if arguments.command == "job":
        try:
            arguments.parameters = _parse_job_parameters(
                all_jobs()[arguments.name], arguments.set
            )
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelmart").setLevel(logging.INFO)
    try:
        return arguments.run(build_session(arguments.master), arguments)
    except (
        AnalysisException,
        FileNotFoundError,
        InvalidExportError,
        RunActiveError,
    ) as error:
        print(f"reelmart: error: {error}", file=sys.stderr)
        return 2


def all_jobs() -> dict[str, Job]:
    """Return the public functions of each package's `jobs` module, keyed by name."""
    modules = [import_module(f"reelmart.{package}.jobs") for package in JOB_PACKAGES]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Ingest zip archives from a landing folder into the lake as typed Parquet."""
    ingest_archives(spark, arguments.landing, arguments.lake)
    return 0


def _convert(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Ingest a folder of CSV files into the lake as typed Parquet."""
    ingest_csv_folder(spark, arguments.csv_dir, arguments.lake)
    return 0


def _seed(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Load the theme lookup into the lake for the jobs that group themes."""
    write_lake({THEME_GROUPS.name: load_seed(spark, arguments.lookup)}, arguments.lake)
    return 0


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Catalog the lake and refresh the warehouse's raw layer from it."""
    publish_lake(Warehouse(spark, arguments.warehouse), arguments.lake)
    return 0


def _load(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Refresh the raw layer directly from the Parquet files in a landing folder."""
    load_by_name(Warehouse(spark, arguments.warehouse), arguments.landing)
    return 0


def _build(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Build the staged views and marts from the raw layer and run data quality checks."""
    with Warehouse(spark, arguments.warehouse).exclusively() as warehouse:
        for spec in MANIFEST:
            warehouse.attach(spec.name, RAW)
        return _get_exit_code(
            build_models(
                warehouse,
                load_seed(spark, arguments.lookup),
                arguments.max_year,
                arguments.seed,
            )
        )


def _run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run the full pipeline: seed, ingest, publish and build."""
    with Warehouse(spark, arguments.warehouse).exclusively() as warehouse, hold_lake(
        spark, arguments.lake
    ) as lake:
        lake.write({THEME_GROUPS.name: load_seed(spark, arguments.lookup)})
        lookup = load(spark, raw_prefix(arguments.lake), THEME_GROUPS.name)
        _, report = run_archive_pipeline(
            arguments.landing,
            lake,
            warehouse,
            lookup,
            arguments.max_year,
            arguments.seed,
        )
    return _get_exit_code(report)


def _job(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run a job listed by `jobs`, and show or save its result."""
    return _show_or_save(
        all_jobs()[arguments.name](spark, arguments.data_dir, **arguments.parameters),
        arguments.save,
    )


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Query a warehouse's tables and views, and show or save the result."""
    Warehouse(spark, arguments.warehouse).attach_all()
    return _show_or_save(spark.sql(arguments.query), arguments.save)


def _show_or_save(result: DataFrame, path: str | None) -> int:
    if path:
        result.write.parquet(path)
    else:
        result.show()
    return 0


def _get_exit_code(report: BuildReport) -> int:
    report.checks.show(len(ALL_CHECKS), truncate=False)
    return 1 if report.n_errors else 0


def _parse_job_parameters(job: Job, overrides: Sequence[str]) -> dict[str, object]:
    """Parse `name=value` overrides for a job's optional parameters, casting each to the type of its default."""
    defaults = {
        p.name: p.default
        for p in inspect.signature(job).parameters.values()
        if p.default is not p.empty
    }
    parameters = {}
    for override in overrides:
        name, _, raw_value = override.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no parameter {name!r}; it has: {', '.join(defaults) or 'none'}"
            )
        parameters[name] = (
            raw_value if defaults[name] is None else type(defaults[name])(raw_value)
        )
    return parameters


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelmart", description="Ingest, check and analyse a film catalogue."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=_PATH_HELP[option]
            )
        return subparser

    add_command("ingest", _ingest, "landing", "lake")
    add_command("convert", _convert, "csv_dir", "lake")
    add_command("seed", _seed, "lookup", "lake")
    add_command("publish", _publish, "lake", "warehouse")
    add_command("load", _load, "landing", "warehouse")
    build_parser = add_command("build", _build, "warehouse", "lookup")
    run_parser = add_command("run", _run, "landing", "lake", "warehouse", "lookup")
    for subparser in (build_parser, run_parser):
        subparser.add_argument(
            "--max-year",
            type=int,
            default=DEFAULT_MAX_YEAR,
            help="the mart's last year",
        )
        subparser.add_argument(
            "--seed", type=int, default=DEFAULT_SEED, help="the seed of the theme pick"
        )

    job_parser = add_command("job", _job, "data_dir")
    job_parser.add_argument("name", choices=list(all_jobs()), metavar="NAME")
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
        help="set a job's parameter",
    )
    sql_parser = add_command("sql", _sql, "warehouse")
    sql_parser.add_argument("query", metavar="QUERY")
    for subparser in (job_parser, sql_parser):
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as Parquet to a new folder"
        )
    subparsers.add_parser("jobs", help="List the jobs.")
    return parser
