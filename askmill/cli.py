"""Command-line interface: ``python -m askmill``, or ``spark-submit askmill/__main__.py`` on a cluster."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from askmill.operators.compare import compare_tables
from askmill.plans.adhoc import register_strftime, run_sql, with_export_names
from askmill.plans.checked import validate_reports
from askmill.plans.sql_check import REPORTS, check_sql
from askmill.registry import JOBS, JOBS_BY_PACKAGE
from askmill.session import build_session
from askmill.sources.csv_files import read_records, write_csv
from askmill.sources.export_files import CSV_EXTENSIONS, XML_EXTENSIONS, find_gaps
from askmill.sources.extra_columns import with_extra_columns
from askmill.sources.loader import load_export
from askmill.sources.schemas import EXPORT_SOURCES
from askmill.sources.site import Site
from askmill.sources.xml_dump import load_dump
from askmill.streaming import exported_posts


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a check finds a mismatch, and 2 for invalid input."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        return _list_jobs()
    if options.command == "run" and options.target and not _accepts_target(options.job):
        parser.error(f"{options.job} stores nothing, so it takes no --target")
    if (
        options.command == "load"
        and options.xml
        and (options.null_text or options.all_columns)
    ):
        parser.error("--null-text and --all-columns apply to CSV files only")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("askmill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        options.master, dict(options.conf)
    )
    try:
        return options.action(spark, options)
    except (AnalysisException, ValueError) as error:
        parser.exit(2, f"askmill: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "askmill", description="Analytics for question-and-answer sites."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    def add_command(name: str, action, description: str) -> argparse.ArgumentParser:
        options = subparsers.add_parser(name, help=description, description=description)
        options.set_defaults(action=action)
        options.add_argument(
            "--output", help="a new folder for the result, which is else printed"
        )
        options.add_argument("--format", choices=["parquet", "csv"], default="parquet")
        options.add_argument(
            "--rows", type=int, default=100, help="how many rows to print"
        )
        options.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        options.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            metavar="NAME=VALUE",
        )
        return options

    run = add_command("run", _run_job, "run a job")
    run.add_argument("job", type=_validate_job_name)
    run.add_argument("tables", help="the folder of Parquet tables")
    run.add_argument(
        "--target", help="where the job keeps its table, model or progress"
    )

    load = add_command(
        "load",
        _run_load,
        "load a folder of CSV or XML files and check the five core reports",
    )
    load.add_argument("files", help="the folder of exported files")
    load.add_argument("location", help="the folder under which to store the tables")
    load.add_argument(
        "--prefix", default="", help="put before each table's name, such as site."
    )
    load.add_argument(
        "--null-text",
        action="append",
        default=[],
        help="text that means null, such as NA",
    )
    load.add_argument(
        "--all-columns", action="store_true", help="keep undeclared CSV columns as text"
    )
    load.add_argument("--xml", action="store_true", help="the files are an XML dump")
    load.add_argument(
        "--partial",
        action="store_true",
        help="load despite absent sources or unknown files",
    )

    follow = add_command(
        "follow",
        _run_stream,
        "load posts CSV files as they arrive and count posts per year",
    )
    follow.add_argument("inbox", help="the folder in which the files appear")
    follow.add_argument(
        "target", help="where to keep the posts, the report and the progress"
    )
    follow.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )

    sql = add_command("sql", _run_sql, "run SQL text over the five main tables")
    sql.add_argument("text")
    sql.add_argument("tables", help="the folder of Parquet tables")
    sql.add_argument(
        "--export-names",
        action="store_true",
        help="use names such as Users.DisplayName",
    )

    check = add_command(
        "check", _check_sql, "check SQL text against a report, row order included"
    )
    check.add_argument("report", choices=REPORTS)
    check.add_argument("text")
    check.add_argument("tables", help="the folder of Parquet tables")

    compare = add_command(
        "compare", _run_compare, "list the differences between two Parquet tables"
    )
    compare.add_argument("left")
    compare.add_argument("right")
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form NAME=VALUE")
    return name, value


def _validate_job_name(text: str) -> str:
    if text not in JOBS:
        raise argparse.ArgumentTypeError(f"there is no job {text}; see askmill list")
    return text


def _accepts_target(job_name: str) -> bool:
    return "target" in inspect.signature(JOBS[job_name]).parameters


def _list_jobs() -> int:
    for package, jobs in JOBS_BY_PACKAGE.items():
        print(package)
        for name, job in jobs.items():
            print(f"  {name:32}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run_job(spark: SparkSession, options: argparse.Namespace) -> int:
    job_kwargs = {"target": options.target} if options.target else {}
    _output_result(JOBS[options.job](spark, options.tables, **job_kwargs), options)
    return 0


def _run_load(spark: SparkSession, options: argparse.Namespace) -> int:
    if gaps := find_gaps(
        spark, options.files, XML_EXTENSIONS if options.xml else CSV_EXTENSIONS
    ):
        if not options.partial:
            raise ValueError(
                f"{options.files} is not a complete export; --partial loads it anyway. {gaps}"
            )
        print(gaps)
    if options.xml:
        loaded = load_dump(spark, options.files, options.location, options.prefix)
    else:
        records = read_records(spark, options.files)
        sources = with_extra_columns(records) if options.all_columns else EXPORT_SOURCES
        loaded = load_export(
            records,
            options.location,
            options.prefix,
            sources=sources,
            null_texts=options.null_text,
        )
    loaded.account().show(truncate=False)
    loaded.rejections().show(truncate=False)
    validation = validate_reports(spark, loaded.names)
    _output_result(validation.rows, options)
    print(f"The tables are in {loaded.folder}")
    return 1 if validation.mismatched else 0


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> int:
    exported_posts.start(
        spark, options.inbox, options.target, every=options.every
    ).awaitTermination()
    _output_result(
        exported_posts.result(spark, options.target).orderBy("year"), options
    )
    return 0


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> int:
    tables = Site(spark, options.tables).main_tables()
    register_strftime(spark)
    query_tables = with_export_names(tables) if options.export_names else tables
    _output_result(run_sql(spark, options.text, query_tables), options)
    return 0


def _check_sql(spark: SparkSession, options: argparse.Namespace) -> int:
    register_strftime(spark)
    result = check_sql(
        options.text, options.report, Site(spark, options.tables).main_tables()
    )
    _output_result(result, options)
    return 0 if result.first().verdict == "equal" else 1


def _run_compare(spark: SparkSession, options: argparse.Namespace) -> int:
    comparison = compare_tables(
        spark.read.parquet(options.left), spark.read.parquet(options.right)
    )
    if comparison.is_equal():
        print("The tables are equal.")
        return 0
    print("The tables differ.", *comparison.schema_mismatches, sep="\n")
    if not comparison.schema_mismatches:
        _output_result(comparison.differences(), options)
    return 1


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if not options.output:
        result.show(options.rows, truncate=80)
    elif options.format == "csv":
        write_csv(result, options.output)
    else:
        result.write.parquet(options.output)
