"""The command line: list the jobs, import downloads, run a job or query a warehouse."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from typing import get_type_hints

from pyspark.sql import DataFrame

from epipanel.ingest.downloads import import_country_csv, import_state_json
from epipanel.jobs import JOB_GROUPS, JOBS, Job
from epipanel.plans.build import DataTestsFailed
from epipanel.plans.refresh import register_published_tables
from epipanel.session import create_session
from epipanel.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps a job parameter's type annotation to its add_argument() options.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int},
    int | None: {"type": int},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    Warehouse
    | None: {"metavar": "FOLDER", "help": "where to keep the tables; default: scratch"},
}


def _get_job_description(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the Spark session and source directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _list_jobs(_: argparse.Namespace) -> None:
    width = max(map(len, JOBS))
    for group, jobs in JOB_GROUPS.items():
        print(group)
        for job in jobs:
            print(f"  {job.__name__:{width}}  {_get_job_description(job)}")


def _import_downloads(arguments: argparse.Namespace) -> None:
    spark = create_session()
    lines_df = import_country_csv(
        spark, arguments.country_csv, arguments.sources, arguments.multiline
    )
    responses_df = import_state_json(
        spark, arguments.state_json, arguments.sources, arguments.records_per_response
    )
    log.info(
        "Imported %d country lines and %d state responses",
        lines_df.count(),
        responses_df.count(),
    )


def _run_job(arguments: argparse.Namespace) -> None:
    spark, job = create_session(), JOBS[arguments.job]
    options = {
        option.name: getattr(arguments, option.name) for option in _get_job_options(job)
    }
    if options.get("warehouse"):
        options["warehouse"] = Warehouse(spark, options["warehouse"])
    _write_or_show_result(job(spark, arguments.sources, **options), arguments)


def _query_warehouse(arguments: argparse.Namespace) -> None:
    spark = create_session()
    register_published_tables(Warehouse(spark, arguments.warehouse))
    _write_or_show_result(spark.sql(arguments.statement), arguments)


def _write_or_show_result(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.order_by:
        sort_query = "SELECT * FROM {rows} ORDER BY " + arguments.order_by
        result_df = result_df.sparkSession.sql(sort_query, rows=result_df)
    if arguments.output:
        result_df.write.save(
            arguments.output, arguments.format, header=True, escape='"'
        )
    else:
        result_df.show(arguments.show, truncate=False)


def _build_output_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--order-by", metavar="SQL", help="such as 'total_deaths DESC, continent'"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="write all rows to this new folder"
    )
    parser.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "--sources", required=True, metavar="FOLDER", help="the source tables"
    )
    type_hints = get_type_hints(job)
    for option in _get_job_options(job):
        kwargs = {
            "help": "default: %(default)s",
            **_ARGPARSE_KWARGS_BY_TYPE[type_hints[option.name]],
        }
        parser.add_argument(
            "--" + option.name.replace("_", "-"), default=option.default, **kwargs
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="epipanel", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    output_parser = _build_output_parser()
    subparsers.add_parser("list", help="list the jobs").set_defaults(action=_list_jobs)

    import_parser = subparsers.add_parser(
        "import", help="make the two feeds from downloaded files"
    )
    import_parser.set_defaults(action=_import_downloads)
    import_parser.add_argument("--country-csv", required=True, metavar="PATH")
    import_parser.add_argument("--state-json", required=True, metavar="PATH")
    import_parser.add_argument(
        "--sources", required=True, metavar="FOLDER", help="gets the new feeds"
    )
    import_parser.add_argument(
        "--multiline", action="store_true", help="CSV fields may span lines"
    )
    import_parser.add_argument(
        "--records-per-response",
        type=int,
        metavar="N",
        help="cut large JSON files in parallel",
    )

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.set_defaults(action=_run_job)
    job_subparsers = run_parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_job_options(
            job_subparsers.add_parser(
                name, parents=[output_parser], description=job.__doc__
            ),
            job,
        )

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="query the tables of a warehouse"
    )
    sql_parser.set_defaults(action=_query_warehouse)
    sql_parser.add_argument(
        "statement", help="Spark SQL over tables such as marts.dim_country"
    )
    sql_parser.add_argument("--warehouse", required=True, metavar="FOLDER")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit status 1 if a strict run fails its data tests."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except DataTestsFailed as exc:
        log.error("Data tests: %s", exc)
        return 1
    return 0
