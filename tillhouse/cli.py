"""CLI to maintain and query a lakehouse, or run a single query on a folder of raw tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import DIM_PRODUCT
from tillhouse.config import load_config
from tillhouse.feeds import FEEDS
from tillhouse.functions.time import utc_today
from tillhouse.jobs.dimensions import repair_product_dimension
from tillhouse.jobs.history import rebuild_from_bronze
from tillhouse.jobs.maintenance import find_expired_folders
from tillhouse.jobs.serving import register_functions, register_views
from tillhouse.jobs.workflow import run_workflow
from tillhouse.plans.access import read_grants
from tillhouse.queries import all_queries
from tillhouse.session import build_session
from tillhouse.sources.systems import JdbcSource, ParquetSource, Source
from tillhouse.sources.watermarks import initialize_watermarks
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.lakehouse import Lakehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(required=True)

    lake_args = argparse.ArgumentParser(add_help=False)
    lake_args.add_argument("--lake", required=True, help="root folder of the lakehouse")
    lake_args.add_argument("--config", help="TOML file that overrides default settings")
    source_args = argparse.ArgumentParser(add_help=False)
    source_args.add_argument(
        "--sources", required=True, help="folder of raw tables, or a JDBC URL"
    )
    source_args.add_argument(
        "--jdbc-options", type=Path, help="TOML file with the credentials"
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="new folder for the result; otherwise a preview is shown"
    )

    run_parser = subparsers.add_parser(
        "run", parents=[lake_args, source_args], help="run the daily workflow"
    )
    run_parser.add_argument(
        "tasks", nargs="*", help="tasks to run in place of the configured ones"
    )
    run_parser.add_argument("--landing", help="root folder of arriving JSON files")
    run_parser.add_argument("--run-date", type=date.fromisoformat, default=utc_today())
    run_parser.add_argument(
        "--carry-on", help="folder of earlier Bronze, watermarks and dimension"
    )
    run_parser.set_defaults(command=_cmd_run)

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[lake_args, source_args, output_args],
        help="query Gold as a reader",
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--principal", help="whose grants apply; by default the Spark user's"
    )
    sql_parser.set_defaults(command=_cmd_sql)

    rebuild_parser = subparsers.add_parser(
        "rebuild", parents=[lake_args], help="replay a feed from Bronze"
    )
    rebuild_parser.add_argument("feed", choices=FEEDS)
    rebuild_parser.add_argument(
        "--rules", help="[quality.*] section to use in place of the feed's own"
    )
    rebuild_parser.set_defaults(command=_cmd_rebuild)

    expired_parser = subparsers.add_parser(
        "expired", parents=[lake_args], help="list folders past retention"
    )
    expired_parser.set_defaults(command=_cmd_expired)

    query_parser = subparsers.add_parser(
        "query", parents=[output_args], help="run one query"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="folder of raw Parquet tables"
    )
    query_parser.set_defaults(command=_cmd_query)

    subparsers.add_parser("list", help="describe the queries").set_defaults(
        command=_list
    )
    return parser


def _cmd_run(options: argparse.Namespace) -> None:
    lake = _build_lakehouse(options, options.landing)
    if options.carry_on:
        history_source = ParquetSource(lake.spark, options.carry_on)
        lake.adopt_history(history_source.bronze_history())
        initialize_watermarks(lake, history_source.read("ingestion_watermarks"))
        dim_path = history_source.path("stored_dim_product")
        if lake.table(DIM_PRODUCT).is_empty and HadoopFileSystem(
            lake.spark, dim_path
        ).exists(dim_path):
            repair_product_dimension(lake, history_source.read("stored_dim_product"))
    run_workflow(
        lake, _build_source(lake.spark, options), options.run_date, options.tasks
    )


def _cmd_sql(options: argparse.Namespace) -> None:
    lake = _build_lakehouse(options)
    principal = options.principal or lake.spark.sparkContext.sparkUser()
    access_df = _build_source(lake.spark, options).read("principal_access")
    (grants,) = read_grants(access_df, [principal], lake.config)
    register_views(lake, grants)
    register_functions(lake.spark, grants)
    _write_or_show(lake.spark.sql(options.statement), options.output)


def _cmd_rebuild(options: argparse.Namespace) -> None:
    lake = _build_lakehouse(options)
    lake.config = lake.config.with_rules(options.feed, options.rules or options.feed)
    rebuild_from_bronze(lake, FEEDS[options.feed])


def _cmd_expired(options: argparse.Namespace) -> None:
    for folder in find_expired_folders(_build_lakehouse(options)):
        print(folder)


def _cmd_query(options: argparse.Namespace) -> None:
    query = all_queries()[options.name]
    _write_or_show(query(build_session(options.master), options.data), options.output)


def _list(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_lakehouse(
    options: argparse.Namespace, landing_root: str | None = None
) -> Lakehouse:
    config = load_config(options.config)
    return Lakehouse(
        build_session(options.master), options.lake, config, landing_root=landing_root
    )


def _build_source(spark: SparkSession, options: argparse.Namespace) -> Source:
    if not options.sources.startswith("jdbc:"):
        return ParquetSource(spark, options.sources)
    jdbc_toml = options.jdbc_options.read_text("utf-8") if options.jdbc_options else ""
    return JdbcSource(spark, options.sources, tomllib.loads(jdbc_toml))


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
