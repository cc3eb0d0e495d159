"""The command line: ``python -m cleanmart <job> ...``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from cleanmart.checkpoints import checkpoint, scratch_scope
from cleanmart.filesystem import path_exists
from cleanmart.operators import entities, profiling
from cleanmart.plans.cleaning import CleaningRules
from cleanmart.plans.intake import admit_order_files
from cleanmart.plans.orders_etl import run_orders_etl
from cleanmart.plans.reviewed_export import run_reviewed_export
from cleanmart.queries.catalog import all_queries
from cleanmart.session import build_session
from cleanmart.sources.csv_files import read_csv, read_delimited, restage_csv, write_csv
from cleanmart.sources.database import Database
from cleanmart.sources.datasets import INTEGRATED_ORDERS, SCHEMAS
from cleanmart.sources.products import read_master
from cleanmart.sources.tables import literal_table, write_stage
from cleanmart.streaming.ingest import ingest_order_files
from cleanmart.streaming.loads import load_files_incrementally, load_incrementally
from cleanmart.warehouse import maintenance
from cleanmart.warehouse.checks import check_constraints
from cleanmart.warehouse.load import init_warehouse, load_warehouse
from cleanmart.warehouse.publish import publish_warehouse
from cleanmart.warehouse.schema import STAR_SCHEMA_TABLES, Warehouse

Job = Callable[[SparkSession, argparse.Namespace], int | None]

TABLE_HELP = "Parquet if the path ends in .parquet, else CSV with a header"
MASTER_HELP = "the product master: price lists, or a .parquet table of their raw fields"
PROFILE_SECTIONS = {
    "nulls": profiling.null_counts,
    "cardinality": profiling.cardinality,
    "variance": profiling.numeric_variance,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cleanmart").setLevel(logging.INFO)
    with scratch_scope():
        return args.job(SparkSession.getActiveSession() or build_session(), args) or 0


def admit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rearrange order files by their headings, and refuse those that lack a column."""
    admit_order_files(spark, args.input, args.output, args.strict)


def etl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean raw order files and load them into the warehouse."""
    folders = args.input, args.output, args.products
    print(
        json.dumps(run_orders_etl(spark, *folders, _rules_from_args(args), args.strict))
    )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean raw order files with hand-made corrections, and export them as quoted CSV."""
    patches = _read_table(spark, args.patches, SCHEMAS["line_patches"])
    dictionary = _read_table(spark, args.corrections, SCHEMAS["code_corrections"])
    run_reviewed_export(
        spark,
        args.input,
        args.output,
        patches,
        dictionary,
        args.products,
        _rules_from_args(args),
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the records of newly landed order files to the raw history."""
    ingest_order_files(spark, args.landing, args.output)


def incremental(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take in newly landed order files, clean the history, and load the unseen orders."""
    warehouse = Warehouse(spark, f"{args.output}/warehouse")
    master = read_master(spark, args.products)
    job = load_incrementally if args.parquet else load_files_incrementally
    job(spark, args.landing, args.output, master, warehouse, _rules_from_args(args))


def init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the warehouse tables that are missing."""
    init_warehouse(Warehouse(spark, args.warehouse))


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a file of integrated orders into the warehouse."""
    orders = _read_table(spark, args.orders, INTEGRATED_ORDERS)
    master = read_master(spark, args.products)
    print(json.dumps(load_warehouse(orders, master, Warehouse(spark, args.warehouse))))


def check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write the warehouse's key violations; exit with status 1 if there are any."""
    warehouse = _open_existing_warehouse(spark, args.warehouse)
    violations = checkpoint(
        check_constraints({spec: warehouse.read(spec) for spec in STAR_SCHEMA_TABLES})
    )
    _write(violations, args.output)
    return 0 if violations.isEmpty() else 1


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the facts into few files for each channel and year."""
    print(
        json.dumps(
            maintenance.compact_facts(_open_existing_warehouse(spark, args.warehouse))
        )
    )


def merge_customers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the customers that are stored under the same or a similar name."""
    warehouse = _open_existing_warehouse(spark, args.warehouse)
    print(json.dumps(maintenance.merge_customers(warehouse, args.cutoff)))


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Set aside orphaned and twice loaded facts, and add missing dates and products."""
    warehouse = _open_existing_warehouse(spark, args.warehouse)
    print(
        json.dumps(
            maintenance.repair_warehouse(warehouse, read_master(spark, args.products))
        )
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send a SQL database the warehouse rows that it lacks."""
    database = Database(
        spark, args.url, json.load(args.properties) if args.properties else {}
    )
    warehouse = _open_existing_warehouse(spark, args.warehouse)
    print(json.dumps(publish_warehouse(warehouse, database, args.foreign_keys)))


def unify_names(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the unified spelling of a name column to any table."""
    table = _read_table(spark, args.table)
    _write(
        entities.unify_names(table, args.name, args.group, args.order, args.cutoff),
        args.output,
    )


def profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the statistical summary of every column of any table."""
    table = _read_table(spark, args.table)
    summarize = PROFILE_SECTIONS.get(
        args.only, lambda df: profiling.profile({args.table: df})
    )
    _write(summarize(table), args.output)


def restage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite any delimited text as typed, minimally quoted CSV."""
    _require_new_output(spark, args.output)
    restage_csv(spark, args.input, args.output, args.separator, args.upper_headings)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made queries on a data folder."""
    _write(all_queries()[args.name](spark, args.data), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cleanmart", epilog=f"Tables are {TABLE_HELP}."
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def add(job: Job, *paths: str) -> argparse.ArgumentParser:
        summary = inspect.getdoc(job)
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=summary
        )
        command.set_defaults(job=job)
        for path in paths:
            command.add_argument(path)
        return command

    command = add(admit, "input", "output")
    command.add_argument(
        "--strict", action="store_true", help="fail if a file is refused"
    )

    command = _add_rule_arguments(add(etl, "input", "output"))
    command.add_argument("--products", help=MASTER_HELP)
    command.add_argument(
        "--strict", action="store_true", help="fail on an unusual header"
    )

    command = _add_rule_arguments(add(export, "input", "output"))
    command.add_argument("--products", help=MASTER_HELP)
    command.add_argument("--patches", help="a table of replacement lines")
    command.add_argument("--corrections", help="a table of reviewed product codes")

    add(ingest, "landing", "output")
    command = _add_rule_arguments(add(incremental, "landing", "output"))
    command.add_argument("--products", required=True, help=MASTER_HELP)
    command.add_argument(
        "--parquet", action="store_true", help="the files are tables of raw rows"
    )

    add(init, "warehouse")
    add(load, "orders", "warehouse").add_argument(
        "--products", required=True, help=MASTER_HELP
    )
    add(check, "warehouse", "output")
    add(compact, "warehouse")
    add(merge_customers, "warehouse").add_argument("--cutoff", type=int, default=85)
    add(repair, "warehouse").add_argument("--products", required=True, help=MASTER_HELP)

    command = add(publish, "warehouse", "url")
    command.add_argument(
        "--foreign-keys", action="store_true", help="create tables with them"
    )
    command.add_argument(
        "--properties",
        type=argparse.FileType(),
        help="a JSON file of JDBC properties, like user",
    )

    command = add(unify_names, "table", "output")
    command.add_argument("--name", required=True, help="the column of names")
    command.add_argument(
        "--group", required=True, help="rows with equal values share a name"
    )
    command.add_argument("--order", help="a unique column that breaks ties")
    command.add_argument("--cutoff", type=int, default=85)

    command = add(profile, "table", "output")
    command.add_argument(
        "--only", choices=PROFILE_SECTIONS, help="one cheaper part of the summary"
    )

    command = add(restage, "input", "output")
    command.add_argument("--separator", default=",")
    command.add_argument("--upper-headings", action="store_true", help="and strip them")

    command = add(query)
    command.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    command.add_argument("data")
    command.add_argument("output")
    return parser


def _add_rule_arguments(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
    for rule in fields(CleaningRules):
        kind = (
            {"action": "store_true"}
            if rule.default is False
            else {"type": type(rule.default)}
        )
        option = "--" + rule.name.replace("_", "-")
        command.add_argument(
            option, default=rule.default, help="default: %(default)s", **kind
        )
    return command


def _rules_from_args(args: argparse.Namespace) -> CleaningRules:
    return CleaningRules(
        **{rule.name: getattr(args, rule.name) for rule in fields(CleaningRules)}
    )


def _open_existing_warehouse(spark: SparkSession, path: str) -> Warehouse:
    if not path_exists(spark, path):
        raise FileNotFoundError(f"No warehouse at {path}")
    return Warehouse(spark, path)


def _read_table(
    spark: SparkSession, path: str | None, schema: str | None = None
) -> DataFrame:
    if path is None:
        return literal_table(spark, [], schema)
    if path.endswith(".parquet"):
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    return read_csv(spark, path, schema) if schema else read_delimited(spark, path)


def _write(df: DataFrame, path: str) -> None:
    _require_new_output(df.sparkSession, path)
    (write_stage if path.endswith(".parquet") else write_csv)(df, path)


def _require_new_output(spark: SparkSession, path: str) -> None:
    if path_exists(spark, path):
        raise FileExistsError(f"The output {path} exists already")
