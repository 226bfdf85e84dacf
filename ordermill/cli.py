"""Load order exports into a warehouse, keep it current, and report on it."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.loads import FIRST_LOAD
from ordermill.plans.audit import audit_completeness
from ordermill.plans.bronze import ingest, register_bronze
from ordermill.plans.warehouse import LAYERS, Warehouse, refresh_warehouse
from ordermill.policy import DEFAULT_POLICY, BusinessPolicy
from ordermill.queries.registry import QUERIES
from ordermill.session import build_session
from ordermill.sources.table import Table
from ordermill.streaming.launch import STREAM_JOBS, StreamConfig

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a session with the recommended settings if none is provided."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    handler, _ = _COMMANDS[options.command]
    summary_df = handler(
        spark or build_session(f"ordermill {options.command}"), options
    )
    if summary_df is not None:
        summary_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Refresh bronze, the audit log, silver and gold. Rerun after new data arrives or a run fails."""
    warehouse = refresh_warehouse(
        spark,
        options.source,
        options.zips,
        options.warehouse,
        namespace=options.namespace,
        policy=options.policy,
        through_load=options.through_load,
        through_layer=options.through_layer,
    )
    return (
        warehouse.gold.control_totals()
        if options.through_layer == "gold"
        else warehouse.bronze.audit_log.read()
    )


def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest one load into the bronze tables. Defaults to the initial load of raw files."""
    bronze = Warehouse(spark, options.warehouse).bronze
    return bronze.report(ingest(spark, options.source, bronze.root, [options.load]))


def _audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Reconcile source and bronze row counts, and log the results."""
    bronze = Warehouse(spark, options.warehouse).bronze
    return audit_completeness(spark, options.source, bronze.root, options.through_load)


def _register(spark: SparkSession, options: Namespace) -> None:
    """Register the bronze tables in the catalog."""
    table_names = register_bronze(
        spark, Warehouse(spark, options.warehouse).bronze.root, options.namespace
    )
    print(*table_names.values(), sep="\n")


def _silver(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the silver and quarantine tables from bronze."""
    warehouse = Warehouse(spark, options.warehouse)
    return warehouse.build_silver(options.zips, options.policy).routing_counts(
        warehouse.bronze
    )


def _gold(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the KPI tables from silver."""
    return (
        Warehouse(spark, options.warehouse).build_gold(options.policy).control_totals()
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Start or resume a streaming job."""
    config = StreamConfig(
        spark,
        options.inbox,
        options.output,
        options.warehouse,
        options.zips,
        options.policy,
    )
    job = STREAM_JOBS[options.job](config)
    job.start(options.every).awaitTermination()
    if options.snapshot:
        job.current().write.parquet(options.snapshot)


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a built-in query on a directory of exports and show the first rows."""
    result_df = QUERIES[options.name](spark, options.source)
    if options.output is None:
        return result_df
    result_df.write.parquet(options.output)
    return spark.read.parquet(options.output)


def _print_folders(spark: SparkSession, options: Namespace) -> None:
    """Print the current and superseded Parquet directories of a bronze, silver or gold table."""
    table = Table(spark, options.table)
    print(f"current {table.folder()}")
    for folder in table.superseded_folders():
        print(f"superseded {folder}")


def _load_policy(path: str) -> BusinessPolicy:
    return BusinessPolicy.from_json(Path(path).read_text(encoding="utf-8"))


_OPTIONS = {
    "job": {"choices": STREAM_JOBS},
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "one of the names that `list` prints",
    },
    "table": {"help": "the location of a stored table"},
    "--source": {"help": "the folder of exports"},
    "--warehouse": {"help": "the folder of the bronze, silver, dlq and gold layers"},
    "--zips": {"help": "the ZIP directory, as a CSV file or a folder of them"},
    "--namespace": {"help": "the catalog namespace for the bronze tables"},
    "--policy": {
        "type": _load_policy,
        "default": DEFAULT_POLICY,
        "help": "a JSON file with other business values",
    },
    "--load": {
        "type": int,
        "default": FIRST_LOAD,
        "help": "the number of the load; by default the raw files",
    },
    "--through-load": {"type": int, "help": "the last load to take; by default all"},
    "--through-layer": {
        "choices": LAYERS,
        "default": LAYERS[-1],
        "help": "the last layer to build",
    },
    "--inbox": {
        "help": "the folder in which files arrive, with one subfolder per dataset"
    },
    "--output": {"help": "the folder to write to"},
    "--snapshot": {
        "help": "a new folder for the whole result as plain Parquet, once the job has caught up"
    },
    "--every": {
        "help": "keep running, with a micro-batch at this interval, such as '1 minute'"
    },
}

# Maps each command to its handler and usage string. Bracketed arguments are optional.
_COMMANDS = {
    "run": (
        _run,
        "--source --zips --warehouse [--namespace] [--policy] [--through-load] [--through-layer]",
    ),
    "ingest": (_ingest, "--source --warehouse [--load]"),
    "audit": (_audit, "--source --warehouse [--through-load]"),
    "register": (_register, "--warehouse --namespace"),
    "silver": (_silver, "--zips --warehouse [--policy]"),
    "gold": (_gold, "--warehouse [--policy]"),
    "stream": (
        _stream,
        "job --inbox --output [--warehouse] [--zips] [--policy] [--every] [--snapshot]",
    ),
    "query": (_query, "name --source [--output]"),
    "folders": (_print_folders, "table"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ordermill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, usage) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for token in usage.split():
            option = token.strip("[]")
            subparser.add_argument(
                option,
                **_OPTIONS[option],
                **({"required": True} if token.startswith("--") else {}),
            )
    return parser
