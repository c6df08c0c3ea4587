"""Command-line interface for scheduled and manual runs. Failed commands print the error and exit with status 1."""

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import date

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from linkdrift.errors import LinkdriftError
from linkdrift.functions.rendering import stringify
from linkdrift.plans.exporting import export_dump
from linkdrift.plans.importing import (
    validate_dump_schema,
    import_dump,
    build_import_report,
)
from linkdrift.plans.loading import build_load_report
from linkdrift.plans.policy import DEFAULT_POLICY, Policy
from linkdrift.plans.publishing import register_base_tables, compare_versions, publish
from linkdrift.plans.refresh import (
    backfill,
    postprocess,
    refresh,
    rollback,
    get_skipped_snapshots,
)
from linkdrift.queries.catalog import QUERIES, get_query_description
from linkdrift.schema import STAGING_TABLES
from linkdrift.serving.lookup import outdated_page
from linkdrift.serving.sql import SqlService
from linkdrift.session import build_session
from linkdrift.sources.database import Version
from linkdrift.sources.scratch import new_scratch_folder, scratch_scope
from linkdrift.sources.tables import TableFolder, get_snapshot_dates
from linkdrift.sources.warehouse import Warehouse
from linkdrift.streaming.batches import await_all
from linkdrift.streaming.jobs import STREAM_JOBS, start_stream
from linkdrift.streaming.snapshots import announce_snapshot

MAX_PREVIEW_ROWS = 20

_ARGUMENTS = {
    "warehouse": {"help": "folder of the warehouse"},
    "dump": {"help": "folder of the gzip SQL dump files"},
    "tables": {
        "help": "folder of Parquet input tables, or a warehouse for its published tables"
    },
    "category": {"help": "the category, spelt exactly"},
    "text": {"help": "one Spark SQL query"},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "a name shown by the command 'queries'",
    },
    "version": {"type": int, "help": "number of an earlier version"},
    "name": {"help": "name of the table"},
    "job": {"choices": STREAM_JOBS, "help": "the streaming job"},
    "source": {
        "help": "folder of dump files for the job 'dumps', else of Parquet input tables"
    },
    "day": {"type": date.fromisoformat, "help": "the snapshot's date, as YYYY-MM-DD"},
    "rows": {
        "type": int,
        "nargs": 3,
        "help": "the snapshot's numbers of page, pagelinks and categorylinks rows",
    },
    "folder": {"help": "folder that keeps the exports"},
    "--day": {
        "type": date.fromisoformat,
        "help": "the day that the dump shows, as YYYY-MM-DD; else today",
    },
    "--by-name": {
        "action": "store_true",
        "help": "take values by the column names that the dump declares",
    },
    "--copy": {
        "action": "store_true",
        "help": "copy the tables, so that the warehouse does not depend on them",
    },
    "--interval": {
        "help": "keep running, with a batch this often, such as '1 minute'; else stop when caught up"
    },
    "--database": {
        "default": "production",
        "help": "production, staging, or the name of a streaming job",
    },
    "--version": {"type": int, "help": "read this version instead of the newest"},
    "--output": {
        "help": "new folder for the whole result as Parquet; without it, the first rows are shown"
    },
    "--max-reject-share": {
        "type": float,
        "default": 1.0,
        "help": "fail if more of a table's dump is rejected",
    },
    "--identity": {
        "choices": ["name", "id"],
        "help": "what identifies a page that was deleted and re-created",
    },
    "--prune": {
        "action": "store_true",
        "help": "delete the pages and links that the snapshot lacks",
    },
    "--max-removed-share": {
        "type": float,
        "help": "fail if the load removes more of a table",
    },
    "--fail-on-conflict": {
        "action": "store_true",
        "help": "fail if a page moves onto another's name",
    },
    "--fail-on-tie": {
        "action": "store_true",
        "help": "fail if a ranked category has several most outdated pages",
    },
    "--direction": {
        "choices": ["source_minus_target", "target_minus_source"],
        "help": "how a gap is measured",
    },
    "--places": {"type": int, "help": "number of categories in the rankings"},
}
_IMPORT_OPTIONS = ["--max-reject-share", "--by-name", "--day"]
_POLICY_OPTIONS = [f"--{field.name.replace('_', '-')}" for field in fields(Policy)]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status. Creates a SparkSession if none is provided."""
    args = _parser().parse_args(argv)
    if args.command == "queries":
        print("\n".join(f"{name}: {get_query_description(name)}" for name in QUERIES))
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        with scratch_scope():
            args.run(spark or build_session(f"linkdrift {args.command}"), args)
    except (LinkdriftError, AnalysisException, StreamingQueryException) as exc:
        print(f"linkdrift {args.command}: {exc}", file=sys.stderr)
        return 1
    return 0


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="linkdrift", description="Freshness analytics for a wiki's link graph."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *arguments: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(run=handler, **asdict(DEFAULT_POLICY))

    add_command("setup", _setup, "warehouse")
    add_command("adopt", _adopt, "warehouse", "tables", "--copy")
    add_command("layout", _check_layout, "dump")
    add_command(
        "refresh", _refresh, "warehouse", "dump", *_IMPORT_OPTIONS, *_POLICY_OPTIONS
    )
    add_command("import", _import, "warehouse", "dump", *_IMPORT_OPTIONS)
    add_command("postprocess", _postprocess, "warehouse", *_POLICY_OPTIONS)
    add_command("backfill", _backfill, "warehouse", "tables", *_POLICY_OPTIONS)
    add_command("restore", _restore, "warehouse", "version")
    add_command("compare", _compare, "warehouse", "version")
    add_command("export", _export, "warehouse", "folder", "--version")
    add_command("stream", _stream, "warehouse", "job", "source", "--interval")
    add_command("announce", _announce, "warehouse", "day", "rows")
    add_command(
        "table", _table, "warehouse", "name", "--database", "--version", "--output"
    )
    add_command("lookup", _lookup, "warehouse", "category", "--version")
    add_command("sql", _sql, "warehouse", "text", "--version", "--output")
    add_command("run", _run, "query", "tables", "--output")
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def _setup(spark: SparkSession, args: Namespace) -> None:
    """Create the staging and production tables if they do not exist."""
    Warehouse(spark, args.warehouse).set_up()


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Publish existing Parquet tables as production."""
    paths = TableFolder(spark, args.tables).production_paths
    _print_report(
        publish(
            register_base_tables(Warehouse(spark, args.warehouse), paths, args.copy)
        )
    )


def _check_layout(spark: SparkSession, args: Namespace) -> None:
    """Before an import, check that every dump file declares the expected columns."""
    validate_dump_schema(spark, args.dump)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the monthly refresh: import a dump, merge it into production and publish."""
    warehouse = Warehouse(spark, args.warehouse)
    version = refresh(
        warehouse,
        args.dump,
        _build_policy(args),
        args.max_reject_share,
        args.by_name,
        args.day,
    )
    _print_report(version, build_load_report(version))


def _import(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the staging tables with a dump (step 1 of a refresh)."""
    version = import_dump(
        Warehouse(spark, args.warehouse),
        args.dump,
        args.max_reject_share,
        args.by_name,
        args.day,
    )
    _print_report(version, build_import_report(version))


def _postprocess(spark: SparkSession, args: Namespace) -> None:
    """Merge the staged snapshot into production and publish (step 2 of a refresh)."""
    warehouse = Warehouse(spark, args.warehouse)
    version = postprocess(warehouse, warehouse.staged_snapshot(), _build_policy(args))
    _print_report(version, build_load_report(version))


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Publish a version for each staged snapshot that has not been applied yet."""
    tables = TableFolder(spark, args.tables)
    snapshot_dates = get_snapshot_dates(tables.staged("page"))
    _print_report(
        backfill(
            Warehouse(spark, args.warehouse),
            snapshot_dates,
            tables.snapshot,
            _build_policy(args),
        )
    )


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Roll back a refresh by republishing an earlier version."""
    _print_report(rollback(Warehouse(spark, args.warehouse), args.version))


def _compare(spark: SparkSession, args: Namespace) -> None:
    """Count the rows added to and removed from each published table since an earlier version."""
    production = Warehouse(spark, args.warehouse).production
    _preview(
        compare_versions(
            production.version(args.version), {"newest": production.latest()}
        ).drop("label")
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the five published tables as gzip SQL dumps and print the output path."""
    print(export_dump(Warehouse(spark, args.warehouse), args.folder, args.version))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    await_all(
        start_stream(
            args.job, Warehouse(spark, args.warehouse), args.source, args.interval
        )
    )


def _announce(spark: SparkSession, args: Namespace) -> None:
    """Notify the 'snapshots' streaming job of the expected row counts for a complete snapshot."""
    announce_snapshot(
        Warehouse(spark, args.warehouse), args.day, dict(zip(STAGING_TABLES, args.rows))
    )


def _table(spark: SparkSession, args: Namespace) -> None:
    """Read any stored table, such as a quarantine table or a streaming job's output."""
    _write_or_preview(
        _get_published_version(spark, args, args.database).table(args.name), args.output
    )


def _lookup(spark: SparkSession, args: Namespace) -> None:
    """Print a ranked category's most outdated page as JSON."""
    print(
        json.dumps(
            outdated_page(_get_published_version(spark, args), args.category),
            ensure_ascii=False,
        )
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a read-only query on the five published tables."""
    service = SqlService.of(_get_published_version(spark, args))
    if args.output:
        service.export(args.text, args.output)
    else:
        _preview(
            service.export(
                args.text, new_scratch_folder(spark, "answer"), render=stringify
            )
        )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    _write_or_preview(QUERIES[args.query](spark, args.tables), args.output)


def _build_policy(args: Namespace) -> Policy:
    return Policy(
        **{
            field.name: field.type(getattr(args, field.name))
            for field in fields(Policy)
        }
    )


def _get_published_version(
    spark: SparkSession, args: Namespace, database_name: str = "production"
) -> Version:
    warehouse = Warehouse(spark, args.warehouse)
    databases = {"production": warehouse.production, "staging": warehouse.staging}
    database = databases.get(database_name) or warehouse.stream_database(database_name)
    return database.latest() if args.version is None else database.version(args.version)


def _print_report(version: Version, report: DataFrame | None = None) -> None:
    print(f"{version.database.root} is at version {version.number}")
    if skipped := get_skipped_snapshots(version):
        print(
            f"snapshots that came too late to be applied: {', '.join(map(str, skipped))}"
        )
    if report is not None:
        _preview(report)


def _write_or_preview(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _preview(df)


def _preview(df: DataFrame) -> None:
    df.show(MAX_PREVIEW_ROWS, truncate=False)
