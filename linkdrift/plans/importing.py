"""The first stage of the monthly job: ingest dump files into staging tables."""

import logging
from datetime import UTC, date, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, coalesce, col, lit, size, struct, when

from linkdrift.errors import DumpError
from linkdrift.operators.dump import (
    extract_declared_columns,
    compare_declared_schemas,
    count_import_outcomes,
    parse_dump,
)
from linkdrift.schema import BASE_TABLES, BINARY, INT, STAGING_TABLES, STRING, columns
from linkdrift.sources.database import Version
from linkdrift.sources.dump_files import (
    read_numbered_dump_lines,
    read_ordered_dump_lines,
    read_dump_lines,
)
from linkdrift.sources.scratch import materialize, scratch_scope
from linkdrift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

IMPORTED_TABLES = STAGING_TABLES | {
    "dump_quarantine": columns(
        file=STRING, table_name=STRING, tuple_no=INT, reason=STRING, raw=BINARY
    )
}


def destination_table() -> Column:
    """Return an expression that routes each `parse_dump` row to a table in `IMPORTED_TABLES`."""
    return when(col("reason").isNull(), col("table_name")).otherwise("dump_quarantine")


def validate_dump_schema(spark: SparkSession, dump_folder: str) -> None:
    """Raise `DumpError` if a file's declared columns do not match the expected schema.

    A positional import cannot detect that two columns of the same type have been swapped.
    """
    mismatches = compare_declared_schemas(
        read_numbered_dump_lines(spark, str(dump_folder))
    ).filter(~col("as_expected"))
    count, example = mismatches.agg(
        F.count("*"), F.min(struct("file_name", "declared"))
    ).first()
    if count:
        raise DumpError(
            f"{count} file(s) with another layout, such as {example.file_name}: ({example.declared})"
        )


def import_dump(
    warehouse: Warehouse,
    dump_folder: str,
    max_reject_share: float = 1.0,
    by_name: bool = False,
    day: date | None = None,
) -> Version:
    """Overwrite the staging tables with the dump in `dump_folder`. `day` is the snapshot date (default: today).

    Columns are mapped by position, and each file is read once. With `by_name`, an extra pass reads each file's
    declared columns, so files may add, drop or reorder columns as long as the production columns are present.

    Rejected records go to `dump_quarantine`. Raises `DumpError` and leaves staging unchanged if a table's
    dump is missing or has no loadable rows, if a file is unreadable or lacks a required production column,
    or if the rejected fraction of a table's tuples or statements exceeds `max_reject_share`.
    """
    warehouse.set_up()
    lines = read_dump_lines(warehouse.spark, str(dump_folder), STAGING_TABLES)
    draft = warehouse.staging.begin()
    draft.notes.update(
        dump_folder=str(dump_folder), dump_date=str(day or datetime.now(UTC).date())
    )
    try:
        with scratch_scope():
            declared_columns = (
                _read_validated_declarations(warehouse.spark, str(dump_folder))
                if by_name
                else None
            )
            draft.route(
                "dump_ledger",
                parse_dump(lines, declared=declared_columns),
                destination_table(),
                IMPORTED_TABLES,
            )
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        raise DumpError(f"unreadable dump file in {dump_folder}") from error

    if by_name and (
        mismatch := draft.table("dump_quarantine")
        .filter(col("reason") == "layout")
        .first()
    ):
        raise DumpError(
            f"a statement in {mismatch.file} lacks a column of {mismatch.table_name} that production needs"
        )
    counts_by_table = {
        row.table_name: row for row in build_import_report(draft).collect()
    }
    for table in STAGING_TABLES:
        counts = counts_by_table.get(table)
        if not counts or not counts.rows_loaded:
            raise DumpError(f"the dump of {table} has no loadable rows")
        total_tuples = counts.rows_loaded + counts.tuples_rejected
        reject_share = max(
            counts.tuples_rejected / total_tuples,
            counts.broken_statements / counts.statements,
        )
        if reject_share > max_reject_share:
            raise DumpError(
                f"{reject_share:.1%} of the dump of {table} is rejected; the limit is {max_reject_share:.1%}"
            )
        log.info("imported %s", counts.asDict())
    return draft.commit()


def build_import_report(staging: Version) -> DataFrame:
    """Return per-table counts of the statements and tuples loaded and rejected when importing `staging`."""
    return count_import_outcomes(staging.table("dump_ledger"))


def _read_validated_declarations(spark: SparkSession, dump_folder: str) -> DataFrame:
    """Read each file's declared columns, failing before statements are parsed if a required column is missing."""
    declared_columns = materialize(
        extract_declared_columns(read_ordered_dump_lines(spark, dump_folder))
    )
    required = (
        when(col("table_name") == table, lit(schema.names))
        for table, schema in BASE_TABLES.items()
    )
    missing_columns = declared_columns.withColumn(
        "absent", array_except(coalesce(*required), "declared")
    )
    if mismatch := missing_columns.filter(size("absent") > 0).first():
        raise DumpError(
            f"{mismatch.file} lacks a column that production needs: {', '.join(mismatch.absent)}"
        )
    return declared_columns
