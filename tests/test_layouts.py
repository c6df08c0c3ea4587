"""Tests for importing dumps with columns resolved by name, and for round-tripping exported dumps."""

import gzip
from pathlib import Path

import pytest

from linkdrift import TableFolder, Warehouse, export_dump, import_dump, refresh
from linkdrift.errors import DumpError, NotPublishedError
from linkdrift.operators.dump import parse_valid_rows
from linkdrift.plans.exporting import get_latest_export_path
from linkdrift.queries.workspace import create_published_warehouse
from linkdrift.schema import BASE_TABLES, STAGING_TABLES
from tests.support.dumps import build_insert_statement, write_dump, write_dump_file
from tests.support.odd_wiki import SNAPSHOT_DATES, get_staged_snapshot
from tests.support.plain import ProductionState
from tests.support.tables import at, collect_sorted_rows, write_tables
from tests.support.warehouses import Crash, assert_published, crash


def build_create_table_lines(table, columns):
    return [
        f"CREATE TABLE `{table}` (".encode(),
        *(f"  `{column}` blob,".encode() for column in columns),
        b");",
    ]


def build_insert_with_layout(table, rows, columns, listed=False):
    """Build an INSERT statement with values ordered by `columns`, using a placeholder for unknown columns.

    If `listed` is true, the statement includes an explicit column list.
    """
    records = [dict(zip(STAGING_TABLES[table].names, row)) for row in rows]
    statement = build_insert_statement(
        table,
        [
            [record.get(column.lower(), "filler),(") for column in columns]
            for record in records
        ],
    )
    return (
        statement.replace(b"VALUES", f"(`{'`, `'.join(columns)}`) VALUES".encode(), 1)
        if listed
        else statement
    )


def read_gzip_files(directory):
    return [
        gzip.decompress(file.read_bytes())
        for file in sorted(Path(directory.removeprefix("file:")).glob("*.gz"))
    ]


def test_extra_dropped_and_reordered_columns_publish_the_same_tables(
    at_scale, wiki, tmp_path
):
    staged = get_staged_snapshot(wiki, SNAPSHOT_DATES[0])
    for table, rows in staged.items():
        staging_cols = STAGING_TABLES[table].names
        evolved_cols = ["New", *map(str.upper, BASE_TABLES[table].names), "newer"]
        files = [
            [
                *build_create_table_lines(table, staging_cols[::-1]),
                *build_create_table_lines("other", ["id"]),
                build_insert_with_layout(table, rows[::3], staging_cols[::-1]),
            ],
            [
                *build_create_table_lines(table, evolved_cols),
                build_insert_with_layout(table, rows[1::3], evolved_cols),
            ],
            [
                *build_create_table_lines(table, staging_cols),
                build_insert_with_layout(
                    table, rows[2::3], sorted(staging_cols), listed=True
                ),
            ],
        ]
        for file_index, lines in enumerate(files):
            write_dump_file(tmp_path / "dump" / f"{table}-{file_index}.sql.gz", lines)
    version = refresh(
        Warehouse(at_scale, tmp_path / "warehouse"), tmp_path / "dump", by_name=True
    )
    assert_published(version, ProductionState().merged(**staged))


def test_import_by_name_validates_types_of_required_columns_only(spark, wiki, tmp_path):
    links = [
        (1, 0, "Kept", "no number"),
        (2, "no number", "Mistyped", 0),
        (3, 0, "Short"),
    ]
    dump_dir = write_dump(
        tmp_path / "dump",
        get_staged_snapshot(wiki, SNAPSHOT_DATES[0]) | {"pagelinks": links},
    )
    staging = import_dump(
        Warehouse(spark, tmp_path / "warehouse"), dump_dir, by_name=True
    )
    assert collect_sorted_rows(staging.table("pagelinks")) == [(1, 0, "Kept", None)]
    assert collect_sorted_rows(
        staging.table("dump_quarantine").select("tuple_no", "reason")
    ) == [(2, "type"), (3, "arity")]


@pytest.mark.parametrize(
    "lines",
    [
        build_create_table_lines("pagelinks", ["pl_from", "pl_target_id"]),
        [
            build_insert_with_layout(
                "pagelinks", [(1, 0, "A", 0)], ["pl_from", "pl_title"], listed=True
            )
        ],
        [build_insert_statement("pagelinks", [(1, 0, "A", 0)])],
    ],
    ids=["declaration", "column list", "no names at all"],
)
def test_import_fails_on_missing_required_column(spark, wiki, tmp_path, lines):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    dump_dir = write_dump(
        tmp_path / "dump", get_staged_snapshot(wiki, SNAPSHOT_DATES[0])
    )
    write_dump_file(tmp_path / "dump" / "pagelinks-2.sql.gz", lines)
    with pytest.raises(DumpError, match="pagelinks-2.sql.gz lacks a column"):
        refresh(warehouse, dump_dir, by_name=True)
    assert (
        warehouse.staging.latest().number == warehouse.production.latest().number == 1
    )


def test_import_fails_on_zero_byte_part_file(spark, wiki, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    dump_dir = write_dump(
        tmp_path / "dump", get_staged_snapshot(wiki, SNAPSHOT_DATES[0])
    )
    (tmp_path / "dump" / "pagelinks-2.sql.gz").touch()
    with pytest.raises(DumpError, match="zero bytes"):
        import_dump(warehouse, dump_dir)
    assert warehouse.staging.latest().number == 1


def test_export_writes_expected_sql_with_key_constraints(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {"wiki_page": [(7, 0, "\\'\"\0\n\r\x1a\té", at(0.9)), (8, -1, "NULL", at(0))]},
    )
    export_path = export_dump(
        create_published_warehouse(TableFolder(spark, data_dir)),
        str(tmp_path / "export"),
    )
    [pages_sql], [links_sql] = read_gzip_files(f"{export_path}/page"), read_gzip_files(
        f"{export_path}/pagelinks"
    )
    assert pages_sql.decode().split("\n") == [
        *("DROP TABLE IF EXISTS `page`;", "CREATE TABLE IF NOT EXISTS `page` ("),
        *(
            "  `page_id` bigint,",
            "  `page_namespace` int,",
            "  `page_title` varbinary(255),",
        ),
        *(
            "  `page_touched` datetime,",
            "  PRIMARY KEY (`page_id`),",
            "  UNIQUE KEY (`page_namespace`, `page_title`)",
        ),
        ");",
        "INSERT INTO `page` VALUES (7,0,'\\\\\\'\\\"\\0\\n\\r\\Z\té','2024-01-01 12:00:00'),"
        "(8,-1,'NULL','2024-01-01 12:00:00');",
        "",
    ]
    assert links_sql.endswith(
        b"PRIMARY KEY (`pl_from`, `pl_namespace`, `pl_title`)\n);\n"
    )


def test_only_successful_export_replaces_previous_export(
    spark, wiki, odd_dir, tmp_path, monkeypatch
):
    warehouse = create_published_warehouse(TableFolder(spark, odd_dir))
    export_dir = str(tmp_path)
    with pytest.raises(NotPublishedError):
        get_latest_export_path(spark, export_dir)
    first_export_path = export_dump(warehouse, export_dir)
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr("linkdrift.plans.exporting.write_table_dump", crash)
        export_dump(warehouse, export_dir)
    assert get_latest_export_path(spark, export_dir) == first_export_path

    monkeypatch.setattr("linkdrift.sources.dump_writer.TUPLES_PER_STATEMENT", 20)
    monkeypatch.setattr("linkdrift.sources.dump_writer.STATEMENTS_PER_FILE", 4)
    assert (
        export_dump(warehouse, export_dir)
        == get_latest_export_path(spark, export_dir)
        != first_export_path
    )
    files = read_gzip_files(f"{get_latest_export_path(spark, export_dir)}/pagelinks")
    assert len(files) > 1 and [text.split()[0] for text in files] == [
        b"DROP",
        *[b"CREATE"] * (len(files) - 1),
    ]
    lines_df = spark.createDataFrame(
        [(line,) for text in files for line in text.split(b"\n")], "line binary"
    )
    assert collect_sorted_rows(
        parse_valid_rows(lines_df, "pagelinks", BASE_TABLES["pagelinks"])
    ) == sorted(set(wiki["wiki_pagelinks"]))
