"""Tests for parsing and importing SQL dumps. All statements, including the corrupted ones, are synthetic."""

import random

import pytest

from linkdrift import Warehouse, import_dump
from linkdrift.errors import DumpError
from linkdrift.operators.dump import parse_valid_rows, parse_dump
from linkdrift.plans.importing import validate_dump_schema, build_import_report
from linkdrift.schema import BIGINT, STAGING_TABLES, columns
from linkdrift.sources.dump_files import read_dump_lines, write_dump_files
from tests.support.dumps import (
    dump_lines,
    build_insert_statement,
    write_dump,
    write_dump_file,
)
from tests.support.tables import (
    DEFAULT_TIMESTAMP,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
)

ROWS = {
    "page": [(1, 0, "A", 0, 0.5, b"20240101120000", 7, "wikitext", None)],
    "pagelinks": [(1, 0, "B", 0), (1, 0, "B", 0)],
    "categorylinks": [(1, "C", b"\xff", DEFAULT_TIMESTAMP, "page")],
}


def create_lines_df(spark, lines):
    return create_df(spark, "line_id int, line binary", list(enumerate(lines)))


def collect_parse_results(spark, lines):
    return collect_sorted_rows(
        parse_dump(create_lines_df(spark, lines)).select(
            "line_id", "tuple_no", "reason"
        )
    )


def test_arbitrary_bytes_round_trip_through_gzip_files(spark, tmp_path):
    rng = random.Random(1)
    tokens = [*"a'\\nr0Z(),;\n\r\0\x1a\"é霧Ā\x85  ", "NULL", "),("]

    def generate_random_text():
        return "".join(rng.choices(tokens, k=rng.randrange(8)))

    rows = [
        (
            page_id,
            generate_random_text(),
            generate_random_text().encode() + rng.randbytes(page_id % 4),
            DEFAULT_TIMESTAMP,
            generate_random_text(),
        )
        for page_id in range(2000)
    ]
    line_rows = [("categorylinks", line) for line in dump_lines("categorylinks", rows)]
    write_dump_files(
        create_df(spark, "dump_table string, line binary", line_rows),
        str(tmp_path / "dump"),
    )
    lines_df = read_dump_lines(spark, str(tmp_path / "dump"), ["categorylinks"])
    assert collect_sorted_rows(parse_valid_rows(lines_df, "categorylinks")) == rows


def test_decodes_all_escape_sequences(spark):
    titles = {
        r"'\0\b\t\n\r\Z'": "\0\b\t\n\r\x1a",
        r"'\%\z\é'": "%zé",
        r"'''\''''": "'''",
        r"'\\n\\'": "\\n\\",
    }
    titles |= {"'NULL'": "NULL", "NULL": None, "''": ""}
    lines = [
        f"INSERT INTO `pagelinks` (`a`, `b`) VALUES (1,-1,{title},0);".encode()
        for title in titles
    ]
    parsed_rows = parse_valid_rows(create_lines_df(spark, lines), "pagelinks").collect()
    assert_same_rows(parsed_rows, [(1, -1, title, 0) for title in titles.values()])


def test_parses_large_strings_and_statements_without_truncation(spark):
    rows = [
        (0, 0, "\\'" * 100_000, 0),
        *((page_id, 0, "T", 0) for page_id in range(1, 20_000)),
    ]
    assert (
        collect_sorted_rows(
            parse_valid_rows(
                create_lines_df(spark, [build_insert_statement("pagelinks", rows)]),
                "pagelinks",
            )
        )
        == rows
    )


def test_syntax_error_rejects_entire_statement(spark):
    valid = "(1,0,'a',0)"
    bodies = [
        valid,
        f"{valid},;",
        f"{valid};\r",
        f"{valid};;",
        f"{valid}{valid};",
        f"{valid}, {valid};",
        f"{valid},();",
        ";",
    ]
    bodies += [
        f"{valid},(1,0,'a\\',0);",
        f"{valid},(1,0,null,0);",
        f"{valid},(+1,0,'a',0);",
        f",{valid};",
    ]
    lines = [f"INSERT INTO `pagelinks` VALUES {body}".encode() for body in bodies] + [
        b"INSERT INTO `page` "
    ]
    assert collect_parse_results(spark, lines) == [
        (line_id, 0, "syntax") for line_id in range(len(lines))
    ]


def test_ignores_lines_that_are_not_inserts_into_known_tables(spark):
    lines = [
        b"",
        b"-- INSERT INTO `page` VALUES (1);",
        b"INSERT INTO `page_props` VALUES (1);",
        b"INSERT INTO `page`",
    ]
    assert collect_parse_results(spark, lines) == []


def test_invalid_tuples_are_rejected_individually(spark):
    reason_by_tuple = {
        b"(9223372036854775807,'a','\xff','2024-02-29 23:59:59',NULL)": None,
        b"(NULL,NULL,NULL,NULL,NULL)": None,
        b"(1,'a,b','',NULL)": "arity",
        b"('wrong','a','',NULL,NULL,NULL)": "arity",
        b"(9223372036854775808,'a','',NULL,NULL)": "type",
        b"(1.0,'a','',NULL,NULL)": "type",
        b"(1e3,'a','',NULL,NULL)": "type",
        b"('1','a','',NULL,NULL)": "type",
        b"(1,2,'',NULL,NULL)": "type",
        b"(1,'\xc3','',NULL,NULL)": "type",
        b"(1,'a','','2023-02-29 00:00:00',NULL)": "type",
        b"(1,'a','','2023-02-28',NULL)": "type",
    }
    line = b"INSERT INTO `categorylinks` VALUES " + b",".join(reason_by_tuple) + b";"
    assert collect_parse_results(spark, [line]) == [
        (0, tuple_no, reason)
        for tuple_no, reason in enumerate(reason_by_tuple.values(), start=1)
    ]


def test_parses_rows_with_custom_schema(spark):
    schema = columns(pl_from=BIGINT, pl_target_id=BIGINT)
    assert collect_sorted_rows(
        parse_valid_rows(
            create_lines_df(spark, [build_insert_statement("pagelinks", [(1, 2)])]),
            "pagelinks",
            schema,
        )
    ) == [(1, 2)]


def test_schema_validation_detects_swapped_columns(spark, tmp_path):
    dump_dir = tmp_path / "page dumps + more"
    validate_dump_schema(spark, write_dump(dump_dir, ROWS))
    swapped_columns = [
        f"  `{name}` int,".encode()
        for name in ("pl_from", "pl_from_namespace", "pl_title", "pl_namespace")
    ]
    write_dump_file(dump_dir / "pagelinks" / "2.gz", swapped_columns)
    with pytest.raises(
        DumpError, match=r"^1 file.* pagelinks/2.gz: \(pl_from,pl_from_namespace,"
    ):
        validate_dump_schema(spark, dump_dir)


def test_import_overwrites_staging_and_quarantines_raw_bytes(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    dump_dir = write_dump(tmp_path / "dump", ROWS)
    import_dump(warehouse, dump_dir)
    truncated_line = b"INSERT INTO `page` VALUES (1,0,'\xff"
    write_dump_file(
        tmp_path / "dump" / "more.sql.gz",
        [truncated_line, build_insert_statement("pagelinks", [(1, 2)])],
    )
    staging = import_dump(warehouse, dump_dir)
    assert {
        table: collect_sorted_rows(staging.table(table)) for table in STAGING_TABLES
    } == ROWS
    assert collect_sorted_rows(
        staging.table("dump_quarantine").select("reason", "raw")
    ) == [("arity", b"1,2"), ("syntax", truncated_line)]
    expected_report = [
        ("categorylinks", 1, 0, 1, 0),
        ("page", 2, 1, 1, 0),
        ("pagelinks", 2, 0, 2, 1),
    ]
    assert collect_sorted_rows(build_import_report(staging)) == expected_report


@pytest.mark.parametrize(
    ("tables", "message"),
    [
        ({}, "does not exist"),
        (
            {table: ROWS[table] for table in ("pagelinks", "categorylinks")},
            "missing dump of page in",
        ),
        (ROWS | {"categorylinks": []}, "categorylinks has no loadable rows"),
        (ROWS | {"page": [(1, 2)]}, "page has no loadable rows"),
        (ROWS | {"page": [*ROWS["page"], (1, 2)]}, "50.0% of the dump of page"),
    ],
)
def test_incomplete_or_invalid_dump_is_not_staged(spark, tmp_path, tables, message):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    with pytest.raises(DumpError, match=message):
        import_dump(
            warehouse, write_dump(tmp_path / "dump", tables), max_reject_share=0.1
        )
    assert warehouse.staging.latest().table("pagelinks").isEmpty()


@pytest.mark.parametrize("kept_share", [0.5, 0.98])
def test_truncated_file_is_not_staged(spark, tmp_path, kept_share):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    dump_dir = write_dump(tmp_path / "dump", ROWS)
    dump_file = tmp_path / "dump" / "wiki-latest-page.sql.gz"
    dump_file.write_bytes(
        dump_file.read_bytes()[: int(kept_share * dump_file.stat().st_size)]
    )
    with pytest.raises(DumpError, match="unreadable"):
        import_dump(warehouse, dump_dir)
    assert warehouse.staging.latest().table("pagelinks").isEmpty()
