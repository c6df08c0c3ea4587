"""Helpers for serializing rows as SQL dump files."""

import gzip
from itertools import batched

from linkdrift.schema import STAGING_TABLES

_ESCAPES = {
    b"\\": b"\\\\",
    b"'": b"\\'",
    b'"': b'\\"',
    b"\0": b"\\0",
    b"\n": b"\\n",
    b"\x1a": b"\\Z",
}


def literal(value):
    if value is None:
        return b"NULL"
    if isinstance(value, int | float):
        return repr(value).encode()
    raw = value if isinstance(value, bytes) else str(value).encode()
    for byte, escape in _ESCAPES.items():
        raw = raw.replace(byte, escape)
    return b"'" + raw + b"'"


def build_insert_statement(table, rows):
    tuples = (b"(" + b",".join(map(literal, row)) + b")" for row in rows)
    return f"INSERT INTO `{table}` VALUES ".encode() + b",".join(tuples) + b";"


def dump_lines(table, rows):
    column_definitions = [
        f"  `{name}` blob,".encode() for name in STAGING_TABLES[table].names
    ]
    statements = [build_insert_statement(table, batch) for batch in batched(rows, 10)]
    return [
        b"-- A dump",
        f"CREATE TABLE `{table}` (".encode(),
        *column_definitions,
        b");",
        b"",
        *statements,
    ]


def write_dump_file(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(b"\n".join(lines) + b"\n"))


def write_dump(dump_dir, tables):
    for table, rows in tables.items():
        write_dump_file(
            dump_dir / f"wiki-latest-{table}.sql.gz", dump_lines(table, rows)
        )
    return str(dump_dir)
