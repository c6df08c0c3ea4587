"""Tests for timestamp parsing, time differences, title normalization and string formatting."""

from datetime import datetime

from pyspark.sql.functions import col

from linkdrift.functions.rendering import stringify, tab_separated
from linkdrift.functions.text import clip_title, fold_title, utf8_or_null
from linkdrift.functions.times import parse_stamp, seconds_between
from tests.support import plain
from tests.support.tables import at, create_df, collect_sorted_rows


def evaluate_column_function(spark, function, data_type, values):
    input_df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in input_df.select(function(col("value"))).collect()]


def test_parse_stamp_accepts_only_valid_timestamps_in_range(spark):
    valid = [
        b"20230901123456",
        b"19700101000001",
        b"20380119031407",
        b"20240229000000",
        b"20230312023000",
    ]
    # These timestamps are intentionally malformed or out of range.
    invalid = [
        None,
        b"",
        b"2023",
        b"19700101000000",
        b"20380119031408",
        b"20230229000000",
        b"20230101240000",
    ]
    invalid += [
        b"20230101235960",
        b"20231301000000",
        b" 2023010100000",
        b"+2023010100000",
        b"202301010000000",
    ]
    invalid += [b"2023010100000\n", b"20230101000.00", b"\xff" * 14, "٢٠٢٣٠١٠".encode()]
    parsed = evaluate_column_function(spark, parse_stamp, "binary", valid + invalid)
    assert parsed == [
        datetime.strptime(raw.decode(), "%Y%m%d%H%M%S") for raw in valid
    ] + [None] * len(invalid)


def test_seconds_between_truncates_toward_zero_and_ignores_dst(spark):
    intervals = [
        (at(0), at(1.9)),
        (at(1.9), at(0)),
        (at(0.9), at(1.1)),
        (datetime(2023, 3, 12), datetime(2023, 3, 13)),
    ]
    intervals_df = create_df(
        spark, "earlier timestamp_ntz, later timestamp_ntz", intervals
    )
    assert [
        row[0]
        for row in intervals_df.select(seconds_between("earlier", "later")).collect()
    ] == [1, -1, 0, 86_400]


def test_clip_title_truncates_at_character_boundaries(spark):
    titles = [
        "x" * padding + chars * 130
        for padding in range(5)
        for chars in ("a", "aa", "é", "霧", "\U0001f600")
    ]
    assert evaluate_column_function(spark, clip_title, "string", titles) == [
        plain.clean_title(title) for title in titles
    ]


def test_fold_title_normalizes_only_ascii_case_and_spacing(spark):
    assert evaluate_column_function(
        spark, fold_title, "string", ["_ New York_", "ÉA\t", "__"]
    ) == ["new_york", "Éa\t", ""]


def test_utf8_or_null_rejects_truncated_overlong_and_surrogate_sequences(spark):
    raw = ["é\0".encode(), b"\xc3", b"\xc0\x80", b"\xed\xa0\x80", b"\xf4\x90\x80\x80"]
    assert evaluate_column_function(spark, utf8_or_null, "binary", raw) == [
        "é\0",
        None,
        None,
        None,
        None,
    ]


def test_formats_rows_as_strings_and_tsv(spark):
    df = create_df(
        spark,
        "`a.b` int, raw binary, time timestamp_ntz",
        [(-1, "é".encode(), at(0)), (None, None, at(0.5))],
    )
    assert stringify(df).columns == df.columns
    assert collect_sorted_rows(stringify(df)) == [
        ("-1", "é", "2024-01-01T12:00:00"),
        (None, None, "2024-01-01T12:00:00.500000"),
    ]
    lines = [line for (line,) in collect_sorted_rows(tab_separated(df))]
    assert lines == [
        "-1\té\t2024-01-01T12:00:00",
        "NULL\tNULL\t2024-01-01T12:00:00.500000",
    ]
