"""Tests that dump files are read into partitions of bounded size."""

import gzip
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from linkdrift.sources.dump_files import read_dump_lines


@pytest.mark.parametrize("count", [1000, 4000])
def test_partition_size_stays_bounded_as_evenly_sized_files_grow(
    spark, tmp_path, monkeypatch, count
):
    monkeypatch.setattr(
        "linkdrift.sources.dump_files.COMPRESSED_BYTES_PER_TASK", 10_000
    )
    # Synthetic random lines, each of which takes at least 50 bytes when compressed.
    lines = [random.Random(seed).randbytes(50).hex().encode() for seed in range(count)]
    for part in range(4):
        (tmp_path / f"page-{part}.sql.gz").write_bytes(
            gzip.compress(b"\n".join(lines[part::4]))
        )
    rows = (
        read_dump_lines(spark, str(tmp_path), ["page"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.line for row in rows) == sorted(lines)
    assert max(Counter(row.task for row in rows).values()) <= 200
