"""Tests for versioned tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linkdrift.errors import ConcurrentCommitError, LinkdriftError, NotPublishedError
from linkdrift.session import run_concurrently
from linkdrift.sources.database import Database
from linkdrift.sources.scratch import (
    Saved,
    materialize,
    get_scratch_root,
    scratch_scope,
)
from tests.support.tables import create_df, collect_sorted_rows


@pytest.fixture
def database(spark, tmp_path):
    return Database(spark, tmp_path / "a database")


def create_id_value_df(database, *rows):
    return create_df(database.spark, "id int, value string", rows)


def commit(database, *rows):
    draft = database.begin()
    draft.replace("pairs", create_id_value_df(database, *rows))
    return draft.commit()


def get_data_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_uncommitted_draft_is_invisible_to_readers(database):
    first_version = commit(database, (1, "old"))
    draft = database.begin()
    draft.replace("pairs", create_id_value_df(database, (1, "new")))
    draft.replace("others", create_id_value_df(database))
    assert collect_sorted_rows(database.latest().table("pairs")) == [(1, "old")]
    with pytest.raises(NotPublishedError):
        database.latest().table("others")
    draft.commit()
    assert collect_sorted_rows(database.latest().table("pairs")) == [(1, "new")]
    assert collect_sorted_rows(first_version.table("pairs")) == [(1, "old")]


def test_stale_draft_raises_concurrent_commit_error(database):
    stale_draft = database.begin()
    stale_draft.replace("pairs", create_id_value_df(database, (1, "slower")))
    commit(database, (1, "faster"))
    with pytest.raises(ConcurrentCommitError):
        stale_draft.commit()
    assert collect_sorted_rows(database.latest().table("pairs")) == [(1, "faster")]


def test_latest_returns_last_committed_version(database):
    for version_number in range(10):
        assert database.latest().number == version_number
        database.begin().commit()


def test_restore_creates_new_version_and_preserves_history(database):
    commit(database, (1, "good"))
    commit(database, (1, "bad"))
    assert database.restore(1).number == 3
    assert collect_sorted_rows(database.latest().table("pairs")) == [(1, "good")]
    assert collect_sorted_rows(database.version(2).table("pairs")) == [(1, "bad")]
    with pytest.raises(NotPublishedError):
        database.restore(9)


def test_appends_are_compacted_without_losing_rows(database, monkeypatch):
    monkeypatch.setattr("linkdrift.sources.database.MERGE_AT_FOLDERS", 2)
    commit(database, (0, "base"))
    appended_rows = [(row_id, "added") for row_id in range(1, 6)]
    for row in appended_rows:
        draft = database.begin()
        assert collect_sorted_rows(
            draft.append("pairs", create_id_value_df(database, row))
        ) == [row]
        version = draft.commit()
    assert collect_sorted_rows(version.appended("pairs")) == appended_rows
    assert collect_sorted_rows(version.table("pairs")) == [(0, "base"), *appended_rows]
    assert (
        len({Path(file).parent for file in version.appended("pairs").inputFiles()}) == 2
    )


def test_upsert_keeps_latest_value_per_key_before_and_after_compaction(
    database, monkeypatch
):
    monkeypatch.setattr("linkdrift.sources.database.MERGE_AT_FOLDERS", 3)
    expected = {1: "a", 2: "b"}
    commit(database, *expected.items())
    for changes in ({1: "c", 3: "d"}, {1: None, 4: None}, {1: "e", 2: None}, {2: "f"}):
        draft = database.begin()
        draft.upsert(
            "pairs",
            create_id_value_df(database, *changes.items()),
            ["id"],
            deleted=col("value").isNull(),
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert collect_sorted_rows(draft.commit().table("pairs")) == sorted(
            expected.items()
        )


def test_intermediate_results_are_saved_in_checkpoint_dir(spark):
    saved = Saved(spark.range(5), total=F.sum("id"))
    data_dir = get_data_dir(saved.rows)
    assert (saved.count, saved.metrics["total"]) == (5, 10)
    assert data_dir.parent == Path(urlparse(get_scratch_root(spark)).path)
    assert saved.replace(saved.rows.filter("id > 9")).count == 0
    assert not data_dir.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_scratch_root(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(LinkdriftError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    with scratch_scope():
        outer_dir = get_data_dir(materialize(spark.range(1)))
        with scratch_scope():
            [inner_dir] = run_concurrently(
                spark, [lambda: get_data_dir(materialize(spark.range(1)))]
            )
        assert outer_dir.exists() and not inner_dir.exists()
    assert not outer_dir.exists() and outer_dir.parent.exists()
