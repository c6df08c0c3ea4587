"""Tests that skew handling balances partitions without changing results, and that scans use pushdown and pruning."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    lit,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from linkdrift import TableFolder
from linkdrift.errors import IntegrityError
from linkdrift.operators.categories import most_outdated
from linkdrift.operators.keys import check_integrity
from linkdrift.operators.links import merge_links
from linkdrift.operators.ranking import flag_first, running_total, top_n_per_group
from linkdrift.operators.skew import HotKeys, grid_join, lookup_join
from linkdrift.queries import adhoc, loads
from linkdrift.schema import PAGELINKS
from linkdrift.session import fork_session
from tests.support.tables import at, create_df, collect_sorted_rows, write_tables

ROWS = 6000


@pytest.fixture(scope="module")
def cluster(at_scale):
    """Return a session with 16 shuffle partitions and adaptive query execution (AQE) disabled."""
    return fork_session(
        at_scale,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    )


@pytest.fixture
def skewed(cluster):
    """Return a DataFrame with a third of its rows on key 0, a few on each other key, and some null keys."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 100 != 1, col("id") % 1000)
    return cluster.range(ROWS, numPartitions=16).withColumn("key", key)


def compute_max_partition_share(df):
    sizes = [
        size
        for _, size in df.groupBy(spark_partition_id())
        .agg(F.count(to_json(struct("*"))))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def get_query_plan(df, capsys, mode="formatted"):
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_is_balanced_and_matches_unsalted_join(cluster, skewed, how):
    lookup_df = cluster.range(0, 1000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )
    assert compute_max_partition_share(joined_df) < 0.15


def test_lookup_join_spreads_duplicate_rows_across_partitions(cluster, skewed):
    duplicates_df = skewed.select("key")
    lookup_df = cluster.range(1000).toDF("key")
    assert compute_max_partition_share(duplicates_df.join(lookup_df, "key")) > 1 / 3
    assert (
        compute_max_partition_share(lookup_join(duplicates_df, lookup_df, ["key"]))
        < 0.15
    )


def test_grid_join_balances_key_skewed_on_both_sides(cluster, skewed):
    right_df = cluster.range(100).select(
        col("id").alias("other"), greatest(col("id") - 24, lit(0)).alias("key")
    )
    joined_df = grid_join(skewed, right_df, ["key"])
    assert sorted(joined_df.collect()) == sorted(skewed.join(right_df, "key").collect())
    assert compute_max_partition_share(joined_df) < 0.15


def test_running_total_is_correct_and_balanced_under_skew(skewed):
    totals_df = running_total(
        skewed, ["key"], ["id"], col("id"), HotKeys(skewed, ["key"])
    )
    expected_df = skewed.select(
        "id", F.sum("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert collect_sorted_rows(
        totals_df.select("id", "running_total")
    ) == collect_sorted_rows(expected_df)
    assert compute_max_partition_share(totals_df) < 0.15


def test_flag_first_is_correct_and_balanced_under_skew(skewed):
    is_eligible = col("id") % 2 == 0
    flagged_df = flag_first(
        skewed, ["key"], [desc("id")], is_eligible, HotKeys(skewed, ["key"])
    )
    assert flagged_df.count() == ROWS
    expected_df = skewed.filter(is_eligible).groupBy("key").max("id")
    assert collect_sorted_rows(
        flagged_df.filter("is_first").select("key", "id")
    ) == collect_sorted_rows(expected_df)
    assert compute_max_partition_share(flagged_df) < 0.15


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed, capsys):
    assert "row_number(), 3, Partial" in get_query_plan(
        top_n_per_group(skewed, ["key"], ["id"], 3), capsys
    )


def test_most_outdated_handles_extreme_values_without_sorting(spark, capsys):
    rows = [
        (1, -(2**63), 5),
        (1, 2**63 - 1, 5),
        (2, 2**63 - 1, 10**12),
        (2, 0, 10**12 - 1),
        (3, 7, None),
    ]
    most_outdated_df = (
        create_df(spark, "key int, page_id long, page_behind long", rows)
        .groupBy("key")
        .agg(most_outdated())
    )
    assert sorted(most_outdated_df.collect()) == [
        (1, (-(2**63), 5)),
        (2, (2**63 - 1, 10**12)),
        (3, (None, None)),
    ]
    assert "Sort" not in get_query_plan(most_outdated_df, capsys)


def test_duplicate_link_in_large_table_is_detected_by_hash(cluster):
    pages_df = cluster.range(ROWS).selectExpr(
        "id AS page_id", "0 AS page_namespace", "string(id) AS page_title"
    )
    links_df = pages_df.toDF(*PAGELINKS.key)
    check_integrity({"page": pages_df, "pagelinks": links_df})
    with pytest.raises(IntegrityError, match='1 key violation.*"pl_from":7,'):
        check_integrity(
            {
                "page": pages_df,
                "pagelinks": links_df.union(links_df.filter("pl_from = 7")),
            }
        )


def test_merge_shuffles_links_and_pages_once_each_without_skew(
    cluster, sample_dir, capsys
):
    tables = TableFolder(
        fork_session(cluster, {"spark.sql.shuffle.partitions": "2"}), sample_dir
    )
    plan = get_query_plan(
        merge_links(tables.links, tables.newest("pagelinks"), tables.pages, PAGELINKS),
        capsys,
    )
    assert plan.count("hashpartitioning") == 2


@pytest.mark.parametrize("count", [ROWS, 3 * ROWS])
def test_merge_partition_size_stays_bounded_as_table_grows(
    at_scale, monkeypatch, count
):
    monkeypatch.setattr("linkdrift.operators.links.MAX_TASK_LINKS", 1000, raising=False)
    pages_df = at_scale.range(count).selectExpr(
        "id AS page_id", "0 AS page_namespace", "string(id) AS page_title"
    )
    links_df = pages_df.toDF(*PAGELINKS.key)
    merged_df = merge_links(
        links_df.filter("pl_from % 2 = 0"),
        links_df.filter("pl_from % 2 = 1"),
        pages_df,
        PAGELINKS,
    )
    assert merged_df.filter("kept").count() == count
    assert compute_max_partition_share(merged_df) * count < 1200


def test_merge_partition_size_stays_bounded_with_skewed_source_and_duplicate_links(
    cluster, monkeypatch
):
    monkeypatch.setattr("linkdrift.operators.links.MAX_TASK_LINKS", 250)
    pages_df = cluster.range(ROWS - 1).toDF("page_id")
    ids_df = cluster.range(ROWS, numPartitions=4)
    current_df = ids_df.selectExpr("if(id % 2 = 0, 0, id)", "0", "string(id)").toDF(
        *PAGELINKS.key
    )
    staged_df = ids_df.selectExpr("0L", "int(NULL)", "if(id = 0, 'New', '0')").toDF(
        *PAGELINKS.key
    )
    merged_rows = (
        merge_links(current_df, staged_df, pages_df, PAGELINKS)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len(merged_rows) == ROWS + 1
    assert sorted(
        row[:-1] for row in merged_rows if row.copies or row.outcome != "present"
    ) == [
        (0, 0, "0", True, ROWS - 1, ROWS - 1, 0, "present", True),
        (0, 0, "New", False, 1, 1, 0, "inserted", True),
        (ROWS - 1, 0, str(ROWS - 1), True, 0, 0, 0, "orphan", False),
    ]
    assert max(Counter(row.task for row in merged_rows).values()) < 250


def test_merge_joins_links_to_pages_without_sorting(cluster, capsys):
    links_df = (
        cluster.range(ROWS).selectExpr("id", "0", "string(id)").toDF(*PAGELINKS.key)
    )
    merged_df = merge_links(
        links_df, links_df, cluster.range(ROWS).toDF("page_id"), PAGELINKS
    )
    assert "Sort" not in get_query_plan(merged_df, capsys)


@pytest.fixture(scope="module")
def hub_dir(tmp_path_factory):
    """Write a wiki where a third of the page and category links share a source, and a third share a target."""
    links = [
        link
        for page_id in range(2, ROWS)
        for link in ((page_id, "0"), (1, str(page_id)), (page_id, str(page_id)))
    ]
    tables = {
        "wiki_page": [
            (page_id, 0, str(page_id), at(page_id)) for page_id in range(ROWS)
        ],
        "wiki_pagelinks": [(page_id, 0, title) for page_id, title in links],
        "wiki_categorylinks": links,
    }
    return write_tables(tmp_path_factory.mktemp("hub"), tables)


@pytest.mark.parametrize(
    ("query", "hot_joins"),
    [
        (adhoc.adhoc_page_degrees, 1),
        (adhoc.adhoc_maintenance_lists, 2),
        (adhoc.adhoc_namespace_matrix, 1),
        (adhoc.adhoc_link_json, 1),
        (adhoc.adhoc_category_leaders, 1),
        (adhoc.adhoc_category_outliers, 3),
    ],
)
def test_adhoc_queries_use_aqe_skew_join_optimization(
    at_scale, hub_dir, query, hot_joins, capsys
):
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.files.maxPartitionBytes": "32k",
    }
    result_df = query(fork_session(at_scale, scaled_down_conf), hub_dir)
    result_df.collect()
    assert get_query_plan(result_df, capsys, "simple").count("skew=true") >= hot_joins


def test_filters_and_projections_are_pushed_down_to_scan(at_scale, sample_dir, capsys):
    plan = get_query_plan(loads.sortkey_decode(at_scale, sample_dir), capsys)
    assert "EqualTo(dump_date," in plan
    assert "ReadSchema: struct<cl_sortkey:binary,dump_date:date>" in plan
    assert "In(page_namespace, [0,14,4])" in get_query_plan(
        adhoc.adhoc_title_search(at_scale, sample_dir), capsys
    )
