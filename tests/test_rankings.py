"""Tests for outdatedness and category rankings, using a wiki small enough to verify by hand."""

import pytest
from pyspark.sql.functions import col

from linkdrift.errors import IntegrityError
from linkdrift.operators.categories import TieStrategy, rank_categories
from linkdrift.operators.keys import check_integrity
from linkdrift.operators.outdatedness import GapDirection, find_outdated_pages
from linkdrift.plans.policy import Policy
from linkdrift.plans.publishing import publish
from linkdrift.schema import BASE_TABLES
from tests.support.tables import at, create_df, collect_sorted_rows, write_tables
from tests.support.warehouses import create_warehouse

DAY, HOUR = 86_400, 3_600
PAGES = [
    (1, 0, "A", 0),
    (2, 0, "B", -60),
    (3, 0, "C", -DAY),
    (4, 1, "A", HOUR),
    (5, 0, "a", 0),
    (6, 0, "F", 0),
]
LINKS = [
    (1, "B"),
    (1, "C"),
    (2, "A"),
    (3, "A"),
    (4, "A"),
    (5, "a"),
    (6, "Missing"),
    (6, "C"),
]
CATEGORY_MEMBERS = {"X": [1, 2, 4, 6], "Y": [4, 5], "Z": [2, 3, 5], "W": [1, 5]}
ROWS = {
    "page": [(*page, at(seconds)) for *page, seconds in PAGES],
    "pagelinks": [(source, 0, title) for source, title in LINKS],
    "categorylinks": [
        (member, category)
        for category, members in CATEGORY_MEMBERS.items()
        for member in members
    ],
}


def create_base_tables(spark, **extra_rows):
    return {
        name: create_df(spark, schema, ROWS[name] + extra_rows.get(name, []))
        for name, schema in BASE_TABLES.items()
    }


def collect_rankings(spark, **options):
    pages_df, links_df, memberships_df = create_base_tables(spark).values()
    ranked_df = rank_categories(
        memberships_df, find_outdated_pages(pages_df, links_df), pages_df, **options
    )
    return collect_sorted_rows(
        ranked_df.select("category", "page_id", "page_outdatedness")
    )


@pytest.mark.parametrize("title_type", ["string", "binary"])
def test_outdatedness_is_time_gap_to_oldest_link_target(spark, title_type):
    pages_df, links_df, _ = create_base_tables(spark).values()
    pages_df = pages_df.withColumn("page_title", col("page_title").cast(title_type))
    links_df = links_df.withColumn("pl_title", col("pl_title").cast(title_type))
    assert collect_sorted_rows(find_outdated_pages(pages_df, links_df)) == [
        (1, DAY),
        (4, HOUR),
        (6, DAY),
    ]


def test_outdatedness_supports_target_minus_source_direction(spark):
    pages_df, links_df, _ = create_base_tables(spark).values()
    assert collect_sorted_rows(
        find_outdated_pages(pages_df, links_df, GapDirection.TARGET_MINUS_SOURCE)
    ) == [(2, 60), (3, DAY)]


def test_ranking_excludes_categories_without_outdated_members(spark):
    assert collect_rankings(spark) == [("W", 1, DAY), ("X", 1, DAY), ("Y", 4, HOUR)]


def test_ranking_breaks_category_size_ties_by_name(spark):
    assert collect_rankings(spark, places=2) == [("W", 1, DAY), ("X", 1, DAY)]


def test_tie_strategy_all_counts_each_tied_page_toward_limit(spark):
    assert collect_rankings(spark, places=3, ties=TieStrategy.ALL) == [
        ("W", 1, DAY),
        ("X", 1, DAY),
        ("X", 6, DAY),
    ]


def test_tie_strategy_error_raises_on_tie(spark):
    with pytest.raises(IntegrityError, match="categoryoutdated repeats a key"):
        collect_rankings(spark, ties=TieStrategy.ERROR)


def test_publish_applies_tie_and_direction_policy(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {f"wiki_{name}": rows for name, rows in ROWS.items()}
    )
    production = create_warehouse(spark, data_dir, tmp_path / "warehouse").production
    with pytest.raises(IntegrityError, match="categoryoutdated repeats a key"):
        publish(production.begin(), Policy(fail_on_tie=True))
    version = publish(
        production.begin(),
        Policy(fail_on_tie=True, direction=GapDirection.TARGET_MINUS_SOURCE),
    )
    assert version.number == 2
    assert collect_sorted_rows(version.table("categoryoutdated")) == [
        ("X", 2, 0, "B", 60),
        ("Z", 3, 0, "C", DAY),
    ]


@pytest.mark.parametrize(
    ("table", "row", "message"),
    [
        ("page", (1, 0, "New", at(0)), "page repeats a key"),
        ("page", (9, 0, "A", at(0)), "page repeats a key"),
        ("pagelinks", (1, 0, "B"), "pagelinks repeats a key"),
        ("categorylinks", (9, "X"), "categorylinks has a source that is no page"),
    ],
)
def test_check_integrity_detects_unique_and_foreign_key_violations(
    spark, table, row, message
):
    with pytest.raises(IntegrityError, match=f"^1 key violation.*{message}"):
        check_integrity(create_base_tables(spark, **{table: [row]}))
