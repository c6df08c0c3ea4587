"""Reports on the production tables: links, outdatedness and categories."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from linkdrift.operators import categories, outdatedness
from linkdrift.operators.red_links import find_links_to_missing_pages, suggest_repairs
from linkdrift.operators.similarity import find_similar_sets
from linkdrift.operators.skew import HotKeys
from linkdrift.queries.sql_parts import WIKI_RESULT_CTES, select
from linkdrift.sources.tables import TableFolder

_RED_LINKS = """
    red AS (FROM wiki_pagelinks ANTI JOIN wiki_page ON page_namespace = pl_namespace AND page_title = pl_title)"""


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve links to edges between page ids, with both pages' timestamps and the gap between them."""
    return _edges(TableFolder(spark, data_dir)).drop("source_namespace")


RESOLVE_LINKS_SQL = select("FROM wiki_edges", WIKI_RESULT_CTES)


def red_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links whose target does not exist, with how often each missing page is wanted."""
    tables = TableFolder(spark, data_dir)
    return find_links_to_missing_pages(tables.pages, tables.links)


RED_LINKS_SQL = select(
    "SELECT *, count(*) OVER (PARTITION BY pl_namespace, pl_title) AS wanted_by FROM red",
    _RED_LINKS,
)


def red_link_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a target for each red link that differs from an existing title only in case or spacing."""
    tables = TableFolder(spark, data_dir)
    return suggest_repairs(tables.pages, tables.links)


RED_LINK_REPAIRS_SQL = select(
    """SELECT pl_namespace, pl_title, links, count(*) AS candidates, min(page_id) AS page_id,
        arg_min(page_title, page_id) AS page_title
    FROM (SELECT pl_namespace, pl_title, count(*) AS links FROM red GROUP BY ALL)
    JOIN wiki_page ON page_namespace = pl_namespace
        AND trim(translate(page_title, ' ABCDEFGHIJKLMNOPQRSTUVWXYZ', '_abcdefghijklmnopqrstuvwxyz'), '_')
            = trim(translate(pl_title, ' ABCDEFGHIJKLMNOPQRSTUVWXYZ', '_abcdefghijklmnopqrstuvwxyz'), '_')
    GROUP BY 1, 2, 3""",
    _RED_LINKS,
)


def page_outdatedness_reverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reverse outdatedness: how far each page lags behind its most recently updated link target."""
    return outdatedness.find_lagging_pages(_edges(TableFolder(spark, data_dir)))


PAGE_OUTDATEDNESS_REVERSE_SQL = select(
    """SELECT source_id AS page_id, max(-gap_seconds) AS lag_seconds, count(*) AS newer_targets
    FROM wiki_edges WHERE gap_seconds < 0 GROUP BY 1""",
    WIKI_RESULT_CTES,
)


def outdatedness_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outdated page with the link target that causes its gap."""
    tables = TableFolder(spark, data_dir)
    return outdatedness.find_gap_causes(_edges(tables), tables.pages)


OUTDATEDNESS_CAUSE_SQL = select(
    """SELECT e.page_id, page_behind, cause_id, page_namespace AS cause_namespace, page_title AS cause_title,
        older_targets, targets
    FROM (
        SELECT source_id AS page_id, max(gap_seconds) AS page_behind,
            first(target_id ORDER BY target_touched, target_id) AS cause_id,
            count(*) FILTER (gap_seconds > 0) AS older_targets, count(*) AS targets
        FROM wiki_edges GROUP BY 1
    ) e JOIN wiki_page p ON p.page_id = cause_id WHERE page_behind > 0""",
    WIKI_RESULT_CTES,
)


def stale_target_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stale link targets and how much updating each would reduce the outdatedness of pages linking to it."""
    tables = TableFolder(spark, data_dir)
    return outdatedness.compute_target_update_impact(_edges(tables), tables.pages)


STALE_TARGET_WORKLIST_SQL = select(
    """SELECT page_id, page_title, count(*) AS pages_helped, count(*) FILTER (other_gap = 0) AS pages_cleared,
        CAST(sum(gap_seconds - other_gap) AS BIGINT) AS seconds_saved
    FROM (
        SELECT *, greatest(0, max(gap_seconds) OVER (
            PARTITION BY source_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        )) AS other_gap FROM wiki_edges
    ) JOIN wiki_page ON page_id = target_id WHERE gap_seconds > other_gap GROUP BY 1, 2""",
    WIKI_RESULT_CTES,
)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's member count and its rank by size."""
    return categories.rank_categories_by_size(TableFolder(spark, data_dir).memberships)


CATEGORY_COUNTS_SQL = """
    SELECT cl_to AS category, count(*) AS members, rank() OVER (ORDER BY count(*) DESC) AS size_rank
    FROM wiki_categorylinks GROUP BY 1"""


def category_rank1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most outdated pages in each category, including ties."""
    tables = TableFolder(spark, data_dir)
    top_pages = categories.get_most_outdated_with_ties(
        tables.memberships, outdatedness.find_outdated_pages(tables.pages, tables.links)
    )
    with_names = categories.with_page_names(
        top_pages, tables.pages, HotKeys(tables.memberships, ["cl_from"])
    )
    return with_names.select(*categories.RANKING_COLUMNS, "winners")


CATEGORY_RANK1_SQL = select(
    """SELECT * EXCLUDE (place), count(*) OVER (PARTITION BY category) AS winners
    FROM (FROM wiki_ranked QUALIFY dense_rank() OVER (PARTITION BY category ORDER BY page_outdatedness DESC) = 1)""",
    WIKI_RESULT_CTES,
)


def category_outdated_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most outdated pages of the largest categories. Each tied page counts toward the ten-row limit."""
    tables = TableFolder(spark, data_dir)
    outdated_pages = outdatedness.find_outdated_pages(tables.pages, tables.links)
    return categories.rank_categories(
        tables.memberships,
        outdated_pages,
        tables.pages,
        ties=categories.TieStrategy.ALL,
    )


CATEGORY_OUTDATED_TIES_SQL = select(
    """SELECT r.* EXCLUDE (place)
    FROM wiki_ranked r JOIN (SELECT cl_to, count(*) AS members FROM wiki_categorylinks GROUP BY 1) ON cl_to = category
    QUALIFY dense_rank() OVER (PARTITION BY category ORDER BY page_outdatedness DESC) = 1
    ORDER BY members DESC, category, page_id LIMIT 10""",
    WIKI_RESULT_CTES,
)


def category_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of outdated members and exact percentiles of their gaps."""
    tables = TableFolder(spark, data_dir)
    return categories.build_freshness_report(
        tables.memberships, outdatedness.find_outdated_pages(tables.pages, tables.links)
    )


CATEGORY_FRESHNESS_SQL = select(
    """SELECT category, members, outdated, outdated / members AS outdated_share,
        gaps[(outdated + 1) // 2] AS median_behind, gaps[(9 * outdated + 9) // 10] AS p90_behind,
        gaps[outdated] AS max_behind
    FROM (
        SELECT cl_to AS category, count(*) AS members, count(page_behind) AS outdated,
            list(page_behind ORDER BY page_behind NULLS LAST) AS gaps
        FROM wiki_categorylinks LEFT JOIN wiki_outdated ON page_id = cl_from GROUP BY 1
    )""",
    WIKI_RESULT_CTES,
)


def category_link_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links between pairs of categories, and how many of them point to older pages."""
    tables = TableFolder(spark, data_dir)
    return categories.count_links_between_categories(_edges(tables), tables.memberships)


CATEGORY_LINK_FLOW_SQL = select(
    """SELECT s.cl_to AS source_category, t.cl_to AS target_category, count(*) AS links,
        count(*) FILTER (gap_seconds > 0) AS stale_links, max(gap_seconds) AS max_gap
    FROM wiki_edges
    JOIN wiki_categorylinks s ON s.cl_from = source_id JOIN wiki_categorylinks t ON t.cl_from = target_id
    GROUP BY 1, 2 HAVING count(*) >= 5""",
    WIKI_RESULT_CTES,
)


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merge candidates: category pairs with at least three shared members and Jaccard similarity >= 0.5."""
    memberships = TableFolder(spark, data_dir).memberships.withColumnsRenamed(
        {"cl_to": "set", "cl_from": "item"}
    )
    pairs = find_similar_sets(memberships, Fraction(1, 2), min_shared=3)
    return pairs.toDF(
        "category_a", "category_b", "members_a", "members_b", "shared", "jaccard"
    )


CATEGORY_OVERLAP_SQL = select(
    """SELECT a.cl_to AS category_a, b.cl_to AS category_b, a.members AS members_a, b.members AS members_b,
        count(*) AS shared, shared / (members_a + members_b - shared) AS jaccard
    FROM sized a JOIN sized b ON a.cl_from = b.cl_from AND a.cl_to < b.cl_to
    GROUP BY 1, 2, 3, 4 HAVING shared >= 3 AND jaccard >= 0.5""",
    "filed AS (SELECT DISTINCT * FROM wiki_categorylinks)",
    "sized AS (SELECT *, count(*) OVER (PARTITION BY cl_to) AS members FROM filed)",
)


def _edges(tables: TableFolder) -> DataFrame:
    return outdatedness.resolve_links(tables.pages, tables.links)
