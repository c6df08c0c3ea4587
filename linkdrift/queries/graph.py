"""Reports on the link graph and the category hierarchy as a whole."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from linkdrift.graph.category_tree import (
    cycle_groups,
    subcategory_edges,
    aggregate_category_trees,
)
from linkdrift.graph.communities import community_report, detect_communities
from linkdrift.graph.components import page_components
from linkdrift.graph.importance import pagerank
from linkdrift.graph.network import link_edges, page_nodes
from linkdrift.graph.paths import find_nearest_sources, find_oldest_reachable
from linkdrift.graph.redirects import (
    resolve_first_hop,
    resolve_redirect_chains,
    mark_redirects,
    compute_redirect_impact,
)
from linkdrift.operators.links import clean_links
from linkdrift.operators.outdatedness import find_outdated_pages
from linkdrift.queries.sql_parts import (
    LATEST_SNAPSHOT_CTES,
    SUBCATEGORIES_CTE,
    WIKI_RESULT_CTES,
    select,
)
from linkdrift.schema import PAGELINKS, PROJECT_NAMESPACE
from linkdrift.sources.tables import TableFolder

_DESCENDANTS = """
    descendants (root, category) AS (
        SELECT parent, child FROM subcategories
        UNION SELECT root, child FROM descendants JOIN subcategories ON parent = category
    )"""

_REDIRECTS = """
    forwards AS (
        SELECT r.page_id AS origin, t.page_id AS target
        FROM newest_clean_page r
        LEFT JOIN newest_pagelinks ON pl_from = r.page_id AND pl_namespace IS NOT NULL AND pl_title IS NOT NULL
        LEFT JOIN newest_clean_page t ON t.page_namespace = pl_namespace AND t.page_title = pl_title
        WHERE r.page_id IN (SELECT page_id FROM newest_page WHERE page_is_redirect = 1)
        QUALIFY row_number() OVER (PARTITION BY r.page_id ORDER BY pl_namespace, pl_title) = 1
    ),
    walks (path, reached) AS (
        SELECT [origin], target FROM forwards
        UNION ALL
        SELECT list_append(path, origin), target FROM walks JOIN forwards ON origin = reached
        WHERE NOT list_contains(path, origin)
    ),
    redirects AS (
        SELECT path[1] AS page_id,
            CASE WHEN reached IS NULL THEN 'broken' WHEN list_contains(path, reached) THEN 'loop' ELSE 'resolved' END
                AS status,
            CASE WHEN status = 'resolved' THEN reached END AS final_id,
            CASE WHEN status = 'resolved' THEN CAST(len(path) AS INT) END AS hops
        FROM walks QUALIFY row_number() OVER (PARTITION BY path[1] ORDER BY len(path) DESC) = 1
    )"""


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's PageRank `score` and its update `priority` (outdatedness weighted by score)."""
    tables = TableFolder(spark, data_dir)
    scores = pagerank(
        page_nodes(tables.pages), link_edges(tables.pages, tables.links)
    ).toDF("page_id", "score")
    joined = scores.join(
        find_outdated_pages(tables.pages, tables.links), "page_id", "left"
    )
    return joined.select(
        "page_id",
        "score",
        (col("score") * coalesce("page_behind", lit(0))).alias("priority"),
    )


PAGE_IMPORTANCE_SQL = select(
    """SELECT page_id, score, score * coalesce(page_behind, 0) AS priority
    FROM scores20 LEFT JOIN wiki_outdated USING (page_id)""",
    WIKI_RESULT_CTES,
    """scores0 AS MATERIALIZED (
        SELECT page_id, count(source_id) AS degree, count(*) OVER () AS n, 1 / n AS score
        FROM wiki_page LEFT JOIN wiki_edges ON source_id = page_id GROUP BY 1
    )""",
    *(f"""scores{step + 1} AS MATERIALIZED (
            SELECT page_id, degree, n,
                0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(degree = 0, s.score, 0)) OVER () / n) AS score
            FROM scores{step} s LEFT JOIN (
                SELECT target_id, sum(score / degree) AS inflow
                FROM wiki_edges JOIN scores{step} ON page_id = source_id GROUP BY 1
            ) ON target_id = page_id
        )""" for step in range(20)),
)


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each page to its weakly connected component in the link graph."""
    tables = TableFolder(spark, data_dir)
    return page_components(tables.pages, link_edges(tables.pages, tables.links))


LINK_COMPONENTS_SQL = select(
    """SELECT page_id, component_id, count(*) OVER island AS component_size,
        max(page_touched) OVER island AS newest_touched
    FROM smallest JOIN wiki_page USING (page_id) WINDOW island AS (PARTITION BY component_id)""",
    WIKI_RESULT_CTES,
    """arcs (tail, head) AS (
        SELECT source_id, target_id FROM wiki_edges UNION SELECT target_id, source_id FROM wiki_edges
    ),
    smallest (page_id, component_id) USING KEY (page_id) AS (
        SELECT page_id, page_id FROM wiki_page
        UNION ALL
        SELECT head, min(s.component_id)
        FROM smallest s JOIN arcs ON tail = s.page_id JOIN recurring.smallest known ON known.page_id = head
        WHERE s.component_id < known.component_id GROUP BY head
    )""",
)


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's distance in clicks from the nearest project page, or null if it is unreachable."""
    tables = TableFolder(spark, data_dir)
    source_nodes = page_nodes(
        tables.pages.filter(col("page_namespace") == PROJECT_NAMESPACE)
    )
    distances = find_nearest_sources(
        source_nodes, link_edges(tables.pages, tables.links)
    )
    return (
        page_nodes(tables.pages)
        .join(distances, "node", "left")
        .withColumnRenamed("node", "page_id")
    )


CLICK_DEPTH_SQL = select(
    "SELECT page_id, depth, start_id FROM wiki_page LEFT JOIN reached USING (page_id)",
    WIKI_RESULT_CTES,
    """reached (page_id, depth, start_id) USING KEY (page_id) AS (
        SELECT page_id, 0, page_id FROM wiki_page WHERE page_namespace = 4
        UNION ALL
        SELECT target_id, min(depth) + 1, min(start_id) FROM reached JOIN wiki_edges ON source_id = page_id
        WHERE target_id NOT IN (SELECT page_id FROM recurring.reached) GROUP BY target_id
    )""",
)


def transitive_outdatedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transitive outdatedness: the time gap to the oldest page reachable within three hops."""
    tables = TableFolder(spark, data_dir)
    return find_oldest_reachable(tables.pages, link_edges(tables.pages, tables.links))


TRANSITIVE_OUTDATEDNESS_SQL = select(
    """SELECT s.page_id, t.page_id AS oldest_id, hops, date_sub('second', t.page_touched, s.page_touched) AS deep_behind
    FROM paths JOIN wiki_page s ON s.page_id = origin JOIN wiki_page t ON t.page_id = reached WHERE deep_behind > 0
    QUALIFY row_number() OVER (PARTITION BY origin ORDER BY t.page_touched, t.page_id, hops) = 1""",
    WIKI_RESULT_CTES,
    """paths (origin, reached, hops) AS (
        SELECT source_id, target_id, 1 FROM wiki_edges
        UNION SELECT origin, target_id, hops + 1 FROM paths JOIN wiki_edges ON source_id = reached WHERE hops < 3
    )""",
)


def redirect_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect in the latest snapshot to its final target, or flag it as broken or looping."""
    tables = TableFolder(spark, data_dir)
    return resolve_redirect_chains(
        resolve_first_hop(
            mark_redirects(tables.newest("page")), tables.newest("pagelinks")
        )
    )


REDIRECT_RESOLUTION_SQL = select("FROM redirects", LATEST_SNAPSHOT_CTES, _REDIRECTS)


def redirect_outdatedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages in the latest snapshot whose outdatedness changes when redirects are resolved."""
    tables = TableFolder(spark, data_dir)
    pages = mark_redirects(tables.newest("page"))
    links = tables.newest("pagelinks")
    return compute_redirect_impact(
        pages,
        clean_links(links, PAGELINKS),
        resolve_redirect_chains(resolve_first_hop(pages, links)),
    )


REDIRECT_OUTDATEDNESS_SQL = select(
    """SELECT s.page_id, greatest(0, max(date_sub('second', t.page_touched, s.page_touched))) AS page_behind,
        greatest(0, max(date_sub('second', f.page_touched, s.page_touched))) AS followed_behind
    FROM newest_clean_pagelinks
    JOIN newest_clean_page s ON s.page_id = pl_from
    JOIN newest_clean_page t ON t.page_namespace = pl_namespace AND t.page_title = pl_title
    LEFT JOIN redirects r ON r.page_id = t.page_id
    LEFT JOIN newest_clean_page f ON f.page_id = if(r.page_id IS NULL, t.page_id, r.final_id)
    GROUP BY 1 HAVING page_behind <> followed_behind""",
    LATEST_SNAPSHOT_CTES,
    _REDIRECTS,
)


def category_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories that are direct or indirect subcategories of themselves."""
    tables = TableFolder(spark, data_dir)
    return cycle_groups(subcategory_edges(tables.pages, tables.memberships))


CATEGORY_CYCLES_SQL = select(
    """SELECT a.root AS category, min(a.category) AS cycle_name, count(*) AS cycle_size
    FROM descendants a JOIN descendants b ON b.root = a.category AND b.category = a.root GROUP BY a.root""",
    SUBCATEGORIES_CTE,
    _DESCENDANTS,
)


def category_tree_outdated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's size and most outdated page, including all descendant categories."""
    tables = TableFolder(spark, data_dir)
    return aggregate_category_trees(
        tables.pages,
        tables.memberships,
        find_outdated_pages(tables.pages, tables.links),
    )


CATEGORY_TREE_OUTDATED_SQL = select(
    """SELECT root AS category, count(DISTINCT t.category) AS tree_categories, count(DISTINCT cl_from) AS tree_members,
        first(o.page_id ORDER BY page_behind DESC NULLS LAST, o.page_id) AS page_id,
        max(page_behind) AS page_outdatedness
    FROM (FROM descendants UNION SELECT cl_to, cl_to FROM wiki_categorylinks) t
    LEFT JOIN wiki_categorylinks ON cl_to = t.category
    LEFT JOIN wiki_outdated o ON o.page_id = cl_from GROUP BY root""",
    WIKI_RESULT_CTES,
    SUBCATEGORIES_CTE,
    _DESCENDANTS,
)


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each page to a densely linked community and report that community's outdatedness."""
    tables = TableFolder(spark, data_dir)
    communities = detect_communities(
        page_nodes(tables.pages), link_edges(tables.pages, tables.links)
    )
    return community_report(
        communities, find_outdated_pages(tables.pages, tables.links)
    )
