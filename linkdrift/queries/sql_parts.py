"""DuckDB CTEs and SQL fragments shared by several queries."""


def select(body: str, *ctes: str) -> str:
    """Build a SQL statement from `body` and its CTEs, which must be given in dependency order."""
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + body


def parse_timestamp_sql(column: str) -> str:
    """Build a SQL expression that parses a MediaWiki timestamp, yielding null if it is invalid."""
    text = f"CAST({column} AS VARCHAR)"
    parsed = f"try_strptime({text}, '%Y%m%d%H%M%S')"
    return f"""CASE WHEN {text} BETWEEN '19700101000001' AND '20380119031407'
        AND strftime({parsed}, '%Y%m%d%H%M%S') = {text} THEN {parsed} END"""


def clean_title_sql(title: str) -> str:
    """Build a SQL expression that truncates a title to 255 bytes on a character boundary. Null becomes ''."""
    max_chars = (
        f"list_max(list_filter(range(256), lambda n: strlen(left({title}, n)) <= 255))"
    )
    return f"coalesce(CASE WHEN strlen({title}) > 255 THEN left({title}, {max_chars}) ELSE {title} END, '')"


def build_result_ctes(prefix: str) -> str:
    """Build CTEs for edges, outdated pages, ranked members and rankings from `<prefix>_page` and its link tables."""
    return f"""
    {prefix}_edges AS (
        SELECT s.page_id AS source_id, t.page_id AS target_id, s.page_touched AS source_touched,
            t.page_touched AS target_touched, date_sub('second', t.page_touched, s.page_touched) AS gap_seconds
        FROM {prefix}_pagelinks l
        JOIN {prefix}_page s ON s.page_id = l.pl_from
        JOIN {prefix}_page t ON t.page_namespace = l.pl_namespace AND t.page_title = l.pl_title
    ),
    {prefix}_outdated AS (
        SELECT source_id AS page_id, max(gap_seconds) AS page_behind
        FROM {prefix}_edges GROUP BY 1 HAVING page_behind > 0
    ),
    {prefix}_ranked AS (
        SELECT cl_to AS category, page_id, page_namespace, page_title, page_behind AS page_outdatedness,
            row_number() OVER (PARTITION BY cl_to ORDER BY page_behind DESC, page_id) AS place
        FROM {prefix}_outdated JOIN {prefix}_page USING (page_id) JOIN {prefix}_categorylinks ON cl_from = page_id
    ),
    {prefix}_rankings AS (
        SELECT r.* EXCLUDE (place)
        FROM {prefix}_ranked r
        JOIN (SELECT cl_to, count(*) AS members FROM {prefix}_categorylinks GROUP BY 1) ON cl_to = category
        WHERE place = 1 ORDER BY members DESC, category LIMIT 10
    )"""


def build_cleaning_ctes(staged: str) -> str:
    """Build the `<staged>_clean_*` CTEs, which clean `<staged>_page` and its link tables per dump date."""
    return f"""
    {staged}_clean_page AS (
        SELECT page_id, page_namespace, page_title, touched AS page_touched, dump_date
        FROM (
            SELECT page_id, page_namespace, page_title, {parse_timestamp_sql("page_touched")} AS touched, dump_date
            FROM {staged}_page
            WHERE page_id IS NOT NULL AND page_namespace IS NOT NULL AND strlen(page_title) <= 255
                AND touched IS NOT NULL
            QUALIFY row_number() OVER (
                PARTITION BY dump_date, page_id ORDER BY touched DESC, page_namespace, page_title
            ) = 1
        )
        QUALIFY row_number() OVER (
            PARTITION BY dump_date, page_namespace, page_title ORDER BY touched DESC, page_id
        ) = 1
    ),
    {staged}_clean_pagelinks AS (
        SELECT coalesce(pl_from, 0) AS pl_from, coalesce(pl_namespace, 0) AS pl_namespace,
            {clean_title_sql("pl_title")} AS pl_title, dump_date
        FROM {staged}_pagelinks
    ),
    {staged}_clean_categorylinks AS (
        SELECT coalesce(cl_from, 0) AS cl_from, {clean_title_sql("cl_to")} AS cl_to, dump_date
        FROM {staged}_categorylinks
    )"""


def merged(target: str, current: str, staged: str) -> str:
    """Build CTEs for `<target>_page` and its link tables by merging the cleaned `staged` snapshot into `current`."""
    return f"""
    {target}_absent AS (FROM {current}_page ANTI JOIN {staged}_clean_page USING (page_id)),
    {target}_page AS (
        SELECT coalesce(c.page_id, a.page_id, k.page_id) AS page_id, k.page_namespace, k.page_title, k.page_touched
        FROM {staged}_clean_page k
        LEFT JOIN {current}_page c ON c.page_id = k.page_id
        LEFT JOIN {target}_absent a ON a.page_namespace = k.page_namespace AND a.page_title = k.page_title
        UNION ALL
        FROM {target}_absent ANTI JOIN {staged}_clean_page USING (page_namespace, page_title)
    ),
    {target}_pagelinks AS (
        FROM (FROM {current}_pagelinks UNION SELECT pl_from, pl_namespace, pl_title FROM {staged}_clean_pagelinks)
        WHERE pl_from IN (SELECT page_id FROM {target}_page)
    ),
    {target}_categorylinks AS (
        FROM (FROM {current}_categorylinks UNION SELECT cl_from, cl_to FROM {staged}_clean_categorylinks)
        WHERE cl_from IN (SELECT page_id FROM {target}_page)
    )"""


WIKI_RESULT_CTES = build_result_ctes("wiki")

LATEST_SNAPSHOT_CTES = f"""
    newest_page AS (FROM stg_page WHERE dump_date = (SELECT max(dump_date) FROM stg_page)),
    newest_pagelinks AS (FROM stg_pagelinks WHERE dump_date = (SELECT max(dump_date) FROM stg_pagelinks)),
    newest_categorylinks AS (FROM stg_categorylinks WHERE dump_date = (SELECT max(dump_date) FROM stg_categorylinks)),
    {build_cleaning_ctes("newest")}"""

MERGED_TABLE_CTES = f"{LATEST_SNAPSHOT_CTES}, {merged('merged', 'wiki', 'newest')}"

SUBCATEGORIES_CTE = """
    subcategories AS (
        SELECT cl_to AS parent, page_title AS child
        FROM wiki_categorylinks JOIN wiki_page ON page_id = cl_from AND page_namespace = 14
    )"""
