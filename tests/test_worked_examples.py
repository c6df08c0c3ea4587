"""Test report queries against hand-computed results for a small sample wiki.

Page     last touched on day   links to                              member of
1 Mill   10                    River, Bridge, Mill, mill (red)       Places, Water
2 River  0                     Mill                                  Places, Water
3 Bridge 4                     River, Ford (red)                     Places
4 List   5                     Bridge, Ford (red)                    Places, Lists
5 Talk   10                    River                                 Water
6 Places 1                                                           All_topics
7 Water  1                                                           Places
8 Unused 400
9 Island 0
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from linkdrift.queries.catalog import QUERIES
from tests.support.tables import assert_same_rows, write_tables

D = 86_400
FEB, MAR = date(2024, 2, 1), date(2024, 3, 1)
BRIDGE = "Bridge_(é)"
LIST = "List_of_fords"
TALK = "Mill/1999"


def day_to_timestamp(day):
    """Convert a day offset to a timestamp, where day 0 is Monday, 2 January 2023."""
    return datetime(2023, 1, 2) + timedelta(days=day)


PAGES = [
    *(
        (1, 0, "Mill", 10),
        (2, 0, "River", 0),
        (3, 0, BRIDGE, 4),
        (4, 0, LIST, 5),
        (5, 1, TALK, 10),
    ),
    *(
        (6, 14, "Places", 1),
        (7, 14, "Water", 1),
        (8, 14, "Unused", 400),
        (9, 0, "Island", 0),
    ),
]
LINKS = [
    *((1, "River"), (1, BRIDGE), (1, "Mill"), (1, "mill"), (2, "Mill")),
    *((3, "River"), (3, "Ford"), (4, BRIDGE), (4, "Ford"), (5, "River")),
]
CATEGORY_MEMBERS = {
    "Places": [1, 2, 3, 4, 7],
    "Water": [1, 2, 5],
    "Lists": [4],
    "All_topics": [6],
}

# By March, River has moved to Stream and left a redirect, Mill's timestamp has regressed, and the list page is deleted.
SNAPSHOTS = {
    FEB: (
        PAGES[:4],
        [(1, "River"), (1, BRIDGE), (3, "River"), (4, BRIDGE)],
        [(1, "Places"), (2, "Water")],
    ),
    MAR: (
        [
            (1, 0, "Mill", 8),
            (2, 0, "Stream", 0),
            (3, 0, BRIDGE, 4),
            (10, 0, "River", 20),
        ],
        [(1, BRIDGE), (3, "River"), (10, "Stream"), (10, "Stream"), (None, "Mill")],
        [(1, "Places"), (3, "Places"), (3, "Places")],
    ),
}

WIKI_TABLES = {
    "wiki_page": [(*page[:3], day_to_timestamp(page[3])) for page in PAGES],
    "wiki_pagelinks": [(source, 0, title) for source, title in LINKS],
    "wiki_categorylinks": [
        (page, category)
        for category, pages in CATEGORY_MEMBERS.items()
        for page in pages
    ],
    "stg_page": [
        (
            *page[:3],
            int(page[0] == 10),
            0.5,
            f"{day_to_timestamp(page[3]):%Y%m%d%H%M%S}".encode(),
            1,
            "wikitext",
            None,
            snapshot_date,
        )
        for snapshot_date, (pages, _, _) in SNAPSHOTS.items()
        for page in pages
    ],
    "stg_pagelinks": [
        (link[0], 0, link[1], 0, snapshot_date)
        for snapshot_date, (_, links, _) in SNAPSHOTS.items()
        for link in links
    ],
    "stg_categorylinks": [
        (*row, b"", day_to_timestamp(0), "page", snapshot_date)
        for snapshot_date, (_, _, rows) in SNAPSHOTS.items()
        for row in rows
    ],
}

EXPECTED_RESULTS = {
    "adhoc_title_profile": [
        (1, "article", "Mill", "Mill", None, 4, 4),
        (2, "article", "River", "River", None, 5, 5),
        (3, "article", "Bridge (é)", BRIDGE, "é", 10, 11),
        (4, "article", "List of fords", LIST, None, 13, 13),
        (5, "talk", TALK, "Mill", None, 9, 9),
        (6, "category", "Places", "Places", None, 6, 6),
        (7, "category", "Water", "Water", None, 5, 5),
        (8, "category", "Unused", "Unused", None, 6, 6),
        (9, "article", "Island", "Island", None, 6, 6),
    ],
    "adhoc_title_search": [(4, 0, LIST, day_to_timestamp(5))],
    "adhoc_page_degrees": [
        *(
            (1, 4, 1, 2, 2),
            (2, 1, 0, 3, 2),
            (3, 2, 1, 2, 1),
            (4, 2, 1, 0, 2),
            (5, 1, 0, 0, 1),
        ),
        *((6, 0, 0, 0, 1), (7, 0, 0, 0, 1), (8, 0, 0, 0, 0), (9, 0, 0, 0, 0)),
    ],
    "adhoc_maintenance_lists": [
        (4, "lonely", LIST),
        *(
            (9, problem, "Island")
            for problem in ("lonely", "dead_end", "uncategorized")
        ),
    ],
    "adhoc_namespace_matrix": [(0, 0, 9, 4, 5, 2), (1, 0, 1, 1, 1, 0)],
    "adhoc_page_categories": [
        *(
            (1, "Places|Water", 2),
            (2, "Places|Water", 2),
            (3, "Places", 1),
            (4, "Lists|Places", 2),
        ),
        *((5, "Water", 1), (6, "All_topics", 1), (7, "Places", 1)),
    ],
    "adhoc_freshness_rollup": [
        (0, None, None, 9, 4, 6.25 * D, 15.1875**0.5 * D),
        *(
            (1, 0, None, 5, 3, 5.0 * D, 14**0.5 * D),
            (2, 0, 2023, 5, 3, 5.0 * D, 14**0.5 * D),
        ),
        *((1, 1, None, 1, 1, 10.0 * D, 0.0), (2, 1, 2023, 1, 1, 10.0 * D, 0.0)),
        *(
            (1, 14, None, 3, 0, None, None),
            (2, 14, 2023, 2, 0, None, None),
            (2, 14, 2024, 1, 0, None, None),
        ),
    ],
    "adhoc_category_leaders": [
        *(
            ("Places", 1, 1, 10 * D, 6 * D),
            ("Places", 2, 3, 4 * D, 3 * D),
            ("Places", 3, 4, D, None),
        ),
        *(
            ("Water", 1, 1, 10 * D, 0),
            ("Water", 2, 5, 10 * D, None),
            ("Lists", 1, 4, D, None),
        ),
    ],
    "adhoc_touch_calendar": [
        (date(2023, 1, 2), date(2023, 1, 2), 2, 2, 2, None),
        (date(2023, 1, 3), date(2023, 1, 2), 2, 4, 4, 1),
        (date(2023, 1, 6), date(2023, 1, 2), 1, 5, 5, 3),
        (date(2023, 1, 7), date(2023, 1, 2), 1, 6, 6, 1),
        (date(2023, 1, 12), date(2023, 1, 9), 2, 4, 8, 5),
        (date(2024, 2, 6), date(2024, 2, 5), 1, 1, 9, 390),
    ],
    "adhoc_category_status": [
        *(("Places", "in_use"), ("Water", "in_use"), ("Unused", "unused")),
        *(("Lists", "wanted"), ("All_topics", "wanted")),
    ],
    "adhoc_subcategories": [("All_topics", 0, 1), ("Places", 1, 5), ("Water", 2, 3)],
    "adhoc_overdue_thresholds": [
        *(
            (0, 1, 3, 0.6),
            (0, 7, 1, 0.2),
            (1, 1, 1, 1.0),
            (1, 7, 1, 1.0),
            (14, 1, 0, 0.0),
            (14, 7, 0, 0.0),
        ),
        *(
            (namespace, threshold_days, 0, 0.0)
            for namespace in (0, 1, 14)
            for threshold_days in (30, 365, 1825)
        ),
    ],
    "adhoc_link_json": [
        (1, '{"id":1,"namespace":0,"targets":[1,2,3]}', 1),
        (2, '{"id":2,"namespace":0,"targets":[1]}', 1),
        (3, '{"id":3,"namespace":0,"targets":[2]}', 2),
        (4, '{"id":4,"namespace":0,"targets":[3]}', 3),
        (5, '{"id":5,"namespace":1,"targets":[2]}', 2),
    ],
    "resolve_links": [
        *(
            (1, 2, day_to_timestamp(10), day_to_timestamp(0), 10 * D),
            (1, 3, day_to_timestamp(10), day_to_timestamp(4), 6 * D),
            (1, 1, day_to_timestamp(10), day_to_timestamp(10), 0),
        ),
        *(
            (2, 1, day_to_timestamp(0), day_to_timestamp(10), -10 * D),
            (3, 2, day_to_timestamp(4), day_to_timestamp(0), 4 * D),
        ),
        *(
            (4, 3, day_to_timestamp(5), day_to_timestamp(4), D),
            (5, 2, day_to_timestamp(10), day_to_timestamp(0), 10 * D),
        ),
    ],
    "red_links": [(1, 0, "mill", 1), (3, 0, "Ford", 2), (4, 0, "Ford", 2)],
    "red_link_repairs": [(0, "mill", 1, 1, 1, "Mill")],
    "page_outdatedness_reverse": [(2, 10 * D, 1)],
    "outdatedness_cause": [
        *((1, 10 * D, 2, 0, "River", 2, 3), (3, 4 * D, 2, 0, "River", 1, 1)),
        *((4, D, 3, 0, BRIDGE, 1, 1), (5, 10 * D, 2, 0, "River", 1, 1)),
    ],
    "stale_target_worklist": [(2, "River", 3, 2, 18 * D), (3, BRIDGE, 1, 1, D)],
    "category_counts": [
        ("Places", 5, 1),
        ("Water", 3, 2),
        ("Lists", 1, 3),
        ("All_topics", 1, 3),
    ],
    "category_rank1": [
        *(("Places", 1, 0, "Mill", 10 * D, 1), ("Lists", 4, 0, LIST, D, 1)),
        *(("Water", 1, 0, "Mill", 10 * D, 2), ("Water", 5, 1, TALK, 10 * D, 2)),
    ],
    "category_outdated_ties": [
        *(("Places", 1, 0, "Mill", 10 * D), ("Lists", 4, 0, LIST, D)),
        *(("Water", 1, 0, "Mill", 10 * D), ("Water", 5, 1, TALK, 10 * D)),
    ],
    "category_freshness": [
        *(
            ("Places", 5, 3, 0.6, 4 * D, 10 * D, 10 * D),
            ("Water", 3, 2, 2 / 3, 10 * D, 10 * D, 10 * D),
        ),
        *(("Lists", 1, 1, 1.0, D, D, D), ("All_topics", 1, 0, 0.0, None, None, None)),
    ],
    "category_link_flow": [
        ("Places", "Places", 6, 4, 10 * D),
        ("Water", "Places", 5, 3, 10 * D),
    ],
    "category_tree_outdated": [
        *(("All_topics", 3, 7, 1, 10 * D), ("Places", 2, 6, 1, 10 * D)),
        *(("Water", 1, 3, 1, 10 * D), ("Lists", 1, 1, 4, D)),
    ],
    "snapshot_page_changes": [
        *(
            (MAR, 1, "touched", 0, "Mill", 0, "Mill"),
            (MAR, 2, "moved", 0, "River", 0, "Stream"),
        ),
        *(
            (MAR, 4, "deleted", 0, LIST, None, None),
            (MAR, 10, "created", None, None, 0, "River"),
        ),
    ],
    "page_name_history": [
        *(
            (1, FEB, None, 0, "Mill", day_to_timestamp(10)),
            (2, FEB, MAR, 0, "River", day_to_timestamp(0)),
            (2, MAR, None, 0, "Stream", day_to_timestamp(0)),
        ),
        *(
            (3, FEB, None, 0, BRIDGE, day_to_timestamp(4)),
            (4, FEB, MAR, 0, LIST, day_to_timestamp(5)),
            (10, MAR, None, 0, "River", day_to_timestamp(20)),
        ),
    ],
    "stamp_regressions": [(MAR, 1, day_to_timestamp(8), day_to_timestamp(10), 2 * D)],
    "link_churn": [(MAR, 1, 0, 1, 1), (MAR, 4, 0, 1, 0), (MAR, 10, 1, 0, 0)],
    "membership_churn": [(MAR, "Places", 1, 0, 1), (MAR, "Water", 0, 1, 0)],
    "dead_link_impact": [(1, 10 * D, 6 * D, 3), (4, D, 0, 2), (5, 10 * D, 0, 1)],
    "outdatedness_changes": [
        *((1, "update", 10 * D, 4 * D), (10, "insert", None, 20 * D)),
        *((3, "delete", 4 * D, None), (5, "delete", 10 * D, None)),
    ],
    "outdatedness_trend": [
        (FEB, 0, 4, 3, 5.0 * D, 10 * D),
        (MAR, 0, 4, 2, 12.0 * D, 20 * D),
    ],
    "moved_page_links": [
        (source, 0, "River", 2, 0, "Stream", 10) for source in (1, 3, 5)
    ],
    "redirect_outdatedness": [(3, 0, 4 * D)],
    "snapshot_health": [
        *((FEB, "page", 4, 0, 0, 0, None), (FEB, "pagelinks", 4, 0, 0, 0, None)),
        *((MAR, "page", 4, 0, 0, 0, 0.0), (MAR, "pagelinks", 5, 1, 0, 0, 0.25)),
        *(
            (FEB, "categorylinks", 2, 0, 0, 0, None),
            (MAR, "categorylinks", 3, 0, 0, 0, 0.5),
        ),
    ],
    "select_service_forms": [
        *(("intersect", f"0\t{title}") for title in ("Mill", "River", BRIDGE)),
        *(
            ("except", "0\tmill"),
            ("except", "0\tFord"),
            ("distinct_pairs", "5"),
            ("charset", "3\tBridge_(Ã©)"),
        ),
        *(
            ("right_join", text)
            for text in ("1\t864000", "3\t345600", "4\t86400", "5\t864000")
        ),
        *(("right_join", f"{page}\tNULL") for page in (2, 6, 7, 8, 9)),
        *(("inequality_join", text) for text in ("Places\t2", "Water\t2", "Lists\t4")),
    ],
}

# Every page links to page 0, so page n (n > 0) has an outdatedness of n days and one second.
CHAIN_WIKI_TABLES = {
    "wiki_page": [
        (n, 0, f"P{n}", day_to_timestamp(n) + timedelta(seconds=min(n, 1)))
        for n in range(53)
    ],
    "wiki_pagelinks": [(n, 0, "P0") for n in range(53)],
    "wiki_categorylinks": [
        *((n, "A") for n in (0, 1, 2, 3, 50)),
        *((n, "B") for n in (1, 2, 3, 4)),
        (5, "C"),
    ],
}

EXPECTED_CHAIN_RESULTS = {
    "adhoc_outdated_paging": [
        (51, 2, 0, "P2", 2 * D + 1, 2, 1),
        (52, 1, 0, "P1", D + 1, 1, 1),
    ],
    "adhoc_category_outliers": [("A", 50, 50 * D + 1, 14.0 * D + 1)],
    "category_overlap": [("A", "B", 5, 4, 3, 0.5)],
}


@pytest.fixture(scope="module")
def worked_results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently and yield their futures, keyed by query name."""
    wiki, chain_wiki = (
        write_tables(tmp_path_factory.mktemp("worked"), tables)
        for tables in (WIKI_TABLES, CHAIN_WIKI_TABLES)
    )
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:

        def run_query(name):
            return QUERIES[name](
                spark, wiki if name in EXPECTED_RESULTS else chain_wiki
            ).collect()

        yield {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", EXPECTED_RESULTS | EXPECTED_CHAIN_RESULTS)
def test_query_returns_expected_rows(worked_results, name):
    assert_same_rows(
        worked_results[name].result(), (EXPECTED_RESULTS | EXPECTED_CHAIN_RESULTS)[name]
    )
