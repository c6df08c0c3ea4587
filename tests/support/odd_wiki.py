"""Generator for a small wiki dataset of edge cases. All data, including the corrupted text, is synthetic."""

import random
from datetime import date, datetime, timedelta

from linkdrift.schema import STAGING_TABLES
from tests.support.dumps import dump_lines
from tests.support.plain import format_timestamp

SNAPSHOT_DATES = [date(2024, 2, 1), date(2024, 3, 1), date(2024, 4, 1)]
HUB = (0, "Hub")
TITLES = [
    *(
        "Hub",
        "hub",
        "Hub ",
        "",
        "NULL",
        "It's",
        "a,b);(",
        "back\\slash",
        "100%",
        "Café",
        "Café",
        "霧の島々",
    ),
    *(
        "\U0001f600",
        "～",
        "History_of_1999",
        "List_of_x/y",
        "Bank_(river)",
        "Bank_(a)\n",
        "0:Hub",
        "é" * 127,
    ),
]
CATEGORIES = [
    "All_topics",
    "Living_villagers",
    *(f"Topic_{number}" for number in range(14)),
]
LONG_TITLES = ["é" * 127 + "éa", "é" * 127 + "éb", "x" * 256, "x" * 253 + "\U0001f600"]
INVALID_TIMESTAMPS = [
    None,
    b"",
    b"00000000000000",
    b"20230230120000",
    b"2023010112000 ",
    b"20380119031408",
    b"\xff" * 14,
]

# Covers ties, sub-second differences, and both DST transitions in the session time zone.
EDGE_CASE_TIMESTAMPS = [
    *[datetime(2023, 6, 1)] * 3,
    datetime(2023, 6, 1, 0, 0, 0, 900_000),
    datetime(2023, 6, 1, 0, 0, 1, 100_000),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 12, 31, 23, 59, 59, 1),
    datetime(1970, 1, 1, 0, 0, 1),
]

MALFORMED_LINES = [
    b"INSERT INTO `pagelinks` VALUES (1,0,'cut",
    b"INSERT INTO `pagelinks` VALUES (1,0,'spaced',0), (2,0,'spaced',0);",
    b"INSERT INTO `pagelinks` VALUES (1,0,'few'),(1,0,'many',0,0),(1.5,0,'x',0),(1,0,'\xff',0),(3,0,'It''s',0);",
    b"-- INSERT INTO `pagelinks` VALUES (1,0,'commented',0);",
    b"INSERT INTO `categorylinks` (`a`, `b`) VALUES (3,'Misfiled','','2024-01-01 00:00:00','page');",
]


def generate_edge_case_wiki(seed=1):
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    pages = _generate_pages(rng)
    links = _generate_links(rng, pages)
    memberships = _generate_category_memberships(rng, pages)
    tables = {
        "wiki_page": [(page_id, *page) for page_id, page in pages.items()],
        "wiki_pagelinks": links,
        "wiki_categorylinks": memberships,
        "lookup_requests": _generate_lookup_requests(rng),
    }
    for snapshot_date in SNAPSHOT_DATES:
        pages = _apply_monthly_edits(rng, pages, snapshot_date)
        for table, rows in _generate_dirty_snapshot(
            rng, pages, links, memberships
        ).items():
            tables.setdefault(f"stg_{table}", []).extend(
                (*row, snapshot_date) for row in rows
            )
            rng.shuffle(tables[f"stg_{table}"])
    dump_tables = _generate_dirty_snapshot(
        rng, _apply_monthly_edits(rng, pages, date(2024, 5, 1)), links, memberships
    )
    lines = [
        (table, f"{table}.sql.gz", line)
        for table, rows in dump_tables.items()
        for line in dump_lines(table, rows)
    ]
    lines += [("pagelinks", "damaged.sql.gz", line) for line in MALFORMED_LINES]
    tables["dump_lines"] = [(line_id, *line) for line_id, line in enumerate(lines)]
    return tables


def get_staged_snapshot(tables, snapshot_date):
    """Return the staged rows of one snapshot, keyed by base table name."""
    return {
        name: [row[:-1] for row in tables[f"stg_{name}"] if row[-1] == snapshot_date]
        for name in STAGING_TABLES
    }


def _generate_pages(rng):
    names = [(0, title) for title in TITLES] + [
        (1, "Hub"),
        (-1, "Hub"),
        (4, "About"),
        (4, "Help"),
        (14, "Unused"),
    ]
    names += [(14, category) for category in CATEGORIES[:-2]] + [
        (0, f"Page_{number}") for number in range(90)
    ]
    ids = [0, -7, 2**40, *range(1, len(names) - 2)]
    regular_timestamps = [
        datetime(2024, 1, 1) - timedelta(seconds=int(10 ** rng.uniform(5, 8.5)))
        for _ in range(40)
    ]
    return {
        page_id: (*name, rng.choice(EDGE_CASE_TIMESTAMPS + regular_timestamps))
        for page_id, name in zip(ids, names)
    }


def _generate_links(rng, pages):
    """A hub, a list page, clones, a chain, an island, red links, self-links and a source that is no page."""
    names = {page_id: page[:2] for page_id, page in pages.items()}
    ids = list(pages)
    core_ids = ids[:-17]
    similar_ids = ids[-17:-11]
    chain_ids = ids[-11:-5]
    disconnected_ids = ids[-5:-2]
    missing_targets = [
        (0, "HUB"),
        (0, "_page 1_"),
        (0, "Nowhere"),
        (-1, "Search"),
        (0, "CAFÉ"),
    ]
    links = {(source, *HUB) for source in core_ids} | {
        (core_ids[30], *names[target]) for target in core_ids
    }
    links |= {
        (
            rng.choice(core_ids),
            *rng.choice([names[target] for target in core_ids] + missing_targets * 3),
        )
        for _ in range(160)
    }
    links |= {
        (source, *names[target])
        for source in similar_ids
        for target in core_ids[40 : 46 + source % 3]
    }
    links |= {
        (source, *names[target])
        for source, target in zip([core_ids[22], *chain_ids], chain_ids)
    }
    links |= {
        (source, *names[target])
        for source in disconnected_ids
        for target in disconnected_ids
    }
    return sorted(links | {(9999, *HUB), (9999, *names[ids[-1]]), (9999, 0, "Nowhere")})


def _generate_category_memberships(rng, pages):
    """Generate a hot-key category, near-duplicate categories, and a hierarchy with cycles and multiple parents."""
    category_page_ids = {
        title: page_id
        for page_id, (namespace, title, _) in pages.items()
        if namespace == 14
    }
    article_ids = [page_id for page_id, page in pages.items() if page[0] != 14]
    memberships = {(page_id, "Living_villagers") for page_id in article_ids[5:-5]} | {
        (9999, "Ghosts"),
        (9999, "Topic_0"),
    }
    memberships |= {
        (rng.choice(article_ids), rng.choice([*CATEGORIES, "", "topic_0"]))
        for _ in range(130)
    }
    memberships |= {
        (page_id, f"Twin_{index}")
        for index in range(4)
        for page_id in article_ids[50 : 55 + index // 2]
    }
    parents = {
        0: [4],
        1: [0],
        2: [0],
        3: [2],
        4: [3],
        5: [2, 3],
        6: [6],
        7: [5, 8],
        8: [7],
        9: [8],
        10: [9, 15],
    }
    memberships |= {
        (category_page_ids[CATEGORIES[child]], CATEGORIES[parent])
        for child in parents
        for parent in parents[child]
    }
    return sorted(memberships)


def _apply_monthly_edits(rng, pages, snapshot_date):
    """Return a copy of `pages` with some touched, backdated, swapped, moved, overwritten, re-created or deleted."""
    pages, edit_time = dict(pages), datetime(
        snapshot_date.year, snapshot_date.month, 1
    ) - timedelta(hours=rng.randrange(1, 600))
    (
        swap_a,
        swap_b,
        moved,
        overwriting,
        overwritten,
        recreated,
        deleted,
        backdated,
        *touched,
    ) = rng.sample(list(pages)[1:], 40)
    pages[swap_a], pages[swap_b] = pages[swap_b], pages[swap_a]
    pages[snapshot_date.month * 1000] = (*pages[moved][:2], edit_time)
    pages[moved] = (0, f"Moved_{snapshot_date}", edit_time)
    pages[overwriting] = (*pages.pop(overwritten)[:2], edit_time)
    pages[snapshot_date.month * 1000 + 1] = (*pages.pop(recreated)[:2], edit_time)
    pages[backdated] = (*pages[backdated][:2], datetime(1999, 1, 1))
    del pages[deleted]
    return pages | {
        page_id: (*pages[page_id][:2], edit_time - timedelta(seconds=page_id % 7))
        for page_id in touched
    }


def _generate_dirty_snapshot(rng, pages, links, memberships):
    """Generate a snapshot with dirty data. Duplicates of a single row make up about a third of each table."""
    ids = list(pages)
    redirects = ids[60:70]
    redirect_targets = dict(
        zip(
            redirects,
            [
                *redirects[1:4],
                ids[0],
                redirects[5],
                redirects[4],
                redirects[4],
                redirects[8],
            ],
        )
    )

    def build_page_row(page_id, namespace, title, touched):
        return (
            page_id,
            namespace,
            title,
            int(page_id in redirects),
            2.5e-05,
            touched,
            100,
            "wikitext",
            None,
        )

    page_rows = [
        build_page_row(page_id, *page[:2], format_timestamp(page[2]))
        for page_id, page in pages.items()
        if rng.random() > 0.03
    ]
    for _ in range(40):
        page_id, namespace, title = rng.choice(page_rows)[:3]
        page_rows.append(
            build_page_row(
                rng.choice([page_id, page_id, None, rng.randrange(7000, 7010)]),
                rng.choice([namespace, namespace, namespace, 1, None]),
                rng.choice([title, title, title, "Other", None, LONG_TITLES[0]]),
                rng.choice(
                    [
                        b"20230601000000",
                        b"20240115000000",
                        rng.choice(INVALID_TIMESTAMPS),
                    ]
                ),
            )
        )

    sources = [*ids, *[None, 8888] * 8]
    invalid_titles = [None, *LONG_TITLES]
    link_rows = [
        link for link in links if link[0] not in redirects and rng.random() > 0.15
    ]
    link_rows += [
        (source, *pages[target][:2]) for source, target in redirect_targets.items()
    ] + [(redirects[8], 0, "Gone")]
    link_rows += [
        (
            rng.choice(sources),
            rng.choice([1, 1, None]),
            rng.choice(invalid_titles + TITLES),
        )
        for _ in range(60)
    ]
    membership_rows = [membership for membership in memberships if rng.random() > 0.15]
    membership_rows += [
        (rng.choice(sources), rng.choice(invalid_titles + CATEGORIES))
        for _ in range(60)
    ]
    sort_keys = [
        None,
        b"",
        b"KEY",
        "É".encode(),
        b"\0\n\r\\'",
        b"\xc3",
        b"\xc0\x80",
        b"\xed\xa0\x80",
    ]
    tables = {
        "page": page_rows,
        "pagelinks": [(*link, 0) for link in link_rows],
        "categorylinks": [
            (*membership, rng.choice(sort_keys), EDGE_CASE_TIMESTAMPS[5], "page")
            for membership in membership_rows
        ],
    }
    return {
        table: rows + [rows[3]] * (len(rows) // 2) for table, rows in tables.items()
    }


def _generate_lookup_requests(rng):
    categories = [
        *["Living_villagers"] * 12,
        *CATEGORIES,
        None,
        "",
        "Ghosts",
        "living villagers",
        "x' OR '1'='1",
    ]
    delays = [timedelta(0)] * 5 + [
        timedelta(hours=1),
        timedelta(hours=1, milliseconds=1),
        timedelta(days=2),
    ]
    event_times = [
        datetime(2024, 3, 9, 12) + timedelta(minutes=20 * rng.randrange(120))
        for _ in range(200)
    ]
    requests = [
        (
            request_id,
            event_time,
            event_time + rng.choice(delays),
            rng.choice(categories),
        )
        for request_id, event_time in enumerate(event_times)
    ]
    return requests + rng.sample(requests, 30) + [requests[0]] * 100
