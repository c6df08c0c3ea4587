"""Pure Python reference implementation of the refresh logic, used to verify the Spark jobs."""

from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import datetime, timedelta


def format_timestamp(timestamp):
    return timestamp.strftime("%Y%m%d%H%M%S").encode()


def parse_timestamp(raw):
    if raw is None or len(raw) != 14 or not raw.isdigit():
        return None
    try:
        timestamp = datetime(
            int(raw[:4]), *(int(raw[start : start + 2]) for start in range(4, 14, 2))
        )
    except ValueError:
        return None
    return (
        timestamp
        if datetime(1970, 1, 1, 0, 0, 1) <= timestamp <= datetime(2038, 1, 19, 3, 14, 7)
        else None
    )


def clean_title(title):
    return (title or "").encode()[:255].decode(errors="ignore")


def clean_pages(staged_rows):
    parsed_rows = [
        (row[0], row[1], row[2], parse_timestamp(row[5])) for row in staged_rows
    ]
    valid_rows = [
        row for row in parsed_rows if None not in row and len(row[2].encode()) <= 255
    ]
    by_id, by_name = {}, {}
    for row in sorted(
        valid_rows, key=lambda row: (datetime.max - row[3], row[1], row[2], row[0])
    ):
        by_id.setdefault(row[0], row)
    for row in by_id.values():
        by_name.setdefault(row[1:3], row)
    return list(by_name.values())


def compute_shortest_distances(edges, start):
    """Return the shortest hop count from `start` to each reachable node, using breadth-first search."""
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency[node]:
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


@dataclass
class ProductionState:
    """In-memory model of the five published tables, each represented as a set of rows."""

    page: set = field(default_factory=set)
    pagelinks: set = field(default_factory=set)
    categorylinks: set = field(default_factory=set)

    @classmethod
    def of(cls, tables):
        return cls(
            *(
                set(tables[f"wiki_{name}"])
                for name in ("page", "pagelinks", "categorylinks")
            )
        )

    def merged(self, page, pagelinks, categorylinks):
        """Return a new state with the staged rows of one snapshot merged in."""
        incoming_pages = clean_pages(page)
        existing_ids, incoming_ids = (
            {row[0] for row in rows} for rows in (self.page, incoming_pages)
        )
        by_name = {row[1:3]: row for row in self.page if row[0] not in incoming_ids}
        for row in incoming_pages:
            is_recreated = row[0] not in existing_ids and row[1:3] in by_name
            by_name[row[1:3]] = (
                (by_name[row[1:3]][0], *row[1:]) if is_recreated else row
            )
        merged_ids = {row[0] for row in by_name.values()}
        links = self.pagelinks | {
            (row[0] or 0, row[1] or 0, clean_title(row[2])) for row in pagelinks
        }
        memberships = self.categorylinks | {
            (row[0] or 0, clean_title(row[1])) for row in categorylinks
        }
        return ProductionState(
            set(by_name.values()),
            *(
                {row for row in rows if row[0] in merged_ids}
                for rows in (links, memberships)
            ),
        )

    @property
    def pageoutdatedness(self):
        touched_by_id = {row[0]: row[3] for row in self.page}
        touched_by_name = {row[1:3]: row[3] for row in self.page}
        outdatedness = defaultdict(int)
        for source, *target in self.pagelinks:
            if source in touched_by_id and tuple(target) in touched_by_name:
                outdatedness[source] = max(
                    outdatedness[source],
                    (touched_by_id[source] - touched_by_name[tuple(target)])
                    // timedelta(seconds=1),
                )
        return {row for row in outdatedness.items() if row[1] > 0}

    @property
    def categoryoutdated(self):
        outdatedness = dict(self.pageoutdatedness)
        names = {row[0]: row[1:3] for row in self.page}
        category_sizes = Counter(category for _, category in self.categorylinks)
        most_outdated = {}
        for page_id, category in sorted(
            self.categorylinks, key=lambda row: (-outdatedness.get(row[0], 0), row[0])
        ):
            if page_id in outdatedness:
                most_outdated.setdefault(
                    category,
                    (category, page_id, *names[page_id], outdatedness[page_id]),
                )
        return set(
            sorted(
                most_outdated.values(),
                key=lambda row: (-category_sizes[row[0]], row[0]),
            )[:10]
        )
