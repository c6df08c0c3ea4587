"""Extract the main text of web pages by wrapper induction.

The pages of a host are generated from a few templates. Their DOM trees are aligned by simple tree matching
(Yang, "Identifying syntactic differences between two programs", 1991) and merged into a wrapper. Text that is
constant within a wrapper slot is boilerplate, and the slot with the most variable text holds the article.
Menus, ads and comments also vary, so they are detected by tag or name, by link density, or as repeated records.

Each host is sharded into cohorts of bounded size, and each cohort induces a wrapper from all its pages.
Pages are therefore shuffled only once, and large hosts are spread across many tasks.
"""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract,
    xxhash64,
)

from linkdrift.llm.documents import sanitize_text
from linkdrift.llm.page_tree import FLOW_TAGS, PROSE, Block, Node, parse_page
from linkdrift.llm.shards import hash_shard_id, size_aware_join
from linkdrift.sources.scratch import Saved

# The alignment table is quadratic in the number of siblings, so longer sequences are first split at anchors.
LONG_SEQUENCE_THRESHOLD = 32

# Text is boilerplate if this fraction of pages has it in the same slot. A line surrounded by variable text
# requires more supporting pages than a standalone element, because articles quote each other.
BOILERPLATE_RATIO = 0.7
MIN_PAGES_FOR_ELEMENT = 2
MIN_PAGES_FOR_LINE = 4

# A standalone line is also boilerplate if its slot has this many pages per distinct text, e.g. a rotating notice.
PAGES_PER_TEXT_VARIANT = 4

# An element with at least this link density is treated as a menu.
MENU_LINK_DENSITY = 0.65

# Maximum length of a label, byline or caption, in characters.
LABEL_CHARS = 40

CONTENT_TAGS = ("article", "main")

# Aligned (slot index, node index) pairs in document order. Each index is a position among siblings.
Pairs = list[tuple[int, int]]


def extract_main_text(pages: DataFrame, cohort_pages: int = 100) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from each row's `html`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document
    order with a blank line. Null or empty HTML yields empty text. Pages without a parsable URL are grouped as
    one host. If a host has only one distinct page, no boilerplate text can be inferred and extraction relies
    on markup alone. Every row produces a result, even with a null or duplicate id. Pages are never truncated.
    Other columns are ignored regardless of their names, and empty input yields empty output.
    """
    host = xxhash64(
        lower(
            regexp_extract(
                sanitize_text("url"), r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)", 1
            )
        )
    )
    rows = pages.select(
        col("page_id").cast("long"),
        "url",
        sanitize_text("html").alias("html"),
        host.alias("host"),
    )
    cohort_counts = rows.groupBy("host").agg(
        ceil(F.count("*") / cohort_pages).alias("cohorts")
    )
    with_counts = size_aware_join(
        rows, Saved(cohort_counts.filter(col("cohorts") > 1)), ["host"], "left"
    )
    sharded = with_counts.withColumn(
        "cohort", hash_shard_id(coalesce("cohorts", lit(1)), "page_id", "url", "html")
    )
    return sharded.groupBy("host", "cohort").applyInArrow(
        _extract_cohort, "page_id long, url string, text string"
    )


def _extract_cohort(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("page_id", "ascending"), ("html", "ascending")])
    texts = extract_texts(rows["html"].to_pylist())
    return rows.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )


def extract_texts(htmls: list[str]) -> list[str]:
    """Induce one wrapper and use it to extract each page's text. Duplicate pages count once in slot statistics."""
    wrapper = Slot(("body", ""))
    pages = []
    unique_pages = {}
    for html in htmls:
        pages.append(page := _Page(html))
        wrapper.absorb(page.root, page.slots, {})
        if unique_pages.setdefault(page.wording(), page) is page:
            page.report()
    for page in pages:
        page.weigh()
    for page in unique_pages.values():
        for node, weight in page.weights.items():
            page.slots[node].content += weight
    return [page.main_text() for page in pages]


@dataclass(eq=False)
class Slot:
    """A wrapper node, with statistics on the page nodes aligned to it."""

    key: tuple[str, str]
    children: list["Slot"] = field(default_factory=list)
    pages: int = 0
    texts: Counter[str] = field(default_factory=Counter)
    most_blocks: int = 0
    content: float = 0.0
    record_shapes: set[tuple] = field(default_factory=set)

    def absorb(self, node: Node, slots: dict[Node, "Slot"], pairings: dict) -> None:
        """Map `node` and its descendants to wrapper slots in `slots`, creating new slots for unmatched nodes."""
        slots[node] = self
        node_to_slot = {
            node_idx: slot_idx
            for slot_idx, node_idx in self._pairing(node, pairings)[1]
        }
        merged, merge_start = [], len(self.children)
        for node_idx, child in reversed(list(enumerate(node.children))):
            if node_idx in node_to_slot:
                merged += reversed(self.children[node_to_slot[node_idx] : merge_start])
                merge_start = node_to_slot[node_idx]
            else:
                if node_idx + 1 in node_to_slot or not merged:
                    prev_slot_idx = next(
                        (
                            node_to_slot[idx]
                            for idx in reversed(range(node_idx))
                            if idx in node_to_slot
                        ),
                        -1,
                    )
                    merged += reversed(self.children[prev_slot_idx + 1 : merge_start])
                    merge_start = prev_slot_idx + 1
                merged.append(Slot(child.key))
            merged[-1].absorb(child, slots, pairings)
        self.children[merge_start:] = reversed(merged)

    def match(self, node: Node, pairings: dict) -> int:
        """Score by simple tree matching: count nodes matched top-down and in order, with a bonus for known text."""
        if self.key != node.key:
            return 0
        if not node.children:
            return 1 + (node.opening in self.texts)
        return 1 + self._pairing(node, pairings)[0]

    def wordings(self) -> Iterator[tuple[str, int]]:
        """Yield (text, page count) for each text seen in this slot and its descendants."""
        yield from self.texts.items()
        for child in self.children:
            yield from child.wordings()

    def _pairing(self, node: Node, pairings: dict) -> tuple[int, Pairs]:
        """Align this slot's children with the node's. Return the score and index pairs, memoized in `pairings`."""
        if (self, node) not in pairings:
            slots, nodes = self.children, node.children
            pairs = (
                _align_by_anchors
                if _are_long_sequences(slots, nodes)
                else _align_optimally
            )(slots, nodes, pairings)
            pairings[self, node] = (
                sum(
                    slots[slot_idx].match(nodes[node_idx], pairings)
                    for slot_idx, node_idx in pairs
                ),
                pairs,
            )
        return pairings[self, node]


def _are_long_sequences(slots: list[Slot], nodes: list[Node]) -> bool:
    return min(len(slots), len(nodes)) > LONG_SEQUENCE_THRESHOLD


def _align_optimally(slots: list[Slot], nodes: list[Node], pairings: dict) -> Pairs:
    """Align by dynamic programming. `scores[i][j]` is the best score for the first i slots and first j nodes."""
    scores = [[0] * (len(nodes) + 1)]
    for slot in slots:
        prev_row, row = scores[-1], [0]
        for node_idx, node in enumerate(nodes):
            row.append(
                max(
                    row[-1],
                    prev_row[node_idx + 1],
                    prev_row[node_idx] + slot.match(node, pairings),
                )
            )
        scores.append(row)
    pairs, i, j = [], len(slots), len(nodes)
    while i and j:
        match_score = slots[i - 1].match(nodes[j - 1], pairings)
        if match_score and scores[i][j] == scores[i - 1][j - 1] + match_score:
            pairs.append((i := i - 1, j := j - 1))
        elif scores[i][j] == scores[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return pairs[::-1]


def _align_by_anchors(slots: list[Slot], nodes: list[Node], pairings: dict) -> Pairs:
    """Align the anchors first, then the segments between them."""
    pairs = []
    for (slot_idx, node_idx), anchor in pairwise(
        [(-1, -1), *_find_anchors(slots, nodes), (len(slots), len(nodes))]
    ):
        segments = slots[slot_idx + 1 : anchor[0]], nodes[node_idx + 1 : anchor[1]]
        segment_pairs = (
            _align_by_key(*segments)
            if _are_long_sequences(*segments)
            else _align_optimally(*segments, pairings)
        )
        pairs += [
            *((slot_idx + 1 + i, node_idx + 1 + j) for i, j in segment_pairs),
            anchor,
        ]
    return pairs[:-1]


def _find_anchors(slots: list[Slot], nodes: list[Node]) -> Pairs:
    """Find pairs sharing a text or a key unique among siblings. If pairs cross, keep those with more page support."""
    slot_page_counts = defaultdict(dict)
    node_positions = defaultdict(list)
    for slot_idx, slot in enumerate(slots):
        for text, page_count in [(None, slot.pages), *slot.wordings()]:
            slot_page_counts[slot.key, text][slot_idx] = page_count
    for node_idx, node in enumerate(nodes):
        for text in {
            None,
            *(
                descendant.opening
                for descendant in node.walk()
                if descendant.tag == PROSE
            ),
        }:
            node_positions[node.key, text].append(node_idx)
    votes = Counter()
    for (key, text), positions in node_positions.items():
        page_counts = slot_page_counts.get((key, text), {})
        if text is not None or len(page_counts) == len(positions) == 1:
            top_slots = sorted(page_counts, key=page_counts.get)[-len(positions) :]
            for slot_idx, node_idx in zip(
                sorted(top_slots, reverse=True), reversed(positions)
            ):
                votes[slot_idx, node_idx] += Fraction(
                    page_counts[slot_idx], len(positions) ** 2
                )
    return _find_max_weight_chain(votes)


def _find_max_weight_chain(votes: Counter[tuple[int, int]]) -> Pairs:
    """Return the max-weight chain increasing in both indices. `chains[i]` is the best chain up to slot `ends[i]`."""
    ends, chains = [-1], [(0, None, None)]
    for slot_idx, node_idx in sorted(votes, key=lambda pair: (pair[1], -pair[0])):
        start = stop = bisect_left(ends, slot_idx)
        total = chains[start - 1][0] + votes[slot_idx, node_idx]
        while stop < len(ends) and chains[stop][0] <= total:
            stop += 1
        if slot_idx not in ends[stop : stop + 1]:
            ends[start:stop], chains[start:stop] = [slot_idx], [
                (total, (slot_idx, node_idx), chains[start - 1])
            ]
    pairs, (_, pair, predecessor) = [], chains[-1]
    while pair:
        pairs.append(pair)
        _, pair, predecessor = predecessor
    return pairs[::-1]


def _align_by_key(slots: list[Slot], nodes: list[Node]) -> Pairs:
    """Greedily match equal keys from the end, in linear time. On a mismatch, skip the key with the larger surplus."""
    surplus = Counter(slot.key for slot in slots)
    surplus.subtract(node.key for node in nodes)
    pairs, i, j = [], len(slots), len(nodes)
    while i and j:
        slot_key = slots[i - 1].key
        node_key = nodes[j - 1].key
        if slot_key == node_key:
            pairs.append((i := i - 1, j := j - 1))
        elif surplus[slot_key] >= -surplus[node_key]:
            surplus[slot_key], i = surplus[slot_key] - 1, i - 1
        else:
            surplus[node_key], j = surplus[node_key] + 1, j - 1
    return pairs[::-1]


class _Page:
    """A parsed page, its node-to-slot mapping, and the indices of its candidate content blocks."""

    def __init__(self, html: str):
        self.root, self.blocks = parse_page(html)
        self.slots: dict[Node, Slot] = {}
        self.weights: dict[Node, float] = {}
        self._parents = {
            child: node for node in self.root.walk() for child in node.children
        }
        self._size = _size(self.blocks)
        self._readable = set(self._without_furniture(self.root))
        self._constant: set[int] = set()

    def wording(self) -> int:
        return hash(tuple(self.blocks[idx].text for idx in sorted(self._readable)))

    def report(self) -> None:
        """Update the slot statistics with this page's content."""
        seen = set()
        for node, slot in self.slots.items():
            slot.most_blocks = max(slot.most_blocks, len(node.span))
            slot.record_shapes |= self._record_shapes(node)
            if node.tag == PROSE:
                seen.update((slot, block.text) for block in self._blocks_of(node))
        for slot in set(self.slots.values()):
            slot.pages += 1
        for slot, text in seen:
            slot.texts[text] += 1

    def weigh(self) -> None:
        """Flag boilerplate, exclude repeated records, and score each element by the content of its own paragraphs."""
        nodes = list(self.root.walk())
        self._constant.update(
            idx
            for node in nodes
            if node.tag == PROSE
            for idx in self._constant_blocks(node)
        )
        self._readable.difference_update(
            *(node.span for node in nodes[1:] if self._is_addition(node))
        )
        for node in reversed(nodes):
            if node.tag == PROSE:
                self.weights[node] = sum(
                    map(self._worth, self._readable.intersection(node.span))
                )
            else:
                self.weights[node] = sum(
                    self.weights.pop(child)
                    for child in node.children
                    if self._flows(child)
                )

    def main_text(self) -> str:
        candidates = [node for node, weight in self.weights.items() if weight]
        if not candidates:
            return ""

        def score_candidate(node: Node) -> tuple[float, float]:
            slot = self.slots[node]
            has_headline = any(child.tag == "h1" for child in node.children)
            return (
                slot.content
                / max(slot.pages, 1)
                * 3 ** (self._is_declared(node) + has_headline),
                self.weights[node],
            )

        article = self._whole_article(max(candidates, key=score_candidate))
        headline = self._headline_before(article)
        body = self._readable.intersection(
            range(min(headline, default=article.start), article.stop)
        )
        block_indices = sorted(body.union(headline))
        content_indices = [idx for idx in block_indices if idx not in self._constant]
        return "\n\n".join(
            self.blocks[idx].text for idx in content_indices or block_indices
        )

    def _without_furniture(self, node: Node) -> list[int]:
        if node.tag == PROSE:
            return list(node.span)
        blocks = self._blocks_of(node)
        if node is not self.root and (
            node.marks
            or (
                _has_high_link_density(blocks)
                and (len(blocks) > 1 or node.tag == "div")
            )
        ):
            if node.marks == {"header"} and self._is_declared(node):
                return [
                    idx for idx in node.span if self.blocks[idx].tag in ("h1", "h2")
                ]
            # Some sites wrap the whole page in a form, or in an element named after its sidebar.
            landmark_tags = ("h1", "main") if node.marks else ("h1", *CONTENT_TAGS)
            if not (
                2 * _size(blocks) > self._size
                and any(descendant.tag in landmark_tags for descendant in node.walk())
            ):
                return []
        return [
            idx for child in node.children for idx in self._without_furniture(child)
        ]

    def _constant_blocks(self, leaf: Node) -> list[int]:
        slot = self.slots[leaf]
        page_counts = [slot.texts[block.text] for block in self._blocks_of(leaf)]
        min_pages = (
            MIN_PAGES_FOR_ELEMENT
            if min(page_counts) >= MIN_PAGES_FOR_ELEMENT
            else MIN_PAGES_FOR_LINE
        )
        is_rotating = (
            slot.most_blocks == 1
            and PAGES_PER_TEXT_VARIANT * len(slot.texts) <= slot.pages
        )
        min_pages = (
            min_pages if is_rotating else max(min_pages, BOILERPLATE_RATIO * slot.pages)
        )
        return [idx for idx, count in zip(leaf.span, page_counts) if count >= min_pages]

    def _record_shapes(self, node: Node) -> set[tuple]:
        """Return the record signatures shared by more than one child."""
        signature_counts = Counter(filter(None, map(self._record_shape, node.children)))
        return {signature for signature, count in signature_counts.items() if count > 1}

    def _record_shape(self, node: Node) -> tuple | None:
        """Return the structural signature of a possible comment or teaser (text with a byline or link line), or None."""
        if node.tag not in ("article", "div") or len(node.span) < 2:
            return None
        first = self.blocks[node.start]
        last = self.blocks[node.stop - 1]
        has_byline = (
            len(node.children) > 1
            and len(first.text) <= LABEL_CHARS
            and first.tag not in ("h1", "h2", "h3")
        )
        features = (
            has_byline,
            _has_high_link_density([first]),
            _has_high_link_density([last]),
        )
        return (
            (node.key, features, *(child.key for child in node.children))
            if any(features)
            else None
        )

    def _is_addition(self, node: Node) -> bool:
        """Return whether a node is a repeated record, a labeled list of records, or a boilerplate label with a link."""
        blocks = self._blocks_of(node)
        slot = self.slots[node]
        if node.tag == PROSE or any(block.tag == "h1" for block in blocks):
            return False
        non_records = (
            child
            for child in node.children
            if self._record_shape(child) not in slot.record_shapes
        )
        return (
            self._record_shape(node) in self.slots[self._parents[node]].record_shapes
            or (
                bool(slot.record_shapes)
                and sum(_size(self._blocks_of(child)) for child in non_records)
                <= LABEL_CHARS
            )
            or (
                slot.most_blocks == 2
                and node.start in self._constant
                and blocks[-1].link_chars > 0
            )
        )

    def _flows(self, node: Node) -> bool:
        """Return whether a node is part of its parent's text flow rather than a separate region."""
        max_blocks = self.slots[node].most_blocks
        return (
            node.tag == PROSE
            or node.tag in FLOW_TAGS
            or (node.tag != "article" and max_blocks <= 1)
        )

    def _worth(self, block_idx: int) -> float:
        """Score a block by its non-link characters. Boilerplate keeps a small weight for pages with no variable text."""
        block = self.blocks[block_idx]
        return (len(block.text) - block.link_chars) * (
            0.001 if block_idx in self._constant else 1
        )

    def _whole_article(self, body: Node) -> Node:
        """Expand the top-scoring element to its enclosing `article`, or else to its parent if it has similar siblings."""
        ancestors = self._lineage(body)
        if article := next((node for node in ancestors if node.tag == "article"), None):
            return article
        siblings = (
            ancestors[1].children
            if len(ancestors) > 1 and (body.name or body.tag == "section")
            else []
        )
        return (
            ancestors[1]
            if [(node.tag, node.name) for node in siblings].count((body.tag, body.name))
            > 1
            else body
        )

    def _headline_before(self, article: Node) -> list[int]:
        """Find the last non-boilerplate `h1`, even in a header, or else the heading just before the article, if any."""
        content_indices = self._readable - self._constant
        for leaf in reversed(self._parents):
            if (
                leaf.tag == PROSE
                and leaf.start < article.stop
                and self.blocks[leaf.start].tag == "h1"
            ):
                if leaf.start in content_indices or (
                    leaf.start not in self._constant and len(self.slots[leaf].texts) > 1
                ):
                    return [leaf.start] * (leaf.start < article.start)
        return [
            idx
            for idx in content_indices & {article.start - 1}
            if self.blocks[idx].tag in ("h2", "h3")
        ]

    def _is_declared(self, node: Node) -> bool:
        return any(ancestor.tag in CONTENT_TAGS for ancestor in self._lineage(node))

    def _lineage(self, node: Node) -> list[Node]:
        ancestors = [node]
        while ancestors[-1] in self._parents:
            ancestors.append(self._parents[ancestors[-1]])
        return ancestors

    def _blocks_of(self, node: Node) -> list[Block]:
        return self.blocks[node.start : node.stop]


def _size(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _has_high_link_density(blocks: list[Block]) -> bool:
    return sum(block.link_chars for block in blocks) >= MENU_LINK_DENSITY * _size(
        blocks
    )
