"""Parsing an HTML page into a list of text blocks and a layout tree over them.

Inline markup is merged into blocks, and consecutive plain paragraphs collapse into one leaf. Pages built from
the same template therefore have nearly the same small tree, regardless of article length.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from html.parser import HTMLParser

# Elements nested deeper than this still contribute text, but get no nodes of their own.
MAX_DEPTH = 64
PROSE = "#prose"

# HTML tags grouped by their role in a page.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe label noscript object script select style svg template textarea title "
    "video".split()
)
PROSE_TAGS = frozenset(
    "address caption dd dt figcaption h2 h3 h4 h5 h6 hr legend li p pre summary".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
FLOW_TAGS = frozenset(
    "blockquote details dl figure ol table tbody tfoot thead tr ul".split()
)
LAYOUT_TAGS = frozenset("article center div fieldset h1 main section td th".split())
BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | FLOW_TAGS | LAYOUT_TAGS

# Open elements that a start tag implicitly closes when their end tag is omitted. Any block also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist "
    "comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar trending widget".split()
)

# Modifier classes such as `has-sidebar` or `ad-free` describe an element's features or topic, not its role.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(has|no|with|without|category|tag)[-_].*|.*[-_]free", re.IGNORECASE
)


@dataclass(eq=False)
class Block:
    text: str
    link_chars: int
    tag: str


@dataclass(eq=False)
class Node:
    """An element or prose leaf that spans the page's blocks from `start` to `stop` (exclusive).

    `name` is an element's first class, id or role, `marks` are its boilerplate keywords, and `opening` is the
    text of a leaf's first block.
    """

    tag: str
    start: int
    stop: int = 0
    name: str = ""
    marks: frozenset[str] = frozenset()
    opening: str = ""
    children: list["Node"] = field(default_factory=list)

    @cached_property
    def key(self) -> tuple[str, str]:
        """The key used to align nodes. Digits are stripped because they are usually page or record numbers."""
        return self.tag, re.sub(r"\d+", "", self.name)

    @property
    def span(self) -> range:
        return range(self.start, self.stop)

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in pre-order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack.extend(reversed(node.children))


def parse_page(html: str) -> tuple[Node, list[Block]]:
    """Parse HTML into its layout tree and text blocks.

    Accepts any string: unmatched end tags are ignored, and unclosed elements are closed at the end of input.
    """
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root, builder.blocks


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root, self.blocks = Node("body", 0), []
        self._nodes = [self.root]
        self._open: list[tuple[str, bool, Node | None]] = []
        self._open_tags: Counter[str] = Counter()
        self._open_blocks: list[str] = []
        self._pieces: list[str] = []
        self._link_chars = self._hiding = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if is_block := tag in BLOCK_TAGS:
            while self._open_blocks and self._open_blocks[-1] in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.handle_endtag(self._open_blocks[-1])
            self._end_block()
        if tag == "br":
            # Older pages use two consecutive line breaks to end a paragraph.
            if self._after_break:
                self._end_block()
            self.handle_data(" ")
            self._after_break = True
        if tag in VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = tag in SKIPPED_TAGS or (bool(attributes) and _is_hidden(attributes))
        node = self._new_node(tag, attributes) if is_block else None
        self._open.append((tag, is_hidden, node))
        self._open_tags[tag] += 1
        self._open_blocks += [tag] * is_block
        self._hiding += is_hidden

    def handle_endtag(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            self._close_innermost()

    def handle_data(self, data: str) -> None:
        if not self._hiding:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![...>` as a comment, as browsers do. Some versions of Python's parser raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_innermost()
        self._end_block()
        self.root.stop = len(self.blocks)

    def _new_node(self, tag: str, attributes: dict[str, str]) -> Node | None:
        names = (
            " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            ).split()
            if attributes
            else []
        )
        semantic_names = " ".join(
            name for name in names if not MODIFIER_CLASS_PATTERN.fullmatch(name)
        )
        words = {
            word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", semantic_names)
        }
        boilerplate_markers = (BOILERPLATE_KEYWORDS & words) | (
            BOILERPLATE_TAGS & {tag}
        )
        if (tag in PROSE_TAGS and not boilerplate_markers) or len(
            self._nodes
        ) > MAX_DEPTH:
            return None
        node_tag = (
            attributes["role"] if attributes.get("role") in ("article", "main") else tag
        )
        self._nodes.append(
            Node(
                node_tag,
                len(self.blocks),
                name="".join(names[:1]),
                marks=boilerplate_markers,
            )
        )
        return self._nodes[-1]

    def _close_innermost(self) -> None:
        tag, is_hidden, node = self._open.pop()
        if tag in BLOCK_TAGS:
            self._end_block()
            self._open_blocks.pop()
        self._open_tags[tag] -= 1
        self._hiding -= is_hidden
        if node:
            self._nodes.pop().stop = len(self.blocks)
            if node.span:
                self._nodes[-1].children.append(node)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            siblings = self._nodes[-1].children
            if not siblings or siblings[-1].tag != PROSE:
                siblings.append(Node(PROSE, len(self.blocks), opening=text))
            self.blocks.append(
                Block(
                    text,
                    min(self._link_chars, len(text)),
                    "".join(self._open_blocks[-1:]),
                )
            )
            siblings[-1].stop = len(self.blocks)
        self._pieces, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in style
    )
