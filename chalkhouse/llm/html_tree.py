"""A lenient HTML tree parser built on the standard library's HTML tokenizer."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td
    tfoot th thead tr ul""".split()
)

# Maps a start tag to the open tags it implicitly closes and the scope tags that bound the search for them.
IMPLIED_END_TAGS = {
    "a": (("a",), ("td", "th")),
    "li": (("li",), ("menu", "ol", "ul")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "option": (("option",), ("select",)),
}

# These tags are ignored wherever they open or close, so their content attaches to the root.
DOCUMENT_STRUCTURE_TAGS = frozenset(("html", "head", "body"))

TEXT = "#text"

# Python rejects integer strings with thousands of digits. Eight digits already exceed the maximum code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Node:
    """An element or text node. Its subtree is ``nodes[index:end]`` in the page's node list."""

    tag: str
    index: int
    parent: Node | None
    attributes: dict[str, str | None] = field(default_factory=dict)
    text: str = ""
    end: int = 0


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body", 0, None)]
        self._open = [self.nodes[0]]
        # Track the depths at which each tag is open to avoid scanning the whole stack.
        self._depths: dict[str, list[int]] = defaultdict(list)

    def _depth_of(self, *tags: str) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths[tag])), default=0
        )

    def _end_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            self._depths[self._open.pop().tag].pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in DOCUMENT_STRUCTURE_TAGS:
            return
        if tag in BLOCK_TAGS:
            self._end_from(self._depth_of("p"))
        if tag in IMPLIED_END_TAGS:
            tags_to_close, scope_tags = IMPLIED_END_TAGS[tag]
            if (depth := self._depth_of(*tags_to_close)) and depth > self._depth_of(
                *scope_tags
            ):
                self._end_from(depth)
        self.nodes.append(Node(tag, len(self.nodes), self._open[-1], dict(attrs)))
        if tag not in VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(self.nodes[-1])

    def handle_endtag(self, tag: str) -> None:
        self._end_from(
            self._depth_of(*HEADING_TAGS)
            if tag in HEADING_TAGS
            else self._depth_of(tag)
        )

    def handle_data(self, data: str) -> None:
        self.nodes.append(Node(TEXT, len(self.nodes), self._open[-1], text=data))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. Some Python versions would otherwise raise an error."""
        return self.parse_bogus_comment(i, report)


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, root first. Parsing is iterative, so nesting depth is unlimited."""
    builder = _TreeBuilder()
    builder.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    builder.close()
    for node in reversed(builder.nodes):
        node.end = node.end or node.index + 1
        if node.parent and not node.parent.end:
            node.parent.end = node.end
    return builder.nodes
