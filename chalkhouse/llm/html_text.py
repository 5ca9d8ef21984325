"""Main text extraction from web pages by composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, penalized by its proportion of link text and link tags.
The container with the largest sum of child densities is the core of the article. The minimum density
on the path from the body to the core is used as a threshold: containers with the same structure as the
core are included if they are reachable through nodes of at least that density.

Cookie notices and user comments are as dense as articles, so elements that the markup identifies as
boilerplate are treated as empty, and a container that holds the page title is preferred over a larger
one elsewhere.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from chalkhouse.llm.batches import text_col, with_computed_columns
from chalkhouse.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, TEXT, Node, parse

# Elements whose text is never rendered as prose.
HIDDEN_TAGS = frozenset(
    """audio button canvas datalist iframe map noembed noframes noscript object script select style svg template
    textarea title video""".split()
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Tags, ARIA roles and attribute keywords that identify boilerplate.
NAME_ATTRIBUTES = ("class", "id", "itemprop")
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle adslot advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies copyright disclaimer disqus foot footer gdpr login masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo recommended related replies reply respond
    share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget""".split()
)

# Full headings and labels that introduce boilerplate, in English, German, French and Spanish.
BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"[\W\d]*(?:advertisement|(?:reader )?comments?|leave a (?:comment|reply)|related (?:articles|posts)"
    r"|anzeige|kommentare|publicité|commentaires|publicidad|comentarios)[\W\d]*",
    re.IGNORECASE,
)
MAX_CAPTION_NODES = 8

# Keywords that mark a header as part of the article, and modifier classes that don't identify an element.
ARTICLE_WORDS = frozenset("article content entry post story".split())
MODIFIER_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|with)[-_]\S*|comments[-_](?:closed|open)(?!\S))"
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

CODE_TAGS = frozenset(("code", "pre"))
ARTICLE_TAGS = frozenset(("article", "main"))
SECTION_TAGS = frozenset(("div", "section"))
CONTAINER_TAGS = ARTICLE_TAGS | SECTION_TAGS | frozenset("body center form td".split())
PROSE_TAGS = HEADING_TAGS | frozenset("blockquote dl ol p pre ul".split())

# Other containers must reach this fraction of the largest density sum, which filters out isolated lines.
MIN_RATIO_TO_LARGEST = 0.2
MIN_TITLES_PER_BODY = 5
MAX_LINK_DENSITY = 0.5


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, weighted by a log factor that approaches 0 as links dominate the node."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    link_chars = max(link_chars, 1)
    link_tags = max(link_tags, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * link_chars
        + page_link_ratio * chars
        + math.e
    )
    return chars / tags * math.log(chars / link_chars * tags / link_tags, base)


def _is_hidden(node: Node) -> bool:
    attrs = node.attributes
    hidden = attrs and (
        "hidden" in attrs or HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    )
    return node.tag in HIDDEN_TAGS or bool(hidden)


def _extract_name_words(node: Node) -> set[str]:
    if not node.attributes:
        return set()
    names = " ".join(node.attributes.get(key) or "" for key in NAME_ATTRIBUTES)
    return {
        word.lower()
        for word in NAME_WORD_PATTERN.findall(MODIFIER_NAME_PATTERN.sub("", names))
    }


class _PageMetrics:
    """Per-node metrics for a page, stored in lists by node index."""

    def __init__(self, html: str) -> None:
        self.nodes = parse(html)
        self.root = self.nodes[0]
        self.dropped = [_is_hidden(node) for node in self.nodes]
        self._count()
        self._drop_furniture()
        self._count()
        self._measure_densities()

    def _walk(
        self, subtree: Node, predicate: Callable[[Node], bool] | None = None
    ) -> Iterator[Node]:
        """Traverse a subtree in document order, pruning at nodes that are dropped or fail ``predicate``."""
        index = subtree.index
        while index < subtree.end:
            node = self.nodes[index]
            if self.dropped[index] or (predicate and not predicate(node)):
                index = node.end
            else:
                yield node
                index += 1

    def _lies_in(self, tags: frozenset[str]) -> list[bool]:
        inside = [False]
        for node in self.nodes[1:]:
            inside.append(node.tag in tags or inside[node.parent.index])
        return inside

    def _count(self) -> None:
        """Count the characters, tags, link characters and link tags under each node."""
        self.chars, self.link_chars, self.tags, self.link_tags = (
            [0] * len(self.nodes) for _ in range(4)
        )
        self.has_title, self.has_main = [False] * len(self.nodes), [False] * len(
            self.nodes
        )
        for node in reversed(list(self._walk(self.root))[1:]):
            index = node.index
            parent_index = node.parent.index
            is_link = node.tag == "a" and "href" in node.attributes
            if node.tag == TEXT:
                self.chars[index] = len(node.text.strip())
            elif is_link:
                self.link_chars[index] = self.chars[index]
            self.chars[parent_index] += self.chars[index]
            self.link_chars[parent_index] += self.link_chars[index]
            self.tags[parent_index] += self.tags[index] + (node.tag != TEXT)
            self.link_tags[parent_index] += self.link_tags[index] + is_link
            self.has_title[parent_index] |= self.has_title[index] or node.tag == "h1"
            self.has_main[parent_index] |= self.has_main[index] or node.tag == "main"

    def _wraps_article(self, node: Node) -> bool:
        """Check whether a node wraps the article. Some pages sit entirely in a form or a ``sidebar-layout`` element."""
        index = node.index
        has_article_marker = node.tag == "article" or not _extract_name_words(
            node
        ).isdisjoint(ARTICLE_WORDS)
        is_likely_content = has_article_marker or 2 * self.chars[index] > self.chars[0]
        is_whole_page = node.tag == "form" and self.chars[index] == self.chars[0]
        return (
            self.has_main[index]
            or is_whole_page
            or (self.has_title[index] and is_likely_content)
        )

    def _marks_parent(self, node: Node) -> bool:
        """Check whether a node marks its parent as boilerplate, like a leading "3 comments" or a site-name link."""
        index, parent = node.index, node.parent
        if node.tag == "a" and parent.tag == "h1":
            return (
                node.attributes.get("href") == "/"
                and self.chars[index] == self.chars[parent.index]
            )
        if (
            node.tag not in HEADING_TAGS
            or parent.tag not in SECTION_TAGS
            or node.end - index > MAX_CAPTION_NODES
        ):
            return False
        if self.has_title[parent.index] or self.has_main[parent.index]:
            return False
        is_caption = BOILERPLATE_CAPTION_PATTERN.fullmatch(
            "".join(descendant.text for descendant in self._walk(node))
        )
        return bool(is_caption) and not any(
            self.chars[prev_index] for prev_index in range(index - 1, parent.index, -1)
        )

    def _drop_furniture(self) -> None:
        in_article = self._lies_in(ARTICLE_TAGS)
        in_code = self._lies_in(CODE_TAGS)
        for node in self._walk(self.root):
            if node.tag in (TEXT, "main") or in_code[node.index]:
                continue
            words = _extract_name_words(node)
            is_header = node.tag == "header" or "header" in words
            is_page_header = (
                is_header
                and not in_article[node.index]
                and words.isdisjoint(ARTICLE_WORDS)
            )
            has_boilerplate_label = BOILERPLATE_CAPTION_PATTERN.fullmatch(
                node.attributes.get("aria-label") or ""
            )
            if self._marks_parent(node):
                self.dropped[node.parent.index] = True
            elif node.attributes.get(
                "role"
            ) in BOILERPLATE_ROLES or node.tag in BOILERPLATE_TAGS - {"form"}:
                self.dropped[node.index] = True
            elif (
                node.tag == "form"
                or is_page_header
                or has_boilerplate_label
                or not words.isdisjoint(BOILERPLATE_WORDS)
            ):
                self.dropped[node.index] = not self._wraps_article(node)

    def _measure_densities(self) -> None:
        link_ratio = self.link_chars[0] / max(self.chars[0], 1)
        counts = zip(self.chars, self.tags, self.link_chars, self.link_tags)
        self.density = [
            composite_density(*node_counts, link_ratio) for node_counts in counts
        ]
        self.density_sum, self.densest_child = [0.0] * len(self.nodes), [
            (0.0, TEXT)
        ] * len(self.nodes)
        for node, density in zip(self.nodes[1:], self.density[1:]):
            self.density_sum[node.parent.index] += density
            self.densest_child[node.parent.index] = max(
                self.densest_child[node.parent.index], (density, node.tag)
            )

    def _path(self, node: Node | None) -> Iterator[Node]:
        while node:
            yield node
            node = node.parent

    def _is_link_list(self, node: Node) -> bool:
        """Check for a block, other than a paragraph or heading, whose text comes mostly from multiple links."""
        is_group = (
            node.tag in BLOCK_TAGS and node.tag != "p" and node.tag not in HEADING_TAGS
        )
        index = node.index
        return (
            is_group
            and self.link_tags[index] > 1
            and self.link_chars[index] > MAX_LINK_DENSITY * self.chars[index]
        )

    def _build(self, node: Node) -> tuple:
        return node.tag, node.attributes.get("class"), self.densest_child[node.index][1]

    def _core(self, title: Node | None) -> Node:
        """Select the container with the largest density sum, unless a separate, large enough one has the title."""
        containers = [
            node for node in self._walk(self.root) if node.tag in CONTAINER_TAGS
        ]
        core = max(reversed(containers), key=lambda node: self.density_sum[node.index])
        title_ancestors = [
            node for node in self._path(title) if node.tag in CONTAINER_TAGS
        ]
        title_branch = [
            node for node in title_ancestors if not node.index <= core.index < node.end
        ]
        if articles := [node for node in title_branch if node.tag == "article"]:
            return articles[0]
        if title_branch and core not in title_ancestors:
            candidates = (
                node
                for node in containers
                if title_branch[-1].index <= node.index < title_branch[-1].end
            )
            candidate = max(candidates, key=lambda node: self.density_sum[node.index])
            is_large_enough = (
                self.density_sum[candidate.index]
                >= MIN_RATIO_TO_LARGEST * self.density_sum[core.index]
            )
            has_body = (
                self.chars[candidate.index]
                > MIN_TITLES_PER_BODY * self.chars[title.index]
            )
            if is_large_enough and has_body:
                core = candidate
        # Sections and wrappers can split an article across containers, so prefer an enclosing <article> element.
        return next((node for node in self._path(core) if node.tag == "article"), core)

    def _first_title(self, subtree: Node) -> Node | None:
        return next((node for node in self._walk(subtree) if node.tag == "h1"), None)

    def _beside_core(
        self, title: Node, core: Node, core_path: set[Node]
    ) -> Iterator[Node]:
        """Yield the lead text between the title and the core, plus sibling sections if the core is a section."""
        for node in self._walk(self.root, lambda node: node is not core):
            is_lead = node.tag in PROSE_TAGS and node.end <= core.index
            is_sibling_section = (
                node.tag == core.tag == "section" and node.parent is core.parent
            )
            if is_sibling_section or (
                is_lead and (node.parent in core_path or node.parent is title.parent)
            ):
                yield node

    def article(self) -> Iterator[Node]:
        """Yield the article's nodes in document order. Content before its title is not added to the core."""
        core = self._core(self._first_title(self.root))
        title = self._first_title(core) or self._first_title(self.root)
        core_path = set(self._path(core))
        threshold = min(self.density[node.index] for node in core_path)
        dense_nodes = self._walk(
            self.root, lambda node: self.density[node.index] >= threshold
        )
        signature = self._build(core)
        min_density_sum = MIN_RATIO_TO_LARGEST * self.density_sum[core.index]
        similar_nodes = (
            node
            for node in dense_nodes
            if node.tag == core.tag
            and node not in core_path
            and self._build(node) == signature
        )
        parts = [
            core,
            *(
                node
                for node in similar_nodes
                if self.density_sum[node.index] >= min_density_sum
            ),
        ]
        if (
            title
            and next(node for node in self._path(title) if node.tag in CONTAINER_TAGS)
            in core_path
        ):
            if title.end <= core.index:
                parts += self._beside_core(title, core, core_path)
            parts = [
                title,
                *(part for part in parts if part is core or part.end > title.index),
            ]

        prev_end = 0
        for part in sorted(parts, key=lambda node: node.index):
            if part.index >= prev_end:
                prev_end = part.end
                yield from self._walk(
                    part, lambda node: node in core_path or not self._is_link_list(node)
                )

    def blocks(self) -> Iterator[str]:
        """Yield the article's text blocks. A single ``<br>`` is whitespace, and two in a row end a block."""
        enclosing_blocks = [self.root]
        for node in self.nodes[1:]:
            enclosing_blocks.append(
                node if node.tag in BLOCK_TAGS else enclosing_blocks[node.parent.index]
            )
        fragments = []
        block = self.root
        after_break = False
        for node in self.article():
            if enclosing_blocks[node.index] is not block or (
                node.tag == "br" and after_break
            ):
                yield "".join(fragments)
                fragments = []
                block = enclosing_blocks[node.index]
            fragments.append(" " if node.tag == "br" else node.text)
            after_break = node.tag == "br" or (
                after_break and not self.chars[node.index]
            )
        yield "".join(fragments)


def main_text(html: str) -> str:
    """Extract a page's article text, collapsing whitespace within blocks and separating blocks with blank lines."""
    return "\n\n".join(
        filter(None, (" ".join(block.split()) for block in _PageMetrics(html).blocks()))
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main ``text`` extracted from ``html``, and its length in code points as ``n_chars``.

    Null or empty pages, and pages without an article, yield an empty string. Malformed HTML is parsed on a
    best-effort basis, with no length or depth limit. Ties in density sum go to the last container. Rows are
    processed independently without a shuffle, so duplicates are preserved and empty input gives empty output.
    Existing columns with the output names are overwritten; all others are unchanged.
    """
    extracted = with_computed_columns(
        pages,
        text_col("html"),
        lambda html_batch: [list(map(main_text, html_batch.to_pylist()))],
        "text string",
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))
