"""Extract the main content of a web page using composite text density.

This follows Sun, Song and Liao, "DOM based content extraction via text density" (2011). A node's
density is its characters per tag, penalised by its link ratio, and is computed over the whole
visible page. The *core* is the node with the highest sum of child densities. Expanding it to
include the headline gives the *article root*, whose subtree is kept except for menus and
boilerplate. Nodes outside that subtree must meet a threshold derived from the densities on the
path from the article root to the body.

Tags such as ``nav`` and ``footer`` declare boilerplate explicitly. A keyword in a class or id is a
weaker signal that never overrides the core or dense prose. Pages are processed without a shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from enum import IntEnum
from html import unescape
from itertools import pairwise, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.llm.tasks import iter_texts, to_utf8_bytes

# Inline HTML elements, which do not start a new text block.
_INLINE_TAGS = set(
    """a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s
    samp small span strike strong sub sup time tt u var""".split()
)
# HTML elements that have no content and no end tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# HTML elements whose content is not body text.
_SKIPPED_TAGS = set(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# HTML elements that contain a single paragraph or heading.
_PARAGRAPH_TAGS = {"blockquote", "p", "pre"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("dd", "dt"), {"dd", "dt"}) | dict.fromkeys(
    ("td", "th"), {"td", "th"}
)
# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice popup promo related share sidebar social sponsored
    subscribe""".split()
)

# Matches a comment, tag or other declaration, up to the end of the page if it is unclosed.
_MARKUP = re.compile(
    r"""(?s)<(?:!(?=--).*?(?:--!?>|\Z)"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|[!?/][^>]*+>?)"""
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"(?i)</{tag}[\s/>]|\Z")
    for tag in ("script", "style", "textarea", "title")
}
_LONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Class names that describe an element's context or topic rather than the element itself.
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with)-\S*")
_COMMENTS = re.compile("comment(?!a)")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Text outside the article root needs this fraction of the minimum density on the path between them.
_THRESHOLD_RATIO = 0.5
# A single bare text block is kept, wherever the headline is, if its density exceeds the article
# root's density sum by this factor.
_DOMINANCE_FACTOR = 25


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the :func:`main_text` of its ``html`` as ``text``.

    Null HTML is treated as an empty page, and long pages are not truncated. Density ties go to the
    innermost, last subtree. Rows with null or duplicate ids or URLs are preserved, and empty input
    returns an empty result.
    """

    @F.arrow_udf("string")
    def main_text_udf(html_batch: pa.Array) -> pa.Array:
        texts = (
            main_text(html.decode("utf-8-sig", "replace"))
            for html in iter_texts(html_batch)
        )
        return pa.array(texts, pa.string())

    return pages.select(
        "page_id", "url", main_text_udf(to_utf8_bytes("html")).alias("text")
    )


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, separated by blank lines.

    The result is empty if there is no article. Character references are decoded, and whitespace
    within a block is collapsed. Malformed markup and markup of any length or depth are supported.
    """
    nodes = compute_densities(html)
    _mark_content(nodes)
    return "\n\n".join(node.text for node in nodes if node.is_content and node.text)


class _BoilerplateLevel(IntEnum):
    """How strongly an element's markup indicates boilerplate."""

    NONE = 0
    # Part of a name matches, as in ``sidebar-right`` or ``related-work``.
    HINTED = 1
    # A whole name matches, as in ``ad`` or ``cookie-banner``.
    NAMED = 2
    # A boilerplate tag, or user comments, which are the only boilerplate as dense as an article.
    DECLARED = 3


@dataclass(eq=False, slots=True)
class Node:
    """A block element, or a text block if ``tag`` is empty. Inline markup creates no nodes."""

    tag: str
    parent: "Node | None" = None
    text: str = ""
    children: list["Node"] = field(default_factory=list)
    article: "Node | None" = None
    mark: _BoilerplateLevel = _BoilerplateLevel.NONE
    is_header: bool = False
    is_hidden: bool = False
    is_content: bool = False
    # Which of main, article, h1 and p (any paragraph tag) have text in this node's subtree.
    holds: frozenset[str] = frozenset()
    n_blocks: int = 0
    chars: int = 0
    heading_chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    @property
    def is_menu(self) -> bool:
        """Whether the node is a list of links. Always false for paragraphs and headings."""
        if self.links < 3 or self.link_chars < 0.8 * self.chars:
            return False
        element = self if self.tag else self.parent
        return "p" not in element.holds and element.tag not in _HEADING_TAGS

    def path(self) -> Iterator["Node"]:
        """Yield the node and its ancestors, up to the body."""
        node = self
        while node:
            yield node
            node = node.parent


class _TreeBuilder:
    """Parses HTML into nodes, inferring omitted end tags."""

    def __init__(self):
        self._nodes = [Node("body")]
        self._open = self._nodes[:]
        self._n_open = Counter()
        self._pieces = []
        self._link_pieces = []
        self._links = 0
        self._breaks = 0
        self._in_link = False

    def parse(self, html: str) -> list[Node]:
        """Return all nodes in document order, starting with the body."""
        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup[2] or "").lower()
            if markup[1]:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_ENDS and not markup[3].endswith("/"):
                position = _RAW_TEXT_ENDS[tag].search(html, position).start()
            elif tag == "br":
                self._add_text(" ")
                self._breaks += 1
            elif tag == "hr":
                self._end_block()
            elif tag not in _VOID_TAGS and tag not in ("", "html", "head", "body"):
                self._start_tag(
                    tag, {k.lower(): v for k, v in _ATTRIBUTE.findall(markup[3])}
                )
                if tag in _SKIPPED_TAGS and markup[3].endswith("/"):
                    self._end_tag(tag)
        self._add_text(html[position:])
        self._open = [node for node in self._open if not node.is_hidden]
        self._end_block()
        return self._nodes

    def _start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        is_hidden = tag in _SKIPPED_TAGS or "hidden" in attributes
        is_hidden |= bool(_INVISIBLE.search(attributes.get("style", "")))
        is_hidden |= self._open[-1].is_hidden
        if tag in _INLINE_TAGS and not is_hidden:
            self._links += tag == "a"
            self._in_link |= tag == "a" and "href" in attributes
            return
        if not is_hidden:
            self._end_block()
            while self._open[-1].tag in {"p", *_IMPLIED_END_TAGS.get(tag, ())}:
                self._close()
        parent = self._open[-1]
        node = Node(tag, parent, is_hidden=is_hidden)
        node.article = node if tag == "article" else parent.article
        names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        node.mark, node.is_header = _classify_element(tag, names)
        self._nodes.append(node)
        self._open.append(node)
        self._n_open[tag] += 1

    def _end_tag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._n_open[tag]:
            while self._close().tag != tag:
                pass

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].is_hidden:
            # Truncate long numeric references: eight digits already exceed the Unicode range, and
            # Python rejects integer strings with thousands of digits.
            self._pieces.append(unescape(_LONG_REFERENCE.sub(r"&#\1", text)))
            if self._in_link:
                self._link_pieces.append(self._pieces[-1])

    def _close(self) -> Node:
        self._end_block()
        self._n_open[self._open[-1].tag] -= 1
        return self._open.pop()

    def _end_block(self) -> None:
        parent = self._open[-1]
        if parent.is_hidden:
            return
        if text := " ".join("".join(self._pieces).split()):
            block = Node("", parent, text, article=parent.article, chars=len(text))
            block.link_chars = min(
                len(" ".join("".join(self._link_pieces).split())), len(text)
            )
            block.links = block.tags = self._links
            block.n_blocks = 1 + self._breaks
            self._nodes.append(block)
        self._pieces, self._link_pieces, self._links, self._breaks = [], [], 0, 0


def _classify_element(tag: str, names: str) -> tuple[_BoilerplateLevel, bool]:
    """Return an element's boilerplate level and whether it is a page or article header."""
    level = _BoilerplateLevel.NONE
    is_header = tag == "header"
    if tag in _BOILERPLATE_TAGS and not is_header:
        # Some frameworks wrap the whole page in a form.
        level = _BoilerplateLevel.NAMED if tag == "form" else _BoilerplateLevel.DECLARED
    for name in _MODIFIER_CLASS.sub("", names).split():
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        is_header |= "header" in words
        if any(map(_COMMENTS.match, words)):
            level = _BoilerplateLevel.DECLARED
        elif words & _BOILERPLATE_WORDS - {"header"}:
            level = max(
                level,
                (
                    _BoilerplateLevel.NAMED
                    if words <= _BOILERPLATE_WORDS
                    else _BoilerplateLevel.HINTED
                ),
            )
    return level, is_header


def compute_densities(html: str) -> list[Node]:
    """Return the visible nodes in document order, body first, with densities and density sums."""
    nodes = [node for node in _TreeBuilder().parse(html) if not node.is_hidden]
    for node in reversed(nodes[1:]):
        kind = "p" if node.tag in _PARAGRAPH_TAGS else node.tag
        parent = node.parent
        if node.chars and kind in ("main", "article", "h1", "p"):
            node.holds |= {kind}
        if kind in _HEADING_TAGS:
            node.heading_chars = node.chars
        parent.holds |= node.holds
        parent.n_blocks += node.n_blocks
        parent.chars += node.chars
        parent.heading_chars += node.heading_chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + bool(node.tag)
        parent.links += node.links
    page_link_ratio = max(nodes[0].link_chars, 1) / max(nodes[0].chars, 1)
    for node in nodes:
        node.density = _composite_density(node, page_link_ratio)
    for node in nodes[1:]:
        node.parent.children.append(node)
        # Treat paragraphs as leaves so that one long paragraph cannot outweigh the text around it.
        if (
            node.parent.tag not in _PARAGRAPH_TAGS
            and node.parent.tag not in _HEADING_TAGS
        ):
            node.parent.density_sum += node.density
    return nodes


def _composite_density(node: Node, page_link_ratio: float) -> float:
    if not node.chars:
        return 0.0
    n_tags = max(node.tags, 1)
    non_link_chars = max(node.chars - node.link_chars, 1)
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * n_tags / max(node.links, 1)
    )
    link_penalty = (
        node.chars / non_link_chars * node.link_chars + page_link_ratio * node.chars
    )
    # Clamp the log base: on a page with few links it would approach 1 and inflate every density.
    return (
        node.chars
        / n_tags
        * math.log(inverse_link_ratio, max(math.log(link_penalty + math.e), math.e))
    )


def _mark_content(nodes: list[Node]) -> None:
    """Set ``is_content`` on all nodes of the article."""
    boilerplate = _with_descendants(nodes, _find_declared_boilerplate(nodes))
    flagged = _with_descendants(nodes, {node for node in nodes if node.mark})
    ineligible = boilerplate.union(node for node in flagged if node.n_blocks < 2)
    candidates = [node for node in reversed(nodes) if node not in ineligible]
    core = max(candidates, key=lambda node: node.density_sum)
    inner_core = max(
        candidates, key=lambda node: (not _spans_page(node, nodes[0]), node.density_sum)
    )
    protected = {
        *core.path(),
        *inner_core.path(),
        *(n for n in flagged if n.holds >= {"h1", "p"}),
    }
    likely_boilerplate = {
        node for node in flagged if node.mark and node not in protected
    }
    excluded = _with_descendants(nodes, likely_boilerplate) | boilerplate
    article_root = _find_article_root(nodes, core, excluded)
    for subtree in (
        article_root,
        *_find_continuations(article_root, inner_core, excluded),
    ):
        subtree.is_content = not subtree.is_menu
    boilerplate.update(
        node for node in likely_boilerplate if not _is_dense_prose(node, article_root)
    )
    boilerplate.update(_find_notices(article_root, nodes[0]))
    for node in nodes[1:]:
        node.is_content |= (
            node.parent.is_content and node not in boilerplate and not node.is_menu
        )


def _with_descendants(nodes: list[Node], roots: set[Node]) -> set[Node]:
    subtree_nodes = set(roots)
    for node in nodes if roots else ():
        if node.parent in subtree_nodes:
            subtree_nodes.add(node)
    return subtree_nodes


def _find_declared_boilerplate(nodes: list[Node]) -> set[Node]:
    """Return page headers, replies, and declared boilerplate that does not wrap an article."""
    main_nodes = _with_descendants(
        nodes, {node for node in nodes if node.tag in ("main", "article")}
    )
    boilerplate = set()
    for node in nodes[1:]:
        content_tag = (
            "article" if node.tag in _BOILERPLATE_TAGS or node.is_header else "p"
        )
        if "main" not in node.holds and not node.holds >= {"h1", content_tag}:
            is_section_header = (
                "h1" in node.holds and node.links < 3 and node.parent.parent
            )
            is_page_header = node.is_header and not (
                is_section_header or node in main_nodes
            )
            if is_page_header or node.mark == _BoilerplateLevel.DECLARED:
                boilerplate.add(node)
    titled_articles = {
        n.article
        for n in nodes
        if n.tag == "h1" and n.article and "p" in n.article.holds
    }
    # Treat untitled articles after the last paragraph of a titled article as replies.
    paragraph_indices = [
        i
        for i, node in enumerate(nodes)
        if node.tag == "p" and node.article in titled_articles
    ]
    return boilerplate.union(
        n
        for n in (nodes[paragraph_indices[-1] :] if paragraph_indices else ())
        if n.tag == "article"
    )


def _find_article_root(nodes: list[Node], core: Node, excluded: set[Node]) -> Node:
    """Return the root of the smallest subtree that contains ``core`` and its headline.

    An element that spans the whole page also includes banners and footers. In that case, unless
    the headline is directly inside it, return the headline's own section and leave the rest to be
    evaluated separately.
    """
    common_ancestors = {node: (height, node) for height, node in enumerate(core.path())}
    for node in nodes[1:]:
        common_ancestors.setdefault(node, common_ancestors[node.parent])
    headings = (
        n for n in nodes if n.tag in _HEADING_TAGS and n.chars and n not in excluded
    )
    headline = min(
        headings, key=lambda node: (node.tag, common_ancestors[node][0]), default=None
    )
    if not headline:
        return core.article or core
    ancestor = common_ancestors[headline][1]
    if ancestor.article or not _spans_page(ancestor, nodes[0]):
        return ancestor.article or ancestor
    section = next(
        (node for node in headline.path() if node.chars > node.heading_chars), ancestor
    )
    return section.article or section


def _find_continuations(
    article_root: Node, core: Node, excluded: set[Node]
) -> Iterator[Node]:
    """Yield the siblings of ``article_root`` and of its ancestors that continue the article.

    A sibling qualifies if it contains the core, or has multiple blocks and meets the density
    threshold; an isolated block is treated as a notice or footer. The threshold search skips
    anything before the page's title or outside a titled article.
    """
    has_title, threshold = "h1" in article_root.holds, math.inf
    core_is_prose = "p" in core.holds or core.n_blocks > 1
    core_path = set(
        core.path()
        if core_is_prose or core.density > _DOMINANCE_FACTOR * article_root.density_sum
        else ()
    )
    for node, parent in pairwise(article_root.path()):
        children = [
            c
            for c in parent.children
            if c is node or c not in excluded and not c.is_menu
        ]
        node_index = children.index(node)
        path_density = max(
            child.density for child in children if child is node or child in core_path
        )
        threshold = min(threshold, _THRESHOLD_RATIO * path_density)
        candidates = (
            []
            if has_title and article_root.article
            else children[node_index if has_title else 0 :]
        )
        dense_nodes = [
            child
            for child in candidates
            if child is not node and child.density >= threshold
        ]
        prose_nodes = [child for child in dense_nodes if "p" in child.holds]
        selected = {node, *(child for child in dense_nodes if child.n_blocks > 1)}
        selected.update(
            prose_nodes if len(prose_nodes) >= min(article_root.n_blocks, 2) else ()
        )
        indices = [
            i
            for i, child in enumerate(children)
            if child in selected or child in core_path
        ]
        for child in children[indices[0] : indices[-1] + 1]:
            is_bare_text = (
                child.n_blocks == 1
                and "p" not in child.holds
                and not child.heading_chars
            )
            if child is not node and (child in core_path or not is_bare_text):
                yield child


def _find_notices(article_root: Node, body: Node) -> Iterator[Node]:
    """Yield the single-block divs before the title, if the article root spans the whole page."""
    if "h1" in article_root.holds and _spans_page(article_root, body):
        before_title = takewhile(
            lambda child: "h1" not in child.holds, article_root.children
        )
        yield from (
            child
            for child in before_title
            if child.tag == "div" and child.n_blocks == 1
        )


def _spans_page(node: Node, body: Node) -> bool:
    return node.chars == body.chars and node.tag not in ("main", "article")


def _is_dense_prose(node: Node, article_root: Node) -> bool:
    if node.mark == _BoilerplateLevel.HINTED:
        return "p" in node.holds and 2 * node.link_chars < node.chars
    is_dense = node.density >= _THRESHOLD_RATIO * article_root.density
    return node.tag != "form" and "p" in node.holds and node.n_blocks > 1 and is_dense
