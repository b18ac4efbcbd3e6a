"""Extract main content from HTML by composite text density (Sun, Song and Liao, SIGIR 2011).

A node's density is its characters per tag, penalized by its link ratio; its *density sum* is the
total density of its children. The subtree with the largest sum is the core of the article. The
minimum density on the path from the core to the body is the threshold for including other subtrees
and for retaining containers with links.
Inline markup such as emphasis is excluded from tag counts because it carries no layout information.
"""

import math
import re
from collections.abc import Collection, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

from classbins.llm.batches import apply_text_udf
from classbins.llm.frames import text_or_empty, with_derived_columns
from classbins.llm.html_tree import HEADINGS, Node, parse_page

# Tags, ARIA roles and id/class keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad adbox ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies copyright disqus footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sidebar social sponsor sponsored subscribe widget""".split()
)
_COMMENT_WORDS = frozenset("comment comments replies reply".split())
_TEASER_WORDS = frozenset("promo related sponsor sponsored widget".split())
_POST_WORDS = frozenset("article entry post story".split())
# Alongside these words, a boilerplate keyword may just describe layout, as in "page-with-sidebar".
_CONTENT_WORDS = _POST_WORDS | {"content", "layout", "page"}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PROSE_TAGS = HEADINGS | {"", "p", "pre", "blockquote"}
_PROSE_CHILD_TAGS = _PROSE_TAGS | {"dd", "dl", "li", "ol", "ul"}
_THREAD_TAGS = HEADINGS - {"h1"} | {"article"}
_LINK_LIST_RATIO = 0.7
_TEASER_RATIO = 0.4
# A title with less surrounding text than this is assumed to be the site name.
_MIN_ARTICLE_CHARS = 200


def extract_main_text(
    pages: DataFrame, *, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add or replace ``output_col`` with the :func:`main_text` of each full page.

    Rows are processed independently. Null, empty and boilerplate-only pages produce an empty
    string. Malformed markup is parsed on a best-effort basis, and nesting depth is unlimited.
    """

    def extract_chunk(chunk: list[bytes]) -> dict:
        texts = [main_text(html.decode(errors="replace")) for html in chunk]
        return {"text": pa.array(texts, pa.string())}

    extracted = apply_text_udf(text_or_empty(html_col), extract_chunk, "text string")
    return with_derived_columns(
        pages, extracted, lambda result: {output_col: result["text"]}
    )


def main_text(html: str) -> str:
    """Return the article's blocks in document order, one per line, with whitespace collapsed."""
    body = parse_page(html)
    boilerplate = _find_boilerplate(body)
    nodes = list(body.walk(boilerplate.__contains__))
    density = {node: composite_density(node, body) for node in nodes}
    density_sums = {
        node: sum(density.get(child, 0) for child in node.children) for node in nodes
    }
    core = max(_candidates(nodes), key=density_sums.get)
    threshold = min(density[node] for node in core.path())

    def should_skip(node: Node) -> bool:
        return node in boilerplate or _is_link_box(
            node, sparse=density[node] < threshold
        )

    def collect_text_nodes(parts: list[Node]) -> list[Node]:
        return [node for part in parts for node in part.walk(should_skip) if node.text]

    parts = _article_parts(core, threshold, density)
    article = collect_text_nodes(parts)
    preceding = collect_text_nodes(_previous_content_sibling(parts[0], boilerplate))
    needs_title = article and article[0].parent.tag not in HEADINGS
    title = (
        preceding
        if needs_title and all(node.parent.tag == "h1" for node in preceding)
        else []
    )
    return "\n".join(node.text for node in title + article)


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, scaled by a log factor that penalizes link text and link tags."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    link_chars = max(node.link_chars, 1)
    weighted_link_chars = (
        node.chars / max(node.chars - node.link_chars, 1) * node.link_chars
    )
    expected_link_chars = max(body.link_chars, 1) / body.chars * node.chars
    inverse_link_ratio = node.chars / link_chars * tags / max(node.links, 1)
    return (
        node.chars
        / tags
        * math.log(
            inverse_link_ratio,
            math.log(weighted_link_chars + expected_link_chars + math.e),
        )
    )


def _find_boilerplate(body: Node) -> set[Node]:
    """Return the elements marked as boilerplate, excluding those that wrap the article."""
    nodes = [node for node in body.walk() if node.tag]
    main_paths = _with_ancestors(
        [node for node in nodes if "main" in (node.tag, node.role)]
    )
    h1_paths = _with_ancestors([node for node in nodes if node.tag == "h1"])
    heading_paths = _with_ancestors([node for node in nodes if node.tag in HEADINGS])
    post_nodes = _collect_subtrees(
        nodes, {node for node in nodes if _name_words(node) & _POST_WORDS}
    )
    header_candidates = heading_paths & (post_nodes | _declared_content(nodes))
    article_headers = {
        node for node in header_candidates if _boilerplate_markers(node) == {"header"}
    }
    title_path = _find_title_path(body, article_headers)
    wrappers = main_paths | title_path
    prose_chars = body.chars - body.link_chars

    boilerplate = {
        reply
        for node in nodes
        if node.tag == "article"
        for reply in _nested_replies(node)
    }
    boilerplate -= wrappers
    for node in nodes:
        markers = _boilerplate_markers(node)
        may_wrap = markers == {"form"} or _name_words(node) & _CONTENT_WORDS
        may_wrap = node in h1_paths or may_wrap and not markers & _COMMENT_WORDS
        may_wrap = may_wrap and not (title_path and markers & _TEASER_WORDS)
        is_wrapper = may_wrap and node.chars - node.link_chars > max(
            prose_chars / 2, _MIN_ARTICLE_CHARS
        )
        if node in article_headers:
            boilerplate.update(
                child for child in node.children if child not in heading_paths
            )
        elif (
            markers
            and node not in wrappers
            and not (is_wrapper and node.tag != "header")
        ):
            boilerplate.add(node)
    return boilerplate


def _find_title_path(body: Node, article_headers: Collection[Node]) -> set[Node]:
    """Return the first ``h1`` outside boilerplate, together with its ancestors.

    Markers that only describe a content element, as in "post comments-open", are ignored.
    """

    def is_boilerplate(node: Node) -> bool:
        markers = _boilerplate_markers(node)
        is_content = node.tag == "article" or _name_words(node) & _CONTENT_WORDS
        describes_layout = is_content and not markers & (
            _BOILERPLATE_TAGS | _BOILERPLATE_ROLES | _TEASER_WORDS
        )
        return bool(markers) and not describes_layout and node not in article_headers

    return _with_ancestors(
        [node for node in body.walk(is_boilerplate) if node.tag == "h1"][:1]
    )


def _nested_replies(article: Node) -> list[Node]:
    """Find user comments, which HTML marks up as articles nested in one with its own paragraphs."""
    article_nodes = list(article.walk(lambda node: node.tag == "article"))
    if not any(
        node.tag == "p" and node.chars and not _boilerplate_markers(node.parent)
        for node in article_nodes
    ):
        return []
    replies = []
    for node in article_nodes:
        nested = [child for child in node.children if child.tag == "article"]
        is_thread = all(child.tag in _THREAD_TAGS for child in node.children)
        replies += [node] if nested and is_thread else nested
    return replies


def _boilerplate_markers(node: Node) -> set[str]:
    markers = {node.tag} & _BOILERPLATE_TAGS | {node.role} & _BOILERPLATE_ROLES
    if node.tag != "h1":
        markers |= _name_words(node) & _BOILERPLATE_WORDS
    return markers - {"header"} if node.tag in HEADINGS else markers


def _name_words(node: Node) -> set[str]:
    return set(map(str.lower, _NAME_WORD_PATTERN.findall(node.names)))


def _with_ancestors(nodes: Collection[Node]) -> set[Node]:
    visited: set[Node] = set()
    for node in nodes:
        while node and node not in visited:
            visited.add(node)
            node = node.parent
    return visited


def _declared_content(nodes: Collection[Node]) -> set[Node]:
    """Return nodes in an ``article`` or ``main`` element. ``nodes`` must be in document order."""
    return _collect_subtrees(
        nodes, {node for node in nodes if {node.tag, node.role} & {"article", "main"}}
    )


def _collect_subtrees(
    nodes: Collection[Node], roots: Collection[Node | None]
) -> set[Node]:
    subtree_nodes: set[Node] = set()
    for node in nodes:
        if node.parent in subtree_nodes or node in roots:
            subtree_nodes.add(node)
    return subtree_nodes


def _candidates(nodes: list[Node]) -> list[Node]:
    """Return the candidate nodes for the article core.

    Prefer nodes in both declared content and a titled article, then in either, then all nodes.
    """
    article_roots = {
        _find_enclosing_article(node) for node in nodes if node.tag == "h1"
    }
    declared = _declared_content(nodes)
    titled = _collect_subtrees(nodes, article_roots)
    for region in (declared & titled, declared | titled):
        if any(node.text and node.chars > node.link_chars for node in region):
            return [node for node in nodes if node in region]
    return nodes


def _find_enclosing_article(title: Node) -> Node | None:
    min_chars = title.chars + _MIN_ARTICLE_CHARS
    for node in title.path():
        prose_chars = node.chars - node.link_chars
        if (
            prose_chars >= min_chars
            or node.tag == "article"
            and prose_chars > title.chars
        ):
            return node
    return None


def _previous_content_sibling(node: Node, boilerplate: Collection[Node]) -> list[Node]:
    """Return the previous sibling in a list, or an empty list if it is missing or boilerplate."""
    preceding = (
        node.parent.children[: node.parent.children.index(node)] if node.parent else []
    )
    return [sibling for sibling in preceding[-1:] if sibling not in boilerplate]


def _article_parts(
    core: Node, threshold: float, density: Mapping[Node, float]
) -> list[Node]:
    """Return the subtrees that make up the article, in document order."""
    for node in core.path():
        if node.tag == "article":
            return [node]
    while core.parent and (
        core.tag in _PROSE_CHILD_TAGS or core.parent.chars == core.chars
    ):
        core = core.parent
    if not core.parent:
        return [core]

    siblings = [node for node in core.parent.children if node in density]
    core_idx = siblings.index(core)
    has_title = any(node.tag == "h1" for node in core.walk())

    def should_include(i: int, node: Node) -> bool:
        if node.tag in HEADINGS:
            next_sibling = siblings[(i + 1) % len(siblings)]
            return (
                not has_title
                and i < core_idx
                or _has_similar_markup(next_sibling, core)
            )
        is_continuation = (
            _has_similar_markup(node, core) or not has_title and _is_prose(node)
        )
        return node is core or is_continuation and density[node] >= threshold

    return [node for i, node in enumerate(siblings) if should_include(i, node)]


def _has_similar_markup(node: Node, core: Node) -> bool:
    """Return whether a sibling's markup matches the core's, suggesting they form one series."""
    in_series = bool(node.names) or node.tag == "section" or _is_prose(node)
    return (
        node is not core
        and (node.tag, node.names) == (core.tag, core.names)
        and in_series
    )


def _is_prose(node: Node) -> bool:
    """Return whether a node is a prose block or consists of multiple prose blocks."""
    blocks = node.children
    return (
        node.tag in _PROSE_TAGS
        or len(blocks) > 1
        and all(b.tag in _PROSE_TAGS for b in blocks)
    )


def _is_link_box(node: Node, sparse: bool) -> bool:
    """Return whether an element is a link list or a low-density (``sparse``), link-heavy div."""
    if node.tag in _PROSE_TAGS:
        return False
    if node.tag == "div" and sparse:
        return node.link_chars > _TEASER_RATIO * node.chars
    return node.links > 1 and node.link_chars > _LINK_LIST_RATIO * node.chars
