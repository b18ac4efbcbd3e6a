"""Lenient HTML parser that builds a block element tree with the counts needed for text density."""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block tags start a new text block, void tags have no end tag, and ignored tags contain no prose.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe label noscript object script select style svg template textarea
    title video""".split()
)
# Maps a start tag to (open elements it implicitly closes, elements that act as scope boundaries).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Inline elements do not become nodes, so inline ads are filtered by tag or class during parsing.
_AD_NAME_PATTERN = re.compile(r"\b(ads?|adsbygoogle|advert|advertisement)\b")


@dataclass(eq=False)
class Node:
    """A block element, or a text node with an empty tag. Counts include all descendants."""

    tag: str
    parent: "Node | None"
    role: str = ""
    names: str = ""
    text: str = ""
    children: list["Node"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0

    def walk(self, skip: Callable[["Node"], bool] | None = None) -> Iterator["Node"]:
        """Yield this node and its descendants in document order, pruning where ``skip`` is true."""
        stack = [self]
        while stack:
            node = stack.pop()
            if node is self or not (skip and skip(node)):
                yield node
                stack += reversed(node.children)

    def path(self) -> Iterator["Node"]:
        """Yield this node and its ancestors up to the root."""
        node = self
        while node:
            yield node
            node = node.parent


def parse_page(html: str) -> Node:
    """Parse HTML and return the body node.

    Unclosed elements are closed with their parent, and unmatched end tags are ignored.
    """
    builder = _TreeBuilder()
    # Browsers treat marked sections as comments, but the standard library parser may raise on them.
    builder.feed(html.replace("<![", "<!_["))
    builder.close()
    builder.end_text()
    for node in reversed(list(builder.body.walk())):
        if parent := node.parent:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.links += node.links
            parent.tags += node.tags + bool(node.tag)
    return builder.body


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.body = self._block = Node("body", None)
        self._open: list[str] = []
        self._open_counts: Counter[str] = Counter()
        self._hidden_from: int | None = None
        self._pieces: list[str] = []
        self._link_chars = self._links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and self._hidden_from is None:
                self.end_text()
            return
        self._end_implied(tag)
        attributes = {name: value or "" for name, value in attrs}
        has_hidden_style = _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        is_inline_ad = tag not in _BLOCK_TAGS and _AD_NAME_PATTERN.search(
            f"{tag} {attributes.get('class', '')}"
        )
        is_hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or has_hidden_style
            or is_inline_ad
        )
        if is_hidden and self._hidden_from is None:
            self._hidden_from = len(self._open)
        self._open.append(tag)
        self._open_counts[tag] += 1
        if tag == "a" and "href" not in attributes:
            self.handle_endtag(tag)
        elif tag == "a":
            self._links += 1
        elif tag in _BLOCK_TAGS:
            self.end_text()
            names = f"{attributes.get('id', '')} {attributes.get('class', '')}".strip()
            self._block.children.append(
                Node(tag, self._block, attributes.get("role", ""), names)
            )
            self._block = self._block.children[-1]

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADINGS and self._block.tag in HEADINGS:
            tag = self._block.tag
        closed_tag = None
        while self._open_counts[tag] and closed_tag != tag:
            closed_tag = self._open.pop()
            self._open_counts[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self.end_text()
                self._block = self._block.parent
            if self._hidden_from == len(self._open):
                self._hidden_from = None

    def handle_data(self, data: str) -> None:
        if self._hidden_from is None:
            self._pieces.append(data)
            if self._open_counts["a"]:
                self._link_chars += len(data.strip())

    def end_text(self) -> None:
        """Flush text buffered since the last block boundary into a child of the current block."""
        if text := " ".join("".join(self._pieces).split()):
            text_node = Node("", self._block, text=text, chars=len(text))
            text_node.link_chars = min(self._link_chars, len(text))
            text_node.tags = text_node.links = self._links
            self._block.children.append(text_node)
            self._links = 0
        self._pieces, self._link_chars = [], 0

    def _end_implied(self, tag: str) -> None:
        if tag == "a":
            self.handle_endtag("a")
        elif tag in _BLOCK_TAGS and self._block.tag == "p":
            self.handle_endtag("p")
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open_counts[name] for name in tags_to_close):
            nearest = next(
                name
                for name in reversed(self._open)
                if name in tags_to_close | scope_tags
            )
            if nearest in tags_to_close:
                self.handle_endtag(nearest)
