"""Parse an HTML page into a tree of block elements and their text, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import xxhash

PLAIN, CONTENT, FURNITURE = range(3)
_MENU_LINK_DENSITY = 0.8

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# Elements whose content is not page text.
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE)
    for tag in "iframe noscript script style svg template textarea title".split()
}
# Repeating elements. Siblings with the same label collapse into one node, regardless of count.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_REPEATING_TAGS = _HEADING_TAGS | set(
    "blockquote dd dt figcaption figure li p pre tr".split()
)
# Tags, and keywords in the ARIA role, class or id, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice popup promo related share sidebar social sponsor
    sponsored""".split()
)
_CONTAINER_TAGS = (
    """address article caption center details div dl fieldset hgroup main ol section
    summary table td th ul""".split()
)
_BLOCK_TAGS = _REPEATING_TAGS | _BOILERPLATE_TAGS | set(_CONTAINER_TAGS)
# Open elements that a start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"}) | dict.fromkeys(
    _HEADING_TAGS, _HEADING_TAGS
)


class Outline(NamedTuple):
    """A page's nodes, parents first, and its text ``blocks`` in order, each with its node index.

    A node's key is a hash of its path and is stable across pages of the same host. Its style is a
    hash of its children's labels, in order. Its role is inferred from the markup.
    """

    keys: list[int]
    styles: list[int]
    parents: list[int]
    roles: list[int]
    blocks: list[tuple[int, str]]


@dataclass
class _Node:
    parent: int
    tag: str
    label: str
    ordinal: int
    furniture: bool
    chars: int = 0
    link_chars: int = 0
    children: list["_Node"] = field(default_factory=list)


class _TreeBuilder:
    def __init__(self):
        self.nodes = [_Node(0, "", "", 0, False)]
        self.blocks: list[tuple[int, str]] = []
        self.in_link = False
        self._text: list[str] = []
        self._numbers: dict[tuple[int, str, int], int] = {}
        self._open: list[tuple[str, int, dict[str, int]]] = [("", 0, {})]
        self._open_tags = Counter()

    def start(self, tag: str, attributes: str) -> None:
        self.end_block()
        while (
            current_tag := self._open[-1][0]
        ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.end(current_tag)
        _, parent, label_counts = self._open[-1]
        label, is_boilerplate = _classify_element(tag, attributes)
        label_counts[label] = ordinal = (
            0 if tag in _REPEATING_TAGS else label_counts.get(label, 0) + 1
        )
        index = self._numbers.setdefault((parent, label, ordinal), len(self.nodes))
        if index == len(self.nodes):
            self.nodes.append(_Node(parent, tag, label, ordinal, is_boilerplate))
            self.nodes[parent].children.append(self.nodes[index])
        self._open.append((tag, index, {}))
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        self.end_block()
        remaining_open = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(remaining_open, 0):
            self._open_tags[self._open.pop()[0]] -= 1

    def add_text(self, text: str) -> None:
        node = self.nodes[self._open[-1][1]]
        num_chars = len(text.strip())
        node.chars += num_chars
        node.link_chars += num_chars * self.in_link
        self._text.append(text)

    def end_block(self) -> None:
        self.in_link = False
        if self._text:
            block = b" ".join("".join(self._text).encode().split()).decode()
            self._text.clear()
            if block and not block.isspace():
                self.blocks.append((self._open[-1][1], block))


def stable_hash(text: str) -> int:
    """Return a deterministic hash that fits in a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text) >> 1


def parse_outline(html: str, host: str) -> Outline:
    """Parse a full page, decoding character references and collapsing whitespace in each block."""
    tree = _parse_html(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    nodes, keys = tree.nodes, [stable_hash(host)]
    # Include the same-label sibling count, so the third of three and third of five get distinct keys.
    sibling_counts = Counter((node.parent, node.label) for node in nodes)
    for node in nodes[1:]:
        position = f"{node.ordinal}/{sibling_counts[node.parent, node.label]}"
        keys.append(stable_hash(f"{keys[node.parent]}>{node.label}:{position}"))
    styles = [
        stable_hash(" ".join(child.label for child in node.children)) for node in nodes
    ]
    return Outline(
        keys, styles, [node.parent for node in nodes], _assign_roles(nodes), tree.blocks
    )


def _parse_html(html: str) -> _TreeBuilder:
    tree, position = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            tree.add_text(unescape(html[position : markup.start()]))
        position = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag in _BLOCK_TAGS and closing:
            tree.end(tag)
        elif tag in _BLOCK_TAGS:
            tree.start(tag, attributes)
        elif tag == "a":
            tree.in_link = "href" in attributes.lower()
        elif tag == "br":
            tree.add_text(" ")
        elif tag == "hr":
            tree.end_block()
        elif (
            tag in _SKIPPED_TAG_END_PATTERNS
            and not closing
            and not attributes.endswith("/")
        ):
            end_tag = _SKIPPED_TAG_END_PATTERNS[tag].search(html, position)
            position = end_tag.start() if end_tag else len(html)
    tree.add_text(unescape(html[position:]))
    tree.end_block()
    return tree


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label, ignoring digits in attributes, and whether it is boilerplate."""
    if not attributes:
        return tag, tag in _BOILERPLATE_TAGS
    attrs = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    raw_names = " ".join(
        attrs.get(name, "") for name in ("id", "class", "role")
    ).split()
    names = sorted(filter(None, (re.findall("[a-z]+", name) for name in raw_names)))
    boundary_words = {
        name[i]
        for name in names
        if name[0] not in ("has", "no", "with")
        for i in (0, -1)
    }
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attrs
        or bool(boundary_words & _BOILERPLATE_KEYWORDS)
    )
    return (
        ".".join([tag, *map("-".join, names), *attrs.keys() & {"hidden"}]),
        is_boilerplate,
    )


def _assign_roles(nodes: list[_Node]) -> list[int]:
    """Assign each node a role, inherited from its parent by default.

    If a page has a content root (an ``article`` containing an ``h1``, or else ``main``), everything
    outside it is boilerplate. A header inside it counts as content because it holds the title.
    Leaf nodes with high link density are treated as menus, unless they are headings.
    """
    nodes_with_h1 = {index for index, node in enumerate(nodes) if node.tag == "h1"}
    for index in reversed(range(len(nodes))):
        if index in nodes_with_h1:
            nodes_with_h1.add(nodes[index].parent)
    content_roots = {index for index in nodes_with_h1 if nodes[index].tag == "article"}
    content_roots = content_roots or {
        index for index, node in enumerate(nodes) if node.tag == "main"
    }
    roles = [FURNITURE if content_roots else PLAIN]
    for index, node in enumerate(nodes[1:], 1):
        role = CONTENT if index in content_roots else roles[node.parent]
        is_root_or_header = role == CONTENT and (
            index in content_roots or node.tag == "header"
        )
        is_link_dense = node.link_chars > _MENU_LINK_DENSITY * node.chars
        is_menu = is_link_dense and not node.children and node.tag not in _HEADING_TAGS
        roles.append(
            FURNITURE if (node.furniture or is_menu) and not is_root_or_header else role
        )
    return roles
