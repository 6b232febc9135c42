"""Parse a web page into a tree of block elements with text runs as leaves.

Inline markup is flattened into the text runs, and non-visible content is dropped. Elements whose
markup identifies them as menus, ads, comments or similar are flagged as boilerplate
(`Node.furniture`). Tree depth is unbounded, so traversals must be iterative, not recursive.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

from barwright.llm.markup import tokenize_html

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block elements are either prose (body text) or containers for other blocks.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote address figure figcaption ul ol li dl dt dd hr summary "
    "table caption thead tbody tfoot tr".split()
)
_CONTAINER_TAGS = frozenset(
    "div section article main center details hgroup td th fieldset legend "
    "nav menu aside header footer form dialog search".split()
)
_IGNORED_TAGS = frozenset(
    "template object svg canvas audio video select datalist button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys([*HEADING_TAGS, "p"], HEADING_TAGS),
}

# Keywords in tags, roles, classes and ids that indicate boilerplate.
_AD_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement adsbygoogle sponsor sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar "
    "masthead banner footer contentinfo aside sidebar complementary related recommended "
    "form search login signup subscribe newsletter dialog alertdialog modal popup "
    "cookie cookies consent notice promo share sharing social comment comments replies".split()
)
# Modifier classes such as has-sidebar and tag-social describe the page, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:\S*[-_])?(?:has|with|no|tag|category)[-_]\S*"
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Node:
    """An element or text node. `label` is the tag plus the first class with digits removed."""

    tag: str
    label: str
    parent: Node | None = None
    text: str = ""
    furniture: bool = False
    in_article: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    children: list[Node] = field(default_factory=list)

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += node.children[::-1]


def parse_page(html: str) -> Node:
    """Parse HTML into a tree. Malformed markup gets browser-like error recovery and never raises."""
    builder = _TreeBuilder()
    for token in tokenize_html(html.removeprefix("\ufeff")):
        if isinstance(token, str):
            builder.add_text(token)
        elif token.is_end:
            builder.close(token.name)
        else:
            builder.open(token.name, token.attributes)
    builder.end_run()
    _flag_boilerplate(builder.root)
    return builder.root


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Node("body", "body")
        self._open: list[tuple[str, Node | None]] = [
            ("", self.root)
        ]  # None for skipped elements.
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._link_chars = self._links = 0
        self._in_link = False

    def open(self, tag: str, attrs: dict[str, str]) -> None:
        is_block = tag in PROSE_TAGS or tag in _CONTAINER_TAGS
        if is_block:
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        parent = self._open[-1][1]
        if parent and (is_block or tag == "br"):
            self.end_run()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        hint_words = _extract_hint_words(attrs) if attrs else set()
        hidden = attrs and (
            "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        )
        if (
            not parent
            or tag in _IGNORED_TAGS
            or hidden
            or not is_block
            and hint_words & _AD_KEYWORDS
        ):
            self._push(tag, None)
        elif is_block:
            self._push(tag, _create_element(parent, tag, attrs, hint_words | {tag}))
        elif tag == "a" and "href" in attrs:
            self._in_link = True
            self._links += 1

    def close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in ("p", "br") and self._open[-1][1]:
            self.end_run()

    def add_text(self, data: str) -> None:
        if self._open[-1][1]:
            self._run.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def end_run(self) -> None:
        """Flush the text buffered since the last block boundary into a leaf node."""
        if text := " ".join("".join(self._run).split()):
            parent = next(node for _, node in reversed(self._open) if node)
            leaf = Node(TEXT_TAG, TEXT_TAG, parent, text, in_article=parent.in_article)
            leaf.chars, leaf.link_chars, leaf.links = (
                len(text),
                self._link_chars,
                self._links,
            )
            parent.children.append(leaf)
        self._run, self._link_chars, self._links = [], 0, 0

    def _push(self, tag: str, node: Node | None) -> None:
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        if self._open[-1][1]:
            self.end_run()
            self._in_link = False
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag


def _extract_hint_words(attrs: dict[str, str]) -> set[str]:
    hints = " ".join(attrs[name] for name in ("class", "id", "role") if name in attrs)
    return {
        word.lower()
        for word in _WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", hints))
    }


def _create_element(
    parent: Node, tag: str, attrs: dict[str, str], hint_words: set[str]
) -> Node:
    first_class = re.sub(r"\d", "", attrs.get("class", "")).split()[:1]
    node = Node(tag, ".".join([tag, *first_class]), parent)
    node.in_article = parent.in_article or tag == "article"
    node.furniture = (
        bool(hint_words & _BOILERPLATE_KEYWORDS)
        or "header" in hint_words
        and not node.in_article
    )
    parent.children.append(node)
    return node


def _flag_boilerplate(root: Node) -> None:
    """Sum text and link counts bottom-up, then use them to refine and propagate flags top-down."""
    nodes = list(root.walk())
    main_ancestors, h1_ancestors = set(), set()
    for node in reversed(nodes[1:]):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.links += node.links
        if node.tag == "main" or node in main_ancestors:
            main_ancestors.add(node.parent)
        if node.tag == "h1" or node in h1_ancestors:
            h1_ancestors.add(node.parent)
    for node in nodes[1:]:
        wraps_page = (
            node in main_ancestors
            or node in h1_ancestors
            and 2 * node.chars > root.chars
        )
        is_menu = (
            node.links > 2
            and 4 * node.link_chars > 3 * node.chars
            and not node.in_article
        )
        flagged = node.furniture and not (
            wraps_page and node.tag not in ("header", "nav", "aside")
        )
        is_link_list = (
            all(child.links for child in node.children) and node not in h1_ancestors
        )
        node.furniture = node.parent.furniture or flagged or is_menu and is_link_list
