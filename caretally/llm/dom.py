"""Lenient HTML parser that builds a tree of block elements and extracts their text blocks.

Any string is accepted. Missing end tags are inferred and unmatched ones are ignored, in linear time
and without recursion. Inline elements do not create nodes, and hidden content is skipped.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

import xxhash

# Container elements. Siblings with the same label are distinguished by position.
_CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup"
    " main menu nav ol search section table tbody td tfoot th thead ul".split()
)
# Elements that can repeat any number of times.
_TEXT_BLOCK_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary tr".split()
)
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Elements whose content is neither parsed as markup nor rendered as text.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Controls and embedded media, whose text is a label or a fallback.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead", "tbody"),
} | dict.fromkeys((*_HEADING_TAGS, "p"), _HEADING_TAGS)

# Tags, ARIA roles and class name words that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation"
    " search".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disclaimer"
    " footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination"
    " popup related replies reply share sharing sidebar signup social subscribe toolbar"
    " widget".split()
)
# Class names with these prefixes describe an element's state or properties, not its role.
_MODIFIERS = frozenset("category has is no show tag with without".split())

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_END = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_NUMBER = re.compile(r"&#\d{100,};?")
_MAX_CACHED_TAG_LENGTH = 200


class TagInfo(NamedTuple):
    """Element metadata parsed from a start tag."""

    label: str
    hidden: bool = False
    advert: bool = False
    furniture: bool = False
    declares_content: bool = False


@dataclass(slots=True, eq=False)
class Node:
    """A block element. ``path`` hashes its DOM position and is comparable across a host's pages."""

    tag: str
    markup: TagInfo
    parent: "Node | None"
    path: int
    child_labels: list[str] = field(default_factory=list)


class Block(NamedTuple):
    """A text block with its link statistics. ``runs`` holds the text split at inline tags."""

    node: Node
    text: str
    runs: list[str]
    links: int
    linked_chars: int


class Page:
    """A parsed page with ``nodes`` and ``blocks`` in document order, parents before children."""

    def __init__(self, source: str):
        self.nodes = [Node("body", TagInfo("body"), None, 0)]
        self.blocks: list[Block] = []
        # Stack of open elements. The node is None for hidden elements.
        self._open: list[tuple[str, Node | None]] = [("body", self.nodes[0])]
        self._open_tags = Counter()
        self._siblings = Counter()
        self._runs: list[str] = []
        self._in_link = False
        self._links = 0
        self._linked_chars = 0

        position = 0
        while match := _MARKUP.search(source, position):
            if match.start() > position:
                self._text(source[position : match.start()])
            closing, tag, attributes = match.groups()
            position, tag = match.end(), tag and tag.lower()
            if closing:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS:
                if not attributes.endswith("/"):
                    position = _RAW_END[tag].search(source, position).end()
            elif tag and tag not in _DOCUMENT_TAGS:
                self._start(tag, attributes)
        self._text(source[position:])
        while len(self._open) > 1:
            self._close()
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag == "br":
                self._text(" ")
            elif tag == "hr":
                self._end_block()
            return
        parse = (
            _parse_tag_cached
            if len(attributes) <= _MAX_CACHED_TAG_LENGTH
            else _parse_tag
        )
        tag_info, node = parse(tag, attributes), None
        if tag in _TEXT_BLOCK_TAGS or tag in _CONTAINER_TAGS:
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            if (parent := self._open[-1][1]) and not tag_info.hidden:
                self._end_block()
                node = self._add_node(tag, tag_info, parent)
        elif not (tag_info.hidden or tag_info.advert) or attributes.endswith("/"):
            if tag == "a" and "href" in attributes.lower():
                self._in_link, self._links = True, self._links + 1
            return
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _add_node(self, tag: str, tag_info: TagInfo, parent: Node) -> Node:
        path_segment = tag_info.label
        if tag in _CONTAINER_TAGS:
            self._siblings[parent, path_segment] += 1
            path_segment = f"{path_segment} {self._siblings[parent, path_segment]}"
        if parent.child_labels[-1:] != [tag_info.label]:
            parent.child_labels.append(tag_info.label)
        path = xxhash.xxh3_64_intdigest(path_segment.encode(), parent.path)
        self.nodes.append(Node(tag, tag_info, parent, path))
        return self.nodes[-1]

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def _close(self) -> str:
        if self._open[-1][1]:
            self._end_block()
            self._in_link = False
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _text(self, text: str) -> None:
        if self._open[-1][1]:
            if "&" in text:
                text = html.unescape(
                    _OVERLONG_NUMBER.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self._runs.append(text)
            if self._in_link:
                self._linked_chars += len(text.strip())

    def _end_block(self) -> None:
        if not self._runs or not self._open[-1][1]:
            return
        if text := " ".join("".join(self._runs).split()):
            linked_chars = min(self._linked_chars, len(text))
            self.blocks.append(
                Block(self._open[-1][1], text, self._runs, self._links, linked_chars)
            )
        self._runs, self._links, self._linked_chars = [], 0, 0


def _parse_tag(tag: str, attributes: str) -> TagInfo:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = f"{attrs.get('class', '')} {'' if tag in _TEXT_BLOCK_TAGS else attrs.get('id', '')}".split()
    names = [[word.lower() for word in _NAME_WORD.findall(name)] for name in names]
    names = [name for name in names if name and name[0] not in _MODIFIERS]
    words = {word for name in names for word in name}
    role = attrs.get("role", "").lower()
    return TagInfo(
        label=" ".join([tag, *(names[0] if names else ())]),
        hidden=tag in _SKIPPED_TAGS
        or "hidden" in attrs
        or bool(_INVISIBLE.search(attrs.get("style", ""))),
        advert=not _ADVERT_WORDS.isdisjoint(words),
        furniture=tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or not _BOILERPLATE_WORDS.isdisjoint(words)
        or ["header"] in names
        or ["site", "header"] in names,
        declares_content=tag in ("article", "main")
        or role in ("article", "main")
        or attrs.get("itemprop") == "articleBody",
    )


_parse_tag_cached = lru_cache(maxsize=4096)(_parse_tag)
