"""Parse HTML into leaf blocks of visible text, tolerating malformed markup."""

import html
import re
from collections import Counter
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
# Void elements, plus containers whose children are handled independently.
VOID_TAGS = frozenset(
    "area base br col embed head hr html img input link meta source wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tag is omitted.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?:\s[^<>]*)?(?<!/)>.*?(?:</\1[^>]*>|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
_SKIP_MARKER = "!unread"
# Stop adding class names once a path reaches this size, to bound the cost of deep nesting.
_MAX_PATH_SIZE = 256


class Block(NamedTuple):
    """Text between two block boundaries.

    `path` holds the ancestor tags shared by all of the text, plus dot-prefixed tokens from their
    class, id and role attributes. `tag` is the nearest enclosing block element, `parent` is the
    numeric id of that element's parent block, and `linked` counts the characters inside links.
    """

    text: str
    path: frozenset[str]
    tag: str
    parent: int
    linked: int


class _Element(NamedTuple):
    name: str
    path: frozenset[str]
    block_tag: str
    block: int
    parent_block: int


def _extend_path(path: frozenset[str], tag: str, attributes: str) -> frozenset[str]:
    selectors = {_SKIP_MARKER if tag in SKIPPED_TAGS else tag}
    for attribute, value in _ATTRIBUTE_PATTERN.findall(attributes):
        attribute = attribute.lower()
        if (
            attribute == "hidden"
            or attribute == "style"
            and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            selectors.add(_SKIP_MARKER)
        elif (
            attribute in ("class", "id", "role")
            and tag != "body"
            and len(path) < _MAX_PATH_SIZE
        ):
            selectors.update(
                f".{word.lower()}" for word in _NAME_WORD_PATTERN.findall(value)
            )
    return path if selectors <= path else path | selectors


class _BlockParser:
    """Tracks the open elements of a page and collects its text blocks."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.leaves: list[tuple[str, _Element]] = []
        self.stack = [_Element("", frozenset(), "body", 0, 0)]
        self.open = Counter()

    def add_text(self, text: str) -> None:
        if _SKIP_MARKER not in self.stack[-1].path:
            if "&" in text:
                text = html.unescape(
                    _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self.leaves.append((text, self.stack[-1]))

    def end_block(self) -> None:
        leaves, self.leaves = self.leaves, []
        if text := " ".join("".join([text for text, _ in leaves]).split()):
            text_elements = [element for text, element in leaves if text.strip()]
            path = frozenset.intersection(*[element.path for element in text_elements])
            link_chars = sum(
                len(text) for text, element in leaves if "a" in element.path
            )
            first = text_elements[0]
            self.blocks.append(
                Block(text, path, first.block_tag, first.parent_block, link_chars)
            )

    def close(self, tag: str) -> None:
        open_count = self.open[tag]
        while open_count and self.open[tag] == open_count:
            self.open[self.stack.pop().name] -= 1

    def end_tag(self, tag: str) -> None:
        if self.open[tag] and tag not in BLOCK_TAGS and tag not in SKIPPED_TAGS:
            # A misnested inline end tag must not close blocks opened after its start tag.
            open_element = next(
                element for element in reversed(self.stack) if element.name == tag
            )
            if (
                open_element.block != self.stack[-1].block
                and self.stack[-1].block_tag != "p"
            ):
                return
        self.close(tag)

    def start_tag(self, tag: str, attributes: str, element_id: int) -> None:
        if tag in BLOCK_TAGS and tag != "br":
            for unclosed in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if self.stack[-1].block_tag == unclosed:
                    self.close(unclosed)
        if tag in VOID_TAGS or tag != "a" and attributes.endswith("/"):
            return
        parent = self.stack[-1]
        block_fields = (
            (tag, element_id, parent.block) if tag in BLOCK_TAGS else parent[2:]
        )
        self.stack.append(
            _Element(tag, _extend_path(parent.path, tag, attributes), *block_fields)
        )
        self.open[tag] += 1


def read_blocks(page: str | None) -> list[Block]:
    """Return a page's blocks in order, with character references decoded and whitespace collapsed.

    Scripts, styles, comments, form controls and hidden elements are skipped.
    """
    parser = _BlockParser()
    tokens = _MARKUP_PATTERN.split(page or "")
    for element_id, (text, _, closing, tag, attributes) in enumerate(
        zip(*[iter(tokens)] * 5), 1
    ):
        if text:
            parser.add_text(text)
        if tag:
            tag = tag.lower()
            if tag in BLOCK_TAGS and parser.leaves:
                parser.end_block()
            if closing:
                parser.end_tag(tag)
            else:
                parser.start_tag(tag, attributes, element_id)
    parser.add_text(tokens[-1])
    parser.end_block()
    return parser.blocks
