"""Parse an HTML page into leaf blocks: the runs of visible text between block-level tags.

Parsing takes linear time and, like a browser, tolerates unclosed tags, unmatched tags and truncated markup.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Element names from the HTML standard, grouped by parsing and rendering behaviour.
_UNRENDERED_TAGS = (
    "script|style|title|textarea|noscript|template|iframe|noframes|noembed|svg"
)
_VOID_TAGS = frozenset(
    "area base col embed hr input link meta param source track".split()
)
_INLINE_TAGS = frozenset(
    "abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
# Maps a start tag to the open elements it implicitly closes. Any block-level tag closes a paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "option": {"option"},
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
# Matches text followed by the markup that terminates it: a comment, an unrendered element, a tag, or a declaration.
_TOKEN_PATTERN = re.compile(
    r"((?:[^<]++|<(?![a-z/!?]))*+)(?:<!--.*?(?:-->|\Z)"
    rf"|<({_UNRENDERED_TAGS})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\2\s*>|\Z))"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?|<[^>]*+>?|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z][a-z0-9]*|[A-Z]+")


class TagPath:
    """The distinct tokens of an element and its ancestors, stored as the tokens `added` to the parent path `outer`.

    Paths share their common prefixes, which keeps the cost linear even for very deep nesting.
    """

    __slots__ = ("added", "outer")

    def __init__(self, added: tuple[str, ...] = (), outer: "TagPath | None" = None):
        self.added, self.outer = added, outer

    def __iter__(self) -> Iterator[str]:
        path = self
        while path is not None:
            yield from path.added
            path = path.outer


class Element(NamedTuple):
    tag: str
    depth: int
    # Elements are numbered in document order.
    number: int
    parent_number: int
    # Tag, class, id, role and itemprop tokens for this element, its parent, and the full path from the root.
    own: tuple[str, ...]
    parent: tuple[str, ...]
    path: TagPath


class Block(NamedTuple):
    words: list[str]
    link_words: int
    element: Element


def leaf_blocks(page: str) -> list[Block]:
    """Return the non-empty text blocks in document order, with character references decoded."""
    blocks, stack = [], _OpenElementStack()
    text_parts = []
    link_word_count = 0
    link_depth = None
    for text, _, is_end_tag, tag, attributes in _TOKEN_PATTERN.findall(page):
        if text:
            text_parts.append(html.unescape(text))
            if link_depth is not None:
                link_word_count += len(text.split())
        tag = tag.lower()
        if tag == "a":
            link_depth = stack.innermost.depth if "href" in attributes.lower() else None
        elif tag == "br":
            text_parts.append(" ")
        elif tag and tag not in _INLINE_TAGS:
            if words := "".join(text_parts).split():
                blocks.append(Block(words, link_word_count, stack.innermost))
            text_parts, link_word_count = [], 0
            if is_end_tag:
                stack.end(tag)
            elif tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
                stack.start(tag, attributes)
            if link_depth is not None and stack.innermost.depth < link_depth:
                link_depth = None
    if words := "".join(text_parts).split():
        blocks.append(Block(words, link_word_count, stack.innermost))
    return blocks


def iter_path_spans(
    blocks: Sequence[Block],
) -> Iterator[tuple[tuple[str, ...], int, int]]:
    """Yield the full tag paths as (tokens, start, stop) spans, where all of `blocks[start:stop]` share the tokens."""
    span_starts: dict[TagPath, int] = {}
    for position, path in enumerate([*(block.element.path for block in blocks), None]):
        opened_paths = []
        while path is not None and path not in span_starts:
            opened_paths.append(path)
            path = path.outer
        while span_starts and next(reversed(span_starts)) is not path:
            closed_path, start = span_starts.popitem()
            yield closed_path.added, start, position
        span_starts.update(dict.fromkeys(reversed(opened_paths), position))


class _OpenElementStack:
    def __init__(self):
        self.innermost = Element("body", 0, 0, -1, ("<body>",), (), TagPath())
        self._outer: list[Element] = []
        self._path_words: set[str] = set()
        self._tags, self._started = Counter(), 0

    def start(self, tag: str, attributes: str) -> None:
        while self.innermost.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ("p",)):
            self._pop()
        tokens = (f"<{tag}>",)
        if attributes:
            tokens += tuple(
                word.lower()
                for word in _NAME_WORD_PATTERN.findall(
                    " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
                )
            )
        parent = self.innermost
        new_tokens = tuple(
            [token for token in dict.fromkeys(tokens) if token not in self._path_words]
        )
        path = TagPath(new_tokens, parent.path) if new_tokens else parent.path
        self._path_words.update(new_tokens)
        self._started += 1
        self._tags[tag] += 1
        self._outer.append(parent)
        self.innermost = Element(
            tag,
            parent.depth + 1,
            self._started,
            parent.number,
            tokens,
            parent.own,
            path,
        )

    def end(self, tag: str) -> None:
        while self._tags[tag] and self._pop() != tag:
            pass

    def _pop(self) -> str:
        popped, self.innermost = self.innermost, self._outer.pop()
        if popped.path is not self.innermost.path:
            self._path_words.difference_update(popped.path.added)
        self._tags[popped.tag] -= 1
        return popped.tag
