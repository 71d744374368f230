"""Parse HTML into leaf blocks (runs of text between block-level tags) and extract their features."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Inline elements, void elements, and elements whose content is never rendered as text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset("area base col embed hr input link meta param track".split())
NON_CONTENT_TAGS = frozenset(
    "iframe noscript object script select style svg template textarea title".split()
)

# Open elements that each start tag implicitly closes. Any block also closes <p> and <head>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Maximum number of tag and class features in a block's path. The nearest ancestors take priority.
MAX_PATH_FEATURES = 48

# Stems of common boilerplate class names. They all emit one extra shared feature, so that what the
# model learns from frequent stems generalises to rare ones.
BOILERPLATE_STEMS = frozenset(
    "ad ads adver alert banne bread comme conse cooki copyr discu foote gdpr login masth menu "
    "modal nav navba navig newsl notic pagin popul popup promo recom relat repli reply share "
    "sideb signu socia spons subsc widge".split()
)

_CLASS_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """A block's text, with HTML entities decoded and whitespace collapsed, and its feature names."""

    text: str
    features: tuple[str, ...]


def leaf_blocks(html: str) -> list[Block]:
    """Return visible, non-empty blocks in document order. Parsing malformed HTML is best-effort."""
    parser = _BlockParser()
    # HTMLParser rejects unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    leaves = parser.leaves
    if not leaves:
        return []

    total_chars = sum(len(leaf.text) for leaf in leaves)
    densest = max(
        (leaf.element.parent for leaf in leaves), key=lambda element: element.held_text
    )
    title_index = next(
        (i for i, leaf in enumerate(leaves) if leaf.element.tag == "h1"), None
    )
    title_parent = (
        densest if title_index is None else leaves[title_index].element.parent
    )
    content_tag = next((tag for tag in ("article", "main") if parser.seen[tag]), None)

    blocks = []
    for i, (text, link_chars, element, inline_classes) in enumerate(leaves):
        features = (
            *element.path,
            *inline_classes,
            f"tag:{element.tag}",
            f"parent:{element.parent.tag}",
            f"length:{len(text).bit_length()}",
            f"links:{min(3 * link_chars // len(text), 2)}",
            f"ends_sentence:{text[-1] in '.!?'}",
            f"parent_share:{5 * element.parent.held_text // total_chars}",
            f"in_densest:{densest.first <= i < densest.end}",
            f"with_title:{title_parent.first <= i < title_parent.end}",
            f"after_title:{title_index is None or i >= title_index}",
            f"in_marked_part:{content_tag and f'in:{content_tag}' in element.path}",
        )
        blocks.append(Block(text, features))
    return blocks


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element spanning the leaf indices from `first` (inclusive) to `end` (exclusive)."""

    tag: str
    parent: "_Element"
    path: tuple[str, ...]
    is_shown: bool
    first: int
    end: float = float("inf")
    held_text: int = 0


class _Leaf(NamedTuple):
    text: str
    linked: int
    element: _Element
    inline_classes: tuple[str, ...]


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.leaves: list[_Leaf] = []
        self.seen = Counter()
        self._current = _Element("", None, (), True, 0)
        self._current.parent = self._current
        self._open = Counter()
        self._parts = []
        self._linked = 0
        self._in_link = False
        self._inline_classes = ()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag in INLINE_TAGS:
            self._in_link |= tag == "a"
            if not self._parts:
                self._inline_classes = _extract_class_stems(attrs)
        else:
            self._end_leaf()
            if tag not in VOID_TAGS:
                while (
                    self._current.tag in ("p", "head", *IMPLIED_END_TAGS.get(tag, ()))
                    and tag not in NON_CONTENT_TAGS
                ):
                    self._pop()
                self._push(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE_TAGS:
            self._in_link &= tag != "a"
            return
        self._end_leaf()
        if open_count := self._open[tag]:
            self._in_link = False
            while self._open[tag] == open_count:
                self._pop()

    def handle_data(self, data: str) -> None:
        if self._current.is_shown:
            self._parts.append(data)
            self._linked += len(data) if self._in_link else 0

    def close(self) -> None:
        super().close()
        self._end_leaf()

    def _push(self, tag: str, attrs: list) -> None:
        parent = self._current
        path = tuple(
            dict.fromkeys((f"in:{tag}", *_extract_class_stems(attrs), *parent.path))
        )
        is_shown = (
            parent.is_shown and tag not in NON_CONTENT_TAGS and not _is_hidden(attrs)
        )
        # Classes on <html> and <body> apply to the whole page, so they cannot distinguish blocks.
        path = () if tag in ("html", "body") else path[:MAX_PATH_FEATURES]
        self._current = _Element(tag, parent, path, is_shown, len(self.leaves))
        self._open[tag] += 1
        self.seen[tag] += 1

    def _pop(self) -> None:
        self._current.end = len(self.leaves)
        self._open[self._current.tag] -= 1
        self._current = self._current.parent

    def _end_leaf(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.leaves.append(
                    _Leaf(text, self._linked, self._current, self._inline_classes)
                )
                self._current.parent.held_text += max(len(text) - self._linked, 0)
            self._parts, self._linked = [], 0
        self._inline_classes = ()


def _extract_class_stems(attrs: list) -> tuple[str, ...]:
    """Extract word-stem features from an element's class, id and role attributes."""
    attr_values = [
        value for name, value in attrs if value and name in ("class", "id", "role")
    ]
    if not attr_values:
        return ()
    stems = [
        word[:5].lower() for word in _CLASS_WORD_PATTERN.findall(" ".join(attr_values))
    ]
    boilerplate_features = (
        () if BOILERPLATE_STEMS.isdisjoint(stems) else ("named_as_boilerplate",)
    )
    return (*boilerplate_features, *(f"class:{stem}" for stem in stems))


def _is_hidden(attrs: list) -> bool:
    return any(
        name == "hidden"
        or name == "style"
        and _HIDDEN_STYLE_PATTERN.search(value or "")
        for name, value in attrs
    )
