"""Parse possibly malformed HTML into a tree of block-level elements and their text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import xxhash

# Layout elements. Sibling containers are distinguished by position.
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
# Tags and class, id or role keywords that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | _HEADING_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure "
        "li ol p pre summary tfoot th thead ul".split()
    )
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
} | dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS)
_CONTROL_TAGS = frozenset(["button", "label", "select"])

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(iframe|noscript|script|style|svg|template|textarea|title)(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class Element(NamedTuple):
    """A block-level element. ``role`` is a hash of its DOM path, so it is stable across pages with the same layout."""

    parent: int
    tag: str
    name: str
    role: int
    hints: frozenset[str]


class Block(NamedTuple):
    """Text between two block boundaries. ``token`` is a hash of the text, seeded with its element's ``role``."""

    element: int
    text: str
    unlinked: int
    token: int


class Page(NamedTuple):
    """Elements in document order (root first), their text blocks, and a boilerplate flag per element."""

    elements: list[Element]
    blocks: list[Block]
    is_furniture: list[bool]


def _hash(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _describe_element(tag: str, attributes: str) -> tuple[str, frozenset[str]]:
    """Return an element's name with digits removed, and its boilerplate hints."""
    hints = _BOILERPLATE_TAGS & {tag}
    if not attributes:
        return "", hints
    values = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role"))
    hints |= _BOILERPLATE_KEYWORDS.intersection(
        map(str.lower, re.findall("[A-Z]+(?![a-z])|[A-Z]?[a-z]+", names))
    )
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        hints |= {"hidden"}
    return re.sub(r"\d+|\s.*", "", names.strip(), flags=re.DOTALL), hints


def subtree_sums(elements: list[Element], values: dict[int, float]) -> list[float]:
    """Return the sum of ``values`` over each element and its descendants."""
    sums = [values.get(index, 0) for index in range(len(elements))]
    for index in range(len(elements) - 1, 0, -1):
        sums[elements[index].parent] += sums[index]
    return sums


def _mark_boilerplate(elements: list[Element], blocks: list[Block]) -> list[bool]:
    """Flag subtrees with boilerplate hints, ignoring hints on whole-article wrappers and an article's own header."""
    unlinked_lengths = Counter()
    for block in blocks:
        unlinked_lengths[block.element] += block.unlinked
    subtree_lengths = subtree_sums(elements, unlinked_lengths)
    landmarks = [
        index
        for index, element in enumerate(elements)
        if element.tag in ("article", "h1", "main")
    ]
    # Later articles may be comments or teasers.
    first_article = [index for index in landmarks if elements[index].tag != "h1"][:1]
    landmark_counts = subtree_sums(
        elements, dict.fromkeys(first_article or landmarks, 1)
    )

    def propagate_hints(exempt_indices: set[int]) -> list[bool]:
        is_boilerplate, in_article = [False], [False]
        for index, element in enumerate(elements[1:], 1):
            in_article.append(
                in_article[element.parent] or element.tag in ("article", "main")
            )
            is_exempt = index in exempt_indices or (
                in_article[index] and element.hints == {"header"}
            )
            is_boilerplate.append(
                is_boilerplate[element.parent]
                or (bool(element.hints) and not is_exempt)
            )
        return is_boilerplate

    strict_flags = propagate_hints(set())
    if any(subtree_lengths[index] and not strict_flags[index] for index in landmarks):
        return strict_flags
    return propagate_hints(
        {
            index
            for index in range(len(elements))
            if landmark_counts[index]
            and 2 * subtree_lengths[index] > subtree_lengths[0]
        }
    )


def parse_page(source: str) -> Page:
    """Parse ``source`` into blocks, decoding HTML entities, collapsing whitespace and dropping scripts and styles."""
    elements, blocks = [Element(0, "", "", 0, frozenset())], []
    stack, open_tags, sibling_counts = [0], Counter(), Counter()
    text_buffer, link_length, in_link = [], 0, False

    def flush_block() -> None:
        nonlocal link_length
        if text := " ".join("".join(text_buffer).split()):
            blocks.append(
                Block(
                    stack[-1],
                    text,
                    max(len(text) - link_length, 0),
                    _hash(text, elements[stack[-1]].role),
                )
            )
        text_buffer.clear()
        link_length = 0

    def close_element() -> str:
        tag = elements[stack.pop()].tag
        open_tags[tag] -= 1
        return tag

    parts = [*_MARKUP_PATTERN.split(source), None, None, None, None]
    for text, closing_slash, tag, attributes in zip(
        parts[0::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            text_buffer.append(html.unescape(text))
            link_length += in_link * (len(text_buffer[-1]) + 1)
        tag = (tag or "").lower()
        if tag == "a":
            in_link = not closing_slash and "href" in attributes.lower()
        if tag not in _BLOCK_TAGS and tag not in ("br", "hr"):
            continue
        if text_buffer:
            flush_block()
        if closing_slash:
            in_link = False
            while open_tags[tag] and close_element() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            while (top_tag := elements[stack[-1]].tag) in _IMPLIED_END_TAGS.get(
                tag, ()
            ) or (top_tag == "p" and tag not in _CONTROL_TAGS):
                close_element()
            name, hints = _describe_element(tag, attributes)
            position = 0
            if tag in CONTAINER_TAGS:
                position = sibling_counts[stack[-1], tag, name] = (
                    sibling_counts[stack[-1], tag, name] + 1
                )
            path_hash = _hash(f"{tag}\n{name}\n{position}", elements[stack[-1]].role)
            elements.append(Element(stack[-1], tag, name, path_hash, hints))
            stack.append(len(elements) - 1)
            open_tags[tag] += 1
    flush_block()
    return Page(elements, blocks, _mark_boilerplate(elements, blocks))
