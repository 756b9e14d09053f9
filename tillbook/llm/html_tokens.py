"""Tokenize a web page into a flat sequence of tags and text, with markup and structural features.

This module does not classify content. It only drops what a browser would not render as text.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Comments, declarations and raw-text elements match without the `name` group and are skipped.
_MARKUP_RE = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(script|style|textarea|title)(?=[\s>]).*?(?:</\1[^>]*>?|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Character references far outside the Unicode range, which can exceed Python's int parsing limit.
_OVERLONG_CHAR_REF_RE = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Thai, Lao, Myanmar, Khmer, Japanese and Chinese have no spaces; two characters count as a word.
_UNSPACED_SCRIPT_RE = re.compile("[฀-໿က-႟ក-៿぀-ヿ㐀-鿿]")
_SENTENCE_ENDS = tuple(".!?:。！？")

# HTML elements grouped by role. All others are treated as inline.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_TAGS = _HEADINGS | frozenset(
    "blockquote caption dd dl dt figcaption hr li ol p pre summary ul".split()
)
_CONTAINER_TAGS = frozenset(
    "address article aside body center details dialog div fieldset figure footer form header html"
    " main menu nav section table tbody td tfoot th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button iframe noscript object select svg template video".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
# Tags that carry no signal about their content unless they have a class, id or role.
GENERIC_TAGS = frozenset("body div html p tbody thead tr".split())
_MAX_ANCESTOR_NAMES = 6


class Name(NamedTuple):
    """An element's tag, the words in its class, id and role, and its content category."""

    tag: str
    labels: tuple[str, ...]
    shape: str


class DomPosition(NamedTuple):
    """An element's position relative to the headline and to the container with the most prose."""

    to_headline: str
    to_prose: str
    among_likes: str


class Token(NamedTuple):
    """A tag, or ``text`` with its word count. Text tokens with the same ``block`` form one block."""

    names: tuple[Name, ...]
    place: DomPosition
    look: tuple[str, ...]
    words: int = 0
    text: str = ""
    block: int = 0


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    kind: str
    labels: tuple[str, ...]
    is_unseen: bool
    parent: "_Element | None"
    number: int = 0
    block: "_Element | None" = None
    box: "_Element | None" = None
    words: int = 0
    linked: int = 0
    prose: float = 0
    has_landmark: bool = False
    opening: str = ""


class _RawToken(NamedTuple):
    """A parsed tag or text node and the element it belongs to, before feature extraction."""

    element: _Element
    tag: str
    words: int = 0
    linked: int = 0
    text: str = ""
    block: int = 0


def _count_words(text: str) -> int:
    return len(text.split()) + (
        0 if text.isascii() else len(_UNSPACED_SCRIPT_RE.findall(text)) // 2
    )


def _read_attributes(raw_attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return the words in an element's class, id, itemprop and role, and whether it is hidden."""
    attributes = {
        key.lower(): value for key, value in _ATTRIBUTE_RE.findall(raw_attributes)
    }
    labels = {
        f"{'#' if key == 'id' else '.'}{part.lower()}"
        for key in attributes.keys() & {"class", "id", "itemprop", "role"}
        for part in _NAME_PART_RE.findall(attributes[key])
    }
    is_hidden = (
        "hidden" in attributes
        or _HIDDEN_STYLE_RE.search(attributes.get("style", "")) is not None
    )
    return tuple(sorted(labels)), is_hidden


class _PageParser:
    """Single-pass HTML parser that tolerates unclosed and unmatched tags."""

    def __init__(self, page: str) -> None:
        self._inner = root = _Element("body", "box", (), False, None)
        root.block = root.box = root
        self.elements = [root]
        self.items = []
        self._open_tags = Counter()
        self._pieces, self._linked, self._block = [], 0, 0
        self._in_link = self._after_break = False
        offset = 0
        for match in _MARKUP_RE.finditer(page):
            if match.start() > offset:
                self._text(page[offset : match.start()])
            offset = match.end()
            if match["name"]:
                self._tag(match["name"].lower(), bool(match["end"]), match["rest"])
        self._text(page[offset:])
        self._end_block()

    def _text(self, raw_text: str) -> None:
        if not self._inner.is_unseen:
            self._pieces.append(html.unescape(_OVERLONG_CHAR_REF_RE.sub("�", raw_text)))
            self._after_break &= raw_text.isspace()
            self._linked += _count_words(raw_text) if self._in_link else 0

    def _end_text(self) -> None:
        """Flush buffered text as a token. A whitespace-only buffer carries over to the next text."""
        text = "".join(self._pieces)
        if word_count := _count_words(text):
            link_word_count = min(self._linked, word_count)
            self.items.append(
                _RawToken(
                    self._inner, "", word_count, link_word_count, text, self._block
                )
            )
        self._pieces, self._linked = [] if word_count or not text else [" "], 0

    def _end_block(self) -> None:
        self._end_text()
        self._block, self._after_break = self._block + 1, False

    def _tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        kind = (
            "text"
            if tag in _TEXT_TAGS
            else "box" if tag in _CONTAINER_TAGS else "inline"
        )
        is_visible = not self._inner.is_unseen
        if is_visible and (kind != "inline" or tag == "br" and self._after_break):
            self._end_block()
        if is_visible and tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag == "a" or is_end_tag and kind != "inline":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        if not is_end_tag:
            self._open(tag, kind, attributes)
        if not self._inner.is_unseen:
            self.items.append(_RawToken(self._inner, kind))
        if is_end_tag:
            self._close(tag)

    def _open(self, tag: str, kind: str, attributes: str) -> None:
        if kind != "inline" and self._inner.block.tag == "p":
            self._close("p")
        if tag in _SIBLING_CLOSED_TAGS and self._inner.block.tag == tag:
            self._close(tag)
        if tag in _VOID_TAGS or kind == "inline" and attributes.endswith("/"):
            return
        labels, is_hidden = _read_attributes(attributes) if attributes else ((), False)
        is_hidden |= self._inner.is_unseen or tag in _NON_TEXT_TAGS
        if kind != "inline" or labels or is_hidden or self._open_tags[tag]:
            self._end_text()
            parent = self._inner
            element = _Element(tag, kind, labels, is_hidden, self._inner)
            element.block = parent.block if kind == "inline" else element
            element.box, element.number = element if kind == "box" else parent.box, len(
                self.elements
            )
            self.elements.append(element)
            self._inner = element
            self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if open_count := self._open_tags[tag]:
            self._end_text()
            while self._open_tags[tag] == open_count:
                self._open_tags[self._inner.tag] -= 1
                self._inner = self._inner.parent


def _classify_text(token: _RawToken) -> str:
    if token.linked > 0.7 * token.words:
        return "links"
    if token.element.block.tag in _HEADINGS:
        return "heading"
    return (
        "prose"
        if token.words >= 12 or token.text.rstrip().endswith(_SENTENCE_ENDS)
        else "short"
    )


def _count_words_and_find_headline(parser: _PageParser) -> _Element | None:
    """Aggregate word counts per element and return the ``h1`` followed by the most non-link text."""
    headline, words_by_headline = None, Counter()
    for token in (item for item in parser.items if item.words):
        element = token.element
        category = _classify_text(token)
        element.words += token.words
        element.linked += token.linked
        if element.block.tag == "h1":
            headline, element.has_landmark = element.block, True
        words_by_headline[headline] += token.words - token.linked
        if category == "prose":
            element.box.prose += token.words - token.linked
            if element.box.parent:
                element.box.parent.box.prose += (token.words - token.linked) / 2
        while element and not element.opening:
            element.opening, element = category, element.parent
    for element in reversed(parser.elements[1:]):
        element.parent.words += element.words
        element.parent.linked += element.linked
        element.parent.has_landmark |= element.has_landmark or element.tag in (
            "article",
            "main",
        )
    return max(filter(None, words_by_headline), key=words_by_headline.get, default=None)


def _classify_element(element: _Element, page_words: int) -> str:
    if element.kind == "inline" or element.tag in _HEADINGS:
        return "inline" if element.kind == "inline" else "heading"
    if element.linked > 0.5 * element.words and not element.has_landmark:
        return "links"
    coverage = (
        "all"
        if element.words == page_words
        else "most" * (2 * element.words > page_words)
    )
    if element.has_landmark:
        return f"landmark {coverage}"
    if element.opening in ("heading", "links"):
        return f"after {element.opening} {coverage}"
    return f"{'short' if element.words < 12 else 'prose'} {coverage}"


def _compute_relative_paths(
    anchor: _Element | None, elements: list[_Element]
) -> list[str]:
    """Encode each element's path from the anchor, and whether it comes before or after the anchor.

    A path counts the containers up to the common ancestor and then down to the element. Wrapper
    containers, which have no more words than their child container, are not counted.
    """
    if anchor is None:
        return ["none"] * len(elements)
    distances, up, container = {}, 0, anchor.box
    while container:
        distances[container], parent = (
            up,
            0,
        ), container.parent and container.parent.box
        up = min(up + bool(parent and parent.words > container.words), 3)
        container = parent
    for container in (
        element
        for element in elements
        if element.kind == "box" and element not in distances
    ):
        up, down = distances[container.parent.box]
        distances[container] = up, min(
            down + (container.words < container.parent.box.words or not down), 2
        )
    anchor_key = f"{anchor.box.prose > 0}|{anchor.box.tag}"
    return [
        f"{distances[element.box]} {element.number >= anchor.number} {anchor_key}"
        for element in elements
    ]


def _extract_item_features(token: _RawToken) -> tuple[str, ...]:
    if not token.words:
        return (f"{token.tag} tag",)
    return (
        f"{_classify_text(token)} in {token.element.block.tag}",
        f"size {min(token.words.bit_length(), 7)}",
        f"linked {3 * token.linked // token.words}",
        f"{_classify_text(token)} {token.element.kind == 'inline'} {'©' in token.text}",
    )


def tokenize_page(page: str) -> list[Token]:
    """Return a page's visible tag and text tokens in document order."""
    parser = _PageParser(page)
    headline = _count_words_and_find_headline(parser)
    elements = parser.elements
    prose_container = max(elements, key=lambda element: element.prose)
    paths = zip(
        *(
            _compute_relative_paths(anchor, elements)
            for anchor in (headline, prose_container)
        ),
        strict=True,
    )
    sibling_counts = Counter(
        (element.parent, element.tag, element.opening) for element in elements
    )
    names = {None: ()}
    positions = {None: DomPosition("", "", "")}
    for element, element_paths in zip(elements, paths, strict=True):
        names[element], sibling_group = (
            names[element.parent],
            positions[element.parent].among_likes,
        )
        if element.labels or element.tag not in GENERIC_TAGS:
            name = Name(
                element.tag,
                element.labels,
                _classify_element(element, elements[0].words),
            )
            names[element] = (name, *names[element][: _MAX_ANCESTOR_NAMES - 1])
        has_similar_siblings = (
            sibling_counts[element.parent, element.tag, element.opening] > 1
        )
        if (
            has_similar_siblings
            and element.kind == "box"
            and element.prose
            and element.opening != "prose"
        ):
            sibling_group = (
                "" if element.has_landmark else f"{element.tag} {element.opening}"
            )
        positions[element] = DomPosition(*element_paths, sibling_group)
    return [
        Token(
            names[item.element],
            positions[item.element],
            _extract_item_features(item),
            item.words,
            *item[-2:],
        )
        for item in parser.items
    ]
