"""Parse an HTML page into block elements, text blocks and a token sequence.

The parser tolerates malformed markup: unmatched end tags are ignored, and paragraphs, list items
and cells are implicitly closed when the next one starts. An element's tokens encode its path from
the root, so the same tag gets different tokens at different paths. Each text block is a single
token, hashed from its path and content.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

# HTML tags grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main nav section "
    "table tbody td tr".split()
)
_BLOCK_TAGS = (
    PROSE_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "address caption dd dl dt figcaption figure hgroup legend li menu ol summary tfoot th thead "
        "ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_RAW_TEXT_TAGS_PATTERN = "iframe|noembed|noframes|noscript|script|style|textarea|title"
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
    **dict.fromkeys(HEADING_TAGS | {"p"}, HEADING_TAGS),
}

# Keywords commonly found in the class, id or role attributes of boilerplate elements.
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup related replies share sidebar social subscribe toolbar widget".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:-->|\Z))
            | ({_RAW_TEXT_TAGS_PATTERN})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*+>|\Z)
            | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
            | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_NAME_RE = re.compile(r"\b(?:category|has|is|no|tag|with)[-_]\S*")
_OVERLONG_CHAR_REF_RE = re.compile(r"&#0*+([0-9]{1,8})[0-9]*+")
_TOKEN_MASK = 2**62 - 1


@dataclass(slots=True, eq=False)
class Element:
    """A block element. Its text is `page.blocks[first:stop]`; its end tag token is `token + 1`."""

    tag: str
    label: str
    token: int
    parent: Element | None
    first: int
    stop: int = 0
    furniture: bool = False
    in_article: bool = False
    links: int = 0
    children: list[Element] = field(default_factory=list)


@dataclass(slots=True, eq=False)
class Block:
    text: str
    link_chars: int
    token: int
    element: Element


class Page:
    """A parsed HTML page, with `elements` (root first), `blocks` and `tokens` in document order."""

    def __init__(self, html: str):
        self.root = Element("html", "html", 0, None, 0)
        self.elements, self.tokens = [self.root], [self.root.token]
        self.blocks: list[Block] = []
        self._current = self.root
        self._open: Counter[str] = Counter()
        self._siblings: Counter[tuple[Element, str]] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0
        self._muted_by, self._muted_depth, self._muted_in = "", 0, self.root

        parts = _MARKUP_RE.split(html)
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            *(parts[start::5] for start in (2, 3, 4, 5))
        ):
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._current:
            self._close()

    def _start_tag(self, tag: str, attributes: str) -> None:
        names, words, is_hidden = (
            _parse_attributes(attributes) if attributes else ("", set(), False)
        )
        if tag in _BLOCK_TAGS:
            self._open_block(
                tag,
                names,
                is_hidden,
                _BOILERPLATE_WORDS & words | _BOILERPLATE_TAGS & {tag},
            )
        elif tag == "br":
            self._add_text(" ")
        elif tag == "hr":
            self._end_block()
        elif (
            tag in _VOID_TAGS
            or tag in ("html", "body")
            or attributes.endswith(('"/', " /"))
        ):
            return
        elif self._muted_depth:
            self._muted_depth += tag == self._muted_by
        elif is_hidden or tag in _NON_TEXT_TAGS or not _ADVERT_WORDS.isdisjoint(words):
            self._muted_by, self._muted_depth, self._muted_in = tag, 1, self._current
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
            self._current.links += self._in_link

    def _open_block(
        self, tag: str, names: str, is_hidden: bool, boilerplate_hints: set[str]
    ) -> None:
        while (
            self._current.tag == "p"
            or self._current.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ())
        ):
            self._close()
        self._end_block()
        parent = self._current
        label = f"{tag} {names}"
        sibling_index = 0
        if tag in CONTAINER_TAGS:
            sibling_index = self._siblings[parent, label] = (
                self._siblings[parent, label] + 1
            )
        element = Element(
            tag,
            label,
            _hash_token(f"<{label}{sibling_index}", parent),
            parent,
            len(self.blocks),
        )
        element.in_article = parent.in_article or tag == "article"
        # Unlike a page header, an article header contains the title and is not boilerplate.
        element.furniture = is_hidden or bool(
            boilerplate_hints - {"header"} if parent.in_article else boilerplate_hints
        )
        parent.children.append(element)
        self.elements.append(element)
        self.tokens.append(element.token)
        self._open[tag] += 1
        self._current = element

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            target_depth = self._open[tag] - 1
            while self._open[tag] > target_depth >= 0:
                self._close()
        elif self._muted_depth and tag == self._muted_by:
            self._muted_depth -= 1
        elif tag == "a":
            self._in_link = False

    def _close(self) -> None:
        self._end_block()
        element = self._current
        element.stop = len(self.blocks)
        if element is self._muted_in:
            self._muted_depth = 0
        if element.links and element.parent:
            element.parent.links += element.links
            self._in_link = False
        self.tokens.append(element.token + 1)
        self._open[element.tag] -= 1
        self._current = element.parent

    def _add_text(self, text: str) -> None:
        if not self._muted_depth:
            text = unescape(
                _OVERLONG_CHAR_REF_RE.sub(r"&#\1", text) if "&#" in text else text
            )
            self._pieces.append(text)
            if self._in_link:
                self._link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._link_chars, len(text))
                token = _hash_token(f" {text}", self._current)
                self.blocks.append(Block(text, link_chars, token, self._current))
                self.tokens.append(token)
            self._pieces, self._link_chars = [], 0


def _hash_token(text: str, parent: Element) -> int:
    return xxh3_64_intdigest(text.encode(), parent.token) & _TOKEN_MASK


@lru_cache(maxsize=1024)
def _parse_attributes(source: str) -> tuple[str, set[str], bool]:
    """Return an element's digit-free id/class/role names, their words, and whether it is hidden."""
    attributes = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE_RE.findall(source)
    }
    names = _STATE_NAME_RE.sub(
        "", " ".join(attributes.get(name, "") for name in ("id", "class", "role"))
    )
    words = [word.lower() for word in _NAME_WORD_RE.findall(names)]
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    return " ".join(words), set(words), is_hidden
