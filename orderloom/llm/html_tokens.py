"""Tokenize HTML into a flat sequence of tags and text. Never raises on malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from orderloom.llm.page_regions import (
    LANDMARKS,
    Region,
    get_boilerplate_hint,
    resolve_regions,
)

WORD, LINKED_WORD, OTHER_TAG = "#word", "#linked", "#other"

# Matches comments, elements with no readable text, and tags (capturing slash, name and attributes).
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|iframe|noscript)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)
           | [!?][^>]*>?
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
         )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)

# Inline elements, void elements, and elements that are implicitly closed by a sibling.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
# Prose elements, table elements, and all elements that get their own token kind.
PROSE_TAGS = INLINE_TAGS | frozenset(
    "blockquote br dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre section ul".split()
)
TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())
_KNOWN_TAGS = (
    PROSE_TAGS
    | TABLE_TAGS
    | _VOID_TAGS
    | {*LANDMARKS, "body", "div", "head", "header", "html"}
)


class Token(NamedTuple):
    """A tag or text node, with its word count (``words``) and innermost enclosing ``region``.

    ``kind`` is ``WORD``, ``LINKED_WORD``, a known tag name or ``OTHER_TAG``. ``text`` is what
    the token contributes to the extracted text.
    """

    kind: str
    text: str
    words: int
    region: Region


def tokenize(html: str) -> list[Token]:
    """Tokenize the entire page in linear time."""
    parts = _MARKUP_PATTERN.split(html)
    tokenizer = _PageTokenizer()
    tokenizer.add_text(parts[0])
    for slash, name, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            tokenizer.close(name.lower())
        elif name:
            tokenizer.open(name.lower(), attributes)
        if text:
            tokenizer.add_text(text)
    resolve_regions(tokenizer.regions)
    return tokenizer.tokens


class _PageTokenizer:
    def __init__(self) -> None:
        self.tokens: list[Token] = []
        self.regions = [Region()]
        # The tag name and innermost region of each open element.
        self._stack = [("", self.regions[0])]
        self._open: Counter[str] = Counter()

    def add_text(self, text: str) -> None:
        text, region = unescape(text), self._stack[-1][1]
        region.words += (word_count := len(text.split()))
        self.tokens.append(
            Token(LINKED_WORD if self._open["a"] else WORD, text, word_count, region)
        )

    def open(self, name: str, attributes: str) -> None:
        if name not in INLINE_TAGS and name not in _VOID_TAGS:
            self._unwind("p")
        if name in _IMPLICITLY_CLOSED_TAGS and self._stack[-1][0] == name:
            self._unwind(name)
        region = self._stack[-1][1]
        strength, hint = get_boilerplate_hint(
            name, attributes, name in INLINE_TAGS, bool(region.landmark)
        )
        if strength or name in LANDMARKS:
            is_new_landmark = name in LANDMARKS and region.landmark != "article"
            region = Region(
                region,
                name,
                name if is_new_landmark else region.landmark,
                strength,
                hint,
            )
            self.regions.append(region)
        region.has_headline |= name == "h1"
        self._add_tag(name, region)
        if (
            name not in _VOID_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            self._stack.append((name, region))
            self._open[name] += 1

    def close(self, name: str) -> None:
        self._add_tag(name, self._unwind(name))

    def _unwind(self, name: str) -> Region:
        """Close the innermost ``name`` element and its open descendants, and return its region."""
        region = self._stack[-1][1]
        depth = self._open[name]
        while depth and self._open[name] == depth:
            closed_tag, region = self._stack.pop()
            self._open[closed_tag] -= 1
        return region

    def _add_tag(self, name: str, region: Region) -> None:
        kind = name if name in _KNOWN_TAGS else OTHER_TAG
        self.tokens.append(Token(kind, "" if name in INLINE_TAGS else " ", 0, region))
