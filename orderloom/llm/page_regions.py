"""Extract content landmarks and boilerplate hints from a page's HTML markup.

These are only features. Nothing is removed here, and each hint's weight is learned from labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache

# A token's zone: inside or outside the page's content landmark, or on a page without one.
INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"
LANDMARKS = ("article", "main")
# Prefix for weak hints, which are often false positives.
MENTION = "~"

_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Tags, and keywords in a class, id or role, that suggest boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav object select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply search share sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
# Neutral qualifiers that only describe position, ownership or a container, as in "site-footer".
_POSITION_WORDS = frozenset(
    "area articles bar block bottom box container form inline left links list main page post posts "
    "reader right section site slot thread top unit user wrap wrapper".split()
)
# Words indicating that a class describes the layout around the content, as in "has-sidebar".
_LAYOUT_WORDS = frozenset("category has no tag with without".split())


class HintStrength(IntEnum):
    """How strongly an element's markup indicates boilerplate."""

    NONE = 0
    # A keyword among other words in an id (often generated from a heading) or on an inline element.
    MENTIONED = 1
    # A keyword among other words in a class. Includes forms, as some sites wrap the page in one.
    LOOSE = 2
    FIRM = 3


@dataclass(eq=False, slots=True)
class Region:
    """The page root, or an element that is a landmark or has a boilerplate hint.

    ``words`` excludes words in nested regions. ``resolve_regions`` sets ``zone`` and ``inset``,
    which is the region whose hint applies to this one, if any.
    """

    parent: Region | None = None
    tag: str = ""
    landmark: str = ""
    strength: HintStrength = HintStrength.NONE
    hint: str = ""
    words: int = 0
    has_headline: bool = False
    zone: str = UNMARKED
    inset: Region | None = None


def get_boilerplate_hint(
    tag: str, attributes: str, is_inline: bool, in_landmark: bool
) -> tuple[HintStrength, str]:
    """Return an element's strongest boilerplate hint. Hints come from a fixed vocabulary."""
    if tag in ("html", "body", "main"):
        return HintStrength.NONE, ""
    hints = [(HintStrength.NONE, "")]
    if tag in _BOILERPLATE_TAGS:
        hints.append((HintStrength.LOOSE if tag == "form" else HintStrength.FIRM, tag))
    for attribute, raw_value in _ATTRIBUTE_PATTERN.findall(attributes):
        attribute, value = attribute.lower(), raw_value.strip("\"'")
        if (
            attribute == "hidden"
            or attribute == "style"
            and re.search(r"display:\s*none", value)
        ):
            hints.append((HintStrength.FIRM, "hidden"))
        # Skip heading ids: they are generated from the heading text and do not indicate its role.
        elif (
            attribute in ("class", "role")
            or attribute == "id"
            and not tag[1:].isdigit()
        ):
            hints += [
                _parse_label_hint(label, is_inline or attribute == "id")
                for label in value.split()
            ]
    # Ignore header hints inside a landmark, since an article's header contains its headline.
    return max(hint for hint in hints if not (in_landmark and hint[1] == "header"))


def resolve_regions(regions: Sequence[Region]) -> None:
    """Set ``zone`` and ``inset`` on a page's regions. Parents must precede their children."""
    subtree_words = {region: region.words for region in regions}
    for region in reversed(regions[1:]):
        subtree_words[region.parent] += subtree_words[region]
        region.parent.has_headline |= region.has_headline
    # A region containing the main element is not boilerplate. Neither is one containing the
    # headline and most of the words, unless its hint is FIRM.
    dominant = [
        r
        for r in regions
        if r.has_headline and 2 * subtree_words[r] > subtree_words[regions[0]]
    ]
    _clear_hints(region for region in dominant if region.strength < HintStrength.FIRM)
    _clear_hints(region for region in regions if region.tag == "main")
    _clear_hints(_select_likely_articles(regions, subtree_words))

    landmark_words: Counter[str] = Counter()
    for region in regions:
        parent_inset = region.parent and region.parent.inset
        is_overridden = parent_inset and parent_inset.strength > HintStrength.MENTIONED
        region.inset = region if region.strength and not is_overridden else parent_inset
        if not region.inset or region.inset.strength == HintStrength.MENTIONED:
            landmark_words[region.landmark] += region.words
    if landmark_words.keys() & LANDMARKS:
        # Treat only articles as content if they have at least a third as many words as main.
        content_landmarks = (
            ("article",)
            if 3 * landmark_words["article"] >= landmark_words["main"]
            else LANDMARKS
        )
        for region in regions:
            region.zone = INSIDE if region.landmark in content_landmarks else OUTSIDE


def _select_likely_articles(
    regions: Sequence[Region], subtree_words: dict[Region, int]
) -> list[Region]:
    """Return the articles nested under the fewest LOOSE hints and no FIRM hint.

    Returns an empty list if regions under fewer hints contain over three times as many words.
    """
    hint_penalties = {HintStrength.LOOSE: 1, HintStrength.FIRM: math.inf}
    penalties = {None: 0}
    for region in regions:
        penalties[region] = penalties[region.parent] + hint_penalties.get(
            region.strength, 0
        )
    articles = [
        region
        for region in regions
        if region.tag == "article" and subtree_words[region]
    ]
    min_penalty = min((penalties[article] for article in articles), default=math.inf)
    candidates = [
        article for article in articles if penalties[article] == min_penalty < math.inf
    ]
    lower_penalty_words = sum(
        region.words for region in regions if penalties[region] < min_penalty
    )
    return (
        candidates
        if 3 * sum(subtree_words[article] for article in candidates)
        >= lower_penalty_words
        else []
    )


def _clear_hints(regions: Iterable[Region]) -> None:
    """Reset the hint strength of the given regions and all their ancestors."""
    visited = {None}
    for region in regions:
        while region not in visited:
            visited.add(region)
            region.strength, region = HintStrength.NONE, region.parent


@lru_cache(maxsize=4096)
def _parse_label_hint(label: str, is_often_prose: bool) -> tuple[HintStrength, str]:
    words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", label)}
    if not (keywords := words & _BOILERPLATE_WORDS):
        return HintStrength.NONE, ""
    if words <= _BOILERPLATE_WORDS | _POSITION_WORDS:
        return HintStrength.FIRM, min(keywords)
    if words & _LAYOUT_WORDS or is_often_prose and not keywords & {"ad", "ads"}:
        return HintStrength.MENTIONED, MENTION + min(keywords)
    return HintStrength.LOOSE, min(keywords)
