"""Extract a page's main text as its maximum-scoring subsequence (Pasternack and Roth, 2009).

Words have positive scores and tags have negative scores, and one linear scan finds the span with
the highest sum. Weights are learned from labelled pages: a word's score is its estimated
probability of being content, and a tag's penalty grows as that probability falls.

An ad can interrupt an article, so the scan may skip an *inset* (an element with a boilerplate hint)
for the penalty of a single tag, if including the inset's tokens would score lower.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import Columns, map_batches, sanitize_text
from orderloom.llm.html_tokens import (
    LINKED_WORD,
    OTHER_TAG,
    PROSE_TAGS,
    TABLE_TAGS,
    WORD,
    Token,
    tokenize,
)
from orderloom.llm.page_regions import INSIDE, MENTION, OUTSIDE, UNMARKED
from orderloom.llm.sampling import bounded_sample
from orderloom.scratch import materialize

# A token's zone, inset hint (or "") and kind. Each comes from a fixed vocabulary.
Feature = tuple[str, str, str]

_WORD_KINDS = (WORD, LINKED_WORD)
_TAG_SCALE = 2.0
_PRIOR_TOKENS = 10
_LANDMARK_TAG = "(?i)<(article|main)"


@dataclass(frozen=True)
class TokenWeights:
    """Token weights derived from the content and total token counts of each feature."""

    counts: Mapping[Feature, tuple[int, int]] = field(default_factory=dict)

    def weight(self, zone: str, hint: str, kind: str) -> float:
        """Return the feature's weight: between 0 and 1 for a word, and negative for a tag."""
        content, total = self.counts.get((zone, hint, kind), (0, 0))
        probability = (content + _PRIOR_TOKENS * _prior(zone, hint, kind)) / (
            total + _PRIOR_TOKENS
        )
        return (
            probability if kind in _WORD_KINDS else _TAG_SCALE * math.log(probability)
        )


def fit_weights(
    pages: DataFrame, main_text: Column | None = None, *, max_pages: int = 20_000
) -> TokenWeights:
    """Fit token weights on at most ``max_pages`` labelled ``pages``, sampled by ``page_id``.

    Labels come from ``main_text`` where it is not null, and otherwise from the page's article or
    main element, if any, excluding its insets. Every labelled page is also counted as if it had no
    such element, in order to learn weights for pages that have none.

    Counts are not pruned and duplicate rows are all counted. With no labels or no pages, the
    weights fall back to the priors.
    """
    labels = (F.lit(None) if main_text is None else main_text).cast("string")
    projected = pages.select(
        "page_id", sanitize_text("html").alias("html"), labels.alias("main_text")
    )
    sampled_ids = (
        bounded_sample(_find_labelled_ids(projected), "page_id", max_pages)
        .distinct()
        .toDF("drawn")
    )
    batch_counts = map_batches(
        projected.join(
            F.broadcast(sampled_ids),
            F.col("page_id").eqNullSafe(F.col("drawn")),
            "left_semi",
        ),
        _count_tokens,
        "zone string, hint string, kind string, content long, total long",
    )
    feature_counts = batch_counts.groupBy("zone", "hint", "kind").sum(
        "content", "total"
    )
    return TokenWeights({row[:3]: row[3:] for row in feature_counts.collect()})


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each row of ``pages``, with no shuffle.

    HTML entities are decoded, and whitespace and block boundaries collapse to single spaces. Ties
    between spans go to the first. If the words in the best span have a mean content probability of
    0.5 or less, the page is treated as having no content.

    Null HTML, empty HTML and boilerplate-only pages produce empty text. Pages are never truncated.
    Null ids, null URLs and duplicate rows pass through, other columns are ignored, and empty input
    returns no rows.
    """
    projected = pages.select(
        F.col("page_id").cast("long"), "url", sanitize_text("html").alias("html")
    )
    return map_batches(
        projected,
        partial(_extract_batch, weights),
        "page_id long, url string, text string",
    )


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm); empty if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_span = slice(start, end)
            best_sum = running_sum
    return best_span


def _select_content_indices(
    tokens: Sequence[Token], scores: Sequence[float], skip_score: Callable[[str], float]
) -> list[int]:
    """Return the token indices of the best span. Skipped insets keep only tags and whitespace."""
    segment_scores: list[float] = []
    segments: list[Sequence[int]] = []
    for inset, group in groupby(range(len(tokens)), lambda i: tokens[i].region.inset):
        indices = list(group)
        group_scores = scores[indices[0] : indices[-1] + 1]
        if inset and sum(group_scores) < skip_score(inset.zone):
            segment_scores.append(skip_score(inset.zone))
            segments.append([i for i in indices if not tokens[i].words])
        else:
            segment_scores += group_scores
            segments += zip(indices)
    return [
        i for segment in segments[find_max_subarray(segment_scores)] for i in segment
    ]


def _extract_batch(weights: TokenWeights, batch: pa.RecordBatch) -> Columns:
    weight, texts = cache(weights.weight), []
    for html in batch["html"].to_pylist():
        tokens = tokenize(html)
        scores = [weight(*_feature(token)) * _token_size(token) for token in tokens]
        indices = _select_content_indices(
            tokens, scores, lambda zone: weight(zone, "", OTHER_TAG)
        )
        is_content = (
            sum(2 * scores[i] - tokens[i].words for i in indices if tokens[i].words) > 0
        )
        texts.append(
            _normalize_whitespace("".join(tokens[i].text for i in indices))
            if is_content
            else ""
        )
    return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}


def _find_labelled_ids(pages: DataFrame) -> DataFrame:
    """Return the ids of pages that have usable labels.

    Matching a landmark tag is not enough: it may be empty, or appear inside a script, a comment or
    boilerplate.
    """
    candidates = pages.where(
        F.col("main_text").isNotNull() | F.col("html").rlike(_LANDMARK_TAG)
    )
    return materialize(
        map_batches(
            candidates, _labelled_ids_in_batch, pages.select("page_id").schema.toDDL()
        )
    )


def _labelled_ids_in_batch(batch: pa.RecordBatch) -> Columns:
    is_labelled = [
        main_text is not None
        or any(t.words and t.region.zone == INSIDE for t in tokenize(html))
        for html, main_text in zip(
            batch["html"].to_pylist(), batch["main_text"].to_pylist()
        )
    ]
    return {"page_id": batch["page_id"].filter(is_labelled)}


def _count_tokens(batch: pa.RecordBatch) -> Columns:
    content_counts: Counter[Feature] = Counter()
    total_counts: Counter[Feature] = Counter()
    for html, main_text in zip(
        batch["html"].to_pylist(), batch["main_text"].to_pylist()
    ):
        for token, is_content in _label_tokens(tokenize(html), main_text):
            (zone, hint, kind), size = _feature(token), _token_size(token)
            for feature_zone in {zone, UNMARKED}:
                total_counts[feature_zone, hint, kind] += size
                content_counts[feature_zone, hint, kind] += size * is_content
    return {
        "zone": [zone for zone, _, _ in total_counts],
        "hint": [hint for _, hint, _ in total_counts],
        "kind": [kind for _, _, kind in total_counts],
        "content": [content_counts[feature] for feature in total_counts],
        "total": list(total_counts.values()),
    }


def _label_tokens(
    tokens: Sequence[Token], main_text: str | None
) -> list[tuple[Token, bool]]:
    """Return ``(token, is_content)`` pairs for the tokens that can be labelled."""
    if main_text is None:
        negatives = [(token, False) for token in tokens if token.region.zone == OUTSIDE]
        return negatives + [
            (t, True) for t in tokens if _feature(t)[:2] == (INSIDE, "")
        ]
    target_text = _normalize_whitespace(main_text)
    scores = [
        t.words if _normalize_whitespace(t.text) in target_text else -t.words
        for t in tokens
    ]
    content_indices = set(_select_content_indices(tokens, scores, lambda _: 0))
    content_insets = {
        None,
        *(tokens[i].region.inset for i in content_indices if tokens[i].words),
    }
    return [
        (t, i in content_indices and t.region.inset in content_insets)
        for i, t in enumerate(tokens)
    ]


def _feature(token: Token) -> Feature:
    region = token.region
    return region.zone, region.inset.hint if region.inset else "", token.kind


def _prior(zone: str, hint: str, kind: str) -> float:
    if zone == OUTSIDE or hint and not hint.startswith(MENTION):
        return 0.0001
    if zone == INSIDE:
        return 0.99
    if kind == WORD or kind in PROSE_TAGS:
        return 0.95
    return 0.85 if kind in TABLE_TAGS else 0.1 if kind == LINKED_WORD else 0.05


def _token_size(token: Token) -> int:
    return token.words if token.kind in _WORD_KINDS else 1


def _normalize_whitespace(text: str) -> str:
    return " ".join(text.split())
