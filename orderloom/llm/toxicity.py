"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012), with logistic regression as the linear
model. Each n-gram has two binary features. The presence feature makes an insult count regardless
of text length. The frequency feature distinguishes sustained abuse from a clean text that happens
to contain the stem of an insult.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    Batches,
    Columns,
    binary_array,
    map_stream,
    lengths_to_offsets,
    find_segment_indices,
    split_batch,
    get_bytes_and_offsets,
    sanitize_text,
)
from orderloom.llm.copies import sample_distinct_examples
from orderloom.llm.logistic import (
    LinearModel,
    fit_logistic,
    losses_and_gradients,
    sigmoid,
    smoothed_targets,
)
from orderloom.llm.words import LOWERCASE_PUNCTUATION_TABLE
from orderloom.scratch import materialize, materialize_with_metrics

GRAM_LENGTHS = (4, 6, 8)

_BUCKET_BITS = 22
_BUCKETS = 1 << _BUCKET_BITS
# Presence features come first, followed by frequency features.
_FEATURES = 2 * _BUCKETS
_BLOCK_FEATURES = _FEATURES // 64
_NUM_COUNT_TASKS = 32
_FITTING_TASK_BYTES = 16 * 1024 * 1024
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# An n-gram is frequent in a text if it repeats and occurs at least once per this many characters.
_FREQUENT_WITHIN = 1000

# Minimum G statistic for a significant association with the label (p is about 0.0005).
_MIN_EVIDENCE = 12.0

# Multiples of this step sum exactly, so the fit does not depend on how examples are partitioned.
_QUANTIZATION_STEP = 2.0**-30


@dataclass(frozen=True)
class ToxicityModel:
    """The selected ``features``, their log-count ``ratios``, and the fitted weights."""

    features: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full ``text`` would be labelled toxic.

        A null or empty text has no n-grams and gets the model's base score. Identical texts get
        identical scores. Requires no shuffle, and memory usage scales with the longest text.
        """

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            feature_index = _FeatureIndex(self.features)
            scaled_weights = self.ratios * self.weights
            weighted_sums = [np.zeros(0)]
            for chunk in split_batch(texts):
                rows, indices = feature_index.found_in(chunk)
                weighted_sums.append(
                    np.bincount(rows, scaled_weights[indices], len(chunk))
                )
            return pa.array(sigmoid(np.concatenate(weighted_sums) + self.bias))

        return toxicity(sanitize_text(text))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 30_000,
    ridge: float = 3.0,
) -> ToxicityModel:
    """Train on the ``text`` of the ``docs`` whose ``doc_id`` has a ``label`` in ``labels``.

    Exact and near duplicates count as one example. At most ``max_labelled`` examples are used,
    without truncation. Spark counts n-grams per class and selects every feature that passes the
    G-test. Examples stay in a table and executors aggregate the gradients, so the driver holds
    only model-sized arrays.

    Null ids, null labels and extra columns are ignored. Conflicting labels resolve to 1, and
    duplicate documents count once. If there are no toxic examples, as with empty tables, every
    text scores 0.
    """
    examples = materialize(sample_distinct_examples(docs, labels, max_labelled))
    features, ratios = _select_discriminative_features(examples)
    encoded, metrics = materialize_with_metrics(
        map_stream(
            examples, partial(_encode_examples, features), "label int, features binary"
        ),
        clean=F.count_if(F.col("label") == 0),
        toxic=F.count_if(F.col("label") == 1),
        size=F.sum(F.length("features")),
    )
    if not metrics["toxic"]:
        return ToxicityModel(features, ratios, np.zeros(len(features)), -np.inf)
    targets = smoothed_targets(metrics["clean"], metrics["toxic"])
    num_tasks = min(_NUM_COUNT_TASKS, 1 + metrics["size"] // _FITTING_TASK_BYTES)

    def compute_gradients_and_loss(model: LinearModel) -> np.ndarray:
        map_fn = partial(
            _compute_partial_gradients,
            LinearModel(model.weights * ratios, model.bias),
            targets,
        )
        sums = map_stream(encoded.coalesce(num_tasks), map_fn, "sums binary")
        if num_tasks > 1:
            sums = map_stream(sums.repartition(1), _sum_partials, "sums binary")
        return np.frombuffer(sums.collect()[0].sums) * np.append(ratios, [1, 1])

    linear_model = fit_logistic(compute_gradients_and_loss, len(features), ridge)
    return ToxicityModel(features, ratios, linear_model.weights, linear_model.bias)


def _compute_partial_gradients(
    model: LinearModel, targets: np.ndarray, batches: Batches
) -> Iterator[Columns]:
    """Compute one task's gradient and loss sums for ``fit_logistic``, using binary features."""
    sums = np.zeros(len(model.weights) + 2)
    for batch in batches:
        data, offsets = get_bytes_and_offsets(batch["features"])
        features = data.view(np.int32)
        rows = np.repeat(range(len(batch)), np.diff(offsets) // 4)
        logits = np.bincount(rows, model.weights[features], len(batch)) + model.bias
        unquantized = losses_and_gradients(logits, targets[batch["label"].to_numpy()])
        losses, gradients = (
            np.rint(np.divide(unquantized, _QUANTIZATION_STEP)) * _QUANTIZATION_STEP
        )
        np.add.at(sums, features, gradients[rows])
        sums[-2:] += gradients.sum(), losses.sum()
    yield {"sums": [sums.tobytes()]}


def _sum_partials(batches: Batches) -> Iterator[Columns]:
    partial_sums = (
        np.frombuffer(sums) for batch in batches for sums in batch["sums"].to_pylist()
    )
    yield {"sums": [sum(partial_sums).tobytes()]}


def _select_discriminative_features(
    examples: DataFrame,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that pass the G-test and their ratios, most significant first."""
    counts = map_stream(
        examples.coalesce(_NUM_COUNT_TASKS),
        _count_ngrams,
        "first_feature int, totals array<long>, counts binary",
    )
    scored = counts.groupBy("first_feature").applyInArrow(
        _score_feature_block, "feature long, ratio double, evidence double"
    )
    ranked = scored.toArrow().sort_by(
        [("evidence", "descending"), ("feature", "ascending")]
    )
    return ranked["feature"].to_numpy(), ranked["ratio"].to_numpy()


def _count_ngrams(batches: Batches) -> Iterator[Columns]:
    """Count one task's texts by feature and class, in blocks that are aggregated independently."""
    counts = np.zeros(2 * _FEATURES, np.int32)
    for batch in batches:
        rows, features = _extract_ngram_features(batch["text"])
        np.add.at(counts, 2 * features + batch["label"].to_numpy()[rows], np.int32(1))
    blocks = counts.reshape(-1, 2 * _BLOCK_FEATURES)
    yield {
        "first_feature": range(0, _FEATURES, _BLOCK_FEATURES),
        "totals": [[counts[0::2].sum(), counts[1::2].sum()]] * len(blocks),
        "counts": [pa.compress(block, "zstd", asbytes=True) for block in blocks],
    }


def _score_feature_block(parts: pa.Table) -> pa.Table:
    counts = np.zeros((_BLOCK_FEATURES, 2), np.int32)
    for compressed in parts["counts"].to_pylist():
        partial_counts = pa.decompress(compressed, counts.nbytes, "zstd")
        counts += np.frombuffer(partial_counts, np.int32).reshape(-1, 2)
    totals = np.sum(parts["totals"].to_pylist(), axis=0) + 1
    class_proportions = totals / totals.sum()
    expected = np.maximum(counts.sum(axis=1, keepdims=True), 1) * class_proportions
    g_stat = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
    selected = np.flatnonzero(g_stat >= _MIN_EVIDENCE)
    # Smooth in proportion to class size so rare n-grams are not biased toward the minority class.
    clean, toxic = np.log((counts[selected] + 2 * class_proportions) / totals).T
    offset = parts["first_feature"][0].as_py()
    return pa.table(
        {
            "feature": offset + selected,
            "ratio": toxic - clean,
            "evidence": g_stat[selected],
        }
    )


def _encode_examples(features: np.ndarray, batches: Batches) -> Iterator[Columns]:
    feature_index = _FeatureIndex(features)
    for batch in batches:
        rows, indices = feature_index.found_in(batch["text"])
        offsets = 4 * lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
        indices_by_row = indices[np.argsort(rows, kind="stable")].astype(np.int32)
        yield {
            "label": batch["label"],
            "features": binary_array(indices_by_row, offsets),
        }


class _FeatureIndex:
    """Maps selected features to consecutive indices, in the order given."""

    def __init__(self, features: np.ndarray) -> None:
        self._numbers = np.full(_FEATURES, -1, np.min_scalar_type(-len(features) - 1))
        self._numbers[features] = np.arange(len(features))
        self._buckets = np.zeros(_BUCKETS, bool)
        self._buckets[features % _BUCKETS] = True

    def found_in(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row, feature index) pairs found in ``texts``."""
        rows, features = _extract_ngram_features(texts, self._buckets)
        indices = self._numbers[features]
        return rows[indices >= 0], indices[indices >= 0]


def _extract_ngram_features(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, feature) pairs, optionally filtered by ``bucket_mask``."""
    code_points, offsets = _to_normalized_code_points(texts)
    hashes, pairs = code_points * _HASH_MULTIPLIER, []
    for length in range(2, max(GRAM_LENGTHS) + 1):
        hashes = hashes[:-1]
        hashes += code_points[length - 1 :]
        hashes *= _HASH_MULTIPLIER
        if length not in GRAM_LENGTHS:
            continue
        buckets = hashes >> np.uint32(32 - _BUCKET_BITS)
        if bucket_mask is None:
            positions = np.arange(len(buckets))
        else:
            positions = np.flatnonzero(bucket_mask.take(buckets))
        rows = find_segment_indices(offsets, positions)
        in_bounds = positions + length <= offsets[rows + 1]
        pairs.append((rows << _BUCKET_BITS | buckets[positions])[in_bounds])
    unique_pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    rows = unique_pairs >> _BUCKET_BITS
    buckets = unique_pairs & (_BUCKETS - 1)
    is_frequent = (counts > 1) & (counts * _FREQUENT_WITHIN >= np.diff(offsets)[rows])
    return np.append(rows, rows[is_frequent]), np.append(
        buckets, buckets[is_frequent] + _BUCKETS
    )


def _to_normalized_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets of lowercased, space-padded texts, with punctuation as spaces."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    padded = pc.binary_join_element_wise("", lowercased, "", " ")
    normalized = (
        get_bytes_and_offsets(padded)[0]
        .tobytes()
        .translate(LOWERCASE_PUNCTUATION_TABLE)
    )
    code_points = np.frombuffer(normalized.decode().encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(pc.utf8_length(padded).to_numpy())
