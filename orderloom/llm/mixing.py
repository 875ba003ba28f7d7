"""Mixing sources to target weights by capped water-filling, in built-in expressions only.

Every source fills at a rate in proportion to its weight until the budget is spent. One that reaches
its greatest number of epochs is clamped there, and the others share its excess. A source is then
repeated whole as often as its target allows. For the rest, its documents queue in a seeded order.

Nothing is sorted to find where that last epoch ends. The plan is one row for each source, so the
texts themselves are mixed where they lie.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.frames import attach, union_by_name
from orderloom.operators.sequences import with_window_measures, position, running_sum
from orderloom.scratch import materialize, materialize_with_metrics

_SPACE = r"\x20\x09-\x0D"
_SAMPLE_HASH_BITS = 62


@dataclass(frozen=True)
class MixPlan:
    """What a mix takes of each source.

    Attributes:
        sources: ``source``, ``source_size`` and ``target``. A source is taken whole for ``epochs``.
            Once more come its documents that draw less than ``last_draw``, and ``rest`` words of
            the ``tied_rows`` that draw exactly that.
        documents: ``doc_id``, ``source``, ``size`` and ``draw`` of each row that was planned for.
        has_ties: whether several rows share the last draw of any source.
    """

    sources: DataFrame
    documents: DataFrame
    seed: int
    has_ties: bool

    def takings(self) -> DataFrame:
        """One row for each document, with the words ``taken`` of it, repeats counted.

        They are ``copies`` whole copies, and a partial one of ``part_words``.
        """
        return self._with_copies(self.documents, F.col("size")).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size") + F.col("part_words")).alias("taken"),
            "source",
            "copies",
            "part_words",
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """The mix itself: ``doc_id``, ``source``, ``epoch`` and ``text`` of each copy taken.

        ``docs`` are the documents that were planned for. Epochs count from 1. A partial copy is the
        text as written up to the end of its last word. A text without words is never taken.
        """
        worded = _with_sample_hash(docs, self.seed).where(
            F.col("text").rlike(f"[^{_SPACE}]")
        )
        count = F.col("copies") + (F.col("part_words") > 0).cast("int")
        words = F.split("text", f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
        part = F.array_join(F.slice(words, 1, F.col("part_words").cast("int")), "")
        text = F.when(F.col("epoch") <= F.col("copies"), F.col("text")).otherwise(part)
        return (
            self._with_copies(worded, _word_count())
            .withColumn(
                "epoch", F.explode(F.when(count > 0, F.sequence(F.lit(1), count)))
            )
            .select("doc_id", "source", "epoch", text.alias("text"))
        )

    def _with_copies(self, rows: DataFrame, size: Column) -> DataFrame:
        draw, last = F.col("draw"), F.col("last_draw")
        planned = attach(rows, self.sources, "source")
        rest = F.col("rest")
        is_whole = (draw < last) | ((draw == last) & (rest >= size))
        return (
            _allocate_budget_to_ties(planned, size) if self.has_ties else planned
        ).withColumns(
            {
                "copies": F.col("epochs") + F.when(is_whole, 1).otherwise(0),
                "part_words": F.when((draw == last) & (rest < size), rest).otherwise(0),
            }
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> MixPlan:
    """Share ``budget`` times all words of ``docs`` among their sources, by ``weights``.

    ``docs`` has ``doc_id``, ``source`` and ``text``, and ``weights`` has ``source`` and ``weight``.
    Words are cut at ASCII white space. No target passes ``max_epochs`` times its source's size, so
    a budget that the sources cannot hold stays partly unspent. Each source gives its target to the
    nearest word, for which one of its documents is taken in part. The choice depends only on the
    ``seed``, the ids and the texts, so reruns and retried tasks agree under any partitioning.

    Null is a source like any other. A source without a positive, finite weight gets nothing, and
    repeated weights add up. Null and empty texts have size 0, and long ones count whole. Rows that
    repeat both id and text, null ids included, queue one behind the other, so the target is met
    however many they are. Other columns are ignored, and no documents give no rows.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "budget must not be negative, and max_epochs must be positive."
        )
    documents = materialize(
        _with_sample_hash(docs, seed).withColumn("size", _word_count()).drop("text")
    )
    sizes = documents.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    weight = F.col("weight").cast("double")
    given = weights.where((weight > 0) & (weight < float("inf")))
    given = given.groupBy("source").agg(F.sum(weight).alias("weight"))
    weighed = materialize(attach(sizes, given, "source", "left").fillna(0.0, "weight"))

    cap = F.col("source_size") * float(max_epochs)
    target = F.least(cap, weight * _solve_water_filling(weighed, cap, budget))
    words = F.round(target).cast("long")
    epoch = F.greatest("source_size", F.lit(1))
    sources = weighed.withColumns(
        {
            "target": target,
            "epochs": _integer_divide(words, epoch),
            "rest": words % epoch,
        }
    )
    planned = attach(
        sources.drop("rest"),
        _find_sampling_cutoffs(documents, sources),
        "source",
        "left",
    )
    plan, seen = materialize_with_metrics(
        planned, ties=F.count_if(F.col("tied_rows") > 1)
    )
    return MixPlan(plan, documents, seed, bool(seen["ties"]))


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Deal the weights of ``cycle`` out to the sources in code-point order, with null last."""
    sources = materialize(
        docs.select("source", F.isnull("source").alias("is_last")).distinct()
    )
    ranked = with_window_measures(sources, [], ["is_last", "source"], place=position())
    turn = ((F.col("place") - 1) % len(cycle)).cast("int")
    return ranked.select("source", F.lit(list(map(float, cycle)))[turn].alias("weight"))


def _solve_water_filling(sources: DataFrame, cap: Column, budget: float) -> float:
    """The words that an unclamped source gets for each unit of its weight.

    A pass clamps all sources that the level has reached and shares the rest of the budget among the
    others, which raises the level. It is one aggregate, so there may be any number of sources.
    """
    level, weight = 0.0, F.col("weight")
    brim = F.try_divide(cap, weight)
    while True:
        is_open = brim > level
        words, clamped, open_weight, next_brim = sources.agg(
            F.sum("source_size"),
            F.zeroifnull(F.sum(F.when(~is_open, cap))),
            F.sum(F.when(is_open, weight)),
            F.min(F.when(is_open, brim)),
        ).first()
        if open_weight is None:
            return level
        level = max(level, (budget * words - clamped) / open_weight)
        if level <= next_brim:
            return level


def _find_sampling_cutoffs(documents: DataFrame, sources: DataFrame) -> DataFrame:
    """Where the ``rest`` of each source runs out: its ``last_draw``, ``rest`` and ``tied_rows``.

    The draws of n documents are cut into √n bins. Sums find the bin, and then the draw within it.
    So no task sees more than about √n rows of a source, however much of the corpus it holds.
    """
    width = (
        _integer_divide(F.lit(2**_SAMPLE_HASH_BITS), F.ceil(F.sqrt("documents"))) + 1
    )
    binned = attach(
        documents, sources.select("source", "rest", width.alias("width")), "source"
    )
    binned = binned.withColumn("bin", _integer_divide(F.col("draw"), F.col("width")))
    last_bins = materialize(_find_budget_cutoff(binned, "bin").drop("tied_rows"))
    in_last_bin = attach(binned.drop("rest"), last_bins, ["source", "bin"])
    return _find_budget_cutoff(in_last_bin, "draw").withColumnRenamed(
        "draw", "last_draw"
    )


def _find_budget_cutoff(rows: DataFrame, step: str) -> DataFrame:
    """Each source's first ``step`` that its ``rest`` does not cover, and the rest left there."""
    steps = rows.groupBy("source", step, "rest").agg(
        F.sum("size").alias("words"), F.count("*").alias("tied_rows")
    )
    before = F.sum("words").over(Window.partitionBy("source").orderBy(step)) - F.col(
        "words"
    )
    left = steps.withColumn("rest", F.col("rest") - before)
    return left.where(F.col("rest").between(0, F.col("words") - 1)).drop("words")


def _allocate_budget_to_ties(planned: DataFrame, size: Column) -> DataFrame:
    """Give each row with its source's last draw only the ``rest`` that those ahead of it leave.

    Such rows are copies, so any order among them gives the same mix. They may be a large part of
    the corpus, which is why their running sum is cut into slices.
    """
    is_tied = F.col("draw").eqNullSafe(F.col("last_draw"))
    numbers = {"turn": F.monotonically_increasing_id(), "own": size}
    tied = materialize(planned.where(is_tied).withColumns(numbers))
    queued = with_window_measures(
        tied, ["source"], ["turn"], reached=running_sum(F.col("own"))
    )
    left = F.greatest(F.col("rest") - F.col("reached") + F.col("own"), F.lit(0))
    return union_by_name(
        planned.where(~is_tied), queued.withColumn("rest", left).select(planned.columns)
    )


def _with_sample_hash(docs: DataFrame, seed: int) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    draw = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", text), 64 - _SAMPLE_HASH_BITS
    )
    return docs.select("doc_id", "source", text.alias("text"), draw.alias("draw"))


def _word_count() -> Column:
    return F.regexp_count("text", F.lit(f"[^{_SPACE}]+")).cast("long")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    """Whole-number division. Doubles would round the large ones."""
    return F.call_function("div", dividend, divisor)
