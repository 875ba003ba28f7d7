"""Exact top-k search by inner product over a sharded corpus of integer vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from orderloom.llm.ball_tree import NO_SCORE, BallTreeNode, TopKSearch
from orderloom.operators.frames import get_parallelism, union_by_name
from orderloom.scratch import materialize
from orderloom.shipping import ship_package

# ``score`` is the inner product clamped to a long. ``excess`` is the overflow, as sortable bytes.
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
        "excess": pa.binary(),
    }
)
_WAVE_GROWTH = 8
# Target size of a shard or query block, stored as doubles. Both are replicated for every
# (shard, block) pair, so larger groups reduce shuffle volume.
_GROUP_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64
# Smaller shards do not justify the overhead of a separate task.
_MIN_SHARD_ROWS = 1024
# Inner products fit in 64 bits when both squared norms are below this limit.
_MAX_SQUARED_NORM = 9.2e18
# Conservative bound on an inner product's rounding error, relative to its sum of absolute terms.
_ROUNDING_TOLERANCE = 1e-9


def quantize(vector: Column | str, steps: int = 256) -> Column:
    """Return ``floor(steps * x)`` for each component, as a double to avoid integer overflow."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * steps
        # Doubles with a magnitude of 2^53 or more are already integers.
        return F.when(
            F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    shard_rows: int | None = None,
    block_rows: int | None = None,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer-valued ``vector``, stored as integers or as doubles
    of any magnitude. A query never matches its own id, and ties are broken by the smaller id. Each
    task holds one shard of about ``shard_rows`` vectors, as a ball tree, and one block of about
    ``block_rows`` queries. Both default to 32 MB, regardless of vector width. Shards are searched
    in waves that grow eightfold. Each wave uses the kth best scores so far as thresholds, so it
    prunes more and returns few rows. Shard and block sizes do not affect the result.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. A pair whose
    inner product overflows 64 bits gets its exact rank and a null ``score``. Shorter vectors are
    zero-padded. Ids are deduplicated, keeping the smallest vector. Other columns are ignored, and
    an empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    ship_package(corpus.sparkSession)
    corpus, num_shards = _dealt(
        corpus, "shard", shard_rows, tasks=get_parallelism(corpus.sparkSession)
    )
    queries, num_blocks = _dealt(queries, "block", block_rows, extra_numbers=2 * k)
    queries = queries.withColumnRenamed("vec_id", "query_id")
    rank_window = Window.partitionBy("query_id").orderBy(
        F.desc("score"), F.desc("excess"), "vec_id"
    )

    def search_shard(asked: pa.Table, stored: pa.Table) -> pa.Table:
        return (
            _search_shard(asked, stored, k)
            if len(asked) and len(stored)
            else _RESULT_SCHEMA.empty_table()
        )

    null_long = F.lit(None).cast("long")
    queries_with_thresholds = queries.withColumns(
        {"vec_id": null_long, "score": null_long}
    )
    previous_results = []
    for wave in _iter_shard_waves(num_shards):
        wave_queries = queries_with_thresholds.withColumn("shard", _explode_range(wave))
        wave_corpus = corpus.where(F.col("shard").between(wave[0], wave[-1]))
        candidates = (
            wave_queries.groupBy("shard", "block")
            .cogroup(
                wave_corpus.withColumn(
                    "block", _explode_range(range(num_blocks))
                ).groupBy("shard", "block")
            )
            .applyInArrow(
                search_shard, "query_id long, vec_id long, score long, excess binary"
            )
        )
        ranked = union_by_name(candidates, *previous_results).withColumn(
            "rank", F.row_number().over(rank_window)
        )
        top_k = materialize(ranked.where(F.col("rank") <= k))
        queries_with_thresholds = queries.join(
            top_k.where(F.col("rank") == k), "query_id", "left"
        )
        previous_results = [top_k]
    score = F.when(F.col("excess") == F.lit(_encode_sort_key(0)), F.col("score"))
    return top_k.select("query_id", "rank", "vec_id", score.alias("score"))


def group_count(num_rows: int, width: int, tasks: int = 1) -> int:
    """Return the group count for rows of ``width`` values, based on memory and ``tasks``."""
    groups_for_memory = -(-num_rows * (8 * width + _ROW_OVERHEAD_BYTES) // _GROUP_BYTES)
    return max(1, groups_for_memory, min(tasks, -(-num_rows // _MIN_SHARD_ROWS)))


def _dealt(
    df: DataFrame,
    group_col: str,
    rows_per_group: int | None,
    *,
    tasks: int = 1,
    extra_numbers: int = 0,
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with a hash-based group id, and the group count."""
    is_integral = isinstance(df.schema["vector"].dataType.elementType, IntegralType)
    vector = F.col("vector").cast("array<long>" if is_integral else "array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < np.inf)
    valid_vectors = df.where(F.col("vec_id").isNotNull() & is_finite)
    deduplicated = materialize(
        valid_vectors.groupBy(F.col("vec_id").cast("long")).agg(
            F.min(vector).alias("vector")
        )
    )
    num_rows, width = deduplicated.agg(
        F.count("*"), F.zeroifnull(F.max(F.size("vector")))
    ).first()
    if rows_per_group:
        num_groups = max(1, -(-num_rows // rows_per_group))
    else:
        num_groups = group_count(num_rows, width + extra_numbers, tasks)
    return (
        deduplicated.withColumn(
            group_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_groups)).cast("int")
        ),
        num_groups,
    )


def _iter_shard_waves(num_shards: int) -> Iterator[range]:
    wave = range(1)
    while wave:
        yield wave
        wave = range(wave.stop, min(num_shards, wave.stop + len(wave) * _WAVE_GROWTH))


def _explode_range(values: range) -> Column:
    return F.explode(F.sequence(F.lit(values[0]), F.lit(values[-1])))


def _search_shard(asked: pa.Table, stored: pa.Table, k: int) -> pa.Table:
    """Search one shard, using the ball tree for pairs whose products cannot overflow 64 bits."""
    width = max(
        pc.max(pc.list_value_length(t["vector"])).as_py() for t in (asked, stored)
    )
    queries, large_queries = _split_by_norm(asked, width)
    points, large_points = _split_by_norm(stored, width)
    searches = (
        (_search_tree, queries, points),
        (_search_arbitrary_precision, queries, large_points),
        (_search_arbitrary_precision, large_queries, stored),
    )
    return pa.concat_tables(
        search(left, right, width, k)
        for search, left, right in searches
        if len(left) and len(right)
    )


def _split_by_norm(table: pa.Table, width: int) -> tuple[pa.Table, pa.Table]:
    matrix = _to_truncated_matrix(table["vector"], width)
    fits_int64 = np.einsum("ij,ij->i", matrix, matrix) < _MAX_SQUARED_NORM
    return table.filter(fits_int64), table.filter(~fits_int64)


def _search_tree(asked: pa.Table, stored: pa.Table, width: int, k: int) -> pa.Table:
    """Return the matches that outrank each query's threshold (its ``score`` and ``vec_id``)."""
    query_ids = asked["query_id"].to_numpy()
    threshold_scores = np.maximum(
        asked["score"].fill_null(NO_SCORE).to_numpy(), NO_SCORE
    )
    threshold_ids = asked["vec_id"].fill_null(0).to_numpy()
    search = TopKSearch(
        query_ids,
        _to_truncated_matrix(asked["vector"], width),
        threshold_scores,
        threshold_ids,
        k,
    )
    search.run(
        BallTreeNode.around(
            stored["vec_id"].to_numpy(), _to_truncated_matrix(stored["vector"], width)
        )
    )

    is_threshold = (search.scores == threshold_scores[:, None]) & (
        search.ids == threshold_ids[:, None]
    )
    is_new = ~is_threshold & (search.scores > NO_SCORE)
    columns = [
        query_ids[np.nonzero(is_new)[0]],
        search.ids[is_new],
        search.scores[is_new],
    ]
    return pa.table(
        [*columns, pa.repeat(_encode_sort_key(0), is_new.sum())], schema=_RESULT_SCHEMA
    )


@np.errstate(over="ignore", invalid="ignore")
def _search_arbitrary_precision(
    asked: pa.Table, stored: pa.Table, width: int, k: int
) -> pa.Table:
    """Find each query's top ``k`` with Python integers, after pruning by floating-point bounds."""
    ids = stored["vec_id"].to_numpy()
    points = _to_padded_matrix(stored["vector"], width)
    float_points = points.astype(float)
    to_python_int = np.frompyfunc(int, 1, 1)
    tolerances = _ROUNDING_TOLERANCE * np.abs(float_points)
    results = []
    for query_id, query in zip(
        asked["query_id"].to_pylist(), _to_padded_matrix(asked["vector"], width)
    ):
        approx_scores = float_points @ query
        error = tolerances @ np.abs(query.astype(float))
        is_candidate = ids != query_id
        if is_candidate.sum() > k and np.isfinite(approx_scores + error).all():
            is_candidate &= (
                approx_scores + error
                >= np.partition((approx_scores - error)[is_candidate], -k)[-k]
            )
        products = to_python_int(points[is_candidate]) @ to_python_int(query)
        for neg_product, vec_id in sorted(zip(-products, ids[is_candidate].tolist()))[
            :k
        ]:
            score = min(max(-neg_product, -(2**63)), 2**63 - 1)
            results.append(
                (query_id, vec_id, score, _encode_sort_key(-neg_product - score))
            )
    return pa.Table.from_struct_array(pa.array(results, pa.struct(_RESULT_SCHEMA)))


def _encode_sort_key(excess: int) -> bytes:
    """Encode an integer with a signed length prefix, so byte order matches numeric order."""
    num_bytes = (excess.bit_length() + 7) // 8
    payload = (excess % 256**num_bytes).to_bytes(num_bytes, "big")
    return (2**15 + (num_bytes if excess > 0 else -num_bytes)).to_bytes(
        2, "big"
    ) + payload


def _to_truncated_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = _to_padded_matrix(vectors, width, float)
    return np.trunc(matrix, out=matrix)


def _to_padded_matrix(
    vectors: pa.ChunkedArray, width: int, dtype: type | None = None
) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width), dtype or values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
