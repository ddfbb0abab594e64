"""Exact top-k search by inner product, with the threshold algorithm (Fagin, Lotem and Naor, 2001).

Candidates and queries are partitioned into blocks, and each task searches one pair of blocks. It
sorts the candidates by every dimension and scans each list in descending order for positive query
components and ascending order for negative ones. Every candidate seen is scored in full. The values
at the current scan depth give an upper bound on the score of any unseen candidate, so a query
terminates once that bound falls below its k-th best score.

Termination depends on the data: it is early for few or skewed dimensions, and late for many
uniformly distributed ones. The result is exact either way.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges
from tallyhouse.llm.tiles import tiles_of_column, tiles_of_row
from tallyhouse.llm.vectors import to_matrix
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.sources.scratch import checkpoint

# If both vectors have a squared norm below this limit, their inner product fits in 64 bits.
_MAX_SQUARED_NORM = 2.0**62
_NO_SCORE = np.iinfo(np.int64).min
_SCORE_BATCH_SIZE = 2**20


class TopKResult(NamedTuple):
    """The top candidates' `rows` and `scores` for each query, and its final scan `depth`.

    Unfilled ranks have a row index of -1.
    """

    rows: np.ndarray
    scores: np.ndarray
    depth: np.ndarray


def quantize(vector_col: str, scale: float) -> Column:
    """Compute `floor(scale * x)` per component in double precision, or null on 64-bit overflow."""
    scaled = F.transform(F.col(vector_col), lambda x: x.cast("double") * scale)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**63, F.floor(x)))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = False,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    query_block: int = 1024,
    candidate_block: int = 16_384,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Vectors hold integers, so scores are exact. Ties go to the smaller id. A row is dropped if its
    id, vector or any component is null, or if its norm is 2**31 or more, since scores could
    overflow. Shorter vectors are zero-padded. Each id must identify one vector, and duplicate rows
    are removed. The block sizes bound per-task memory and do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = (
        _select_valid_vectors(df, id_col, vector_col) for df in (queries, candidates)
    )
    height = max(math.ceil(queries.count() / query_block), 1)
    width = max(math.ceil(candidates.count() / candidate_block), 1)
    grid = ("vec_id", height, width)
    query_tiles_df = queries.selectExpr(
        "*", f"explode({tiles_of_row(*grid)}) AS tile", "true AS asks"
    )
    tiles_df = query_tiles_df.union(
        candidates.selectExpr("*", f"explode({tiles_of_column(*grid)})", "false")
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("vec_id")
        ids = tile["vec_id"].to_numpy()
        is_query = tile["asks"].to_numpy()
        vectors = to_matrix(tile["vector"]).astype(np.int64)
        top_k = threshold_search(
            vectors[is_query], vectors[~is_query], k + exclude_own_id
        )
        query_idx, rank_idx = np.nonzero(top_k.rows >= 0)
        matches = pa.table(
            {
                "query_id": ids[is_query][query_idx],
                "vec_id": ids[~is_query][top_k.rows[query_idx, rank_idx]],
                "score": top_k.scores[query_idx, rank_idx],
            }
        )
        if exclude_own_id:
            return matches.filter(pc.not_equal(matches["query_id"], matches["vec_id"]))
        return matches

    matches_df = tiles_df.groupBy("tile").applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    return top_n_per_group(matches_df, "query_id", "score DESC, vec_id", k).select(
        "query_id", "rank", "vec_id", "score"
    )


def threshold_search(queries: np.ndarray, candidates: np.ndarray, k: int) -> TopKResult:
    """Run the threshold algorithm, vectorized over all queries. Ties go to the earlier candidate."""
    num_candidates = len(candidates)
    k = min(k, len(candidates))
    shape = (len(queries), k)
    top_k = TopKResult(
        np.full(shape, -1), np.full(shape, _NO_SCORE), np.zeros(len(queries), np.int64)
    )
    sorted_rows = np.argsort(candidates, axis=0, kind="stable")
    sorted_values = np.take_along_axis(candidates, sorted_rows, axis=0)
    is_seen = np.zeros(num_candidates, bool)
    active = np.arange(len(queries))
    depth = 0

    while len(active) and depth < num_candidates:
        scan_range = slice(depth, depth := min(depth + 1 + depth // 2, num_candidates))
        weights = queries[active]
        is_positive = weights > 0
        is_negative = weights < 0
        # An all-zero query scans no list, so score all remaining candidates at the final depth.
        is_scanned = np.full(num_candidates, depth == num_candidates)
        is_scanned[sorted_rows[::-1][scan_range, is_positive.any(axis=0)]] = True
        is_scanned[sorted_rows[scan_range, is_negative.any(axis=0)]] = True
        new_rows = np.flatnonzero(is_scanned & ~is_seen)
        is_seen[new_rows] = True

        batch_size = max(_SCORE_BATCH_SIZE // len(active), 1)
        for start in range(0, len(new_rows), batch_size):
            rows = new_rows[start : start + batch_size]
            _update_top_k(
                top_k, active, rows, _inner_products(weights, candidates[rows])
            )

        upper_bounds = (
            weights
            * np.where(is_positive, sorted_values[-depth], sorted_values[depth - 1])
        ).sum(axis=1)
        top_k.depth[active] = depth
        # Use >= because an unseen candidate that equals the k-th score could still win the tie.
        active = active[upper_bounds >= top_k.scores[active, -1]]
    return top_k


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    return checkpoint(
        df.select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<long>"))
        .toDF("vec_id", "vector")
        .filter(f"vec_id IS NOT NULL AND {squared_norm} < {_MAX_SQUARED_NORM}")
        .selectExpr("vec_id", "cast(vector AS array<int>)")
        .distinct()
    )


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster float64 math when sums stay below 2**53."""
    upper_bound = float(np.abs(queries).sum(axis=1).max()) * np.abs(candidates).max(
        initial=0
    )
    if upper_bound >= 2**53:
        return queries @ candidates.T
    return (queries.astype(float) @ candidates.astype(float).T).astype(np.int64)


def _update_top_k(
    top_k: TopKResult, active: np.ndarray, rows: np.ndarray, scores: np.ndarray
) -> None:
    """Update `top_k` in place with the scored `rows` that outrank a query's k-th best candidate."""
    k = top_k.rows.shape[1]
    kth_row = top_k.rows[active, -1:]
    kth_score = top_k.scores[active, -1:]
    query_idx, candidate_idx = np.nonzero(
        (scores > kth_score) | ((scores == kth_score) & (rows < kth_row))
    )
    updated_queries, new_counts = np.unique(active[query_idx], return_counts=True)

    all_queries = np.concatenate([np.repeat(updated_queries, k), active[query_idx]])
    all_rows = np.concatenate(
        [top_k.rows[updated_queries].ravel(), rows[candidate_idx]]
    )
    all_scores = np.concatenate(
        [top_k.scores[updated_queries].ravel(), scores[query_idx, candidate_idx]]
    )
    order = np.lexsort((all_rows, ~all_scores, all_queries))
    top_idx = order[
        concat_ranges(
            lengths_to_offsets(new_counts + k)[:-1], np.full(len(updated_queries), k)
        )
    ]
    top_k.rows[updated_queries] = all_rows[top_idx].reshape(-1, k)
    top_k.scores[updated_queries] = all_scores[top_idx].reshape(-1, k)
