"""Detect near-duplicate embeddings with an inverted multi-index.

Each vector is a *resident* of its nearest cell and *probes* those of its `depth` nearest cells with
an equal or higher cell id, so each pair is compared in at most one cell. `depth` is increased until
the target recall is met. Cells are verified in bounded-size tiles, which emit per-vector link counts
and just enough edges to preserve connectivity, rather than every matching pair.

A cell skewed by a cluster of near-duplicates is assigned an *anchor*. Vectors within half the
threshold angle of the anchor are all linked, so their links are counted without pairwise comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import named
from tallyhouse.llm.arrays import lengths_to_offsets, to_list_array
from tallyhouse.llm.columns import (
    broadcast_model,
    hash_sample_prefilter,
    with_arrow_columns,
)
from tallyhouse.llm.multi_index import MultiIndex
from tallyhouse.llm.tiles import tiles_of_column, tiles_of_row
from tallyhouse.llm.vectors import IS_FINITE, select_id_and_vector, to_matrix
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import lookup_join, materialize_for_join
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources.scratch import checkpoint

_LINK_RESULT_SCHEMA = "node long, links long, root long"
_BATCH_ROWS = 256
_MIN_CODEWORDS = 8
_SAMPLES_PER_CODEWORD = 16


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the index.

    Codebooks are fitted on at most `sample_size` vectors and sized for `cell_size` vectors per cell.
    Recall is measured by comparing `recall_queries` sampled vectors against all rows. `block_size`
    bounds each side of a tile and does not affect results.
    """

    threshold: float = 0.9
    target_recall: float = 0.99
    cell_size: int = 512
    sample_size: int = 16_384
    recall_queries: int = 512
    block_size: int = 2048
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.target_recall <= 1):
            raise ValueError(
                "The threshold and the target recall must be above 0 and at most 1"
            )


def embedding_duplicate_classes(
    df: DataFrame,
    settings: IndexSettings = IndexSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return one row per vector with `vec_id`, `n_links`, `component_id`, `kept` and `recall`.

    Two vectors are linked if the index selects them as a candidate pair and their double-precision
    cosine similarity meets the threshold. Identical vectors are always linked. `component_id` is
    the smallest id in the connected component, and that vector is marked `kept`. `recall` is the
    fraction of the sampled queries' true links found by the index, or null if they have none.

    Vectors that are null or zero, contain a null or non-finite element, or have a null id are kept
    and never linked. Shorter vectors are zero-padded. Each id must be an integer identifying a
    single vector. Duplicate rows count once.
    """
    is_valid = f"vec_id IS NOT NULL AND {IS_FINITE} AND exists(vector, x -> x <> 0)"
    members = checkpoint(
        select_id_and_vector(df, id_col, vector_col)
        .selectExpr("vec_id", f"if({is_valid}, vector, NULL) AS vector")
        .distinct()
        .selectExpr(
            "*", "array(xxhash64(vector), xxhash64(size(vector), vector)) AS digest"
        )
    )
    vectors = checkpoint(
        members.filter("vector IS NOT NULL")
        .groupBy("digest")
        .agg(*named(node="min(vec_id)", copies="count(*)", vector="first(vector)"))
    )
    link_results, recall = _search_neighbours(vectors.drop("digest"), settings)

    degrees = link_results.groupBy("node").agg(*named(links="sum(links)"))
    edges = (
        link_results.filter("node <> root")
        .selectExpr("node AS a", "root AS b")
        .distinct()
    )
    linked = degrees.join(connected_components(edges), "node", "left")
    per_vector = vectors.drop("vector").join(linked, "node", "left")
    return lookup_join(members.drop("vector"), per_vector, "digest").select(
        "vec_id",
        *named(
            n_links="coalesce(copies - 1, 0) + coalesce(links, 0)",
            component_id="coalesce(component, node, vec_id)",
            kept="vec_id <=> coalesce(component, node, vec_id)",
        ),
        F.lit(recall).cast("double").alias("recall"),
    )


def _search_neighbours(
    vectors: DataFrame, settings: IndexSettings
) -> tuple[DataFrame, float | None]:
    """Return the link results for the distinct vectors, along with the measured recall."""
    spark = vectors.sparkSession
    count, dimensions = vectors.selectExpr("count(*)", "max(size(vector))").first()
    if not count:
        return spark.createDataFrame([], _LINK_RESULT_SCHEMA), None

    sample = _sample_vectors(vectors, count, dimensions, settings)
    n_codewords = min(
        math.isqrt(count // settings.cell_size), len(sample) // _SAMPLES_PER_CODEWORD
    )
    index = MultiIndex.fit(sample[1], max(n_codewords, _MIN_CODEWORDS), settings.seed)
    index_bc = broadcast_model(spark, index)
    depth, recall = _tune_probe_depth(vectors, index_bc, *sample, settings)

    def assign_cells(batch: pa.Array) -> Iterator[list]:
        cells = index_bc.value.nearest_cells(
            _normalise_vectors(to_matrix(batch, dimensions)), depth
        )
        is_probed = cells >= cells[:, :1]
        yield [
            to_list_array(cells[is_probed], lengths_to_offsets(is_probed.sum(axis=1)))
        ]

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, dimensions, settings.threshold)

    indexed = checkpoint(
        with_arrow_columns(vectors, F.col("vector"), assign_cells, "cells array<int>")
    )
    probes = indexed.selectExpr(
        "posexplode(cells) AS (step, cell)", "node", "copies", "vector"
    )
    cell_sizes = probes.filter("step = 0").groupBy("cell").count()
    skewed_cells = materialize_for_join(
        cell_sizes.filter(f"count > {settings.block_size}").select("cell")
    )
    regular, skewed = (
        lookup_join(probes, skewed_cells, "cell", how=how) for how in ("anti", "semi")
    )
    anchored = checkpoint(_assign_anchors(skewed, dimensions, settings))
    probes = union_all([regular, anchored])
    tiles = _assign_tiles(probes, settings.block_size).groupBy("cell", "grid", "tile")
    link_results = tiles.applyInArrow(verify_tile, _LINK_RESULT_SCHEMA).union(
        _infer_anchor_links(anchored)
    )
    return checkpoint(link_results), recall


def _sample_vectors(
    vectors: DataFrame, count: int, dimensions: int, settings: IndexSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Sample the rows with the lowest seeded hashes and return their ids and unit vectors."""
    sample_hash = F.xxhash64(F.lit(settings.seed), "node")
    is_candidate = hash_sample_prefilter(sample_hash, settings.sample_size, count)
    sample = (
        vectors.filter(is_candidate)
        .orderBy(sample_hash)
        .limit(settings.sample_size)
        .toArrow()
    )
    return sample["node"].to_numpy(), _normalise_vectors(
        to_matrix(sample["vector"], dimensions)
    )


def _tune_probe_depth(
    vectors: DataFrame,
    index_bc: Broadcast,
    ids: np.ndarray,
    sample: np.ndarray,
    settings: IndexSettings,
) -> tuple[int, float | None]:
    """Return the number of cells to probe and the resulting recall against brute-force search.

    Most true links are well above the threshold and easy to find, so the depth must first meet the
    target recall on synthetic pairs that lie exactly on the threshold.
    """
    index = index_bc.value
    ids = ids[: settings.recall_queries]
    queries = sample[: settings.recall_queries]
    originals = np.resize(sample, (4 * settings.recall_queries, sample.shape[1]))
    rotated = _rotate_vectors(
        originals, sample, settings.threshold, np.random.default_rng(settings.seed)
    )

    depth = 1
    while True:
        depth = min(4 * depth, index.cell_count)
        steps = _first_match_depths(
            index.nearest_cells(originals, depth), index.nearest_cells(rotated, depth)
        )
        boundary_recall = np.cumsum(np.bincount(steps, minlength=depth + 1))[
            :depth
        ] / len(steps)
        if boundary_recall[-1] < settings.target_recall:
            continue
        links = _count_true_links_by_depth(
            vectors, index_bc, ids, queries, depth, settings.threshold
        )
        recall = (
            np.cumsum(links)[:depth] / links.sum() if links.any() else np.ones(depth)
        )
        if len(
            passing_steps := np.flatnonzero(
                np.minimum(boundary_recall, recall) >= settings.target_recall
            )
        ):
            return int(passing_steps[0]) + 1, (
                float(recall[passing_steps[0]]) if links.any() else None
            )


def _rotate_vectors(
    unit_vectors: np.ndarray,
    sample: np.ndarray,
    cosine: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Rotate each vector by `acos(cosine)` in a random direction along which the sample varies."""
    left, right = rng.choice(sample, (2, len(unit_vectors)))
    tangents = left - right + 1e-6 * rng.normal(size=unit_vectors.shape)
    tangents -= (tangents * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return _normalise_vectors(
        cosine * unit_vectors + math.sqrt(1 - cosine**2) * _normalise_vectors(tangents)
    )


def _first_match_depths(left_cells: np.ndarray, right_cells: np.ndarray) -> np.ndarray:
    """Return the zero-based probe step that finds each pair, or the number of steps if none does."""
    probed_cells = np.where(
        left_cells[:, :1] <= right_cells[:, :1], left_cells, right_cells
    )
    is_match = probed_cells == np.maximum(left_cells[:, :1], right_cells[:, :1])
    return np.where(is_match.any(axis=1), is_match.argmax(axis=1), left_cells.shape[1])


def _count_true_links_by_depth(
    vectors: DataFrame,
    index_bc: Broadcast,
    ids: np.ndarray,
    queries: np.ndarray,
    depth: int,
    threshold: float,
) -> np.ndarray:
    """Find the queries' links by brute force and count them by the probe step that would find them."""
    query_cells = index_bc.value.nearest_cells(queries, depth)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = np.zeros(depth + 1, np.int64)
        for batch in batches:
            for chunk in pa.table(batch).to_batches(16 * _BATCH_ROWS):
                unit_vectors = _normalise_vectors(
                    to_matrix(chunk["vector"], queries.shape[1])
                )
                is_link = (queries @ unit_vectors.T >= threshold) & (
                    ids[:, None] != chunk["node"].to_numpy()
                )
                has_link = is_link.any(axis=0)
                cells = index_bc.value.nearest_cells(unit_vectors[has_link], depth)
                for query in np.flatnonzero(is_link.any(axis=1)):
                    steps = _first_match_depths(
                        query_cells[[query]], cells[is_link[query, has_link]]
                    )
                    links += np.bincount(steps, minlength=depth + 1)
        yield pa.record_batch(
            {"step": np.flatnonzero(links), "links": links[links > 0]}
        )

    totals = (
        vectors.mapInArrow(count_links, "step long, links long")
        .groupBy("step")
        .sum("links")
    )
    steps, links = (column.to_numpy() for column in totals.toArrow().columns)
    return np.bincount(steps, links, depth + 1)


def _assign_anchors(
    probes: DataFrame, dimensions: int, settings: IndexSettings
) -> DataFrame:
    """Pick one resident per cell as its `anchor` and flag the vectors that are `close` to it."""
    # The margin keeps every pair of close vectors above the threshold despite rounding error.
    min_cosine = math.cos(math.acos(settings.threshold) / 2) + 1e-9

    def is_close(pairs: pa.StructArray) -> Iterator[list]:
        vectors, anchors = (
            _normalise_vectors(to_matrix(side, dimensions)) for side in pairs.flatten()
        )
        yield [(vectors * anchors).sum(axis=1) >= min_cosine]

    anchor_agg = named(drawn="min_by(struct(node, vector AS centre), xxhash64(node))")
    probes = lookup_join(
        probes, probes.filter("step = 0").groupBy("cell").agg(*anchor_agg), "cell"
    )
    probes = with_arrow_columns(
        probes, F.struct("vector", "drawn.centre"), is_close, "close boolean"
    )
    return probes.withColumn("anchor", F.col("drawn.node")).drop("drawn")


def _infer_anchor_links(anchored: DataFrame) -> DataFrame:
    """Count links between probes and residents that are both close to their cell's anchor."""
    close = anchored.filter("close").drop("vector")
    cell_totals = close.groupBy("cell").agg(
        *named(visiting="sum(copies)", resident="sum(if(step = 0, copies, 0))")
    )
    links_expr = "if(step = 0, visiting - copies, resident) AS links"
    return lookup_join(close, cell_totals, "cell").selectExpr(
        "node", links_expr, "anchor AS root"
    )


def _assign_tiles(probes: DataFrame, block_size: int) -> DataFrame:
    """Assign tiles covering each probe-resident pair in a cell, unless both are close to the anchor.

    Probes close to the anchor use a separate `grid`. Oversized grids are split into multiple tiles.
    """
    base_cols = ("cell", "node", "copies", "vector")
    queries = probes.selectExpr(
        *base_cols, "if(close, 1, 0) AS grid", "if(step = 0, 'home', 'guest')"
    )
    residents = probes.filter("step = 0").selectExpr(
        *base_cols, "explode(if(NOT close, array(0, 1), array(0)))", "'resident'"
    )
    assignments = queries.union(residents).toDF(*base_cols, "grid", "role")
    grid_shape = named(
        height=f"ceil(count_if(role <> 'resident') / {block_size})",
        width=f"ceil(count_if(role = 'resident') / {block_size})",
    )
    oversized = (
        assignments.groupBy("cell", "grid")
        .agg(*grid_shape)
        .filter("height > 1 OR width > 1")
    )
    tile_args = ("node", "height", "width")
    tiles_expr = f"if(role = 'resident', {tiles_of_column(*tile_args)}, {tiles_of_row(*tile_args)})"
    return (
        lookup_join(assignments, materialize_for_join(oversized), "cell", "grid")
        .fillna({"height": 1, "width": 1})
        .filter("height > 0 AND width > 0")
        .selectExpr(*assignments.columns, f"explode({tiles_expr}) AS tile")
    )


def _find_tile_links(tile: pa.Table, dimensions: int, threshold: float) -> pa.Table:
    """Return each linked vector's link count, weighted by `copies`, and its tile-local root."""
    nodes, first_rows, row_to_node = np.unique(
        tile["node"].to_numpy(), return_index=True, return_inverse=True
    )
    copies = tile["copies"].to_numpy()[first_rows]
    vectors = _rescale_vectors(to_matrix(tile["vector"].take(first_rows), dimensions))
    norms = np.linalg.norm(vectors, axis=1)
    role = tile["role"].to_numpy()
    residents = row_to_node[role == "resident"]
    probe_rows = np.flatnonzero(role != "resident")
    targets = vectors[residents].T

    links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for batch in np.split(probe_rows, range(_BATCH_ROWS, len(probe_rows), _BATCH_ROWS)):
        probes = row_to_node[batch]
        cosines = vectors[probes] @ targets / np.outer(norms[probes], norms[residents])
        row, column = np.nonzero(cosines >= threshold)
        # Two residents of the same cell are compared in both directions; count the pair once.
        keep_pair = (role[batch] == "guest")[row] | (probes[row] < residents[column])
        src = probes[row[keep_pair]]
        dst = residents[column[keep_pair]]
        np.add.at(links, src, copies[dst])
        np.add.at(links, dst, copies[src])
        _union_components(roots, src, dst)
    return pa.table({"node": nodes, "links": links, "root": nodes[roots]}).filter(
        links > 0
    )


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge edges into `roots` in place, mapping each node to the lowest index in its component."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale by a power of two to keep squares in floating-point range without changing cosines."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
