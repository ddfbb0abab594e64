"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

1. Deduplicate identical texts and compute each shingle's exact document frequency.
2. Compute each text's signature by consistent weighted sampling and split it into LSH bands.
3. Group texts that share a band around a representative, their *hub*. Verify each candidate group
   in tiles of bounded size, emitting only enough edges to connect it rather than all pairs.
4. If a group spans several tiles and is still disconnected, compare its smaller components with
   the rest of the group, so that no match is missed however large a bucket is.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import named
from tallyhouse.llm import arrays
from tallyhouse.llm.columns import text_fingerprint, text_or_empty, valid_text
from tallyhouse.llm.tallies import ShardLookup, Layout, totals
from tallyhouse.llm.texts import (
    TextBytes,
    hash_normalized_words,
    hash_shingles,
    split_batch,
)
from tallyhouse.llm.tiles import tiles_of_column, tiles_of_row
from tallyhouse.llm.weighted_minhash import WeightedMinHash
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import lookup_join, materialize_for_join
from tallyhouse.sources.scratch import checkpoint

# `shingles` and `weights` cover only shingles shared with other texts. `novelty` is the ratio of
# unique to shared shingle weight, and `load` is the text's contribution to a tile's size.
_PROFILE_SCHEMA = (
    "node long, total double, novelty double, load long, "
    "bands array<long>, shingles array<long>, weights array<float>"
)
_MIN_LOAD = 1024
# Weights are single-precision, so a similarity exactly at the threshold may round to just below it.
_ROUNDING_TOLERANCE = 1e-7


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. The defaults miss 1 in 20,000 pairs at the threshold, fewer above it.

    `shard_bytes` (bytes of text) and `tile_load` (shingles) bound per-task memory. They do not
    affect matches between texts that share a band.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    seed: int = 0
    shard_bytes: int = 8 * 2**20
    tile_load: int = 2**18

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    @property
    def max_novelty(self) -> float:
        """Upper bound on a matching pair's novelty sum, since similarity <= `1 / (1 + sum)`."""
        return 1 / (self.threshold - _ROUNDING_TOLERANCE) - 1


def near_duplicate_classes(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's duplicate cluster: `doc_id`, `class_id`, `kept`, `copy_of`, `n_rows`.

    Texts match if the weighted Jaccard similarity of their shingles reaches the threshold. A
    shingle's weight is `(1 + ln tf) * (1 + log((1 + n) / (1 + df)))`, where `n` and `df` count
    distinct texts in the whole corpus. The IDF logarithm uses base `1 + n`, so the rarest shingle
    has at most twice the weight of the most common. Otherwise, similarity would fall as a text
    gained more near duplicates. Word comparison ignores case and ASCII punctuation.

    `class_id` is the smallest ID in the connected component, and that document is marked `kept`.
    `copy_of` is the smallest ID with identical text. A text shorter than a shingle forms a single
    shingle. A text with no words matches only identical texts, with null treated as empty.
    Duplicate rows are collapsed and counted in `n_rows`. IDs must be integers that each identify
    one text. Rows with a null ID never match and produce a single kept row with a null `class_id`.
    """
    docs = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    docs = docs.withColumn(
        "digest", F.when(F.col("doc_id").isNotNull(), text_fingerprint("text"))
    )
    doc_digests = checkpoint(
        docs.select(
            "doc_id", "digest", F.octet_length(text_or_empty("text")).alias("bytes")
        )
        .groupBy("doc_id", "digest", "bytes")
        .agg(*named(n_rows="count(*)"))
    )
    distinct_texts = checkpoint(
        doc_digests.filter("doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(*named(copy_of="min(doc_id)", bytes="max(bytes)"))
    )
    text_count, text_bytes = distinct_texts.selectExpr(
        "count(*)", "coalesce(sum(bytes), 0)"
    ).first()
    layout = Layout.fitting(docs.sparkSession, text_bytes, settings.shard_bytes)
    profiles = checkpoint(
        _build_profiles(docs.filter("doc_id IS NOT NULL"), layout, text_count, settings)
    )

    clusters = materialize_for_join(
        _cluster_duplicates(profiles, settings).selectExpr("node AS copy_of", "label")
    )
    return lookup_join(
        lookup_join(doc_digests, distinct_texts.drop("bytes"), "digest"),
        clusters,
        "copy_of",
    ).selectExpr(
        "doc_id",
        "coalesce(label, copy_of) AS class_id",
        "doc_id <=> coalesce(label, copy_of) AS kept",
        "copy_of",
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per duplicate cluster (the smallest ID), plus all rows with a null ID."""
    clusters = near_duplicate_classes(docs, settings, id_col, text_col)
    duplicates = materialize_for_join(
        clusters.filter("NOT kept OR n_rows > 1").select("doc_id", "kept")
    )

    def join_on_id(ids: DataFrame, how: str) -> DataFrame:
        condition = F.col(f"docs.{id_col}") == F.col("ids.doc_id")
        return docs.alias("docs").join(ids.alias("ids"), condition, how)

    unique_docs = join_on_id(duplicates, "anti")
    repeated_ids = duplicates.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(join_on_id(repeated_ids, "semi").dropDuplicates([id_col]))


def _build_profiles(
    docs: DataFrame, layout: Layout, text_count: int, settings: MinHashSettings
) -> DataFrame:
    """Compute weights and signatures for distinct texts with enough shared shingles to match."""
    texts = (
        docs.select("digest", "doc_id", valid_text("text").alias("text"))
        .mapInArrow(_deduplicate_word_lists, "digest binary, node long, words binary")
        .withColumn("shard", layout.shard_of("digest"))
        .repartition("shard")
        .groupBy("shard", "digest")
        .agg(*named(node="min(node)", words="first(words)"))
    )

    def extract_shingles(shard: pa.Table) -> Iterator[np.ndarray]:
        for word_lists in split_batch(shard["words"]):
            yield _count_shingles(word_lists, settings.shingle_words)[0]

    def compute_shard_signatures(
        shard: pa.Table, shard_frequencies: pa.Table
    ) -> pa.Table:
        frequencies = ShardLookup(shard_frequencies)
        nodes = shard["node"].to_numpy()
        tables = []
        for word_lists in split_batch(shard["words"]):
            batch_nodes, nodes = np.split(nodes, [len(word_lists)])
            tables.append(
                _compute_signatures(
                    batch_nodes, word_lists, frequencies, text_count, settings
                )
            )
        return pa.concat_tables(tables)

    blocks = layout.blocks_by_shard(texts, extract_shingles)
    doc_frequencies = layout.answers(
        blocks, totals(blocks, at_least=2).toDF("key", "value")
    )
    return (
        texts.groupBy("shard")
        .cogroup(doc_frequencies.groupBy("shard"))
        .applyInArrow(compute_shard_signatures, _PROFILE_SCHEMA)
    )


def _deduplicate_word_lists(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch and encode its words as four-byte hashes to reduce shuffle size."""
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        codes = batch["digest"].dictionary_encode().indices.to_numpy()
        order = np.lexsort((ids, codes))
        is_first = np.empty(len(ids), bool)
        is_first[order] = arrays.run_start_mask(codes[order])
        start = 0
        for texts in split_batch(batch["text"]):
            rows = batch.slice(start, len(texts)).filter(
                is_first[start : start + len(texts)]
            )
            start += len(texts)
            words, offsets = hash_normalized_words(rows["text"])
            packed = TextBytes(
                words.astype("<u4").view(np.uint8), 4 * offsets
            ).to_arrow()
            columns = [rows["digest"], rows["doc_id"], packed.cast(pa.binary())]
            yield pa.record_batch(columns, ["digest", "node", "words"])


def _count_shingles(word_lists: pa.Array, shingle_words: int) -> tuple[np.ndarray, ...]:
    """Return each text's distinct shingles as 56-bit hashes, with their counts and row offsets."""
    data, offsets = TextBytes.of(word_lists)
    hashes, offsets = hash_shingles(data.view("<u4"), offsets // 4, shingle_words)
    return arrays.row_value_counts((hashes >> 8).view(np.int64), offsets)


def _compute_signatures(
    nodes: np.ndarray,
    word_lists: pa.Array,
    frequencies: ShardLookup,
    text_count: int,
    settings: MinHashSettings,
) -> pa.Table:
    keys, counts, offsets = _count_shingles(word_lists, settings.shingle_words)
    doc_frequency = np.maximum(frequencies[keys], 1)
    idf = 1 + np.log((1 + text_count) / (1 + doc_frequency)) / np.log(1 + text_count)
    weights = ((1 + np.log(counts)) * idf).astype(np.float32)
    is_shared = doc_frequency > 1
    shared_weight, unique_weight = (
        arrays.row_sums(weights * mask, offsets) for mask in (is_shared, ~is_shared)
    )
    can_match = (shared_weight > 0) & (
        unique_weight <= settings.max_novelty * shared_weight
    )

    keep_mask = is_shared & np.repeat(can_match, np.diff(offsets))
    lengths = arrays.row_sums(keep_mask, offsets)[can_match].astype(np.int64)
    keys, weights, offsets = (
        keys[keep_mask],
        weights[keep_mask],
        arrays.lengths_to_offsets(lengths),
    )
    nodes = nodes[can_match]
    shared_weight = shared_weight[can_match]
    unique_weight = unique_weight[can_match]

    # Sample a text's unique shingles as a single key with their total weight, which preserves all
    # similarities. The key is negative, so it cannot collide with a shingle hash.
    synthetic_keys = ~(arrays.mix64(nodes) >> 1).view(np.int64)
    sampler = WeightedMinHash(settings.bands, settings.band_size, settings.seed)
    bands = np.empty((len(nodes), settings.bands), np.int64)
    for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
        row_keys = np.append(keys[start:end], synthetic_keys[row])
        row_weights = np.append(weights[start:end], unique_weight[row])
        bands[row] = sampler.band_keys(
            row_keys[row_weights > 0], row_weights[row_weights > 0]
        )
    return pa.table(
        {
            "node": nodes,
            "total": shared_weight + unique_weight,
            "novelty": unique_weight / shared_weight,
            "load": np.maximum(lengths, _MIN_LOAD),
            "bands": arrays.matrix_to_list_array(bands),
            "shingles": arrays.to_list_array(keys, offsets),
            "weights": arrays.to_list_array(weights, offsets),
        }
    )


def _cluster_duplicates(profiles: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return each matched `node` with its `label`, the smallest node in its connected component."""
    groups = _build_candidate_groups(profiles, settings)
    # Replicate the hub to every tile of its group to connect the tiles.
    tiles_expr = "if(node = hub, sequence(0, tiles - 1), array(pmod(xxhash64(hub, node), tiles)))"
    assignments = groups.selectExpr(
        "hub",
        f"explode({tiles_expr}) AS tile",
        "node",
        "node AS label",
        "true AS probes",
    )
    labels = materialize_for_join(
        _label_components(_verify_candidates(assignments, profiles, settings))
    )

    multi_tile_groups = lookup_join(groups.filter("tiles > 1"), labels, "node")
    multi_tile_groups = checkpoint(
        multi_tile_groups.withColumn("label", F.coalesce("label", "node"))
    )
    if multi_tile_groups.isEmpty():
        return labels
    extra_edges = checkpoint(
        _verify_candidates(
            _assign_cross_component_tiles(multi_tile_groups, settings),
            profiles,
            settings,
        )
    )
    return (
        labels
        if extra_edges.isEmpty()
        else _label_components(extra_edges.union(labels))
    )


def _label_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).selectExpr("node", "component AS label")


def _build_candidate_groups(
    profiles: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Pair each `hub` with every candidate `node` in its buckets, including itself.

    A bucket's hub is its text with the lowest novelty, which is the most likely to match the
    others. `tiles` is the number of tiles the group needs.
    """
    entries = profiles.selectExpr("explode(bands) AS bucket", "node", "novelty", "load")
    hubs = (
        entries.groupBy("bucket")
        .agg(*named(least="min(struct(novelty, node))", texts="count(*)"))
        .filter("texts > 1")
        .selectExpr("bucket", "least.node AS hub", "least.novelty AS hub_novelty")
    )
    members = checkpoint(
        lookup_join(entries, hubs, "bucket", how="inner")
        .filter(F.col("novelty") + F.col("hub_novelty") <= settings.max_novelty)
        .select("hub", "node", "novelty", "load")
        .distinct()
    )
    tile_counts = (
        members.filter("node <> hub")
        .groupBy("hub")
        .agg(*named(tiles=f"least(ceil(sum(load) / {settings.tile_load}), count(*))"))
    )
    return checkpoint(lookup_join(members, tile_counts, "hub", how="inner"))


def _assign_cross_component_tiles(
    groups: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Assign tiles pairing each text outside its group's largest component with its candidates."""
    components = groups.groupBy("hub", "label").agg(*named(load="sum(load)"))
    largest = components.groupBy("hub").agg(
        *named(largest="max(struct(load, label)).label")
    )
    groups = checkpoint(
        lookup_join(groups, largest, "hub").selectExpr(
            "*", "label <> largest AS outside"
        )
    )
    grids = groups.groupBy("hub").agg(
        *named(
            height=f"ceil(sum(load) FILTER (WHERE outside) / {settings.tile_load})",
            width=f"ceil(sum(load) / {settings.tile_load})",
            least_novelty="min(novelty) FILTER (WHERE outside)",
        )
    )
    candidates = lookup_join(groups, grids, "hub").filter(
        F.col("novelty") + F.col("least_novelty") <= settings.max_novelty
    )

    def assign_tiles(df: DataFrame, tiles_fn: Callable, is_probe: bool) -> DataFrame:
        tile_expr = f"explode({tiles_fn('node', 'height', 'width')}) AS tile"
        return df.selectExpr("hub", tile_expr, "node", "label", f"{is_probe} AS probes")

    probe_side = assign_tiles(candidates.filter("outside"), tiles_of_row, is_probe=True)
    return probe_side.union(assign_tiles(candidates, tiles_of_column, is_probe=False))


def _verify_candidates(
    assignments: DataFrame, profiles: DataFrame, settings: MinHashSettings
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        edges = np.array(list(_find_tile_links(tile, settings)), np.int64).reshape(
            -1, 2
        )
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    tiles = profiles.drop("bands", "load").join(
        materialize_for_join(assignments), "node"
    )
    return tiles.groupBy("hub", "tile").applyInArrow(find_edges, "a long, b long")


def _find_tile_links(
    tile: pa.Table, settings: MinHashSettings
) -> Iterator[tuple[int, int]]:
    """Compare each probe with the texts in other components and yield the merged label pairs."""
    labels = tile["label"].to_numpy().copy()
    novelty = tile["novelty"].to_numpy()
    total_weight = tile["total"].to_numpy()
    probes = np.flatnonzero(tile["probes"].to_numpy())
    keys, offsets = arrays.from_list_array(tile["shingles"])
    weights = arrays.from_list_array(tile["weights"])[0]
    lengths = np.diff(offsets)
    distinct_keys, columns = np.unique(keys, return_inverse=True)
    probe_weights = np.zeros(len(distinct_keys), np.float32)
    unvisited = np.ones(len(labels), bool)

    for probe in probes[np.argsort(novelty[probes])]:
        unvisited[probe] = False
        can_match = unvisited & (novelty + novelty[probe] <= settings.max_novelty)
        candidates = np.flatnonzero(can_match & (labels != labels[probe]))
        if not len(candidates):
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        candidate_entries = arrays.concat_ranges(
            offsets[candidates], lengths[candidates]
        )
        probe_weights[columns[probe_slice]] = weights[probe_slice]
        min_weights = np.minimum(
            probe_weights[columns[candidate_entries]], weights[candidate_entries]
        )
        probe_weights[columns[probe_slice]] = 0

        intersection = arrays.row_sums(
            min_weights, arrays.lengths_to_offsets(lengths[candidates])
        )
        similarity = intersection / (
            total_weight[probe] + total_weight[candidates] - intersection
        )
        matched_labels = np.unique(
            labels[candidates[similarity >= settings.threshold - _ROUNDING_TOLERANCE]]
        )
        yield from ((labels[probe], label) for label in matched_labels)
        labels[np.isin(labels, matched_labels)] = labels[probe]
