"""Mix sources to target weights by Sainte-Laguë apportionment, using only built-in Spark functions.

Each source's documents are shuffled with a seed, concatenated once per allowed repeat, and split
into fixed-size blocks. Candidate blocks are ranked by the quotients `target / 1, 3, 5, ...`, and
the highest are assigned to shards in rank order. Each shard therefore gets an integer quota per
source that follows the weights, and rounding errors do not accumulate across shards. The quotas are
then filled with the source's blocks in seeded random order.

Full blocks cannot meet a target that is smaller than one block or exceeds the source's supply of
full blocks. Such a source is preallocated its exact token target, with a partial last block, as is
any source that is used in full. The remaining budget is apportioned among the other sources.

No step moves a whole source into one task, and the list of sources may be too large to collect.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import named
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.ordering import with_cumulative_offsets
from tallyhouse.operators.joins import lookup_join, materialize_for_join
from tallyhouse.operators.ranking import with_group_row_number, with_global_row_number
from tallyhouse.sources.scratch import checkpoint

_MAX_DEFAULT_BLOCK_SIZE = 2048
_MIN_DEFAULT_BLOCKS = 2**16


class Mix(NamedTuple):
    """A read plan for a data loader, with per-shard and per-document summaries.

    `pieces`: `shard`, `source`, `block`, `doc_id`, `repeat` (zero-based), `first_token`, `tokens`.
    `quotas`: `shard`, `source`, `blocks` (the source's block count in that shard).
    `documents`: `doc_id`, `source`, `size`, `source_size`, `target`, `taken` (tokens sampled).
    """

    block_size: int
    pieces: DataFrame
    quotas: DataFrame
    documents: DataFrame


def word_count(text_col: str) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null text."""
    return F.regexp_count(text_or_empty(text_col), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 1,
    shards: int = 16,
    block_size: int | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
) -> Mix:
    """Sample `budget_share` times the total token count, split by `weights` (source, `weight`).

    Each target is capped at `max_repeats` times the source's size, and the excess is redistributed
    to the other sources by weight. No token is repeated until its whole source is in the mix, and
    at most one document per source is truncated. Unless `block_size` is set, blocks are 2,048
    tokens long, or shorter if that would give fewer than 65,536 blocks.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and a
    source with duplicate weights uses the largest. Null or negative sizes count as 0. Duplicate
    rows and rows with a null ID are separate documents. The result is independent of partitioning.
    """
    if min(max_repeats, shards, block_size or 1) < 1 or budget_share < 0:
        raise ValueError(
            "Repeats, shards and block size must be positive, and the budget too"
        )
    # Wrap the source in an array to make the join key null-safe.
    join_key = F.array(F.col(source_col)).alias("key")
    size = F.greatest(F.col(size_col).cast("long"), F.lit(0)).alias("size")
    docs = docs.select(join_key, F.col(id_col).alias("doc_id"), size)
    docs = docs.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    docs = with_cumulative_offsets(docs, ["key", "draw", "doc_id", "size"])

    weights = weights.select(join_key, F.col("weight").cast("double"))
    sources, budget = _compute_token_targets(docs, weights, budget_share, max_repeats)
    block_size = block_size or int(
        min(max(budget // _MIN_DEFAULT_BLOCKS, 1), _MAX_DEFAULT_BLOCK_SIZE)
    )
    sources = _with_available_tokens(sources, block_size, max_repeats)
    slots = _allocate_blocks(sources, block_size, shards)
    docs = lookup_join(docs, materialize_for_join(sources), "key")
    selected = _select_blocks(slots, seed)
    pieces = _split_docs_by_block(docs, block_size, max_repeats).join(
        selected, ["key", "block"]
    )

    sampled_tokens = pieces.groupBy("position").agg(*named(taken="sum(tokens)"))
    source_expr = "key[0] AS source"
    return Mix(
        block_size,
        pieces.selectExpr(
            "shard", source_expr, "block", "doc_id", "repeat", "first_token", "tokens"
        ),
        slots.groupBy("shard", F.expr(source_expr)).agg(*named(blocks="count(*)")),
        docs.join(sampled_tokens, "position", "left").selectExpr(
            "doc_id",
            source_expr,
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
        ),
    )


def _compute_token_targets(
    docs: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> tuple[DataFrame, float]:
    """Return each source's token `target` and the sum of all targets."""
    weights = weights.filter("weight > 0 AND weight < double('inf')")
    sources = checkpoint(
        docs.groupBy("key")
        .agg(*named(source_size="sum(size)", source_start="min(start)"))
        .join(weights.groupBy("key").agg(*named(weight="max(weight)")), "key", "left")
        .fillna({"weight": 0.0})
    )
    weight = F.col("weight")
    cap = F.when(weight > 0, F.col("source_size") * max_repeats).otherwise(0)

    # `rate` is tokens per unit of weight. Each iteration redistributes the capped sources' excess.
    rate = 0.0
    while True:
        is_capped = cap <= weight * rate
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        remaining_budget = budget_share * (total_tokens or 0) - (capped_tokens or 0)
        if not uncapped_weight or remaining_budget / uncapped_weight <= rate:
            break
        rate = remaining_budget / uncapped_weight
    targets = sources.withColumn("target", F.least(cap, weight * rate)).drop("weight")
    return targets, (capped_tokens or 0) + (uncapped_weight or 0) * rate


def _with_available_tokens(
    sources: DataFrame, block_size: int, max_repeats: int
) -> DataFrame:
    """Add each source's available tokens (`offer`) and its preallocation flag (`is_seated`)."""
    target = "bigint(round(target))"
    full_block_tokens = f"(source_size * {max_repeats} DIV {block_size}) * {block_size}"
    return sources.selectExpr(
        "*",
        f"{target} > 0 AND ({target} < {block_size} OR {target} >= {full_block_tokens}) AS is_seated",
    ).selectExpr(
        "*", f"if(is_seated OR target = 0, {target}, {full_block_tokens}) AS offer"
    )


def _allocate_blocks(sources: DataFrame, block_size: int, shards: int) -> DataFrame:
    """Return one row per block slot, with its source, index in that source (`turn`) and `shard`."""
    preallocated_tokens, remaining_tokens = sources.selectExpr(
        "sum(offer) FILTER (WHERE is_seated)",
        "sum(target) FILTER (WHERE NOT is_seated)",
    ).first()
    open_slots = round((remaining_tokens or 0) / block_size)
    total_tokens = (preallocated_tokens or 0) + open_slots * block_size

    # Generate block indices in chunks so that a large source is spread over many tasks.
    chunk_size = 4096
    size_expr = f"least(offer - turn * {block_size}, {block_size}) AS size"
    candidates = (
        sources.filter("offer > 0")
        .selectExpr("*", f"(offer + {block_size - 1}) DIV {block_size} AS blocks")
        .selectExpr("*", f"explode(sequence(0, blocks - 1, {chunk_size})) AS first")
        .repartition(
            sources.sparkSession.sparkContext.defaultParallelism, "key", "first"
        )
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {chunk_size}, blocks) - 1)) AS turn",
        )
        .selectExpr(
            "key",
            "turn",
            "is_seated",
            size_expr,
            "-target / (2 * turn + 1) AS minus_quotient",
        )
    )
    order_by = ["minus_quotient", "key"]
    apportioned = with_global_row_number(
        candidates.filter("NOT is_seated"), order_by, "seat"
    ).filter(f"seat <= {open_slots}")
    # Split shards by token count so that partial blocks do not leave some shards nearly empty.
    slots = with_cumulative_offsets(
        candidates.filter("is_seated").unionByName(apportioned.drop("seat")), order_by
    )
    shard_expr = f"int(start * {shards} DIV {max(total_tokens, 1)}) AS shard"
    return checkpoint(slots.selectExpr("key", "turn", "size", shard_expr))


def _select_blocks(slots: DataFrame, seed: int) -> DataFrame:
    """Shuffle each source's first `n` blocks into its `n` slots, keeping any partial block last."""
    hash_expr = f"xxhash64({seed}, key, turn) AS draw"
    blocks = slots.selectExpr("key", "turn AS block", "size", hash_expr)
    ranked = with_group_row_number(
        blocks, "key", [F.desc("size"), "draw", "block"], "number"
    )
    ranked = ranked.selectExpr("key", "block", "number - 1 AS turn")
    return ranked.join(slots.drop("size"), ["key", "turn"])


def _split_docs_by_block(
    docs: DataFrame, block_size: int, max_repeats: int
) -> DataFrame:
    """Split documents at block boundaries for each repeat, up to the source's available tokens."""
    blocks_expr = f"sequence(low DIV {block_size}, (low + length - 1) DIV {block_size})"
    return (
        docs.filter("size > 0")
        .selectExpr("*", f"explode(sequence(0, {max_repeats - 1})) AS repeat")
        .selectExpr("*", "start - source_start + repeat * source_size AS low")
        .filter("low < offer")
        .selectExpr("*", "least(size, offer - low) AS length")
        .selectExpr("*", f"explode({blocks_expr}) AS block")
        .selectExpr("*", f"greatest(block * {block_size} - low, 0) AS first_token")
        .selectExpr(
            "*",
            f"least((block + 1) * {block_size} - low, length) - first_token AS tokens",
        )
    )
