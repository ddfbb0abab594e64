"""Recommend in-stock products that complement what each customer already owns.

The model learns two signals, each from all net sales.

Range affinity (`fit`) uses each customer's full purchase history across orders. It is the
probability that, given an owned product in one range, another owned product is in a second range.
A customer's range preference (`taste`) is the mean range affinity from the products they own,
smoothed towards the store-wide distribution when their history is short. It is allocated to the
range's products in proportion to their popularity.

Product affinity (`affinity`) is the probability of selecting a second product by sampling a basket
that contains the first, then sampling another item from it. Co-purchase strength (`strength`) is
product affinity multiplied by range affinity, which discounts coincidental pairs.

A product's score is the higher of its share of the customer's range preference and its strongest
co-purchase with an owned product, with recent purchases weighted most. Using the maximum instead
of the sum allows an exact top N without scoring every partner product for every owner. Customers
with no purchases fall back to the store-wide distribution and are recommended best sellers.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import named
from tallyhouse.marts.dimensions import PRODUCT_RANGE, join_product_attributes
from tallyhouse.operators.cooccurrence import Baskets
from tallyhouse.operators.joins import lookup_join, materialize_for_join
from tallyhouse.operators.ranking import top_n_per_group, with_group_row_number
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources.scratch import checkpoint

RECOMMENDATIONS = 5
# Smoothing prior: single-item baskets assumed per product, to limit the influence of one sale.
PRIOR_BASKETS = 2
# Smoothing prior: purchases assumed per customer, following the store-wide distribution.
PRIOR_PURCHASES = 3
# Half-life of the recency weight, measured back from the customer's latest purchase.
HALF_LIFE_DAYS = 180
# Weight of preference scores relative to co-purchase scores.
PREFERENCE_WEIGHT = 0.3

# Sum in fixed point so that summation order cannot change a ranking.
_FIXED_POINT_SCALE = 10**12
_RANKING_PAGE_SIZE = 100
# Approximate size of a preference matrix tile: target weights and maximum range affinities.
_TILE_WEIGHTS = 50_000
_TILE_FITS = 4_000_000
_TERM_BATCH_SIZE = 500_000
_AFFINITY = f"votes / (baskets + {PRIOR_BASKETS})"


def recommend(
    lines: DataFrame,
    users: DataFrame,
    products: DataFrame,
    units: DataFrame,
    limit: int = RECOMMENDATIONS,
) -> DataFrame:
    """Return each customer's top `limit` in-stock products, excluding those they already own.

    `goes_with_product_id` is the owned product whose co-purchase score produced the recommendation,
    or null if it came from the customer's range preference.
    """
    ranges = products.selectExpr(
        "product_id", f"xxhash64({', '.join(PRODUCT_RANGE)}) AS range"
    )
    sales = join_product_attributes(lines.filter("is_net_sale"), ranges, "range")
    sales = checkpoint(
        sales.select("user_id", "order_id", "order_date", "product_id", "range")
    )
    customers = users.select("user_id")
    owned = checkpoint(_get_owned_products(sales, customers))
    catalogue = checkpoint(_with_popularity(ranges, units, owned))
    range_affinities = checkpoint(compute_range_affinities(owned, catalogue))

    order_lines = sales.filter("order_id IS NOT NULL")
    baskets = Baskets(
        order_lines.selectExpr("order_id AS basket", "product_id AS item")
    )
    ranked_pairs = _rank_product_pairs(
        _compute_product_affinities(baskets), catalogue, range_affinities
    )
    candidates = [
        _copurchase_candidates(owned, ranked_pairs, limit),
        _preference_candidates(customers, owned, range_affinities, catalogue, limit),
        owned.selectExpr("user_id", "product_id", "true AS is_owned"),
    ]
    if baskets.has_bulk:
        candidates.append(
            _bulk_copurchase_candidates(
                owned, baskets, catalogue, range_affinities, limit
            )
        )
    scored = (
        union_all(candidates)
        .groupBy("user_id", "product_id")
        .agg(*named(best="max(struct(score, owned_id))", is_owned="max(is_owned)"))
        .filter("is_owned IS NULL")
    )
    return top_n_per_group(
        scored, "user_id", "best.score DESC, product_id", limit
    ).selectExpr(
        "user_id",
        "bigint(rank) AS recommendation_rank",
        "product_id",
        "best.score AS score",
        "best.owned_id AS goes_with_product_id",
    )


def compute_range_affinities(owned: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute the affinity (`fit`) of every `from_range` for every `range`.

    A null `from_range` represents the store-wide distribution. Purchase histories are aggregated to
    counts per range before pairing, regardless of their size. Each range also gets one pseudo-count
    spread over the store-wide distribution, so no affinity is zero.
    """
    observed_votes = (
        owned.groupBy("user_id", "range")
        .count()
        .groupBy("user_id")
        .agg(*named(mix="collect_list(struct(range, count))", others="sum(count) - 1"))
        .filter("others > 0")
        .selectExpr("*", "inline(mix) AS (from_range, voters)")
        .selectExpr("*", "inline(mix)")
        .selectExpr(
            "from_range", "range", "voters * (count - int(range = from_range)) / others"
        )
    )
    prior_votes = (
        catalogue.groupBy("range")
        .agg(*named(owners="sum(owners)"))
        .agg(*named(mix="collect_list(struct(range, owners))", everyone="sum(owners)"))
        .selectExpr("*", "explode(array_append(mix.range, bigint(NULL))) AS from_range")
        .selectExpr("*", "inline(mix)")
        .selectExpr("from_range", "range", "owners / everyone AS votes")
    )
    scaled_sum = f"sum(CAST(votes * {_FIXED_POINT_SCALE} AS DECIMAL(28)))"
    affinity = f"double({scaled_sum}) / double(sum({scaled_sum}) OVER (PARTITION BY from_range))"
    return (
        prior_votes.union(observed_votes)
        .groupBy("from_range", "range")
        .agg(*named(fit=affinity))
    )


def _get_owned_products(kept: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer's owned products with a `recency` weight (1 for the latest purchase)."""
    owned = kept.groupBy("user_id", "product_id", "range").agg(
        *named(bought_on="max(order_date)")
    )
    user_stats = owned.groupBy("user_id").agg(
        *named(latest="max(bought_on)", owns="count(*)")
    )
    recency = f"pow(0.5, datediff(latest, bought_on) / {HALF_LIFE_DAYS}) AS recency"
    enriched = lookup_join(
        owned, user_stats.join(customers, "user_id"), "user_id", how="inner"
    )
    return enriched.selectExpr("user_id", "product_id", "range", "owns", recency)


def _with_popularity(
    ranges: DataFrame, units: DataFrame, owned: DataFrame
) -> DataFrame:
    """Add each product's `owners` (add-one smoothed), its `share` of the range, and `in_stock`."""
    on_hand = (
        units.filter("is_on_hand")
        .selectExpr("product_id", "true AS in_stock")
        .distinct()
    )
    owner_counts = (
        ranges.join(owned.groupBy("product_id").count(), "product_id", "left")
        .join(on_hand, "product_id", "left")
        .selectExpr(
            "product_id", "range", "in_stock", "1 + coalesce(count, 0) AS owners"
        )
    )
    totals = owner_counts.groupBy("range").agg(*named(in_range="sum(owners)"))
    return lookup_join(owner_counts, materialize_for_join(totals), "range").selectExpr(
        "*", "owners / in_range AS share"
    )


def _compute_product_affinities(baskets: Baskets) -> DataFrame:
    """Compute `affinity` for each (`owned_id`, `product_id`) pair that shares a non-bulk basket.

    Each item in a multi-item basket contributes a weight of 1, split equally among the other items.
    """
    return lookup_join(baskets.votes(), baskets.items, "item").selectExpr(
        "item AS owned_id", "partner AS product_id", f"{_AFFINITY} AS affinity"
    )


def _rank_product_pairs(
    product_affinities: DataFrame, catalogue: DataFrame, range_affinities: DataFrame
) -> DataFrame:
    """Rank each `owned_id`'s in-stock partners by `strength`, storing the rank in `position`."""
    sources = catalogue.selectExpr("product_id AS owned_id", "range AS from_range")
    pairs = join_product_attributes(
        product_affinities, catalogue.filter("in_stock"), "range"
    )
    pairs = lookup_join(
        lookup_join(pairs, sources, "owned_id"),
        materialize_for_join(range_affinities),
        "from_range",
        "range",
    )
    pairs = checkpoint(
        pairs.selectExpr("owned_id", "product_id", "affinity * fit AS strength")
    )
    return with_group_row_number(
        pairs, "owned_id", [F.desc("strength"), "product_id"], "position"
    )


def _copurchase_candidates(
    owned: DataFrame, ranked_pairs: DataFrame, limit: int
) -> DataFrame:
    """Return enough top partners per owned product to leave `limit` after excluding owned ones."""
    partner_counts = ranked_pairs.groupBy("owned_id").count()
    owned = owned.selectExpr("user_id", "product_id AS owned_id", "recency", "owns")
    sources = lookup_join(owned, partner_counts, "owned_id", how="inner")
    sources = sources.selectExpr("*", f"least(count, owns + {limit}) AS depth")
    return _join_top_ranked(sources, ranked_pairs, "owned_id").selectExpr(
        "user_id", "product_id", "owned_id", "recency * strength AS score"
    )


def _bulk_copurchase_candidates(
    owned: DataFrame,
    baskets: Baskets,
    catalogue: DataFrame,
    range_affinities: DataFrame,
    limit: int,
) -> DataFrame:
    """Return candidates co-purchased only in bulk baskets, without enumerating product pairs.

    Products with the same range and bulk baskets form a group (`kind`) and get the same `votes`
    from those baskets, so groups are paired instead. If a customer owns nothing in a group, its
    top product (`leader`) is eligible. A group ranked below `limit` such groups can therefore be
    pruned, as can a product ranked below `limit` eligible products in its group. A pair that also
    shares a non-bulk basket scores higher in `_copurchase_candidates`.
    """
    members = baskets.items.filter("mask <> 0").withColumnRenamed("item", "product_id")
    members = members.join(
        catalogue.select("product_id", "range", "in_stock"), "product_id"
    )
    min_ids = named(
        kind="min(product_id)", leader="min(product_id) FILTER (WHERE in_stock)"
    )
    groups = checkpoint(members.groupBy("mask", "range").agg(*min_ids))
    members = lookup_join(members, materialize_for_join(groups), "mask", "range")
    members = checkpoint(members.select("product_id", "kind", "baskets", "in_stock"))
    rankings = _rank_product_group_pairs(baskets, groups, range_affinities)

    # Within a group, the same owned product gives the highest score for every candidate.
    source_weight = f"recency / (baskets + {PRIOR_BASKETS}) AS pull"
    best_source = (
        f"max(struct({source_weight}, product_id AS owned_id, recency, baskets))"
    )
    owned_groups = checkpoint(
        lookup_join(owned, members, "product_id", how="inner")
        .groupBy("user_id", "kind")
        .agg(*named(voter=best_source, owns="count(in_stock)"))
    )
    sources = owned_groups.selectExpr("user_id", "kind AS from_kind", "voter.*")
    sources = lookup_join(
        sources,
        owned_groups.groupBy("user_id").agg(*named(kinds="count(*)")),
        "user_id",
    )
    sources = lookup_join(
        sources, rankings.groupBy("from_kind").count(), "from_kind", how="inner"
    )
    sources = sources.selectExpr("*", f"least(count, kinds + {limit}) AS depth")
    candidate_groups = (
        _join_top_ranked(sources, rankings, "from_kind")
        .groupBy("user_id", "kind")
        .agg(
            *named(
                best=f"max(struct(recency * ({_AFFINITY} * fit) AS score, owned_id))"
            )
        )
        .join(owned_groups, ["user_id", "kind"], "left")
        .selectExpr(
            "user_id", "kind", "best.*", f"coalesce(owns, 0) + {limit} AS depth"
        )
    )
    in_stock = members.filter("in_stock").select("kind", "product_id")
    in_stock = with_group_row_number(in_stock, "kind", ["product_id"], "position")
    return _join_top_ranked(candidate_groups, in_stock, "kind").select(
        "user_id", "product_id", "owned_id", "score"
    )


def _rank_product_group_pairs(
    baskets: Baskets, kinds: DataFrame, range_affinities: DataFrame
) -> DataFrame:
    """Rank the in-stock groups (`kind`) that co-occur with each `from_kind` by `votes * fit`."""
    sources = kinds.selectExpr("mask", "kind AS from_kind", "range AS from_range")
    pairs = baskets.bulk_votes(sources, kinds.filter("leader IS NOT NULL"))
    pairs = lookup_join(
        pairs, materialize_for_join(range_affinities), "from_range", "range"
    ).drop("from_range", "range")
    pairs = checkpoint(pairs.selectExpr("*", "votes * fit AS strength"))
    return checkpoint(
        with_group_row_number(
            pairs, "from_kind", [F.desc("strength"), "leader"], "position"
        )
    )


def _preference_candidates(
    customers: DataFrame,
    owned: DataFrame,
    range_affinities: DataFrame,
    catalogue: DataFrame,
    limit: int,
) -> DataFrame:
    """Return the most popular products from ranges that could make a customer's top `limit`."""
    in_stock = catalogue.filter("in_stock").select("range", "product_id", "share")
    rankings = checkpoint(
        with_group_row_number(
            in_stock, "range", [F.desc("share"), "product_id"], "position"
        )
    )
    return _join_top_ranked(
        _compute_range_preferences(customers, owned, range_affinities, rankings, limit),
        rankings,
        "range",
    ).selectExpr(
        "user_id", "product_id", f"{PREFERENCE_WEIGHT} * (taste * share) AS score"
    )


def _compute_range_preferences(
    customers: DataFrame,
    owned: DataFrame,
    range_affinities: DataFrame,
    rankings: DataFrame,
    limit: int,
) -> DataFrame:
    """Compute each customer's preference (`taste`) and retrieval `depth` per candidate range.

    Preferences are the product of two matrices: customer weights per source range, and range
    affinities. Each task computes one tile, a block of customers (`party`) by a block of ranges
    (`band`). All preferences are computed, but only those that survive pruning are emitted as rows.
    """
    weights = (
        owned.groupBy("user_id", *named(from_range="range"))
        .agg(*named(weight=_exact_sum("recency"), owns="count(*)"))
        .union(
            customers.selectExpr("user_id", "bigint(NULL)", f"{PRIOR_PURCHASES}D", "0L")
        )
    )
    affinity_count = range_affinities.count()
    num_range_blocks = 1 + affinity_count // _TILE_FITS
    # Affinities are replicated to every user block, so use larger blocks when there are many.
    user_block_size = max(_TILE_WEIGHTS, affinity_count // num_range_blocks // 4)
    num_user_blocks = 1 + (customers.count() + owned.count()) // user_block_size

    shares = (
        f"coalesce(max(share) FILTER (WHERE position = {n + 1}), 0)"
        for n in range(limit)
    )
    top_products = (
        rankings.filter(f"position <= {limit}")
        .groupBy("range")
        .agg(
            *named(
                leader="min_by(product_id, position)",
                shares=f"array({', '.join(shares)})",
            )
        )
    )
    sorted_cells = "sort_array(collect_list(struct(leader, range, shares, fit)))"
    range_affinities = (
        lookup_join(
            range_affinities, materialize_for_join(top_products), "range", how="inner"
        )
        .groupBy("from_range", *named(band=f"pmod(range, {num_range_blocks})"))
        .agg(*named(cells=sorted_cells))
        .selectExpr(
            "from_range",
            "band",
            "cells.fit",
            "if(from_range IS NULL, cells, NULL) AS heads",
            f"explode(sequence(0L, {num_user_blocks - 1}L)) AS party",
        )
    )
    weights = weights.selectExpr(
        "*",
        f"pmod(xxhash64(user_id), {num_user_blocks}) AS party",
        f"explode(sequence(0L, {num_range_blocks - 1}L)) AS band",
    )
    tiles = weights.groupBy("party", "band").cogroup(
        range_affinities.groupBy("party", "band")
    )
    schema = "user_id long, range long, taste double, depth long"
    return tiles.applyInArrow(_make_preference_scorer(limit), schema)


def _make_preference_scorer(limit: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the Arrow function that scores one tile for `_compute_range_preferences`.

    If a customer owns nothing in a range, its top product is eligible. A range is therefore pruned
    once `limit` such ranges have a better top product, as is any product scoring below that cutoff.
    """

    def score_tile(weights: pa.Table, affinities: pa.Table) -> pa.Table:
        columns = ["user_id", "range", "taste", "depth"]
        if not (weights.num_rows and affinities.num_rows):
            return pa.table(
                [np.empty(0, dtype) for dtype in ("i8", "i8", "f8", "i8")], columns
            )
        affinity_matrix = (
            pc.list_flatten(affinities["fit"])
            .to_numpy()
            .reshape(affinities.num_rows, -1)
        )
        top_products = pa.Table.from_struct_array(pc.list_flatten(affinities["heads"]))
        ranges = top_products["range"].to_numpy()
        shares = pc.list_flatten(top_products["shares"]).to_numpy().reshape(-1, limit)

        weights = weights.sort_by(
            [("user_id", "ascending"), ("from_range", "ascending")]
        )
        user_ids, weight, owned_counts = (
            weights[name].to_numpy() for name in ("user_id", "weight", "owns")
        )
        source_idx = pc.index_in(
            weights["from_range"], affinities["from_range"]
        ).to_numpy()
        column_idx = (
            pc.index_in(weights["from_range"], top_products["range"])
            .fill_null(-1)
            .to_numpy()
        )
        user_offsets = np.unique(user_ids, return_index=True)[1]
        batch_size = max(
            1, _TERM_BATCH_SIZE * len(user_offsets) // (len(user_ids) * len(ranges))
        )

        results = []
        for rows in np.split(
            np.arange(len(user_ids)), user_offsets[batch_size::batch_size]
        ):
            users, offsets, row_user_idx = np.unique(
                user_ids[rows], return_index=True, return_inverse=True
            )
            weighted_sum, total_weight = (
                np.add.reduceat(np.floor(terms * _FIXED_POINT_SCALE + 0.5), offsets)
                / _FIXED_POINT_SCALE
                for terms in (
                    weight[rows, None] * affinity_matrix[source_idx[rows]],
                    weight[rows, None],
                )
            )
            preferences = weighted_sum / total_weight
            # The extra last column absorbs owned ranges outside this tile (index -1).
            owned_matrix = np.zeros((len(users), len(ranges) + 1), np.int64)
            owned_matrix[row_user_idx, column_idx[rows]] = owned_counts[rows]

            top_scores = preferences * shares[:, 0]
            order = np.argsort(-top_scores, kind="stable")
            is_unowned = np.take_along_axis(owned_matrix, order, 1) == 0
            is_candidate = is_unowned.cumsum(1) - is_unowned < limit
            cutoff = np.take_along_axis(top_scores, order, 1).min(
                1, where=is_candidate, initial=np.inf
            )
            cutoff[is_unowned.sum(1) < limit] = 0

            user_idx = is_candidate.nonzero()[0]
            range_idx = order[is_candidate]
            scores = PREFERENCE_WEIGHT * (
                preferences[user_idx, range_idx, None] * shares[range_idx]
            )
            num_passing = (scores >= PREFERENCE_WEIGHT * cutoff[user_idx, None]).sum(1)
            depth = np.where(
                num_passing < limit,
                num_passing,
                owned_matrix[user_idx, range_idx] + limit,
            )
            results.append(
                pa.table(
                    [
                        users[user_idx],
                        ranges[range_idx],
                        preferences[user_idx, range_idx],
                        depth,
                    ],
                    columns,
                )
            )
        return pa.concat_tables(results)

    return score_tile


def _join_top_ranked(df: DataFrame, rankings: DataFrame, key: str) -> DataFrame:
    """Join each row to the top `depth` positions in the ranking for its `key`.

    A reseller may own most products in a ranking, so positions are distributed to tasks in pages.
    """
    page_end = f"least(page_start + {_RANKING_PAGE_SIZE - 1}, depth)"
    positions = (
        df.selectExpr(
            "*", f"explode(sequence(1L, depth, {_RANKING_PAGE_SIZE}L)) AS page_start"
        )
        .repartition("user_id", key, "page_start")
        .selectExpr("*", f"explode(sequence(page_start, {page_end})) AS position")
    )
    return lookup_join(positions, rankings, key, "position", how="inner")


def _exact_sum(expr: str) -> str:
    return f"(double(sum(CAST(({expr}) * {_FIXED_POINT_SCALE} AS DECIMAL(28)))) / {_FIXED_POINT_SCALE})"
