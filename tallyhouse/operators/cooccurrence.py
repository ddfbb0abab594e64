"""Exact item co-occurrence counts, even when one basket contains most of the catalogue.

Generating item pairs is quadratic in basket size. Identical large baskets are therefore
deduplicated into one weighted basket, and the largest of these ("bulk baskets") are never expanded
into pairs. Instead, each is assigned a bit, and each item gets a bitmask of its bulk baskets. The
bitwise AND of two masks gives the bulk baskets those items share, and items with the same mask are
interchangeable and can be processed as a group.

Two steps remain quadratic: comparing distinct masks when bulk baskets partially overlap, and
pairing items in large baskets that exceed the mask capacity. Both are exact and evenly distributed
across tasks.
"""

from collections import Counter
from fractions import Fraction

from pyspark.sql import DataFrame

from tallyhouse.functions import is_in, mapped, named
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import lookup_join, materialize_for_join
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.skew import split_hot_keys
from tallyhouse.sources.scratch import checkpoint

BLOCK_SIZE = 256
MASK_BITS = 63

# Sum votes in fixed point so that results do not depend on summation order.
_FIXED_POINT_SCALE = 10**12
_IN_SMALLEST_SHARED_BASKET = "shiftright(mask & partner_mask, bit) = 1"


class Baskets:
    """Co-occurrence statistics over `members`, with non-null integer `basket` and `item` columns.

    `count` is the number of baskets, and `items` has each `item` with its number of `baskets`.
    `block_size` and `mask_bits` only control how work is partitioned and never affect results.
    """

    def __init__(
        self,
        members: DataFrame,
        block_size: int = BLOCK_SIZE,
        mask_bits: int = MASK_BITS,
    ):
        members = checkpoint(members.select("basket", "item").distinct())
        small, large = split_hot_keys(members, "basket", more_than=block_size)
        self._block_size = block_size
        self._ordinary = small.selectExpr("*", "1L AS weight")
        self._ordinary_fit_a_block = True
        self._bulk_weights = []
        self._bulk_points = []
        bits = {}
        if large is not None:
            deduplicated = checkpoint(_deduplicate_baskets(large))
            largest = deduplicated.orderBy(["size", "basket"], ascending=False).take(
                mask_bits + 1
            )
            bits = {row.basket: 1 << bit for bit, row in enumerate(largest[:mask_bits])}
            self._bulk_weights = [row.weight for row in largest[:mask_bits]]
            self._bulk_points = [
                row.weight * round(_FIXED_POINT_SCALE / (row.size - 1))
                for row in largest[:mask_bits]
            ]
            if len(largest) > mask_bits:
                overflow = deduplicated.filter(f"NOT {is_in('basket', bits)}").drop(
                    "size"
                )
                overflow = lookup_join(
                    large, materialize_for_join(overflow), "basket", how="inner"
                )
                self._ordinary = self._ordinary.unionByName(overflow)
                self._ordinary_fit_a_block = False

        self.count = members.select("basket").distinct().count()
        mask = (
            f"bit_or(bigint({mapped('basket', bits, otherwise=0)}))" if bits else "0L"
        )
        self.items = members.groupBy("item").agg(*named(baskets="count(*)", mask=mask))

    @property
    def has_bulk(self) -> bool:
        return bool(self._bulk_weights)

    def votes(self) -> DataFrame:
        """Return weighted counts (`votes`) for each `item` and `partner` sharing a non-bulk basket.

        Every basket containing both, bulk or not, contributes `1 / (size - 1)`. Use `bulk_votes`
        for pairs that co-occur only in bulk baskets.
        """
        sizes = self._ordinary.groupBy("basket").count().filter("count > 1")
        scaled_vote = (
            f"CAST(rint({_FIXED_POINT_SCALE} / (count - 1)) AS DECIMAL(13)) AS points"
        )
        members = lookup_join(
            self._ordinary,
            sizes.selectExpr("basket", scaled_vote),
            "basket",
            how="inner",
        )
        members = checkpoint(
            members.selectExpr("basket", "item", "weight * points AS weight")
        )
        return self._pairs(members, self._bulk_points).selectExpr(
            "stack(2, item, partner, partner, item) AS (item, partner)",
            f"double(shared) / {_FIXED_POINT_SCALE} AS votes",
        )

    def bulk_votes(self, groups: DataFrame, partners: DataFrame) -> DataFrame:
        """Pair rows whose `mask` values overlap, summing `votes` over their shared bulk baskets."""
        partners = self._by_bulk_basket(partners).withColumnRenamed(
            "mask", "partner_mask"
        )
        scaled_votes = self._weight("mask & partner_mask", self._bulk_points)
        return (
            self._join_in_blocks(self._by_bulk_basket(groups), partners, "bit")
            .filter(_IN_SMALLEST_SHARED_BASKET)
            .selectExpr("*", f"double({scaled_votes}) / {_FIXED_POINT_SCALE} AS votes")
            .drop("bit", "mask", "partner_mask")
        )

    def top_partners(self, limit: int) -> DataFrame:
        """Return each item's `limit` most frequent partners, breaking ties by lowest partner ID.

        Columns: item, partner, rank, shared, baskets and partner_baskets.
        """
        candidates = self._pairs(self._ordinary).selectExpr(
            "stack(2, item, partner, partner, item) AS (item, partner)", "shared"
        )
        if self._bulk_weights:
            candidates = checkpoint(
                top_n_per_group(candidates, "item", "shared DESC, partner", limit)
            )
            cutoffs = candidates.filter(f"rank = {limit}").select("item", "shared")
            candidates = (
                candidates.drop("rank")
                .unionByName(self._best_in_bulk(limit, cutoffs))
                .groupBy("item", "partner")
                .agg(*named(shared="max(shared)"))
            )
        top_pairs = top_n_per_group(candidates, "item", "shared DESC, partner", limit)
        return self._with_both_sides(top_pairs, "baskets")

    def clusters(self, min_shared: int, min_lift: Fraction) -> DataFrame:
        """Return connected components of items, linking pairs that meet both thresholds.

        Columns: item, cluster (its lowest item ID), cluster_size and links (the item's degree).
        """

        def link_condition(shared: str) -> str:
            observed = (
                f"CAST({shared} AS DECIMAL(38)) * {self.count * min_lift.denominator}"
            )
            threshold = (
                f"CAST(baskets AS DECIMAL(38)) * partner_baskets * {min_lift.numerator}"
            )
            return f"({shared} >= {min_shared} AND {observed} >= {threshold})"

        frequent = self.items.filter(f"baskets >= {min_shared}")
        pairs = self._pairs(lookup_join(self._ordinary, frequent, "item", how="semi"))
        links = checkpoint(
            self._with_both_sides(pairs, "baskets")
            .filter(
                f"{link_condition('shared')} AND NOT {link_condition('shared_bulk')}"
            )
            .selectExpr("item AS a", "partner AS b")
        )
        edges = links
        degrees = links.selectExpr("explode(array(a, b)) AS item", "1L AS links")
        if sum(self._bulk_weights) >= min_shared:
            bulk_edges, bulk_degrees = self._links_in_bulk(
                min_shared, link_condition("shared_bulk")
            )
            edges = edges.unionByName(bulk_edges)
            degrees = degrees.unionByName(bulk_degrees)
        return (
            connected_components(edges)
            .selectExpr(
                "node AS item", "component AS cluster", "component_size AS cluster_size"
            )
            .join(degrees.groupBy("item").agg(*named(links="sum(links)")), "item")
        )

    def _pairs(
        self, members: DataFrame, bulk_weights: list[int] | None = None
    ) -> DataFrame:
        """Return pairs (`item < partner`) from non-bulk `members`; `shared` covers all baskets."""
        partners = members.selectExpr("basket", "item AS partner")
        if self._ordinary_fit_a_block:
            cooccurrences = members.join(partners, "basket")
        else:
            cooccurrences = self._join_in_blocks(members, partners, "basket")
        cooccurrences = cooccurrences.filter("item < partner")
        pairs = cooccurrences.groupBy("item", "partner").agg(*named(met="sum(weight)"))
        shared_bulk = "0"
        if self._bulk_weights:
            pairs = self._with_both_sides(pairs, "mask")
            shared_bulk = self._weight("mask & partner_mask", bulk_weights)
        return pairs.selectExpr(
            "item",
            "partner",
            f"{shared_bulk} AS shared_bulk",
            f"met + {shared_bulk} AS shared",
        )

    def _weight(self, mask: str, weights: list[int] | None = None) -> str:
        """Build SQL that counts the baskets encoded in `mask`, or sums their `weights` if given."""
        masks_by_weight = Counter()
        for bit, weight in enumerate(weights or self._bulk_weights):
            masks_by_weight[weight] |= 1 << bit
        terms = (
            f"{weight}L * bit_count(({mask}) & {bits}L)"
            for weight, bits in masks_by_weight.items()
        )
        return f"({' + '.join(terms)})"

    def _best_in_bulk(self, limit: int, cutoffs: DataFrame) -> DataFrame:
        """Return a superset of each item's top partners that co-occur only in bulk baskets.

        Within a bulk basket, items are grouped by the larger bulk baskets that also contain them.
        Counting this basket and the larger ones gives a lower bound on a pair's co-occurrence, and
        is exact in their smallest shared basket. A true top partner therefore ranks in the top
        `limit` there, excluding the item itself, and has one of the lowest IDs in its group.

        An item is skipped if its current top-`limit` cutoff exceeds its total bulk basket count.
        """
        items = self.items.join(cutoffs, "item", "left")
        memberships = self._by_bulk_basket(items).selectExpr(
            "item",
            "bit",
            "mask & (shiftleft(1L, bit) - 1) AS larger",
            f"(shared > {self._weight('mask')}) IS NOT TRUE AS can_gain",
        )
        lowest_ids = top_n_per_group(memberships, "bit, larger", "item", limit + 1)
        memberships = memberships.filter("can_gain")
        groups = memberships.select("bit", "larger").distinct()
        candidates = lowest_ids.selectExpr(
            "bit", "larger AS partner_larger", "item AS partner"
        )
        shared = self._weight("shiftleft(1L, bit) | (larger & partner_larger)")
        scored = self._join_in_blocks(groups, candidates, "bit").selectExpr(
            "bit", "larger", "partner", f"{shared} AS shared"
        )
        top_pairs = top_n_per_group(
            scored, "bit, larger", "shared DESC, partner", limit + 1
        )
        return (
            lookup_join(
                memberships,
                materialize_for_join(top_pairs),
                "bit",
                "larger",
                how="inner",
            )
            .filter("item <> partner")
            .select("item", "partner", "shared")
        )

    def _links_in_bulk(
        self, min_shared: int, link_condition: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return edges connecting items linked by bulk baskets alone, and each item's link count.

        Items with the same mask and basket count form a group (`kind`) and have the same links.
        Edges therefore connect groups, and each item is connected to the lowest ID in its group.
        """
        items = self.items.filter(f"{self._weight('mask')} >= {min_shared}")
        groups = checkpoint(
            items.groupBy("mask", "baskets").agg(
                *named(kind="min(item)", size="count(*)")
            )
        )
        memberships = self._by_bulk_basket(groups)
        partners = memberships.selectExpr(
            "bit", *(f"{c} AS partner_{c}" for c in groups.columns)
        )
        group_links = checkpoint(
            self._join_in_blocks(memberships, partners, "bit")
            .selectExpr("*", f"{self._weight('mask & partner_mask')} AS shared_bulk")
            .filter(f"{_IN_SMALLEST_SHARED_BASKET} AND {link_condition}")
            .selectExpr(
                "kind",
                "partner_kind",
                "partner_size - int(kind = partner_kind) AS links",
            )
            .filter("links > 0")
        )
        totals = (
            group_links.groupBy("kind")
            .agg(*named(links="sum(links)"))
            .join(groups, "kind")
        )
        members = lookup_join(
            items, materialize_for_join(totals), "mask", "baskets", how="inner"
        )
        edges = group_links.select("kind", "partner_kind").union(
            members.select("kind", "item")
        )
        return edges.toDF("a", "b").filter("a < b"), members.select("item", "links")

    def _by_bulk_basket(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per `bit` set in its mask. Bit 0 is the largest basket."""
        return (
            df.filter("mask <> 0")
            .selectExpr(
                "*", f"explode(sequence(0, {len(self._bulk_weights) - 1})) AS bit"
            )
            .filter("bit_get(mask, bit) = 1")
        )

    def _with_both_sides(self, pairs: DataFrame, column: str) -> DataFrame:
        partners = self.items.selectExpr(
            "item AS partner", f"{column} AS partner_{column}"
        )
        pairs = lookup_join(pairs, self.items.select("item", column), "item")
        return lookup_join(pairs, partners, "partner")

    def _join_in_blocks(self, left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        """Join on `key`, salting hot keys to spread their left rows across tasks."""
        hot_keys = materialize_for_join(
            left.groupBy(key)
            .agg(*named(_blocks=f"ceil(count(*) / {self._block_size})"))
            .filter("_blocks > 1")
        )
        num_blocks = "coalesce(_blocks, 1)"
        salt = f"pmod(xxhash64({', '.join(left.columns)}), {num_blocks}) AS _block"
        all_salts = f"explode(sequence(0, {num_blocks} - 1)) AS _block"
        left = lookup_join(left, hot_keys, key).selectExpr(*left.columns, salt)
        right = lookup_join(right, hot_keys, key).selectExpr(*right.columns, all_salts)
        return left.join(right, [key, "_block"]).drop("_block")


def _deduplicate_baskets(members: DataFrame) -> DataFrame:
    """Deduplicate baskets by a 128-bit content hash, returning `basket`, `size` and `weight`."""
    hash_parts = {
        "low": "bit_xor(xxhash64(item))",
        "high": "bit_xor(xxhash64(1, item))",
    }
    return (
        members.groupBy("basket")
        .agg(*named(size="count(*)", **hash_parts))
        .groupBy("size", *hash_parts)
        .agg(*named(basket="min(basket)", weight="count(*)"))
        .drop(*hash_parts)
    )
