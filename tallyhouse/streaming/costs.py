"""Look up costs and prices for order lines without a full inventory scan per batch."""

from pyspark.sql import DataFrame

from tallyhouse.config import AnalysisConfig
from tallyhouse.functions import named
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources import export
from tallyhouse.sources.tables import Layout
from tallyhouse.streaming.runner import StreamRun

# Source table -> (staged table, join key, other columns needed for costing).
_LOOKUP_SPECS = {
    "inventory_items": (
        "stg_inventory_items",
        "inventory_item_id",
        ("distribution_center_id", "unit_cost"),
    ),
    "products": ("stg_products", "product_id", ("list_cost", "retail_price")),
}
_MAX_RANGES = 32


class CostLookupCache:
    """Materialized cost columns of the staged inventory units and products, sorted by id.

    The tables and `version` are refreshed only when the exported files or analysis date change.
    """

    def __init__(self, run: StreamRun, config: AnalysisConfig):
        warehouse = Warehouse(run.spark, run.source, config)
        self._copies = {}
        self.version = ""
        for source, fingerprint in export.fingerprint_tables(
            run.spark, run.source, _LOOKUP_SPECS
        ).items():
            staged_name, key, columns = _LOOKUP_SPECS[source]
            lookup_table = run.table(f"{source}_costs", Layout(cluster_by=(key,)))
            if not lookup_table.is_tagged(tag := f"{config.as_of} {fingerprint};"):
                lookup_table.replace(
                    getattr(warehouse, staged_name).select(key, *columns), tag
                )
            self._copies[key] = lookup_table.read()
            self.version += tag

    def for_lines(self, lines: DataFrame) -> list[DataFrame]:
        """Return the units and products referenced by `lines`, scanning only their id ranges."""
        return [
            lookup.filter(_key_range_predicate(lines, key)).join(
                lines.select(key).distinct(), key, "semi"
            )
            for key, lookup in self._copies.items()
        ]


def _key_range_predicate(lines: DataFrame, key: str) -> str:
    """Build a range predicate covering every `key` value, suitable for Parquet min/max pruning."""
    bound_exprs = named(low=f"min({key})", high=f"max({key})")
    min_key, max_key = lines.agg(*bound_exprs).first()
    if min_key is None:
        return "false"
    bucket_width = (max_key - min_key) // _MAX_RANGES + 1
    ranges = (
        lines.groupBy(*named(part=f"{key} DIV {bucket_width}"))
        .agg(*bound_exprs)
        .dropna()
        .collect()
    )
    return " OR ".join(
        f"({key} >= {row.low}L AND {key} <= {row.high}L)" for row in ranges
    )
