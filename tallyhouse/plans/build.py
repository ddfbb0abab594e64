"""Build the warehouse from an export: the raw, staging and mart layers and their quality checks."""

import hashlib
import logging
from collections.abc import Collection, Mapping
from concurrent.futures import Future
from importlib import resources

from pyspark.sql import DataFrame

from tallyhouse.functions import literal
from tallyhouse.marts.inventory import SNAPSHOT_KEY
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import union_all
from tallyhouse.plans.warehouse import LAYERS, Warehouse
from tallyhouse.quality.schema import warn_of_drift
from tallyhouse.session import side_by_side
from tallyhouse.sources import export

log = logging.getLogger(__name__)

DATA_LAYERS = ("raw", "staging", "marts")

# Each table's stored upstream dependencies. Tables are listed in topological order.
INPUTS = {
    **dict.fromkeys((*LAYERS["raw"], *LAYERS["settings"], "dim_date"), ()),
    "data_quality_report": LAYERS["raw"],
    "stg_users": ("shop_users",),
    "stg_orders": ("order_headers",),
    "stg_products": ("products",),
    "stg_distribution_centers": ("distribution_centers",),
    "stg_inventory_items": ("inventory_items",),
    "stg_events": ("web_events",),
    "stg_order_items": ("order_items", "stg_inventory_items", "stg_products"),
    "dim_products": ("stg_products", "stg_distribution_centers"),
    "dim_distribution_centers": ("stg_distribution_centers", "stg_inventory_items"),
    "dim_customers": ("stg_users", "stg_order_items"),
    "fact_order_items": ("stg_order_items",),
    "fact_sessions": ("stg_events",),
    "fact_inventory_snapshot": ("stg_inventory_items", "stg_order_items"),
}


def build(warehouse: Warehouse) -> DataFrame:
    """Write every table under the warehouse's target, and return the stored row counts.

    Each table is tagged with a fingerprint of its source files, dates and code, and later runs skip
    tables whose tag is unchanged. An interrupted build therefore resumes, and a new product
    catalogue does not rewrite the clickstream. Quality findings and failed tests are stored, and do
    not fail the build. Readers see the previous build until this one has finished.
    """
    if warehouse.is_stored("order_items"):
        raise ValueError(
            f"{warehouse.folder} is a built warehouse; a build starts from an export"
        )
    tags = _compute_build_tags(warehouse)
    build_tag = _digest(*tags.values())
    for schema_check in ("export_schemas", "schema_drift"):
        warehouse.store(schema_check, build_tag)
    warn_of_drift(warehouse.schema_drift)
    store_tables(warehouse, INPUTS, tags)
    warehouse.store("marts_tests", build_tag)
    warehouse.finish_build()
    return union_all(
        getattr(warehouse, name).selectExpr(
            f"{literal(layer)} AS layer",
            f"{literal(name)} AS table_name",
            "count(*) AS row_count",
        )
        for layer in DATA_LAYERS
        for name in LAYERS[layer]
    )


def compare_refreshed_lines(before: Warehouse, after: Warehouse) -> DataFrame:
    """Return each refreshed order line with a value from each mart and its pre-refresh amounts."""
    lines = after.fact_order_items.select(
        "order_item_id",
        "user_id",
        *SNAPSHOT_KEY,
        "order_date",
        "item_status",
        "customer_order_seq",
        "net_revenue",
        "gross_margin",
        "discount_amount",
    )
    previous_amounts = before.fact_order_items.selectExpr(
        "order_item_id",
        "gross_margin AS earlier_gross_margin",
        "discount_amount AS earlier_discount_amount",
    )
    calendar = after.dim_date.withColumnRenamed("date_key", "order_date")
    lookups = (
        (after.dim_products, ["product_id"], ["retail_price"]),
        (after.dim_customers_current, ["user_id"], ["segment"]),
        (after.rfm_segments, ["user_id"], ["recency_days"]),
        (after.attribution_by_customer, ["user_id"], ["sessions_before_purchase"]),
        (after.fact_inventory_snapshot, SNAPSHOT_KEY, ["stock_status"]),
        (calendar, ["order_date"], ["is_complete_month"]),
        (previous_amounts, previous_amounts.columns[:1], previous_amounts.columns[1:]),
    )
    for table, keys, value_cols in lookups:
        lines = lookup_join(lines, table.select(*keys, *value_cols), *keys).select(
            *lines.columns, *value_cols
        )
    return lines


def store_tables(
    warehouse: Warehouse,
    table_names: Collection[str],
    tags: Mapping[str, str] | None = None,
) -> None:
    """Write the given tables concurrently, each waiting for its dependencies in `table_names`."""

    def store_table(name: str, upstream_futures: list[Future]) -> None:
        for future in upstream_futures:
            future.result()
        warehouse.store(name, tags[name] if tags else None)
        log.info("%s is up to date", name)

    futures = {}
    with side_by_side(warehouse.spark, len(INPUTS)) as submit:
        for name, deps in INPUTS.items():
            if name in table_names:
                futures[name] = submit(
                    store_table, name, [futures[dep] for dep in deps if dep in futures]
                )


def _compute_build_tags(warehouse: Warehouse) -> dict[str, str]:
    code_digest = _code_digest()
    tags = export.fingerprint_tables(warehouse.spark, warehouse.folder)
    for name, deps in INPUTS.items():
        if name in LAYERS["raw"]:
            tags[name] = _digest(tags[name], export.declared_schema(name))
        else:
            tags[name] = _digest(
                code_digest, repr(warehouse.config), *(tags[dep] for dep in deps)
            )
    return tags


def _digest(*parts: str) -> str:
    return hashlib.sha256("\0".join(parts).encode()).hexdigest()[:16]


def _code_digest() -> str:
    """Hash the package's Python source, so that a code change invalidates derived tables."""
    sources = []
    entries = [resources.files("tallyhouse")]
    while entries:
        entry = entries.pop()
        if entry.is_dir():
            entries += sorted(entry.iterdir(), key=str)
        elif entry.name.endswith(".py"):
            sources.append(entry.read_text(encoding="utf-8"))
    return _digest(*sources)
