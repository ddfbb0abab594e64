"""Incrementally refresh stored marts without rewriting unchanged partitions.

Each merge ends in a single atomic commit. A merge interrupted before the commit leaves the table
unchanged and can safely be rerun.
"""

from pyspark.sql import DataFrame

from tallyhouse.config import AnalysisConfig
from tallyhouse.functions import first_match, literal
from tallyhouse.marts.sales import (
    ORDER_HISTORY_COLUMNS,
    with_order_history,
    with_losses,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.merge import merge_into
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.tables import Table
from tallyhouse.staging.orders import COSTING, stage_order_items, with_costing

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"

# Order line source columns that are renamed in the fact table.
_SOURCE_TO_FACT_COLUMNS = {
    "id": "order_item_id",
    "status": "item_status",
    "created_at": "order_ts",
}
_SCD_KEY = ["user_id", "valid_from"]
# A row is reported as updated when one of these changes, not when only its day counts increase.
_SCD_TRACKED_COLUMNS = ("segment", "valid_to", "orders_to_date", "net_revenue_to_date")
_IS_DELETED = f"merge_action = '{DELETED}'"


def merge_order_lines(
    fact: Table,
    order_items: DataFrame,
    units: DataFrame,
    products: DataFrame,
    config: AnalysisConfig,
) -> DataFrame:
    """Merge a full or partial export of order lines into the sales fact table.

    Existing lines are recosted if their inventory unit or product has changed, so `units` and
    `products` must be complete. A late-arriving or newly cancelled order shifts the customer's
    order sequence, so the orders of affected customers are renumbered too. Returns the table after
    the merge, with a `merge_action` column giving the export's direct effect on each row.
    """
    existing = fact.read()
    changes = checkpoint(_detect_changed_lines(order_items, existing, config))
    lines_to_recost = _find_lines_to_recost(
        existing, order_items.columns, units, products
    )
    changes = union_all(
        [changes, checkpoint(lines_to_recost.join(changes, "id", "anti"))]
    )
    actions = changes.selectExpr("id AS order_item_id", "merge_action")

    affected_customers = changes.selectExpr(
        "explode(array(user_id, stored.user_id)) AS user_id"
    ).distinct()
    unchanged_lines = (
        lookup_join(existing, affected_customers, "user_id", how="semi")
        .join(actions, "order_item_id", "anti")
        .withColumnRenamed("customer_order_seq", "stored_seq")
        .drop(*ORDER_HISTORY_COLUMNS)
    )
    incoming = with_losses(
        stage_order_items(changes.filter(f"NOT {_IS_DELETED}"), units, products)
    )
    # Sequence numbers start at 1, so a sentinel of 0 forces every incoming line to be upserted.
    incoming = incoming.selectExpr("*", "0L AS stored_seq")
    affected_lines = checkpoint(union_all([unchanged_lines, incoming]))
    renumbered = with_order_history(affected_lines, outlines=affected_lines)
    upserts = renumbered.filter("customer_order_seq IS DISTINCT FROM stored_seq")
    merge_into(
        fact,
        union_all([upserts, actions.filter(_IS_DELETED)]),
        keys=["order_item_id"],
        delete_when=_IS_DELETED,
    )
    return _with_merge_action(fact, actions, ["order_item_id"])


def merge_customer_dimension(dimension: Table, source: DataFrame) -> DataFrame:
    """Sync the stored customer dimension with `source`, merging only the rows that differ.

    Historical rows must be compared too: one late-arriving order shifts the VIP threshold of every
    month since, which can change other customers' history. Returns the table after the merge, with
    a `merge_action` column.
    """

    def pack_as_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            *_SCD_KEY, f"struct({', '.join(source.columns)}) AS {alias}"
        )

    is_changed = " OR ".join(
        f"old.{c} IS DISTINCT FROM new.{c}" for c in _SCD_TRACKED_COLUMNS
    )
    action = first_match(
        {INSERTED: "old IS NULL", DELETED: "new IS NULL", UPDATED: is_changed}
    )
    changes = checkpoint(
        pack_as_struct(dimension.read(), "old")
        .join(pack_as_struct(source, "new"), _SCD_KEY, "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr("coalesce(new, old) AS spell", f"{action} AS merge_action")
        .select("spell.*", "merge_action")
    )
    merge_into(dimension, changes, _SCD_KEY, delete_when=_IS_DELETED)
    return _with_merge_action(
        dimension, changes.select(*_SCD_KEY, "merge_action"), _SCD_KEY
    )


def _detect_changed_lines(
    order_items: DataFrame, existing: DataFrame, config: AnalysisConfig
) -> DataFrame:
    """Return source lines that differ from the fact, with the `stored` version and merge action."""
    source_exprs = ", ".join(_source_column_exprs(order_items.columns))
    existing_by_id = existing.selectExpr(
        "order_item_id AS id", f"struct({source_exprs}) AS stored"
    )
    in_period = f"coalesce(created_at <= {literal(config.cutoff)}, false)"
    is_changed = " OR ".join(
        f"{c} IS DISTINCT FROM stored.{c}" for c in order_items.columns
    )
    action = first_match(
        {
            INSERTED: f"{in_period} AND stored IS NULL",
            UPDATED: f"{in_period} AND ({is_changed})",
            DELETED: f"NOT {in_period} AND stored IS NOT NULL",
        }
    )
    return (
        order_items.dropDuplicates(["id"])
        .join(existing_by_id, "id", "left")
        .selectExpr("*", f"{action} AS merge_action")
        .filter("merge_action IS NOT NULL")
    )


def _find_lines_to_recost(
    existing: DataFrame,
    source_columns: list[str],
    units: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return lines whose costing no longer matches `units` and `products`, in the source schema."""
    costing = f"struct({', '.join(COSTING)})"
    lines = existing.selectExpr(
        *_source_column_exprs(source_columns), f"{costing} AS stored_costing"
    )
    return (
        with_costing(lines, units, products)
        .filter(f"stored_costing IS DISTINCT FROM {costing}")
        .selectExpr(*source_columns, f"'{UNCHANGED}' AS merge_action")
    )


def _source_column_exprs(source_columns: list[str]) -> list[str]:
    return [
        f"{_SOURCE_TO_FACT_COLUMNS.get(column, column)} AS {column}"
        for column in source_columns
    ]


def _with_merge_action(table: Table, actions: DataFrame, keys: list[str]) -> DataFrame:
    df = table.read()
    return df.join(actions, keys, "left").selectExpr(
        *df.columns, f"coalesce(merge_action, '{UNCHANGED}') AS merge_action"
    )
