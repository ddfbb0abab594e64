"""Registry of the warehouse's tables and views and their upstream dependencies."""

import copy
import json
from collections.abc import Callable
from functools import cached_property, wraps
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analyses import (
    attribution,
    baskets,
    cancellations,
    categories,
    fulfillment,
    funnel,
    retention,
    returns,
    rfm,
    stock,
    trading,
    value,
)
from tallyhouse.config import AnalysisConfig, BusinessSettings
from tallyhouse.marts import customers, dimensions, inventory, sales, sessions
from tallyhouse.operators.copies import Deduplicator, drop_copies, shuffle_out_copies
from tallyhouse.quality import checks, schema
from tallyhouse.quality.marts import check_marts
from tallyhouse.quality.ship_timing import summarise_ship_timing
from tallyhouse.sources import export, files
from tallyhouse.sources.reports import export_csv
from tallyhouse.sources.scratch import checkpoint, scratch_folder
from tallyhouse.sources.tables import Layout, Table
from tallyhouse.staging import catalogue, events, orders, users
from tallyhouse.staging.settings import analysis_dates, channel_map

LAYERS = {
    "raw": tuple(export.SCHEMAS),
    "staging": (
        "stg_users",
        "stg_orders",
        "stg_products",
        "stg_distribution_centers",
        "stg_inventory_items",
        "stg_events",
        "stg_order_items",
    ),
    "marts": (
        "dim_date",
        "dim_products",
        "dim_distribution_centers",
        "dim_customers",
        "fact_order_items",
        "fact_sessions",
        "fact_inventory_snapshot",
    ),
    "settings": ("analysis_config", "stg_channel_map"),
    "audit": ("export_schemas", "schema_drift", "data_quality_report", "marts_tests"),
}
TABLES = {name: layer for layer, names in LAYERS.items() for name in names}
LAYOUTS = {
    "stg_order_items": Layout("order_month", rebalance=True),
    # Keep page views in export order. Partitioning by month would require a full shuffle.
    "stg_events": Layout(),
    "dim_customers": customers.DIMENSION_LAYOUT,
    "fact_order_items": sales.FACT_LAYOUT,
    "fact_sessions": sessions.FACT_LAYOUT,
}
VIEWS = (
    "dim_customers_current",
    "cohort_retention",
    "rfm_segments",
    "customer_value_curve",
    "stock_position",
    "attribution_by_customer",
    "basket_pairs",
    "category_performance",
    "category_growth",
    "returns_by_product",
    "funnel_sessions",
    "weekly_business_review",
    "fulfillment_by_market",
    "cancellation_items",
)


def get_last_build_commits(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return each table's commit number from the last completed build, or {} if there is none."""
    builds = _builds_folder(spark, folder)
    manifest_name = builds.last_name("*.json")
    return json.loads(builds.read_text(manifest_name)) if manifest_name else {}


def _builds_folder(spark: SparkSession, folder: str) -> files.Folder:
    return files.Folder(spark, files.join(folder, "builds"))


def _table(derive: Callable[["Warehouse"], DataFrame]) -> cached_property:
    """Create a cached property that reads the table of the same name if stored, else derives it."""

    @wraps(derive)
    def read_or_derive(self: "Warehouse") -> DataFrame:
        name = derive.__name__
        return self._read(name) if self.is_stored(name) else derive(self)

    return cached_property(read_or_derive)


class Warehouse:
    """The shop's data, from raw tables to analysis views, as lazy DataFrames.

    `folder` is either an export or the target of a completed build. For an export, everything is
    derived on demand, and Spark prunes unused columns and joins. For a build, stored tables are
    read at the last completed build's commits, using its analysis dates, so readers are isolated
    from in-progress or failed builds.

    Tables and reports are written under `target`. It defaults to the build's own folder or, for
    an export, to a new folder in the cluster's shared checkpoint directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        config: AnalysisConfig | None = None,
        target: str | None = None,
        settings: BusinessSettings = BusinessSettings(),
    ):
        self.spark = spark
        self.folder = folder
        self.config = config or AnalysisConfig()
        self.settings = settings
        self._target = target
        self._target_lock = Lock()
        self._stored_in: dict[str, str] = {}
        self._built_at = get_last_build_commits(spark, folder)
        if self._built_at:
            self._open_build(config)

    @property
    def target(self) -> str:
        with self._target_lock:
            self._target = self._target or scratch_folder(self.spark)
        return self._target

    def is_stored(self, name: str) -> bool:
        return name in self._stored_in

    def table(self, name: str) -> Table:
        """Return a handle to the table at its stored location, or under `target` if not stored."""
        return self._table_in(self._stored_in.get(name) or self.target, name)

    def store(self, name: str, tag: str | None = None) -> DataFrame:
        """Write a table under `target`, overwriting any existing version, and read it back.

        The write is skipped if the table already exists there with the same `tag`.
        """
        table = self._table_in(self.target, name)
        if self._stored_in.get(name) != self.target and not table.is_tagged(tag):
            table.replace(getattr(self, name), tag)
        self._stored_in[name] = self.target
        vars(self).pop(name, None)
        return getattr(self, name)

    def finish_build(self) -> None:
        """Publish the build by writing a manifest of each table's latest commit under `target`."""
        commits = {
            name: self._table_in(self.target, name).latest().number for name in TABLES
        }
        if commits != get_last_build_commits(self.spark, self.target):
            builds = _builds_folder(self.spark, self.target)
            builds.create_text(
                f"{sum(commits.values()):010d}.json", json.dumps(commits)
            )

    def compute_once(self, *names: str) -> None:
        """Checkpoint the given tables, unless already stored, for reuse across reports."""
        for name in names:
            if not self.is_stored(name):
                setattr(self, name, checkpoint(getattr(self, name)))

    def under(self, settings: BusinessSettings) -> "Warehouse":
        """Return a copy with the same tables and target, using `settings` for views and reports."""
        clone = copy.copy(self)
        clone.settings, clone._target = settings, self.target
        for view in VIEWS:
            vars(clone).pop(view, None)
        return clone

    def publish(self, name: str) -> DataFrame:
        """Register a table or view as a Spark SQL temp view, replacing any of the same name."""
        df = getattr(self, name)
        df.createOrReplaceTempView(name)
        return df

    def export_report(self, name: str, report: DataFrame, *order_by: str) -> DataFrame:
        """Write a small report as CSV under `target` and return it."""
        return export_csv(report, files.join(self.target, "reports", name), *order_by)

    def _table_in(self, root: str, name: str) -> Table:
        path = files.join(root, TABLES[name], name)
        return Table(self.spark, path, LAYOUTS.get(name, Layout()))

    def _read(self, name: str) -> DataFrame:
        table = self.table(name)
        is_from_build = self._built_at and self._stored_in[name] == self.folder
        return table.read(
            commit=table.commit(self._built_at[name]) if is_from_build else None
        )

    def _distinct(self, raw_table: str) -> Deduplicator:
        """Choose a deduplication strategy. Stored raw tables are staged in full, not per report."""
        return drop_copies if self.is_stored(raw_table) else shuffle_out_copies

    def _open_build(self, requested_config: AnalysisConfig | None) -> None:
        self._stored_in = dict.fromkeys(TABLES, self.folder)
        self._target = self._target or self.folder
        config_row = self.analysis_config.first()
        self.config = AnalysisConfig(config_row.as_of_date, config_row.calendar_start)
        if requested_config not in (None, self.config):
            raise ValueError(
                f"{self.folder} was built for {self.config}, not for {requested_config}"
            )

    # Raw layer

    @property
    def raw(self) -> export.RawTables:
        return {name: getattr(self, name) for name in LAYERS["raw"]}

    @_table
    def shop_users(self) -> DataFrame:
        return export.read_table(self.spark, self.folder, "shop_users")

    @_table
    def order_headers(self) -> DataFrame:
        return export.read_table(self.spark, self.folder, "order_headers")

    @_table
    def order_items(self) -> DataFrame:
        return export.read_table(self.spark, self.folder, "order_items")

    @_table
    def products(self) -> DataFrame:
        return export.read_table(self.spark, self.folder, "products")

    @_table
    def inventory_items(self) -> DataFrame:
        return export.read_table(self.spark, self.folder, "inventory_items")

    @_table
    def distribution_centers(self) -> DataFrame:
        return export.read_table(self.spark, self.folder, "distribution_centers")

    @_table
    def web_events(self) -> DataFrame:
        return export.read_table(self.spark, self.folder, "web_events")

    @cached_property
    def schema_variants(self) -> DataFrame:
        return schema.schema_variants(self.raw)

    @_table
    def export_schemas(self) -> DataFrame:
        return schema.list_columns(self.schema_variants)

    @_table
    def schema_drift(self) -> DataFrame:
        return schema.schema_drift(self.schema_variants)

    @_table
    def data_quality_report(self) -> DataFrame:
        return checks.build_quality_report(self.raw, self.config)

    # Staging layer

    @_table
    def analysis_config(self) -> DataFrame:
        return analysis_dates(self.spark, self.config)

    @_table
    def stg_channel_map(self) -> DataFrame:
        return channel_map(self.spark)

    @_table
    def stg_users(self) -> DataFrame:
        return users.stage_users(self.shop_users, self.config)

    @_table
    def stg_orders(self) -> DataFrame:
        return orders.stage_orders(
            self.order_headers, self.config, self._distinct("order_headers")
        )

    @_table
    def stg_products(self) -> DataFrame:
        return catalogue.stage_products(self.products)

    @_table
    def stg_distribution_centers(self) -> DataFrame:
        return catalogue.stage_distribution_centers(self.distribution_centers)

    @_table
    def stg_inventory_items(self) -> DataFrame:
        deduplicator = self._distinct("inventory_items")
        return catalogue.stage_inventory_items(
            self.inventory_items, self.config, deduplicator
        )

    @_table
    def stg_order_items(self) -> DataFrame:
        lines = orders.deduplicate_lines(
            self.order_items, self.config, self._distinct("order_items")
        )
        return orders.stage_order_items(
            lines, self.stg_inventory_items, self.stg_products
        )

    @property
    def line_outlines(self) -> DataFrame:
        """Staged order lines if stored, else a projection that keeps duplicates and omits amounts."""
        if self.is_stored("stg_order_items"):
            return self.lines
        return orders.project_order_lines(self.order_items, self.config)

    @_table
    def stg_events(self) -> DataFrame:
        return events.stage_events(self.web_events, self.config)

    @property
    def page_views(self) -> DataFrame:
        """`stg_events` if stored, else a cheaper fallback that may contain duplicates."""
        if self.is_stored("stg_events"):
            return self.stg_events
        return events.clean_page_views(self.web_events, self.config)

    # Marts

    @_table
    def dim_date(self) -> DataFrame:
        return dimensions.build_date_dimension(self.spark, self.config)

    @_table
    def dim_products(self) -> DataFrame:
        return dimensions.build_product_dimension(
            self.stg_products, self.stg_distribution_centers
        )

    @_table
    def dim_distribution_centers(self) -> DataFrame:
        return dimensions.build_center_dimension(
            self.stg_distribution_centers, self.stg_inventory_items
        )

    @property
    def spend_history(self) -> DataFrame:
        return customers.spend_history(
            self.stg_users, self.stg_order_items, self.config
        )

    @_table
    def dim_customers(self) -> DataFrame:
        return customers.build_customer_dimension(
            self.spend_history, self.stg_users, self.config
        )

    @_table
    def fact_order_items(self) -> DataFrame:
        return sales.build_sales_fact(self.stg_order_items, self.line_outlines)

    @property
    def lines(self) -> DataFrame:
        """`fact_order_items` if stored, else a fallback without the order history columns."""
        if self.is_stored("fact_order_items"):
            return self.fact_order_items
        return sales.with_losses(self.stg_order_items)

    @property
    def lines_by_customer_type(self) -> DataFrame:
        """`lines` with each row labelled by customer type (new or returning)."""
        if self.is_stored("fact_order_items"):
            return self.fact_order_items
        return sales.with_customer_type(self.lines, self.line_outlines)

    @_table
    def fact_sessions(self) -> DataFrame:
        return sessions.build_session_fact(
            self.page_views, has_copies=not self.is_stored("stg_events")
        )

    def sessions(self, *landing_columns: str, counted: bool = False) -> DataFrame:
        """Return `fact_sessions` if stored, else a fallback with only the requested details."""
        if self.is_stored("fact_sessions"):
            return self.fact_sessions
        aggregate_sessions = (
            sessions.counted_sessions if counted else sessions.session_outlines
        )
        return aggregate_sessions(self.page_views, *landing_columns)

    @_table
    def fact_inventory_snapshot(self) -> DataFrame:
        units = self.stg_inventory_items
        return inventory.build_inventory_snapshot(
            units, self.stg_order_items, self.config
        )

    @_table
    def marts_tests(self) -> DataFrame:
        return check_marts(
            self.stg_order_items,
            self.fact_order_items,
            self.fact_sessions,
            self.dim_products,
            self.dim_customers,
        )

    # Analysis views

    @cached_property
    def dim_customers_current(self) -> DataFrame:
        return customers.get_current_customers(self.dim_customers)

    @cached_property
    def cohort_retention(self) -> DataFrame:
        return retention.cohort_retention(self.lines, self.config)

    @cached_property
    def rfm_segments(self) -> DataFrame:
        return rfm.score_customers(self.lines, self.config)

    @cached_property
    def customer_value_curve(self) -> DataFrame:
        return value.value_curve(self.lines, self.config)

    @cached_property
    def stock_position(self) -> DataFrame:
        centers = self.stg_distribution_centers
        rate = self.settings.holding_rate
        return stock.stock_position(
            self.fact_inventory_snapshot, self.dim_products, centers, rate
        )

    @cached_property
    def attribution_by_customer(self) -> DataFrame:
        return attribution.get_first_last_touches(
            self.lines, self.sessions(), self.stg_users
        )

    @cached_property
    def basket_pairs(self) -> DataFrame:
        return baskets.category_pairs(self.line_outlines, self.stg_products)

    @cached_property
    def category_performance(self) -> DataFrame:
        products = self.stg_products
        calendar_offsets = self.settings.calendar_offsets
        return categories.monthly_performance(
            self.lines, products, self.config, calendar_offsets
        )

    @cached_property
    def category_growth(self) -> DataFrame:
        return categories.compute_growth(self.category_performance, self.config)

    @cached_property
    def returns_by_product(self) -> DataFrame:
        return returns.by_product(self.lines, self.dim_products)

    @cached_property
    def funnel_sessions(self) -> DataFrame:
        return funnel.label_sessions(self.sessions("browser", counted=True))

    @cached_property
    def weekly_business_review(self) -> DataFrame:
        calendar_offsets = self.settings.calendar_offsets
        return trading.weekly_review(
            self.lines_by_customer_type, self.config, calendar_offsets
        )

    @cached_property
    def lines_by_market(self) -> DataFrame:
        return fulfillment.lines_by_market(self.lines, self.stg_users)

    @cached_property
    def fulfillment_by_market(self) -> DataFrame:
        return fulfillment.enrich_shipments(
            self.lines_by_market, self.stg_distribution_centers
        )

    @cached_property
    def cancellation_items(self) -> DataFrame:
        centers = self.stg_distribution_centers
        return cancellations.enrich_lines(
            self.lines, self.dim_products, centers, self.stg_users
        )

    # Reports compared across planning scenarios

    @property
    def stock_by_category(self) -> DataFrame:
        return stock.stock_by_category(self.stock_position, self.settings.holding_rate)

    @property
    def clearance_list(self) -> DataFrame:
        return stock.clearance_list(self.stock_position, self.settings.clearance_lines)

    @property
    def value_curve_summary(self) -> DataFrame:
        return value.value_summary(
            self.lines, self.config, self.settings.acquisition_share
        )

    @property
    def regional_dc_case(self) -> DataFrame:
        regions = (self.settings.region, self.settings.home_region)
        return fulfillment.evaluate_new_warehouse(
            self.lines_by_market, self.config, *regions
        )

    @property
    def ship_timing_investigation(self) -> DataFrame:
        strict = self.settings.strict_timing
        return summarise_ship_timing(
            self.order_items, self.dim_products, self.config, strict
        )
