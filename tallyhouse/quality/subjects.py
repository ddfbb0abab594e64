"""Views of the raw tables that data quality checks run against."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from tallyhouse.config import AnalysisConfig
from tallyhouse.functions import literal, named
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import stack_expr, union_all
from tallyhouse.sources.export import RawTables
from tallyhouse.staging.events import IS_PURCHASE

Subject = Callable[[RawTables, AnalysisConfig], DataFrame]

COPIED_ATTRIBUTES = ("category", "brand", "department")

# Each table's primary and foreign key columns, mapped to the kind of entity they identify.
_KEY_COLUMNS = {
    "order_items": {
        "id": "line",
        "order_id": "order",
        "user_id": "user",
        "product_id": "product",
        "inventory_item_id": "unit",
    },
    "order_headers": {"order_id": "order"},
    "shop_users": {"id": "user"},
    "products": {"id": "product", "distribution_center_id": "center"},
    "inventory_items": {"id": "unit"},
    "distribution_centers": {"id": "center"},
}


def flag_future(df: DataFrame, config: AnalysisConfig) -> DataFrame:
    return df.selectExpr("*", f"created_at > {literal(config.cutoff)} AS is_future")


def order_lines(raw: RawTables, config: AnalysisConfig) -> DataFrame:
    return flag_future(raw["order_items"], config)


def page_views(raw: RawTables, config: AnalysisConfig) -> DataFrame:
    return flag_future(raw["web_events"], config)


def products(raw: RawTables, _: AnalysisConfig) -> DataFrame:
    return raw["products"]


def countries(raw: RawTables, _: AnalysisConfig) -> DataFrame:
    return raw["shop_users"].groupBy("country").count()


def units(raw: RawTables, _: AnalysisConfig) -> DataFrame:
    return raw["inventory_items"]


def attribute_copies(raw: RawTables, _: AnalysisConfig) -> DataFrame:
    denormalised_cols = (f"product_{name}" for name in COPIED_ATTRIBUTES)
    variants = raw["inventory_items"].groupBy("product_id", *denormalised_cols).count()
    return _with_catalogue(variants, raw, *COPIED_ATTRIBUTES)


def prices_paid(raw: RawTables, _: AnalysisConfig) -> DataFrame:
    prices = raw["order_items"].groupBy("product_id", "sale_price").count()
    return _with_catalogue(prices, raw, "retail_price")


def purchases_and_lines(raw: RawTables, _: AnalysisConfig) -> DataFrame:
    purchases = raw["web_events"].filter(IS_PURCHASE).selectExpr("1 AS sign")
    return purchases.union(raw["order_items"].selectExpr("-1 AS sign"))


def header_claims(raw: RawTables, _: AnalysisConfig) -> DataFrame:
    """Return one row for each distinct `status` or `num_of_item` value in an order's headers.

    Rows include the order's actual `lines` and `lines_in_status` counts, each null if zero.
    """
    stack_rows = [("true", "status", "NULL"), ("false", "NULL", "num_of_item")]
    headers = raw["order_headers"].selectExpr(
        "order_id",
        "true AS is_claim",
        stack_expr(["of_status", "status", "num_of_item"], stack_rows),
    )
    lines = raw["order_items"].selectExpr("order_id", "true AS of_status", "status")
    return (
        union_all([headers, lines])
        .groupBy("order_id", "of_status", "status", "num_of_item")
        .agg(*named(claims="count(is_claim)", here="count_if(is_claim IS NULL)"))
        .selectExpr(
            "*",
            "nullif(sum(here) OVER (PARTITION BY order_id), 0) AS lines",
            "nvl2(status, nullif(here, 0), NULL) AS lines_in_status",
        )
        .filter("claims > 0")
    )


def key_tally(
    raw: RawTables, config: AnalysisConfig, kinds: Collection[str]
) -> DataFrame:
    """Count primary key (`owners`) and foreign key (`uses`) occurrences per `kind` and `id`.

    Counting both in one aggregation detects duplicate keys and orphaned references with a single
    scan of each table. Unlike a join, partial aggregation reduces a hot key to one row per task
    before the shuffle.
    """
    key_dfs = []
    for table, columns in _KEY_COLUMNS.items():
        primary_key = raw[table].columns[0]
        is_future = (
            f"created_at > {literal(config.cutoff)}"
            if table == "order_items"
            else "false"
        )
        key_rows = [
            (literal(kind), column, literal(column == primary_key), is_future)
            for column, kind in columns.items()
            if kind in kinds
        ]
        if key_rows:
            key_dfs.append(
                raw[table].selectExpr(
                    stack_expr(["kind", "id", "own", "late"], key_rows)
                )
            )
    counts = named(
        owners="count_if(own)", uses="count_if(NOT own)", future_uses="count_if(late)"
    )
    return union_all(key_dfs).groupBy("kind", "id").agg(*counts)


def _with_catalogue(df: DataFrame, raw: RawTables, *columns: str) -> DataFrame:
    catalogue = (
        raw["products"].dropDuplicates(["id"]).selectExpr("id AS product_id", *columns)
    )
    return lookup_join(df, catalogue, "product_id")
