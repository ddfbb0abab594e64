"""Load summaries and data profiling for the raw tables."""

from pyspark.sql import DataFrame

from tallyhouse.config import AnalysisConfig
from tallyhouse.functions import literal, named, percent, utc_date
from tallyhouse.operators.reshape import stack_expr, union_all
from tallyhouse.sources.export import RawTables

TOP_COUNTRIES = 15

# Low-cardinality columns that get full value counts.
CATEGORICAL_COLUMNS = {
    "order_headers": ("status",),
    "order_items": ("status",),
    "web_events": ("event_type", "traffic_source"),
    "shop_users": ("traffic_source",),
    "products": ("department", "category"),
}
# Transactional tables, which can contain rows dated after the analysis date.
ACTIVITY_TABLES = ("order_headers", "order_items", "web_events")

_PROFILE_COLUMNS = ("section", "item", "amount", "label")


def summarise_load(raw: RawTables) -> DataFrame:
    """Return one row per table with its row count and `created_at` range."""

    def summarise_table(table: str, df: DataFrame) -> DataFrame:
        range_exprs = (
            "min(created_at) AS min_created",
            "max(created_at) AS max_created",
        )
        base_exprs = (f"{literal(table)} AS table_name", "count(*) AS row_count")
        return df.selectExpr(
            *base_exprs, *(range_exprs if "created_at" in df.columns else ())
        )

    return union_all(summarise_table(table, df) for table, df in raw.items())


def profile(raw: RawTables, config: AnalysisConfig) -> DataFrame:
    """Profile the raw tables in long format: a section, item, and amount or label per metric."""
    top_countries = (
        _value_counts(raw["shop_users"], "shop_users", ("country",))
        .orderBy(["amount", "item"], ascending=[False, True])
        .limit(TOP_COUNTRIES)
    )
    centers = raw["distribution_centers"].selectExpr(
        "'distribution_center' AS section", "string(id) AS item", "name AS label"
    )
    return union_all(
        [
            *(_table_metrics(df, table, config) for table, df in raw.items()),
            *(
                _value_counts(raw[table], table, columns)
                for table, columns in CATEGORICAL_COLUMNS.items()
            ),
            _catalogue_metrics(raw["products"]),
            top_countries,
            centers,
        ]
    )


def _table_metrics(df: DataFrame, table: str, config: AnalysisConfig) -> DataFrame:
    is_future = f"created_at > {literal(config.cutoff)}"
    counts, timestamps = {"row_count": "count(*)"}, {}
    if "created_at" in df.columns:
        timestamps = {"first_date": "min(created_at)", "last_date": "max(created_at)"}
    if table in ACTIVITY_TABLES:
        counts["future_rows"] = f"count_if({is_future})"
    if table == "order_headers":
        timestamps["last_past_date"] = f"max(created_at) FILTER (WHERE NOT {is_future})"

    item = literal(table)
    metrics = [
        *((literal(name), item, f"double({name})", "string(NULL)") for name in counts),
        *(
            (literal(name), item, "NULL", f"string({utc_date(name)})")
            for name in timestamps
        ),
    ]
    return df.agg(*named(**counts, **timestamps)).selectExpr(
        stack_expr(_PROFILE_COLUMNS, metrics)
    )


def _value_counts(df: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
    stack_rows = ((literal(f"{table}.{column}"), column) for column in columns)
    return (
        df.selectExpr(stack_expr(["section", "item"], stack_rows))
        .groupBy("section", "item")
        .agg(*named(amount="double(count(*))"))
    )


def _catalogue_metrics(products: DataFrame) -> DataFrame:
    metrics = {
        "brands": "count(DISTINCT brand)",
        "categories": "count(DISTINCT category)",
        "min_price": "min(retail_price)",
        "max_price": "max(retail_price)",
        "list_margin_pct": percent("sum(retail_price - cost)", "sum(retail_price)"),
    }
    rows = (("'catalog'", literal(name), f"double({name})") for name in metrics)
    return products.agg(*named(**metrics)).selectExpr(
        stack_expr(["section", "item", "amount"], rows)
    )
