"""Staging transformations for products, inventory items and distribution centers."""

from pyspark.sql import DataFrame

from tallyhouse.config import AnalysisConfig
from tallyhouse.functions import clean_label, literal, money, percent, utc_date
from tallyhouse.operators.copies import Deduplicator, shuffle_out_copies
from tallyhouse.staging.settings import filter_to_cutoff

PRICE_IS_SUSPECT = "retail_price < 1"
ATTRIBUTES_ARE_MISSING = "category IS NULL OR brand IS NULL"

# Matches a distribution center name: an optional city, then the state as the last word.
CITY_AND_STATE = r"(?s)\A(?:(.*)\s)?(\S+)\z"


def stage_products(products: DataFrame) -> DataFrame:
    """Return one row per product. Suspect prices and missing attributes are flagged, not dropped."""
    return products.dropDuplicates(["id"]).selectExpr(
        "id AS product_id",
        f"{clean_label('name')} AS product_name",
        *(
            f"{clean_label(column)} AS {column}"
            for column in ("category", "brand", "department")
        ),
        "sku",
        f"{money('cost')} AS list_cost",
        f"{money('retail_price')} AS retail_price",
        f"{money('retail_price - cost')} AS list_margin_amount",
        f"{percent('retail_price - cost', 'retail_price')} AS list_margin_pct",
        "distribution_center_id",
        f"{PRICE_IS_SUSPECT} AS is_price_suspect",
        f"{ATTRIBUTES_ARE_MISSING} AS has_missing_attributes",
    )


def stage_inventory_items(
    inventory_items: DataFrame,
    config: AnalysisConfig,
    deduplicate: Deduplicator = shuffle_out_copies,
) -> DataFrame:
    """Return one row per inventory item, with its age and on-hand status at the analysis date."""
    return deduplicate(filter_to_cutoff(inventory_items, config), ["id"]).selectExpr(
        "id AS inventory_item_id",
        "product_id",
        "created_at AS stocked_ts",
        f"{utc_date('created_at')} AS stocked_date",
        "sold_at AS sold_ts",
        f"{utc_date('sold_at')} AS sold_date",
        f"{money('cost')} AS unit_cost",
        "product_distribution_center_id AS distribution_center_id",
        f"sold_at IS NULL OR sold_at > {literal(config.cutoff)} AS is_on_hand",
        f"bigint(datediff({literal(config.as_of)}, stocked_date)) AS days_in_stock",
    )


def stage_distribution_centers(distribution_centers: DataFrame) -> DataFrame:
    """Return one row per distribution center, with city and state parsed from its name."""
    pattern = literal(CITY_AND_STATE)
    state = f"nullif(regexp_extract(name, {pattern}, 2), '')"
    return distribution_centers.selectExpr(
        "id AS distribution_center_id",
        "name AS distribution_center_name",
        f"if({state} <> name, regexp_extract(name, {pattern}, 1), NULL) AS dc_city",
        f"{state} AS dc_state",
        "latitude",
        "longitude",
    )
