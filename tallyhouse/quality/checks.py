"""Data quality checks on the raw tables, including duplicate and future-dated rows.

Each check has a severity: BLOCKER issues would make reports wrong unless handled in staging, WATCH
issues need a caveat, and INFO describes expected business behaviour. To add a check, append it to
one of the groups below.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.config import AnalysisConfig
from tallyhouse.functions import is_in, literal, mapped
from tallyhouse.operators.reshape import stack_expr, union_all
from tallyhouse.quality import subjects
from tallyhouse.quality.subjects import Subject
from tallyhouse.sources.export import RawTables
from tallyhouse.staging.catalogue import ATTRIBUTES_ARE_MISSING, PRICE_IS_SUSPECT
from tallyhouse.staging.orders import IS_CANCELLED, IS_RETURNED
from tallyhouse.staging.users import COUNTRY_ALIASES, MIN_MARKET_SIZE

BLOCKER, WATCH, INFO = "BLOCKER", "WATCH", "INFO"


@dataclass(frozen=True)
class Check:
    """A data quality rule. Each `subject` row matching `fails` counts as `weight` failures.

    `subject` may also name a key type, in which case the rows come from `subjects.key_tally`.
    """

    name: str
    severity: str
    note: str
    subject: Subject | str
    fails: str
    weight: str = "1"


def _orphan_check(
    name: str, severity: str, note: str, key_type: str, weight: str = "uses"
) -> Check:
    return Check(name, severity, note, key_type, fails="owners = 0", weight=weight)


def _duplicate_key_check(name: str, entity: str, key_type: str) -> Check:
    return Check(
        name,
        BLOCKER,
        f"{entity} keys found in several rows",
        key_type,
        fails="owners > 1",
    )


REFERENTIAL_INTEGRITY_CHECKS = (
    _orphan_check("item_without_order", BLOCKER, "Lines with no order header", "order"),
    _orphan_check("item_without_user", BLOCKER, "Lines with no known customer", "user"),
    _orphan_check(
        "item_without_product", BLOCKER, "Lines with no known product", "product"
    ),
    _orphan_check(
        "item_without_unit", BLOCKER, "Lines with no known stock unit", "unit"
    ),
    _orphan_check(
        "product_without_center", WATCH, "Products with no warehouse", "center"
    ),
    Check(
        "anonymous_events",
        INFO,
        "Page views by shoppers who were not signed in",
        subjects.page_views,
        fails="user_id IS NULL",
    ),
)

UNIQUENESS_CHECKS = (
    _duplicate_key_check("duplicate_user", "Customer", "user"),
    _duplicate_key_check("duplicate_order", "Order", "order"),
    _duplicate_key_check("duplicate_item", "Order line", "line"),
    _duplicate_key_check("duplicate_product", "Product", "product"),
    _duplicate_key_check("duplicate_unit", "Stock unit", "unit"),
    Check(
        "unit_sold_twice",
        BLOCKER,
        "Stock units that more than one order line claims",
        "unit",
        fails="uses > 1",
    ),
)

HEADER_RECONCILIATION_CHECKS = (
    Check(
        "line_count_mismatch",
        WATCH,
        "Headers that claim more or fewer lines than the order has",
        subjects.header_claims,
        fails="num_of_item <> coalesce(lines, 0)",
    ),
    Check(
        "status_mismatch",
        WATCH,
        "Headers with a status that none of the order's lines has",
        subjects.header_claims,
        fails="of_status AND lines > 0 AND lines_in_status IS NULL",
    ),
    Check(
        "purchase_events_vs_items",
        INFO,
        "Purchase events minus order lines; each line should have one event",
        subjects.purchases_and_lines,
        fails="true",
        weight="sign",
    ),
)

TIMESTAMP_CHECKS = (
    Check(
        "shipped_before_ordered",
        BLOCKER,
        "Lines that left the warehouse before they were ordered",
        subjects.order_lines,
        fails="shipped_at < created_at",
    ),
    Check(
        "delivered_before_shipped",
        BLOCKER,
        "Lines that arrived before they left the warehouse",
        subjects.order_lines,
        fails="delivered_at < shipped_at",
    ),
    Check(
        "future_items",
        BLOCKER,
        "Lines dated after the analysis date",
        subjects.order_lines,
        fails="is_future",
    ),
    Check(
        "returned_before_delivered",
        WATCH,
        "Lines that came back before they arrived",
        subjects.order_lines,
        fails="returned_at < delivered_at",
    ),
    Check(
        "returned_without_date",
        WATCH,
        "Returned lines that do not say when they came back",
        subjects.order_lines,
        fails=f"{IS_RETURNED} AND returned_at IS NULL",
    ),
    Check(
        "return_date_without_status",
        WATCH,
        "Lines that came back but are not marked as returned",
        subjects.order_lines,
        fails=f"NOT {IS_RETURNED} AND returned_at IS NOT NULL",
    ),
    Check(
        "cancelled_but_shipped",
        WATCH,
        "Cancelled lines that were sent out all the same",
        subjects.order_lines,
        fails=f"{IS_CANCELLED} AND shipped_at IS NOT NULL",
    ),
    _orphan_check(
        "future_items_without_order",
        INFO,
        "Future lines whose header has not been exported yet",
        "order",
        weight="future_uses",
    ),
    Check(
        "sold_before_stocked",
        WATCH,
        "Units that were sold before they reached the warehouse",
        subjects.units,
        fails="sold_at < created_at",
    ),
    Check(
        "future_events",
        BLOCKER,
        "Page views dated after the analysis date",
        subjects.page_views,
        fails="is_future",
    ),
)

AMOUNT_CHECKS = (
    Check(
        "price_not_positive",
        BLOCKER,
        "Lines sold for nothing or less",
        subjects.order_lines,
        fails="sale_price <= 0",
    ),
    Check(
        "retail_under_one",
        WATCH,
        "Products with a list price too low to be real",
        subjects.products,
        fails=PRICE_IS_SUSPECT,
    ),
    Check(
        "cost_above_retail",
        WATCH,
        "Products that lose money even at list price",
        subjects.products,
        fails="cost > retail_price",
    ),
    Check(
        "cost_missing",
        WATCH,
        "Products without a usable list cost",
        subjects.products,
        fails="coalesce(cost, 0) = 0",
    ),
    Check(
        "price_over_double_retail",
        WATCH,
        "Lines sold for over twice the list price",
        subjects.prices_paid,
        fails="sale_price > 2 * retail_price",
        weight="count",
    ),
)

DIMENSION_VALUE_CHECKS = (
    Check(
        "product_copy_drift",
        WATCH,
        "Units whose copy of the product's attributes disagrees with the catalogue",
        subjects.attribute_copies,
        fails=" OR ".join(
            f"product_{name} <> {name}" for name in subjects.COPIED_ATTRIBUTES
        ),
        weight="count",
    ),
    Check(
        "country_local_spelling",
        WATCH,
        "Customers whose country is not spelled in English",
        subjects.countries,
        fails=is_in("country", COUNTRY_ALIASES),
        weight="count",
    ),
    Check(
        "product_missing_attributes",
        WATCH,
        "Products without a category or a brand",
        subjects.products,
        fails=ATTRIBUTES_ARE_MISSING,
    ),
    Check(
        "user_missing_country",
        WATCH,
        "Customers without a country",
        subjects.countries,
        fails="country IS NULL",
        weight="count",
    ),
    Check(
        "event_missing_session",
        WATCH,
        "Page views that belong to no session",
        subjects.page_views,
        fails="session_id IS NULL",
    ),
    Check(
        "small_countries",
        INFO,
        "Countries with too few customers to be a market of their own",
        subjects.countries,
        fails=f"count < {MIN_MARKET_SIZE}",
    ),
)

ALL_CHECKS = (
    *REFERENTIAL_INTEGRITY_CHECKS,
    *UNIQUENESS_CHECKS,
    *HEADER_RECONCILIATION_CHECKS,
    *TIMESTAMP_CHECKS,
    *AMOUNT_CHECKS,
    *DIMENSION_VALUE_CHECKS,
)
# Row-level checks that depend only on the order line, so they can run at ingestion time.
LINE_CHECKS = tuple(
    check for check in ALL_CHECKS if check.subject is subjects.order_lines
)


def run_checks(
    checks: Sequence[Check], raw: RawTables, config: AnalysisConfig
) -> DataFrame:
    """Return one row per check with its failure count. Checks on the same subject share a scan."""
    key_types = {check.subject for check in checks if isinstance(check.subject, str)}
    key_subject = partial(subjects.key_tally, kinds=key_types)
    checks_by_subject = defaultdict(list)
    for check in checks:
        if check.subject in key_types:
            predicate = f"kind = {literal(check.subject)} AND ({check.fails})"
            check = replace(check, subject=key_subject, fails=predicate)
        checks_by_subject[check.subject].append(check)
    return union_all(
        _count_failures(subject(raw, config), subject_checks)
        for subject, subject_checks in checks_by_subject.items()
    )


def build_quality_report(raw: RawTables, config: AnalysisConfig) -> DataFrame:
    """Return all check results with their notes, ranked by severity and then by failure count."""
    rank_expr = "row_number() OVER (ORDER BY severity, failing_rows DESC, check_name)"
    note_expr = mapped("check_name", {check.name: check.note for check in ALL_CHECKS})
    return run_checks(ALL_CHECKS, raw, config).selectExpr(
        "*", f"bigint({rank_expr}) AS report_position", f"{note_expr} AS note"
    )


def _count_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    count_exprs = (
        f"coalesce(sum(if({c.fails}, {c.weight}, 0)), 0) AS {c.name}" for c in checks
    )
    stack_rows = (
        (literal(check.name), literal(check.severity), check.name) for check in checks
    )
    return df.selectExpr(*count_exprs).selectExpr(
        stack_expr(["check_name", "severity", "failing_rows"], stack_rows)
    )
