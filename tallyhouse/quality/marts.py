"""Data tests and summary metrics for the final star schema."""

from pyspark.sql import DataFrame

from tallyhouse.functions import literal, mean, money, named, percent, ratio, total
from tallyhouse.marts.customers import VIP
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import stack_expr, union_all

_SUMMARY_COLUMNS = ("section", "item", "quantity", "amount")


def check_marts(
    staged_lines: DataFrame,
    sales: DataFrame,
    sessions: DataFrame,
    products: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Test the marts' grain, SCD2 history, totals and referential integrity. A value of 0 passes."""
    tables_by_key = {
        "order_item_id": sales,
        "session_id": sessions,
        "product_id": products,
        "customer_sk": customers,
    }
    uniqueness_results = (
        _evaluate_tests(df, **{f"duplicate_{key}": f"count(*) - count(DISTINCT {key})"})
        for key, df in tables_by_key.items()
    )
    fact_minus_staging = sales.selectExpr("1 AS sign", "net_revenue").union(
        staged_lines.selectExpr("-1", "-net_revenue")
    )
    reconciliation_results = _evaluate_tests(
        fact_minus_staging,
        net_revenue_difference=total("net_revenue"),
        item_count_difference=total("sign"),
    )
    lines_without_product = lookup_join(sales, products, "product_id", how="anti")
    lines_without_customer = lookup_join(
        sales, customers.filter("is_current"), "user_id", how="anti"
    )
    return union_all(
        [
            *uniqueness_results,
            check_history(customers),
            reconciliation_results,
            _evaluate_tests(lines_without_product, items_without_product="count(*)"),
            _evaluate_tests(lines_without_customer, items_without_customer="count(*)"),
        ]
    )


def check_history(customers: DataFrame, require_current: bool = False) -> DataFrame:
    """Test each customer's SCD2 history for gaps, overlaps and the number of current rows."""
    next_valid_from = (
        "lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from, valid_to)"
    )
    customer_stats = (
        customers.selectExpr(
            "*", f"datediff({next_valid_from}, valid_to) AS days_to_next"
        )
        .groupBy("user_id")
        .agg(
            *named(
                open_spells="count_if(is_current)",
                early_starts="count_if(days_to_next < 1)",
                breaks="count_if(days_to_next <> 1)",
            )
        )
    )
    tests = {
        "multiple_current_rows": "count_if(open_spells > 1)",
        "overlapping_spells": total("early_starts"),
        "gaps_between_spells": total("breaks"),
    }
    if require_current:
        tests["no_current_row"] = "count_if(open_spells = 0)"
    return _evaluate_tests(customer_stats, **tests)


def summarise_marts(
    sales: DataFrame, sessions: DataFrame, customers: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Return summary business metrics for sanity-checking the marts."""
    customer_stats = customers.groupBy("user_id").agg(
        *named(
            spells="count(*)",
            was_vip=f"bool_or(segment = '{VIP}')",
            is_vip=f"bool_or(segment = '{VIP}' AND is_current)",
        )
    )
    history_metrics = _summarise_metrics(
        customer_stats,
        "history",
        spells=("coalesce(sum(spells), 0)", ratio("sum(spells)", "count(*)")),
        customers=("count(*)", "NULL"),
        ever_vip=("count_if(was_vip)", "NULL"),
        lost_vip=("count_if(was_vip AND NOT is_vip)", "NULL"),
    )
    positive_discount = "if(discount_amount > 0, discount_amount, NULL)"
    discount_metrics = _summarise_metrics(
        sales,
        "discount",
        all_items=("count(*)", "NULL"),
        at_list=("count_if(discount_amount = 0)", "NULL"),
        below_list=(f"count({positive_discount})", mean(positive_discount)),
    )
    session_count = "count(session_id)"
    funnel_metrics = _summarise_metrics(
        union_all([sessions, sales.selectExpr("-1L AS items_purchased")]),
        "funnel",
        sessions=(session_count, "NULL"),
        converted=(
            "count_if(reached_purchase)",
            percent("count_if(reached_purchase)", session_count),
        ),
        signed_in=(
            "count_if(is_signed_in)",
            percent("count_if(is_signed_in)", session_count),
        ),
        purchase_gap=("coalesce(sum(items_purchased), 0)", "NULL"),
    )
    return union_all(
        [
            history_metrics,
            discount_metrics,
            funnel_metrics,
            _summarise_by_group(
                customers.filter("is_current"),
                "segment",
                "segment",
                "net_revenue_to_date",
            ),
            _summarise_by_group(
                sales.filter("is_net_sale"),
                "customer_mix",
                "customer_type",
                "net_revenue",
            ),
            _summarise_by_group(
                snapshot, "stock", "stock_status", "stock_value_at_cost"
            ),
        ]
    )


def _evaluate_tests(rows: DataFrame, **tests: str) -> DataFrame:
    stack_rows = ((literal(name), money(name), f"{name} = 0") for name in tests)
    return rows.agg(*named(**tests)).selectExpr(
        stack_expr(["test_name", "value", "passed"], stack_rows)
    )


def _summarise_metrics(
    rows: DataFrame, section: str, **metrics: tuple[str, str]
) -> DataFrame:
    """Aggregate each metric's (quantity, amount) expressions and unpivot to one row per metric."""
    struct_exprs = {
        name: f"struct(bigint({quantity}) AS quantity, double({amount}) AS amount)"
        for name, (quantity, amount) in metrics.items()
    }
    stack_rows = (
        (literal(section), literal(name), f"{name}.quantity", f"{name}.amount")
        for name in metrics
    )
    return rows.agg(*named(**struct_exprs)).selectExpr(
        stack_expr(_SUMMARY_COLUMNS, stack_rows)
    )


def _summarise_by_group(
    rows: DataFrame, section: str, group_col: str, amount_col: str
) -> DataFrame:
    return rows.groupBy(*named(item=group_col)).agg(
        *named(
            section=literal(section),
            quantity="count(*)",
            amount=f"double({total(amount_col)})",
        )
    )
