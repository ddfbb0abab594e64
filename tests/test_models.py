"""Evaluate models on holdout data and check for data leakage."""

import csv
import math
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise, permutations
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tallyhouse import Warehouse
from tallyhouse.jobs import customers, marketing, merchandising, operations
from tallyhouse.marts.dimensions import PRODUCT_RANGE
from tallyhouse.models import recommendations
from tallyhouse.models.cancellation_risk import score_orders
from tallyhouse.models.classification import fit_logistic_regression
from tallyhouse.models.demand import forecast_demand
from tallyhouse.models.repeat_purchase import score_buyers
from tallyhouse.plain_sql import load_statement
from tests.support import (
    collect_by_key,
    create_df,
    collect_rows,
    run_sql,
    workload,
    write_export,
)


def area_under_roc(rows, label_column, probability_column):
    positives = [row[probability_column] for row in rows if row[label_column] is True]
    negatives = [row[probability_column] for row in rows if row[label_column] is False]
    return sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )


def read_exported_report(target):
    (report_path,) = target.glob("reports/*/*/*.csv")
    (row,) = csv.DictReader(report_path.read_text().splitlines())
    return {name: float(value) for name, value in row.items()}


def get_net_sales(export_dir):
    return [
        line
        for line in run_sql(export_dir, load_statement("stg_order_items"))
        if line["is_net_sale"]
    ]


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([(1, False), (2, False)], [0.25, 0.25]),
        ([(1, False), (1, True)], [0.5, 0.5]),
        ([(1, False), (9, True)], [0, 1]),
    ],
    ids=["one outcome", "nothing to learn from", "separable"],
)
def test_logistic_regression_handles_degenerate_training_data(
    spark, examples, expected
):
    train_df = create_df(spark, "size, happened", examples)
    probability_expr = fit_logistic_regression(
        train_df, "happened", ["size", "2 * size", "NULL"]
    )
    probabilities = [
        p for (p,) in train_df.orderBy("size").selectExpr(probability_expr).collect()
    ]
    assert probabilities == pytest.approx(expected, abs=0.01)


class TestCancellationRisk:
    def test_holdout_scores_meet_auc_and_calibration_thresholds(
        self, spark, large_export, tmp_path
    ):
        job = operations.cancellation_risk_model
        scored = collect_rows(job(spark, large_export, target=str(tmp_path)))
        auc = area_under_roc(scored, "was_cancelled", "cancel_probability")
        assert auc >= 0.65
        assert (
            abs(
                mean(row["cancel_probability"] - row["was_cancelled"] for row in scored)
            )
            < 0.03
        )
        assert read_exported_report(tmp_path)["area_under_roc"] == pytest.approx(
            auc, abs=1e-3
        )

    def test_scores_all_holdout_orders_without_label_leakage(
        self, spark, awkward_export
    ):
        lines_by_order = defaultdict(list)
        for line in run_sql(awkward_export, load_statement("stg_order_items")):
            lines_by_order[line["order_id"]].append(line)
        split_date = date(2026, 1, 1)
        labels = {
            order_id: all(line["is_cancelled"] for line in lines)
            for order_id, lines in lines_by_order.items()
            if order_id is not None
            and min(line["order_date"] for line in lines) >= split_date
        }
        warehouse = Warehouse(spark, awkward_export)
        scored_df = score_orders(warehouse.lines, warehouse.stg_users, split_date)
        assert collect_by_key(scored_df, "order_id", "was_cancelled") == labels

        relabelled = Warehouse(spark, awkward_export)
        status = F.when(F.col("order_id").isin(*labels), "Cancelled").otherwise(
            F.col("status")
        )
        relabelled.order_items = relabelled.order_items.withColumn("status", status)
        rescored_df = score_orders(relabelled.lines, relabelled.stg_users, split_date)
        probabilities = collect_by_key(scored_df, "order_id", "cancel_probability")
        assert all(0 < p < 1 for p in probabilities.values())
        assert collect_by_key(
            rescored_df, "order_id", "cancel_probability"
        ) == pytest.approx(probabilities)


class TestRepeatPurchase:
    def test_holdout_scores_meet_auc_threshold(self, spark, large_export, tmp_path):
        scored = collect_rows(
            customers.repeat_purchase_model(spark, large_export, target=str(tmp_path))
        )
        auc = area_under_roc(scored, "came_back", "repeat_probability")
        assert auc >= 0.60
        assert read_exported_report(tmp_path)["area_under_roc"] == pytest.approx(
            auc, abs=1e-3
        )

    def test_scores_all_holdout_buyers_as_of_first_purchase_date(
        self, spark, awkward_export
    ):
        known_users = {
            user["user_id"]
            for user in run_sql(awkward_export, load_statement("stg_users"))
        }
        order_dates = defaultdict(list)
        for line in get_net_sales(awkward_export):
            order_dates[line["user_id"]].append(line["order_date"])
        labels = {}
        for user in known_users & order_dates.keys():
            first_date = min(order_dates[user])
            repurchased = any(
                1 <= (day - first_date).days <= 365 for day in order_dates[user]
            )
            if first_date >= date(2025, 1, 1):
                labels[user] = repurchased if first_date <= date(2025, 8, 31) else None
        warehouse = Warehouse(spark, awkward_export)
        scored_df = score_buyers(warehouse.lines, warehouse.stg_users, warehouse.config)
        assert collect_by_key(scored_df, "user_id", "came_back") == labels

        first_date_expr = "min(if(is_net_sale, order_date, NULL)) OVER (PARTITION BY user_id) AS first"
        point_in_time_df = warehouse.lines.selectExpr("*", first_date_expr).filter(
            "first < DATE '2025-01-01' OR order_date <= first"
        )
        rescored_df = score_buyers(
            point_in_time_df, warehouse.stg_users, warehouse.config
        )
        probabilities = collect_by_key(scored_df, "user_id", "repeat_probability")
        assert collect_by_key(
            rescored_df, "user_id", "repeat_probability"
        ) == pytest.approx(probabilities)


class TestDemandForecast:
    def test_outperforms_naive_last_month_baseline(self, spark, large_export, tmp_path):
        job = merchandising.category_demand_forecast
        rows = collect_rows(job(spark, large_export, target=str(tmp_path)))
        forecast_error = sum(
            abs(row["forecast_units"] - row["actual_units"]) for row in rows
        )
        baseline_error = sum(
            abs(row["baseline_units"] - row["actual_units"]) for row in rows
        )
        assert forecast_error <= 0.9 * baseline_error
        assert read_exported_report(tmp_path)["relative_error"] == pytest.approx(
            forecast_error / baseline_error
        )

    def test_forecasts_six_months_for_every_series_with_history(
        self, spark, awkward_export
    ):
        units = {
            (row["category"], row["department"], row["order_month"]): row["items_sold"]
            for row in run_sql(awkward_export, load_statement("category_performance"))
        }
        cutoff_month = date(2026, 2, 1)
        rows = collect_rows(
            merchandising.category_demand_forecast(spark, awkward_export)
        )
        assert sorted(tuple(row.values())[:5] for row in rows) == sorted(
            (
                *series,
                month,
                units.get((*series, month), 0),
                units.get((*series, cutoff_month), 0),
            )
            for series in {key[:2] for key in units if key[2] <= cutoff_month}
            for month in (date(2026, month_number, 1) for month_number in range(3, 9))
        )
        assert all(0 <= row["forecast_units"] < math.inf for row in rows)

    def test_learns_seasonality_without_future_data_leakage(self, spark):
        def run_forecast(*future_sales):
            months = [
                date(year, month, 1)
                for year in range(2020, 2025)
                for month in range(1, 13)
            ]
            sales = [("Hats", "Men", m, 900 if m.month == 3 else 300) for m in months]
            sales += [("New", "Men", months[-1], 5), *future_sales]
            performance_df = create_df(
                spark, "category, department, order_month, items_sold", sales
            )
            rows = collect_rows(forecast_demand(performance_df, months[-1]))
            return {
                (r["category"], r["forecast_month"].month): r["forecast_units"]
                for r in rows
            }

        units = run_forecast()
        assert (units["Hats", 2], units["Hats", 3]) == pytest.approx(
            (300, 900), rel=0.02
        )
        assert units["New", 1] == pytest.approx(5, rel=0.02)
        january = date(2025, 1, 1)
        assert (
            run_forecast(("Hats", "Men", january, 9999), ("Later", "Men", january, 50))
            == units
        )


@pytest.mark.parametrize("export", ["sample_export", "awkward_export"])
def test_removal_effects_match_iterative_markov_chain_solution(spark, request, export):
    export_dir = request.getfixturevalue(export)
    buyers = {line["user_id"] for line in get_net_sales(export_dir)}
    attribution = {
        r["user_id"]: r
        for r in run_sql(export_dir, load_statement("attribution_by_customer"))
    }
    journeys = defaultdict(list)
    sessions_sql = f"FROM ({load_statement('fact_sessions')}) ORDER BY session_start_ts, session_id"
    for session in run_sql(export_dir, sessions_sql):
        journeys[session["user_id"]].append(session["channel"])
    paths = [
        ["Start", *journeys[user], "Lost"] for user in journeys.keys() - buyers - {None}
    ]
    for user, buyer in attribution.items():
        paths.append(
            ["Start", *journeys[user][: buyer["sessions_before_purchase"]], "Bought"]
        )
    transition_counts = Counter(
        transition for path in paths for transition in pairwise(path)
    )
    outgoing_counts = Counter(state for path in paths for state in path[:-1])

    def compute_conversion_probability(removed_channel):
        probabilities = Counter(Bought=1)
        for _ in range(3000):
            previous = probabilities
            probabilities = Counter(Bought=1)
            for (origin, destination), count in transition_counts.items():
                if destination != removed_channel:
                    probabilities[origin] += (
                        previous[destination] * count / outgoing_counts[origin]
                    )
        return probabilities["Start"]

    baseline = compute_conversion_probability(None)
    effects = {
        state: 1 - compute_conversion_probability(state) / baseline
        for state in outgoing_counts.keys() - {"Start"}
    }
    revenue = float(
        sum(buyer["lifetime_net_revenue"] for buyer in attribution.values())
    )
    rows = collect_rows(marketing.attribution_removal_effect(spark, export_dir))
    result = {row.pop("channel"): row for row in rows}
    assert result.keys() == effects.keys()
    for channel, effect in effects.items():
        attributed_revenue = revenue * effect / sum(effects.values())
        expected = [
            outgoing_counts[channel],
            baseline,
            baseline * (1 - effect),
            effect,
            attributed_revenue,
        ]
        assert list(result[channel].values()) == pytest.approx(expected, rel=1e-9)


def score_all_products(export_dir):
    """Return each customer's purchases and brute-force scores for all other in-stock products."""
    users, products, units = (
        run_sql(export_dir, load_statement(f"stg_{name}"))
        for name in ("users", "products", "inventory_items")
    )
    ranges = {
        row["product_id"]: (row["category"], row["department"]) for row in products
    }
    in_stock = ranges.keys() & {
        unit["product_id"] for unit in units if unit["is_on_hand"]
    }
    purchases = {user["user_id"]: {} for user in users}
    baskets = defaultdict(set)
    for line in sorted(get_net_sales(export_dir), key=lambda line: line["order_date"]):
        if line["product_id"] in ranges:
            purchases.get(line["user_id"], {})[line["product_id"]] = line["order_date"]
            baskets[line["order_id"]].add(line["product_id"])
    baskets.pop(None, None)

    basket_counts = Counter(
        product for basket in baskets.values() for product in basket
    )
    affinity = Counter()
    for basket in baskets.values():
        for a, b in permutations(basket, 2):
            affinity[a, b] += (
                1
                / (len(basket) - 1)
                / (basket_counts[a] + recommendations.PRIOR_BASKETS)
            )

    popularity = Counter(
        [*ranges, *(product for history in purchases.values() for product in history)]
    )
    range_totals = Counter(ranges[product] for product in popularity.elements())
    range_priors = {
        name: count / popularity.total() for name, count in range_totals.items()
    }
    cooccurrence = defaultdict(lambda: Counter(range_priors))
    for history in purchases.values():
        for a, b in permutations(history, 2):
            cooccurrence[ranges[a]][ranges[b]] += 1 / (len(history) - 1)
    range_affinity = {
        (a, b): cooccurrence[a][b] / cooccurrence[a].total()
        for a in range_priors
        for b in range_priors
    }

    def score_candidates(history):
        ages = {a: (max(history.values()) - day).days for a, day in history.items()}
        recency = {
            a: 0.5 ** (age / recommendations.HALF_LIFE_DAYS) for a, age in ages.items()
        }
        scores = {}
        for b in in_stock - history.keys():
            weights = {
                a: recency[a] * range_affinity[ranges[a], ranges[b]] for a in history
            }
            prior_weight = recommendations.PRIOR_PURCHASES
            preference = (
                sum(weights.values()) + prior_weight * range_priors[ranges[b]]
            ) / (sum(recency.values()) + prior_weight)
            preference_score = (
                recommendations.PREFERENCE_WEIGHT
                * preference
                * popularity[b]
                / range_totals[ranges[b]]
            )
            scores[b] = max(
                [preference_score, *(weights[a] * affinity[a, b] for a in history)]
            )
        return scores

    return purchases, {
        user: score_candidates(history) for user, history in purchases.items()
    }


def recommend_for_first_customer(spark, export_dir, categories, orders):
    """Return ranked recommendations for customer 0, given orders as (user, products) pairs."""
    date_fields = {"created_at": "2026-01-01"}
    sales = [
        {
            "order_id": order,
            "user_id": user,
            "product_id": product,
            "status": "Complete",
            **date_fields,
        }
        for order, (user, products) in enumerate(orders)
        for product in products
    ]
    source = write_export(
        export_dir,
        shop_users=[
            {"id": user, **date_fields} for user in {user for user, _ in orders}
        ],
        products=[{"id": key, "category": name} for key, name in enumerate(categories)],
        inventory_items=[
            {"id": key, "product_id": key, **date_fields}
            for key in range(len(categories))
        ],
        order_items=[{"id": key, **sale} for key, sale in enumerate(sales)],
    )
    recs_df = merchandising.complete_the_look_recommendations(spark, source)
    return collect_rows(recs_df.filter("user_id = 0").orderBy("recommendation_rank"))


class TestRecommendations:
    def test_matches_brute_force_scoring(self, spark, awkward_export):
        purchases, scores = score_all_products(awkward_export)
        recs_by_user = defaultdict(list)
        warehouse = Warehouse(spark, awkward_export)
        tables = (
            warehouse.lines,
            warehouse.stg_users,
            warehouse.stg_products,
            warehouse.stg_inventory_items,
        )
        recs_df = recommendations.recommend(*tables)
        for row in collect_rows(recs_df.orderBy("recommendation_rank")):
            recs_by_user[row["user_id"]].append(row)

        assert recs_by_user.keys() == purchases.keys()
        for user, rows in recs_by_user.items():
            top_scores = pytest.approx(
                sorted(scores[user].values(), reverse=True)[:5], abs=1e-6
            )
            assert [row["score"] for row in rows] == top_scores
            assert [scores[user].pop(row["product_id"]) for row in rows] == top_scores
            assert {row["goes_with_product_id"] for row in rows} <= {
                *purchases[user],
                None,
            }

    @pytest.mark.parametrize(
        "large",
        [
            [range(150)],
            [
                range(150),
                range(300),
                range(300),
                range(100, 400),
                [*range(50), *range(180, 400)],
            ],
        ],
        ids=["paired", "bulk"],
    )
    def test_counts_all_cooccurrences_in_large_baskets(self, spark, tmp_path, large):
        orders = [*enumerate(large), (5, range(0, 400, 9)), (6, range(40))]
        orders += [
            (7 + n % 40, [n * 7 % 400, n * 31 % 410][: 1 + n % 2]) for n in range(60)
        ]
        sales = [
            {
                "order_id": order,
                "user_id": user,
                "product_id": product,
                "created_at": day,
            }
            for order, (user, products) in enumerate(orders)
            for product in products
            for day in [f"2026-0{1 + order % 7}-01"]
        ]
        date_fields = {"created_at": "2026-01-01"}
        source = write_export(
            tmp_path,
            shop_users=[
                {"id": user, **date_fields} for user in {user for user, _ in orders}
            ],
            products=[
                {"id": key, "category": f"Range {key % 4}"} for key in range(2000)
            ],
            inventory_items=[
                {"id": n, "product_id": n, **date_fields} for n in range(410) if n % 11
            ],
            order_items=[
                {"id": n, "status": "Complete", **sale} for n, sale in enumerate(sales)
            ],
        )
        purchases, scores = score_all_products(source)
        recs_df = merchandising.complete_the_look_recommendations(spark, source)
        recs_by_user = defaultdict(list)
        for row in collect_rows(recs_df.orderBy("recommendation_rank")):
            recs_by_user[row["user_id"]].append((row["product_id"], row["score"]))
            assert row["goes_with_product_id"] in {*purchases[row["user_id"]], None}

        def get_expected_recs(user):
            ranked = sorted(
                scores[user].items(), key=lambda item: (-round(item[1], 14), item[0])
            )
            return [
                (product, pytest.approx(score, rel=1e-8))
                for product, score in ranked[:5]
            ]

        assert (
            sum(recs_by_user[user] == get_expected_recs(user) for user in purchases)
            == len(purchases)
            > 40
        )

    @pytest.mark.parametrize(
        "tile_fits", [4_000_000, 8_000], ids=["one band", "three bands"]
    )
    def test_scores_all_ranges_without_shuffling_every_customer_range_pair(
        self, spark, tmp_path, monkeypatch, tile_fits
    ):
        monkeypatch.setattr(recommendations, "_TILE_FITS", tile_fits, raising=False)
        monkeypatch.setattr(recommendations, "_TILE_WEIGHTS", 1, raising=False)
        num_users = 3000
        num_ranges = 150
        date_fields = {"created_at": "2026-01-01"}
        sales = [
            {
                "user_id": n % 290,
                "product_id": n * n % 601,
                "created_at": f"2026-0{1 + n % 7}-01",
            }
            for n in range(900)
        ]
        source = write_export(
            tmp_path,
            shop_users=[{"id": user, **date_fields} for user in range(num_users)],
            products=[
                {"id": n, "category": f"Range {min(n // 3, num_ranges)}"}
                for n in range(601)
            ],
            inventory_items=[
                {"id": n, "product_id": n, **date_fields} for n in range(601) if n % 11
            ],
            order_items=[
                {"id": n, "status": "Complete", **sale} for n, sale in enumerate(sales)
            ],
        )
        with workload(spark) as metrics:
            rows = collect_rows(
                merchandising.complete_the_look_recommendations(spark, source)
            )
        assert 0 < metrics["rows_shuffled"] < num_users * num_ranges

        _, scores = score_all_products(source)
        top_scores = {
            user: sorted(user_scores.values(), reverse=True)[:5]
            for user, user_scores in scores.items()
        }
        assert len(rows) == 5 * num_users
        for row in rows:
            expected = pytest.approx(
                top_scores[row["user_id"]][row["recommendation_rank"] - 1], rel=1e-8
            )
            assert row["score"] == expected
            assert scores[row["user_id"]].pop(row["product_id"]) == expected

    def test_purchases_in_separate_orders_outweigh_popularity(self, spark, tmp_path):
        orders = [
            (0, [0]),
            *((user, [product]) for user in (1, 2) for product in (0, 1)),
        ]
        orders += [(user, [2]) for user in range(3, 7)]
        rows = recommend_for_first_customer(
            spark, tmp_path, ["Suits", "Ties", "Socks"], orders
        )
        assert [row["product_id"] for row in rows] == [1, 2]

    def test_single_large_basket_does_not_outweigh_popularity(self, spark, tmp_path):
        orders = [
            (0, [0]),
            (1, range(150)),
            *((user, [150 + user % 5]) for user in range(2, 12)),
        ]
        rows = recommend_for_first_customer(spark, tmp_path, ["Hats"] * 155, orders)
        # A co-purchased product scores 1 / 149 / 4, while a best seller scores 0.3 * 3 / 316.
        assert [row["product_id"] for row in rows] == [150, 151, 152, 153, 154]

    def test_repeated_large_basket_outweighs_popularity(self, spark, tmp_path):
        orders = [(0, [0]), *((user, [150 + user % 5]) for user in range(2, 12))]
        orders += [(1, range(150))] * 3
        rows = recommend_for_first_customer(spark, tmp_path, ["Hats"] * 155, orders)
        assert [
            row["goes_with_product_id"] for row in rows if row["product_id"] < 150
        ] == [0] * 5
        assert [row["score"] for row in rows] == pytest.approx([3 / 149 / 6] * 5)

    def test_holdout_hit_rate_exceeds_popularity_baseline(self, spark, large_export):
        warehouse = Warehouse(spark, large_export)
        latest_product_expr = (
            "max_by(product_id, struct(order_ts, order_item_id)) AS product_id"
        )
        holdout_df = (
            warehouse.lines.filter("is_net_sale")
            .groupBy("user_id")
            .agg(F.expr(latest_product_expr))
        )
        train_df = warehouse.lines.join(holdout_df, ["user_id", "product_id"], "anti")

        def count_hits(lines_df, products_df):
            stock_tables = (products_df, warehouse.stg_inventory_items)
            recs_df = recommendations.recommend(
                lines_df, warehouse.stg_users, *stock_tables
            )
            return recs_df.join(holdout_df, ["user_id", "product_id"]).count()

        # With single-item orders and one product range, the model reduces to a popularity baseline.
        single_item_orders_df = train_df.withColumn("order_id", F.col("order_item_id"))
        single_range_df = warehouse.stg_products.withColumns(
            dict.fromkeys(PRODUCT_RANGE, F.lit("All"))
        )
        assert (
            count_hits(train_df, warehouse.stg_products)
            > 2 * count_hits(single_item_orders_df, single_range_df)
            > 0
        )
