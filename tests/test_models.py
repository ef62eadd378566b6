"""Evaluate models on held-out data and check that predictions are valid on messy and empty extracts."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from starforge import TableStore
from starforge.models.anomalies import order_anomaly_scores
from starforge.models.categories import category_imputation
from starforge.models.demand import demand_forecast
from starforge.models.freight import freight_model
from starforge.models.late_delivery import late_delivery_model
from starforge.models.low_scores import low_score_model, words
from starforge.models.recommendations import MARKET_WEIGHT, product_recommendations
from starforge.models.zones import delivery_zones
from starforge.sources.layouts import DELIVERED, ESTIMATED, LAYOUTS, PURCHASED
from starforge.sqltext import sql_for, with_dependency_ctes
from tests.compare import assert_matches_sql, run_sql, sorted_rows
from tests.extracts import CLEAN_EXTRACTS, DAY, numbered, read_rows, write_extracts


def quality(spark, target, model_name):
    return TableStore(spark, target).read(f"{model_name}_quality").first()


def area_under_roc(scored_df, label_column):
    scored_pdf = scored_df.toPandas()
    positive, negative = (
        scored_pdf.risk[scored_pdf[label_column] == label].to_numpy()
        for label in (1, 0)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def copy_with_edits(source, output_dir, **transforms):
    """Copy the extracts, applying the given row transform to each named table."""
    tables = {
        name: map(transforms.get(name, dict), read_rows(source, name))
        for name in LAYOUTS
    }
    return write_extracts(
        output_dir,
        **{
            name: [tuple(row.values()) for row in rows] for name, rows in tables.items()
        },
    )


@pytest.mark.parametrize("extracts", ["messy", "empty"])
@pytest.mark.parametrize(
    ("job", "cases", "estimate", "highest"),
    [
        (late_delivery_model, "held_out_deliveries", "risk", 1),
        (low_score_model, "held_out_comments", "risk", 1),
        (freight_model, "held_out_freight", "predicted_freight", 1e12),
        (category_imputation, "products_to_categorise", "confidence", 1),
        (demand_forecast, "held_out_demand", "forecast_orders", 1e3),
    ],
)
def test_every_row_has_a_prediction_in_range(
    spark, request, extracts, job, cases, estimate, highest
):
    source = request.getfixturevalue(extracts)
    scored_df = job(spark, source)
    assert_matches_sql(
        scored_df.drop(estimate, "predicted_category"), sql_for(cases), source
    )
    assert all(0 <= row[estimate] <= highest for row in scored_df.collect())


def test_late_deliveries_are_predicted_without_label_leakage(
    spark, realistic, tmp_path, target
):
    scored_df = late_delivery_model(spark, realistic, target)
    auc = area_under_roc(scored_df, "is_late")
    assert auc > 0.8
    assert quality(spark, target, "late_delivery").area_under_roc == pytest.approx(
        auc, abs=1e-3
    )

    risks = dict(scored_df.select("order_id", "risk").collect())

    def mark_on_time(order):
        return (
            order | {DELIVERED: order[ESTIMATED]}
            if order["order_id"] in risks
            else order
        )

    rescored_df = late_delivery_model(
        spark, copy_with_edits(realistic, tmp_path / "on_time", raw_orders=mark_on_time)
    )
    assert dict(rescored_df.select("order_id", "risk").collect()) == pytest.approx(
        risks, abs=1e-6
    )


def test_freight_model_outperforms_median_baseline(spark, realistic, target):
    scored_pdf = freight_model(spark, realistic, target).toPandas()
    mae = (scored_pdf.predicted_freight - scored_pdf.freight_value).abs().mean()
    assert (
        mae
        < 0.45
        * (scored_pdf.freight_value - scored_pdf.freight_value.median()).abs().mean()
    )
    assert quality(spark, target, "freight").mean_absolute_error == pytest.approx(mae)


def test_freight_model_extrapolates_to_heavier_shipments(spark, tmp_path):
    weights_kg = [*range(1, 41), 400]
    extracts = CLEAN_EXTRACTS | {
        "raw_products": numbered(
            *((str(kg), *[None] * 4, 1000.0 * kg, *[None] * 3) for kg in weights_kg)
        ),
        "raw_orders": numbered(
            *(
                (order, "c", None, day, None, None)
                for order, day in zip("ab", (DAY, datetime.max))
            )
        ),
        "raw_order_items": numbered(
            *(("ab"[kg > 40], 1, str(kg), "s", 10.0, 2.0 * kg) for kg in weights_kg)
        ),
    }
    (prediction,) = freight_model(spark, write_extracts(tmp_path, **extracts)).collect()
    assert prediction.predicted_freight == pytest.approx(800, rel=0.2)


def test_low_scores_are_predicted_and_saved_model_is_case_insensitive(
    spark, realistic, target
):
    assert area_under_roc(low_score_model(spark, realistic, target), "is_low") > 0.85
    comment = max(
        (
            row["review_comment"] or ""
            for row in read_rows(realistic, "raw_reviews")[:50]
        ),
        key=len,
    )
    comments_df = spark.createDataFrame(
        [(comment,), (comment.upper(),), ("unheardof",)], "text string"
    )
    model = PipelineModel.load(TableStore(spark, target).marks["low_score"])
    scored_df = model.transform(comments_df.withColumn("words", words("text")))
    original_prob, uppercase_prob, unseen_prob = (
        row.probability[1] for row in scored_df.collect()
    )
    assert original_prob == uppercase_prob != unseen_prob


def test_category_imputation_meets_holdout_accuracy_threshold(spark, realistic, target):
    holdout_pdf = category_imputation(spark, realistic, target).dropna().toPandas()
    accuracy = (holdout_pdf.category == holdout_pdf.predicted_category).mean()
    assert accuracy > 0.6
    assert quality(spark, target, "category_imputation").accuracy == pytest.approx(
        accuracy
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, realistic, target):
    forecast = demand_forecast(spark, realistic, target).collect()
    last_week = demand_forecast(
        spark, realistic, hold_out_from=date(2018, 8, 25), days=7
    ).collect()
    naive_forecast = Counter(
        {(row.state, row.date.weekday()): row.actual_orders for row in last_week}
    )
    error = sum(abs(row.forecast_orders - row.actual_orders) for row in forecast)
    naive_error = sum(
        abs(naive_forecast[row.state, row.date.weekday()] - row.actual_orders)
        for row in forecast
    )
    assert error < naive_error
    assert quality(spark, target, "demand_forecast")[1:] == pytest.approx(
        (error, naive_error)
    )


def test_year_old_orders_contribute_to_forecast(spark, tmp_path):
    days = [datetime(2017, 9, 2) + timedelta(offset) for offset in range(364)]
    orders = [
        (
            str(day),
            "old" if day < datetime(2017, 10, 1) else "new",
            None,
            day,
            None,
            None,
        )
        for day in days
    ]
    customers = numbered(("old", "u", 1, "a", "AC"), ("new", "v", 1, "a", "SP"))
    forecast_df = demand_forecast(
        spark,
        write_extracts(tmp_path, raw_orders=numbered(*orders), raw_customers=customers),
    )
    first_day = dict(
        forecast_df.where("date = '2018-09-01'")
        .select("state", "forecast_orders")
        .collect()
    )
    assert 0 < first_day["AC"] < 0.02 and sum(first_day.values()) == pytest.approx(1)


def test_constant_weekly_seasonality_is_forecast_exactly(spark, tmp_path):
    days = [datetime(2018, 6, 1) + timedelta(offset) for offset in range(120)]
    orders = [
        (f"{day}-{i}", "c", None, day, None, None)
        for day in days
        for i in range(day.weekday())
    ]
    source = write_extracts(
        tmp_path,
        raw_orders=numbered(*orders),
        raw_customers=numbered(("c", "u", 1, "a", "SP")),
    )
    forecast = demand_forecast(spark, source).collect()
    assert len(forecast) == 28
    assert all(
        row.forecast_orders == pytest.approx(row.actual_orders) for row in forecast
    )


def test_recommendations_outperform_best_seller_baseline(spark, realistic, target):
    recommended = set(
        product_recommendations(spark, realistic, target)
        .select("customer_id", "product_id")
        .collect()
    )
    purchases = sorted_rows(run_sql(sql_for("purchases"), realistic))
    hits = {
        customer
        for customer, product, is_train in purchases
        if not is_train and (customer, product) in recommended
    }
    metrics = quality(spark, target, "recommendations")
    assert len(hits) == metrics.hits > 1.5 * metrics.best_seller_hits


@pytest.mark.parametrize("extracts", ["messy", "realistic", "empty"])
def test_recommendations_match_brute_force_top_k(spark, request, extracts):
    source = request.getfixturevalue(extracts)
    purchased = defaultdict(set)
    for customer, product, is_train in sorted_rows(
        run_sql(sql_for("purchases"), source)
    ):
        if is_train:
            purchased[customer].add(product)
    categories = defaultdict(str)
    for row in sorted(
        read_rows(source, "raw_products"), key=lambda row: -row["row_no"]
    ):
        categories[row["product_id"]] = (
            (row["product_category_name"] or "").strip(" ").lower()
        )
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    category_totals = Counter(
        categories[product] for product in buyer_counts.elements()
    )
    total = buyer_counts.total()

    actual_scores = defaultdict(list)
    for customer, rank, product, score in sorted_rows(
        product_recommendations(spark, source)
    ):
        assert (
            product not in purchased[customer]
            and rank == len(actual_scores[customer]) + 1
        )
        actual_scores[customer].append(score)
    for customer, products in purchased.items():
        affinity = Counter(categories[product] for product in products)
        candidate_scores = [
            count
            * (
                affinity[categories[product]] / category_totals[categories[product]]
                + MARKET_WEIGHT / total
            )
            for product, count in buyer_counts.items()
            if product not in products
        ]
        assert actual_scores[customer] == pytest.approx(
            sorted(candidate_scores, reverse=True)[:5]
        )


def test_zone_clusters_are_compact_converged_and_deterministic(spark, realistic):
    zones_df = delivery_zones(spark, realistic)
    expected_sql = with_dependency_ctes(
        "SELECT zip, latitude, longitude FROM zip_centroids"
    )
    assert_matches_sql(zones_df.select(zones_df.columns[:3]), expected_sql, realistic)
    zones_pdf = zones_df.toPandas()
    points = zones_pdf[["latitude", "longitude"]]
    centroids = zones_pdf[["zone_latitude", "zone_longitude"]].to_numpy()
    assert set(zones_pdf.zone) == set(range(1, 13))
    assert (
        np.abs(
            points.groupby(zones_pdf.zone).transform("mean").to_numpy() - centroids
        ).max()
        < 0.01
    )
    squared_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert np.array_equal(squared_distances.diagonal(), squared_distances.min(axis=1))
    assert (
        squared_distances.trace()
        < 0.05 * ((points - points.mean()) ** 2).to_numpy().sum()
    )
    assert sorted_rows(delivery_zones(spark, realistic)) == sorted_rows(zones_df)


def test_each_distinct_centroid_gets_a_zone_when_fewer_than_k(spark, tmp_path):
    points = [(1, 5.0, 5.0), (2, 5.0, 5.0), (3, -1.0, 0.0), (4, 99.0, 0.0)]
    source = write_extracts(
        tmp_path, raw_geolocation=numbered(*((*point, None, None) for point in points))
    )
    zones_df = delivery_zones(spark, source).select("zip", "zone", "zone_latitude")
    assert sorted_rows(zones_df) == [(1, 2, 5.0), (2, 2, 5.0), (3, 1, -1.0)]


def test_injected_anomalies_rank_first_with_correct_main_signal(
    spark, realistic, tmp_path
):
    base_sql = """SELECT order_id FROM order_summary
                  WHERE items = 1 AND payments = 1 AND paid_brl = price_brl + freight_brl AND delay_days = -5"""
    (overpaid,), (delayed,), *_ = sorted_rows(
        run_sql(with_dependency_ctes(base_sql), realistic)
    )
    lead_time = timedelta(days=900)
    source = copy_with_edits(
        realistic,
        tmp_path,
        raw_payments=lambda row: (
            row | {"payment_value": 1e12} if row["order_id"] == overpaid else row
        ),
        raw_orders=lambda row: (
            row | {DELIVERED: row[PURCHASED] + lead_time}
            if row["order_id"] == delayed
            else row
        ),
    )
    ranked = order_anomaly_scores(spark, source).orderBy("place").collect()
    assert {row.order_id: row.main_signal for row in ranked[:2]} == {
        overpaid: "paid_against_bill",
        delayed: "delay",
    }
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )


def test_payment_outlier_is_detected_without_items_or_freight(spark, tmp_path):
    inliers = [str(i) for i in range(40)]
    outliers = ["no freight", "no items"]
    items = [(order, 1, "p", "s", 10.0, 1.0) for order in inliers] + [
        ("no freight", 1, "p", "s", 10.0, None)
    ]
    extracts = CLEAN_EXTRACTS | {
        "raw_orders": numbered(
            *((order, "c", "new", DAY, None, None) for order in inliers + outliers)
        ),
        "raw_order_items": numbered(*items),
        "raw_payments": numbered(
            *(
                (order, "card", 1, 1e9 if order in outliers else 11.0)
                for order in inliers + outliers
            )
        ),
    }
    scored_rows = sorted(
        order_anomaly_scores(spark, write_extracts(tmp_path, **extracts)).collect()
    )
    assert [row.order_id for row in scored_rows if row.score > 10] == outliers


def test_every_order_with_items_or_payments_gets_a_finite_score(spark, messy):
    scored_df = order_anomaly_scores(spark, messy)
    expected_sql = with_dependency_ctes(
        "SELECT order_id FROM order_summary WHERE items + payments > 0"
    )
    assert_matches_sql(scored_df.select("order_id"), expected_sql, messy)
    assert all(math.isfinite(row.score) for row in scored_df.collect())
