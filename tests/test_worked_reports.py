"""Compare the example warehouse's reports and audits with hand-calculated results."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal
from math import acos, cos, radians, sin

import pytest

from starforge.jobs import all_jobs
from starforge.parallel import run_concurrently
from starforge.sources.extracts import Extracts, build_source
from starforge.sources.layouts import WAREHOUSE_EXTRACTS
from tests.compare import sorted_rows
from tests.test_worked_example import FILES, SETTINGS, write_landing_files

# Give the seller a zip code with geolocation data so that shipping distances can be computed.
CHANGED_FILES = {
    "raw_sellers.csv": FILES["raw_sellers.csv"].replace("04195", "01037"),
    "raw_reviews.csv": FILES["raw_reviews.csv"].replace(
        ",comment,", ",review_comment,"
    ),
}

JAN, FEB, MAR = (date(2017, month, 1) for month in (1, 2, 3))
_FROM = radians(-23.55)
_TO = radians(-22.9)
_APART = radians(46.65 - 43.2)
KM_TO_RIO = 6371 * acos(sin(_FROM) * sin(_TO) + cos(_FROM) * cos(_TO) * cos(_APART))
# (purchase, due, delivery) days for each delivered order, as zero-based days of the year.
IN_TRANSIT = [(0, 9, 8), (5, 14, 14), (6, 19, 20), (31, 40, 42), (32, 45, 50)]

EXPECTED = {
    "monthly_revenue": [
        (JAN, 3, 2, 120.10, 155.12, 121.89, 11.01, None, None),
        (FEB, 3, 3, 220, 440, 218.90, 7, 218.90 / 121.89, None),
    ],
    "payments_by_quarter": [
        (2017, 1, "bank_slip", 1, 1, 10, 15),
        (2017, 1, "credit_card", 1, 1, 25, 37.5),
        (2017, 1, "voucher", 1, 1, 50, 62.5),
    ],
    "installment_mix": [
        (2017, "DF", "bank_slip", 1, 0, 1, 15, 1),
        (2017, "RJ", "credit_card", 1, 1, 3, 37.5, 1),
        (2017, "SP", "voucher", 1, 0, 1, 62.5, 1),
    ],
    "constant_currency_payments": [
        (JAN, "DF", 10, 15, 20, -5),
        (JAN, "RJ", 25, 37.5, 50, -12.5),
        (JAN, "SP", 50, 62.5, 100, -37.5),
    ],
    "order_rate_asof": [
        ("o1", date(2017, 1, 2), 1.25, -1),
        ("o2", date(2017, 1, 6), 1.5, 1),
        ("o3", FEB, 2, 0),
        ("o4", FEB, 2, 1),
        ("o5", FEB, 2, 1),
        ("o6", date(2017, 1, 6), 1.5, 0),
        ("o7", FEB, 2, 28),
        ("o8", date(2017, 1, 6), 1.5, 0),
    ],
    "seller_scorecard": [("s1", 6, 5, 595.12, 1, 0.25, 2, 4)],
    "seller_weekly_sales": [
        ("s1", date(2016, 12, 26), 2, 125.12, 125.12, 125.12),
        ("s1", date(2017, 1, 2), 1, 30, 155.12, 155.12),
        ("s1", date(2017, 1, 9), 0, 0, 155.12, 155.12),
        ("s1", date(2017, 1, 16), 0, 0, 155.12, 155.12),
        ("s1", date(2017, 1, 23), 0, 0, 30, 155.12),
        ("s1", date(2017, 1, 30), 3, 440, 440, 595.12),
    ],
    "category_season_cube": [
        (
            level,
            category,
            None if level & 2 else 2017,
            None if level & 1 else "Zima",
            *totals,
        )
        for level in range(8)
        for category, *totals in (
            [(None, 6, 5, 595.12, 340.79)]
            if level & 4
            else [(None, 2, 2, 30.12, 20.40), ("category_a", 4, 4, 565, 320.39)]
        )
    ],
    "top_products": [
        (2017, 1, None, 1, "p2", 1, 0.10),
        (2017, 1, "cat_a", 1, "p1", 4, 320.39),
        (2017, 1, "cat_z", 1, "p3", 1, 20.30),
    ],
    "product_abc": [
        ("p1", 565, 1, 565, "A"),
        ("p2", 0.12, 3, 595.12, "C"),
        ("p3", 30, 2, 595, "B"),
    ],
    "product_price_series": [
        *(("p1", JAN, 3, 40, JAN), ("p1", FEB, 2, 10, FEB), ("p1", MAR, 1, 10, MAR)),
        *(("p2", JAN, 1, 0.1, JAN), ("p2", FEB, 0, 0.1, JAN), ("p2", MAR, 0, 0.1, JAN)),
        *(("p3", JAN, 1, 20, JAN), ("p3", FEB, 0, 20, JAN), ("p3", MAR, 0, 20, JAN)),
        *(("p9", JAN, 0, 7, FEB), ("p9", FEB, 1, 7, FEB), ("p9", MAR, 0, 7, FEB)),
    ],
    "category_price_index": [
        ("cat_a", JAN, 0, None, None),
        ("cat_a", FEB, 1, 220 / 300, 220 / 300),
        ("cat_z", JAN, 0, None, None),
    ],
    "customer_cohorts": [
        (JAN, 0, 3, 4, 1),
        (JAN, 1, 2, 3, 2 / 3),
        (JAN, 2, 1, 1, 1 / 3),
    ],
    "customer_rfm": [("c1", 0, 3, 121.49, 3, 3, 1), ("c2", 1, 2, 219.30, 1, 1, 3)],
    "customer_identity_groups": [
        ("c1", "c1", 1, 2),
        ("c2", "c2", 1, 1),
        ("c3", "c3", 1, 1),
    ],
    "delivery_by_route": [
        ("SP", "RJ", 2, 2, 2, 1, 0.5, 1, 2),
        ("SP", "SP", 4, 3, 2, 0, 0, -1, -1),
    ],
    "freight_by_distance": [(0, 4, 0, 3, 0), (250, 2, KM_TO_RIO, 3.005, 0.5)],
    "open_order_backlog": [
        (
            JAN + timedelta(day),
            *map(
                sum,
                zip(
                    *(
                        (day == start, day == end, start <= day < end, due <= day < end)
                        for start, due, end in IN_TRANSIT
                    )
                ),
            ),
        )
        for day in range(51)
    ],
    "review_score_by_delay": [
        (None, 1, 1, 0, 0, 0, 0, 1),
        (-1, 1, 0, 0, 0, 0, 1, 5),
        (0, 1, 0, 0, 1, 0, 0, 3),
    ],
    "review_response_times": [
        (JAN, 3, 1, 1, 0, 0.33, 0.33, 0.33),
        (JAN, 5, 1, 1, 0, 36.5, 36.5, 36.5),
        (MAR, 1, 1, 0, 0, None, None, None),
    ],
    "source_orphans": [
        ("raw_customers", "raw_geolocation", 4, 0, 0, 0, 0),
        ("raw_order_items", "raw_orders", 11, 0, 0, 0, 0),
        ("raw_order_items", "raw_products", 11, 0, 1, 1, 0),
        ("raw_order_items", "raw_sellers", 11, 0, 0, 0, 0),
        ("raw_orders", "raw_customers", 8, 0, 0, 0, 0),
        ("raw_payments", "raw_orders", 5, 0, 0, 0, 4),
        ("raw_products", "category_translation", 3, 1, 1, 1, 0),
        ("raw_reviews", "raw_orders", 5, 0, 1, 1, 5),
        ("raw_sellers", "raw_geolocation", 2, 0, 0, 0, 2),
    ],
    "payment_distortion": [("o1", 2, 1, 1, 0, 100, 50)],
    "order_reconciliation": [
        ("o1", 110.10, 50, -60.10, "underpaid"),
        ("o2", 21.01, 25, 3.99, "overpaid"),
        ("o3", 205, None, None, "no_payment"),
        ("o4", 11, None, None, "no_payment"),
        ("o5", 11, None, None, "no_payment"),
        ("o6", None, 10, None, "no_items"),
    ],
    "order_timeline_checks": [
        ("delivered_without_time", "o5"),
        ("time_without_delivered", "o4"),
    ],
    "fact_loss_audit": [
        ("fact_order_item", "duplicate", 1, 999),
        ("fact_order_item", "kept", 6, 340.10),
        ("fact_order_item", "no_location", 1, 10),
        ("fact_order_item", "no_product", 1, 7),
        ("fact_order_item", "no_rate", 1, 10),
        ("fact_order_item", "no_status", 1, 10),
        ("fact_payment", "duplicate", 1, 50),
        ("fact_payment", "kept", 3, 85),
        ("fact_payment", "no_rate", 1, 10),
        ("fact_review", "duplicate", 1, None),
        ("fact_review", "kept", 3, None),
        ("fact_review", "no_order", 1, None),
    ],
    "location_match_repair": [
        (1, "c1", "exact", 1),
        (2, "c2", "exact", 3),
        (3, "c3", "folded", 4),
    ],
    "city_spelling_map": [
        (1037, "sao paulo", 7, "sao paulo"),
        (20010, "rio de janeiro", 2, "rio de janeiro"),
        (70000, "brasilia", 1, "brasilia"),
        (70000, "brasília", 1, "brasilia"),
    ],
    "zip_centroids": [
        (1037, 2, -23.55, -46.65, 0),
        (20010, 1, -22.9, -43.2, 0),
        (70000, 1, -15.8, -47.9, 0),
    ],
    "stale_rate_exposure": [(-1, 1, 1, 62.5), (0, 1, 1, 15), (1, 1, 1, 37.5)],
}

# Synthetic data with three invalid customer rows (one unreferenced) and two orphan items of an unknown order.
INVALID_FILES = {
    "raw_customers": "id,person,zip,city,state\nc1,u,1037,sao paulo,SP\nc2,u,2,rio,RIO\nc1,u,1037,,SP\nc9,u,,a,SP\n",
    "raw_order_items": """order_id,order_item_id,product_id,seller_id,price,freight_value
o1,1,p1,s1,100,0
o1,2,p2,s1,0.1,0
o9,1,p1,s1,5,0
o9,2,p2,s1,5,0
o4,1,p1,s1,10,0
""",
}
EXPECTED_WITH_VIOLATIONS = {
    "dimension_conflicts": [("dim_customer", "c1", 2, 1, 3, "city", 5)],
    "repair_priorities": [
        ("dim_customer", 2, "domain", "state", 0, 1, 1, 0, 37.5, 2),
        ("dim_customer", 3, "null", "city", 0, 1, 0, 0, 62.5, 1),
        ("dim_customer", 4, "null", "zip", 0, 0, 0, 0, 0, 0),
    ],
    "products_bought_together": [("p1", "p2", 2, 3, 2, 1)],
    "adjust_for_inflation": [(None,), (None,), (0.10,), (9.95,), (101.49,)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield result futures keyed by job name. Landing files are parsed once, and jobs run concurrently."""
    landing_dir = tmp_path_factory.mktemp("landing")
    parquet_dir = str(tmp_path_factory.mktemp("typed"))
    extracts = Extracts(spark, write_landing_files(landing_dir, CHANGED_FILES))
    jobs = all_jobs()
    run_concurrently(
        spark,
        lambda name: extracts[name].write.parquet(f"{parquet_dir}/{name}.parquet"),
        WAREHOUSE_EXTRACTS,
    )
    for name, text in INVALID_FILES.items():
        (landing_dir / f"faulty_{name}").write_text(text)
    invalid_source = build_source(
        spark,
        {name: f"{landing_dir}/faulty_{name}" for name in INVALID_FILES},
        parquet_dir,
    )

    def run_job(name):
        options = (
            {"settings": SETTINGS}
            if "settings" in inspect.signature(jobs[name]).parameters
            else {}
        )
        return sorted_rows(
            jobs[name](
                spark, parquet_dir if name in EXPECTED else invalid_source, **options
            ).drop("row_no")
        )

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_job, name)
            for name in EXPECTED | EXPECTED_WITH_VIOLATIONS
        }


@pytest.mark.parametrize("name", EXPECTED | EXPECTED_WITH_VIOLATIONS)
def test_job_output_matches_expected_rows(results, name):
    rows = [
        [float(value) if isinstance(value, Decimal) else value for value in row]
        for row in results[name].result()
    ]
    assert rows == [
        pytest.approx(list(row)) for row in (EXPECTED | EXPECTED_WITH_VIOLATIONS)[name]
    ]
