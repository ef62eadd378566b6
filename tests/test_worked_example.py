"""Build a small warehouse from landing files and compare its tables with hand-calculated results."""

from datetime import date
from pathlib import Path

import pytest

from starforge import Settings, build_star

SETTINGS = Settings(rate_start=date(2017, 1, 1), rate_end=date(2017, 2, 28))

# All rows are synthetic test data.
FILES = {
    "raw_customers.csv": """id,person,postcode,town,region
c1,u1,01037,sao paulo,SP
c2,u2,20010,rio de janeiro,RJ
c1,u9,01037,sao paulo,SP
c3,u3,70000,brasilia,DF
""",
    "raw_geolocation.csv": """zip,lat,lng,city,state
01037,-23.5,-46.6,sao paulo,SP
01037,-23.5,-46.6,sao paulo,SP
01037,-23.6,-46.7,sao paulo,SP
20010,-22.9,-43.2,rio de janeiro,RJ
70000,-15.8,-47.9,brasília,DF
""",
    "raw_products.csv": """id,category,name,description,photos,weight,length,height,width
p1,cat_a,10,100,1,500,20,10,15
p2,,,,,,,,
p3,cat_z,12,80,2,250,16,5,11
""",
    "category_translation.csv": "\ufeffproduct_category_name,product_category_name_english\ncat_a,category_a\n",
    "raw_sellers.csv": "seller_id,zip,city,state\r\ns1,04195,sao paulo,SP\r\ns1,04195,sao paulo,SP\r\n",
    "raw_orders.csv": """order_id,customer_id,order_status,order_purchase_timestamp,\
order_delivered_customer_date,order_estimated_delivery_date
o1,c1,delivered,2017-01-01 10:00:00,2017-01-09 23:00:00,2017-01-10 00:00:00
o2,c2,delivered,2017-01-07 12:00:00,2017-01-21 11:00:00,2017-01-20 12:00:00
o3,c2,delivered,2017-02-01 08:00:00,2017-02-12 01:00:00,2017-02-10 00:00:00
o4,c1,shipped,2017-02-02 09:00:00,2017-02-20 00:00:00,2017-02-15 00:00:00
o5,c1,delivered,2017-02-02 09:30:00,,2017-02-15 00:00:00
o6,c3,delivered,2017-01-06 09:00:00,2017-01-15 00:00:00,2017-01-15 00:00:00
o7,c1,canceled,2017-03-01 09:00:00,NA,2017-03-15 00:00:00
o8,c1,,2017-01-06 09:00:00,,2017-01-15
""",
    "raw_order_items.csv": """order_id,order_item_id,product_id,seller_id,price,freight_value
o1,1,p1,s1,100.00,10.00
o1,1,p2,s1,999.00,1.00
o1,2,p2,s1,0.10,0.00
o2,1,p3,s1,20.00,1.015
o3,1,p9,s1,7.00,1.00
o3,1,p1,s1,200.00,5.00
o4,1,p1,s1,10.00,1.00
o5,1,p1,s1,10.00,1.00
o6,1,p1,s1,10.00,1.00
o7,1,p1,s1,10.00,1.00
o8,1,p1,s1,10.00,1.00
""",
    "raw_payments.csv": """payment_value,order_id,sequence,payment_type,payment_installments
50.00,o1,1,voucher,1
50.00,o1,2,voucher,1
25.00,o2,1,credit_card,3
10.00,o6,1,bank_slip,1
10.00,o7,1,bank_slip,1
""",
    "raw_reviews.csv": """review_id,order_id,review_score,comment,review_creation_date,review_answer_timestamp
r1,o1,5,"said ""great"",
twice",2017-01-11 00:00:00,2017-01-12 12:30:00
r1,o2,4,,2017-01-21 00:00:00,2017-01-21 06:00:00
r2,o2,3,,2017-01-22 00:00:00,2017-01-22 00:20:00
r3,o7,1,,2017-03-05 00:00:00,
r4,o9,2,,2017-03-10 00:00:00,2017-03-11 00:00:00
""",
    "inflation.csv": "Date;Monthly % var.\n01/2017;1.00\n02/2017;2.00\n03/2017;-0.50\n",
    "fx_payloads/1.json": """{"rates": [{"no": "1", "effectiveDate": "2017-01-02", "mid": 1.25},
                                        {"no": "2", "effectiveDate": "2017-01-06", "mid": 1.5}]}""",
    "fx_payloads/2.json": '{"rates": [{"no": "3", "effectiveDate": "2017-02-01", "mid": 2.0}]}',
}


def write_landing_files(landing_dir: Path, overrides: dict[str, str]) -> str:
    for name, text in (FILES | overrides).items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(text.encode())
    return str(landing_dir)


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    return build_star(
        spark,
        write_landing_files(tmp_path_factory.mktemp("landing") / "with space", {}),
        SETTINGS,
    )


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()))


def test_dimensions_are_deduplicated_and_keyed_in_file_order(star):
    assert rows(star["dim_customer"], "customer_sk", "customer_id", "zip") == [
        (1, "c1", "1037"),
        (2, "c2", "20010"),
        (3, "c3", "70000"),
    ]
    assert rows(star["dim_location"], "geo_sk", "latitude") == [
        (1, -23.5),
        (2, -23.6),
        (3, -22.9),
        (4, -15.8),
    ]
    assert rows(star["dim_product"], "product_sk", "category_en") == [
        (1, "category_a"),
        (2, None),
        (3, None),
    ]
    assert rows(star["dim_seller"]) == [(1, "s1", "4195", "sao paulo", "SP")]
    assert rows(star["dim_order_status"]) == [
        (1, "canceled"),
        (2, "delivered"),
        (3, "shipped"),
    ]


def test_date_dimension_covers_orphan_review_date(star):
    days = rows(star["dim_date"])
    assert days[0] == (1, date(2017, 1, 1), 1, 1, "Styczeń", 1, "Q1", "Zima", 2017)
    assert days[68:] == [
        (69, date(2017, 3, 10), 10, 3, "Marzec", 1, "Q1", "Wiosna", 2017)
    ]


def test_fx_rates_are_forward_filled_and_leading_gap_is_backfilled(star):
    assert [rate for _, _, rate in rows(star["dim_fx"])] == [1.25] * 5 + [1.5] * 26 + [
        2.0
    ] * 28


def test_order_item_fact(star):
    assert rows(star["fact_order_item"]) == [
        (1, "o1", 1, 1, 1, 1, 1, 1, 1, 2, 100.00, 125.00, 101.49, 10.00, -1, 0, 1),
        (2, "o1", 2, 1, 2, 1, 1, 1, 1, 2, 0.10, 0.12, 0.10, 0.00, -1, 0, 1),
        (3, "o2", 1, 2, 3, 1, 7, 3, 7, 2, 20.00, 30.00, 20.30, 1.01, 0, 0, 1),
        (4, "o3", 1, 2, 1, 1, 32, 3, 32, 2, 200.00, 400.00, 199.00, 5.00, 2, 1, 1),
        (5, "o4", 1, 1, 1, 1, 33, 1, 33, 3, 10.00, 20.00, 9.95, 1.00, None, 0, 0),
        (6, "o5", 1, 1, 1, 1, 33, 1, 33, 2, 10.00, 20.00, 9.95, 1.00, None, 0, 1),
    ]


def test_payment_fact(star):
    assert rows(star["fact_payment"]) == [
        (1, "o1", 1, 1, 1, "voucher", 50.00, 62.50, 1),
        (2, "o2", 2, 7, 7, "credit_card", 25.00, 37.50, 3),
        (3, "o6", 3, 6, 6, "bank_slip", 10.00, 15.00, 1),
    ]


def test_review_fact(star):
    assert rows(star["fact_review"]) == [
        (1, "r1", "o1", 1, 11, 5, 1, 36.50),
        (2, "r2", "o2", 2, 22, 3, 2, 0.33),
        (3, "r3", "o7", 1, 64, 1, 1, None),
    ]


@pytest.mark.parametrize(
    ("fill", "expected"),
    [("row_order", [10.0, 40.0, 40.0]), ("month", [40.0, 40.0, 40.0])],
)
def test_missing_cpi_month_uses_configured_fill_strategy(
    spark, tmp_path, fill, expected
):
    """The CPI is 1 for January, 4 for March, and missing for February."""
    overrides = {
        "inflation.csv": "month;percent\n01/2017;0\n03/2017;300\n",
        "raw_order_items.csv": """order_id,order_item_id,product_id,seller_id,price,freight_value
o3,1,p1,s1,10,0
o7,1,p1,s1,10,0
o1,1,p1,s1,10,0
o3,2,p1,s1,10,0
o7,2,p1,s1,10,0
o1,1,p1,s1,10,0
o3,3,p1,s1,10,0
""",
    }
    settings = Settings(
        rate_start=date(2017, 1, 1), rate_end=date(2017, 3, 31), cpi_fill=fill
    )
    february_df = build_star(spark, write_landing_files(tmp_path, overrides), settings)[
        "fact_order_item"
    ].filter("order_id = 'o3'")
    assert [
        price for _, price in rows(february_df, "order_item_id", "price_brl_real")
    ] == expected
