"""Logical plans for the seven dimension tables.

Customers, products, locations and sellers are deduplicated on all columns, so an ID with two addresses
keeps two rows. Surrogate keys follow the order of first appearance in the extract. With `distinct=False`
duplicates are kept, which saves a shuffle when the caller only needs the lowest key per ID.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starforge.functions.calendar import month_name, quarter_label, season
from starforge.operators.dedup import dedup_rows, distinct_values
from starforge.operators.series import date_bounds, date_spine
from starforge.plans.keys import INT_KEYS, KeyStrategy
from starforge.plans.prices import daily_rates
from starforge.settings import DEFAULTS, Settings
from starforge.sources.layouts import PRODUCT_SIZE_COLUMNS, PURCHASED, ROW_NO


def addresses(accounts: DataFrame, id_col: str) -> DataFrame:
    """Select the address columns from customers or sellers, casting the zip to a string."""
    return accounts.selectExpr(id_col, "string(zip) AS zip", "city", "state", ROW_NO)


def rename_geolocation_columns(geolocation: DataFrame) -> DataFrame:
    """Rename the source geolocation columns to match the dimension schema."""
    return geolocation.selectExpr(
        "zip", "lat AS latitude", "lng AS longitude", "city", "state", ROW_NO
    )


def translate_category(df: DataFrame, translation: DataFrame) -> DataFrame:
    """Add `category_en`, the English name of `category`, or null if it has no translation."""
    # Grouping tells Catalyst the join key is unique, so it can eliminate the join when `category_en` is unused.
    english_names = translation.groupBy(expr("product_category_name AS category")).agg(
        F.min("product_category_name_english").alias("category_en")
    )
    return df.join(english_names, "category", "left")


def _listed(df: DataFrame, key: str, keying: KeyStrategy, distinct: bool) -> DataFrame:
    return keying(dedup_rows(df, ROW_NO) if distinct else df, key, [ROW_NO]).drop(
        ROW_NO
    )


def dim_customer(
    customers: DataFrame, keying: KeyStrategy = INT_KEYS, distinct: bool = True
) -> DataFrame:
    """Build the customer dimension from account addresses, dropping the person-level ID before deduplication."""
    return _listed(addresses(customers, "customer_id"), "customer_sk", keying, distinct)


def dim_seller(
    sellers: DataFrame, keying: KeyStrategy = INT_KEYS, distinct: bool = True
) -> DataFrame:
    """Build the seller dimension from seller addresses."""
    return _listed(addresses(sellers, "seller_id"), "seller_sk", keying, distinct)


def dim_location(
    geolocation: DataFrame, keying: KeyStrategy = INT_KEYS, distinct: bool = True
) -> DataFrame:
    """Build the location dimension without validation or rounding, keeping all coordinates and spellings per zip."""
    return _listed(rename_geolocation_columns(geolocation), "geo_sk", keying, distinct)


def dim_product(
    products: DataFrame,
    translation: DataFrame,
    keying: KeyStrategy = INT_KEYS,
    distinct: bool = True,
) -> DataFrame:
    """Build the product dimension with category and size. Deduplication ignores listing text and photo columns."""
    df = products.selectExpr(
        "product_id", "product_category_name AS category", *PRODUCT_SIZE_COLUMNS, ROW_NO
    )
    translated = translate_category(
        _listed(df, "product_sk", keying, distinct), translation
    )
    return translated.selectExpr(
        "product_sk", "product_id", "category", "category_en", *PRODUCT_SIZE_COLUMNS
    )


def dim_order_status(orders: DataFrame, keying: KeyStrategy = INT_KEYS) -> DataFrame:
    """Build the order status dimension from the distinct statuses, assigning keys in sorted order."""
    return keying(
        distinct_values(orders, "order_status").toDF("status"), "status_sk", ["status"]
    )


def dim_date(
    orders: DataFrame, reviews: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the date dimension with one row per day from the earliest to the latest purchase or review."""
    dates = date_spine(
        date_bounds((orders, PURCHASED), (reviews, "review_creation_date"))
    )
    return dates.select(
        expr(f"CAST(datediff(date, first) + 1 AS {settings.key_type}) AS time_sk"),
        "date",
        expr("tinyint(day(date)) AS day"),
        expr("tinyint(month(date)) AS month"),
        month_name("date", settings.month_names).alias("month_name"),
        expr("tinyint(quarter(date)) AS quarter"),
        quarter_label("date").alias("quarter_label"),
        season("date", settings.season_names).alias("season"),
        expr("smallint(year(date)) AS year"),
    )


def dim_fx(quotes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the daily FX dimension for the configured range. Keys count from `rate_start`, unlike `dim_date` keys."""
    key_expr = f"CAST(datediff(date, DATE '{settings.rate_start}') + 1 AS {settings.key_type}) AS fx_sk"
    return daily_rates(quotes, settings.rate_start, settings.rate_end).selectExpr(
        key_expr, "date", "rate"
    )
