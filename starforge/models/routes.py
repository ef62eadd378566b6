"""Shipping route features: origin, destination and distance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx

from starforge.functions.geo import distance_km, is_valid_coordinate
from starforge.operators.lookups import lookup
from starforge.session import materialize_as_parquet
from starforge.sources.extracts import Extracts

ROUTE_EXTRACTS = (
    "raw_orders",
    "raw_order_items",
    "raw_customers",
    "raw_sellers",
    "raw_geolocation",
)

_MEDIAN_ACCURACY = 100


def with_route(df: DataFrame, extracts: Extracts) -> DataFrame:
    """Add `seller_state`, `customer_state` and the seller-to-customer distance `km`, with nulls for unknown parties.

    Each zip is located at the approximate median of its points, which is robust to outliers and avoids a sort.
    """
    points = extracts["raw_geolocation"].filter(is_valid_coordinate("lat", "lng"))
    medians = [
        percentile_approx(axis, 0.5, _MEDIAN_ACCURACY).alias(axis)
        for axis in ("lat", "lng")
    ]
    zip_centres = materialize_as_parquet(points.groupBy("zip").agg(*medians))
    for party in ("seller", "customer"):
        locations = lookup(
            extracts.first_rows(f"raw_{party}s", f"{party}_id", "zip", "state"),
            zip_centres,
            "zip",
            "left",
        )
        prefixed = locations.selectExpr(
            f"{party}_id",
            *(f"{name} AS {party}_{name}" for name in ("state", "lat", "lng")),
        )
        df = lookup(df, prefixed, f"{party}_id", "left")
    coordinate_cols = ("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    return df.withColumn("km", distance_km(*coordinate_cols)).drop(*coordinate_cols)
