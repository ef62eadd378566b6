"""Clean place names and coordinates, since the item fact depends on exact location matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc, expr, isnotnull

from starforge.functions.geo import distance_km, is_valid_coordinate
from starforge.functions.text import normalize_text
from starforge.operators.columns import union_by_name
from starforge.operators.lookups import ADDRESS, lookup, lookup_first_key
from starforge.operators.numbering import add_surrogate_key
from starforge.operators.quantiles import exact_quantiles
from starforge.operators.spelling import min_rank_within_one_edit
from starforge.plans.star import build_star
from starforge.session import materialize, materialize_as_parquet
from starforge.settings import DEFAULTS, Settings
from starforge.sources.extracts import Extracts

OUTLIER_DISTANCE_KM = 50


def location_match_repair(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each customer to a location by exact address, then ignoring case and accents, then by zip code alone."""
    customers, locations = (
        build_star(spark, source, settings)
        .tables("dim_customer", "dim_location")
        .values()
    )
    # Normalize only distinct addresses to limit the number of strings processed in Python.
    normalized_columns = {
        "folded_city": normalize_text("city"),
        "folded_state": normalize_text("state"),
    }
    distinct_locations = locations.groupBy(
        expr("string(zip) AS zip"), "city", "state"
    ).agg(F.min("geo_sk").alias("geo_sk"))
    location_lookup = materialize_as_parquet(
        distinct_locations.withColumns(normalized_columns)
    )

    def lookup_geo_key(
        table: DataFrame,
        lookup_table: DataFrame,
        join_keys: list[str],
        output_column: str,
    ) -> DataFrame:
        return lookup_first_key(
            table, lookup_table, join_keys, "geo_sk", "left"
        ).withColumnRenamed("geo_sk", output_column)

    addresses = customers.select(*ADDRESS).distinct()
    normalized_matches = lookup_geo_key(
        addresses.withColumns(normalized_columns),
        location_lookup,
        ["zip", *normalized_columns],
        "folded_sk",
    )
    address_matches = materialize_as_parquet(
        lookup_geo_key(
            normalized_matches.drop(*normalized_columns),
            location_lookup,
            ADDRESS,
            "exact_sk",
        )
    )
    customer_matches = lookup_geo_key(
        lookup(customers, address_matches, ADDRESS, "left"),
        location_lookup,
        ["zip"],
        "zip_sk",
    )
    match_level_sql = """CASE WHEN exact_sk IS NOT NULL THEN 'exact' WHEN folded_sk IS NOT NULL THEN 'folded'
                    WHEN zip_sk IS NOT NULL THEN 'zip' ELSE 'none' END AS match_level"""
    return customer_matches.selectExpr(
        "customer_sk",
        "customer_id",
        match_level_sql,
        "coalesce(exact_sk, folded_sk, zip_sk) AS geo_sk",
    )


def city_spelling_map(spark: SparkSession, source: str) -> DataFrame:
    """Map each city spelling to the most frequent one in its zip code within edit distance 1, after normalization."""
    extract_names = ("raw_geolocation", "raw_customers", "raw_sellers")
    extracts = Extracts(spark, source).open(*extract_names)
    cities = union_by_name(
        extracts.read(name, "zip", "city") for name in extract_names
    ).dropna()
    spelling_counts = cities.groupBy("zip", "city").agg(count("*").alias("uses"))
    ranked = add_surrogate_key(spelling_counts, "rank", ["zip", desc("uses"), "city"])
    spellings = materialize(ranked.withColumn("folded", normalize_text("city")))
    best_ranks = min_rank_within_one_edit(spellings, ["zip"], "folded", "rank")
    canonical_spellings = lookup(
        best_ranks, ranked.selectExpr("rank", "city AS usual_city"), "rank"
    ).drop("rank")
    return lookup(spellings, canonical_spellings, ["zip", "folded"]).select(
        "zip", "city", "uses", "usual_city"
    )


def zip_centroids(spark: SparkSession, source: str) -> DataFrame:
    """Compute each zip code's median coordinates, and count the points more than `OUTLIER_DISTANCE_KM` away."""
    points = materialize(distinct_points(Extracts(spark, source)["raw_geolocation"]))
    is_outlier = (
        distance_km("lat", "lng", "latitude", "longitude") > OUTLIER_DISTANCE_KM
    )
    points_with_centroid = lookup(points, median_centres(points), "zip")
    return points_with_centroid.groupBy("zip", "points", "latitude", "longitude").agg(
        count_if(is_outlier).alias("stray_points")
    )


def distinct_points(geolocation: DataFrame) -> DataFrame:
    """Return the distinct (`zip`, `lat`, `lng`) rows with a non-null zip code and valid coordinates."""
    return (
        geolocation.filter(isnotnull("zip") & is_valid_coordinate("lat", "lng"))
        .select("zip", "lat", "lng")
        .distinct()
    )


def median_centres(points: DataFrame) -> DataFrame:
    """Return the number of `points` and their exact median `latitude` and `longitude` for each zip code."""
    coordinates = points.selectExpr(
        "zip", "stack(2, true, lat, lng, false, lng, lat) AS (is_lat, degrees, other)"
    )
    medians = exact_quantiles(
        coordinates, ["zip", "is_lat"], "degrees", {"middle": 0.5}, tiebreak="other"
    )
    return medians.groupBy("zip").agg(
        F.max("count").alias("points"),
        expr("max(middle) FILTER (WHERE is_lat) AS latitude"),
        expr("max(middle) FILTER (WHERE NOT is_lat) AS longitude"),
    )
