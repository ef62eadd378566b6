"""Timestamp parsing, truncation, calendar label and duration steps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, day, month, quarter, year

from starforge.functions import calendar
from starforge.functions.delivery import delivery_measures
from starforge.settings import DEFAULTS, Settings
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import DELIVERED, ESTIMATED, PURCHASED, ROW_NO
from starforge.sources.order_files import field_value, file_records


def _select_order_values(
    spark: SparkSession, source: str, **exprs: Column
) -> DataFrame:
    return Extracts(spark, source)["raw_orders"].select(
        ROW_NO, *(expr.alias(name) for name, expr in exprs.items())
    )


def parse_timestamp(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw and parsed purchase timestamp of each order file record. Invalid values parse to null."""
    field_index = array_position("header", PURCHASED).cast("int") - 1
    records = file_records(
        Extracts(spark, source)["order_files"], place=field_index
    ).filter("index IS NOT NULL")
    fields = records.selectExpr(
        "file_no", "index + 1 AS record_no", "get(fields, place) AS written"
    )
    raw_timestamps = fields.withColumn("written", field_value(col("written")))
    return raw_timestamps.withColumn("parsed", calendar.parse_timestamp(col("written")))


def parse_month(spark: SparkSession, source: str) -> DataFrame:
    """Parse each inflation period into a date and count the order rows purchased in that month."""
    extracts = Extracts(spark, source)
    months = extracts["inflation"].select(
        "period", calendar.parse_month("period").alias("month")
    )
    order_counts = (
        extracts["raw_orders"]
        .groupBy(calendar.month_start(PURCHASED).alias("month"))
        .count()
    )
    return months.join(order_counts, "month", "left").selectExpr(
        "period", "month", "coalesce(count, 0) AS order_rows"
    )


def truncate_day(spark: SparkSession, source: str) -> DataFrame:
    """Truncate each order row's purchase timestamp to a date."""
    return _select_order_values(spark, source, date=calendar.day_of(PURCHASED))


def truncate_month(spark: SparkSession, source: str) -> DataFrame:
    """Truncate each order row's purchase timestamp to the first day of the month."""
    return _select_order_values(spark, source, month=calendar.month_start(PURCHASED))


def date_parts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the day, month, quarter and year from each order row's purchase date."""
    date = calendar.day_of(PURCHASED)
    return _select_order_values(
        spark,
        source,
        day=day(date),
        month=month(date),
        quarter=quarter(date),
        year=year(date),
    )


def month_name(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the name of each order row's purchase month."""
    return _select_order_values(
        spark, source, month_name=calendar.month_name(PURCHASED, settings.month_names)
    )


def quarter_label(spark: SparkSession, source: str) -> DataFrame:
    """Label each order row with its purchase quarter, Q1 to Q4."""
    return _select_order_values(
        spark, source, quarter_label=calendar.quarter_label(PURCHASED)
    )


def season(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the season of each order row's purchase date."""
    return _select_order_values(
        spark, source, season=calendar.season(PURCHASED, settings.season_names)
    )


def floor_day_difference(spark: SparkSession, source: str) -> DataFrame:
    """Return each order row's actual minus estimated delivery time, floored to whole days, regardless of status."""
    return _select_order_values(
        spark, source, days=calendar.floor_days(col(DELIVERED), col(ESTIMATED))
    )


def flag_delivered(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag order rows that count as delivered."""
    return _select_order_values(
        spark,
        source,
        is_delivered=delivery_measures(settings.delivered_status)["is_delivered"],
    )


def conditional_value(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each order row's delivery delay in days, or null if it is not delivered."""
    return _select_order_values(
        spark,
        source,
        delay_days=delivery_measures(settings.delivered_status)["delay_days"],
    )


def flag_late(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag order rows delivered at least one full day after the estimate."""
    return _select_order_values(
        spark, source, is_late=delivery_measures(settings.delivered_status)["is_late"]
    )


def elapsed_hours(spark: SparkSession, source: str) -> DataFrame:
    """Return the hours between each review row's creation and answer timestamps."""
    hours = calendar.elapsed_hours(
        col("review_answer_timestamp"), col("review_creation_date")
    )
    return Extracts(spark, source)["raw_reviews"].select(
        ROW_NO, hours.alias("response_hours")
    )
