"""Column expressions for order delivery status and delay."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from starforge.functions.calendar import floor_days


def is_delivered(status: Column, delivered_status: str) -> Column:
    """Return 1 if `status` exactly matches `delivered_status`, otherwise 0 (including for null)."""
    return status.eqNullSafe(delivered_status).cast("tinyint")


def delay_days(
    delivered_flag: Column, delivered_at: Column, estimated_at: Column
) -> Column:
    """Return whole days past the estimate, or null if the order is undelivered or either timestamp is null."""
    return when(delivered_flag == 1, floor_days(delivered_at, estimated_at))


def is_late(delay: Column) -> Column:
    """Return 1 if the delay is positive, otherwise 0 (including for null)."""
    return (delay > 0).eqNullSafe(True).cast("tinyint")


def delivery_measures(delivered_status: str) -> dict[str, Column]:
    """Derive the item fact table's three delivery measures from the order columns."""
    delivered_flag = is_delivered(col("order_status"), delivered_status)
    delay = delay_days(
        delivered_flag,
        col("order_delivered_customer_date"),
        col("order_estimated_delivery_date"),
    )
    return {
        "delay_days": delay,
        "is_late": is_late(delay),
        "is_delivered": delivered_flag,
    }
