"""Exchange rate and CPI series for converting BRL prices to PLN and adjusting them for inflation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starforge.functions.calendar import parse_month
from starforge.functions.money import growth_factor
from starforge.operators.dedup import keep_first, keep_last
from starforge.operators.series import (
    filled_value,
    cumulative_product,
    date_spine,
    densify,
    final_value,
)


def select_daily_rates(quotes: DataFrame, revised: bool = False) -> DataFrame:
    """Return the `date` and `rate` of the first valid quote per day, or the last if `revised`."""
    valid_quotes = quotes.filter("effective_date IS NOT NULL AND mid IS NOT NULL")
    rates = valid_quotes.selectExpr(
        "effective_date AS date", "mid AS rate", "request_no", "position"
    )
    deduplicate = keep_last if revised else keep_first
    return deduplicate(rates, ["date"], "request_no", "position").select("date", "rate")


def daily_rates(
    quotes: DataFrame, start: date, end: date, revised: bool = False
) -> DataFrame:
    """Return a rate for every day from `start` to `end`, using only quotes within that range.

    Missing days are forward-filled; days before the first quote are backfilled from it.
    """
    rates_in_range = select_daily_rates(
        quotes.filter(col("effective_date").between(start, end)), revised
    )
    dense_rates = densify(
        rates_in_range, date_spine(_literal_date_bounds(quotes, start, end)), "date"
    )
    return dense_rates.withColumn("rate", filled_value("rate", "date"))


def build_cpi_index(inflation: DataFrame) -> DataFrame:
    """Compound monthly inflation rates into a price index. `base` is the index value of the latest month."""
    factors = inflation.select(
        parse_month("period").alias("month"), growth_factor(col("pct")).alias("factor")
    )
    cpi = factors.withColumn("cpi", cumulative_product("factor", "month"))
    return cpi.withColumn("base", final_value("cpi", "month"))


def fill_cpi_gaps(cpi: DataFrame, start: date, end: date) -> DataFrame:
    """Extend the index to every month from `start` to `end`, forward-filling gaps and backfilling leading ones."""
    months = date_spine(
        _literal_date_bounds(cpi, start.replace(day=1), end), "month", "1 MONTH"
    ).select("month")
    dense_cpi = cpi.join(months, "month", "full")
    return dense_cpi.withColumns(
        {name: filled_value(name, "month") for name in ("cpi", "base")}
    )


def _literal_date_bounds(df: DataFrame, start: date, end: date) -> DataFrame:
    return df.sparkSession.sql(f"SELECT DATE '{start}' AS first, DATE '{end}' AS last")
