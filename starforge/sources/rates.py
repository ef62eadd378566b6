"""Flatten JSON responses from the exchange-rate API into quotes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    posexplode,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from starforge.functions.calendar import parse_date
from starforge.session import set_if_unset

# Schema of a response's `rates` array. `no` and `mid` stay variants until their JSON type has been checked.
RATES_SCHEMA = "array<struct<no: variant, effectiveDate: string, mid: variant>>"
# JSON allows duplicate object keys, but Spark treats them as malformed by default.
_JSON_OPTIONS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def parse_fx_payloads(payloads: DataFrame) -> DataFrame:
    """Explode each response's `rates` into one row per quote. Invalid fields become null and the row is kept."""
    set_if_unset(payloads.sparkSession, _JSON_OPTIONS)
    quotes = payloads.select(
        "request_no", posexplode(_extract_rates(col("body"))).alias("place", "quote")
    )
    is_nested = schema_of_variant("quote.no").rlike("^(OBJECT|ARRAY)")
    is_number = schema_of_variant("quote.mid").rlike("^(BIGINT|DOUBLE|DECIMAL)")
    mid = try_variant_get("quote.mid", "$", "double")
    return quotes.select(
        "request_no",
        expr("place + 1 AS position"),
        when(~is_nested, try_variant_get("quote.no", "$", "string")).alias("quote_no"),
        parse_date(col("quote.effectiveDate")).alias("effective_date"),
        when(is_number & (F.abs(mid) < float("inf")), mid).alias("mid"),
    )


def unreadable_payloads(payloads: DataFrame) -> DataFrame:
    """Return responses that have no `rates` array, with the reason: 'no_body', 'not_json' or 'no_rates'."""
    set_if_unset(payloads.sparkSession, _JSON_OPTIONS)
    body = col("body")
    reason = (
        when(body.isNull(), "no_body")
        .when(_parse_json(body).isNull(), "not_json")
        .otherwise("no_rates")
    )
    return payloads.filter(_extract_rates(body).isNull()).select(
        "request_no", reason.alias("reason"), "body"
    )


def _parse_json(body: Column) -> Column:
    """Parse the body as JSON, or return null. Wrapping it in an array stops Spark from ignoring trailing text."""
    values = try_parse_json(concat(lit("["), body, lit("]")))
    return when(
        try_variant_get(values, "$[1]", "variant").isNull(),
        try_variant_get(values, "$[0]", "variant"),
    )


def _extract_rates(body: Column) -> Column:
    return try_variant_get(_parse_json(body), "$.rates", RATES_SCHEMA)
