"""Keep stored exchange rates and converted amounts in sync."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from starforge.functions.money import convert
from starforge.parallel import run_concurrently
from starforge.plans.prices import daily_rates
from starforge.schema import table_specs
from starforge.session import materialize
from starforge.settings import Settings
from starforge.sinks.store import Change
from starforge.sources.extracts import Extracts
from starforge.sources.rates import parse_fx_payloads

# The (BRL, PLN) amount columns of each fact table with currency conversion.
CONVERTED_COLUMNS = {
    "fact_order_item": ("price_brl", "price_pln"),
    "fact_payment": ("value_brl", "value_pln"),
}
# Marks a store whose rates use each day's last quote instead of its first.
REVISED_RATES_TABLE = "revised_rates"


def find_rate_changes(
    change: Change, extracts: Extracts, settings: Settings
) -> DataFrame:
    """Return `fx_sk`, `date`, `old_rate` and `new_rate` for each stored date whose quoted rate has changed."""
    quotes = parse_fx_payloads(extracts["fx_payloads"])
    rates = daily_rates(
        quotes,
        settings.rate_start,
        settings.rate_end,
        revised=REVISED_RATES_TABLE in change.marks,
    )
    joined = (
        change.read("dim_fx").withColumnRenamed("rate", "old_rate").join(rates, "date")
    )
    changed = joined.filter("rate IS NOT NULL AND rate IS DISTINCT FROM old_rate")
    return materialize(
        changed.selectExpr("fx_sk", "date", "old_rate", "rate AS new_rate")
    )


def restate(change: Change, rate_changes: DataFrame) -> dict[str, DataFrame]:
    """Apply rate changes to `dim_fx` and the stored facts. Return each fact's affected rows, with `old_pln`."""
    # Collects at most one key per day in the rate window. Filtering on them lets the scan skip other months' files.
    is_affected = col("fx_sk").isin([row.fx_sk for row in rate_changes.collect()])

    def restate_fact(fact: str) -> DataFrame:
        stored, key, (brl, pln) = (
            change.read(fact),
            table_specs()[fact].key,
            CONVERTED_COLUMNS[fact],
        )
        amounts = {"old_pln": col(pln), pln: convert(col(brl), col("new_rate"))}
        restated = materialize(
            stored.filter(is_affected)
            .join(broadcast(rate_changes), "fx_sk")
            .withColumns(amounts)
        )
        if key in stored.columns:
            change.upsert(fact, restated, [key])
        else:
            change.replace(
                fact,
                stored.filter(~is_affected).unionByName(
                    restated.select(stored.columns)
                ),
            )
        return restated

    affected = run_concurrently(
        change.store.spark,
        restate_fact,
        [fact for fact in CONVERTED_COLUMNS if fact in change.tables],
    )
    revised_rates = rate_changes.selectExpr("fx_sk", "date", "new_rate AS rate")
    change.replace(
        "dim_fx", change.read("dim_fx").filter(~is_affected).unionByName(revised_rates)
    )
    return affected
