"""The ten-table star schema, built from source extracts or read from the warehouse."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from starforge.operators.columns import conform_to_schema
from starforge.operators.lookups import lookup
from starforge.parallel import OnceCache, run_concurrently
from starforge.plans import dimensions, facts
from starforge.plans.keys import (
    KeyStrategy,
    arbitrary_keys,
    dense_keys,
    first_keys,
    positional_keys,
)
from starforge.plans.prices import build_cpi_index, fill_cpi_gaps
from starforge.schema import DIMENSION_KEYS, FACTS, table_specs
from starforge.session import materialize, materialize_as_parquet
from starforge.settings import DEFAULTS, Settings
from starforge.sinks.store import TableStore
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import PURCHASED, ROW_NO
from starforge.sources.rates import parse_fx_payloads

# These have one row per day, so their size is bounded by the date range and they are safe to broadcast.
CALENDAR_DIMENSIONS = ("dim_date", "dim_fx")

# Dimensions built by deduplicating an extract, mapped to their builder function and input extracts.
EXTRACT_DIMENSIONS = {
    "dim_customer": (dimensions.dim_customer, ["raw_customers"]),
    "dim_seller": (dimensions.dim_seller, ["raw_sellers"]),
    "dim_location": (dimensions.dim_location, ["raw_geolocation"]),
    "dim_product": (dimensions.dim_product, ["raw_products", "category_translation"]),
}
REVIEW_COLUMNS = (
    "review_id",
    "order_id",
    "review_score",
    "review_creation_date",
    "review_answer_timestamp",
)


class Star(ABC):
    """Provides dimension and fact tables by name, with their build-time column types."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings
        self.specs = table_specs(settings.key_type)

    @abstractmethod
    def __getitem__(self, name: str) -> DataFrame:
        """Return the table with the given name."""

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Prepare the given tables concurrently and return them by name."""
        return run_concurrently(self.spark, self.__getitem__, names)

    def members(self, dimension: str) -> DataFrame:
        """Return a dimension for lookups. It may contain duplicate rows with higher keys that no fact references."""
        return self[dimension]

    def nominal_items(self) -> DataFrame:
        """Return the order item fact without its surrogate key or `price_brl_real`."""
        return self["fact_order_item"].drop("order_item_sk", "price_brl_real")

    def attach(self, rows: DataFrame, dimension: str, *columns: str) -> DataFrame:
        """Join a dimension on its surrogate key to add the given columns or SQL expressions."""
        join_key = DIMENSION_KEYS[dimension]
        attributes = self.members(dimension).selectExpr(join_key, *columns)
        if dimension in CALENDAR_DIMENSIONS:
            return rows.join(broadcast(attributes), join_key)
        return lookup(rows, attributes, join_key)

    def attach_month(self, rows: DataFrame) -> DataFrame:
        """Append a `month` column with the first day of the month for each row's `time_sk`."""
        return self.attach(
            rows, "dim_date", "trunc(date, 'month') AS month"
        ).selectExpr(*rows.columns, "month")


class BuiltStar(Star):
    """Builds each table from the extracts once, on first access, with the dense keys the warehouse stores.

    Tables in `given` are used as is, and facts take their foreign keys from them.
    """

    def __init__(
        self,
        extracts: Extracts,
        settings: Settings = DEFAULTS,
        given: Mapping[str, DataFrame] | None = None,
    ) -> None:
        super().__init__(extracts.spark, settings)
        self.extracts = extracts
        self._table = OnceCache(self._build, given)

    def __getitem__(self, name: str) -> DataFrame:
        return self._table(name)

    def nominal_items(self) -> DataFrame:
        return facts.nominal_items(*self._item_inputs(priced=False))

    def price_index(self) -> DataFrame:
        """Return the monthly CPI used to adjust item prices, filling gaps by month unless they are filled by row order."""
        cpi = build_cpi_index(self.extracts["inflation"])
        settings = self.settings
        return (
            fill_cpi_gaps(cpi, settings.rate_start, settings.rate_end)
            if settings.cpi_fill == "month"
            else cpi
        )

    def item_headers(self) -> DataFrame:
        """Return the order headers for the item fact, for loads that supply their own items."""
        return self._item_inputs(priced=True)[1]

    def payment_headers(self) -> DataFrame:
        """Return the order headers for the payment fact, for loads that supply their own payments."""
        return facts.payment_headers(
            self._orders(PURCHASED), self._dimensions_of("fact_payment")
        )

    def _keying(self, name: str) -> KeyStrategy:
        return dense_keys(self.specs[name].fields[0].built_type)

    def _is_even(
        self, details: DataFrame, orders: DataFrame, dims: facts.Dimensions
    ) -> bool:
        return facts.is_skew_free(details, orders, dims)

    def _build(self, name: str) -> DataFrame:
        """Build a table. The three small dimensions need large scans and are joined often, so they are materialized."""
        extracts = self.extracts
        key_strategy = self._keying(name)
        match name:
            case "dim_order_status":
                return materialize_as_parquet(
                    dimensions.dim_order_status(
                        extracts.read("raw_orders", "order_status"), key_strategy
                    )
                )
            case "dim_date":
                reviews = extracts.open("raw_orders", "raw_reviews").read(
                    "raw_reviews", "review_creation_date"
                )
                return materialize(
                    dimensions.dim_date(
                        extracts.read("raw_orders", PURCHASED), reviews, self.settings
                    )
                )
            case "dim_fx":
                return materialize(
                    dimensions.dim_fx(
                        parse_fx_payloads(extracts["fx_payloads"]), self.settings
                    )
                )
            case "fact_order_item":
                items, orders, dims = self._item_sources()
                skew_free = self._is_even(items, orders, dims)
                headers = facts.item_headers(
                    orders, dims, self.price_index(), self.settings, skew_free
                )
                return facts.fact_order_item(
                    items, headers, dims, self.settings, key_strategy, skew_free
                )
            case "fact_payment":
                dims = self._dimensions_of(name)
                payments = extracts["raw_payments"]
                orders = self._orders(PURCHASED)
                return facts.fact_payment(
                    payments,
                    orders,
                    dims,
                    key_strategy,
                    self._is_even(payments, orders, dims),
                )
            case "fact_review":
                dims = self._dimensions_of(name)
                reviews = extracts.read("raw_reviews", ROW_NO, *REVIEW_COLUMNS)
                orders = self._orders()
                return facts.fact_review(
                    reviews,
                    orders,
                    dims,
                    key_strategy,
                    self._is_even(reviews, orders, dims),
                )
            case _:
                return self._listed(name, distinct=True)

    def _listed(self, name: str, distinct: bool) -> DataFrame:
        builder, extract_names = EXTRACT_DIMENSIONS[name]
        extracts = self.extracts.open(*extract_names)
        return builder(
            *(extracts[extract] for extract in extract_names),
            self._keying(name),
            distinct,
        )

    def _dimensions_of(self, fact: str) -> dict[str, DataFrame]:
        return self.tables(*self.specs[fact].foreign_keys)

    def _item_inputs(
        self, priced: bool
    ) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
        """Return the order items, their order headers, and the dimensions."""
        items, orders, dims = self._item_sources()
        return (
            items,
            facts.item_headers(
                orders, dims, self.price_index() if priced else None, self.settings
            ),
            dims,
        )

    def _item_sources(self) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
        extracts = self.extracts.parse_whole("raw_orders")
        dims = run_concurrently(self.spark, self.members, DIMENSION_KEYS)
        return extracts["raw_order_items"], extracts["raw_orders"], dims

    def _orders(self, *columns: str) -> DataFrame:
        return self.extracts.read(
            "raw_orders", ROW_NO, "order_id", "customer_id", *columns
        )


class DraftStar(BuiltStar):
    """Builds the same rows as `BuiltStar` with positional keys, for results that do not expose surrogate keys.

    Key assignment needs no sort, and lookups read the extracts without deduplicating them first.
    """

    def _keying(self, name: str) -> KeyStrategy:
        # Statuses are ordered by name, and a string key would force slow sort-based aggregation on the fact.
        return arbitrary_keys if name == "dim_order_status" else positional_keys

    def _is_even(
        self, details: DataFrame, orders: DataFrame, dims: facts.Dimensions
    ) -> bool:
        # A report must remain a single lazy plan, so it cannot count keys up front to rule out skew.
        return False

    def members(self, dimension: str) -> DataFrame:
        return (
            self._listed(dimension, distinct=False)
            if dimension in EXTRACT_DIMENSIONS
            else self[dimension]
        )


class PreviewStar(BuiltStar):
    """Builds only the first `rows` rows of each fact, avoiding a full sort."""

    def __init__(self, extracts: Extracts, settings: Settings, rows: int) -> None:
        super().__init__(extracts, settings)
        self._rows = rows

    def _keying(self, name: str) -> KeyStrategy:
        return first_keys(self._rows) if name in FACTS else super()._keying(name)


class StoredStar(Star):
    """Reads warehouse tables from a consistent snapshot: the commit that was current when it was opened."""

    def __init__(self, store: TableStore, settings: Settings = DEFAULTS) -> None:
        super().__init__(store.spark, settings)
        self._store = store

    def __getitem__(self, name: str) -> DataFrame:
        table = self._store.read(name)
        built_types = self.specs[name].built_types
        widened_types = {
            column: dtype
            for column, dtype in built_types.items()
            if column not in DIMENSION_KEYS.values()
        }
        return conform_to_schema(
            table,
            {
                column: widened_types.get(column, dtype)
                for column, dtype in table.dtypes
                if column in built_types
            },
        )


def build_star(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> BuiltStar:
    """Create a star schema from a directory of extracts, with the dense keys the warehouse stores."""
    return BuiltStar(Extracts(spark, source), settings)


def draft_star(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DraftStar:
    """Create a star schema from a directory of extracts, with positional keys."""
    return DraftStar(Extracts(spark, source), settings)


def open_star(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS, dense: bool = False
) -> Star:
    """Open a star schema for reporting: read `source` if it is a warehouse, otherwise build from its extracts.

    Set `dense` for reports that expose surrogate keys.
    """
    store = TableStore(spark, source)
    if store.tables:
        return StoredStar(store, settings)
    return (
        build_star(spark, source, settings)
        if dense
        else draft_star(spark, source, settings)
    )
