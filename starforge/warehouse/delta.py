"""Incrementally load deliveries (batches of new extract rows) into a validated warehouse, with stable surrogate keys.

Each delivery first extends the dimensions. Facts are then recomputed only for the orders that it can affect, and
only new or changed rows are written. To support this, the store keeps extra state alongside the ten tables: the
raw order rows, the unvalidated dimensions, and the source rows that are still unmatched.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, struct

from starforge.incremental.deliveries import (
    assign_next_keys,
    split_by_fractions,
    filter_new_rows,
)
from starforge.operators.columns import conform_to_schema, union_by_name
from starforge.operators.filling import add_last_before
from starforge.operators.lookups import lookup, lookup_location
from starforge.operators.numbering import add_surrogate_key
from starforge.parallel import run_concurrently
from starforge.plans import facts
from starforge.plans.dimensions import dim_date
from starforge.plans.keys import positional_keys
from starforge.plans.star import REVIEW_COLUMNS, DraftStar
from starforge.quality.constraints import first_violation_sql, encode_rejection_flag
from starforge.schema import DIMENSIONS, TableSpec, rejected_table
from starforge.session import materialize, materialize_as_parquet
from starforge.settings import DEFAULTS, Settings
from starforge.sinks.store import Change, TableStore
from starforge.sources.extracts import Extracts
from starforge.sources.layouts import PURCHASED, RAW_EXTRACTS, ROW_NO
from starforge.warehouse.members import identity
from starforge.warehouse.refresh import DELTA, load_totals
from starforge.warehouse.tables import VALIDATED

PROGRESS, LOG, _MATCHES, _LOANS = (
    DELTA + name for name in ("progress", "log", "item_matches", "borrowed_indexes")
)
_PENDING_PREFIX = f"{DELTA}waiting_"
_ORDER_EXTRACTS = ("raw_orders", "raw_order_items", "raw_payments", "raw_reviews")


def warehouse_delta_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the extracts as two deliveries, split 90/10, and return the log of control totals."""
    store = TableStore(spark, target)
    extracts = Extracts(spark, source)
    splits = run_concurrently(
        spark,
        lambda name: split_by_fractions(extracts.continuing(name), [Fraction(9, 10)]),
        RAW_EXTRACTS,
    )
    for batch in zip(*splits.values()):
        merge_delivery(
            store,
            extracts.with_rows(
                {name: split.rows for name, split in zip(splits, batch)}
            ),
            settings,
        )
    return store.read(LOG)


def load_delivery(
    spark: SparkSession, source: str, target: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge a single delivery from `source` into the warehouse at `target`, and return the log of control totals."""
    store = TableStore(spark, target)
    merge_delivery(store, Extracts(spark, source), settings)
    return store.read(LOG)


def merge_delivery(
    store: TableStore, delivery: Extracts, settings: Settings = DEFAULTS
) -> None:
    """Merge a delivery into all ten tables in one commit. Rows at or below the `row_no` watermark are skipped."""
    if store.tables and PROGRESS not in store.marks:
        raise ValueError(
            f"{store.root} was not built from deliveries; start with an empty target"
        )
    progress = store.marks.get(PROGRESS, {"deliveries": 0, "loaded_to": {}})
    watermarks = progress["loaded_to"]
    incoming = {name: delivery.continuing(name) for name in RAW_EXTRACTS}
    max_row_nos = run_concurrently(
        store.spark, lambda name: incoming[name].agg(F.max(ROW_NO)).first()[0], incoming
    )
    new_watermarks = {
        name: max(row_no, watermarks.get(name, row_no))
        for name, row_no in max_row_nos.items()
        if row_no is not None
    }
    if new_watermarks and watermarks | new_watermarks == watermarks:
        return
    new_rows = {
        name: incoming[name].filter(col(ROW_NO) > watermark)
        for name, watermark in watermarks.items()
    }
    with store.change() as change:
        merge = _DeliveryMerge(
            change, DraftStar(delivery.with_rows(new_rows), settings)
        )
        merge.run()
        change.append(
            LOG,
            merge.totals().select(
                lit(progress["deliveries"] + 1).alias("delivery"), "*"
            ),
        )
        change.marks[PROGRESS] = {
            "deliveries": progress["deliveries"] + 1,
            "loaded_to": watermarks | new_watermarks,
        }
        change.marks[VALIDATED] = True


class _DeliveryMerge:
    """Merges a single delivery, read through `star`, into the warehouse."""

    def __init__(self, change: Change, star: DraftStar) -> None:
        self.change = change
        self.store = change.store
        self.star = star

    def run(self) -> None:
        spark = self.store.spark
        new_dim_rows = run_concurrently(spark, self._extend, DIMENSIONS)
        run_concurrently(spark, self._keep_rows, _ORDER_EXTRACTS)
        dims = {
            name: encode_rejection_flag(
                self.change.read(DELTA + name), self.star.specs[name]
            )
            for name in DIMENSIONS
        }
        # The first delivery affects every order, so skip change detection. None means all orders.
        affected_ids = (
            self._touched_orders(new_dim_rows) if PROGRESS in self.store.marks else None
        )
        orders = self._rows_of(affected_ids, "raw_orders")
        run_concurrently(
            spark,
            lambda update: update(affected_ids, orders, dims),
            (self._items, self._payments, self._reviews),
        )

    def totals(self) -> DataFrame:
        read, specs = self.change.read, self.star.specs
        metrics = [(name, rejected_table(name), "rejected_rows") for name in specs]
        metrics += [
            (name, _PENDING_PREFIX + name, "waiting_rows")
            for name in specs
            if name not in DIMENSIONS
        ]
        counts = (
            read(table).selectExpr(f"'{name}' AS table_name", f"count(*) AS {metric}")
            for name, table, metric in metrics
        )
        grouped = union_by_name(
            [load_totals({name: read(name) for name in specs}, specs), *counts]
        ).groupBy("table_name")
        count_columns = ["loaded_rows", "rejected_rows", "waiting_rows"]
        return grouped.agg(
            *(F.max(name).alias(name) for name in (*count_columns, "amount_pln"))
        ).fillna(0, count_columns)

    def _extend(self, name: str) -> DataFrame:
        """Assign surrogate keys to a dimension's new rows, then validate, append and return them."""
        spec = self.star.specs[name]
        staging_table = DELTA + name
        current = self.star[name]
        if name == "dim_date" and staging_table in self.store:
            stored_dates = self.store.read(staging_table).selectExpr(
                f"date AS {PURCHASED}"
            )
            current = dim_date(
                stored_dates,
                current.selectExpr("date AS review_creation_date"),
                self.star.settings,
            )
        if (
            name == "dim_fx"
            and staging_table in self.store
            and not self.store.read(staging_table).subtract(current).isEmpty()
        ):
            raise ValueError(
                "the rates of loaded days have changed, which takes a full refresh"
            )
        new_rows = filter_new_rows(
            self.store,
            staging_table,
            current.withColumnRenamed(spec.key, "position"),
            identity(spec),
        )
        keyed = assign_next_keys(
            self.store,
            staging_table,
            new_rows,
            spec.key,
            ["position"],
            self.star.settings.key_type,
        )
        if staging_table not in self.store or not keyed.isEmpty():
            checked = keyed.selectExpr(
                *spec.columns, f"{first_violation_sql(spec, {})} AS fault"
            )
            self.change.append(staging_table, checked.drop("fault"))
            self.change.append(name, _accepted_rows(checked, spec))
            self.change.append(rejected_table(name), _rejected_rows(checked, spec))
        return keyed

    def _keep_rows(self, name: str) -> None:
        extracts = self.star.extracts
        rows = (
            extracts.read(name, ROW_NO, *REVIEW_COLUMNS)
            if name == "raw_reviews"
            else extracts[name]
        )
        self.change.append(DELTA + name, rows)

    def _touched_orders(self, new_dim_rows: dict[str, DataFrame]) -> DataFrame:
        """Return the IDs of orders with new or pending rows, or whose customer has a new or newly geocoded address."""
        customer_locations = lookup_location(
            self.change.read(f"{DELTA}dim_customer"),
            self.change.read(f"{DELTA}dim_location"),
        )
        newly_geocoded = lookup(
            customer_locations, new_dim_rows["dim_location"], "geo_sk", "left_semi"
        )
        customer_ids = (
            union_by_name([new_dim_rows["dim_customer"], newly_geocoded])
            .select("customer_id")
            .distinct()
        )
        sources = [
            lookup(
                self.change.read(f"{DELTA}raw_orders"),
                customer_ids,
                "customer_id",
                "left_semi",
            ),
            *(self.star.extracts.read(name, "order_id") for name in _ORDER_EXTRACTS),
            *(
                self.store.read(name)
                for name in self.store.tables
                if name.startswith(_PENDING_PREFIX)
            ),
        ]
        return materialize_as_parquet(
            union_by_name(rows.select("order_id") for rows in sources)
            .dropna()
            .distinct()
        )

    def _rows_of(self, order_ids: DataFrame | None, name: str) -> DataFrame:
        """Return the rows delivered so far whose `order_id` is in `order_ids` or is null. None selects all rows."""
        rows = self.change.read(DELTA + name)
        if order_ids is None:
            return rows
        return materialize(
            lookup(rows, order_ids, "order_id", "left_semi").unionByName(
                rows.filter("order_id IS NULL")
            )
        )

    def _items(
        self, affected_ids: DataFrame | None, orders: DataFrame, dims: facts.Dimensions
    ) -> None:
        change = self.change
        items = self._rows_of(affected_ids, "raw_order_items")
        skew_free = facts.is_skew_free(items, orders, dims)
        headers = facts.item_headers(
            orders, dims, self.star.price_index(), self.star.settings, skew_free
        )
        matched = materialize(facts.match_items(items, headers, dims, skew_free))
        change.upsert(_MATCHES, matched, [ROW_NO])

        # A late match can change the forward-filled price index of items in any other order, so redo the whole fill.
        price_indexes = change.read(_MATCHES).selectExpr(
            ROW_NO,
            "first_uplift",
            "last_uplift",
            "IF(uplift IS NULL, order_id, NULL) AS order_id",
        )
        filled_indexes = add_last_before(
            price_indexes, "last_uplift", "lent", ROW_NO, otherwise="first_uplift"
        )
        change.replace(
            _LOANS,
            filled_indexes.filter("order_id IS NOT NULL").select(
                ROW_NO, "order_id", "lent"
            ),
        )
        affected_items = (
            matched
            if affected_ids is None
            else matched.unionByName(self._repriced_matches(affected_ids))
        )
        imputed_items = affected_items.filter("uplift IS NULL").join(
            change.read(_LOANS).drop("order_id"), ROW_NO, "left"
        )
        priced = union_by_name(
            [
                affected_items.filter("uplift IS NOT NULL"),
                imputed_items.withColumn("uplift", col("lent")),
            ]
        )
        lines = facts.build_priced_lines(priced)
        self._publish(
            "fact_order_item",
            lines,
            facts.ORDER_LINE,
            items.join(matched, ROW_NO, "left_anti"),
        )

    def _repriced_matches(self, affected_ids: DataFrame) -> DataFrame:
        """Return the stored matches for orders outside `affected_ids` where an item's imputed price index changed."""
        changed_indexes = filter_new_rows(
            self.store, _LOANS, self.change.read(_LOANS), [ROW_NO, "lent"]
        )
        repriced_ids = materialize_as_parquet(
            changed_indexes.select("order_id")
            .distinct()
            .join(affected_ids, "order_id", "left_anti")
        )
        return lookup(self.store.read(_MATCHES), repriced_ids, "order_id", "left_semi")

    def _payments(
        self, affected_ids: DataFrame | None, orders: DataFrame, dims: facts.Dimensions
    ) -> None:
        payments = self._rows_of(affected_ids, "raw_payments")
        skew_free = facts.is_skew_free(payments, orders, dims)
        rows = materialize(
            facts.fact_payment(payments, orders, dims, positional_keys, skew_free)
        )
        pending = lookup(
            payments,
            rows.select("order_id").distinct(),
            "order_id",
            "left_anti",
            skew_free,
        )
        self._publish("fact_payment", rows, facts.PAYMENT_COLUMNS, pending)

    def _reviews(
        self, affected_ids: DataFrame | None, orders: DataFrame, dims: facts.Dimensions
    ) -> None:
        reviews = self._rows_of(affected_ids, "raw_reviews")
        skew_free = facts.is_skew_free(
            self._rows_of(None, "raw_reviews"), self._rows_of(None, "raw_orders"), dims
        )
        if affected_ids is None:
            rows = facts.fact_review(reviews, orders, dims, positional_keys, skew_free)
        else:
            # A review ID can span several orders, and deduplication needs them all. The struct is a null-safe join key.
            review_key = struct("review_id").alias("review")
            review_ids = materialize_as_parquet(reviews.select(review_key).distinct())
            all_reviews = self.change.read(f"{DELTA}raw_reviews").select(
                review_key, "order_id"
            )
            related_order_ids = (
                lookup(all_reviews, review_ids, "review", "left_semi")
                .select("order_id")
                .dropna()
                .distinct()
            )
            extra_order_ids = materialize_as_parquet(
                related_order_ids.join(affected_ids, "order_id", "left_anti")
            )
            reviews = reviews.unionByName(
                self._rows_of(extra_order_ids, "raw_reviews").dropna(subset="order_id")
            )
            orders = orders.unionByName(
                self._rows_of(extra_order_ids, "raw_orders").dropna(subset="order_id")
            )
            rows = facts.fact_review(reviews, orders, dims, positional_keys, skew_free)
            rows = rows.select("*", review_key).join(review_ids, "review")
        known_orders = lookup(
            orders, dims["dim_customer"], "customer_id", "left_semi"
        ).selectExpr("order_id", "true AS known")
        checked = lookup(
            reviews, known_orders.distinct(), "order_id", "left", skew_free
        )
        pending = checked.filter("known IS NULL OR review_creation_date IS NULL")
        self._publish("fact_review", rows, ["review_id"], pending.drop("known"))

    def _publish(
        self, name: str, rebuilt: DataFrame, merge_keys: list[str], pending: DataFrame
    ) -> None:
        """Upsert fact rows: new rows get the next surrogate keys, and changed rows keep their existing keys."""
        change, spec = self.change, self.star.specs[name]
        key, *value_columns = spec.columns
        violation_sql = first_violation_sql(
            spec, {fk: f"{fk} % 2 = 1" for fk in spec.foreign_keys.values()}
        )
        decoded_keys = {fk: expr(f"{fk} DIV 2") for fk in spec.foreign_keys.values()}
        checked = rebuilt.withColumn(key, lit(0)).withColumns(
            {"fault": expr(violation_sql), **decoded_keys}
        )
        checked = conform_to_schema(
            checked, {**spec.built_types, "fault": dict(checked.dtypes)["fault"]}
        )
        if name not in self.store:
            change.replace(name, _accepted_rows(checked.limit(0), spec))
            change.replace(rejected_table(name), _rejected_rows(checked.limit(0), spec))

        stored = union_by_name(
            [
                conform_to_schema(change.read(name), spec.built_types),
                change.read(rejected_table(name)),
            ]
        )
        join_key = struct(*merge_keys).alias("same")
        previous = stored.select(
            join_key,
            key,
            struct(*value_columns).alias("before"),
            isnull("reason").alias("was_loaded"),
        )
        joined = checked.drop(key).select("*", join_key).join(previous, "same", "left")
        changed = materialize_as_parquet(
            joined.filter(~struct(*value_columns).eqNullSafe(col("before"))).drop(
                "same", "before"
            )
        )
        max_key = stored.agg(F.max(key)).first()[0] or 0
        new_rows = add_surrogate_key(
            changed.filter(isnull(key)).drop(key), key, order_by=(), after=max_key
        )
        upserts = changed.filter(isnotnull(key)).unionByName(new_rows)

        if not (
            newly_rejected := changed.filter("was_loaded AND fault IS NOT NULL")
        ).isEmpty():
            change.replace(
                name, change.read(name).join(newly_rejected, key, "left_anti")
            )
        change.upsert(name, _accepted_rows(upserts.filter("was_loaded"), spec), [key])
        change.append(
            name, _accepted_rows(upserts.filter("was_loaded IS NOT TRUE"), spec)
        )
        still_rejected = change.read(rejected_table(name)).join(
            changed, key, "left_anti"
        )
        change.replace(
            rejected_table(name),
            still_rejected.unionByName(_rejected_rows(upserts, spec)),
        )
        change.replace(_PENDING_PREFIX + name, pending)


def _accepted_rows(checked: DataFrame, spec: TableSpec) -> DataFrame:
    return conform_to_schema(checked.filter("fault IS NULL"), spec.stored_types)


def _rejected_rows(checked: DataFrame, spec: TableSpec) -> DataFrame:
    return checked.filter("fault IS NOT NULL").select(*spec.columns, "fault.*")
