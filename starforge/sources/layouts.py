"""Extract schemas and the rules for mapping source columns to them."""

from collections.abc import Sequence
from dataclasses import dataclass

# A record's position in its extract. It is unique, non-null and the only source of row ordering.
ROW_NO = "row_no"

PURCHASED = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"
PRODUCT_SIZE_COLUMNS = ["weight_g", "length_cm", "height_cm", "width_cm"]
PRODUCT_LISTING_COLUMNS = [
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
]


class ExtractError(ValueError):
    """Raised when an extract is missing or does not match its declared schema."""


@dataclass(frozen=True)
class Layout:
    """An extract's schema, excluding the `row_no` column that every raw extract has.

    Columns of a `positional` extract are matched by position, ignoring header names.
    """

    name: str
    types: dict[str, str]
    positional: bool = False
    separator: str = ","

    @property
    def ordered(self) -> bool:
        """Whether the extract has a `row_no` column."""
        return self.name.startswith("raw_")

    @property
    def schema(self) -> str:
        """The extract's Parquet schema as a DDL string."""
        types = {ROW_NO: "bigint", **self.types} if self.ordered else self.types
        return ", ".join(f"{name} {dtype}" for name, dtype in types.items())

    def bind(self, source_columns: Sequence[str]) -> dict[str, int]:
        """Map each declared column present in the source to its index in `source_columns`."""
        if not self.positional:
            return {
                name: source_columns.index(name)
                for name in self.types
                if name in source_columns
            }
        if len(source_columns) != len(self.types):
            raise ExtractError(
                f"{self.name} must have {len(self.types)} columns, but has {list(source_columns)}"
            )
        return {name: index for index, name in enumerate(self.types)}


def _parse_layout(name: str, columns_ddl: str, **options: bool | str) -> Layout:
    return Layout(
        name, dict(column.split() for column in columns_ddl.split(",")), **options
    )


LAYOUTS = {
    layout.name: layout
    for layout in (
        _parse_layout(
            "raw_customers",
            "customer_id string, customer_unique_id string, zip bigint, city string, state string",
            positional=True,
        ),
        _parse_layout(
            "raw_sellers",
            "seller_id string, zip bigint, city string, state string",
            positional=True,
        ),
        _parse_layout(
            "raw_geolocation",
            "zip bigint, lat double, lng double, city string, state string",
            positional=True,
        ),
        _parse_layout(
            "raw_products",
            """product_id string, product_category_name string, product_name_lenght int,
            product_description_lenght int, product_photos_qty int,
            weight_g double, length_cm double, height_cm double, width_cm double""",
            positional=True,
        ),
        _parse_layout(
            "raw_orders",
            f"""order_id string, customer_id string, order_status string,
            {PURCHASED} timestamp_ntz, {DELIVERED} timestamp_ntz, {ESTIMATED} timestamp_ntz""",
        ),
        _parse_layout(
            "raw_order_items",
            """order_id string, order_item_id int, product_id string, seller_id string,
            price double, freight_value double""",
        ),
        _parse_layout(
            "raw_payments",
            "order_id string, payment_type string, payment_installments int, payment_value double",
        ),
        _parse_layout(
            "raw_reviews",
            """review_id string, order_id string, review_score int, review_comment string,
            review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz""",
        ),
        _parse_layout(
            "category_translation",
            "product_category_name string, product_category_name_english string",
        ),
        _parse_layout(
            "inflation", "period string, pct double", positional=True, separator=";"
        ),
        _parse_layout("fx_payloads", "request_no bigint, body string"),
        _parse_layout(
            "order_files", "file_no bigint, exported_at timestamp_ntz, content string"
        ),
    )
}

# Change data capture (CDC) log for each extract that has one. Each entry holds the full record after the change.
CHANGE_LOGS = {
    "raw_customers": "customer_changes",
    "raw_sellers": "seller_changes",
    "raw_geolocation": "location_changes",
    "raw_products": "product_changes",
}
CHANGE_ORDER = ("changed_at", "change_no")
_CHANGE_TYPES = {
    "change_no": "bigint",
    "changed_at": "timestamp_ntz",
    "deleted": "boolean",
    ROW_NO: "bigint",
}
LAYOUTS |= {
    log: Layout(log, _CHANGE_TYPES | LAYOUTS[name].types)
    for name, log in CHANGE_LOGS.items()
}

RAW_EXTRACTS = tuple(name for name, layout in LAYOUTS.items() if layout.ordered)
WAREHOUSE_EXTRACTS = (*RAW_EXTRACTS, "category_translation", "inflation", "fx_payloads")
ORDER_COLUMNS = list(LAYOUTS["raw_orders"].types)
