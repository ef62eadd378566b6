"""Star schema definition: data types, nullability, value constraints and keys for all ten tables."""

from dataclasses import dataclass
from functools import cache

DIMENSION_KEYS = {
    "dim_customer": "customer_sk",
    "dim_product": "product_sk",
    "dim_location": "geo_sk",
    "dim_fx": "fx_sk",
    "dim_date": "time_sk",
    "dim_seller": "seller_sk",
    "dim_order_status": "status_sk",
}
DIMENSIONS = tuple(DIMENSION_KEYS)
FACTS = ("fact_order_item", "fact_payment", "fact_review")
TABLES = DIMENSIONS + FACTS
# Natural key columns from the source extracts, for the three dimensions that have one.
NATURAL_IDS = {
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_seller": "seller_id",
}


def rejected_table(name: str) -> str:
    """Return the name of the table that stores rows rejected from table `name`."""
    return f"rejected_{name}"


@dataclass(frozen=True)
class Field:
    """A column definition: its build-time type, its narrower warehouse type and that type's constraints."""

    name: str
    built_type: str
    stored_type: str
    required: bool = True
    max_length: int | None = None
    bounds: tuple[int, int] | None = None
    whole_digits: int | None = None

    @property
    def beyond_limit(self) -> str | None:
        """SQL predicate matching values that exceed the length, range or precision limit, or None if there is none."""
        if self.max_length is not None:
            return f"length({self.name}) > {self.max_length}"
        if self.bounds is not None:
            return f"{self.name} NOT BETWEEN {self.bounds[0]} AND {self.bounds[1]}"
        if self.whole_digits is not None:
            return f"abs({self.name}) >= 1e{self.whole_digits}"
        return None


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The first column is the primary key; `amount` is the PLN column summed for load totals."""

    name: str
    fields: tuple[Field, ...]
    amount: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def built_types(self) -> dict[str, str]:
        return {field.name: field.built_type for field in self.fields}

    @property
    def stored_types(self) -> dict[str, str]:
        return {field.name: field.stored_type for field in self.fields}

    @property
    def foreign_keys(self) -> dict[str, str]:
        """Mapping from each referenced dimension to its foreign key column."""
        return {
            name: key for name, key in DIMENSION_KEYS.items() if key in self.columns[1:]
        }


def _fields_of_type(data_type: str, *names: str, required: bool = True) -> list[Field]:
    return [Field(name, data_type, data_type, required) for name in names]


def _string_field(name: str, max_length: int, required: bool = True) -> Field:
    return Field(name, "string", "string", required, max_length=max_length)


def _decimal_field(
    name: str, precision: int = 12, scale: int = 2, required: bool = True
) -> Field:
    return Field(
        name,
        "double",
        f"decimal({precision},{scale})",
        required,
        whole_digits=precision - scale,
    )


def _tinyint_field(name: str, built_type: str = "int") -> Field:
    return Field(name, built_type, "tinyint", bounds=(0, 127))


def _table(name: str, *fields: Field, amount: str | None = None) -> TableSpec:
    return TableSpec(name, fields, amount)


@cache
def table_specs(key_type: str = "int") -> dict[str, TableSpec]:
    """Return the ten table specs in load order, with dimension surrogate keys of type `key_type`."""
    location_fields = (_string_field("city", 100), _string_field("state", 2))
    order_id = _string_field("order_id", 64)
    specs = [
        _table(
            "dim_customer",
            *_fields_of_type(key_type, "customer_sk"),
            _string_field("customer_id", 64),
            _string_field("zip", 10),
            *location_fields,
        ),
        _table(
            "dim_product",
            *_fields_of_type(key_type, "product_sk"),
            _string_field("product_id", 64),
            _string_field("category", 100, required=False),
            _string_field("category_en", 100, required=False),
            *_fields_of_type(
                "double",
                "weight_g",
                "length_cm",
                "height_cm",
                "width_cm",
                required=False,
            ),
        ),
        _table(
            "dim_location",
            *_fields_of_type(key_type, "geo_sk"),
            Field("zip", "bigint", "int", bounds=(-(2**31), 2**31 - 1)),
            *_fields_of_type("double", "latitude", "longitude"),
            *location_fields,
        ),
        _table(
            "dim_fx",
            *_fields_of_type(key_type, "fx_sk"),
            *_fields_of_type("date", "date"),
            _decimal_field("rate", 10, 6),
        ),
        _table(
            "dim_date",
            *_fields_of_type(key_type, "time_sk"),
            *_fields_of_type("date", "date"),
            *_fields_of_type("tinyint", "day", "month"),
            _string_field("month_name", 20),
            *_fields_of_type("tinyint", "quarter"),
            _string_field("quarter_label", 10),
            _string_field("season", 20),
            *_fields_of_type("smallint", "year"),
        ),
        _table(
            "dim_seller",
            *_fields_of_type(key_type, "seller_sk"),
            _string_field("seller_id", 64),
            _string_field("zip", 10),
            *location_fields,
        ),
        _table(
            "dim_order_status",
            *_fields_of_type(key_type, "status_sk"),
            _string_field("status", 30),
        ),
        _table(
            "fact_order_item",
            *_fields_of_type("bigint", "order_item_sk"),
            order_id,
            _tinyint_field("order_item_id"),
            *_fields_of_type(
                key_type,
                "customer_sk",
                "product_sk",
                "seller_sk",
                "time_sk",
                "geo_sk",
                "fx_sk",
                "status_sk",
            ),
            _decimal_field("price_brl"),
            _decimal_field("price_pln"),
            _decimal_field("price_brl_real", required=False),
            _decimal_field("freight_value"),
            Field(
                "delay_days",
                "int",
                "smallint",
                required=False,
                bounds=(-(2**15), 2**15 - 1),
            ),
            Field("is_late", "tinyint", "boolean"),
            Field("is_delivered", "tinyint", "boolean"),
            amount="price_pln",
        ),
        _table(
            "fact_payment",
            *_fields_of_type("bigint", "payment_sk"),
            order_id,
            *_fields_of_type(key_type, "customer_sk", "time_sk", "fx_sk"),
            _string_field("payment_type", 30),
            _decimal_field("value_brl"),
            _decimal_field("value_pln"),
            _tinyint_field("installments"),
            amount="value_pln",
        ),
        _table(
            "fact_review",
            *_fields_of_type("bigint", "review_sk"),
            _string_field("review_id", 64),
            order_id,
            *_fields_of_type(key_type, "customer_sk", "time_sk"),
            _tinyint_field("score"),
            _tinyint_field("order_review_count", "bigint"),
            _decimal_field("response_hours", 8, required=False),
        ),
    ]
    return {spec.name: spec for spec in specs}
