"""Write small extracts for tests."""

from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starforge.sources.layouts import LAYOUTS

_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def extract_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table with an extract's schema. Rows of a raw extract must start with their `row_no`."""
    columns = (column.split() for column in LAYOUTS[name].schema.split(","))
    schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_extracts(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all extracts to a folder. Omitted extracts are written as empty tables."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in LAYOUTS:
        pq.write_table(
            extract_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def numbered(*rows: tuple) -> list[tuple]:
    """Prepend a 1-based `row_no` to each row."""
    return [(row_no, *row) for row_no, row in enumerate(rows, 1)]


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def with_extra_rows(
    tables: dict[str, list[tuple]], **extra_rows: Sequence[tuple]
) -> dict[str, list[tuple]]:
    """Return the tables with extra rows appended and `row_no` renumbered."""
    return tables | {
        name: numbered(*(row[1:] for row in tables[name]), *rows)
        for name, rows in extra_rows.items()
    }


# A synthetic marketplace dataset with a single valid order.
DAY = datetime(2017, 1, 2)
CLEAN_EXTRACTS = {
    "raw_customers": numbered(("c", "u", 1, "são brás", "SP")),
    "raw_sellers": numbered(("s", 1, "são brás", "SP")),
    "raw_geolocation": numbered((1, -23.5, -46.6, "são brás", "SP")),
    "raw_products": numbered(("p", *[None] * 8)),
    "raw_orders": numbered(("o", "c", "delivered", DAY, DAY, DAY)),
    "raw_order_items": numbered(("o", 1, "p", "s", 10.0, 1.0)),
    "raw_payments": numbered(("o", "card", 1, 11.0)),
    "raw_reviews": numbered(("r", "o", 5, None, DAY, None)),
    "fx_payloads": numbered(
        ('{"rates": [{"effectiveDate": "2017-01-02", "mid": 2}]}',)
    ),
}
