"""Generate a small marketplace dataset with frequent data quality issues.

All IDs, locations and text are synthetic, including the corrupt files and API responses. Values have
low cardinality, so duplicates, conflicts and ties are common, and any column can be null.
"""

import csv
import io
import json
import unicodedata
from datetime import datetime, timedelta
from random import Random

from starforge.sources.layouts import CHANGE_LOGS, ORDER_COLUMNS

CITIES = [
    *(
        "são brás",
        "sao bras",
        "São Brás",
        unicodedata.normalize("NFD", "são brás"),
        " sao bras ",
        "sao bra",
    ),
    *(
        "sao braz",
        "vila",
        "vila\t",
        "",
        "a",
        "🙂vila",
        "NA",
        "x" * 101,
        "x" * 50 + "y" + "x" * 50,
    ),
]
STATUSES = ["delivered"] * 12 + [
    "shipped",
    "Delivered",
    "delivered ",
    "",
    "s" * 31,
    "ｚ",
    "🙂",
]
CATEGORIES = (
    ["toys"] * 4 + ["tools"] * 4 + ["Toys", "tools ", "unlisted", "c" * 101, ""]
)
AMOUNTS = [
    10.0,
    10.0,
    25.5,
    0.125,
    0.135,
    1.015,
    2.675,
    9.995,
    10.004,
    0.0,
    -0.001,
    -40.25,
    199.99,
    2e10,
]
COMMENTS = [
    'said "fine",\ntwice',
    "line\r\nbreak",
    " padded ",
    "back\\slash\\",
    "NA",
    "",
    "🙂 ok",
    "lone\rreturn",
    '"',
]
MALFORMED_TIMESTAMPS = [
    "2017-02-30 10:00:00",
    "2017-01-01 24:00:00",
    "2017-1-1",
    "2017-01-01T10:00:00",
    "2017-01-01 ",
    "NaN",
]
MID_RATES = [1.25, 1.4012, 2, "1.3", True]
# The second date is outside the FX rate window, two months have no CPI, and one date is the start of DST in Brazil.
DAYS = [
    "2016-09-04",
    "2016-09-03",
    "2016-10-31",
    "2017-03-31",
    "2017-04-01",
    "2017-04-20",
    "2017-05-02",
]
DAYS += [
    "2017-10-14",
    "2017-10-15",
    "2017-11-05",
    "2017-12-31",
    "2018-04-30",
    "2018-05-01",
    "2018-09-03",
    "2018-10-17",
]
OFFSETS = [
    timedelta(hours=hours) for hours in (0, 0, 1, -1, 23, 24, 25, -24, 240, -700)
]
OFFSETS += [
    timedelta(microseconds=-1),
    timedelta(seconds=18),
    timedelta(days=1, microseconds=-1),
]


class MarketplaceGenerator(Random):
    def pick(self, values: list):
        return None if self.random() < 0.04 else self.choice(values)

    def id(self, prefix: str, cardinality: int):
        """Return one of `cardinality` IDs, skewed so that the first appears about a third of the time."""
        ids = [f"{prefix}{i}" for i in range(cardinality - 3)] + [
            "",
            prefix * 65,
            f"{prefix}é",
        ]
        return self.pick(ids + [ids[0]] * (cardinality // 2))

    def moment(self, base: datetime | None = None):
        if base is None:
            base = datetime.fromisoformat(self.choice(DAYS))
            return self.pick(
                [
                    base,
                    base + timedelta(minutes=30),
                    base + timedelta(days=1, microseconds=-1),
                ]
            )
        return self.pick(
            [base + offset for offset in OFFSETS] * 3 + [base + timedelta(days=45_000)]
        )

    def address(self) -> tuple:
        if self.random() < 0.7:
            return self.choice(
                [(1037, "são brás", "SP"), (20010, "vila", "RJ"), (7, "a", "DF")]
            )
        zips = [1037, 20010, 7, 99, -5, 12_345_678_901]
        return self.pick(zips), self.pick(CITIES), self.pick(["SP", "sp", "RJ ", "RJ"])

    def order(self) -> tuple:
        purchased_at = self.moment()
        eta = self.moment(
            (purchased_at or datetime(2017, 1, 1)) + timedelta(days=self.choice([0, 9]))
        )
        return (
            self.id("o", 70),
            self.id("c", 34),
            self.pick(STATUSES),
            purchased_at,
            self.moment(eta),
            eta,
        )

    def review(self) -> tuple:
        created_at = self.moment()
        score = self.pick([1, 2, 3, 4, 5, 5, 5, 0, -1, 200])
        return (
            self.id("r", 90),
            self.id("o", 75),
            score,
            self.pick(COMMENTS),
            created_at,
            self.moment(created_at),
        )

    def point(self) -> tuple:
        zip_code, city, state = self.address()
        coordinates = self.pick([-23.5, -23.6, -22.9, 0.0, 91.0, -46.6]), self.pick(
            [-46.6, -46.7, 0.0, 181.0]
        )
        return zip_code, *coordinates, city, state

    def product(self) -> tuple:
        measurements = self.choice(
            [(500.0, 20.0, 10.0, 15.0)] * 3 + [(0.0, 16.0, None, 11.0), (None,) * 4]
        )
        listing_stats = self.pick([10, 40]), self.pick([0, 900]), self.pick([1, 2])
        return self.id("p", 16), self.pick(CATEGORIES), *listing_stats, *measurements

    def item(self) -> tuple:
        item_id = self.pick([1, 1, 2, 2, 3, 4, 5, 6, 128, -1])
        return (
            self.id("o", 75),
            item_id,
            self.id("p", 18),
            self.id("s", 9),
            self.pick(AMOUNTS),
            self.pick(AMOUNTS),
        )

    def payment(self) -> tuple:
        payment_type = self.pick(["card", "card", "voucher", "Card", "", "t" * 31])
        return (
            self.id("o", 75),
            payment_type,
            self.pick([1, 1, 1, 3, 0, -1, 999]),
            self.pick(AMOUNTS),
        )

    def extract(self, num_rows: int, row_factory) -> list[tuple]:
        """Generate randomly ordered rows with duplicates; `row_no` starts negative and has gaps of varying size."""
        rows, row_no = [], -(2**41)
        for _ in range(num_rows):
            row_no += self.choice([1, 1, 1, 2, 2**16, 2**33, 2**40])
            rows.append(
                (
                    row_no,
                    *(
                        self.choice(rows)[1:]
                        if rows and self.random() < 0.15
                        else row_factory()
                    ),
                )
            )
        self.shuffle(rows)
        return rows

    def changes(self, records: list[tuple]) -> list[tuple]:
        """Generate a CDC log of deletes and updates copied from other records, with frequent timestamp ties."""
        log = []
        for sequence_no in self.sample(range(2**40), 2 * len(records)):
            deleted, row_no, (_, *values) = (
                self.random() < 0.15,
                self.choice(records)[0],
                self.choice(records),
            )
            values = [None] * len(values) if deleted and self.random() < 0.8 else values
            log.append(
                (
                    sequence_no,
                    datetime.fromisoformat(self.choice(DAYS)),
                    deleted,
                    row_no,
                    *values,
                )
            )
        return log

    def order_file(self) -> str:
        header = self.sample(ORDER_COLUMNS, self.choice([6] * 7 + [5]))
        header += self.sample(
            ["note", "parcels", "kg", "order_id", "a,b", "NA"], self.randrange(3)
        )
        extra_values = {
            "note": COMMENTS,
            "parcels": ["1", "-20", "NULL"],
            "kg": ["1", "2.5", "9" * 19],
        }
        buffer = io.StringIO()
        newline = self.choice(["\n", "\r\n"])
        writer = csv.writer(
            buffer,
            lineterminator=newline,
            quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(header)
        for _ in range(self.choice([0, 3, 12])):
            values = dict(zip(ORDER_COLUMNS, self.order())) | {
                "order_status": self.pick([*STATUSES, "returned"] * 2)
            }
            for name in ORDER_COLUMNS[3:]:
                formatted = (
                    values[name] and str(values[name])[: self.choice([19, 19, 10])]
                )
                values[name] = (
                    self.choice(MALFORMED_TIMESTAMPS)
                    if self.random() < 0.05
                    else formatted
                )
            record = [
                (
                    values[name]
                    if name in values
                    else self.choice(extra_values.get(name, [""]))
                )
                for name in header
            ]
            writer.writerow(self.choice([record] * 14 + [record[:-1], [*record, "x"]]))
            buffer.write(self.choice([""] * 9 + [newline]))
        return self.choice(["", "\ufeff"]) + self.choice(
            [buffer.getvalue(), buffer.getvalue().removesuffix(newline)]
        )

    def rate_answer(self) -> str:
        days = [
            *DAYS,
            "2016-08-01",
            "2018-12-24",
            "2017-02-30",
            "2017-4-1",
            "2017-04-01T00:00:00",
        ]
        quotes = [
            {
                "no": self.pick(["1/Q"]),
                "effectiveDate": self.pick(days[2:]),
                "mid": self.pick(MID_RATES),
            }
            for _ in range(8)
        ]
        return json.dumps({"code": "BRL", "rates": [*quotes, {}, None, 7]})


def messy_extracts(seed: int) -> dict[str, list[tuple]]:
    gen = MarketplaceGenerator(seed)
    contents = [gen.order_file() for _ in range(24)]
    responses = [gen.rate_answer() for _ in range(3)]
    responses += [
        None,
        "",
        "503",
        responses[0][:-1],
        responses[1] + " x",
        '{"error": 1}',
        '{"rates": []}',
        '{"rates": {}}',
    ]
    payloads = list(zip(gen.sample(range(100), len(responses)), responses))
    revisions = [
        (100 + i, json.dumps({"rates": [{"effectiveDate": "2017-10-13", "mid": mid}]}))
        for i, mid in enumerate((1.11, 1.19))
    ]
    files = [
        (3 * i, datetime(2018, 1, gen.randint(1, 5)), content)
        for i, content in enumerate(contents + gen.choices(contents, k=5))
    ]
    returns_csv = "\n".join(
        [",".join(ORDER_COLUMNS), *(f"o{i},,returned,,," for i in range(1, 20))]
    )
    months = [
        (month, year)
        for year in (2016, 2017, 2018)
        for month in range(1, 13)
        if (month, year) != (4, 2017)
    ]
    tables = {
        "raw_customers": gen.extract(
            90, lambda: (gen.id("c", 30), gen.id("c", 150), *gen.address())
        ),
        "raw_sellers": gen.extract(20, lambda: (gen.id("s", 8), *gen.address())),
        "raw_geolocation": gen.extract(120, gen.point),
        "raw_products": gen.extract(60, gen.product),
        "raw_orders": gen.extract(160, gen.order),
        "raw_order_items": gen.extract(400, gen.item),
        "raw_payments": gen.extract(200, gen.payment),
        "raw_reviews": gen.extract(200, gen.review),
        "order_files": [*files, (1, datetime(2018, 2, 1), returns_csv)],
        "category_translation": [
            ("toys", "toys_en"),
            ("tools", "e" * 101),
            ("unused", "unused_en"),
        ],
        "inflation": [
            (
                f"{month:02}/{year}",
                None if (month, year) == (9, 2016) else gen.randint(-80, 130) / 100,
            )
            for month, year in gen.sample(months, len(months))
        ],
        "fx_payloads": payloads + revisions,
    }
    return tables | {
        log_name: gen.changes(tables[name]) for name, log_name in CHANGE_LOGS.items()
    }
