"""Deployment-specific warehouse settings."""

from dataclasses import dataclass
from datetime import date

from starforge.functions.calendar import MONTH_NAMES, SEASON_NAMES

CPI_FILL_STRATEGIES = ("row_order", "month")
KEY_TYPES = ("int", "bigint")


@dataclass(frozen=True)
class Settings:
    """Parameters of a warehouse build.

    Attributes:
        rate_start, rate_end: first and last day of the exchange-rate dimension. Items and payments
            with a purchase date outside this window have no rate and are excluded from the fact tables.
        delivered_status: the exact order status that counts as delivered.
        month_names, season_names: calendar labels, starting with January and winter respectively.
        cpi_fill: how to forward-fill the price index when an item's purchase month has none: from the nearest
            earlier item in the extract ("row_order") or from the nearest earlier month ("month").
        key_type: data type of the dimension keys. Use "bigint" if a dimension can exceed 2**31 rows.
    """

    rate_start: date = date(2016, 9, 4)
    rate_end: date = date(2018, 10, 17)
    delivered_status: str = "delivered"
    month_names: tuple[str, ...] = MONTH_NAMES
    season_names: tuple[str, ...] = SEASON_NAMES
    cpi_fill: str = "row_order"
    key_type: str = "int"

    def __post_init__(self) -> None:
        if self.rate_start > self.rate_end:
            raise ValueError(
                f"the rate window starts on {self.rate_start}, after its end {self.rate_end}"
            )
        if len(self.month_names) != 12 or len(self.season_names) != 4:
            raise ValueError(
                "the calendar needs twelve month names and four season names"
            )
        if self.cpi_fill not in CPI_FILL_STRATEGIES:
            raise ValueError(
                f"cpi_fill must be one of {CPI_FILL_STRATEGIES}, not {self.cpi_fill!r}"
            )
        if self.key_type not in KEY_TYPES:
            raise ValueError(
                f"key_type must be one of {KEY_TYPES}, not {self.key_type!r}"
            )


DEFAULTS = Settings()
