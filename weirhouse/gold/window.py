"""Batch date windows. Windows are anchored on the data, never on the system clock."""

import functools
import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit

from weirhouse.functions.dates import date_key

# Trailing windows that end on the anchor date: preset -> (number of days, label template).
_TRAILING_PRESETS = {
    "today": (1, "today:{end}"),
    "last7": (7, "last7@{end}"),
    "last30": (30, "last30@{end}"),
}
_FULL_LABEL = "full<= {end}"
_CUSTOM_LABEL = "custom:{start}..{end}"

PRESETS = ("full", *_TRAILING_PRESETS, "custom")


class SalesPeriod(NamedTuple):
    """The first and last sale dates; both are None if there are no sales."""

    first: date | None
    last: date | None


def get_sales_period(sales: DataFrame) -> SalesPeriod:
    """Return the order date range of the unified sales lines."""
    return SalesPeriod(
        *sales.agg(
            F.min("order_date").cast("date"), F.max("order_date").cast("date")
        ).first()
    )


@dataclass(frozen=True)
class BatchWindow:
    """An inclusive date range from ``start`` to ``end``. Matches nothing if either bound is missing."""

    preset: str
    start: date | None
    end: date | None
    label: str
    as_of: date | None = None

    def admits(self, date_column: str) -> Column:
        """Build the window predicate for a date or timestamp_ntz column, left uncast for Parquet pushdown on dates."""
        return (col(date_column) >= _date_literal(self.start)) & (
            col(date_column) < date_add(_date_literal(self.end), 1)
        )

    def admits_key(self, key_column: str) -> Column:
        """Build the window predicate for a date key column."""
        is_bounded = self.start is not None and self.end is not None
        return col(key_column).between(
            date_key(_date_literal(self.start)), date_key(_date_literal(self.end))
        ) & lit(is_bounded)

    def keeps_whole(self, fact: str) -> bool:
        """Return whether to skip date filtering. Inventory is a snapshot dated by stock count, so a full window keeps it all."""
        return fact == "fact_inventory" and self.preset == "full"

    def to_json(self) -> str:
        """Serialize the window to JSON for storage alongside the tables it filtered."""
        return json.dumps(asdict(self), default=date.isoformat)

    @classmethod
    def from_json(cls, text: str) -> "BatchWindow":
        """Deserialize a window produced by ``to_json``."""
        fields = json.loads(text)
        dates = {
            name: fields[name] and date.fromisoformat(fields[name])
            for name in ("start", "end", "as_of")
        }
        return cls(**fields | dates)


ALL_DAYS = BatchWindow("full", date.min, date.max, "all days")


@dataclass(frozen=True)
class WindowRequest:
    """A window preset with optional dates. The anchor date is ``as_of``, defaulting to the last sale date."""

    preset: str = "full"
    as_of: date | None = None
    start: date | None = None
    end: date | None = None

    def __post_init__(self):
        if self.preset not in PRESETS:
            raise ValueError(
                f"unknown window '{self.preset}'; choose from {', '.join(PRESETS)}"
            )
        if self.preset != "custom" and (self.start or self.end):
            raise ValueError("only the window 'custom' takes a start or an end")

    def resolve(self, get_period: Callable[[], SalesPeriod]) -> BatchWindow:
        """Resolve the window bounds. ``get_period`` is called only if a bound must be derived from the data."""
        get_cached_period = functools.cache(get_period)
        end = self.end or self.as_of or get_cached_period().last
        if self.preset in _TRAILING_PRESETS:
            num_days, label_template = _TRAILING_PRESETS[self.preset]
            start = end - timedelta(num_days - 1) if end else None
        else:
            label_template = _FULL_LABEL if self.preset == "full" else _CUSTOM_LABEL
            start = self.start or get_cached_period().first
        return BatchWindow(
            self.preset,
            start,
            end,
            label_template.format(start=start, end=end),
            self.as_of or end,
        )


def _date_literal(day: date | None) -> Column:
    return lit(day and day.isoformat()).cast("date")
