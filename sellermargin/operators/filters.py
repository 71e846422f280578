"""The dashboard's filter set, turned into column predicates once and reused by every report."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellermargin.functions.dates import in_days, to_date


@dataclass(frozen=True)
class Filters:
    """A date window with optional marketplace and SKU selections.

    * ``start`` and ``end`` are inclusive days; orders and refunds count when their own
      ``created_at`` lies in ``[start, end + 1 day)``. A start after the end is an error.
    * ``marketplaces``: exact, case-sensitive codes. Empty means no filter, which keeps
      codes missing from the marketplace list; listing every known code does not.
    * ``sku``: stripped of surrounding white space; blank means no filter, otherwise an
      exact, case-sensitive match on the stored SKU.
    """

    start: dt.date
    end: dt.date
    marketplaces: tuple[str, ...] = field(default=())
    sku: str | None = None

    def __post_init__(self) -> None:
        start, end = to_date(self.start), to_date(self.end)
        if start > end:
            raise ValueError(f"start {start} is after end {end}")
        object.__setattr__(self, "start", start)
        object.__setattr__(self, "end", end)
        codes = () if self.marketplaces is None else tuple(self.marketplaces)
        object.__setattr__(self, "marketplaces", codes)
        sku = None if self.sku is None else str(self.sku).strip()
        object.__setattr__(self, "sku", sku or None)

    @property
    def end_exclusive(self) -> dt.date:
        return self.end + dt.timedelta(days=1)

    @property
    def days(self) -> int:
        """Number of days in the window, both ends included."""
        return (self.end - self.start).days + 1

    def in_window(self, ts: Column | str = "created_at") -> Column:
        return in_days(ts, self.start, self.end)

    def marketplace_predicate(self, code: Column | str = "marketplace_code") -> Column | None:
        if not self.marketplaces:
            return None
        column = F.col(code) if isinstance(code, str) else code
        return column.isin(list(self.marketplaces))

    def sku_predicate(self, sku: Column | str = "sku") -> Column | None:
        if self.sku is None:
            return None
        column = F.col(sku) if isinstance(sku, str) else sku
        return column == F.lit(self.sku)

    def key(self) -> str:
        """A readable, stable name for this filter set, used to name stored results."""
        return json.dumps([str(self.start), str(self.end), list(self.marketplaces), self.sku])


def where_all(df, *predicates: Column | None):
    """Apply the predicates that are set; ``None`` stands for no filter."""
    for predicate in predicates:
        if predicate is not None:
            df = df.where(predicate)
    return df
