"""Parameters for the standard reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime


@dataclass(frozen=True)
class ReportParameters:
    """City and date filters for the stay reports, and the reference timestamp for recency.

    `as_of` is a parameter rather than the current time so that reports are reproducible.
    """

    city: str = "Perry"
    cheapest_city: str = "Paola"
    cheapest_date: date | str = "2021-05-10"
    as_of: datetime | str = "2023-01-01 12:00:00"


DEFAULTS = ReportParameters()
