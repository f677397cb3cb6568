"""Date ranges covered by the warehouse and their integer date keys."""

from dataclasses import dataclass
from datetime import date

from tickerlake.functions.casts import day_number
from tickerlake.functions.sql import literal


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range. It has no gaps, so date keys can be computed without a join."""

    first_day: date
    last_day: date

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    def contains(self, day: str) -> str:
        """Return a predicate that checks whether a date is within the calendar."""
        return f"({day} BETWEEN {literal(self.first_day)} AND {literal(self.last_day)})"

    def key(self, day: str) -> str:
        """Return the yyyyMMdd date key, or null if the date is outside the calendar."""
        return f"CASE WHEN {self.contains(day)} THEN {day_number(day)} END"


MARKET_CALENDAR = Calendar(date(2000, 1, 1), date(2030, 12, 31))
LEGACY_CALENDAR = Calendar(date(2010, 1, 1), date(2035, 12, 31))
