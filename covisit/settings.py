"""Recommender parameters and input date windows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

WINDOW_DAYS = 11
FACTOR_RANK = 9
LIST_LENGTH = 10
SIMILARITIES = ("dot", "cosine")


@dataclass(frozen=True)
class Settings:
    """Parameters of one recommender run."""

    window_days: int = WINDOW_DAYS
    rank: int = FACTOR_RANK
    list_length: int = LIST_LENGTH
    similarity: str = "dot"

    def __post_init__(self) -> None:
        if min(self.window_days, self.rank, self.list_length) < 1:
            raise ValueError("window_days, rank and list_length must be positive")
        if self.similarity not in SIMILARITIES:
            raise ValueError(
                f"similarity must be one of {SIMILARITIES}, not {self.similarity!r}"
            )


@dataclass(frozen=True)
class DayWindow:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"window ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def before(cls, run_date: date, days: int = WINDOW_DAYS) -> DayWindow:
        """Return the lookback window for a run, excluding `run_date` because its log is still incomplete."""
        return cls(run_date - timedelta(days), run_date - timedelta(1))

    @classmethod
    def ending(cls, end_date: date, days: int = WINDOW_DAYS) -> DayWindow:
        """Return the window of `days` days up to and including `end_date`."""
        return cls(end_date - timedelta(days - 1), end_date)

    @property
    def days(self) -> list[date]:
        """All dates in the window, oldest first."""
        return [
            self.first + timedelta(offset)
            for offset in range((self.last - self.first).days + 1)
        ]

    def holds(self, column: str = "log_date") -> Column:
        """Return a predicate for dates within the window. It can be pushed down to the file scan."""
        return col(column).between(self.first, self.last)
