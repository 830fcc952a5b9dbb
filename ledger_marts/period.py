"""Date ranges for accounting periods."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``.

    Partial months are allowed: the first and last months are clipped to the period bounds.
    """

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"period starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def ending(cls, end: date, days: int = 1) -> "Period":
        """Create a period of the given length that ends on ``end``."""
        return cls(end - timedelta(days - 1), end)

    @classmethod
    def after(cls, previous_day: date, days: int) -> "Period":
        """Create a period of the given length that starts the day after ``previous_day``."""
        return cls(previous_day + timedelta(1), previous_day + timedelta(days))

    @property
    def eve(self) -> date:
        """The day before ``start``, whose closing balances are the period's opening balances."""
        return self.start - timedelta(1)

    def __len__(self) -> int:
        return (self.end - self.start).days + 1

    def days(self) -> list[date]:
        return [self.start + timedelta(offset) for offset in range(len(self))]

    def covers(self, column: str) -> Column:
        """Return a predicate for dates in the period, using literal bounds to allow pushdown."""
        return F.expr(
            f"{column} >= DATE '{self.start}' AND {column} <= DATE '{self.end}'"
        )

    def each_day(self) -> Column:
        """Generate one row per day."""
        return F.expr(f"explode(sequence(DATE '{self.start}', DATE '{self.end}'))")

    def each_month(self) -> Column:
        """Generate one row per month, containing its first day within the period."""
        month_starts = [day for day in self.days() if day.day == 1 or day == self.start]
        return F.explode(F.lit(month_starts))

    def month_start(self, column: str) -> Column:
        return F.expr(f"greatest(trunc({column}, 'month'), DATE '{self.start}')")

    def month_end(self, column: str) -> Column:
        return F.expr(f"least(last_day({column}), DATE '{self.end}')")


def on_days(column: str, days: Iterable[date]) -> Column:
    """Return a predicate that checks whether a date column is in ``days``."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return F.expr(f"{column} IN ({date_literals})" if date_literals else "false")
