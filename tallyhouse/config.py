"""Configuration for the analysis date, derived reporting periods and business assumptions."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

RECENT_WEEKS = 12
DAYS_PER_YEAR = 365


def months_after(day: date, months: int) -> date:
    """Add `months`, which may be negative, to a date and return the first day of that month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class AnalysisConfig:
    """Pins a run to an analysis date so that results are reproducible for a given export.

    Trends end at the last complete week, month or year, because a partial period would
    look like a sharp drop in sales. All dates are in UTC.
    """

    as_of: date = date(2026, 9, 17)
    calendar_start: date = date(2019, 1, 1)

    def __post_init__(self) -> None:
        if self.as_of < self.calendar_start:
            raise ValueError(
                f"as_of {self.as_of} is before calendar_start {self.calendar_start}"
            )

    @property
    def cutoff(self) -> datetime:
        """The timestamp after which rows count as future-dated and are excluded from staging."""
        return datetime.combine(self.as_of, time(23, 59, 59), timezone.utc)

    @property
    def last_complete_week_end(self) -> date:
        """The latest Sunday on or before the analysis date."""
        return self.as_of - timedelta(days=self.as_of.isoweekday() % 7)

    @property
    def recent_weeks_start(self) -> date:
        """The first Monday of the reporting period for the one-page review and the scorecard."""
        return (
            self.last_complete_week_end
            + timedelta(days=1)
            - timedelta(weeks=RECENT_WEEKS)
        )

    @property
    def last_complete_month_end(self) -> date:
        return (self.as_of + timedelta(days=1)).replace(day=1) - timedelta(days=1)

    @property
    def last_complete_month(self) -> date:
        return self.last_complete_month_end.replace(day=1)

    @property
    def last_complete_year(self) -> int:
        return (self.as_of + timedelta(days=1)).year - 1

    @property
    def comparison_years(self) -> tuple[int, int, int]:
        """The first, middle and last of the five complete years used to measure growth."""
        end_year = self.last_complete_year
        return end_year - 4, end_year - 2, end_year

    def trailing_start(self, days: int) -> date:
        """Return the start of the `days`-day window ending on the analysis date, inclusive."""
        return self.as_of - timedelta(days=days - 1)


@dataclass(frozen=True)
class BusinessSettings:
    """Business assumptions used by reports. No stored table depends on them."""

    # Annual inventory holding cost, as a fraction of inventory cost.
    holding_rate: float = 0.25
    # Maximum fraction of a customer's margin to spend on acquisition.
    acquisition_share: float = 0.7
    # Candidate region for a new distribution center, and the baseline region for comparison.
    region: str = "Asia Pacific"
    home_region: str = "North America"
    # Row limits for the top-N reports.
    clearance_lines: int = 500
    top_markets: int = 15
    top_pairs: int = 25
    top_partners: int = 5
    # Whether offsets such as "last year" follow the calendar instead of skipping empty periods.
    calendar_offsets: bool = False
    # Whether lines shipped less than an hour before their order time also count as invalid.
    strict_timing: bool = False
