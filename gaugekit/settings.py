"""Tunable constants of the time-series rules, gathered in one frozen spec."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SeriesSpec:
    """Keys, cadence and thresholds shared by the series operators.

    The defaults describe a 15-minute gauge feed: 96 readings a day, gaps of
    up to four missing readings are filled, 24 equal readings in a row mean a
    stuck sensor, and the nightly re-fetch looks 35 days back with a cap of
    5,000 readings per request.
    """

    key: tuple[str, ...] = ("station_id",)
    time: str = "date_time"
    value: str = "value"
    cadence_seconds: int = 900
    max_missing: int = 4
    flatline_length: int = 24
    lookback_days: int = 35
    fetch_cap: int = 5000
    # Width of the time buckets that split one long series into independent
    # window tasks. A week of 15-minute readings is 672 rows, so each task
    # stays small even for a station that holds a large share of all rows.
    bucket_seconds: int = 7 * 86400

    @property
    def readings_per_day(self) -> int:
        return 86400 // self.cadence_seconds

    @property
    def max_anchor_gap_seconds(self) -> int:
        """Largest distance between two known readings that a fill may bridge."""
        return (self.max_missing + 1) * self.cadence_seconds


DEFAULT_SPEC = SeriesSpec()

# Quality labels that stored silver may carry.
SILVER_QUALITY_LABELS = ("Unchecked", "Good", "Estimated", "Suspect")
