"""gaugekit: Spark jobs for river-gauge time series.

Readings arrive late, are revised and have gaps. The package turns landed
JSON payloads and flat text feeds into cleaned, deduplicated and gap-filled
readings (silver), daily station summaries (gold), stuck-sensor alerts and a
star schema for reporting. Every operator is a function from DataFrame to
DataFrame; only ``gaugekit.sources`` reads or writes storage.
"""

from gaugekit.settings import SeriesSpec, DEFAULT_SPEC

__all__ = ["SeriesSpec", "DEFAULT_SPEC"]
