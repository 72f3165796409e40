"""Column expressions: strict parsers, text cleaning and keys.

All of them are built from Spark built-in functions so they stay inside
whole-stage code generation.
"""

from gaugekit.functions.parsing import (
    parse_instant,
    parse_decimal,
    strip_space,
    utc_date,
    epoch_seconds,
    format_mark,
)
from gaugekit.functions.text import clean, encode_quality, station_from_measure

__all__ = [
    "parse_instant",
    "parse_decimal",
    "strip_space",
    "utc_date",
    "epoch_seconds",
    "format_mark",
    "clean",
    "encode_quality",
    "station_from_measure",
]
