"""Text cleaning, quality codes and keys derived from URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugekit.functions.parsing import strip_space

# The station id is the shortest text after the first "measures/" that is
# directly followed by "-level" or "-flow"; ids themselves contain hyphens.
_STATION_IN_MEASURE = r"^(?:(?!measures/).)*measures/(.+?)-(?:level|flow)"

# Published quality labels and their integer codes; every other label is -1.
QUALITY_CODES = {"unchecked": 0, "checked": 1}
UNKNOWN_QUALITY_CODE = -1


def clean(c: Column, default: str = "") -> Column:
    """Strip surrounding white space; NULL becomes ``default``."""
    return F.coalesce(strip_space(c.cast("string")), F.lit(default))


def encode_quality(label: Column) -> Column:
    """Integer code of a quality label after cleaning and lower-casing."""
    norm = F.lower(clean(label, "unknown"))
    expr = F.lit(UNKNOWN_QUALITY_CODE)
    for name, code in QUALITY_CODES.items():
        expr = F.when(norm == name, F.lit(code)).otherwise(expr)
    return expr.cast("int")


def station_from_measure(measure_id: Column) -> Column:
    """Station id inside a measure URL, or NULL when there is none."""
    return F.nullif(F.regexp_extract(measure_id, _STATION_IN_MEASURE, 1), F.lit(""))
