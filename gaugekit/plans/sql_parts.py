"""DuckDB fragments shared by the result SQL of the jobs.

The result SQL states, in plain SQL over the input tables, what each job
returns. Tests run it with DuckDB and compare it with the Spark job. The
fragments mirror the strict parsers in ``gaugekit.functions``; timestamps
are returned as UTC wall-clock values.
"""

from __future__ import annotations

# The white space stripped from both ends of text, as in gaugekit.functions.
_WS = " || ".join(
    f"chr({c})"
    for c in (9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288)
)
_ISO = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$"
_DEC = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"


def trimmed(x: str) -> str:
    return f"trim({x}, {_WS})"


def clean(x: str, default: str = "") -> str:
    return f"coalesce({trimmed(x)}, '{default}')"


def instant(x: str) -> str:
    """Strict ISO 8601 text to a UTC TIMESTAMP, NULL otherwise."""
    t = trimmed(x)

    def g(i: int) -> str:
        return f"regexp_extract({t}, '{_ISO}', {i})"

    return (
        f"CASE WHEN regexp_matches({t}, '{_ISO}') "
        f"AND (coalesce(nullif({g(2)}, ''), '00:00')[1:2])::INT <= 23 "
        f"THEN timezone('UTC', try_cast({g(1)} || 'T' || coalesce(nullif({g(2)}, ''), '00:00') "
        f"|| coalesce(nullif({g(3)}, ''), ':00') || coalesce(nullif({g(4)}, ''), 'Z') AS TIMESTAMPTZ)) END"
    )


def decimal_text(x: str) -> str:
    """Plain decimal text to a finite DOUBLE, NULL otherwise."""
    t = trimmed(x)
    d = f"try_cast({t} AS DOUBLE)"
    return f"CASE WHEN regexp_matches({t}, '{_DEC}') AND NOT isinf({d}) THEN {d} END"


def finite(x: str) -> str:
    return f"CASE WHEN isnan({x}) OR isinf({x}) THEN NULL ELSE {x} END"


def utc(x: str) -> str:
    return f"timezone('UTC', {x})"


def station_of(m: str) -> str:
    """Station id after the first 'measures/', before '-level' or '-flow'."""
    rest = f"substr({m}, strpos({m}, 'measures/') + 9)"
    return (
        f"CASE WHEN strpos({m}, 'measures/') > 0 "
        f"THEN nullif(regexp_extract({rest}, '^(.+?)-(?:level|flow)', 1), '') END"
    )


def half_up(n: str, d: str, scale: int) -> str:
    """n / d rounded half up to ``scale`` places, in exact integer arithmetic."""
    k = 10 ** scale
    return f"(((2 * {k} * ({n}) + ({d})) // (2 * ({d}))) / {k}.0)"


def mark(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m-%dT%H:%M:%SZ')"


def typed_feed(source: str = "raw_readings") -> str:
    """The flat feed cast as the conform step does, raw time text kept."""
    return (
        f"SELECT payload_id, item_pos, ingest_date, station_id, measure_id, "
        f"{instant('date_time')} AS date_time, {decimal_text('value')} AS value, quality, "
        f"date_time AS raw_date_time FROM {source}"
    )


REASON = (
    "CASE WHEN station_id IS NULL AND date_time IS NULL THEN 'null station and time' "
    "WHEN station_id IS NULL THEN 'null station' ELSE 'null time' END"
)

LATEST_ORDER = "ingest_date DESC, value IS NULL, payload_id DESC, item_pos DESC"
PREFER_VALUE_ORDER = "value IS NULL, ingest_date DESC, payload_id DESC, item_pos DESC"


def interpolated(source: str, keys: str = "station_id", flag: str = "is_imputed",
                 cols: str = "station_id, measure_id, date_time, value, quality") -> str:
    """Time-weighted fill of NULL values between known neighbours at most 4,500 s apart."""
    w_prev = f"PARTITION BY {keys} ORDER BY date_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    w_next = f"PARTITION BY {keys} ORDER BY date_time ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"
    known_t = "CASE WHEN value IS NOT NULL THEN epoch(date_time) END"
    fill = "(value IS NULL AND t0 IS NOT NULL AND t1 IS NOT NULL AND t1 - t0 <= 4500)"
    out = ", ".join(
        f"CASE WHEN {fill} THEN v0 + (epoch(date_time) - t0) / (t1 - t0) * (v1 - v0) ELSE value END AS value"
        if c.strip() == "value" else c.strip()
        for c in cols.split(",")
    )
    return (
        f"SELECT {out}, coalesce({fill}, false) AS {flag} FROM ("
        f"SELECT *, last_value({known_t} IGNORE NULLS) OVER ({w_prev}) AS t0, "
        f"last_value(value IGNORE NULLS) OVER ({w_prev}) AS v0, "
        f"first_value({known_t} IGNORE NULLS) OVER ({w_next}) AS t1, "
        f"first_value(value IGNORE NULLS) OVER ({w_next}) AS v1 FROM ({source}))"
    )


def daily(source: str) -> str:
    """Gold: daily statistics per station over ``source``."""
    return (
        "SELECT station_id, CAST(date_time AS DATE) AS date, min(value) AS min_value, "
        "max(value) AS max_value, avg(value) AS mean_value, count(value) AS reading_count, "
        "count_if(is_imputed) AS imputed_count, "
        f"{half_up('count(value)', '96', 3)} AS completeness "
        f"FROM ({source}) GROUP BY 1, 2"
    )


SILVER = (
    "SELECT station_id, measure_id, timezone('UTC', date_time) AS date_time, value, quality, "
    "is_imputed FROM silver_readings"
)


def flat_alerts(source: str, key: str = "station_id") -> str:
    """Readings ending 24 equal non-NULL readings of their series."""
    w = f"PARTITION BY {key} ORDER BY date_time ROWS BETWEEN 23 PRECEDING AND CURRENT ROW"
    return (
        f"SELECT {key}, date_time AS window_end, value AS stuck_value FROM ("
        f"SELECT {key}, date_time, value, count(*) OVER ({w}) AS n, min(value) OVER ({w}) AS lo, "
        f"max(value) OVER ({w}) AS hi, count_if(isnan(value)) OVER ({w}) AS nans "
        f"FROM ({source}) WHERE value IS NOT NULL) WHERE n = 24 AND lo = hi AND nans = 0"
    )


def upserted(target: str, batch: str) -> str:
    return (
        f"WITH b AS ({batch}) SELECT * FROM b UNION ALL "
        f"SELECT t.* FROM ({target}) t ANTI JOIN b USING (station_id, date_time)"
    )
