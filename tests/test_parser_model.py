"""The strict instant and decimal parsers against a plain Python model.

Inputs are generated: valid ISO 8601 forms, impossible dates and times,
other separators, offsets, surrounding white space and random mutations.
"""

import datetime as dt
import math
import random
import re

from pyspark.sql import functions as F

from gaugekit.functions import parse_decimal, parse_instant

ISO = re.compile(r"\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}:\d{2})?)?")
DEC = re.compile(r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?")


def model_instant(text):
    if text is None:
        return None
    s = text.strip()
    if not ISO.fullmatch(s):
        return None
    try:
        value = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    except ValueError:
        return None
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def model_decimal(text):
    if text is None:
        return None
    s = text.strip()
    if not DEC.fullmatch(s):
        return None
    v = float(s)
    return None if math.isinf(v) or math.isnan(v) else v


def instants(rng, n):
    out = []
    for _ in range(n):
        y, mo, d = rng.randint(1990, 2030), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, se = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 60)
        date = f"{y:04d}-{mo:02d}-{d:02d}"
        sep = rng.choice(["T", " ", "T", "t", "_"])
        frac = rng.choice(["", "", f".{rng.randint(0, 999999):0{rng.randint(1, 6)}d}"])
        zone = rng.choice(["", "Z", "Z", f"+{rng.randint(0, 14):02d}:{rng.choice([0, 30, 45]):02d}",
                           f"-{rng.randint(0, 12):02d}:00", "+0100", "z"])
        form = rng.choice(["date", "hm", "hms", "hms"])
        if form == "date":
            s = date
        elif form == "hm":
            s = f"{date}{sep}{h:02d}:{mi:02d}{zone}"
        else:
            s = f"{date}{sep}{h:02d}:{mi:02d}:{se:02d}{frac}{zone}"
        roll = rng.random()
        if roll < 0.1:
            s = rng.choice([" ", "\t", "\n", "\xa0"]) + s + rng.choice(["", " ", "\t"])
        elif roll < 0.2 and s:
            i = rng.randrange(len(s))
            s = s[:i] + rng.choice(["x", "", "1", "-", ":"]) + s[i + 1:]
        elif roll < 0.25:
            s = s.replace("-", "")
        out.append(s)
    return out + [None, "", "2024", "10:00:00", "2025-2-28", "28/02/2025"]


def decimals(rng, n):
    out = []
    for _ in range(n):
        kind = rng.random()
        if kind < 0.5:
            s = f"{rng.uniform(-1e4, 1e4):.{rng.randint(0, 6)}f}"
        elif kind < 0.6:
            s = f"{rng.uniform(-10, 10):.3e}"
        else:
            s = rng.choice(["n/a", "---", "", "0,37", "NaN", "-9999", "+3", ".5", "5.", "1e999", "1d", "0x10", " 7 ", "\t2.05"])
        out.append(s)
    return out + [None]


def test_instants_match_the_model(spark):
    texts = instants(random.Random(11), 1500)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, x string")
    got = {r.i: r.t for r in df.select("i", parse_instant(F.col("x")).alias("t")).collect()}
    bad = [(texts[i], got[i], model_instant(texts[i])) for i in range(len(texts)) if got[i] != model_instant(texts[i])]
    assert bad == []
    assert sum(v is not None for v in got.values()) > 300


def test_decimals_match_the_model(spark):
    texts = decimals(random.Random(5), 600)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, x string")
    got = {r.i: r.v for r in df.select("i", parse_decimal(F.col("x")).alias("v")).collect()}
    bad = [(texts[i], got[i], model_decimal(texts[i])) for i in range(len(texts)) if got[i] != model_decimal(texts[i])]
    assert bad == []
