"""Catalogue measures and fetched readings into a star schema.

Stations and measures come from the catalogue, readings from each measure's
latest successful fetch. The star has two dimensions with dense surrogate
keys and one fact table, and is checked against its key, uniqueness,
not-null and reference rules before anything is loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugekit.functions import clean, encode_quality, parse_instant
from gaugekit.operators.keys import dense_ids, null_safe_lookup

# Parameters the reporting star is built for, as configured text.
DEFAULT_TARGETS = " level ,flow"

MEASURE_COLUMNS = [
    "station_url", "label", "river_name", "date_open", "status",
    "parameter", "measure_notation", "unit", "period", "measure_url",
]
STATION_ATTRS = ["station_name", "river_name", "date_opened", "status", "station_url"]
MEASURE_ATTRS = ["parameter", "unit", "measure_notation", "measure_url"]
ENRICHED_COLUMNS = [
    *STATION_ATTRS, *MEASURE_ATTRS, "measured_timestamp", "measured_value", "measured_quality",
]
FACT_COLUMNS = ["fact_id", "station_id", "parameter_id", "measured_timestamp", "measured_value", "measured_quality"]


class NoMeasuresMatched(ValueError):
    """No catalogue measure matched the configured target parameters."""


def parse_targets(text: str) -> list[str]:
    """Split a comma-separated target list, trimming entries, dropping empties."""
    return [t.strip() for t in (text or "").split(",") if t.strip()]


def first_status(status_col: str = "status"):
    return F.get(F.col(status_col), 0).getField("label")


def flatten_measures(catalogue: DataFrame) -> DataFrame:
    """One row per catalogue measure with its station's attributes.

    Missing parameter, notation and URL become ''; missing unit and period
    become 'unknown'; nothing is trimmed. ``_mpos`` keeps the measure's
    position in its station for a stable order.
    """
    m = catalogue.select(
        "station_url", "label", "river_name", "date_opened", "status",
        F.posexplode("measures").alias("_mpos", "m"),
    )
    return m.select(
        "station_url",
        "label",
        "river_name",
        F.col("date_opened").alias("date_open"),
        first_status().alias("status"),
        F.coalesce(F.col("m.parameter"), F.lit("")).alias("parameter"),
        F.coalesce(F.col("m.notation"), F.lit("")).alias("measure_notation"),
        F.coalesce(F.col("m.unit_name"), F.lit("unknown")).alias("unit"),
        F.coalesce(F.col("m.period"), F.lit("unknown")).alias("period"),
        F.coalesce(F.col("m.measure_url"), F.lit("")).alias("measure_url"),
        "_mpos",
    )


def filter_parameters(measures: DataFrame, targets_text: str = DEFAULT_TARGETS) -> DataFrame:
    """Measures whose parameter equals a target exactly (case and spaces count)."""
    targets = parse_targets(targets_text)
    if not targets:
        return measures.where(F.lit(False))
    return measures.where(F.col("parameter").isin(*targets))


def usable_measures(targeted: DataFrame) -> DataFrame:
    """Targeted measures with a URL; fails when nothing matched at all."""
    if targeted.isEmpty():
        raise NoMeasuresMatched("no catalogue measure matched the target parameters")
    return targeted.where(F.col("measure_url") != "")


def latest_successful(fetches: DataFrame) -> DataFrame:
    """Per measure URL, the status-200 fetch with the latest request time."""
    ok = fetches.where(F.col("http_status") == 200)
    w = Window.partitionBy("measure_url").orderBy(F.col("requested_at").desc(), F.col("fetch_id").desc())
    return ok.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def project_readings(fetches: DataFrame) -> DataFrame:
    """Readings of each measure's latest successful fetch: time text, value, quality."""
    latest = latest_successful(fetches).select("measure_url", F.posexplode("items").alias("item_pos", "it"))
    return latest.select(
        "measure_url",
        "item_pos",
        F.col("it.dateTime").alias("timestamp"),
        F.col("it.value").alias("value"),
        F.coalesce(F.col("it.quality"), F.lit("Unknown")).alias("quality"),
    )


def latest_n_per_measure(readings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest readings of each measure; unreadable times left out.

    ``row_number() <= n`` lets Spark keep at most n rows per measure in each
    task before the shuffle.
    """
    parsed = readings.withColumn("measured_timestamp", parse_instant(F.col("timestamp"))).where(
        F.col("measured_timestamp").isNotNull()
    )
    w = Window.partitionBy("measure_url").orderBy(F.col("measured_timestamp").desc(), F.col("item_pos").asc())
    ranked = parsed.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("measure_url", F.col("rank").cast("int"), "measured_timestamp", "value", "quality")


def clean_measures(usable: DataFrame) -> DataFrame:
    """Cleaned station and measure attributes, computed once per measure."""
    return usable.select(
        clean(F.col("label")).alias("station_name"),
        clean(F.col("river_name")).alias("river_name"),
        parse_instant(F.col("date_open")).alias("date_opened"),
        F.lower(clean(F.col("status"))).alias("status"),
        clean(F.col("station_url")).alias("station_url"),
        clean(F.col("parameter")).alias("parameter"),
        clean(F.col("unit")).alias("unit"),
        F.col("measure_notation"),
        clean(F.col("measure_url")).alias("measure_url"),
        F.col("measure_url").alias("_join_url"),
        F.col("station_url").alias("_src_station"),
        F.col("_mpos"),
    )


def enrich_readings(usable: DataFrame, readings: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """Every reading of a usable measure with cleaned attributes attached.

    Measures are cleaned before the join, so each is cleaned once rather
    than once per reading. Measures without readings vanish.
    """
    measures = clean_measures(usable)
    joined = readings.join(measures, readings["measure_url"] == measures["_join_url"], "inner")
    cols = [
        *[measures[c] for c in STATION_ATTRS],
        *[measures[c] for c in MEASURE_ATTRS],
        parse_instant(readings["timestamp"]).alias("measured_timestamp"),
        readings["value"].alias("measured_value"),
        F.lower(clean(readings["quality"])).alias("measured_quality"),
    ]
    if keep_lineage:
        cols += [measures["_src_station"], measures["_mpos"], readings["item_pos"].alias("_item_pos")]
    return joined.select(*cols)


def dim_stations(enriched: DataFrame) -> DataFrame:
    distinct = enriched.select(*STATION_ATTRS).dropDuplicates()
    return dense_ids(distinct, "station_id", STATION_ATTRS).select("station_id", *STATION_ATTRS)


def dim_measures(enriched: DataFrame) -> DataFrame:
    distinct = enriched.select(*MEASURE_ATTRS).dropDuplicates()
    return dense_ids(distinct, "parameter_id", MEASURE_ATTRS).select("parameter_id", *MEASURE_ATTRS)


def star_rows(enriched: DataFrame, stations: DataFrame, measures: DataFrame) -> DataFrame:
    """Enriched readings with both surrogate keys and a dense fact id.

    ``enriched`` must carry its lineage columns, which make every row
    distinct and fix the fact numbering.
    """
    keyed = null_safe_lookup(enriched, stations, STATION_ATTRS, "station_id")
    keyed = null_safe_lookup(keyed, measures, MEASURE_ATTRS, "parameter_id")
    numbered = dense_ids(keyed, "fact_id", ["_src_station", "_mpos", "measure_url", "_item_pos"])
    return numbered.select(
        "fact_id",
        "station_id",
        "parameter_id",
        *STATION_ATTRS,
        *MEASURE_ATTRS,
        "measured_timestamp",
        "measured_value",
        encode_quality(F.col("measured_quality")).alias("measured_quality"),
    )


def fact_of(star: DataFrame) -> DataFrame:
    return star.select(*FACT_COLUMNS)


def check_constraints(stations: DataFrame, measures: DataFrame, fact: DataFrame) -> DataFrame:
    """Violations of the star's key, unique, not-null and reference rules.

    One aggregate per table counts its key, uniqueness and not-null rules
    (a repeated key counts every row beyond the first: non-null rows minus
    distinct non-null values); orphans are found with two anti joins. All
    13 rules always appear.
    """

    def nulls(col: str):
        return F.count_if(F.col(col).isNull())

    def beyond_first(col: str):
        return F.count(col) - F.count_distinct(col)

    def melt(agg: DataFrame) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("rule"), F.col(c).cast("bigint").alias("violations")) for c in agg.columns]
        return agg.select(F.explode(F.array(*cells)).alias("r")).select("r.*")

    station_rules = stations.agg(
        (nulls("station_id") + beyond_first("station_id")).alias("pk_dim_stations"),
        nulls("station_name").alias("not_null_station_name"),
        nulls("date_opened").alias("not_null_date_opened"),
        nulls("status").alias("not_null_status"),
    )
    measure_rules = measures.agg(
        (nulls("parameter_id") + beyond_first("parameter_id")).alias("pk_dim_measures"),
        beyond_first("measure_notation").alias("unique_measure_notation"),
        nulls("parameter").alias("not_null_parameter"),
    )
    fact_rules = fact.agg(
        (nulls("fact_id") + beyond_first("fact_id")).alias("pk_fact_readings"),
        nulls("station_id").alias("not_null_fact_station_id"),
        nulls("parameter_id").alias("not_null_fact_parameter_id"),
        nulls("measured_timestamp").alias("not_null_measured_timestamp"),
    )

    def orphans(parent: DataFrame, col: str, rule: str) -> DataFrame:
        present = fact.where(F.col(col).isNotNull()).select(col)
        missing = present.join(parent.select(col), on=col, how="left_anti")
        return missing.agg(F.lit(rule).alias("rule"), F.count(F.lit(1)).cast("bigint").alias("violations"))

    return (
        melt(station_rules)
        .unionByName(melt(measure_rules))
        .unionByName(melt(fact_rules))
        .unionByName(orphans(stations, "station_id", "fk_fact_station"))
        .unionByName(orphans(measures, "parameter_id", "fk_fact_parameter"))
    )


def surrogate_key_report(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table: rows, least and greatest id and distinct ids."""
    out = None
    for name, (df, col) in tables.items():
        row = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(col).cast("bigint").alias("min_id"),
            F.max(col).cast("bigint").alias("max_id"),
            F.count_distinct(col).alias("distinct_ids"),
        ).select(F.lit(name).alias("table_name"), "rows", "min_id", "max_id", "distinct_ids")
        out = row if out is None else out.unionByName(row)
    return out


def star_query(fact: DataFrame, stations: DataFrame, measures: DataFrame) -> DataFrame:
    """Each fact with its station name, parameter and unit (inner joins)."""
    s = stations.select("station_id", "station_name")
    m = measures.select("parameter_id", "parameter", "unit")
    return fact.join(s, "station_id", "inner").join(m, "parameter_id", "inner").select(
        "station_name", "parameter", "measured_timestamp", "measured_value", "unit"
    )


def star_daily_report(rows: DataFrame) -> DataFrame:
    """Per station name, parameter and UTC day: counts, mean, min and max."""
    from gaugekit.functions import utc_date

    timed = rows.where(F.col("measured_timestamp").isNotNull())
    v = F.col("measured_value")
    return timed.groupBy("station_name", "parameter", utc_date(F.col("measured_timestamp")).alias("date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(v).alias("values"),
        F.avg(v).alias("mean_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )


def catalogue_text(catalogue: DataFrame) -> DataFrame:
    """Cleaned label, river and lower-cased first status per station."""
    return catalogue.select(
        "station_url",
        clean(F.col("label")).alias("label_clean"),
        clean(F.col("river_name")).alias("river_clean"),
        F.lower(clean(first_status())).alias("status_clean"),
    )


def opening_dates(catalogue: DataFrame) -> DataFrame:
    """Published opening dates parsed strictly."""
    return catalogue.select(
        "station_url",
        F.col("date_opened").alias("date_opened_raw"),
        parse_instant(F.col("date_opened")).alias("date_opened"),
    )


def quality_codes(fetches: DataFrame) -> DataFrame:
    """Each distinct published quality label (NULL included) with its code."""
    labels = fetches.select(F.explode("items.quality").alias("quality")).distinct()
    return labels.select("quality", encode_quality(F.col("quality")).alias("code"))


def failed_fetches(fetches: DataFrame) -> DataFrame:
    """Measures whose latest fetch attempt failed, with attempt counts."""
    order = F.struct("requested_at", "fetch_id")
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    per = fetches.groupBy("measure_url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~ok).alias("failures"),
        F.max_by(F.struct("http_status", "requested_at"), order).alias("_last"),
        F.max(ok.cast("int")).alias("_ever"),
    )
    failed = per.where(F.coalesce(F.col("_last.http_status") != 200, F.lit(True)))
    return failed.select(
        "measure_url",
        "attempts",
        "failures",
        F.col("_last.http_status").alias("last_status"),
        F.col("_last.requested_at").alias("last_requested_at"),
        (F.col("_ever") == 1).alias("ever_succeeded"),
    )
