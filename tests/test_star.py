"""Catalogue measures, fetched readings and the star schema.

Catalogue entries and fetch responses here are made up for the test.
"""

import datetime as dt

import pytest

from gaugekit.operators import star

CATALOGUE = (
    "station_url string, label string, river_name string, date_opened string, "
    "status array<struct<label:string>>, "
    "measures array<struct<measure_url:string, parameter:string, notation:string, unit_name:string, period:string>>"
)
FETCHES = (
    "fetch_id bigint, measure_url string, requested_at timestamp, http_status int, "
    "items array<struct<dateTime:string, value:double, quality:string>>"
)
M = "https://hydro.example.org/id/measures/"


def catalogue(spark, measures, date_opened="1956-01-01T00:00:00Z", status=(("Active",),)):
    rows = [("https://hydro.example.org/id/stations/s1", " Station One\t", "Wal", date_opened, list(status), measures)]
    return spark.createDataFrame(rows, CATALOGUE)


def test_no_match_aborts(spark):
    cat = catalogue(spark, [(M + "do", "DISSOLVED OXYGEN", "n1", "mg/L", "900")])
    with pytest.raises(star.NoMeasuresMatched):
        star.usable_measures(star.filter_parameters(star.flatten_measures(cat), "level"))


def test_missing_url_is_dropped(spark):
    cat = catalogue(spark, [(None, "level", "n1", "m", "900"), (M + "x-level", "level", "n2", "m", "900")])
    usable = star.usable_measures(star.filter_parameters(star.flatten_measures(cat), "level"))
    assert [r.measure_url for r in usable.collect()] == [M + "x-level"]


def build(spark, items, date_opened="1956-01-01T00:00:00Z"):
    cat = catalogue(spark, [(M + "x-level", "level", "n1", "m", "900")], date_opened)
    fetches = spark.createDataFrame(
        [
            (1, M + "x-level", dt.datetime(2024, 1, 1, 11), 200, items),
            (2, M + "x-level", dt.datetime(2024, 1, 1, 12), 503, None),
            (3, M + "x-level", dt.datetime(2024, 1, 1, 9), 200, [("2020-01-01T00:00:00Z", 1.0, "Good")]),
        ],
        FETCHES,
    )
    usable = star.usable_measures(star.filter_parameters(star.flatten_measures(cat), "level"))
    enriched = star.enrich_readings(usable, star.project_readings(fetches), keep_lineage=True)
    stations, measures = star.dim_stations(enriched), star.dim_measures(enriched)
    return stations, measures, star.star_rows(enriched, stations, measures), fetches


def test_null_opening_date_is_reported(spark):
    stations, measures, rows, _ = build(spark, [("2024-01-01T10:00:00Z", 1.0, None)], date_opened="01/02/1956")
    assert rows.first().station_id == 1
    checks = {r.rule: r.violations for r in star.check_constraints(stations, measures, star.fact_of(rows)).collect()}
    assert checks["not_null_date_opened"] == 1 and checks["pk_fact_readings"] == 0


def test_dense_ids_are_one_to_n(spark):
    items = [(f"2024-01-{d:02d}T00:00:00Z", float(d), "Good") for d in range(1, 29)] * 3
    _, _, rows, _ = build(spark, items)
    ids = sorted(r.fact_id for r in rows.collect())
    assert ids == list(range(1, len(items) + 1))


def test_latest_n_and_failed_fetches(spark):
    items = [(f"2024-01-{d:02d}T00:00:00Z", float(d), "Good") for d in range(1, 16)] + [("bad", 0.0, None)]
    _, _, _, fetches = build(spark, items)
    latest = star.latest_n_per_measure(star.project_readings(fetches)).orderBy("rank").collect()
    assert [r.value for r in latest] == [float(d) for d in range(15, 5, -1)]
    failed = star.failed_fetches(fetches).first()
    assert (failed.attempts, failed.failures, failed.last_status, failed.ever_succeeded) == (3, 1, 503, True)


def test_star_query_joins_both_dimensions(spark):
    stations, measures, rows, _ = build(spark, [("2024-01-01T10:00:00Z", 8.5, "Checked")])
    out = star.star_query(star.fact_of(rows), stations, measures).first()
    assert (out.station_name, out.parameter, out.unit, out.measured_value) == ("Station One", "level", "m", 8.5)


def test_no_readings_give_three_empty_tables(spark):
    from gaugekit.plans.star import Star, load_star
    from gaugekit.sources.workspace import new_run_folder

    cat = catalogue(spark, [(M + "x-level", "level", "n1", "m", "900"), (M + "y-flow", "flow", "n2", "m3/s", "900")])
    fetches = spark.createDataFrame([(1, M + "x-level", dt.datetime(2024, 1, 1), 503, None)], FETCHES)
    usable = star.usable_measures(star.filter_parameters(star.flatten_measures(cat), "level,flow"))
    assert usable.count() == 2
    enriched = star.enrich_readings(usable, star.project_readings(fetches), keep_lineage=True)
    stations, measures = star.dim_stations(enriched), star.dim_measures(enriched)
    rows = star.star_rows(enriched, stations, measures)
    assert (stations.count(), measures.count(), rows.count()) == (0, 0, 0)
    checks = star.check_constraints(stations, measures, star.fact_of(rows)).collect()
    assert len(checks) == 13 and all(r.violations == 0 for r in checks)
    root = new_run_folder(spark, "test-empty-star")
    written = load_star(spark, Star(stations, measures, rows), root)
    assert written == {"dim_stations": 0, "dim_measures": 0, "fact_readings": 0}


@pytest.mark.parametrize("stopped", [False, True])
def test_a_load_replaces_all_tables_or_none(spark, monkeypatch, stopped):
    from gaugekit.plans.star import STAR_TABLES, Star, load_star
    from gaugekit.sources.versions import StoredTables
    from gaugekit.sources.workspace import new_run_folder

    root = new_run_folder(spark, "test-star-load")
    old, new = (Star(*build(spark, [(f"2024-01-0{i}T10:00:00Z", float(i), "Good") for i in range(1, n)])[:3]) for n in (3, 6))
    blocked = Star(*build(spark, [("2024-01-01T10:00:00Z", 1.0, None)], date_opened="01/02/1956")[:3])
    assert load_star(spark, old, root) == {"dim_stations": 1, "dim_measures": 1, "fact_readings": 2}
    assert load_star(spark, blocked, root) == {} and spark.table("fact_readings").count() == 2
    if stopped:
        def fail_on_facts(self, table, rows, write=StoredTables.write):
            if table == "fact_readings":
                raise RuntimeError("stopped")
            return write(self, table, rows)

        monkeypatch.setattr(StoredTables, "write", fail_on_facts)
        with pytest.raises(RuntimeError):
            load_star(spark, new, root)
    else:
        assert load_star(spark, new, root)["fact_readings"] == 5
    stored = StoredTables(spark, root).current()
    assert [stored.rows(t) for t in STAR_TABLES] == [1, 1, 2 if stopped else 5]
    assert stored.number == (1 if stopped else 2)
