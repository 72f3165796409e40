"""Silver by reading day, and spreading of small inputs. The readings are made up for the test."""

import datetime as dt

from gaugekit.sources import sinks
from gaugekit.sources.tables import spread
from gaugekit.sources.versions import StoredTables
from gaugekit.sources.workspace import new_run_folder

SILVER = "station_id string, measure_id string, date_time timestamp, value double, quality string, is_imputed boolean"


def rows(days, per_day, stations=20):
    t0 = dt.datetime(2026, 7, 1)
    out = []
    for d in range(days):
        for i in range(per_day):
            out.append((f"s{i % stations}", "m", t0 + dt.timedelta(days=d, seconds=i), float(i), "Good", False))
    return out


def test_only_touched_days_are_read_and_written(spark):
    tables = StoredTables(spark, new_run_folder(spark, "test-days"))
    before = tables.publish(sinks.silver_content(tables, spark.createDataFrame(rows(3, 10), SILVER)))
    got = sinks.read_silver(tables, [dt.date(2026, 7, 2), dt.date(2030, 1, 1)]).collect()
    assert len(got) == 10 and {r.date_time.date() for r in got} == {dt.date(2026, 7, 2)}
    assert sinks.read_silver(tables, [dt.date(2030, 1, 1)]).count() == 0
    batch = spark.createDataFrame([("s0", "m", dt.datetime(2026, 7, 2), None, "Good", False), ("new", "m", dt.datetime(2026, 7, 9), 1.0, None, False)], SILVER)
    after = tables.publish(sinks.silver_upsert(tables, batch))
    assert {day for day, part in after.tables["silver"].items() if before.tables["silver"].get(day) != part} == {"2026-07-02", "2026-07-09"}
    assert after.rows("silver") == 31 and sinks.read_silver(tables).count() == 31
    assert sinks.read_silver(tables).where("value IS NULL").count() == 1


def test_spread_gives_small_inputs_one_partition_per_core(spark):
    df = spark.createDataFrame(rows(1, 100), SILVER).coalesce(1)
    cores = spark.sparkContext.defaultParallelism
    assert spread(df).rdd.getNumPartitions() == max(cores, 1)
    wide = spark.range(0, 1000, numPartitions=cores + 3)
    assert spread(wide).rdd.getNumPartitions() == cores + 3
    assert sorted(r.value for r in spread(df).select("value").collect()) == [float(i) for i in range(100)]
