"""Tables that change all at once. The readings are made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.sql.types import StructType

from gaugekit.sources import workspace
from gaugekit.sources.versions import StoredTables, VersionConflict

ROWS = StructType().add("station", "string").add("day", "date").add("value", "double")
DAYS = [dt.date(2026, 7, d) for d in range(1, 5)]


@pytest.fixture()
def tables(spark):
    return StoredTables(spark, workspace.new_run_folder(spark, "test-versions"))


def frame(spark, *rows):
    return spark.createDataFrame([("s", DAYS[day], value) for day, value in rows], ROWS)


def content(tables, version=None, **kwargs):
    return sorted((r.day, r.value) for r in tables.read("readings", ROWS, version=version, **kwargs).collect())


def test_a_change_writes_only_its_days(spark, tables):
    tables.publish(tables.write_parts("readings", frame(spark, (0, 1.0), (1, 2.0), (1, 3.0), (2, 4.0)), "day"))
    first = tables.current()
    tables.publish(tables.write_parts("readings", frame(spark, (1, 9.0)), "day", replaced=DAYS[1:3]))
    second = tables.current()
    assert content(tables) == [(DAYS[0], 1.0), (DAYS[1], 9.0)]
    assert second.tables["readings"]["2026-07-01"] == first.tables["readings"]["2026-07-01"]
    assert (first.rows("readings"), second.rows("readings")) == (4, 2)
    assert content(tables, parts=[DAYS[1], DAYS[3]]) == [(DAYS[1], 9.0)] and content(tables, parts=[]) == []
    assert len(content(tables, version=first)) == 4


def test_nothing_is_visible_before_publishing(spark, tables, monkeypatch):
    tables.publish(tables.write("readings", frame(spark, (0, 1.0))))
    change = tables.write("readings", frame(spark, (0, 2.0)))
    assert content(tables) == [(DAYS[0], 1.0)]

    def stop(*args):
        raise RuntimeError("stopped")

    # Stopped while the manifest is written, and stopped after that but before the rename.
    for name in ("write_text_file", "_fs_and_path"):
        with monkeypatch.context() as patched:
            patched.setattr(workspace, name, stop)
            with pytest.raises(RuntimeError):
                workspace.publish_text_file(spark, tables._manifest(2), "{}")
    workspace.write_text_file(spark, tables._manifest(2) + ".cut-off.draft", '{"readings": {"')
    assert content(tables) == [(DAYS[0], 1.0)]
    tables.publish(change)
    assert content(tables) == [(DAYS[0], 2.0)]


def test_the_second_of_two_runs_from_one_version_fails(spark, tables):
    base = tables.publish(tables.write("readings", frame(spark, (0, 1.0))))
    first, second = (tables.write("readings", frame(spark, (0, v))) for v in (2.0, 3.0))
    tables.publish(first, base=base)
    with pytest.raises(VersionConflict):
        tables.publish(second, base=base)
    assert content(tables) == [(DAYS[0], 2.0)]


def test_an_earlier_version_can_be_restored(spark, tables):
    tables.publish(tables.write("readings", frame(spark, (0, 1.0))))
    tables.publish(tables.write("readings", frame(spark, (0, 2.0))), tables.write("other", frame(spark, (1, 1.0))))
    tables.restore(1)
    assert content(tables) == [(DAYS[0], 1.0)] and tables.current().number == 3
    assert tables.read("other", ROWS).isEmpty()
    with pytest.raises(ValueError):
        tables.version(9)


def test_rows_of_other_days_and_empty_changes(spark, tables):
    with pytest.raises(ValueError):
        tables.write_parts("readings", frame(spark, (0, 1.0)), "day", replaced=[DAYS[1]])
    tables.publish(tables.write_parts("readings", frame(spark), "day"))
    assert tables.has("readings") and content(tables) == []
    tables.publish(tables.write_parts("readings", frame(spark), "day", replaced=[DAYS[1]], sizes={DAYS[1]: 5}))
    assert content(tables) == []


def test_a_large_day_gets_several_files(spark, tables, monkeypatch):
    monkeypatch.setattr("gaugekit.sources.sizing.ROWS_PER_FILE", 50)
    change = tables.write_parts("readings", frame(spark, *((0, float(i)) for i in range(400)), (1, 1.0), (2, 1.0)), "day")
    files = {v: sum(n.endswith(".parquet") for n in os.listdir(f"{tables.root}/{p.folder}".removeprefix("file:"))) for v, p in change.parts.items()}
    assert files.pop("2026-07-01") >= 3 and set(files.values()) == {1}
