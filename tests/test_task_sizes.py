"""Jobs deal readings out before they sort them, so no task sorts a whole input file. The readings are made up."""

import datetime as dt

import pytest

from gaugekit.operators import cleaning, history, sequence, summaries
from gaugekit.operators.history import BY_MEASURE
from gaugekit.plans import nightly

READINGS = (
    "payload_id bigint, item_pos int, ingest_date date, station_id string, measure_id string, date_time timestamp, value double, quality string"
)
NIGHT = dt.date(2025, 11, 2)

JOBS = {
    "prefer value": cleaning.dedup_prefer_value,
    "latest delivery": cleaning.latest_valid,
    "annual maxima": history.annual_maxima,
    "filled gaps": lambda rows: sequence.interpolate_gaps(cleaning.latest_valid(rows)),
    "daily summary by measure": lambda rows: summaries.daily_summary(sequence.interpolate_gaps(cleaning.latest_valid(rows, BY_MEASURE), BY_MEASURE), BY_MEASURE),
    "revision report": summaries.revision_report,
    "several nights": nightly.clean_batches,
}


@pytest.mark.parametrize("job", JOBS)
def test_nothing_is_sorted_before_the_first_shuffle(spark, capsys, job):
    rows = [(i, 0, NIGHT, "weir-7", "weir-7-flow", dt.datetime(2025, 11, 1, i), 1.5, "Good") for i in range(20)]
    JOBS[job](spark.createDataFrame(rows, READINGS)).explain()
    before, shuffle, first_steps = capsys.readouterr().out.rpartition("Exchange hashpartitioning")
    assert shuffle and "Sort" in before and "Sort" not in first_steps
