"""The hourly sensor stream, stopped at several points, against means computed by hand."""

import datetime as dt
from statistics import mean

import pytest
from pyspark.errors import StreamingQueryException

from dimkit.schemas import schema
from dimkit.sources.catalog import SOURCE_SCHEMAS
from dimkit.streaming import sensor_stream

# Device logs made up for this test: (line_id, line) per arrival file; some lines come late, twice or broken.
ARRIVALS = [
    [(5, "1 ;2017-06-01 ;10:00:00 ;20,50 ;40,00 ;1.250,00 ;9,00 \r"), (6, "1 ;2017-06-01 ;10:02:00 ;21,50 ;n/a ;400,00 ;9,00 "), (7, "")],
    [(8, "1 ;2017-06-01 ;11:00:00 ;1,00 ; ;2,00 ;3,00"), (9, "1 ;2017-06-01 ;24:00:00 ;1,00 ;1,00 ;2,00 ;3,00"), (10, "2 ;2017-06-01 ;10:00:00 ;5,00 ;5,00 ;5,00 ;5,00")],
    [(1, "1 ;2017-06-01 ;10:00:00 ;30,50 ;50,00 ;1.250,00 ;9,00"), (11, "1 ;2017-06-01 ;10:02:00 ;99,00 ;1,00 ;1,00 ;1,00")],
    [(12, "1 ;2017-05-31 ;10:59:59 ;7,00 ;7,00 ;7,00 ;7,00"), (2, "2 ;2017-06-01 ;10:00:00 ;6,00 ;6,00 ;6,00 ;6,00"), (13, "x;y")],
]
EXPECTED = {
    (1, dt.datetime(2017, 5, 31, 10)): (1, 7, 7, 7, 7),
    (1, dt.datetime(2017, 6, 1, 10)): (2, mean([30.5, 21.5]), 50, mean([1250, 400]), 9),
    (1, dt.datetime(2017, 6, 1, 11)): (1, 1, None, 2, 3),
    (2, dt.datetime(2017, 6, 1, 10)): (1, 6, 6, 6, 6),
}


@pytest.mark.parametrize("stop", [None, 0, 2])
def test_means_are_right_wherever_the_stream_stops(spark, workdir, monkeypatch, stop):
    inbox, target, checkpoint = (f"{workdir}/{name}" for name in ("inbox", "hours", "checkpoint"))
    for i, lines in enumerate(ARRIVALS):
        rows = [(line_id, "a.txt", 0, line) for line_id, line in lines]
        spark.createDataFrame(rows, schema(SOURCE_SCHEMAS["sensor_lines"])).coalesce(1).write.parquet(f"{inbox}/{i}")
    record = sensor_stream.record_batch

    def die(spark, target, batch_id, attempt):
        if batch_id == stop:
            raise RuntimeError("stopped here")
        record(spark, target, batch_id, attempt)

    run = lambda: sensor_stream.run_sensor_stream(spark, f"{inbox}/*", target, checkpoint, files_per_batch=1)
    if stop is not None:
        with monkeypatch.context() as patch:
            patch.setattr(sensor_stream, "record_batch", die)
            with pytest.raises(StreamingQueryException):
                run()
    run()
    found = {(r[0], r[1]): tuple(r)[2:] for r in sensor_stream.stream_hours(spark, target).collect()}
    assert found == EXPECTED
    rejects = {(r["line_id"], r["reason"]) for r in sensor_stream.stream_rejects(spark, target).collect()}
    assert rejects == {(7, "field_count"), (9, "bad_time"), (13, "field_count")}
