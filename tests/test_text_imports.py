"""Readers of delivered text files, and exact ranks, with expected values written by hand."""

import datetime as dt
import math
from decimal import Decimal

from dimkit.operators.ranges import extreme_value_profile
from dimkit.sources import sensor


def write(path, data: bytes):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)


def test_logs_are_staged_as_written(spark, tmp_path):
    write(tmp_path / "logs/file_name=a 1.txt/x.txt", b'1 ; "d" ;t;20,5;;\x80\r5; e \r\n\r\nshort;line\r\n\nh;h;h;h;h;h;h\n')
    staged = sensor.stage_logs(spark, f"{tmp_path}/logs", f"{tmp_path}/staged").collect()
    assert {tuple(r) for r in staged} == {("a 1.txt", "1 ", ' "d" ', "t", "20,5", None, "€\r5", " e "), ("a 1.txt", *"hhhhhhh")}
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/staged/rejects").collect()] == [("a 1.txt", "short;line", 2)]


def test_ranges_of_ties_gaps_and_empty_columns(spark):
    day = dt.date(1970, 1, 11)
    values = [1.0, 1.0, 1.0, 2.0, 2.0, 3.0, 50.0, -0.5, math.nan, math.inf, None]
    rows = [(v, Decimal("0.1") * i, day if i < 3 else None, None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "a double, b decimal(19,4), c date, d int").repartition(4)
    found = {r["column_name"]: tuple(r)[2:] for r in extreme_value_profile({"t": (df, ["a", "b", "c", "d"])}).collect()}
    # a: quartiles 1 and 2, so values outside -0.5 .. 3.5 count; the bound itself does not.
    assert found == {
        "a": (8, -0.5, 1.0, 1.0, 2.0, 50.0, 1),
        "b": (11, 0.0, 0.2, 0.5, 0.8, 1.0, 0),
        "c": (3, 10.0, 10.0, 10.0, 10.0, 10.0, 0),
        "d": (0, None, None, None, None, None, 0),
    }
