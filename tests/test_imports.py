import datetime as dt
from decimal import Decimal

import pytest

from dimkit.sources import sensor
from dimkit.sources.promotions import promotion_bridge, read_promotions


def _lines(spark, lines):
    rows = [(i, "dev.txt", i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_sensor_lines_are_typed_or_rejected(spark):
    # Made-up device log lines, some deliberately malformed.
    lines = _lines(
        spark,
        [
            "unit;day;clock;t;h;c;d",
            "4402 ;2022-02-27 ;06:10:05 ;21,35 ;40,12 ;512,50 ;7,25 \r",
            "4402 ;2022-02-27 ;06:12:05 ;130,75 ;n/a ;2.040,00 ; ",
            "4402 ;27-02-2022 ;06:14:05 ;1,00 ;1,00 ;1,00 ;1,00 ",
            "4402 ;2022-02-27 ;06:16:05 ;1,00 ;1,00",
            "",
        ],
    )
    readings, rejected = sensor.type_sensor_log(lines)
    got = {r.line_id: r for r in readings.collect()}
    assert set(got) == {1, 2}
    first = got[1]
    assert (first.device_number, first.reading_date, first.reading_time) == (4402, dt.date(2022, 2, 27), "06:10:05")
    assert (first.temperature, first.co2, first.dew_point) == (Decimal("21.35"), Decimal("512.50"), Decimal("7.25"))
    second = got[2]
    assert (second.temperature, second.humidity, second.co2, second.dew_point) == (None, None, None, None)
    reasons = {r.line_id: r.reason for r in rejected.collect()}
    assert reasons == {0: "bad_device", 3: "bad_date", 4: "field_count", 5: "field_count"}
    losses = {r.column_name: (r.blank, r.unreadable, r.overflow, r.rejected_lines) for r in sensor.conversion_losses(lines).collect()}
    assert losses == {
        "temperature": (0, 0, 1, 4),
        "humidity": (0, 1, 0, 4),
        "co2": (0, 0, 1, 4),
        "dew_point": (1, 0, 0, 4),
    }


def _docs(spark, bodies):
    rows = [(i, f"f{i}.json", dt.datetime(2020, 1, 1), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "doc_id bigint, file_name string, received_at timestamp_ntz, body string")


def test_only_numbers_overflow(spark):
    # Made-up readings: words and suffixes that a cast to double would take for numbers.
    lines = _lines(spark, [f"7 ;2021-05-04 ;10:00:00 ;{t} ;1,00 ;1,00 ;1,00" for t in ("NaN", "Infinity", "5d", "1234,5", "-,5", "")])
    losses = {r.column_name: (r.blank, r.unreadable, r.overflow) for r in sensor.conversion_losses(lines).collect()}
    assert losses["temperature"] == (1, 3, 1)


def test_promotions_file_becomes_bridge_rows(spark, workdir):
    path = f"{workdir}/promotions.csv"
    # A made-up promotions file.
    with open(path, "w", newline="") as f:
        f.write("PromotionName,ProductsInPromotion,StartDate,EndDate\r\n")
        f.write('Spring Tune-up,"61,14,90",21/03/2016 00:00,02/04/2016 00:00\r\n')
        f.write("Bell Day,33,09/06/2016 00:00,09/06/2016 00:00\r\n")
        f.write('"Lamps, Locks","52,8",14/10/2015 00:00,30/10/2015 00:00\r\n')
    got = sorted(tuple(r) for r in promotion_bridge(read_promotions(spark, path)).collect())
    assert got == [
        ("Bell Day", 33, dt.date(2016, 6, 9), dt.date(2016, 6, 9)),
        ("Lamps, Locks", 8, dt.date(2015, 10, 14), dt.date(2015, 10, 30)),
        ("Lamps, Locks", 52, dt.date(2015, 10, 14), dt.date(2015, 10, 30)),
        ("Spring Tune-up", 14, dt.date(2016, 3, 21), dt.date(2016, 4, 2)),
        ("Spring Tune-up", 61, dt.date(2016, 3, 21), dt.date(2016, 4, 2)),
        ("Spring Tune-up", 90, dt.date(2016, 3, 21), dt.date(2016, 4, 2)),
    ]
