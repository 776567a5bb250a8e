"""Typing semicolon-separated device log lines into readings.

A data line is ``device ;yyyy-MM-dd ;HH:mm:ss ;temp ;humidity ;CO2 ;dew point``
with decimal commas. Lines that cannot be read are quarantined with a reason;
readings that do not fit their column become NULL and are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimkit.functions.expressions import locale_decimal
from dimkit.sources.io import full_refresh, split_lines

# Reading columns with their position in the line and their decimal type.
READINGS: list[tuple[str, int, int, int]] = [
    ("temperature", 3, 4, 2),
    ("humidity", 4, 4, 2),
    ("co2", 5, 5, 2),
    ("dew_point", 6, 4, 2),
]

READING_SCHEMA = (
    "line_id bigint, device_number int, reading_date date, reading_time string, "
    "temperature decimal(4,2), humidity decimal(4,2), co2 decimal(5,2), dew_point decimal(4,2)"
)


STAGED_COLUMNS = ["device_number", "date", "time", "temperature", "humidity", "co2", "dew_pt"]


def stage_logs(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load the device logs in ``folder`` into the text columns of a staging table, before any typing.

    The logs are in code page 1252 and lie in folders named ``file_name=...``.
    ``target`` is a new folder, which gets the tables ``rows`` and ``rejects``.
    """
    rows, rejects = split_lines(spark, folder, STAGED_COLUMNS, encoding="cp1252", folder_column="file_name")
    rejects.write.parquet(f"{target}/rejects")
    return spark.read.schema(rows.schema).parquet(full_refresh(rows, f"{target}/rows"))


def _field(i: int) -> Column:
    return F.get(F.col("__fields"), i)


def split_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split each line at ';' and trim blanks and carriage returns from every field."""
    parts = F.split(F.col(line_col), ";", -1)
    trimmed = F.transform(parts, lambda x: F.regexp_replace(x, r"^[ \r]+|[ \r]+$", ""))
    return lines.withColumn("__fields", trimmed)


def _rejection(fields_ok: Column) -> Column:
    device = _field(0)
    day = _field(1)
    device_ok = device.rlike(r"^[+-]?[0-9]+$") & device.try_cast("int").isNotNull()
    date_ok = day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(day, "yyyy-MM-dd").isNotNull()
    return (
        F.when(~fields_ok, F.lit("field_count"))
        .when(~device_ok, F.lit("bad_device"))
        .when(~date_ok, F.lit("bad_date"))
    )


def classify_sensor_lines(lines: DataFrame) -> DataFrame:
    """Every line with its trimmed fields and a rejection reason (NULL when accepted)."""
    split = split_fields(lines)
    return split.withColumn("reason", _rejection(F.size("__fields") == 7))


def type_sensor_log(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed readings of the accepted lines, and the rejected lines with a reason.

    Returns ``(readings, rejected)``; ``rejected`` has ``line_id, file_name,
    line_no, line, reason``.
    """
    classified = classify_sensor_lines(lines)
    accepted = classified.filter(F.col("reason").isNull())
    readings = accepted.select(
        "line_id",
        _field(0).cast("int").alias("device_number"),
        F.to_date(_field(1), "yyyy-MM-dd").alias("reading_date"),
        _field(2).alias("reading_time"),
        *[locale_decimal(_field(i), p, s).alias(name) for name, i, p, s in READINGS],
    )
    rejected = classified.filter(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "line", "reason"
    )
    return readings, rejected


CLOCK_TIME = "^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def timed_readings(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readings with a valid time of day, and the rejected lines with a reason.

    As :func:`type_sensor_log`, but measures up to ``decimal(9,2)`` count, and a
    line whose time isn't HH:mm:ss is rejected.
    """
    classified = classify_sensor_lines(lines)
    reason = F.coalesce("reason", F.when(~_field(2).rlike(CLOCK_TIME), F.lit("bad_time")))
    classified = classified.withColumn("reason", reason)
    readings = classified.filter(F.col("reason").isNull()).select(
        "line_id",
        _field(0).cast("int").alias("device_number"),
        F.to_date(_field(1), "yyyy-MM-dd").alias("reading_date"),
        _field(2).alias("reading_time"),
        *[locale_decimal(_field(i), 9, 2).alias(name) for name, i, *_ in READINGS],
    )
    rejected = classified.filter(F.col("reason").isNotNull())
    return readings, rejected.select("line_id", "file_name", "line_no", "line", "reason")


# A number in plain or exponent form, without words such as NaN or type suffixes.
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def conversion_losses(lines: DataFrame) -> DataFrame:
    """Per reading column: fields blank, unreadable as a number, or too large for the type.

    Counted over accepted lines in one pass; ``rejected_lines`` is the number
    of lines the import rejected.
    """
    classified = classify_sensor_lines(lines)
    ok = F.col("reason").isNull()
    aggs = [F.count_if(~ok).alias("rejected")]
    for name, i, p, s in READINGS:
        raw = _field(i)
        cleaned = F.replace(F.replace(raw, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
        blank = raw == ""
        is_number = cleaned.rlike(NUMBER)
        fits = cleaned.try_cast(f"decimal({p},{s})").isNotNull()
        aggs += [
            F.count_if(ok & blank).alias(f"{name}_blank"),
            F.count_if(ok & ~blank & ~is_number & ~fits).alias(f"{name}_unreadable"),
            F.count_if(ok & ~blank & is_number & ~fits).alias(f"{name}_overflow"),
        ]
    counted = classified.agg(*aggs)
    entries = ", ".join(f"'{n}', {n}_blank, {n}_unreadable, {n}_overflow" for n, _, _, _ in READINGS)
    return counted.selectExpr(
        f"stack({len(READINGS)}, {entries}) AS (column_name, blank, unreadable, overflow)", "rejected"
    ).select(
        "column_name",
        F.col("blank").cast("bigint"),
        F.col("unreadable").cast("bigint"),
        F.col("overflow").cast("bigint"),
        F.col("rejected").cast("bigint").alias("rejected_lines"),
    )


def reading_gaps(readings: DataFrame, interval_seconds: int) -> DataFrame:
    """Pairs of neighbouring readings of a device that are at least two intervals apart.

    Neighbours are found within each day first and then between the days of a
    device, so a busy device is spread over as many tasks as it has days.
    Readings without a valid time of day are left out.
    """
    timed = readings.filter(F.col("reading_time").rlike(CLOCK_TIME))
    clock = F.split("reading_time", ":")
    second = F.unix_date("reading_date").cast("long") * 86400 + clock[0].cast("int") * 3600 + clock[1].cast("int") * 60 + clock[2].cast("int")
    instants = timed.select("device_number", F.col("reading_date").alias("day"), second.alias("next")).distinct()
    in_day = Window.partitionBy("device_number", "day").orderBy("next")
    within = instants.select("device_number", F.lag("next").over(in_day).alias("last"), "next")
    days = instants.groupBy("device_number", "day").agg(F.min("next").alias("next"), F.max("next").alias("latest"))
    between = days.select("device_number", F.lag("latest").over(Window.partitionBy("device_number").orderBy("day")).alias("last"), "next")
    gaps = within.unionByName(between).filter(F.col("next") - F.col("last") >= 2 * interval_seconds)
    instant = lambda c: F.expr(f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {c})")
    return gaps.select(
        "device_number",
        instant("last").alias("last_reading"),
        instant("next").alias("next_reading"),
        (F.floor((F.col("next") - F.col("last")) / interval_seconds) - 1).cast("bigint").alias("missing_readings"),
    )


# DuckDB SQL over the source tables (registered as views) for the typed readings.
SENSOR_LOG_IMPORT_SQL = r"""
WITH f AS (
    SELECT line_id,
           list_transform(string_split(line, ';'), lambda x: regexp_replace(x, '^[ \r]+|[ \r]+$', '', 'g')) AS p
    FROM sensor_lines),
ok AS (
    SELECT * FROM f
    WHERE len(p) = 7
      AND regexp_matches(p[1], '^[+-]?[0-9]+$') AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL
      AND regexp_matches(p[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(p[2] AS DATE) IS NOT NULL)
SELECT line_id, CAST(p[1] AS INTEGER) AS device_number, CAST(p[2] AS DATE) AS reading_date, p[3] AS reading_time,
       TRY_CAST(replace(replace(p[4], '.', ''), ',', '.') AS DECIMAL(4,2)) AS temperature,
       TRY_CAST(replace(replace(p[5], '.', ''), ',', '.') AS DECIMAL(4,2)) AS humidity,
       TRY_CAST(replace(replace(p[6], '.', ''), ',', '.') AS DECIMAL(5,2)) AS co2,
       TRY_CAST(replace(replace(p[7], '.', ''), ',', '.') AS DECIMAL(4,2)) AS dew_point
FROM ok
"""

# DuckDB SQL over the source tables (registered as views) for gaps between readings due every two minutes.
SENSOR_READING_GAPS_SQL = rf"""
WITH r AS (
    SELECT DISTINCT device_number, reading_date + CAST(reading_time AS TIME) AS instant
    FROM ({SENSOR_LOG_IMPORT_SQL}) i
    WHERE regexp_matches(reading_time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')),
n AS (SELECT device_number, lag(instant) OVER (PARTITION BY device_number ORDER BY instant) AS last_reading, instant AS next_reading FROM r)
SELECT device_number, last_reading, next_reading,
       CAST(date_diff('second', last_reading, next_reading) // 120 - 1 AS BIGINT) AS missing_readings
FROM n WHERE date_diff('second', last_reading, next_reading) >= 240
"""

# DuckDB SQL over the source tables (registered as views) for the conversion losses.
SENSOR_CONVERSION_LOSSES_SQL = r"""
WITH f AS (
    SELECT list_transform(string_split(line, ';'), lambda x: regexp_replace(x, '^[ \r]+|[ \r]+$', '', 'g')) AS p
    FROM sensor_lines),
c AS (
    SELECT p, (len(p) = 7
        AND regexp_matches(p[1], '^[+-]?[0-9]+$') AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL
        AND regexp_matches(p[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(p[2] AS DATE) IS NOT NULL) AS ok
    FROM f),
cols AS (
    SELECT 'temperature' AS column_name, 4 AS i, 4 AS prec UNION ALL SELECT 'humidity', 5, 4
    UNION ALL SELECT 'co2', 6, 5 UNION ALL SELECT 'dew_point', 7, 4),
v AS (
    SELECT cols.column_name, c.p[cols.i] AS raw, replace(replace(c.p[cols.i], '.', ''), ',', '.') AS cleaned, cols.prec
    FROM c, cols WHERE c.ok)
SELECT column_name,
       count(*) FILTER (WHERE raw = '') AS blank,
       count(*) FILTER (WHERE raw <> '' AND NOT regexp_matches(cleaned, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')) AS unreadable,
       count(*) FILTER (WHERE raw <> '' AND regexp_matches(cleaned, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                        AND CASE WHEN prec = 5 THEN TRY_CAST(cleaned AS DECIMAL(5,2)) ELSE TRY_CAST(cleaned AS DECIMAL(4,2)) END IS NULL) AS overflow,
       (SELECT count(*) FROM c WHERE NOT ok) AS rejected_lines
FROM v GROUP BY column_name
"""

# Means per device and hour of the readings with a valid time; of repeated readings the smallest line_id counts.
SENSOR_HOURS_SQL = """
WITH fields AS (
    SELECT line_id, list_transform(string_split(line, ';'), lambda x: regexp_replace(x, '^[ \r]+|[ \r]+$', '', 'g')) AS f
    FROM sensor_lines),
typed AS (
    SELECT line_id, TRY_CAST(f[1] AS INTEGER) AS device_number, TRY_CAST(f[2] AS DATE) AS day, f[3] AS time,
           list_transform(f[4:7], lambda x: TRY_CAST(replace(replace(x, '.', ''), ',', '.') AS DECIMAL(9,2))) AS m
    FROM fields
    WHERE len(f) = 7 AND regexp_full_match(f[1], '[+-]?[0-9]+')
      AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND regexp_full_match(f[3], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')),
firsts AS (
    SELECT * FROM typed WHERE device_number IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_number, day, time ORDER BY line_id) = 1)
SELECT device_number, day + to_hours(CAST(time[1:2] AS INTEGER)) AS hour_start, count(*) AS readings,
       CAST(sum(m[1]) AS DOUBLE) / nullif(count(m[1]), 0) AS temperature,
       CAST(sum(m[2]) AS DOUBLE) / nullif(count(m[2]), 0) AS humidity,
       CAST(sum(m[3]) AS DOUBLE) / nullif(count(m[3]), 0) AS co2,
       CAST(sum(m[4]) AS DOUBLE) / nullif(count(m[4]), 0) AS dew_point
FROM firsts GROUP BY ALL
"""

# The staged text columns, from the lines that the log files are made of.
SENSOR_STAGING_SQL = """
WITH lines AS (
    SELECT file_name, string_split(regexp_replace(part, '\r$', ''), ';') AS f
    FROM (SELECT file_name, unnest(string_split(line, chr(10))) AS part FROM sensor_lines) l)
SELECT file_name, nullif(f[1], '') AS device_number, nullif(f[2], '') AS date, nullif(f[3], '') AS time,
       nullif(f[4], '') AS temperature, nullif(f[5], '') AS humidity, nullif(f[6], '') AS co2, nullif(f[7], '') AS dew_pt
FROM lines WHERE len(f) = 7
"""
