"""Hourly means of device readings, kept up to date while log lines arrive.

Lines may arrive at any time after they were logged, so no reading is ever
final and nothing can be dropped from a stream's state. Instead each micro-batch
stores its readings and then computes anew only the hours they fall in, from all
stored readings of those days. The newest result of an hour is the valid one.
Stopping the stream anywhere and starting it again gives the same means.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.schemas import schema
from dimkit.sources.catalog import declared_schema
from dimkit.sources.sensor import READINGS, timed_readings
from dimkit.streaming.batches import record_batch, recorded

MEASURES = [name for name, *_ in READINGS]
READING_KEY = ["device_number", "reading_date", "reading_time"]
HOUR_KEY = ["device_number", "hour_start"]
READINGS_SCHEMA = schema(
    "line_id bigint, device_number int, reading_date date, reading_time string, "
    + ", ".join(f"{name} decimal(9,2)" for name in MEASURES)
)
HOURS_SCHEMA = schema(
    "device_number int, hour_start timestamp_ntz, readings bigint, " + ", ".join(f"{name} double" for name in MEASURES)
)
REJECTED_SCHEMA = schema("line_id bigint, file_name string, line_no int, line string, reason string")


def first_deliveries(readings: DataFrame) -> DataFrame:
    """One reading per device and instant: of repeated ones that with the smallest ``line_id``."""
    columns = [c for c in readings.columns if c not in READING_KEY]
    return readings.groupBy(*READING_KEY).agg(F.min(F.struct("line_id", *[c for c in columns if c != "line_id"])).alias("first")).select(
        *READING_KEY, "first.*"
    )


def hour_start() -> F.Column:
    return F.to_timestamp_ntz(F.concat_ws(" ", "reading_date", F.substring("reading_time", 1, 2)), F.lit("yyyy-MM-dd HH"))


def hourly_means(readings: DataFrame) -> DataFrame:
    """Number and means of the readings per device and clock hour; NULL measures are left out of their mean."""
    hours = first_deliveries(readings).groupBy("device_number", hour_start().alias("hour_start"))
    # Decimal sums are exact, so the means don't depend on the order of the rows.
    means = [(F.sum(c).cast("double") / F.nullif(F.count(c), F.lit(0))).alias(c) for c in MEASURES]
    return hours.agg(F.count(F.lit(1)).alias("readings"), *means)


def _batch_writer(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = uuid.uuid4().hex
        folder = f"batch_id={batch_id}/attempt={attempt}"
        readings, rejected = timed_readings(batch)
        rejected.write.parquet(f"{target}/rejected/{folder}")
        # In the order of days, so that a later batch reads only files that hold its days.
        first_deliveries(readings).select(*READINGS_SCHEMA.names).sort("reading_date").write.parquet(f"{target}/readings/{folder}")
        new = spark.read.schema(READINGS_SCHEMA).parquet(f"{target}/readings/{folder}")
        seen = new
        if batch_id:
            days = new.agg(F.min("reading_date"), F.max("reading_date")).first()
            earlier = recorded(spark, target, "readings", READINGS_SCHEMA).filter(F.col("batch_id") < batch_id)
            earlier = earlier.filter(F.col("reading_date").between(F.lit(days[0]), F.lit(days[1])))
            touched = new.select("device_number", hour_start().alias("hour_start")).distinct()
            earlier = earlier.withColumn("hour_start", hour_start()).join(touched, HOUR_KEY, "left_semi")
            seen = new.unionByName(earlier.select(*READINGS_SCHEMA.names))
        hourly_means(seen).write.parquet(f"{target}/hours/{folder}")
        record_batch(spark, target, batch_id, attempt)

    return write


def run_sensor_stream(spark: SparkSession, inbox: str, target: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Take in the log-line files that are new in ``inbox`` and stop; run it again for later files.

    ``checkpoint`` remembers which files are done. ``target`` must be a folder
    that nothing else writes.
    """
    reader = spark.readStream.schema(declared_schema("sensor_lines"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(inbox).writeStream.foreachBatch(_batch_writer(target))
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_hours(spark: SparkSession, target: str) -> DataFrame:
    """The valid means: for each device and hour those of the latest batch that had a reading of it."""
    columns = [c for c in HOURS_SCHEMA.names if c not in HOUR_KEY]
    rows = recorded(spark, target, "hours", HOURS_SCHEMA)
    latest = rows.groupBy(*HOUR_KEY).agg(F.max_by(F.struct(*columns), "batch_id").alias("latest"))
    return latest.select(*HOUR_KEY, "latest.*")


def stream_rejects(spark: SparkSession, target: str) -> DataFrame:
    """The lines that could not be read, with the reason."""
    return recorded(spark, target, "rejected", REJECTED_SCHEMA)
