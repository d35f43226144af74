"""Exactly-once incremental loads: the rain fact, the clean trip table, hourly
aggregates kept current as late batches land, and the times without bikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.plans.rainfall import FACT_COLUMNS as RAIN_FACT_COLUMNS
from pedalflow.functions.timefmt import hour_start, text_hour_start
from pedalflow.plans.rainfall import district_gauges, rain_fact_columns
from pedalflow.session import new_work_path, work_dir
from pedalflow.sources import schemas
from pedalflow.sources.feeds import JSON_TIMES, land_feed, landing_schema
from pedalflow.sources.sinks import read_partitioned, replace_partitions
from pedalflow.sources.tables import RawTables, dates_of, on_dates
from pedalflow.streaming.batches import BatchSums, save_new

TRIP_FIELDS = [f.name for f in schemas.TRIPS.fields]


def _stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(landing_schema(schema)).options(**JSON_TIMES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.json(path)


def _run(stream: DataFrame, checkpoint: str, handler, processing_time: str | None = None):
    """Run the stream from its checkpoint.

    Without ``processing_time`` everything landed so far is processed and
    the call returns when done (a scheduled catch-up run).  With an interval
    such as ``"5 minutes"`` the query keeps running and its handle is
    returned for the caller to monitor or stop.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return None


# ---------------------------------------------------------------- rain fact

RAIN_KEYS = ["gauge_cd", "receive_time"]


def _rain_stream_rows(stream: DataFrame) -> DataFrame:
    """District-office readings in the fact's shape plus what identifies a reading."""
    return district_gauges(stream).select(F.col("RAINGAUGE_CODE").alias("gauge_cd"),
                                          F.col("RECEIVE_TIME").alias("receive_time"), *rain_fact_columns())


def gu_rain_incremental_load(spark: SparkSession, landing: str, fact_path: str, checkpoint: str,
                             files_per_trigger: int | None = None, processing_time: str | None = None):
    """Stream landed rain readings into the rain fact, each reading once.

    A reading is identified by its gauge and receive time; copies landing in
    later batches are skipped.  The fact keeps both beside the five
    fact columns so two gauges of one district stay separate readings.
    """
    work_dir(spark)
    rows = _rain_stream_rows(_stream(spark, landing, schemas.RAIN_READINGS, files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        save_new(batch, fact_path, batch_id, RAIN_KEYS, "base_dt")

    return _run(rows, checkpoint, handle, processing_time)


RAIN_TABLE_SCHEMA = "gauge_cd string, receive_time string, rain_amt double, gu_cd string, base_tm string, gu_name string, base_dt string"


def read_rain_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    return read_partitioned(spark, fact_path, RAIN_TABLE_SCHEMA).select(*RAIN_FACT_COLUMNS)


def run_gu_rain_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Land every rain batch, stream them into a fresh fact table, return it."""
    from pedalflow.plans.jobs import land_all_batches
    base = new_work_path(spark, "rain_stream")
    landing = land_all_batches(spark, root, "rain_readings", f"{base}/landing")
    fact = f"{base}/gu_rain"
    gu_rain_incremental_load(spark, landing, fact, f"{base}/checkpoint", files_per_trigger=8)
    return read_rain_fact(spark, fact)


# --------------------------------------------------------------- trip table

def trips_stream_dedup(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       files_per_trigger: int | None = None, on_new=None, processing_time: str | None = None):
    """Stream landed trip rows into a table holding each trip_id once.

    The table is partitioned by rental date; a trip's copies share it, so each
    batch is compared with the dates it touches only.  ``on_new`` receives the
    new trips of each micro-batch and its id once they are stored.
    """
    work_dir(spark)
    stream = _stream(spark, landing, schemas.TRIPS, files_per_trigger) \
        .withColumn("rent_dt", F.to_date("rent_ts"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = save_new(batch, table, batch_id, ["trip_id"], "rent_dt")
        if on_new is not None:
            on_new(fresh, batch_id)

    return _run(stream, checkpoint, handle, processing_time)


def run_trips_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Land every trip batch, stream them into a table holding each trip once, return it."""
    from pedalflow.plans.jobs import land_all_batches
    base = new_work_path(spark, "trip_stream")
    landing = land_all_batches(spark, root, "bike_trips", f"{base}/landing")
    table = f"{base}/trips"
    trips_stream_dedup(spark, landing, table, f"{base}/checkpoint", files_per_trigger=16)
    return read_partitioned(spark, table, landing_schema(schemas.TRIPS).add("rent_dt", "date")) \
        .select(*TRIP_FIELDS)


# ------------------------------------------------------------ hourly tables

def station_hourly_sums(spark: SparkSession, base: str) -> BatchSums:
    """Hourly rentals per station as the stream under ``base`` keeps them."""
    return BatchSums(spark, f"{base}/station_hourly", ["station_id", "window_start"], ["rentals"],
                     "station_id bigint, window_start timestamp_ntz, rentals bigint")


def trips_stream_station_hourly(spark: SparkSession, landing: str, base: str,
                                files_per_trigger: int | None = None, processing_time: str | None = None):
    """Streaming hourly rentals per station; late rows update their hour.

    Each batch only adds the counts of its own new trips, so a late trip costs
    one small write.  Returns the sums after a catch-up run, or the running query
    when ``processing_time`` is given.
    """
    hourly = station_hourly_sums(spark, base)

    def on_new(fresh: DataFrame, batch_id: int) -> None:
        counts = (fresh.where(F.col("rent_station_id").isNotNull())
                  .groupBy(F.col("rent_station_id").alias("station_id"), hour_start(F.col("rent_ts")).alias("window_start"))
                  .agg(F.count(F.lit(1)).alias("rentals")))
        hourly.add(counts, batch_id)

    query = trips_stream_dedup(spark, landing, f"{base}/trips", f"{base}/checkpoint", files_per_trigger, on_new,
                               processing_time)
    return query if processing_time else hourly


def run_trips_stream_station_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Land every trip batch and stream them into hourly rentals per station."""
    from pedalflow.plans.jobs import land_all_batches
    base = new_work_path(spark, "trip_hourly_stream")
    landing = land_all_batches(spark, root, "bike_trips", f"{base}/landing")
    hourly = trips_stream_station_hourly(spark, landing, base, files_per_trigger=16)
    return hourly.read()


def gu_hourly_sums(spark: SparkSession, base: str) -> BatchSums:
    """Hourly rainfall per district as the stream under ``base`` keeps it."""
    return BatchSums(spark, f"{base}/gu_hourly", ["gu_cd", "window_start"], ["readings", "rain_mm"],
                     "gu_cd string, window_start timestamp_ntz, readings bigint, rain_mm double")


def rain_stream_gu_hourly(spark: SparkSession, landing: str, base: str,
                          files_per_trigger: int | None = None, processing_time: str | None = None):
    """Streaming hourly rainfall per district; late readings update their hour.

    Returns the sums after a catch-up run, or the running query when
    ``processing_time`` is given.
    """
    work_dir(spark)
    rows = _rain_stream_rows(_stream(spark, landing, schemas.RAIN_READINGS, files_per_trigger))
    hourly = gu_hourly_sums(spark, base)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = save_new(batch, f"{base}/gu_rain", batch_id, RAIN_KEYS, "base_dt")
        hourly.add(fresh.withColumn("window_start", text_hour_start(F.col("base_dt"), F.col("base_tm")))
                   .groupBy("gu_cd", "window_start")
                   .agg(F.count(F.lit(1)).alias("readings"), F.sum("rain_amt").alias("rain_mm")), batch_id)

    query = _run(rows, f"{base}/checkpoint", handle, processing_time)
    return query if processing_time else hourly


def run_rain_stream_gu_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Land every rain batch and stream them into hourly rainfall per district."""
    from pedalflow.plans.jobs import land_all_batches
    base = new_work_path(spark, "rain_hourly_stream")
    landing = land_all_batches(spark, root, "rain_readings", f"{base}/landing")
    hourly = rain_stream_gu_hourly(spark, landing, base, files_per_trigger=8)
    return hourly.read()


# ------------------------------------------------------------ empty stations

RUN_SCHEMA = "station_id bigint, is_empty boolean, start_ts timestamp_ntz, polls bigint, _day date"


def _runs(polls: DataFrame) -> DataFrame:
    """Consecutive polls of a station and day that agree on whether it was empty, as one row each."""
    by_time = Window.partitionBy("station_id", "_day").orderBy("ts")
    is_empty = F.col("bikes_available") <= 0
    return (polls.withColumn("is_empty", is_empty)
            .withColumn("turns", F.col("is_empty") != F.lag("is_empty", 1).over(by_time))
            .withColumn("run", F.count_if("turns").over(by_time))
            .groupBy("station_id", "_day", "run", "is_empty")
            .agg(F.min("ts").alias("start_ts"), F.count(F.lit(1)).alias("polls")).drop("run"))


def stockout_stream(spark: SparkSession, landing: str, base: str, files_per_trigger: int | None = None,
                    processing_time: str | None = None):
    """Follow landed station polls and keep each station's runs of empty and stocked polls, day by day.

    A poll that comes late only has its own day worked out again, however
    long the station was empty around it; :func:`stockout_episodes` joins the
    runs of neighbouring days.  Polls without a station, a time or a number of
    bikes are ignored.  Returns the folder of runs after a catch-up run, or the
    running query when ``processing_time`` is given.
    """
    work_dir(spark)
    polls, runs = f"{base}/polls", f"{base}/runs"
    rows = (_stream(spark, landing, schemas.STATION_STATUS, files_per_trigger)
            .where("station_id is not null and ts is not null and bikes_available is not null")
            .select("station_id", "ts", "bikes_available", F.to_date("ts").alias("poll_dt")))
    schema = rows.schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        save_new(batch, polls, batch_id, ["station_id", "ts"], "poll_dt")
        # All dates of the batch, not only those of new polls, so that a repeated batch works them out again.
        stored = on_dates(read_partitioned(batch.sparkSession, polls, schema), "poll_dt", dates_of(batch, "poll_dt"))
        replace_partitions(_runs(stored.withColumn("_day", F.col("poll_dt"))).checkpoint(), runs, "_day")

    query = _run(rows, f"{base}/checkpoint", handle, processing_time)
    return query if processing_time else runs


def stockout_episodes(runs: DataFrame) -> DataFrame:
    """Periods without bikes: from a station's first empty poll to its next poll with bikes, null if none came yet."""
    by_time = Window.partitionBy("station_id").orderBy("start_ts")
    joined = (runs.withColumn("turns", F.col("is_empty") != F.lag("is_empty", 1).over(by_time))
              .withColumn("episode", F.count_if("turns").over(by_time))
              .groupBy("station_id", "episode", "is_empty")
              .agg(F.min("start_ts").alias("start_ts"), F.sum("polls").alias("polls")))
    return (joined.withColumn("end_ts", F.lead("start_ts").over(by_time)).where("is_empty")
            .select("station_id", "start_ts", "end_ts", "polls"))


def run_stockout_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Land all station polls by day, stream them and return the periods without bikes."""
    base = new_work_path(spark, "stockout_stream")
    status = RawTables(spark, root).status
    land_feed(status.withColumn("batch_dt", F.to_date("ts")), f"{base}/landing")
    runs = stockout_stream(spark, f"{base}/landing", base, files_per_trigger=16)
    return stockout_episodes(read_partitioned(spark, runs, RUN_SCHEMA))


STOCKOUT_EPISODES_SQL = """
WITH p AS (SELECT DISTINCT station_id, ts, bikes_available <= 0 AS is_empty FROM station_status
           WHERE station_id IS NOT NULL AND ts IS NOT NULL AND bikes_available IS NOT NULL),
r AS (SELECT *, lead(ts) OVER (PARTITION BY station_id ORDER BY ts) AS next_ts,
        row_number() OVER (PARTITION BY station_id ORDER BY ts)
          - row_number() OVER (PARTITION BY station_id, is_empty ORDER BY ts) AS run FROM p)
SELECT station_id, min(ts) AS start_ts, CASE WHEN count(*) = count(next_ts) THEN max(next_ts) END AS end_ts,
       count(*) AS polls
FROM r WHERE is_empty GROUP BY station_id, run
"""
