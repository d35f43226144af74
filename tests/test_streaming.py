"""Streaming loads: restarting after partial landing gives the batch result,
and a restart with nothing new adds nothing."""

import datetime as dt
import glob
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from pedalflow.functions.timefmt import hour_start, text_hour_start
from pedalflow.plans.jobs import land_all_batches
from pedalflow.plans.rainfall import gu_rain
from pedalflow.plans.trips import unique_trips
from pedalflow.sources.feeds import land_feed, scan_landing
from pedalflow.sources.tables import RawTables, dates_of, on_dates
from pedalflow.streaming import batches, incremental
from tests.conftest import assert_same, duck_for, rows_of


def _land_in_two_steps(spark, raw, path, run):
    days = sorted(r[0] for r in raw.select("batch_dt").distinct().collect())
    half = days[: len(days) // 2]
    land_feed(raw.where(F.col("batch_dt").isin(half)), path)
    run()
    land_feed(raw.where(~F.col("batch_dt").isin(half)), path)
    run()
    run()


def test_rain_incremental_equals_batch(spark, odd):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = RawTables(spark, odd).rain
    fact = f"{base}/fact"
    _land_in_two_steps(spark, raw, f"{base}/landing", lambda: incremental.gu_rain_incremental_load(
        spark, f"{base}/landing", fact, f"{base}/ckpt", files_per_trigger=3))
    assert rows_of(incremental.read_rain_fact(spark, fact)) == rows_of(gu_rain(raw))


def test_trip_streams_equal_batch(spark, odd):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = RawTables(spark, odd).trips
    _land_in_two_steps(spark, raw, f"{base}/landing", lambda: incremental.trips_stream_station_hourly(
        spark, f"{base}/landing", base, files_per_trigger=5))
    table = spark.read.parquet(f"{base}/trips").select(*incremental.TRIP_FIELDS)
    assert rows_of(table) == rows_of(unique_trips(raw))
    hourly = incremental.station_hourly_sums(spark, base).read()
    want = (unique_trips(raw).where(F.col("rent_station_id").isNotNull())
            .groupBy(F.col("rent_station_id").alias("station_id"),
                     hour_start(F.col("rent_ts")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("rentals")))
    assert rows_of(hourly) == rows_of(want)


def test_rain_hourly_stream_equals_batch(spark, odd):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = RawTables(spark, odd).rain
    _land_in_two_steps(spark, raw, f"{base}/landing", lambda: incremental.rain_stream_gu_hourly(
        spark, f"{base}/landing", base, files_per_trigger=3))
    got = incremental.gu_hourly_sums(spark, base).read()
    want = (gu_rain(raw).withColumn("window_start", text_hour_start(F.col("base_dt"), F.col("base_tm")))
            .groupBy("gu_cd", "window_start")
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("rain_amt").alias("rain_mm")))
    assert rows_of(got) == rows_of(want)


def test_repeated_batches_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(batches, "COMPACT_EVERY", 3)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sums = batches.BatchSums(spark, f"{base}/sums", ["k"], ["n"], "k int, n bigint")
    table, want = f"{base}/rows", {}
    for batch_id in range(8):
        # Copies of earlier rows come again with every batch.
        rows = spark.createDataFrame([(x, x % 4, dt.date(2024, 6, 1 + x % 5)) for x in range(batch_id * 3, batch_id * 5 + 4)],
                                     "x int, k int, day date")
        for _ in range(1 + batch_id % 3):
            fresh = batches.save_new(rows, table, batch_id, ["x"], "day")
            sums.add(fresh.groupBy("k").agg(F.count("*").alias("n")), batch_id)
        want |= {x: x % 4 for x in range(batch_id * 3, batch_id * 5 + 4)}
        assert rows_of(sums.read()) == sorted(Counter(want.values()).items())
    assert sorted(r.x for r in spark.read.parquet(table).collect()) == sorted(want)
    assert sums._added_up() == 5


def test_only_dates_of_the_batch_are_read(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    rows = spark.createDataFrame([(k, dt.date(2024, 6, 1 + k) if k else None) for k in range(9)], "x int, day date")
    rows.write.partitionBy("day").parquet(path)
    found = on_dates(spark.read.schema(rows.schema).parquet(path), "day", dates_of(rows.where("x in (0, 3, 4)"), "day"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = next(line for line in plan.splitlines() if "PartitionFilters" in line).split("PartitionFilters: [")[1]
    assert "2024-06-04" in filters or "19878" in filters
    assert sorted(r.x for r in found.collect()) == [0, 3, 4]


def test_stockout_stream_with_polls_in_any_order_equals_batch(spark, odd):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Landing days that have nothing to do with the poll's own day, so that late polls split and join episodes.
    raw = RawTables(spark, odd).status.withColumn(
        "batch_dt", F.date_add(F.lit("2024-07-01").cast("date"), F.pmod(F.hash("ts", "station_id"), F.lit(4))))
    _land_in_two_steps(spark, raw, f"{base}/landing", lambda: incremental.stockout_stream(
        spark, f"{base}/landing", base, files_per_trigger=8))
    runs = incremental.read_partitioned(spark, f"{base}/runs", incremental.RUN_SCHEMA)
    assert_same(incremental.stockout_episodes(runs), duck_for(odd), incremental.STOCKOUT_EPISODES_SQL)


def test_stockouts_match_sql(spark, tiny):
    assert_same(incremental.run_stockout_episodes(spark, tiny), duck_for(tiny), incremental.STOCKOUT_EPISODES_SQL)


def test_hour_start_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 5), "2024-03-10", "02:50")],
                               "ts timestamp_ntz, d string, c string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(hour_start(F.col("ts")).alias("a"), text_hour_start(F.col("d"), F.col("c")).alias("b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.a == row.b == dt.datetime(2024, 3, 10, 2, 0)


def test_continuous_trigger_returns_a_running_query(spark, odd):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = RawTables(spark, odd).rain
    land_feed(raw, f"{base}/landing")
    query = incremental.gu_rain_incremental_load(spark, f"{base}/landing", f"{base}/fact", f"{base}/ckpt",
                                                 processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(incremental.read_rain_fact(spark, f"{base}/fact")) == rows_of(gu_rain(raw))


def test_landed_history_is_compressed_and_whole(spark, tiny):
    landing = land_all_batches(spark, tiny, "bike_trips", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    files = glob.glob(f"{landing}/batch_dt=*/part-*")
    assert files and all(x.endswith(".json.gz") for x in files)
    raw = RawTables(spark, tiny).trips
    assert rows_of(scan_landing(spark, landing, raw.schema).select(*raw.columns)) == rows_of(raw)
