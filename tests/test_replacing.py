"""Rebuilds and reruns replace exactly what they claim to, and odd texts are not taken for numbers or names."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from pedalflow.functions.text import parse_number
from pedalflow.plans import conditions, places, rainfall
from pedalflow.sources import feeds, schemas, sinks
from pedalflow.sources.tables import RawTables
from pedalflow.streaming import incremental
from tests.conftest import assert_same, duck_for, rows_of


@pytest.fixture
def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_rebuild_drops_partitions_that_have_no_rows_any_more(spark, folder):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, day string")
    sinks.rebuild_partitioned(rows, f"{folder}/t", "day")
    sinks.rebuild_partitioned(rows.where("day = 'a'"), f"{folder}/t", "day")
    assert [tuple(r) for r in sinks.read_partitioned(spark, f"{folder}/t", rows.schema).collect()] == [(1, "a")]


def test_rerun_of_an_emptied_day_leaves_it_empty(spark, folder):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, day string")
    sinks.rebuild_partitioned(rows, f"{folder}/t", "day")
    sinks.replace_partition(rows.where("n > 5"), f"{folder}/t", "day", "b")
    assert [tuple(r) for r in sinks.read_partitioned(spark, f"{folder}/t", rows.schema).collect()] == [(1, "a")]
    landed = spark.createDataFrame([("g", dt.date(2024, 6, 1))], "RAINGAUGE_CODE string, batch_dt date")
    feeds.land_day(landed, f"{folder}/l", "2024-06-01")
    assert feeds.scan_landing(spark, f"{folder}/l", schemas.RAIN_READINGS).count() == 1
    feeds.land_day(landed.limit(0), f"{folder}/l", "2024-06-01")
    assert feeds.scan_landing(spark, f"{folder}/l", schemas.RAIN_READINGS).count() == 0


def test_plain_read_of_a_replaced_table_gives_one_copy(spark, folder):
    rows = spark.createDataFrame([(1,), (2,)], "n int")
    for _ in range(2):
        sinks.replace_table(rows, f"{folder}/t")
    assert rows_of(spark.read.parquet(f"{folder}/t")) == [(1,), (2,)]


def test_write_that_breaks_halfway_leaves_the_old_table(spark, folder):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, day string").repartition(2, "n")
    broken = rows.union(rows).repartition(4, "n", "day").withColumn("n", F.when(F.col("n") == 2, F.raise_error(F.lit("broken"))).otherwise(7))
    writes = {"t": lambda df: sinks.replace_table(df, f"{folder}/t"),
              "p": lambda df: sinks.rebuild_partitioned(df, f"{folder}/p", "day"),
              "d": lambda df: sinks.replace_partition(df, f"{folder}/d", "day", "b")}
    for name, write in writes.items():
        write(rows)
        before = rows_of(spark.read.parquet(f"{folder}/{name}"))
        with pytest.raises(Exception, match="broken"):
            write(broken)
        assert rows_of(spark.read.parquet(f"{folder}/{name}")) == before and before
        write(rows.where("n = 1"))
        assert spark.read.parquet(f"{folder}/{name}").count() == 1


def test_table_can_be_replaced_by_its_own_rows(spark, folder):
    sinks.replace_table(spark.createDataFrame([(1,), (2,)], "n int"), f"{folder}/t")
    for _ in range(3):
        sinks.replace_table(spark.read.parquet(f"{folder}/t").withColumn("n", F.col("n") + 1), f"{folder}/t")
    assert rows_of(spark.read.parquet(f"{folder}/t")) == [(4,), (5,)]


def test_numbers_are_checked_as_text(spark):
    texts = ["1", " 2.5 ", "-3", "1e2", ".5", "1d", "2f", "NaN", "Infinity", "", "x", None]
    rows = spark.createDataFrame([(k, x) for k, x in enumerate(texts)], "k int, x string")
    got = [r[0] for r in rows.orderBy("k").select(parse_number(F.col("x"))).collect()]
    assert got == [1.0, 2.5, -3.0, 100.0, 0.5] + [None] * 7


def test_readings_without_a_clock_time_are_added_once(spark, folder):
    # Made-up reading whose receive time has no clock part, landed on two days.
    reading = ("1", "중구청", "110", "중구", "0.5", "2024-06-01")
    rows = spark.createDataFrame([(*reading, dt.date(2024, 6, d)) for d in (2, 3)], schemas.RAIN_READINGS)
    feeds.land_feed(rows, f"{folder}/landing")
    incremental.gu_rain_incremental_load(spark, f"{folder}/landing", f"{folder}/fact", f"{folder}/c", files_per_trigger=1)
    assert incremental.read_rain_fact(spark, f"{folder}/fact").count() == 1


def test_landing_keeps_microseconds(spark, folder):
    at = dt.datetime(2024, 6, 1, 7, 8, 9, 123456)
    values = {"trip_id": 1, "rent_ts": at, "batch_dt": dt.date(2024, 6, 2)}
    rows = spark.createDataFrame([tuple(values.get(f.name) for f in schemas.TRIPS.fields)], schemas.TRIPS)
    feeds.land_feed(rows, f"{folder}/landing")
    assert feeds.scan_landing(spark, f"{folder}/landing", schemas.TRIPS).first()["rent_ts"] == at


def test_blank_and_foreign_names_find_no_place(spark):
    # Made-up places and listings.
    found = spark.createDataFrame([(1, "tour", " Old  Palace"), (2, "culture", "Old Palace"), (3, "tour", " "),
                                   (4, "tour", None)], "poi_id long, category string, name string")
    lookup = spark.createDataFrame([("tour", "old palace", 127.0, 9), ("tour", "OLD PALACE", 126.0, 2),
                                    ("tour", "", 1.0, 1)], "category string, name string, lon double, id long")
    out = {r.poi_id: (r.lon, r.matched) for r in places.enrich_places(found, lookup, attach=["lon"], prefer="id").collect()}
    assert out == {1: (126.0, True), 2: (None, False), 3: (None, False), 4: (None, False)}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_weather_and_availability(spark, scale, request):
    root = request.getfixturevalue(scale)
    con = duck_for(root)
    assert_same(conditions.run_weather_hourly_features(spark, root), con, conditions.WEATHER_HOURLY_FEATURES_SQL)
    assert_same(conditions.run_station_availability(spark, root), con, conditions.STATION_AVAILABILITY_SQL)


def test_dry_trips_by_day(spark, odd):
    t = RawTables(spark, odd)
    args = (t.trips, t.stations, t.dong_codes, t.rain)
    by_day = rainfall.dry_trips(*args, grain="day").select("trip_id")
    by_hour = rainfall.dry_trips(*args).select("trip_id")
    assert by_day.subtract(by_hour).isEmpty() and by_day.count() < by_hour.count()
