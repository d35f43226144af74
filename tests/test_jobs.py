"""Jobs that write: landing reruns, partition replacement, JDBC appends, trip
merges by batch, mart publishing and the nightly run are safe to repeat."""

import tempfile

from pyspark.sql import functions as F

from pedalflow.plans import jobs, population, rainfall, trips
from pedalflow.sources import schemas
from pedalflow.sources.feeds import scan_landing
from pedalflow.sources.tables import RawTables
from tests.conftest import duck_for, rows_of, sql_rows


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_landing_replaces_only_its_day(spark, odd):
    base = _scratch()
    for day in ("2024-06-10", "2024-06-11", "2024-06-10"):
        out = {r.feed: r.rows_written for r in jobs.raw_feed_landing(spark, odd, day, base).collect()}
    con = duck_for(odd)
    for feed in jobs.LANDED_FEEDS:
        landed = scan_landing(spark, f"{base}/{feed}", schemas.RAW_TABLES[feed])
        for day in ("2024-06-10", "2024-06-11"):
            got = rows_of(landed.where(F.col("batch_dt") == day))
            want = sql_rows(con, f"SELECT * FROM {feed} WHERE batch_dt = DATE '{day}'", landed.columns)
            assert got == want
        assert out[feed] == len(sql_rows(con, f"SELECT 1 AS x FROM {feed} WHERE batch_dt = DATE '2024-06-10'", ["x"]))


def test_daily_loads_rerun_same_table(spark, odd):
    base = _scratch()
    for run in ("2024-06-10", "2024-06-11", "2024-06-10"):
        population.dong_popul_daily_load(spark, odd, run, f"{base}/pop")
        rainfall.gu_rain_daily_load(spark, odd, run, f"{base}/rain")
    pop = spark.read.parquet(f"{base}/pop")
    rain = spark.read.parquet(f"{base}/rain")
    assert {str(r[0]) for r in pop.select("base_dt").distinct().collect()} <= {"20240604", "20240605"}
    assert pop.count() == (population.dong_popul_for_run(*_feeds(spark, odd), "2024-06-10").count()
                           + population.dong_popul_for_run(*_feeds(spark, odd), "2024-06-11").count())
    t = RawTables(spark, odd).rain
    assert rain.count() == (rainfall.gu_rain_for_run(t, "2024-06-10").count()
                            + rainfall.gu_rain_for_run(t, "2024-06-11").count())


def _feeds(spark, root):
    t = RawTables(spark, root)
    return t.bus, t.subway, t.living, t.dong_codes


def test_jdbc_append_twice_doubles(spark, odd):
    url = jobs.embedded_db_url("append_twice")
    for _ in range(2):
        jobs.gu_rain_jdbc_append(spark, odd, "2024-06-10", url, "RAIN2", jobs.EMBEDDED_DRIVER)
    back = spark.read.jdbc(url, "RAIN2", properties=jobs.EMBEDDED_DRIVER)
    batch = rainfall.gu_rain_for_run(RawTables(spark, odd).rain, "2024-06-10")
    assert back.count() == 2 * batch.count()
    assert rows_of(back.select(*rainfall.FACT_COLUMNS).distinct()) == rows_of(batch.distinct())


def test_trip_merge_by_batches_equals_full_load(spark, odd):
    path = f"{_scratch()}/trips"
    raw = RawTables(spark, odd).trips
    days = sorted(r[0] for r in raw.select("batch_dt").distinct().collect())
    chunks = [days[: len(days) // 3], days[len(days) // 3: 2 * len(days) // 3], days[2 * len(days) // 3:]]
    quarantine = f"{_scratch()}/quarantine"
    for chunk in chunks + [chunks[1]]:
        trips.merge_trip_batch(spark, path, raw.where(F.col("batch_dt").isin(chunk)), quarantine)
    assert rows_of(spark.read.parquet(quarantine).select("trip_id", "reason")) == \
        rows_of(trips.split_valid_trips(raw)[1].select("trip_id", "reason"))
    merged = spark.read.parquet(path).select(*trips.TRIP_COLUMNS, "rent_dt")
    full = trips.split_valid_trips(raw)[0]
    assert rows_of(merged) == rows_of(full)


def test_marts_refresh_rerun(spark, odd):
    base = _scratch()
    first = {r.mart: r.rows for r in jobs.usage_marts_refresh(spark, odd, base).collect()}
    second = {r.mart: r.rows for r in jobs.usage_marts_refresh(spark, odd, base).collect()}
    assert first == second and set(first) == set(jobs.MART_NAMES)
    assert spark.read.parquet(f"{base}/station_near").count() == first["station_near"]


def test_nightly_refresh_rerun(spark, odd):
    base = _scratch()
    a = {r.step: r.rows for r in jobs.nightly_refresh(spark, odd, "2024-06-10", base).collect()}
    trips_after = spark.read.parquet(f"{base}/tables/trips").count()
    b = {r.step: r.rows for r in jobs.nightly_refresh(spark, odd, "2024-06-10", base).collect()}
    assert a == b
    assert list(a) == ["raw_feed_landing", "dong_popul_daily_load", "gu_rain_daily_load",
                       "trip_history_load", "usage_marts_refresh"]
    assert spark.read.parquet(f"{base}/tables/trips").count() == trips_after


def test_nightly_refresh_stops_at_first_failure(spark, odd):
    import os
    import pytest
    from pedalflow.sources import storage
    # An input folder missing the rental history, so the trip merge fails
    # after landing and both daily loads have run.
    broken = _scratch()
    for name in os.listdir(odd):
        if name != "bike_trips.parquet":
            os.symlink(os.path.join(odd, name), os.path.join(broken, name))
    base = _scratch()
    with pytest.raises(jobs.StepFailed, match="trip_history_load"):
        jobs.nightly_refresh(spark, broken, "2024-06-10", base)
    assert storage.exists(spark, f"{base}/tables/dong_popul")
    assert storage.exists(spark, f"{base}/tables/gu_rain")
    assert not storage.exists(spark, f"{base}/marts")
