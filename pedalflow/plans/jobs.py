"""Scheduled jobs that tie the queries together: landing raw batches, database
publishing, the mart refresh and the nightly run."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions.timefmt import split_date_time
from pedalflow.operators.ranking import sorted_for_write
from pedalflow.plans import dashboard, places, population, rainfall, trips, usage
from pedalflow.session import work_dir
from pedalflow.sources import schemas
from pedalflow.sources.feeds import land_day, land_feed, scan_landing
from pedalflow.sources.jdbc import scan_jdbc, sink_jdbc_append, sink_jdbc_replace
from pedalflow.sources.sinks import read_partitioned, rebuild_partitioned, replace_table
from pedalflow.sources.tables import RawTables, read_raw

LANDED_FEEDS = ["bus_boardings", "subway_boardings", "living_population", "rain_readings"]

# JDBC driver of the embedded database used when no other URL is given.
EMBEDDED_DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def embedded_db_url(name: str) -> str:
    """URL of an in-memory database inside the Spark JVM (local runs only)."""
    return f"jdbc:derby:memory:{name};create=true"


# ------------------------------------------------------------------ landing

def raw_feed_landing(spark: SparkSession, root: str, batch_day: str, landing_root: str) -> DataFrame:
    """Land one batch day of the four raw feeds as JSON Lines, per feed folder.

    Returns one row per feed with the rows written for that day, counted from
    the landed folder itself.
    """
    counts = []
    for feed in LANDED_FEEDS:
        rows = read_raw(spark, root, feed).where(F.col("batch_dt") == F.lit(batch_day).cast("date"))
        path = f"{landing_root}/{feed}"
        land_day(rows, path, batch_day)
        landed = scan_landing(spark, path, schemas.RAW_TABLES[feed]) \
            .where(F.col("batch_dt") == F.lit(batch_day).cast("date"))
        counts.append((feed, landed.count()))
    return spark.createDataFrame(counts, "feed string, rows_written bigint")


def land_all_batches(spark: SparkSession, root: str, feed: str, landing_root: str) -> str:
    """Land every batch day of one feed (the backfill form of the landing job)."""
    path = f"{landing_root}/{feed}"
    land_feed(read_raw(spark, root, feed), path, compression="gzip")
    return path


DEFAULT_BATCH_DAY = "2024-06-10"


def run_raw_feed_landing(spark: SparkSession, root: str, batch_day: str = DEFAULT_BATCH_DAY) -> DataFrame:
    """Land one batch day of the four feeds under the working folder; one row per feed."""
    return raw_feed_landing(spark, root, batch_day, f"{work_dir(spark)}/landing")


def _landed_by(date_text: Column, date_format: str, lag_days: int) -> Column:
    """Whether a row landed in time for the daily load of its own date; not so if the text is no date."""
    day = F.try_to_date(date_text, date_format)
    return (F.date_format(day, date_format) == date_text) & (F.col("batch_dt") <= F.date_add(day, lag_days))


def landed_facts_backfill(spark: SparkSession, root: str, base: str) -> DataFrame:
    """Land every batch day, rebuild both facts from the landed files and report what late rows added.

    One row per fact and data date: ``rows_on_time`` is what the date's daily
    load alone would have written, ``rows_final`` what the fact holds now.
    """
    landed = {}
    for feed in LANDED_FEEDS:
        land_feed(read_raw(spark, root, feed), f"{base}/landing/{feed}", whole=True)
        landed[feed] = scan_landing(spark, f"{base}/landing/{feed}", schemas.RAW_TABLES[feed])
    bus, subway, living, rain = landed.values()
    codes = RawTables(spark, root).dong_codes
    transit = _landed_by(F.col("CRTR_DT"), "yyyyMMdd", population.POPULATION_LAG_DAYS)
    present = _landed_by(F.col("STDR_DE_ID"), "yyyyMMdd", population.POPULATION_LAG_DAYS)
    read = _landed_by(split_date_time(F.col("RECEIVE_TIME"))[0], "yyyy-MM-dd", rainfall.RAIN_LAG_DAYS)
    facts = {
        "dong_popul_fact": (population.dong_popul(bus, subway, living, codes),
                            population.dong_popul(bus.where(transit), subway.where(transit), living.where(present),
                                                  codes)),
        "gu_rain_fact": (rainfall.gu_rain(rain), rainfall.gu_rain(rain.where(read))),
    }
    counted = []
    for name, (fact, on_time) in facts.items():
        rebuild_partitioned(sorted_for_write(fact, "base_dt", "base_tm"), f"{base}/tables/{name}", "base_dt")
        stored = read_partitioned(spark, f"{base}/tables/{name}", fact.schema)
        counted += [rows.groupBy(F.lit(name).alias("fact"), "base_dt").agg(F.count(F.lit(1)).alias(column))
                    for rows, column in ((on_time, "rows_on_time"), (stored, "rows_final"))]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counted)
    return both.groupBy("fact", "base_dt").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_on_time", "rows_final")))


def run_landed_facts_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Backfill both facts from landed files under the working folder; one row per fact and data date."""
    return landed_facts_backfill(spark, root, f"{work_dir(spark)}/backfill")


# ------------------------------------------------------------------ database

def gu_rain_jdbc_append(spark: SparkSession, root: str, run_date: str, url: str, table: str,
                        properties: dict[str, str] | None = None) -> None:
    """Append one daily rain fact batch to a database table (no de-duplication)."""
    batch = rainfall.gu_rain_for_run(RawTables(spark, root).rain, run_date)
    sink_jdbc_append(batch, url, table, properties)


def run_gu_rain_jdbc_append(spark: SparkSession, root: str,
                            run_date: str = rainfall.DEFAULT_RAIN_RUN_DATE) -> DataFrame:
    """One append into a fresh embedded table, read back."""
    import uuid
    url = embedded_db_url(f"rain_{uuid.uuid4().hex[:8]}")
    gu_rain_jdbc_append(spark, root, run_date, url, "GU_RAIN", EMBEDDED_DRIVER)
    return scan_jdbc(spark, url, "GU_RAIN", properties=EMBEDDED_DRIVER).select(*rainfall.FACT_COLUMNS)


def dong_popul_jdbc_append(spark: SparkSession, root: str, run_date: str, url: str, table: str,
                           properties: dict[str, str] | None = None) -> None:
    """Append one daily population fact batch to a database table (no de-duplication)."""
    t = RawTables(spark, root)
    batch = population.dong_popul_for_run(t.bus, t.subway, t.living, t.dong_codes, run_date)
    sink_jdbc_append(batch, url, table, properties)


def run_dong_popul_jdbc_append(spark: SparkSession, root: str,
                               run_date: str = population.DEFAULT_POPULATION_RUN_DATE) -> DataFrame:
    """One append into a fresh embedded table, read back."""
    import uuid
    url = embedded_db_url(f"popul_{uuid.uuid4().hex[:8]}")
    dong_popul_jdbc_append(spark, root, run_date, url, "DONG_POPUL", EMBEDDED_DRIVER)
    return scan_jdbc(spark, url, "DONG_POPUL", properties=EMBEDDED_DRIVER).select(*population.FACT_COLUMNS)


def marts_db_round_trip(spark: SparkSession, root: str, url: str,
                        properties: dict[str, str] | None = None) -> DataFrame:
    """Publish station_usage and station_near to a database and rebuild the
    transport scatter from the tables read back (station_near by column list)."""
    t = RawTables(spark, root)
    sink_jdbc_replace(usage.station_usage(t.trips), url, "STATION_USAGE", properties)
    sink_jdbc_replace(places.station_near_from(t), url, "STATION_NEAR", properties)
    su = scan_jdbc(spark, url, "STATION_USAGE", properties=properties)
    near = scan_jdbc(spark, url, "STATION_NEAR", ["station_id", "bus_cnt", "sub_cnt"], properties)
    return dashboard.transport_vs_usage(su, near)


def run_marts_db_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Publish the station marts to an in-process database and rebuild the transport scatter from
    them."""
    import uuid
    return marts_db_round_trip(spark, root, embedded_db_url(f"marts_{uuid.uuid4().hex[:8]}"), EMBEDDED_DRIVER)


# ------------------------------------------------------------- mart refresh

MART_THREADS = 4

MART_NAMES = ["station_usage", "month_usage", "time_usage", "month_time_usage", "popul_usage",
              "rain_usage", "station_near"]


def build_marts(tables: RawTables, rain_month: str = usage.DEFAULT_RAIN_MONTH) -> dict[str, Callable[[], DataFrame]]:
    """Lazy builders of the seven marts over one set of raw tables.

    The distinct trips are materialised once (checkpointed) and flagged, so
    the five trip-based marts skip their own de-duplication shuffle.
    """
    t = tables
    once = trips.unique_trips(t.trips, "rent_station_id", "return_station_id", "rent_ts").checkpoint()
    once = trips.mark_unique_trips(once)
    fact = population.dong_popul(t.bus, t.subway, t.living, t.dong_codes)
    return {
        "station_usage": lambda: usage.station_usage(once),
        "month_usage": lambda: usage.month_usage(once),
        "time_usage": lambda: usage.time_usage(once),
        "month_time_usage": lambda: usage.month_time_usage(once),
        "popul_usage": lambda: usage.popul_usage(once, fact),
        "rain_usage": lambda: usage.rain_usage(once, rainfall.gu_rain(rainfall.readings_of(t.rain, rain_month)), rain_month),
        "station_near": lambda: places.station_near_from(t),
    }


def usage_marts_refresh(spark: SparkSession, root: str, marts_root: str) -> DataFrame:
    """Rebuild and publish all seven marts; one row per mart with its row count.

    A mart is computed before its old rows go, so a failing computation leaves
    it as it was.
    """
    work_dir(spark)
    builders = build_marts(RawTables(spark, root))

    def publish(name: str) -> tuple[str, int]:
        version = replace_table(builders[name](), f"{marts_root}/{name}")
        return name, spark.read.parquet(version).count()

    # The marts are independent Spark jobs; submitting them from a few
    # threads lets the scheduler overlap small jobs instead of idling cores.
    with ThreadPoolExecutor(max_workers=MART_THREADS) as pool:
        counts = list(pool.map(publish, MART_NAMES))
    return spark.createDataFrame(counts, "mart string, rows bigint")


def run_usage_marts_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and publish the seven marts under the working folder; one row per mart."""
    return usage_marts_refresh(spark, root, f"{work_dir(spark)}/marts")


def dashboard_refresh(spark: SparkSession, root: str, base: str) -> DataFrame:
    """Store the marts, then write every dashboard dataset from them: ``dataset, rows, usage_sum``.

    ``usage_sum`` is null for datasets without a column ``usage_amt``.
    """
    usage_marts_refresh(spark, root, f"{base}/marts")
    marts = {name: spark.read.parquet(f"{base}/marts/{name}") for name in MART_NAMES}
    datasets = dashboard.dashboard_datasets(marts)

    def publish(name: str) -> tuple[str, int, float | None]:
        stored = spark.read.parquet(replace_table(datasets[name], f"{base}/dashboard/{name}"))
        usage_sum = F.sum("usage_amt") if "usage_amt" in stored.columns else F.lit(None)
        return (name, *stored.agg(F.count(F.lit(1)), usage_sum.cast("double")).first())

    with ThreadPoolExecutor(max_workers=MART_THREADS) as pool:
        report = list(pool.map(publish, datasets))
    return spark.createDataFrame(report, "dataset string, rows bigint, usage_sum double")


def run_dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the marts and all dashboard datasets under the working folder; one row per dataset."""
    return dashboard_refresh(spark, root, work_dir(spark))


# ------------------------------------------------------------- nightly run

class StepFailed(RuntimeError):
    """A nightly step failed; later steps did not run."""


def nightly_refresh(spark: SparkSession, root: str, run_date: str, base: str) -> DataFrame:
    """One night's run: land, load both daily facts, merge trips, refresh marts.

    Each step reports the number of rows it returns; the trip merge reports
    the distinct trips of the batch and the mart refresh the sum of its row
    counts.  Steps run in dependency order and the first failure stops the run.  Every
    step replaces what it wrote before, so rerunning a date repeats no rows.
    """
    report: list[tuple[str, int]] = []

    def step(name: str, action: Callable[[], int]) -> None:
        try:
            report.append((name, int(action())))
        except Exception as exc:
            raise StepFailed(f"step {name} failed after {[s for s, _ in report]}") from exc

    step("raw_feed_landing", lambda: raw_feed_landing(spark, root, run_date, f"{base}/landing").count())
    step("dong_popul_daily_load",
         lambda: population.dong_popul_daily_load(spark, root, run_date, f"{base}/tables/dong_popul").count())
    step("gu_rain_daily_load",
         lambda: rainfall.gu_rain_daily_load(spark, root, run_date, f"{base}/tables/gu_rain").count())

    def merge_trips() -> int:
        batch = RawTables(spark, root).trips.where(F.col("batch_dt") == F.lit(run_date).cast("date"))
        trips.merge_trip_batch(spark, f"{base}/tables/trips", batch, f"{base}/tables/trips_quarantine")
        return batch.select(F.count_distinct("trip_id")).first()[0]

    step("trip_history_load", merge_trips)
    step("usage_marts_refresh",
         lambda: usage_marts_refresh(spark, root, f"{base}/marts").agg(F.sum("rows")).first()[0] or 0)
    return spark.createDataFrame(report, "step string, rows bigint")


DEFAULT_RUN_DATE = "2024-06-10"


def run_nightly_refresh(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """One night's run for ``run_date`` under the working folder; one row per step."""
    return nightly_refresh(spark, root, run_date, work_dir(spark))
