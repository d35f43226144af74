"""District rainfall from 10-minute gauge readings: the fact, its daily load,
daily summaries, gauge coverage and the rain-based trip filter."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions.text import parse_number
from pedalflow.functions.timefmt import split_date_time
from pedalflow.operators.dedup import repeated_count
from pedalflow.operators.ranking import sorted_for_write
from pedalflow.plans.trips import unique_trips
from pedalflow.session import work_dir
from pedalflow.sources.sinks import read_partitioned, rebuild_partitioned, replace_partition
from pedalflow.sources.tables import RawTables

# Gauges at district offices have names ending in this suffix ("district office").
DISTRICT_OFFICE_SUFFIX = "구청"
# Readings publish one day late.
RAIN_LAG_DAYS = 1
# Ten-minute readings per day.
SLOTS_PER_DAY = 144

FACT_COLUMNS = ["rain_amt", "gu_cd", "base_dt", "base_tm", "gu_name"]


def district_gauges(readings: DataFrame, suffix: str = DISTRICT_OFFICE_SUFFIX) -> DataFrame:
    """Readings of gauges whose name ends exactly in ``suffix``; null names drop."""
    return readings.where(F.col("RAINGAUGE_NAME").endswith(suffix))


def readings_of(readings: DataFrame, period: str) -> DataFrame:
    """Readings received in a month or on a day, given as the beginning of their time text; reaches the scan."""
    return readings.where(F.col("RECEIVE_TIME").startswith(period))


def rain_fact_columns() -> list[Column]:
    """The fact's columns from a reading's: amount, district, date and time text."""
    day, clock = split_date_time(F.col("RECEIVE_TIME"))
    return [parse_number(F.col("RAINFALL10")).alias("rain_amt"), F.col("GU_CODE").alias("gu_cd"),
            day.alias("base_dt"), clock.alias("base_tm"), F.col("GU_NAME").alias("gu_name")]


def gu_rain(readings: DataFrame) -> DataFrame:
    """The district rainfall fact at 10-minute grain.

    District-office gauges only; rows identical except for the landing date
    count once.
    """
    return district_gauges(readings).drop("batch_dt").distinct().select(*rain_fact_columns())


def run_gu_rain_fact(spark: SparkSession, root: str) -> DataFrame:
    """Build the fact over all readings and write it partitioned by base_dt."""
    fact = gu_rain(RawTables(spark, root).rain)
    path = f"{work_dir(spark)}/tables/gu_rain_all"
    rebuild_partitioned(sorted_for_write(fact, "base_dt", "base_tm", "gu_cd"), path, "base_dt")
    return read_partitioned(spark, path, fact.schema).select(*FACT_COLUMNS)


def rain_data_date(run_date: str | date) -> str:
    """The reading date (yyyy-MM-dd) a daily run on ``run_date`` loads."""
    d = run_date if isinstance(run_date, date) else datetime.strptime(run_date, "%Y-%m-%d").date()
    return (d - timedelta(days=RAIN_LAG_DAYS)).isoformat()


def gu_rain_for_run(readings: DataFrame, run_date: str) -> DataFrame:
    """Yesterday's district readings as a run on ``run_date`` sees them."""
    day = rain_data_date(run_date)
    seen = readings.where((F.col("batch_dt") <= F.lit(run_date).cast("date"))
                          & F.col("RECEIVE_TIME").startswith(day))
    return gu_rain(seen)


def gu_rain_daily_load(spark: SparkSession, root: str, run_date: str, fact_path: str) -> DataFrame:
    """Daily job: replace the reading date's partition of the fact; return its rows."""
    work_dir(spark)
    rows = gu_rain_for_run(RawTables(spark, root).rain, run_date).checkpoint()
    replace_partition(rows.sortWithinPartitions("base_tm", "gu_cd"), fact_path, "base_dt", rain_data_date(run_date))
    return rows


DEFAULT_RAIN_RUN_DATE = "2024-06-10"


def run_gu_rain_daily_load(spark: SparkSession, root: str,
                           run_date: str = DEFAULT_RAIN_RUN_DATE) -> DataFrame:
    """Daily rain load for ``run_date``: replaces yesterday's partition of the fact under the
    working folder and returns the rows written."""
    return gu_rain_daily_load(spark, root, run_date, f"{work_dir(spark)}/tables/gu_rain")


# --------------------------------------------------------------- summaries

def hour_of_clock(clock: Column) -> Column:
    """Integer hour of an ``HH:mm`` time text."""
    return F.get(F.split(clock, ":"), 0).try_cast("int")


def gu_daily_rain(fact: DataFrame) -> DataFrame:
    """Daily rainfall per district with the count of wet 10-minute slots."""
    return fact.groupBy("gu_cd", "base_dt").agg(
        F.min("gu_name").alias("gu_name"),
        F.count(F.lit(1)).alias("readings"),
        F.sum("rain_amt").alias("rain_mm"),
        F.count_if(F.coalesce(F.col("rain_amt") > 0, F.lit(False))).alias("wet_slots"))


def run_gu_daily_rain(spark: SparkSession, root: str) -> DataFrame:
    """Daily rainfall per district from district-office gauges."""
    return gu_daily_rain(gu_rain(RawTables(spark, root).rain))


def rain_gauge_coverage(readings: DataFrame) -> DataFrame:
    """Per gauge and date: slots received out of 144, missing, bad and late rows,
    and repeated landings.  All gauges, not only district offices."""
    once = repeated_count(readings)
    day, _ = split_date_time(F.col("RECEIVE_TIME"))
    once = once.withColumn("base_dt", day)
    late = F.col("batch_dt") > F.date_add(F.try_to_date(F.col("base_dt"), "yyyy-MM-dd"), RAIN_LAG_DAYS)
    slots = F.count_distinct("RECEIVE_TIME")
    return once.groupBy(F.col("RAINGAUGE_CODE").alias("gauge_cd"), "base_dt").agg(
        slots.alias("slots"),
        (F.lit(SLOTS_PER_DAY) - slots).cast("bigint").alias("missing"),
        F.count_if(parse_number(F.col("RAINFALL10")).isNull()).alias("bad_amounts"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeated_rows"))


def run_rain_gauge_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Readings received per gauge and date against the 144 expected."""
    return rain_gauge_coverage(RawTables(spark, root).rain)


def mean_district_rain(fact: DataFrame, hourly: bool) -> DataFrame:
    """Per date (and hour): the mean over districts of each district's summed rain.

    Districts whose readings are all null drop out of the mean; a slot where
    every district is null has no row.
    """
    keys = ["base_dt", "base_tm"] if hourly else ["base_dt"]
    rows = fact.withColumn("base_dt", F.try_to_date(F.col("base_dt"), "yyyy-MM-dd"))
    if hourly:
        rows = rows.withColumn("base_tm", hour_of_clock(F.col("base_tm")))
    per_gu = rows.groupBy("gu_cd", *keys).agg(F.sum("rain_amt").alias("gu_rain"))
    return (per_gu.where(F.col("gu_rain").isNotNull())
            .groupBy(*keys).agg(F.avg("gu_rain").alias("rain_amt")))


def hourly_rain_usage(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Per date and hour: distinct trips rented beside mean district rainfall."""
    t = unique_trips(trips, "rent_ts")
    usage = t.groupBy(F.to_date("rent_ts").alias("base_dt"), F.hour("rent_ts").cast("int").alias("base_tm")) \
             .agg(F.count(F.lit(1)).alias("usage_amt"))
    rain = mean_district_rain(gu_rain(readings), hourly=True)
    return usage.join(rain, ["base_dt", "base_tm"], "inner") \
                .select("base_dt", "base_tm", "usage_amt", "rain_amt")


def run_hourly_rain_usage(spark: SparkSession, root: str) -> DataFrame:
    """Trips beside mean district rainfall per date and hour."""
    t = RawTables(spark, root)
    return hourly_rain_usage(t.trips, t.rain)


# --------------------------------------------------------- rain outlier filter

def station_districts(stations: DataFrame, codes: DataFrame) -> DataFrame:
    """Station id to district code through its neighbourhood (dimension-sized)."""
    st = stations.select("station_id", "dong_cd").dropDuplicates(["station_id"])
    dim = codes.select(F.col("H_DNG_CD").alias("dong_cd"), F.col("RESD_CD").alias("gu_cd")).distinct()
    return st.join(dim, "dong_cd", "left").select("station_id", "dong_cd", "gu_cd")


def dry_trips(trips: DataFrame, stations: DataFrame, codes: DataFrame, readings: DataFrame,
              grain: str = "hour") -> DataFrame:
    """Trips without those rented in a wet slot of the renting station's district.

    A slot is a district and date (and hour, for grain ``hour``) with some
    positive reading.  Trips whose district is unknown or has no reading stay.
    """
    if grain not in ("hour", "day"):
        raise ValueError("grain must be 'hour' or 'day'")
    t = unique_trips(trips, "rent_station_id", "rent_ts")
    gu = station_districts(stations, codes).select(F.col("station_id").alias("rent_station_id"), "gu_cd")
    t = t.join(gu, "rent_station_id", "left").withColumn("_dt", F.date_format("rent_ts", "yyyy-MM-dd"))
    wet = gu_rain(readings).where(F.col("rain_amt") > 0).withColumn("_dt", F.col("base_dt"))
    keys = ["gu_cd", "_dt"]
    if grain == "hour":
        t = t.withColumn("_hr", F.hour("rent_ts"))
        wet = wet.withColumn("_hr", hour_of_clock(F.col("base_tm")))
        keys.append("_hr")
    slots = wet.select(*keys).distinct()
    return t.join(slots, keys, "left_anti").select("trip_id", "rent_station_id", "rent_ts", "gu_cd")


def run_dry_trips(spark: SparkSession, root: str, grain: str = "hour") -> DataFrame:
    """Trips outside wet slots of their station's district (``grain`` hour or day)."""
    t = RawTables(spark, root)
    return dry_trips(t.trips, t.stations, t.dong_codes, t.rain, grain)


def _gu_rain_sql(extra_filter: str = "") -> str:
    """DuckDB SQL of the rain fact, optionally over a subset of readings."""
    return f"""
SELECT TRY_CAST(RAINFALL10 AS DOUBLE) AS rain_amt, GU_CODE AS gu_cd,
       split_part(RECEIVE_TIME, ' ', 1) AS base_dt,
       CASE WHEN strpos(RECEIVE_TIME, ' ') > 0 THEN split_part(RECEIVE_TIME, ' ', 2) END AS base_tm,
       GU_NAME AS gu_name
FROM (SELECT DISTINCT * EXCLUDE (batch_dt) FROM rain_readings
      WHERE ends_with(RAINGAUGE_NAME, '구청') {extra_filter})
"""


GU_RAIN_FACT_SQL = _gu_rain_sql()

GU_RAIN_DAILY_LOAD_SQL = _gu_rain_sql(
    f"AND batch_dt <= DATE '{DEFAULT_RAIN_RUN_DATE}' "
    f"AND starts_with(RECEIVE_TIME, '{rain_data_date(DEFAULT_RAIN_RUN_DATE)}')")

GU_DAILY_RAIN_SQL = f"""
SELECT gu_cd, base_dt, min(gu_name) AS gu_name, count(*) AS readings, sum(rain_amt) AS rain_mm,
       count(*) FILTER (WHERE rain_amt > 0) AS wet_slots
FROM ({GU_RAIN_FACT_SQL}) GROUP BY gu_cd, base_dt
"""

RAIN_GAUGE_COVERAGE_SQL = """
WITH once AS (SELECT * EXCLUDE (batch_dt), min(batch_dt) AS batch_dt, count(*) AS copies
              FROM rain_readings GROUP BY ALL)
SELECT RAINGAUGE_CODE AS gauge_cd, split_part(RECEIVE_TIME, ' ', 1) AS base_dt,
       count(DISTINCT RECEIVE_TIME) AS slots, 144 - count(DISTINCT RECEIVE_TIME) AS missing,
       count(*) FILTER (WHERE TRY_CAST(RAINFALL10 AS DOUBLE) IS NULL) AS bad_amounts,
       count(*) FILTER (WHERE batch_dt > TRY_CAST(split_part(RECEIVE_TIME, ' ', 1) AS DATE) + 1) AS late_rows,
       CAST(sum(copies - 1) AS BIGINT) AS repeated_rows
FROM once GROUP BY 1, 2
"""

HOURLY_RAIN_USAGE_SQL = f"""
WITH t AS (SELECT DISTINCT trip_id, rent_ts FROM bike_trips),
u AS (SELECT CAST(rent_ts AS DATE) AS base_dt, CAST(hour(rent_ts) AS INTEGER) AS base_tm, count(*) AS usage_amt
      FROM t GROUP BY 1, 2),
g AS (SELECT gu_cd, TRY_CAST(base_dt AS DATE) AS base_dt, TRY_CAST(split_part(base_tm, ':', 1) AS INTEGER) AS base_tm,
             sum(rain_amt) AS s FROM ({GU_RAIN_FACT_SQL}) GROUP BY 1, 2, 3),
r AS (SELECT base_dt, base_tm, avg(s) AS rain_amt FROM g WHERE s IS NOT NULL GROUP BY 1, 2)
SELECT u.base_dt, u.base_tm, u.usage_amt, r.rain_amt FROM u JOIN r USING (base_dt, base_tm)
"""

DRY_TRIPS_SQL = f"""
WITH t AS (SELECT DISTINCT trip_id, rent_station_id, rent_ts FROM bike_trips),
st AS (SELECT DISTINCT station_id, dong_cd FROM bike_stations),
dim AS (SELECT DISTINCT H_DNG_CD, RESD_CD FROM dong_codes),
tg AS (SELECT t.*, dim.RESD_CD AS gu_cd FROM t LEFT JOIN st ON t.rent_station_id = st.station_id
       LEFT JOIN dim ON st.dong_cd = dim.H_DNG_CD),
wet AS (SELECT DISTINCT gu_cd, base_dt, TRY_CAST(split_part(base_tm, ':', 1) AS INTEGER) AS hr
        FROM ({GU_RAIN_FACT_SQL}) WHERE rain_amt > 0)
SELECT trip_id, rent_station_id, rent_ts, gu_cd FROM tg
WHERE NOT EXISTS (SELECT 1 FROM wet WHERE wet.gu_cd = tg.gu_cd AND wet.base_dt = strftime(tg.rent_ts, '%Y-%m-%d')
                  AND wet.hr = hour(tg.rent_ts))
"""
