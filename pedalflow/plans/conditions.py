"""What stations meet hour by hour and day by day: weather by district, bikes and free docks by station, and the
rentals lost while a station was empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.functions.timefmt import iso_weekday
from pedalflow.operators.dedup import unique_by
from pedalflow.plans.demand import (STATION_HOURLY_DEMAND_SQL, STATION_REBALANCE_NEED_SQL, station_hourly_demand,
                                    station_rebalance_need)
from pedalflow.plans.rainfall import GU_RAIN_FACT_SQL, gu_rain, hour_of_clock
from pedalflow.plans.trips import distinct_holidays
from pedalflow.sources.tables import RawTables

CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]$"
DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def weather_hourly_features(weather: DataFrame, rain_fact: DataFrame) -> DataFrame:
    """Mean temperature and wind and summed rain per district, date and hour.

    Readings landed twice count once; null and NaN measures are ignored, and an
    hour without any value of a measure has a null there.  Rain whose date and
    time don't form a valid one is ignored.
    """
    hour = ["gu_cd", "base_dt", "base_tm"]
    value = lambda c: F.avg(F.when(~F.isnan(c), F.col(c))).alias(c)
    measured = (unique_by(weather, "site_code", "obs_ts")
                .groupBy(F.col("gu_code").alias("gu_cd"), F.to_date("obs_ts").alias("base_dt"),
                         F.hour("obs_ts").cast("int").alias("base_tm"))
                .agg(value("temp_c"), value("wind_ms")))
    day = F.when(F.col("base_dt").rlike(DAY), F.try_to_date(F.col("base_dt"), "yyyy-MM-dd"))
    fallen = (rain_fact.where(day.isNotNull() & F.col("base_tm").rlike(CLOCK))
              .groupBy("gu_cd", day.alias("base_dt"), hour_of_clock(F.col("base_tm")).alias("base_tm"))
              .agg(F.sum("rain_amt").alias("rain_mm")))
    # Each side has one row at most for an hour, so taking the largest puts them side by side.
    return (measured.unionByName(fallen, allowMissingColumns=True).groupBy(*hour)
            .agg(*(F.max(c).alias(c) for c in ("temp_c", "wind_ms", "rain_mm"))))


def run_weather_hourly_features(spark: SparkSession, root: str) -> DataFrame:
    """Hourly temperature, wind and rain per district."""
    t = RawTables(spark, root)
    return weather_hourly_features(t.weather, gu_rain(t.rain))


def station_availability(status: DataFrame, trips: DataFrame) -> DataFrame:
    """Bikes and free docks per station and day, beside the rebalancing need that the day's trips imply.

    Polls recorded twice count once and polls without both counts not at all.
    Days without a rebalancing need have 0 there.
    """
    polls = unique_by(status, "station_id", "ts").where(
        F.col("bikes_available").isNotNull() & F.col("docks_available").isNotNull())
    days = polls.groupBy("station_id", F.to_date("ts").alias("base_dt")).agg(
        F.count(F.lit(1)).alias("polls"), F.avg("docks_available").alias("avg_docks"),
        F.min("docks_available").alias("min_docks"), F.min("bikes_available").alias("min_bikes"),
        F.count_if(F.col("bikes_available") <= 0).alias("empty_polls"),
        F.count_if(F.col("docks_available") <= 0).alias("full_polls"))
    need = station_rebalance_need(trips).select("station_id", "base_dt", "need_at_open", "peak_surplus")
    return days.join(need, ["station_id", "base_dt"], "left").fillna(0, ["need_at_open", "peak_surplus"])


def run_station_availability(spark: SparkSession, root: str) -> DataFrame:
    """Bikes and free docks per station and day beside the day's rebalancing need."""
    t = RawTables(spark, root)
    return station_availability(t.status, t.trips)


def unmet_demand(status: DataFrame, trips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Rentals lost in each hour in which some poll found a station empty.

    ``usual`` is the mean of the station's rentals over its stocked hours at the
    same hour of day, workdays apart from weekends and public holidays; it is
    null, like ``lost``, where no such hour exists.  Polls without a number of
    bikes are ignored.
    """
    hour = ["station_id", "base_dt", "base_tm"]
    polled = (status.where(F.col("bikes_available").isNotNull())
              .groupBy("station_id", F.to_date("ts").alias("base_dt"), F.hour("ts").cast("int").alias("base_tm"))
              .agg(F.min("bikes_available").alias("least")))
    free = distinct_holidays(holidays).agg(F.collect_set("holiday_dt")).scalar()
    rentals = station_hourly_demand(trips).select(*hour, "rentals")
    hours = (polled.join(rentals, hour, "left").fillna(0, ["rentals"])
             .withColumn("offday", (iso_weekday(F.col("base_dt")) >= 6) | F.array_contains(free, F.col("base_dt"))))
    # One row a day in each of these windows, however busy the station is.
    alike = Window.partitionBy("station_id", "base_tm", "offday")
    usual = F.avg(F.when(F.col("least") > 0, F.col("rentals"))).over(alike)
    lost = F.when(F.col("usual").isNotNull(), F.greatest(F.col("usual") - F.col("rentals"), F.lit(0.0)))
    return hours.withColumn("usual", usual).where("least <= 0").select(*hour, "rentals", "usual", lost.alias("lost"))


def run_unmet_demand(spark: SparkSession, root: str) -> DataFrame:
    """Rentals lost in the hours in which stations had no bikes."""
    t = RawTables(spark, root)
    return unmet_demand(t.status, t.trips, t.holidays)


WEATHER_HOURLY_FEATURES_SQL = f"""
WITH w AS (SELECT gu_code AS gu_cd, CAST(obs_ts AS DATE) AS base_dt, CAST(hour(obs_ts) AS INT) AS base_tm,
             avg(temp_c) FILTER (WHERE NOT isnan(temp_c)) AS temp_c, avg(wind_ms) FILTER (WHERE NOT isnan(wind_ms)) AS wind_ms
           FROM (SELECT DISTINCT site_code, obs_ts, gu_code, temp_c, wind_ms FROM weather_readings) GROUP BY 1, 2, 3),
r AS (SELECT gu_cd, CAST(base_dt AS DATE) AS base_dt, CAST(split_part(base_tm, ':', 1) AS INT) AS base_tm,
        sum(rain_amt) AS rain_mm
      FROM ({GU_RAIN_FACT_SQL}) WHERE try_strptime(base_dt || ' ' || base_tm, '%Y-%m-%d %H:%M') IS NOT NULL
      GROUP BY 1, 2, 3)
SELECT gu_cd, base_dt, base_tm, temp_c, wind_ms, rain_mm FROM w FULL JOIN r USING (gu_cd, base_dt, base_tm)
"""

STATION_AVAILABILITY_SQL = f"""
WITH p AS (SELECT DISTINCT station_id, ts, bikes_available, docks_available FROM station_status
           WHERE bikes_available IS NOT NULL AND docks_available IS NOT NULL),
d AS (SELECT station_id, CAST(ts AS DATE) AS base_dt, count(*) AS polls, avg(docks_available) AS avg_docks,
        min(docks_available) AS min_docks, min(bikes_available) AS min_bikes,
        count(*) FILTER (WHERE bikes_available <= 0) AS empty_polls,
        count(*) FILTER (WHERE docks_available <= 0) AS full_polls FROM p GROUP BY 1, 2),
n AS ({STATION_REBALANCE_NEED_SQL})
SELECT d.*, coalesce(need_at_open, 0) AS need_at_open, coalesce(peak_surplus, 0) AS peak_surplus
FROM d LEFT JOIN n USING (station_id, base_dt)
"""

UNMET_DEMAND_SQL = f"""
WITH h AS (SELECT station_id, CAST(ts AS DATE) AS base_dt, CAST(hour(ts) AS INT) AS base_tm,
             min(bikes_available) AS least
           FROM station_status WHERE bikes_available IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT station_id, base_dt, base_tm, least, coalesce(rentals, 0) AS rentals,
        isodow(base_dt) >= 6 OR base_dt IN (SELECT holiday_dt FROM public_holidays) AS offday
      FROM h LEFT JOIN ({STATION_HOURLY_DEMAND_SQL}) d USING (station_id, base_dt, base_tm)),
u AS (SELECT station_id, base_tm, offday, avg(rentals) AS usual FROM r WHERE least > 0 GROUP BY 1, 2, 3)
SELECT station_id, base_dt, base_tm, rentals, usual,
       CASE WHEN usual IS NOT NULL THEN greatest(usual - rentals, 0) END AS lost
FROM r LEFT JOIN u USING (station_id, base_tm, offday) WHERE least <= 0
"""
