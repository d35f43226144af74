"""The usage marts behind the dashboard: per station, month, hour, month-hour,
population hour and rain date.  One trip is one use, dated by its rental."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions.timefmt import month_key
from pedalflow.plans.population import dong_popul
from pedalflow.plans.rainfall import gu_rain, mean_district_rain, readings_of
from pedalflow.plans.trips import unique_trips
from pedalflow.session import work_dir
from pedalflow.sources.sinks import replace_table
from pedalflow.sources.tables import RawTables

DEFAULT_RAIN_MONTH = "2024-06"


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a mart in place of the last one and return it read back."""
    return spark.read.parquet(replace_table(df, f"{work_dir(spark)}/marts/{name}"))


def station_usage(trips: DataFrame) -> DataFrame:
    """Rentals started and returns ended per station, each trip once.

    Each trip becomes its two ends, then a hash aggregation counts them; the
    partial aggregation before the shuffle absorbs very busy stations.
    """
    t = unique_trips(trips, "rent_station_id", "return_station_id")
    ends = t.select(F.inline(F.array(
        F.struct(F.col("rent_station_id").alias("station_id"), F.lit(1).alias("r"), F.lit(0).alias("b")),
        F.struct(F.col("return_station_id").alias("station_id"), F.lit(0).alias("r"), F.lit(1).alias("b")))))
    return (ends.where(F.col("station_id").isNotNull())
            .groupBy("station_id")
            .agg(F.sum("r").cast("bigint").alias("rent_amt"), F.sum("b").cast("bigint").alias("return_amt")))


def month_usage(trips: DataFrame) -> DataFrame:
    """Trips per calendar month of rental (``yyyy-MM``)."""
    t = unique_trips(trips, "rent_ts")
    return t.groupBy(month_key(F.col("rent_ts")).alias("base_mm")).agg(F.count(F.lit(1)).alias("usage_amt"))


def time_usage(trips: DataFrame) -> DataFrame:
    """Average trips per day for each hour of day.

    The number of rental dates is a scalar subquery, evaluated once and
    inlined into the projection, so there is no join.
    """
    t = unique_trips(trips, "rent_ts")
    # Copies of a trip share its date, so the day count reads the rows as they are.
    days = trips.select(F.count_distinct(F.to_date("rent_ts"))).scalar()
    return (t.groupBy(F.hour("rent_ts").cast("int").alias("base_tm"))
            .agg(F.count(F.lit(1)).alias("_n"))
            .select("base_tm", (F.col("_n") / days).cast("double").alias("usage_amt")))


def month_time_usage(trips: DataFrame) -> DataFrame:
    """Average trips per day for each month of year (``MM``) and hour of day."""
    t = unique_trips(trips, "rent_ts").withColumn("base_mm", F.date_format("rent_ts", "MM"))
    counts = t.groupBy("base_mm", F.hour("rent_ts").cast("int").alias("base_tm")) \
              .agg(F.count(F.lit(1)).alias("_n"))
    # At most twelve rows, one per month of year.
    days = F.broadcast(trips.groupBy(F.date_format("rent_ts", "MM").alias("base_mm"))
                       .agg(F.count_distinct(F.to_date("rent_ts")).alias("_days")))
    return counts.join(days, "base_mm").select(
        "base_mm", "base_tm", (F.col("_n") / F.col("_days")).cast("double").alias("usage_amt"))


def popul_usage(trips: DataFrame, fact: DataFrame) -> DataFrame:
    """Per hour: average daily trips beside the average city-wide populations."""
    city = fact.groupBy("base_dt", "base_tm").agg(
        F.sum("life_popul").alias("life"), F.sum("bus_popul").alias("bus"),
        F.sum("subway_popul").alias("sub"))
    hourly = city.groupBy(F.col("base_tm").try_cast("int").alias("base_tm")).agg(
        F.avg("life").alias("life_popul"), F.avg("bus").alias("bus_popul"), F.avg("sub").alias("sub_popul"))
    return time_usage(trips).join(hourly, "base_tm", "inner").select(
        "base_tm", "usage_amt", "life_popul", "bus_popul", "sub_popul")


def _month_bounds(month: str) -> tuple[date, date]:
    year, mon = (int(x) for x in month.split("-"))
    start = date(year, mon, 1)
    end = date(year + (mon == 12), mon % 12 + 1, 1)
    return start, end


def rain_usage(trips: DataFrame, fact: DataFrame, month: str = DEFAULT_RAIN_MONTH) -> DataFrame:
    """Per date of one month: trips beside the mean district daily rainfall."""
    start, end = _month_bounds(month)
    t = trips.where((F.col("rent_ts") >= F.lit(start).cast("timestamp_ntz"))
                    & (F.col("rent_ts") < F.lit(end).cast("timestamp_ntz")))
    usage = unique_trips(t, "rent_ts").groupBy(F.to_date("rent_ts").alias("base_dt")) \
                                      .agg(F.count(F.lit(1)).alias("usage_amt"))
    rain = mean_district_rain(fact.where(F.col("base_dt").startswith(f"{month}-")), hourly=False)
    return usage.join(rain, "base_dt", "inner").select("base_dt", "usage_amt", "rain_amt")


# ------------------------------------------------------------- entry points

def run_station_usage(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the station usage mart; returns the published table."""
    return _publish(spark, station_usage(RawTables(spark, root).trips), "station_usage")


def run_month_usage(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the monthly usage mart; returns the published table."""
    return _publish(spark, month_usage(RawTables(spark, root).trips), "month_usage")


def run_time_usage(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the hourly usage mart; returns the published table."""
    return _publish(spark, time_usage(RawTables(spark, root).trips), "time_usage")


def run_month_time_usage(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the month-of-year by hour usage mart; returns the published table."""
    return _publish(spark, month_time_usage(RawTables(spark, root).trips), "month_time_usage")


def popul_usage_from(tables: RawTables) -> DataFrame:
    t = tables
    return popul_usage(t.trips, dong_popul(t.bus, t.subway, t.living, t.dong_codes))


def run_popul_usage(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the population-hour usage mart; returns the published table."""
    return _publish(spark, popul_usage_from(RawTables(spark, root)), "popul_usage")


def run_rain_usage(spark: SparkSession, root: str, month: str = DEFAULT_RAIN_MONTH) -> DataFrame:
    """Build and publish the rain usage mart for one month; returns the published table."""
    t = RawTables(spark, root)
    return _publish(spark, rain_usage(t.trips, gu_rain(readings_of(t.rain, month)), month), "rain_usage")


STATION_USAGE_SQL = """
WITH t AS (SELECT DISTINCT trip_id, rent_station_id, return_station_id FROM bike_trips),
e AS (SELECT rent_station_id AS station_id, 1 AS r, 0 AS b FROM t
      UNION ALL SELECT return_station_id, 0, 1 FROM t)
SELECT station_id, CAST(sum(r) AS BIGINT) AS rent_amt, CAST(sum(b) AS BIGINT) AS return_amt
FROM e WHERE station_id IS NOT NULL GROUP BY station_id
"""

MONTH_USAGE_SQL = """
SELECT strftime(rent_ts, '%Y-%m') AS base_mm, count(DISTINCT trip_id) AS usage_amt
FROM bike_trips GROUP BY 1
"""

TIME_USAGE_SQL = """
SELECT CAST(hour(rent_ts) AS INTEGER) AS base_tm,
       count(DISTINCT trip_id) / (SELECT count(DISTINCT CAST(rent_ts AS DATE)) FROM bike_trips) AS usage_amt
FROM bike_trips GROUP BY 1
"""

MONTH_TIME_USAGE_SQL = """
WITH d AS (SELECT strftime(rent_ts, '%m') AS base_mm, count(DISTINCT CAST(rent_ts AS DATE)) AS days
           FROM bike_trips GROUP BY 1)
SELECT strftime(rent_ts, '%m') AS base_mm, CAST(hour(rent_ts) AS INTEGER) AS base_tm,
       count(DISTINCT trip_id) / any_value(d.days) AS usage_amt
FROM bike_trips JOIN d ON strftime(rent_ts, '%m') = d.base_mm GROUP BY 1, 2
"""


def _popul_usage_sql() -> str:
    from pedalflow.plans.population import DONG_POPUL_FACT_SQL
    return f"""
WITH fact AS ({DONG_POPUL_FACT_SQL}),
city AS (SELECT base_dt, base_tm, sum(life_popul) AS life, sum(bus_popul) AS bus, sum(subway_popul) AS sub
         FROM fact GROUP BY 1, 2),
h AS (SELECT TRY_CAST(base_tm AS INTEGER) AS base_tm, avg(life) AS life_popul, avg(bus) AS bus_popul,
             avg(sub) AS sub_popul FROM city GROUP BY 1),
u AS ({TIME_USAGE_SQL})
SELECT u.base_tm, u.usage_amt, h.life_popul, h.bus_popul, h.sub_popul FROM u JOIN h USING (base_tm)
"""


POPUL_USAGE_SQL = _popul_usage_sql()


def _rain_usage_sql(month: str = DEFAULT_RAIN_MONTH) -> str:
    from pedalflow.plans.rainfall import GU_RAIN_FACT_SQL
    return f"""
WITH u AS (SELECT CAST(rent_ts AS DATE) AS base_dt, count(DISTINCT trip_id) AS usage_amt FROM bike_trips
           WHERE strftime(rent_ts, '%Y-%m') = '{month}' GROUP BY 1),
g AS (SELECT base_dt, gu_cd, sum(rain_amt) AS s FROM ({GU_RAIN_FACT_SQL})
      WHERE starts_with(base_dt, '{month}-') GROUP BY 1, 2),
r AS (SELECT TRY_CAST(base_dt AS DATE) AS base_dt, avg(s) AS rain_amt FROM g WHERE s IS NOT NULL GROUP BY 1)
SELECT u.base_dt, u.usage_amt, r.rain_amt FROM u JOIN r USING (base_dt)
"""


RAIN_USAGE_SQL = _rain_usage_sql()
