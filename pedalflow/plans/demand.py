"""Demand analytics over the rental history: hourly station demand, rebalancing
need, bike relocations, origin-destination flows, rolling and ranked usage,
calendar profiles and ticket-type mixes.

Hot stations are expected (one may hold a large share of all rentals), so
counts are hash aggregations with partial aggregation before the shuffle, and
ordered computations are split into small groups (station-day-hour, bike-day)
whose partial results are combined afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.functions.geo import distance_km
from pedalflow.functions.text import clean_label
from pedalflow.functions.timefmt import compact_date, iso_weekday, month_key
from pedalflow.operators.ranking import top_k
from pedalflow.plans.population import dong_popul
from pedalflow.plans.rainfall import station_districts
from pedalflow.plans.trips import distinct_holidays, rental_span, unique_trips
from pedalflow.sources.tables import RawTables


def _ends(t: DataFrame) -> DataFrame:
    """Each trip as its rental (-1) and return (+1) events: station, time, delta."""
    return t.select("trip_id", F.inline(F.array(
        F.struct(F.col("rent_station_id").alias("station_id"), F.col("rent_ts").alias("ts"),
                 F.lit(-1).alias("delta")),
        F.struct(F.col("return_station_id").alias("station_id"), F.col("return_ts").alias("ts"),
                 F.lit(1).alias("delta"))))) \
        .where(F.col("station_id").isNotNull() & F.col("ts").isNotNull())


# ------------------------------------------------------------ hourly demand

def station_hourly_demand(trips: DataFrame) -> DataFrame:
    """Rentals, returns and net flow per station, date and hour."""
    t = unique_trips(trips, "rent_station_id", "rent_ts", "return_station_id", "return_ts")
    e = _ends(t)
    return (e.groupBy("station_id", F.to_date("ts").alias("base_dt"), F.hour("ts").cast("int").alias("base_tm"))
            .agg(F.count_if(F.col("delta") < 0).alias("rentals"), F.count_if(F.col("delta") > 0).alias("returns"))
            .withColumn("net", F.col("returns") - F.col("rentals")))


def run_station_hourly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Rentals, returns and net flow per station, date and hour."""
    return station_hourly_demand(RawTables(spark, root).trips)


# ------------------------------------------------------------- rebalancing

def station_rebalance_need(trips: DataFrame) -> DataFrame:
    """Per station and day: bikes needed at opening and the peak surplus.

    The running balance (returns minus rentals, returns first at equal times)
    is computed within each station-day-hour, then the hours' partial sums
    are chained in hour order: no window ever holds more than one hour of one
    station, so a very busy station does not land in a single task.
    """
    t = unique_trips(trips, "rent_station_id", "rent_ts", "return_station_id", "return_ts")
    e = (_ends(t).withColumn("base_dt", F.to_date("ts")).withColumn("_hr", F.hour("ts")))
    w = (Window.partitionBy("station_id", "base_dt", "_hr")
         .orderBy(F.col("ts"), F.col("delta").desc(), F.col("trip_id"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    e = e.withColumn("_run", F.sum("delta").over(w))
    hours = e.groupBy("station_id", "base_dt", "_hr").agg(
        F.sum("delta").alias("_sum"), F.min("_run").alias("_lo"), F.max("_run").alias("_hi"),
        F.count_if(F.col("delta") < 0).alias("_rent"), F.count_if(F.col("delta") > 0).alias("_ret"))
    before = Window.partitionBy("station_id", "base_dt").orderBy("_hr") \
                   .rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("_off", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    day = hours.groupBy("station_id", "base_dt").agg(
        F.sum("_rent").alias("rentals"), F.sum("_ret").alias("returns"), F.sum("_sum").alias("net"),
        F.min(F.col("_off") + F.col("_lo")).alias("_min"), F.max(F.col("_off") + F.col("_hi")).alias("_max"))
    return day.select(
        "station_id", "base_dt", F.col("rentals").cast("bigint"), F.col("returns").cast("bigint"),
        F.col("net").cast("bigint"),
        F.greatest(F.lit(0), -F.col("_min")).cast("bigint").alias("need_at_open"),
        F.greatest(F.lit(0), F.col("_max")).cast("bigint").alias("peak_surplus"))


def run_station_rebalance_need(spark: SparkSession, root: str) -> DataFrame:
    """Bikes needed at opening and peak surplus per station and day."""
    return station_rebalance_need(RawTables(spark, root).trips)


# ------------------------------------------------------------- relocations

def bike_relocations(trips: DataFrame) -> DataFrame:
    """Rentals starting at a station other than where the bike was last returned.

    Trips of one day are compared by a window over the bike and day.  The first
    trip of a day is compared with the last one of the bike's previous active
    day from a summary with one row per bike and day, so that no window holds
    a bike's whole history and no trip is joined to anything.
    """
    t = unique_trips(trips, "bike_no", "rent_ts", "rent_station_id", "return_ts", "return_station_id") \
        .where(F.col("rent_station_id").isNotNull())
    t = t.select("bike_no", F.to_date("rent_ts").alias("_d"), F.struct("rent_ts", "trip_id").alias("_order"),
                 F.struct("trip_id", F.col("rent_station_id").alias("st"), F.col("rent_ts").alias("ts")).alias("_start"),
                 F.struct(F.col("return_station_id").alias("st"), F.col("return_ts").alias("ts")).alias("_end"))
    within = t.select("bike_no", "_start", F.lag("_end").over(
        Window.partitionBy("bike_no", "_d").orderBy("_order")).alias("_p"))
    days = t.groupBy("bike_no", "_d").agg(F.min_by("_start", "_order").alias("_start"),
                                          F.max_by("_end", "_order").alias("_end"))
    between = days.select("bike_no", "_start", F.lag("_end").over(
        Window.partitionBy("bike_no").orderBy("_d")).alias("_p"))
    moved = within.unionByName(between).where(F.col("_p.st").isNotNull() & F.col("_p.ts").isNotNull()
                                              & (F.col("_start.st") != F.col("_p.st")))
    # Wall-clock difference of two zone-free timestamps; no session time zone applies.
    micros = F.timestamp_diff("MICROSECOND", F.col("_p.ts"), F.col("_start.ts"))
    return moved.select(
        F.col("_start.trip_id").alias("next_trip_id"), "bike_no",
        F.col("_p.st").alias("from_station_id"), F.col("_start.st").alias("to_station_id"),
        F.col("_p.ts").alias("left_ts"), F.col("_start.ts").alias("picked_ts"),
        F.floor(micros / 60_000_000).cast("bigint").alias("idle_minutes"))


def run_bike_relocations(spark: SparkSession, root: str) -> DataFrame:
    """Rentals starting away from the bike's last return station."""
    return bike_relocations(RawTables(spark, root).trips)


# ------------------------------------------------------- origin-destination

def od_flows(trips: DataFrame) -> DataFrame:
    """Trips and average ride minutes per origin-destination station pair."""
    t = unique_trips(trips, "rent_station_id", "return_station_id", "use_minutes") \
        .where(F.col("rent_station_id").isNotNull() & F.col("return_station_id").isNotNull())
    return (t.groupBy(F.col("rent_station_id").alias("origin_id"), F.col("return_station_id").alias("dest_id"))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("use_minutes").alias("avg_minutes"))
            .withColumn("round_trip", F.col("origin_id") == F.col("dest_id")))


def od_top_routes(flows: DataFrame, k: int = 10) -> DataFrame:
    """The k most travelled routes between two different stations."""
    order = [F.col("trips").desc(), F.col("origin_id").asc(), F.col("dest_id").asc()]
    return top_k(flows.where(~F.col("round_trip")), k, order).select("rank", "origin_id", "dest_id", "trips")


def run_od_flows(spark: SparkSession, root: str) -> DataFrame:
    """Trips and average ride minutes per origin-destination pair."""
    return od_flows(RawTables(spark, root).trips)


def run_od_top_routes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most travelled routes between two different stations."""
    return od_top_routes(od_flows(RawTables(spark, root).trips), k)


# ------------------------------------------------------- rolling and ranking

def _rentals(trips: DataFrame, *extra: str) -> DataFrame:
    """Distinct trips with a renting station, the station named ``station_id``."""
    return unique_trips(trips, "rent_station_id", "rent_ts", *extra).where(F.col("rent_station_id").isNotNull()) \
        .withColumnRenamed("rent_station_id", "station_id")


def rolling_7day_station_usage(trips: DataFrame) -> DataFrame:
    """Per station and date in the rental span: rentals that day and in the
    seven days ending that day.

    The window runs over the daily grid, which has one row per station and
    date however many rentals a station has.
    """
    daily = _rentals(trips).groupBy("station_id", F.to_date("rent_ts").alias("base_dt")) \
        .agg(F.count(F.lit(1)).alias("n"))
    # Copies of a trip share its rental time, so the span reads the rows as they are.
    lo, hi = rental_span(trips.where(F.col("rent_station_id").isNotNull()))
    grid = daily.select("station_id").distinct().select(
        "station_id", F.explode(F.sequence(lo, hi)).alias("base_dt"))
    week = Window.partitionBy("station_id").orderBy("base_dt").rowsBetween(-6, 0)
    n = F.coalesce("n", F.lit(0))
    return grid.join(daily, ["station_id", "base_dt"], "left").select(
        "station_id", "base_dt", n.cast("bigint").alias("rentals"), F.sum(n).over(week).cast("bigint").alias("rentals_7d"))


def run_rolling_7day_station_usage(spark: SparkSession, root: str) -> DataFrame:
    """Daily and trailing seven-day rentals per station over the rental span."""
    return rolling_7day_station_usage(RawTables(spark, root).trips)


def monthly_station_rank(trips: DataFrame) -> DataFrame:
    """Stations ranked by rentals within each month, with their share."""
    m = _rentals(trips).groupBy(month_key(F.col("rent_ts")).alias("base_mm"), "station_id") \
        .agg(F.count(F.lit(1)).alias("rentals"))
    w = Window.partitionBy("base_mm")
    return m.select("base_mm", "station_id", "rentals",
                    F.rank().over(w.orderBy(F.col("rentals").desc())).cast("int").alias("rank"),
                    (F.col("rentals") / F.sum("rentals").over(w)).alias("share"))


def run_monthly_station_rank(spark: SparkSession, root: str) -> DataFrame:
    """Stations ranked by rentals within each month, with their share."""
    return monthly_station_rank(RawTables(spark, root).trips)


# -------------------------------------------------------------- profiles

def weekday_hour_profile(trips: DataFrame) -> DataFrame:
    """Trips and average trips per day for each ISO weekday and hour."""
    t = unique_trips(trips, "rent_ts").withColumn("_d", F.to_date("rent_ts")) \
        .withColumn("weekday", iso_weekday(F.col("_d")).cast("int"))
    counts = t.groupBy("weekday", F.hour("rent_ts").cast("int").alias("base_tm")) \
              .agg(F.count(F.lit(1)).alias("trips"))
    # At most seven rows; copies of a trip share its date, so raw rows serve.
    raw = trips.select(F.to_date("rent_ts").alias("_d"))
    days = F.broadcast(raw.groupBy(iso_weekday(F.col("_d")).cast("int").alias("weekday"))
                       .agg(F.count_distinct("_d").alias("_days")))
    return counts.join(days, "weekday").select("weekday", "base_tm", "trips",
                                               (F.col("trips") / F.col("_days")).alias("avg_trips"))


def offday_hour_profile(trips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Trips and average trips per day per hour, workdays against offdays."""
    hourly = (unique_trips(trips, "rent_ts")
              .groupBy(F.to_date("rent_ts").alias("_d"), F.hour("rent_ts").cast("int").alias("base_tm"))
              .agg(F.count(F.lit(1)).alias("n")))
    hol = distinct_holidays(holidays).withColumn("_hol", F.lit(True))
    t = hourly.join(hol, hourly["_d"] == hol["holiday_dt"], "left")
    off = (iso_weekday(F.col("_d")) >= 6) | F.col("_hol").isNotNull()
    t = t.withColumn("day_type", F.when(off, F.lit("offday")).otherwise(F.lit("workday")))
    counts = t.groupBy("day_type", "base_tm").agg(F.sum("n").alias("trips"))
    # Two rows: workday and offday.
    days = F.broadcast(t.groupBy("day_type").agg(F.count_distinct("_d").alias("_days")))
    return counts.join(days, "day_type").select("day_type", "base_tm", "trips",
                                                (F.col("trips") / F.col("_days")).alias("avg_trips"))


def run_weekday_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average trips per ISO weekday and hour."""
    return weekday_hour_profile(RawTables(spark, root).trips)


def run_offday_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average trips per hour on workdays and offdays."""
    t = RawTables(spark, root)
    return offday_hour_profile(t.trips, t.holidays)


# ------------------------------------------------------ places and population

def dong_usage_vs_population(trips: DataFrame, stations: DataFrame, fact: DataFrame) -> DataFrame:
    """Per neighbourhood and date: rentals at its stations beside its living population."""
    st = stations.select(F.col("station_id").alias("rent_station_id"), "dong_cd").dropDuplicates(["rent_station_id"])
    per_station = (unique_trips(trips, "rent_station_id", "rent_ts")
                   .groupBy("rent_station_id", F.to_date("rent_ts").alias("base_dt")).agg(F.count(F.lit(1)).alias("n")))
    rentals = (per_station.join(st.where(F.col("dong_cd").isNotNull()), "rent_station_id", "inner")
               .groupBy("dong_cd", "base_dt").agg(F.sum("n").alias("rentals")))
    pop = fact.groupBy("dong_cd", compact_date(F.col("base_dt")).alias("base_dt")) \
              .agg(F.sum("life_popul").alias("life_popul_sum"))
    ratio = F.when(F.col("life_popul_sum").isNull() | (F.col("life_popul_sum") == 0), F.lit(None)) \
             .otherwise(F.col("rentals") * 10000 / F.col("life_popul_sum"))
    return rentals.join(pop, ["dong_cd", "base_dt"], "inner").select(
        "dong_cd", "base_dt", "rentals", "life_popul_sum", ratio.cast("double").alias("rentals_per_10k"))


def run_dong_usage_vs_population(spark: SparkSession, root: str) -> DataFrame:
    """Rentals per neighbourhood and date beside the day's living population."""
    t = RawTables(spark, root)
    return dong_usage_vs_population(t.trips, t.stations, dong_popul(t.bus, t.subway, t.living, t.dong_codes))


def usage_rollup(trips: DataFrame, stations: DataFrame, codes: DataFrame) -> DataFrame:
    """Rentals by district, neighbourhood and station with subtotals and a total.

    ``level`` counts the rolled-up columns: 0 per station, 3 for the total.
    """
    gu = station_districts(stations, codes).withColumnRenamed("station_id", "rent_station_id")
    per_station = (unique_trips(trips, "rent_station_id").where(F.col("rent_station_id").isNotNull())
                   .groupBy("rent_station_id").agg(F.count(F.lit(1)).alias("n")))
    t = per_station.join(gu, "rent_station_id", "left").withColumnRenamed("rent_station_id", "station_id")
    return (t.rollup("gu_cd", "dong_cd", "station_id")
            .agg(F.sum("n").alias("trips"), F.bit_count(F.grouping_id()).cast("int").alias("level"))
            .select("level", "gu_cd", "dong_cd", "station_id", "trips"))


def run_usage_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Rentals by district, neighbourhood and station with subtotals and a total."""
    t = RawTables(spark, root)
    return usage_rollup(t.trips, t.stations, t.dong_codes)


# ------------------------------------------------------------ ticket types

def trip_duration_histogram(trips: DataFrame) -> DataFrame:
    """Trips per five-minute duration bin (0 to 120+) and ticket type."""
    t = unique_trips(trips, "use_minutes", "user_type").where(F.col("use_minutes").isNotNull())
    bin_start = F.least(F.lit(120), F.greatest(F.lit(0), F.floor(F.col("use_minutes") / 5) * 5)).cast("int")
    return t.groupBy(clean_label(F.col("user_type")).alias("user_type"), bin_start.alias("bin_start")) \
            .agg(F.count(F.lit(1)).alias("trips"))


def user_type_mix(trips: DataFrame) -> DataFrame:
    """Share of each ticket type among each station's rentals."""
    t = _rentals(trips, "user_type")
    per = t.groupBy("station_id", clean_label(F.col("user_type")).alias("user_type")) \
           .agg(F.count(F.lit(1)).alias("trips"))
    return per.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy("station_id")))


def run_trip_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Trips per five-minute duration bin and ticket type."""
    return trip_duration_histogram(RawTables(spark, root).trips)


def run_user_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of each ticket type among each station's rentals."""
    return user_type_mix(RawTables(spark, root).trips)


# ------------------------------------------------------------------ bikes

def bike_daily_utilization(trips: DataFrame) -> DataFrame:
    """Per bike and rental date: trips, minutes ridden and stations touched."""
    t = unique_trips(trips, "bike_no", "rent_ts", "rent_station_id", "return_station_id", "use_minutes") \
        .withColumn("base_dt", F.to_date("rent_ts"))
    per_trip = t.groupBy("bike_no", "base_dt").agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("use_minutes"), F.lit(0)).cast("bigint").alias("minutes"))
    ends = t.select("bike_no", "base_dt", F.explode(F.array("rent_station_id", "return_station_id")).alias("s")) \
            .where(F.col("s").isNotNull())
    stations = ends.groupBy("bike_no", "base_dt").agg(F.count_distinct("s").alias("stations"))
    return per_trip.join(stations, ["bike_no", "base_dt"], "left").select(
        "bike_no", "base_dt", "trips", "minutes", F.coalesce("stations", F.lit(0)).cast("bigint").alias("stations"))


def run_bike_daily_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Trips, minutes and stations touched per bike and day."""
    return bike_daily_utilization(RawTables(spark, root).trips)


def trip_distance_check(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Recorded ride distance against the straight line between the two stations."""
    st = stations.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()) \
        .select("station_id", "lon", "lat").dropDuplicates(["station_id"])
    a = st.select(F.col("station_id").alias("rent_station_id"), F.col("lon").alias("a_lon"), F.col("lat").alias("a_lat"))
    b = st.select(F.col("station_id").alias("return_station_id"), F.col("lon").alias("b_lon"), F.col("lat").alias("b_lat"))
    t = unique_trips(trips, "rent_station_id", "return_station_id", "use_meters") \
        .join(a, "rent_station_id", "inner").join(b, "return_station_id", "inner")
    line = distance_km(F.col("a_lon"), F.col("a_lat"), F.col("b_lon"), F.col("b_lat"))
    t = t.withColumn("line_km", line)
    ratio = F.when(F.col("use_meters").isNull() | (F.col("line_km") == 0), F.lit(None)) \
             .otherwise(F.col("use_meters") / (1000 * F.col("line_km")))
    implausible = F.col("use_meters").isNotNull() & (F.col("use_meters") < 1000 * F.col("line_km"))
    return t.select("trip_id", "line_km", "use_meters", ratio.cast("double").alias("ratio"),
                    implausible.alias("implausible"))


def run_trip_distance_check(spark: SparkSession, root: str) -> DataFrame:
    """Recorded ride distance against the straight line between stations."""
    t = RawTables(spark, root)
    return trip_distance_check(t.trips, t.stations)


# --------------------------------------------------------- approximate stats

def approx_distinct_bikes(trips: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct bikes rented per station (HyperLogLog++).

    Repeated rows of a trip name the same bike, so no de-duplication shuffle
    is needed: the sketch ignores repeats and merges map-side.
    """
    return (trips.where(F.col("rent_station_id").isNotNull())
            .groupBy(F.col("rent_station_id").alias("station_id"))
            .agg(F.approx_count_distinct("bike_no", rsd).alias("bikes")))


def trip_duration_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of ride minutes per station."""
    t = unique_trips(trips, "rent_station_id", "use_minutes") \
        .where(F.col("rent_station_id").isNotNull() & F.col("use_minutes").isNotNull())
    q = F.percentile_approx("use_minutes", [0.5, 0.9], accuracy)
    return (t.groupBy(F.col("rent_station_id").alias("station_id"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("station_id", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def run_approx_distinct_bikes(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct bikes rented per station."""
    return approx_distinct_bikes(RawTables(spark, root).trips)


def run_trip_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile ride minutes per station."""
    return trip_duration_quantiles(RawTables(spark, root).trips)


# -------------------------------------------------------- net flow profile

def station_net_flow_profile(trips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Average rentals, returns and net flow per station and hour of day, on
    workdays and on offdays (weekends and public holidays).

    Averages are per calendar day of the type within the rental span, so a
    day without activity at a station counts as zero: the expected hourly
    shortfall or surplus a rebalancing plan has to cover.
    """
    demand = station_hourly_demand(trips)
    span = trips.agg(F.to_date(F.min("rent_ts")).alias("lo"), F.to_date(F.max("rent_ts")).alias("hi"))
    hol = distinct_holidays(holidays).withColumn("_hol", F.lit(True)).withColumnRenamed("holiday_dt", "base_dt")
    days = span.select(F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("base_dt")) \
               .join(hol, "base_dt", "left")
    off = (iso_weekday(F.col("base_dt")) >= 6) | F.col("_hol").isNotNull()
    # One row per calendar date of the span, so it stays small enough to broadcast.
    calendar = F.broadcast(days.select("base_dt", F.when(off, "offday").otherwise("workday").alias("day_type")))
    counts = F.broadcast(calendar.groupBy("day_type").agg(F.count(F.lit(1)).alias("_days")))
    per = demand.join(calendar, "base_dt", "inner").groupBy("station_id", "day_type", "base_tm") \
                .agg(F.sum("rentals").alias("_r"), F.sum("returns").alias("_b"))
    return per.join(counts, "day_type").select(
        "station_id", "day_type", "base_tm",
        (F.col("_r") / F.col("_days")).alias("avg_rentals"),
        (F.col("_b") / F.col("_days")).alias("avg_returns"),
        ((F.col("_b") - F.col("_r")) / F.col("_days")).alias("avg_net"))


def run_station_net_flow_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average hourly rentals, returns and net flow per station on workdays and offdays."""
    t = RawTables(spark, root)
    return station_net_flow_profile(t.trips, t.holidays)


# ---------------------------------------------------------------- SQL tests

_T = "(SELECT DISTINCT * FROM bike_trips)"

STATION_HOURLY_DEMAND_SQL = f"""
WITH e AS (SELECT rent_station_id AS station_id, rent_ts AS ts, -1 AS delta FROM {_T}
           UNION ALL SELECT return_station_id, return_ts, 1 FROM {_T})
SELECT station_id, CAST(ts AS DATE) AS base_dt, CAST(hour(ts) AS INTEGER) AS base_tm,
       count(*) FILTER (WHERE delta < 0) AS rentals, count(*) FILTER (WHERE delta > 0) AS returns,
       count(*) FILTER (WHERE delta > 0) - count(*) FILTER (WHERE delta < 0) AS net
FROM e WHERE station_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3
"""

STATION_REBALANCE_NEED_SQL = f"""
WITH e AS (SELECT trip_id, rent_station_id AS station_id, rent_ts AS ts, -1 AS delta FROM {_T}
           UNION ALL SELECT trip_id, return_station_id, return_ts, 1 FROM {_T}),
r AS (SELECT station_id, CAST(ts AS DATE) AS base_dt, delta,
             sum(delta) OVER (PARTITION BY station_id, CAST(ts AS DATE) ORDER BY ts, delta DESC, trip_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM e WHERE station_id IS NOT NULL AND ts IS NOT NULL)
SELECT station_id, base_dt, count(*) FILTER (WHERE delta < 0) AS rentals, count(*) FILTER (WHERE delta > 0) AS returns,
       CAST(sum(delta) AS BIGINT) AS net, CAST(greatest(0, -min(run)) AS BIGINT) AS need_at_open,
       CAST(greatest(0, max(run)) AS BIGINT) AS peak_surplus
FROM r GROUP BY 1, 2
"""

BIKE_RELOCATIONS_SQL = f"""
WITH t AS (SELECT * FROM {_T} WHERE rent_station_id IS NOT NULL),
p AS (SELECT trip_id, bike_no, rent_station_id, rent_ts,
             lag(return_station_id) OVER w AS prev_st, lag(return_ts) OVER w AS prev_ts
      FROM t WINDOW w AS (PARTITION BY bike_no ORDER BY rent_ts, trip_id))
SELECT trip_id AS next_trip_id, bike_no, prev_st AS from_station_id, rent_station_id AS to_station_id,
       prev_ts AS left_ts, rent_ts AS picked_ts,
       CAST(floor(date_diff('microsecond', prev_ts, rent_ts) / 60000000.0) AS BIGINT) AS idle_minutes
FROM p WHERE prev_st IS NOT NULL AND prev_ts IS NOT NULL AND rent_station_id <> prev_st
"""

OD_FLOWS_SQL = f"""
SELECT rent_station_id AS origin_id, return_station_id AS dest_id, count(*) AS trips,
       avg(use_minutes) AS avg_minutes, rent_station_id = return_station_id AS round_trip
FROM {_T} WHERE rent_station_id IS NOT NULL AND return_station_id IS NOT NULL GROUP BY 1, 2
"""

OD_TOP_ROUTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, origin_id, dest_id) AS INTEGER) AS rank, origin_id, dest_id, trips
FROM ({OD_FLOWS_SQL}) WHERE NOT round_trip ORDER BY trips DESC, origin_id, dest_id LIMIT 10
"""

ROLLING_7DAY_STATION_USAGE_SQL = f"""
WITH t AS (SELECT rent_station_id AS station_id, CAST(rent_ts AS DATE) AS d FROM {_T} WHERE rent_station_id IS NOT NULL),
daily AS (SELECT station_id, d, count(*) AS n FROM t GROUP BY 1, 2),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS base_dt FROM t),
grid AS (SELECT s.station_id, days.base_dt FROM (SELECT DISTINCT station_id FROM t) s, days)
SELECT g.station_id, g.base_dt,
       CAST(coalesce(sum(n) FILTER (WHERE daily.d = g.base_dt), 0) AS BIGINT) AS rentals,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS rentals_7d
FROM grid g LEFT JOIN daily ON daily.station_id = g.station_id AND daily.d BETWEEN g.base_dt - 6 AND g.base_dt
GROUP BY 1, 2
"""

MONTHLY_STATION_RANK_SQL = f"""
WITH m AS (SELECT strftime(rent_ts, '%Y-%m') AS base_mm, rent_station_id AS station_id, count(*) AS rentals
           FROM {_T} WHERE rent_station_id IS NOT NULL GROUP BY 1, 2)
SELECT base_mm, station_id, rentals, CAST(rank() OVER (PARTITION BY base_mm ORDER BY rentals DESC) AS INTEGER) AS rank,
       rentals / sum(rentals) OVER (PARTITION BY base_mm) AS share FROM m
"""

WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH t AS (SELECT CAST(isodow(rent_ts) AS INTEGER) AS weekday, CAST(hour(rent_ts) AS INTEGER) AS base_tm,
                  CAST(rent_ts AS DATE) AS d FROM {_T}),
days AS (SELECT weekday, count(DISTINCT d) AS n FROM t GROUP BY 1)
SELECT weekday, base_tm, count(*) AS trips, count(*) / any_value(days.n) AS avg_trips
FROM t JOIN days USING (weekday) GROUP BY 1, 2
"""

OFFDAY_HOUR_PROFILE_SQL = f"""
WITH t AS (SELECT CASE WHEN isodow(rent_ts) >= 6 OR CAST(rent_ts AS DATE) IN (SELECT holiday_dt FROM public_holidays)
                       THEN 'offday' ELSE 'workday' END AS day_type,
                  CAST(hour(rent_ts) AS INTEGER) AS base_tm, CAST(rent_ts AS DATE) AS d FROM {_T}),
days AS (SELECT day_type, count(DISTINCT d) AS n FROM t GROUP BY 1)
SELECT day_type, base_tm, count(*) AS trips, count(*) / any_value(days.n) AS avg_trips
FROM t JOIN days USING (day_type) GROUP BY 1, 2
"""


def _dong_usage_sql() -> str:
    from pedalflow.plans.population import DONG_POPUL_FACT_SQL
    return f"""
WITH st AS (SELECT DISTINCT station_id, dong_cd FROM bike_stations),
r AS (SELECT st.dong_cd, CAST(t.rent_ts AS DATE) AS base_dt, count(*) AS rentals
      FROM {_T} t JOIN st ON t.rent_station_id = st.station_id WHERE st.dong_cd IS NOT NULL GROUP BY 1, 2),
p AS (SELECT dong_cd, TRY_CAST(strptime(base_dt, '%Y%m%d') AS DATE) AS base_dt, sum(life_popul) AS life_popul_sum
      FROM ({DONG_POPUL_FACT_SQL}) GROUP BY 1, 2)
SELECT r.dong_cd, r.base_dt, r.rentals, p.life_popul_sum,
       CASE WHEN p.life_popul_sum IS NULL OR p.life_popul_sum = 0 THEN NULL
            ELSE r.rentals * 10000 / p.life_popul_sum END AS rentals_per_10k
FROM r JOIN p USING (dong_cd, base_dt)
"""


DONG_USAGE_VS_POPULATION_SQL = _dong_usage_sql()

USAGE_ROLLUP_SQL = f"""
WITH st AS (SELECT DISTINCT station_id, dong_cd FROM bike_stations),
dim AS (SELECT DISTINCT H_DNG_CD, RESD_CD FROM dong_codes),
t AS (SELECT dim.RESD_CD AS gu_cd, st.dong_cd, t.rent_station_id AS station_id
      FROM {_T} t LEFT JOIN st ON t.rent_station_id = st.station_id LEFT JOIN dim ON st.dong_cd = dim.H_DNG_CD
      WHERE t.rent_station_id IS NOT NULL)
SELECT CAST(bit_count(grouping(gu_cd, dong_cd, station_id)) AS INTEGER) AS level, gu_cd, dong_cd, station_id,
       count(*) AS trips
FROM t GROUP BY ROLLUP (gu_cd, dong_cd, station_id)
"""

TRIP_DURATION_HISTOGRAM_SQL = f"""
SELECT lower(regexp_replace(user_type, '^\\s+|\\s+$', '', 'g')) AS user_type,
       CAST(least(120, greatest(0, floor(use_minutes / 5) * 5)) AS INTEGER) AS bin_start, count(*) AS trips
FROM {_T} WHERE use_minutes IS NOT NULL GROUP BY 1, 2
"""

USER_TYPE_MIX_SQL = f"""
WITH c AS (SELECT rent_station_id AS station_id, lower(regexp_replace(user_type, '^\\s+|\\s+$', '', 'g')) AS user_type,
                  count(*) AS trips FROM {_T} WHERE rent_station_id IS NOT NULL GROUP BY 1, 2)
SELECT station_id, user_type, trips, trips / sum(trips) OVER (PARTITION BY station_id) AS share FROM c
"""

BIKE_DAILY_UTILIZATION_SQL = f"""
WITH t AS (SELECT *, CAST(rent_ts AS DATE) AS base_dt FROM {_T}),
s AS (SELECT bike_no, base_dt, count(DISTINCT s) AS stations
      FROM (SELECT bike_no, base_dt, rent_station_id AS s FROM t UNION ALL SELECT bike_no, base_dt, return_station_id FROM t)
      GROUP BY 1, 2)
SELECT t.bike_no, t.base_dt, count(*) AS trips, CAST(coalesce(sum(use_minutes), 0) AS BIGINT) AS minutes,
       any_value(s.stations) AS stations
FROM t JOIN s USING (bike_no, base_dt) GROUP BY 1, 2
"""


def _distance_sql() -> str:
    from pedalflow.plans.places import haversine_sql
    return f"""
WITH st AS (SELECT DISTINCT station_id, lon, lat FROM bike_stations WHERE lon IS NOT NULL AND lat IS NOT NULL),
t AS (SELECT t.trip_id, t.use_meters, {haversine_sql('a.lon', 'a.lat', 'b.lon', 'b.lat')} * 3963.2 / 0.621371 AS line_km
      FROM {_T} t JOIN st a ON t.rent_station_id = a.station_id JOIN st b ON t.return_station_id = b.station_id)
SELECT trip_id, line_km, use_meters,
       CASE WHEN use_meters IS NULL OR line_km = 0 THEN NULL ELSE use_meters / (1000 * line_km) END AS ratio,
       use_meters IS NOT NULL AND use_meters < 1000 * line_km AS implausible
FROM t
"""


TRIP_DISTANCE_CHECK_SQL = _distance_sql()

STATION_NET_FLOW_PROFILE_SQL = f"""
WITH d AS ({STATION_HOURLY_DEMAND_SQL}),
span AS (SELECT min(CAST(rent_ts AS DATE)) AS lo, max(CAST(rent_ts AS DATE)) AS hi FROM bike_trips),
cal AS (SELECT CAST(g AS DATE) AS base_dt,
               CASE WHEN isodow(g) >= 6 OR CAST(g AS DATE) IN (SELECT holiday_dt FROM public_holidays)
                    THEN 'offday' ELSE 'workday' END AS day_type
        FROM span, unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS t(g)),
n AS (SELECT day_type, count(*) AS days FROM cal GROUP BY 1)
SELECT station_id, day_type, base_tm, sum(rentals) / any_value(n.days) AS avg_rentals,
       sum(returns) / any_value(n.days) AS avg_returns, (sum(returns) - sum(rentals)) / any_value(n.days) AS avg_net
FROM d JOIN cal USING (base_dt) JOIN n USING (day_type) GROUP BY 1, 2, 3
"""
