"""Datasets behind the dashboard's tiles, charts, scatter plots and map layers.

Each function returns the rows a chart draws; ordered charts come sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.functions.text import decimal_label
from pedalflow.operators.ranking import top_k
from pedalflow.operators.spatial import radius_join
from pedalflow.plans.places import DEFAULT_RADIUS_KM, facility_points, station_near_from
from pedalflow.plans.rainfall import readings_of
from pedalflow.plans.usage import (DEFAULT_RAIN_MONTH, gu_rain, month_usage, popul_usage_from,
                                   rain_usage, station_usage, time_usage)
from pedalflow.sources.tables import RawTables

TRANSPORT = ["bus", "sub"]
NEIGHBOURHOOD = ["park", "mall"]
EDUCATION = ["school", "tour", "culture", "event"]


# ------------------------------------------------------------------- tiles

def station_count(near: DataFrame) -> DataFrame:
    """Number of stations (non-null ids) in the facility mart."""
    return near.agg(F.count("station_id").alias("station_cnt"))


def total_usage(monthly: DataFrame) -> DataFrame:
    """Total trips over the monthly mart, 0 when it is empty."""
    return monthly.agg(F.coalesce(F.sum("usage_amt"), F.lit(0)).cast("bigint").alias("total_usage"))


def top_stations(usage: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest stations by rentals, then returns, then id."""
    order = [F.col("rent_amt").desc(), F.col("return_amt").desc(), F.col("station_id").asc()]
    return top_k(usage, k, order).select("rank", "station_id", "rent_amt", "return_amt")


def rain_response(rain: DataFrame) -> DataFrame:
    """Every rainy day plus the earliest dry day, ordered by rainfall.

    The input has one row per date of a month, so the final ordering window
    sees at most 31 rows.
    """
    wet = rain.where(F.col("rain_amt") > 0)
    dry = rain.where(F.col("rain_amt") == 0).orderBy("base_dt").limit(1)
    kept = wet.unionByName(dry)
    order = Window.orderBy(F.col("rain_amt").asc(), F.col("base_dt").asc())
    return (kept.withColumn("position", F.row_number().over(order).cast("int"))
            .select("position", "base_dt", "usage_amt", "rain_amt",
                    decimal_label(F.col("rain_amt")).alias("rain_label"))
            .orderBy("position"))


# ----------------------------------------------------------------- charts

def monthly_series(monthly: DataFrame) -> DataFrame:
    return monthly.select("base_mm", "usage_amt").orderBy("base_mm")


def hourly_series(hourly: DataFrame) -> DataFrame:
    return hourly.select("base_tm", "usage_amt").orderBy("base_tm")


def population_series(popul: DataFrame, measure: str) -> DataFrame:
    """One population measure beside usage per hour, in hour order."""
    return popul.select("base_tm", measure, "usage_amt").orderBy("base_tm")


# --------------------------------------------------------------- scatters

def usage_vs_facilities(usage: DataFrame, near: DataFrame, name: str, counts: list[str]) -> DataFrame:
    """Station usage beside a sum of facility counts; nulls propagate."""
    total = sum((F.col(c) for c in counts[1:]), F.col(counts[0]))
    return usage.join(near, "station_id", "inner").select(
        "station_id", (F.col("rent_amt") + F.col("return_amt")).alias("usage_amt"), total.alias(name))


def transport_vs_usage(usage: DataFrame, near: DataFrame) -> DataFrame:
    return usage_vs_facilities(usage, near, "transportation", ["bus_cnt", "sub_cnt"])


def neighborhood_vs_usage(usage: DataFrame, near: DataFrame) -> DataFrame:
    return usage_vs_facilities(usage, near, "neighborhood",
                               ["culture_cnt", "mall_cnt", "park_cnt", "event_cnt", "tour_cnt"])


def education_vs_usage(usage: DataFrame, near: DataFrame) -> DataFrame:
    return usage_vs_facilities(usage, near, "school_cnt", ["school_cnt"])


# ------------------------------------------------------------- map layers

def stations_by_id(stations: DataFrame, ids: DataFrame) -> DataFrame:
    """Chosen stations with coordinates: ``rank, station_id, station_addr, lon, lat``.

    ``ids`` holds ``rank, station_id``; an id listed twice keeps both ranks and
    unknown ids give nothing.
    """
    st = (stations.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
          .select("station_id", "station_addr", "lon", "lat").dropDuplicates(["station_id"]))
    return ids.select(F.col("rank").cast("int"), "station_id").join(st, "station_id", "inner")


def facilities_around(stations: DataFrame, points: DataFrame, ids: DataFrame, categories: list[str],
                      km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Each chosen station as a centre row plus its facilities of the given kinds."""
    centres = stations_by_id(stations, ids)
    pts = points.where(F.col("category").isin(categories)).select(
        "poi_id", "category", "name", F.col("lon").alias("p_lon"), F.col("lat").alias("p_lat"))
    near = radius_join(centres.select("rank", "station_id", F.col("lon").alias("c_lon"),
                                      F.col("lat").alias("c_lat")), pts, km)
    layer = near.select("rank", "station_id", "category", "poi_id", "name",
                        F.col("p_lon").alias("lon"), F.col("p_lat").alias("lat"))
    centre_rows = centres.select("rank", "station_id", F.lit("station").alias("category"),
                                 F.lit(None).cast("bigint").alias("poi_id"),
                                 F.col("station_addr").alias("name"), "lon", "lat")
    return centre_rows.unionByName(layer)


def chosen_ids(spark: SparkSession, tables: RawTables, ids: list[int] | None) -> DataFrame:
    """Ranked station ids: the given list, or the top three stations by usage."""
    if ids is None:
        return top_stations(station_usage(tables.trips)).select("rank", "station_id")
    return spark.createDataFrame([(i + 1, int(s)) for i, s in enumerate(ids)], "rank int, station_id bigint")


# ---------------------------------------------------------- all from marts

def dashboard_datasets(marts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every tile, chart and scatter dataset by name, from the stored marts alone."""
    usage, near, popul = marts["station_usage"], marts["station_near"], marts["popul_usage"]
    return {
        "station_count": station_count(near),
        "total_usage": total_usage(marts["month_usage"]),
        "top_stations": top_stations(usage),
        "rain_response": rain_response(marts["rain_usage"]),
        "monthly_series": monthly_series(marts["month_usage"]),
        "hourly_series": hourly_series(marts["time_usage"]),
        "life_vs_usage": population_series(popul, "life_popul"),
        "subway_vs_usage": population_series(popul, "sub_popul"),
        "bus_vs_usage": population_series(popul, "bus_popul"),
        "transport_vs_usage": transport_vs_usage(usage, near),
        "neighborhood_vs_usage": neighborhood_vs_usage(usage, near),
        "education_vs_usage": education_vs_usage(usage, near),
    }


# ------------------------------------------------------------ entry points

def run_station_count(spark: SparkSession, root: str) -> DataFrame:
    """Overview tile: number of stations in the facility mart."""
    return station_count(station_near_from(RawTables(spark, root)))


def run_total_usage(spark: SparkSession, root: str) -> DataFrame:
    """Overview tile: total trips over the monthly mart."""
    return total_usage(month_usage(RawTables(spark, root).trips))


def run_top_stations(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Overview ranking: the ``k`` busiest stations by rentals, then returns."""
    return top_stations(station_usage(RawTables(spark, root).trips), k)


def run_rain_response(spark: SparkSession, root: str, month: str = DEFAULT_RAIN_MONTH) -> DataFrame:
    """Overview chart: rainy days of the month plus the earliest dry day, by rainfall."""
    t = RawTables(spark, root)
    return rain_response(rain_usage(t.trips, gu_rain(readings_of(t.rain, month)), month))


def run_monthly_series(spark: SparkSession, root: str) -> DataFrame:
    """Chart data: trips per month in month order."""
    return monthly_series(month_usage(RawTables(spark, root).trips))


def run_hourly_series(spark: SparkSession, root: str) -> DataFrame:
    """Chart data: average daily trips per hour in hour order."""
    return hourly_series(time_usage(RawTables(spark, root).trips))


def run_life_vs_usage(spark: SparkSession, root: str) -> DataFrame:
    """Chart data: average living population beside average daily trips per hour."""
    return population_series(popul_usage_from(RawTables(spark, root)), "life_popul")


def run_subway_vs_usage(spark: SparkSession, root: str) -> DataFrame:
    """Chart data: average subway boardings beside average daily trips per hour."""
    return population_series(popul_usage_from(RawTables(spark, root)), "sub_popul")


def run_bus_vs_usage(spark: SparkSession, root: str) -> DataFrame:
    """Chart data: average bus boardings beside average daily trips per hour."""
    return population_series(popul_usage_from(RawTables(spark, root)), "bus_popul")


def _scatter(spark: SparkSession, root: str, build) -> DataFrame:
    t = RawTables(spark, root)
    return build(station_usage(t.trips), station_near_from(t))


def run_transport_vs_usage(spark: SparkSession, root: str) -> DataFrame:
    """Scatter data: station usage beside bus stops and subway stations within 2 km."""
    return _scatter(spark, root, transport_vs_usage)


def run_neighborhood_vs_usage(spark: SparkSession, root: str) -> DataFrame:
    """Scatter data: station usage beside neighbourhood facilities within 2 km."""
    return _scatter(spark, root, neighborhood_vs_usage)


def run_education_vs_usage(spark: SparkSession, root: str) -> DataFrame:
    """Scatter data: station usage beside schools within 2 km."""
    return _scatter(spark, root, education_vs_usage)


def _around(spark: SparkSession, root: str, categories: list[str], ids: list[int] | None) -> DataFrame:
    t = RawTables(spark, root)
    return facilities_around(t.stations, facility_points(t.facility_points), chosen_ids(spark, t, ids), categories)


def run_transport_around(spark: SparkSession, root: str, ids: list[int] | None = None) -> DataFrame:
    """Map layer: chosen stations (default the top three) with bus and subway stops within 2 km."""
    return _around(spark, root, TRANSPORT, ids)


def run_neighborhood_around(spark: SparkSession, root: str, ids: list[int] | None = None) -> DataFrame:
    """Map layer: chosen stations (default the top three) with parks and malls within 2 km."""
    return _around(spark, root, NEIGHBOURHOOD, ids)


def run_education_around(spark: SparkSession, root: str, ids: list[int] | None = None) -> DataFrame:
    """Map layer: chosen stations (default the top three) with schools and tour, culture and event
    places within 2 km."""
    return _around(spark, root, EDUCATION, ids)


# ---------------------------------------------------------------- SQL tests

def _sql():
    from pedalflow.plans.places import FACILITY_POINTS_LOAD_SQL, STATION_NEAR_SQL, haversine_sql, THETA_2KM
    from pedalflow.plans.usage import MONTH_USAGE_SQL, POPUL_USAGE_SQL, RAIN_USAGE_SQL, STATION_USAGE_SQL, TIME_USAGE_SQL
    out = {
        "station_count": f"SELECT count(station_id) AS station_cnt FROM ({STATION_NEAR_SQL})",
        "total_usage": f"SELECT CAST(coalesce(sum(usage_amt), 0) AS BIGINT) AS total_usage FROM ({MONTH_USAGE_SQL})",
        "top_stations": f"""SELECT CAST(row_number() OVER (ORDER BY rent_amt DESC, return_amt DESC, station_id) AS INTEGER)
              AS rank, station_id, rent_amt, return_amt FROM ({STATION_USAGE_SQL})
              ORDER BY rent_amt DESC, return_amt DESC, station_id LIMIT 3""",
        "rain_response": f"""WITH r AS ({RAIN_USAGE_SQL}),
              k AS (SELECT * FROM r WHERE rain_amt > 0
                    UNION ALL (SELECT * FROM r WHERE rain_amt = 0 ORDER BY base_dt LIMIT 1))
              SELECT CAST(row_number() OVER (ORDER BY rain_amt, base_dt) AS INTEGER) AS position, base_dt,
                     usage_amt, rain_amt, CAST(rain_amt AS VARCHAR) AS rain_label FROM k""",
        "monthly_series": f"SELECT base_mm, usage_amt FROM ({MONTH_USAGE_SQL})",
        "hourly_series": f"SELECT base_tm, usage_amt FROM ({TIME_USAGE_SQL})",
        "life_vs_usage": f"SELECT base_tm, life_popul, usage_amt FROM ({POPUL_USAGE_SQL})",
        "subway_vs_usage": f"SELECT base_tm, sub_popul, usage_amt FROM ({POPUL_USAGE_SQL})",
        "bus_vs_usage": f"SELECT base_tm, bus_popul, usage_amt FROM ({POPUL_USAGE_SQL})",
        "transport_vs_usage": f"""SELECT u.station_id, u.rent_amt + u.return_amt AS usage_amt,
              n.bus_cnt + n.sub_cnt AS transportation
              FROM ({STATION_USAGE_SQL}) u JOIN ({STATION_NEAR_SQL}) n USING (station_id)""",
        "neighborhood_vs_usage": f"""SELECT u.station_id, u.rent_amt + u.return_amt AS usage_amt,
              n.culture_cnt + n.mall_cnt + n.park_cnt + n.event_cnt + n.tour_cnt AS neighborhood
              FROM ({STATION_USAGE_SQL}) u JOIN ({STATION_NEAR_SQL}) n USING (station_id)""",
        "education_vs_usage": f"""SELECT u.station_id, u.rent_amt + u.return_amt AS usage_amt, n.school_cnt
              FROM ({STATION_USAGE_SQL}) u JOIN ({STATION_NEAR_SQL}) n USING (station_id)""",
    }
    top = out["top_stations"]
    for name, cats in (("transport_around", TRANSPORT), ("neighborhood_around", NEIGHBOURHOOD),
                       ("education_around", EDUCATION)):
        in_list = ", ".join(f"'{c}'" for c in cats)
        out[name] = f"""
WITH ids AS (SELECT rank, station_id FROM ({top})),
st AS (SELECT DISTINCT station_id, station_addr, lon, lat FROM bike_stations WHERE lon IS NOT NULL AND lat IS NOT NULL),
c AS (SELECT ids.rank, st.* FROM ids JOIN st USING (station_id)),
p AS (SELECT * FROM ({FACILITY_POINTS_LOAD_SQL}) WHERE category IN ({in_list}))
SELECT rank, station_id, 'station' AS category, CAST(NULL AS BIGINT) AS poi_id, station_addr AS name, lon, lat FROM c
UNION ALL
SELECT c.rank, c.station_id, p.category, p.poi_id, p.name, p.lon, p.lat FROM c, p
WHERE {haversine_sql('c.lon', 'c.lat', 'p.lon', 'p.lat')} <= {THETA_2KM!r}
"""
    return out


DASHBOARD_SQL = _sql()
STATION_COUNT_SQL = DASHBOARD_SQL["station_count"]
TOTAL_USAGE_SQL = DASHBOARD_SQL["total_usage"]
TOP_STATIONS_SQL = DASHBOARD_SQL["top_stations"]
RAIN_RESPONSE_SQL = DASHBOARD_SQL["rain_response"]
MONTHLY_SERIES_SQL = DASHBOARD_SQL["monthly_series"]
HOURLY_SERIES_SQL = DASHBOARD_SQL["hourly_series"]
LIFE_VS_USAGE_SQL = DASHBOARD_SQL["life_vs_usage"]
SUBWAY_VS_USAGE_SQL = DASHBOARD_SQL["subway_vs_usage"]
BUS_VS_USAGE_SQL = DASHBOARD_SQL["bus_vs_usage"]
TRANSPORT_VS_USAGE_SQL = DASHBOARD_SQL["transport_vs_usage"]
NEIGHBORHOOD_VS_USAGE_SQL = DASHBOARD_SQL["neighborhood_vs_usage"]
EDUCATION_VS_USAGE_SQL = DASHBOARD_SQL["education_vs_usage"]
TRANSPORT_AROUND_SQL = DASHBOARD_SQL["transport_around"]
NEIGHBORHOOD_AROUND_SQL = DASHBOARD_SQL["neighborhood_around"]
EDUCATION_AROUND_SQL = DASHBOARD_SQL["education_around"]
