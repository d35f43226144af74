"""Rebalancing: which bikes to move between nearby stations before a day begins, and what that was worth.

Last week's need at opening stands for the need of the day, which isn't known
when the trucks leave.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions.geo import radians_to_km
from pedalflow.operators.matching import move_in_order
from pedalflow.operators.spatial import radius_join
from pedalflow.plans.demand import station_rebalance_need
from pedalflow.plans.places import station_master
from pedalflow.session import scratch_tables
from pedalflow.sources.tables import RawTables

MOVE_RADIUS_KM = 2.0
NEED_LAG_DAYS = 7       # the same weekday, a week before
STATIONS_AT_ONCE = 300  # so many are paired over the whole distance at once; four times as many begin at half of it


def opening_stock(needs: DataFrame, stations: DataFrame, status: DataFrame) -> DataFrame:
    """Rows (base_dt, station_id, stock, expected) of the stations that take part in each day's plan.

    ``stock`` is the last number of bikes polled on the day before, ``expected``
    the need at opening a week before, 0 without any trips then.  Stations
    without a usable position or such a poll take no part, and days without any
    trips a week before get no plan.
    """
    stock = (status.where(F.col("bikes_available").isNotNull())
             .groupBy("station_id", F.date_add(F.to_date("ts"), 1).alias("base_dt"))
             .agg(F.max(F.struct("ts", "bikes_available"))["bikes_available"].cast("bigint").alias("stock")))
    earlier = needs.select("station_id", F.date_add("base_dt", NEED_LAG_DAYS).alias("base_dt"),
                           F.col("need_at_open").alias("expected"))
    located = station_master(stations).where("has_point").select("station_id")
    return (stock.join(located, "station_id", "left_semi")
            .join(earlier.select("base_dt").distinct(), "base_dt", "left_semi")
            .join(earlier, ["base_dt", "station_id"], "left").fillna(0, ["expected"])
            .select("base_dt", "station_id", "stock", "expected"))


def bikes_moved(moves: DataFrame) -> DataFrame:
    """Rows (base_dt, station_id, moved): bikes that the moves of a day bring to a station minus those they take away."""
    return (moves.select("base_dt", F.inline(F.array(
        F.struct(F.col("from_station_id").alias("station_id"), (-F.col("bikes")).alias("change")),
        F.struct(F.col("to_station_id").alias("station_id"), F.col("bikes").alias("change")))))
        .groupBy("base_dt", "station_id").agg(F.sum("change").alias("moved")))


def plan_moves(openings: DataFrame, stations: DataFrame, km: float = MOVE_RADIUS_KM) -> DataFrame:
    """Each day's moves from stations with spare bikes to short ones within ``km``, nearest pairs first.

    Where stations are dense, most of them are settled with close neighbours.
    So pairs are looked for within a short distance first; what those moves
    leave over is paired within twice that distance, and so on up to ``km``.  The
    plan is that of all pairs at once, as nearer pairs come first anyway.
    """
    located = station_master(stations).where("has_point").select("station_id", "lon", "lat")
    doublings = max(0, math.ceil(math.log(max(1, located.count()) / STATIONS_AT_ONCE, 4)))
    over = F.col("over")
    with scratch_tables(openings.sparkSession, "plan") as save:
        left = save(openings.join(located, "station_id").withColumn("over", F.col("stock") - F.col("expected"))
                    .where(over != 0).select("base_dt", "station_id", "lon", "lat", "over"))
        planned = []
        for k in range(doublings, -1, -1):
            spare = left.where(over > 0).select("base_dt", F.col("station_id").alias("from_station_id"),
                                                F.col("lon").alias("c_lon"), F.col("lat").alias("c_lat"), over.alias("spare"))
            short = left.where(over < 0).select("base_dt", F.col("station_id").alias("to_station_id"),
                                                F.col("lon").alias("p_lon"), F.col("lat").alias("p_lat"), (-over).alias("lack"))
            pairs = (radius_join(spare, short, km / 2 ** k, by=("base_dt",))
                     .select("base_dt", "from_station_id", "to_station_id", "spare", "lack",
                             radians_to_km(F.col("angle")).alias("dist_km")))
            moves = move_in_order(pairs, ["base_dt", "from_station_id"], ["base_dt", "to_station_id"],
                                  ["dist_km", "from_station_id", "to_station_id"])
            planned.append(moves.select("base_dt", "from_station_id", "to_station_id", F.col("moved").alias("bikes"), "dist_km"))
            if k:
                left = save(left.join(bikes_moved(planned[-1]), ["base_dt", "station_id"], "left").fillna(0, ["moved"])
                            .withColumn("over", over + F.col("moved")).where(over != 0).drop("moved"))
        return reduce(DataFrame.unionByName, planned)


def rebalancing_plan(trips: DataFrame, stations: DataFrame, status: DataFrame, km: float = MOVE_RADIUS_KM) -> DataFrame:
    """Bikes to move before each day: ``base_dt, from_station_id, to_station_id, bikes, dist_km``."""
    return plan_moves(opening_stock(station_rebalance_need(trips), stations, status).checkpoint(), stations, km)


def run_rebalancing_plan(spark: SparkSession, root: str) -> DataFrame:
    """Each day's bike moves between stations at most 2 km apart."""
    t = RawTables(spark, root)
    return rebalancing_plan(t.trips, t.stations, t.status)


def rebalancing_effect(trips: DataFrame, stations: DataFrame, status: DataFrame, km: float = MOVE_RADIUS_KM) -> DataFrame:
    """Per planned day with trips: the moves, and the bikes lacking at opening without and with them.

    Lacking bikes are counted against the day's own need, over all stations that
    took part in its plan.
    """
    needs = station_rebalance_need(trips).checkpoint()
    openings = opening_stock(needs, stations, status).checkpoint()
    moves = plan_moves(openings, stations, km).checkpoint()
    days = (moves.groupBy("base_dt").agg(F.count("*").alias("moves"), F.sum("bikes").alias("bikes"),
                                         F.sum(F.col("bikes") * F.col("dist_km")).alias("bike_km"))
            .join(trips.select(F.to_date("rent_ts").alias("base_dt")).distinct(), "base_dt", "left_semi"))
    lacking = lambda stock: F.sum(F.greatest(F.col("need_at_open") - stock, F.lit(0)))
    short = (openings.join(needs.select("base_dt", "station_id", "need_at_open"), ["base_dt", "station_id"], "left")
             .join(bikes_moved(moves), ["base_dt", "station_id"], "left").fillna(0, ["need_at_open", "moved"])
             .groupBy("base_dt").agg(lacking(F.col("stock")).alias("short_without"),
                                     lacking(F.col("stock") + F.col("moved")).alias("short_with")))
    return days.join(short, "base_dt").select("base_dt", "moves", "bikes", "bike_km", "short_without", "short_with")


def run_rebalancing_effect(spark: SparkSession, root: str) -> DataFrame:
    """What each day's plan would have changed for the bikes lacking at opening."""
    t = RawTables(spark, root)
    return rebalancing_effect(t.trips, t.stations, t.status)
