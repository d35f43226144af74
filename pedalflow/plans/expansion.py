"""Where to build: places with many facilities around them that no station serves yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.operators.matching import cover_in_order
from pedalflow.operators.ranking import number_rows
from pedalflow.operators.spatial import radius_join
from pedalflow.plans.places import facility_points, station_master, station_poi_pairs
from pedalflow.sources.tables import RawTables
from pedalflow.session import work_dir

SERVED_RADIUS_KM = 0.5


def new_station_sites(stations: DataFrame, points: DataFrame, km: float = SERVED_RADIUS_KM) -> DataFrame:
    """Sites for new stations among the facility points, until a station or a site lies within ``km`` of each point.

    Sites are chosen one after another, each time the one with most unserved
    points near it.  Columns: ``rank, poi_id, lon, lat, gain``.
    """
    work_dir(points.sparkSession)
    points = points.checkpoint()
    served = station_poi_pairs(station_master(stations).where("has_point"), points, km).select("poi_id").distinct()
    unserved = points.join(served, "poi_id", "left_anti").select(
        F.col("poi_id").alias("point_id"), F.col("lon").alias("p_lon"), F.col("lat").alias("p_lat")).checkpoint()
    sites = points.select("poi_id", F.col("lon").alias("c_lon"), F.col("lat").alias("c_lat"))
    chosen = cover_in_order(radius_join(sites, unserved, km), "poi_id", "point_id")
    ranked = number_rows(chosen, [F.desc("gain"), F.col("poi_id")])
    return ranked.join(points.select("poi_id", "lon", "lat"), "poi_id").select("rank", "poi_id", "lon", "lat", "gain")


def run_new_station_sites(spark: SparkSession, root: str, km: float = SERVED_RADIUS_KM) -> DataFrame:
    """Proposed sites for new stations, best first."""
    t = RawTables(spark, root)
    return new_station_sites(t.stations, facility_points(t.facility_points), km)
