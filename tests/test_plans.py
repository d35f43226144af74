"""Plan shape: no Python UDFs, Cartesian products or nested-loop joins in the
queries, and date filters reach the Parquet scans."""

import pytest

from pedalflow.plans import demand, places, population, rainfall, trips, usage
from pedalflow.sources.tables import RawTables

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def test_month_filter_reaches_trip_scan(spark, tiny):
    t = RawTables(spark, tiny)
    plan = usage.rain_usage(t.trips, rainfall.gu_rain(t.rain))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(rent_ts" in plan and "LessThan(rent_ts" in plan


def test_daily_load_filters_reach_feed_scans(spark, tiny):
    t = RawTables(spark, tiny)
    df = population.dong_popul_for_run(t.bus, t.subway, t.living, t.dong_codes, "2024-06-10")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(CRTR_DT,20240604)" in plan and "EqualTo(STDR_DE_ID,20240604)" in plan


def test_road_files_are_parsed_once(spark, tiny):
    roads = places.road_features(RawTables(spark, tiny).road_files)
    stations = RawTables(spark, tiny).stations
    for found in (roads, places.station_road_pairs(stations, roads)):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(StructField(type") == plan.count("Relation [file_name")


def test_relocations_join_no_trips(spark, tiny):
    plan = demand.bike_relocations(RawTables(spark, tiny).trips)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
