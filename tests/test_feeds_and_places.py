"""Population, rainfall, spatial and dashboard queries equal their SQL definitions."""

import pytest

from pedalflow.plans import dashboard, places, population, rainfall
from pedalflow.sources.tables import RawTables
from tests.conftest import assert_same, duck_for

CASES = [
    ("dong_code_dim", lambda s, r: population.dong_code_dim(RawTables(s, r).dong_codes), population.DONG_CODE_DIM_SQL),
    ("dong_popul_fact", population.run_dong_popul_fact, population.DONG_POPUL_FACT_SQL),
    ("dong_popul_daily_load", population.run_dong_popul_daily_load, population.DONG_POPUL_DAILY_LOAD_SQL),
    ("gu_population_hourly", population.run_gu_population_hourly, population.GU_POPULATION_HOURLY_SQL),
    ("feed_completeness", population.run_feed_completeness, population.FEED_COMPLETENESS_SQL),
    ("gu_rain_fact", rainfall.run_gu_rain_fact, rainfall.GU_RAIN_FACT_SQL),
    ("gu_rain_daily_load", rainfall.run_gu_rain_daily_load, rainfall.GU_RAIN_DAILY_LOAD_SQL),
    ("gu_daily_rain", rainfall.run_gu_daily_rain, rainfall.GU_DAILY_RAIN_SQL),
    ("rain_gauge_coverage", rainfall.run_rain_gauge_coverage, rainfall.RAIN_GAUGE_COVERAGE_SQL),
    ("hourly_rain_usage", rainfall.run_hourly_rain_usage, rainfall.HOURLY_RAIN_USAGE_SQL),
    ("dry_trips", rainfall.run_dry_trips, rainfall.DRY_TRIPS_SQL),
    ("facility_points_load", places.run_facility_points_load, places.FACILITY_POINTS_LOAD_SQL),
    ("road_features_load", places.run_road_features_load, places.ROAD_FEATURES_LOAD_SQL),
    ("station_master_load", places.run_station_master_load, places.STATION_MASTER_LOAD_SQL),
    ("station_poi_pairs", places.run_station_poi_pairs, places.STATION_POI_PAIRS_SQL),
    ("station_road_pairs", places.run_station_road_pairs, places.STATION_ROAD_PAIRS_SQL),
    ("station_near", places.run_station_near, places.STATION_NEAR_SQL),
    ("facilities_within_radius", places.run_facilities_within_radius, places.FACILITIES_WITHIN_RADIUS_SQL),
    ("nearest_subway_distance", places.run_nearest_subway_distance, places.NEAREST_SUBWAY_DISTANCE_SQL),
    ("station_crowding", places.run_station_crowding, places.STATION_CROWDING_SQL),
    ("station_count", dashboard.run_station_count, dashboard.STATION_COUNT_SQL),
    ("total_usage", dashboard.run_total_usage, dashboard.TOTAL_USAGE_SQL),
    ("top_stations", dashboard.run_top_stations, dashboard.TOP_STATIONS_SQL),
    ("rain_response", dashboard.run_rain_response, dashboard.RAIN_RESPONSE_SQL),
    ("monthly_series", dashboard.run_monthly_series, dashboard.MONTHLY_SERIES_SQL),
    ("hourly_series", dashboard.run_hourly_series, dashboard.HOURLY_SERIES_SQL),
    ("life_vs_usage", dashboard.run_life_vs_usage, dashboard.LIFE_VS_USAGE_SQL),
    ("subway_vs_usage", dashboard.run_subway_vs_usage, dashboard.SUBWAY_VS_USAGE_SQL),
    ("bus_vs_usage", dashboard.run_bus_vs_usage, dashboard.BUS_VS_USAGE_SQL),
    ("transport_vs_usage", dashboard.run_transport_vs_usage, dashboard.TRANSPORT_VS_USAGE_SQL),
    ("neighborhood_vs_usage", dashboard.run_neighborhood_vs_usage, dashboard.NEIGHBORHOOD_VS_USAGE_SQL),
    ("education_vs_usage", dashboard.run_education_vs_usage, dashboard.EDUCATION_VS_USAGE_SQL),
    ("transport_around", dashboard.run_transport_around, dashboard.TRANSPORT_AROUND_SQL),
    ("neighborhood_around", dashboard.run_neighborhood_around, dashboard.NEIGHBORHOOD_AROUND_SQL),
    ("education_around", dashboard.run_education_around, dashboard.EDUCATION_AROUND_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, name, run, sql):
    root = request.getfixturevalue(scale)
    assert_same(run(spark, root), duck_for(root), sql)
