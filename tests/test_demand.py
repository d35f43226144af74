"""Demand analytics equal their SQL definitions; approximate ones stay in bounds."""

import math

import pytest

from pedalflow.plans import demand
from tests.conftest import assert_same, duck_for

CASES = [
    ("station_hourly_demand", demand.run_station_hourly_demand, demand.STATION_HOURLY_DEMAND_SQL),
    ("station_rebalance_need", demand.run_station_rebalance_need, demand.STATION_REBALANCE_NEED_SQL),
    ("bike_relocations", demand.run_bike_relocations, demand.BIKE_RELOCATIONS_SQL),
    ("od_flows", demand.run_od_flows, demand.OD_FLOWS_SQL),
    ("od_top_routes", demand.run_od_top_routes, demand.OD_TOP_ROUTES_SQL),
    ("rolling_7day_station_usage", demand.run_rolling_7day_station_usage, demand.ROLLING_7DAY_STATION_USAGE_SQL),
    ("monthly_station_rank", demand.run_monthly_station_rank, demand.MONTHLY_STATION_RANK_SQL),
    ("weekday_hour_profile", demand.run_weekday_hour_profile, demand.WEEKDAY_HOUR_PROFILE_SQL),
    ("offday_hour_profile", demand.run_offday_hour_profile, demand.OFFDAY_HOUR_PROFILE_SQL),
    ("dong_usage_vs_population", demand.run_dong_usage_vs_population, demand.DONG_USAGE_VS_POPULATION_SQL),
    ("usage_rollup", demand.run_usage_rollup, demand.USAGE_ROLLUP_SQL),
    ("trip_duration_histogram", demand.run_trip_duration_histogram, demand.TRIP_DURATION_HISTOGRAM_SQL),
    ("user_type_mix", demand.run_user_type_mix, demand.USER_TYPE_MIX_SQL),
    ("bike_daily_utilization", demand.run_bike_daily_utilization, demand.BIKE_DAILY_UTILIZATION_SQL),
    ("trip_distance_check", demand.run_trip_distance_check, demand.TRIP_DISTANCE_CHECK_SQL),
    ("station_net_flow_profile", demand.run_station_net_flow_profile, demand.STATION_NET_FLOW_PROFILE_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, name, run, sql):
    root = request.getfixturevalue(scale)
    assert_same(run(spark, root), duck_for(root), sql)


def test_approx_distinct_bikes_error(spark, sf001):
    got = {r.station_id: r.bikes for r in demand.run_approx_distinct_bikes(spark, sf001).collect()}
    exact = dict(duck_for(sf001).sql(
        "SELECT rent_station_id, count(DISTINCT bike_no) FROM bike_trips "
        "WHERE rent_station_id IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    rel = [(got[s] - exact[s]) / exact[s] for s in exact]
    assert math.sqrt(sum(x * x for x in rel) / len(rel)) <= 0.05
    assert max(abs(x) for x in rel) <= 0.25


def test_duration_quantiles_positions(spark, sf001):
    con = duck_for(sf001)
    rows = con.sql("SELECT rent_station_id, list(use_minutes ORDER BY use_minutes) FROM "
                   "(SELECT DISTINCT trip_id, rent_station_id, use_minutes FROM bike_trips "
                   "WHERE rent_station_id IS NOT NULL AND use_minutes IS NOT NULL) GROUP BY 1").fetchall()
    values = dict(rows)
    got = demand.run_trip_duration_quantiles(spark, sf001).collect()
    assert {r.station_id for r in got} == set(values)
    for r in got:
        vals = values[r.station_id]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(p - target) <= 0.01 * n + 1 for p in positions), (r.station_id, q, v)
