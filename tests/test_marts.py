"""The usage marts and trip-level tables equal their SQL definitions."""

import pytest

from pedalflow.plans import trips, usage
from pedalflow.sources.tables import RawTables
from tests.conftest import assert_same, duck_for

CASES = [
    ("station_usage", lambda t: usage.station_usage(t.trips), usage.STATION_USAGE_SQL),
    ("month_usage", lambda t: usage.month_usage(t.trips), usage.MONTH_USAGE_SQL),
    ("time_usage", lambda t: usage.time_usage(t.trips), usage.TIME_USAGE_SQL),
    ("month_time_usage", lambda t: usage.month_time_usage(t.trips), usage.MONTH_TIME_USAGE_SQL),
    ("popul_usage", usage.popul_usage_from, usage.POPUL_USAGE_SQL),
    ("rain_usage", lambda t: usage.rain_usage(t.trips, usage.gu_rain(t.rain)), usage.RAIN_USAGE_SQL),
    ("trip_calendar_features", lambda t: trips.trip_calendar_features(t.trips, t.holidays),
     trips.TRIP_CALENDAR_FEATURES_SQL),
    ("holiday_calendar", lambda t: trips.holiday_calendar(t.trips, t.holidays), trips.HOLIDAY_CALENDAR_SQL),
    ("trip_quality_report", lambda t: trips.trip_quality_report(t.trips, t.stations),
     trips.TRIP_QUALITY_REPORT_SQL),
    ("trip_history_load", lambda t: trips.split_valid_trips(t.trips)[0], trips.TRIP_HISTORY_LOAD_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, name, build, sql):
    root = request.getfixturevalue(scale)
    assert_same(build(RawTables(spark, root)), duck_for(root), sql)
