"""Property tests: the hourly unpivot keeps every value, and the station usage
mart obeys its counting laws, on generated inputs with nulls and copies."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pedalflow.operators.reshape import unpivot_hours
from pedalflow.plans.usage import station_usage
from pedalflow.sources import schemas

HOURLY = st.one_of(st.none(), st.integers(min_value=0, max_value=500).map(float))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(HOURLY, min_size=24, max_size=24), min_size=1, max_size=8))
def test_unpivot_gives_24_rows_and_keeps_totals(spark, rows):
    data = [{"CRTR_DT": "20240601", "ADMDONG_ID": f"{i:07d}",
             **{f"{schemas.BUS_PREFIX}{h}HH": v for h, v in zip(schemas.HOURS, vals)},
             "batch_dt": dt.date(2024, 6, 7)} for i, vals in enumerate(rows)]
    df = spark.createDataFrame(data, schemas.BUS_BOARDINGS)
    long = unpivot_hours(df, ["CRTR_DT", "ADMDONG_ID"], schemas.BUS_PREFIX, "bus_popul").collect()
    assert len(long) == 24 * len(rows)
    want = sum(v for vals in rows for v in vals if v is not None)
    assert sum(r.bus_popul for r in long if r.bus_popul is not None) == want
    assert sum(1 for r in long if r.bus_popul is None) == sum(1 for vals in rows for v in vals if v is None)
    for i, vals in enumerate(rows):
        got = {r.base_tm: r.bus_popul for r in long if r.ADMDONG_ID == f"{i:07d}"}
        assert got == dict(zip(schemas.HOURS, vals))


STATION = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
TRIP = st.tuples(STATION, STATION, st.integers(min_value=1, max_value=3))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TRIP, min_size=1, max_size=30))
def test_station_usage_laws(spark, trips):
    # Each generated trip appears one to three times, as repeated landings do.
    rows = [(i, rent, ret) for i, (rent, ret, copies) in enumerate(trips) for _ in range(copies)]
    df = spark.createDataFrame(rows, "trip_id long, rent_station_id long, return_station_id long")
    out = station_usage(df).collect()
    assert sum(r.rent_amt for r in out) == sum(1 for rent, _, _ in trips if rent is not None)
    assert sum(r.return_amt for r in out) == sum(1 for _, ret, _ in trips if ret is not None)
    ids = {s for rent, ret, _ in trips for s in (rent, ret) if s is not None}
    assert {r.station_id for r in out} == ids
    assert all(r.rent_amt is not None and r.return_amt is not None for r in out)
