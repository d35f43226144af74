"""Rebalancing plans and new sites against plain sequential versions."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from contextlib import contextmanager

import pytest

from pedalflow.operators import matching
from pedalflow.operators.matching import move_in_order
from pedalflow.plans import demand, expansion, rebalancing
from pedalflow.plans.places import facility_points, haversine_sql
from pedalflow.session import scratch_tables
from pedalflow.sources import schemas
from tests.conftest import data_dir, duck_for, rows_of


def plain_moves(pairs: list[tuple]) -> list[tuple]:
    """(day, giver, taker, distance, spare, lack) in order of distance, one after another."""
    spare, lack, moves = {}, {}, []
    for day, a, b, distance, s, n in sorted(pairs, key=lambda x: (x[3], x[1], x[2])):
        s, n = spare.get((day, a), s), lack.get((day, b), n)
        bikes = min(s, n)
        spare[day, a], lack[day, b] = s - bikes, n - bikes
        if bikes:
            moves.append((day, a, b, bikes, distance))
    return sorted(moves)


def test_moves_equal_the_sequential_version(spark):
    rng = random.Random(4)
    spare, lack = [{(d, k): rng.randint(0, 9) for d in range(3) for k in range(25)} for _ in range(2)]
    pairs = [(d, a, 100 + b, float(rng.randint(1, 12)), spare[d, a], lack[d, b])
             for d in range(3) for a in range(25) for b in range(25) if rng.random() < 0.4]
    table = spark.createDataFrame(pairs, "day int, a int, b int, km double, spare int, lack int")
    got = move_in_order(table, ["day", "a"], ["day", "b"], ["km", "a", "b"]).select("day", "a", "b", "moved", "km")
    assert sorted(map(tuple, got.collect())) == plain_moves(pairs)
    assert move_in_order(table.limit(0), ["day", "a"], ["day", "b"], ["km", "a", "b"]).isEmpty()


@pytest.mark.parametrize("last", [0, 40])
def test_moves_are_the_same_however_many_pairs_are_left_for_one_task(spark, monkeypatch, last):
    rng = random.Random(6)
    spare, lack = [{k: rng.randint(0, 9) for k in range(12)} for _ in range(2)]
    pairs = [(1, a, 100 + b, float(rng.randint(1, 12)), spare[a], lack[b])
             for a in range(12) for b in range(12) if rng.random() < 0.7]
    table = spark.createDataFrame(pairs, "day int, a int, b int, km double, spare int, lack int")
    monkeypatch.setattr(matching, "LAST_PAIRS", last)
    got = move_in_order(table, ["day", "a"], ["day", "b"], ["km", "a", "b"]).select("day", "a", "b", "moved", "km")
    assert sorted(map(tuple, got.collect())) == plain_moves(pairs)


def test_a_chain_of_moves_does_not_take_a_round_each(spark, monkeypatch):
    # Each pair shares its giver or its taker with the one before, so it is open until that one is settled.
    pairs = [(1, (k + 1) // 2, 100 + k // 2, float(k), 50, 20 if k < 2 else 50) for k in range(40)]
    saved = []

    @contextmanager
    def counted(*args):
        with scratch_tables(*args) as save:
            yield lambda df: saved.append(1) or save(df)

    monkeypatch.setattr(matching, "scratch_tables", counted)
    table = spark.createDataFrame(pairs, "day int, a int, b int, km double, spare int, lack int")
    got = move_in_order(table, ["day", "a"], ["day", "b"], ["km", "a", "b"]).select("day", "a", "b", "moved", "km")
    assert sorted(map(tuple, got.collect())) == plain_moves(pairs)
    assert len(saved) < 5


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_plan_and_effect(spark, scale):
    root = data_dir(scale)
    con = duck_for(root)
    con.execute(f"CREATE TABLE need AS {demand.STATION_REBALANCE_NEED_SQL}")
    openings = con.execute("""
        SELECT p.station_id, dt, stock, coalesce(n.need_at_open, 0), coalesce(o.need_at_open, 0), lon, lat
        FROM (SELECT station_id, CAST(ts AS DATE) + 1 AS dt, arg_max(bikes_available, ts) AS stock FROM station_status
              WHERE bikes_available IS NOT NULL GROUP BY 1, 2) p
        JOIN (SELECT DISTINCT station_id, lon, lat FROM bike_stations
              WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT (lon = 0 AND lat = 0)) s USING (station_id)
        LEFT JOIN need n ON n.station_id = p.station_id AND n.base_dt = dt - 7
        LEFT JOIN need o ON o.station_id = p.station_id AND o.base_dt = dt
        WHERE dt - 7 IN (SELECT base_dt FROM need)""").fetchall()
    km = con.execute(f"""
        SELECT a.station_id, b.station_id, {haversine_sql('a.lon', 'a.lat', 'b.lon', 'b.lat')} * 3963.2 / 0.621371
        FROM (SELECT DISTINCT station_id, lon, lat FROM bike_stations) a,
             (SELECT DISTINCT station_id, lon, lat FROM bike_stations) b""").fetchall()
    km = {(a, b): x for a, b, x in km if x is not None and x <= 2}
    days = defaultdict(list)
    for station, day, *rest in openings:
        days[day].append((station, *rest))
    pairs = [(day, a[0], b[0], km[a[0], b[0]], a[1] - a[2], b[2] - b[1]) for day, own in days.items()
             for a in own if a[1] > a[2] for b in own if b[1] < b[2] and (a[0], b[0]) in km]
    want = plain_moves(pairs)
    t = [spark.read.parquet(f"{root}/{x}.parquet") for x in ("bike_trips", "bike_stations", "station_status")]
    got = rows_of(rebalancing.rebalancing_plan(*t))
    assert [x[:4] for x in sorted(got)] == [x[:4] for x in want]
    assert all(math.isclose(a[4], b[4], abs_tol=1e-5) for a, b in zip(sorted(got), want))

    with_trips = {x for x, in con.execute("SELECT DISTINCT CAST(rent_ts AS DATE) FROM bike_trips").fetchall()}
    effect = []
    for day in sorted({x[0] for x in want} & with_trips):
        own = [x for x in want if x[0] == day]
        change = defaultdict(int)
        for _, a, b, bikes, _ in own:
            change[a] -= bikes
            change[b] += bikes
        short = [sum(max(0, x[3] - x[1] - (change[x[0]] if moved else 0)) for x in days[day]) for moved in (0, 1)]
        effect.append((day, len(own), sum(x[3] for x in own), sum(x[3] * x[4] for x in own), *short))
    found = sorted(map(tuple, rebalancing.rebalancing_effect(*t).collect()))
    assert [(x[:3], x[4:]) for x in found] == [(x[:3], x[4:]) for x in effect]
    assert all(math.isclose(a[3], b[3], rel_tol=1e-6) and a[4] - a[5] <= a[2] for a, b in zip(found, effect))
    assert want and effect


def plain_cover(near: dict[int, set[int]]) -> list[tuple[int, int]]:
    left, chosen = set().union(*near.values()), []
    while left:
        site = min(near, key=lambda x: (-len(near[x] & left), x))
        chosen.append((site, len(near[site] & left)))
        left -= near[site]
    return chosen


@pytest.mark.parametrize("km", [0.5, 0.05])
def test_new_sites(spark, odd, km):
    con = duck_for(odd)
    points = {r.poi_id: (r.lon, r.lat) for r in facility_points(spark.read.parquet(f"{odd}/facility_points.parquet")).collect()}
    stations = con.execute("SELECT DISTINCT lon, lat FROM bike_stations WHERE lon IS NOT NULL AND lat IS NOT NULL "
                           "AND NOT (lon = 0 AND lat = 0)").fetchall()
    theta = km * 0.621371 / 3963.2

    def close(a, b):
        x, y = math.radians(b[1] - a[1]), math.radians(b[0] - a[0])
        h = math.sin(x / 2) ** 2 + math.cos(math.radians(a[1])) * math.cos(math.radians(b[1])) * math.sin(y / 2) ** 2
        return 2 * math.asin(min(1, math.sqrt(h))) <= theta

    unserved = {k for k, x in points.items() if not any(close(s, x) for s in stations)}
    near = {k: {j for j in unserved if k == j or close(x, points[j])} for k, x in points.items()}
    want = [(k, site, *points[site], gain) for k, (site, gain) in enumerate(plain_cover(near), 1)]
    tables = [spark.read.parquet(f"{odd}/{x}.parquet") for x in ("bike_stations", "facility_points")]
    got = expansion.new_station_sites(tables[0], facility_points(tables[1]), km)
    assert sorted(map(tuple, got.collect())) == want


def test_dense_stations_are_paired_with_close_ones_first(spark, monkeypatch):
    rng = random.Random(3)
    places = {k: (127 + rng.random() / 60, 37.5 + rng.random() / 80) for k in range(240)}
    stock = {k: (rng.randint(0, 9), rng.randint(0, 9)) for k in places}
    stations = spark.createDataFrame([(k, "", "", "", "", *x, 1, None) for k, x in places.items()], schemas.STATIONS)
    openings = spark.createDataFrame([(day, k, *x) for k, x in stock.items() for day in (1, 2)],
                                     "base_dt int, station_id bigint, stock bigint, expected bigint")
    paired = []

    def counted(pairs, *args):
        paired.append(pairs.count())
        return move_in_order(pairs, *args)

    monkeypatch.setattr(rebalancing, "STATIONS_AT_ONCE", 4, raising=False)
    monkeypatch.setattr(rebalancing, "move_in_order", counted)
    got = sorted(map(tuple, rebalancing.plan_moves(openings, stations).collect()))

    def km(a, b):
        (x, y), (u, v) = (map(math.radians, places[k]) for k in (a, b))
        h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
        return 2 * math.asin(math.sqrt(h)) * 3963.2 / 0.621371

    pairs = [(day, a, b, km(a, b), s - n, m - r) for day in (1, 2) for a, (s, n) in stock.items() if s > n
             for b, (r, m) in stock.items() if r < m and km(a, b) <= 2]
    want = plain_moves(pairs)
    assert [x[:4] for x in got] == [x[:4] for x in want]
    assert sum(paired) < len(pairs) / 4
