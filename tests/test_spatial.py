"""The grid radius join equals a brute-force distance filter, including points
near the antimeridian and the poles, and plans without nested loops."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pedalflow.functions.geo import km_to_radians
from pedalflow.operators.spatial import nearest_point, radius_join


def haversine(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + \
        math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * math.asin(min(1.0, math.sqrt(h)))


def brute(centres, points, km):
    theta = km_to_radians(km)
    return sorted((c[0], p[0]) for c in centres for p in points
                  if None not in (c[1], c[2], p[1], p[2]) and haversine(c[1], c[2], p[1], p[2]) <= theta + 1e-15)


def grid(spark, centres, points, km, hot_cell_pairs=50_000_000):
    c = spark.createDataFrame(centres, "cid long, c_lon double, c_lat double")
    p = spark.createDataFrame(points, "pid long, p_lon double, p_lat double")
    return sorted((r.cid, r.pid) for r in radius_join(c, p, km, hot_cell_pairs=hot_cell_pairs).collect())


# Made-up coordinates for the test: a few anchors near the antimeridian, the
# poles and the equator, with small offsets so many pairs fall near the radius.
ANCHORS = [(179.99, 10.0), (-179.99, 10.0), (0.0, 89.99), (120.0, -89.995), (126.98, 37.56), (0.0, 0.0)]
offset = st.floats(min_value=-0.05, max_value=0.05, allow_nan=False)
point = st.tuples(st.sampled_from(ANCHORS), offset, offset)


def _wrap(lon):
    return ((lon + 180.0) % 360.0) - 180.0


def _mk(items, start):
    return [(start + i, _wrap(a[0] + dx), max(-90.0, min(90.0, a[1] + dy))) for i, (a, dx, dy) in enumerate(items)]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(point, min_size=1, max_size=12), st.lists(point, min_size=1, max_size=25),
       st.sampled_from([0.5, 2.0, 5.0]), st.sampled_from([200_000, 2]))
def test_grid_join_equals_brute_force(spark, cs, ps, km, hot):
    centres, points = _mk(cs, 0), _mk(ps, 1000)
    assert grid(spark, centres, points, km, hot) == brute(centres, points, km)


def test_hot_cell_is_split_without_losing_pairs(spark):
    # Made-up points for the test: many at one spot, so one cell is hot.
    centres = [(i, 127.0 + i * 1e-4, 37.5) for i in range(5)]
    points = [(1000 + i, 127.0 + (i % 7) * 1e-4, 37.5 + (i % 5) * 1e-4) for i in range(300)]
    assert grid(spark, centres, points, 2.0, hot_cell_pairs=20) == brute(centres, points, 2.0)


def test_boundary_zero_distance_and_nulls(spark):
    theta_deg = math.degrees(km_to_radians(2.0))
    centres = [(1, 127.0, 37.5), (2, None, 37.5)]
    points = [(10, 127.0, 37.5),                      # zero distance
              (11, 127.0, 37.5 + theta_deg * 0.999),  # just inside along the meridian
              (12, 127.0, 37.5 + theta_deg * 1.001),  # just outside
              (13, None, None)]
    assert grid(spark, centres, points, 2.0) == [(1, 10), (1, 11)]


def test_nearest_point_equals_brute_force(spark):
    centres = [(1, 127.0, 37.5), (2, 126.5, 37.0), (3, -70.0, -33.0), (4, None, 1.0)]
    points = [(10, 127.01, 37.5), (11, 126.9, 37.4), (12, 2.35, 48.85), (13, 127.01, 37.5)]
    c = spark.createDataFrame(centres, "cid long, c_lon double, c_lat double")
    p = spark.createDataFrame(points, "pid long, p_lon double, p_lat double")
    got = {r.cid: r.pid for r in nearest_point(c, p, "cid", "pid").collect()}
    want = {}
    for cid, lon, lat in centres:
        if lon is None:
            continue
        best = min(points, key=lambda q: (haversine(lon, lat, q[1], q[2]), q[0]))
        want[cid] = best[0]
    assert got == want


def test_radius_join_plan_has_no_nested_loop(spark):
    c = spark.createDataFrame([(1, 127.0, 37.5)], "cid long, c_lon double, c_lat double")
    p = spark.createDataFrame([(2, 127.0, 37.5)], "pid long, p_lon double, p_lat double")
    plan = radius_join(c, p, 2.0)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_point_search_box_keeps_every_point_inside(spark):
    from pedalflow.plans.places import facilities_within_radius
    # Made-up points for the test around three centres: mid latitude, the antimeridian and a pole.
    for lon0, lat0 in [(127.0, 37.5), (179.995, 10.0), (45.0, 89.995)]:
        pts = [(i, "park", "p", ((lon0 + dx + 180) % 360) - 180, max(-90.0, min(90.0, lat0 + dy)))
               for i, (dx, dy) in enumerate((a * 0.007, b * 0.007) for a in range(-4, 5) for b in range(-4, 5))]
        df = spark.createDataFrame(pts, "poi_id long, category string, name string, lon double, lat double")
        got = sorted(r.poi_id for r in facilities_within_radius(df, lon0, lat0, 2.0).collect())
        want = sorted(p[0] for p in pts if haversine(lon0, lat0, p[3], p[4]) <= km_to_radians(2.0))
        assert got == want and want
