"""Hand-built edge cases: ties and short inputs in rankings, the dry-day rule,
null hours in the unpivot, split and unknown codes, gauge-name suffixes,
readers for CSV, JSON arrays and API envelopes, and both road geometries."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from pedalflow.plans import dashboard, places, population, rainfall
from pedalflow.sources import feeds, schemas


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_top_stations_tie_breaks_and_short_input(spark):
    usage = spark.createDataFrame(
        [(5, 10, 1), (3, 10, 1), (4, 10, 2), (9, 9, 100)], "station_id long, rent_amt long, return_amt long")
    got = [tuple(r) for r in dashboard.top_stations(usage, 3).collect()]
    assert got == [(1, 4, 10, 2), (2, 3, 10, 1), (3, 5, 10, 1)]
    assert [r.station_id for r in dashboard.top_stations(usage.limit(0), 3).collect()] == []
    assert len(dashboard.top_stations(usage.where("station_id = 9"), 3).collect()) == 1


def _rain(spark, rows):
    return spark.createDataFrame([(dt.date(2024, 6, d), u, r) for d, u, r in rows],
                                 "base_dt date, usage_amt long, rain_amt double")


def test_rain_response_rules(spark):
    rows = [(1, 10, 0.0), (2, 11, 10.0), (3, 12, 9.5), (4, 13, 0.0), (5, 14, None)]
    got = [(r.position, r.base_dt.day, r.rain_label) for r in dashboard.rain_response(_rain(spark, rows)).collect()]
    assert got == [(1, 1, "0.0"), (2, 3, "9.5"), (3, 2, "10.0")]
    wet_only = dashboard.rain_response(_rain(spark, [(2, 1, 1.0), (3, 1, 0.5)])).collect()
    assert [r.rain_label for r in wet_only] == ["0.5", "1.0"]
    dry_only = dashboard.rain_response(_rain(spark, [(7, 1, 0.0), (6, 1, 0.0)])).collect()
    assert [r.base_dt.day for r in dry_only] == [6]


def _transit_row(prefix, date, code, values):
    return {"CRTR_DT": date, "ADMDONG_ID": code, **{f"{prefix}{h}HH": values.get(h) for h in schemas.HOURS},
            "batch_dt": dt.date(2024, 6, 20)}


def test_unpivot_keeps_null_hours_and_remaps_codes(spark):
    # Made-up feed rows: one code shared by two neighbourhoods, one unknown code.
    bus = spark.createDataFrame([_transit_row(schemas.BUS_PREFIX, "20240601", "0100001", {"00": 3.0, "23": 4.0}),
                                 _transit_row(schemas.BUS_PREFIX, "20240601", "9999999", {"05": 1.0})],
                                schemas.BUS_BOARDINGS)
    codes = spark.createDataFrame([("0100001", "01000010", "가동", "101"), ("0100001", "01000011", "나동", "101")],
                                  schemas.DONG_CODES)
    long = population.transit_hourly(bus, schemas.BUS_PREFIX, "bus_popul", codes)
    rows = long.collect()
    assert len(rows) == 24 * 2 + 24
    known = [r for r in rows if r.dong_cd == "01000010"]
    assert len(known) == 24 and {r.base_tm for r in known} == set(schemas.HOURS)
    assert {(r.base_tm, r.bus_popul) for r in known if r.bus_popul is not None} == {("00", 3.0), ("23", 4.0)}
    assert sum(1 for r in rows if r.dong_cd is None) == 24


def test_district_gauge_suffix_and_time_split(spark):
    # Made-up gauge readings around the district-office suffix rule.
    readings = spark.createDataFrame([
        ("1", "가온구청", "101", "가온구", "0.5", "2024-06-01 23:50", dt.date(2024, 6, 2)),
        ("2", "가온구청 ", "101", "가온구", "1", "2024-06-01 23:50", dt.date(2024, 6, 2)),
        ("3", "구청앞", "101", "가온구", "1", "2024-06-01 23:50", dt.date(2024, 6, 2)),
        ("4", None, "101", "가온구", "1", "2024-06-01 23:50", dt.date(2024, 6, 2)),
        ("5", "나래구청", "102", "나래구", "", "2024-06-02", dt.date(2024, 6, 3)),
        ("1", "가온구청", "101", "가온구", "0.5", "2024-06-01 23:50", dt.date(2024, 6, 5)),
    ], schemas.RAIN_READINGS)
    got = sorted((r.gu_cd, r.base_dt, r.base_tm, r.rain_amt) for r in rainfall.gu_rain(readings).collect())
    assert got == [("101", "2024-06-01", "23:50", 0.5), ("102", "2024-06-02", None, None)]


def test_csv_keeps_codes_as_text(spark):
    # A made-up code list for the test.
    path = os.path.join(_tmp(), "codes.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("H_SDNG_CD,H_DNG_CD,H_DNG_NM,RESD_CD\n0100001,01000010, 가동 ,011\n")
    dim = population.dong_code_dim(feeds.scan_csv(spark, path)).collect()
    assert [tuple(r) for r in dim] == [("0100001", "01000010", " 가동 ", "011")]


def test_json_array_and_api_pages(spark):
    # Made-up feed rows and API pages for the test.
    base = _tmp()
    with open(os.path.join(base, "life.json"), "w", encoding="utf-8") as f:
        json.dump([{"STDR_DE_ID": "20240601", "TMZON_PD_SE": "00", "ADSTRD_CODE_SE": "01000010",
                    "TOT_LVPOP_CO": "12.5"}, {"STDR_DE_ID": "20240601", "TMZON_PD_SE": "01",
                                              "ADSTRD_CODE_SE": "01000010", "TOT_LVPOP_CO": None}], f, indent=2)
    rows = feeds.scan_json_array(spark, os.path.join(base, "life.json"), schemas.LIVING_POPULATION).collect()
    assert [(r.TMZON_PD_SE, r.TOT_LVPOP_CO) for r in rows] == [("00", "12.5"), ("01", None)]
    pages = os.path.join(base, "pages")
    os.makedirs(pages)
    svc = "SPOP_LOCAL_RESD_DONG"
    with open(os.path.join(pages, "p.json"), "w", encoding="utf-8") as f:
        f.write(json.dumps({svc: {"list_total_count": 2, "row": [{"STDR_DE_ID": "20240601"}] * 2}}) + "\n")
        f.write(json.dumps({svc: {"list_total_count": 2}}) + "\n")
        f.write(json.dumps({svc: {"list_total_count": 2, "row": []}}) + "\n")
    row_type = schemas.LIVING_POPULATION
    assert feeds.scan_api_pages(spark, pages, svc, row_type).count() == 2


def _feature(name, gtype, coords):
    props = {p: "" for p in places.ROAD_PROPERTIES}
    props.update({"ROAD_ID": name, "LINK_L": "327", "MIN_X": "127.0"})
    return json.dumps({"type": "Feature", "id": name, "geometry": {"type": gtype, "coordinates": coords},
                       "properties": props})


def test_road_files_both_geometries(spark):
    # Made-up road files for the test; d.json is deliberately broken JSON.
    files = spark.createDataFrame([
        ("a.json", _feature("A", "LineString", [[127.0, 37.5], [127.001, 37.5]])),
        ("b.json", _feature("B", "MultiLineString", [[[127.0, 37.5], [127.002, 37.5]], [[127.1, 37.6]]])),
        ("c.json", _feature("C", "Point", [127.0, 37.5])),
        ("d.json", "{not json"),
        ("e.json", _feature("E", "LineString", [])),
    ], "file_name string, body string")
    roads, quarantine = places.split_road_files(files)
    got = {r.file_name: r for r in roads.collect()}
    assert set(got) == {"a.json", "b.json"}
    assert got["a.json"].parts == [[[127.0, 37.5], [127.001, 37.5]]] and got["a.json"].vertices == 2
    assert len(got["b.json"].parts) == 2 and got["b.json"].vertices == 3
    assert got["a.json"].name is None and got["a.json"].link_len_m == 327
    reasons = {r.file_name: r.reason for r in quarantine.collect()}
    assert reasons == {"c.json": "unsupported_geometry", "d.json": "unparsable", "e.json": "no_vertices"}


def test_road_pairs_need_every_vertex_inside(spark):
    stations = spark.createDataFrame([(1, 127.0, 37.5)], "station_id long, lon double, lat double")
    roads = spark.createDataFrame([("in.json", "IN", [[[127.0, 37.5], [127.01, 37.5]]]),
                                   ("part.json", "PART", [[[127.0, 37.5]], [[127.5, 37.5]]])],
                                  "file_name string, road_id string, parts array<array<array<double>>>")
    got = [r.file_name for r in places.station_road_pairs(stations, roads).collect()]
    assert got == ["in.json"]


def test_facility_points_quarantine(spark):
    # Made-up facility documents for the test, several deliberately unusable.
    docs = spark.createDataFrame([
        (1, "PARK", "공원", {"type": "Point", "coordinates": [127.0, 37.5]}),
        (2, "PARK", "", {"type": "Point", "coordinates": [127.0]}),
        (3, "ZOO", "동물원", {"type": "Point", "coordinates": [127.0, 37.5]}),
        (4, "MALL", None, None),
        (5, "MALL", None, {"type": "Point", "coordinates": [None, 37.5]}),
    ], schemas.FACILITY_POINTS)
    points, quarantine = places.split_facility_points(docs)
    assert [tuple(r) for r in points.collect()] == [(1, "park", "공원", 127.0, 37.5)]
    assert {r.poi_id: r.reason for r in quarantine.collect()} == {
        2: "short_coordinates", 3: "unknown_collection", 4: "no_location", 5: "null_coordinate"}


def test_station_points_round_trip_as_geojson(spark):
    # Made-up stations and addresses for the test.
    master = places.station_master(spark.createDataFrame([
        (1, "ST-1", "하나", "서울특별시 가온구 1", "11000001", 127.0, 37.5, 10, dt.date(2020, 1, 1)),
        (1, "ST-1", "하나", "서울특별시 가온구 1", "11000001", 127.0, 37.5, 10, dt.date(2020, 1, 1)),
        (2, "ST-2", "둘", "서울특별시 나래구 2", None, 0.0, 0.0, None, dt.date(2020, 1, 1)),
        (3, "ST-3", "셋", "서울특별시 나래구 3", None, None, 37.5, None, dt.date(2020, 1, 1)),
    ], schemas.STATIONS))
    assert {(r.station_id, r.has_point) for r in master.collect()} == {(1, True), (2, False), (3, False)}
    path = os.path.join(_tmp(), "points")
    feeds.sink_geo_points(master.where("has_point").select(
        F.col("station_code").alias("bike_station_id"), "station_addr", "lon", "lat"), path)
    back = feeds.scan_geo_points(spark, path, "station", "station_addr", "bike_station_id").collect()
    assert [tuple(r) for r in back] == [("ST-1", "station", "서울특별시 가온구 1", 127.0, 37.5)]


def test_daily_batch_reads_one_landing_day(spark):
    path = os.path.join(_tmp(), "rain")
    rows = spark.createDataFrame([
        ("1", "가온구청", "101", "가온구", "0", "2024-06-01 00:00", dt.date(2024, 6, 2)),
        ("1", "가온구청", "101", "가온구", "0", "2024-06-02 00:00", dt.date(2024, 6, 3)),
    ], schemas.RAIN_READINGS)
    feeds.land_feed(rows, path)
    got = feeds.scan_daily_batch(spark, path, schemas.RAIN_READINGS, "2024-06-03", 1).collect()
    assert [r.RECEIVE_TIME for r in got] == ["2024-06-01 00:00"]


def test_ticket_type_cleaning_strips_unicode_spaces(spark):
    from pedalflow.functions.text import clean_label
    df = spark.createDataFrame([(" Member",), ("MEMBER　",), (" Day_Pass\t",), ("group",)], "t string")
    assert [r[0] for r in df.select(clean_label(F.col("t"))).collect()] == ["member", "member", "day_pass", "group"]


def test_concat_batches_keeps_duplicates(spark):
    from pedalflow.operators.reshape import concat_batches
    a = spark.createDataFrame([("1", 1.0), ("1", 1.0)], "code string, v double")
    b = spark.createDataFrame([(2.0, "2")], "v double, code string")
    got = sorted(tuple(r) for r in concat_batches(a, b).collect())
    assert got == [("1", 1.0), ("1", 1.0), ("2", 2.0)]
