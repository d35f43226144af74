"""Stations, facility points and bike roads: loading, spatial pairing and the
per-station facility features."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.functions.geo import central_angle, km_to_radians, point_document, point_lon_lat, radians_to_km
from pedalflow.functions.text import empty_to_null
from pedalflow.operators.spatial import nearest_point, radius_join
from pedalflow.session import work_dir
from pedalflow.sources.sinks import replace_table
from pedalflow.sources.tables import RawTables

DEFAULT_RADIUS_KM = 2.0
CROWDING_RADIUS_KM = 0.5

# Facility collections and the category name each one gets.
COLLECTION_CATEGORY = {
    "BUS_STATION": "bus",
    "SUBWAY_STATION": "sub",
    "PARK": "park",
    "MALL": "mall",
    "SCHOOL": "school",
    "TOUR_PLACE": "tour",
    "CULTURE_PLACE": "culture",
    "EVENT_PLACE": "event",
}
CATEGORIES = list(COLLECTION_CATEGORY.values())

# The thirteen text properties of a bike-road feature.
ROAD_PROPERTIES = ["D_CODE", "LINK_K", "LINK_L", "MAX_X", "MAX_Y", "MIN_X", "MIN_Y",
                   "ROAD_DK", "ROAD_ID", "ROAD_K", "ROAD_MS", "ROAD_NAME", "U_CODE"]

# Coordinates stay raw JSON text until the geometry type says how deep they nest.
ROAD_FEATURE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ])),
    T.StructField("properties", T.StructType([T.StructField(p, T.StringType()) for p in ROAD_PROPERTIES])),
])
LINE = T.ArrayType(T.ArrayType(T.DoubleType()))
MULTI_LINE = T.ArrayType(LINE)


# --------------------------------------------------------------- facilities

def category_of(collection) -> F.Column:
    """Category name of a facility collection; null for any other value."""
    mapping = F.create_map(*[F.lit(x) for kv in COLLECTION_CATEGORY.items() for x in kv])
    return F.element_at(mapping, collection)


def split_facility_points(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed points with a category, and the quarantined documents with a reason."""
    lon, lat = point_lon_lat(F.col("location"))
    coords = F.col("location.coordinates")
    cat = category_of(F.col("collection"))
    reason = (F.when(cat.isNull(), F.lit("unknown_collection"))
               .when(F.col("location").isNull(), F.lit("no_location"))
               .when(F.coalesce(F.size(coords), F.lit(-1)) < 2, F.lit("short_coordinates"))
               .when(lon.isNull() | lat.isNull(), F.lit("null_coordinate")))
    tagged = docs.withColumn("reason", reason)
    points = tagged.where(F.col("reason").isNull()).select(
        "poi_id", cat.alias("category"), "name", lon.alias("lon"), lat.alias("lat"))
    return points, tagged.where(F.col("reason").isNotNull())


def facility_points(docs: DataFrame) -> DataFrame:
    """Usable facility points: ``poi_id, category, name, lon, lat``."""
    return split_facility_points(docs)[0]


def run_facility_points_load(spark: SparkSession, root: str) -> DataFrame:
    """Normalise facility documents, quarantine unusable ones and publish the point table."""
    points, quarantine = split_facility_points(RawTables(spark, root).facility_points)
    base = f"{work_dir(spark)}/tables"
    quarantine.write.mode("overwrite").parquet(f"{base}/facility_points_quarantine")
    return spark.read.parquet(replace_table(points, f"{base}/facility_points"))


# --------------------------------------------------------------------- roads

def split_road_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse GeoJSON road files into one multi-part shape for both line types.

    A LineString becomes a single part; a MultiLineString keeps its parts in
    order.  Files that do not parse, have another geometry or no vertex are
    quarantined with a reason.  Each of the two parse steps stands behind a
    generator: the optimizer copies a plain column into every expression that
    uses it, and would parse a file dozens of times.
    """
    parsed = lambda value: F.explode(F.array(value))
    f = files.select("file_name", parsed(F.from_json(F.col("body"), ROAD_FEATURE)).alias("_f"))
    gtype = F.col("_f.geometry.type")
    raw = F.col("_f.geometry.coordinates")
    parts = (F.when(gtype == "LineString", F.array(F.from_json(raw, LINE)))
              .when(gtype == "MultiLineString", F.from_json(raw, MULTI_LINE)))
    f = f.select("file_name", "_f", parsed(parts).alias("parts")).withColumn("vertices", F.size(F.flatten(F.col("parts"))))
    reason = (F.when(F.col("_f").isNull() | F.col("_f.geometry").isNull() | gtype.isNull(), F.lit("unparsable"))
               .when(F.coalesce(F.col("_f.type"), F.lit("")) != "Feature", F.lit("not_a_feature"))
               .when(~gtype.isin("LineString", "MultiLineString"), F.lit("unsupported_geometry"))
               .when(F.col("parts").isNull(), F.lit("bad_coordinates"))
               .when(F.coalesce(F.col("vertices"), F.lit(0)) < 1, F.lit("no_vertices")))
    f = f.withColumn("reason", reason)
    props = "_f.properties."
    roads = f.where(F.col("reason").isNull()).select(
        "file_name",
        F.col(props + "ROAD_ID").alias("road_id"),
        empty_to_null(F.col(props + "ROAD_NAME")).alias("name"),
        gtype.alias("geom_type"),
        "parts",
        F.col("vertices").cast("int").alias("vertices"),
        F.col(props + "LINK_L").try_cast("double").try_cast("bigint").alias("link_len_m"),
        F.col(props + "MIN_X").try_cast("double").alias("min_x"),
        F.col(props + "MAX_X").try_cast("double").alias("max_x"),
        F.col(props + "MIN_Y").try_cast("double").alias("min_y"),
        F.col(props + "MAX_Y").try_cast("double").alias("max_y"),
    )
    return roads, f.where(F.col("reason").isNotNull()).select("file_name", "reason")


def road_features(files: DataFrame) -> DataFrame:
    return split_road_files(files)[0]


def run_road_features_load(spark: SparkSession, root: str) -> DataFrame:
    """Parse road files, quarantine unusable ones and publish the road table."""
    roads, quarantine = split_road_files(RawTables(spark, root).road_files)
    base = f"{work_dir(spark)}/tables"
    quarantine.write.mode("overwrite").parquet(f"{base}/roads_quarantine")
    return spark.read.parquet(replace_table(roads, f"{base}/roads"))


# ------------------------------------------------------------------ stations

def station_master(stations: DataFrame) -> DataFrame:
    """One row per station id, with ``has_point`` for usable coordinates."""
    st = stations.dropDuplicates(["station_id"])
    located = (F.col("lon").isNotNull() & F.col("lat").isNotNull()
               & ~((F.col("lon") == 0) & (F.col("lat") == 0)))
    return st.select("station_id", "station_code", "station_name", "station_addr", "dong_cd",
                     "lon", "lat", "dock_count", located.alias("has_point"))


def station_point_documents(master: DataFrame) -> DataFrame:
    """GeoJSON point documents of the located stations."""
    return master.where("has_point").select(
        F.col("station_code").alias("bike_station_id"), "station_addr",
        point_document(F.col("lon"), F.col("lat")).alias("location"))


def run_station_master_load(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicate stations, export located ones as GeoJSON and publish the station table."""
    base = f"{work_dir(spark)}/tables"
    master = station_master(RawTables(spark, root).stations).checkpoint()
    station_point_documents(master).write.mode("overwrite").option("encoding", "UTF-8") \
        .json(f"{base}/station_points_geojson")
    return spark.read.parquet(replace_table(master, f"{base}/stations"))


def located_stations(stations: DataFrame) -> DataFrame:
    """Distinct stations with both coordinates: ``station_id, c_lon, c_lat``."""
    return (stations.select("station_id", F.col("lon").alias("c_lon"), F.col("lat").alias("c_lat"))
            .where(F.col("c_lon").isNotNull() & F.col("c_lat").isNotNull())
            .dropDuplicates(["station_id"]))


# ------------------------------------------------------------ spatial pairs

def station_poi_pairs(stations: DataFrame, points: DataFrame, km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Every (station, facility point) pair within ``km``, with the distance."""
    pts = points.select("poi_id", "category", F.col("lon").alias("p_lon"), F.col("lat").alias("p_lat"))
    pairs = radius_join(located_stations(stations), pts, km)
    return pairs.select("station_id", "poi_id", "category", radians_to_km(F.col("angle")).alias("dist_km"))


def station_road_pairs(stations: DataFrame, roads: DataFrame, km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """(station, road) pairs where every vertex of the road lies within ``km``.

    The first vertex must then be in range, so a grid radius join on it finds
    the candidates; every vertex of each candidate is then checked exactly.
    """
    theta = km_to_radians(km)
    first = F.get(F.get(F.col("parts"), 0), 0)
    r = roads.select("file_name", "road_id", "parts",
                     F.get(first, 0).alias("p_lon"), F.get(first, 1).alias("p_lat"))
    cand = radius_join(located_stations(stations), r, km)
    inside = F.forall(F.flatten(F.col("parts")),
                      lambda v: central_angle(F.col("c_lon"), F.col("c_lat"), F.get(v, 0), F.get(v, 1))
                      <= F.lit(theta))
    return cand.where(inside).select("station_id", "file_name", "road_id")


def station_near(stations: DataFrame, points: DataFrame, roads: DataFrame,
                 km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Facility counts of nine kinds within ``km`` of every station (0 when none)."""
    base = stations.select("station_id", "station_addr", "dong_cd").dropDuplicates(["station_id"])
    counts = station_poi_pairs(stations, points, km).groupBy("station_id").agg(
        *[F.count_if(F.col("category") == c).alias(f"{c}_cnt") for c in CATEGORIES])
    road_counts = station_road_pairs(stations, roads, km).groupBy("station_id") \
        .agg(F.count(F.lit(1)).alias("road_cnt"))
    out = base.join(counts, "station_id", "left").join(road_counts, "station_id", "left")
    cols = ["bus", "culture", "event", "mall", "park", "road", "school", "sub", "tour"]
    return out.select("station_id", "station_addr", "dong_cd",
                      *[F.coalesce(F.col(f"{c}_cnt"), F.lit(0)).cast("bigint").alias(f"{c}_cnt") for c in cols])


def station_near_from(tables: RawTables, km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    return station_near(tables.stations, facility_points(tables.facility_points),
                        road_features(tables.road_files), km)


def run_station_poi_pairs(spark: SparkSession, root: str, km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Every station and facility point pair within ``km``."""
    t = RawTables(spark, root)
    return station_poi_pairs(t.stations, facility_points(t.facility_points), km)


def run_station_road_pairs(spark: SparkSession, root: str, km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Station and road pairs with the whole road within ``km``."""
    t = RawTables(spark, root)
    return station_road_pairs(t.stations, road_features(t.road_files), km)


def run_station_near(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the per-station facility count mart."""
    near = station_near_from(RawTables(spark, root))
    return spark.read.parquet(replace_table(near, f"{work_dir(spark)}/marts/station_near"))


# ------------------------------------------------------------ point searches

# Default map centre for a single radius search: Seoul City Hall.
DEFAULT_CENTRE = (126.9779, 37.5663)


def cap_bounding_box(lon0: float, lat0: float, angle_rad: float) -> tuple:
    """``(lon_min, lat_min, lon_max, lat_max)`` in degrees around a spherical cap,
    slightly widened against rounding; the longitude bounds are ``None`` when
    every longitude can fall inside."""
    pad = 1e-9
    d = math.degrees(angle_rad) * (1 + pad) + pad
    lat_lo, lat_hi = max(-90.0, lat0 - d), min(90.0, lat0 + d)
    if abs(lat0) + math.degrees(angle_rad) >= 90.0:
        return None, lat_lo, None, lat_hi
    ratio = math.sin(angle_rad) / math.cos(math.radians(lat0))
    if ratio >= 1.0:
        return None, lat_lo, None, lat_hi
    half = math.degrees(math.asin(ratio)) * (1 + pad) + pad
    if lon0 - half < -180.0 or lon0 + half > 180.0:
        return None, lat_lo, None, lat_hi
    return lon0 - half, lat_lo, lon0 + half, lat_hi


def facilities_within_radius(points: DataFrame, lon0: float, lat0: float,
                             km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Facility points inside a spherical cap around one point, with distance.

    A bounding box of the cap is applied first: on a table with top-level
    ``lon`` / ``lat`` columns it reaches the Parquet scan as range filters, so
    row groups far from the centre are skipped.  The longitude bound is left
    out when the cap crosses the antimeridian or reaches a pole.
    """
    theta = km_to_radians(km)
    box = cap_bounding_box(float(lon0), float(lat0), theta)
    near = points.where(F.col("lat").between(box[1], box[3]))
    if box[0] is not None:
        near = near.where(F.col("lon").between(box[0], box[2]))
    angle = central_angle(F.lit(float(lon0)), F.lit(float(lat0)), F.col("lon"), F.col("lat"))
    return (near.withColumn("_a", angle).where(F.col("_a") <= F.lit(theta))
            .select("poi_id", "category", "name", "lon", "lat", radians_to_km(F.col("_a")).alias("dist_km")))


def run_facilities_within_radius(spark: SparkSession, root: str, lon0: float = DEFAULT_CENTRE[0],
                                 lat0: float = DEFAULT_CENTRE[1], km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Facility points within ``km`` of one point (default the city hall)."""
    return facilities_within_radius(facility_points(RawTables(spark, root).facility_points), lon0, lat0, km)


def nearest_subway_distance(stations: DataFrame, points: DataFrame) -> DataFrame:
    """For each located station: the nearest subway point and its distance."""
    subs = points.where(F.col("category") == "sub").select(
        "poi_id", F.col("lon").alias("p_lon"), F.col("lat").alias("p_lat"))
    near = nearest_point(located_stations(stations), subs, "station_id", "poi_id")
    return near.select("station_id", "poi_id", radians_to_km(F.col("angle")).alias("dist_km"))


def run_nearest_subway_distance(spark: SparkSession, root: str) -> DataFrame:
    """Nearest subway station and its distance for every located station."""
    t = RawTables(spark, root)
    return nearest_subway_distance(t.stations, facility_points(t.facility_points))


def station_crowding(stations: DataFrame, km: float = CROWDING_RADIUS_KM) -> DataFrame:
    """Number of other stations within ``km`` of each located station."""
    st = located_stations(stations)
    other = st.select(F.col("station_id").alias("other_id"), F.col("c_lon").alias("p_lon"),
                      F.col("c_lat").alias("p_lat"))
    pairs = radius_join(st, other, km).where(F.col("station_id") != F.col("other_id"))
    counts = pairs.groupBy("station_id").agg(F.count(F.lit(1)).alias("neighbors"))
    return st.select("station_id").join(counts, "station_id", "left") \
             .select("station_id", F.coalesce(F.col("neighbors"), F.lit(0)).cast("bigint").alias("neighbors"))


def run_station_crowding(spark: SparkSession, root: str, km: float = CROWDING_RADIUS_KM) -> DataFrame:
    """Other stations within ``km`` (default 0.5) of each station."""
    return station_crowding(RawTables(spark, root).stations, km)


# ------------------------------------------------------------------ SQL tests

def haversine_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """DuckDB expression of the haversine central angle in radians."""
    return (f"2 * asin(least(1, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) "
            f"* cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))")


THETA_2KM = km_to_radians(DEFAULT_RADIUS_KM)

FACILITY_POINTS_LOAD_SQL = """
SELECT poi_id,
       CASE collection WHEN 'BUS_STATION' THEN 'bus' WHEN 'SUBWAY_STATION' THEN 'sub' WHEN 'PARK' THEN 'park'
         WHEN 'MALL' THEN 'mall' WHEN 'SCHOOL' THEN 'school' WHEN 'TOUR_PLACE' THEN 'tour'
         WHEN 'CULTURE_PLACE' THEN 'culture' WHEN 'EVENT_PLACE' THEN 'event' END AS category,
       name, location.coordinates[1] AS lon, location.coordinates[2] AS lat
FROM facility_points
WHERE collection IN ('BUS_STATION', 'SUBWAY_STATION', 'PARK', 'MALL', 'SCHOOL', 'TOUR_PLACE',
                     'CULTURE_PLACE', 'EVENT_PLACE')
  AND location IS NOT NULL AND len(location.coordinates) >= 2
  AND location.coordinates[1] IS NOT NULL AND location.coordinates[2] IS NOT NULL
"""

STATION_MASTER_LOAD_SQL = """
SELECT DISTINCT station_id, station_code, station_name, station_addr, dong_cd, lon, lat, dock_count,
       (lon IS NOT NULL AND lat IS NOT NULL AND NOT (lon = 0 AND lat = 0)) AS has_point
FROM bike_stations
"""

_STATIONS_SQL = "SELECT DISTINCT station_id, lon, lat FROM bike_stations WHERE lon IS NOT NULL AND lat IS NOT NULL"

STATION_POI_PAIRS_SQL = f"""
WITH s AS ({_STATIONS_SQL}), p AS ({FACILITY_POINTS_LOAD_SQL}),
x AS (SELECT s.station_id, p.poi_id, p.category, {haversine_sql('s.lon', 's.lat', 'p.lon', 'p.lat')} AS a
      FROM s, p)
SELECT station_id, poi_id, category, a * 3963.2 / 0.621371 AS dist_km FROM x WHERE a <= {THETA_2KM!r}
"""

FACILITIES_WITHIN_RADIUS_SQL = f"""
WITH p AS ({FACILITY_POINTS_LOAD_SQL}),
x AS (SELECT *, {haversine_sql(repr(DEFAULT_CENTRE[0]), repr(DEFAULT_CENTRE[1]), 'lon', 'lat')} AS a FROM p)
SELECT poi_id, category, name, lon, lat, a * 3963.2 / 0.621371 AS dist_km FROM x WHERE a <= {THETA_2KM!r}
"""

STATION_CROWDING_SQL = f"""
WITH s AS ({_STATIONS_SQL})
SELECT s.station_id, count(o.station_id) AS neighbors
FROM s LEFT JOIN s AS o ON o.station_id <> s.station_id
  AND {haversine_sql('s.lon', 's.lat', 'o.lon', 'o.lat')} <= {km_to_radians(CROWDING_RADIUS_KM)!r}
GROUP BY s.station_id
"""

NEAREST_SUBWAY_DISTANCE_SQL = f"""
WITH s AS ({_STATIONS_SQL}), p AS (SELECT * FROM ({FACILITY_POINTS_LOAD_SQL}) WHERE category = 'sub'),
x AS (SELECT s.station_id, p.poi_id, {haversine_sql('s.lon', 's.lat', 'p.lon', 'p.lat')} * 3963.2 / 0.621371 AS d
      FROM s, p),
b AS (SELECT station_id, arg_min(poi_id, (d, poi_id)) AS poi_id, min(d) AS dist_km FROM x GROUP BY station_id)
SELECT s.station_id, b.poi_id, b.dist_km FROM s LEFT JOIN b USING (station_id)
"""

ROAD_FEATURES_LOAD_SQL = """
WITH f AS (SELECT file_name, CAST(body AS JSON) AS j FROM bike_road_files WHERE json_valid(body)),
g AS (SELECT file_name, j->>'$.type' AS feature_type, j->>'$.geometry.type' AS geom_type, j->'$.geometry.coordinates' AS coords,
             j->>'$.properties.ROAD_ID' AS road_id, nullif(j->>'$.properties.ROAD_NAME', '') AS name,
             j->>'$.properties.LINK_L' AS link_l, j->>'$.properties.MIN_X' AS min_x,
             j->>'$.properties.MAX_X' AS max_x, j->>'$.properties.MIN_Y' AS min_y,
             j->>'$.properties.MAX_Y' AS max_y FROM f),
p AS (SELECT *, CASE geom_type WHEN 'LineString' THEN [TRY_CAST(coords AS DOUBLE[][])]
                               WHEN 'MultiLineString' THEN TRY_CAST(coords AS DOUBLE[][][]) END AS parts
      FROM g WHERE geom_type IN ('LineString', 'MultiLineString') AND feature_type = 'Feature')
SELECT file_name, road_id, name, geom_type, parts, CAST(len(flatten(parts)) AS INTEGER) AS vertices,
       CAST(trunc(TRY_CAST(link_l AS DOUBLE)) AS BIGINT) AS link_len_m, TRY_CAST(min_x AS DOUBLE) AS min_x,
       TRY_CAST(max_x AS DOUBLE) AS max_x, TRY_CAST(min_y AS DOUBLE) AS min_y, TRY_CAST(max_y AS DOUBLE) AS max_y
FROM p WHERE parts IS NOT NULL AND len(flatten(parts)) >= 1
"""

STATION_ROAD_PAIRS_SQL = f"""
WITH s AS ({_STATIONS_SQL}), r AS ({ROAD_FEATURES_LOAD_SQL})
SELECT s.station_id, r.file_name, r.road_id FROM s, r
WHERE list_bool_and(list_transform(flatten(r.parts),
      lambda v: {haversine_sql('s.lon', 's.lat', 'v[1]', 'v[2]')} <= {THETA_2KM!r}))
"""

STATION_NEAR_SQL = f"""
WITH st AS (SELECT DISTINCT station_id, station_addr, dong_cd FROM bike_stations),
pp AS ({STATION_POI_PAIRS_SQL}),
c AS (SELECT station_id,
        count(*) FILTER (WHERE category = 'bus') AS bus_cnt, count(*) FILTER (WHERE category = 'culture') AS culture_cnt,
        count(*) FILTER (WHERE category = 'event') AS event_cnt, count(*) FILTER (WHERE category = 'mall') AS mall_cnt,
        count(*) FILTER (WHERE category = 'park') AS park_cnt, count(*) FILTER (WHERE category = 'school') AS school_cnt,
        count(*) FILTER (WHERE category = 'sub') AS sub_cnt, count(*) FILTER (WHERE category = 'tour') AS tour_cnt
      FROM pp GROUP BY station_id),
rd AS (SELECT station_id, count(*) AS road_cnt FROM ({STATION_ROAD_PAIRS_SQL}) GROUP BY station_id)
SELECT st.station_id, st.station_addr, st.dong_cd,
       coalesce(bus_cnt, 0) AS bus_cnt, coalesce(culture_cnt, 0) AS culture_cnt, coalesce(event_cnt, 0) AS event_cnt,
       coalesce(mall_cnt, 0) AS mall_cnt, coalesce(park_cnt, 0) AS park_cnt, coalesce(road_cnt, 0) AS road_cnt,
       coalesce(school_cnt, 0) AS school_cnt, coalesce(sub_cnt, 0) AS sub_cnt, coalesce(tour_cnt, 0) AS tour_cnt
FROM st LEFT JOIN c USING (station_id) LEFT JOIN rd USING (station_id)
"""


# ------------------------------------------------------------ place lookups

def place_key(name) -> F.Column:
    """Join key of a place name: surrounding blanks removed, inner runs of
    white space collapsed, lower-cased."""
    return F.lower(F.regexp_replace(F.trim(name), r"\s+", " "))


def enrich_places(places: DataFrame, lookup: DataFrame, name_col: str = "name",
                  lookup_name_col: str = "name", attach: list[str] | None = None,
                  prefer: str | None = None, category_col: str = "category") -> DataFrame:
    """Attach separately sourced attributes (coordinates, ratings) to a place list.

    Places and lookup rows meet on their category and :func:`place_key` of their
    names; a blank name matches nothing.  Each key
    keeps one lookup row (the smallest ``prefer`` value, else the smallest
    attached values), so a place never fans out; unmatched places stay with
    null attributes and ``matched`` false.  Reducing the lookup to one row
    per key is an aggregation, so a popular name does not gather in one task.
    """
    attach = attach or [c for c in lookup.columns if c not in (lookup_name_col, category_col)]
    order = [prefer] if prefer else attach
    best = (lookup.withColumn("_key", place_key(F.col(lookup_name_col))).where(F.col("_key") != "")
            .groupBy(category_col, "_key")
            .agg(F.min(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_a_{c}") for c in attach]))
                 .alias("_pick")))
    best = best.select(category_col, "_key", *[F.col(f"_pick._a_{c}").alias(c) for c in attach], F.lit(True).alias("matched"))
    out = places.withColumn("_key", place_key(F.col(name_col))).join(best, [category_col, "_key"], "left")
    return out.select(*places.columns, *attach, "matched").withColumn("matched", F.coalesce(F.col("matched"), F.lit(False)))


TOUR_AND_CULTURE = ["tour", "culture"]


def tour_culture_places(points: DataFrame) -> DataFrame:
    """The tour and culture place lists (id, category, name) from facility points."""
    return points.where(F.col("category").isin(TOUR_AND_CULTURE)).select("poi_id", "category", "name")


def listed_places(listings: DataFrame) -> DataFrame:
    """A second source's tour and culture places in the shape of a lookup, the latest listing preferred."""
    return listings.select("listing_id", category_of(F.col("collection")).alias("category"),
                           F.col("place_nm").alias("name"), "lon", "lat", "rating",
                           F.struct(-F.unix_date("collected_dt"), "listing_id").alias("latest"))


def run_enrich_places(spark: SparkSession, root: str) -> DataFrame:
    """Tour and culture places with the coordinates and rating that the second source lists for them."""
    t = RawTables(spark, root)
    return enrich_places(tour_culture_places(facility_points(t.facility_points)), listed_places(t.listings),
                         attach=["lon", "lat", "rating"], prefer="latest")
