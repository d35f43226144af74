"""Raw feed connectors: header CSV, JSON arrays, JSON Lines landing folders,
saved API response pages, daily batch selection and GeoJSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.functions.geo import point_lon_lat
from pedalflow.sources.schemas import GEO_POINT

# Service names of the open-data API envelopes, per feed table.
FEED_SERVICES = {
    "bus_boardings": "tpssEmdBus",
    "subway_boardings": "tpssSubwayPassenger",
    "living_population": "SPOP_LOCAL_RESD_DONG",
    "rain_readings": "ListRainfallService",
}


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV with every column kept as text (codes keep leading zeros)."""
    return spark.read.option("header", True).option("inferSchema", False).option("encoding", "UTF-8").csv(path)


def scan_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A multi-line JSON array file, one row per element, with an explicit schema.

    Multi-line JSON is not splittable; prefer JSON Lines landing folders for
    large batches (see :func:`land_feed`).
    """
    return spark.read.schema(schema).option("multiLine", True).json(path)


# Timestamps are landed with all six fractional digits that they can have.
JSON_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
              "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def landing_schema(schema: T.StructType, landing_col: str = "batch_dt") -> T.StructType:
    """The row schema of a landing folder: fields plus the partition column last."""
    fields = [f for f in schema.fields if f.name != landing_col]
    return T.StructType(fields + [T.StructField(landing_col, T.DateType(), True)])


def land_feed(rows: DataFrame, path: str, landing_col: str = "batch_dt", whole: bool = False,
              compression: str = "none") -> None:
    """Write rows as UTF-8 JSON Lines partitioned by landing date.

    Only the landing dates present in ``rows`` are replaced, so landing one day
    again leaves the other days untouched; ``whole`` replaces all of them.  JSON
    takes many times the room of the rows themselves; ``compression``, such as
    ``gzip``, saves most of it for histories of many days.
    """
    (rows.hint("rebalance", landing_col).write.mode("overwrite")
         .option("partitionOverwriteMode", "static" if whole else "dynamic").option("encoding", "UTF-8")
         .option("compression", compression).options(**JSON_TIMES).partitionBy(landing_col).json(path))


def land_day(rows: DataFrame, path: str, day: str, landing_col: str = "batch_dt") -> None:
    """Replace one landing day by ``rows``, all of that day; without rows the day is left empty."""
    (rows.drop(landing_col).write.mode("overwrite").option("encoding", "UTF-8").options(**JSON_TIMES)
         .json(f"{path}/{landing_col}={day}"))


def scan_landing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a JSON Lines landing folder with an explicit schema."""
    return spark.read.schema(landing_schema(schema)).options(**JSON_TIMES).json(path)


def scan_daily_batch(spark: SparkSession, path: str, schema: T.StructType, run_date: str,
                     lag_days: int) -> DataFrame:
    """Rows of one landing day, ``lag_days`` before the run date.

    The filter on the partition column prunes the folder listing to one day.
    """
    day = F.date_sub(F.lit(run_date).cast("date"), lag_days)
    return scan_landing(spark, path, schema).where(F.col("batch_dt") == day)


def page_schema(service: str, row: T.StructType) -> T.StructType:
    """Envelope of one saved API page: ``{service: {list_total_count, row: [...]}}``."""
    return T.StructType([T.StructField(service, T.StructType([
        T.StructField("list_total_count", T.LongType(), True),
        T.StructField("row", T.ArrayType(row, True), True),
    ]), True)])


def scan_api_pages(spark: SparkSession, path: str, service: str, row: T.StructType) -> DataFrame:
    """Rows of every saved page of one service; pages without rows give none.

    Pages are one JSON object per line, so the read splits across tasks and
    no page is ever collected to one place.
    """
    pages = spark.read.schema(page_schema(service, row)).json(path)
    return pages.select(F.inline(F.col(service).getField("row")))


def scan_geo_points(spark: SparkSession, path: str, category: str, name_field: str,
                    key_field: str | None = None) -> DataFrame:
    """Point documents as ``key, category, name, lon, lat`` (``_id`` is ignored)."""
    fields = [T.StructField(name_field, T.StringType(), True), T.StructField("location", GEO_POINT, True)]
    if key_field:
        fields.insert(0, T.StructField(key_field, T.StringType(), True))
    docs = spark.read.schema(T.StructType(fields)).json(path)
    lon, lat = point_lon_lat(F.col("location"))
    cols = [F.col(key_field).alias("key")] if key_field else []
    return docs.select(*cols, F.lit(category).alias("category"), F.col(name_field).alias("name"),
                       lon.alias("lon"), lat.alias("lat"))


def sink_geo_points(rows: DataFrame, path: str, lon: str = "lon", lat: str = "lat") -> None:
    """Write rows as GeoJSON point documents (other columns kept as fields)."""
    others = [c for c in rows.columns if c not in (lon, lat)]
    doc = rows.select(*others, F.struct(F.lit("Point").alias("type"),
                                        F.array(F.col(lon), F.col(lat)).alias("coordinates")).alias("location"))
    doc.write.mode("overwrite").option("encoding", "UTF-8").json(path)
