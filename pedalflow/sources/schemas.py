"""Explicit schemas of the raw inputs, so no job depends on schema inference."""

from __future__ import annotations

from pyspark.sql import types as T

HOURS = [f"{h:02d}" for h in range(24)]

# Column name prefixes of the hourly transit feeds; each is followed by a
# two-digit hour and "HH", e.g. BUS_PSGR_CNT_07HH.
BUS_PREFIX = "BUS_PSGR_CNT_"
SUBWAY_PREFIX = "SBWY_PSGR_CNT_"


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


TRIPS = _fields(
    ("trip_id", T.LongType()), ("bike_no", T.StringType()),
    ("rent_ts", T.TimestampNTZType()), ("rent_station_id", T.LongType()),
    ("return_ts", T.TimestampNTZType()), ("return_station_id", T.LongType()),
    ("use_minutes", T.IntegerType()), ("use_meters", T.DoubleType()),
    ("user_type", T.StringType()), ("batch_dt", T.DateType()),
)

STATIONS = _fields(
    ("station_id", T.LongType()), ("station_code", T.StringType()),
    ("station_name", T.StringType()), ("station_addr", T.StringType()),
    ("dong_cd", T.StringType()), ("lon", T.DoubleType()), ("lat", T.DoubleType()),
    ("dock_count", T.IntegerType()), ("opened_dt", T.DateType()),
)

GEO_POINT = T.StructType([
    T.StructField("type", T.StringType(), True),
    T.StructField("coordinates", T.ArrayType(T.DoubleType(), True), True),
])

FACILITY_POINTS = _fields(
    ("poi_id", T.LongType()), ("collection", T.StringType()),
    ("name", T.StringType()), ("location", GEO_POINT),
)

ROAD_FILES = _fields(("file_name", T.StringType()), ("body", T.StringType()))

DONG_CODES = _fields(
    ("H_SDNG_CD", T.StringType()), ("H_DNG_CD", T.StringType()),
    ("H_DNG_NM", T.StringType()), ("RESD_CD", T.StringType()),
)


def transit_schema(prefix: str) -> T.StructType:
    """Daily boardings: date, neighbourhood code, 24 hourly counts, landing date."""
    return _fields(
        ("CRTR_DT", T.StringType()), ("ADMDONG_ID", T.StringType()),
        *[(f"{prefix}{h}HH", T.DoubleType()) for h in HOURS],
        ("batch_dt", T.DateType()),
    )


BUS_BOARDINGS = transit_schema(BUS_PREFIX)
SUBWAY_BOARDINGS = transit_schema(SUBWAY_PREFIX)

LIVING_POPULATION = _fields(
    ("STDR_DE_ID", T.StringType()), ("TMZON_PD_SE", T.StringType()),
    ("ADSTRD_CODE_SE", T.StringType()), ("TOT_LVPOP_CO", T.StringType()),
    ("batch_dt", T.DateType()),
)

RAIN_READINGS = _fields(
    ("RAINGAUGE_CODE", T.StringType()), ("RAINGAUGE_NAME", T.StringType()),
    ("GU_CODE", T.StringType()), ("GU_NAME", T.StringType()),
    ("RAINFALL10", T.StringType()), ("RECEIVE_TIME", T.StringType()),
    ("batch_dt", T.DateType()),
)

STATION_STATUS = _fields(
    ("station_id", T.LongType()), ("ts", T.TimestampNTZType()),
    ("bikes_available", T.IntegerType()), ("docks_available", T.IntegerType()),
)

WEATHER_READINGS = _fields(
    ("site_code", T.StringType()), ("gu_code", T.StringType()), ("obs_ts", T.TimestampNTZType()),
    ("temp_c", T.DoubleType()), ("wind_ms", T.DoubleType()), ("batch_dt", T.DateType()),
)

PLACE_LISTINGS = _fields(
    ("listing_id", T.LongType()), ("place_nm", T.StringType()), ("collection", T.StringType()),
    ("lon", T.DoubleType()), ("lat", T.DoubleType()), ("rating", T.DoubleType()), ("collected_dt", T.DateType()),
)

PUBLIC_HOLIDAYS = _fields(("holiday_dt", T.DateType()), ("holiday_name", T.StringType()))

RAW_TABLES: dict[str, T.StructType] = {
    "bike_trips": TRIPS,
    "bike_stations": STATIONS,
    "facility_points": FACILITY_POINTS,
    "bike_road_files": ROAD_FILES,
    "dong_codes": DONG_CODES,
    "bus_boardings": BUS_BOARDINGS,
    "subway_boardings": SUBWAY_BOARDINGS,
    "living_population": LIVING_POPULATION,
    "rain_readings": RAIN_READINGS,
    "public_holidays": PUBLIC_HOLIDAYS,
    "station_status": STATION_STATUS,
    "weather_readings": WEATHER_READINGS,
    "place_listings": PLACE_LISTINGS,
}
