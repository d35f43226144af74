"""Rental history: de-duplication, the clean trip table, calendar attributes
and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions.text import clean_label
from pedalflow.functions.timefmt import iso_weekday, month_key
from pedalflow.operators.dedup import unique_by
from pedalflow.operators.ranking import sorted_for_write
from pedalflow.session import work_dir
from pedalflow.sources import storage
from pedalflow.sources.sinks import read_partitioned, rebuild_partitioned, replace_partition, replace_partitions
from pedalflow.sources.tables import RawTables, dates_of, on_dates

TRIP_COLUMNS = ["trip_id", "bike_no", "rent_ts", "rent_station_id", "return_ts",
                "return_station_id", "use_minutes", "use_meters", "user_type"]


# Column metadata flag on trip_id: the rows are already one per trip.
_UNIQUE_FLAG = "pedalflow.one_row_per_trip"


def mark_unique_trips(trips: DataFrame) -> DataFrame:
    """Flag a trip table that is already one row per trip_id (for example a
    materialised de-duplicated copy), so later steps skip the shuffle."""
    return trips.withColumn("trip_id", F.col("trip_id").alias("trip_id", metadata={_UNIQUE_FLAG: True}))


def unique_trips(trips: DataFrame, *cols: str) -> DataFrame:
    """One row per trip_id (rows sharing a trip_id are identical copies).

    Selecting the needed columns first keeps the de-duplication shuffle narrow;
    a table flagged by :func:`mark_unique_trips` is used as it is.
    """
    keep = ["trip_id", *[c for c in cols if c != "trip_id"]] if cols else trips.columns
    narrowed = trips.select(*keep)
    if trips.schema["trip_id"].metadata.get(_UNIQUE_FLAG):
        return narrowed
    return unique_by(narrowed, "trip_id")


def rental_span(trips: DataFrame) -> tuple:
    """First and last rental date as scalar-subquery Columns.

    Repeated rows of a trip share its rental time, so no de-duplication is
    needed; both bounds come from one aggregation, evaluated once.
    """
    span = trips.select(F.struct(F.to_date(F.min("rent_ts")).alias("lo"),
                                 F.to_date(F.max("rent_ts")).alias("hi"))).scalar()
    return span.getField("lo"), span.getField("hi")


def distinct_holidays(holidays: DataFrame) -> DataFrame:
    """Holiday dates, one row each.  At most one row per calendar day, so the
    table stays small enough to broadcast whatever the size of the trips."""
    return F.broadcast(holidays.select(F.col("holiday_dt")).distinct())


# ---------------------------------------------------------------- clean trips

def split_valid_trips(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """De-duplicate trips by trip_id and split them into valid and quarantined.

    A trip is valid when it has a renting station and, if returned, was not
    returned before it was rented.  Quarantined rows carry a ``reason``.
    """
    t = unique_trips(trips, *TRIP_COLUMNS, "batch_dt")
    reason = (F.when(F.col("rent_station_id").isNull(), F.lit("null_rent_station"))
               .when(F.col("return_ts") < F.col("rent_ts"), F.lit("return_before_rent")))
    t = t.withColumn("reason", reason)
    clean = (t.where(F.col("reason").isNull())
              .select(*TRIP_COLUMNS)
              .withColumn("user_type", clean_label(F.col("user_type")))
              .withColumn("rent_dt", F.to_date("rent_ts")))
    quarantine = t.where(F.col("reason").isNotNull())
    return clean, quarantine


def write_trip_table(clean: DataFrame, path: str) -> None:
    """Write clean trips partitioned by rental date, replacing touched dates."""
    replace_partitions(sorted_for_write(clean, "rent_dt", "rent_station_id", "rent_ts"), path, "rent_dt")


def merge_trip_batch(spark: SparkSession, table_path: str, batch: DataFrame,
                     quarantine_path: str | None = None) -> DataFrame:
    """Merge one landed batch into the clean trip table by trip_id.

    New trips are inserted and existing ones replaced.  A trip's rental date
    never changes, so only the rental-date partitions the batch touches are
    read and rewritten; the merged rows are checkpointed before the write so
    the overwrite does not read the files it replaces.  Returns the batch's
    valid trips.
    """
    work_dir(spark)
    clean, quarantine = split_valid_trips(batch)
    clean = clean.checkpoint()
    if quarantine_path:
        # Replacing all landing dates of the batch, with or without invalid rows, keeps
        # a reloaded or corrected batch from leaving old ones behind.
        quarantine = quarantine.checkpoint()
        for day in dates_of(batch, "batch_dt"):
            replace_partition(quarantine.where(F.col("batch_dt") == F.lit(day)), quarantine_path, "batch_dt", str(day))
    if storage.exists(spark, table_path):
        existing = on_dates(read_partitioned(spark, table_path, clean.schema), "rent_dt", dates_of(clean, "rent_dt"))
        kept = existing.join(clean.select("trip_id"), "trip_id", "left_anti")
        merged = kept.unionByName(clean).checkpoint()
    else:
        merged = clean
    write_trip_table(merged, table_path)
    return clean


def run_trip_history_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the whole rental history into the clean trip table and return it.

    Loading everything at once equals merging the batches in landing order,
    because copies of a trip are identical and validity depends only on the
    trip itself.
    """
    tables = RawTables(spark, root)
    clean, quarantine = split_valid_trips(tables.trips)
    base = f"{work_dir(spark)}/tables"
    rebuild_partitioned(sorted_for_write(clean, "rent_dt", "rent_station_id", "rent_ts"), f"{base}/trips", "rent_dt")
    rebuild_partitioned(quarantine, f"{base}/trips_quarantine", "batch_dt")
    return read_partitioned(spark, f"{base}/trips", clean.schema).select(*TRIP_COLUMNS, "rent_dt")


# ---------------------------------------------------------- calendar features

def trip_calendar_features(trips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Date, month, hour, ISO weekday and weekend / holiday flags per trip."""
    t = unique_trips(trips, "rent_ts").withColumn("rent_dt", F.to_date("rent_ts"))
    hol = distinct_holidays(holidays).withColumn("_hol", F.lit(True))
    out = t.join(hol, t["rent_dt"] == hol["holiday_dt"], "left")
    weekday = iso_weekday(F.col("rent_dt"))
    is_weekend = weekday >= 6
    is_holiday = F.coalesce(F.col("_hol"), F.lit(False))
    return out.select(
        "trip_id", "rent_ts", "rent_dt",
        month_key(F.col("rent_ts")).alias("base_mm"),
        F.hour("rent_ts").cast("int").alias("base_tm"),
        weekday.cast("int").alias("weekday"),
        is_weekend.alias("is_weekend"),
        is_holiday.alias("is_holiday"),
        (is_weekend | is_holiday).alias("is_offday"),
    )


def holiday_calendar(trips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Every date from the first to the last rental date with calendar flags and
    the day's distinct trips (0 on days without any)."""
    t = unique_trips(trips, "rent_ts").withColumn("base_dt", F.to_date("rent_ts"))
    daily = t.groupBy("base_dt").agg(F.count(F.lit(1)).alias("trips"))
    span = trips.agg(F.to_date(F.min("rent_ts")).alias("lo"), F.to_date(F.max("rent_ts")).alias("hi"))
    dates = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("base_dt"))
    names = F.broadcast(holidays.groupBy(F.col("holiday_dt").alias("base_dt"))
                        .agg(F.min("holiday_name").alias("holiday_name"),
                             F.lit(True).alias("_hol")))
    weekday = iso_weekday(F.col("base_dt"))
    return (dates.join(daily, "base_dt", "left").join(names, "base_dt", "left")
            .select("base_dt", month_key(F.col("base_dt")).alias("base_mm"),
                    weekday.cast("int").alias("weekday"),
                    (weekday >= 6).alias("is_weekend"),
                    F.coalesce(F.col("_hol"), F.lit(False)).alias("is_holiday"),
                    "holiday_name",
                    F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips")))


def run_trip_calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar attributes and holiday flags for every trip."""
    t = RawTables(spark, root)
    return trip_calendar_features(t.trips, t.holidays)


def run_holiday_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every date of the rental span with calendar flags and its trip count."""
    t = RawTables(spark, root)
    return holiday_calendar(t.trips, t.holidays)


# -------------------------------------------------------------- data quality

QUALITY_CHECKS = ["total_rows", "repeated_rows", "null_rent_station", "unknown_rent_station",
                  "unreturned", "return_before_rent", "null_or_zero_meters", "late",
                  "odd_user_type"]


def trip_quality_report(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per data-quality check with the number of affected trips."""
    total_rows = trips.select(F.count(F.lit(1))).scalar()
    t = unique_trips(trips, "rent_ts", "rent_station_id", "return_ts", "use_meters",
                     "user_type", "batch_dt")
    known = stations.select(F.col("station_id").alias("rent_station_id")).distinct() \
                    .withColumn("_known", F.lit(True))

    def n(cond):
        return F.count_if(F.coalesce(cond, F.lit(False)))

    # Counted per station first, so that only one row of a busy station meets the station master.
    per_station = t.groupBy("rent_station_id").agg(
        F.count(F.lit(1)).alias("trips"),
        n(F.col("rent_station_id").isNull()).alias("null_rent_station"),
        n(F.col("return_ts").isNull()).alias("unreturned"),
        n(F.col("return_ts") < F.col("rent_ts")).alias("return_before_rent"),
        n(F.col("use_meters").isNull() | (F.col("use_meters") == 0)).alias("null_or_zero_meters"),
        n(F.col("batch_dt") > F.date_add(F.to_date("rent_ts"), 1)).alias("late"),
        n(F.col("user_type") != clean_label(F.col("user_type"))).alias("odd_user_type"),
    ).join(known, "rent_station_id", "left")
    unknown = F.when(F.col("rent_station_id").isNotNull() & F.col("_known").isNull(), F.col("trips")).otherwise(0)
    totals = [c for c in per_station.columns if c not in ("rent_station_id", "_known")]
    per_trip = per_station.agg(F.coalesce(F.sum(unknown), F.lit(0)).alias("unknown_rent_station"),
                               *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in totals))
    wide = (per_trip.withColumn("total_rows", total_rows)
            .withColumn("repeated_rows", F.col("total_rows") - F.col("trips")))
    stack = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c in QUALITY_CHECKS)
    return wide.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stack}) AS (check, n)")


def run_trip_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of data-quality issues in the rental history."""
    t = RawTables(spark, root)
    return trip_quality_report(t.trips, t.stations)


TRIP_CALENDAR_FEATURES_SQL = """
WITH t AS (SELECT DISTINCT trip_id, rent_ts FROM bike_trips),
h AS (SELECT DISTINCT holiday_dt FROM public_holidays)
SELECT trip_id, rent_ts, CAST(rent_ts AS DATE) AS rent_dt, strftime(rent_ts, '%Y-%m') AS base_mm,
       CAST(hour(rent_ts) AS INTEGER) AS base_tm, CAST(isodow(rent_ts) AS INTEGER) AS weekday,
       isodow(rent_ts) >= 6 AS is_weekend, h.holiday_dt IS NOT NULL AS is_holiday,
       (isodow(rent_ts) >= 6 OR h.holiday_dt IS NOT NULL) AS is_offday
FROM t LEFT JOIN h ON CAST(t.rent_ts AS DATE) = h.holiday_dt
"""

HOLIDAY_CALENDAR_SQL = """
WITH t AS (SELECT DISTINCT trip_id, CAST(rent_ts AS DATE) AS d FROM bike_trips),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS base_dt FROM t),
daily AS (SELECT d, count(*) AS trips FROM t GROUP BY d),
h AS (SELECT holiday_dt, min(holiday_name) AS holiday_name FROM public_holidays GROUP BY holiday_dt)
SELECT base_dt, strftime(base_dt, '%Y-%m') AS base_mm, CAST(isodow(base_dt) AS INTEGER) AS weekday,
       isodow(base_dt) >= 6 AS is_weekend, h.holiday_dt IS NOT NULL AS is_holiday, h.holiday_name,
       CAST(coalesce(daily.trips, 0) AS BIGINT) AS trips
FROM days LEFT JOIN daily ON daily.d = days.base_dt LEFT JOIN h ON h.holiday_dt = days.base_dt
"""

TRIP_QUALITY_REPORT_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips),
k AS (SELECT DISTINCT station_id FROM bike_stations),
c AS (
  SELECT
    (SELECT count(*) FROM bike_trips) AS total_rows,
    (SELECT count(*) FROM bike_trips) - count(*) AS repeated_rows,
    count(*) FILTER (WHERE rent_station_id IS NULL) AS null_rent_station,
    count(*) FILTER (WHERE rent_station_id IS NOT NULL AND rent_station_id NOT IN (SELECT station_id FROM k)) AS unknown_rent_station,
    count(*) FILTER (WHERE return_ts IS NULL) AS unreturned,
    count(*) FILTER (WHERE return_ts < rent_ts) AS return_before_rent,
    count(*) FILTER (WHERE use_meters IS NULL OR use_meters = 0) AS null_or_zero_meters,
    count(*) FILTER (WHERE batch_dt > CAST(rent_ts AS DATE) + 1) AS late,
    count(*) FILTER (WHERE user_type <> lower(regexp_replace(user_type, '^\\s+|\\s+$', '', 'g'))) AS odd_user_type
  FROM t)
SELECT * FROM (UNPIVOT c ON total_rows, repeated_rows, null_rent_station, unknown_rent_station,
  unreturned, return_before_rent, null_or_zero_meters, late, odd_user_type INTO NAME "check" VALUE n)
"""

TRIP_HISTORY_LOAD_SQL = """
SELECT DISTINCT trip_id, bike_no, rent_ts, rent_station_id, return_ts, return_station_id,
       use_minutes, use_meters, lower(regexp_replace(user_type, '^\\s+|\\s+$', '', 'g')) AS user_type,
       CAST(rent_ts AS DATE) AS rent_dt
FROM bike_trips
WHERE rent_station_id IS NOT NULL AND (return_ts IS NULL OR return_ts >= rent_ts)
"""
