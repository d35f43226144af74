"""Typed access to the raw input tables stored as Parquet under one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.sources import schemas


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's explicit schema."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def on_dates(rows: DataFrame, column: str, dates: list) -> DataFrame:
    """Rows on the given dates, null among them or not; as a filter that skips all other partitions."""
    known = [x for x in dates if x is not None]
    wanted = F.col(column).isin(known)
    return rows.where(wanted | F.col(column).isNull() if len(known) < len(dates) else wanted)


def dates_of(rows: DataFrame, column: str) -> list:
    """The different dates of a batch: one value per calendar date."""
    return [r[0] for r in rows.select(column).distinct().collect()]


class RawTables:
    """Lazily opened raw tables of one input folder.

    Each property is a lazy DataFrame: nothing is read until an action runs,
    and Catalyst prunes columns and pushes filters into the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    @cached_property
    def trips(self) -> DataFrame:
        return self._read("bike_trips")

    @cached_property
    def stations(self) -> DataFrame:
        return self._read("bike_stations")

    @cached_property
    def facility_points(self) -> DataFrame:
        return self._read("facility_points")

    @cached_property
    def road_files(self) -> DataFrame:
        return self._read("bike_road_files")

    @cached_property
    def dong_codes(self) -> DataFrame:
        return self._read("dong_codes")

    @cached_property
    def bus(self) -> DataFrame:
        return self._read("bus_boardings")

    @cached_property
    def subway(self) -> DataFrame:
        return self._read("subway_boardings")

    @cached_property
    def living(self) -> DataFrame:
        return self._read("living_population")

    @cached_property
    def rain(self) -> DataFrame:
        return self._read("rain_readings")

    @cached_property
    def holidays(self) -> DataFrame:
        return self._read("public_holidays")

    @cached_property
    def status(self) -> DataFrame:
        return self._read("station_status")

    @cached_property
    def weather(self) -> DataFrame:
        return self._read("weather_readings")

    @cached_property
    def listings(self) -> DataFrame:
        return self._read("place_listings")
