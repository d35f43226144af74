"""Load the original files: CSV exports, JSON arrays per feed and day, and point documents.

Whatever can't be read as a whole record is kept aside with its file and a
reason, so that nothing is lost and nothing half-read reaches a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.plans.population import dong_popul_daily_load
from pedalflow.plans.rainfall import gu_rain_daily_load
from pedalflow.session import work_dir
from pedalflow.sources import schemas
from pedalflow.sources.feeds import JSON_TIMES
from pedalflow.sources.sinks import replace_table

CSV_TABLES = ["bike_trips", "bike_stations", "dong_codes"]
ARRAY_FEEDS = ["bus_boardings", "subway_boardings", "living_population", "rain_readings"]
DOCUMENT_TABLES = ["facility_points"]

# Quotes are doubled inside quoted fields; an empty field is null, a quoted empty one is empty text.
CSV_FORMAT = {"encoding": "UTF-8", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false", **JSON_TIMES}
BROKEN = "_broken_record"

Split = tuple[DataFrame, DataFrame]


def _split(rows: DataFrame, reason: Column | str) -> Split:
    """The whole rows, and the broken records as (file, record, reason, readable): the last holds the fields that were read."""
    fields = F.to_json(F.struct(*(x for x in rows.columns if x not in ("file", BROKEN))))
    aside = rows.where(F.col(BROKEN).isNotNull()).select("file", F.col(BROKEN).alias("record"), F.lit(reason).alias("reason"),
                                                         fields.alias("readable"))
    return rows.where(F.col(BROKEN).isNull()).drop("file", BROKEN), aside


def _with_broken(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BROKEN, T.StringType())])


def split_csv(spark: SparkSession, path: str, schema: T.StructType) -> Split:
    """Rows of CSV files with a header; records with missing, surplus or unreadable fields are broken."""
    rows = (spark.read.schema(_with_broken(schema)).options(**CSV_FORMAT)
            .option("header", True).option("columnPruning", False).option("columnNameOfCorruptRecord", BROKEN).csv(path))
    return _split(rows.withColumn("file", F.col("_metadata.file_path")), "fields missing, surplus or unreadable")


def split_documents(spark: SparkSession, path: str, schema: T.StructType) -> Split:
    """Rows of files with one JSON document per line."""
    rows = (spark.read.schema(_with_broken(schema)).options(**JSON_TIMES)
            .option("columnNameOfCorruptRecord", BROKEN).json(path))
    return _split(rows.withColumn("file", F.col("_metadata.file_path")), "not a whole JSON document")


def split_arrays(spark: SparkSession, path: str, schema: T.StructType) -> Split:
    """Rows of files that each hold one JSON array; a file that isn't a whole array is broken as a whole.

    An array can't be split between tasks, so each file is read by one; a file
    holds one day of a feed.
    """
    files = (spark.read.text(path, wholetext=True, recursiveFileLookup=True)
             .select("value", F.col("_metadata.file_path").alias("file")))
    parsed = files.select("file", "value", F.explode(F.array(F.from_json(
        F.col("value"), T.ArrayType(schema), {**JSON_TIMES, "mode": "PERMISSIVE"}))).alias("items"))
    whole = F.col("items").isNotNull() & F.rtrim(F.regexp_replace(F.right("value", F.lit(64)), r"\s+$", "")).endswith("]")
    good = parsed.where(whole).select(F.explode("items").alias("item")).select("item.*")
    return good, parsed.where(~whole).select("file", F.col("value").alias("record"), F.lit("not a whole JSON array").alias("reason"))


def source_files_load(spark: SparkSession, files: str, base: str, run_date: str) -> DataFrame:
    """Load all source files under ``files`` into tables under ``base``, then run both daily loads on them.

    Files lie in one folder per table.  Tables are written to ``base/tables``,
    broken records to ``base/quarantine``.  Returns one row per table and daily
    load: ``name, rows, broken``.
    """
    work_dir(spark)
    readers = {**dict.fromkeys(CSV_TABLES, split_csv), **dict.fromkeys(ARRAY_FEEDS, split_arrays),
               **dict.fromkeys(DOCUMENT_TABLES, split_documents)}
    report = []
    for name, read in readers.items():
        stored = [spark.read.parquet(replace_table(rows, path)).count() for rows, path in zip(
            read(spark, f"{files}/{name}", schemas.RAW_TABLES[name]),
            (f"{base}/tables/{name}.parquet", f"{base}/quarantine/{name}"))]
        report.append((name, *stored))
    for load in (dong_popul_daily_load, gu_rain_daily_load):
        written = load(spark, f"{base}/tables", run_date, f"{base}/facts/{load.__name__}").count()
        report.append((load.__name__, written, 0))
    return spark.createDataFrame(report, "name string, rows bigint, broken bigint")
