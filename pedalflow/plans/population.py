"""Hourly population per neighbourhood from the bus, subway and living-population
feeds, the neighbourhood code dimension, and feed-completeness checks."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions.text import parse_number
from pedalflow.functions.timefmt import compact_date
from pedalflow.operators.dedup import repeated_count
from pedalflow.operators.ranking import sorted_for_write
from pedalflow.operators.reshape import unpivot_hours
from pedalflow.session import work_dir
from pedalflow.sources.schemas import BUS_PREFIX, HOURS, SUBWAY_PREFIX
from pedalflow.sources.sinks import read_partitioned, rebuild_partitioned, replace_partition, replace_table
from pedalflow.sources.tables import RawTables

# The population feeds publish six days late, so a daily run loads the data
# date six days before its run date.
POPULATION_LAG_DAYS = 6

FACT_COLUMNS = ["base_dt", "base_tm", "dong_cd", "subway_popul", "bus_popul", "life_popul"]


def dong_code_dim(codes: DataFrame) -> DataFrame:
    """The code dimension: transit code, living-population code, name, district.

    Values are copied exactly as text, so leading zeros and blanks survive.
    """
    return codes.select(
        F.col("H_SDNG_CD").alias("dong_cd"), F.col("H_DNG_CD").alias("dong_cd_8"),
        F.col("H_DNG_NM").alias("dong_nm"), F.col("RESD_CD").alias("gu_cd"))


def _once(feed: DataFrame) -> DataFrame:
    """Feed rows identical in every column but the landing date count once."""
    return feed.drop("batch_dt").distinct()


def remap_dong_code(hourly: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace a transit feed's 7-digit code by each matching 8-digit code.

    A left join: unmatched rows keep a null code, and a code shared by two
    neighbourhoods (a split) yields one row per match.
    """
    dim = codes.select(F.col("H_SDNG_CD").alias("_src"), F.col("H_DNG_CD").alias("dong_cd"))
    return hourly.join(dim, hourly["ADMDONG_ID"] == dim["_src"], "left").drop("_src", "ADMDONG_ID")


def transit_hourly(feed: DataFrame, prefix: str, value_name: str, codes: DataFrame) -> DataFrame:
    """A daily transit feed as ``base_dt, base_tm, dong_cd, <value_name>``."""
    long = unpivot_hours(_once(feed).withColumnRenamed("CRTR_DT", "base_dt"),
                         ["base_dt", "ADMDONG_ID"], prefix, value_name)
    return remap_dong_code(long, codes).select("base_dt", "base_tm", "dong_cd", value_name)


def life_hourly(feed: DataFrame) -> DataFrame:
    """Living population as ``base_dt, base_tm, dong_cd, life_popul``."""
    return _once(feed).select(
        F.col("STDR_DE_ID").alias("base_dt"), F.col("TMZON_PD_SE").alias("base_tm"),
        F.col("ADSTRD_CODE_SE").alias("dong_cd"),
        parse_number(F.col("TOT_LVPOP_CO")).alias("life_popul"))


def dong_popul(bus: DataFrame, subway: DataFrame, life: DataFrame, codes: DataFrame) -> DataFrame:
    """The hourly population fact: subway, bus and living population side by side.

    Inner joins on (base_dt, base_tm, dong_cd): a key missing from any feed
    yields nothing, and null keys never match.  All three sides shuffle on
    the same keys, so the two joins share one partitioning.
    """
    keys = ["base_dt", "base_tm", "dong_cd"]
    sub = transit_hourly(subway, SUBWAY_PREFIX, "subway_popul", codes)
    bus_h = transit_hourly(bus, BUS_PREFIX, "bus_popul", codes)
    return (sub.join(bus_h, keys, "inner").join(life_hourly(life), keys, "inner")
            .select(*FACT_COLUMNS))


def run_dong_code_dim(spark: SparkSession, root: str) -> DataFrame:
    """Load the code list and publish it as the code dimension table."""
    dim = dong_code_dim(RawTables(spark, root).dong_codes)
    path = f"{work_dir(spark)}/tables/dong_code"
    return spark.read.parquet(replace_table(dim, path))


def run_dong_popul_fact(spark: SparkSession, root: str) -> DataFrame:
    """Build the fact over all landed data and write it partitioned by base_dt."""
    t = RawTables(spark, root)
    fact = dong_popul(t.bus, t.subway, t.living, t.dong_codes)
    path = f"{work_dir(spark)}/tables/dong_popul_all"
    rebuild_partitioned(sorted_for_write(fact, "base_dt", "base_tm", "dong_cd"), path, "base_dt")
    return read_partitioned(spark, path, fact.schema).select(*FACT_COLUMNS)


def population_data_date(run_date: str | date) -> str:
    """The data date (yyyyMMdd) a daily run on ``run_date`` loads."""
    d = run_date if isinstance(run_date, date) else datetime.strptime(run_date, "%Y-%m-%d").date()
    return (d - timedelta(days=POPULATION_LAG_DAYS)).strftime("%Y%m%d")


def dong_popul_for_run(bus: DataFrame, subway: DataFrame, life: DataFrame, codes: DataFrame,
                       run_date: str) -> DataFrame:
    """One data date of the fact as a daily run on ``run_date`` sees it.

    Only rows of the data date that landed on or before the run date take
    part; both predicates reach the Parquet scans.
    """
    day = population_data_date(run_date)
    landed = F.col("batch_dt") <= F.lit(run_date).cast("date")
    return dong_popul(bus.where((F.col("CRTR_DT") == day) & landed),
                      subway.where((F.col("CRTR_DT") == day) & landed),
                      life.where((F.col("STDR_DE_ID") == day) & landed),
                      codes)


def dong_popul_daily_load(spark: SparkSession, root: str, run_date: str, fact_path: str) -> DataFrame:
    """Daily job: replace the data date's partition of the fact and return its rows."""
    work_dir(spark)
    t = RawTables(spark, root)
    rows = dong_popul_for_run(t.bus, t.subway, t.living, t.dong_codes, run_date).checkpoint()
    replace_partition(rows.sortWithinPartitions("base_tm", "dong_cd"), fact_path, "base_dt",
                      population_data_date(run_date))
    return rows


DEFAULT_POPULATION_RUN_DATE = "2024-06-10"


def run_dong_popul_daily_load(spark: SparkSession, root: str,
                              run_date: str = DEFAULT_POPULATION_RUN_DATE) -> DataFrame:
    """Daily population load for ``run_date``: replaces the data date six days earlier in the fact
    under the working folder and returns the rows written."""
    return dong_popul_daily_load(spark, root, run_date, f"{work_dir(spark)}/tables/dong_popul")


# ------------------------------------------------------------ district rollup

def gu_population_hourly(fact: DataFrame, codes: DataFrame) -> DataFrame:
    """Population rolled up from neighbourhoods to districts per date and hour."""
    dim = codes.select(F.col("H_DNG_CD").alias("dong_cd"), F.col("RESD_CD").alias("gu_cd")).distinct()
    return (fact.join(dim, "dong_cd", "left")
            .groupBy("gu_cd", "base_dt", "base_tm")
            .agg(F.sum("life_popul").alias("life_popul"), F.sum("bus_popul").alias("bus_popul"),
                 F.sum("subway_popul").alias("subway_popul"),
                 F.count_distinct("dong_cd").alias("dongs")))


def run_gu_population_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Living, bus and subway population per district, date and hour."""
    t = RawTables(spark, root)
    return gu_population_hourly(dong_popul(t.bus, t.subway, t.living, t.dong_codes), t.dong_codes)


# ---------------------------------------------------------- feed completeness

def _transit_completeness(feed: DataFrame, name: str, prefix: str, known: DataFrame) -> DataFrame:
    grouped = repeated_count(feed)
    nulls = sum((F.col(f"{prefix}{h}HH").isNull().cast("int") for h in HOURS), F.lit(0))
    rows = (grouped.withColumn("_nulls", nulls)
            .withColumn("_late", F.col("batch_dt") > F.date_add(compact_date(F.col("CRTR_DT")), 6))
            .join(known, F.col("ADMDONG_ID") == known["_code"], "left"))
    return rows.groupBy(F.col("CRTR_DT").alias("data_dt")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ADMDONG_ID").alias("codes"),
        F.count_distinct(F.when(F.col("_known").isNull(), F.col("ADMDONG_ID"))).alias("unknown_codes"),
        F.sum("_nulls").cast("bigint").alias("null_values"),
        F.count_if(F.coalesce(F.col("_late"), F.lit(False))).alias("late_rows"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeated_rows"),
    ).withColumn("feed", F.lit(name))


def _life_completeness(feed: DataFrame, known: DataFrame) -> DataFrame:
    grouped = repeated_count(feed)
    rows = (grouped
            .withColumn("_late", F.col("batch_dt") > F.date_add(compact_date(F.col("STDR_DE_ID")), 6))
            .join(known, F.col("ADSTRD_CODE_SE") == known["_code"], "left"))
    return rows.groupBy(F.col("STDR_DE_ID").alias("data_dt")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ADSTRD_CODE_SE").alias("codes"),
        F.count_distinct(F.when(F.col("_known").isNull(), F.col("ADSTRD_CODE_SE"))).alias("unknown_codes"),
        F.count_if(parse_number(F.col("TOT_LVPOP_CO")).isNull()).alias("null_values"),
        F.count_if(F.coalesce(F.col("_late"), F.lit(False))).alias("late_rows"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeated_rows"),
    ).withColumn("feed", F.lit("living_population"))


def feed_completeness(bus: DataFrame, subway: DataFrame, life: DataFrame, codes: DataFrame) -> DataFrame:
    """Per population feed and data date: rows, codes, unknown codes, missing
    values, late rows and repeated landings."""
    transit_known = codes.select(F.col("H_SDNG_CD").alias("_code")).distinct().withColumn("_known", F.lit(True))
    life_known = codes.select(F.col("H_DNG_CD").alias("_code")).distinct().withColumn("_known", F.lit(True))
    cols = ["feed", "data_dt", "rows", "codes", "unknown_codes", "null_values", "late_rows", "repeated_rows"]
    return (_transit_completeness(bus, "bus_boardings", BUS_PREFIX, transit_known).select(*cols)
            .unionByName(_transit_completeness(subway, "subway_boardings", SUBWAY_PREFIX, transit_known).select(*cols))
            .unionByName(_life_completeness(life, life_known).select(*cols)))


def run_feed_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Completeness of the three population feeds per data date."""
    t = RawTables(spark, root)
    return feed_completeness(t.bus, t.subway, t.living, t.dong_codes)


def _fact_sql(bus_where: str = "", sub_where: str = "", life_where: str = "") -> str:
    def unpivot(name, prefix, value):
        cols = ", ".join(f"{prefix}{h}HH" for h in HOURS)
        return (f"(SELECT CRTR_DT AS base_dt, substr(_label, length(_label) - 3, 2) AS base_tm, "
                f"ADMDONG_ID, {value} FROM {name} UNPIVOT INCLUDE NULLS ({value} FOR _label IN ({cols})))")
    return f"""
WITH bus_once AS (SELECT DISTINCT * EXCLUDE (batch_dt) FROM bus_boardings {bus_where}),
sub_once AS (SELECT DISTINCT * EXCLUDE (batch_dt) FROM subway_boardings {sub_where}),
bus AS (SELECT b.base_dt, b.base_tm, c.H_DNG_CD AS dong_cd, b.bus_popul
        FROM {unpivot("bus_once", BUS_PREFIX, "bus_popul")} b LEFT JOIN dong_codes c ON b.ADMDONG_ID = c.H_SDNG_CD),
sub AS (SELECT s.base_dt, s.base_tm, c.H_DNG_CD AS dong_cd, s.subway_popul
        FROM {unpivot("sub_once", SUBWAY_PREFIX, "subway_popul")} s LEFT JOIN dong_codes c ON s.ADMDONG_ID = c.H_SDNG_CD),
life AS (SELECT STDR_DE_ID AS base_dt, TMZON_PD_SE AS base_tm, ADSTRD_CODE_SE AS dong_cd,
                TRY_CAST(TOT_LVPOP_CO AS DOUBLE) AS life_popul
         FROM (SELECT DISTINCT * EXCLUDE (batch_dt) FROM living_population {life_where}))
SELECT sub.base_dt, sub.base_tm, sub.dong_cd, sub.subway_popul, bus.bus_popul, life.life_popul
FROM sub JOIN bus ON sub.base_dt = bus.base_dt AND sub.base_tm = bus.base_tm AND sub.dong_cd = bus.dong_cd
JOIN life ON sub.base_dt = life.base_dt AND sub.base_tm = life.base_tm AND sub.dong_cd = life.dong_cd
"""


DONG_CODE_DIM_SQL = """
SELECT H_SDNG_CD AS dong_cd, H_DNG_CD AS dong_cd_8, H_DNG_NM AS dong_nm, RESD_CD AS gu_cd FROM dong_codes
"""

DONG_POPUL_FACT_SQL = _fact_sql()

_D = population_data_date(DEFAULT_POPULATION_RUN_DATE)
_R = DEFAULT_POPULATION_RUN_DATE
DONG_POPUL_DAILY_LOAD_SQL = _fact_sql(
    f"WHERE CRTR_DT = '{_D}' AND batch_dt <= DATE '{_R}'",
    f"WHERE CRTR_DT = '{_D}' AND batch_dt <= DATE '{_R}'",
    f"WHERE STDR_DE_ID = '{_D}' AND batch_dt <= DATE '{_R}'")

GU_POPULATION_HOURLY_SQL = f"""
WITH fact AS ({DONG_POPUL_FACT_SQL}),
dim AS (SELECT DISTINCT H_DNG_CD, RESD_CD FROM dong_codes)
SELECT dim.RESD_CD AS gu_cd, base_dt, base_tm, sum(life_popul) AS life_popul, sum(bus_popul) AS bus_popul,
       sum(subway_popul) AS subway_popul, count(DISTINCT dong_cd) AS dongs
FROM fact LEFT JOIN dim ON fact.dong_cd = dim.H_DNG_CD
GROUP BY ALL
"""


def _completeness_sql(table: str, date_col: str, code_col: str, known_col: str, null_expr: str) -> str:
    return f"""
SELECT '{table}' AS feed, {date_col} AS data_dt, count(*) AS rows, count(DISTINCT {code_col}) AS codes,
  count(DISTINCT {code_col}) FILTER (WHERE {code_col} NOT IN (SELECT {known_col} FROM dong_codes)) AS unknown_codes,
  CAST(sum({null_expr}) AS BIGINT) AS null_values,
  count(*) FILTER (WHERE batch_dt > strptime({date_col}, '%Y%m%d')::DATE + 6) AS late_rows,
  CAST(sum(copies - 1) AS BIGINT) AS repeated_rows
FROM (SELECT * EXCLUDE (batch_dt), min(batch_dt) AS batch_dt, count(*) AS copies
      FROM {table} GROUP BY ALL)
GROUP BY {date_col}"""


FEED_COMPLETENESS_SQL = " UNION ALL ".join([
    _completeness_sql("bus_boardings", "CRTR_DT", "ADMDONG_ID", "H_SDNG_CD",
                      " + ".join(f"CAST({BUS_PREFIX}{h}HH IS NULL AS INTEGER)" for h in HOURS)),
    _completeness_sql("subway_boardings", "CRTR_DT", "ADMDONG_ID", "H_SDNG_CD",
                      " + ".join(f"CAST({SUBWAY_PREFIX}{h}HH IS NULL AS INTEGER)" for h in HOURS)),
    _completeness_sql("living_population", "STDR_DE_ID", "ADSTRD_CODE_SE", "H_DNG_CD",
                      "CAST(TRY_CAST(TOT_LVPOP_CO AS DOUBLE) IS NULL AS INTEGER)"),
])
