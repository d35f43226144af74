"""Jobs that build on stored tables, and measures of lost and explained demand."""

import tempfile

import numpy as np
import pytest

from pedalflow.plans import conditions, dashboard, jobs, population, rainfall
from pedalflow.sources.tables import RawTables
from tests.conftest import assert_same, duck_for, rows_of


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_unmet_demand_matches_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    found = conditions.run_unmet_demand(spark, root)
    assert found.count() > 0
    assert_same(found, duck_for(root), conditions.UNMET_DEMAND_SQL)


def test_dashboard_tables_equal_their_datasets(spark, tiny):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = {r.dataset: (r.rows, r.usage_sum) for r in jobs.dashboard_refresh(spark, tiny, base).collect()}
    assert len(report) == 12 and report["top_stations"] == (3, None)
    for name in ("rain_response", "life_vs_usage", "education_vs_usage"):
        stored = spark.read.parquet(f"{base}/dashboard/{name}")
        assert rows_of(stored) == rows_of(getattr(dashboard, f"run_{name}")(spark, tiny))
        assert report[name][0] == stored.count()


def test_backfill_counts_what_daily_loads_would_write(spark, odd):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = {(r.fact, r.base_dt): (r.rows_on_time, r.rows_final)
              for r in jobs.landed_facts_backfill(spark, odd, base).collect()}
    assert all(a <= b and b > 0 for a, b in report.values())
    t = RawTables(spark, odd)
    fact = population.dong_popul(t.bus, t.subway, t.living, t.dong_codes)
    for name, rows in (("dong_popul_fact", fact), ("gu_rain_fact", rainfall.gu_rain(t.rain))):
        want = {r.base_dt or None: r["count"] for r in rows.groupBy("base_dt").count().collect()}
        assert {day: b for (of, day), (_, b) in report.items() if of == name} == want
    daily = population.dong_popul_for_run(t.bus, t.subway, t.living, t.dong_codes, "2024-06-10").count()
    assert report.get(("dong_popul_fact", "20240604"), (0,))[0] == daily
    assert report.get(("gu_rain_fact", "2024-06-09"), (0,))[0] == rainfall.gu_rain_for_run(t.rain, "2024-06-10").count()
