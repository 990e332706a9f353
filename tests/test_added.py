"""Weather hour coverage and renovation scenarios."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from heatledger import jobs
from heatledger.operators import audits, marts


def test_local_day_lengths(spark):
    df = spark.createDataFrame([(dt.date(2025, 3, 30),), (dt.date(2025, 10, 26),), (dt.date(2025, 6, 1),)], "day date")
    got = {r["day"]: r["h"] for r in df.select("day", audits.hours_in_local_day(F.col("day"), "Europe/Tallinn").alias("h")).collect()}
    assert got == {dt.date(2025, 3, 30): 23, dt.date(2025, 10, 26): 25, dt.date(2025, 6, 1): 24}


def test_coverage_counts(spark, small):
    m = jobs.Model(spark, small)
    cov = audits.weather_hour_coverage(m.weather)
    per_day = m.weather.groupBy("station", "day").agg(F.count(F.lit(1)).alias("n"), F.count("temp_c").alias("r"))
    j = cov.join(per_day, ["station", "day"])
    assert j.filter((F.col("n") != F.col("stored_hours")) | (F.col("r") != F.col("reading_hours"))).count() == 0
    assert cov.count() == per_day.count()
    assert cov.filter(F.col("stored_hours") > 25).count() == 0


def test_scenario_at_fifty_equals_potential(spark, small):
    m = jobs.Model(spark, small)
    s = marts.renovation_scenarios(m.daily_heat_loss, m.daily_price).filter(F.col("target_kwh_m2") == 50)
    p = m.potential.select("municipality_code", "municipality", F.col("saving_eur").alias("p"))
    j = s.join(p, ["municipality_code", "municipality"], "full_outer")
    assert j.filter(~F.col("saving_eur").eqNullSafe(F.col("p"))).count() == 0
    higher = marts.renovation_scenarios(m.daily_heat_loss, m.daily_price)
    mono = higher.groupBy("municipality_code").agg(F.max("saving_eur").alias("hi"), F.min("saving_eur").alias("lo"))
    assert mono.filter(F.col("hi") < F.col("lo")).count() == 0
