"""Laws that tie the jobs together, checked on the smallest sample data set."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from heatledger import jobs
from heatledger.operators import audits, dashboard, heat, marts
from heatledger.operators.buildings import building_periods
from heatledger.sources.register import accepted_register, rejected_register


@pytest.fixture(scope="module")
def model(spark, small):
    return jobs.Model(spark, small)


def test_register_rows_accounted_once(model):
    raw = model.landed.register.count()
    assert accepted_register(model.landed.register).count() + rejected_register(model.landed.register).count() == raw


def test_building_detail_sums_to_municipal_totals(model):
    detail = heat.building_daily_loss(model.buildings, model.landed.station_map, model.daily_temperature,
                                      model.as_of)
    per_day = detail.groupBy("municipality_code", "day").agg(F.sum("loss_kwh").alias("s"),
                                                            F.count(F.lit(1)).alias("n"))
    j = per_day.join(model.daily_heat_loss, ["municipality_code", "day"], "full_outer")
    bad = j.filter(~F.col("s").eqNullSafe(F.col("loss_kwh")) | ~F.col("n").eqNullSafe(F.col("buildings")))
    assert bad.count() == 0


def test_equal_losses_stand_together(spark, small, scratch):
    os.mkdir(f"{scratch}/landed")
    for table in os.listdir(small):
        if table != "building_register.parquet":
            os.symlink(os.path.join(small, table), f"{scratch}/landed/{table}")
    # Made-up buildings: 20 sizes, in an order in which no two neighbours are alike.
    name = spark.read.parquet(f"{small}/municipalities.parquet").join(
        spark.read.parquet(f"{small}/station_map.parquet"), "municipality_code").first()["municipality"]
    spark.range(2000).select(
        F.format_string("b%05d", "id").alias("building_id"), F.lit("1975").alias("build_year"),
        (F.col("id") * 7 % 20 * 13.37 + 31.9).cast("decimal(12,2)").cast("string").alias("area_m2"),
        F.lit(name).alias("municipality"), F.lit("A").alias("energy_label"), F.lit("").alias("address"),
    ).coalesce(1).write.parquet(f"{scratch}/landed/building_register.parquet")
    jobs.building_daily_loss(spark, f"{scratch}/landed").write.parquet(f"{scratch}/detail")
    detail = spark.read.parquet(f"{scratch}/detail")
    rows = detail.count()
    assert rows == 2000 * detail.select("day").distinct().count()
    size = sum(os.path.getsize(f"{scratch}/detail/{f}") for f in os.listdir(f"{scratch}/detail"))
    assert size < 2.5 * rows


def test_salted_building_join_equals_broadcast(model):
    from dataclasses import replace
    salted = replace(model.cfg, weather_broadcast_max_rows=0, salt_buckets=7)
    a = heat.building_daily_loss(model.buildings, model.landed.station_map, model.daily_temperature,
                                 model.as_of)
    b = heat.building_daily_loss(model.buildings, model.landed.station_map, model.daily_temperature,
                                 model.as_of, salted)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_loss_ratio_is_shared_by_station(model):
    dhl = model.daily_heat_loss.join(model.landed.station_map, "municipality_code")
    env = heat.municipal_envelopes(model.buildings, model.landed.station_map).select("municipality_code", "ua")
    r = dhl.join(env, "municipality_code").withColumn("k", F.col("loss_kwh") / F.col("ua"))
    spread = r.groupBy("station", "day").agg((F.max("k") - F.min("k")).alias("d"))
    assert spread.filter(F.col("d") != 0).count() == 0
    assert model.daily_heat_loss.filter((F.col("mean_temp_c") >= 21) & (F.col("loss_kwh") != 0)).count() == 0


def test_yearly_equals_sum_of_months(model):
    y = heat.loss_by_period(model.daily_heat_loss, "year").groupBy("municipality_code").agg(F.sum("loss_kwh").alias("y"))
    m = heat.loss_by_period(model.daily_heat_loss, "month").groupBy("municipality_code").agg(F.sum("loss_kwh").alias("m"))
    assert y.join(m, "municipality_code", "full_outer").filter(~F.col("y").eqNullSafe(F.col("m"))).count() == 0
    weeks = heat.loss_by_period(model.daily_heat_loss, "week")
    assert weeks.filter(F.dayofweek("period_start") != 2).count() == 0


def test_stock_totals_agree(model):
    a = marts.stock_by_municipality(model.buildings).agg(F.sum("buildings"), F.sum("total_area_m2")).first()
    b = marts.stock_by_decade(model.buildings).agg(F.sum("buildings"), F.sum("total_area_m2")).first()
    assert tuple(a) == tuple(b)


def test_periods_agree_with_u_values(model):
    p = building_periods(model.buildings, model.landed.bands).join(
        model.buildings.select("building_id", F.col("u_value").alias("u")), "building_id")
    assert p.filter(~F.col("u_value").eqNullSafe(F.col("u"))).count() == 0


def test_renovation_laws(model):
    p = model.potential
    assert p.filter(F.col("saving_eur") > F.col("cost_eur")).count() == 0
    assert p.filter((F.col("loss_kwh") <= F.col("total_area_m2") * 50) & (F.col("saving_eur") != 0)).count() == 0
    inv = dashboard.investment_metrics(p).filter("roi_pct is not null and payback_years is not null")
    for r in inv.collect():
        assert abs(r["roi_pct"] * r["payback_years"] - 100) < 1e-9


def test_sensitivity_and_validation_ranges(model):
    s = model.sensitivity
    assert s.filter((F.col("r") < -1) | (F.col("r") > 1)).count() == 0
    v = marts.model_validation(model.compared).first()
    assert v["r2"] is None or Decimal(0) <= v["r2"] <= Decimal(1)


def test_approx_distinct_within_ten_percent(model):
    exact = model.coded.groupBy("municipality_code", "municipality").agg(F.count_distinct("building_id").alias("n"))
    approx = audits.approx_buildings_by_municipality(model.coded)
    a = approx.withColumnsRenamed({"municipality_code": "c", "municipality": "m"})
    on = exact["municipality_code"].eqNullSafe(a["c"]) & exact["municipality"].eqNullSafe(a["m"])
    j = exact.join(a, on, "full_outer")
    assert j.filter(F.abs(F.col("approx_buildings") - F.col("n")) > F.col("n") * 0.1).count() == 0
    assert j.filter(F.col("n").isNull() | F.col("approx_buildings").isNull()).count() == 0


def test_funnel_laws(spark, small):
    f = jobs.cleaning_funnel(spark, small).first()
    assert f["raw_rows"] == f["parsed_rows"] + f["rejected_rows"]
    assert f["buildings"] <= f["valid_rows"] <= f["parsed_rows"]
    assert f["buildings"] <= f["distinct_raw_ids"]


def test_duplicate_versions_not_above_copies(model):
    d = audits.duplicate_building_ids(model.accepted)
    assert d.filter((F.col("versions") > F.col("copies")) | (F.col("copies") < 2)).count() == 0


def test_results_do_not_depend_on_partitioning(spark, small):
    a = jobs.Model(spark, small)
    b = jobs.Model(spark, small)
    b.landed.register = b.landed.register.repartition(13)
    b.landed.weather_payloads = b.landed.weather_payloads.repartition(5)
    assert a.potential.exceptAll(b.potential).count() == 0
