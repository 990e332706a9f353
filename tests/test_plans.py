"""Plan shape: no Python UDFs, pushed-down scans, buildings aggregated below the weather join."""

from __future__ import annotations

import pytest

from heatledger import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def model(spark, small):
    return jobs.Model(spark, small)


def test_no_python_udfs(model):
    for df in (model.potential, model.daily_heat_loss, model.buildings, model.daily_price,
               model.daily_consumption):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_buildings_aggregate_below_weather_join(model):
    plan = _optimized(model.daily_heat_loss)
    join_at = plan.find("Join Inner")
    agg_at = plan.find("Aggregate [municipality_code")
    assert join_at != -1 and agg_at > join_at  # printed below the join, so it runs first


def test_register_scan_is_pruned(model):
    plan = _plan(model.buildings)
    assert "address" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_trailing_window_pushed_to_weather_filter(model):
    plan = _optimized(model.daily_heat_loss)
    assert "2025-04-01" in plan


def test_dedup_limits_each_key_before_the_shuffle(model):
    for df in (model.buildings, model.weather):
        plan = _plan(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_hot_building_id_keeps_its_largest_valid_row(spark):
    from heatledger.operators.buildings import clean_buildings
    from heatledger.sources.register import typed_register
    hot = [("H", str(1900 + i % 100), str(10 + i % 500), "North", "A") for i in range(3000)]
    hot.append(("H", "1990", "99999", "North", "B"))   # largest valid area
    hot.append(("H", "1700", "99999.5", "North", "C"))  # larger but invalid year
    cold = [(f"c{i}", "2000", "50", "North", "A") for i in range(6000)]
    raw = spark.createDataFrame(hot + cold, "building_id string, build_year string, area_m2 string, "
                                            "municipality string, energy_label string").repartition(8)
    munis = spark.createDataFrame([(1, "North")], "municipality_code int, municipality string")
    renames = spark.createDataFrame([], "old_name string, new_name string")
    out = clean_buildings(typed_register(raw), renames, munis)
    assert out.count() == 6001
    row = out.filter("building_id = 'H'").first()
    assert (row["build_year"], str(row["area_m2"]), row["energy_label"]) == (1990, "99999.00", "B")
