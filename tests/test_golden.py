"""The hand-worked golden case: every number below follows from the formulas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from heatledger import jobs
from heatledger.operators import audits, marts
from heatledger.operators.heat import daily_heat_loss
from heatledger.operators.quality import STAGING_CHECKS, run_checks
from tests import golden


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    folder = golden.write_folder(spark, str(tmp_path_factory.mktemp("golden")))
    return jobs.Model(spark, folder, as_of=golden.AS_OF)


def _by(rows, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}


def test_clean_buildings(model):
    rows = _by(model.buildings.collect(), "building_id")
    assert sorted(rows) == ["B1", "B2", "B3", "B4"]
    assert rows["B1"]["u_value"] == Decimal("1.80") and rows["B1"]["energy_label"] == "C"
    assert rows["B1"]["area_m2"] == Decimal("100.00")
    assert rows["B2"]["municipality"] == "North" and rows["B2"]["u_value"] == Decimal("1.60")
    assert rows["B3"]["municipality"] == "Isle" and rows["B3"]["municipality_code"] == 2
    assert rows["B3"]["u_value"] == Decimal("0.25")
    assert rows["B4"]["municipality_code"] == 0 and rows["B4"]["build_year"] == 1920


def test_daily_temperature_and_price(model):
    t = _by(model.daily_temperature.collect(), "station", "day")
    assert t[("N", dt.date(2026, 1, 1))]["mean_temp_c"] == Decimal("-10.1")
    assert t[("N", dt.date(2026, 1, 2))]["mean_temp_c"] == Decimal("1.0")
    assert ("I", dt.date(2026, 1, 3)) not in t
    p = _by(model.daily_price.collect(), "day")
    assert p[dt.date(2026, 1, 1)]["mean_price_eur_mwh"] == Decimal("100.01")
    assert p[dt.date(2026, 1, 2)]["mean_price_eur_mwh"] == Decimal("-20.00")


def test_daily_heat_loss(model):
    d = _by(model.daily_heat_loss.collect(), "municipality", "day")
    assert d[("North", dt.date(2026, 1, 1))]["loss_kwh"] == Decimal("373.2")
    assert d[("North", dt.date(2026, 1, 2))]["loss_kwh"] == Decimal("240")
    assert d[("North", dt.date(2026, 1, 3))]["loss_kwh"] == Decimal("0")
    assert d[("Isle", dt.date(2026, 1, 1))]["loss_kwh"] == Decimal("7.5")
    assert d[("Isle", dt.date(2026, 1, 2))]["loss_kwh"] == Decimal("5.7")
    assert ("Isle", dt.date(2026, 1, 3)) not in d
    north = d[("North", dt.date(2026, 1, 1))]
    assert north["buildings"] == 2 and north["total_area_m2"] == Decimal("300.00")


def test_renovation_potential(model):
    p = _by(model.potential.collect(), "municipality")
    assert p["North"]["loss_kwh"] == Decimal("613.2")
    assert p["North"]["intensity_kwh_m2"] == Decimal("2.04")
    assert p["North"]["cost_eur"] == Decimal("25") and p["Isle"]["cost_eur"] == Decimal("1")
    assert p["Isle"]["intensity_kwh_m2"] == Decimal("0.26")
    assert p["North"]["saving_eur"] == 0 and p["Isle"]["saving_eur"] == 0
    assert p["North"]["mean_price_eur_mwh"] == Decimal("40.01")
    low = _by(marts.renovation_potential(model.daily_heat_loss, model.daily_price, target=1)
              .collect(), "municipality")
    assert low["North"]["saving_eur"] == Decimal("13")


def test_model_validation(model):
    (row,) = marts.model_validation(model.compared).collect()
    assert row["days"] == 3
    assert row["r"] == Decimal("0.9371") and row["r2"] == Decimal("0.8782")
    assert row["mean_model_kwh"] == 209 and row["mean_actual_kwh"] == 233
    assert row["mae_kwh"] == 55 and row["error_pct"] == Decimal("23.6")


def test_weather_sensitivity(model):
    assert marts.weather_sensitivity(model.daily_heat_loss).count() == 0
    r = _by(marts.weather_sensitivity(model.daily_heat_loss, min_days=2).collect(), "municipality")
    assert r["Isle"]["r"] == Decimal("-1.0000") and r["North"]["r"] == Decimal("-0.9999")


def test_stock(model):
    s = _by(marts.stock_by_municipality(model.buildings).collect(), "municipality")
    assert len(s) == 3
    n = s["North"]
    assert (n["buildings"], n["total_area_m2"], n["mean_area_m2"], n["mean_build_year"]) == \
        (2, Decimal("300.00"), Decimal("150"), Decimal("1940"))
    assert n["old_buildings"] == 1 and n["labelled_buildings"] == 1
    decades = {r["decade"]: r["buildings"] for r in marts.stock_by_decade(model.buildings).collect()}
    assert decades == {1910: 1, 1920: 1, 1960: 1, 2020: 1}


def test_label_check_warns(model):
    tables = {"buildings": model.buildings, "daily_temperature": model.daily_temperature,
              "daily_price": model.daily_price, "daily_consumption": model.daily_consumption,
              "weather_stations": model.landed.stations}
    report = _by(run_checks(tables, STAGING_CHECKS).collect(), "check_name")
    label = report["buildings.energy_label.accepted_values"]
    assert label["failures"] == 2 and label["status"] == "warn"
    outside = {r["energy_label"] for r in audits.label_values_outside(model.buildings).collect()}
    assert outside == {"", "X"}


def test_as_of_window_excludes_older_days(model):
    late = daily_heat_loss(model.buildings, model.landed.station_map, model.daily_temperature,
                           as_of=dt.date(2027, 1, 2))
    assert {r["day"] for r in late.collect()} == {dt.date(2026, 1, 2), dt.date(2026, 1, 3)}
