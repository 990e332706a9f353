"""The full build writes tables equal to their own queries, and a rerun changes nothing."""

from __future__ import annotations

from heatledger import jobs
from heatledger.operators import marts
from heatledger.plans import build
from heatledger.session import Warehouse


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_build_tables_equal_queries_and_rerun_is_stable(spark, small, scratch):
    m = jobs.Model(spark, small)
    wh = Warehouse(spark, scratch)
    raw = build.load_raw(m.landed, wh, m.cfg)
    out = build.heat_model_build(raw, m.landed, wh, m.as_of, m.cfg)
    expected = {
        "buildings": m.buildings,
        "daily_temperature": m.daily_temperature,
        "daily_price": m.daily_price,
        "daily_consumption": m.daily_consumption,
        "daily_heat_loss": m.daily_heat_loss,
        "daily_intensity": marts.daily_intensity(m.daily_heat_loss),
        "weather_sensitivity": m.sensitivity,
        "renovation_potential": m.potential,
        "model_validation": marts.model_validation(m.compared),
        "stock_by_municipality": marts.stock_by_municipality(m.buildings),
        "stock_by_decade": marts.stock_by_decade(m.buildings),
    }
    for name, df in expected.items():
        assert _same(out[name], df), name
    first = {k: v.collect() for k, v in out.items()}
    raw_again = build.load_raw(m.landed, wh, m.cfg)
    assert raw_again.weather.count() == raw.weather.count()
    again = build.heat_model_build(raw_again, m.landed, wh, m.as_of, m.cfg)
    for name, rows in first.items():
        assert sorted(map(tuple, again[name].collect())) == sorted(map(tuple, rows)), name
    report = build.quality_suite({**again, "register": raw_again.register,
                                  "weather_stations": m.landed.stations}, wh)
    assert report.count() == 60
