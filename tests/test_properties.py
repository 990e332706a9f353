"""Property tests: the register parser against a plain-Python reading of its rules,
and the aggregate-first heat loss against a per-building sum, on generated inputs."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from heatledger.operators.heat import building_daily_loss, daily_heat_loss
from heatledger.sources.register import parse_register

TEXT = st.text(alphabet="0123456789 +-.,~am\t", max_size=14)


def _year(t):
    t = None if t is None else t.strip()
    if not t:
        return None, False
    if re.fullmatch(r"[+-]?[0-9]+", t) and -2**31 <= int(t) < 2**31:
        return int(t), False
    return None, True


def _area(t):
    t = None if t is None else t.strip()
    if not t:
        return None, False
    if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        if abs(v) < Decimal(10) ** 10:
            return v, False
    return None, True


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), TEXT), st.one_of(st.none(), TEXT)), min_size=1, max_size=300))
def test_register_parser_matches_rules(spark, pairs):
    rows = [(str(i), y, a, "M", "") for i, (y, a) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "building_id string, build_year string, area_m2 string, "
                                     "municipality string, energy_label string")
    got = {r["building_id"]: r for r in parse_register(df).collect()}
    for i, (y, a) in enumerate(pairs):
        (yv, ybad), (av, abad) = _year(y), _area(a)
        reason = ("bad_year_area" if ybad and abad else "bad_year" if ybad else "bad_area" if abad else None)
        r = got[str(i)]
        assert r["reason"] == reason, (y, a)
        if reason is None:
            assert r["year"] == yv and r["area"] == av, (y, a)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 3), st.decimals("0.01", "5000", places=2),
                          st.sampled_from(["0.25", "0.80", "1.80"])), min_size=1, max_size=40),
       st.lists(st.decimals("-30", "35", places=1), min_size=1, max_size=6))
def test_aggregate_first_equals_per_building(spark, buildings, temps):
    import datetime as dt
    b = spark.createDataFrame(
        [(f"b{i}", 2000, Decimal(a), f"m{c}", "", c, Decimal(u)) for i, (c, a, u) in enumerate(buildings)],
        "building_id string, build_year int, area_m2 decimal(12,2), municipality string, "
        "energy_label string, municipality_code int, u_value decimal(3,2)")
    sm = spark.createDataFrame([(1, "S"), (2, "S"), (3, "T")], "municipality_code int, station string")
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(len(temps))]
    t = spark.createDataFrame([(s, d, Decimal(x)) for s in ("S", "T") for d, x in zip(days, temps)],
                              "station string, day date, mean_temp_c decimal(4,1)")
    agg = daily_heat_loss(b, sm, t, dt.date(2026, 1, 1))
    per = (building_daily_loss(b, sm, t, dt.date(2026, 1, 1))
           .groupBy("municipality_code", "day").agg(F.sum("loss_kwh").alias("s")))
    j = agg.join(per, ["municipality_code", "day"], "full_outer")
    assert j.filter(~F.col("s").eqNullSafe(F.col("loss_kwh"))).count() == 0
