"""Register parsing and payload decoding on small invented rows, odd ones included."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from heatledger.plans.ingest import fixed_point_rejections, payload_status
from heatledger.operators.series import raw_prices, raw_weather
from heatledger.sources import payloads as pl
from heatledger.sources.register import parse_register

REG = "building_id string, build_year string, area_m2 string, municipality string, energy_label string"


def test_register_parsing(spark):
    rows = [
        ("a", " 1975 ", "85.005", "X", ""),      # spaces stripped; area rounds half up
        ("b", "1975.0", "12", "X", None),        # year with a fraction: bad
        ("c", "19 75", "12,5", "X", None),       # both bad
        ("d", "", "  ", None, None),              # blanks are NULL, not errors
        ("e", "+1990", "-12.345", "X", None),    # sign allowed; half away from zero
        ("f", "~1960", "85.0 m2", "X", None),
        ("g", "2000", "9999999999.995", "X", None),  # rounds to 10^10: bad
        ("h", "99999999999", "n/a", "X", None),  # year overflows INT
        ("i", None, None, "X", None),
    ]
    got = {r["building_id"]: r for r in parse_register(spark.createDataFrame(rows, REG)).collect()}
    assert got["a"]["year"] == 1975 and got["a"]["area"] == Decimal("85.01") and got["a"]["reason"] is None
    assert got["b"]["reason"] == "bad_year"
    assert got["c"]["reason"] == "bad_year_area"
    assert got["d"]["reason"] is None and got["d"]["year"] is None and got["d"]["area"] is None
    assert got["e"]["year"] == 1990 and got["e"]["area"] == Decimal("-12.35")
    assert got["f"]["reason"] == "bad_year_area"
    assert got["g"]["reason"] == "bad_area"
    assert got["h"]["reason"] == "bad_year_area"
    assert got["i"]["reason"] is None


def _payloads(spark, bodies, station=None):
    ts = dt.datetime(2025, 1, 1)
    if station is None:
        return spark.createDataFrame([(s, ts, b if isinstance(b, str) else json.dumps(b)) for s, b in bodies],
                                     "payload_seq bigint, fetched_at timestamp, body string")
    return spark.createDataFrame(
        [(s, station, ts, dt.date(2025, 1, 1), dt.date(2025, 1, 2),
          b if isinstance(b, str) else json.dumps(b)) for s, b in bodies],
        "payload_seq bigint, station string, requested_at timestamp, start_date date, end_date date, body string")


def test_weather_decoding(spark):
    body = {"hourly": {"time": ["2025-10-26T03:00", "2025-10-26T03:00", "2025-10-26T04:00", "2025-10-26T05:00"],
                       "temperature_2m": [2.25, 2.35, None]}}
    later = {"hourly": {"time": ["2025-10-26T04:00"], "temperature_2m": [9.0]}}
    p = _payloads(spark, [(1, body), (1, body), (2, later), (3, '{"error": true}'), (4, "")], station="S")
    rows = {(r["day"], r["hour"]): r["temp_c"] for r in raw_weather(pl.weather_entries(p)).collect()}
    # the repeated autumn hour keeps its first position; the shorter array limits pairs
    assert rows == {(dt.date(2025, 10, 26), 3): Decimal("2.2"), (dt.date(2025, 10, 26), 4): None}
    status = {r["payload_seq"]: (r["status"], r["entries"]) for r in pl.weather_status(p).collect()}
    assert status[1] == ("ok", 3) and status[3] == ("error", 0) and status[4] == ("error", 0)


def test_price_decoding(spark):
    body = {"success": True, "data": {"ee": [
        {"timestamp": 1735689600, "price": 85},
        {"timestamp": 1735693200, "price": "85.315"},
        {"timestamp": 1735696800.0, "price": 2.675},
        {"timestamp": "1735700400", "price": 1.0},
        {"timestamp": 1735704000.5, "price": 1.0},
        {"timestamp": 1735707600},
        {"timestamp": 1735711200, "price": -3.125},
    ], "fi": [{"timestamp": 1, "price": 1.0}]}}
    p = _payloads(spark, [(5, body), (6, {"success": False, "data": {"ee": [{"timestamp": 1735689600, "price": 1.0}]}}),
                          (7, {"data": {"ee": []}}), (8, {"success": True, "data": {"ee": []}})])
    got = {r["ts"]: r["price_eur_mwh"] for r in raw_prices(pl.decode_prices(p)).collect()}
    t = lambda e: dt.datetime.fromtimestamp(e, dt.timezone.utc).replace(tzinfo=None)
    assert got == {t(1735689600): Decimal("85.00"), t(1735693200): Decimal("85.32"),
                   t(1735696800): Decimal("2.68"), t(1735707600): None,
                   t(1735711200): Decimal("-3.12")}
    st = {r["payload_seq"]: r["status"] for r in pl.price_status(p).collect()}
    assert st == {5: "ok", 6: "error", 7: "error", 8: "empty"}


def test_strict_fixed_point(spark):
    prices = _payloads(spark, [(1, {"success": False, "data": {"ee": [
        {"timestamp": 1735689600, "price": 85.0},
        {"timestamp": 1735693200, "price": 85},
        {"timestamp": 1735696800.0, "price": 1.5},
        {"price": 1.5},
        {"timestamp": 1735700400, "price": "85.3"},
        {"timestamp": 1735704000, "price": None},
        {"timestamp": 1735707600, "price": 1.00005},
    ]}})])
    grid = _payloads(spark, [(2, {"success": True, "data": {"real": [
        {"timestamp": 1735689600, "consumption": 1.5, "production": 2.5},
        {"timestamp": 1735693200, "consumption": 1},
        {"timestamp": 1735696800, "production": "2.5", "consumption": 1.5},
    ], "plan": [{"timestamp": "x"}]}}), (3, {"success": False, "data": None})])
    rej = {(r["feed"], r["position"]): r["reason"] for r in fixed_point_rejections(prices, grid).collect()}
    assert rej == {("price", 1): "price", ("price", 2): "timestamp", ("price", 3): "timestamp",
                   ("price", 4): "price", ("price", 5): "price",
                   ("grid", 1): "production", ("grid", 2): "production"}
    valid = {r["epoch"]: r["price_e4"] for r in pl.strict_price_entries(prices).filter("reason is null").collect()}
    assert valid == {1735689600: 850000, 1735707600: 10000}


def test_payload_status_counts_copies_once(spark):
    w = _payloads(spark, [(1, {"hourly": {"time": ["2025-01-01T00:00"], "temperature_2m": []}})], station="S")
    p = _payloads(spark, [(1, {"success": True, "data": {"ee": [{"timestamp": 1, "price": 1.0}]}})] * 2)
    g = _payloads(spark, [(1, {"success": "true", "data": {"real": [{"timestamp": 1}]}})])
    rows = {(r["feed"], r["payload_seq"]): (r["status"], r["entries"])
            for r in payload_status(w, p, g).collect()}
    assert rows == {("weather", 1): ("empty", 0), ("price", 1): ("ok", 1), ("grid", 1): ("error", 0)}


def test_fixed_point_round_trip_and_strict_envelopes(spark):
    import pytest
    from pyspark.sql import functions as F
    from heatledger.functions import decode_fixed_point, encode_fixed_point
    df = spark.createDataFrame([("85.31",), ("1.00005",), ("-3.00015",)], "v string")
    out = df.select(encode_fixed_point(F.col("v")).alias("e"))
    assert [r["e"] for r in out.collect()] == [853100, 10000, -30002]
    back = out.select(decode_fixed_point(F.col("e")).alias("d")).collect()
    assert back[0]["d"] == Decimal("85.3100")
    bad = _payloads(spark, [(9, {"success": False})])
    with pytest.raises(Exception):
        pl.require_ok(pl.price_status(bad)).collect()
    assert pl.require_ok(pl.price_status(_payloads(spark, [(1, {"success": True, "data": {"ee": []}})]))).count() == 1
