"""Feed loads whose first payloads hold nothing usable, or one bad entry beside good ones."""

from __future__ import annotations

import datetime as dt
import json

from heatledger import jobs
from heatledger.operators import audits, quality
from heatledger.plans import ingest
from heatledger.session import Warehouse
from heatledger.sources import payloads as pl
from heatledger.streaming import feeds

NOW = dt.datetime(2025, 1, 2)
FAILED = json.dumps({"success": False})


def series(spark, *bodies):
    return spark.createDataFrame([(k, NOW, b) for k, b in enumerate(bodies, 1)], feeds.SERIES_PAYLOAD_SCHEMA)


def weather(spark, *bodies):
    return spark.createDataFrame([(k, "a", NOW, NOW.date(), NOW.date(), b) for k, b in enumerate(bodies, 1)],
                                 feeds.WEATHER_PAYLOAD_SCHEMA)


def price_body(*entries):
    return json.dumps({"success": True, "data": {"ee": [{"timestamp": t, "price": p} for t, p in entries]}})


def test_first_load_without_entries_gives_an_empty_table(spark):
    wh = Warehouse.fresh(spark, "empty-feeds")
    assert ingest.price_ingest(series(spark, FAILED), wh).count() == 0
    assert ingest.consumption_ingest(series(spark, FAILED), wh).count() == 0
    assert ingest.weather_ingest(weather(spark, json.dumps({"error": True})), wh).count() == 0
    assert ingest.price_ingest(series(spark, price_body((1735689600, 85.3))), wh).count() == 1


def test_streams_start_with_an_error_payload(spark, scratch):
    series(spark, FAILED).coalesce(1).write.parquet(f"{scratch}/prices")
    weather(spark, "{}").coalesce(1).write.parquet(f"{scratch}/weather")
    wh = Warehouse.fresh(spark, "empty-streams")
    assert [t.count() for t in feeds.run_price_stream(spark, None, wh, source=f"{scratch}/prices").values()] == [0, 0]
    assert [t.count() for t in feeds.run_weather_stream(spark, None, wh, source=f"{scratch}/weather").values()] == [0, 0]


def test_one_bad_entry_costs_only_itself(spark):
    wh = Warehouse.fresh(spark, "bad-entries")
    body = price_body((1735689600, 85.3), (1735689600000000000, 1.0), (1735693200, 86.0))
    for _ in range(2):
        assert ingest.price_ingest(series(spark, body), wh).count() == 2
        assert wh.read(ingest.REJECTED_ENTRIES).count() == 1


def test_unreadable_values_do_not_keep_later_good_ones_out(spark):
    """The values are made up: only a missing or null one may be stored as NULL."""
    wh = Warehouse.fresh(spark, "bad-values")
    hours = [1735689600 + 3600 * k for k in range(7)]
    first = price_body(*zip(hours, [True, "85.3d", "abc", 12345.6, None, "85.31", [1]]))
    later = price_body(*[(t, 1.5) for t in hours])
    for _ in range(2):
        stored = ingest.price_ingest(series(spark, first, later), wh).orderBy("ts").collect()
        assert [r.price_eur_mwh and float(r.price_eur_mwh) for r in stored] == [1.5, 1.5, 1.5, 1.5, None, 85.31, 1.5]
        refused = wh.read(ingest.REJECTED_ENTRIES).orderBy("pos").collect()
        assert [(r.pos, r.reason) for r in refused] == [(k, "price") for k in (0, 1, 2, 3, 6)]


def test_unreadable_weather_readings_are_reported(spark):
    """The readings are made up."""
    wh = Warehouse.fresh(spark, "bad-readings")
    body = json.dumps({"hourly": {"time": ["2025-01-01T00:00", "2025-01-01T77:00", None, "2025-01-01T03:00", "2025-01-01T04:00"],
                                  "temperature_2m": [1.5, 2.5, 3.5, "warm", None]}})
    assert [(r.hour, r.temp_c and float(r.temp_c)) for r in
            ingest.weather_ingest(weather(spark, body), wh).orderBy("hour").collect()] == [(0, 1.5), (4, None)]
    assert [(r.pos, r.reason) for r in wh.read(ingest.REJECTED_ENTRIES).orderBy("pos").collect()] == [
        (1, "time"), (2, "time"), (3, "temperature_2m")]


def test_weather_readings_are_decoded_one_by_one(spark):
    body = json.dumps({"hourly": {"time": ["2025-01-01T00:00", "2025-01-01T01:00", "2025-01-01T77:00"],
                                  "temperature_2m": [1.5, "2.5", 3.5]}})
    rows = pl.weather_entries(weather(spark, body)).orderBy("pos").collect()
    assert [(r.hour, float(r.temp_c)) for r in rows] == [(0, 1.5), (1, 2.5)]
    assert pl.weather_status(weather(spark, body)).first().status == "ok"
    missing = json.dumps({"hourly": {"time": ["2025-01-01T00:00"]}})
    assert pl.weather_status(weather(spark, missing)).first().entries == 0


def test_register_is_loaded_from_a_csv_extract(spark, scratch):
    """The lines are made up; the folder holds no other table."""
    with open(f"{scratch}/extract.csv", "w", encoding="utf-8") as out:
        out.write("ehr_kood;omavalitsus_nimetus;esmane_kasutus;suletud_netopind;energia_klass;muu\n"
                  "1000000001;Tartu linn;1975;85.5;C;x\n1000000002;Tartu linn;19 75;85.5;;y\n1000000003;;;;;\n")
    rows = jobs.register_ingest(spark, scratch, register_csv=f"{scratch}/extract.csv").orderBy("building_id").collect()
    assert [(r.building_id, r.build_year, r.municipality) for r in rows] == [
        ("1000000001", 1975, "Tartu linn"), ("1000000003", None, "")]


def test_register_load_without_commit_marker_is_repeated(spark):
    wh = Warehouse.fresh(spark, "partial-register")
    assert not wh.completed(ingest.RAW_REGISTER)
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        wh.path(ingest.RAW_REGISTER))
    assert wh.exists(ingest.RAW_REGISTER) and not wh.completed(ingest.RAW_REGISTER)


def test_clock_change_days_miss_no_hour(spark):
    days = [("2025-03-30", [h for h in range(24) if h != 3]), ("2025-10-26", list(range(24)))]
    rows = [("a", dt.date.fromisoformat(d), h, 1.0) for d, hours in days for h in hours]
    found = audits.weather_hour_coverage(spark.createDataFrame(rows, "station string, day date, hour int, temp_c double"))
    assert [r.missing_hours for r in found.collect()] == [0, 0]


def test_every_failed_check_is_named(spark):
    report = spark.createDataFrame([(f"check_{k}", 1, "error", "error") for k in range(30)],
                                   "check_name string, failures long, severity string, status string")
    try:
        quality.raise_on_errors(report)
    except quality.CheckFailed as failure:
        assert all(f"check_{k}" in str(failure) for k in range(30))
    else:
        raise AssertionError("no failure raised")
