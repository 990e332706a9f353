"""Loads are idempotent, and streams end equal to the batch loads, across restarts and replays."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from heatledger import jobs
from heatledger.plans import ingest
from heatledger.session import Warehouse
from heatledger.streaming import feeds


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _stage(df, folder, parts):
    """Split landed payloads into ``parts`` files by payload_seq, oldest first."""
    seqs = sorted({r[0] for r in df.select("payload_seq").distinct().collect()})
    step = max(1, len(seqs) // parts + (len(seqs) % parts > 0))
    for i in range(0, len(seqs), step):
        chunk = seqs[i:i + step]
        df.filter(F.col("payload_seq").isin(chunk)).coalesce(1).write.parquet(
            os.path.join(folder, f"batch-{i:06d}"))
    return folder


@pytest.fixture(scope="module")
def model(spark, small):
    return jobs.Model(spark, small)


def test_register_loads_once(spark, model, scratch):
    wh = Warehouse(spark, scratch)
    first = ingest.register_ingest(model.landed.register, wh)
    n = first.count()
    again = ingest.register_ingest(model.landed.register.limit(3), wh)
    assert again.count() == n == model.accepted.count()


def test_weather_reload_adds_nothing(spark, model, scratch):
    wh = Warehouse(spark, scratch)
    a = ingest.weather_ingest(model.landed.weather_payloads, wh).drop("loaded_at")
    n = a.count()
    b = ingest.weather_ingest(model.landed.weather_payloads, wh).drop("loaded_at")
    assert b.count() == n
    assert _same(b, model.weather)


def test_price_and_grid_reload_add_nothing(spark, model, scratch):
    wh = Warehouse(spark, scratch)
    ingest.price_ingest(model.landed.price_payloads, wh)
    ingest.consumption_ingest(model.landed.grid_payloads, wh)
    p = ingest.price_ingest(model.landed.price_payloads, wh).drop("loaded_at")
    c = ingest.consumption_ingest(model.landed.grid_payloads, wh).drop("loaded_at")
    assert _same(p, model.prices) and _same(c, model.consumption)


def test_incremental_weather_equals_batch(spark, model, scratch):
    wh = Warehouse(spark, scratch)
    p = model.landed.weather_payloads
    cut = p.approxQuantile("payload_seq", [0.5], 0)[0]
    ingest.weather_ingest(p.filter(F.col("payload_seq") <= cut), wh)
    out = ingest.weather_ingest(p.filter(F.col("payload_seq") > cut), wh).drop("loaded_at")
    assert _same(out, model.weather)


def test_weather_stream_with_restart_and_replay(spark, model, scratch):
    landing = os.path.join(scratch, "landing")
    staged = _stage(model.landed.weather_payloads, os.path.join(scratch, "all"), 4)
    files = sorted(d for d in os.listdir(staged) if d.startswith("batch-"))
    os.makedirs(landing)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    buildings = wh.write(model.buildings, "staging/clean_buildings")
    src = os.path.join(landing, "*", "*.parquet")

    def run():
        return feeds.run_weather_stream(spark, None, wh, source=src, buildings=buildings,
                                        station_map=model.landed.station_map, batch_bytes=1)

    for d in files[:2]:
        os.rename(os.path.join(staged, d), os.path.join(landing, d))
    run()
    # replay: the last committed batch is forgotten by the checkpoint and processed again
    ckpt = wh.path("_checkpoints/weather")
    last = max(int(f) for f in os.listdir(os.path.join(ckpt, "commits")) if f.isdigit())
    os.remove(os.path.join(ckpt, "commits", str(last)))
    crc = os.path.join(ckpt, "commits", f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    for d in files[2:]:
        os.rename(os.path.join(staged, d), os.path.join(landing, d))
    out = run()
    assert _same(out["weather"].drop("loaded_at"), model.weather)
    assert _same(out["daily_temperature"], model.daily_temperature)
    assert _same(out["heat_loss"], model.daily_heat_loss)


def test_many_small_files_make_few_batches(spark, model, scratch):
    """Sixty landed files are taken in one batch and give the tables of the batch load."""
    staged = _stage(model.landed.grid_payloads, os.path.join(scratch, "g"), 60)
    source = os.path.join(staged, "*", "*.parquet")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    out = feeds.run_grid_stream(spark, None, wh, source=source)
    assert [f for f in os.listdir(wh.path("_checkpoints/grid/commits")) if f.isdigit()] == ["0"]
    assert _same(out["consumption"].drop("loaded_at"), model.consumption)
    assert _same(out["daily_consumption"], model.daily_consumption)


def test_late_reading_rewrites_only_its_station_day(spark, model, scratch):
    """Heat loss of other stations on the same day is not written again."""
    landing, wh = os.path.join(scratch, "landing"), Warehouse(spark, os.path.join(scratch, "wh"))
    stations = [r[0] for r in model.landed.station_map.select("station").distinct().orderBy("station").limit(2).collect()]
    assert len(stations) == 2

    def land(seq, station, hour, temp):
        body = f'{{"hourly": {{"time": ["2026-01-05T{hour:02d}:00"], "temperature_2m": [{temp}]}}}}'
        rows = [(seq, station, None, None, None, body)]
        spark.createDataFrame(rows, feeds.WEATHER_PAYLOAD_SCHEMA).coalesce(1).write.parquet(f"{landing}/{seq}")
        return feeds.run_weather_stream(spark, None, wh, source=f"{landing}/*/*.parquet", buildings=model.buildings,
                                        station_map=model.landed.station_map)["heat_loss"]

    land(1, stations[0], 0, -10.0)
    land(2, stations[1], 0, -10.0)
    loss = land(3, stations[0], 1, 0.0)
    written = wh.read(feeds.HEAT_LOSS).groupBy("batch").agg(F.collect_set("municipality_code").alias("codes"))
    codes = {r["batch"]: set(r["codes"]) for r in written.collect()}
    assert codes[2] == codes[0] and not codes[0] & codes[1]
    means = {r["municipality_code"]: float(r["mean_temp_c"]) for r in loss.collect()}
    assert means == dict.fromkeys(codes[0], -5.0) | dict.fromkeys(codes[1], -10.0)


def test_price_and_grid_streams_equal_batch(spark, model, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    p = _stage(model.landed.price_payloads, os.path.join(scratch, "p"), 3)
    g = _stage(model.landed.grid_payloads, os.path.join(scratch, "g"), 3)
    po = feeds.run_price_stream(spark, None, wh, source=os.path.join(p, "*", "*.parquet"))
    go = feeds.run_grid_stream(spark, None, wh, source=os.path.join(g, "*", "*.parquet"))
    assert _same(po["prices"].drop("loaded_at"), model.prices)
    assert _same(po["daily_price"], model.daily_price)
    assert _same(go["consumption"].drop("loaded_at"), model.consumption)
    assert _same(go["daily_consumption"], model.daily_consumption)


def test_partial_register_write_does_not_count(spark, model, scratch):
    wh = Warehouse(spark, scratch)
    leftover = os.path.join(wh.path(ingest.RAW_REGISTER), "_temporary", "0")
    os.makedirs(leftover)
    with open(os.path.join(leftover, "part-00000.parquet"), "wb") as f:
        f.write(b"not finished")
    assert not wh.exists(ingest.RAW_REGISTER)
    assert ingest.register_ingest(model.landed.register, wh).count() == model.accepted.count()
