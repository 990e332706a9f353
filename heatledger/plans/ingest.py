"""Loading landed data into the raw tables of a warehouse.

* The register is loaded once: the load is skipped when the raw table already
  has rows, and only a completed write (commit marker present) counts.
* Feed payloads are appended key by key: within a batch the earliest payload
  (then the lowest array position) wins, and keys already stored are never
  updated, so reloading the same payloads adds nothing.
* Raw series tables are partitioned by month; an append reads back only the
  months its batch touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.config import DEFAULT_CONFIG, HeatConfig
from heatledger.functions.columns import local_day
from heatledger.operators import history
from heatledger.operators.series import append_new, first_arrival, raw_consumption, raw_prices, raw_weather
from heatledger.session import Warehouse
from heatledger.sources.payloads import (
    FAILED_PAYLOAD,
    decode_consumption,
    decode_prices,
    grid_status,
    price_status,
    strict_grid_entries,
    strict_price_entries,
    weather_readings,
    weather_status,
)
from heatledger.sources.register import parse_register

RAW_REGISTER = "raw/register"
REGISTER_QUARANTINE = "raw/register_rejected"
RAW_WEATHER = "raw/weather"
RAW_PRICES = "raw/prices"
RAW_CONSUMPTION = "raw/consumption"
PAYLOAD_ERRORS = "raw/payload_errors"
REJECTED_ENTRIES = "raw/rejected_entries"
NAME_HISTORY = "dims/municipality_history"
NAME_CHANGES = "dims/municipality_changes"
FIXED_PRICES = "raw/price_fixed_point"
FIXED_GRID = "raw/grid_fixed_point"
FIXED_REJECTIONS = "raw/fixed_point_rejections"

WEATHER_COLUMNS = ["station", "day", "hour", "temp_c", "loaded_at"]
PRICE_COLUMNS = ["ts", "price_eur_mwh", "loaded_at"]
CONSUMPTION_COLUMNS = ["ts", "consumption_mwh", "loaded_at"]

# Above this many distinct months in one batch, the target is read whole.
_MAX_PRUNED_MONTHS = 1000


def register_ingest(register_text: DataFrame, wh: Warehouse) -> DataFrame:
    """Load the register extract once into the typed raw register; quarantine bad lines.

    Returns the raw register table.  A second run finds rows and skips the load.
    """
    if wh.completed(RAW_REGISTER) and not wh.read(RAW_REGISTER).isEmpty():
        return wh.read(RAW_REGISTER)
    # Parsed once and kept for the two writes; lost blocks are recomputed from the source.
    parsed = parse_register(register_text).persist()
    try:
        (parsed.filter(F.col("reason").isNotNull())
         .select("building_id", "build_year", "area_m2", "reason")
         .write.mode("overwrite").parquet(wh.path(REGISTER_QUARANTINE)))
        accepted = (parsed.filter(F.col("reason").isNull())
                    .select("building_id", F.col("year").alias("build_year"),
                            F.col("area").alias("area_m2"), "municipality", "energy_label",
                            F.current_timestamp().alias("loaded_at")))
        return wh.write(accepted, RAW_REGISTER)
    finally:
        parsed.unpersist()


def history_update(snapshots: DataFrame, wh: Warehouse) -> DataFrame:
    """Apply snapshots one by one, oldest first, to the stored name history; log what each changed.

    The history is written after every snapshot.  In a warehouse that has one, only snapshots
    after its last change are applied.  Returns the whole log.
    """
    stored = wh.completed(NAME_HISTORY)
    last = wh.read(NAME_HISTORY).agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0] if stored else None
    later = snapshots if last is None else snapshots.filter(F.col("snapshot_date") > F.lit(last))
    # One date per snapshot.
    for day in sorted(r[0] for r in later.select("snapshot_date").distinct().collect()):
        snapshot = later.filter(F.col("snapshot_date") == F.lit(day))
        known = wh.read(NAME_HISTORY) if wh.completed(NAME_HISTORY) else None
        if known is None:
            wh.write(history.municipality_history(snapshot), NAME_HISTORY)
            continue
        # A snapshot that is applied again after a failure replaces its part of the log.
        wh.overwrite_partitions(history.snapshot_changes(known, snapshot, day), NAME_CHANGES, ["snapshot_date"])
        wh.write(history.apply_snapshot(known, snapshot, day), NAME_HISTORY)
    if not wh.completed(NAME_HISTORY):
        wh.write(history.municipality_history(snapshots), NAME_HISTORY)
    if not wh.exists(NAME_CHANGES):
        none = history.snapshot_changes(wh.read(NAME_HISTORY), snapshots, dt.date.min).limit(0)
        wh.overwrite_partitions(none, NAME_CHANGES, ["snapshot_date"])
    return wh.read(NAME_CHANGES).select("snapshot_date", "municipality_code", "change", "old_name", "new_name")


def _target_for(batch: DataFrame, wh: Warehouse, name: str) -> DataFrame | None:
    """The stored rows of the months ``batch`` touches, or None for a new table."""
    if not wh.exists(name):
        return None
    target = wh.read(name)
    months = [r[0] for r in batch.select("month").distinct().limit(_MAX_PRUNED_MONTHS + 1).collect()]
    if len(months) <= _MAX_PRUNED_MONTHS:
        target = target.filter(F.col("month").isin(months))
    return target


def _append_keys(batch: DataFrame, wh: Warehouse, name: str, keys: list[str],
                 columns: list[str]) -> None:
    """Append the batch rows whose key is not stored yet."""
    batch = batch.persist()
    try:
        target = _target_for(batch, wh, name)
        new = append_new(batch, target, keys + ["month"])
        # Gathers each month's rows into few files, and splits a month that is large.
        wh.append(new.select(*columns, "month").hint("rebalance", "month"), name, partition_by=["month"])
    finally:
        batch.unpersist()


def append_weather(entries: DataFrame, wh: Warehouse) -> None:
    """Append decoded weather entries to the raw weather table (first arrival wins)."""
    batch = raw_weather(entries).withColumn("month", F.trunc("day", "month"))
    _append_keys(batch, wh, RAW_WEATHER, ["station", "day", "hour"], WEATHER_COLUMNS)


def append_prices(entries: DataFrame, wh: Warehouse, cfg: HeatConfig = DEFAULT_CONFIG) -> None:
    batch = raw_prices(entries).withColumn(
        "month", F.trunc(local_day(F.col("ts"), cfg.timezone), "month"))
    _append_keys(batch, wh, RAW_PRICES, ["ts"], PRICE_COLUMNS)


def append_consumption(entries: DataFrame, wh: Warehouse, cfg: HeatConfig = DEFAULT_CONFIG) -> None:
    batch = raw_consumption(entries).withColumn(
        "month", F.trunc(local_day(F.col("ts"), cfg.timezone), "month"))
    _append_keys(batch, wh, RAW_CONSUMPTION, ["ts"], CONSUMPTION_COLUMNS)


def report_payload_errors(entries: DataFrame, feed: str, wh: Warehouse) -> None:
    """Record failed payloads (feed, payload_seq) once each."""
    errors = (entries.filter(F.col("reason") == FAILED_PAYLOAD)
              .select(F.lit(feed).alias("feed"), "payload_seq").distinct())
    if wh.exists(PAYLOAD_ERRORS):
        errors = errors.join(wh.read(PAYLOAD_ERRORS), ["feed", "payload_seq"], "left_anti")
    wh.append(errors.withColumn("reported_at", F.current_timestamp()), PAYLOAD_ERRORS)


def _append_rejections(rejected: DataFrame, wh: Warehouse, name: str, keys: list[str]) -> None:
    """Record rejected entries that were not reported before."""
    if wh.exists(name):
        rejected = rejected.join(wh.read(name).select(*keys), keys, "left_anti")
    wh.append(rejected, name)


def report_rejected_entries(entries: DataFrame, feed: str, wh: Warehouse) -> None:
    """Record, once each, entries refused for an unreadable time or value, with the field's name."""
    bad = (entries.filter(F.col("reason") != FAILED_PAYLOAD)
           .select(F.lit(feed).alias("feed"), "payload_seq", "pos", "reason").distinct())
    _append_rejections(bad, wh, REJECTED_ENTRIES, ["feed", "payload_seq", "pos"])


def weather_ingest(payloads: DataFrame, wh: Warehouse) -> DataFrame:
    """Decode weather payloads into the hourly raw weather table; report errors and rejected readings."""
    readings = weather_readings(payloads).persist()
    try:
        report_payload_errors(readings, "weather", wh)
        report_rejected_entries(readings, "weather", wh)
        append_weather(readings.filter("reason is null"), wh)
    finally:
        readings.unpersist()
    return wh.read(RAW_WEATHER).select(*WEATHER_COLUMNS)


def price_ingest(payloads: DataFrame, wh: Warehouse, area: str = "ee",
                 cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Decode price payloads into the raw price table; report errors and rejected entries."""
    entries = decode_prices(payloads, area).persist()
    try:
        report_payload_errors(entries, "price", wh)
        report_rejected_entries(entries, "price", wh)
        append_prices(entries, wh, cfg)
    finally:
        entries.unpersist()
    return wh.read(RAW_PRICES).select(*PRICE_COLUMNS)


def consumption_ingest(payloads: DataFrame, wh: Warehouse,
                       cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Decode grid payloads (measured values only) into the raw consumption table."""
    entries = decode_consumption(payloads).persist()
    try:
        report_payload_errors(entries, "grid", wh)
        report_rejected_entries(entries, "grid", wh)
        append_consumption(entries, wh, cfg)
    finally:
        entries.unpersist()
    return wh.read(RAW_CONSUMPTION).select(*CONSUMPTION_COLUMNS)


# ------------------------------------------------------------ fixed point

def fixed_point_rejections(price_payloads: DataFrame, grid_payloads: DataFrame,
                           area: str = "ee", cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every entry the strict loaders refuse: feed, payload_seq, position and failing field."""
    p = strict_price_entries(price_payloads, area, cfg.fixed_point_scale).withColumn("feed", F.lit("price"))
    g = strict_grid_entries(grid_payloads, cfg.fixed_point_scale).withColumn("feed", F.lit("grid"))
    cols = ["feed", "payload_seq", F.col("pos").cast("int").alias("position"), "reason"]
    return (p.filter(F.col("reason").isNotNull()).select(*cols)
            .unionByName(g.filter(F.col("reason").isNotNull()).select(*cols))
            .dropDuplicates(["feed", "payload_seq", "position"]))


def _fixed_point_load(valid: DataFrame, wh: Warehouse, name: str, columns: list[str]) -> DataFrame:
    batch = first_arrival(valid, ["epoch"]).select(*columns)
    target = wh.read(name).select("epoch") if wh.exists(name) else None
    new = batch if target is None else batch.join(target, "epoch", "left_anti")
    wh.append(new, name)
    return wh.read(name)


def price_fixed_point_load(payloads: DataFrame, wh: Warehouse, area: str = "ee",
                           cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store valid price entries as (epoch, price × 10,000); report the invalid ones."""
    e = strict_price_entries(payloads, area, cfg.fixed_point_scale)
    rej = (e.filter(F.col("reason").isNotNull())
           .select(F.lit("price").alias("feed"), "payload_seq",
                   F.col("pos").cast("int").alias("position"), "reason").distinct())
    _append_rejections(rej, wh, FIXED_REJECTIONS, ["feed", "payload_seq", "position"])
    return _fixed_point_load(e.filter(F.col("reason").isNull()), wh, FIXED_PRICES,
                             ["epoch", "price_e4"])


def grid_fixed_point_load(payloads: DataFrame, wh: Warehouse,
                          cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store valid measured grid entries as epoch, production × 10,000 and consumption × 10,000."""
    e = strict_grid_entries(payloads, cfg.fixed_point_scale)
    rej = (e.filter(F.col("reason").isNotNull())
           .select(F.lit("grid").alias("feed"), "payload_seq",
                   F.col("pos").cast("int").alias("position"), "reason").distinct())
    _append_rejections(rej, wh, FIXED_REJECTIONS, ["feed", "payload_seq", "position"])
    return _fixed_point_load(e.filter(F.col("reason").isNull()), wh, FIXED_GRID,
                             ["epoch", "production_e4", "consumption_e4"])


def payload_status(weather_payloads: DataFrame, price_payloads: DataFrame,
                   grid_payloads: DataFrame, area: str = "ee") -> DataFrame:
    """ok / error / empty and the pairable entry count of every distinct landed payload."""
    return (weather_status(weather_payloads)
            .unionByName(price_status(price_payloads, area))
            .unionByName(grid_status(grid_payloads))
            .dropDuplicates(["feed", "payload_seq"]))
