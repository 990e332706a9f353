"""Keeping the raw feeds, their daily tables and daily heat loss current from a stream.

Landed payload files are read with an explicit schema as a file stream and
processed with ``foreachBatch``:

1. a batch takes all files that landed, up to a size; it is decoded once, and
   only unseen keys are appended to the raw table (first arrival wins; nothing
   is dropped for its age, so no watermark);
2. the days the *incoming* batch touches (not the newly inserted rows, so a
   replay after a crash still refreshes them) are recomputed from the raw
   table and overwritten as day partitions of the daily table;
3. for weather, daily heat loss is recomputed against static municipal building
   totals for the touched days of each station only.  Each batch keeps its rows in
   a partition of its own, and readers take a day's rows from its latest batch.

Every step is idempotent, so a replayed batch after a restart changes
nothing.  Progress is kept in a checkpoint inside the warehouse; the trigger
processes everything available, then stops.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatledger.config import DEFAULT_CONFIG, HeatConfig
from heatledger.functions.columns import local_day
from heatledger.operators import heat, series
from heatledger.plans import ingest
from heatledger.session import Warehouse
from heatledger.sources import payloads as pl

WEATHER_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("payload_seq", T.LongType()),
    T.StructField("station", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("body", T.StringType()),
])
SERIES_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("payload_seq", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Landed files that one batch takes, in bytes.
BATCH_BYTES = 1 << 30

DAILY_TEMPERATURE = "stream/daily_temperature"
DAILY_PRICE = "stream/daily_price"
DAILY_CONSUMPTION = "stream/daily_consumption"
HEAT_LOSS = "stream/daily_heat_loss"


def landed_glob(folder: str, table: str) -> str:
    """A glob matching the landed table ``<table>.parquet`` (a file or a folder of parts).

    A file stream needs a folder or a glob as its path, not a single file.
    """
    return f"{folder.rstrip('/')}/{table}.parquet{{,/*.parquet}}"


def payload_stream(spark: SparkSession, source: str, schema: T.StructType,
                   batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Landed payload files (Parquet) under ``source`` as a stream, oldest file first.

    A batch takes files up to ``batch_bytes``, and at least one.
    """
    return (spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(source))


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(handler)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def _rows_of_days(table: DataFrame, days: DataFrame) -> DataFrame:
    """Stored rows on the given days, read from the months of those days only.

    ``days`` holds the distinct calendar days that one batch touches.  Their months
    become a filter on the partition column, so a batch does not read older history.
    """
    months = [r[0] for r in days.select(F.trunc("day", "month")).distinct().collect()]
    return table.filter(F.col("month").isin(months)).join(days, "day", "left_semi")


def _read_daily(wh: Warehouse, name: str, columns: list[str]) -> DataFrame:
    df = wh.read(name).withColumn("day", F.col("day").cast("date"))
    return df.select(*columns)


def _latest_loss(wh: Warehouse) -> DataFrame:
    """Daily heat loss with each municipality's day as its latest batch left it."""
    key = ["municipality_code", "municipality", "day"]
    values = [c for c in heat.DAILY_LOSS_COLUMNS if c not in key]
    latest = wh.read(HEAT_LOSS).groupBy(*key).agg(F.max_by(F.struct(*values), "batch").alias("latest"))
    return latest.select(*key, "latest.*")


def run_weather_stream(spark: SparkSession, folder: str | None, wh: Warehouse,
                       cfg: HeatConfig = DEFAULT_CONFIG, source: str | None = None,
                       buildings: DataFrame | None = None, station_map: DataFrame | None = None,
                       as_of: dt.date | None = None, batch_bytes: int = BATCH_BYTES) -> dict[str, DataFrame]:
    """Stream weather payloads into the raw table, the daily means and (optionally) heat loss.

    ``source`` defaults to ``<folder>/weather_payloads.parquet``.  When
    ``buildings`` and ``station_map`` are given, daily heat loss at ``as_of``
    is kept current too.
    """
    source = source or landed_glob(folder, "weather_payloads")
    as_of = as_of or cfg.as_of
    with_heat = buildings is not None and station_map is not None
    envelopes = None
    if with_heat:
        envelopes = wh.write(heat.municipal_envelopes(buildings, station_map, cfg),
                             "stream/municipal_envelopes")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        readings = pl.weather_readings(batch).persist()
        entries = readings.filter("reason is null")
        try:
            ingest.report_payload_errors(readings, "weather", wh)
            ingest.report_rejected_entries(readings, "weather", wh)
            ingest.append_weather(entries, wh)
            days = entries.select("day").distinct()
            raw = _rows_of_days(wh.read(ingest.RAW_WEATHER), days)
            daily = series.daily_temperature(raw)
            wh.overwrite_partitions(daily, DAILY_TEMPERATURE, ["day"])
            if with_heat:
                t = _read_daily(wh, DAILY_TEMPERATURE, ["station", "day", "mean_temp_c"])
                t = t.join(entries.select("station", "day").distinct(), ["station", "day"], "left_semi")
                loss = heat.loss_from_envelopes(envelopes, t, as_of, cfg)
                wh.overwrite_partitions(loss.withColumn("batch", F.lit(batch_id)), HEAT_LOSS, ["batch"])
        finally:
            readings.unpersist()

    _run(payload_stream(spark, source, WEATHER_PAYLOAD_SCHEMA, batch_bytes), on_batch,
         wh.path("_checkpoints/weather"))
    out = {
        "weather": wh.read(ingest.RAW_WEATHER).select(*ingest.WEATHER_COLUMNS),
        "daily_temperature": _read_daily(wh, DAILY_TEMPERATURE, ["station", "day", "mean_temp_c"]),
    }
    if with_heat:
        out["heat_loss"] = _latest_loss(wh)
    return out


def _run_series_stream(spark: SparkSession, source: str, wh: Warehouse, cfg: HeatConfig,
                       feed: str, batch_bytes: int) -> None:
    if feed == "price":
        decode, append = pl.decode_prices, ingest.append_prices
        raw_name, daily_name, daily_fn = ingest.RAW_PRICES, DAILY_PRICE, series.daily_price
    else:
        decode, append = pl.decode_consumption, ingest.append_consumption
        raw_name, daily_name, daily_fn = ingest.RAW_CONSUMPTION, DAILY_CONSUMPTION, series.daily_consumption

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        entries = decode(batch).persist()
        try:
            ingest.report_payload_errors(entries, feed, wh)
            ingest.report_rejected_entries(entries, feed, wh)
            good = entries.filter("reason is null")
            append(good, wh, cfg)
            days = good.select(local_day(F.col("ts"), cfg.timezone).alias("day")).distinct()
            raw = wh.read(raw_name).withColumn("day", local_day(F.col("ts"), cfg.timezone))
            raw = _rows_of_days(raw, days).drop("day")
            wh.overwrite_partitions(daily_fn(raw, cfg), daily_name, ["day"])
        finally:
            entries.unpersist()

    _run(payload_stream(spark, source, SERIES_PAYLOAD_SCHEMA, batch_bytes), on_batch,
         wh.path(f"_checkpoints/{feed}"))


def run_price_stream(spark: SparkSession, folder: str | None, wh: Warehouse,
                     cfg: HeatConfig = DEFAULT_CONFIG, source: str | None = None,
                     batch_bytes: int = BATCH_BYTES) -> dict[str, DataFrame]:
    """Stream price payloads into the raw price table and the daily mean prices."""
    source = source or landed_glob(folder, "price_payloads")
    _run_series_stream(spark, source, wh, cfg, "price", batch_bytes)
    return {"prices": wh.read(ingest.RAW_PRICES).select(*ingest.PRICE_COLUMNS),
            "daily_price": _read_daily(wh, DAILY_PRICE, ["day", "mean_price_eur_mwh"])}


def run_grid_stream(spark: SparkSession, folder: str | None, wh: Warehouse,
                    cfg: HeatConfig = DEFAULT_CONFIG, source: str | None = None,
                    batch_bytes: int = BATCH_BYTES) -> dict[str, DataFrame]:
    """Stream grid payloads into the raw consumption table and the daily totals."""
    source = source or landed_glob(folder, "grid_payloads")
    _run_series_stream(spark, source, wh, cfg, "grid", batch_bytes)
    return {"consumption": wh.read(ingest.RAW_CONSUMPTION).select(*ingest.CONSUMPTION_COLUMNS),
            "daily_consumption": _read_daily(wh, DAILY_CONSUMPTION, ["day", "consumption_mwh"])}
