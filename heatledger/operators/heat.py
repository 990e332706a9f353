"""Heat loss per municipality and day (or hour), and per building and day.

heat loss (kWh) = U · area · max(21 °C − T, 0) · hours / 1000

A municipality has one weather station, so T is constant within a
(municipality, day) group and the sum over buildings factors:

    Σ U·A·max(21 − T, 0)·k  =  (Σ U·A) · max(21 − T, 0) · k

The municipal tables therefore aggregate the buildings first (one row per
municipality) and join the weather second: the join produces
municipalities × days rows instead of buildings × days.  The result is exact
because nothing is rounded per building.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.config import DEFAULT_CONFIG, HeatConfig
from heatledger.functions.columns import dec, heat_loss_kwh
from heatledger.operators.lookups import attach_station

DAILY_LOSS_COLUMNS = ["municipality_code", "municipality", "day", "mean_temp_c",
                      "buildings", "total_area_m2", "loss_kwh"]


def trailing_days(df: DataFrame, as_of: dt.date, days: int, column: str = "day") -> DataFrame:
    """Rows with ``column >= as_of − days``; there is no upper bound."""
    return df.filter(F.col(column) >= F.date_sub(F.lit(as_of), days))


def municipal_envelopes(buildings: DataFrame, station_map: DataFrame,
                        cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per mapped municipality: station, building count, total area and Σ U·area.

    Buildings whose code has no station (code 0 included) or whose U-value is
    NULL drop out.  Partial aggregation runs before the shuffle, so a capital
    holding a large share of the register costs no more than any other key.
    """
    b = buildings.filter(F.col("u_value").isNotNull())
    b = attach_station(b, station_map, cfg)
    return (b.groupBy("municipality_code", "municipality", "station")
             .agg(F.count(F.lit(1)).alias("buildings"),
                  F.sum("area_m2").cast("decimal(22,2)").alias("total_area_m2"),
                  F.sum(F.col("u_value") * F.col("area_m2")).cast("decimal(26,4)").alias("ua")))


def envelope_side(envelopes: DataFrame, station_map: DataFrame,
                  cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """The envelopes, broadcast when their size is proven small.

    Envelopes have at most one row per station-map code (each code carries one
    current name), so a station map within the lookup bound bounds them too.
    Broadcasting them keeps the weather from being shuffled by its handful of
    station keys.
    """
    n = station_map.limit(cfg.lookup_max_rows + 1).count()
    return F.broadcast(envelopes) if n <= cfg.lookup_max_rows else envelopes


def loss_from_envelopes(envelopes: DataFrame, daily_temp: DataFrame, as_of: dt.date,
                        cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Join municipal envelopes to their station's daily means inside the window."""
    t = trailing_days(daily_temp, as_of, cfg.window_days).select("station", "day", "mean_temp_c")
    j = t.join(envelopes, "station")
    return j.select(
        "municipality_code", "municipality", "day", "mean_temp_c", "buildings", "total_area_m2",
        heat_loss_kwh(F.col("ua"), F.col("mean_temp_c"), cfg.hours_per_day, cfg)
        .cast("decimal(30,8)").alias("loss_kwh"))


def daily_heat_loss(buildings: DataFrame, station_map: DataFrame, daily_temp: DataFrame,
                    as_of: dt.date | None = None, cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Heat loss per (municipality_code, municipality, day) over the trailing window.

    One row for each day ≥ as_of − window on which the municipality's station
    has a daily mean temperature.  ``buildings`` counts distinct buildings (the
    cleaned table has one row per building id).
    """
    env = envelope_side(municipal_envelopes(buildings, station_map, cfg), station_map, cfg)
    return loss_from_envelopes(env, daily_temp, as_of or cfg.as_of, cfg)


def hourly_heat_loss(buildings: DataFrame, station_map: DataFrame, weather: DataFrame,
                     as_of: dt.date | None = None, cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Heat loss per municipality and stored hour (one hour each), from raw readings."""
    as_of = as_of or cfg.as_of
    env = envelope_side(municipal_envelopes(buildings, station_map, cfg), station_map, cfg)
    w = (trailing_days(weather, as_of, cfg.window_days)
         .filter(F.col("temp_c").isNotNull())
         .select("station", "day", "hour", "temp_c"))
    j = w.join(env, "station")
    return j.select(
        "municipality_code", "municipality", "day", "hour", "temp_c", "buildings",
        "total_area_m2",
        heat_loss_kwh(F.col("ua"), F.col("temp_c"), 1, cfg).cast("decimal(30,8)").alias("loss_kwh"))


def building_envelopes(buildings: DataFrame, station_map: DataFrame,
                       cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Station and U·area of every mapped building, ordered by both.

    Buildings of one station with equal U·area lose the same heat on every day.
    Side by side, their days repeat in the result, which then takes a fraction of
    the space in compressed columns.  The id in the range keeps a very common
    value from filling one partition.  Spark drops a sort below a join, so the
    order lasts only when the rows are stored before they meet the weather.
    The number of partitions is fixed because each row becomes a year of rows.
    """
    order = ["station", "ua", "building_id"]
    partitions = int(buildings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (attach_station(buildings.filter(F.col("u_value").isNotNull()), station_map, cfg)
            .select("building_id", "municipality_code", "station",
                    (F.col("u_value") * F.col("area_m2")).alias("ua"))
            .repartitionByRange(partitions, *order).sortWithinPartitions(*order))


def loss_per_building(envelopes: DataFrame, daily_temp: DataFrame, as_of: dt.date | None = None,
                      cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Heat loss of every building in ``envelopes`` on every day its station has a mean temperature.

    ``daily_temp`` is read twice, so it should be a stored table.

    There are only a handful of stations, so buildings are never shuffled by
    station.  The daily weather (stations × days) is broadcast when its
    checked size allows; otherwise each station's days are replicated over
    ``salt_buckets`` salts and buildings are spread over the salts by id.
    What a W/K loses in a day is worked out once per station and day.
    """
    per_day = heat_loss_kwh(dec(1), F.col("mean_temp_c"), cfg.hours_per_day, cfg)
    t = (trailing_days(daily_temp, as_of or cfg.as_of, cfg.window_days)
         .select("station", "day", "mean_temp_c", per_day.alias("_per_day")))
    n = t.limit(cfg.weather_broadcast_max_rows + 1).count()
    if n <= cfg.weather_broadcast_max_rows:
        j = envelopes.join(F.broadcast(t), "station")
    else:
        salts = cfg.salt_buckets
        bs = envelopes.withColumn("_salt", F.pmod(F.xxhash64("building_id"), F.lit(salts)))
        ts = t.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>")))
        j = bs.join(ts, ["station", "_salt"])
    return j.select("building_id", "municipality_code", "day", "mean_temp_c",
                    (F.col("ua") * F.col("_per_day")).cast("decimal(24,8)").alias("loss_kwh"))


def building_daily_loss(buildings: DataFrame, station_map: DataFrame, daily_temp: DataFrame,
                        as_of: dt.date | None = None, cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Heat loss of every mapped building on every day its station has a mean temperature."""
    return loss_per_building(building_envelopes(buildings, station_map, cfg), daily_temp, as_of, cfg)


_GRAINS = {"week": "week", "month": "month", "year": "year"}


def loss_by_period(daily_loss: DataFrame, grain: str, start: dt.date | None = None,
                   end: dt.date | None = None, cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Week, month or year totals of daily loss under an inclusive date filter.

    ``period_start`` is the Monday of the ISO week, the first of the month or
    1 January.  Loss is summed and days counted; buildings and area are daily
    maxima, never summed across days.
    """
    start = start or cfg.period_start
    end = end or cfg.period_end
    d = daily_loss.filter(F.col("day").between(F.lit(start), F.lit(end)))
    return (d.groupBy("municipality_code", "municipality",
                      F.trunc("day", _GRAINS[grain]).alias("period_start"))
             .agg(F.count(F.lit(1)).alias("days"),
                  F.max("buildings").alias("buildings"),
                  F.max("total_area_m2").alias("total_area_m2"),
                  F.sum("loss_kwh").cast("decimal(38,8)").alias("loss_kwh")))
