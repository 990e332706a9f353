"""Raw time series (first arrival wins) and their daily aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatledger.config import DEFAULT_CONFIG, HeatConfig
from heatledger.functions.columns import local_day, round_half_up


def first_arrival(entries: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per key: the entry of the earliest payload, then the lowest position.

    A NULL value wins like any other.  The ``row_number() == 1`` filter is
    applied partially before the shuffle, so repeated keys and twice-landed
    payloads are thinned out map-side.
    """
    order = order or ["payload_seq", "pos"]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return (entries.withColumn("_rn", F.row_number().over(w))
                   .filter(F.col("_rn") == 1).drop("_rn"))


def append_new(batch: DataFrame, target: DataFrame | None, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key is absent from ``target``, stamped with the load time.

    Stored rows are never updated: a later value for a stored key is ignored.
    """
    rows = batch if target is None else batch.join(target.select(*keys), keys, "left_anti")
    return rows.withColumn("loaded_at", F.current_timestamp())


def raw_weather(entries: DataFrame) -> DataFrame:
    """The hourly raw weather rows decoded from payload entries (no load stamp)."""
    return first_arrival(entries, ["station", "day", "hour"]).select("station", "day", "hour", "temp_c")


def raw_prices(entries: DataFrame) -> DataFrame:
    """One price per instant from the good ones of decoded price entries."""
    return (first_arrival(entries.filter("reason is null"), ["ts"])
            .select("ts", "price_eur_mwh"))


def raw_consumption(entries: DataFrame) -> DataFrame:
    """One consumption value per instant from decoded grid entries."""
    return (first_arrival(entries.filter("reason is null"), ["ts"])
            .select("ts", "consumption_mwh"))


def daily_temperature(weather: DataFrame) -> DataFrame:
    """Mean of the non-NULL readings per station and local day, to one place.

    A day whose readings are all NULL has no row.  The mean is taken as an
    exact decimal sum over a count, then rounded half away from zero.
    """
    w = weather.filter(F.col("temp_c").isNotNull())
    agg = w.groupBy("station", "day").agg(F.sum("temp_c").alias("_s"), F.count("temp_c").alias("_n"))
    mean = F.col("_s") / F.col("_n").cast("decimal(18,0)")
    return agg.select("station", "day", round_half_up(mean, 1, 4).alias("mean_temp_c"))


def daily_price(prices: DataFrame, cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean of the non-NULL prices per local day (23, 24 or 25 hours), to two places."""
    p = prices.filter(F.col("price_eur_mwh").isNotNull())
    agg = (p.groupBy(local_day(F.col("ts"), cfg.timezone).alias("day"))
            .agg(F.sum("price_eur_mwh").alias("_s"), F.count("price_eur_mwh").alias("_n")))
    mean = F.col("_s") / F.col("_n").cast("decimal(18,0)")
    return agg.select("day", round_half_up(mean, 2, 6).alias("mean_price_eur_mwh"))


def daily_consumption(consumption: DataFrame, cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exact sum of the non-NULL consumption per local day, not weighted by duration."""
    c = consumption.filter(F.col("consumption_mwh").isNotNull())
    return (c.groupBy(local_day(F.col("ts"), cfg.timezone).alias("day"))
             .agg(F.sum("consumption_mwh").cast("decimal(18,2)").alias("consumption_mwh")))


def price_sum_count(daily_prices: DataFrame) -> DataFrame:
    """One row: the count of days and the exact sum of the rounded daily means."""
    return daily_prices.agg(
        F.count("mean_price_eur_mwh").alias("days"),
        F.sum("mean_price_eur_mwh").cast("decimal(20,2)").alias("price_sum"))


def mean_price(daily_prices: DataFrame) -> DataFrame:
    """Unweighted mean of the rounded daily means over all days; NULL with no day."""
    return price_sum_count(daily_prices).select(
        "days",
        F.try_divide(F.col("price_sum").cast("double"), F.col("days").cast("double"))
         .alias("mean_price_eur_mwh"))
