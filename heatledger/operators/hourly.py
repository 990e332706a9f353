"""Hourly heat load: its cost at hourly prices, its peaks, and its part in measured consumption.

The hours of a municipality are those of its station, only scaled by its U·A.  Weather and
prices are therefore joined per station, and municipalities are attached to the totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatledger.config import DEFAULT_CONFIG, HeatConfig
from heatledger.functions.columns import dec, heat_loss_kwh, local_day
from heatledger.operators.heat import trailing_days
from heatledger.operators.lookups import attach_scalar
from heatledger.operators.marts import MUNI
from heatledger.operators.series import price_sum_count

HOUR = ["day", "hour"]


def local_hour(ts: Column, tz: str) -> Column:
    """Hour of the day, 0 to 23, that clocks in ``tz`` show at an instant."""
    return F.pmod(F.floor(F.unix_seconds(F.from_utc_timestamp(ts, tz)) / 3600), F.lit(24)).cast("smallint")


def scaled(kwh_per_wk: Column, ua: str = "ua") -> Column:
    """Loss in kWh of an envelope of ``ua`` W/K; narrow enough factors keep the product exact."""
    return (F.col(ua).cast("decimal(22,4)") * kwh_per_wk.cast("decimal(14,4)")).cast("decimal(38,8)")


def station_hours(weather: DataFrame, as_of: dt.date, cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """``station, day, hour, kwh_per_wk``: heat that one W/K loses in each stored hour of the trailing window."""
    per_hour = heat_loss_kwh(dec(1), F.col("temp_c"), 1, cfg).cast("decimal(12,4)")
    return (trailing_days(weather, as_of, cfg.window_days).filter("temp_c is not null")
            .select("station", *HOUR, per_hour.alias("kwh_per_wk")))


def national_hours(hours: DataFrame, envelopes: DataFrame) -> DataFrame:
    """``day, hour, loss_kwh`` summed over all municipalities, for hours that none of them lacks."""
    stations = (envelopes.groupBy("station").agg(F.sum("ua").cast("decimal(30,4)").alias("ua"))
                .join(hours.select("station").distinct(), "station", "left_semi"))
    summed = hours.join(stations, "station").groupBy(*HOUR).agg(
        F.count(F.lit(1)).alias("_stations"), F.sum(scaled(F.col("kwh_per_wk"))).cast("decimal(38,8)").alias("loss_kwh"))
    return attach_scalar(summed, stations.agg(F.count(F.lit(1)).alias("_all"))).filter("_stations = _all").select(*HOUR, "loss_kwh")


def hourly_priced_heat_cost(hours: DataFrame, envelopes: DataFrame, prices: DataFrame, daily_prices: DataFrame,
                            cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cost of each municipality's heat loss at the price of its hour, and at the mean of all daily prices.

    An hour's price is the mean of all prices in it by local clocks: quarter-hourly ones, and
    those of both passes of the hour that autumn repeats.
    """
    priced = (prices.filter("price_eur_mwh is not null")
              .groupBy(local_day(F.col("ts"), cfg.timezone).alias("day"), local_hour(F.col("ts"), cfg.timezone).alias("hour"))
              .agg((F.sum("price_eur_mwh").cast("double") / F.count(F.lit(1))).alias("_price")))
    cost = F.when(F.col("_price").isNotNull(), F.col("kwh_per_wk"))
    stations = hours.join(priced, HOUR, "left").groupBy("station").agg(
        F.count(F.lit(1)).alias("hours"), F.count("_price").alias("priced_hours"), F.sum(cost).cast("decimal(14,4)").alias("_kwh"),
        F.sum(F.col("kwh_per_wk").cast("double") * F.col("_price")).alias("_cost"))
    loss = scaled(F.col("_kwh"))
    mean = F.try_divide(F.col("price_sum").cast("double"), F.col("days").cast("double"))
    return attach_scalar(envelopes.join(stations, "station"), price_sum_count(daily_prices)).select(
        *MUNI, "hours", "priced_hours", loss.alias("loss_kwh"), (F.col("ua").cast("double") * F.col("_cost") / 1000).alias("hourly_cost_eur"),
        (loss.cast("double") * mean / 1000).alias("flat_cost_eur"))


def peak_heat_load(hours: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Each municipality's highest hour, and how much of that load falls into the country's highest hour."""
    earlier = -(F.unix_date("day") * 24 + F.col("hour"))
    stations = hours.groupBy("station").agg(
        F.count(F.lit(1)).alias("hours"), F.sum("kwh_per_wk").cast("decimal(14,4)").alias("_kwh"),
        F.max(F.struct("kwh_per_wk", earlier.alias("_earlier"), *HOUR)).alias("_peak"))
    top = (national_hours(hours, envelopes).withColumn("_earlier", earlier)
           .agg(F.max(F.struct("loss_kwh", "_earlier", *HOUR)).alias("_top")).select("_top.day", "_top.hour"))
    there = hours.join(top, HOUR).select("station", F.col("kwh_per_wk").alias("_there"))
    peak, load = F.col("_peak.kwh_per_wk"), lambda c: scaled(c).cast("decimal(30,8)")
    ratio = lambda c: F.try_divide(c.cast("double"), peak.cast("double"))
    return envelopes.join(stations.join(there, "station", "left"), "station").select(
        *MUNI, "hours", scaled(F.col("_kwh")).alias("loss_kwh"), load(peak).alias("peak_kwh"),
        F.col("_peak.day").alias("peak_day"), F.col("_peak.hour").alias("peak_hour"), ratio(F.col("_kwh")).alias("full_load_hours"),
        load(F.col("_there")).alias("national_peak_kwh"), ratio(F.col("_there")).alias("coincidence"))


def heating_signature(hours: DataFrame, envelopes: DataFrame, consumption: DataFrame, cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Measured consumption at each hour of the day as a base load plus a multiple of the modelled heat loss.

    Consumption is paired with the heat loss of its hour by local clocks.  ``heating_share`` is
    the part of the consumption that follows the heat loss.  Figures are NULL where the
    line has no slope to find.
    """
    measured = consumption.filter("consumption_mwh is not null").select(
        local_day(F.col("ts"), cfg.timezone).alias("day"), local_hour(F.col("ts"), cfg.timezone).alias("hour"),
        (F.col("consumption_mwh") * 1000).cast("double").alias("y"))
    pairs = measured.join(national_hours(hours, envelopes), HOUR).withColumn("x", F.col("loss_kwh").cast("double"))
    lines = pairs.groupBy("hour").agg(
        F.count(F.lit(1)).alias("pairs"), F.regr_intercept("y", "x").alias("_base"), F.regr_slope("y", "x").alias("_slope"),
        F.regr_r2("y", "x").alias("_r2"), F.sum("x").alias("_x"), F.sum("y").alias("_y"),
        (F.min("x") < F.max("x")).alias("_line"), (F.min("y") < F.max("y")).alias("_varies"))
    known = lambda c, also=F.lit(True): F.when(F.col("_line") & also, c)
    return lines.select("hour", "pairs", known(F.col("_base")).alias("base_load_kwh"), known(F.col("_slope")).alias("slope"),
                        known(F.col("_r2"), F.col("_varies")).alias("r2"), known(F.try_divide(F.col("_slope") * F.col("_x"), F.col("_y"))).alias("heating_share"))
