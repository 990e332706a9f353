"""Renovation figures of single buildings, construction periods and energy classes.

A building's loss over a year is U·A times what its station's weather takes from each W/K.
That factor is summed once per station, so no building is ever joined to single days.
All buildings of one station and one U-value lose the same per square metre.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatledger.config import DEFAULT_CONFIG, ENERGY_CLASSES, HeatConfig
from heatledger.functions.columns import dec, heat_loss_kwh, strip_whitespace
from heatledger.operators.buildings import year_periods
from heatledger.operators.heat import trailing_days
from heatledger.operators.lookups import attach_scalar, attach_station
from heatledger.operators.marts import MUNI
from heatledger.operators.ordering import running
from heatledger.operators.series import price_sum_count
from heatledger.session import Warehouse


def station_factors(daily_temp: DataFrame, as_of: dt.date, cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """``station, kwh_per_wk``: heat that one W/K loses over the trailing days of a station."""
    per_day = heat_loss_kwh(dec(1), F.col("mean_temp_c"), cfg.hours_per_day, cfg)
    return (trailing_days(daily_temp, as_of, cfg.window_days).groupBy("station")
            .agg(F.sum(per_day).cast("decimal(14,4)").alias("kwh_per_wk")))


def with_intensity(buildings: DataFrame, station_map: DataFrame, daily_temp: DataFrame, as_of: dt.date,
                   cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Buildings whose station has a mean temperature, with ``per_m2`` and ``excess_per_m2``.

    These are the exact yearly loss per square metre, and what of it exceeds the target.
    """
    factors = station_factors(daily_temp, as_of, cfg)
    if station_map.limit(cfg.lookup_max_rows + 1).count() <= cfg.lookup_max_rows:
        factors = F.broadcast(factors)  # one row per station
    b = attach_station(buildings.filter("u_value is not null"), station_map, cfg).join(factors, "station")
    per_m2 = (F.col("u_value") * F.col("kwh_per_wk")).cast("decimal(14,6)")
    return b.withColumn("per_m2", per_m2).withColumn(
        "excess_per_m2", F.greatest(F.col("per_m2") - dec(cfg.target_kwh_m2), dec(0)).cast("decimal(14,6)"))


def _kwh(per_m2: str, area: str = "area_m2") -> Column:
    return (F.col(per_m2) * F.col(area)).cast("decimal(38,8)")


def _euros(kwh: str) -> Column:
    """At the mean of all daily prices; NULL when there is none."""
    price = F.try_divide(F.col("price_sum").cast("double"), F.col("days").cast("double"))
    return F.col(kwh).cast("double") * price / 1000


def building_renovation_list(intensities: DataFrame, daily_prices: DataFrame, wh: Warehouse) -> DataFrame:
    """Each building's loss, cost and saving, ranked by excess loss within its municipality."""
    rows = intensities.select("building_id", *MUNI, "area_m2", _kwh("per_m2").alias("loss_kwh"), _kwh("excess_per_m2").alias("excess_kwh"),
                              F.col("per_m2").cast("double").alias("intensity_kwh_m2"))
    ranked = running(rows, wh, [F.desc("excess_kwh"), F.asc("building_id")], ["municipality_code"], "rank")
    return attach_scalar(ranked, price_sum_count(daily_prices)).select(
        "building_id", *MUNI, "area_m2", "loss_kwh", "excess_kwh", "intensity_kwh_m2", _euros("loss_kwh").alias("cost_eur"),
        _euros("excess_kwh").alias("saving_eur"), "rank")


def renovation_programme(intensities: DataFrame, daily_prices: DataFrame, wh: Warehouse, budget_share: Decimal = Decimal("0.1"),
                         cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Buildings above the target, those first that save most heat per euro, and which ones a budget covers.

    The budget is ``budget_share`` of what renovating all of them would cost.
    """
    rows = intensities.filter("excess_per_m2 > 0").select(
        "building_id", *MUNI, "excess_per_m2", (F.col("area_m2") * dec(cfg.cost_per_m2)).cast("decimal(26,2)").alias("investment_eur"),
        _kwh("excess_per_m2").alias("excess_kwh"))
    listed = running(rows, wh, [F.desc("excess_per_m2"), F.asc("building_id")],
                     sums={"running_investment_eur": "investment_eur", "running_excess_kwh": "excess_kwh"})
    whole = rows.agg(F.sum("investment_eur").cast("decimal(30,2)").alias("_all"))
    listed = attach_scalar(attach_scalar(listed, price_sum_count(daily_prices)), whole)
    return listed.select(
        "building_id", *MUNI, "position", "investment_eur", F.col("running_investment_eur").cast("decimal(38,2)").alias("running_investment_eur"),
        F.col("running_excess_kwh").cast("decimal(38,8)").alias("running_excess_kwh"), _euros("running_excess_kwh").alias("running_saving_eur"),
        (F.col("running_investment_eur") <= F.col("_all") * dec(budget_share)).alias("funded"))


def renovation_by_period(intensities: DataFrame, bands: DataFrame, daily_prices: DataFrame,
                         cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stock, loss and saving per municipality and construction period, with the period's share of the loss."""
    years = year_periods(bands, cfg).select("_year", "period")
    alike = (intensities.join(years, F.col("build_year") == F.col("_year"), "left")
             .groupBy(*MUNI, "period", "per_m2", "excess_per_m2")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("area_m2").cast("decimal(20,2)").alias("_area")))
    parts = alike.groupBy(*MUNI, "period").agg(
        F.sum("_n").alias("buildings"), F.sum("_area").cast("decimal(22,2)").alias("total_area_m2"),
        F.sum(_kwh("per_m2", "_area")).cast("decimal(38,8)").alias("loss_kwh"),
        F.sum(_kwh("excess_per_m2", "_area")).cast("decimal(38,8)").alias("excess_kwh"))
    # A municipality has one row per period here.
    whole = F.sum(F.col("loss_kwh")).over(Window.partitionBy(*MUNI)).cast("double")
    return attach_scalar(parts.withColumn("_whole", whole), price_sum_count(daily_prices)).select(
        *MUNI, "period", "buildings", "total_area_m2", "loss_kwh", "excess_kwh", _euros("excess_kwh").alias("saving_eur"),
        F.try_divide(F.col("loss_kwh").cast("double"), F.col("_whole")).alias("loss_share"))


def label_vs_model(intensities: DataFrame) -> DataFrame:
    """Modelled intensity of the buildings in each energy class; other labels form the class NULL.

    The median is exact.  Buildings share a few intensities, so it is found among
    these, each weighted by its buildings.
    """
    label = F.upper(strip_whitespace(F.col("energy_label")))
    alike = (intensities.groupBy(F.when(label.isin(*ENERGY_CLASSES), label).alias("energy_class"), "per_m2")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("area_m2").cast("decimal(20,2)").alias("_area"),
                  F.sum(F.col("build_year").cast("bigint")).alias("_years")))
    upward = Window.partitionBy("energy_class").orderBy("per_m2")
    upto = F.sum("_n").over(upward.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    alike = alike.withColumn("_upto", upto).withColumn("_all", F.sum("_n").over(Window.partitionBy("energy_class")))
    reaches = lambda rank: F.min(F.when(F.col("_upto") >= rank, F.col("per_m2"))).cast("double")
    return alike.groupBy("energy_class").agg(
        F.sum("_n").alias("buildings"), F.sum("_area").cast("decimal(22,2)").alias("total_area_m2"),
        (F.sum("_years") / F.sum("_n")).alias("mean_build_year"),
        (F.sum(_kwh("per_m2", "_area")).cast("double") / F.sum("_area").cast("double")).alias("weighted_intensity_kwh_m2"),
        ((reaches(F.floor((F.col("_all") + 1) / 2)) + reaches(F.floor(F.col("_all") / 2) + 1)) / 2).alias("median_intensity_kwh_m2"))
