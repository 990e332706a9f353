"""The analytical marts built on the cleaned buildings and the daily heat-loss table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.config import DEFAULT_CONFIG, HeatConfig
from heatledger.functions.columns import dec, pearson_r, round_half_up
from heatledger.operators.lookups import attach_scalar
from heatledger.operators.series import price_sum_count

MUNI = ["municipality_code", "municipality"]


def daily_intensity(daily_loss: DataFrame) -> DataFrame:
    """Daily loss per square metre, to three places; the grain stays (municipality, day)."""
    ratio = F.try_divide(F.col("loss_kwh").cast("decimal(24,8)"), F.col("total_area_m2"))
    return daily_loss.withColumn("intensity_kwh_m2", round_half_up(ratio, 3, 20))


def weather_sensitivity(daily_loss: DataFrame, min_days: int | None = None,
                        cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pearson r of daily mean temperature and daily loss per municipality.

    Only municipalities with at least ``min_days`` days have a row.  r is NULL
    when either side is constant.
    """
    min_days = cfg.min_days if min_days is None else min_days
    agg = daily_loss.groupBy(*MUNI).agg(
        pearson_r(F.col("mean_temp_c"), F.col("loss_kwh")).alias("_r"),
        F.count(F.lit(1)).alias("days"))
    return (agg.filter(F.col("days") >= min_days)
               .select(*MUNI, F.round(F.col("_r"), 4).cast("decimal(5,4)").alias("r"), "days"))


def period_totals(daily_loss: DataFrame) -> DataFrame:
    """Per municipality: summed loss, and the largest daily building count and area."""
    return daily_loss.groupBy(*MUNI).agg(
        F.max("buildings").alias("buildings"),
        F.max("total_area_m2").alias("total_area_m2"),
        F.sum("loss_kwh").cast("decimal(38,8)").alias("loss_kwh"))


def renovation_potential(daily_loss: DataFrame, daily_prices: DataFrame,
                         target: object = None, cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per municipality: loss, intensity, its energy cost and the saving at the target intensity.

    With L the loss, A the area and p the mean of the daily prices over all
    history: intensity = L/A, cost = L·p/1000, saving = max(L − target·A, 0)·p/1000.
    p is carried as an exact sum and count and divided last, so cost and saving
    are rounded once, from unrounded operands.
    """
    target = dec(cfg.target_kwh_m2 if target is None else target)
    j = attach_scalar(period_totals(daily_loss), price_sum_count(daily_prices))
    L = F.col("loss_kwh").cast("decimal(23,8)")
    A = F.col("total_area_m2")
    S = F.col("price_sum").cast("decimal(14,2)")
    n = F.when(F.col("days") > 0, F.col("days")).cast("decimal(12,0)")
    per_mwh = n * dec(1000)
    excess = F.greatest(L - target * A, dec(0)).cast("decimal(23,8)")
    return j.select(
        *MUNI, "buildings", "total_area_m2", "loss_kwh",
        round_half_up(F.try_divide(L, A), 2, 20).alias("intensity_kwh_m2"),
        round_half_up((L * S) / per_mwh, 0, 38).alias("cost_eur"),
        round_half_up((excess * S) / per_mwh, 0, 38).alias("saving_eur"),
        round_half_up(S / n, 2, 10).alias("mean_price_eur_mwh"))


def potential_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Loss and saving of each municipality in two versions of the renovation mart, side by side."""
    old = before.select(*MUNI, F.col("loss_kwh").alias("previous_loss_kwh"), F.col("saving_eur").alias("previous_saving_eur"))
    return (old.join(after.select(*MUNI, "loss_kwh", "saving_eur"), MUNI, "full_outer")
            .select(*MUNI, "previous_loss_kwh", "loss_kwh", "previous_saving_eur", "saving_eur"))


def renovation_scenarios(daily_loss: DataFrame, daily_prices: DataFrame,
                         targets: tuple = (50, 75, 100, 125)) -> DataFrame:
    """Yearly saving per municipality at several target intensities, in one pass.

    The municipal totals are computed once and each row is repeated for the
    (few, fixed) targets; the saving follows the renovation-potential formula.
    """
    j = attach_scalar(period_totals(daily_loss), price_sum_count(daily_prices))
    j = j.withColumn("target_kwh_m2", F.explode(F.array(*[dec(t, 6, 0) for t in targets])))
    L = F.col("loss_kwh").cast("decimal(23,8)")
    A = F.col("total_area_m2")
    S = F.col("price_sum").cast("decimal(14,2)")
    n = F.when(F.col("days") > 0, F.col("days")).cast("decimal(12,0)")
    excess = F.greatest(L - F.col("target_kwh_m2") * A, dec(0)).cast("decimal(23,8)")
    return j.select(*MUNI, "target_kwh_m2",
                    round_half_up((excess * S) / (n * dec(1000)), 0, 38).alias("saving_eur"))


def daily_model_vs_actual(daily_loss: DataFrame, daily_cons: DataFrame) -> DataFrame:
    """Modelled national loss beside measured consumption (kWh) for days present in both."""
    model = (daily_loss.groupBy("day")
             .agg(F.sum("loss_kwh").cast("decimal(38,8)").alias("model_kwh")))
    actual = daily_cons.select(
        "day", (F.col("consumption_mwh") * dec(1000)).cast("decimal(22,2)").alias("actual_kwh"))
    j = model.join(actual, "day")
    return j.select("day", "model_kwh", "actual_kwh",
                    F.abs(F.col("model_kwh") - F.col("actual_kwh")).cast("decimal(38,8)")
                    .alias("abs_error_kwh"))


def model_validation(compared: DataFrame) -> DataFrame:
    """One row: days, r, r², mean model, mean actual, mean absolute error and error %.

    The error % is the mean absolute error over the mean actual (a weighted
    absolute percentage error); the day counts cancel, so it is Σ|e| / Σactual.
    """
    agg = compared.agg(
        F.count(F.lit(1)).alias("days"),
        pearson_r(F.col("model_kwh"), F.col("actual_kwh")).alias("_r"),
        F.sum(F.col("model_kwh").cast("decimal(24,8)")).alias("_m"),
        F.sum(F.col("actual_kwh").cast("decimal(22,2)")).alias("_a"),
        F.sum(F.col("abs_error_kwh").cast("decimal(24,8)")).alias("_e"))
    n = F.when(F.col("days") > 0, F.col("days")).cast("decimal(12,0)")
    m = F.col("_m").cast("decimal(30,8)")
    a = F.col("_a").cast("decimal(30,2)")
    e = F.col("_e").cast("decimal(30,8)")
    return agg.select(
        "days",
        F.round(F.col("_r"), 4).cast("decimal(5,4)").alias("r"),
        F.round(F.col("_r") * F.col("_r"), 4).cast("decimal(5,4)").alias("r2"),
        round_half_up(m / n, 0, 38).alias("mean_model_kwh"),
        round_half_up(a / n, 0, 38).alias("mean_actual_kwh"),
        round_half_up(e / n, 0, 38).alias("mae_kwh"),
        round_half_up(F.try_divide(e * dec(100), a), 1, 10).alias("error_pct"))


def stock_by_municipality(buildings: DataFrame, old_before: int | None = None,
                          cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per municipality (unknown names one row each): count, area, means, old and labelled."""
    old_before = cfg.old_before if old_before is None else old_before
    agg = buildings.groupBy(*MUNI).agg(
        F.count(F.lit(1)).alias("buildings"),
        F.sum("area_m2").cast("decimal(22,2)").alias("total_area_m2"),
        F.sum(F.col("build_year").cast("bigint")).alias("_years"),
        F.count_if(F.col("build_year") < old_before).alias("old_buildings"),
        F.count_if(F.col("energy_label").isNotNull() & (F.col("energy_label") != ""))
         .alias("labelled_buildings"))
    n = F.col("buildings").cast("decimal(18,0)")
    return agg.select(
        *MUNI, "buildings", "total_area_m2",
        round_half_up(F.col("total_area_m2") / n, 0, 12).alias("mean_area_m2"),
        round_half_up(F.col("_years").cast("decimal(20,0)") / n, 0, 6).alias("mean_build_year"),
        "old_buildings", "labelled_buildings")


def stock_by_decade(buildings: DataFrame) -> DataFrame:
    """Building count and total area per construction decade; empty decades have no row."""
    decade = (F.floor(F.col("build_year") / 10) * 10).cast("int")
    return (buildings.groupBy(decade.alias("decade"))
            .agg(F.count(F.lit(1)).alias("buildings"),
                 F.sum("area_m2").cast("decimal(22,2)").alias("total_area_m2")))
