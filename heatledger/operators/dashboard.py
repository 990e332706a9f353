"""Investment, priority and national figures derived from the renovation-potential mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatledger.config import DEFAULT_CONFIG, HeatConfig
from heatledger.functions.columns import dec

MUNI = ["municipality_code", "municipality"]


def investment_metrics(potential: DataFrame, cost_per_m2: object = None,
                       cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Investment = area × cost per m²; ROI = saving ÷ investment; payback = 1 ÷ ROI."""
    cost = dec(cfg.cost_per_m2 if cost_per_m2 is None else cost_per_m2)
    inv = (F.col("total_area_m2") * cost).cast("decimal(26,2)")
    roi = F.try_divide(F.col("saving_eur").cast("double"), F.col("investment_eur").cast("double"))
    return (potential.select(*MUNI, "saving_eur", inv.alias("investment_eur"))
            .withColumn("roi", F.when(F.col("investment_eur") != 0, roi))
            .select(*MUNI, "investment_eur", "roi",
                    (F.col("roi") * 100).alias("roi_pct"),
                    F.when(F.col("roi") != 0, F.lit(1.0) / F.col("roi")).alias("payback_years")))


def priority_scores(potential: DataFrame) -> DataFrame:
    """need = loss ÷ area; priority = log10(saving + 1)·log10(need + 1)·log10(area + 1)."""
    need = F.try_divide(F.col("loss_kwh").cast("double"), F.col("total_area_m2").cast("double"))
    return (potential.withColumn("need_score", need)
            .select(*MUNI, "need_score",
                    (F.log10(F.col("saving_eur").cast("double") + 1)
                     * F.log10(F.col("need_score") + 1)
                     * F.log10(F.col("total_area_m2").cast("double") + 1)).alias("priority")))


def national_kpis(potential: DataFrame) -> DataFrame:
    """One row: municipalities, total loss, cost and saving, plain and area-weighted intensity."""
    return potential.agg(
        F.count(F.lit(1)).alias("municipalities"),
        F.sum("loss_kwh").cast("decimal(38,8)").alias("total_loss_kwh"),
        F.sum("cost_eur").cast("decimal(38,0)").alias("total_cost_eur"),
        F.sum("saving_eur").cast("decimal(38,0)").alias("total_saving_eur"),
        F.avg(F.col("intensity_kwh_m2").cast("double")).alias("mean_intensity_kwh_m2"),
        F.try_divide(F.sum("loss_kwh").cast("double"),
                     F.sum("total_area_m2").cast("double")).alias("weighted_intensity_kwh_m2"))


def sensitivity_vs_intensity(potential: DataFrame, sensitivity: DataFrame) -> DataFrame:
    """Intensity and saving beside r and days, one row per renovation-potential row."""
    s = sensitivity.select("municipality_code", "r", "days")
    return (potential.select(*MUNI, "intensity_kwh_m2", "saving_eur")
            .join(s, "municipality_code", "left")
            .select(*MUNI, "intensity_kwh_m2", "saving_eur", "r", "days"))


# Presentation order of each mart: (column, descending).  NULLs sort last under
# an ascending key and first under a descending one, as the marts are read.
PRESENTATION_ORDER = {
    "stock_by_decade": [("decade", False)],
    "stock_by_municipality": [("buildings", True)],
    "weather_sensitivity": [("r", False)],
    "renovation_potential": [("saving_eur", True)],
}


def present(df: DataFrame, mart: str) -> DataFrame:
    """Sort a mart for display; stored tables keep no order, so sort when reading."""
    keys = [F.col(c).desc_nulls_first() if desc else F.col(c).asc_nulls_last()
            for c, desc in PRESENTATION_ORDER[mart]]
    return df.orderBy(*keys, *[F.col(c).asc_nulls_last() for c in ("municipality_code",) if c in df.columns])


def top_k(df: DataFrame, metric: str, k: int, columns: list[str]) -> DataFrame:
    """The first k rows by ``metric`` descending (NULLs last), ties by code, with a rank.

    ``orderBy().limit(k)`` plans as a map-side top-k (each partition keeps k
    rows), so only k rows per partition reach the final task that ranks them.
    """
    order = [F.col(metric).desc_nulls_last(), F.col("municipality_code").asc()]
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int").alias("rank"), *columns)
