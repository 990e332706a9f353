"""The model build (raw tables → staging → daily heat loss → marts) and the daily run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from heatledger.config import DEFAULT_CONFIG, HeatConfig
from heatledger.operators import marts
from heatledger.operators.buildings import clean_buildings
from heatledger.operators.heat import daily_heat_loss
from heatledger.operators.quality import ALL_CHECKS, raise_on_errors, run_checks
from heatledger.operators.series import daily_consumption, daily_price, daily_temperature
from heatledger.plans import ingest
from heatledger.session import Warehouse
from heatledger.sources.tables import Landed

STAGING = {
    "buildings": "staging/clean_buildings",
    "daily_temperature": "staging/daily_temperature",
    "daily_price": "staging/daily_price",
    "daily_consumption": "staging/daily_consumption",
}
DAILY_HEAT_LOSS = "intermediate/daily_heat_loss"
MARTS = {
    "daily_intensity": "marts/daily_intensity",
    "weather_sensitivity": "marts/weather_sensitivity",
    "renovation_potential": "marts/renovation_potential",
    "model_validation": "marts/model_validation",
    "stock_by_municipality": "marts/stock_by_municipality",
    "stock_by_decade": "marts/stock_by_decade",
}
CHECK_REPORT = "quality/check_report"


@dataclass
class RawTables:
    """The raw layer the model is built from."""

    register: DataFrame
    weather: DataFrame
    prices: DataFrame
    consumption: DataFrame


def heat_model_build(raw: RawTables, landed: Landed, wh: Warehouse, as_of: dt.date | None = None,
                     cfg: HeatConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Rebuild staging, the daily heat-loss table and the six marts, replacing old versions.

    The daily heat-loss table is written once and every mart reads it back
    from storage.  Returns all written tables, read back, by name.
    """
    as_of = as_of or cfg.as_of
    out: dict[str, DataFrame] = {}
    accepted = raw.register.select("building_id", "build_year", "area_m2", "municipality",
                                   "energy_label")
    out["buildings"] = wh.write(clean_buildings(accepted, landed.renames, landed.municipalities, cfg),
                                STAGING["buildings"])
    out["daily_temperature"] = wh.write(daily_temperature(raw.weather), STAGING["daily_temperature"])
    out["daily_price"] = wh.write(daily_price(raw.prices, cfg), STAGING["daily_price"])
    out["daily_consumption"] = wh.write(daily_consumption(raw.consumption, cfg),
                                        STAGING["daily_consumption"])
    dhl = wh.write(daily_heat_loss(out["buildings"], landed.station_map, out["daily_temperature"],
                                   as_of, cfg), DAILY_HEAT_LOSS)
    out["daily_heat_loss"] = dhl
    out["daily_intensity"] = wh.write(marts.daily_intensity(dhl), MARTS["daily_intensity"])
    out["weather_sensitivity"] = wh.write(marts.weather_sensitivity(dhl, cfg=cfg),
                                          MARTS["weather_sensitivity"])
    out["renovation_potential"] = wh.write(
        marts.renovation_potential(dhl, out["daily_price"], cfg=cfg), MARTS["renovation_potential"])
    out["model_validation"] = wh.write(
        marts.model_validation(marts.daily_model_vs_actual(dhl, out["daily_consumption"])),
        MARTS["model_validation"])
    out["stock_by_municipality"] = wh.write(marts.stock_by_municipality(out["buildings"], cfg=cfg),
                                            MARTS["stock_by_municipality"])
    out["stock_by_decade"] = wh.write(marts.stock_by_decade(out["buildings"]), MARTS["stock_by_decade"])
    return out


def quality_suite(tables: dict[str, DataFrame], wh: Warehouse, report_only: bool = False) -> DataFrame:
    """Run the 60 checks, write the report, then fail on an error unless ``report_only``."""
    report = wh.write(run_checks(tables, ALL_CHECKS), CHECK_REPORT)
    if not report_only:
        raise_on_errors(report)
    return report


def load_raw(landed: Landed, wh: Warehouse, cfg: HeatConfig = DEFAULT_CONFIG) -> RawTables:
    """The four ingests into ``wh``: register (once), weather, prices, consumption."""
    return RawTables(
        register=ingest.register_ingest(landed.register, wh),
        weather=ingest.weather_ingest(landed.weather_payloads, wh),
        prices=ingest.price_ingest(landed.price_payloads, wh, cfg=cfg),
        consumption=ingest.consumption_ingest(landed.grid_payloads, wh, cfg),
    )


def daily_run(landed: Landed, wh: Warehouse, as_of: dt.date | None = None,
              report_only: bool = False, cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ingest, rebuild the model, then run and report the check suite."""
    raw = load_raw(landed, wh, cfg)
    built = heat_model_build(raw, landed, wh, as_of, cfg)
    tables = dict(built)
    tables["register"] = raw.register
    tables["weather_stations"] = landed.stations
    return quality_suite(tables, wh, report_only)
