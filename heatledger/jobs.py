"""Runnable jobs: each takes a SparkSession and a folder of landed tables.

A job reads ``<folder>/<table>.parquet``, runs one analysis and returns its
result as a DataFrame.  Jobs whose result is a published table write it into
a fresh warehouse below the session's checkpoint folder and return the
table read back from storage.  Loads and builds take ``warehouse``, the folder
of an earlier run, to continue from its tables instead.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from heatledger.config import DEFAULT_CONFIG, HeatConfig
from heatledger.operators import audits, dashboard, heat, history, hourly, marts, renovation, series
from heatledger.operators.buildings import building_periods as _building_periods
from heatledger.operators.buildings import clean_buildings as _clean_buildings
from heatledger.operators.buildings import coded_register
from heatledger.operators.quality import (
    INTERMEDIATE_CHECKS,
    MART_CHECKS,
    SOURCE_CHECKS,
    STAGING_CHECKS,
    run_checks,
)
from heatledger.plans import build, ingest
from heatledger.session import Warehouse
from heatledger.sources import payloads as pl
from heatledger.sources.register import (
    accepted_register,
    parse_register,
    read_register_csv,
    rejected_register,
    typed_register,
)
from heatledger.sources.tables import Landed
from heatledger.streaming import feeds as streams


class Model:
    """The model's tables derived lazily from one folder of landed tables."""

    def __init__(self, spark: SparkSession, folder: str, cfg: HeatConfig = DEFAULT_CONFIG,
                 as_of: dt.date | None = None, register_csv: str | None = None):
        self.spark = spark
        self.folder = folder
        self.cfg = cfg
        self.as_of = as_of or cfg.as_of
        self.landed = Landed(spark, folder, register_csv)

    @cached_property
    def accepted(self) -> DataFrame:
        return accepted_register(self.landed.register)

    @cached_property
    def buildings(self) -> DataFrame:
        return _clean_buildings(typed_register(self.landed.register), self.landed.renames,
                                self.landed.municipalities, self.cfg)

    @cached_property
    def coded(self) -> DataFrame:
        return coded_register(self.accepted, self.landed.renames, self.landed.municipalities, self.cfg)

    @cached_property
    def weather_entries(self) -> DataFrame:
        return pl.weather_entries(self.landed.weather_payloads)

    @cached_property
    def weather(self) -> DataFrame:
        return series.raw_weather(self.weather_entries)

    @cached_property
    def prices(self) -> DataFrame:
        return series.raw_prices(pl.decode_prices(self.landed.price_payloads))

    @cached_property
    def consumption(self) -> DataFrame:
        return series.raw_consumption(pl.decode_consumption(self.landed.grid_payloads))

    @cached_property
    def daily_temperature(self) -> DataFrame:
        return series.daily_temperature(self.weather)

    @cached_property
    def daily_price(self) -> DataFrame:
        return series.daily_price(self.prices, self.cfg)

    @cached_property
    def daily_consumption(self) -> DataFrame:
        return series.daily_consumption(self.consumption, self.cfg)

    @cached_property
    def daily_heat_loss(self) -> DataFrame:
        return heat.daily_heat_loss(self.buildings, self.landed.station_map, self.daily_temperature,
                                    self.as_of, self.cfg)

    @cached_property
    def potential(self) -> DataFrame:
        return marts.renovation_potential(self.daily_heat_loss, self.daily_price, cfg=self.cfg)

    @cached_property
    def sensitivity(self) -> DataFrame:
        return marts.weather_sensitivity(self.daily_heat_loss, cfg=self.cfg)

    @cached_property
    def intensities(self) -> DataFrame:
        """Buildings with what they lose per square metre in the trailing year."""
        return renovation.with_intensity(self.buildings, self.landed.station_map, self.daily_temperature, self.as_of, self.cfg)

    @cached_property
    def station_hours(self) -> DataFrame:
        return hourly.station_hours(self.weather, self.as_of, self.cfg)

    @cached_property
    def envelopes(self) -> DataFrame:
        """One small row per municipality, written once because hourly jobs join it several times."""
        return self.warehouse("envelopes").write(
            heat.municipal_envelopes(self.buildings, self.landed.station_map, self.cfg), "steps/envelopes")

    @cached_property
    def compared(self) -> DataFrame:
        return marts.daily_model_vs_actual(self.daily_heat_loss, self.daily_consumption)

    def warehouse(self, label: str, folder: str | None = None) -> Warehouse:
        """The warehouse in ``folder``, or a new one."""
        return Warehouse(self.spark, folder) if folder else Warehouse.fresh(self.spark, label)


# ------------------------------------------------------------ register

def register_ingest(spark: SparkSession, folder: str, warehouse: str | None = None,
                    register_csv: str | None = None) -> DataFrame:
    """Load the register once into the typed raw table, quarantining bad lines.

    ``register_csv`` is the path of a CSV extract to load instead of the folder's table.
    """
    m = Model(spark, folder, register_csv=register_csv)
    wh = m.warehouse("register-ingest", warehouse)
    return ingest.register_ingest(m.landed.register, wh).select(
        "building_id", "build_year", "area_m2", "municipality", "energy_label", "loaded_at")


def register_csv_load(spark: SparkSession, path: str, warehouse: str | None = None) -> DataFrame:
    """Load the register once from its CSV extract at ``path``, line breaks in its texts included."""
    wh = Warehouse(spark, warehouse) if warehouse else Warehouse.fresh(spark, "register-csv")
    return ingest.register_ingest(read_register_csv(spark, path), wh)


def register_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Register lines whose year or area text does not parse, with the reason."""
    return rejected_register(Model(spark, folder).landed.register)


def clean_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned register, written as the staging buildings table."""
    m = Model(spark, folder)
    return m.warehouse("clean-buildings").write(m.buildings, build.STAGING["buildings"])


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines against rows left after parsing, validation and deduplication."""
    m = Model(spark, folder)
    return audits.cleaning_funnel(parse_register(m.landed.register), m.buildings, m.cfg)


def duplicate_building_ids(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_building_ids(Model(spark, folder).accepted)


def label_values_outside(spark: SparkSession, folder: str) -> DataFrame:
    return audits.label_values_outside(Model(spark, folder).buildings)


def unknown_municipality_names(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unknown_municipality_names(Model(spark, folder).buildings)


def missing_share(spark: SparkSession, folder: str) -> DataFrame:
    return audits.missing_share(Model(spark, folder).coded)


def approx_buildings_by_municipality(spark: SparkSession, folder: str) -> DataFrame:
    return audits.approx_buildings_by_municipality(Model(spark, folder).coded)


def building_periods(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return _building_periods(m.buildings, m.landed.bands, m.cfg)


def stock_by_municipality(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return m.warehouse("stock").write(marts.stock_by_municipality(m.buildings, cfg=m.cfg),
                                      build.MARTS["stock_by_municipality"])


def stock_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return m.warehouse("stock").write(marts.stock_by_decade(m.buildings),
                                      build.MARTS["stock_by_decade"])


# ------------------------------------------------------------ lookups

def dimension_key_check(spark: SparkSession, folder: str) -> DataFrame:
    d = Model(spark, folder).landed
    return audits.dimension_key_check(d.renames, d.municipalities, d.station_map, d.stations)


def rename_audit(spark: SparkSession, folder: str) -> DataFrame:
    d = Model(spark, folder).landed
    return audits.rename_audit(d.renames, d.municipalities)


def municipality_history(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Type 2 name history from the monthly snapshots, written as a table.

    In a warehouse that has the table, only later snapshots are folded in.
    """
    snapshots = Model(spark, folder).landed.snapshots
    wh = Warehouse(spark, warehouse) if warehouse else Warehouse.fresh(spark, "history")
    name = "dims/municipality_history"
    if wh.completed(name):
        return wh.write(history.extended_history(wh.read(name), snapshots), name)
    return wh.write(history.municipality_history(snapshots), name)


def municipality_history_update(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Apply each municipality snapshot to the stored name history and log what it changed."""
    m = Model(spark, folder)
    return ingest.history_update(m.landed.snapshots, m.warehouse("history-update", warehouse))


def municipality_names_as_of(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return history.names_as_of(history.municipality_history(m.landed.snapshots), m.cfg.names_as_of)


# ------------------------------------------------------------ feeds

def weather_ingest(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return ingest.weather_ingest(m.landed.weather_payloads, m.warehouse("weather-ingest"))


def price_ingest(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return ingest.price_ingest(m.landed.price_payloads, m.warehouse("price-ingest"), cfg=m.cfg)


def consumption_ingest(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return ingest.consumption_ingest(m.landed.grid_payloads, m.warehouse("consumption-ingest"), m.cfg)


def price_fixed_point_load(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return ingest.price_fixed_point_load(m.landed.price_payloads, m.warehouse("fixed-point"), cfg=m.cfg)


def grid_fixed_point_load(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return ingest.grid_fixed_point_load(m.landed.grid_payloads, m.warehouse("fixed-point"), m.cfg)


def fixed_point_rejections(spark: SparkSession, folder: str) -> DataFrame:
    d = Model(spark, folder).landed
    return ingest.fixed_point_rejections(d.price_payloads, d.grid_payloads)


def payload_status(spark: SparkSession, folder: str) -> DataFrame:
    d = Model(spark, folder).landed
    return ingest.payload_status(d.weather_payloads, d.price_payloads, d.grid_payloads)


def weather_backfill_ranges(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return audits.weather_backfill_ranges(m.weather, m.landed.stations, cfg=m.cfg)


def weather_hour_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Stored, read, expected and missing hours per station and local day."""
    m = Model(spark, folder)
    return audits.weather_hour_coverage(m.weather, m.cfg)


def feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of hours for which the price or consumption series has no value."""
    m = Model(spark, folder)
    return audits.feed_gaps(m.prices, m.consumption)


def ignored_weather_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return audits.ignored_weather_corrections(Model(spark, folder).weather_entries)


def daily_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return Model(spark, folder).daily_temperature


def daily_price(spark: SparkSession, folder: str) -> DataFrame:
    return Model(spark, folder).daily_price


def daily_consumption(spark: SparkSession, folder: str) -> DataFrame:
    return Model(spark, folder).daily_consumption


def mean_price(spark: SparkSession, folder: str) -> DataFrame:
    return series.mean_price(Model(spark, folder).daily_price)


# ------------------------------------------------------------ heat loss

def daily_heat_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Daily heat loss per municipality, written once as the intermediate table."""
    m = Model(spark, folder)
    return m.warehouse("heat").write(m.daily_heat_loss, build.DAILY_HEAT_LOSS)


def building_daily_loss(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    wh = m.warehouse("building-loss")
    # Stored first, so that counting its rows does not decode the payloads a second time.
    days = wh.write(m.daily_temperature, "steps/daily_temperature")
    # Stored in order, so that equal losses stand together in the result.
    envelopes = wh.write(heat.building_envelopes(m.buildings, m.landed.station_map, m.cfg), "steps/building_envelopes")
    return heat.loss_per_building(envelopes, days, m.as_of, m.cfg)


def hourly_heat_loss(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return heat.hourly_heat_loss(m.buildings, m.landed.station_map, m.weather, m.as_of, m.cfg)


def hourly_priced_heat_cost(spark: SparkSession, folder: str) -> DataFrame:
    """What each municipality's heat loss costs at the price of its hour, and at the mean price."""
    m = Model(spark, folder)
    return hourly.hourly_priced_heat_cost(m.station_hours, m.envelopes, m.prices, m.daily_price, m.cfg)


def peak_heat_load(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return hourly.peak_heat_load(m.station_hours, m.envelopes)


def heating_signature(spark: SparkSession, folder: str) -> DataFrame:
    """Measured consumption by hour of the day, split into a base load and a part that follows heat loss."""
    m = Model(spark, folder)
    return hourly.heating_signature(m.station_hours, m.envelopes, m.consumption, m.cfg)


def daily_intensity(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return m.warehouse("marts").write(marts.daily_intensity(m.daily_heat_loss),
                                      build.MARTS["daily_intensity"])


def weekly_heat_loss(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return heat.loss_by_period(m.daily_heat_loss, "week", cfg=m.cfg)


def monthly_heat_loss(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return heat.loss_by_period(m.daily_heat_loss, "month", cfg=m.cfg)


def yearly_heat_loss(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return heat.loss_by_period(m.daily_heat_loss, "year", cfg=m.cfg)


def weather_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return m.warehouse("marts").write(m.sensitivity, build.MARTS["weather_sensitivity"])


def daily_model_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    return Model(spark, folder).compared


def model_validation(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return m.warehouse("marts").write(marts.model_validation(m.compared), build.MARTS["model_validation"])


# ------------------------------------------------------------ renovation

def renovation_potential(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return m.warehouse("marts").write(m.potential, build.MARTS["renovation_potential"])


def renovation_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly saving per municipality at target intensities of 50, 75, 100 and 125 kWh/m²."""
    m = Model(spark, folder)
    return marts.renovation_scenarios(m.daily_heat_loss, m.daily_price)


def building_renovation_list(spark: SparkSession, folder: str) -> DataFrame:
    """Buildings ranked by what they lose beyond the target, a work list for each municipality."""
    m = Model(spark, folder)
    return renovation.building_renovation_list(m.intensities, m.daily_price, m.warehouse("renovation-list"))


def renovation_programme(spark: SparkSession, folder: str) -> DataFrame:
    """Buildings in the order in which a national budget saves most heat, and which ones it covers."""
    m = Model(spark, folder)
    return renovation.renovation_programme(m.intensities, m.daily_price, m.warehouse("programme"), cfg=m.cfg)


def renovation_by_period(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return renovation.renovation_by_period(m.intensities, m.landed.bands, m.daily_price, m.cfg)


def label_vs_model(spark: SparkSession, folder: str) -> DataFrame:
    """Modelled heat intensity of the buildings in each energy class."""
    return renovation.label_vs_model(Model(spark, folder).intensities)


def investment_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.investment_metrics(Model(spark, folder).potential)


def priority_scores(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.priority_scores(Model(spark, folder).potential)


def national_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.national_kpis(Model(spark, folder).potential)


def sensitivity_vs_intensity(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return dashboard.sensitivity_vs_intensity(m.potential, m.sensitivity)


def top_saving_municipalities(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    m = Model(spark, folder)
    return dashboard.top_k(m.potential, "saving_eur", k or m.cfg.top_k,
                           ["municipality_code", "municipality", "saving_eur"])


def top_roi_municipalities(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    m = Model(spark, folder)
    return dashboard.top_k(dashboard.investment_metrics(m.potential), "roi", k or m.cfg.top_k,
                           ["municipality_code", "municipality", "roi", "roi_pct"])


def top_need_municipalities(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    m = Model(spark, folder)
    return dashboard.top_k(dashboard.priority_scores(m.potential), "need_score", k or m.cfg.top_k,
                           ["municipality_code", "municipality", "need_score", "priority"])


# ------------------------------------------------------------ checks

def _model_tables(m: Model) -> dict[str, DataFrame]:
    return {
        "register": m.accepted,
        "buildings": m.buildings,
        "daily_temperature": m.daily_temperature,
        "daily_price": m.daily_price,
        "daily_consumption": m.daily_consumption,
        "weather_stations": m.landed.stations,
        "daily_heat_loss": m.daily_heat_loss,
        "daily_intensity": marts.daily_intensity(m.daily_heat_loss),
        "weather_sensitivity": m.sensitivity,
        "renovation_potential": m.potential,
        "model_validation": marts.model_validation(m.compared),
    }


def source_checks(spark: SparkSession, folder: str) -> DataFrame:
    return run_checks(_model_tables(Model(spark, folder)), SOURCE_CHECKS)


def staging_checks(spark: SparkSession, folder: str) -> DataFrame:
    return run_checks(_model_tables(Model(spark, folder)), STAGING_CHECKS)


def intermediate_checks(spark: SparkSession, folder: str) -> DataFrame:
    return run_checks(_model_tables(Model(spark, folder)), INTERMEDIATE_CHECKS)


def mart_checks(spark: SparkSession, folder: str) -> DataFrame:
    return run_checks(_model_tables(Model(spark, folder)), MART_CHECKS)


# ------------------------------------------------------------ end to end

def heat_model_build(spark: SparkSession, folder: str, warehouse: str | None = None,
                     as_of: dt.date | None = None) -> DataFrame:
    """Ingest, rebuild every table for the year before ``as_of`` and return the renovation ranking."""
    m = Model(spark, folder, as_of=as_of)
    wh = m.warehouse("build", warehouse)
    raw = build.load_raw(m.landed, wh, m.cfg)
    return build.heat_model_build(raw, m.landed, wh, m.as_of, m.cfg)["renovation_potential"]


def quality_suite(spark: SparkSession, folder: str, warehouse: str | None = None,
                  as_of: dt.date | None = None, report_only: bool = False) -> DataFrame:
    """Build, then run the 60 checks and write the report.

    Fails on an error-severity failure unless ``report_only``.
    """
    m = Model(spark, folder, as_of=as_of)
    wh = m.warehouse("quality", warehouse)
    raw = build.load_raw(m.landed, wh, m.cfg)
    tables = dict(build.heat_model_build(raw, m.landed, wh, m.as_of, m.cfg))
    tables["register"] = raw.register
    tables["weather_stations"] = m.landed.stations
    return build.quality_suite(tables, wh, report_only)


def daily_run(spark: SparkSession, folder: str, warehouse: str | None = None,
              as_of: dt.date | None = None, report_only: bool = False,
              register_csv: str | None = None) -> DataFrame:
    """Four ingests, the model build and the check suite; returns the check report."""
    m = Model(spark, folder, as_of=as_of, register_csv=register_csv)
    return build.daily_run(m.landed, m.warehouse("daily-run", warehouse), m.as_of, report_only, m.cfg)


def daily_run_continued(spark: SparkSession, folder: str, warehouse: str | None = None,
                        days: tuple[dt.date, ...] = (dt.date(2026, 3, 1), dt.date(2026, 4, 1))) -> DataFrame:
    """Daily runs on one warehouse, one for each of ``days``, and how the last one moved loss and saving.

    A run takes the payloads that landed since the day of the run before it and before its own
    (00:00 UTC); the last run also takes all later ones.  Check failures are only reported.
    """
    m = Model(spark, folder)
    wh = m.warehouse("continued-run", warehouse)
    bounds = [None, *(dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in days[:-1]), None]
    potential = []
    for day, since, before in zip(days, bounds, bounds[1:]):
        build.daily_run(Landed(spark, folder, since=since, before=before), wh, day, report_only=True, cfg=m.cfg)
        potential.append(wh.read(build.MARTS["renovation_potential"]))
    return marts.potential_changes(*potential[-2:])


# ------------------------------------------------------------ streams

def weather_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return streams.run_weather_stream(spark, folder, m.warehouse("stream"), m.cfg)["weather"]


def daily_temperature_stream(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return streams.run_weather_stream(spark, folder, m.warehouse("stream"), m.cfg)["daily_temperature"]


def heat_loss_stream(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    wh = m.warehouse("stream")
    buildings = wh.write(m.buildings, build.STAGING["buildings"])
    return streams.run_weather_stream(spark, folder, wh, m.cfg, buildings=buildings,
                                      station_map=m.landed.station_map, as_of=m.as_of)["heat_loss"]


def price_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return streams.run_price_stream(spark, folder, m.warehouse("stream"), m.cfg)["prices"]


def daily_price_stream(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return streams.run_price_stream(spark, folder, m.warehouse("stream"), m.cfg)["daily_price"]


def consumption_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return streams.run_grid_stream(spark, folder, m.warehouse("stream"), m.cfg)["consumption"]


def daily_consumption_stream(spark: SparkSession, folder: str) -> DataFrame:
    m = Model(spark, folder)
    return streams.run_grid_stream(spark, folder, m.warehouse("stream"), m.cfg)["daily_consumption"]
