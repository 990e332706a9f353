"""Renovation lists, energy classes and hourly figures, worked out by hand on the golden tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from heatledger import jobs
from heatledger.config import HeatConfig
from heatledger.operators import audits, hourly, marts, renovation
from heatledger.operators.ordering import running
from heatledger.session import Warehouse
from tests import golden


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    folder = golden.write_folder(spark, str(tmp_path_factory.mktemp("golden")))
    return jobs.Model(spark, folder, HeatConfig(target_kwh_m2=Decimal(2)), as_of=golden.AS_OF)


def test_positions_and_sums_run_on_across_tasks(spark, scratch):
    draw = random.Random(2)
    rows = [(draw.choice("aaaaab"), draw.randrange(40), k) for k in range(3000)]
    df = spark.createDataFrame(rows, "g string, x int, k int").withColumn("d", F.col("x").cast("decimal(10,2)"))
    found = running(df, Warehouse(spark, scratch), [F.desc("x"), F.asc("k")], ["g"], "rank", {"upto": "d"}).collect()
    expected = {}
    for group in "ab":
        total = 0
        for rank, (_, x, k) in enumerate(sorted((r for r in rows if r[0] == group), key=lambda r: (-r[1], r[2])), 1):
            total += x
            expected[k] = (rank, total)
    assert {r.k: (r["rank"], r.upto) for r in found} == expected and set(found[0].asDict()) == {"g", "x", "k", "d", "rank", "upto"}


def test_buildings_lose_what_their_days_add_up_to(model, scratch):
    # factors: N (31.1 + 20 + 0) * 0.024 = 1.2264, I (25 + 19) * 0.024 = 1.056
    rows = {r.building_id: r for r in renovation.building_renovation_list(
        model.intensities, model.daily_price, model.warehouse("list", scratch)).collect()}
    assert {k: (r.loss_kwh, r.excess_kwh, r["rank"]) for k, r in rows.items()} == {
        "B1": (Decimal("220.752"), Decimal("20.752"), 1), "B2": (Decimal("392.448"), 0, 2), "B3": (Decimal("13.2"), 0, 1)}
    assert rows["B1"].saving_eur == pytest.approx(20.752 * 40.005 / 1000) and rows["B3"].intensity_kwh_m2 == pytest.approx(0.264)
    (first,) = renovation.renovation_programme(model.intensities, model.daily_price, model.warehouse("programme", scratch)).collect()
    assert (first.building_id, first.position, first.investment_eur, first.funded) == ("B1", 1, 25000, False)


def test_periods_and_classes(model):
    parts = {(r.municipality, r.period): r for r in renovation.renovation_by_period(
        model.intensities, model.landed.bands, model.daily_price.limit(0)).collect()}
    assert set(parts) == {("North", "1800-1919"), ("North", "1941-1960"), ("Isle", "1961-2026")}
    assert parts["North", "1800-1919"].loss_share == pytest.approx(220.752 / 613.2) and parts["Isle", "1961-2026"].saving_eur is None
    classes = {r.energy_class: r for r in renovation.label_vs_model(model.intensities).collect()}
    assert {k: r.buildings for k, r in classes.items()} == {"C": 1, None: 1, "A": 1}


def test_median_of_shared_intensities(spark):
    rows = [(f" {c} ", v, 1.0, 2000) for c, values in {"a": [1, 1, 5, 9], "B": [3, 4, 4], "x": [7], "": [9]}.items() for v in values]
    df = spark.createDataFrame(rows, "energy_label string, v int, a double, build_year int").select(
        "energy_label", "build_year", F.col("v").cast("decimal(14,6)").alias("per_m2"), F.col("a").cast("decimal(12,2)").alias("area_m2"))
    assert {r.energy_class: r.median_intensity_kwh_m2 for r in renovation.label_vs_model(df).collect()} == {"A": 3, "B": 4, None: 8}


def test_peaks_use_hours_that_no_municipality_lacks(model):
    # N's highest hour, 1 January 01:00 at -10.1, is missing at I; of the shared ones the first is the highest
    peaks = {r.municipality: r for r in hourly.peak_heat_load(model.station_hours, model.envelopes).collect()}
    north = peaks["North"]
    assert (north.hours, north.peak_day, north.peak_hour) == (4, dt.date(2026, 1, 1), 1)
    assert (north.peak_kwh, north.national_peak_kwh) == (Decimal("15.55"), Decimal("15.5"))
    assert north.coincidence == pytest.approx(31 / 31.1) and peaks["Isle"].coincidence == 1


def test_repeated_autumn_hour_has_one_price(spark):
    utc = lambda hour, minute=0: dt.datetime(2025, 10, 26, hour, minute, tzinfo=dt.timezone.utc)
    prices = spark.createDataFrame([(utc(0), 10), (utc(0, 15), 20), (utc(1), 60), (utc(2), None)], "ts timestamp, p int").select(
        "ts", F.col("p").cast("decimal(6,2)").alias("price_eur_mwh"))  # 00:00 and 01:00 UTC are both 03:00 local time
    hours = spark.createDataFrame([("N", dt.date(2025, 10, 26), h, Decimal(1)) for h in (3, 4)],
                                  "station string, day date, hour smallint, kwh_per_wk decimal(12,4)")
    envelopes = spark.createDataFrame([(1, "North", "N", Decimal(1000))], "municipality_code int, municipality string, station string, ua decimal(26,4)")
    (row,) = hourly.hourly_priced_heat_cost(hours, envelopes, prices, spark.createDataFrame([], "mean_price_eur_mwh decimal(6,2)")).collect()
    assert (row.hours, row.priced_hours, row.loss_kwh, row.hourly_cost_eur, row.flat_cost_eur) == (2, 1, 1000, 30.0, None)


def test_gaps_span_years_and_ignore_missing_values(spark):
    at = lambda *t: dt.datetime(*t, tzinfo=dt.timezone.utc)
    ts = [at(2020, 1, 1, 5), at(2020, 1, 1, 6, 45), at(2020, 1, 1, 9), at(2024, 1, 1)]
    prices = spark.createDataFrame([(t, 1) for t in ts] + [(at(2020, 1, 1, 7), None)], "ts timestamp, price_eur_mwh int")
    none = spark.createDataFrame([(ts[0], 1)], "ts timestamp, consumption_mwh int")
    rows = audits.feed_gaps(prices, none).orderBy("gap_start").select("feed", F.hour("gap_start"), "gap_end", "missing_hours").collect()
    assert [(r[0], r[1], r[3]) for r in rows] == [("price", 7, 2), ("price", 10, 35054)]


def test_changes_of_the_mart_keep_municipalities_of_either_run(spark):
    mart = lambda *rows: spark.createDataFrame([(c, n, v, v) for c, n, v in rows], "municipality_code int, municipality string, loss_kwh int, saving_eur int")
    rows = marts.potential_changes(mart((1, "a", 5), (2, "b", 6)), mart((2, "b", 7), (2, "c", 8))).collect()
    assert sorted(map(tuple, rows), key=str) == [(1, "a", 5, None, 5, None), (2, "b", 6, 7, 6, 7), (2, "c", None, 8, None, 8)]
