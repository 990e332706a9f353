"""Jobs that continue in the warehouse of an earlier run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from heatledger import jobs
from heatledger.operators import history
from heatledger.plans import build, ingest
from heatledger.session import Warehouse


def test_failed_rebuild_keeps_the_old_table(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write(spark.range(3), "marts/numbers")
    with pytest.raises(Exception, match="stopped"):
        wh.write(spark.range(5).select(F.raise_error(F.lit("stopped")).cast("long").alias("id")), "marts/numbers")
    assert wh.read("marts/numbers").count() == 3
    assert wh.write(wh.read("marts/numbers").filter("id > 0"), "marts/numbers").count() == 2
    assert Warehouse(spark, scratch).read("marts/numbers").count() == 2


def test_history_takes_in_later_snapshots(spark):
    months = [dt.date(2025, m, 1) for m in range(1, 7)]
    names = {1: "aaaaaa", 2: "aabbbb", 3: "a-aaaa", 4: "--cc--", 5: "abaaba"}  # a name per month, - for absent
    rows = [(day, code, name[k]) for code, name in names.items() for k, day in enumerate(months) if name[k] != "-"]
    snapshots = spark.createDataFrame(rows, "snapshot_date date, municipality_code int, municipality string")
    whole = sorted(map(str, history.municipality_history(snapshots).collect()))
    for day in months:
        before = history.municipality_history(snapshots.filter(F.col("snapshot_date") <= F.lit(day)))
        assert sorted(map(str, history.extended_history(before, snapshots).collect())) == whole


def test_second_daily_run_adds_nothing(spark, small, scratch):
    wh = Warehouse(spark, scratch)
    seen = []
    for _ in range(2):
        assert jobs.daily_run(spark, small, warehouse=scratch, report_only=True).count() == 60
        seen.append([wh.read(name).count() for name in (
            ingest.RAW_REGISTER, ingest.RAW_WEATHER, ingest.RAW_PRICES, build.MARTS["renovation_potential"])])
    assert seen[0] == seen[1] and min(seen[0]) > 0


def test_runs_on_later_payloads_end_with_the_rows_of_one_run(spark, small, scratch):
    wh, whole = Warehouse(spark, f"{scratch}/parts"), Warehouse(spark, f"{scratch}/whole")
    moved = jobs.daily_run_continued(spark, small, wh.root)
    assert moved.filter("previous_loss_kwh <> loss_kwh").count() > 0
    build.load_raw(jobs.Model(spark, small).landed, whole)
    keys = {ingest.RAW_WEATHER: ["station", "day", "hour"], ingest.RAW_PRICES: ["ts"], ingest.RAW_CONSUMPTION: ["ts"]}
    for name, key in keys.items():
        stored, expected = wh.read(name).select(key), whole.read(name).select(key)
        assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()
    counts = [wh.read(name).count() for name in keys]
    build.load_raw(jobs.Model(spark, small).landed, wh)
    assert [wh.read(name).count() for name in keys] == counts


def test_each_snapshot_updates_the_history_and_is_logged(spark, scratch):
    months = [dt.date(2025, m, 1) for m in range(1, 7)]
    names = {1: "aaaaaa", 2: "aabbbb", 3: "a-aaaa", 4: "--cc--", 5: "ab--ba"}  # a name per month, - for absent
    snapshots = spark.createDataFrame([(day, code, name[k]) for code, name in names.items() for k, day in enumerate(months) if name[k] != "-"],
                                      "snapshot_date date, municipality_code int, municipality string")
    expected = {(3, 2, "renamed", "a", "b"), (2, 3, "vanished", "a", None), (3, 3, "returned", "a", "a"), (3, 4, "new", None, "c"),
                (5, 4, "vanished", "c", None), (2, 5, "renamed", "a", "b"), (3, 5, "vanished", "b", None), (5, 5, "returned", "b", "b"),
                (6, 5, "renamed", "b", "a")}
    wh = Warehouse(spark, scratch)
    for upto in (months[2], months[5], months[5]):
        log = ingest.history_update(snapshots.filter(F.col("snapshot_date") <= F.lit(upto)), wh)
        assert {(r.snapshot_date.month, *r[1:]) for r in log.collect()} == {e for e in expected if e[0] <= upto.month}
        whole = history.municipality_history(snapshots.filter(F.col("snapshot_date") <= F.lit(upto)))
        assert sorted(map(str, wh.read(ingest.NAME_HISTORY).collect())) == sorted(map(str, whole.collect()))
