"""Name history from snapshots, and data checks that catch planted faults."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from heatledger.operators.history import apply_snapshot, municipality_history, names_as_of
from heatledger.operators.quality import Check, CheckFailed, raise_on_errors, run_checks

D = [dt.date(2025, m, 1) for m in range(1, 6)]
SNAP = "snapshot_date date, municipality_code int, municipality string"


@pytest.fixture()
def snapshots(spark):
    rows = []
    for d in D:
        rows.append((d, 1, "North"))                          # never changes
        rows.append((d, 2, "Isle" if d < D[2] else "Isle Town"))  # renamed in March
        if d < D[3]:
            rows.append((d, 3, "Merged"))                     # merged away in April
        if d != D[1]:
            rows.append((d, 4, "Gap"))                        # absent in February, then back
    rows.append((D[0], 1, "North"))                           # a copy
    return spark.createDataFrame(rows, SNAP)


def _versions(df):
    return sorted((r["municipality_code"], r["municipality"], r["valid_from"], r["valid_to"], r["is_current"])
                  for r in df.collect())


def test_history_versions(snapshots):
    assert _versions(municipality_history(snapshots)) == [
        (1, "North", D[0], None, True),
        (2, "Isle", D[0], D[2], False),
        (2, "Isle Town", D[2], None, True),
        (3, "Merged", D[0], D[3], False),
        (4, "Gap", D[0], D[1], False),
        (4, "Gap", D[2], None, True),
    ]


def test_history_fold_equals_full_build(spark, snapshots):
    hist = municipality_history(snapshots.filter(F.col("snapshot_date") <= D[2]))
    for d in D[3:]:
        hist = apply_snapshot(hist, snapshots.filter(F.col("snapshot_date") == d), d)
    assert _versions(hist) == _versions(municipality_history(snapshots))


def test_names_as_of(snapshots):
    h = municipality_history(snapshots)
    got = {r["municipality_code"]: r["municipality"] for r in names_as_of(h, dt.date(2025, 2, 15)).collect()}
    assert got == {1: "North", 2: "Isle", 3: "Merged"}
    got = {r["municipality_code"]: r["municipality"] for r in names_as_of(h, dt.date(2025, 4, 1)).collect()}
    assert got == {1: "North", 2: "Isle Town", 4: "Gap"}


def test_checks_catch_planted_faults(spark):
    df = spark.createDataFrame(
        [(1, "A", 5.0, 0.5), (1, "B", -1.0, 1.5), (None, "Z", 0.0, None), (2, "Z", 2.0, -0.1), (3, None, 1.0, 0.0)],
        "k int, label string, v double, r double")
    checks = [Check("t", "k", "not_null"), Check("t", "k", "unique"),
              Check("t", "label", "accepted_values", "warn", values=("A", "B")),
              Check("t", "v", "positive"), Check("t", "v", "not_negative"),
              Check("t", "r", "range", lo=-1, hi=1), Check("t", "r", "range", "warn", lo=0, hi=1)]
    report = {r["check_name"]: (r["failures"], r["status"]) for r in run_checks({"t": df}, checks).collect()}
    assert report["t.k.not_null"] == (1, "error")
    assert report["t.k.unique"] == (1, "error")
    assert report["t.label.accepted_values"] == (1, "warn")
    assert report["t.v.positive"] == (2, "error")
    assert report["t.v.not_negative"] == (1, "error")
    with pytest.raises(CheckFailed):
        raise_on_errors(run_checks({"t": df}, checks))
    clean = run_checks({"t": df.filter("k = 1 and label = 'A'")}, checks[:2])
    raise_on_errors(clean)
    assert {r["status"] for r in clean.collect()} == {"pass"}


def test_violations_return_rows(spark):
    from heatledger.operators.quality import violations
    df = spark.createDataFrame([(1, "A"), (1, "Q"), (None, "Q"), (2, None)], "k int, label string")
    assert violations(df, Check("t", "k", "not_null")).count() == 1
    assert [tuple(r) for r in violations(df, Check("t", "k", "unique")).collect()] == [(1, 2)]
    assert [tuple(r) for r in violations(df, Check("t", "label", "accepted_values", values=("A",))).collect()] == [("Q", 2)]
