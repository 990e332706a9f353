"""Type 2 history of municipality names from monthly snapshots.

A version is a maximal run of consecutive snapshots in which a code carries
the same name.  Ranges are half-open: [valid_from, valid_to), valid_to NULL
for the current version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ["municipality_code", "municipality", "valid_from", "valid_to", "is_current"]


def municipality_history(snapshots: DataFrame) -> DataFrame:
    """Build the full history from all snapshots (gaps and islands per code).

    Snapshot dates get a sequence number; a code's run breaks when it skips a
    snapshot or changes its name.  Windows are partitioned by code, so a
    code's rows (one per snapshot) are the largest group.
    """
    s = snapshots.select("snapshot_date", "municipality_code", "municipality").distinct()
    dates = s.select("snapshot_date").distinct()
    # The date list has one row per snapshot, a small table that one task can number.
    order = Window.orderBy("snapshot_date")
    dates = (dates.withColumn("_i", F.row_number().over(order))
                  .withColumn("_next", F.lead("snapshot_date").over(order)))
    x = s.join(F.broadcast(dates), "snapshot_date")
    w = Window.partitionBy("municipality_code").orderBy("_i")
    starts = ((F.lag("_i").over(w) != F.col("_i") - 1)
              | (F.lag("municipality").over(w) != F.col("municipality"))
              | F.lag("_i").over(w).isNull())
    x = x.withColumn("_start", starts.cast("int"))
    x = x.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    v = (x.groupBy("municipality_code", "_run")
          .agg(F.first("municipality").alias("municipality"),
               F.min("snapshot_date").alias("valid_from"),
               F.max_by("_next", "_i").alias("valid_to")))
    return v.select("municipality_code", "municipality", "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current"))


def apply_snapshot(history: DataFrame, snapshot: DataFrame, snapshot_date: dt.date) -> DataFrame:
    """Fold one new snapshot (later than every stored one) into an existing history.

    Current versions whose code is absent or renamed are closed at
    ``snapshot_date``; new codes and new names open versions; unchanged
    versions and closed history pass through.
    """
    snap = snapshot.select("municipality_code", F.col("municipality").alias("_new")).distinct()
    closed = history.filter(~F.col("is_current"))
    current = history.filter(F.col("is_current"))
    cj = current.join(snap, "municipality_code", "full_outer")
    same = F.col("municipality").eqNullSafe(F.col("_new"))
    kept = cj.filter(F.col("municipality").isNotNull() & same)
    ended = (cj.filter(F.col("municipality").isNotNull() & ~same)
             .withColumn("valid_to", F.lit(snapshot_date)))
    opened = (cj.filter(F.col("_new").isNotNull() & ~same)
              .withColumn("municipality", F.col("_new"))
              .withColumn("valid_from", F.lit(snapshot_date))
              .withColumn("valid_to", F.lit(None).cast("date")))
    out = closed.select(*HISTORY_COLUMNS[:4])
    for part in (kept, ended, opened):
        out = out.unionByName(part.select(*HISTORY_COLUMNS[:4]))
    return out.withColumn("is_current", F.col("valid_to").isNull())


def snapshot_changes(history: DataFrame, snapshot: DataFrame, snapshot_date: dt.date) -> DataFrame:
    """What a later snapshot changes: one row for each code that is new, returned, renamed or vanished."""
    latest = history.groupBy("municipality_code").agg(
        F.max_by(F.struct("municipality", "is_current"), "valid_from").alias("_latest"))
    snap = snapshot.select("municipality_code", F.col("municipality").alias("new_name")).distinct()
    old, current = F.col("_latest.municipality"), F.coalesce(F.col("_latest.is_current"), F.lit(False))
    change = (F.when(old.isNull(), "new").when(F.col("new_name").isNull() & current, "vanished")
              .when(F.col("new_name").isNotNull() & ~current, "returned").when(F.col("new_name") != old, "renamed"))
    return (latest.join(snap, "municipality_code", "full_outer")
            .select(F.lit(snapshot_date).alias("snapshot_date"), "municipality_code", change.alias("change"), old.alias("old_name"), "new_name")
            .filter("change is not null"))


def extended_history(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Fold every snapshot later than the last change in ``history`` into it.

    The current versions count as one more snapshot, taken on the day of the last change,
    so any number of new snapshots takes one pass.  Snapshots folded in before
    changed nothing since that day and change nothing again.
    """
    last = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    if last is None:
        return municipality_history(snapshots)
    columns = ["snapshot_date", "municipality_code", "municipality"]
    current = history.filter("is_current").select("municipality_code", "municipality",
                                                  F.col("valid_from").alias("_since"))
    seen = current.withColumn("snapshot_date", F.lit(last)).select(*columns)
    later = snapshots.filter(F.col("snapshot_date") > F.lit(last)).select(*columns)
    since = F.when(F.col("valid_from") == F.lit(last), F.coalesce("_since", "valid_from")).otherwise(F.col("valid_from"))
    went_on = (municipality_history(seen.unionByName(later))
               .join(current, ["municipality_code", "municipality"], "left")
               .withColumn("valid_from", since).select(*HISTORY_COLUMNS))
    return history.filter("not is_current").select(*HISTORY_COLUMNS).unionByName(went_on)


def names_as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """Versions valid on ``day``: valid_from ≤ day < valid_to (or no valid_to)."""
    d = F.lit(day)
    return (history.filter((F.col("valid_from") <= d)
                           & (F.col("valid_to").isNull() | (d < F.col("valid_to"))))
            .select("municipality_code", "municipality", "valid_from"))
