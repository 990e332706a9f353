"""Helpers that several corpus operators use."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.session import Warehouse

#: Largest lookup that is copied to every executor, in rows of a few short columns.
BROADCAST_ROWS = 200_000

#: What separates words: a space, or a character from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"


_passing: list[list[Warehouse]] = []


def saved(df: DataFrame, label: str, keep: bool = False) -> DataFrame:
    """``df`` written once to the folder all executors share, and read back.

    Later steps start from these files, so a lost executor costs no more than
    the tasks it was running.  Within ``passing_tables``, only tables to ``keep`` stay.
    """
    home = Warehouse.fresh(df.sparkSession, label)
    if _passing and not keep:
        _passing[-1].append(home)
    return home.write(df, "table")


@contextmanager
def passing_tables() -> Iterator[None]:
    """Removes the tables that ``saved`` writes within, each in a new folder of its own, at the end."""
    _passing.append([])
    try:
        yield
    finally:
        for home in _passing.pop():
            folder = home.spark._jvm.org.apache.hadoop.fs.Path(home.root)
            folder.getFileSystem(home.spark._jsc.hadoopConfiguration()).delete(folder, True)


def with_lookup(df: DataFrame, lookup: DataFrame, on: list[str], how: str = "left",
                broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join a saved lookup: broadcast once its rows are counted and few, shuffled otherwise."""
    small = lookup.limit(broadcast_rows + 1).count() <= broadcast_rows
    return df.join(F.broadcast(lookup) if small else lookup, on, how)
