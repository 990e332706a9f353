"""Where jobs keep their tables: a warehouse folder under the shared checkpoint dir.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can reach
(HDFS, S3, ...).  Jobs read it from the session and lay their tables out below
it.  Only when the session has none (a laptop, a test) do we make one.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Only a local-mode session without one gets a private temporary folder;
    on a cluster every executor must reach the folder, so it has to be set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors can reach")
        configured = tempfile.mkdtemp(prefix="heatledger-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


class Warehouse:
    """A folder of Parquet tables, one sub-folder per layer and table name.

    Replacing a table writes a new version beside the old one (``name@time``), and reads
    take the newest complete version.  A failed rebuild thus costs nothing, and who
    is reading the old version can finish.  Old versions stay until someone removes them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, StructType] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "Warehouse":
        """A new, empty warehouse below the session's checkpoint folder."""
        base = checkpoint_root(spark).rstrip("/")
        return cls(spark, f"{base}/heatledger/{label}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _has(self, path: str) -> bool:
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(found)

    def _newest(self, name: str) -> str:
        """Folder of the newest complete version of a table, or of its first one."""
        first = self.path(name)
        if not self._has(first):
            return first
        parent, own = first.rsplit("/", 1)
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(parent)
        listed = folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(folder)
        versions = sorted((v for v in (s.getPath().getName() for s in listed) if v.startswith(f"{own}@")), reverse=True)
        return next((f"{parent}/{v}" for v in versions if self._has(f"{parent}/{v}/_SUCCESS")), first)

    def exists(self, name: str) -> bool:
        """True when the table holds committed data files.

        A write that failed part-way leaves only uncommitted temporary files,
        which the Parquet reader ignores, so such a table does not count.
        """
        try:
            self.spark.read.parquet(self._newest(name)).schema
            return True
        except AnalysisException:
            return False

    def completed(self, name: str) -> bool:
        """True when the last write of the table ended and left its commit marker."""
        return self._has(f"{self._newest(name)}/_SUCCESS")

    def read(self, name: str) -> DataFrame:
        """The stored table; one that was only written without rows so far is empty."""
        reader = self.spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        return reader.parquet(self._newest(name))

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the table with ``df`` and return it read back from storage.

        Reading back cuts the lineage, so later stages start from files rather
        than re-running the plan that built them.
        """
        target = self.path(name)
        if self._has(target):
            target += f"@{time.time_ns():020d}"
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.spark.read.parquet(target)

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        self._schemas[name] = df.schema
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> None:
        """Replace only the partitions present in ``df`` (dynamic overwrite)."""
        self._schemas[name] = df.schema
        (df.write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(*partition_by)
           .parquet(self.path(name)))
