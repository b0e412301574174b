"""Stored tables of one deployment and keyed merges into them.

Keyed tables are partitioned by the date their key encodes (a runner key
starts with its file date), so merging one day's batch rewrites only that
day's partition.  A merge is computed into a work folder below the shared
checkpoint folder first, then swapped into the table with a dynamic
partition overwrite: the table is never read and overwritten by the same
plan, and a lost executor or a rerun after a stop recomputes from intact
inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.session import materialize, scratch_path

# Stored tables and the column each is partitioned by (None: rewritten whole).
PARTITIONING = {
    "raw_programme": "file_date",
    "raw_runner": "file_date",
    "clean_races": "date_str",
    "clean_runners": "file_date",
    "fact_runs": "file_date",
    "dim_race": None,
    "dim_horse": None,
    "driver_stats": None,
    "trainer_stats": None,
    "race_profile_stats": None,
    "predictions": "file_date",
    "feature_store": "race_date",
    "model_features": "model_run",
    "ranker_nodes": "model_run",
    "ranker_hits": "trained",
    "load_reports": "run",
    "check_results": "run",
    "person_standings": "file_date",
    "person_first_seen": "file_date",
}


class Warehouse:
    """Parquet tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hadoop_path.suffix("/_SUCCESS")) or fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The stored table, or an empty frame of ``schema`` (None without one) when absent."""
        if self.exists(name):
            reader = self.spark.read if schema is None else self.spark.read.schema(schema)
            df = reader.parquet(self.path(name))
            return df if schema is None else df.select(*schema.fieldNames())
        if schema is None:
            return None
        return self.spark.createDataFrame([], schema)

    def read_partitions(self, name: str, values: list, schema: T.StructType) -> DataFrame:
        """Only the given partitions of a stored table (pruned at the scan); None names that of NULL values."""
        df = self.read(name, schema)
        column = F.col(PARTITIONING[name])
        chosen = column.isin([value for value in values if value is not None])
        return df.where(chosen | column.isNull() if None in values else chosen)

    def _gathered(self, name: str, df: DataFrame) -> DataFrame:
        """The rows with those of one stored partition brought together; only a large partition is split.

        Every task writes a file for each partition it has rows of.  Rows in any
        order would thus give as many files as there are tasks times partitions.
        """
        return df.hint("rebalance", PARTITIONING[name]) if PARTITIONING.get(name) else df

    def _stage(self, name: str, df: DataFrame, check=None) -> DataFrame:
        """Write ``df`` to a fresh work folder, run ``check`` on what was written, return it."""
        work = scratch_path(self.spark, name)
        writer = self._gathered(name, df).write.mode("overwrite")
        if PARTITIONING.get(name):
            writer = writer.partitionBy(PARTITIONING[name])
        writer.parquet(work)
        staged = self.spark.read.schema(df.schema).parquet(work).select(*df.columns)
        if check is not None:
            check(staged)
        return staged

    def overwrite(self, name: str, df: DataFrame, check=None) -> None:
        """Replace a table whole (dimensions, statistics, full rebuilds).

        With ``check``, the table is staged and checked first; a failing check
        raises and the published table is left untouched.
        """
        df = self._gathered(name, df) if check is None else self._stage(name, df, check)
        writer = df.write.mode("overwrite")
        if PARTITIONING.get(name):
            writer = writer.partitionBy(PARTITIONING[name])
        writer.parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to a partitioned table; those already stored are not touched."""
        self._gathered(name, df).write.mode("append").partitionBy(PARTITIONING[name]).parquet(self.path(name))

    def replace_partitions(self, name: str, df: DataFrame, check=None) -> None:
        """Swap in the partitions present in ``df``; other partitions stay as they are.

        ``df`` is first written to a fresh work folder, so it may be derived
        from the very table it replaces, and ``check`` (if any) runs on the
        staged partitions before anything is published.
        """
        column = PARTITIONING[name]
        staged = self._stage(name, df, check)
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(column).parquet(self.path(name)))


def merge_by_key(old: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Old rows whose key is not in the batch, plus every batch row; nothing is deleted."""
    return old.join(batch.select(*key).distinct(), key, "left_anti").unionByName(batch)


def touched_values(batch: DataFrame, column: str) -> list:
    """Partition values a batch touches: a handful of days, small by construction."""
    return [r[0] for r in batch.select(column).distinct().collect()]


def merge_into(warehouse: Warehouse, name: str, batch: DataFrame, key: list[str], schema: T.StructType,
               check=None) -> list:
    """Keyed merge of a batch into the partitions it touches; returns those partition values.

    The batch is computed once and stored, since the merge reads it three times.
    ``check`` runs on the merged partitions before they are published.
    """
    column = PARTITIONING[name]
    batch = materialize(batch.select(*schema.fieldNames()))
    values = touched_values(batch, column)
    if not values:
        return []
    old = warehouse.read_partitions(name, values, schema)
    warehouse.replace_partitions(name, merge_by_key(old, batch, key), check)
    return values
