"""How the text operators hand rows on: to Python workers, and from one step to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paddock.session import scratch_path

BATCH_BYTES = 4 << 20


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to a fresh shared folder and read it back.

    Later steps then read a finished table: nothing is computed twice, and
    losing an executor costs only the task it was running.
    """
    path = scratch_path(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def by_sorting(frame: DataFrame) -> DataFrame:
    """``frame``, to be joined by sorting both sides.

    Spark would rather pass a table with a small file to every executor, by way
    of the driver.  Ids pack so well that in memory such a table is many times
    as large, and one that grows with the input fills the driver.
    """
    return frame.hint("merge")


def in_small_batches(rows: DataFrame) -> DataFrame:
    """``rows``, after telling the session to pass about ``BATCH_BYTES`` at a time to Python workers.

    A batch is held by Spark and by the worker at once, in every running task, so
    a table with long texts would otherwise take much memory.
    """
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return rows
