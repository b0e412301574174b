"""Streaming landing of feed deliveries.

Delivery files (Parquet batches of the file tables) are read with the file
stream source.  Repeated listings of one delivery (same path and time) are
dropped with a checkpointed deduplication, so they count once even when they
arrive in different micro-batches or across a restart.  Its state keeps the path
and time of every delivery: no delivery is too late to land.

Sinks are idempotent per micro-batch: every raw row records the id of the
batch that last changed it, and a replayed batch (after a crash between the
write and the checkpoint commit) leaves rows it already applied unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock import schemas
from paddock.functions import keys
from paddock.plans.warehouse import Warehouse, merge_into
from paddock.session import configure
from paddock.sources import documents

FILE_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()), T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType())])

REJECTS = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("delivery_id", T.LongType()),
    T.StructField("path", T.StringType()), T.StructField("delivered_at", T.TimestampType()),
    T.StructField("reason", T.StringType()), T.StructField("batch_id", T.LongType())])


def delivery_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries landing under ``source`` (a folder or glob of Parquet files), each listed once."""
    reader = spark.readStream.schema(FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).dropDuplicates(["path", "delivered_at"])


def stream_batch(spark: SparkSession, checkpoint: str, batch_id: int) -> int:
    """An id of one micro-batch that no other stream, checkpoint or job uses."""
    stream = spark.read.text(f"{checkpoint}/metadata").first()[0]
    return spark.range(1).select(F.xxhash64(F.lit(stream), F.lit(batch_id))).first()[0]


def fold_batch(parsed_good: DataFrame, batch_id: int) -> DataFrame:
    """One row per path of a micro-batch: good deliveries, first/last time and last payload."""
    latest = F.struct("delivered_at", "delivery_id")
    return parsed_good.groupBy("path").agg(
        F.count(F.lit(1)).alias("n"), F.min("delivered_at").alias("first_at"),
        F.max("delivered_at").alias("last_at"), F.max_by("payload", latest).alias("payload"),
    ).withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def apply_batch(warehouse: Warehouse, name: str, folded: DataFrame) -> None:
    """Upsert a folded micro-batch into a stored raw table, skipping rows this batch already changed."""
    folded = folded.withColumn("file_date", keys.file_date(F.col("path")))
    days = [r[0] for r in folded.select("file_date").distinct().collect()]
    old = warehouse.read_partitions(name, days, schemas.RAW_STORED)
    j = folded.alias("b").join(old.alias("o"), F.col("b.path") == F.col("o.source_file"), "left")
    applied = F.coalesce(F.col("o.run_id") == F.col("b.batch_id"), F.lit(False))
    newer = F.col("o.delivered_at").isNull() | (F.col("b.last_at") >= F.col("o.delivered_at"))
    payload = F.when(applied | ~newer, F.col("o.json_data")).otherwise(F.col("b.payload"))
    rows = j.select(
        F.xxhash64("b.path").alias("id"), F.col("b.path").alias("source_file"),
        F.sha2(payload, 256).alias("file_hash"), payload.alias("json_data"),
        F.when(applied, F.col("o.ingested_at")).otherwise(
            F.coalesce(F.least("o.ingested_at", "b.first_at"), F.col("b.first_at"))).alias("ingested_at"),
        F.when(applied, F.col("o.updated_at")).otherwise(
            F.coalesce(F.greatest("o.updated_at", "b.last_at"), F.col("b.last_at"))).alias("updated_at"),
        F.when(applied, F.col("o.import_count")).otherwise(
            F.coalesce(F.col("o.import_count"), F.lit(0)) + F.col("b.n")).cast("int").alias("import_count"),
        F.when(applied | ~newer, F.col("o.delivered_at")).otherwise(F.col("b.last_at")).alias("delivered_at"),
        F.when(applied, F.col("o.run_id")).otherwise(F.col("b.batch_id")).alias("run_id"),
        F.col("b.file_date").alias("file_date"),
    )
    merge_into(warehouse, name, rows, ["source_file"], schemas.RAW_STORED)


def start_raw_upsert(spark: SparkSession, sources: dict[str, str], warehouse: Warehouse, checkpoint_root: str,
                     trigger: dict | None = None, max_files_per_trigger: int | None = None) -> list:
    """Start one streaming upsert per file table; returns the running queries.

    ``sources`` maps a file table name to the folder or glob its deliveries
    land in.  Rejected deliveries are kept with their reason in
    ``<warehouse>/rejects``.
    """
    configure(spark)
    queries = []
    for table, source in sources.items():
        name = schemas.RAW_TABLES[table]

        checkpoint = f"{checkpoint_root}/raw-{table}"

        def upsert(batch: DataFrame, batch_id: int, table=table, name=name, checkpoint=checkpoint) -> None:
            # Only what is written is kept; the content and the parsed documents would take several times the room.
            parsed = documents.parse_deliveries(batch).select("delivery_id", "path", "delivered_at", "ok", "reason", "payload").persist()
            try:
                rejected = parsed.where(~F.col("ok")).select(
                    F.lit(table).alias("table_name"), "delivery_id", "path", "delivered_at", "reason",
                    F.lit(batch_id).cast("bigint").alias("batch_id"))
                # One partition per batch: a replayed batch overwrites its own rejects.
                (rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("table_name", "batch_id").parquet(warehouse.path("rejects")))
                good = parsed.where("ok").select("delivery_id", "path", "delivered_at", "payload")
                if not good.isEmpty():
                    apply_batch(warehouse, name, fold_batch(good, stream_batch(spark, checkpoint, batch_id)))
            finally:
                parsed.unpersist()

        writer = (delivery_stream(spark, source, max_files_per_trigger).writeStream
                  .foreachBatch(upsert).option("checkpointLocation", checkpoint)
                  .queryName(f"raw_upsert_{table}_{abs(hash(checkpoint_root)) % 10**8}"))
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        queries.append(writer.start())
    return queries


def start_load_report(spark: SparkSession, sources: dict[str, str], output: str, checkpoint_root: str,
                      trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Running per-table counts of deliveries seen, parsed and failed, kept in checkpointed state.

    The complete counts are rewritten to ``output`` after every micro-batch.
    """
    configure(spark)
    streams = None
    for table, source in sources.items():
        s = delivery_stream(spark, source, max_files_per_trigger).withColumn("table_name", F.lit(table))
        streams = s if streams is None else streams.unionByName(s)
    parsed = documents.parse_deliveries(streams)
    counts = parsed.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files_seen"), F.count_if("ok").alias("rows_attempted"),
        F.count_if(~F.col("ok")).alias("failed_files"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", f"{checkpoint_root}/load-report"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_raw(warehouse: Warehouse, table: str) -> DataFrame:
    """The published columns of a stored raw table."""
    return warehouse.read(schemas.RAW_TABLES[table], schemas.RAW_STORED).select(*schemas.RAW.fieldNames())
