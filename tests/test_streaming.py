"""Streaming landing: equals the batch fold, and a stop and restart counts nothing twice."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow.parquet as pq

from paddock.plans.warehouse import Warehouse
from paddock.sources import documents, files
from paddock.streaming import feed


def _split_deliveries(source: str, parts: int) -> str:
    """Cut a file table into several Parquet files in delivery order, as a landing folder would hold."""
    table = pq.read_table(source).sort_by([("delivered_at", "ascending"), ("delivery_id", "ascending")])
    folder = tempfile.mkdtemp(prefix="paddock-landing-")
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), f"{folder}/part-{i:03d}.parquet")
    return folder


def _published(df):
    return {r["source_file"]: (json.loads(r["json_data"]), r["file_hash"], r["ingested_at"], r["updated_at"],
                               r["import_count"], r["id"])
            for r in df.collect()}


def test_stream_with_restart_equals_batch_fold(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    landing = _split_deliveries(f"{folder}/runner_files.parquet", 6)
    staged = tempfile.mkdtemp(prefix="paddock-landing-live-")
    names = sorted(os.listdir(landing))
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="paddock-stream-wh-"))
    checkpoints = tempfile.mkdtemp(prefix="paddock-stream-ck-")
    # First run sees half of the files, then stops; the restart sees the rest.
    for batch_names in (names[:3], names[3:]):
        for name in batch_names:
            os.link(f"{landing}/{name}", f"{staged}/{name}")
        for query in feed.start_raw_upsert(spark, {"runner_files": staged}, warehouse, checkpoints,
                                           max_files_per_trigger=1):
            query.awaitTermination()
    expected = documents.raw_rows(files.read_table(spark, folder, "runner_files"))
    assert _published(feed.read_raw(warehouse, "runner_files")) == _published(expected)
    rejects = spark.read.parquet(warehouse.path("rejects"))
    assert rejects.count() == documents.parse_documents(files.read_table(spark, folder, "runner_files")) \
        .where("not ok").count()


def test_stream_load_report_counts_once(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    landing = _split_deliveries(f"{folder}/programme_files.parquet", 3)
    output = tempfile.mkdtemp(prefix="paddock-report-") + "/report"
    checkpoints = tempfile.mkdtemp(prefix="paddock-report-ck-")
    for _ in range(2):
        feed.start_load_report(spark, {"programme_files": landing}, output, checkpoints,
                               max_files_per_trigger=1).awaitTermination()
    row = spark.read.parquet(output).first()
    parsed = documents.parse_deliveries(files.read_table(spark, folder, "programme_files")) \
        .dropDuplicates(["path", "delivered_at"])
    assert (row["files_seen"], row["rows_attempted"]) == (parsed.count(), parsed.where("ok").count())
